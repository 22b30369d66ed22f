"""Silent files on a stream, delivered in parts, against SQL over all arrivals at once."""

from pathlib import Path

import duckdb
from pyspark.sql import functions as F
from tables_dir import data_dir

from logweave.session import releasing
from logweave.sources.tables import read_table
from logweave.streaming import silence


def test_silences_equal_their_sql(spark, tmp_path):
    folder = data_dir("sf0.001")
    with duckdb.connect() as db:
        for table in ("ci_log_lines", "syslog_lines"):
            db.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
        query = (Path(silence.__file__).parent / "silence.sql").read_text()
        micros = f"SELECT source, epoch_us(silent_from), epoch_us(resumed_at) FROM ({query})"
        expected = sorted(db.execute(micros).fetchall(), key=str)
    arrivals = read_table(spark, folder, "ci_log_lines").union(read_table(spark, folder, "syslog_lines"))
    arrivals = arrivals.select("source", "received_at").cache()
    first, last = arrivals.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()
    store = silence.SilenceStore(spark, str(tmp_path))
    part = F.floor((F.unix_micros("received_at") - first) * 4 / (last - first + 1))
    for batch in (0, 1, 1, 2, 3):  # one batch runs twice, as after a restart
        with releasing():
            silence.process_batch(store, arrivals.where(part == batch), batch)
    found = store.silences().select("source", F.unix_micros("silent_from"), F.unix_micros("resumed_at"))
    assert sorted(map(tuple, found.collect()), key=str) == expected and expected
    alerts = [tuple(r) for r in store.alerts().select("source", F.unix_micros("silent_from")).collect()]
    assert sorted(alerts) == sorted(row[:2] for row in expected)  # once per silence, however long it lasts
