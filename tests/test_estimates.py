from pyspark.sql import functions as F

from tables_dir import data_dir
from logweave.operators import analytics as A
from logweave.plans.analysis import Settings, events_table
from logweave.plans.insights import approx_top, sample_event_examples
from logweave.plans.triage import holdout_accuracy


def test_triage_holdout_accuracy(spark):
    assert holdout_accuracy(spark, data_dir("sf0.01")) >= 0.85


def test_approx_top_bounds(spark):
    ev = A.active(events_table(spark, data_dir("sf0.01"), Settings(), keep_extra=True)).select("masked").cache()
    n = ev.count()
    exact = {r.masked: r["count"] for r in ev.groupBy("masked").count().collect()}
    # Many partitions make the per-partition summaries overflow and prune.
    got = approx_top(ev.repartition(16), 12, 0.001).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert exact[r.masked] <= r.est_count <= exact[r.masked] + 0.001 * n
    twelfth = sorted(exact.values(), reverse=True)[11]
    must = {m for m, c in exact.items() if c > twelfth + 0.001 * n}
    assert must <= {r.masked for r in got}


def test_approx_top_small_summaries(spark):
    # A tight summary (epsilon 0.05) still never under-counts.
    df = spark.range(0, 5000).select((F.col("id") % 97).cast("string").alias("masked")).repartition(4)
    exact = {r.masked: r["count"] for r in df.groupBy("masked").count().collect()}
    for r in approx_top(df, 5, 0.05).collect():
        assert exact[r.masked] <= r.est_count <= exact[r.masked] + 0.05 * 5000


def test_sample_laws(spark):
    d = data_dir("sf0.01")
    rows = sample_event_examples(spark, d).collect()
    again = sample_event_examples(spark, d).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    counts = {r.template_id: r["count"] for r in A.active(events_table(spark, d)).groupBy("template_id").count().collect()}
    per = {}
    for r in rows:
        per.setdefault(r.template_id, set()).add((r.source, r.line_start))
    for tid, members in per.items():
        assert len(members) == min(3, counts[tid])
    assert set(per) == {t for t in counts if t is not None}
