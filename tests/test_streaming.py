"""Streams fed a few made-up lines per delivery. Every delivery restarts the query."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from logweave.session import keep
from logweave.sources.tables import LINE_SCHEMA
from logweave.streaming import batches, correlation, events, syslog

T0 = datetime(2025, 9, 3, 4, 0)
CI, SYSLOG = "ctl-1/logs/ci.log", "ctl-1/var/log/syslog"


def header(minutes, level="SEVERE", text="disk gone"):
    at = T0 + timedelta(minutes=minutes)
    return f"{at:%Y-%m-%d %H:%M:%S}.000+0000 [id=7]\t{level}\tci.store.Disk#read: {text}"


def record(minutes, text="I/O error"):
    return f"{T0 + timedelta(minutes=minutes):%Y-%m-%dT%H:%M:%S}.000000+00:00 ctl-1 dockerd[812]: {text}"


class Feed:
    """A folder that a stream follows, and a folder for the stream's own files."""

    def __init__(self, spark, root, ingest):
        self.spark, self.root, self.ingest = spark, root, ingest

    def deliver(self, source, lines, hours=0):
        rows = [(source, n, line, T0 + timedelta(hours=hours)) for n, line in lines.items()]
        self.spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/in")
        stream = self.spark.readStream.schema(LINE_SCHEMA).parquet(f"{self.root}/in")
        query, store = self.ingest(stream, f"{self.root}/store", f"{self.root}/checkpoint")
        query.awaitTermination()
        return store


@pytest.fixture
def ci(spark, tmp_path):
    return Feed(spark, tmp_path / "ci", lambda stream, *paths: events.start_ingest(stream, [], *paths))


@pytest.fixture
def host(spark, tmp_path):
    return Feed(spark, tmp_path / "host", syslog.start_ingest)


def ranges(store):
    return sorted((r.line_start, r.line_end) for r in store.view().collect())


def test_batches_without_headers_or_news(spark, ci):
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert ranges(ci.deliver(CI, {1: "preamble"})) == []
    lines = {2: header(0), 3: "\tat x.Y", 4: header(1, "INFO")}
    assert ranges(ci.deliver(CI, lines)) == [(2, 3), (4, 4)]
    assert ranges(ci.deliver(CI, lines, hours=50)) == [(2, 3), (4, 4)]
    store = ci.deliver(CI, {5: "\tat z.Z"}, hours=51)
    assert ranges(store) == [(2, 3), (4, 5)]
    assert {r.level: r["count"] for r in events.level_counts(store).collect()} == {"SEVERE": 1, "INFO": 1}
    assert events.fatal_alerts(store).count() == 1
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


def test_late_repeat_of_a_syslog_line_adds_nothing(host):
    host.deliver(SYSLOG, {1: record(0), 2: "no record"})
    store = host.deliver(SYSLOG, {1: record(0), 2: "no record", 3: record(1)}, hours=72)
    assert sorted((r.line_no, r.received_at) for r in store.records().collect()) == [
        (1, T0), (3, T0 + timedelta(hours=72))
    ]
    assert store.quarantine().count() == 1


def test_pairs_of_lines_that_come_days_late(spark, ci, host, tmp_path):
    root = str(tmp_path / "pairs")

    def pairs(alerts, records):
        for query in correlation.start_pairs(alerts, records, root, str(tmp_path / "checkpoint")):
            query.awaitTermination()
        found = correlation.current_pairs(spark, root, alerts.view())
        return sorted((r.line_start, r.line_no, r.delay_seconds) for r in found.collect())

    week = 7 * 24 * 60
    alerts = ci.deliver(CI, {1: header(0), 9: header(week)})
    records = host.deliver(SYSLOG, {1: record(week + 1)})
    assert pairs(alerts, records) == [(9, 1, 60.0)]
    records = host.deliver(SYSLOG, {2: record(-2), 3: record(6)}, hours=24 * 10)
    assert pairs(alerts, records) == [(1, 2, -120.0), (9, 1, 60.0)]
    alerts = ci.deliver(CI, {5: header(5)}, hours=24 * 11)
    assert pairs(alerts, records) == [(1, 2, -120.0), (5, 3, 60.0), (9, 1, 60.0)]


def test_incident_window_of_four_days(spark, ci, tmp_path):
    root, filed = str(tmp_path / "windows"), str(tmp_path / "filed")
    day = 24 * 60
    hour_us = 3600 * 1_000_000
    at_us = spark.range(1).select(F.unix_micros(F.lit(T0))).first()[0]
    reports = [(1, "ctl-1", 48 * 3600, 48 * 3600, at_us), (2, "ctl-2", 60, 60, at_us), (3, "ctl-1", 60, 60, None),
               (4, "ctl-1", 0, 3600, at_us + 71 * hour_us)]
    spark.createDataFrame(reports, correlation.INCIDENT_SCHEMA).write.parquet(filed)

    def windows(store):
        incidents = spark.readStream.schema(correlation.INCIDENT_SCHEMA).parquet(filed)
        for query in correlation.start_incident_windows(incidents, store, root, str(tmp_path / "checkpoint")):
            query.awaitTermination()
        found = correlation.current_incident_windows(spark, root, store.view())
        return sorted((r.incident_id, r.line_start) for r in found.collect())

    store = ci.deliver(CI, {1: header(-2 * day), 2: header(0), 8: header(2 * day), 9: header(3 * day)})
    assert windows(store) == [(1, 1), (1, 2), (1, 8), (4, 9)]
    store = ci.deliver(CI, {5: header(day)}, hours=24 * 20)
    assert windows(store) == [(1, 1), (1, 2), (1, 5), (1, 8), (4, 9)]


def files_per_bucket(store, part):
    """The most files that one delivery added to a bucket."""
    return max(Counter(file.parent for file in Path(store.root, part).rglob("*.parquet")).values())


def test_events_add_one_file_to_a_bucket(ci):
    words = [f"{a}{b}" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"]
    store = ci.deliver(CI, {n: header(n, text=f"lost {word}") for n, word in enumerate(words, 1)})
    assert store.view().count() == len(words)
    assert {part: files_per_bucket(store, part) for part in ("lines", "events", "alerts", "messages")} == {
        "lines": 1, "events": 1, "alerts": 1, "messages": 1,
    }


def test_syslog_records_add_one_file_to_a_bucket(host):
    store = host.deliver(SYSLOG, {n: record(n) for n in range(1, 400)})
    assert store.records().count() == 399
    assert files_per_bucket(store, "seen") == 1


def test_small_batch_keeps_few_partitions(spark, tmp_path):
    spark.range(9).write.parquet(str(tmp_path / "in"))
    found = []

    def process(batch, batch_id):
        counts = keep(batch.groupBy("id").count())
        assert counts.count() == 9
        found.append(counts.rdd.getNumPartitions())

    stream = spark.readStream.schema("id long").parquet(str(tmp_path / "in"))
    batches.start(stream, process, str(tmp_path / "checkpoint"), True).awaitTermination()
    assert found == [1]


def test_steps_of_a_batch_run_side_by_side():
    together, done = Barrier(2, timeout=30), []

    def step():
        together.wait()
        done.append(1)

    batches.at_once(step, step)
    assert len(done) == 2
    with pytest.raises(ZeroDivisionError):
        batches.at_once(lambda: 1 / 0, lambda: done.append(1))
    assert len(done) == 3
