import pytest
from pyspark.sql import functions as F
from logweave.plans.analysis import Settings, parsed_events


def _spark_events(spark, rows_df, chunk_lines):
    ev = parsed_events(rows_df, Settings(chunk_lines=chunk_lines))
    out = {}
    for r in ev.collect():
        d = r.asDict()
        out[(d["source"], d["line_start"])] = d
    return out


# Made up for the test, from message families of the log tables: a preamble, an
# event with a trace and a line that only looks like a header, a header without
# method, an impossible date, spaces for tabs and an empty last line.
BUILD_LOG = [
    "-- log rotated --",
    "2025-09-21 10:00:00.500+0530 [id=44]\tINFO\tci.model.Run#execute: Build billing/canary #765 completed: SUCCESS",
    "2025-09-21 04:30:02.250+0000 [id=46]\tWARNING\tci.heap.Monitor#sample: Old generation at 97 percent",
    "java.lang.OutOfMemoryError: Metaspace",
    "\tat ci.heap.Monitor.sample(Monitor.java:61)",
    "   ",
    "\t... 3 more",
    "2025-09-21 04:30:03.000+0000 [id=9]\tINFO\tci.sched.Timer#<init>: timer made",
    "2025-09-21 04:30:04.000-0500 [id=9]\tERROR\tci.scm.GitPoller: Cannot reach 10.1.2.3",
    "2025-09-31 04:30:05.000+0000 [id=9]\tERROR\tci.scm.GitPoller#poll: No such day",
    "2025-09-21 04:30:06.000+0000 [id=2]\tWARNING\tci.web.Dispatcher#handle: guest is missing the Job/Read permission",
    "2025-09-21 04:30:07.000+0000 [id=44] INFO ci.model.Run#execute: Build billing/canary #766 completed: SUCCESS",
    "",
]


def build_log_df(spark, source="a/logs/ci.log"):
    rows = [(source, i + 1, line) for i, line in enumerate(BUILD_LOG)]
    # a repeated delivery of two lines must change nothing
    rows += [(source, 3, BUILD_LOG[2]), (source, 4, BUILD_LOG[3])]
    return spark.createDataFrame(rows, "source string, line_no bigint, line string")


@pytest.mark.parametrize("chunk", [1, 2, 3, 1 << 17])
def test_build_log_events(spark, chunk):
    ev = parsed_events(build_log_df(spark), Settings(chunk_lines=chunk)).orderBy("line_start").collect()
    assert [(e.line_start, e.line_end) for e in ev] == [(2, 2), (3, 8), (9, 9), (10, 10), (11, 11), (12, 13)]
    assert ev[0].stack_trace is None and ev[0].method == "execute"
    assert ev[0].masked == "Build billing<PATH> <#NUM> completed: SUCCESS"
    assert ev[1].stack_trace == "\n".join(BUILD_LOG[i] for i in (3, 4, 6, 7)) and ev[1].raw == "\n".join(BUILD_LOG[2:8])
    assert ev[1].template_input == "Old generation at 97 percent java.lang.OutOfMemoryError"
    assert ev[2].method is None and ev[2].masked == "Cannot reach <IP>"
    assert ev[3].timestamp is None and ev[3].timestamp_raw.startswith("2025-09-31")
    assert ev[5].n_lines == 2 and ev[5].stack_trace is None


def test_preamble_of_second_file_stays_out(spark):
    rows = [("f1", 1, BUILD_LOG[1]), ("f1", 2, "tail of f1"), ("f2", 1, "preamble of f2"), ("f2", 2, BUILD_LOG[1])]
    df = spark.createDataFrame(rows, "source string, line_no bigint, line string")
    ev = parsed_events(df, Settings(chunk_lines=1)).orderBy("source").collect()
    assert [(e.source, e.line_start, e.line_end) for e in ev] == [("f1", 1, 2), ("f2", 2, 2)]


def test_file_without_headers_has_no_events(spark):
    df = spark.createDataFrame([("f", 1, "x"), ("f", 2, "y")], "source string, line_no bigint, line string")
    assert parsed_events(df).count() == 0
    assert F is not None
