from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from logweave.functions.text import format_delay
from logweave.functions.timestamps import parse_moment, render_local, utc_day, utc_hour
from logweave.operators.headers import parse_headers
from logweave.operators.masking import mask
from logweave.operators.mining import cluster_texts


MOMENTS = [
    ("2025-09-15 12:00:00.000+0000", "2025-09-15 12:00:00"),
    ("  2025-09-15 14:00:00.000+0200\t", "2025-09-15 12:00:00"),
    ("2025-09-15T12:00:00", "2025-09-15 12:00:00"),
    ("2025-09-15T12:00:00Z", "2025-09-15 12:00:00"),
    ("2025-09-15T08:00:00.5-04:00", "2025-09-15 12:00:00.5"),
    ("2025-09-15 12:00", "2025-09-15 12:00:00"),
    ("2025-09-15 17:30:00.123456+0530", "2025-09-15 12:00:00.123456"),
    ("n/a", None), ("", None), ("2025-13-01T00:00:00", None), ("2025-09-31 00:00:00.000+0000", None),
    ("2025-09-15 24:00:00.000+0000", None),
]


def test_parse_moment(spark):
    df = spark.createDataFrame([(t,) for t, _ in MOMENTS], "t string")
    got = df.select(F.unix_micros(parse_moment(F.col("t"))).alias("us")).collect()
    for (text, exp), row in zip(MOMENTS, got):
        if exp is None:
            assert row.us is None, text
        else:
            want = datetime.fromisoformat(exp).replace(tzinfo=timezone.utc)
            assert row.us == int(round(want.timestamp() * 1_000_000)), (text, row.us)


def test_format_delay(spark):
    cases = [(-8_000_000, "-8.0"), (1_500_000, "1.5"), (50, "5e-05"), (5, "5e-06"), (15, "1.5e-05"),
             (0, "0.0"), (100, "0.0001"), (120, "0.00012"), (-312_999_999, "-312.999999"), (-40, "-4e-05")]
    df = spark.createDataFrame([(d,) for d, _ in cases], "d long")
    got = [r.s for r in df.select(format_delay(F.col("d")).alias("s")).collect()]
    assert got == [e for _, e in cases]
    for d, e in cases:
        assert repr(d / 1e6) == e


def test_render_local(spark):
    df = spark.createDataFrame(
        [("2025-09-03 06:05:06.120+0200",), ("2025-09-03 04:05:06.000+0000",), ("2026-02-30 01:00:00.000+0000",)], "r string"
    )
    ts = F.try_to_timestamp(F.col("r"), F.lit("yyyy-MM-dd HH:mm:ss.SSSZ"))
    got = [r.s for r in df.select(render_local(F.col("r"), ts, " ").alias("s")).collect()]
    assert got == ["2025-09-03 06:05:06.120000+02:00", "2025-09-03 04:05:06+00:00", None]


MASK_CASES = [
    ("GET https://h.example/job/A/22/: denied", "GET <URL>: denied"),
    ("GET http://h:8080/job/A", "GET <URL>:<NUM><PATH>"),
    ("peer 10.0.0.1/24 at 0x1F", "peer <IP><PATH> at <HEX>"),
    ("run #67 took 1.5 s after 30s", "run <#NUM> took <NUM>.<NUM> s after 30s"),
    ("/ab" * 20000, "<PATH>"),
    ("Build qa/café-deploy #1125 completed", "Build qa<PATH> <#NUM> completed"),
]


def test_masks(spark):
    df = spark.createDataFrame([(t,) for t, _ in MASK_CASES], "t string")
    got = [r.m for r in df.select(mask(F.col("t")).alias("m")).collect()]
    assert got == [e for _, e in MASK_CASES]


@pytest.mark.parametrize("texts,templates", [
    (["a b c d e", "a b x y z"], ["a b <*> <*> <*>"]),
    (["a b c d e", "a w x y z"], ["a b c d e", "a w x y z"]),
    (["", ""], [""]),
])
def test_cluster_texts(texts, templates):
    ids, out = cluster_texts(texts, 0.4)
    assert out == templates
    assert len(ids) == len(texts)


def test_utc_buckets(spark):
    df = spark.createDataFrame([("2025-09-03 01:30:00.000+0200",)], "r string")
    ts = F.try_to_timestamp(F.col("r"), F.lit("yyyy-MM-dd HH:mm:ss.SSSZ"))
    row = df.select(utc_day(ts).cast("string").alias("d"), F.unix_micros(utc_hour(ts)).alias("h")).first()
    assert row.d == "2025-09-02"
    assert row.h % 3_600_000_000 == 0


@pytest.mark.parametrize("rows", [1, 3000])
def test_number_rows(spark, rows):
    from logweave.operators.numbering import number_rows
    df = spark.range(0, rows).select((F.col("id") * 7919 % 3001).alias("k")).repartition(7)
    got = number_rows(df, ["k"], "n").collect()
    assert sorted((r.k, r.n) for r in got) == [(k, i + 1) for i, k in enumerate(sorted(r.k for r in got))]


def test_long_fractions_are_cut(spark):
    texts = ["2025-09-03T04:05:06.123456789Z", "2025-09-03T04:05:06.123456Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_moment(F.col("t")).alias("at"))
    first, second = df.collect()
    assert first.at is not None and first.at == second.at


def test_utc_text(spark):
    from logweave.functions.timestamps import utc_text
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1_757_000_000_123_456,), (0,), (-1,)], "us long")
        got = [r.s for r in df.select(utc_text(F.col("us")).alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2025-09-04 15:33:20.123456", "1970-01-01 00:00:00.000000", "1969-12-31 23:59:59.999999"]


def test_control_characters_stay_in_header_fields(spark):
    line = "2025-09-03 04:05:06.123+0000 [id=17]\tSEVERE\tci.a\u0001b#run: some\u0001text"
    row = spark.createDataFrame([("f", 1, line)], "source string, line_no long, line string")
    got = parse_headers(row).first()
    assert (got.is_header, got.message) == (True, "some\u0001text") and got.method == "run" and got.logger == "ci.a\u0001b"
