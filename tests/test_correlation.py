from pyspark.sql import functions as F
from logweave.operators.bandjoin import interval_join
from logweave.sources.syslog import parse_syslog

# Made-up syslog lines for the test.
SYSLOG = [
    "2026-06-02T22:17:47.500000+00:00 h1 systemd[1]: Stopping agent",
    "2026-06-02T18:17:38.000000-04:00 h1 sshd[902]: Accepted key",
    "2026-06-02T22:17:56.000000+00:00 h1 cron[7]: on the bound",
    "2026-06-02T22:17:46.000000+00:00 h1 kernel: Out of memory",
    "Jun  2 22:17:46 h1 cron[7]: old format",
    "2026-06-02T22:17:46.000050+00:00 h1 app[]: worker[3]: retry",
    "2026-06-02T22:17:46Z h1 app[4]: no fraction",
    "2026-09-31T22:17:46.000050+00:00 h1 app[2]: impossible",
]


def test_syslog_records(spark):
    df = spark.createDataFrame([("h1/var/log/syslog", i + 1, l) for i, l in enumerate(SYSLOG)], "source string, line_no bigint, line string")
    recs = {r.line_no: r for r in parse_syslog(df).collect()}
    assert sorted(recs) == [1, 2, 3, 6]
    assert recs[6].system == "h1 app[]: worker[3]" and recs[6].message == "retry"


def test_band_join_equals_all_pairs(spark):
    left = spark.range(0, 300).select(
        (F.col("id") % 3).alias("k"), (F.col("id") * 7919 % 10007 * 1000).alias("a")
    ).withColumn("lo", F.col("a") - 313_000).withColumn("hi", F.col("a") + 313_000)
    right = spark.range(0, 500).select((F.col("id") % 3).alias("k"), (F.col("id") * 104729 % 10007 * 1000).alias("t"))
    got = interval_join(left, right, ["k"], "lo", "hi", "t", 313_000, strict=True).count()
    ls = [(r.k, r.a) for r in left.collect()]
    rs = [(r.k, r.t) for r in right.collect()]
    want = sum(1 for k, a in ls for k2, t in rs if k == k2 and abs(t - a) < 313_000)
    assert got == want
