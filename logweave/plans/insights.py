"""Summaries of the events table: per template, tag, type, day, hour and file."""

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.patterns import FATAL_LEVELS
from logweave.functions.text import throwable_type
from logweave.functions.timestamps import US_PER_HOUR, epoch_us, utc_day, utc_hour
from logweave.operators import analytics as A
from logweave.operators.assembly import DEFAULT_CHUNK_LINES
from logweave.operators.headers import header_fields, is_header
from logweave.functions.timestamps import parse_header_timestamp
from logweave.functions.text import is_blank
from logweave.operators.masking import mask
from logweave.operators.mining import mine
from logweave.plans.analysis import events_table, load, ruled_events
from logweave.session import keep, ship_by_value
from logweave.sources.lines import distinct_lines
from logweave.sources.syslog import syslog_records

ship_by_value(__name__)


def fatal_events_by_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per template: fatal events, files, first and last time, distinct levels."""
    f = A.fatal(events_table(spark, tables_dir))
    return f.groupBy("template_id").agg(
        F.any_value("template").alias("template"),
        F.count(F.lit(1)).alias("n_fatal"),
        F.countDistinct("source").alias("n_sources"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        F.array_sort(F.collect_set("level")).alias("levels"),
    )


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events carrying each tag, overall and among active events."""
    ev = events_table(spark, tables_dir)
    return (
        ev.select(F.explode(F.array_distinct("tags")).alias("tag"), "ignored")
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("events"), F.count(F.when(~F.col("ignored"), 1)).alias("active"))
    )


def exception_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active events per leading throwable type of their stack trace."""
    ev = A.active(ruled_events(spark, tables_dir)).withColumn("throwable", throwable_type(F.col("stack_trace")))
    return ev.where(F.col("throwable").isNotNull()).groupBy("throwable").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("source").alias("sources"),
        F.count(F.when(F.col("level").isin(*FATAL_LEVELS), 1)).alias("fatal"),
    )


def template_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per template: active count, files, first and last time seen."""
    ev = A.active(events_table(spark, tables_dir))
    return ev.groupBy("template_id").agg(
        F.any_value("template").alias("template"),
        F.count(F.lit(1)).alias("count"),
        F.countDistinct("source").alias("sources"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )


def new_templates_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per template, the UTC day of its earliest event and its events on that day."""
    ev = events_table(spark, tables_dir).where(F.col("timestamp").isNotNull())
    per_day = ev.groupBy("template_id", utc_day(F.col("timestamp")).alias("day")).agg(
        F.any_value("template").alias("template"),
        F.min("timestamp").alias("first_at"),
        F.count(F.lit(1)).alias("events_that_day"),
    )
    first = per_day.groupBy("template_id").agg(F.min(F.struct("day", "first_at", "events_that_day", "template")).alias("f"))
    return first.select(
        F.col("f.day").alias("day"), "template_id", F.col("f.template").alias("template"),
        F.col("f.first_at").alias("first_at"), F.col("f.events_that_day").alias("events_that_day"),
    )


def daily_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active events per UTC day, file and final level."""
    ev = A.active(ruled_events(spark, tables_dir)).where(F.col("timestamp").isNotNull())
    return ev.groupBy(utc_day(F.col("timestamp")).alias("day"), "source", "level").agg(F.count(F.lit(1)).alias("count"))


def rare_templates(spark: SparkSession, tables_dir: str, max_count: int = 3) -> DataFrame:
    """Templates with at most ``max_count`` active events, with an example."""
    stats = A.template_stats(events_table(spark, tables_dir))
    return stats.where(F.col("count") <= max_count).select("template_id", "count", "template", "example")


def hourly_counts(events: DataFrame) -> DataFrame:
    ev = A.active(events).where(F.col("timestamp").isNotNull() & F.col("template_id").isNotNull())
    return ev.groupBy(utc_hour(F.col("timestamp")).alias("hour"), "template_id").agg(F.count(F.lit(1)).alias("count"))


def template_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active events per template and UTC hour."""
    return hourly_counts(events_table(spark, tables_dir))


def with_baseline(series: DataFrame, *keys: str, hours: int = 24) -> DataFrame:
    """Hourly counts with the mean and population deviation of the same keys' previous ``hours`` hours.

    Missing hours count as 0; hours before the first hour of the whole input
    are absent, and both are null if no hour is left. Sums come from a range
    window over the (sparse) series; the variance is computed exactly in integers.
    """
    h = (epoch_us(F.col("hour")) / F.lit(US_PER_HOUR)).cast("long")
    s = series.withColumn("h", h)
    first_h = s.agg(F.min("h").alias("first_h"))
    w = Window.partitionBy(*keys).orderBy("h").rangeBetween(-hours, -1)
    s = (
        s.crossJoin(F.broadcast(first_h))
        .withColumn("n", F.least(F.lit(hours), F.col("h") - F.col("first_h")))
        .withColumn("s1", F.coalesce(F.sum("count").over(w), F.lit(0)))
        .withColumn("s2", F.coalesce(F.sum(F.col("count") * F.col("count")).over(w), F.lit(0)))
    )
    n = F.col("n").cast("double")
    mean = F.when(F.col("n") > 0, F.col("s1") / n)
    var_num = F.col("n") * F.col("s2") - F.col("s1") * F.col("s1")
    std = F.when(F.col("n") > 0, F.sqrt(F.greatest(var_num, F.lit(0)).cast("double")) / n)
    return s.select(*series.columns, mean.alias("baseline_mean"), std.alias("baseline_std"))


def anomaly_scores(series: DataFrame, hours: int = 24) -> DataFrame:
    """z-score of each hourly count against the template's previous ``hours`` hours."""
    z = F.when(F.col("baseline_std") > 0, (F.col("count") - F.col("baseline_mean")) / F.col("baseline_std"))
    return with_baseline(series, "template_id", hours=hours).select(
        "hour", "template_id", "count", "baseline_mean", "baseline_std", z.alias("z")
    )


def template_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly template counts scored against their own previous 24 hours."""
    return anomaly_scores(hourly_counts(events_table(spark, tables_dir)))


def top_templates_per_source(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Per file, its ``n`` most frequent templates among active events."""
    ev = A.active(events_table(spark, tables_dir)).where(F.col("template_id").isNotNull())
    stats = ev.groupBy("source", "template_id").agg(
        F.count(F.lit(1)).alias("count"),
        F.any_value("template").alias("template"),
        F.min("line_start").alias("first_line"),
    )
    top = A.top_per_group(stats, ["source"], n, [F.desc("count"), F.col("first_line")])
    return top.select("source", "rank", "template_id", "count", "template")


# --- bounded-memory heavy hitters -------------------------------------------------

def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary of the ``masked`` column.

    Each Arrow batch is counted exactly and merged into a summary of at most
    ``counters`` entries (mergeable summaries, Agarwal et al., PODS 2012). The
    summary under-counts any text by at most ``(N_p - M_p) / (counters + 1)``,
    where ``N_p`` is the partition's row count and ``M_p`` the summary total.
    One extra row per partition carries ``N_p`` and ``M_p``.
    """
    def run(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            total += len(pdf)
            summary = summary.add(pdf["masked"].value_counts(), fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        part = TaskContext.get().partitionId()
        yield pd.DataFrame({
            "kind": ["entry"] * len(summary) + ["total"],
            "masked": [str(m) for m in summary.index] + [None],
            "cnt": [int(c) for c in summary.to_numpy()] + [0],
            "part": [part] * (len(summary) + 1),
            "part_n": [0] * len(summary) + [total],
            "part_m": [0] * len(summary) + [int(summary.sum())],
        })
    return run


def approx_top(active_masked: DataFrame, k: int = 12, epsilon: float = 0.001) -> DataFrame:
    """Up to ``k`` most frequent texts with ``c <= est_count <= c + epsilon * N``.

    One pass over the data with per-task memory bounded by ``1 / epsilon``
    counters; only the small summaries are shuffled. Each summary's possible
    under-count is added back, so estimates never fall below the true count.
    """
    counters = int(round(1.0 / epsilon))
    summaries = keep(active_masked.select("masked").mapInPandas(
        _misra_gries(counters - 1),
        "kind string, masked string, cnt long, part int, part_n long, part_m long",
    ))
    slack = summaries.where(F.col("kind") == "total").agg(
        F.floor(F.coalesce(F.sum(F.col("part_n") - F.col("part_m")), F.lit(0)) / F.lit(counters)).alias("slack")
    )
    est = (
        summaries.where(F.col("kind") == "entry")
        .groupBy("masked").agg(F.sum("cnt").alias("cnt"))
        .crossJoin(F.broadcast(slack))
        .select("masked", (F.col("cnt") + F.col("slack")).cast("long").alias("est_count"))
    )
    top = est.orderBy(F.desc("est_count"), "masked").limit(k)
    w = Window.orderBy(F.desc("est_count"), "masked")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "masked", "est_count")


def approx_top_messages(spark: SparkSession, tables_dir: str, k: int = 12) -> DataFrame:
    """Estimated 12 most frequent masked messages among active events."""
    return approx_top(A.active(ruled_events(spark, tables_dir, keep_masked=True)), k)


def approx_distinct_messages_per_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per template: events and distinct message texts.

    Messages are reduced to 64-bit hashes before the two-stage distinct
    count, so only 8 bytes per distinct (template, message) pair are
    shuffled; a collision among a template's messages is vanishingly rare.
    """
    ev = events_table(spark, tables_dir).select("template_id", F.xxhash64("message").alias("mh"))
    per_msg = ev.groupBy("template_id", "mh").agg(F.count(F.lit(1)).alias("n"))
    return per_msg.groupBy("template_id").agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("est_distinct")
    )


def approx_ingest_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per CI file, approximate 50th/90th/99th percentile of header delivery lag.

    Every header starts an event, so header lines alone give the events; the
    lag is the header's first arrival minus its timestamp, in seconds.
    """
    lines = distinct_lines(load(spark, tables_dir, "ci_log_lines"))
    heads = lines.where(is_header(F.col("line")))
    ts = parse_header_timestamp(header_fields(F.col("line"))["timestamp_raw"])
    lag = (epoch_us(F.col("received_at")) - epoch_us(ts)) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (
        heads.where(ts.isNotNull())
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
        .select("source", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def sample_event_examples(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 7) -> DataFrame:
    """Up to ``k`` random active events per template, reproducible for a seed.

    Every event gets an independent pseudo-random key from a hash of the seed
    and its identity; the ``k`` smallest keys of a template are a uniform
    sample without replacement. The per-template limit is applied before the
    shuffle (window group limit), so no template is gathered whole.
    """
    ev = A.active(events_table(spark, tables_dir)).where(F.col("template_id").isNotNull())
    key = F.xxhash64(F.lit(seed), F.col("source"), F.col("line_start"))
    w = Window.partitionBy("template_id").orderBy("_key", "source", "line_start")
    return (
        ev.withColumn("_key", key)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .select("template_id", "source", "line_start", "message", "stack_trace")
    )


def mine_syslog_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Templates of syslog messages, with records and distinct hosts per template."""
    recs = syslog_records(load(spark, tables_dir, "syslog_lines"))
    recs = recs.withColumn("masked", mask(F.col("message")))
    templates, mapping = mine(recs, "masked", ("source", "line_no"))
    hosts = (
        recs.select("masked", F.substring_index(F.col("system"), " ", 1).alias("host"))
        .join(mapping.select("masked", "template_id"), "masked")
        .groupBy("template_id").agg(F.countDistinct("host").alias("n_hosts"))
    )
    return templates.join(hosts, "template_id").select("template_id", "template", "size", "n_hosts")


def log_quality_report(spark: SparkSession, tables_dir: str, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per CI file: delivery and parsing health.

    ``late`` compares each line's first arrival with that of the file's next
    line: inside a chunk of line numbers by a window, across chunk borders
    through the small per-chunk table, so no file is sorted on one task.
    """
    from logweave.plans.analysis import parsed_events

    rows = load(spark, tables_dir, "ci_log_lines")
    raw_counts = rows.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    lines = distinct_lines(rows).withColumn("chunk", (F.col("line_no") / F.lit(chunk_lines)).cast("long"))
    chunk_first = lines.groupBy("source", "chunk").agg(F.min(F.struct("line_no", "received_at")).alias("first"))
    nxt = Window.partitionBy("source").orderBy("chunk")
    chunk_next = chunk_first.select(
        "source", "chunk", F.lead(F.col("first.received_at")).over(nxt).alias("next_chunk_arrival")
    )
    w = Window.partitionBy("source", "chunk").orderBy("line_no")
    with_next = lines.join(chunk_next, ["source", "chunk"]).withColumn(
        "next_arrival", F.coalesce(F.lead("received_at").over(w), F.col("next_chunk_arrival"))
    )
    late = (epoch_us(F.col("received_at")) - epoch_us(F.col("next_arrival"))) > F.lit(US_PER_HOUR)
    line_stats = with_next.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_blank(F.col("line")), 1)).alias("blank"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.count(F.when(late, 1)).alias("late"),
    )
    ev = parsed_events(rows)
    ev_stats = ev.groupBy("source").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("timestamp").isNull(), 1)).alias("bad_timestamps"),
        F.max("n_lines").alias("max_event_lines"),
        F.sum("n_lines").alias("event_lines"),
    )
    out = raw_counts.join(line_stats, "source").join(ev_stats, "source", "left")
    return out.select(
        "source", "rows", "lines",
        (F.col("rows") - F.col("lines")).alias("repeated"),
        (F.col("lines") - F.coalesce(F.col("event_lines"), F.lit(0))).alias("preamble"),
        F.coalesce(F.col("events"), F.lit(0)).alias("events"),
        F.coalesce(F.col("bad_timestamps"), F.lit(0)).alias("bad_timestamps"),
        "blank",
        F.coalesce(F.col("max_event_lines"), F.lit(0)).alias("max_event_lines"),
        "first_line", "last_line", "late",
    )
