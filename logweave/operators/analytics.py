"""Filters, counts and rankings over the events table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.patterns import FATAL_LEVELS
from logweave.functions.timestamps import epoch_us, parse_moment


def active(events: DataFrame) -> DataFrame:
    """Events the ruleset did not mark ignored."""
    return events.where(~F.col("ignored"))


def fatal(events: DataFrame) -> DataFrame:
    """Active events whose final level is SEVERE, FATAL or ERROR."""
    return active(events).where(F.col("level").isin(*FATAL_LEVELS))


def moment(text: str) -> Column:
    """A literal moment, read like operator-typed text."""
    return parse_moment(F.lit(text))


def in_window(events: DataFrame, center: str, before_s: float, after_s: float) -> DataFrame:
    """Events with ``center - before <= timestamp <= center + after`` (ignored kept).

    Null timestamps never qualify. The bounds are constants, so the filter is
    a simple range predicate on the timestamp column.
    """
    c = epoch_us(moment(center))
    lo = c - F.lit(int(round(before_s * 1_000_000)))
    hi = c + F.lit(int(round(after_s * 1_000_000)))
    t = epoch_us(F.col("timestamp"))
    return events.where(t.isNotNull() & (t >= lo) & (t <= hi))


def level_counts(events: DataFrame) -> DataFrame:
    """Active events per final level."""
    return active(events).groupBy("level").agg(F.count(F.lit(1)).alias("count"))


def template_stats(events: DataFrame) -> DataFrame:
    """Per template: active count, template text and the first active event's message."""
    first = F.min(F.struct("source", "line_start", "message"))
    return (
        active(events)
        .where(F.col("template_id").isNotNull())
        .groupBy("template_id")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.any_value("template").alias("template"),
            first.alias("_first"),
        )
        .select(
            "template_id", "count", "template",
            F.col("_first.message").alias("example"),
            F.col("_first.source").alias("first_source"),
            F.col("_first.line_start").alias("first_line_start"),
        )
    )


def top_templates(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent templates among active events, ranked from 1.

    Ties go to the template whose first active event comes earlier. A top-k
    (``TakeOrderedAndProject``) keeps only ``n`` rows per partition.
    """
    stats = template_stats(events)
    head = stats.orderBy(F.desc("count"), "first_source", "first_line_start").limit(n)
    w = Window.orderBy(F.desc("count"), "first_source", "first_line_start")
    return head.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "template_id", "count", "template", "example", "first_source", "first_line_start",
    )


def top_per_group(stats: DataFrame, group_cols, n: int, order) -> DataFrame:
    """Top ``n`` rows per group by ``order``, with ``rank`` from 1."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return stats.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
