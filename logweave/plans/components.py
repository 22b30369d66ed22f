"""Incidents as connected groups of fatal events and syslog records.

Nodes are fatal CI events with a timestamp and syslog records; an edge joins
two nodes of the same host less than ``gap`` apart, except record-record
pairs. Because records only link to events, the events of one component are
a contiguous run in time order on their host: two consecutive events (times
``t1 <= t2``) are connected exactly when ``t2 - t1 < gap`` or some record of
the host lies strictly inside ``(t2 - gap, t1 + gap)``; any path between
earlier and later events implies one of these two. So connectivity reduces to
sessionization over each host's fatal events:

1. Consecutive pairs come from a window per ``(host, day)``; the first event
   of a day is paired with the last event of the host's previous day through
   a small per-day table, so no host is sorted on one task.
2. Record bridges are found with a band join of the pair intervals against
   the records (bucketed, never a cross join).
3. A run starts where a pair is not connected; each event's run head is the
   latest start at or before it, carried across days by a running maximum over
   the per-day table.
4. Records with an edge join the run of any event they touch (all such
   events share one run), found with the same band join.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.text import host_of
from logweave.functions.timestamps import US_PER_DAY, epoch_us
from logweave.operators import analytics as A
from logweave.operators.bandjoin import interval_join
from logweave.plans.analysis import load, ruled_events
from logweave.session import stable
from logweave.sources.syslog import syslog_records

GAP_S = 313


def components(fatal_events: DataFrame, records: DataFrame, gap_s: float = GAP_S) -> DataFrame:
    """Component of every fatal event and of every record with an edge.

    ``fatal_events``: ``source, line_start, timestamp``; ``records``: ``source,
    line_no, timestamp``. Output: ``kind, source, line, component_kind,
    component_source, component_line, size``.
    """
    gap = int(round(gap_s * 1_000_000))
    ev = fatal_events.where(F.col("timestamp").isNotNull()).select(
        F.col("source"), F.col("line_start").alias("line"),
        host_of(F.col("source")).alias("host"), epoch_us(F.col("timestamp")).alias("t"),
    ).withColumn("day", F.floor(F.col("t") / F.lit(US_PER_DAY)))
    node = F.struct("t", "source", "line")
    in_day = Window.partitionBy("host", "day").orderBy("t", "source", "line")

    days = ev.groupBy("host", "day").agg(F.min(node).alias("first"), F.max(node).alias("last"))
    days = days.withColumn("prev_last", F.lag("last").over(Window.partitionBy("host").orderBy("day")))
    ev = ev.withColumn("prev", F.lag(node).over(in_day)).join(
        days.select("host", "day", "prev_last"), ["host", "day"]
    ).withColumn("prev", F.coalesce(F.col("prev"), F.col("prev_last"))).drop("prev_last")

    recs = records.where(F.col("timestamp").isNotNull()).select(
        F.col("source").alias("r_source"), F.col("line_no").alias("r_line"),
        host_of(F.col("source")).alias("host"), epoch_us(F.col("timestamp")).alias("r_t"),
    )
    pairs = ev.where(F.col("prev").isNotNull() & (F.col("t") - F.col("prev.t") >= gap)).select(
        "host", "source", "line", (F.col("t") - gap).alias("lo"), (F.col("prev.t") + gap).alias("hi"),
    )
    bridged = interval_join(pairs, recs, ["host"], "lo", "hi", "r_t", gap, strict=True).select(
        "source", "line"
    ).distinct().withColumn("bridged", F.lit(True))
    ev = ev.join(bridged, ["source", "line"], "left")
    connected = F.col("prev").isNotNull() & ((F.col("t") - F.col("prev.t") < gap) | F.coalesce(F.col("bridged"), F.lit(False)))
    ev = ev.withColumn("start", F.when(~connected, node))

    upto = in_day.rowsBetween(Window.unboundedPreceding, 0)
    day_heads = ev.groupBy("host", "day").agg(F.max("start").alias("day_head"))
    before = Window.partitionBy("host").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carry = day_heads.withColumn("carried", F.max("day_head").over(before)).select("host", "day", "carried")
    ev = ev.withColumn("own", F.max("start").over(upto)).join(carry, ["host", "day"]).withColumn(
        "head", F.coalesce(F.col("own"), F.col("carried"))
    )
    ev_nodes = ev.select("host", "source", "line", "t", F.col("head.source").alias("h_source"),
                         F.col("head.line").alias("h_line"))

    touch = ev_nodes.select(
        "host", "h_source", "h_line", (F.col("t") - gap).alias("lo"), (F.col("t") + gap).alias("hi")
    )
    rec_nodes = (
        interval_join(touch, recs, ["host"], "lo", "hi", "r_t", gap, strict=True)
        .groupBy("r_source", "r_line")
        .agg(F.min(F.struct("h_source", "h_line")).alias("h"))
        .select(F.col("r_source").alias("source"), F.col("r_line").alias("line"),
                F.col("h.h_source").alias("h_source"), F.col("h.h_line").alias("h_line"))
    )

    members = ev_nodes.select(F.lit("event").alias("kind"), "source", "line", "h_source", "h_line").unionByName(
        rec_nodes.select(F.lit("syslog").alias("kind"), "source", "line", "h_source", "h_line")
    )
    summary = members.groupBy("h_source", "h_line").agg(
        F.count(F.lit(1)).alias("size"),
        F.min(F.when(F.col("kind") == "event", F.struct("source", "line"))).alias("smallest"),
    )
    return members.join(summary, ["h_source", "h_line"]).select(
        "kind", "source", "line",
        F.lit("event").alias("component_kind"),
        F.col("smallest.source").alias("component_source"),
        F.col("smallest.line").alias("component_line"),
        "size",
    )


def incident_components(spark: SparkSession, tables_dir: str, gap_s: float = GAP_S) -> DataFrame:
    """Connected groups of fatal CI events and syslog records within ``gap_s``."""
    # The fatal events feed several branches of the plan; materialize them once.
    fatal = stable(A.fatal(ruled_events(spark, tables_dir)).select("source", "line_start", "timestamp"))
    recs = syslog_records(load(spark, tables_dir, "syslog_lines")).select("source", "line_no", "timestamp")
    return components(fatal, recs, gap_s)
