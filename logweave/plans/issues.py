"""Problems behind the events: root causes, priorities, and each controller's day."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.patterns import FATAL_LEVELS, JVM_FLAGS, THROWABLE_PATTERN
from logweave.functions.text import host_of, strip
from logweave.functions.timestamps import utc_day
from logweave.operators import analytics as A
from logweave.operators.numbering import number_rows
from logweave.plans.analysis import events_table, load, ruled_events
from logweave.plans.correlation import _incidents, incident_event_rows
from logweave.plans.parsing import normalize_timestamps, read_syslog, store_events
from logweave.session import keep, work_dir
from logweave.sinks.events_table import read_events_table

CAUSE = "Caused by:"


def is_fatal() -> Column:
    return F.col("level").isin(*FATAL_LEVELS)


def is_warning() -> Column:
    return F.col("level").eqNullSafe("WARNING")


def root_causes(events: DataFrame) -> DataFrame:
    """Events with a stack trace, with the type and the place of its last cause.

    Without a cause, the trace's first line counts. The place is the first
    frame below, without its line number, or ''.
    """
    lines = F.transform(F.split("stack_trace", "\n"), strip)
    causes = F.transform(F.col("lines"), lambda line, i: F.when(line.startswith(CAUSE), i + 1))
    cause = F.regexp_replace(F.col("below")[0], f"{JVM_FLAGS}^{CAUSE}\\s*", "")
    frames = F.filter("below", lambda line, i: (i > 0) & line.startswith("at "))
    return (
        events.where("stack_trace is not null")
        .withColumn("lines", lines)
        .withColumn("below", F.slice("lines", F.coalesce(F.array_max(causes), F.lit(1)), F.size("lines")))
        .withColumn("throwable", F.regexp_extract(cause, THROWABLE_PATTERN, 1))
        .withColumn("location", F.coalesce(F.substring_index(F.substr(F.get(frames, F.lit(0)), F.lit(4)), "(", 1), F.lit("")))
        .where("throwable <> ''")
        .drop("lines", "below")
    )


def root_cause_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active events per root cause, so that one fault shows once however its messages differ."""
    caused = root_causes(A.active(ruled_events(spark, tables_dir)))
    return caused.groupBy("throwable", "location").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_fatal()).alias("fatal"),
        F.countDistinct("source").alias("sources"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        F.min_by("stack_trace", F.struct("source", "line_start")).alias("example"),
    )


def issue_priorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Templates of warnings and fatal events, the fatal ones and those in most incidents first.

    Reports for one host and moment count as one incident.
    """
    events = keep(A.active(events_table(spark, tables_dir)).where(is_fatal() | is_warning()).select(
        "source", "timestamp", "level", "template_id", "template"))
    issues = events.groupBy("template_id").agg(
        F.any_value("template").alias("template"),
        F.count_if(is_fatal()).alias("fatal"),
        F.count_if(is_warning()).alias("warnings"),
        F.countDistinct(host_of(F.col("source"))).alias("hosts"),
        F.max("timestamp").alias("last_at"),
    )
    moments = _incidents(spark, tables_dir).withColumn("incident_id", F.struct("host", "at_us"))
    involved = incident_event_rows(events, moments).groupBy("template_id").agg(F.countDistinct("incident_id").alias("incidents"))
    counted = issues.join(involved, "template_id", "left").fillna(0, ["incidents"])
    order = [F.col("fatal") == 0, -F.col("incidents"), -(F.col("fatal") + F.col("warnings")), F.col("template_id")]
    return number_rows(counted, order, "priority").select(
        "priority", "template_id", "template", "fatal", "warnings", "hosts", "incidents", "last_at"
    )


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Per host and UTC day: events, ignored ones, warnings, fatal ones and their most frequent template."""
    fatal = is_fatal() & ~F.col("ignored")
    per_template = events.where("timestamp is not null").groupBy(
        host_of(F.col("source")).alias("host"), utc_day(F.col("timestamp")).alias("day"), "template_id"
    ).agg(
        F.any_value("template").alias("template"),
        F.count(F.lit(1)).alias("events"),
        F.count_if("ignored").alias("ignored"),
        F.count_if(is_warning() & ~F.col("ignored")).alias("warnings"),
        F.count_if(fatal).alias("fatal"),
    )
    most = F.when(F.col("fatal") > 0, F.struct("fatal", -F.col("template_id")))
    return per_template.groupBy("host", "day").agg(
        *[F.sum(c).alias(c) for c in ("events", "ignored", "warnings", "fatal")],
        F.max_by("template", most).alias("top_fatal"),
    )


def controller_daily_report(spark: SparkSession, tables_dir: str, since: datetime = None, until: datetime = None,
                            events_path: str = None) -> DataFrame:
    """Each CI controller's days: events, warnings, fatal events, main fault, syslog records and incidents.

    Reads the events stored in ``events_path``, of which only the days from
    ``since`` to ``until``. Without a path, the logs are analyzed and stored first.
    """
    if events_path is None:
        events_path = work_dir(spark, "events")
        store_events(spark, tables_dir, events_path)
    in_span = F.lit(True)
    if since is not None:
        in_span &= F.col("at") >= F.lit(since)
    if until is not None:
        in_span &= F.col("at") <= F.lit(until)
    host_and_day = [F.col("host"), utc_day(F.col("at")).alias("day")]
    records = read_syslog(spark, tables_dir).select(host_of(F.col("source")).alias("host"), F.col("timestamp").alias("at"))
    incidents = load(spark, tables_dir, "incident_reports").select("incident_id", "host")
    incidents = incidents.join(normalize_timestamps(spark, tables_dir), "incident_id").where("at is not null")
    counted = (
        daily_event_counts(read_events_table(spark, events_path, since, until))
        .unionByName(records.where(in_span).groupBy(*host_and_day).agg(F.count(F.lit(1)).alias("syslog_records")), True)
        .unionByName(incidents.where(in_span).groupBy(*host_and_day).agg(F.countDistinct("incident_id").alias("incidents")), True)
    )
    counts = ["events", "ignored", "warnings", "fatal", "syslog_records", "incidents"]
    hosts = load(spark, tables_dir, "ci_log_lines").select(host_of(F.col("source")).alias("host")).distinct()
    return (
        counted.groupBy("host", "day")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], F.max("top_fatal").alias("top_fatal"))
        .join(hosts, "host", "left_semi")
        .select("host", "day", *counts[:4], "top_fatal", *counts[4:])
    )
