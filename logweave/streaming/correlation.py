"""Streaming joins in time: fatal events with syslog records, incidents with events.

Either side may arrive first, by any margin. So each side has a query of its
own, which joins every new batch with what the other side has stored so far:
of two matching rows, the one stored later always meets the other. Nothing is
held in streaming state. A batch reads only the stored rows of the UTC days
that its own rows reach. Pairs found from both sides are listed once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.patterns import FATAL_LEVELS
from logweave.functions.text import host_of
from logweave.functions.timestamps import US_PER_DAY, US_PER_SECOND, epoch_us
from logweave.operators.bandjoin import interval_join
from logweave.plans.correlation import incident_event_rows
from logweave.session import keep
from logweave.sources.tables import read_folder
from logweave.streaming.batches import start
from logweave.streaming.events import ALERT_SCHEMA, EVENT_VERSION_SCHEMA, EventStore
from logweave.streaming.syslog import RECORD_SCHEMA, SyslogStore

PAIR_SCHEMA = "source string, line_start bigint, syslog_source string, line_no bigint, delay_seconds double"
INCIDENT_SCHEMA = "incident_id bigint, host string, before_s bigint, after_s bigint, at_us bigint"
WINDOW_SCHEMA = "incident_id bigint, source string, line_start bigint"


def on_days_reached(stored: DataFrame, rows: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Stored rows whose ``timestamp`` lies on a UTC day that some interval ``[lo, hi]`` of ``rows`` touches.

    Times are epoch microseconds. Neighbouring days become one range, which
    the Parquet scan compares with each file's statistics.
    """
    first, last = (F.floor(us / F.lit(US_PER_DAY)) for us in (lo, hi))
    touched = rows.where(lo <= hi).select(F.explode(F.sequence(first, last)).alias("day")).distinct()
    ranges = []
    for day in sorted(row.day for row in touched.collect()):
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] = day + 1
        else:
            ranges.append([day, day + 1])
    reached = F.lit(False)
    for begin, end in ranges:
        begin, end = (F.timestamp_micros(F.lit(day * US_PER_DAY)) for day in (begin, end))
        reached = reached | ((F.col("timestamp") >= begin) & (F.col("timestamp") < end))
    return stored.where(reached)


def _pairs(alerts: DataFrame, records: DataFrame, threshold_us: int) -> DataFrame:
    at = epoch_us(F.col("timestamp"))
    anchors = alerts.select(
        "source", "line_start", host_of(F.col("source")).alias("host"), at.alias("a_us"),
        (at - threshold_us).alias("lo"), (at + threshold_us).alias("hi"),
    )
    points = records.select(
        F.col("source").alias("syslog_source"), "line_no", host_of(F.col("source")).alias("host"), at.alias("r_us"),
    )
    return interval_join(anchors, points, ["host"], "lo", "hi", "r_us", threshold_us, strict=True).select(
        "source", "line_start", "syslog_source", "line_no",
        ((F.col("r_us") - F.col("a_us")) / F.lit(float(US_PER_SECOND))).alias("delay_seconds"),
    )


def start_pairs(events: EventStore, syslog: SyslogStore, root: str, checkpoint: str,
                threshold_s: int = 313, available_now: bool = True) -> list:
    """Pair fatal alerts with their host's syslog records strictly within the threshold.

    Follows the stores of both ingestion queries; returns one query a side.
    """
    spark = events.spark
    threshold_us = threshold_s * US_PER_SECOND
    at = epoch_us(F.col("timestamp"))

    def near(stored: DataFrame, batch: DataFrame) -> DataFrame:
        return on_days_reached(stored, batch, at - threshold_us, at + threshold_us)

    def new_alerts(batch: DataFrame, batch_id: int) -> None:
        batch = keep(batch)
        pairs = _pairs(batch, near(syslog.records(), batch), threshold_us)
        pairs.write.mode("overwrite").parquet(f"{root}/side=alerts/batch_id={batch_id}")

    def new_records(batch: DataFrame, batch_id: int) -> None:
        batch = keep(batch)
        pairs = _pairs(near(events.alerts(), batch), batch, threshold_us)
        pairs.write.mode("overwrite").parquet(f"{root}/side=records/batch_id={batch_id}")

    alerts = spark.readStream.schema(ALERT_SCHEMA).parquet(events.path("alerts"))
    records = spark.readStream.schema(RECORD_SCHEMA).parquet(syslog.path("records"))
    return [
        start(alerts, new_alerts, f"{checkpoint}/alerts", available_now),
        start(records, new_records, f"{checkpoint}/records", available_now),
    ]


def current_pairs(spark: SparkSession, root: str, current_events: DataFrame) -> DataFrame:
    """Pairs whose event is still fatal in the current events table, once each."""
    fatal = current_events.where(~F.col("ignored") & F.col("level").isin(*FATAL_LEVELS)).select("source", "line_start")
    return read_folder(spark, root, PAIR_SCHEMA).distinct().join(fatal, ["source", "line_start"], "left_semi")


def start_incident_windows(incidents: DataFrame, events: EventStore, root: str, checkpoint: str,
                           available_now: bool = True) -> list:
    """Find the events in each filed incident's window, however long it is.

    ``incidents`` is a stream of ``incident_id, host, before_s, after_s, at_us``.
    People file these reports, so every batch of events reads all of them.
    Returns one query a side.
    """
    spark = events.spark
    filed = f"{root}/incidents"

    def write(found: DataFrame, side: str, batch_id: int) -> None:
        found.select("incident_id", "source", "line_start").write.mode("overwrite").parquet(
            f"{root}/windows/side={side}/batch_id={batch_id}"
        )

    def new_incidents(batch: DataFrame, batch_id: int) -> None:
        batch = keep(batch)
        batch.write.mode("overwrite").parquet(f"{filed}/batch_id={batch_id}")
        lo, hi = (F.col("at_us") + seconds * US_PER_SECOND for seconds in (-F.col("before_s"), F.col("after_s")))
        write(incident_event_rows(on_days_reached(events.versions(), batch, lo, hi), batch), "incidents", batch_id)

    def new_events(batch: DataFrame, batch_id: int) -> None:
        write(incident_event_rows(batch, read_folder(spark, filed, INCIDENT_SCHEMA)), "events", batch_id)

    versions = spark.readStream.schema(EVENT_VERSION_SCHEMA).parquet(events.path("events"))
    return [
        start(incidents, new_incidents, f"{checkpoint}/incidents", available_now),
        start(versions, new_events, f"{checkpoint}/events", available_now),
    ]


def current_incident_windows(spark: SparkSession, root: str, current_events: DataFrame) -> DataFrame:
    """Incidents and the events in their windows, with the events' current fields."""
    found = read_folder(spark, f"{root}/windows", WINDOW_SCHEMA).distinct()
    return found.join(current_events, ["source", "line_start"]).select(
        "incident_id", "source", "line_start", "timestamp", "level", "ignored"
    )
