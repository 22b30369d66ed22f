"""Current results derived from the streaming stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.timestamps import US_PER_HOUR, epoch_us, utc_hour
from logweave.plans.correlation import fatal_pairs, incident_event_rows
from logweave.functions.text import host_of
from logweave.streaming.events import EventStore

CLOSE_AFTER_HOURS = 2


def message_hourly_counts(store: EventStore, close_after_hours: int = CLOSE_AFTER_HOURS) -> DataFrame:
    """Active events per masked message and UTC hour.

    An event counts toward its hour only if its header first arrived no later
    than the hour's end plus ``close_after_hours``; later arrivals come after
    the hour was closed and emitted.
    """
    ev = store.view().where(~F.col("ignored") & F.col("timestamp").isNotNull())
    hour = utc_hour(F.col("timestamp"))
    closes = epoch_us(hour) + F.lit((1 + close_after_hours) * US_PER_HOUR)
    on_time = epoch_us(F.col("first_received_at")) <= closes
    return ev.where(on_time).groupBy(hour.alias("hour"), "masked").agg(F.count(F.lit(1)).alias("count"))


def new_message_alerts(store: EventStore) -> DataFrame:
    """One alert per distinct masked message: its first arrival and event."""
    ev = store.view()
    first = F.min(F.struct("first_received_at", "source", "line_start"))
    return ev.groupBy("masked").agg(first.alias("f"), F.count(F.lit(1)).alias("events")).select(
        "masked", F.col("f.first_received_at").alias("first_received_at"),
        F.col("f.source").alias("source"), F.col("f.line_start").alias("line_start"), "events",
    )


def syslog_correlation(store: EventStore, records: DataFrame, threshold_s: float = 313) -> DataFrame:
    """Pairs of current fatal events and stored syslog records within the threshold."""
    recs = records.select(
        F.col("source").alias("syslog_source"), "line_no", "raw", "system",
        host_of(F.col("source")).alias("host"), epoch_us(F.col("timestamp")).alias("r_us"),
    )
    pairs = fatal_pairs(store.view(), recs, threshold_s)
    return pairs.select(
        "source", "line_start", "syslog_source", "line_no",
        (F.col("delay_us") / F.lit(1_000_000.0)).alias("delay_seconds"),
    )


def incident_windows(store: EventStore, incidents: DataFrame) -> DataFrame:
    """Current events inside each filed incident's window."""
    rows = incident_event_rows(store.view(), incidents)
    return rows.select("incident_id", "source", "line_start", "timestamp", "level", "ignored")


__all__ = ["message_hourly_counts", "new_message_alerts", "syslog_correlation", "incident_windows"]
