"""Streaming ingestion of CI log lines into the events table.

Lines arrive in any order and may be hours late, so an event can grow, shrink
(a late header splits it) or change its rule outcome after it was first seen.
Each micro-batch (``foreachBatch``, idempotent per batch id):

1. De-duplicates its rows and keeps only lines not stored yet (anti-join with
   the line store), appending them under ``lines/batch_id=<id>``. A batch of
   repeats only ends here. Every
   folder of the store is split into buckets by a hash of the file, and a
   batch reads only the buckets of the files it touched, so its cost follows
   the files it changes, not the stored history.
2. For every file touched, finds the start of the region to rebuild: the
   event holding the earliest new line (line 0 when the new line precedes all
   events). Lines before it cannot change.
3. Re-assembles and re-rules only that tail of each touched file, writes the
   events under ``events/batch_id=<id>`` and a cover row ``(source, start)``.
4. Updates the running level counts by the difference between the region's
   old and new active events, appends one alert per newly seen fatal event,
   and emits the masked-message counts of every UTC hour that closed (its end
   plus two hours passed on the arrival clock).

The current table is the log of versions filtered by covers: an event row of
batch ``b`` is current unless a later batch covers its file from a line at or
before it. Re-running a batch id overwrites that batch's folders, so a restart
from the checkpoint neither loses nor duplicates rows.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.patterns import FATAL_LEVELS
from logweave.functions.timestamps import US_PER_HOUR
from logweave.operators.events import EVENT_SCHEMA
from logweave.operators.known_templates import KnownTemplates, newest_version
from logweave.plans.analysis import Settings, analyze_without_templates
from logweave.session import keep
from logweave.sources.lines import distinct_lines
from logweave.sources.tables import LINE_SCHEMA, read_folder
from logweave.streaming.batches import at_once, bucket_of, by_bucket, start, stored_before, write_buckets

EVENT_VERSION_SCHEMA = f"{EVENT_SCHEMA}, masked string, first_received_at timestamp, batch_id long, bucket int"
ALERT_SCHEMA = (
    "source string, line_start bigint, timestamp timestamp, level string, message string, "
    "first_received_at timestamp, batch_id long, bucket int"
)
SCHEMAS = {
    "lines": f"{LINE_SCHEMA}, batch_id long, bucket int",
    "covers": "source string, start bigint, batch_id long, bucket int",
    "events": EVENT_VERSION_SCHEMA,
    "alerts": ALERT_SCHEMA,
    "messages": "masked string, first_received_at timestamp, source string, line_start bigint, batch_id long, bucket int",
    "level_counts": "level string, count long, batch_id long",
    "progress": "clock long, closed_until long, batch_id long",
    "templates": "path string, version long, batch_id long",
    "hourly": "hour timestamp, masked string, count long, batch_id long",
}


class EventStore:
    """Folders of the streaming events table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, part: str, batch_id: int = None) -> str:
        base = f"{self.root}/{part}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def read(self, part: str, exclude: int = None, buckets=None) -> DataFrame:
        """All batches of one folder, but for batch ``exclude``, of the given buckets."""
        df = read_folder(self.spark, self.path(part), SCHEMAS[part])
        if exclude is not None:
            df = df.where(F.col("batch_id") != exclude)
        if buckets is not None:
            df = df.where(F.col("bucket").isin(list(buckets)))
        return df

    def written(self, part: str, batch_id: int) -> DataFrame:
        """What one batch stored."""
        return self.read(part).where(F.col("batch_id") == batch_id).drop("batch_id", "bucket")

    def alerts(self) -> DataFrame:
        return self.read("alerts")

    def versions(self) -> DataFrame:
        """Every event as each batch saw it."""
        return self.read("events")

    def view(self, exclude: int = None, buckets=None) -> DataFrame:
        """Current events: every row not covered by a later batch (of the given buckets)."""
        events = self.read("events", exclude, buckets)
        covers = self.read("covers", exclude, buckets)
        later = Window.partitionBy("source").orderBy(F.desc("batch_id")).rowsBetween(Window.unboundedPreceding, -1)
        bounds = covers.withColumn("later_start", F.min("start").over(later)).select("source", "batch_id", "later_start")
        current = events.join(bounds, ["source", "batch_id"], "left").where(
            F.col("later_start").isNull() | (F.col("line_start") < F.col("later_start"))
        )
        return current.drop("later_start", "batch_id", "bucket")


def _active_level_counts(events: DataFrame) -> DataFrame:
    return events.where(~F.col("ignored")).groupBy("level").agg(F.count(F.lit(1)).alias("count"))


def process_batch(store: EventStore, rules, rows: DataFrame, batch_id: int,
                  settings: Settings = Settings()) -> None:
    lines = distinct_lines(rows.select("source", "line_no", "line", "received_at"))
    lines = keep(lines.withColumn("bucket", bucket_of(F.col("source"))))
    stored = stored_before(store.read("lines", exclude=batch_id), lines)
    fresh = lines.join(stored, ["source", "line_no"], "left_anti")
    write_buckets(by_bucket(fresh, "line_no"), store.path("lines", batch_id))

    earliest = store.written("lines", batch_id).groupBy("source").agg(F.min("line_no").alias("first_new"))
    # At most one value per bucket: every later read is limited to these partitions.
    buckets = [r[0] for r in earliest.select(bucket_of(F.col("source"))).distinct().collect()]
    follow_up = _rebuild(store, rules, earliest, buckets, batch_id, settings) if buckets else []
    at_once(*follow_up, lambda: _emit_closed_hours(store, batch_id, rows))


def _rebuild(store: EventStore, rules, earliest: DataFrame, buckets, batch_id: int, settings: Settings) -> list:
    """Assemble the touched files again, each from the event that holds its earliest new line.

    Returns the steps that remain once the events are stored, in any order.
    """
    before = store.view(exclude=batch_id, buckets=buckets)
    owners = before.select("source", "line_start").join(earliest, "source") \
        .where(F.col("line_start") <= F.col("first_new")).groupBy("source").agg(F.max("line_start").alias("owner"))
    starts = keep(earliest.join(owners, "source", "left").select(
        "source", F.coalesce("owner", F.lit(0).cast("long")).alias("start")
    ))
    write_buckets(by_bucket(starts.withColumn("bucket", bucket_of(F.col("source")))), store.path("covers", batch_id))

    lowest = starts.agg(F.min("start")).first()[0]
    stored = store.read("lines", buckets=buckets).where(F.col("line_no") >= lowest)
    region = stored.join(starts, "source").where(F.col("line_no") >= F.col("start"))
    rebuilt = analyze_without_templates(region.select("source", "line_no", "line", "received_at"), rules, settings)
    arrivals = region.select("source", F.col("line_no").alias("line_start"), F.col("received_at").alias("first_received_at"))
    rebuilt = rebuilt.join(arrivals, ["source", "line_start"], "left")
    rebuilt = rebuilt.withColumn("bucket", bucket_of(F.col("source")))
    write_buckets(by_bucket(rebuilt, "line_start"), store.path("events", batch_id))
    rebuilt = store.written("events", batch_id)

    replaced = before.join(starts, "source").where(F.col("line_start") >= F.col("start"))
    return [
        lambda: _update_level_counts(store, batch_id, replaced, rebuilt),
        lambda: _append_alerts(store, batch_id, rebuilt, buckets),
        lambda: _append_new_messages(store, batch_id, rebuilt),
    ]


def _update_level_counts(store: EventStore, batch_id: int, replaced: DataFrame, rebuilt: DataFrame) -> None:
    previous = _latest_level_counts(store, exclude=batch_id)
    removed = _active_level_counts(replaced).withColumn("count", -F.col("count"))
    counts = previous.unionByName(removed).unionByName(_active_level_counts(rebuilt))
    snapshot = counts.groupBy("level").agg(F.sum("count").alias("count")).where(F.col("count") != 0)
    snapshot.coalesce(1).write.mode("overwrite").parquet(store.path("level_counts", batch_id))


def _latest_level_counts(store: EventStore, exclude: int = None) -> DataFrame:
    counts = store.read("level_counts", exclude)
    last = counts.agg(F.max("batch_id")).first()[0]
    return counts.where(F.col("batch_id") == F.lit(last)).select("level", "count")


def _append_alerts(store: EventStore, batch_id: int, rebuilt: DataFrame, buckets) -> None:
    fatal = rebuilt.where(~F.col("ignored") & F.col("level").isin(*FATAL_LEVELS))
    seen = store.read("alerts", batch_id, buckets)
    alerts = fatal.join(seen, ["source", "line_start"], "left_anti").select(
        "source", "line_start", "timestamp", "level", "message", "first_received_at"
    )
    alerts = alerts.withColumn("bucket", bucket_of(F.col("source")))
    write_buckets(by_bucket(alerts, "line_start"), store.path("alerts", batch_id))


def _append_new_messages(store: EventStore, batch_id: int, rebuilt: DataFrame) -> None:
    """Alert once per masked message never seen before, with its first event.

    The message store is bucketed by a hash of the text; a batch reads only
    the buckets of the texts it saw.
    """
    firsts = keep(rebuilt.groupBy("masked").agg(
        F.min(F.struct("first_received_at", "source", "line_start")).alias("f")
    ).select(
        "masked", F.col("f.first_received_at").alias("first_received_at"),
        F.col("f.source").alias("source"), F.col("f.line_start").alias("line_start"),
        bucket_of(F.col("masked")).alias("bucket"),
    ))
    buckets = [r.bucket for r in firsts.select("bucket").distinct().collect()]
    fresh = firsts.join(store.read("messages", batch_id, buckets), "masked", "left_anti")
    write_buckets(by_bucket(fresh), store.path("messages", batch_id))


def new_message_alerts(store: EventStore) -> DataFrame:
    """The alerts raised as new messages arrived, one per masked text."""
    return store.read("messages").drop("batch_id", "bucket")


CLOSE_AFTER_HOURS = 2


def _emit_closed_hours(store: EventStore, batch_id: int, rows: DataFrame,
                       close_after_hours: int = CLOSE_AFTER_HOURS) -> None:
    """Write the hourly masked-message counts of every hour closed by this batch.

    The arrival clock is the latest ``received_at`` seen so far. An hour closes
    once the clock passes its end plus ``close_after_hours``; its count takes
    the active events of that hour whose header arrived before the close, so
    later arrivals are dropped as too late. Each hour is emitted once.
    """
    seen = rows.agg(F.max(F.unix_micros("received_at"))).first()[0]
    last = store.read("progress", exclude=batch_id).orderBy(F.desc("batch_id")).first()
    clocks = [us for us in (seen, last and last.clock) if us is not None]
    if not clocks:
        return
    clock = max(clocks)
    closed_until = ((clock - close_after_hours * US_PER_HOUR) // US_PER_HOUR) * US_PER_HOUR
    progress = store.spark.range(1).select(
        F.lit(clock).cast("long").alias("clock"), F.lit(closed_until).cast("long").alias("closed_until")
    )
    progress.coalesce(1).write.mode("overwrite").parquet(store.path("progress", batch_id))
    if last and closed_until <= last.closed_until:
        return
    closing = store.view().where(~F.col("ignored") & (F.col("timestamp") < F.timestamp_micros(F.lit(closed_until))))
    if last:
        closing = closing.where(F.col("timestamp") >= F.timestamp_micros(F.lit(last.closed_until)))
    hour_us = F.floor(F.unix_micros("timestamp") / F.lit(US_PER_HOUR)) * F.lit(US_PER_HOUR)
    on_time = F.unix_micros("first_received_at") <= hour_us + F.lit((1 + close_after_hours) * US_PER_HOUR)
    counts = closing.where(on_time).groupBy(F.timestamp_micros(hour_us).alias("hour"), "masked").agg(
        F.count(F.lit(1)).alias("count")
    )
    counts.write.mode("overwrite").parquet(store.path("hourly", batch_id))


def _chosen_templates(store: EventStore, path: str) -> KnownTemplates:
    """The version that the store was started with, or now the newest one."""
    chosen = store.read("templates").first()
    if chosen is None:
        version = newest_version(store.spark, path)
        store.spark.createDataFrame([(path, version)], "path string, version long").coalesce(1).write.parquet(
            store.path("templates", 0)
        )
        return KnownTemplates(path, version)
    return KnownTemplates(chosen.path, chosen.version)


def start_ingest(lines_stream: DataFrame, rules, root: str, checkpoint: str,
                 settings: Settings = Settings(), available_now: bool = True, templates: str = None):
    """Start the ingestion query; returns ``(query, store)``.

    With ``templates``, a folder of stored templates, events are labelled with
    its newest version. The store keeps to that version when it is restarted.
    """
    store = EventStore(lines_stream.sparkSession, root)
    if templates:
        settings = replace(settings, templates=_chosen_templates(store, templates))

    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(EventStore(batch.sparkSession, root), rules, batch, batch_id, settings)

    return start(lines_stream, each, checkpoint, available_now), store


def level_counts(store: EventStore) -> DataFrame:
    """The latest running level counts."""
    return _latest_level_counts(store)


def fatal_alerts(store: EventStore) -> DataFrame:
    """Alerts for events that are fatal in the current table, once each."""
    current = store.view()
    fatal = current.where(~F.col("ignored") & F.col("level").isin(*FATAL_LEVELS))
    alerted = store.alerts().select("source", "line_start").distinct()
    lag = (F.unix_micros("first_received_at") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return fatal.join(alerted, ["source", "line_start"], "left_semi").select(
        "source", "line_start", "timestamp", "level", "message", "first_received_at", lag.alias("lag_seconds")
    )


def emitted_hourly_counts(store: EventStore) -> DataFrame:
    """The hourly counts emitted as hours closed, each hour once."""
    return store.read("hourly").drop("batch_id")
