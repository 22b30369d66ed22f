"""Streaming ingestion of syslog lines into records and a quarantine.

Each micro-batch (``foreachBatch``, idempotent per batch id) collapses its own
repeats to the earliest delivery, drops lines already stored by an earlier
batch, and appends records and rejects under ``batch_id=<id>`` folders. A
repeat may come at any later time: the keys of all stored lines are consulted,
pruned to the batch's file buckets and range of line numbers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import keep
from logweave.sources.lines import distinct_lines
from logweave.sources.syslog import parse_syslog, quarantine_syslog
from logweave.sources.tables import read_folder
from logweave.streaming.batches import bucket_of, by_bucket, start, stored_before, write_buckets

RECORD_SCHEMA = (
    "source string, line_no bigint, timestamp timestamp, system string, message string, raw string, "
    "received_at timestamp, batch_id long"
)
SEEN_SCHEMA = "source string, line_no bigint, batch_id long, bucket int"
REJECT_SCHEMA = "source string, line_no bigint, line string, reason string, batch_id long"


class SyslogStore:
    """Folders of the streamed syslog tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, part: str, batch_id: int = None) -> str:
        base = f"{self.root}/{part}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def records(self) -> DataFrame:
        return read_folder(self.spark, self.path("records"), RECORD_SCHEMA).drop("batch_id")

    def quarantine(self) -> DataFrame:
        return read_folder(self.spark, self.path("quarantine"), REJECT_SCHEMA).drop("batch_id")


def process_batch(store: SyslogStore, rows: DataFrame, batch_id: int) -> None:
    lines = distinct_lines(rows.select("source", "line_no", "line", "received_at"))
    lines = keep(lines.withColumn("bucket", bucket_of(F.col("source"))))
    seen = read_folder(store.spark, store.path("seen"), SEEN_SCHEMA).where(F.col("batch_id") != batch_id)
    fresh = lines.join(stored_before(seen, lines), ["source", "line_no"], "left_anti")
    fresh = keep(by_bucket(fresh, "line_no"))
    write_buckets(fresh.select("source", "line_no", "bucket"), store.path("seen", batch_id))
    fresh = fresh.drop("bucket")
    parse_syslog(fresh).write.mode("overwrite").parquet(store.path("records", batch_id))
    quarantine_syslog(fresh).write.mode("overwrite").parquet(store.path("quarantine", batch_id))


def start_ingest(lines_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Start the syslog ingestion query; returns ``(query, store)``."""
    store = SyslogStore(lines_stream.sparkSession, root)

    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(SyslogStore(batch.sparkSession, root), batch, batch_id)

    return start(lines_stream, each, checkpoint, available_now), store
