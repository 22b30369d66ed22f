"""Alerts for log files that stopped arriving, so that a dead host is not taken for a quiet one.

Time passes with the arrival of any file's rows. Each micro-batch keeps, per
file, when its last row arrived (one row per file, however long the history),
alerts once for every file that is silent by now, and notes when a silent file
came back. A batch that runs again overwrites its own folders.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.session import keep
from logweave.sources.tables import read_folder
from logweave.streaming.batches import start

SILENCE_HOURS = 6
SCHEMAS = {
    "last": "source string, received_at timestamp, batch_id long",
    "alerts": "source string, silent_from timestamp, batch_id long",
    "resumed": "source string, silent_from timestamp, resumed_at timestamp, batch_id long",
}


class SilenceStore:
    """Folders below ``root`` with the last arrivals, the alerts, and the silences that ended."""

    def __init__(self, spark: SparkSession, root: str, hours: float = SILENCE_HOURS):
        self.spark, self.root, self.most_us = spark, root.rstrip("/"), int(hours * 3_600_000_000)

    def read(self, part: str, before: int = None) -> DataFrame:
        found = read_folder(self.spark, f"{self.root}/{part}", SCHEMAS[part])
        return found if before is None else found.where(F.col("batch_id") < before)

    def write(self, part: str, batch_id: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{part}/batch_id={batch_id}")

    def last_arrivals(self, before: int = None) -> DataFrame:
        found = self.read("last", before)
        newest = found.agg(F.max("batch_id")).first()[0]
        return found.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")

    def is_silence(self, since, until):
        return F.unix_micros(until) - F.unix_micros(since) > self.most_us

    def silent_now(self, last: DataFrame) -> DataFrame:
        clock = last.agg(F.max("received_at")).first()[0]
        silent = last.where(self.is_silence(F.col("received_at"), F.lit(clock).cast("timestamp")))
        return silent.select("source", F.col("received_at").alias("silent_from"))

    def silences(self) -> DataFrame:
        """source, silent_from and resumed_at of every silence, null while it lasts."""
        lasting = self.silent_now(self.last_arrivals()).withColumn("resumed_at", F.lit(None).cast("timestamp"))
        return self.read("resumed").drop("batch_id").unionByName(lasting)

    def alerts(self) -> DataFrame:
        """Every alert that was raised, in the batch that raised it."""
        return self.read("alerts")


def process_batch(store: SilenceStore, rows: DataFrame, batch_id: int) -> None:
    # Rows of one delivery share their moment, and of a long stretch only the gaps matter.
    arrived = rows.select("source", "received_at").distinct().union(store.last_arrivals(before=batch_id))
    earlier = F.lag("received_at").over(Window.partitionBy("source").orderBy("received_at")).alias("silent_from")
    arrived = keep(arrived.select("source", "received_at", earlier))
    last = keep(arrived.groupBy("source").agg(F.max("received_at").alias("received_at")))
    ended = keep(arrived.where(store.is_silence(F.col("silent_from"), F.col("received_at"))).select(
        "source", "silent_from", F.col("received_at").alias("resumed_at")
    ))
    silent = ended.select("source", "silent_from").union(store.silent_now(last))
    store.write("alerts", batch_id, silent.join(store.read("alerts", batch_id), ["source", "silent_from"], "left_anti"))
    store.write("resumed", batch_id, ended)
    store.write("last", batch_id, last)


def start_watch(arrivals: DataFrame, root: str, checkpoint: str, hours: float = SILENCE_HOURS, available_now: bool = True):
    """Watch a stream of rows (source, received_at); returns ``(query, store)``.

    Rows of a file must arrive in order. Files of several tables can be watched
    as one union; if one table runs ahead, an alert can prove premature, and
    ``silences`` then leaves it out.
    """
    store = SilenceStore(arrivals.sparkSession, root, hours)
    return start(arrivals, lambda batch, batch_id: process_batch(store, batch, batch_id), checkpoint, available_now), store
