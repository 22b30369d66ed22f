"""What the streaming jobs share: storage buckets and the start of a query."""

from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.session import releasing

BUCKETS = 64
#: Line numbers of a file that are written together; longer files are dealt to several tasks.
RANGE_LINES = 1 << 17


def bucket_of(key: Column) -> Column:
    """Storage bucket of a file or text; a batch reads only the buckets it touches."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def by_bucket(rows: DataFrame, line: str = None) -> DataFrame:
    """Rows of one bucket together, so that a batch adds few files to each bucket's folder.

    With ``line``, a column of line numbers, a large bucket is dealt out by ranges of lines.
    """
    ranges = [F.floor(F.col(line) / F.lit(RANGE_LINES))] if line else []
    return rows.repartition("bucket", *ranges)


def write_buckets(rows: DataFrame, path: str) -> None:
    """Replace what the batch's folder ``path`` holds, with one folder per bucket."""
    rows.write.mode("overwrite").partitionBy("bucket").parquet(path)


def stored_before(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Stored lines that may repeat one of ``rows``: same buckets, same range of line numbers."""
    reach = rows.agg(F.collect_set("bucket").alias("buckets"), F.min("line_no").alias("lo"), F.max("line_no").alias("hi")).first()
    return stored.where(F.col("bucket").isin(reach.buckets) & F.col("line_no").between(F.lit(reach.lo), F.lit(reach.hi)))


def at_once(*steps) -> None:
    """Run steps that do not read each other's output side by side; small batches leave most cores idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for running in [pool.submit(copy_context().run, step) for step in steps]:
            running.result()


#: Lets what a batch keeps have as many partitions as its size needs, not one per shuffle partition.
FITTED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def start(stream: DataFrame, process, checkpoint: str, available_now: bool):
    """Call ``process(batch, batch_id)`` for every micro-batch and release what it kept.

    A query has a session of its own, ``batch.sparkSession``, which is set up for
    small batches here. Stores that a batch reads should be read in that session.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set(FITTED_PARTITIONS, "true")
        with releasing():
            process(batch, batch_id)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return writer.trigger(**trigger).start()
