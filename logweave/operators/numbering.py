"""Dense global numbering of a DataFrame in a given order, without one task.

``Window.orderBy`` with no partition moves every row to a single task. Here
the rows are range-partitioned and sorted instead; each partition counts its
rows, a prefix sum over the (tiny, one row per partition) count table gives
each partition its offset, and a row's number is its partition's offset plus
its position inside the partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import stable


def number_rows(df: DataFrame, order_cols, name: str = "row_no") -> DataFrame:
    """Add ``name`` = 1..n following ``order_cols`` (ascending, unique).

    The rows are sorted by range partitions and written to shared storage once.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ordered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # Numbers must agree between the count pass and the final pass, so the
    # sorted rows are materialized once in reliable storage.
    ordered = stable(ordered)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        ordered.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
        .withColumn(name, F.col("_off") + F.col("_mid") - F.col("_first") + 1)
        .drop("_pid", "_mid", "_off", "_first")
    )
