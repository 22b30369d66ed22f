"""Contiguous shards of near-equal byte size.

Documents are put in order of their id by range partitioning. Each partition
adds up the bytes of its own rows; the sums of the partitions before it, one
number per partition, turn these into positions in the whole corpus. Cutting
those positions at equal targets gives shards that are contiguous in id and
differ from the target by no more than one document.

All of it is DataFrame operations, and no row's text is moved unless the
caller asks for columns to be carried along.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.corpus import read_documents
from logweave.session import stable

SHARDS = 24
#: Bytes that a document needs beside its text, such as an id or a length field.
OVERHEAD = 8


def with_positions(rows: DataFrame, order: list[str], size: str) -> DataFrame:
    """Add ``before`` (sum of ``size`` over all earlier rows), ``row_no`` (from 0) and ``total``.

    The order is that of ``order``; rows equal in it follow each other in any
    order. The sorted rows are written to shared storage once, because the
    partition totals and the rows themselves must come from the same split.
    """
    by_part = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    placed = stable(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at"))
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(F.sum(size).alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    parts = parts.select(
        "_part",
        F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(Window.partitionBy()).alias("total"),
    )
    return (
        placed.withColumn("before", F.coalesce(F.sum(size).over(by_part), F.lit(0)))
        .withColumn("row_no", F.count(F.lit(1)).over(by_part))
        .join(F.broadcast(parts), "_part")  # one row per partition of the sort above
        .withColumn("before", F.col("before") + F.col("_bytes_before"))
        .withColumn("row_no", F.col("row_no") + F.col("_rows_before"))
        .drop("_part", "_at", "_bytes_before", "_rows_before")
    )


def assign_shards(docs: DataFrame, shards: int = SHARDS, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, text_crc32, shard (from 0), slot (from 0 in its shard).

    A null text has no bytes and the checksum of an empty text. Rows with a
    null id come first; rows that repeat an id are ordered by checksum and
    size. An empty table gives no rows; a document larger than a shard's
    target leaves the next shards empty. Other columns of ``docs``
    are dropped, unless named in ``carry``: then they come as fields of the
    column ``carried``, so their names cannot clash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id"),
        (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        *([F.struct(*carry).alias("carried")] if carry else []),
    )
    placed = with_positions(rows, ["doc_id", "text_crc32", "size"], "size")
    middle = F.col("before") + F.col("size") / 2
    placed = placed.withColumn(
        "shard", F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int")
    )
    firsts = placed.groupBy("shard").agg(F.min("row_no").alias("_first"))
    return (
        placed.join(F.broadcast(firsts), "shard")  # at most one row per shard
        .withColumn("slot", F.col("row_no") - F.col("_first"))
        .select("doc_id", "size", "text_crc32", "shard", "slot", *(["carried"] if carry else []))
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write whole documents as Parquet, one folder per shard, in slot order within each file."""
    placed = assign_shards(docs, shards, carry=tuple(docs.columns))
    (
        placed.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .select("shard", "slot", "carried")
        .write.partitionBy("shard")
        .parquet(path)
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard, slot, size and checksum of every document, for 24 shards of near-equal size."""
    placed = assign_shards(read_documents(spark, tables_dir))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
