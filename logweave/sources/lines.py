"""Line sources: collector rows and raw text files.

Collector rows may repeat (a block of lines delivered again later); a
``(source, line_no)`` pair always carries the same text, so a line is kept once
with its earliest arrival. Raw files are scanned split-parallel and numbered
without ever placing a whole file on one task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.session import keep

TEXT_SCHEMA = "value string"


def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per ``(source, line_no)``: its text and earliest ``received_at``.

    A hash aggregate on the line key with map-side partial aggregation, so
    repeated deliveries collapse before the shuffle; the key is unique per
    line, so even the largest file spreads over all partitions. Should two
    deliveries of a line ever disagree, the earliest one (then the smaller
    text) wins, so the result never depends on row order.
    """
    if "received_at" in rows.columns:
        first = F.min(F.struct("received_at", "line"))
        return rows.groupBy("source", "line_no").agg(first.alias("_f")).select(
            "source", "line_no", F.col("_f.line").alias("line"), F.col("_f.received_at").alias("received_at")
        )
    return rows.groupBy("source", "line_no").agg(F.min("line").alias("line"))


COMPRESSION_SUFFIX = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"


def read_log_files(spark: SparkSession, root: str, strip_compression: bool = False) -> DataFrame:
    """Scan every text file under ``root`` (plain or compressed) into lines.

    Output ``source, line_no, line``, where ``source`` is the file's path
    relative to ``root``, as written; with ``strip_compression`` it loses a
    compression suffix, which needs names that stay distinct without it. LF, CRLF and a lone CR end a line; a final line end
    adds no line; blank lines count; a leading BOM is kept. Undecodable bytes
    become U+FFFD. Line numbers run from 1 per file.

    The scan is split-parallel: every split numbers its lines locally with
    ``monotonically_increasing_id`` (consecutive within a partition), and a
    small table of per-split line counts, prefix-summed per file, gives each
    split its offset.
    """
    scan = (
        spark.read.schema(TEXT_SCHEMA)
        .option("recursiveFileLookup", "true")
        .text(root)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("_mid"),
            F.make_valid_utf8("value").alias("line"),
        )
    )
    # The two branches below must see identical ids, so the numbered scan is
    # kept; a recomputation after a lost executor reads the same splits in the
    # same order and reproduces the same ids.
    scan = keep(scan)
    splits = scan.groupBy("file", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("_mid").alias("first_mid")
    )
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    numbered = scan.join(splits.select("file", "block", "offset", "first_mid"), ["file", "block"])
    prefix = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("file"), "^.*?" + _quote(prefix.split("://")[-1].lstrip("/")), "")
    if strip_compression:
        rel = F.regexp_replace(rel, COMPRESSION_SUFFIX, "")
    return numbered.select(
        rel.alias("source"),
        (F.col("offset") + F.col("_mid") - F.col("first_mid") + 1).alias("line_no"),
        F.col("line"),
    )


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
