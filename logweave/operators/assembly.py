"""Assemble numbered lines into multi-line events.

An event is a header line plus every following non-header line of its file,
up to the next header or the end of the file. Lines before a file's first
header belong to no event. Grouping is by position only.

Plan (one shuffle of the line data):

1. Every line gets ``chunk = line_no div chunk_lines``. A tiny aggregate per
   ``(source, chunk)`` gives the chunk's last header; a running maximum over
   the chunk table gives the last header in any *earlier* chunk (a trace may
   span whole chunks, so it must be a running maximum).
2. A window partitioned by ``(source, chunk)`` and ordered by ``line_no``
   takes the running maximum header line, falling back to the carried header.
   A hot file is spread over its chunks, never sent to one task.
3. Lines are grouped by ``(source, chunk, line_start)``: the grouping keys
   include the window's partition keys, so this reuses its partitioning and
   does not shuffle. Fragments that cannot continue past their chunk (their
   header is not the chunk's last) are complete. Only the rest, at most one
   per chunk plus continuation pieces, are shuffled again and merged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.patterns import HEADER_PATTERN, NON_BLANK_PATTERN
from logweave.operators.headers import is_header
from logweave.session import keep

DEFAULT_CHUNK_LINES = 1 << 17


def _line_structs(lines_col: str) -> Column:
    return F.array_sort(F.col(lines_col))


def assemble_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES,
                   pattern: str = HEADER_PATTERN) -> DataFrame:
    """Group lines into events.

    Input: ``source, line_no, line`` and optionally ``received_at``; repeated
    deliveries of a line are collapsed here (the earliest delivery wins, then
    the smaller text). Output: one row per event with ``source, line_start,
    line_end, n_lines`` and ``lines``, the event's lines as a ``line_no``-sorted
    array of ``struct(line_no, line)``.

    Raw rows are shuffled and sorted once, by ``(source, chunk)``. In that
    order one window pass picks each line's first delivery, the running last
    header and the chunk's last header; the fragments ``(source, chunk,
    header)`` are then aggregated in place. A fragment whose header is not the
    chunk's last is a complete event. The rest (at most one tail per chunk)
    and the headerless head of each chunk, which continues the last header of
    an earlier chunk, are merged by a second, small aggregation. Fragments are
    persisted (memory, then disk) because both branches read them.
    """
    chunk = (F.col("line_no") / F.lit(chunk_lines)).cast("long")
    arrival = [F.col("received_at")] if "received_at" in lines.columns else []
    spread = lines.withColumn("chunk", chunk).repartition("source", "chunk")
    delivery = Window.partitionBy("source", "chunk", "line_no").orderBy(*arrival, F.col("line"))
    firsts = spread.withColumn("_delivery", F.row_number().over(delivery)).where(F.col("_delivery") == 1)
    head = F.when(is_header(F.col("line"), pattern), F.col("line_no"))
    in_chunk = Window.partitionBy("source", "chunk").orderBy("line_no")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    whole = in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = (
        firsts.select("source", "chunk", "line_no", "line", head.alias("head"))
        .withColumn("own_head", F.max("head").over(upto))
        .withColumn("last_head", F.max("head").over(whole))
    )
    fragments = keep(
        marked.groupBy("source", "chunk", "own_head")
        .agg(
            F.max("line_no").alias("line_end"),
            F.count(F.lit(1)).alias("n_lines"),
            F.collect_list(F.struct("line_no", "line")).alias("lines"),
            F.first("last_head").alias("last_head"),
        )
    )

    done = fragments.where(F.col("own_head") < F.col("last_head")).select(
        "source", F.col("own_head").alias("line_start"), "line_end", "n_lines",
        _line_structs("lines").alias("lines"),
    )

    earlier = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        fragments.groupBy("source", "chunk")
        .agg(F.max("last_head").alias("last_head"))
        .select("source", "chunk", F.max("last_head").over(earlier).alias("carried"))
    )
    tails = fragments.where(F.col("own_head") == F.col("last_head")).select(
        "source", F.col("own_head").alias("line_start"), "line_end", "n_lines", "lines"
    )
    heads = (
        fragments.where(F.col("own_head").isNull())
        .join(carry, ["source", "chunk"])
        .where(F.col("carried").isNotNull())
        .select("source", F.col("carried").alias("line_start"), "line_end", "n_lines", "lines")
    )
    merged = (
        tails.unionByName(heads)
        .groupBy("source", "line_start")
        .agg(
            F.max("line_end").alias("line_end"),
            F.sum("n_lines").alias("n_lines"),
            F.flatten(F.collect_list("lines")).alias("lines"),
        )
        .select("source", "line_start", "line_end", "n_lines", _line_structs("lines").alias("lines"))
    )
    return done.unionByName(merged)


def raw_text(lines_col: str = "lines") -> Column:
    """The event's lines joined by LF, each unchanged."""
    return F.array_join(F.transform(F.col(lines_col), lambda x: x["line"]), "\n")


def header_line(lines_col: str = "lines") -> Column:
    return F.col(lines_col)[0]["line"]


def stack_trace_text(lines_col: str = "lines") -> Column:
    """Non-blank continuation lines joined by LF, or null when there are none."""
    cont = F.filter(
        F.slice(F.col(lines_col), 2, F.greatest(F.size(F.col(lines_col)) - 1, F.lit(1))),
        lambda x: x["line"].rlike(NON_BLANK_PATTERN),
    )
    text = F.array_join(F.transform(cont, lambda x: x["line"]), "\n")
    return F.when(F.size(cont) > 0, text)


def assemble_events(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """``source, line_start, line_end, n_lines, raw`` per event."""
    ev = assemble_lines(lines, chunk_lines)
    return ev.select("source", "line_start", "line_end", "n_lines", raw_text().alias("raw"))
