"""How many different messages the logs held, and the most frequent ones, over any range of days.

Each day is summarized once, by two sketches that merge: one estimates the
number of different masked messages, the other holds the frequent ones. A
question about any range merges the summaries of its days and reads no events.
"""

import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.timestamps import utc_day
from logweave.operators import analytics as A
from logweave.plans.analysis import ruled_events
from logweave.session import releasing, stable, work_dir

#: The number of different messages has a standard error of 0.8% with 2 to the power of this many registers.
REGISTERS_LOG2 = 14
#: Messages that a day's summary tracks. Counts are too high by at most 1/2000 of all events of a range.
TRACKED = 6000
TOP_N = 12
RANGES = (1, 7, 28)


def summarize_days(events: DataFrame) -> DataFrame:
    """One row per UTC day of the active events (``timestamp``, ``masked``, ``ignored``); those without a time are left out."""
    dated = A.active(events).where("timestamp is not null").select(utc_day(F.col("timestamp")).alias("day"), "masked")
    return dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_agg("masked", REGISTERS_LOG2).alias("different"),
        F.expr(f"approx_top_k_accumulate(masked, {TRACKED})").alias("frequent"),
    )


def store_summaries(events: DataFrame, path: str) -> None:
    """Add the summaries of the days in ``events`` to ``path``, where they replace earlier ones of the same days."""
    summarize_days(events).write.parquet(f"{path}/run={time.time_ns()}")


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The latest summary of each day."""
    found = spark.read.option("basePath", path).parquet(path)
    latest = found.groupBy("day").agg(F.max("run").alias("run"))
    return found.join(latest, ["day", "run"]).drop("run")


def messages_by_range(summaries: DataFrame, ranges: Iterable[int] = RANGES, n: int = TOP_N) -> DataFrame:
    """The ``n`` most frequent messages of the ``ranges`` (in days) that end on each summarized day.

    ``events`` is exact, ``est_count`` never too low, and ``est_distinct``
    estimates how many different messages the whole range held.
    """
    days = F.explode(F.array(*map(F.lit, ranges))).alias("days")
    last_day = F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1)))
    used = summaries.select("*", days).withColumn("last_day", last_day)
    used = used.join(summaries.select(F.col("day").alias("last_day")), "last_day", "left_semi")
    merged = used.groupBy("days", "last_day").agg(
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("different")).alias("est_distinct"),
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(frequent, {TRACKED}), {n})").alias("top"),
    )
    return merged.select("days", "last_day", "events", "est_distinct", F.posexplode("top").alias("place", "found")).select(
        "days", "last_day", (F.col("place") + 1).alias("rank"), F.col("found.item").alias("masked"),
        F.col("found.count").alias("est_count"), "events", "est_distinct",
    )


def message_summary_by_range(spark: SparkSession, tables_dir: str, path: str = None) -> DataFrame:
    """Different and frequent messages of the 1, 7 and 28 days that end on each day, from summaries stored in ``path``."""
    path = path or work_dir(spark, "message-summaries")
    with releasing():
        store_summaries(ruled_events(spark, tables_dir, keep_masked=True), path)
    return messages_by_range(stable(read_summaries(spark, path)))
