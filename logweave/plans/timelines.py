"""What happened to a build: all events of its controller that name it.

The mentions of builds are stored once, sorted and partitioned by build, so a
question about one build reads a small part of them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.patterns import FATAL_LEVELS, JVM_FLAGS
from logweave.functions.text import host_of
from logweave.operators.numbering import number_rows
from logweave.plans.analysis import ruled_events
from logweave.session import releasing, work_dir
from logweave.sources.tables import read_folder

# "deploy-site #512": groups 1 job, 2 number. A match starts where a word does
# or the last match ended, so that long words are read once only.
BUILD_PATTERN = JVM_FLAGS + r"(?:\G|(?<![^\s\[]))([^\s\[]++) #(\d+)"

BUILD = ["host", "job", "number"]
MENTION_SCHEMA = (
    "host string, job string, number string, source string, line_start bigint, "
    "timestamp timestamp, level string, ignored boolean, message string, part int"
)
#: Folders that the stored mentions are split into.
PARTS = 64


def part_of(host: Column, job: Column, number: Column) -> Column:
    return F.pmod(F.xxhash64(host, job, number), F.lit(PARTS)).cast("int")


def build_mentions(events: DataFrame) -> DataFrame:
    """One row per event and build that its message names, however often; host, job and number tell builds apart."""
    named = [F.regexp_extract_all("message", F.lit(BUILD_PATTERN), i) for i in (1, 2)]
    builds = F.array_distinct(F.arrays_zip(named[0].alias("job"), named[1].alias("number")))
    return events.select(
        host_of(F.col("source")).alias("host"), F.inline(builds).alias("job", "number"),
        "source", "line_start", "timestamp", "level", "ignored", "message",
    )


def store_mentions(events: DataFrame, path: str) -> None:
    """Write the mentions of builds in ``events`` to the new folder ``path``."""
    found = build_mentions(events).withColumn("part", part_of(*map(F.col, BUILD)))
    # a range of builds per task: a build named very often is split by its lines
    found.repartitionByRange("part", *BUILD, "source", "line_start").sortWithinPartitions("part", *BUILD).write.partitionBy(
        "part"
    ).parquet(path)


def in_order(mentions: DataFrame) -> DataFrame:
    """Mentions with ``step``, from 1 per build, by time (unknown ones last), file and line."""
    order = [F.col("timestamp").isNull(), "timestamp", "source", "line_start"]
    numbered = number_rows(mentions, [*BUILD, *order])
    first = numbered.groupBy(*BUILD).agg(F.min("row_no").alias("first"))
    return numbered.join(first, BUILD).withColumn("step", F.col("row_no") - F.col("first") + 1).drop("row_no", "first", "part")


def build_timeline(spark: SparkSession, path: str, host: str, job: str, number: str) -> DataFrame:
    """The timeline of one build from the stored mentions, of which only one folder is read."""
    wanted = [F.lit(x) for x in (host, job, number)]
    stored = read_folder(spark, path, MENTION_SCHEMA)
    part = spark.range(1).select(part_of(*wanted)).first()[0]
    stored = stored.where(F.col("part") == part)
    for column, value in zip(BUILD, wanted):
        stored = stored.where(F.col(column) == value)
    return in_order(stored)


def failed_build_timelines(spark: SparkSession, path: str) -> DataFrame:
    """The timelines of all builds that an active fatal event names."""
    stored = read_folder(spark, path, MENTION_SCHEMA)
    failed = stored.where(~F.col("ignored") & F.col("level").isin(*FATAL_LEVELS)).select(*BUILD).distinct()
    return in_order(stored.join(failed, BUILD))


def build_timelines(spark: SparkSession, tables_dir: str, out_path: str = None) -> DataFrame:
    """For every build named in a fatal event, all events of its controller that name it.

    The mentions of all builds are stored in ``out_path``, from where
    ``build_timeline`` answers for a single one.
    """
    path = out_path or work_dir(spark, "build-mentions")
    with releasing():
        store_mentions(ruled_events(spark, tables_dir), path)
    return failed_build_timelines(spark, path).select(
        *BUILD, "step", "source", "line_start", "timestamp", "level", "ignored"
    )
