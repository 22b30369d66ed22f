"""Ignore rules proposed from triage labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.patterns import FATAL_LEVELS
from logweave.operators import analytics as A
from logweave.operators.numbering import number_rows
from logweave.plans.analysis import events_table, load
from logweave.plans.triage import latest_labels
from logweave.session import stable, work_dir
from logweave.sources.tables import SCHEMAS

#: Labels that a template needs, and the share of them that must say noise.
LEAST_LABELS, LEAST_NOISE = 10, 0.8


def propose_ignores(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Templates that triagers call noise, those that silence most events first.

    ``silenced`` counts the active events that a rule on the template would
    newly ignore, ``fatal`` those of them that are fatal. Only the latest label
    of an event counts, and only if the event is active.
    """
    judged = latest_labels(labels).select("source", "line_start", F.col("y").alias("actionable"))
    active = A.active(events).select("source", "line_start", "level", "template_id", "template")
    per_template = active.join(judged, ["source", "line_start"], "left").groupBy("template_id").agg(
        F.any_value("template").alias("template"),
        F.count_if(F.col("actionable") == 0).alias("noise"),
        F.count_if(F.col("actionable") == 1).alias("actionable"),
        F.count(F.lit(1)).alias("silenced"),
        F.count_if(F.col("level").isin(*FATAL_LEVELS)).alias("fatal"),
    )
    labelled = F.col("noise") + F.col("actionable")
    agreed = per_template.where((labelled >= LEAST_LABELS) & (F.col("noise") >= LEAST_NOISE * labelled))
    return number_rows(agreed, [-F.col("silenced"), "template_id"], "priority").select(
        "priority", "template_id", "template", "noise", "actionable", "silenced", "fatal"
    )


def as_rules(proposals: DataFrame, rules: DataFrame) -> DataFrame:
    """The proposals as ignore rules that follow those of the table ``rules``."""
    last = rules.agg(F.coalesce(F.max("rule_no"), F.lit(0)).alias("last"))
    made = proposals.crossJoin(F.broadcast(last)).select(  # one row
        (F.col("last") + F.col("priority")).cast("int").alias("rule_no"),
        F.concat(F.lit("noise-template-"), F.col("template_id")).alias("name"),
        F.lit("ignore").alias("action"),
        "template_id",
    )
    empty = proposals.sparkSession.createDataFrame([], SCHEMAS["log_rules"])
    return empty.unionByName(made, allowMissingColumns=True)


def ignore_rule_candidates(spark: SparkSession, tables_dir: str, out_path: str = None) -> DataFrame:
    """Propose ignore rules from the triage labels, and write them to ``out_path`` in the form of the ruleset."""
    proposals = stable(propose_ignores(events_table(spark, tables_dir), load(spark, tables_dir, "triage_labels")))
    path = out_path or work_dir(spark, "ignore-rules")
    as_rules(proposals, load(spark, tables_dir, "log_rules")).write.parquet(path)
    return proposals
