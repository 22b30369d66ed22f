"""Which values fill the variable parts of message templates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.patterns import MASKS
from logweave.functions.text import tokens
from logweave.operators import analytics as A
from logweave.plans.analysis import events_table
from logweave.session import stable

TOP_VALUES = 5
WILDCARD = "<*>"


def is_variable(token: Column) -> Column:
    """Whether a template's token stands for differing values."""
    found = token == WILDCARD
    for _, placeholder in MASKS:
        found |= token.contains(placeholder)
    return found


def variable_values(events: DataFrame, n: int = TOP_VALUES) -> DataFrame:
    """The ``n`` most frequent values of each variable position, from events with ``template_input``.

    Tokens are separated by white space and numbered from 1. Equal texts are
    counted first, and then taken apart once.
    """
    texts = A.active(events).groupBy("template_id", "template_input").agg(
        F.any_value("template").alias("template"), F.count(F.lit(1)).alias("events")
    )
    texts = stable(texts)
    pairs = F.transform(
        F.arrays_zip(tokens(F.col("template")).alias("kind"), tokens(F.col("template_input")).alias("value")),
        lambda t, i: F.struct((i + 1).alias("position"), t["kind"].alias("kind"), t["value"].alias("value")),
    )
    values = (
        texts.select("template_id", "events", F.inline(F.filter(pairs, lambda t: is_variable(t["kind"]))))
        .groupBy("template_id", "position", "value")
        .agg(F.sum("events").alias("events"))
    )
    values = stable(values)
    place = ["template_id", "position"]
    distinct = values.groupBy(*place).agg(F.count(F.lit(1)).alias("distinct_values"))
    totals = texts.groupBy("template_id").agg(F.sum("events").alias("total"))
    top = A.top_per_group(values, place, n, [F.desc("events"), "value"])
    return top.join(distinct, place).join(totals, "template_id").select(
        *place, "rank", "value", "events", (F.col("events") / F.col("total")).alias("share"), "distinct_values"
    )


def template_variable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The values that dominate each template's variable parts, such as the one agent behind a fault."""
    return variable_values(events_table(spark, tables_dir, keep_extra=True))
