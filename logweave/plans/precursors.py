"""Sequences of messages that usually come before a kind of fatal event.

A fatal event's lead is what its log file held in the minutes before it. As in
GSP (Srikant and Agrawal 1996), sequences grow by one template at a time, and a
longer one is counted only if all its parts are frequent. The same span one hour
earlier serves as control: what is as frequent there warns of nothing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.timestamps import epoch_us
from logweave.operators import analytics as A
from logweave.operators.bandjoin import interval_join
from logweave.plans.analysis import events_table
from logweave.session import stable

LEAD_S = 313
CONTROL_S = 3600
LONGEST = 3
#: A sequence is reported if this share of the leads hold it, and this many.
LEAST_SHARE, LEAST_HELD = 0.2, 2


def leads(events: DataFrame) -> DataFrame:
    """The active events before each fatal one, by template.

    One row per fatal event (source, line_start), span (``control`` or not) and
    template_id, with the sorted ``places`` (time, line) of its events there.
    """
    timed = A.active(events).where("timestamp is not null").withColumn("at", epoch_us(F.col("timestamp")))
    at = F.col("at") - F.when(F.col("control"), CONTROL_S * 1_000_000).otherwise(0)
    spans = (
        A.fatal(timed)
        .select("source", "line_start", F.col("template_id").alias("fatal_template_id"), "at",
                F.explode(F.array(F.lit(False), F.lit(True))).alias("control"))
        .select("source", "line_start", "fatal_template_id", "control",
                (at - LEAD_S * 1_000_000).alias("since"), (at - 1).alias("until"))
    )
    before = timed.select("source", "template_id", "at", F.col("line_start").alias("line"))
    found = interval_join(spans, before, ["source"], "since", "until", "at", LEAD_S * 1_000_000)
    return found.groupBy("source", "line_start", "fatal_template_id", "control", "template_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "line"))).alias("places")
    )


def holds(places: Column, sequence: Column) -> Column:
    """Whether events of these templates occur in this order; ``places`` maps templates to their sorted places.

    Each template takes its earliest place after the one before, which leaves most room for the next.
    """
    start = F.struct(F.lit(-(1 << 63)).alias("at"), F.lit(0).cast("bigint").alias("line"))
    later = lambda end, template: F.get(F.filter(F.try_element_at(places, template), lambda p: p > end), F.lit(0))
    return F.aggregate(sequence, start, later).isNotNull()


def longer(frequent: DataFrame) -> DataFrame:
    """Sequences one template longer of which both the part without the first and without the last are frequent."""
    size = F.size("sequence")
    left = frequent.select("fatal_template_id", "sequence", F.slice("sequence", F.lit(2), size - 1).alias("shared"))
    right = frequent.select("fatal_template_id", F.slice("sequence", F.lit(1), size - 1).alias("shared"),
                            F.element_at("sequence", -1).alias("last"))
    joined = left.join(right, ["fatal_template_id", "shared"]).where(~F.array_contains("sequence", F.col("last")))
    return joined.select("fatal_template_id", F.array_append("sequence", F.col("last")).alias("sequence"))


def frequent_sequences(events: DataFrame, longest: int = LONGEST) -> DataFrame:
    """fatal_template_id, sequence (an array), anchors, held and control, for an analyzed events table.

    ``anchors`` counts the fatal events of the template, ``held`` those whose
    lead holds the sequence, ``control`` those whose control span does. Events
    without a time take no part.
    """
    anchors = A.fatal(events).where("timestamp is not null").groupBy(F.col("template_id").alias("fatal_template_id"))
    anchors = stable(anchors.agg(F.count(F.lit(1)).alias("anchors")))
    often = (F.col("held") >= LEAST_HELD) & (F.col("held") >= LEAST_SHARE * F.col("anchors"))
    spans_held = [F.count_if(~F.col("control")).alias("held"), F.count_if("control").alias("control")]
    keep_frequent = lambda counted: stable(counted.agg(*spans_held).join(anchors, "fatal_template_id").where(often))

    before = stable(leads(events))
    singles = keep_frequent(before.groupBy("fatal_template_id", F.array("template_id").alias("sequence")))
    of_interest = singles.select("fatal_template_id", F.col("sequence")[0].alias("template_id"))
    spans = stable(
        before.join(of_interest, ["fatal_template_id", "template_id"])
        .groupBy("source", "line_start", "fatal_template_id", "control")
        .agg(F.map_from_entries(F.collect_list(F.struct("template_id", "places"))).alias("places"))
    )
    found = frequent = singles
    for _ in range(longest - 1):
        tried = spans.join(longer(frequent), "fatal_template_id").where(holds(F.col("places"), F.col("sequence")))
        frequent = keep_frequent(tried.groupBy("fatal_template_id", "sequence"))
        found = found.unionByName(frequent)
    return found.select("fatal_template_id", "sequence", "anchors", "held", "control")


def fatal_precursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message sequences that come before at least a fifth of a template's fatal events, as early warnings."""
    events = events_table(spark, tables_dir).select("source", "line_start", "timestamp", "level", "ignored", "template_id")
    return frequent_sequences(stable(events)).withColumn("sequence", F.array_join("sequence", " "))
