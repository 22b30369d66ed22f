"""Jobs around the ruleset: matching, the three actions, hit counts, checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.patterns import HEADER_PATTERN
from logweave.operators.events import EVENT_COLUMNS
from logweave.operators.rules import apply_rules as apply_fold
from logweave.operators.rules import matches, validate
from logweave.plans.analysis import Settings, load, parsed_events, ruleset, untemplated, with_templates
from logweave.session import keep, stable
from logweave.sinks.events_table import read_events_table, write_events_table


def templated_events(spark: SparkSession, tables_dir: str, settings: Settings = Settings()) -> DataFrame:
    """Events with parsed levels and templates, before any rule."""
    parsed = keep(parsed_events(load(spark, tables_dir, "ci_log_lines"), settings))
    ev, _ = with_templates(parsed, settings)
    return ev.withColumn("tags", F.array().cast("array<string>")).withColumn("ignored", F.lit(False))


def match_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (event, rule) pair where the rule, judged alone, matches the parsed event."""
    rules = ruleset(spark, tables_dir)
    ev = templated_events(spark, tables_dir)
    hits = F.array(*[F.when(matches(r), F.lit(r.rule_no)) for r in rules])
    return (
        ev.select("source", "line_start", "template_id", F.explode(hits).alias("rule_no"))
        .where(F.col("rule_no").isNotNull())
        .select("source", "line_start", F.col("rule_no").cast("int"), "template_id")
    )


def _apply_subset(spark, tables_dir, chosen, shows_template=False) -> DataFrame:
    rules = [r for r in ruleset(spark, tables_dir) if chosen(r)]
    if shows_template or any(r.template_id is not None for r in rules):
        return apply_fold(templated_events(spark, tables_dir), rules)
    return apply_fold(untemplated(parsed_events(load(spark, tables_dir, "ci_log_lines"))), rules)


def rule_ignore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ignored flag from the ignore rules alone (parsed levels)."""
    out = _apply_subset(spark, tables_dir, lambda r: r.effective_action == "ignore")
    return out.select("source", "line_start", "ignored")


def rule_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags from the tag rules alone, in rule order with repeats."""
    out = _apply_subset(spark, tables_dir, lambda r: r.effective_action == "tag", shows_template=True)
    return out.select("source", "line_start", "template_id", "tags")


def rule_set_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final level from the set_level rules alone, applied in order."""
    out = _apply_subset(spark, tables_dir, lambda r: r.effective_action == "set_level")
    return out.select("source", "line_start", "level")


def apply_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ruleset on every event: final level, tags and ignored flag."""
    out = apply_fold(templated_events(spark, tables_dir), ruleset(spark, tables_dir))
    return out.select("source", "line_start", "template_id", "level", "tags", "ignored")


def hit_counts(events: DataFrame, rules, *by: str) -> DataFrame:
    """Per group of ``by`` and rule: events that the rule matched at its turn, and those it changed.

    Every rule has a row in every group. The counts of all rules come from one
    aggregate, so only one row per group and task is shuffled.
    """
    hits = [F.col("rule_hits")[i] for i in range(len(rules))]
    counted = F.array(*[
        F.struct(
            F.lit(r.rule_no).cast("int").alias("rule_no"), F.lit(r.name).alias("name"),
            F.count_if(h >= 1).alias("matched"), F.count_if(h == 2).alias("changed"),
        )
        for r, h in zip(rules, hits)
    ])
    totals = apply_fold(events, rules, track_hits=True).groupBy(*by).agg(counted.alias("counts"))
    return totals.select(*by, F.inline("counts"))


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: events it matched at its turn, and events it changed."""
    counts = hit_counts(templated_events(spark, tables_dir), ruleset(spark, tables_dir))
    return counts.withColumnRenamed("changed", "acted")


def rule_coverage_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same per log file, to tune the ruleset for one controller; rules without a match there count 0."""
    return hit_counts(templated_events(spark, tables_dir), ruleset(spark, tables_dir), "source")


def validate_ruleset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rule with whether it can ever change an event, and why not."""
    rows = [(r.rule_no, r.name, p is None, p) for r, p in validate(spark, ruleset(spark, tables_dir))]
    return spark.createDataFrame(rows, "rule_no int, name string, usable boolean, problem string")


def reapply(events: DataFrame, rules) -> DataFrame:
    """Re-run ``rules`` over a stored events table.

    Each event starts again from its parsed level (the level word of the first
    line of ``raw``), empty tags and not ignored. Adds ``changed``: true when
    level, tags or ignored differ from the stored values.
    """
    parsed_level = F.regexp_extract(F.substring_index(F.col("raw"), "\n", 1), HEADER_PATTERN, 3)
    stored = events.select(
        "*",
        F.col("level").alias("_old_level"),
        F.col("tags").alias("_old_tags"),
        F.col("ignored").alias("_old_ignored"),
    ).withColumn("level", parsed_level)
    fresh = apply_fold(
        stored.withColumn("tags", F.array().cast("array<string>")).withColumn("ignored", F.lit(False)),
        rules,
    )
    changed = (
        ~F.col("level").eqNullSafe(F.col("_old_level"))
        | ~F.col("tags").eqNullSafe(F.col("_old_tags"))
        | ~F.col("ignored").eqNullSafe(F.col("_old_ignored"))
    )
    return fresh.withColumn("changed", changed).drop("_old_level", "_old_tags", "_old_ignored")


def merge_reapplied(spark: SparkSession, table_path: str, reapplied: DataFrame) -> int:
    """Merge re-ruled rows into the events table at ``table_path`` by ``(source, line_start)``.

    Only log files with a changed event are written again; their other events
    keep their values. Returns the number of changed rows.
    """
    changed = stable(reapplied.where("changed").select(*EVENT_COLUMNS))
    n_changed = changed.count()
    if n_changed:
        touched = changed.select("source").distinct()
        same = read_events_table(spark, table_path).join(touched, "source", "left_semi") \
            .join(changed, ["source", "line_start"], "left_anti")
        write_events_table(same.unionByName(changed), table_path)
    return n_changed
