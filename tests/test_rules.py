import pytest
from pyspark.sql import functions as F

from brute import apply_rules as brute_apply
from tables_dir import data_dir
from logweave.operators.rules import apply_rules, load_rules, places_that_can_hit, rules_from_rows, validate
from logweave.plans.analysis import Settings, parsed_events, with_templates
from logweave.plans.rule_jobs import rule_hit_counts, validate_ruleset
from logweave.sources.tables import read_table


def _events(spark, sf):
    ev, _ = with_templates(parsed_events(read_table(spark, data_dir(sf), "ci_log_lines"), Settings()))
    return ev.withColumn("tags", F.array().cast("array<string>")).withColumn("ignored", F.lit(False))


def test_rules_match_sequential_model(spark):
    for sf in ("sf0.01", "odd"):
        rules_df = read_table(spark, data_dir(sf), "log_rules")
        rules = load_rules(rules_df)
        dicts = [r.asDict() for r in rules_df.orderBy("rule_no").collect()]
        ev = _events(spark, sf)
        got = apply_rules(ev, rules).select(
            "source", "line_start", "level", "tags", "ignored", "logger", "message", "stack_trace", "template_id"
        ).collect()
        base = {(r.source, r.line_start): r.level for r in ev.select("source", "line_start", "level").collect()}
        for r in got:
            d = r.asDict()
            d["level"] = base[(r.source, r.line_start)]
            level, tags, ignored = brute_apply(d, dicts)
            assert (r.level, list(r.tags), r.ignored) == (level, tags, ignored), (r.source, r.line_start)


def test_rule_order_and_repeats(spark):
    rules = rules_from_rows([
        {"rule_no": 1, "name": "raise", "action": "set_level", "level": "WARNING", "set_level": "SEVERE"},
        {"rule_no": 2, "name": "page", "action": "tag", "level": "SEVERE", "tag": "page"},
        {"rule_no": 3, "name": "page-again", "action": "tag", "tag": "page"},
        {"rule_no": 4, "name": "mute", "action": None, "message_regex": "^$"},
        {"rule_no": 5, "name": "after-mute", "action": "set_level", "set_level": "INFO", "stack_regex": "^$"},
        {"rule_no": 6, "name": "broken", "action": "tag"},
        {"rule_no": 7, "name": "zero", "action": "tag", "tag": "zero", "template_id": 0},
    ])
    df = spark.createDataFrame(
        [("WARNING", "x", None, 0), ("WARNING", "", "trace", 1), ("ERROR", "y", None, 2)],
        "level string, message string, stack_trace string, template_id bigint",
    ).withColumn("logger", F.lit("l")).withColumn("tags", F.array().cast("array<string>")).withColumn("ignored", F.lit(False))
    out = apply_rules(df, rules).orderBy("template_id").collect()
    assert (out[0].level, out[0].tags, out[0].ignored) == ("INFO", ["page", "page", "zero"], False)
    assert (out[1].level, out[1].tags, out[1].ignored) == ("SEVERE", ["page", "page"], True)
    assert (out[2].level, out[2].tags, out[2].ignored) == ("INFO", ["page"], False)


def test_validate_ruleset(spark):
    rows = {r.rule_no: r for r in validate_ruleset(spark, data_dir("sf0.01")).collect()}
    assert {k for k, r in rows.items() if not r.usable} == {120, 130, 160, 180}
    assert all(r.problem is None for r in rows.values() if r.usable)


def test_rule_hit_counts_laws(spark):
    rows = rule_hit_counts(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 22
    by_no = {r.rule_no: r for r in rows}
    assert all(r.acted <= r.matched for r in rows)
    assert by_no[180].matched == 0
    assert by_no[160].acted == 0 and by_no[120].acted == 0


def test_patterns_that_spark_refuses_stop_the_run(spark):
    rules = rules_from_rows([
        {"rule_no": 1, "name": "fine", "message_regex": r"\p{Lu}+"},
        {"rule_no": 2, "name": "named", "message_regex": "(?P<n>a)"},
        {"rule_no": 3, "name": "open", "logger_regex": "("},
    ])
    assert [problem is None for _, problem in validate(spark, rules)] == [True, False, False]
    frame = spark.createDataFrame([("l", "A", None, "INFO")], "logger string, message string, stack_trace string, level string")
    with pytest.raises(ValueError, match=r"2 \(named\), 3 \(open\)"):
        apply_rules(frame, rules)
    assert apply_rules(frame, rules[:1]).first().ignored


def test_only_rules_that_can_hit_are_applied(spark):
    rules = rules_from_rows([
        {"rule_no": 1, "name": "page", "action": "tag", "level": "SEVERE", "tag": "page"},
        {"rule_no": 2, "name": "raise", "action": "set_level", "set_level": "SEVERE", "message_regex": "down"},
        {"rule_no": 3, "name": "page-again", "action": "tag", "level": "SEVERE", "tag": "again"},
    ])
    ev = spark.createDataFrame(
        [("INFO", "up"), ("INFO", "down"), ("SEVERE", "up"), (None, None)], "level string, message string"
    ).withColumn("_hits", places_that_can_hit(rules, "template_id"))
    assert [r["_hits"] for r in ev.collect()] == [[2], [1, 2], [0, 2], [2]]
    got = apply_rules(ev.drop("_hits"), rules).collect()
    assert [(r.level, r.tags) for r in got] == [("INFO", []), ("SEVERE", ["again"]), ("SEVERE", ["page", "again"]), (None, [])]
