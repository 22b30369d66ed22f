"""Ordered rules that ignore, tag or re-level events.

A rule holds up to five conditions (``level``, ``template_id``,
``logger_regex``, ``message_regex``, ``stack_regex``); every present one must
hold. Null and empty-string conditions are absent, ``template_id = 0`` is
present. Regexes are unanchored, case-sensitive searches (``(?i)`` opts out),
with a null field searched as ''. Actions: ``ignore`` (also when the action is
null), ``tag`` with ``tag``, ``set_level`` with ``set_level``; incomplete rules
and unknown actions do nothing. Every rule is tried on every event, in
``rule_no`` order; a level condition sees earlier rules' writes.

The ruleset is configuration: a handful of rows read once and turned into
Column expressions with literal (pre-compiled) patterns. Only the level
condition depends on earlier rules, so each rule's other conditions become
one boolean, and a single ``aggregate`` fold over the rule array threads the
state ``(level, tags, ignored)``. Chaining one ``when`` per rule instead makes
the plan grow exponentially once a filter on ``level`` is pushed through it.
"""

from dataclasses import dataclass
from typing import Optional

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import user_regex

ACTIONS = ("ignore", "tag", "set_level")
FIELDS = (
    "rule_no", "name", "action", "level", "logger_regex", "template_id",
    "message_regex", "stack_regex", "tag", "set_level",
)


@dataclass(frozen=True)
class Rule:
    rule_no: int
    name: str
    action: Optional[str] = "ignore"
    level: Optional[str] = None
    logger_regex: Optional[str] = None
    template_id: Optional[int] = None
    message_regex: Optional[str] = None
    stack_regex: Optional[str] = None
    tag: Optional[str] = None
    set_level: Optional[str] = None

    @property
    def effective_action(self) -> Optional[str]:
        """The action that can change an event, or None for a rule that never acts."""
        action = "ignore" if self.action is None else self.action
        if action == "ignore":
            return "ignore"
        if action == "tag" and self.tag:
            return "tag"
        if action == "set_level" and self.set_level:
            return "set_level"
        return None

    def problem(self) -> Optional[str]:
        """Why the rule can never change an event, its patterns aside, or None."""
        action = "ignore" if self.action is None else self.action
        if action not in ACTIONS:
            return f"unknown action '{action}'"
        if action == "tag" and not self.tag:
            return "tag rule without a tag"
        if action == "set_level" and not self.set_level:
            return "set_level rule without a level"
        if self.template_id is not None and self.template_id < 1:
            return f"template_id {self.template_id} never occurs (ids start at 1)"
        return None


def rules_from_rows(rows) -> list:
    """Rules from dicts or Rows, sorted by ``rule_no``."""
    out = []
    for i, r in enumerate(rows):
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        unknown = set(d) - set(FIELDS)
        if unknown:
            raise TypeError(f"unknown rule fields: {sorted(unknown)}")
        if not d.get("name"):
            raise TypeError("a rule needs a name")
        d.setdefault("rule_no", (i + 1) * 10)
        out.append(Rule(**d))
    return sorted(out, key=lambda r: r.rule_no)


def load_rules(rules_df: DataFrame) -> list:
    """Read the ruleset table (a fixed, small configuration table)."""
    return rules_from_rows(rules_df.select(*FIELDS).collect())


def static_condition(rule: Rule, template_col: str = "template_id") -> Column:
    """The rule's conditions other than ``level``, as one non-null boolean."""
    conds = []
    if rule.template_id is not None:
        conds.append(F.coalesce(F.col(template_col) == F.lit(rule.template_id), F.lit(False)))
    for field, col in (("logger_regex", "logger"), ("message_regex", "message"), ("stack_regex", "stack_trace")):
        pattern = getattr(rule, field)
        if pattern:
            conds.append(F.coalesce(F.col(col), F.lit("")).rlike(user_regex(pattern)))
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def level_condition(rule: Rule, level: Column) -> Column:
    return F.lit(True) if not rule.level else level.eqNullSafe(F.lit(rule.level))


def matches(rule: Rule, level: Column = None, template_col: str = "template_id") -> Column:
    """True when the rule matches an event judged alone, at the given level."""
    level = F.col("level") if level is None else level
    return static_condition(rule, template_col) & level_condition(rule, level)


_CODES = {"ignore": 1, "tag": 2, "set_level": 3}


def _rule_array(rules, hit) -> Column:
    """The rules as data, ``hit(rule)`` telling whether the conditions other than ``level`` hold."""
    return F.array(*[
        F.struct(
            F.lit(r.level if r.level else None).cast("string").alias("lvl"),
            hit(r).alias("hit"),
            F.lit(_CODES.get(r.effective_action, 0)).alias("act"),
            F.lit(r.tag if r.effective_action == "tag" else r.set_level).cast("string").alias("arg"),
        )
        for r in rules
    ])


def places_that_can_hit(rules, template_col: str) -> Column:
    """Places in ``rules`` of those that can hit, in order.

    A level condition is tested here unless an earlier rule may set that level.
    """
    places, settable = [], set()
    for i, rule in enumerate(rules):
        hit = static_condition(rule, template_col)
        if rule.level not in settable:
            hit = level_condition(rule, F.col("level")) & hit
        places.append(F.when(hit, F.lit(i)).otherwise(F.lit(-1)))
        if rule.effective_action == "set_level":
            settable.add(rule.set_level)
    return F.array_remove(F.array(*places), F.lit(-1)) if rules else F.array().cast("array<int>")


def _fold(rules, template_col: str, track_hits: bool) -> Column:
    """The event's state after all rules; without ``track_hits`` it reads ``_hits``, the places of those that can hit."""
    init_fields = [
        F.col("level").alias("level"),
        F.array().cast("array<string>").alias("tags"),
        F.lit(False).alias("ignored"),
    ]
    if track_hits:
        init_fields.append(F.array().cast("array<int>").alias("hits"))

    def step(acc, r):
        hit = r["hit"] & (r["lvl"].isNull() | acc["level"].eqNullSafe(r["lvl"]))
        is_ignore, is_tag, is_level = r["act"] == 1, r["act"] == 2, r["act"] == 3
        fields = [
            F.when(hit & is_level, r["arg"]).otherwise(acc["level"]).alias("level"),
            F.when(hit & is_tag, F.array_append(acc["tags"], r["arg"])).otherwise(acc["tags"]).alias("tags"),
            (acc["ignored"] | (hit & is_ignore)).alias("ignored"),
        ]
        if track_hits:
            acted = (
                (is_ignore & ~acc["ignored"])
                | is_tag
                | (is_level & ~F.coalesce(acc["level"] == r["arg"], F.lit(False)))
            )
            code = F.when(~hit, F.lit(0)).when(acted, F.lit(2)).otherwise(F.lit(1))
            fields.append(F.array_append(acc["hits"], code).alias("hits"))
        return F.struct(*fields)

    if not rules:
        return F.struct(*init_fields)
    if track_hits:
        return F.aggregate(_rule_array(rules, lambda r: static_condition(r, template_col)), F.struct(*init_fields), step)
    # Few rules hit an event; the others cannot change its state.
    known = _rule_array(rules, lambda r: F.lit(True))
    changed = F.aggregate("_hits", F.struct(*init_fields), lambda acc, place: step(acc, F.get(known, place)))
    return F.when(F.size("_hits") == 0, F.struct(*init_fields)).otherwise(changed)


def apply_rules(events: DataFrame, rules, template_col: str = "template_id",
                track_hits: bool = False) -> DataFrame:
    """Apply the ordered ruleset; replaces ``level`` and sets ``tags`` and ``ignored``.

    Raises ValueError, before any event is read, if a pattern cannot be used.
    With ``track_hits`` an array ``rule_hits`` holds, per rule in order, 0 (no
    match), 1 (matched, no effect) or 2 (matched and acted).
    """
    require_patterns(events.sparkSession, rules)
    active_rules = rules if track_hits else [r for r in rules if r.effective_action]
    state = _fold(active_rules, template_col, track_hits)
    tried = events if track_hits else events.withColumn("_hits", places_that_can_hit(active_rules, template_col))
    out = tried.withColumn("_rules", state)
    cols = [c for c in events.columns if c not in ("level", "tags", "ignored", "rule_hits")]
    selected = [F.col(c) for c in cols] + [
        F.col("_rules.level").alias("level"),
        F.col("_rules.tags").alias("tags"),
        F.col("_rules.ignored").alias("ignored"),
    ]
    if track_hits:
        selected.append(F.col("_rules.hits").alias("rule_hits"))
    return out.select(*selected)


REGEX_FIELDS = ("logger_regex", "message_regex", "stack_regex")
_accepted: set[str] = set()


def refused_patterns(spark: SparkSession, patterns) -> set:
    """Those of ``patterns`` that Spark cannot search with. All are tried at once, and one by one only if that fails."""
    new = sorted(set(patterns) - _accepted)
    if not new:
        return set()
    try:
        text = spark.range(1).select(F.col("id").cast("string").alias("text"))
        text.select(*[F.col("text").rlike(user_regex(p)) for p in new]).collect()
    except (PySparkException, Py4JJavaError):
        return {new[0]} if len(new) == 1 else set().union(*(refused_patterns(spark, [p]) for p in new))
    _accepted.update(new)
    return set()


def validate(spark: SparkSession, rules) -> list:
    """``(rule, problem)`` for every rule; problem is None when the rule is usable."""
    patterns = lambda r: [(f, getattr(r, f)) for f in REGEX_FIELDS if getattr(r, f)]
    refused = refused_patterns(spark, [p for r in rules for _, p in patterns(r)])
    unreadable = lambda r: next((f"{f} is no valid pattern: {p}" for f, p in patterns(r) if p in refused), None)
    return [(r, unreadable(r) or r.problem()) for r in rules]


def require_patterns(spark: SparkSession, rules) -> None:
    """Refuse a ruleset that would end the run, because Spark cannot search with one of its patterns."""
    refused = refused_patterns(spark, [getattr(r, f) for r in rules for f in REGEX_FIELDS if getattr(r, f)])
    if refused:
        bad = [f"{r.rule_no} ({r.name})" for r in rules if refused & {getattr(r, f) for f in REGEX_FIELDS}]
        raise ValueError(f"rules with invalid patterns: {', '.join(bad)}")
