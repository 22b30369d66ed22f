"""The analysis pipeline: collector rows to the structured events table.

``distinct lines -> events -> clustering text -> masks -> templates -> rules``

Every stage is a DataFrame transformation; only template clustering runs in
Python (per independent block). Callers that run several reports on one
analysis materialize it once with :func:`logweave.session.stable`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.assembly import DEFAULT_CHUNK_LINES
from logweave.operators.events import BASE_COLUMNS, EVENT_COLUMNS, parse_events, template_input
from logweave.operators.headers import CI_HEADER, HeaderFormat
from logweave.operators.known_templates import KnownTemplates, label
from logweave.operators.masking import mask
from logweave.operators.mining import DEFAULT_SIMILARITY, assign, mine
from logweave.operators.rules import apply_rules, load_rules
from logweave.session import keep
from logweave.sources.tables import read_table


@dataclass
class Settings:
    chunk_lines: int = DEFAULT_CHUNK_LINES
    similarity: float = DEFAULT_SIMILARITY
    header: HeaderFormat = CI_HEADER
    #: Stored templates for events that are labelled as they arrive.
    templates: KnownTemplates | None = None


def parsed_events(rows: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Events before templates and rules, with ``template_input`` and ``masked``.

    ``rows`` are collector rows (``source, line_no, line`` and optionally
    ``received_at``); repeated deliveries collapse first.
    """
    cols = [c for c in ("source", "line_no", "line", "received_at") if c in rows.columns]
    ev = parse_events(rows.select(*cols), settings.chunk_lines, settings.header)
    ti = template_input(F.col("message"), F.col("stack_trace"))
    return ev.withColumn("template_input", ti).withColumn("masked", mask(F.col("template_input")))


def with_templates(events: DataFrame, settings: Settings = Settings()):
    """Mine templates over ``events.masked`` and label every event.

    Returns ``(events_with_templates, templates)``.
    """
    templates, mapping = mine(events, "masked", ("source", "line_start"), settings.similarity)
    return assign(events, mapping, "masked"), templates


def analyze(rows: DataFrame, rules, settings: Settings = Settings(), keep_extra: bool = False) -> DataFrame:
    """The full events table: assembled, parsed, templated, with rules applied."""
    parsed = keep(parsed_events(rows, settings))
    ev, _ = with_templates(parsed, settings)
    ev = ev.withColumn("tags", F.array().cast("array<string>")).withColumn("ignored", F.lit(False))
    out = apply_rules(ev, rules)
    if keep_extra:
        return out.select(*EVENT_COLUMNS, "n_lines", "template_input", "masked")
    return out.select(*EVENT_COLUMNS)


def analyze_without_templates(rows: DataFrame, rules, settings: Settings = Settings()) -> DataFrame:
    """Events with rules applied but no template mining.

    They are labelled with the stored templates of ``settings``; without any,
    the template columns are null.
    """
    ev = parsed_events(rows, settings)
    ev = label(keep(ev), settings.templates, settings.similarity) if settings.templates else untemplated(ev)
    return apply_rules(ev, rules).select(*EVENT_COLUMNS, "masked")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def ruleset(spark: SparkSession, tables_dir: str):
    return load_rules(load(spark, tables_dir, "log_rules"))


def events_table(spark: SparkSession, tables_dir: str, settings: Settings = Settings(),
                 keep_extra: bool = False) -> DataFrame:
    """Analyze the ``ci_log_lines`` table of ``tables_dir`` with its ``log_rules``."""
    return analyze(load(spark, tables_dir, "ci_log_lines"), ruleset(spark, tables_dir), settings, keep_extra)


def ruled_events(spark: SparkSession, tables_dir: str, settings: Settings = Settings(),
                 keep_masked: bool = False) -> DataFrame:
    """Events with their final level and ignored flag, for reports that show neither templates nor tags.

    Templates are mined only if a rule ignores or re-levels events by template.
    """
    rules = ruleset(spark, tables_dir)
    unseen = ["template_id", "template", "tags"]
    if any(r.template_id is not None and r.effective_action != "tag" for r in rules):
        found = events_table(spark, tables_dir, settings, keep_extra=keep_masked)
        return found.drop(*unseen, "n_lines", "template_input")
    rows = load(spark, tables_dir, "ci_log_lines")
    ev = untemplated(parsed_events(rows, settings))
    return apply_rules(ev, [r for r in rules if r.template_id is None]).select(
        *EVENT_COLUMNS, *["masked"] * keep_masked
    ).drop(*unseen)


def untemplated(events: DataFrame) -> DataFrame:
    """Parsed events with empty template columns, ready for rules that do not look at them."""
    return events.withColumns({
        "template_id": F.lit(None).cast("bigint"),
        "template": F.lit(None).cast("string"),
        "tags": F.array().cast("array<string>"),
        "ignored": F.lit(False),
    })


__all__ = ["BASE_COLUMNS", "EVENT_COLUMNS", "Settings", "analyze", "events_table", "parsed_events", "ruled_events"]
