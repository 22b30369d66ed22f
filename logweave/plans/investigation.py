"""Investigation aids: security alerts, template drift and incident context bundles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.text import host_of
from logweave.functions.timestamps import epoch_us, parse_moment, utc_hour, utc_text
from logweave.operators import analytics as A
from logweave.operators.mining import cluster_distinct_texts, mine
from logweave.plans.analysis import Settings, load, parsed_events, ruled_events
from logweave.plans.correlation import _incidents, _records, incident_event_rows, incident_record_rows
from logweave.session import keep
from logweave.sinks.reports import event_line, syslog_match_line
from logweave.sources.lines import distinct_lines

# Security signals: (kind, pattern searched in the message). Syslog patterns
# match sshd, sudo and kernel audit lines; CI patterns match authorization
# failures reported by the controller.
SYSLOG_SIGNALS = [
    ("failed_login", r"Failed password for|authentication failure|Invalid user"),
    ("privilege_escalation", r"sudo\[\d*\]|COMMAND="),
    ("permission_denied", r"(?i)permission denied|operation not permitted"),
]
CI_SIGNALS = [
    ("permission_denied", r"is missing the \S+ permission|(?i)access denied|forbidden"),
    ("auth_failure", r"(?i)authentication failed|invalid (api )?token|token expired"),
]


def _classify(text: DataFrame, signals) -> F.Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(signals):
        kind = F.when(text.rlike("(?Ud)" + pattern), F.lit(name)).otherwise(kind)
    return kind


def syslog_signals(rows: DataFrame) -> DataFrame:
    """Distinct syslog lines with a security signal, whatever their date form.

    The hour of a line whose date does not read, such as one without a year, is
    that of its arrival. Only lines with a signal are shuffled.
    """
    lines = distinct_lines(rows.where(_classify(F.col("line"), SYSLOG_SIGNALS).isNotNull()))
    written = parse_moment(F.substring_index("line", " ", 1))
    return lines.select(
        F.lit("syslog").alias("origin"), host_of(F.col("source")).alias("host"),
        F.coalesce(written, "received_at").alias("timestamp"), F.col("line").alias("text"),
        _classify(F.col("line"), SYSLOG_SIGNALS).alias("kind"),
    )


def security_alerts(spark: SparkSession, tables_dir: str, min_count: int = 1) -> DataFrame:
    """Security signals per host, kind and UTC hour, from syslog and CI logs.

    Each row counts matching lines in one hour, with the first and last
    time and one example line (the earliest). Hours with at least
    ``min_count`` matches are alerts.
    """
    sys_hits = syslog_signals(load(spark, tables_dir, "syslog_lines"))
    ev = parsed_events(load(spark, tables_dir, "ci_log_lines"))
    ci_hits = ev.select(
        F.lit("ci").alias("origin"), host_of(F.col("source")).alias("host"), "timestamp",
        F.col("message").alias("text"), _classify(F.col("message"), CI_SIGNALS).alias("kind"),
    )
    hits = sys_hits.unionByName(ci_hits).where(F.col("kind").isNotNull() & F.col("timestamp").isNotNull())
    return (
        hits.groupBy("host", "origin", "kind", utc_hour(F.col("timestamp")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            F.min(F.struct("timestamp", "text")).getField("text").alias("example"),
        )
        .where(F.col("count") >= min_count)
    )


def alike_templates(old: DataFrame, new: DataFrame, similarity: float) -> DataFrame:
    """(old_id, alike_id): the new template with the same text, else the largest one that clusters with it."""
    texts = old.withColumn("run", F.lit("old")).unionByName(new.withColumn("run", F.lit("new")))
    clusters = cluster_distinct_texts(texts, "template", ("run", "template_id"), similarity)
    cluster = F.struct("n_tokens", "block", "local_id").alias("cluster")
    placed = texts.join(clusters.select(F.col("masked").alias("template"), cluster), "template")
    new_ones = placed.where("run = 'new'")
    largest = F.max_by("template_id", F.struct("size", -F.col("template_id")))
    same = new_ones.groupBy("template").agg(largest.alias("same_id"))
    near = new_ones.groupBy("cluster").agg(largest.alias("near_id"))
    return (
        placed.where("run = 'old'").join(same, "template", "left").join(near, "cluster", "left")
        .select(F.col("template_id").alias("old_id"), F.coalesce("same_id", "near_id").alias("alike_id"))
    )


def template_drift(older: DataFrame, newer: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Map template ids of a mining run on ``older`` events to a run on ``newer``.

    Both inputs are events with ``source, line_start, masked``. Each old
    template maps to the new template holding most of its events' texts
    (ties: smaller new id); ``shared`` counts old events whose text lies in
    that new template, ``share`` their fraction. An old template whose texts
    never occur in the newer data maps to the template most alike, with a share
    of 0, and to none if no new template is similar.
    """
    old_t, old_map = mine(older, "masked", ("source", "line_start"), settings.similarity)
    new_t, new_map = mine(newer, "masked", ("source", "line_start"), settings.similarity)
    old_counts = older.groupBy("masked").agg(F.count(F.lit(1)).alias("n"))
    links = (
        old_counts.join(old_map.select("masked", F.col("template_id").alias("old_id")), "masked")
        .join(new_map.select("masked", F.col("template_id").alias("new_id")), "masked", "left")
        .groupBy("old_id", "new_id").agg(F.sum("n").alias("shared"))
    )
    totals = links.groupBy("old_id").agg(F.sum("shared").alias("old_events"))
    w = Window.partitionBy("old_id").orderBy(F.col("new_id").isNull(), F.desc("shared"), "new_id")
    best = links.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).join(totals, "old_id")
    best = (
        best.withColumn("shared", F.when(F.col("new_id").isNull(), 0).otherwise(F.col("shared")))
        .join(alike_templates(old_t, new_t, settings.similarity), "old_id", "left")
        .withColumn("new_id", F.coalesce("new_id", "alike_id"))
    )
    return (
        best.join(old_t.select(F.col("template_id").alias("old_id"), F.col("template").alias("old_template")), "old_id")
        .join(new_t.select(F.col("template_id").alias("new_id"), F.col("template").alias("new_template")), "new_id", "left")
        .select(
            F.col("old_id").alias("old_template_id"), "old_template",
            F.col("new_id").alias("new_template_id"), "new_template",
            "shared", (F.col("shared") / F.col("old_events")).alias("share"),
        )
    )


def template_drift_between_runs(spark: SparkSession, tables_dir: str, cutoff: str = None) -> DataFrame:
    """Template ids mined on events before ``cutoff`` mapped to ids mined on the events since.

    By default the cutoff lies halfway between the first and the last event.
    """
    ev = keep(parsed_events(load(spark, tables_dir, "ci_log_lines")))
    if cutoff is None:
        t = epoch_us(F.col("timestamp"))
        middle = F.lit(ev.agg(F.floor((F.min(t) + F.max(t)) / 2)).first()[0])
    else:
        middle = epoch_us(parse_moment(F.lit(cutoff)))
    is_old = epoch_us(F.col("timestamp")) < middle
    return template_drift(ev.where(is_old), ev.where(~is_old))


def incident_context_bundles(spark: SparkSession, tables_dir: str, settings: Settings = Settings()) -> DataFrame:
    """Per readable incident, one text bundle: its window's fatal events with stack
    traces, then the host's syslog lines near the moment, each in time order.

    The bundle holds only what lies in the incident's own window and
    threshold, so its size is bounded by the window, not by the data.
    """
    incidents = _incidents(spark, tables_dir)
    events = ruled_events(spark, tables_dir, settings)
    fatal_rows = incident_event_rows(A.fatal(events), incidents).select(
        "incident_id", F.lit(0).alias("part"), F.col("t_us").alias("pos"),
        F.concat(
            event_line(F.col("line_start"), F.col("timestamp_raw"), F.col("timestamp"), F.col("level"), F.col("message")),
            F.lit(" ["), F.col("source"), F.lit("]"),
            F.coalesce(F.concat(F.lit("\n"), F.col("stack_trace")), F.lit("")),
        ).alias("text"),
    )
    sys_rows = incident_record_rows(_records(spark, tables_dir), incidents).select(
        "incident_id", F.lit(1).alias("part"), F.col("r_us").alias("pos"),
        syslog_match_line(F.col("delay_us"), F.col("raw")).alias("text"),
    )
    rows = fatal_rows.unionByName(sys_rows)
    grouped = rows.groupBy("incident_id").agg(
        F.count(F.when(F.col("part") == 0, 1)).alias("fatal_events"),
        F.count(F.when(F.col("part") == 1, 1)).alias("syslog_lines"),
        F.array_sort(F.collect_list(F.struct("part", "pos", "text"))).alias("items"),
    )
    header = F.concat(
        F.lit("Incident "), F.col("incident_id").cast("string"), F.lit(" on "), F.col("host"),
        F.lit(" at "), utc_text(F.col("at_us")),
        F.lit(" UTC"),
    )
    return (
        incidents.where(F.col("at_us").isNotNull())
        .join(grouped, "incident_id", "left")
        .select(
            "incident_id", "host",
            F.timestamp_micros(F.col("at_us")).alias("moment"),
            F.coalesce(F.col("fatal_events"), F.lit(0)).alias("fatal_events"),
            F.coalesce(F.col("syslog_lines"), F.lit(0)).alias("syslog_lines"),
            F.concat_ws("\n", header, F.array_join(F.transform(F.col("items"), lambda x: x["text"]), "\n")).alias("bundle"),
        )
    )

