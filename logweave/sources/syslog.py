"""Syslog records: parse distinct lines into timed records, set rejects apart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.patterns import SYSLOG_PATTERN
from logweave.functions.timestamps import _CANONICAL_FORMAT
from logweave.sources.lines import distinct_lines


def _parsed(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    matched = line.rlike(SYSLOG_PATTERN)
    time_frac = F.regexp_extract(line, SYSLOG_PATTERN, 2)
    hms = F.substring(time_frac, 1, 8)
    frac = F.rpad(F.substring(time_frac, 10, 6), 6, "0")
    canonical = F.concat(
        F.regexp_extract(line, SYSLOG_PATTERN, 1), F.lit(" "), hms, F.lit("."), frac,
        F.regexp_extract(line, SYSLOG_PATTERN, 3),
    )
    ts = F.when(matched, F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT)))
    return lines.select(
        "*",
        matched.alias("_matched"),
        ts.alias("timestamp"),
        F.regexp_extract(line, SYSLOG_PATTERN, 4).alias("system"),
        F.regexp_extract(line, SYSLOG_PATTERN, 5).alias("message"),
    )


def parse_syslog(lines: DataFrame) -> DataFrame:
    """Records of distinct syslog lines that match the record format.

    A record is ``<date>T<time>.<fraction><±HH:MM> <system>: <message>`` where
    ``system`` runs greedily to the last ``[pid]: `` or ``[]: `` of the line.
    Lines without a pid, with a ``Z`` offset, without a fraction, in the old
    ``Sep  3`` form, or naming an impossible date or time, are not records.
    Output: ``source, line_no, timestamp, system, message, raw`` (+ ``received_at``
    when the input has it).
    """
    parsed = _parsed(lines).where(F.col("timestamp").isNotNull())
    cols = ["source", "line_no", "timestamp", "system", "message", F.col("line").alias("raw")]
    if "received_at" in lines.columns:
        cols.append("received_at")
    return parsed.select(*cols)


def quarantine_syslog(lines: DataFrame) -> DataFrame:
    """Distinct syslog lines that are not records, with the reason."""
    parsed = _parsed(lines).where(F.col("timestamp").isNull())
    reason = (
        F.when(~F.col("_matched") & F.col("line").rlike(r"^\w{3} [ \d]\d \d{2}:"), F.lit("legacy date form"))
        .when(~F.col("_matched") & F.col("line").rlike(r"^\S+Z "), F.lit("zulu offset"))
        .when(~F.col("_matched") & F.col("line").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]"), F.lit("no fraction"))
        .when(~F.col("_matched"), F.lit("no record format"))
        .otherwise(F.lit("impossible date or time"))
    )
    return parsed.select("source", "line_no", "line", reason.alias("reason"))


def syslog_records(rows: DataFrame) -> DataFrame:
    """Records from collector rows: repeats collapse, earliest arrival kept."""
    return parse_syslog(distinct_lines(rows))
