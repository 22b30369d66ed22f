"""Structured events: header fields, stack trace and the clustering text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import strip, throwable_type
from logweave.operators.assembly import (
    DEFAULT_CHUNK_LINES,
    assemble_lines,
    header_line,
    raw_text,
    stack_trace_text,
)
from logweave.operators.headers import CI_HEADER, HeaderFormat, header_fields

BASE_COLUMNS = [
    "source", "line_start", "line_end", "timestamp", "timestamp_raw", "thread_id", "level",
    "logger", "method", "message", "stack_trace", "raw",
]

EVENT_COLUMNS = BASE_COLUMNS + ["template_id", "template", "tags", "ignored"]

EVENT_SCHEMA = (
    "source string, line_start bigint, line_end bigint, timestamp timestamp, timestamp_raw string, "
    "thread_id string, level string, logger string, method string, message string, stack_trace string, "
    "raw string, template_id bigint, template string, tags array<string>, ignored boolean"
)


def parse_events(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES,
                 header: HeaderFormat = CI_HEADER) -> DataFrame:
    """Events with their parsed fields, before templates and rules.

    Input: distinct lines ``source, line_no, line``. Output: the base event
    columns plus ``n_lines``. The header fields are extracted once per event
    from its first line.
    """
    ev = assemble_lines(lines, chunk_lines, header.pattern)
    fields = header_fields(header_line(), header)
    return ev.select(
        "source",
        "line_start",
        "line_end",
        header.read_time(fields["timestamp_raw"]).alias("timestamp"),
        *[c.alias(name) for name, c in fields.items()],
        stack_trace_text().alias("stack_trace"),
        raw_text().alias("raw"),
        "n_lines",
    ).select(*BASE_COLUMNS, "n_lines")


def template_input(message: Column, stack_trace: Column) -> Column:
    """Message plus the leading throwable type of the stack trace, space-joined."""
    parts = F.concat_ws(" ", F.nullif(message, F.lit("")), throwable_type(stack_trace))
    return strip(parts)


def with_template_input(events: DataFrame) -> DataFrame:
    return events.withColumn("template_input", template_input(F.col("message"), F.col("stack_trace")))
