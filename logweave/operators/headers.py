"""Header recognition and field extraction for CI controller log lines."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.patterns import HEADER_PATTERN, SYSLOG_HEADER_PATTERN
from logweave.functions.timestamps import parse_header_timestamp, parse_moment, strip

FIELDS = ("timestamp_raw", "thread_id", "level", "logger", "method", "message")


@dataclass(frozen=True)
class HeaderFormat:
    """How the first line of an event reads.

    ``pattern`` matches the whole line; ``groups`` names the field that each of
    its groups holds, the message last. Fields without a group are null.
    """

    pattern: str
    groups: tuple[str, ...] = FIELDS
    read_time: Callable[[Column], Column] = parse_header_timestamp


CI_HEADER = HeaderFormat(HEADER_PATTERN)
SYSLOG_HEADER = HeaderFormat(SYSLOG_HEADER_PATTERN, ("timestamp_raw", "logger", "thread_id", "message"), parse_moment)


def is_header(line: Column, pattern: str = HEADER_PATTERN) -> Column:
    """True when the line is the header of a new event."""
    return line.rlike(pattern)


#: Between the fields of a header; no line holds it.
_SEP = "\n"


def header_fields(line: Column, header: HeaderFormat = CI_HEADER) -> dict:
    """Columns extracted from a header line (meaningless for other lines).

    The pattern is evaluated once: its groups are packed into one string
    and split, instead of one regex evaluation per field. ``method`` and
    ``thread_id`` are null when absent or empty; ``message`` is the text after ':' and at most
    one white-space character, stripped at both ends. Spark may evaluate these
    columns before a filter for header lines, so other lines give nulls or
    other text, not an error.
    """
    n = len(header.groups)
    parts = F.split(F.regexp_replace(line, header.pattern, _SEP.join(f"${i + 1}" for i in range(n))), _SEP, n)
    found = {name: F.get(parts, F.lit(i)) for i, name in enumerate(header.groups)}
    fields = {name: found.get(name, F.lit(None).cast("string")) for name in FIELDS}
    # Spark would evaluate the pattern once more for nullif.
    return fields | {
        "thread_id": F.when(fields["thread_id"] != "", fields["thread_id"]),
        "method": F.when(fields["method"] != "", fields["method"]),
        "message": strip(fields["message"]),
    }


def parse_headers(lines: DataFrame, header: HeaderFormat = CI_HEADER) -> DataFrame:
    """Flag header lines and extract their fields; other lines get nulls."""
    flag = is_header(F.col("line"), header.pattern)
    fields = header_fields(F.col("line"), header)
    return lines.select(
        "source",
        "line_no",
        flag.alias("is_header"),
        *[F.when(flag, c).alias(name) for name, c in fields.items()],
    )
