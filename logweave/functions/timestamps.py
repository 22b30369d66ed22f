"""Parsing and rendering of instants, independent of the session time zone.

Every instant is parsed from text that carries its own offset (or is read as
UTC), and every day or hour bucket is computed from epoch microseconds, so no
result depends on ``spark.sql.session.timeZone``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions.patterns import JVM_FLAGS, WHITE_CHARS

US_PER_SECOND = 1_000_000
US_PER_HOUR = 3600 * US_PER_SECOND
US_PER_DAY = 24 * US_PER_HOUR

_CANONICAL_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"

# CI-log form: "2025-09-03 04:05:06.123+0000", fraction of 1 to 6 digits.
_LOG_FORM = JVM_FLAGS + r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})\.(\d{1,6})([+-]\d{2})(\d{2})$"
# ISO-8601: date, "T" or space, time with optional seconds and fraction (cut to microseconds),
# optional "Z" or "+HH:MM" offset.
_ISO_FORM = (
    JVM_FLAGS
    + r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2})?(?:\.(\d{1,6})\d*)?(Z|[+-]\d{2}:\d{2})?$"
)


def strip(col: Column) -> Column:
    """Remove white space at both ends, as Python's ``str.strip`` does."""
    return F.btrim(col, F.lit(WHITE_CHARS))


def _canonical(date: Column, hms: Column, frac: Column, offset: Column) -> Column:
    return F.concat(date, F.lit(" "), hms, F.lit("."), F.rpad(frac, 6, "0"), offset)


def parse_moment(text: Column) -> Column:
    """Read operator-typed moment text as an instant, or null.

    Accepts the CI-log form ``yyyy-MM-dd HH:mm:ss.f±HHMM`` and ISO-8601 with
    ``T`` or a space, optional seconds and fraction, and ``Z``, ``±HH:MM`` or no
    offset (read as UTC). Surrounding white space is ignored. Impossible dates
    and times (31 September, hour 24, second 60) give null.
    """
    s = strip(text)
    log_form = _canonical(
        F.regexp_extract(s, _LOG_FORM, 1),
        F.regexp_extract(s, _LOG_FORM, 2),
        F.regexp_extract(s, _LOG_FORM, 3),
        F.concat(F.regexp_extract(s, _LOG_FORM, 4), F.lit(":"), F.regexp_extract(s, _LOG_FORM, 5)),
    )
    seconds = F.regexp_extract(s, _ISO_FORM, 3)
    offset = F.regexp_extract(s, _ISO_FORM, 5)
    iso_form = _canonical(
        F.regexp_extract(s, _ISO_FORM, 1),
        F.concat(
            F.regexp_extract(s, _ISO_FORM, 2),
            F.when(seconds == "", F.lit(":00")).otherwise(seconds),
        ),
        F.regexp_extract(s, _ISO_FORM, 4),
        F.when(offset.isin("", "Z"), F.lit("+00:00")).otherwise(offset),
    )
    fmt = F.lit(_CANONICAL_FORMAT)
    return (
        F.when(s.rlike(_LOG_FORM), F.try_to_timestamp(log_form, fmt))
        .when(s.rlike(_ISO_FORM), F.try_to_timestamp(iso_form, fmt))
    )


def parse_header_timestamp(raw: Column) -> Column:
    """Instant of a header timestamp ``yyyy-MM-dd HH:mm:ss.SSS±HHMM``, or null."""
    return F.try_to_timestamp(raw, F.lit("yyyy-MM-dd HH:mm:ss.SSSZ"))


def render_local(raw: Column, ts: Column, sep: str) -> Column:
    """Render a header instant in the offset it was written in.

    Gives ``YYYY-MM-DD<sep>HH:MM:SS[.ffffff]+HH:MM`` with the fraction left out
    when it is zero, or null when the instant is null. The header text already
    holds the local date and time, so rendering is a reshuffle of ``raw``.
    """
    millis = F.substring(raw, 21, 3)
    sign = F.substring(raw, 24, 1)
    hh = F.substring(raw, 25, 2)
    mm = F.substring(raw, 27, 2)
    offset = F.when((hh == "00") & (mm == "00"), F.lit("+00:00")).otherwise(
        F.concat(sign, hh, F.lit(":"), mm)
    )
    text = F.concat(
        F.substring(raw, 1, 10),
        F.lit(sep),
        F.substring(raw, 12, 8),
        F.when(millis == "000", F.lit("")).otherwise(F.concat(F.lit("."), millis, F.lit("000"))),
        offset,
    )
    return F.when(ts.isNotNull(), text)


def epoch_us(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(US_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Instant truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(US_PER_HOUR)) * F.lit(US_PER_HOUR))


def utc_text(us: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS.ffffff`` in UTC of epoch microseconds, without the session time zone."""
    day = F.floor(us / F.lit(US_PER_DAY))
    tod = us - day * F.lit(US_PER_DAY)
    return F.format_string(
        "%s %02d:%02d:%02d.%06d",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        (tod / F.lit(US_PER_HOUR)).cast("int"),
        ((tod % F.lit(US_PER_HOUR)) / F.lit(60 * US_PER_SECOND)).cast("int"),
        ((tod % F.lit(60 * US_PER_SECOND)) / F.lit(US_PER_SECOND)).cast("int"),
        (tod % F.lit(US_PER_SECOND)).cast("int"),
    )
