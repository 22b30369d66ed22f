"""Text helpers built from JVM-side expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions.patterns import JVM_FLAGS, NON_BLANK_PATTERN, THROWABLE_PATTERN, TOKEN_PATTERN
from logweave.functions.timestamps import strip


def host_of(source: Column) -> Column:
    """Host of a file path: the text before its first '/'."""
    return F.substring_index(source, "/", 1)


def is_blank(col: Column) -> Column:
    """True when the text is empty or white space only."""
    return ~col.rlike(NON_BLANK_PATTERN)


def tokens(col: Column) -> Column:
    """White-space separated tokens, like Python's ``str.split()``."""
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def throwable_type(stack_trace: Column) -> Column:
    """Leading throwable type of a stack trace's first line, or null."""
    first = strip(F.substring_index(stack_trace, "\n", 1))
    return F.nullif(F.regexp_extract(first, THROWABLE_PATTERN, 1), F.lit(""))


def format_delay(delay_us: Column) -> Column:
    """Seconds of a microsecond delay, printed the way Python prints a float.

    The shortest decimal that reads back to ``delay_us / 1e6``: ``-8.0``,
    ``1.5``, ``0.00012``; below 0.0001 in magnitude the exponent form ``5e-05``
    or ``1.5e-05``. An integer count of microseconds has at most six fraction
    digits, so the text is exact and needs no floating-point formatting.
    """
    a = F.abs(delay_us)
    sign = F.when(delay_us < 0, F.lit("-")).otherwise(F.lit(""))
    whole = (a / 1_000_000).cast("long").cast("string")
    frac = F.regexp_replace(F.lpad((a % 1_000_000).cast("string"), 6, "0"), "0+$", "")
    plain = F.concat(whole, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))
    tens, ones = (a / 10).cast("long"), a % 10
    tiny = (
        F.when(a < 10, F.concat(a.cast("string"), F.lit("e-06")))
        .when(ones == 0, F.concat(tens.cast("string"), F.lit("e-05")))
        .otherwise(F.concat(tens.cast("string"), F.lit("."), ones.cast("string"), F.lit("e-05")))
    )
    return F.concat(sign, F.when((a > 0) & (a < 100), tiny).otherwise(plain))


def user_regex(pattern: str) -> str:
    """A rule pattern prepared for the JVM: Unicode classes, '.' stops only at LF."""
    return "(?Ud)" + pattern


__all__ = [
    "JVM_FLAGS",
    "format_delay",
    "host_of",
    "is_blank",
    "strip",
    "throwable_type",
    "tokens",
    "user_regex",
]
