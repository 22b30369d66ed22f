"""Variable masking: replace high-cardinality values by placeholders."""

from pyspark.sql import Column

from pyspark.sql import functions as F

from logweave.functions.patterns import JVM_FLAGS, MASKS


def mask(text: Column, masks=MASKS) -> Column:
    """Apply each ``(pattern, placeholder)`` mask in order to all matches."""
    out = text
    for pattern, placeholder in masks:
        out = F.regexp_replace(out, JVM_FLAGS + pattern, placeholder)
    return out
