"""Band joins: pair rows whose times lie within an interval of each other.

A bare inequality join plans as a nested loop or Cartesian product. Here both
sides get a time bucket of width ``bucket_us``: a right row (a point ``t``)
lands in one bucket, a left row (an interval ``[lo, hi]``) is exploded to
every bucket it touches. An equi-join on the keys plus the bucket, followed by
the exact predicate, meets every qualifying pair exactly once, because a point
belongs to a single bucket. The explode factor is
``(hi - lo) / bucket_us + 1``, so the bucket should be about the interval
width. Hot keys are spread over their time buckets, and adaptive execution
splits a skewed bucket further.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_join(left: DataFrame, right: DataFrame, keys, lo_col: str, hi_col: str,
                  t_col: str, bucket_us: int, strict: bool = False) -> DataFrame:
    """Join right points ``t`` into left intervals ``[lo, hi]`` (epoch microseconds).

    ``keys`` are equality columns present on both sides under the same names.
    With ``strict`` the bounds are excluded. Rows with a null bound or point
    never match.
    """
    if bucket_us <= 0:
        raise ValueError("bucket width must be positive")
    w = F.lit(int(bucket_us))
    lb = left.where(F.col(lo_col).isNotNull() & F.col(hi_col).isNotNull() & (F.col(lo_col) <= F.col(hi_col)))
    lb = lb.withColumn(
        "_bucket",
        F.explode(F.sequence(F.floor(F.col(lo_col) / w), F.floor(F.col(hi_col) / w))),
    )
    rb = right.where(F.col(t_col).isNotNull()).withColumn("_bucket", F.floor(F.col(t_col) / w))
    joined = lb.join(rb, list(keys) + ["_bucket"])
    t, lo, hi = F.col(t_col), F.col(lo_col), F.col(hi_col)
    cond = ((t > lo) & (t < hi)) if strict else ((t >= lo) & (t <= hi))
    return joined.where(cond).drop("_bucket")
