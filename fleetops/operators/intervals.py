"""Join points in time with the intervals that hold them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def points_in_intervals(points: DataFrame, intervals: DataFrame, keys: Sequence[str], at: str, after: str, before: str,
                        bucket_seconds: int = 3600) -> DataFrame:
    """Pairs of a point and an interval of the same ``keys``, with ``after`` < ``at`` < ``before``.

    A NULL bound is open.  Time is cut into buckets, and each interval has a row per bucket that it touches.  Key and
    bucket are joined by equality, and the exact bounds are compared afterwards, so a long interval of a busy key is spread
    over many tasks.  Open intervals end with the points, which must be cheap to read twice.
    """
    def bucket(time: Column) -> Column:
        return F.floor(F.unix_micros(time) / (bucket_seconds * 1_000_000))

    first, last = points.select(F.min(at)).scalar(), points.select(F.max(at)).scalar()
    # greatest and least pass over NULL bounds.
    low, high = bucket(F.greatest(after, first)), bucket(F.least(before, last))
    spread = intervals.withColumn("_bucket", F.explode(F.when(low <= high, F.sequence(low, high))))
    same = [*keys, "_bucket"]
    inside = (F.col(after).isNull() | (F.col(at) > F.col(after))) & (F.col(before).isNull() | (F.col(at) < F.col(before)))
    return points.withColumn("_bucket", bucket(F.col(at))).join(spread, same).where(inside).drop("_bucket")
