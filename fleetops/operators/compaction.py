"""Changelog operators: compaction, repeat collapsing and as-of lookups.

These replace key-value reads and writes done one key at a time with table
operations over whole changelogs.  Every ordered operator takes an explicit,
unique order (for example ``(ts, op_id)``); none relies on arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the row with the greatest ``order`` for every ``keys`` group.

    A grouped ``max`` over a struct whose leading fields are the order columns
    runs as a partial aggregate before the shuffle, so a hot key costs one row
    per task, not one task for all its rows.  Idempotent.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*_cols(order), *_cols(rest))).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + list(rest)]).select(*df.columns)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the row with the smallest ``order`` for every ``keys`` group."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*_cols(order), *_cols(rest))).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + list(rest)]).select(*df.columns)


def _bucket_of(col: str, bucket: str) -> Column:
    return F.date_trunc("hour", F.col(col)) if bucket == "1 hour" else F.window(F.col(col), bucket).start


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str,
                  bucket: str = "1 hour") -> DataFrame:
    """Add ``out``: a struct with the previous row's ``value`` as ``v``, or NULL for the first row of a group.

    To keep a busy key from landing in one task, rows are cut into time
    buckets of the first order column.  The previous row is found within a
    (key, bucket); the first row of a bucket takes the last value of the
    key's previous bucket from a small per-bucket table.
    """
    keys = list(keys)
    d = df.withColumn("_b", _bucket_of(order[0], bucket))
    w = Window.partitionBy(*keys, "_b").orderBy(*_cols(order))
    marked = d.select("*", F.lag(F.struct(F.col(value).alias("v")), 1).over(w).alias("_prev"))
    last = d.groupBy(*keys, "_b").agg(F.max(F.struct(*_cols(order), F.col(value).alias("v"))).alias("_l"))
    wc = Window.partitionBy(*keys).orderBy("_b")
    carry = last.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_b").alias("_cb"),
                        F.lag(F.struct(F.col("_l.v").alias("v")), 1).over(wc).alias("_carry"))
    # Keys may be NULL (a unit-less application), so they are matched NULL-safely.
    cond = [marked[k].eqNullSafe(carry[f"_k{i}"]) for i, k in enumerate(keys)] + [marked["_b"].eqNullSafe(carry["_cb"])]
    return marked.join(carry, cond, "left").select(*df.columns, F.coalesce("_prev", "_carry").alias(out))


def collapse_repeats(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                     bucket: str = "1 hour") -> DataFrame:
    """Drop each row whose ``value`` repeats the previous row's, NULL-safely.

    Like ``uniq`` without ``sort``: A, A, B, A gives A, B, A.  The first row
    of every group is kept, a leading NULL included.  Idempotent.
    """
    rows = with_previous(df, keys, order, value, "_before", bucket)
    keep = F.col("_before").isNull() | ~F.col("_before.v").eqNullSafe(F.col(value))
    return rows.where(keep).select(*df.columns)


def state_as_of(
    reads: DataFrame,
    writes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str = "value",
    bucket: str = "1 hour",
) -> DataFrame:
    """Answer each read with the value of the last write before it.

    ``reads`` and ``writes`` share ``keys`` and ``order`` columns; ``writes``
    has ``value``.  A write with the same order prefix and a smaller tie
    breaker precedes the read.  NULL when nothing precedes.

    The as-of join is a union plus a running ``last``.  To keep a busy key
    from landing in one task, operations are cut into time buckets of the
    first order column: the last write of every earlier bucket is carried in
    from a small per-bucket table, and the running window only spans one
    (key, bucket).
    """
    bkt = _bucket_of(order[0], bucket)
    r = reads.select(*_cols(keys), *_cols(order), F.lit(None).cast("string").alias(value),
                     F.lit(False).alias("_w"), F.struct(*_cols(reads.columns)).alias("_row"))
    w = writes.select(*_cols(keys), *_cols(order), F.col(value).cast("string").alias(value),
                      F.lit(True).alias("_w"), F.lit(None).alias("_row"))
    ops = r.unionByName(w.withColumn("_row", F.lit(None).cast(r.schema["_row"].dataType))) \
        .withColumn("_b", bkt)

    # Last write of every (key, bucket), then the last write of all earlier buckets.
    per_bucket = (
        ops.where("_w").groupBy(*keys, "_b")
        .agg(F.max(F.struct(*_cols(order), F.col(value).alias("v"))).alias("_last"))
    )

    wr = Window.partitionBy(*keys, "_b").orderBy(*_cols(order)) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ops.select(
        "*", F.last(F.when(F.col("_w"), F.struct(F.col(value).alias("v"))), ignorenulls=True).over(wr).alias("_in")
    ).where(~F.col("_w"))

    # A read whose bucket holds no write still needs the carry of earlier buckets.
    buckets_all = running.select(*keys, "_b").distinct().unionByName(per_bucket.select(*keys, "_b")).distinct()
    wc = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry_all = (
        buckets_all.join(per_bucket, [*keys, "_b"], "left")
        .select(*keys, "_b", F.last("_last", ignorenulls=True).over(wc).alias("_carry"))
    )
    joined = running.join(carry_all, [*keys, "_b"], "left")
    answer = F.when(F.col("_in").isNotNull(), F.col("_in.v")).otherwise(F.col("_carry.v"))
    return joined.select(*[F.col(f"_row.{c}").alias(c) for c in reads.columns], answer.alias(out))
