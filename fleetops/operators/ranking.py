"""Rank-based operators: retention splits and retry budgets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def retention_split(df: DataFrame, keys: Sequence[str], order: Sequence[Column], keep: int, row_id: str) -> DataFrame:
    """Mark the first ``keep`` rows of every group 'kept' and the rest 'expired'.

    ``order`` lists the sort columns, newest first (for example
    ``[F.col('taken_at').desc(), F.col('file_id').desc()]``); ``row_id`` is a
    unique row column.  Nothing is removed: kept and expired rows together are
    exactly the input.

    Only the kept rows are ranked per group: filtering ``row_number() <=
    keep`` lets Spark keep each task's first ``keep`` rows per group before
    the shuffle, so a host with a third of all rows sends at most ``keep`` of
    them per task.  The kept ids are joined back on ``row_id``.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    kept = df.select("*", F.row_number().over(w).alias("_rank")).where(F.col("_rank") <= keep) \
        .select(row_id, F.lit(True).alias("_kept"))
    marked = df.join(kept, row_id, "left")
    return marked.select(*df.columns, F.when(F.col("_kept"), "kept").otherwise("expired").alias("status"))


def attempts_until_success(
    attempts: DataFrame, keys: Sequence[str], order: Sequence[str], ok: str, **carried: Column
) -> DataFrame:
    """One row per attempt history: ``n_attempts``, and ``needed``, the number of its first ok attempt.

    ``needed`` is NULL while no attempt succeeded; a NULL ok counts as a
    failure.  ``carried`` columns are constant within a history.
    """
    keys = list(keys)
    at = F.struct(*[F.col(c) for c in order])
    is_ok = F.coalesce(F.col(ok), F.lit(False))
    # Grouped aggregates only, each combined per task before the shuffle: the
    # first ok attempt, then how many attempts precede it.
    agg = attempts.groupBy(*keys).agg(
        *[F.first(c).alias(name) for name, c in carried.items()],
        F.min(F.when(is_ok, at)).alias("_ok_at"),
        F.count(F.lit(1)).alias("n_attempts"),
    )
    firsts = agg.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_ok_at").where(
        F.col("_ok_at").isNotNull())
    cond = [attempts[k].eqNullSafe(firsts[f"_k{i}"]) for i, k in enumerate(keys)]
    before = attempts.join(firsts, cond).where(at < F.col("_ok_at")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_before"))
    bcond = [agg[k].eqNullSafe(before[k]) for k in keys]
    return agg.join(before, bcond, "left").select(
        *[agg[k] for k in keys], *carried, "n_attempts",
        F.when(F.col("_ok_at").isNotNull(), F.coalesce(F.col("_before"), F.lit(0)) + 1).alias("needed"))


def retry_outcomes(
    attempts: DataFrame, keys: Sequence[str], order: Sequence[str], ok: str, budget: Column
) -> DataFrame:
    """Classify each attempt history under a retry budget.

    A budget of N allows N+1 attempts.  'succeeded' when one of the first N+1
    attempts is ok; 'exhausted' when N+1 attempts failed; 'pending' while
    fewer than N+1 attempts exist.  ``attempts`` is the first ok attempt
    number, N+1, or the number of attempts so far.  ``budget`` is a column of
    ``attempts``; a NULL ok counts as a failure.
    """
    rows = attempts_until_success(attempts, keys, order, ok, budget=budget)
    allowed = F.col("budget") + 1
    rows = rows.withColumn("_first_ok", F.when(F.col("needed") <= allowed, F.col("needed")))
    outcome = (
        F.when(F.col("_first_ok").isNotNull(), "succeeded")
        .when(F.col("n_attempts") >= allowed, "exhausted")
        .otherwise("pending")
    )
    tries = (
        F.when(F.col("_first_ok").isNotNull(), F.col("_first_ok"))
        .when(F.col("n_attempts") >= allowed, allowed)
        .otherwise(F.col("n_attempts"))
    )
    return rows.select(*keys, F.col("budget").cast("int").alias("budget"), outcome.alias("outcome"),
                       tries.cast("bigint").alias("attempts"))
