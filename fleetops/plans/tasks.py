"""Installer task histories under retry budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranking import attempts_until_success, retry_outcomes as classify
from ..session import job_dir
from ..sources.results import write_table
from .fleet import Fleet

# Retry budgets per installer task; a budget of N allows N+1 attempts.
RETRY_BUDGETS = {"pkg-init": 5, "pod-wait": 10, "repo-init": 30, "repo-pod-wait": 120}


def budget_of(task):
    expr = None
    for name, n in RETRY_BUDGETS.items():
        expr = (F.when(task == name, F.lit(n)) if expr is None else expr.when(task == name, F.lit(n)))
    return expr


def task_outcomes(fl: Fleet) -> DataFrame:
    attempts = fl.distinct("task_attempts", F.col("task").isin(list(RETRY_BUDGETS)))
    return classify(attempts, ["deployment", "session_id", "task"], ["attempt_at", "attempt_id"], "ok",
                    budget_of(F.col("task")))


def retry_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Each task history classified as succeeded, exhausted or pending."""
    return task_outcomes(Fleet(spark, base))


def addon_task_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per deployment: task histories by outcome and sessions whose tasks all succeeded.

    The per-history outcomes and the audit are written below the job folder.
    """
    fl = Fleet(spark, base)
    out = job_dir(spark, "addon_task_audit", base)
    write_table(task_outcomes(fl), f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    sessions = fl.table("task_attempts").groupBy("deployment").agg(F.countDistinct("session_id").alias("sessions"))
    per_session = outcomes.groupBy("deployment", "session_id").agg(
        F.bool_and(F.col("outcome") == "succeeded").alias("_done"))
    complete = per_session.groupBy("deployment").agg(F.count(F.when(F.col("_done"), 1)).alias("complete_sessions"))
    counts = outcomes.groupBy("deployment").agg(
        *[F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in ("succeeded", "exhausted", "pending")])
    audit = sessions.join(counts, "deployment", "left").join(complete, "deployment", "left").select(
        "deployment", "sessions",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("succeeded", "exhausted", "pending", "complete_sessions")])
    write_table(audit, f"{out}/audit")
    return spark.read.parquet(f"{out}/audit")


def addon_retry_pressure(spark: SparkSession, base: str) -> DataFrame:
    """Per installer task: how many attempts its histories needed before success, to size retry budgets.

    Attempts beyond the budget count too.  A percentile is the smallest need
    that at least that share of the successful histories do not exceed.
    """
    needs = attempts_until_success(Fleet(spark, base).distinct("task_attempts"), ["deployment", "session_id", "task"],
                                   ["attempt_at", "attempt_id"], "ok")
    # One row per task and need, so the ordered pass sees few rows however many histories there are.
    counts = needs.groupBy("task", "needed").agg(F.count(F.lit(1)).alias("n"))
    done = F.when(F.col("needed").isNotNull(), F.col("n")).otherwise(0)
    by_need = Window.partitionBy("task").orderBy(F.col("needed").asc_nulls_first())
    ranked = counts.select("*", F.sum(done).over(by_need).alias("upto"),
                           F.sum(done).over(Window.partitionBy("task")).alias("all"))
    over = F.col("needed") > budget_of(F.col("task")) + 1
    percentile = lambda p: F.min(F.when(100 * F.col("upto") >= p * F.col("all"), F.col("needed"))).alias(f"p{p}")
    agg = ranked.groupBy("task").agg(
        F.sum("n").alias("histories"), F.sum(done).alias("succeeded"),
        F.sum(F.when(over, F.col("n")).otherwise(0)).alias("_over"),
        *[percentile(p) for p in (50, 90, 99)], F.max("needed").alias("max_attempts"))
    budget = budget_of(F.col("task"))
    return agg.select("task", budget.cast("int").alias("budget"), "histories", "succeeded",
                      F.when(budget.isNotNull(), F.col("_over")).alias("over_budget"),
                      "p50", "p90", "p99", "max_attempts")
