"""Action and test verdicts from the results of actions run on units.

Leadership probes, smoke tests and end-to-end suites each report one row per
unit or test; these jobs turn them into per-run verdicts and reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import joined_sorted, strip_blanks
from ..session import job_dir
from ..sources.results import write_results, write_table
from .fleet import Fleet

# Test tags that mark a test as skipped in end-to-end runs.
SKIP_TAGS = r"\[(Disruptive|Flaky|Slow|Feature:.*)\]"


def results_of(fl: Fleet, action: str) -> DataFrame:
    return fl.distinct("action_results", F.col("action") == action)


def leaders(probes: DataFrame) -> DataFrame:
    """Units whose stripped probe output is exactly 'True'; every match is kept."""
    return probes.where(strip_blanks(F.col("stdout")) == "True").select(
        "deployment", "run_id", F.substring_index("unit", "/", 1).alias("application"), "unit")


def select_leaders(spark: SparkSession, base: str) -> DataFrame:
    """Leader units reported by each leadership probe run."""
    return leaders(results_of(Fleet(spark, base), "is-leader"))


def leader_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Leadership probe runs that found no leader or more than one."""
    probes = results_of(Fleet(spark, base), "is-leader")
    is_leader = strip_blanks(F.col("stdout")) == "True"
    agg = probes.groupBy("run_id").agg(
        F.max("deployment").alias("deployment"),
        F.min(F.substring_index("unit", "/", 1)).alias("application"),
        F.count(F.when(is_leader, 1)).alias("n_leaders"),
        F.collect_list(F.when(is_leader, F.col("unit"))).alias("_l"),
    )
    return agg.where(F.col("n_leaders") != 1).select(
        "deployment", "run_id", "application", "n_leaders", joined_sorted(F.col("_l"), ",").alias("leaders"))


def smoke_verdicts(fl: Fleet) -> DataFrame:
    failed = F.coalesce(F.col("status") != "completed", F.lit(True))
    return results_of(fl, "smoke-test").groupBy("run_id").agg(
        F.max("deployment").alias("deployment"),
        F.count(F.lit(1)).alias("n_results"),
        F.count(F.when(failed, 1)).alias("n_failed"),
        F.max("started_at").alias("_last_start"),
    ).withColumn("passed", F.col("n_failed") == 0)


def action_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Smoke-test runs: passed when every unit's action completed."""
    return smoke_verdicts(Fleet(spark, base)).select("run_id", "deployment", "n_results", "n_failed", "passed")


def e2e_run_verdicts(fl: Fleet) -> DataFrame:
    skipped = F.coalesce(F.col("test_name").rlike(SKIP_TAGS), F.lit(False))
    failed = F.coalesce(F.col("status") != "completed", F.lit(True))
    agg = results_of(fl, "test").groupBy("run_id").agg(
        F.max("deployment").alias("deployment"),
        F.count(F.when(~skipped, 1)).alias("n_counted"),
        F.count(F.when(~skipped & failed, 1)).alias("n_failed"),
        F.count(F.when(skipped, 1)).alias("n_skipped"),
        F.max("started_at").alias("_last_start"),
    )
    return agg.where(F.col("n_counted") > 0).withColumn("passed", F.col("n_failed") == 0)


def e2e_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """End-to-end runs after dropping disruptive, flaky, slow and feature tests."""
    return e2e_run_verdicts(Fleet(spark, base)).select(
        "run_id", "deployment", "n_counted", "n_failed", "n_skipped", "passed")


def test_flakiness(spark: SparkSession, base: str) -> DataFrame:
    """End-to-end tests that passed in some runs and failed in others of one deployment."""
    t = results_of(Fleet(spark, base), "test").where(F.col("test_name").isNotNull())
    agg = t.groupBy("deployment", "test_name").agg(
        F.countDistinct(F.when(F.col("status") == "completed", F.col("run_id"))).alias("passed_runs"),
        F.countDistinct(F.when(F.col("status") == "failed", F.col("run_id"))).alias("failed_runs"),
    )
    return agg.where((F.col("passed_runs") > 0) & (F.col("failed_runs") > 0))


def test_run_report(spark: SparkSession, base: str) -> DataFrame:
    """Per deployment: smoke and end-to-end runs passed, and whether the latest run passed.

    Per-run verdicts and the per-deployment records are written below the
    job folder as well as returned.
    """
    fl = Fleet(spark, base)
    runs = smoke_verdicts(fl).select("run_id", "deployment", "passed", "_last_start", F.lit("smoke").alias("kind")) \
        .unionByName(e2e_run_verdicts(fl).select("run_id", "deployment", "passed", "_last_start",
                                                 F.lit("e2e").alias("kind")))
    out = job_dir(spark, "test_run_report", base)
    write_table(runs.withColumnRenamed("_last_start", "last_started_at"), f"{out}/run_verdicts")
    runs = spark.read.parquet(f"{out}/run_verdicts").withColumnRenamed("last_started_at", "_last_start")
    report = runs.groupBy("deployment").agg(
        F.count(F.when(F.col("kind") == "smoke", 1)).alias("smoke_runs"),
        F.count(F.when((F.col("kind") == "smoke") & F.col("passed"), 1)).alias("smoke_passed"),
        F.count(F.when(F.col("kind") == "e2e", 1)).alias("e2e_runs"),
        F.count(F.when((F.col("kind") == "e2e") & F.col("passed"), 1)).alias("e2e_passed"),
        F.max(F.struct("_last_start", "run_id", "passed")).alias("_last"),
    ).select("deployment", "smoke_runs", "smoke_passed", "e2e_runs", "e2e_passed",
             F.col("_last.passed").alias("last_passed"))
    write_results(report, f"{out}/records", [])
    return report
