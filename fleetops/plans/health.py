"""Whole jobs that combine the other reports per deployment and step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import joined_sorted
from ..operators.readiness import judge
from ..session import job_dir
from ..sources import status as st
from ..sources.results import read_results, write_results, write_table
from . import config, inventory, settings, status, telemetry, topology, verdicts
from .fleet import Fleet


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("deployment").agg(F.count(F.lit(1)).alias(name))


def deployment_health_summary(spark: SparkSession, base: str) -> DataFrame:
    """One health row per deployment: readiness, missing resources, setting errors,
    failed end-to-end runs, error log lines and expired backups."""
    fl = Fleet(spark, base)
    parts = [
        _count(inventory.missing(fl, inventory.observed(fl)), "missing_resources"),
        _count(settings.violations(fl).where(F.col("severity") == "error"), "setting_errors"),
        _count(verdicts.e2e_run_verdicts(fl).where(~F.col("passed")), "failed_e2e_runs"),
        _count(telemetry.parsed_logs(fl.distinct("log_lines")).where(F.upper("level") == "ERROR")
               .where(F.col("deployment").isNotNull()), "error_lines"),
        _count(config.retention(fl).where(F.col("status") == "expired"), "expired_backups"),
    ]
    out = fl.deployments.select("deployment").join(fl.readiness, "deployment", "left")
    names = ["missing_resources", "setting_errors", "failed_e2e_runs", "error_lines", "expired_backups"]
    for p in parts:
        out = out.join(p, "deployment", "left")
    return out.select("deployment", "verdict", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                                                 for n in names])


STATUS_RESULT_SCHEMA = ("deployment string, verdict string, blocker string, return_code int, "
                        "is_complete boolean, message string")


def status_report(spark: SparkSession, base: str) -> DataFrame:
    """Whole status job.

    Flattens the snapshots into unit and machine tables, quarantines
    unparseable snapshots, judges readiness per deployment and writes one
    JSON result record each.  A rerun replaces the earlier output.
    """
    fl = Fleet(spark, base)
    out = job_dir(spark, "status_report", base)
    write_table(st.snapshot_parse_errors(fl.snapshots), f"{out}/quarantine")
    write_table(fl.units.select(*st.UNIT_COLUMNS), f"{out}/units")
    write_table(fl.machines.select(*st.MACHINE_COLUMNS), f"{out}/machines")
    units = spark.read.parquet(f"{out}/units")
    current = st.current_snapshots(fl.snapshots)
    cur_units = st.current_rows(units, current).where(F.col("unit").isNotNull()) \
        .select("deployment", "unit", "workload_status")
    gate = judge(fl.deployments.select("deployment"), fl.required, cur_units, ["deployment"])
    message = F.when(F.col("verdict") == "ready", F.lit("Ready")).otherwise(
        F.concat(F.initcap("verdict"), F.lit(": blocked by "), F.coalesce("blocker", F.lit("nothing"))))
    results = gate.select("deployment", "verdict", "blocker",
                          F.when(F.col("verdict") == "error", 1).otherwise(0).alias("return_code"),
                          (F.col("verdict") == "ready").alias("is_complete"), message.alias("message"))
    write_results(results, f"{out}/results", [])
    return read_results(spark, f"{out}/results", STATUS_RESULT_SCHEMA)


DEPLOY_RESULT_SCHEMA = ("deployment string, n_violations bigint, patches_added string, patches_removed string, "
                        "return_code int, is_complete boolean, message string, step string")


def recipe_deploy_plan(spark: SparkSession, base: str) -> DataFrame:
    """Whole deploy job: validate, choose patches, compute the topology, one result per step.

    Violations are quarantined, the effective applications and relations
    are written, unreadable YAML files are kept as error rows, and one JSON
    result record per deployment and step is written partitioned by step.
    """
    fl = Fleet(spark, base)
    out = job_dir(spark, "recipe_deploy_plan", base)
    write_table(fl.documents.where(~F.col("ok")), f"{out}/unreadable_yaml")
    write_table(settings.violations(fl), f"{out}/violations")
    viol = spark.read.parquet(f"{out}/violations")
    apps, edges = topology.effective_topology(fl)
    write_table(apps, f"{out}/effective_applications")
    write_table(edges, f"{out}/effective_relations")
    sel = settings.patches_selected(fl)

    steps = settings.recipe_rows(fl, "inputs", "patches").select(
        "deployment", F.explode(F.array_union(F.transform(F.coalesce("inputs", F.array()), lambda i: i["step"]),
                                              F.transform(F.coalesce("patches", F.array()), lambda p: p["step"])))
        .alias("step")).distinct()
    v = viol.where(F.col("step").isNotNull()).groupBy("deployment", "step").agg(
        F.count(F.lit(1)).alias("n_violations"),
        F.max(F.col("severity") == "error").alias("_err"))
    p = sel.groupBy("deployment", "step").agg(
        F.collect_set(F.when(F.col("op") == "add", F.col("patch"))).alias("_add"),
        F.collect_set(F.when(F.col("op") == "remove", F.col("patch"))).alias("_rm"))
    j = steps.join(v, ["deployment", "step"], "left").join(p, ["deployment", "step"], "left")
    rc = F.when(F.coalesce("_err", F.lit(False)), 1).otherwise(0)
    added = joined_sorted(F.coalesce("_add", F.array().cast("array<string>")), ",")
    removed = joined_sorted(F.coalesce("_rm", F.array().cast("array<string>")), ",")
    n = F.coalesce("n_violations", F.lit(0)).cast("bigint")
    msg = F.when(rc == 1, F.concat(F.lit("Failed: "), n.cast("string"), F.lit(" setting violations"))) \
        .otherwise(F.concat(F.lit("Planned: add ["), added, F.lit("] remove ["), removed, F.lit("]")))
    results = j.select("deployment", "step", n.alias("n_violations"), added.alias("patches_added"),
                       removed.alias("patches_removed"), rc.alias("return_code"), (rc == 0).alias("is_complete"),
                       msg.alias("message"))
    write_results(results, f"{out}/results", ["step"])
    back = read_results(spark, f"{out}/results", DEPLOY_RESULT_SCHEMA)
    return back.select("deployment", "step", "n_violations", "patches_added", "patches_removed", "return_code",
                       "is_complete", "message")


READY_ACCURACY = 10000


def approx_ready_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median and 90th percentile of time to ready per recipe."""
    fl = Fleet(spark, base)
    t = status.time_to_ready(spark, base).where(F.col("seconds").isNotNull()) \
        .join(fl.deployments.select("deployment", "recipe"), "deployment")
    agg = t.groupBy("recipe").agg(F.count(F.lit(1)).alias("n_ready"),
                                  F.percentile_approx("seconds", [0.5, 0.9], READY_ACCURACY).alias("_q"))
    return agg.select("recipe", "n_ready", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
