"""Outages of metric targets, and whether the target or the agent that scrapes it was at fault."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .fleet import Fleet
from .telemetry import WINDOW_SECONDS


def _slot(ts: str) -> F.Column:
    """Number of the scrape window that holds a moment."""
    return F.floor(F.unix_micros(ts) / (WINDOW_SECONDS * 1_000_000))


def healthy_windows(samples: DataFrame, beats: DataFrame) -> DataFrame:
    """(deployment, slot, healthy, healthy_before, last) for every window with a sample or heartbeat of a deployment.

    ``last`` marks one more row, for the window after the deployment's period.  ``healthy_before`` counts the earlier
    windows in which some agent could scrape, so a stretch of any length is counted by two of its rows, and windows
    in which nothing was heard need none.
    """
    seen = samples.select("deployment", _slot("ts").alias("slot"), F.lit(False).alias("healthy")).unionByName(
        beats.select("deployment", _slot("ts").alias("slot"), F.coalesce("healthy", F.lit(False)).alias("healthy")))
    seen = seen.groupBy("deployment", "slot").agg(F.max("healthy").alias("healthy"))
    after = seen.groupBy("deployment").agg((F.max("slot") + 1).alias("slot"))
    every = seen.withColumn("last", F.lit(False)).unionByName(
        after.select("deployment", "slot", F.lit(False).alias("healthy"), F.lit(True).alias("last")))
    # A deployment has at most one row per window here, so its share of the samples does not matter.
    earlier = Window.partitionBy("deployment").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return every.withColumn("healthy_before", F.coalesce(F.count_if("healthy").over(earlier), F.lit(0)))


def outages(samples: DataFrame, beats: DataFrame) -> DataFrame:
    """One row per longest run of windows in which a target was down.

    A target is up in a window with a usable sample of it and no ``up`` sample of 0.  A down window is the target's
    fault if it reported ``up`` as 0 or a healthy agent was there to scrape it, and else the agent's.  Repeated rows
    change nothing; a target that was never down has no row.
    """
    failed = F.coalesce((F.col("metric") == "up") & (F.col("value") == 0), F.lit(False))
    usable = F.col("value").isNotNull() & ~F.isnan("value")
    target = ["deployment", "target_id"]
    seen = samples.groupBy(*target, _slot("ts").alias("slot")).agg(F.max(failed).alias("failed"), F.max(usable).alias("usable"))
    seen = seen.select(*target, "slot", "failed", (F.col("usable") & ~F.col("failed")).alias("up"))
    agents = healthy_windows(samples, beats)
    # The window after the period counts as up, which closes an outage that lasts to the end.
    ends = seen.select(*target).distinct().join(agents.where("last").select("deployment", "slot"), "deployment").select(
        *target, "slot", F.lit(False).alias("failed"), F.lit(True).alias("up"))
    rows = seen.unionByName(ends).join(agents.drop("last"), ["deployment", "slot"])
    order = Window.partitionBy(*target).orderBy("slot")
    earlier, sofar = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    # Each row belongs to the stretch that begins after the last window in which the target was up.
    after_up = F.when(F.col("up"), F.struct((F.col("slot") + 1).alias("start"), (
        F.col("healthy_before") + F.col("healthy").cast("long")).alias("known")))
    first = F.min(F.struct(F.col("slot").alias("start"), F.col("healthy_before").alias("known"))).over(sofar)
    rows = rows.withColumn("since", F.coalesce(F.max(after_up).over(earlier), first))
    own_fault = ~F.col("up") & F.col("failed") & ~F.col("healthy")
    runs = rows.groupBy(*target, "since").agg(
        F.max(F.when(F.col("up"), F.struct("slot", "healthy_before"))).alias("stop"), F.count_if(own_fault).alias("reported"))
    length = F.col("stop.slot") - F.col("since.start")
    by_target = F.col("stop.healthy_before") - F.col("since.known") + F.col("reported")
    moment = lambda slot: F.timestamp_seconds(slot * WINDOW_SECONDS)
    return runs.where(length > 0).select(
        *target, moment(F.col("since.start")).alias("started_at"), moment(F.col("stop.slot")).alias("ended_at"),
        by_target.alias("target_windows"), (length - by_target).alias("agent_windows"))


def target_outages(spark: SparkSession, base: str) -> DataFrame:
    """Every stretch in which a metric target was down, split by whose fault it was."""
    fl = Fleet(spark, base)
    return outages(fl.table("metric_samples").select("deployment", "target_id", "metric", "ts", "value"),
                   fl.table("agent_health").select("deployment", "ts", "healthy"))
