"""Status jobs: flattened status tables, readiness and their derived reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import joined_sorted, utc_hour
from ..operators.compaction import collapse_repeats, latest_per_key
from ..session import job_dir
from ..sources import status as st
from ..sources.results import kept_table
from .fleet import Fleet


def status_units(spark: SparkSession, base: str) -> DataFrame:
    """One row per parseable snapshot, application and unit, kept as the table ``units`` of this job."""
    return kept_table(Fleet(spark, base).units.select(*st.UNIT_COLUMNS), f"{job_dir(spark, 'status_units', base)}/units")


def status_machines(spark: SparkSession, base: str) -> DataFrame:
    """One row per parseable snapshot and machine, with hardware fields."""
    return Fleet(spark, base).machines.select(*st.MACHINE_COLUMNS)


def snapshot_parse_errors(spark: SparkSession, base: str) -> DataFrame:
    """Snapshots whose document is not a JSON object, once per id, written to the job's quarantine table."""
    return kept_table(st.snapshot_parse_errors(Fleet(spark, base).snapshots),
                      f"{job_dir(spark, 'snapshot_parse_errors', base)}/quarantine")


def unit_status_latest(units: DataFrame) -> DataFrame:
    """Compact a unit status history to the latest observation per unit."""
    rows = units.where(F.col("unit").isNotNull()).select(
        "deployment", "unit", "application", "workload_status", "agent_status", "machine",
        "public_address", "taken_at", "snapshot_id")
    return latest_per_key(rows, ["deployment", "unit"], ["taken_at", "snapshot_id"])


def current_unit_status(spark: SparkSession, base: str) -> DataFrame:
    """The last observed state of every unit of every deployment."""
    return unit_status_latest(Fleet(spark, base).units)


def readiness_gate(spark: SparkSession, base: str) -> DataFrame:
    """Ready, waiting or error per deployment, with the first blocker."""
    return Fleet(spark, base).readiness


def application_roster(spark: SparkSession, base: str) -> DataFrame:
    """Sorted unit list and first unit's address per application, from current status."""
    cur = Fleet(spark, base).current_units.where(F.col("unit").isNotNull())
    agg = cur.groupBy("deployment", "application").agg(
        F.collect_list("unit").alias("_units"),
        F.min(F.struct("unit", "public_address")).alias("_first"),
    )
    return agg.select(
        "deployment", "application",
        joined_sorted(F.col("_units"), ",").alias("units"),
        F.size("_units").cast("bigint").alias("n_units"),
        F.col("_first.public_address").alias("address"),
    )


def placement_zones(spark: SparkSession, base: str) -> DataFrame:
    """Distinct availability zones of each deployment's current machines."""
    fl = Fleet(spark, base)
    zones = (
        fl.current_machines.where(F.col("availability_zone").isNotNull() & (F.col("availability_zone") != ""))
        .groupBy("deployment").agg(F.collect_set("availability_zone").alias("_z"))
    )
    out = fl.current.select("deployment").join(zones, "deployment", "left")
    z = F.coalesce(F.col("_z"), F.array().cast("array<string>"))
    return out.select(
        "deployment",
        joined_sorted(z, ", ").alias("zones"),
        F.array_min(z).alias("first_zone"),
        F.size(z).cast("bigint").alias("n_zones"),
    )


def hardware_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Current machines and cores by architecture and availability zone."""
    m = Fleet(spark, base).current_machines
    return m.groupBy("arch", "availability_zone").agg(
        F.count(F.lit(1)).alias("machines"),
        F.sum("cores").cast("bigint").alias("cores"),
        F.countDistinct("deployment").alias("deployments"),
    )


def address_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Public addresses claimed by more than one current unit in the fleet."""
    cur = unit_status_latest(Fleet(spark, base).units).where(F.col("public_address").isNotNull())
    holders = cur.select(F.col("public_address").alias("address"),
                         F.concat_ws(" ", "deployment", "unit").alias("_holder")).distinct()
    agg = holders.groupBy("address").agg(F.count(F.lit(1)).alias("n_units"),
                                         F.collect_list("_holder").alias("_h"))
    return agg.where(F.col("n_units") >= 2).select("address", "n_units", joined_sorted(F.col("_h"), ",").alias("holders"))


def status_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Each unit's status history reduced to its workload status changes."""
    units = Fleet(spark, base).units.where(F.col("unit").isNotNull()) \
        .select("deployment", "unit", "snapshot_id", "taken_at", "workload_status")
    return collapse_repeats(units, ["deployment", "unit"], ["taken_at", "snapshot_id"], "workload_status")


def collapse_machine_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Each machine's agent state changes, repeats of the previous state dropped."""
    m = Fleet(spark, base).machines.select("deployment", "machine", "snapshot_id", "taken_at", "agent_status")
    return collapse_repeats(m, ["deployment", "machine"], ["taken_at", "snapshot_id"], "agent_status")


def status_churn(spark: SparkSession, base: str) -> DataFrame:
    """How often each unit changed workload status, with first and last status."""
    tr = status_transitions(spark, base)
    agg = tr.groupBy("deployment", "unit").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct("taken_at", "snapshot_id", "workload_status")).alias("_first"),
        F.max(F.struct("taken_at", "snapshot_id", "workload_status")).alias("_last"),
    )
    return agg.select("deployment", "unit", (F.col("_n") - 1).alias("n_changes"),
                      F.col("_first.workload_status").alias("first_status"),
                      F.col("_last.workload_status").alias("last_status"))


def seconds_between(later, earlier):
    """Difference of two timestamps in (fractional) seconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def time_to_ready(spark: SparkSession, base: str) -> DataFrame:
    """How long after creation all required applications first had unit 0 active."""
    fl = Fleet(spark, base)
    ready = fl.snapshot_verdicts.where(F.col("verdict") == "ready") \
        .groupBy("deployment").agg(F.min("taken_at").alias("ready_at"))
    out = fl.deployments.select("deployment", "created_at").join(ready, "deployment", "left")
    return out.select("deployment", "created_at", "ready_at",
                      seconds_between(F.col("ready_at"), F.col("created_at")).alias("seconds"))


def stuck_deployments(spark: SparkSession, base: str) -> DataFrame:
    """Deployments not ready more than a day after creation, as of the latest snapshot."""
    fl = Fleet(spark, base)
    ref = fl.snapshots.select(F.max("taken_at")).scalar()
    gap = seconds_between(ref, F.col("created_at")) / 3600.0
    out = fl.readiness.where(F.col("verdict") != "ready").join(
        fl.deployments.select("deployment", "created_at"), "deployment")
    return out.where(gap > 24.0).select("deployment", "verdict", "blocker", gap.alias("hours"))


def units_on_down_machines(spark: SparkSession, base: str) -> DataFrame:
    """Units whose machine, or their container's host, is down in current status."""
    fl = Fleet(spark, base)
    units = fl.current_units.where(F.col("unit").isNotNull() & F.col("machine").isNotNull()) \
        .select("deployment", "snapshot_id", "unit", "machine")
    down = fl.current_machines.select("snapshot_id", F.col("machine").alias("_m"),
                                      (F.col("agent_status") == "down").alias("_down"))
    host = F.substring_index(F.col("machine"), "/", 1)
    own = down.select("snapshot_id", F.col("_m").alias("_own"), F.col("_down").alias("_own_down"))
    hst = down.select("snapshot_id", F.col("_m").alias("_host"), F.col("_down").alias("_host_down"))
    j = units.join(own, (units.snapshot_id == own.snapshot_id) & (units.machine == own._own), "left") \
        .drop(own.snapshot_id)
    j = j.join(hst, (j.snapshot_id == hst.snapshot_id) & (host == hst._host), "left").drop(hst.snapshot_id)
    down_machine = F.when(F.coalesce("_own_down", F.lit(False)), F.col("machine")) \
        .when(F.coalesce("_host_down", F.lit(False)), host)
    return j.select("deployment", "unit", "machine", down_machine.alias("down_machine")) \
        .where(F.col("down_machine").isNotNull())


def fleet_overview(spark: SparkSession, base: str) -> DataFrame:
    """Deployments per recipe, provider type and readiness verdict."""
    fl = Fleet(spark, base)
    j = fl.deployments.select("deployment", "recipe", "provider_type").join(fl.readiness, "deployment")
    return j.groupBy("recipe", "provider_type", "verdict").agg(F.count(F.lit(1)).alias("deployments"))


VERDICTS = ("ready", "waiting", "error")


def readiness_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Deployments per readiness verdict at every hour, judged on the status known by then.

    Instead of judging every deployment at every hour, each deployment yields
    the hours at which its verdict can change (its creation hour and the hours
    of its snapshots).  Each such interval adds +1 at its start and -1 at its
    end; a running sum over the small (hour, verdict) table gives the counts.
    """
    fl = Fleet(spark, base)
    span = fl.snapshots.agg(utc_hour(F.min("taken_at")).alias("h0"), utc_hour(F.max("taken_at")).alias("h1"))
    h0 = fl.snapshots.select(utc_hour(F.min("taken_at"))).scalar()
    h1 = fl.snapshots.select(utc_hour(F.max("taken_at"))).scalar()

    # Verdict after the last parseable snapshot of each (deployment, hour).
    per_hour = latest_per_key(
        fl.snapshot_verdicts.select("deployment", utc_hour(F.col("taken_at")).alias("hour"), "taken_at",
                                    "snapshot_id", "verdict"),
        ["deployment", "hour"], ["taken_at", "snapshot_id"],
    ).select("deployment", "hour", "verdict")
    created = fl.deployments.select("deployment", utc_hour(F.col("created_at")).alias("c"))
    events = per_hour.join(created, "deployment")
    # The state at creation (or at the first hour of the period) is that of the
    # latest snapshot hour not after it; later snapshot hours are changes.
    start = F.greatest(F.col("c"), h0)
    before = events.where(F.col("hour") <= start).groupBy("deployment") \
        .agg(F.max(F.struct("hour", "verdict")).alias("_b"))
    opening = created.join(before, "deployment", "left").select(
        "deployment", start.alias("hour"),
        F.coalesce(F.col("_b.verdict"), F.lit("waiting")).alias("verdict"))
    later = events.where(F.col("hour") > start).select("deployment", "hour", "verdict")
    changes = opening.unionByName(later).where(F.col("hour") <= h1)
    w = Window.partitionBy("deployment").orderBy("hour")
    nxt = F.lead("hour").over(w)
    spans = changes.select("verdict", "hour", nxt.alias("_end"))
    deltas = spans.select("verdict", F.col("hour"), F.lit(1).alias("d")).unionByName(
        spans.where(F.col("_end").isNotNull()).select("verdict", F.col("_end").alias("hour"), F.lit(-1).alias("d")))
    summed = deltas.groupBy("hour", "verdict").agg(F.sum("d").alias("d"))
    grid = span.select(F.explode(F.sequence("h0", "h1", F.expr("interval 1 hour"))).alias("hour")) \
        .select("hour", F.explode(F.array(*[F.lit(v) for v in VERDICTS])).alias("verdict"))
    wc = Window.partitionBy("verdict").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = grid.join(summed, ["hour", "verdict"], "left").select(
        "hour", "verdict", F.sum(F.coalesce("d", F.lit(0))).over(wc).cast("bigint").alias("deployments"))
    return counts.where(F.col("deployments") > 0)
