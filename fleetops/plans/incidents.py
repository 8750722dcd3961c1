"""Incidents: the times that units spent in error, with the error log lines around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.compaction import with_previous
from ..operators.intervals import points_in_intervals
from ..session import cut_lineage, job_dir
from ..sources.results import kept_table
from .fleet import Fleet
from .status import seconds_between
from .telemetry import error_lines

UNIT = ["deployment", "unit"]
INCIDENT = [*UNIT, "snapshot_id"]


def unit_incidents(units: DataFrame) -> DataFrame:
    """Each stretch of a unit's history in workload status 'error'.

    ``quiet_at`` is when the unit was last seen before it, and ``ended_at`` when it was first seen in another
    status; both are NULL where there was no such observation.
    """
    order = ["taken_at", "snapshot_id"]
    seen = units.where(F.col("unit").isNotNull()).select(
        *UNIT, *order, "application", F.struct("workload_status", "taken_at").alias("seen"))
    steps = with_previous(seen, UNIT, order, "seen", "_before")
    changes = steps.where(F.col("_before").isNull()
                          | ~F.col("_before.v.workload_status").eqNullSafe(F.col("seen.workload_status"))) \
        .withColumn("change", F.struct("snapshot_id", "seen.workload_status"))
    changes = cut_lineage(with_previous(changes, UNIT, order, "change", "_last"))
    error = F.lit("error")
    ends = changes.where(F.col("_last.v.workload_status") == error).select(
        *UNIT, F.col("_last.v.snapshot_id").alias("snapshot_id"), F.col("taken_at").alias("ended_at"))
    return changes.where(F.col("seen.workload_status") == error).select(
        *INCIDENT, "application", F.col("taken_at").alias("started_at"), F.col("_before.v.taken_at").alias("quiet_at")) \
        .join(ends, INCIDENT, "left")


def error_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Every incident with its duration and the error lines that its application logged around it.

    The lines of all incidents are written to the table ``lines`` of this job, a row per incident and line.
    """
    fl = Fleet(spark, base)
    incidents = cut_lineage(unit_incidents(fl.units))
    errors = cut_lineage(error_lines(fl).where(F.col("application").isNotNull()).select(
        "deployment", "application", "received_at", "line_id", "message"))
    found = points_in_intervals(errors, incidents, ["deployment", "application"], "received_at", "quiet_at", "ended_at")
    lines = kept_table(found.select(*INCIDENT, "application", "line_id", "received_at", "message"),
                       f"{job_dir(spark, 'error_incidents', base)}/lines")
    counts = lines.groupBy(*INCIDENT).agg(F.count(F.lit(1)).alias("error_lines"),
                                          F.min(F.struct("received_at", "line_id", "message")).alias("_first"))
    return incidents.join(counts, INCIDENT, "left").select(
        *INCIDENT, "application", "started_at", "ended_at",
        seconds_between(F.col("ended_at"), F.col("started_at")).alias("seconds"),
        F.coalesce("error_lines", F.lit(0)).cast("bigint").alias("error_lines"), F.col("_first.message").alias("first_message"))
