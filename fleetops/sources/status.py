"""Flatten archived status documents into unit and machine tables.

A status document maps application names to their units and machine ids to
machine records.  Parsing uses an explicit nested schema (no inference), and
only the fields the fleet tables need, so Spark prunes the JSON parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import hardware_value, is_json_object

STATUS_DOC_SCHEMA = """
struct<
  machines: map<string, struct<`agent-status`: struct<current: string>, hardware: string>>,
  applications: map<string, struct<
    units: map<string, struct<
      `workload-status`: struct<current: string>,
      `agent-status`: struct<current: string>,
      machine: string,
      `public-address`: string>>>>
>"""

UNIT_COLUMNS = [
    "snapshot_id", "deployment", "taken_at", "application", "unit", "unit_no",
    "workload_status", "agent_status", "machine", "public_address",
]

MACHINE_COLUMNS = [
    "snapshot_id", "deployment", "taken_at", "machine", "agent_status", "hardware",
    "arch", "cores", "mem", "availability_zone", "is_container",
]


def parseable(doc: Column) -> Column:
    """True when the document parses as a JSON object."""
    return is_json_object(doc)


def parsed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parseable snapshots with their document decoded into ``status``."""
    return (
        snapshots.where(parseable(F.col("doc")))
        .select("snapshot_id", "deployment", "taken_at",
                F.from_json("doc", STATUS_DOC_SCHEMA).alias("status"))
    )


def unit_number(unit: Column) -> Column:
    """The integer after the last '/' of a unit key, NULL unless all digits."""
    tail = F.substring_index(unit, "/", -1)
    return F.when(tail.rlike("^[0-9]+$"), tail.try_cast("int"))


def status_units(snapshots: DataFrame) -> DataFrame:
    """One row per parseable snapshot, application and unit.

    An application without units gives one row with a NULL unit.  Repeated
    snapshot rows are dropped after flattening, on the narrow unit rows
    rather than on the documents.
    """
    # explode_outer plus a key filter keeps the rows of explode, but stops the
    # optimizer from adding size/isnotnull filters that would parse each
    # document again.  Map keys are never NULL.
    apps = parsed_snapshots(snapshots).select(
        "snapshot_id", "deployment", "taken_at",
        F.explode_outer("status.applications").alias("application", "app"),
    ).where(F.col("application").isNotNull())
    units = apps.select(
        "snapshot_id", "deployment", "taken_at", "application",
        F.explode_outer("app.units").alias("unit", "u"),
    )
    return units.select(
        "snapshot_id", "deployment", "taken_at", "application", "unit",
        unit_number(F.col("unit")).alias("unit_no"),
        F.col("u.`workload-status`.current").alias("workload_status"),
        F.col("u.`agent-status`.current").alias("agent_status"),
        F.col("u.machine").alias("machine"),
        F.col("u.`public-address`").alias("public_address"),
    ).dropDuplicates(["snapshot_id", "application", "unit"])


def status_machines(snapshots: DataFrame) -> DataFrame:
    """One row per parseable snapshot and machine, hardware split into fields."""
    machines = parsed_snapshots(snapshots).select(
        "snapshot_id", "deployment", "taken_at",
        F.explode_outer("status.machines").alias("machine", "m"),
    ).where(F.col("machine").isNotNull())
    hw = F.col("m.hardware")
    return machines.select(
        "snapshot_id", "deployment", "taken_at", "machine",
        F.col("m.`agent-status`.current").alias("agent_status"),
        hw.alias("hardware"),
        hardware_value(hw, "arch").alias("arch"),
        F.when(hardware_value(hw, "cores").rlike("^-?[0-9]+$"),
               hardware_value(hw, "cores").try_cast("bigint")).alias("cores"),
        hardware_value(hw, "mem").alias("mem"),
        hardware_value(hw, "availability-zone").alias("availability_zone"),
        F.col("machine").contains("/").alias("is_container"),
    ).dropDuplicates(["snapshot_id", "machine"])


def snapshot_parse_errors(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose document is NULL or not a JSON object, once per id."""
    bad = snapshots.where(~F.coalesce(parseable(F.col("doc")), F.lit(False)))
    return bad.select(
        "snapshot_id", "deployment", "taken_at",
        F.coalesce(F.length("doc"), F.lit(0)).cast("int").alias("doc_length"),
    ).dropDuplicates(["snapshot_id"])


def current_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each deployment's current document: the parseable snapshot with the
    greatest (taken_at, snapshot_id).  Columns: deployment, snapshot_id, taken_at.

    Only narrow columns are aggregated; the partial aggregate runs before the
    shuffle, so a deployment with many snapshots costs one row per task.
    """
    latest = (
        snapshots.where(parseable(F.col("doc")))
        .groupBy("deployment")
        .agg(F.max(F.struct("taken_at", "snapshot_id")).alias("cur"))
    )
    return latest.select("deployment", F.col("cur.snapshot_id").alias("snapshot_id"),
                         F.col("cur.taken_at").alias("taken_at"))


def current_rows(rows: DataFrame, current: DataFrame) -> DataFrame:
    """Restrict flattened rows to each deployment's current snapshot."""
    return rows.join(current.select("deployment", "snapshot_id"), ["deployment", "snapshot_id"], "left_semi")
