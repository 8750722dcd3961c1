"""Sizing: what bundles ask of their machines against what the machines have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import hardware_value
from .fleet import Fleet
from .topology import base_applications, chosen_bundle_docs

RESOURCES = ("cores", "mem", "root-disk")
# Megabytes in each unit of memory or disk; a plain number is in megabytes.
MEGABYTES = {"": 1, "M": 1, "G": 1024, "T": 1024 * 1024}


def quantity(hardware: Column, resource: str) -> Column:
    """Amount of a resource in a ``key=value`` text, in cores or megabytes; NULL if absent or of another form."""
    value = hardware_value(hardware, resource)
    if resource == "cores":
        return F.when(value.rlike("^[0-9]+$"), value.try_cast("bigint"))
    scale = F.element_at(F.create_map(*[F.lit(x) for item in MEGABYTES.items() for x in item]), F.regexp_extract(value, "[MGT]?$", 0))
    return F.when(value.rlike("^[0-9]+[MGT]?$"), F.try_multiply(F.regexp_extract(value, "^[0-9]+", 0).try_cast("bigint"), scale))


def amounts(text: str, name: str) -> Column:
    return F.array(*[F.struct(F.lit(r).alias("resource"), quantity(F.col(text), r).alias(name)) for r in RESOURCES])


def undersized_machines(spark: SparkSession, base: str) -> DataFrame:
    """Units whose machine has fewer cores, less memory or less disk than their application's constraints ask for."""
    fl = Fleet(spark, base)
    wanted = base_applications(chosen_bundle_docs(fl)).select("deployment", "application", F.inline(amounts("constraints", "wanted"))) \
        .where(F.col("wanted").isNotNull())
    actual = fl.current_machines.select("deployment", "machine", F.inline(amounts("hardware", "actual"))) \
        .where(F.col("actual").isNotNull())
    units = fl.current_units.where(F.col("unit").isNotNull()).select("deployment", "application", "unit", "machine")
    return units.join(wanted, ["deployment", "application"]).join(actual, ["deployment", "machine", "resource"]) \
        .where(F.col("actual") < F.col("wanted")) \
        .select("deployment", "application", "unit", "machine", "resource", "wanted", "actual")
