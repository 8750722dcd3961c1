"""Reconcile jobs: what each private-cloud deployment wants but lacks.

The reconcile scripts listed cloud resources and created whatever was
missing, one deployment at a time.  Here the collected listings of the whole
fleet are compared with what every recipe wants; the output is a plan of
what to create, and nothing is created.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.compaction import latest_per_key
from ..session import job_dir
from ..sources import listings
from ..sources.results import write_results, write_table
from .fleet import Fleet

# Image attributes per hypervisor architecture:
# (image_arch, image_type, disk_format, firmware).
IMAGE_ARCHES = {
    "x86_64": ("amd64", "disk1.img", "raw", "bios"),
    "aarch64": ("arm64", "uefi1.img", "qcow2", "uefi"),
}


def resource_listing_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per resource listed in any CSV, JSON or table dump."""
    return listings.resource_listing_rows(Fleet(spark, base).table("resource_dumps"))


def first_nameserver(spark: SparkSession, base: str) -> DataFrame:
    """The first nameserver of every collected resolver file."""
    return listings.first_nameserver(Fleet(spark, base).table("resource_dumps"))


def observed(fl: Fleet) -> DataFrame:
    """Listing rows of each deployment's latest dump of every kind."""
    dumps = fl.table("resource_dumps")
    latest = latest_per_key(dumps.where(F.col("kind") != "resolv_conf").select(
        "deployment", "kind", "collected_at", "dump_id"), ["deployment", "kind"], ["collected_at", "dump_id"])
    # Only the latest dumps are parsed.
    return listings.resource_listing_rows(dumps.join(latest.select("dump_id"), "dump_id", "left_semi"))


def recipe_of(fl: Fleet, *fields: str) -> DataFrame:
    """Deployments with recipe fields."""
    return fl.deployments.select("deployment", "recipe").join(
        fl.recipes.select("recipe", *fields), "recipe")


def missing(fl: Fleet, seen: DataFrame) -> DataFrame:
    wanted = recipe_of(fl, "desired_resources").select(
        "deployment", F.explode("desired_resources").alias("r")).select(
        "deployment", F.col("r.kind").alias("kind"), F.col("r.name").alias("name")).distinct()
    return wanted.join(seen.select("deployment", "kind", "name"), ["deployment", "kind", "name"], "left_anti")


def missing_resources(spark: SparkSession, base: str) -> DataFrame:
    """Named resources each deployment's recipe wants that its latest listings lack."""
    fl = Fleet(spark, base)
    return missing(fl, observed(fl))


def images(fl: Fleet, seen: DataFrame) -> DataFrame:
    arches = seen.where(F.col("kind") == "hypervisor").select("deployment", F.col("arch").alias("host_arch")).distinct()
    rel = recipe_of(fl, "image_releases").where(F.size(F.coalesce("image_releases", F.array())) > 0)
    j = arches.join(rel, "deployment")

    def attr(i: int):
        e = None
        for arch, values in IMAGE_ARCHES.items():
            e = F.when(F.col("host_arch") == arch, F.lit(values[i])) if e is None else \
                e.when(F.col("host_arch") == arch, F.lit(values[i]))
        return e

    known = F.col("host_arch").isin(list(IMAGE_ARCHES))
    plan = j.where(known).select(
        "deployment", "host_arch", F.explode("image_releases").alias("release"),
        attr(0).alias("image_arch"), attr(1).alias("_type"), attr(2).alias("disk_format"),
        attr(3).alias("firmware"),
    ).select(
        "deployment", "host_arch", "release",
        F.concat_ws("-", "release", F.lit("kvm"), "image_arch").alias("image_name"), "image_arch",
        F.concat(F.col("release"), F.lit("-server-cloudimg-"), F.col("image_arch"), F.lit("-"),
                 F.col("_type")).alias("image_file"),
        "disk_format", "firmware", F.lit("planned").alias("status"),
    )
    present = seen.where(F.col("kind") == "image").select("deployment", F.col("name").alias("image_name"))
    plan = plan.join(present, ["deployment", "image_name"], "left_anti")
    unsupported = j.where(~known | F.col("host_arch").isNull()).select(
        "deployment", "host_arch", *[F.lit(None).cast("string").alias(c) for c in
                                     ("release", "image_name", "image_arch", "image_file", "disk_format", "firmware")],
        F.lit("unsupported").alias("status"))
    cols = ["deployment", "host_arch", "release", "image_name", "image_arch", "image_file", "disk_format",
            "firmware", "status"]
    return plan.select(*cols).unionByName(unsupported.select(*cols))


def plan_images(spark: SparkSession, base: str) -> DataFrame:
    """Images to import per hypervisor architecture and recipe release, minus those present."""
    fl = Fleet(spark, base)
    return images(fl, observed(fl))


def pools(fl: Fleet, seen: DataFrame) -> DataFrame:
    target = recipe_of(fl, "pool_target").where(F.col("pool_target").isNotNull())
    counts = seen.where(F.col("kind") == "floatingip").groupBy("deployment").agg(F.count(F.lit(1)).alias("_n"))
    j = target.join(counts, "deployment", "left")
    pool = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return j.select("deployment", pool.alias("pool"),
                    F.greatest(F.col("pool_target") - pool, F.lit(0)).cast("bigint").alias("deficit"))


def pool_deficit(spark: SparkSession, base: str) -> DataFrame:
    """Floating address pool size and how many addresses to add to reach the target."""
    fl = Fleet(spark, base)
    return pools(fl, observed(fl))


def resource_reconcile_plan(spark: SparkSession, base: str) -> DataFrame:
    """Everything to create per private-cloud deployment; nothing is created.

    The listings are parsed once and written, the plan is written as a
    table, and one result record per deployment summarizes it.
    """
    fl = Fleet(spark, base)
    out = job_dir(spark, "resource_reconcile_plan", base)
    write_table(observed(fl), f"{out}/observed")
    seen = spark.read.parquet(f"{out}/observed")
    plan = missing(fl, seen).select("deployment", "kind", "name", F.lit(1).cast("bigint").alias("count")).unionByName(
        images(fl, seen).where(F.col("status") == "planned").select(
            "deployment", F.lit("image").alias("kind"), F.col("image_name").alias("name"),
            F.lit(1).cast("bigint").alias("count"))).unionByName(
        pools(fl, seen).where(F.col("deficit") > 0).select(
            "deployment", F.lit("floatingip").alias("kind"), F.lit("").alias("name"),
            F.col("deficit").alias("count")))
    write_table(plan, f"{out}/plan")
    plan = spark.read.parquet(f"{out}/plan")
    counts = plan.groupBy("deployment").agg(F.sum("count").alias("_n"))
    wanting = recipe_of(fl, "desired_resources", "image_releases", "pool_target").where(
        (F.size(F.coalesce("desired_resources", F.array())) > 0) | (F.size(F.coalesce("image_releases", F.array())) > 0)
        | F.col("pool_target").isNotNull())
    records = wanting.select("deployment").distinct().join(counts, "deployment", "left").select(
        "deployment", F.concat(F.lit("Plan: create "), F.coalesce("_n", F.lit(0)).cast("string"), F.lit(" resources")).alias("message"),
        F.lit(0).alias("returnCode"), F.lit(True).alias("isComplete"))
    write_results(records, f"{out}/records", [])
    return plan
