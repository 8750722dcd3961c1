"""Shared inputs of the fleet jobs, derived once per job from a table root."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.compaction import latest_per_key
from ..operators.readiness import judge, required_apps, snapshot_verdict
from ..session import cut_lineage
from ..sources import status as st
from ..sources.tables import distinct_rows, read_table
from ..sources.yaml_docs import yaml_document_rows


class Fleet:
    """Lazily built DataFrames over the fleet tables below ``base``.

    Each property is a plan, not a materialized result, except the narrow
    current-snapshot table and the parsed YAML documents; Spark reuses identical exchanges when one job
    refers to a property twice.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def distinct(self, name: str, where: Column | None = None) -> DataFrame:
        """The table without repeated rows; ``where`` picks rows before they are compared."""
        rows = self.table(name)
        return distinct_rows(rows if where is None else rows.where(where), name)

    @cached_property
    def recipes(self) -> DataFrame:
        return self.table("recipes")

    @cached_property
    def deployments(self) -> DataFrame:
        return self.table("deployments")

    @cached_property
    def documents(self) -> DataFrame:
        """Every YAML document of the collected files except templates.

        Parsed once and written to the shared checkpoint folder, however many
        parts of a job read it.
        """
        return cut_lineage(yaml_document_rows(self.table("yaml_files").where(F.col("kind") != "template")))

    @cached_property
    def bundle_documents(self) -> DataFrame:
        """Documents of each deployment's newest bundle file by (collected_at, file_id); no other file is parsed."""
        files = self.table("yaml_files").where(F.col("kind") == "bundle")
        newest = latest_per_key(files.select("deployment", "collected_at", "file_id"), ["deployment"], ["collected_at", "file_id"])
        return cut_lineage(yaml_document_rows(files.join(newest.select("deployment", "file_id"), ["deployment", "file_id"], "left_semi")))

    @cached_property
    def overlay_documents(self) -> DataFrame:
        """Documents of all overlay files: which of them is the newest readable one shows only when they are parsed."""
        return cut_lineage(yaml_document_rows(self.table("yaml_files").where(F.col("kind") == "overlay")))

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.table("status_snapshots")

    @cached_property
    def units(self) -> DataFrame:
        return st.status_units(self.snapshots)

    @cached_property
    def machines(self) -> DataFrame:
        return st.status_machines(self.snapshots)

    @cached_property
    def current(self) -> DataFrame:
        """(deployment, snapshot_id, taken_at) of each deployment's current document.

        One narrow row per deployment, written to the shared checkpoint
        folder so that every job using it reads the same result without
        another pass over the archive.
        """
        return cut_lineage(st.current_snapshots(self.snapshots))

    @cached_property
    def current_docs(self) -> DataFrame:
        """The snapshot rows of current documents, chosen before any JSON is parsed.

        The archive holds many snapshots per deployment; only the current one
        is flattened.
        """
        return self.snapshots.join(self.current.select("deployment", "snapshot_id"), ["deployment", "snapshot_id"],
                                   "left_semi")

    @cached_property
    def current_units(self) -> DataFrame:
        return st.status_units(self.current_docs)

    @cached_property
    def current_machines(self) -> DataFrame:
        return st.status_machines(self.current_docs)

    @cached_property
    def required(self) -> DataFrame:
        return required_apps(self.deployments, self.recipes)

    @cached_property
    def readiness(self) -> DataFrame:
        """(deployment, verdict, blocker) for every deployment."""
        obs = self.current_units.where(F.col("unit").isNotNull()).select("deployment", "unit", "workload_status")
        return judge(self.deployments.select("deployment"), self.required, obs, ["deployment"])

    @cached_property
    def snapshot_verdicts(self) -> DataFrame:
        """(deployment, snapshot_id, taken_at, verdict, blocker) per parseable snapshot, each judged by its own document."""
        judged = st.parsed_snapshots(self.snapshots).join(self.required_lists, "deployment", "left").select(
            "deployment", "snapshot_id", "taken_at",
            snapshot_verdict(F.col("status"), F.coalesce("required_apps", F.array().cast("array<string>"))).alias("v"))
        return judged.select("deployment", "snapshot_id", "taken_at", "v.*").dropDuplicates(["snapshot_id"])

    @cached_property
    def required_lists(self) -> DataFrame:
        """(deployment, required_apps): the applications that must be active, in order, empty if there are none."""
        return self.deployments.select("deployment", "recipe").join(self.recipes.select("recipe", "required_apps"), "recipe", "left") \
            .select("deployment", F.coalesce("required_apps", F.array().cast("array<string>")).alias("required_apps"))
