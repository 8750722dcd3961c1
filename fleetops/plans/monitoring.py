"""Monitoring jobs: relabelled scrape targets and dashboard panels.

The monitoring add-on scrapes three jobs: the API servers (kept by service
and port), and node and container metrics proxied through the API server
with node labels copied onto the targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import relabel
from ..session import job_dir
from ..sources.results import write_table
from .fleet import Fleet
from .state import deployment_vars

# The relabel rules of the three scrape jobs.
KEEP_SOURCES = ["__meta_kubernetes_namespace", "__meta_kubernetes_service_name",
                "__meta_kubernetes_endpoint_port_name"]
KEEP_REGEX = "default;kubernetes;https"
NODE_LABEL_REGEX = "__meta_kubernetes_node_label_(.+)"
NODE_NAME = "__meta_kubernetes_node_name"
NODE_PATH = {"node": "/api/v1/nodes/$1/proxy/metrics", "container": "/api/v1/nodes/$1/proxy/metrics/cadvisor"}
DEFAULT_PATH = "/metrics"


def targets(fl: Fleet, *jobs: str) -> DataFrame:
    return fl.table("scrape_targets").where(F.col("job").isin(*jobs))


def kept_apiservers(fl: Fleet) -> DataFrame:
    t = targets(fl, "apiserver")
    return t.where(relabel.keep(F.col("labels"), KEEP_SOURCES, KEEP_REGEX))


def relabel_keep(spark: SparkSession, base: str) -> DataFrame:
    """API server targets whose namespace;service;port match the keep rule."""
    return kept_apiservers(Fleet(spark, base)).select("target_id", "deployment")


def mapped_nodes(fl: Fleet) -> DataFrame:
    t = targets(fl, "node", "container")
    return t.select("target_id", "deployment", "job", "labels",
                    relabel.labelmap(relabel.label_map(F.col("labels")), NODE_LABEL_REGEX).alias("_labels"))


def relabel_labelmap(spark: SparkSession, base: str) -> DataFrame:
    """Node and container target labels with node labels copied to their short names."""
    m = mapped_nodes(Fleet(spark, base))
    return m.select("target_id", F.explode("_labels").alias("name", "value"))


def replaced_nodes(fl: Fleet) -> DataFrame:
    m = mapped_nodes(fl)
    api = deployment_vars(fl).where(F.col("token") == "API_ENDPOINT").select("deployment", F.col("value").alias("_api"))
    j = m.join(api, "deployment", "left")
    address = F.coalesce(F.col("_api"), relabel.label(F.col("labels"), "__address__"))
    node = relabel.label(F.col("labels"), NODE_NAME)
    existing = relabel.label(F.col("labels"), "__metrics_path__")
    path = F.when(F.col("job") == "node", relabel.replace(node, "(.+)", NODE_PATH["node"], existing)) \
        .otherwise(relabel.replace(node, "(.+)", NODE_PATH["container"], existing))
    return j.select("target_id", "deployment", "job", "_labels", address.alias("address"), path.alias("metrics_path"))


def relabel_replace(spark: SparkSession, base: str) -> DataFrame:
    """Node and container targets' scrape address and metrics path."""
    return replaced_nodes(Fleet(spark, base)).select("target_id", "address", "metrics_path")


def public_labels(labels_map) -> F.Column:
    entries = F.filter(F.map_entries(labels_map), lambda e: ~e["key"].startswith("__"))
    return F.array_join(F.transform(F.array_sort(entries), lambda e: F.concat(e["key"], F.lit("="), e["value"])), ",")


def scrape_target_build(spark: SparkSession, base: str) -> DataFrame:
    """Final scrape targets of every job with address, path and public labels, written per deployment."""
    fl = Fleet(spark, base)
    api = kept_apiservers(fl).select(
        "target_id", "deployment", "job",
        relabel.label(F.col("labels"), "__address__").alias("address"),
        F.coalesce(relabel.label(F.col("labels"), "__metrics_path__"), F.lit(DEFAULT_PATH)).alias("metrics_path"),
        public_labels(relabel.label_map(F.col("labels"))).alias("labels"))
    nodes = replaced_nodes(fl).select(
        "target_id", "deployment", "job", "address",
        F.coalesce("metrics_path", F.lit(DEFAULT_PATH)).alias("metrics_path"),
        public_labels(F.col("_labels")).alias("labels"))
    out = api.unionByName(nodes)
    path = f"{job_dir(spark, 'scrape_target_build', base)}/targets"
    write_table(out, path, ["deployment"])
    return spark.read.schema(out.schema).parquet(path).select("target_id", "deployment", "job", "address", "metrics_path", "labels")


def metric_dashboard_panels(spark: SparkSession, base: str) -> DataFrame:
    """One dashboard panel per deployment, scrape job and metric.

    A panel summarizes the series of one metric across the deployment's
    targets of one job: how many series and samples, the time range, the
    spread of sample values, the mean of every series' latest value, and for
    'up' the share of samples at 1.  NaN (staleness markers) and repeated
    samples are left out.
    """
    fl = Fleet(spark, base)
    s = fl.distinct("metric_samples").where(F.col("value").isNotNull() & ~F.isnan("value"))
    jobs = fl.table("scrape_targets").select("target_id", "job")
    j = s.join(jobs, "target_id", "left").withColumn("job", F.coalesce("job", F.lit("unknown")))
    latest = j.groupBy("deployment", "job", "metric", "target_id").agg(
        F.max(F.struct("ts", "sample_id", "value")).alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.min("ts").alias("_from"), F.max("ts").alias("_to"), F.min("value").alias("_min"),
        F.max("value").alias("_max"), F.sum("value").alias("_sum"),
        F.count(F.when(F.col("value") == 1.0, 1)).alias("_ones"))
    panel = latest.groupBy("deployment", "job", "metric").agg(
        F.count(F.lit(1)).alias("series"), F.sum("_n").alias("samples"),
        F.min("_from").alias("from_ts"), F.max("_to").alias("to_ts"),
        F.min("_min").alias("min_value"), F.max("_max").alias("max_value"),
        (F.sum("_sum") / F.sum("_n")).alias("mean_value"),
        F.avg("_last.value").alias("mean_latest"),
        F.when(F.first("metric") == "up", F.sum("_ones") / F.sum("_n")).alias("up_ratio"))
    return panel.withColumn("panel", F.concat_ws(" / ", "job", "metric"))
