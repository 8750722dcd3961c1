"""Configuration file jobs: accounts, client configs, backups and value layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.compaction import latest_per_key
from ..operators.ranking import retention_split as split_by_rank
from ..session import cut_lineage, job_dir
from ..sources.results import write_table
from ..sources.yaml_docs import yaml_document_rows
from .fleet import Fleet

# Output fields per provider type: (detail field, output field).  Secrets
# such as passwords and secret keys are never mapped.
ACCOUNT_FIELDS = {
    "privcloud": [("username", "username"), ("tenant-name", "project-name"),
                  ("user-domain-name", "user-domain-name"), ("project-domain-name", "project-domain-name")],
    "vcenter": [("user", "user")],
    "pubcloud-a": [("access-key", "access-key-id")],
    "pubcloud-b": [("file", "file")],
}
# Region is added under this name for these providers.
REGION_FIELD = {"privcloud": "region", "vcenter": "datacenter"}

# Detail fields each provider's account must have.
NEEDED_FIELDS = {
    "privcloud": ["username", "password", "tenant-name", "user-domain-name", "project-domain-name"],
    "vcenter": ["user", "password"],
    "pubcloud-a": ["access-key", "secret-key"],
    "pubcloud-b": ["file"],
}

BACKUP_KEEP = 10
ISO_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$"  # with offset


def yaml_document_rows_job(spark: SparkSession, base: str) -> DataFrame:
    """Every collected YAML file (templates aside) as one row per document."""
    return yaml_document_rows(Fleet(spark, base).table("yaml_files").where(F.col("kind") != "template"))


def docs_of_kind(fl: Fleet, kind: str) -> DataFrame:
    """Documents of one kind of file, parsed once and written, with their file's host and time."""
    files = fl.table("yaml_files").where(F.col("kind") == kind)
    docs = cut_lineage(yaml_document_rows(files))
    meta = files.select("file_id", "host", "collected_at").dropDuplicates(["file_id"])
    return docs.join(meta, "file_id")


def _map_type(text: Column, t: str) -> Column:
    return F.try_variant_get(F.try_parse_json(text), "$", t)


def account_details(fl: Fleet) -> DataFrame:
    """(deployment, provider_type, region, credential, details) of each deployment's account.

    The account file is the newest readable credentials file (first
    document); the root is ``local-credentials`` when present, else
    ``credentials``; the cloud entry is the deployment's cloud.  A deployment
    without a file or without its cloud entry gets one row with NULL
    credential and ``has_cloud`` false.
    """
    docs = docs_of_kind(fl, "credentials").where(F.col("ok") & (F.col("doc_no") == 0))
    newest = latest_per_key(docs.select("deployment", "collected_at", "file_id", "json"),
                            ["deployment"], ["collected_at", "file_id"])
    root = F.when(F.array_contains(F.json_object_keys("json"), "local-credentials"),
                  F.try_variant_get(F.try_parse_json("json"), "$.local-credentials", "map<string,variant>")) \
        .otherwise(F.try_variant_get(F.try_parse_json("json"), "$.credentials", "map<string,variant>"))
    j = fl.deployments.select("deployment", "provider_type", "cloud", "region").join(
        newest.select("deployment", root.alias("_root")), "deployment", "left")
    entry = F.try_element_at(F.col("_root"), F.col("cloud"))
    creds = F.try_variant_get(entry, "$.cloud-credentials", "map<string,variant>")
    with_entry = j.select("deployment", "provider_type", "region", entry.isNotNull().alias("has_cloud"),
                          creds.alias("_c"))
    exploded = with_entry.select("deployment", "provider_type", "region", "has_cloud",
                                 F.explode_outer("_c").alias("credential", "_v"))
    return exploded.select("deployment", "provider_type", "region", "has_cloud", "credential",
                           F.try_variant_get(F.col("_v"), "$.details", "map<string,string>").alias("details"))


def normalize_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Each deployment's non-secret account fields renamed per provider, plus region."""
    acc = account_details(Fleet(spark, base)).where(F.col("credential").isNotNull())
    parts = []
    for provider, pairs in ACCOUNT_FIELDS.items():
        p = acc.where(F.col("provider_type") == provider)
        entries = [F.struct(F.lit(out).alias("field"), F.col("details")[src].alias("value")) for src, out in pairs]
        if provider in REGION_FIELD:
            entries.append(F.struct(F.lit(REGION_FIELD[provider]).alias("field"), F.col("region").alias("value")))
        parts.append(p.select("deployment", "credential", F.explode(F.array(*entries)).alias("_f")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("deployment", "credential", "_f.field", "_f.value").where(F.col("value").isNotNull())


def credential_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Account fields a provider needs that are absent, or a missing account altogether."""
    acc = account_details(Fleet(spark, base)).where(F.col("provider_type").isin(list(NEEDED_FIELDS)))
    no_record = acc.where(~F.coalesce(F.col("has_cloud"), F.lit(False))).select(
        "deployment", F.lit(None).cast("string").alias("credential"), F.lit("*").alias("missing_field")).distinct()
    parts = [no_record]
    details = F.coalesce(F.col("details"), F.create_map().cast("map<string,string>"))
    for provider, needed in NEEDED_FIELDS.items():
        p = acc.where((F.col("provider_type") == provider) & F.col("credential").isNotNull())
        parts.append(p.select("deployment", "credential",
                              F.explode(F.filter(F.array(*[F.lit(f) for f in needed]),
                                                 lambda f: F.try_element_at(details, f).isNull()))
                              .alias("missing_field")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def renamed_configs(fl: Fleet) -> DataFrame:
    """Client config entries with the first user, cluster and context renamed to the model."""
    docs = docs_of_kind(fl, "client_config").where(F.col("ok") & (F.col("doc_no") == 0))
    j = docs.join(fl.deployments.select("deployment", "model"), "deployment")
    v = F.try_parse_json("json")
    sections = []
    for section in ("users", "clusters", "contexts"):
        arr = F.try_variant_get(v, f"$.{section}", "array<variant>")
        sections.append(j.select("file_id", "deployment", "host", "collected_at", "model",
                                 F.lit(section).alias("section"),
                                 F.posexplode(arr).alias("position", "_e")))
    e = sections[0].unionByName(sections[1]).unionByName(sections[2])
    first = F.col("position") == 0
    is_ctx = F.col("section") == "contexts"
    name = F.when(first, F.col("model")).otherwise(F.try_variant_get("_e", "$.name", "string"))
    ref_c = F.when(is_ctx, F.when(first, F.col("model")).otherwise(
        F.try_variant_get("_e", "$.context.cluster", "string")))
    ref_u = F.when(is_ctx, F.when(first, F.col("model")).otherwise(
        F.try_variant_get("_e", "$.context.user", "string")))
    return e.select("file_id", "deployment", "host", "collected_at", "section",
                    F.col("position").cast("int").alias("position"), name.alias("name"),
                    ref_c.alias("ref_cluster"), ref_u.alias("ref_user"))


def rename_config_references(spark: SparkSession, base: str) -> DataFrame:
    """Client config entries, first user/cluster/context renamed to the deployment's model."""
    return renamed_configs(Fleet(spark, base)).drop("host", "collected_at")


def client_config_merge(spark: SparkSession, base: str) -> DataFrame:
    """All renamed client configs of each host merged; the newest config wins name clashes.

    The merged entries are written per host below the job folder.
    """
    r = renamed_configs(Fleet(spark, base))
    best = r.groupBy("host", "section", "name").agg(
        F.max(F.struct("collected_at", "file_id", (-F.col("position")).alias("_p"),
                       "deployment", "ref_cluster", "ref_user")).alias("_w"))
    merged = best.select("host", "section", "name", F.col("_w.file_id").alias("file_id"),
                         F.col("_w.deployment").alias("deployment"), F.col("_w.ref_cluster").alias("ref_cluster"),
                         F.col("_w.ref_user").alias("ref_user"))
    path = f"{job_dir(spark, 'client_config_merge', base)}/merged"
    write_table(merged, path, ["host"])
    return spark.read.schema(merged.schema).parquet(path).select("host", "section", "name", "file_id", "deployment",
                                           "ref_cluster", "ref_user")


def backups(fl: Fleet) -> DataFrame:
    files = fl.distinct("yaml_files", F.col("kind") == "client_config_backup")
    suffix = F.regexp_extract("path", r"config\.backup\.(.*)$", 1)
    taken = F.when(suffix.rlike(ISO_TIME), suffix.try_cast("timestamp"))
    return files.select("file_id", "host", "deployment", taken.alias("taken_at"))


def retention(fl: Fleet) -> DataFrame:
    return split_by_rank(backups(fl), ["host"], [F.col("taken_at").desc_nulls_last(), F.col("file_id").desc()],
                         BACKUP_KEEP, "file_id")


def retention_split(spark: SparkSession, base: str) -> DataFrame:
    """Client config backups per host: the newest ten kept, the rest expired."""
    return retention(Fleet(spark, base))


def backup_retention_report(spark: SparkSession, base: str) -> DataFrame:
    """Per host: backups, kept, expired, oldest kept and newest time.  Expired ones are written."""
    split = retention(Fleet(spark, base))
    path = f"{job_dir(spark, 'backup_retention', base)}/expired"
    write_table(split.where(F.col("status") == "expired"), path)
    return split.groupBy("host").agg(
        F.count(F.lit(1)).alias("backups"),
        F.count(F.when(F.col("status") == "kept", 1)).alias("kept"),
        F.count(F.when(F.col("status") == "expired", 1)).alias("expired"),
        F.min(F.when(F.col("status") == "kept", F.col("taken_at"))).alias("oldest_kept_at"),
        F.max("taken_at").alias("newest_at"),
    )


def flatten_leaves(df: DataFrame, keys: list[str], doc: str) -> DataFrame:
    """Flatten nested mappings into (keys, path, value) leaves.

    Paths join mapping keys with '.'; a leaf is any non-mapping value, given
    as text (NULL for null).  Each round expands one level of every row that
    still holds a mapping, for all documents at once, until none is left.
    What is left is written between rounds, so no round repeats another's work.
    """
    start = df.select(*keys, F.try_variant_get(F.col(doc), "$", "map<string,variant>").alias("_m"))
    level = start.select(*keys, F.explode("_m").alias("path", "_v"))
    leaves = None
    while True:
        level = cut_lineage(level)
        is_map = F.schema_of_variant(F.col("_v")).startswith("OBJECT")
        done = level.where(~is_map).select(*keys, "path", F.col("_v").cast("string").alias("value"))
        leaves = done if leaves is None else leaves.unionByName(done)
        deeper = level.where(is_map).select(
            *keys, "path", F.explode(F.try_variant_get(F.col("_v"), "$", "map<string,variant>")).alias("_k", "_v2"))
        if level.where(is_map).isEmpty():
            return leaves
        level = deeper.select(*keys, F.concat_ws(".", "path", "_k").alias("path"), F.col("_v2").alias("_v"))


def merge_value_layers(spark: SparkSession, base: str) -> DataFrame:
    """Each deployment's effective chart values; higher layers override lower ones."""
    fl = Fleet(spark, base)
    docs = docs_of_kind(fl, "values").where(F.col("ok") & (F.col("doc_no") == 0)).where(
        F.schema_of_variant(F.try_parse_json("json")).startswith("OBJECT"))
    layered = docs.select("file_id", "deployment", "path", F.try_parse_json("json").alias("_doc"),
                          F.regexp_extract("path", r"values/([0-9]+)-", 1).try_cast("int").alias("priority"))
    leaves = flatten_leaves(layered.withColumnRenamed("path", "layer"), ["file_id", "deployment", "layer", "priority"],
                            "_doc")
    best = leaves.groupBy("deployment", "path").agg(
        F.max(F.struct("priority", "file_id", "value", "layer")).alias("_w"))
    return best.select("deployment", "path", F.col("_w.value").alias("value"),
                       F.col("_w.layer").alias("winning_layer"))
