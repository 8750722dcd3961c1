"""Explicit schemas of the fleet tables and a reader that applies them.

Every table is read with a declared schema, never inferred, so a job sees the
same types on every run and Parquet scans prune to the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "recipes": """
        recipe string, friendly_name string, bundle_name string, clouds array<string>,
        required_apps array<string>,
        inputs array<struct<step: string, key: string, label: string, type: string,
                            default_value: string, choices: array<string>, required: boolean,
                            max_length: int>>,
        patches array<struct<step: string, key: string, value: string, op: string, patch: string>>,
        options_whitelist array<struct<application: string, option: string>>,
        desired_resources array<struct<kind: string, name: string>>,
        pool_target int, image_releases array<string>""",
    "charms": "charm string, endpoints array<struct<name: string, interface: string>>",
    "deployments": """
        deployment_id bigint, deployment string, controller string, model string, recipe string,
        provider_type string, cloud string, region string, created_at timestamp""",
    "step_settings": """
        setting_id bigint, deployment string, step string, key string, value string,
        entered_at timestamp""",
    "status_snapshots": "snapshot_id bigint, deployment string, taken_at timestamp, doc string",
    "kv_log": """
        op_id bigint, deployment string, session_id string, op string, kv_key string,
        kv_value string, ts timestamp""",
    "yaml_files": """
        file_id bigint, deployment string, host string, path string, kind string,
        collected_at timestamp, body string""",
    "resource_dumps": """
        dump_id bigint, deployment string, kind string, fmt string, source string,
        collected_at timestamp, body string""",
    "log_lines": """
        line_id bigint, stream string, host string, deployment string, application string,
        received_at timestamp, line string""",
    "scrape_targets": """
        target_id bigint, deployment string, job string,
        labels array<struct<name: string, value: string>>, discovered_at timestamp""",
    "metric_samples": """
        sample_id bigint, target_id bigint, deployment string, metric string, ts timestamp,
        value double, ingested_at timestamp""",
    "agent_health": "beat_id bigint, deployment string, agent string, ts timestamp, healthy boolean",
    "action_results": """
        result_id bigint, deployment string, run_id bigint, unit string, action string,
        test_name string, status string, stdout string, started_at timestamp,
        finished_at timestamp""",
    "task_attempts": """
        attempt_id bigint, deployment string, session_id string, task string,
        attempt_at timestamp, ok boolean, message string""",
}

# Tables whose rows may repeat: an exact copy carries the same id, so the id
# is the deduplication key.
ROW_IDS = {
    "step_settings": "setting_id",
    "status_snapshots": "snapshot_id",
    "kv_log": "op_id",
    "yaml_files": "file_id",
    "log_lines": "line_id",
    "metric_samples": "sample_id",
    "agent_health": "beat_id",
    "action_results": "result_id",
    "task_attempts": "attempt_id",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one fleet table below ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a fleet table as a stream of Parquet files arriving in ``folder``.

    Files named ``<name>.parquet`` or ``<name>*.parquet`` are picked up as
    they appear; the declared schema is applied, never inferred.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder.rstrip("/"))


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Drop repeated copies of rows (same id) from a table with repeats."""
    return df.dropDuplicates([ROW_IDS[name]])
