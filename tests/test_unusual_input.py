"""Input that once stopped a job or lost rows, on small made-up tables."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from fleetops.functions.text import is_json_object, utc_hour
from fleetops.plans import settings, status
from fleetops.plans.config import ISO_TIME, flatten_leaves
from fleetops.session import job_dir
from fleetops.sources.listings import resource_listing_rows
from fleetops.sources.yaml_docs import parse_yaml_stream


def test_deeply_nested_values_keep_their_leaves(spark):
    doc = "x"
    for i in range(70):
        doc = {f"k{i}": doc, "n": i}
    rows = spark.createDataFrame([(1, json.dumps(doc))], "id int, json string").select(
        "id", F.try_parse_json("json").alias("doc"))
    leaves = flatten_leaves(rows, ["id"], "doc").collect()
    assert len(leaves) == 71 and max(r.path.count(".") for r in leaves) == 69


def test_long_csv_field(spark):
    body = '"id","name"\n"1","' + 'a""b,' * 20_000 + '"\n"2","open\n'
    dumps = spark.createDataFrame([(1, "d", "network", "csv", None, body)],
                                  "dump_id long, deployment string, kind string, fmt string, collected_at timestamp, body string")
    assert [r.name for r in resource_listing_rows(dumps).collect()] == ['a"b,' * 20_000]


def test_json_object_must_be_alone(spark):
    texts = ['{"a":1}', ' {} ', '{"a":1} junk', '{"a":1}{"b":2}', '{"a":1},"x":{}', "[1]", '{"a":', None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    assert {r.i for r in rows.where(is_json_object(F.col("t"))).collect()} == {0, 1}


def test_date_keys_become_text():
    assert parse_yaml_stream("2024-01-02: {2024-01-03: x}") == (['{"2024-01-02": {"2024-01-03": "x"}}'], None)


def test_backup_times_with_fractions(spark):
    texts = ["2024-01-02T03:04:05+00:00", "2024-01-02T03:04:05.25+00:00", "2024-13-02T03:04:05+00:00", "later"]
    t = F.col("t")
    got = spark.createDataFrame([(x,) for x in texts], "t string").select(
        F.when(t.rlike(ISO_TIME), t.try_cast("timestamp")).isNotNull().alias("ok")).collect()
    assert [r.ok for r in got] == [True, True, False, False]


def test_hours_are_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = spark.sql("SELECT timestamp_seconds(7265) AS t").select(F.unix_seconds(utc_hour(F.col("t"))).alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.s == 7200


def test_kept_tables_read_back(spark, odd):
    for job, run, table in [("status_units", status.status_units, "units"),
                            ("snapshot_parse_errors", status.snapshot_parse_errors, "quarantine"),
                            ("validate_settings", settings.validate_settings, "violations")]:
        rows = run(spark, odd)
        kept = spark.read.parquet(f"{job_dir(spark, job, odd)}/{table}")
        assert rows.count() > 0 and rows.exceptAll(kept).isEmpty() and kept.exceptAll(rows).isEmpty()
