"""Joining points with intervals, and the log lines kept for each incident."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetops.operators.intervals import points_in_intervals
from fleetops.plans import incidents
from fleetops.session import job_dir


def test_points_in_intervals_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    points = [(rng.choice("ab"), i, rng.randrange(0, 200_000)) for i in range(500)]
    bound = lambda: rng.choice([None, *(rng.randrange(-50_000, 250_000) for _ in range(5)), rng.choice(points)[2]])
    spans = [(rng.choice("abc"), i, bound(), bound()) for i in range(80)]
    time = lambda name: F.timestamp_seconds(name).alias(name)
    p = spark.createDataFrame(points, "key string, point long, at long").select("key", "point", time("at"))
    s = spark.createDataFrame(spans, "key string, span long, low long, high long").select("key", "span", time("low"), time("high"))
    got = points_in_intervals(p, s, ["key"], "at", "low", "high").select("span", "point").collect()
    expected = {(span, point) for k, span, low, high in spans for key, point, at in points
                if k == key and (low is None or at > low) and (high is None or at < high)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert points_in_intervals(p.limit(0), s, ["key"], "at", "low", "high").isEmpty()


def test_lines_of_incidents_are_kept(spark, small):
    report = incidents.error_incidents(spark, small)
    lines = spark.read.parquet(f"{job_dir(spark, 'error_incidents', small)}/lines")
    assert lines.count() == report.agg(F.sum("error_lines")).first()[0] > 0
