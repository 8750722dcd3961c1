"""Retention splits and retry budgets against plain Python over small made-up histories."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetops.operators.ranking import retention_split, retry_outcomes


def test_retention_keeps_newest_per_group(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 3, 1)
    rows, fid = [], 0
    # One host with most backups, small hosts, and backups without a parsable time.
    for host, n in (("hot", 300), ("small", 4), ("ten", 10), ("eleven", 11)):
        for _ in range(n):
            fid += 1
            taken = None if rng.random() < 0.05 else start + dt.timedelta(minutes=rng.randint(0, 5000))
            rows.append((fid, host, taken))
    df = spark.createDataFrame(rows, "file_id bigint, host string, taken_at timestamp")
    got = {r.file_id: r.status for r in retention_split(
        df, ["host"], [F.col("taken_at").desc_nulls_last(), F.col("file_id").desc()], 10, "file_id").collect()}
    expected = {}
    for host in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == host),
                      key=lambda r: (r[2] is not None, r[2] or dt.datetime.min, r[0]), reverse=True)
        for i, r in enumerate(mine):
            expected[r[0]] = "kept" if i < 10 else "expired"
    assert got == expected


def classify(history, budget):
    allowed = budget + 1
    ordered = sorted(history)
    for n, (_, _, ok) in enumerate(ordered, start=1):
        if ok:
            if n <= allowed:
                return "succeeded", n
            break
    if len(ordered) >= allowed:
        return "exhausted", allowed
    return "pending", len(ordered)


@pytest.mark.parametrize("seed", [1, 2])
def test_retry_outcomes_match_sequential_count(spark, seed):
    rng = random.Random(seed)
    start = dt.datetime(2026, 2, 1)
    rows, aid = [], 0
    budgets = {}
    # One busy history, many short ones; ok may be NULL or arrive after the budget.
    for h in range(40):
        n = 500 if h == 0 else rng.randint(1, 9)
        budgets[h] = rng.choice([0, 2, 5])
        for _ in range(n):
            aid += 1
            ok = rng.choice([False, False, False, True, None]) if h else (aid % 97 == 0)
            rows.append((f"d{h % 3}", f"s{h}", "task", start + dt.timedelta(seconds=rng.randint(0, 10**6)),
                         aid, ok, budgets[h]))
    df = spark.createDataFrame(
        rows, "deployment string, session_id string, task string, attempt_at timestamp, attempt_id bigint, "
              "ok boolean, budget int")
    got = {(r.deployment, r.session_id): (r.outcome, r.attempts) for r in retry_outcomes(
        df, ["deployment", "session_id", "task"], ["attempt_at", "attempt_id"], "ok", F.col("budget")).collect()}
    expected = {}
    for h in range(40):
        hist = [(r[3], r[4], r[5]) for r in rows if r[1] == f"s{h}"]
        expected[(f"d{h % 3}", f"s{h}")] = classify(hist, budgets[h])
    assert got == expected
