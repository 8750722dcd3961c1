"""Approximate aggregates stay within their stated error of the exact answer."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from fleetops.plans import health, status, telemetry

from .oracle import duck

TABLE_SETS = ["tiny", "odd", "small"]


def rank_ok(sorted_values, value, q, slack) -> bool:
    """True when ``value`` is a member whose 1-based rank lies within ``slack`` of q·n."""
    lo, hi = bisect_left(sorted_values, value), bisect_right(sorted_values, value)
    if lo == hi:
        return False
    target = q * len(sorted_values)
    # Tied values occupy ranks lo+1 .. hi; any of them may be the one meant.
    return lo + 1 - slack <= target <= hi + slack


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_series_estimate_within_five_percent(spark, request, tables):
    base = request.getfixturevalue(tables)
    exact = dict(duck(base).execute(
        "SELECT deployment, count(DISTINCT (target_id, metric)) FROM metric_samples GROUP BY deployment").fetchall())
    got = {r.deployment: r.series_estimate for r in telemetry.approx_series_count(spark, base).collect()}
    assert set(got) == set(exact)
    for dep, n in exact.items():
        assert abs(got[dep] - n) <= 0.05 * n, (dep, got[dep], n)


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_metric_quantiles_have_rank_error_below_one_percent(spark, request, tables):
    base = request.getfixturevalue(tables)
    rows = duck(base).execute(
        "SELECT metric, value FROM (SELECT DISTINCT ON (sample_id) sample_id, metric, value FROM metric_samples) "
        "WHERE value IS NOT NULL AND NOT isnan(value) AND CAST(value AS VARCHAR) <> 'nan'").fetchall()
    values = defaultdict(list)
    for metric, value in rows:
        if not math.isnan(value):
            values[metric].append(value)
    got = telemetry.approx_metric_quantiles(spark, base).collect()
    assert {r.metric for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.metric])
        assert r.n_values == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(vs, v, q, 0.01 * len(vs)), (r.metric, q, v)


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_top_messages_cover_the_exact_top_twenty(spark, request, tables):
    base = request.getfixturevalue(tables)
    errors = [r.message for r in telemetry.parse_logs(spark, base).collect()
              if r.level is not None and r.level.upper() == "ERROR"]
    exact = Counter(errors)
    n = len(errors)
    got = {r.message: r.est_count for r in telemetry.approx_top_log_messages(spark, base).collect()}
    assert len(got) <= 20
    for message, est in got.items():
        assert abs(est - exact[message]) <= 0.002 * n, message
    counts = sorted(exact.values(), reverse=True)
    twentieth = counts[19] if len(counts) >= 20 else 0
    for message, c in exact.items():
        if c > twentieth + 0.004 * n:
            assert message in got, message


def test_top_messages_of_skewed_logs(spark, tmp_path):
    """A few messages make up most lines, thousands occur once, and one line is delivered many times."""
    often = [f"[error] disk {i} is full" for i in range(30) for _ in range(2000 // (i + 1))]
    lines = often + [f"[error] job {i} failed" for i in range(30_000)]
    rows = [(i, line) for i, line in enumerate(lines)] + [(len(lines) - 1, lines[-1])] * 3000
    raw = spark.createDataFrame(rows, "line_id long, line string").selectExpr(
        "line_id", "'container' AS stream", "'h' AS host", "'d' AS deployment", "'a' AS application",
        "timestamp_seconds(line_id) AS received_at", "concat('a/0: level=error msg=\"', substring(line, 9), '\"') AS line")
    raw.write.parquet(f"{tmp_path}/log_lines.parquet")
    exact = Counter(line[8:] for line in lines)
    got = {r.message: r.est_count for r in telemetry.approx_top_log_messages(spark, str(tmp_path)).collect()}
    assert len(got) == 20 and all(abs(est - exact[m]) <= 0.002 * len(lines) for m, est in got.items())
    twentieth = sorted(exact.values())[-20]
    assert {m for m, n in exact.items() if n > twentieth + 0.004 * len(lines)} <= set(got)


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_ready_time_quantiles_have_rank_error_below_one_percent(spark, request, tables):
    base = request.getfixturevalue(tables)
    recipe_of = dict(duck(base).execute("SELECT deployment, recipe FROM deployments").fetchall())
    seconds = defaultdict(list)
    for r in status.time_to_ready(spark, base).collect():
        if r.seconds is not None:
            seconds[recipe_of[r.deployment]].append(float(r.seconds))
    got = health.approx_ready_time_quantiles(spark, base).collect()
    assert {r.recipe for r in got} == set(seconds)
    for r in got:
        vs = sorted(seconds[r.recipe])
        assert r.n_ready == len(vs)
        slack = max(1.0, 0.01 * len(vs))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert rank_ok(vs, float(v), q, slack), (r.recipe, q, v)
