"""Dashboard panels against a direct pandas computation over the same samples."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from fleetops.plans import monitoring

from .test_documents import TABLE_SETS


def expected_panels(base: str) -> dict[tuple, dict]:
    s = pd.read_parquet(f"{base}/metric_samples.parquet").drop_duplicates("sample_id")
    s = s[s.value.notna() & ~s.value.isna()]
    jobs = pd.read_parquet(f"{base}/scrape_targets.parquet")[["target_id", "job"]]
    s = s.merge(jobs, on="target_id", how="left")
    s["job"] = s.job.fillna("unknown")
    out = {}
    for key, g in s.groupby(["deployment", "job", "metric"]):
        latest = g.sort_values(["ts", "sample_id"]).groupby("target_id").tail(1)
        out[key] = {
            "series": g.target_id.nunique(), "samples": len(g),
            "from_ts": g.ts.min(), "to_ts": g.ts.max(),
            "min_value": g.value.min(), "max_value": g.value.max(),
            "mean_value": g.value.mean(), "mean_latest": latest.value.mean(),
            "up_ratio": (g.value == 1.0).mean() if key[2] == "up" else None,
        }
    return out


def naive_utc(t) -> pd.Timestamp:
    t = pd.Timestamp(t)
    return t.tz_convert(None) if t.tzinfo is not None else t


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_panels_match_pandas(spark, request, tables):
    base = request.getfixturevalue(tables)
    expected = expected_panels(base)
    got = monitoring.metric_dashboard_panels(spark, base).collect()
    assert len(got) == len(expected)
    for r in got:
        want = expected[(r.deployment, r.job, r.metric)]
        assert r.panel == f"{r.job} / {r.metric}"
        for field, value in want.items():
            have = r[field]
            if field in ("from_ts", "to_ts"):
                have, value = naive_utc(have), naive_utc(value)
            assert close(have, value), (r.deployment, r.job, r.metric, field, have, value)
