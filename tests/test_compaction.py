"""Repeat collapsing against a plain sequential pass."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fleetops.operators.compaction import collapse_repeats


def rows(seed: int):
    """One hot key with most rows, a few small keys, a NULL key; values repeat across hour boundaries."""
    rng = random.Random(seed)
    start = dt.datetime(2026, 1, 1)
    out, n = [], 0
    for key, count in (("hot", 400), ("a", 12), ("b", 1), (None, 9)):
        t = start
        for _ in range(count):
            t += dt.timedelta(minutes=rng.choice([1, 7, 45, 150]))
            n += 1
            out.append((key, t, n, rng.choice(["active", "active", "error", None])))
    rng.shuffle(out)
    return out


def uniq(data):
    by_key = {}
    for k, t, i, v in sorted(data, key=lambda r: (str(r[0]), r[1], r[2])):
        by_key.setdefault(k, []).append((k, t, i, v))
    kept = set()
    for seq in by_key.values():
        prev = object()
        for r in seq:
            if r[3] != prev:
                kept.add(r)
            prev = r[3]
    return kept


@pytest.mark.parametrize("seed", [3, 4])
def test_collapse_matches_sequential_uniq(spark, seed):
    data = rows(seed)
    df = spark.createDataFrame(data, "key string, ts timestamp, id bigint, state string")
    got = {tuple(r) for r in collapse_repeats(df, ["key"], ["ts", "id"], "state").collect()}
    assert got == uniq(data)
