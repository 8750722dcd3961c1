"""Level shifts against a plain pass over each series."""

from __future__ import annotations

import random

import pytest

from fleetops.operators import shifts


def expected(values: list[float]) -> list[tuple]:
    """(position, score, level before, level after) of each shift."""
    scores = {}
    for i in range(10, len(values) - 9):
        old, new = values[i - 10:i], values[i:i + 10]
        scores[i] = sum((b > a) - (b < a) for a in old for b in new)
    out, run = [], []
    for i in [*scores, None]:
        sign = 0 if i is None else (scores[i] >= 80) - (scores[i] <= -80)
        if run and sign != run[0]:
            best = max(run[1:], key=lambda j: (abs(scores[j]), -j))
            out.append((best, scores[best], sorted(values[best - 10:best])[4], sorted(values[best:best + 10])[4]))
            run = []
        if sign:
            run = [*(run or [sign]), i]
    return out


@pytest.mark.parametrize("part", [shifts.PART, 37])
def test_shifts_equal_a_plain_pass(spark, monkeypatch, part):
    """Also where a series is scored in many parts, and runs reach over their edges."""
    monkeypatch.setattr(shifts, "PART", part)
    rng = random.Random(2)
    series = {
        "steps": [float(5 * (i // 60 % 2)) + rng.random() for i in range(400)],
        "climb": [float(i) for i in range(150)],
        "there and back": [float(min(i, 200 - i)) for i in range(200)],
        "noise": [rng.random() for _ in range(300)],
        "flat": [1.0] * 100,
        "short": [0.0] * 9 + [1.0] * 10,
        "just enough": [0.0] * 10 + [float("inf")] * 10,
    }
    rows = [(name, i * 400 + i % 3, i, v) for name, values in series.items() for i, v in enumerate(values)]
    rng.shuffle(rows)
    samples = spark.createDataFrame(rows, "name string, s long, id long, value double").selectExpr(
        "name", "timestamp_seconds(s) AS ts", "id", "value")
    numbered = shifts.numbered_samples(samples, ["name"], ["ts", "id"])
    assert numbered.where("position != id").isEmpty()
    got = sorted(map(tuple, shifts.level_shifts(numbered, ["name"], "value").collect()))
    assert got == sorted((name, *row) for name, values in series.items() for row in expected(values))
    assert {r[0] for r in got} == {"steps", "climb", "there and back", "just enough"}


def test_many_short_series_are_scored_together(spark, monkeypatch):
    """One call takes the samples of many series, and no moment looks at the values of two."""
    rows = [(f"s{i}", p, float(p >= 10) if i % 3 else float(i)) for i in range(500) for p in range(20)]
    samples = spark.createDataFrame(rows, "name string, position long, value double")
    calls = spark.sparkContext.accumulator(0)
    score = shifts.runs_of

    def counted(*args):
        calls.add(1)
        return score(*args)

    monkeypatch.setattr(shifts, "runs_of", counted)
    got = sorted(map(tuple, shifts.level_shifts(samples, ["name"], "value").collect()))
    assert got == sorted((f"s{i}", 10, 100, 0.0, 1.0) for i in range(500) if i % 3)
    assert 0 < calls.value < 50
