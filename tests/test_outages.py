"""Outages of targets that are silent for very long."""

from __future__ import annotations

from fleetops.plans import outages


def test_silent_windows_take_no_rows(spark):
    """A target that reports twice, a year apart, and an agent that was healthy three times in between."""
    year = 1_051_200 * outages.WINDOW_SECONDS
    samples = spark.createDataFrame([("d", 1, "up", 0, 1.0), ("d", 1, "up", year, 1.0)],
                                    "deployment string, target_id long, metric string, s long, value double")
    beats = spark.createDataFrame([("d", s, True) for s in (300, 310, 600, 9000)], "deployment string, s long, healthy boolean")
    samples, beats = (t.withColumn("ts", t.s.cast("timestamp")).drop("s") for t in (samples, beats))
    assert outages.healthy_windows(samples, beats).count() == 6
    [got] = outages.outages(samples, beats).collect()
    assert (got.target_windows, got.agent_windows) == (3, 1_051_200 - 1 - 3)
