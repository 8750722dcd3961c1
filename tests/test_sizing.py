"""Undersized machines against plain Python over the same bundles and status documents."""

from __future__ import annotations

import json
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetops.plans import sizing

SCALE = {"": 1, "M": 1, "G": 1024, "T": 1024**2}


def amounts(text: str | None) -> dict[str, int]:
    pairs = dict(piece.split("=", 1) for piece in (text or "").split(" ") if "=" in piece)
    out = {}
    for key in ("cores", "mem", "root-disk"):
        match = re.fullmatch("([0-9]+)" + ("()" if key == "cores" else "([MGT]?)"), pairs.get(key, ""))
        if match:
            out[key] = int(match[1]) * SCALE[match[2]]
    return out


def current_documents(base: str) -> dict[str, dict]:
    out = {}
    rows = pd.read_parquet(f"{base}/status_snapshots.parquet").sort_values(["taken_at", "snapshot_id"])
    for r in rows.itertuples():
        try:
            doc = json.loads(r.doc)
        except (TypeError, ValueError):
            continue
        if isinstance(doc, dict):
            out[r.deployment] = doc
    return out


def test_quantities(spark):
    texts = ["mem=4G", "mem=512", "mem=2T cores=x", "mem=4g", "mem=4.5G", "mem=", "cores=8 mem=1M", "cores=8G", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        sizing.quantity(F.col("t"), "mem"), sizing.quantity(F.col("t"), "cores")).collect()
    assert [tuple(r) for r in rows] == [(4096, None), (512, None), (2097152, None), (None, None), (None, None), (None, None),
                                        (1, 8), (None, None), (None, None)]
