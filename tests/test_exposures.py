"""Exposed secrets against a plain search of every text for every secret."""

from __future__ import annotations

import hashlib

import pandas as pd
import pytest
import yaml

from fleetops.plans import exposures

from .test_documents import TABLE_SETS


def plain_secrets(files: pd.DataFrame) -> dict[str, set[tuple[str, int]]]:
    """Where each secret comes from: (deployment, file_id)."""
    out = {}
    for f in files[files.kind.isin(["credentials", "client_config"])].itertuples():
        try:
            docs = [d for d in yaml.safe_load_all(f.body) if isinstance(d, dict)]
        except (yaml.YAMLError, AttributeError):
            continue
        for doc in docs:
            values = [(u.get("user") or {}).get("token") for u in doc.get("users") or []] if f.kind == "client_config" else [
                (account.get("details") or {}).get(key) for root in ("local-credentials", "credentials")
                for cloud in (doc.get(root) or {}).values() for account in ((cloud or {}).get("cloud-credentials") or {}).values()
                for key in ("password", "secret-key")]
            for value in values:
                if isinstance(value, str) and len(value) >= 8:
                    out.setdefault(value, set()).add((f.deployment, f.file_id))
    return out


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_exposures_equal_a_plain_search(spark, request, tables):
    base = request.getfixturevalue(tables)
    known = plain_secrets(pd.read_parquet(f"{base}/yaml_files.parquet"))
    want = set()
    for place, (key, column) in exposures.PLACES.items():
        rows = pd.read_parquet(f"{base}/{place}.parquet", columns=[key, column]).dropna()
        for row_id, text in zip(rows[key], rows[column]):
            for secret, sources in known.items():
                if secret in text and not (place == "yaml_files" and row_id in {f for _, f in sources}):
                    want.add((hashlib.sha256(secret.encode()).hexdigest(), min(d for d, _ in sources), place, row_id))
    got = [tuple(r) for r in exposures.secret_exposures(spark, base).collect()]
    assert want and len(got) == len(set(got)) and set(got) == want


def test_secrets_inside_words_at_edges_and_in_long_texts(spark):
    # Made-up credentials for this test.
    files = spark.createDataFrame([
        (1, "c:m", "client_config", "p", "users:\n- user: {token: zażółć-gęślą}\n- user: {token: short}\n- user: {token: 1234567890}\n- user: {token: abcdefgh}\n")],
        "file_id long, deployment string, kind string, path string, body string")
    known = exposures.secrets(files)
    texts = ["abcdefgh", "xabcdefghx", "abcdefg", "Abcdefgh", "hgfedcb" + "a" * 90_000 + "bcdefgh", "zażółć-gęślą", "1234567890", "", "short", None, "abcd", "efgh"]
    rows = spark.createDataFrame([("t", i, t) for i, t in enumerate(texts)], "place string, row_id long, text string").coalesce(1)
    found = exposures.candidates(rows, known).join(known, "secret_sha256")
    assert sorted(r.row_id for r in found.collect()) == [0, 1, 4, 5]
