"""Account secrets and client tokens that stand in clear in logs, stored values, documents or other files.

Secrets are known by their SHA-256 only once they are read, and nothing that is written holds one in clear.  The
first eight bytes of every secret mark one bit of a table of fixed size.  Each text is scanned once: where the eight
bytes at a place are marked, the text from there is hashed at each length that secrets have, and the hashes
are joined with those of the secrets.  A wrongly marked place costs a few hashes and finds nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.yaml_docs import yaml_document_rows
from .fleet import Fleet

MIN_LENGTH = 8
MARK_BITS = 24
SCAN_BYTES = 4 << 20  # texts are scanned together up to about this size
PLACES = {
    "yaml_files": ("file_id", "body"), "log_lines": ("line_id", "line"), "kv_log": ("op_id", "kv_value"),
    "step_settings": ("setting_id", "value"), "status_snapshots": ("snapshot_id", "doc"),
    "resource_dumps": ("dump_id", "body"), "action_results": ("result_id", "stdout"), "task_attempts": ("attempt_id", "message"),
}


def marks(data: bytes) -> np.ndarray:
    """The mark of the eight bytes at every place."""
    words = np.ndarray(max(0, len(data) - 7), dtype="<u8", buffer=data, strides=(1,)) if len(data) > 7 else np.zeros(0, "<u8")
    return (words * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - MARK_BITS)


def secrets(files: DataFrame) -> DataFrame:
    """(secret_sha256, size in bytes, mark, deployment, file_id) of the text secrets in credentials and client configs."""
    docs = yaml_document_rows(files.where(F.col("kind").isin("credentials", "client_config"))).where("ok").select(
        "deployment", "file_id", "kind", F.try_parse_json("json").alias("v"))
    inner = lambda v, path, kind: F.try_variant_get(v, path, kind)
    values = "map<string,variant>"
    roots = F.array(*[inner(F.col("v"), f"$.{root}", values) for root in ("local-credentials", "credentials")])
    accounts = docs.where("kind = 'credentials'").select("deployment", "file_id", F.explode(roots).alias("root")).select(
        "deployment", "file_id", F.explode("root").alias("cloud", "v")).select(
        "deployment", "file_id", F.explode(inner(F.col("v"), "$.cloud-credentials", values)).alias("account", "v")).select(
        "deployment", "file_id", inner(F.col("v"), "$.details", values).alias("details")).select(
        "deployment", "file_id", F.explode(F.array(*[F.try_element_at("details", F.lit(k)) for k in ("password", "secret-key")])).alias("v"))
    tokens = docs.where("kind = 'client_config'").select(
        "deployment", "file_id", F.explode(inner(F.col("v"), "$.users", "array<variant>")).alias("v")).select(
        "deployment", "file_id", inner(F.col("v"), "$.user.token", "variant").alias("v"))
    found = accounts.unionByName(tokens).where(F.schema_of_variant("v") == "STRING").select(
        "deployment", "file_id", inner(F.col("v"), "$", "string").alias("secret")).where(F.length("secret") >= MIN_LENGTH)

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            raw = [s.encode() for s in rows.pop("secret")]
            yield rows.assign(secret_sha256=[hashlib.sha256(b).hexdigest() for b in raw], size=[len(b) for b in raw],
                              mark=[int(marks(b[:8])[0]) for b in raw])

    return found.mapInPandas(marked, "deployment string, file_id long, secret_sha256 string, size int, mark long").distinct()


def candidates(texts: DataFrame, known: DataFrame) -> DataFrame:
    """(place, row_id, secret_sha256) of every piece of a text that may be a secret; ``texts`` has (place, row_id, text)."""
    # Both lists are bounded: by the number of marks, and by the length of the longest secret.
    table = np.zeros(1 << MARK_BITS, bool)
    table[known.select("mark").distinct().toPandas()["mark"].to_numpy(np.int64)] = True
    packed, sizes = np.packbits(table), sorted(r[0] for r in known.select("size").distinct().collect())

    def scan(rows: list[tuple[str, int, bytes]]) -> Iterator[tuple[str, int, str]]:
        data = b"".join(raw for _, _, raw in rows)
        ends = np.cumsum([len(raw) for _, _, raw in rows])
        at = marks(data)
        hits = np.flatnonzero((packed[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1)
        for p, row in zip(hits.tolist(), np.searchsorted(ends, hits, side="right").tolist()):
            for size in sizes:
                if p + size <= ends[row]:
                    yield *rows[row][:2], hashlib.sha256(data[p:p + size]).hexdigest()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held, length = [], 0
            for place, row_id, text in zip(batch["place"], batch["row_id"], batch["text"]):
                held.append((place, row_id, text.encode()))
                length += len(held[-1][2])
                if length > SCAN_BYTES:
                    yield pd.DataFrame(scan(held), columns=["place", "row_id", "secret_sha256"])
                    held, length = [], 0
            if held:
                yield pd.DataFrame(scan(held), columns=["place", "row_id", "secret_sha256"])

    return texts.where("text is not null").mapInPandas(search, "place string, row_id long, secret_sha256 string")


def secret_exposures(spark: SparkSession, base: str) -> DataFrame:
    """Every place in the fleet that shows a secret in clear, once per secret and row.

    ``owner`` is the smallest deployment whose files gave the secret.  The files that gave it do not count as places.
    """
    fl = Fleet(spark, base)
    known = cut_lineage(secrets(fl.table("yaml_files")))
    texts = None
    for name, (key, column) in PLACES.items():
        part = fl.table(name).select(F.lit(name).alias("place"), F.col(key).alias("row_id"), F.col(column).alias("text"))
        texts = part if texts is None else texts.unionByName(part)
    owners = known.groupBy("secret_sha256").agg(F.min("deployment").alias("owner"))
    sources = known.select("secret_sha256", F.lit("yaml_files").alias("place"), F.col("file_id").alias("row_id")).distinct()
    return candidates(texts, known).join(owners, "secret_sha256").distinct().join(
        sources, ["secret_sha256", "place", "row_id"], "left_anti").select("secret_sha256", "owner", "place", "row_id")
