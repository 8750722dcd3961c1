"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint holds one bit per position of the hashed word shingles: 1 where over half of them have it set.
Texts link when their fingerprints differ in few bits, and linked texts form groups.

The search for close fingerprints is exact.  The top of a vantage-point tree, fitted on a bounded sample,
deals the distinct fingerprints out to shards: at each node, those nearer to the vantage point than its
radius go inside, the others outside.  By the triangle inequality an outer fingerprint can be close to an inner
one only if it lies within the link distance of that radius, so just those visit the inner side as well.
Inside a shard the same tree goes on in memory until its leaves are small enough to compare directly.
Each leaf links its fingerprints to the first of their group there, so a dense group gives few links.

Defined results for unusual rows: null, empty and blank texts have fingerprint zero and link like any other; a
null doc_id counts as the largest; repeated rows share a group; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetops.llm.common import corpus_table, stored
from fleetops.operators.graph import component_links

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
SHARD_SIZE = 16_384  # distinct fingerprints per shard, about
SAMPLE_PER_SHARD = 256  # fingerprints that the driver places the tree's radii with, about: a small share at any size
MAX_DEPTH = 14  # levels that deal out shards; beyond them shards grow, and are split further in their tasks
LEAF_SIZE = 1024


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as an unsigned 64-bit integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    digest, seed, join = xxhash.xxh64_intdigest, HASH_SEED, b" ".join
    shingles = zip(*[words[k:] for k in range(shingle_words)])
    hashes = np.fromiter((digest(join(s), seed) for s in shingles), np.uint64, len(words) - shingle_words + 1)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, *carried: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(document struct of the carried columns, doc_id, row_id, print) per row, written once."""

    @F.pandas_udf("long")
    def prints(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in text], np.uint64).view(np.int64))

    return stored(docs.select(F.struct(*[F.col(c) for c in carried]).alias("document"), "doc_id",
                              F.monotonically_increasing_id().alias("row_id"), prints("text").alias("print")),
                  "simhash-prints")


def _split(points: np.ndarray, max_bits: int) -> tuple[int, int]:
    """A vantage point and radius that halve the points with the fewest just outside the radius."""
    best = (np.inf, 0, 0)
    for pivot in points[:: max(1, len(points) // 6)][:6]:
        counts = np.bincount(np.bitwise_count(points ^ pivot), minlength=65 + max_bits)
        inside = np.cumsum(counts) - counts  # points nearer than each radius
        visiting = np.convolve(counts, np.ones(max_bits, int))[max_bits - 1:][: len(counts)]
        larger = np.maximum(inside + visiting, len(points) - inside)
        radius = int(np.argmin(larger + visiting))
        best = min(best, (int((larger + visiting)[radius]), int(pivot), radius))
    return best[1:]


def fit_tree(sample: np.ndarray, depth: int, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and radii of a tree of ``depth`` levels; the children of node i are 2i+1 and 2i+2."""
    pivots, radii, parts = np.zeros(2**depth - 1, np.uint64), np.zeros(2**depth - 1, np.int64), {0: sample}
    for node in range(len(pivots)):
        points = parts.pop(node)
        if len(points):
            pivots[node], radii[node] = _split(points, max_bits)
        far = np.bitwise_count(points ^ pivots[node]) >= radii[node]
        parts[2 * node + 1], parts[2 * node + 2] = points[~far], points[far]
    return pivots, radii


def route(points: np.ndarray, pivots: np.ndarray, radii: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(shard, index of the point) for every shard that a point belongs to or visits."""
    at, node = np.arange(len(points)), np.zeros(len(points), np.int64)
    for _ in range(len(pivots).bit_length()):
        away = np.bitwise_count(points[at] ^ pivots[node]) - radii[node].astype(np.int64)
        inside, outside = away < max_bits, away >= 0
        at = np.concatenate([at[inside], at[outside]])
        node = np.concatenate([2 * node[inside] + 1, 2 * node[outside] + 2])
    return node - len(pivots), at


def close_links(points: np.ndarray, max_bits: int = MAX_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (point, first of its group in the leaf) that join all distinct points within ``max_bits``."""
    todo = [points]
    while todo:
        part = todo.pop()
        if len(part) > LEAF_SIZE:
            pivot, radius = _split(part, max_bits)
            away = np.bitwise_count(part ^ np.uint64(pivot)).astype(np.int64) - radius
            inner, outer = part[away < max_bits], part[away >= 0]
            if max(len(inner), len(outer)) < 0.95 * len(part):
                todo += [inner, outer]
                continue
        # One block, unless the points are too alike to split; then every two blocks are compared.
        blocks = [part[k:k + LEAF_SIZE] for k in range(0, len(part), LEAF_SIZE)]
        for k, block in enumerate(blocks):
            for other in blocks[k + 1:] or [block[:0]]:
                yield from _first_in_group(np.concatenate([block, other]), max_bits)


def _first_in_group(points: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= max_bits
    linked = np.flatnonzero(near.sum(axis=1) > 1)
    if len(linked):
        near, label = near[np.ix_(linked, linked)], np.arange(len(linked))
        while True:
            lower = np.where(near, label[None, :], len(label)).min(axis=1)
            if (lower == label).all():
                break
            label = lower
        moved = label != np.arange(len(label))
        yield points[linked[moved]], points[linked[label[moved]]]


def similar_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) between distinct fingerprints that connect all within ``max_bits`` of each other."""
    n = prints.count()
    depth = min(MAX_DEPTH, max(0, int(np.ceil(np.log2(max(1, n) / SHARD_SIZE)))))
    chosen = prints.where(F.pmod(F.xxhash64("print"), F.lit(2**40)) < int(2**40 * SAMPLE_PER_SHARD * 2**depth / max(n, SHARD_SIZE)))
    sample = np.sort(chosen.toPandas()["print"].to_numpy(np.int64)).view(np.uint64) if depth else np.zeros(0, np.uint64)
    pivots, radii = fit_tree(sample, depth, max_bits)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["print"].to_numpy(np.int64)
            shard, at = route(points.view(np.uint64), pivots, radii, max_bits)
            yield pd.DataFrame({"shard": shard, "print": points[at]})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        points = np.sort(shard["print"].to_numpy(np.int64)).view(np.uint64)
        found = list(close_links(points, max_bits)) or [(points[:0], points[:0])]
        return pd.DataFrame({"src": np.concatenate([a for a, _ in found]).view(np.int64),
                             "dst": np.concatenate([b for _, b in found]).view(np.int64)}).drop_duplicates()

    return prints.mapInPandas(deal, "shard long, print long").groupBy("shard").applyInPandas(link, "src long, dst long")


def duplicate_groups(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(print, keep) per distinct fingerprint of ``with_fingerprints`` rows.

    ``keep`` names the group's document with the smallest doc_id: a struct of doc_id and row_id.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id"))
    distinct = stored(rows.groupBy("print").agg(first.alias("keep")), "simhash-distinct")
    close = stored(similar_prints(distinct.select("print"), max_bits), "simhash-links")
    links = component_links(close, []).select(
        F.col("node").alias("print"), F.col("component").alias("group"))
    grouped = distinct.join(links, "print", "left").withColumn("group", F.coalesce("group", "print"))
    # Only groups of several fingerprints need their smallest document looked up.
    best = grouped.groupBy("group").agg(F.min("keep").alias("keep"))
    return grouped.select("print", "group").join(best, "group").select("print", "keep")


def duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its near-duplicate group."""
    rows = with_fingerprints(corpus_table(spark, base, "documents"), "doc_id")
    return rows.join(duplicate_groups(rows), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("keep.doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document per near-duplicate group, the one with the smallest doc_id; the input's columns."""
    rows = with_fingerprints(docs, *docs.columns)
    kept = duplicate_groups(rows).select(F.col("keep.row_id").alias("row_id")).distinct()
    return rows.join(kept, "row_id", "left_semi").select("document.*")
