"""Exact totals of very many keys that are counted in blocks, with little to shuffle.

A block sends each of its keys once, with its counts.  The keys are dealt out by their high bits into sections of
sorted numbers, which pack well.  A section's totals go back to each block in the order of the keys it sent, so
neither the keys nor anything else that names them has to return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SECTIONS = "block string, section int, size int, keys binary, counts binary"
TOTALS = "block string, section int, size int, totals binary"


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed with all their first bytes together, then all their second bytes, and so on."""
    return pa.compress(np.ascontiguousarray(numbers, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, size * 8, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(np.int64).ravel()


def sections(block: str, keys: np.ndarray, counts: np.ndarray, number: int) -> pa.Table:
    """One block's sorted distinct unsigned ``keys`` and ``counts`` (a row per kind of count) in ``number`` sections."""
    place = ((keys >> np.uint64(32)) * np.uint64(number)) >> np.uint64(32)
    edges = np.searchsorted(place, np.arange(number + 1, dtype=np.uint64))
    rows = [(block, i, b - a, packed(np.diff(keys[a:b], prepend=np.uint64(0)).view(np.int64)), packed(counts[:, a:b].ravel()))
            for i, (a, b) in enumerate(zip(edges.tolist(), edges[1:].tolist())) if a < b]
    names = ["block", "section", "size", "keys", "counts"]
    types = [pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], names=names)


def section_totals(parts: pa.Table, kinds: int) -> pa.Table:
    """Add up one section over all blocks."""
    sizes = parts["size"].to_pylist()
    keys = np.concatenate([np.cumsum(unpacked(k.as_py(), n).view(np.uint64)) for k, n in zip(parts["keys"], sizes)])
    counts = np.concatenate([unpacked(c.as_py(), kinds * n).reshape(kinds, n) for c, n in zip(parts["counts"], sizes)], axis=1)
    order = np.argsort(keys, kind="stable")
    new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    totals = np.empty_like(counts)
    totals[:, order] = np.add.reduceat(counts[:, order], np.flatnonzero(new), axis=1)[:, np.cumsum(new) - 1]
    edges = np.cumsum([0, *sizes])
    back = [packed(totals[:, a:b].ravel()) for a, b in zip(edges, edges[1:])]
    return parts.select(["block", "section", "size"]).append_column("totals", pa.array(back, pa.binary()))


def add_up(parts: DataFrame, kinds: int, number: int) -> DataFrame:
    """The totals over all blocks of every key in ``number`` sections; ``parts`` has the columns of ``SECTIONS``."""
    return parts.repartition(number, "section").groupBy("section").applyInArrow(lambda part: section_totals(part, kinds), TOTALS)


def totals_of(answers: pa.Table, kinds: int) -> np.ndarray:
    """The totals of one block's keys in their order, a row per kind of count."""
    answers = answers.sort_by("section")
    return np.concatenate([np.empty((kinds, 0), np.int64), *(
        unpacked(t.as_py(), kinds * n).reshape(kinds, n) for t, n in zip(answers["totals"], answers["size"].to_pylist()))], axis=1)
