"""Byte-level BPE: encode whole texts by a rank file, and decode the ids back to bytes.

Every distinct pre-token goes through two tiers.  A minimal perfect hash over the vocabulary resolves those that
are tokens as they stand.  The others start as linked bytes, and a heap of adjacent pairs gives the merge of lowest
rank, leftmost first, until none is left.

Defined results for unusual rows: a null text is an empty one and has no ids; repeated rows are encoded alike;
characters that no text encoding can hold come as question marks.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetops.llm.common import corpus_table
from fleetops.llm.pretokens import PretokenEncoder


class PerfectHash:
    """Minimal perfect hash: each key's own number from 0 to n-1, and any number or -1 for other keys.

    Keys that fall alone into a slot of a bit table settle there; the rest try the next, smaller table.
    A key's number is the count of settled slots before its own.
    """

    SPACE = 2  # slots per key

    def __init__(self, hashes: np.ndarray):
        self.tables, rest, settled = [], hashes, 0
        while len(rest):
            size = self.SPACE * len(rest)
            slot = self._slot(rest, len(self.tables), size)
            alone = np.bincount(slot, minlength=size) == 1
            self.tables.append((size, alone, np.cumsum(alone) - alone + settled))
            settled += int(alone.sum())
            rest = rest[~alone[slot]]

    @staticmethod
    def _slot(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (hashes + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        out, open_ = np.full(len(hashes), -1), np.arange(len(hashes))
        for level, (size, alone, number) in enumerate(self.tables):
            slot = self._slot(hashes[open_], level, size)
            out[open_[alone[slot]]] = number[slot[alone[slot]]]
            open_ = open_[~alone[slot]]
        return out


class Vocabulary:
    """Ranked byte tokens with both lookup tiers, and the way back."""

    def __init__(self, rank_lines: list[str]):
        pairs = (line.split() for line in rank_lines)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        hashes = self._hashes(self.ranks)
        self.number = PerfectHash(hashes)
        self.at = [(b"", 0)] * len(self.ranks)
        for slot, item in zip(self.number(hashes).tolist(), self.ranks.items()):
            self.at[slot] = item
        # The rank of joining two neighbours is that of their bytes together.
        self.merges = {(self.ranks[t[:k]] << 32) | self.ranks[t[k:]]: rank for t, rank in self.ranks.items()
                       for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks}
        self.of_byte = [self.ranks[bytes([b])] for b in range(256)]
        size = max(self.ranks.values()) + 1
        self.lengths = np.zeros(size, np.int64)
        for token, rank in self.ranks.items():
            self.lengths[rank] = len(token)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(sorted(self.ranks, key=self.ranks.get)), np.uint8)
        self.ids_of = PretokenEncoder(self.encode_pretokens)

    @staticmethod
    def _hashes(tokens) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))

    def encode_pretokens(self, words: list[str]) -> list[list[int]]:
        tokens = [w.encode("utf-8", "replace") for w in words]
        slots = self.number(self._hashes(tokens)).tolist()
        return [[self.at[s][1]] if s >= 0 and self.at[s][0] == t else self.merge(t) for t, s in zip(tokens, slots)]

    def merge(self, token: bytes) -> list[int]:
        """Ids of a pre-token that is no token itself: a heap of pairs over linked bytes."""
        of_byte, merges = self.of_byte, self.merges
        ids = [of_byte[b] for b in token]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i) for i in range(n - 1) if (rank := merges.get((ids[i] << 32) | ids[i + 1])) is not None]
        heapify(heap)
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= n or merges.get((ids[i] << 32) | ids[j]) != rank:
                continue  # one of the two has merged with another since
            ids[i], ids[j], k = rank, -1, after[j]
            after[i] = k
            if k < n:
                before[k] = i
                if (r := merges.get((rank << 32) | ids[k])) is not None:
                    heappush(heap, (r, i))
            if (h := before[i]) >= 0 and (r := merges.get((ids[h] << 32) | rank)) is not None:
                heappush(heap, (r, h))
        return [i for i in ids if i >= 0]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the ids, as an array."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        return self.bytes[np.repeat(self.begins[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ids) else 0)]


@lru_cache(maxsize=2)
def _vocabulary(lines: tuple[str, ...]) -> Vocabulary:
    return Vocabulary(list(lines))


def encoded(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode each ``text``, decode its ids, and add digests of both.

    The rank file is small and fixed; the driver reads it and every worker builds its tables once.
    Adds the columns n_tokens, ids_sha256 and decoded_sha256.
    """
    with open(rank_file) as f:
        lines = docs.sparkSession.sparkContext.broadcast(tuple(f.read().splitlines()))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = _vocabulary(lines.value)
        for texts in batches:
            yield pd.DataFrame([(len(ids), hashlib.sha256(ids.astype("<u4")).hexdigest(),
                                 hashlib.sha256(words.decode(ids)).hexdigest())
                                for ids in words.ids_of([t or "" for t in texts])],
                               columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.withColumn("_", digests("text")).select(*docs.columns, "_.*")


def _rank_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoding_report(spark: SparkSession, base: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    docs = corpus_table(spark, base, "documents").select("doc_id", "text")
    return encoded(docs, _rank_file(rank_file)).drop("text")


def encode_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The documents with their token ids in place of the text: doc_id, lang, source, ids."""
    with open(_rank_file(rank_file)) as f:
        lines = docs.sparkSession.sparkContext.broadcast(tuple(f.read().splitlines()))

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([x.astype(np.int32) for x in _vocabulary(lines.value).ids_of([t or "" for t in texts])])

    return docs.select("doc_id", "lang", "source", ids("text").alias("ids"))
