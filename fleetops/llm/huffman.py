"""Token ids of a corpus in canonical Huffman files, in ascending document order.

Encoding takes two passes.  The first tokenizes each range of documents, keeps its ids in a compact file and counts them.  The
counts of all ranges give one code for the corpus, limited in length so that one table lookup decodes any id.
The second pass rewrites each range in that code.

A file starts with the number of ids before it in the corpus and the code lengths of all ids, which define the
canonical code.  Independent blocks follow.  Each holds whole documents: their ids and sizes, the bit offset of every
256th token, and the coded tokens.  A reader decodes all stretches between checkpoints side by side.

Tasks write files under new names and return them, so a retried task leaves nothing half done in the list.

Defined results for unusual rows: a null or empty text is its end token alone; documents without a doc_id come last;
repeated rows are separate documents; an empty table gives no files.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetops.llm.common import corpus_table, open_read, open_write, spread, stored
from fleetops.llm.pretokens import PretokenEncoder
from fleetops.session import run_dir

END_TOKEN = 2
MAX_BITS = 18  # enough for 262,144 different ids
BLOCK_TOKENS = 2**20  # tokens after which a block is closed at the next document's end
CHECKPOINT = 256
MAGIC = b"TOKHUF01"


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code length per symbol with none above ``limit`` (package-merge); 0 for symbols never used."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    coins, n = counts[order].astype(np.int64), len(order)
    rows, weights = [], coins
    for _ in range(limit - 1):  # each level: all coins, and the pairs of the level below
        pairs = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([coins, pairs])
        rank = np.argsort(merged, kind="stable")
        rows.append(rank < n)
        weights = merged[rank]
    take = 2 * n - 2
    for coin in reversed(rows):
        chosen = int(coin[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    lengths[order[:take]] += 1
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in the order of length, then id."""
    codes, used = np.zeros(len(lengths), np.uint64), np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    steps = np.left_shift(np.uint64(1), (64 - lengths[order]).astype(np.uint64) - np.uint64(1))
    first = np.cumsum(steps) - steps  # codes as binary fractions, in units of 2^-63
    codes[order] = first >> (np.uint64(63) - lengths[order].astype(np.uint64))
    return codes


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(checkpoints, 32-bit words) of the coded ids."""
    size = lengths[ids].astype(np.int64)
    at = np.cumsum(size) - size
    shifted = codes[ids] << (64 - size - (at & 31)).astype(np.uint64)
    word = at >> 5
    # Codes are shorter than a word, so a token starts in every word but perhaps the last.
    joined = np.bitwise_or.reduceat(shifted, np.searchsorted(word, np.arange(word[-1] + 1)))
    words = np.zeros(len(joined) + 2, np.uint32)
    words[:-2] = joined >> np.uint64(32)
    words[1:-1] |= joined.astype(np.uint32)
    return at[::CHECKPOINT].astype(np.uint32), words


def unpack(n: int, checkpoints: np.ndarray, words: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``n`` ids of a block, decoded from all checkpoints in step."""
    symbols, sizes = table
    pairs = (words[:-1].astype(np.uint64) << np.uint64(32)) | words[1:]
    at, out = checkpoints.astype(np.int64), np.zeros((CHECKPOINT, len(checkpoints)), np.uint32)
    for step in range(min(n, CHECKPOINT)):
        if step == n - (len(checkpoints) - 1) * CHECKPOINT:
            at = at[:-1]  # the last stretch is shorter
        peek = (pairs[at >> 5] >> (64 - MAX_BITS - (at & 31)).astype(np.uint64)).astype(np.int64) & (2**MAX_BITS - 1)
        out[step, :len(at)] = symbols[peek]
        at = at + sizes[peek]
    return out.T.reshape(-1)[:n]


@lru_cache(maxsize=2)
def decoding_table(lengths: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Id and code length for every possible next ``MAX_BITS`` bits."""
    of = np.frombuffer(lengths, np.uint8)
    used = np.flatnonzero(of)
    order = used[np.argsort(of[used], kind="stable")]
    span = 2 ** (MAX_BITS - of[order].astype(np.int64))
    fill = lambda x: np.pad(np.repeat(x, span), (0, 2**MAX_BITS - int(span.sum())))
    return fill(order.astype(np.uint32)), fill(of[order].astype(np.int64))


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> PretokenEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    t = Tokenizer.from_str(tokenizer)
    t.encode_special_tokens = True
    return PretokenEncoder(lambda words: [e.ids for e in t.encode_batch_fast(words, add_special_tokens=False)])


def _write_block(out, *arrays: np.ndarray) -> None:
    parts = [a.tobytes() for a in arrays]
    out.write(struct.pack(f"<{len(parts) + 1}I", len(parts), *map(len, parts)) + b"".join(parts))


def _read_blocks(file) -> Iterator[list[bytes]]:
    while head := file.read(4):
        sizes = struct.unpack(f"<{(n := struct.unpack('<I', head)[0])}I", file.read(4 * n))
        yield [file.read(s) for s in sizes]


def tokenized_ranges(docs: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Tokenize (doc_id, text) rows by ranges of doc_id; (part, path, n_tokens, counts) per range with rows."""
    with open(tokenizer_file) as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, path, total = _encoder(tokenizer.value), f"{folder}/{uuid.uuid4().hex}.ids", 0
        counts, names, held = np.zeros(2**MAX_BITS, np.int64), [], []
        squeeze = zstandard.ZstdCompressor(3).compress

        def flush(out) -> int:
            ids, sizes = np.concatenate(held), np.array([len(x) for x in held], np.uint32)
            counts[:] += np.bincount(ids, minlength=len(counts))
            planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)  # like bytes together
            _write_block(out, np.array(names, np.int64), sizes, np.frombuffer(squeeze(planes), np.uint8))
            names.clear(), held.clear()
            return len(ids)

        first = next(batches, None)
        if first is None:
            return
        with open_write(path) as out:
            waiting = 0
            while first is not None:
                for name, ids in zip(first["doc_id"], encoder([t or "" for t in first["text"]])):
                    names.append(int(name or MISSING))
                    held.append(np.append(ids, np.uint32(END_TOKEN)))
                    waiting += len(held[-1])
                    if waiting >= BLOCK_TOKENS:
                        total, waiting = total + flush(out), 0
                first = next(batches, None)
            if held:
                total += flush(out)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "path": [path], "n_tokens": [total],
                            "ids": [used], "counts": [counts[used]]})

    order = F.col("doc_id").asc_nulls_last()
    # Ids as text: a null id among integers would turn its batch into floats.
    rows = docs.select("doc_id", "text").repartitionByRange(order).sortWithinPartitions(order)
    return stored(rows.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        encode, "part int, path string, n_tokens long, ids array<int>, counts array<long>"), "huffman-ranges")


MISSING = -(2**63)  # stands for a null doc_id inside the files


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Write the corpus as Huffman files below ``folder``; (path) of each file."""
    ranges = tokenized_ranges(docs, tokenizer_file, folder)
    # At most one row per id of the vocabulary reaches the driver.
    totals = spread(ranges.select("ids", "counts")).select(F.explode(F.arrays_zip("ids", "counts")).alias("x")).groupBy("x.ids").agg(
        F.sum("x.counts").alias("n")).toPandas()
    counts = np.zeros(int(totals["ids"].max()) + 1 if len(totals) else 1, np.int64)
    counts[totals["ids"]] = totals["n"]
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grow = zstandard.ZstdDecompressor().decompress
        for source, start in (r for b in batches for r in zip(b["path"], b["start"])):
            path = f"{folder}/{uuid.uuid4().hex}.huf"
            with open_read(source) as file, open_write(path) as out:
                out.write(MAGIC + struct.pack("<QI", start, len(lengths)) + lengths.tobytes())
                for names, sizes, packed in _read_blocks(file):
                    planes = np.frombuffer(grow(packed), np.uint8).reshape(4, -1)
                    ids = np.ascontiguousarray(planes.T).view("<u4").reshape(-1)
                    _write_block(out, *(np.frombuffer(x, np.uint8) for x in (names, sizes)), *pack(ids, lengths, codes))
            yield pd.DataFrame({"path": [path]})

    start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    return stored(spread(ranges.select("path", start.alias("start"))).mapInPandas(code, "path string"), "huffman-files")


def read_token_file(path: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, ids before it in the corpus, its ids) of each document of a file, in order."""
    with open_read(path) as file:
        assert file.read(8) == MAGIC, "not a token file"
        start, symbols = struct.unpack("<QI", file.read(12))
        table = decoding_table(file.read(symbols))
        for names, sizes, checkpoints, words in _read_blocks(file):
            sizes = np.frombuffer(sizes, np.uint32).astype(np.int64)
            ids = unpack(int(sizes.sum()), np.frombuffer(checkpoints, np.uint32), np.frombuffer(words, np.uint32), table)
            for name, part in zip(np.frombuffer(names, np.int64).tolist(), np.split(ids, np.cumsum(sizes)[:-1])):
                yield None if name == MISSING else name, start, part
                start += len(part)


def token_file_report(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents as token files, read these back, and give each document's place, size and checksum."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(corpus_table(spark, base, "documents"), tokenizer_file, run_dir(spark, "token-files"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for b in batches for p in b["path"]):
            yield pd.DataFrame([(name, start, len(ids), zlib.crc32(ids.astype("<u4")))
                                for name, start, ids in read_token_file(path)],
                               columns=["doc_id", "start", "n_tokens", "ids_crc32"]).astype({"doc_id": "Int64"})

    return spread(files).mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
