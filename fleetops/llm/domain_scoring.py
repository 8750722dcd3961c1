"""Cross-entropy difference: how much better a target model predicts a text than a background model.

Both are word bigram models over all words of the corpus.  The background is counted over all documents, the target
over those labelled as good.  The models are matched: the same order and smoothing, and background counts scaled to
the target's total, so that neither is surer of itself for having read more.  After a context it has not seen, a
model falls back on word frequencies: the background on those of the corpus, the target on the mean of those
and its own, so a word that no good document has used costs at most one bit more there.

A text's score is its target loss less its background loss, in bits per word; the lower, the closer to the target.

Neither model counts the text that it is judging, so good documents do not score well just for being labelled.

Texts are kept in blocks of bounded size, as word hashes.  Each block counts its own word pairs and gets their totals
over all blocks back, so only packed counts are shuffled, never texts or rows of single pairs.  Words and pairs go
by 64-bit hashes.

Defined results for unusual rows: null, empty and blank texts have no words and null losses; repeated rows count
as often as they occur and score alike; without labelled documents both models agree and all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetops.llm.common import corpus_table, open_read, open_write, stored
from fleetops.llm.tallies import SECTIONS, add_up, sections, totals_of
from fleetops.session import run_dir

START = 0  # the context of a text's first word
ANY = 1  # stands for all contexts in the key of a word's own count
KINDS = 4  # counts of a key: its uses, those in good documents, and for both how many of them are no context
SMOOTHING = 20.0  # weight of the plain word frequencies, in occurrences of the context
BLOCK_BYTES = 1 << 23  # text of a block; a longer text has a block of its own


def block_path(folder: str, block: str) -> str:
    return f"{folder}/{block}.parquet"


def text_blocks(docs: DataFrame, folder: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write the words of (doc_id, text) in blocks; returns (doc_id, block, place, n_words), ``place`` by order in the block."""

    def write(ids: list, texts: list[bytes], block: str) -> pa.RecordBatch:
        split = [t.split() for t in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        codes, words = pd.factorize(np.fromiter(chain.from_iterable(split), object, sizes.sum()))
        with open_write(block_path(folder, block)) as out:
            pq.write_table(pa.table({"code": codes.astype(np.int32)}), out, compression="zstd", use_dictionary=False,
                           column_encoding={"code": "BYTE_STREAM_SPLIT"}, store_schema=False)
        with open_write(block_path(folder, f"{block}-words")) as out:
            pq.write_table(pa.table({"word": pd.util.hash_array(words, categorize=False)}), out, use_dictionary=False)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array([block] * len(ids)), pa.array(range(len(ids)), pa.int32()),
                                           pa.array(sizes)], ["doc_id", "block", "place", "n_words"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A retried task writes files of its own; only rows of finished tasks name theirs.
        task = TaskContext.get()
        name = f"{task.partitionId()}-{task.taskAttemptId()}"
        ids, texts, size, number = [], [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = (text.as_py() or "").encode()
                if ids and size + len(text) > block_bytes:
                    yield write(ids, texts, f"{name}-{number}")
                    ids, texts, size, number = [], [], 0, number + 1
                ids.append(doc_id.as_py())
                texts.append(text)
                size += len(text)
        if ids:
            yield write(ids, texts, f"{name}-{number}")

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(blocks, f"doc_id {kind}, block string, place int, n_words long"),
                  "domain-texts")


def block_keys(rows: pa.Table, folder: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, keys, use) of the words in one block, whose ``rows`` are in order.

    ``keys`` are the block's sorted distinct keys.  ``use`` has the place in them of each word's pair with its context,
    of the context alone and of the word alone.  A word has one key, also as a context.
    """
    block = rows["block"][0].as_py()
    with open_read(block_path(folder, block)) as codes, open_read(block_path(folder, f"{block}-words")) as words:
        word = pq.read_table(words)["word"].to_numpy()[pq.read_table(codes)["code"].to_numpy()]
    sizes = rows["n_words"].to_numpy()
    context = np.roll(word, 1)
    context[(np.cumsum(sizes) - sizes)[sizes > 0]] = START
    key = lambda context, word: context * np.uint64(0x9E3779B97F4A7C15) + word
    keys, use = np.unique(np.concatenate([key(context, word), key(np.uint64(ANY), context), key(np.uint64(ANY), word)]),
                          return_inverse=True)
    return np.repeat(np.arange(len(sizes)), sizes), keys, use.reshape(3, -1)


def block_number(texts: DataFrame) -> int:
    return max(1, texts.select("block").distinct().count())


def pair_counts(texts: DataFrame, folder: str) -> DataFrame:
    """Occurrences of every block's pairs and words in all documents and in good ones.

    Nearly every word is the context of the next, so contexts are counted by the few uses in which a word is none: at the
    end of a text.  ``texts`` has the columns of ``text_blocks`` and is_target.
    """
    number = block_number(texts)

    def count(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        text, keys, use = block_keys(rows, folder)
        good = rows["is_target"].to_numpy()[text]
        pairs, contexts, words = ([np.bincount(u, minlength=len(keys)) for u in (one, one[good])] for one in use)
        counts = np.stack([p + w for p, w in zip(pairs, words)] + [w - c for w, c in zip(words, contexts)])
        return sections(rows["block"][0].as_py(), keys, counts, number)

    # Rows are short but stand for whole blocks, so the number of tasks follows the blocks and not the rows' size.
    parts = texts.repartition(number, "block").groupBy("block").applyInArrow(count, SECTIONS)
    return add_up(parts, KINDS, number)


def domain_scores(texts: DataFrame, counts: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_words, target_loss, background_loss, score) for the texts that ``pair_counts`` has counted."""
    total, good_total = (float(x or 0) for x in texts.agg(
        F.sum("n_words"), F.sum(F.when(F.col("is_target"), F.col("n_words")))).first())
    scale = good_total / (total or 1.0)

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        text, keys, use = block_keys(rows, folder)
        totals = totals_of(answers, KINDS)
        n, t = np.stack([totals[:2, use[0]], (totals[:2] - totals[2:])[:, use[1]], totals[:2, use[2]]], axis=1)
        # A text's own words are taken out of what the models have read; otherwise each would know its own texts by heart.
        _, same, times = np.unique((text * 3 + np.arange(3)[:, None]) * len(keys) + use, return_inverse=True, return_counts=True)
        own = times[same].reshape(use.shape)
        t = t - own * rows["is_target"].to_numpy()[text]
        usual = n[2] / (total or 1.0)
        usual_target = (usual + t[2] / good_total) / 2 if good_total else usual
        target = (t[0] + SMOOTHING * usual_target) / (t[1] + SMOOTHING)
        background = ((n[0] - own[0]) * scale + SMOOTHING * usual) / ((n[1] - own[1]) * scale + SMOOTHING)
        sizes = rows["n_words"].to_numpy()
        losses = [pa.array(np.bincount(text, -np.log2(p), len(sizes)) / np.maximum(sizes, 1), mask=sizes == 0)
                  for p in (target, background)]
        return pa.table([rows["doc_id"], rows["n_words"], *losses], names=["doc_id", "n_words", "target_loss", "background_loss"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    number = block_number(texts)
    by_block = lambda df: df.repartition(number, "block").groupBy("block")
    return by_block(texts).cogroup(by_block(counts)).applyInArrow(
        score, f"doc_id {kind}, n_words long, target_loss double, background_loss double").withColumn(
        "score", F.col("target_loss") - F.col("background_loss"))


def domain_report(spark: SparkSession, base: str) -> DataFrame:
    """Score every document against the documents labelled as good and not toxic."""
    folder = run_dir(spark, "domain-blocks")
    texts = text_blocks(corpus_table(spark, base, "documents"), folder)
    good = corpus_table(spark, base, "labels").groupBy("doc_id").agg(
        F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("is_target"))
    # Labels grow with the corpus, so they are merged in at every size and never sent to all tasks.
    labelled = stored(texts.join(good.hint("merge"), "doc_id", "left").withColumn(
        "is_target", F.coalesce("is_target", F.lit(False))), "domain-labelled")
    return domain_scores(labelled, pair_counts(labelled, folder), folder)
