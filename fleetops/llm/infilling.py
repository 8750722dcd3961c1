"""Fill-in-the-middle examples: cut each text at two line ends and move its middle to the end.

Texts become list arrays of lines.  These are flattened beside the number of the text they came from, each line's
place decides which of the three pieces it joins, and the pieces are rebuilt as lists and joined, all with
``pyarrow.compute`` over whole batches.

Where a text is cut, and in which order its pieces come, is drawn from a hash of its ``doc_id``, so reruns agree.

Defined results for unusual rows: a null text is an empty one; empty texts, and those that hold a marker themselves,
stay as they are; repeated rows are cut alike; a null ``doc_id`` draws like an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetops.llm.common import corpus_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ROWS = 256  # texts handled at once inside a batch, which bounds the memory of its joined copies
RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class Draws:
    """How texts are drawn: percentages of all texts to cut, and of these to write with the suffix first."""

    seed: int = 7
    cut: int = 100
    suffix_first: int = 50


def _before(sizes: pa.Array) -> pa.Array:
    """Sum of the sizes before each."""
    return pc.subtract(pc.cumulative_sum(sizes), sizes)


def _joined(lines: pa.Array, sizes: pa.Array) -> pa.Array:
    """Texts made of ``sizes`` consecutive lines each."""
    offsets = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(sizes)]).cast(pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "")


def rearranged(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Cut the texts of a batch with columns doc_id, text, first, second, cut and suffix_first."""
    text = pc.fill_null(batch["text"], "")
    split = pc.split_pattern(text, "\n")
    sizes = pc.list_value_length(split).cast(pa.int64())
    lines, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    ordinal = pc.subtract(pa.array(range(len(lines)), pa.int64()), pc.take(_before(sizes), owner))
    closing = pc.equal(ordinal, pc.subtract(pc.take(sizes, owner), 1))
    lines = pc.binary_join_element_wise(lines, pc.if_else(closing, "", "\n"), "")

    # What follows the last line feed is a line only if it isn't empty.
    open_end = pc.and_(pc.not_equal(text, ""), pc.invert(pc.ends_with(text, "\n")))
    n = pc.subtract(sizes, pc.if_else(open_end, 0, 1))
    cuts = [pc.subtract(h, pc.multiply(pc.divide(h, pc.add(n, 1)), pc.add(n, 1))) for h in (batch["first"], batch["second"])]
    low, high = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
    after_low = pc.greater_equal(ordinal, pc.take(low, owner))
    after_high = pc.greater_equal(ordinal, pc.take(high, owner))
    prefix = _joined(pc.filter(lines, pc.invert(after_low)), low)
    middle = _joined(pc.filter(lines, pc.and_not(after_low, after_high)), pc.subtract(high, low))
    suffix = _joined(pc.filter(lines, after_high), pc.subtract(sizes, high))

    cut = pc.and_(batch["cut"], pc.not_equal(text, ""))
    for marker in (PREFIX, SUFFIX, MIDDLE):
        cut = pc.and_not(cut, pc.match_substring(text, marker))
    form = pc.if_else(cut, pc.if_else(batch["suffix_first"], "spm", "psm"), "plain")
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    output = pc.if_else(cut, pc.if_else(batch["suffix_first"], spm, psm), text)
    chars = [pc.if_else(cut, pc.utf8_length(t).cast(pa.int64()), pa.scalar(None, pa.int64())) for t in (prefix, middle)]
    return pa.RecordBatch.from_arrays([batch["doc_id"], n, form, *chars, output],
                                      ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def _rearrange_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield rearranged(batch.slice(start, ROWS))


def infilling_examples(docs: DataFrame, draws: Draws = Draws()) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) per document; ``n`` counts its lines."""
    digest = F.sha2(F.concat(F.lit(f"{draws.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col("doc_id").cast("long"), "text", digest.alias("_digest"))
    draw = [F.conv(F.substr("_digest", F.lit(8 * i + 1), F.lit(8)), 16, 10).cast("long") for i in range(4)]
    rows = rows.select("doc_id", "text", draw[0].alias("first"), draw[1].alias("second"),
                       (draw[2] % 100 < draws.cut).alias("cut"), (draw[3] % 100 < draws.suffix_first).alias("suffix_first"))
    return rows.mapInArrow(_rearrange_all, RESULT)


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    part = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])) \
        .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)


def infilling_report(spark: SparkSession, base: str) -> DataFrame:
    """Form and piece lengths of every document's example, with digests of the example and of the text rebuilt from it."""
    made = infilling_examples(corpus_table(spark, base, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
