"""Fill-in-the-middle examples against a plain version, and their way back to the text."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from fleetops.llm import infilling

TEXTS = ["one line", "a\nb\nc\n", "a\n\n\nb", "\n", "\r\n x\r", None, "", "has <S> inside\nand more", "é\n日本\n🙂\n" * 40,
         "line\n" * 30_000, "ends with <\n", "<P\n>", "x" * 100_000]


def expected(key, text, draws) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{draws.seed}:{key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(lines[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= draws.cut:
        return key, len(lines), "plain", None, None, text
    if h[3] % 100 < draws.suffix_first:
        return key, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return key, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("draws", [infilling.Draws(), infilling.Draws(seed=1, cut=60, suffix_first=20)])
def test_examples_and_restored_texts(spark, draws):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS * 30)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, output string, n int")
    made = infilling.infilling_examples(docs, draws)
    got = made.withColumn("restored", infilling.restored_text(F.col("output"), F.col("form"))).collect()
    want = {r[0]: expected(*r[:2], draws) for r in rows}
    assert len(got) == len(rows) + 3
    assert all(tuple(r)[:6] == want[r.doc_id] and r.restored == (rows[r.doc_id][1] or "") for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_empty_table_and_null_key(spark):
    docs = spark.createDataFrame([(None, "a\nb")], "doc_id long, text string")
    assert infilling.infilling_examples(docs.limit(0)).count() == 0
    assert infilling.infilling_examples(docs).first().n == 2
