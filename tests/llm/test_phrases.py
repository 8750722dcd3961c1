"""Phrase mining against a plain count of all phrases."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from fleetops.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, at_least: int, per_language: int) -> list[tuple]:
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, uses in counts.items():
        frequent = {p: a for p, a in uses.items() if len(p) > 1 and a >= at_least}
        inside = {p[i:i + size] for p, a in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                  if 100 * a >= 80 * uses[p[i:i + size]]}
        found = []
        for p in frequent.keys() - inside:
            cuts = [(2_000_000 * uses[p] // (uses[p[:k]] + uses[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -uses[p], " ".join(p).encode(), uses[p[:k]], uses[p[k:]]))
        n = sum(a for p, a in uses.items() if len(p) == 1)
        out += [(lang, rank, p.decode(), -a, left, right, n, -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(found)[:per_language], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple[str | None, str | None]]:
    """Made-up texts with fixed phrases, repeated words, copies, odd separators, null, empty and very long ones."""
    rng = random.Random(5)
    words = ["In", "spite", "of", "é", "École", "ÉCOLE", "x\x1cy", "<a>", "ß", "new", "york", "city", "the"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", "\n", "  ", ".\x0b"]) for _ in range(n))
    fixed = "New York City the, in spite of of of of the"
    out = [(text(rng.randint(1, 60)) + fixed, rng.choice(["en", "en", "de", None, "und"])) for _ in range(60)]
    return [*out, *out[:5], (None, "en"), ("", None), (" .,\n", "fr"), (text(20_000), "de"), ("x" * 5000, "en")]


@pytest.mark.parametrize("shard_bytes", [phrases.SHARD_BYTES, 700])
def test_equals_a_plain_count(spark, rows, shard_bytes):
    """Also when the index is cut into many shards, some of them smaller than a text."""
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, phrase string").repartition(3)
    got = phrases.collocations(docs, at_least=6, per_language=40, shard_bytes=shard_bytes)
    assert sorted(map(tuple, got.collect())) == expected(rows, 6, 40)


def test_scores_are_exact_beyond_64_bits(spark):
    big = 2**50 + 1
    one = spark.createDataFrame([(big, [big + 6, big], [big + 7, big])], "total long, begins array<long>, ends array<long>")
    assert phrases.scored(one).first().score == 2_000_000 * big // (2 * big + 13)


@pytest.mark.parametrize("rows", [[], [(None, None)], [("one", "en")]])
def test_tables_without_phrases(spark, rows):
    assert phrases.collocations(spark.createDataFrame(rows, "text string, lang string")).count() == 0


def test_rare_phrases_stay_in_their_shards(spark, monkeypatch):
    """Made-up texts of frequent words in which no two words are often neighbours."""
    rng, counted, frequent = random.Random(9), [], phrases.frequent

    def counting(rows, keys, at_least):
        counted.append((keys[0], rows.count()))
        return frequent(rows, keys, at_least)

    monkeypatch.setattr(phrases, "frequent", counting)
    texts = [(" ".join(f"w{rng.randrange(50)}" for _ in range(200)), "en") for _ in range(20)]
    assert phrases.collocations(spark.createDataFrame(texts, "text string, lang string")).count() == 0
    assert counted[0][1] >= 50 and [n for key, n in counted if key == "head"] == [0, 0, 0]


def test_rows_do_not_grow_with_the_shards_that_share_a_phrase(spark, monkeypatch):
    """One made-up text in more and more shards has the same phrases."""
    counted, frequent = [], phrases.frequent

    def counting(rows, keys, at_least):
        counted.append(rows.count())
        return frequent(rows, keys, at_least)

    monkeypatch.setattr(phrases, "frequent", counting)
    text = " ".join(f"w{i}" for i in range(100))
    for copies in (3, 12):
        docs = spark.createDataFrame([(text, "en")] * copies, "text string, lang string")
        assert phrases.collocations(docs, at_least=3, shard_bytes=len(text)).count() == 97
    assert counted == 2 * [101, 99, 98, 97]  # and a row for all words of the language


def test_index_takes_little_more_than_its_words_need(spark, monkeypatch, tmp_path):
    """Made-up texts in which few words make up most of the text, as in real ones."""
    monkeypatch.setattr(phrases, "run_dir", lambda _, job: f"file://{tmp_path}/{job}")
    rng, words = random.Random(3), [f"w{i}" for i in range(5000)]
    shares = [1 / (i + 1) for i in range(5000)]
    texts = [" ".join(rng.choices(words, shares, k=2000)) for _ in range(100)]
    phrases.collocations(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string").coalesce(1))
    uses = Counter(" ".join(texts).split())
    needed = -sum(a * math.log2(a / 200_000) for a in uses.values()) / 8
    assert sum(f.stat().st_size for f in (tmp_path / "phrase-index").glob("*.parquet")) < 1.2 * needed
