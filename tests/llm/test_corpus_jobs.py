"""Each corpus operator against a brute-force version or an exact round trip, on small rows with odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fleetops.llm import (
    bpe, common, disclosure, domain_scoring, huffman, main_text, mixing, quality, segment_search, simhash, zip_archives,
)
from fleetops.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, document string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: plain prose, copies, near copies, repeated lines, null, empty, blank and very long ones."""
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n)).capitalize() + "."
    rows = {i: "\n".join(prose(rng.randint(5, 40)) for _ in range(rng.randint(1, 5))) for i in range(60)}
    rows |= {60: None, 61: "", 62: " \n\t ", 63: rows[1], 64: rows[1] + " end", 65: "same line here now ok\n" * 9,
             66: prose(20_000), 67: "x" * 5000, 68: "日本   🙂 it's 'll  3４\x1c"}
    return rows


@pytest.fixture(scope="module")
def base(spark, texts, tmp_path_factory) -> str:
    """Tables with extra columns whose names clash with the operators' own."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en" if i % 5 else None, f"s{i % 3}" if i % 7 else None, len(t or ""), "x", "y") for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 40, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    out = {r[key]: r for r in rows}
    assert len(out) == len(rows)
    return out


def test_mix_reaches_the_targets(spark, base, texts):
    got = by_id(mixing.mix_report(spark, base))
    assert {i: r["size"] for i, r in got.items()} == {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    held, taken, target = Counter(), Counter(), {}
    for r in got.values():
        held[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r["size"]
    # The excess of capped sources is shared again and again until none is above its cap.
    weights = {s: 1 + i % 3 for i, s in enumerate(sorted(held, key=lambda s: (s is None, s or "")))}
    want, free, left = {}, set(held), float(sum(held.values()))
    while free:
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > 3 * held[s]}
        want |= {s: 3.0 * held[s] for s in over} if over else {s: level * weights[s] for s in free}
        left, free = left - sum(want[s] for s in over), free - over if over else set()
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 1 for s in held)
    assert got == by_id(mixing.mix_report(spark, base))


def test_the_schedule_decides_the_mix(spark):
    docs = spark.createDataFrame([(i, "abc"[min(i % 7, 2)], 50 + i % 90) for i in range(900)], "doc_id long, source string, size long")
    docs = docs.select(F.struct("doc_id").alias("document"), "source", "size", F.xxhash64("doc_id").alias("shuffle_key"))
    targets = mixing.source_targets(docs, mixing.cyclic_weights(docs))
    slots, placed = mixing.slot_schedule(spark, targets, 64), mixing.placed_documents(docs, targets)
    rows, goals = slots.orderBy("slot").collect(), {r.source: r.goal for r in targets.collect()}
    blocks = {s: -(-g // 64) for s, g in goals.items()}
    assert [r.slot for r in rows] == list(range(sum(blocks.values())))
    for s, n in blocks.items():
        assert sorted(r.block for r in rows if r.source == s) == list(range(n))
        # Any stretch of the mix holds each source close to its share.
        for k in range(0, len(rows) - 100, 50):
            assert abs(sum(r.source == s for r in rows[k:k + 100]) - 100 * n / len(rows)) <= 6
    words = lambda chosen: mixing.mixed_pieces(placed, chosen, 64).agg(F.sum("words")).first()[0]
    assert words(slots) == sum(goals.values()) and words(slots.where("false")) == 0
    assert words(slots.where("slot < 10")) == 640


def test_mixed_documents_come_in_the_order_of_the_schedule(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], f"text{i} " * 300) for i in range(400)], "doc_id long, source string, text string")
    parts = mixing.mix_documents(docs).groupBy(F.spark_partition_id().alias("part")).agg(
        F.avg((F.col("source") == "b").cast("int")).alias("share"), F.count("*").alias("n")).collect()
    # The second source weighs twice the first, at every place of the mix.
    assert sum(r.n for r in parts) == pytest.approx(400, abs=8) and all(abs(r.share - 2 / 3) < 0.15 for r in parts)


def test_quality_counts(spark, base, texts):
    for i, r in by_id(quality.quality_report(spark, base)).items():
        words, lines = WORD.findall(texts[i] or ""), [x for x in (texts[i] or "").split("\n") if WORD.search(x)]
        places, covered = {}, set()
        for k in range(len(words) - 4):
            places.setdefault(tuple(words[k:k + 5]), []).append(k)
        for found in places.values():
            if len(found) > 1:
                covered.update(k + j for k in found for j in range(5))
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r.kept and r.base_failed)


def test_outliers_are_rejected_and_plain_texts_kept(spark):
    """Invented texts: 500 of plain words, 60 where every word carries symbols."""
    rng = random.Random(1)
    text = lambda tail: " ".join("".join(rng.choices("aeilnrst", k=rng.randint(2, 9))) + tail for _ in range(80))
    rows = [(i, text("" if i < 500 else "###"), "en", "a") for i in range(560)]
    kept = {r.doc_id for r in quality.accepted_documents(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == set(range(500))


def test_link_lists_are_outliers(spark):
    """Invented texts: 500 of words and commas, and some where bars stand between 25 or more of the 80 words."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("aeilnrst", k=rng.randint(2, 9)))
    text = lambda bars, commas: " ".join(word() + (" |" if i < bars else "," if i < bars + commas else "") for i in range(80))
    rows = [(i, text(0, rng.randint(0, 16)), "en", "a") for i in range(500)]
    rows += [(1000 + bars, text(bars, 8), "en", "a") for bars in range(10, 81, 5)]
    kept = {r.doc_id for r in quality.accepted_documents(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert set(range(500)) <= kept and max(kept) < 1025


def test_robust_estimate_equals_a_direct_one(spark):
    rng = np.random.default_rng(5)
    good = rng.normal([1.0, 2.0, -1.0], [0.3, 0.1, 0.2], (1500, 3)) @ np.array([[1, 0.4, 0], [0, 1, 0.2], [0, 0, 1]])
    points = np.vstack([good, rng.normal(6, 0.1, (250, 3))])
    fit = quality.robust_scatter(spark.createDataFrame(
        [("u", *map(float, p)) for p in points], "unit string, x0 double, x1 double, x2 double")).first()
    # Concentrate on the nearest three quarters, with every point held at once.
    centre, cov = np.median(points, axis=0), np.diag(np.subtract(*np.percentile(points, [75, 25], axis=0)) ** 2 / 1.35**2)
    for _ in range(quality.STEPS):
        away = points - centre
        core = points[np.argsort(np.einsum("ij,jk,ik->i", away, np.linalg.inv(cov), away))[: int(0.75 * len(points))]]
        centre, cov = core.mean(axis=0), np.cov(core.T, bias=True)
    assert fit.n_unit == len(points) and [fit.mu0, fit.mu1, fit.mu2] == pytest.approx(centre, abs=0.01)
    got = np.array([[fit[f"v{min(i, j)}{max(i, j)}"] for j in range(3)] for i in range(3)])
    assert np.linalg.inv(got) == pytest.approx(cov, rel=0.1, abs=0.002)


def test_top_k_equals_all_products(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=10).round(1)]) for i in range(100)]
    rows += [(100, None), (101, [1.0, None]), (102, [float("nan")] * 10), (103, rows[3][1]), (None, rows[4][1])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    good = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows if i is not None and i not in (100, 101, 102)}
    want = set()
    for q in (i for i in good if i % 20 == 0):
        best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:20]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in segment_search.top_k_report(spark, str(tmp_path)).collect()} == want


@pytest.mark.parametrize("scale", [1, 10**8])  # the larger scores are not exact as doubles
def test_best_of_a_block_with_ties(scale):
    rng = np.random.default_rng(1)
    ids, vectors = np.arange(700), rng.integers(-3, 4, (700, 20)) * scale + (scale > 1)
    own, queries = ids[:90], vectors[:90]
    want = [(i, j, s) for i, q in zip(own, queries) for s, j in sorted(
        (-int(s), int(j)) for s, j in zip(vectors @ q, ids) if j != i)[:5]]
    got = segment_search.best_in_block(own, queries, ids, vectors, 5)
    assert [(i, j, -s) for i, j, s in zip(*got)] == want


def test_private_spans(spark, tmp_path):
    """Invented addresses and numbers in awkward places."""
    texts = ["a@b.c_d@e.f a@b.c.d@e.f x@y..z 🙂c@d.e", "1.2.3.4.5.6.7.8 1.2.3.256 0001.1.1.1", None, "", "1.1." * 300,
             "4111 1111 1111 1111, 4111-1111-1111-1112 +1(234)567-8901 +4111111111111111 +1 2"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")

    def luhn(v):
        digits = [int(c) for c in v if c.isdigit()][::-1]
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0

    n_digits = lambda v: sum(c.isdigit() for c in v)
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= n_digits(v) <= 19 and luhn(v)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= n_digits(v) <= 15)}
    for i, r in by_id(disclosure.privacy_report(spark, str(tmp_path))).items():
        spans = [f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in rules.items() for m in re.finditer(p, texts[i] or "") if ok(m[0])]
        assert r.spans == ",".join(spans)
        assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in spans) for k in rules]


def test_texts_with_very_many_matches(spark):
    """Made-up texts full of numbers, a few of them valid cards, with positions beyond the first blocks of matches."""
    card, n = "4111111111111111", 4_000
    texts = [" ".join(["12"] * n), ", ".join(card if i % 100 == 0 else "a@b.c" if i % 7 == 0 else "é 1" for i in range(n))]
    plain = [f"é 1 {i}" for i in range(50)]  # the words beside the values are common ones
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts + plain)], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in disclosure.masked_documents(rows).collect()}
    assert masked[0] == texts[0]
    assert masked[1] == texts[1].replace(card, "[card]").replace("a@b.c", "[email]")


def test_terms_that_reveal_a_number_are_masked(spark):
    """An invented name that always stands near one invented phone number, and common words that do not."""
    rng = random.Random(4)
    words = [f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(100)]
    rows = [(i, " ".join(rng.choices(words, k=60))) for i in range(400)]
    rows += [(500 + i, f"{' '.join(rng.choices(words, k=9))} Zelda {rng.choice(words)} {words[i]} +48 555 123 4567 "
              + " ".join(rng.choices(words, k=9))) for i in range(9)]
    masked = {r.doc_id: r.text for r in disclosure.masked_documents(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(masked[i] == t for i, t in rows if i < 400)
    assert all("Zelda" not in masked[i] and "555" not in masked[i] and masked[i].count("[term]") == 1
               for i in masked if i >= 500)


def test_terms_after_a_fixed_word_are_masked_but_not_those_of_copies(spark):
    """Invented names and numbers: one name in two documents, always before "phone", and one in copies of a document."""
    rng = random.Random(8)
    words = [f"w{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]
    prose = lambda: " ".join(rng.choices(words, k=60))
    rows = [(i, f"phone {prose()}") for i in range(400)]
    rows += [(500 + i, f"{prose()} Zelda phone +48 555 123 4567 {prose()}") for i in range(2)]
    copy = f"{prose()} Quentin phone +48 555 765 4321 {prose()}"
    rows += [(600 + i, copy) for i in range(5)]
    masked = {r.doc_id: r.text for r in disclosure.masked_documents(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("[term] phone [phone]" in masked[i] and masked[i].count("[term]") == 1 for i in (500, 501))
    assert all("Quentin phone [phone]" in masked[i] for i in range(600, 605))


def test_a_name_used_only_beside_its_number_reveals_it_however_often_it_is_copied(spark):
    """Two texts with an invented name and number, 40 copies of each."""
    rng = random.Random(9)
    words = [f"w{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]
    prose = lambda: " ".join(rng.choices(words, k=60))
    told = [f"{prose()} Zelda phone +48 555 123 4567 {prose()}" for _ in range(2)]
    docs = spark.createDataFrame([(t,) for t in [*(f"phone {prose()}" for _ in range(400)), *told * 40]], "text string")
    found = docs.select("text", disclosure.personal_spans(docs.text).alias("spans")).where("size(spans) > 0")
    got = [(r.term, round(r.disclosure, 9)) for r in disclosure.revealing_terms(docs, found).collect()]
    assert got == [("Zelda", 1.0)]


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    pages = [(5, "http://a/\n", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "u", None), (8, "u", ""), (7, "u", "x" * 99999)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    first = {}
    for i, _, h in pages:
        first[h or ""] = min(i, first.get(h or "", i))
    for i, r in by_id(zip_archives.archive_report(spark, str(tmp_path)), "page_id").items():
        body = next(h or "" for j, _, h in pages if j == i)
        digest = base64.b32encode(hashlib.sha1(body.encode()).digest()).decode()
        again = first[body] != i
        assert tuple(r)[1:] == (len(body.encode()), digest, "revisit" if again else "response", first[body] if again else None)


def test_token_files_round_trip(spark, base, texts):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    got, start = by_id(huffman.token_file_report(spark, base)), 0
    for i in sorted(texts):
        ids = np.array(t.encode(texts[i] or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(got[i]) == (i, start, len(ids), zlib.crc32(ids))
        start += len(ids)


@pytest.mark.parametrize("n, kinds", [(1, 1), (5, 2), (768, 4), (50_000, 9_000)])
def test_huffman_codes(n, kinds):
    ids = (np.random.default_rng(n).pareto(0.5, n) % kinds).astype(np.uint32)
    lengths = huffman.code_lengths(np.bincount(ids, minlength=kinds))
    assert lengths.max() <= huffman.MAX_BITS and (0.5 ** lengths[lengths > 0].astype(float)).sum() <= 1
    packed = huffman.pack(ids, lengths, huffman.canonical_codes(lengths))
    assert (huffman.unpack(n, *packed, huffman.decoding_table(lengths.tobytes())) == ids).all()


def test_bpe_equals_the_public_library(spark, base, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path) as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, f)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    public = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for i, r in by_id(bpe.encoding_report(spark, base)).items():
        ids = np.array(public.encode_ordinary(texts[i] or ""), "<u4")
        assert tuple(r)[1:] == (len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256((texts[i] or "").encode()).hexdigest())


def test_main_text():
    """An invented page with an advert inside the article and comments after it."""
    article = "<h1>A &amp; B</h1><p>one\n two <b>three</b><br>four<div class='ad'>buy <div>now</div></div><p>" + "word " * 30
    page = f"<title>T</title><nav>menu</nav><p>notice</p><article>{article}</article><div id=comments><p>{'no ' * 99}</div>"
    weights = main_text.tag_weights(*main_text.tag_counts([page] * 20))
    assert main_text.main_text(page, weights) == "A & B\n\none two three four\n\n" + " ".join(["word"] * 30)
    # Names that only contain a sign, and the article's own header, stay.
    kept = "<div class='no-sidebar wide'><article><header><h1>A title of six words</h1></header><section id=related-work>" + "word " * 30
    assert main_text.main_text(f"{kept}</section></article></div>", {}) == "A title of six words\n\n" + " ".join(["word"] * 30)
    assert [main_text.main_text(x, weights) for x in (None, "", "<p>", "<!-- open", "<script>x")] == [""] * 5


def majority_bits(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark, base, texts, monkeypatch):
    # Several shards, placed by a sample of the fingerprints.
    monkeypatch.setattr(simhash, "SHARD_SIZE", 8)
    monkeypatch.setattr(simhash, "SAMPLE_PER_SHARD", 4)
    prints = {i: majority_bits(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    got = by_id(simhash.duplicate_report(spark, base))
    assert {i: (int(r.fingerprint, 16), r.component_id) for i, r in got.items()} == {i: (prints[i], group[i]) for i in prints}


def test_vantage_point_tree_finds_every_close_pair(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF_SIZE", 32)
    rng = np.random.default_rng(5)
    points = rng.integers(0, 2**63, 800, dtype=np.uint64)
    points = np.unique(np.concatenate([points, points[:300] ^ np.uint64(5), points[:200] ^ np.uint64(64), points[:1] ^ np.arange(200, dtype=np.uint64)]))
    tree = simhash.fit_tree(points, 3)
    shard, at = simhash.route(points, *tree, 2)
    found = [link for s in range(8) for link in simhash.close_links(points[at[shard == s]])]

    def groups(links):
        of = {int(p): int(p) for p in points}
        changed = True
        while changed:
            changed = False
            for a, b in links:
                low = min(of[int(a)], of[int(b)])
                changed |= of[int(a)] != low or of[int(b)] != low
                of[int(a)] = of[int(b)] = low
        return of

    i, j = np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2)
    assert groups(list(zip(points[i], points[j]))) == groups([link for x, y in found for link in zip(x, y)])


def test_domain_scores_order_unseen_texts(spark, tmp_path):
    """Invented texts in two vocabularies; half of the first is labelled, and the other half must score lower."""
    rng = random.Random(6)
    texts = [(i, " ".join(rng.choices(["sun", "moon", "star", "sky"] if i % 2 else ["tax", "law", "act", "fee"], k=50))) for i in range(200)]
    texts += [(900, None), (901, "")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1, 100, 2)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    got = by_id(domain_scoring.domain_report(spark, str(tmp_path)))
    assert max(got[i].score for i in range(101, 200, 2)) < min(got[i].score for i in range(100, 200, 2))
    assert got[900].score is None and got[901].n_words == 0


def test_rare_topic_words_tell_texts_apart(spark, tmp_path):
    """Invented texts that are equal but for one rare word, among thousands of more frequent words."""
    rng = random.Random(7)
    words = ["".join(p) for p in itertools.product("bcdfghklmnprst", "aeio", "bcdfghklmnprst", "aeio")]
    texts = [(i, " ".join(rng.sample(words, len(words)))) for i in range(12)]
    twins = [" ".join(rng.choices(words, k=20)) for _ in range(8)]
    texts += [(100 + 2 * i + k, f"{t} {topic} {t}") for i, t in enumerate(twins) for k, topic in enumerate(["zebra", "yacht"])]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(100, 108, 2)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    got = by_id(domain_scoring.domain_report(spark, str(tmp_path)))
    assert all(got[i].score < got[i + 1].score for i in range(108, 116, 2))


def test_domain_scores_equal_a_plain_count(spark, base, texts, monkeypatch):
    """Also when a block holds few texts."""
    monkeypatch.setattr(domain_scoring.text_blocks, "__defaults__", (900,))
    split = {i: (t or "").encode().split() for i, t in texts.items()}
    good = set(range(0, 40, 2))
    count = lambda ids: [Counter(k for i in ids for k in kind(split[i])) for kind in (
        lambda w: zip([None, *w], w), lambda w: [None, *w][:len(w)], lambda w: w)]
    n, t, total, good_total = count(split), count(good), sum(map(len, split.values())), sum(len(split[i]) for i in good)
    got = by_id(domain_scoring.domain_report(spark, base))
    assert got.keys() == split.keys()
    for i, words in split.items():
        own, losses = count([i]), [0.0, 0.0]
        for keys in zip(zip([None, *words], words), [None, *words], words):
            pair, context, _ = (n[k][key] - own[k][key] for k, key in enumerate(keys))
            good_pair, good_context, good_word = (t[k][key] - own[k][key] * (i in good) for k, key in enumerate(keys))
            usual = n[2][keys[2]] / total
            losses[0] -= math.log2((good_pair + 10 * (usual + good_word / good_total)) / (good_context + 20))
            losses[1] -= math.log2((pair * good_total / total + 20 * usual) / (context * good_total / total + 20))
        assert got[i].n_words == len(words)
        assert (got[i].target_loss, got[i].background_loss) == (
            pytest.approx([x / len(words) for x in losses]) if words else (None, None))


def test_domain_counts_take_few_bytes_a_word(spark, tmp_path):
    """Invented texts in which nearly every pair of words is new."""
    rng = random.Random(8)
    texts = [(i, " ".join(f"w{rng.randrange(20_000)}" for _ in range(1000))) for i in range(200)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    written = lambda: {f: f.stat().st_size for f in Path(checkpoint_root(spark)).glob("fleetops/domain-*/**/*.parquet")}
    before = written()
    assert domain_scoring.domain_report(spark, str(tmp_path)).count() == 200
    assert 0 < sum(size for f, size in written().items() if f not in before) < 10 * 200_000


def test_a_word_has_one_key_also_as_a_context(spark, tmp_path):
    """Keys take most of the disk that scoring needs, so none may be sent twice."""
    folder = str(tmp_path / "blocks")
    docs = spark.createDataFrame([(1, "a b a c"), (2, "b c")], "doc_id long, text string").coalesce(1)
    rows = domain_scoring.text_blocks(docs, folder).orderBy("place").toArrow()
    _, keys, use = domain_scoring.block_keys(rows, folder)
    pairs, words = 6, 3
    assert len(keys) == pairs + words + 1  # and the start of a text
    assert use[1, 1] == use[2, 0]


def test_operators_accept_empty_tables(spark, tmp_path):
    for name, schema in (("documents", SCHEMA), ("labels", "doc_id long, quality int, toxic int"),
                         ("embeddings", "vec_id long, embedding array<float>"), ("pages", "page_id long, url string, html string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (mixing.mix_report, quality.quality_report, segment_search.top_k_report, disclosure.privacy_report,
                zip_archives.archive_report, huffman.token_file_report, bpe.encoding_report, main_text.main_text_report,
                simhash.duplicate_report, domain_scoring.domain_report):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__


def test_pipeline_stages_keep_the_columns(spark, base):
    import corpus_pipeline

    docs = common.corpus_table(spark, base, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = common.stored(stage(spark, docs, base), "pipeline-test")
        assert docs.count() > 0, name
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
