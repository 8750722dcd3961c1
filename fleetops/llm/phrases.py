"""Collocations: phrases of two to four words that occur together far more often than their parts do apart.

The corpus is indexed in shards of bounded size.  Each shard turns its words into numbers and keeps these.  A search step
sorts them into two word-level Burrows-Wheeler transforms, one of the text and one of the reversed text, as deep as the
longest phrase.  A phrase is a pair of row ranges, one in each.  The step reads the neighbours of all known phrases on one
side, which gives every longer phrase with its count and its own pair of ranges; steps go right and left in turn.

Counts are summed over shards after each step, and only phrases that are frequent in the whole corpus are extended
further.  This loses nothing, as no phrase is more frequent than its parts.

Frequent phrases are numbered, and a longer phrase goes by the numbers of its beginning and its ending.  Shards send
these packed, dealt out into sections, and get the numbers of the frequent ones back in the order in which they sent them.
There is never a row per shard and phrase.

Defined results for unusual rows: null and empty texts hold no words; a null language is ``und``; repeated rows count
each time; an empty table has no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetops.llm.common import corpus_table, open_read, open_write, stored
from fleetops.llm.tallies import packed, unpacked
from fleetops.session import run_dir

LONGEST = 4
AT_LEAST = 30
CONTAINED = 80  # percentage of a phrase's uses inside one longer phrase from which only the longer one is listed
PER_LANGUAGE = 2000
SHARD_BYTES = 1 << 24  # text of a shard; a longer text has a shard of its own
SCORE_UNIT = 2_000_000

# What a shard sends to a section: its phrases there, in order, as two packed columns, and their counts.
PARTS = "shard long, attempt long, section int, size int, first binary, second binary, counts binary"
WORD_KEYS = {"lang": "binary", "word": "binary"}
PHRASE_KEYS = {"head": "long", "tail": "long"}
LISTING = -1  # stands for the shard in the row that lists a section's frequent phrases

_bytes = np.arange(256, dtype=np.uint8)
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
BLANK = np.isin(_bytes, list(b" \t"))
BREAK = np.isin(_bytes, list(b".,;:!?\n\x0b\x0c\r"))


def word_numbers(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """(numbers, words): the words of all texts in order, numbered from 1, with a 0 before every piece of text."""
    raw = LOWER[np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)]
    inside = ~(BLANK | BREAK)[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(raw[inside])])
    coded = words.dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(BREAK[raw]), starts)
    new = np.diff(piece, prepend=-1) != 0
    numbers = np.zeros(len(starts) + int(new.sum()), np.int64)
    numbers[np.arange(len(starts)) + np.cumsum(new)] = coded.indices.to_numpy() + 1
    return numbers, coded.dictionary


def transform(numbers: np.ndarray) -> np.ndarray:
    """The word before each row, with rows sorted by their next four words; the text is taken as a ring."""
    two = np.unique(numbers * (int(numbers.max()) + 1) + np.roll(numbers, -1), return_inverse=True)[1]
    rows = np.argsort(two * len(two) + np.roll(two, -2))
    return numbers[rows - 1].astype(np.int32)


def _shards(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[dict[str, list[bytes]]]:
    """Texts by language, a bounded size at a time."""
    held, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            text = text.as_py() or b""
            if size and size + len(text) > limit:
                yield held
                held, size = {}, 0
            held.setdefault(lang.as_py(), []).append(text)
            size += len(text) + 1
    if held:
        yield held


def index_path(folder: str, shard: int, attempt: int) -> str:
    return f"{folder}/{shard}-{attempt}.parquet"


def by_use(uses: np.ndarray) -> np.ndarray:
    """The numbers of words by falling use, after the 0 that parts pieces of text."""
    return np.concatenate([[0], np.argsort(-uses[1:], kind="stable") + 1])


def write_index(uri: str, text: np.ndarray, words: int) -> None:
    """Keep the word numbers of a shard's text, with small ones for frequent words, as these pack best."""
    uses = np.bincount(text, minlength=words + 1)
    rank = np.empty(words + 1, np.int64)
    rank[by_use(uses)] = np.arange(words + 1)
    table = pa.table({"size": [len(text)], "text": [packed(rank[text])], "words": [words], "uses": [packed(uses)]})
    with open_write(uri) as out:
        pq.write_table(table, out, compression="none", use_dictionary=False, write_statistics=False)


def read_index(uri: str) -> np.ndarray:
    """The word numbers of a shard's text as they were given to ``write_index``."""
    with open_read(uri) as file:
        kept = pq.read_table(file).to_pylist()[0]
    return by_use(unpacked(kept["uses"], kept["words"] + 1))[unpacked(kept["text"], kept["size"])]


def parts_of(shard: int, attempt: int, section: np.ndarray, counts: np.ndarray, pack) -> pa.Table:
    """A row per section of one shard's phrases, which are in order of ``section``; ``pack`` packs a range of them."""
    found, edges = np.unique(section, return_index=True)
    rows = [(shard, attempt, i, b - a, *pack(a, b), packed(counts[a:b]))
            for i, a, b in zip(found.tolist(), edges.tolist(), [*edges[1:].tolist(), len(section)])]
    names = ["shard", "attempt", "section", "size", "first", "second", "counts"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), *[pa.binary()] * 3]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)], names=names)


def index_shards(batches: Iterator[pa.RecordBatch], folder: str, limit: int, number: int) -> Iterator[pa.RecordBatch]:
    """Write an index per shard and send its words, each after its language and a line feed.

    The index numbers words in the order in which they are sent.  The empty word has the count of all words of a language.
    """
    task = TaskContext.get()
    for count, texts in enumerate(_shards(batches, limit)):
        parts, keys, whole, known = [], [], {}, 0
        for lang, of_lang in texts.items():
            numbers, found = word_numbers(of_lang)
            parts.append(np.where(numbers > 0, numbers + known, 0))
            known += len(found) + 1
            whole[known] = np.count_nonzero(numbers)
            keys.append(pc.binary_join_element_wise(pa.scalar(lang.encode()), pa.concat_arrays([found, pa.array([b""])]), b"\n"))
        text, keys = np.concatenate([*parts, [0]]), pa.concat_arrays(keys)
        size = np.bincount(text, minlength=known + 1)
        size[list(whole)] = list(whole.values())
        section = (pd.util.hash_array(keys.to_numpy(zero_copy_only=False), categorize=False) % np.uint64(number)).astype(np.int64)
        order = pc.sort_indices(pa.table({"section": section, "key": keys}), [("section", "ascending"), ("key", "ascending")]).to_numpy()
        new = np.zeros(known + 1, np.int64)
        new[order + 1] = np.arange(1, known + 1)
        text, keys = new[text], keys.take(pa.array(order))
        shard = (task.partitionId() << 12) + count
        # A retried task writes a file of its own; only rows of finished tasks name theirs.
        write_index(index_path(folder, shard, task.taskAttemptId()), text, known)

        def pack(a: int, b: int) -> tuple[bytes, bytes]:
            some = keys[a:b]
            return pa.compress(b"".join(some.to_pylist()), "zstd", asbytes=True), packed(pc.binary_length(some).to_numpy())

        yield from parts_of(shard, task.taskAttemptId(), section[order], size[1:][order], pack).to_batches()


def neighbours(before: np.ndarray, start: np.ndarray, other: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Extend phrases, given as row ranges sorted by ``start``, by the word that ``before`` names in their rows.

    Returns (phrase, partner, size, start, other) per longer phrase: the places in the input of the phrase
    extended and of the phrase that its other words form, then its count and its row ranges in both transforms.  Longer
    phrases without a partner in the input are left out.
    """
    begin = np.cumsum(size) - size
    phrase = np.repeat(np.arange(len(size)), size)
    rows = np.arange(len(phrase)) + (start - begin)[phrase]
    key = phrase * (int(before.max()) + 1) + before[rows]
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    count, phrase = np.diff(first, append=len(key)), phrase[order[first]]
    # Rows that begin with a word keep the order in which that word stands before other rows.
    target = np.empty(len(before), np.int64)
    target[np.argsort(before, kind="stable")] = np.arange(len(before))
    at = target[rows[order[first]]]
    partner = np.searchsorted(start, at, side="right") - 1
    known = (partner >= 0) & (at < (start + size)[partner])
    # In the other direction's transform, a phrase's rows are sorted by this same neighbour.
    there = other[phrase] + first - begin[phrase]
    return tuple(a[known] for a in (phrase, partner, count, at, there))


def longer_phrases(known: dict[str, np.ndarray], before: np.ndarray, side: str, number: int) -> dict[str, np.ndarray]:
    """All phrases of one shard that are one word longer, found on the given side, in the order in which they are sent."""
    here, there = ("place", "mirror") if side == "left" else ("mirror", "place")
    order = np.argsort(known[here])
    known = {name: column[order] for name, column in known.items()}
    phrase, partner, size, *found = neighbours(before, known[here], known[there], known["size"])
    head, tail = (partner, phrase) if side == "left" else (phrase, partner)
    head, tail = known["phrase"][head], known["phrase"][tail]
    longer = {"head": head, "tail": tail, "size": size, here: found[0], there: found[1], "section": (head + tail) % number}
    order = np.argsort((head.astype(np.uint64) << np.uint64(32)) + tail.astype(np.uint64))
    order = order[np.argsort(longer["section"][order].astype(np.min_scalar_type(number)), kind="stable")]
    return {name: column[order] for name, column in longer.items()}


def search(answers: pa.Table, folder: str, number: int) -> pa.Table:
    """Send the phrases of one shard that are one word longer than those in ``answers``, which has all shorter ones.

    Only answers are kept between steps.  With them, the index gives a shard's phrases again.
    """
    shard, attempt = answers["shard"][0].as_py(), answers["attempt"][0].as_py()
    text, before = read_index(index_path(folder, shard, attempt)), {}
    answers, found = answers.sort_by([("length", "ascending"), ("section", "ascending")]), None
    for length in range(1, answers["length"][-1].as_py() + 1):
        of_length = answers.filter(pc.equal(answers["length"], length))
        phrase = np.concatenate([np.empty(0, np.int64), *(
            numbers_of(unpacked(steps.as_py(), size), section, number)
            for steps, size, section in zip(of_length["steps"], of_length["size"].to_pylist(), of_length["section"].to_pylist()))])
        if found is None:
            # A single word has the same rows in both transforms.
            size = np.bincount(text, minlength=len(phrase) + 1)
            place = np.cumsum(size)[:-1]
            found = {"size": size[1:], "place": place, "mirror": place}
        often = (phrase > 0) & (found["size"] > 0)
        known = {name: found[name][often] for name in ("size", "place", "mirror")} | {"phrase": phrase[often]}
        side = "right" if length % 2 == 0 else "left"
        if not often.any():
            return parts_of(shard, attempt, phrase[:0], phrase[:0], None)
        if side not in before:
            before[side] = transform(text if side == "left" else text[::-1])
        found = longer_phrases(known, before[side], side, number)

    def pack(a: int, b: int) -> tuple[bytes, bytes]:
        return packed(np.diff(found["head"][a:b], prepend=0)), packed(found["tail"][a:b] // number)

    return parts_of(shard, attempt, found["section"], found["size"], pack)


def numbers_of(steps: np.ndarray, section: int, number: int) -> np.ndarray:
    """The numbers of a section's phrases from the steps between frequent ones; 0 for the others."""
    return np.where(steps > 0, np.cumsum(steps) * number + section, 0)


def add_up(parts: pa.Table, keys: dict[str, str], number: int, at_least: int) -> pa.Table:
    """Count one section's phrases over all shards, number the frequent ones in order, and list them."""
    section, sizes = parts["section"][0].as_py(), parts["size"].to_pylist()
    column = lambda name: [unpacked(x.as_py(), n) for x, n in zip(parts[name], sizes)]
    if "word" in keys:
        ends = np.cumsum(np.concatenate([[0], *(lengths := column("second"))])).astype(np.int64)
        data = b"".join(pa.decompress(x.as_py(), int(n.sum()), "zstd", asbytes=True) for x, n in zip(parts["first"], lengths))
        coded = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
        order = pc.sort_indices(coded.dictionary).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        use, distinct = place[coded.indices.to_numpy()], coded.dictionary.take(pa.array(order))
    else:
        heads = np.concatenate([np.cumsum(x) for x in column("first")]).astype(np.uint64)
        distinct, use = np.unique((heads << np.uint64(32)) + np.concatenate(column("second")).astype(np.uint64), return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, use, np.concatenate(column("counts")))
    often = total >= at_least
    rank = np.where(often, np.cumsum(often), 0)
    phrase = rank[often] * number + section
    if len(phrase) and phrase[-1] >= 2**32:
        raise OverflowError("the corpus has too many frequent phrases to number them in 32 bits")
    steps = []
    for ranks in np.split(rank[use], np.cumsum(sizes)[:-1]):
        ranks[ranks > 0] = np.diff(ranks[ranks > 0], prepend=0)
        steps.append(packed(ranks))
    if "word" in keys:
        listed = [list(x) for x in zip(*(key.rpartition(b"\n")[::2] for key in distinct.filter(pa.array(often)).to_pylist()))] or [[], []]
    else:
        head, tail = (distinct[often] >> np.uint64(32)).astype(np.int64), (distinct[often] & np.uint64(2**32 - 1)).astype(np.int64)
        listed = [head, tail * number + (section - head) % number]
    nothing = [None] * len(sizes)
    rows = {"shard": [*parts["shard"].to_pylist(), LISTING], "attempt": [*parts["attempt"].to_pylist(), 0],
            "section": [section] * (len(sizes) + 1), "size": [*sizes, 0], "steps": [*steps, None]}
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    lists = {"phrase": phrase, **dict(zip(keys, listed)), "total": total[often]}
    kind = lambda name: pa.list_(pa.binary() if keys.get(name) == "binary" else pa.int64())
    return pa.table([*(pa.array(c, t) for c, t in zip(rows.values(), types)),
                     *(pa.array([*nothing, c], kind(name)) for name, c in lists.items())], names=[*rows, *lists])


def counted(parts: DataFrame, keys: dict[str, str], number: int, at_least: int, length: int) -> tuple[DataFrame, DataFrame]:
    """(answers, found): what each shard gets back for the phrases it sent, and a row per frequent phrase."""
    lists = {"phrase": "long", **keys, "total": "long"}
    schema = "shard long, attempt long, section int, size int, steps binary, " + ", ".join(f"{k} array<{t}>" for k, t in lists.items())
    done = stored(parts.repartition(number, "section").groupBy("section").applyInArrow(
        lambda part: add_up(part, keys, number, at_least), schema), f"phrases-{length}")
    answers = done.where(F.col("shard") != LISTING).select("shard", "attempt", F.lit(length).alias("length"), "section", "size", "steps")
    return answers, done.where(F.col("shard") == LISTING).select(F.inline(F.arrays_zip(*lists)))


def frequent(rows: DataFrame, keys: list[str], at_least: int) -> DataFrame:
    """The phrases with enough uses over all shards: their numbers, keys and totals."""
    return rows.where(F.col("total") >= at_least).select("phrase", *keys, "total")


def described(level: DataFrame, shorter: DataFrame | None) -> DataFrame:
    """A row per phrase: language, text, last word, and counts of all its beginnings and endings, shortest first."""
    total = F.array("total")
    if shorter is None:
        word = F.col("word").cast("string")
        return level.select("phrase", "lang", word.alias("text"), word.alias("last"), "total", total.alias("begins"),
                           total.alias("ends"))
    head = shorter.select(F.col("phrase").alias("head"), "lang", "text", "begins")
    tail = shorter.select(F.col("phrase").alias("tail"), "last", "ends")
    return level.select("phrase", "head", "tail", "total").join(head, "head").join(tail, "tail").select(
        "phrase", "lang", F.concat_ws(" ", "text", "last").alias("text"), "last", "total",
        F.concat("begins", total).alias("begins"), F.concat("ends", total).alias("ends"), "head", "tail")


def without_contained(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """Leave out phrases that mostly occur inside one longer phrase.

    One more word is enough to look at: a still longer phrase is no more frequent than that.
    """
    inside = longer.select(F.col("head").alias("phrase"), "total").unionByName(
        longer.select(F.col("tail").alias("phrase"), "total")).groupBy("phrase").agg(F.max("total").alias("within"))
    return phrases.join(inside, "phrase", "left").where(
        F.col("within").isNull() | (100 * F.col("within") < CONTAINED * F.col("total"))).drop("within")


def scored(phrases: DataFrame) -> DataFrame:
    """Add the weakest cut of each phrase: its parts' counts ``l`` and ``r``, and the score."""
    words = F.size("begins")

    def cut(k):
        left, right = F.element_at("begins", k), F.element_at("ends", words - k)
        # Decimals keep the product exact beyond 64 bits.
        score = F.call_function("div", F.lit(SCORE_UNIT).cast("decimal(7,0)") * F.col("total").cast("decimal(20,0)"),
                                (left + right).cast("decimal(20,0)"))
        return F.struct(score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    return phrases.withColumn("_cut", F.array_min(F.transform(F.sequence(F.lit(1), words - 1), cut))) \
        .select("*", "_cut.l", "_cut.r", "_cut.score")


def collocations(docs: DataFrame, at_least: int = AT_LEAST, per_language: int = PER_LANGUAGE,
                 shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a (its count), l, r, n (words of the language), score."""
    folder = run_dir(docs.sparkSession, "phrase-index")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    number = 1 + size // shard_bytes  # sections, as many as shards

    parts = texts.mapInArrow(partial(index_shards, folder=folder, limit=shard_bytes, number=number), PARTS)
    answers, words = counted(parts, WORD_KEYS, number, at_least, 1)
    words = frequent(words, ["lang", "word"], at_least).withColumn("lang", F.col("lang").cast("string"))
    known = [described(words.where(F.length("word") > 0), None)]
    for length in range(2, LONGEST + 1):
        parts = answers.repartition(number, "shard").groupBy("shard").applyInArrow(
            lambda shorter: search(shorter, folder, number), PARTS)
        more, found = counted(parts, PHRASE_KEYS, number, at_least, length)
        answers = answers.unionByName(more)
        known.append(stored(described(frequent(found, ["head", "tail"], at_least), known[-1]), f"phrase-texts-{length}"))

    listed = [without_contained(a, b) for a, b in zip(known[1:], known[2:])] + [known[-1]]
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("total"), "text")
    ranked = scored(reduce(DataFrame.unionByName, listed)).withColumn("rank", F.row_number().over(best)) \
        .where(F.col("rank") <= per_language)
    sizes = words.where(F.length("word") == 0).select("lang", F.col("total").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long"), F.col("text").alias("phrase"),
                                             F.col("total").alias("a"), "l", "r", "n", "score")


def collocation_report(spark: SparkSession, base: str) -> DataFrame:
    """The best phrases of every language of the corpus."""
    return collocations(corpus_table(spark, base, "documents"))
