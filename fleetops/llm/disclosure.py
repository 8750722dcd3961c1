"""Personal data in texts, and the terms that would still give it away once it is masked.

Emails, IP addresses, card numbers and phone numbers are found by pattern and checked.  Each value found is a protected
entity.  The words around its mentions may reveal it as well: a name that keeps appearing beside one phone number, say.
How strongly a term reveals an entity is estimated from the corpus as the pointwise mutual information of the two,
as a share of the entity's own information: 1 if the term appears nowhere else, 0 if it is independent.  Terms at
or above the disclosure threshold are generalised to ``[term]`` in the documents that mention the entity.

Copies say nothing about what a term reveals, so equal texts count once, and so do mentions with the same text around
them.  A term is judged as soon as it stands beside an entity in two different contexts.

Defined results for unusual rows: a null or empty text holds nothing; repeated rows have equal spans; an empty table
gives an empty result.  Positions count code points from 0, and ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetops.llm.common import corpus_table, stored, words_of

CONTEXT_WORDS, CONTEXT_CHARS = 5, 200  # on either side of a mention, whichever is less
DISCLOSURE = 0.8
BLOCK = 512  # matches placed or masked together
PUNCTUATION = ".,;:!?\"'()[]{}<>"

# Leftmost non-overlapping matches.  Possessive quantifiers and the looks behind only keep long runs linear: a run
# that fails from its start fails from every later place too.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "term")


def _luhn(value: Column) -> Column:
    digits = F.transform(F.split(F.reverse(F.regexp_replace(value, "[^0-9]", "")), ""), lambda d: d.cast("int"))
    counted = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(counted, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    if kind == "ip":
        short = lambda p: F.regexp_replace(p, "^0+", "")
        return F.forall(F.split(value, r"\."), lambda p: F.when(
            F.length(short(p)) <= 3, F.concat(F.lit("0"), short(p)).cast("int") <= 255).otherwise(False))
    if kind == "card":
        return F.when(digits.between(16, 19), _luhn(value)).otherwise(False)
    return digits.between(8, 15) if kind == "phone" else F.lit(True)


def in_blocks(items: Column, block: Callable[[Column, Column], Column]) -> Column:
    """Apply ``block`` to (items before a block, items of the block) for every ``BLOCK`` consecutive items.

    Arrays and texts that grow item by item are copied each time, so they only grow inside a block.
    """
    def blocks(held: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor(F.greatest(F.size(held) - 1, F.lit(0)) / BLOCK).cast("int"))
        return F.transform(starts, lambda b: block(F.slice(held, 1, b * BLOCK), F.slice(held, b * BLOCK + 1, BLOCK)))

    # As an item of an array, the whole is worked out once and not again for every block.
    return F.transform(F.array(items), blocks)[0]


def matches(text: Column, pattern: Column) -> Column:
    """(value, start, end) of every match: the pieces between matches give their places."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    sized = F.transform(pieces, lambda x: F.struct(x["value"], F.length(x["gap"]).alias("gap"),
                                                   F.coalesce(F.length(x["value"]), F.lit(0)).alias("size")))
    none = F.array().cast("array<struct<value:string,start:int,end:int>>")

    def placed(before: Column, block: Column) -> Column:
        ahead = F.aggregate(before, F.lit(0), lambda at, x: at + x["gap"] + x["size"])
        return F.aggregate(block, F.struct(ahead.alias("at"), none.alias("out")), lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + x["size"]).alias("at"), F.array_append(acc["out"], F.struct(
                x["value"], (acc["at"] + x["gap"]).alias("start"), (acc["at"] + x["gap"] + x["size"]).alias("end"))).alias("out")))["out"]

    # The last piece is what follows the last match.
    return F.filter(F.flatten(in_blocks(sized, placed)), lambda m: m["value"].isNotNull())


def personal_spans(text: Column) -> Column:
    """(kind, value, start, end) of the checked matches, by kind and then place."""
    def of(no: int, pattern: str, possible: Column) -> Column:
        good = F.filter(matches(text, F.lit(pattern)), lambda m: _valid(KINDS[no], m["value"]))
        spans = F.transform(good, lambda m: F.struct(F.lit(no).alias("kind"), m["value"], m["start"], m["end"]))
        none = F.array().cast("array<struct<kind:int,value:string,start:int,end:int>>")
        return F.when(possible, spans).otherwise(none)

    digit = text.rlike("[0-9]")  # most texts have neither digits nor an @, and are read once
    return F.concat(of(0, EMAIL, text.contains("@")), of(1, IP, digit), of(2, CARD, digit),
                    of(3, PHONE, text.contains("+")))


def _terms(words: Column) -> Column:
    return F.array_distinct(F.filter(F.transform(words, lambda w: F.btrim(w, F.lit(PUNCTUATION))), lambda w: w != ""))


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(entity, term, disclosure) at or above the threshold.

    ``docs`` has (text) of the whole corpus, ``found`` (text, spans) of the documents with personal data.
    """
    near = found.select("text", F.explode("spans").alias("s")).select(
        F.col("s.value").alias("entity"), F.xxhash64("text").alias("doc"), words_of(F.substring(
            "text", F.greatest(F.col("s.start") - CONTEXT_CHARS, F.lit(0)) + 1,
            F.least(F.col("s.start"), F.lit(CONTEXT_CHARS)))).alias("before"),
        words_of(F.substring("text", F.col("s.end") + 1, F.lit(CONTEXT_CHARS))).alias("after"))
    near = near.select("entity", "doc", F.xxhash64("before", "after").alias("context"), _terms(F.concat(
        F.slice("before", F.greatest(F.size("before") - CONTEXT_WORDS + 1, F.lit(1)), CONTEXT_WORDS),
        F.slice("after", 1, CONTEXT_WORDS))).alias("terms"))
    near = stored(near.dropDuplicates(["entity", "doc", "context"]), "disclosure-mentions")
    # All three counts are of different texts: with the value, with the term, and with both side by side.
    holding = near.select("entity", "doc").distinct().groupBy("entity").agg(F.count("*").alias("holding"))
    pairs = near.select("entity", "doc", "context", F.explode("terms").alias("term")).groupBy("entity", "term", "doc").agg(
        F.min("context").alias("low"), F.max("context").alias("high")).groupBy("entity", "term").agg(
        F.count("*").alias("both"), F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
    pairs = stored(pairs.drop("low", "high").join(holding, "entity"), "disclosure-pairs")
    # Equal texts, known by a hash, count once.  Only those with copies are shuffled; of the others each task adds up
    # its own terms first, so what is shuffled grows no faster than the corpus.
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).select(F.xxhash64("text").alias("doc"), "text")
    sizes = stored(texts.groupBy("doc").agg(F.count("*").alias("copies")), "disclosure-texts")
    copied = stored(sizes.where("copies > 1").select("doc"), "disclosure-copies")
    once = texts.join(copied, "doc", "left_anti").union(texts.join(copied, "doc", "left_semi").dropDuplicates(["doc"]))
    used = once.select(F.explode(_terms(words_of(F.col("text")))).alias("term")).groupBy("term").agg(F.count("*").alias("uses"))
    n = sizes.count()
    # A word cut off at the edge of a context may be rarer as a word of its own.
    shared = F.log2(n * F.col("both") / (F.greatest("uses", "both") * F.col("holding")))
    own = F.greatest(F.log2(n / F.col("holding")), F.lit(1e-9))
    return pairs.join(used, "term").withColumn("disclosure", shared / own).where(
        F.col("disclosure") >= DISCLOSURE).select("entity", "term", "disclosure")


def with_private_spans(docs: DataFrame, *carried: str) -> DataFrame:
    """(document struct of the carried columns, base, spans): checked matches, and those with the revealing terms."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(F.struct(*[F.col(c) for c in carried]).alias("document"), text.alias("text"),
                              F.monotonically_increasing_id().alias("row_id")).withColumn(
        "base", personal_spans(F.col("text"))).withColumn(
        "text", F.when(F.size("base") > 0, F.col("text"))), "disclosure-spans")
    found = rows.where("text is not null").select("row_id", "text", F.col("base").alias("spans"))
    terms = stored(revealing_terms(docs.select("text"), found), "disclosure-terms")
    quoted = F.concat(F.lit(r"\Q"), F.regexp_replace("term", r"\\E", ""), F.lit(r"\E"))
    told = found.select("row_id", F.explode(F.array_distinct(F.col("spans.value"))).alias("entity")).join(
        terms, "entity").groupBy("row_id").agg(F.array_join(F.sort_array(F.collect_set(quoted), False), "|").alias("any"))
    whole = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.col("any"), F.lit(r")(?![\p{L}\p{N}])"))

    def apart(before: Column, block: Column) -> Column:
        """The matches of a block that touch no checked span; only spans in the block's stretch are compared."""
        low, high = F.get(block, F.lit(0))["start"], F.try_element_at(block, F.lit(-1))["end"]
        near = F.filter("spans", lambda b: (b["start"] < high) & (low < b["end"]))
        free = lambda held: F.filter(block, lambda m: ~F.exists(held, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
        return F.transform(F.array(near), free)[0]

    extra = found.join(told, "row_id").select("row_id", F.transform(
        F.flatten(in_blocks(matches(F.col("text"), whole), apart)),
        lambda m: F.struct(F.lit(4).alias("kind"), m["value"], m["start"], m["end"])).alias("extra"))
    return rows.join(extra, "row_id", "left").select(
        "document", "base", F.when(F.col("extra").isNull(), F.col("base")).otherwise(F.concat("base", "extra")).alias("spans"))


def _listed(spans: str) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def privacy_report(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of the personal data in every document, and of the terms that reveal it."""
    rows = with_private_spans(corpus_table(spark, base, "documents"), "doc_id")
    # A second parameter of the lambda would be the item's index.
    count = lambda no: F.size(F.filter("base", lambda s: s["kind"] == no)).cast("long")
    counts = [count(no).alias(f"n_{k}") for no, k in enumerate(KINDS[:4])]
    return rows.select("document.doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"),
                       _listed("spans").alias("spans"))


def masked_documents(docs: DataFrame) -> DataFrame:
    """The documents with each span replaced by its kind in brackets; the input's columns, ``n_chars`` kept true."""
    rows = with_private_spans(docs, *docs.columns)
    kinds, text = F.array(*[F.lit(f"[{k}]") for k in KINDS]), F.col("document.text")
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    reached = lambda spans: F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0))

    def cut(before: Column, block: Column) -> Column:
        part = F.substring(text, reached(before) + 1, F.greatest(reached(block) - reached(before), F.lit(0)))
        state = lambda first, at, out, part: F.struct(first.alias("first"), at.alias("at"), out.alias("out"), part.alias("part"))

        def step(acc: Column, s: Column) -> Column:
            gap = F.substring(acc["part"], acc["at"] - acc["first"] + 1, s["start"] - acc["at"])
            out = F.when(s["start"] >= acc["at"], F.concat(acc["out"], gap, F.get(kinds, s["kind"]))).otherwise(acc["out"])
            return state(acc["first"], F.greatest(acc["at"], s["end"]), out, acc["part"])

        return F.aggregate(block, state(reached(before), reached(before), F.lit(""), part), step)["out"]

    rest = F.substring(text, reached(F.col("spans")) + 1, F.length(text))
    masked = F.when(F.size("spans") > 0, F.concat(F.array_join(in_blocks(ordered, cut), ""), rest)).otherwise(text)
    # On its own first: beside the input's columns, one named "document" would hide the struct.
    rows = rows.select("document", masked.alias("masked"))
    out = {"text": F.col("masked")} | ({"n_chars": F.length("masked").cast("long")} if "n_chars" in docs.columns else {})
    return rows.select(*[out.get(c, F.col("document")[c]).alias(c) for c in docs.columns])
