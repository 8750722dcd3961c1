"""Mix sources to target weights with a low-discrepancy schedule of equal-token blocks.

Each source is a stream of words: its documents in a shuffled order, repeated as often as its target
needs, and cut into blocks of equal length.  Slot ``i`` of the schedule takes the golden-ratio point
``frac(i * phi)`` and maps it through the cumulative target shares to a source; the slot's rank among that
source's slots names the block it takes.  Any stretch of the mix then holds every source close to its share.

Defined results for unusual rows: a null or empty text has no words and is never taken; a null source is a
source of its own; repeated rows are separate documents; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetops.llm.common import WORD, corpus_table, stored

BLOCK_WORDS = 1024
MAX_REPEATS = 3
DOCS_PER_BUCKET = 2000  # a source's order is computed in buckets of about this many documents
SLOTS_PER_CHUNK = 8192  # slots are ranked in chunks of this many
CELLS = 4096  # cells over [0, 1) that turn the share lookup into an equality join
PHI = 0.6180339887498949
PHI_HIGH = (PHI * 2**20) % 1.0


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source: shares by weight, at most ``max_repeats`` times what the source holds.

    ``sizes`` has (source, size) per document and ``weights`` (source, weight) per source.  What a capped
    source cannot take is shared among the others by weight until none is above its cap.  The level at which
    that settles is found in one ordered pass: sources fill up in the order of cap per weight.
    """
    held = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    w = weights.select(F.col("source").alias("_s"), "weight")
    rows = held.join(w, F.col("source").eqNullSafe(F.col("_s"))).drop("_s").withColumn(
        "cap", max_repeats * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) \
        / F.sum("weight").over(rest)
    rows = rows.withColumn("level", level)
    settled = F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level"))
    rows = rows.withColumn("level", F.first(settled, ignorenulls=True).over(everything))
    target = F.least(F.col("cap").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return rows.select("source", "source_size", "n_docs", "weight", target.alias("target"),
                       F.round(target).cast("long").alias("goal"))


def placed_documents(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Give every document its place in its source's shuffled stream of words.

    ``docs`` has (source, size, shuffle_key) and any columns to carry.  Adds the source's target columns,
    ``bucket`` and ``seq`` (together a key of the row within its source) and ``start``, the words before it.
    Buckets keep a source with most of the rows spread over many tasks.
    """
    per = targets.select(F.col("source").alias("_s"), "source_size", "target", "goal",
                         F.ceil(F.col("n_docs") / DOCS_PER_BUCKET).alias("n_buckets"))
    rows = docs.join(per, F.col("source").eqNullSafe(F.col("_s"))).drop("_s").withColumn(
        "bucket", F.pmod(F.xxhash64("shuffle_key", F.lit(seed)), F.col("n_buckets"))).drop("n_buckets")
    ahead = rows.groupBy("source", "bucket").agg(F.sum("size").alias("held")).select(
        F.col("source").alias("_s"), F.col("bucket").alias("_b"),
        (F.sum("held").over(Window.partitionBy("source").orderBy("bucket")) - F.col("held")).alias("offset"))
    inside = Window.partitionBy("source", "bucket").orderBy("shuffle_key", "size")
    rows = rows.withColumn("seq", F.row_number().over(inside)).withColumn(
        "start", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    return rows.join(ahead, F.col("source").eqNullSafe(F.col("_s")) & (F.col("bucket") == F.col("_b"))).withColumn(
        "start", F.col("start") + F.col("offset")).drop("_s", "_b", "offset")


def slot_schedule(spark: SparkSession, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The schedule: (slot, source, block), one row per block of the mix and as many slots as blocks.

    The points give each source its number of blocks up to a few.  Slots left over when a source has used up its
    blocks go to the blocks still missing elsewhere; their number grows with the logarithm of the mix only.
    """
    needs = targets.select("source", F.ceil(F.col("goal") / block_words).alias("n_blocks")).where("n_blocks > 0")
    total = needs.agg(F.sum("n_blocks")).first()[0] or 0
    order = Window.orderBy(F.col("source").asc_nulls_last())
    # Both ends are quotients of whole numbers, so neighbours meet exactly and the last span ends at 1.
    upto, whole = F.sum("n_blocks").over(order), max(1, total)
    spans = needs.select("source", "n_blocks", ((upto - F.col("n_blocks")) / whole).alias("lo"), (upto / whole).alias("hi"))
    cells = spans.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("lo") * CELLS), F.least(F.floor(F.col("hi") * CELLS), F.lit(CELLS - 1)))))
    i = F.col("id")
    # i * phi in two parts, so that the fraction stays exact to 2^-30 for any slot number below 2^40.
    point = F.shiftright(i, 20) * PHI_HIGH + i.bitwiseAND(2**20 - 1) * PHI
    slots = spark.range(total).select(i.alias("slot"), (point - F.floor(point)).alias("u")).withColumn(
        "cell", F.floor(F.col("u") * CELLS)).join(cells, "cell").where("u >= lo and u < hi").select(
        "slot", "source", "n_blocks", F.floor(F.col("slot") / SLOTS_PER_CHUNK).alias("chunk"))
    counts = slots.groupBy("chunk", "source").agg(F.count("*").alias("n")).select(
        F.col("chunk").alias("_c"), F.col("source").alias("_s"),
        (F.sum("n").over(Window.partitionBy("source").orderBy("chunk")) - F.col("n")).alias("earlier"))
    ranked = slots.withColumn("rank", F.row_number().over(Window.partitionBy("chunk", "source").orderBy("slot")) - 1)
    ranked = stored(ranked.join(counts, (F.col("chunk") == F.col("_c")) & F.col("source").eqNullSafe(F.col("_s"))).select(
        "slot", "source", "n_blocks", (F.col("rank") + F.col("earlier")).alias("block")), "mix-slots")
    drawn = ranked.groupBy(F.col("source").alias("_s")).agg(F.count("*").alias("drawn"))
    missing = needs.join(drawn, F.col("source").eqNullSafe(F.col("_s")), "left").withColumn(
        "drawn", F.coalesce("drawn", F.lit(0))).where("drawn < n_blocks").select(
        "source", "n_blocks", F.explode(F.sequence("drawn", F.col("n_blocks") - 1)).alias("block"))
    missing = missing.select("source", "block", F.row_number().over(Window.orderBy(
        F.col("block") / F.col("n_blocks"), F.col("source").asc_nulls_last())).alias("turn"))
    spare = ranked.where("block >= n_blocks").select("slot", F.row_number().over(Window.orderBy("slot")).alias("turn"))
    return ranked.where("block < n_blocks").select("slot", "source", "block").unionByName(
        spare.join(missing, "turn").select("slot", "source", "block"))


def mixed_pieces(placed: DataFrame, slots: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The part of each document that each block takes, with the block's slot in the mix.

    One row per document and block, with the ``words`` taken.  Only blocks that a slot names are in the mix: any other
    piece, and the one row of a document that the mix never reaches, has a null ``slot`` and 0 words.
    """
    size, start, held, goal = F.col("size"), F.col("start"), F.col("source_size"), F.col("goal")
    passes = F.when((size > 0) & (goal > start), F.sequence(
        F.lit(0).cast("long"), F.floor((goal - start - 1) / F.greatest(held, F.lit(1)))))
    rows = placed.withColumn("pass", F.explode_outer(passes)).withColumn("first", F.col("pass") * held + start)
    rows = rows.withColumn("last", F.least(F.col("first") + size, goal) - 1)
    rows = rows.withColumn("block", F.explode_outer(F.when(F.col("first").isNotNull(), F.sequence(
        F.floor(F.col("first") / block_words), F.floor(F.col("last") / block_words)))))
    taken = F.least(F.col("last") + 1, (F.col("block") + 1) * block_words) - F.greatest(
        F.col("first"), F.col("block") * block_words)
    s = slots.select("slot", F.col("source").alias("_s"), F.col("block").alias("_b"))
    rows = rows.join(s, F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b")), "left")
    return rows.withColumn("words", F.when(F.col("slot").isNotNull(), taken).otherwise(F.lit(0))).drop(
        "_s", "_b", "first", "last")


def cyclic_weights(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, weight): the sources by code point, null last, weighted in turn."""
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*[F.lit(w) for w in weights]), (order % len(weights) + 1).cast("int"))
    return docs.select("source").distinct().select("source", turn.alias("weight"))


def sized(docs: DataFrame, *carried: str) -> DataFrame:
    """(document struct of the carried columns, source, size in words, shuffle_key) per row."""
    return docs.select(F.struct(*[F.col(c) for c in carried]).alias("document"), "source",
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64("doc_id").alias("shuffle_key"))


def mix_report(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix weighted 1, 2, 3 in turn takes, and its first slot there."""
    docs = stored(sized(corpus_table(spark, base, "documents"), "doc_id"), "mix-sizes")
    targets = stored(source_targets(docs, cyclic_weights(docs)), "mix-targets")
    pieces = mixed_pieces(placed_documents(docs, targets), slot_schedule(spark, targets))
    return pieces.groupBy("source", "bucket", "seq", F.col("document.doc_id").alias("doc_id"), "size",
                          "source_size", "target").agg(
        F.sum("words").alias("taken"), F.min("slot").alias("first_slot")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, with the input's columns and in the order of the schedule.

    A document comes once for every pass of the mix over its source that reaches its first word: sources
    above their natural share repeat documents, sources below it leave some out.  A document on the edge
    of the target stays whole.
    """
    spark = docs.sparkSession
    # The schedule is worked out on narrow rows.  The texts move twice: to join it by what they are, and into its order.
    keys = [F.xxhash64("doc_id", "source", "text", F.lit(n)).alias(f"key{n}") for n in (1, 2)]
    sizes = stored(sized(docs.withColumn("key", F.struct(*keys)), "key").where("size > 0"), "mix-sizes")
    targets = stored(source_targets(sizes, cyclic_weights(sizes)), "mix-targets")
    goal, start, held = F.col("goal"), F.col("start"), F.col("source_size")
    copies = placed_documents(sizes, targets).where(goal > start).withColumn("pass", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((goal - start - 1) / held)))).withColumn(
        "block", F.floor((F.col("pass") * held + start) / BLOCK_WORDS))
    slots = slot_schedule(spark, targets).select("slot", F.col("source").alias("_s"), F.col("block").alias("_b"))
    mixed = copies.join(slots, F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b")))
    mixed = mixed.select("document.key.key1", "document.key.key2", "slot")
    # Repeated rows have a place in the mix each, and one of them stands for all.
    texts = docs.select(F.struct(*docs.columns).alias("document"), *keys).withColumn(
        "n", F.row_number().over(Window.partitionBy("key1", "key2").orderBy("key1"))).where("n = 1").drop("n")
    return texts.join(mixed, ["key1", "key2"]).repartitionByRange("slot").sortWithinPartitions("slot").select("document.*")
