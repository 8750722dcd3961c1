"""Reject documents whose statistics are robust multivariate outliers for their language and source.

Two rules per document.  The base rule rejects very short texts and texts made of repeated passages.  The
outlier rule describes each text by a vector of transformed statistics, fits a minimum-covariance-determinant
(MCD) location and scatter per language and source, and rejects texts whose Mahalanobis distance is extreme.
MCD looks for the three quarters of a group whose covariance has the smallest determinant, so junk that
makes up a good part of a source does not shift what counts as normal there.

The MCD search runs as grouped sums.  Each concentration step measures every row's distance under the current
estimate, sums counts and moments by distance bin, and refits on the nearest bins that hold three quarters
of the group; no group is ever held in one task.  The same search runs over each language as a whole, and a
group's estimate is blended with its language's: the fewer rows a group has, the more its language counts.

Defined results for unusual rows: null, empty and blank texts have no words and fail the base rule; repeated rows
get equal verdicts; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fleetops.llm.common import corpus_table, stored, words_of

WINDOW = 5  # words in a window that counts as repeated when it occurs twice in a text
SYMBOLS = r"[^#*$%&|<>]+"
LINE_WITH_WORD = r"[^\x20\x09-\x0D]"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

SMOOTHING_WORDS = 100  # short texts are pulled towards their group's mean with the weight of this many words
CORE_SHARE = 0.75  # share of a group that the estimate is fitted on
CORE_SCALE = 1.61  # covariance of that share of normal data in three dimensions, as a factor of the whole's
STEPS = 6
BINS_PER_DOUBLING = 32
PRIOR_ROWS = 50  # a language's estimate counts as much as this many rows of the group
PRIOR_WORDS = 5000  # the same for the mean shares that short texts are pulled towards
# Squared.  Chi-square with 3 degrees of freedom exceeds 16 once in a thousand, but good texts have longer tails.
MAX_DISTANCE = 50.0


def text_statistics(docs: DataFrame, *carried: str) -> DataFrame:
    """The counts behind both rules, with the carried columns packed in the struct ``document``."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct(*[F.col(c) for c in carried]).alias("document"), "lang", "source",
                       text.alias("text"), words_of(F.col("text")).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(LINE_WITH_WORD))
    rows = rows.select(
        "document", "lang", "source", F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.length(F.regexp_replace("text", SYMBOLS, "")).alias("n_symbols"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).alias("n_capitals"),
        F.length(F.regexp_replace("text", r"[\p{L}\x20\x09-\x0D]+", "")).alias("n_marks"),
        lines.alias("lines"), F.transform("words", lambda w: F.xxhash64(w)).alias("keys"))
    rows = rows.withColumn("n_dup_lines", F.size("lines") - F.size(F.array_distinct("lines"))).drop("lines")
    windows = F.when(F.col("n_words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.col("n_words") - WINDOW),
        lambda i: F.xxhash64(*[F.get(F.col("keys"), i + k) for k in range(WINDOW)])))
    rows = rows.withColumn("windows", windows).drop("keys")
    # Most texts repeat no window; only the others sort theirs to find which ones do.
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    rows = rows.withColumn("ranked", F.when(repeats, F.sort_array(F.transform(
        "windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))).drop("windows")
    same = lambda x, j: F.coalesce(F.get(F.col("ranked"), j)["w"] == x["w"], F.lit(False))
    rows = rows.withColumn("hits", F.sort_array(F.filter(F.transform(
        "ranked", lambda x, j: F.when(same(x, j - 1) | same(x, j + 1), x["i"])), lambda p: p.isNotNull())))
    covered = F.transform("hits", lambda p, j: F.least(
        F.lit(WINDOW), F.coalesce(F.get(F.col("hits"), j + 1) - p, F.lit(WINDOW))))
    rows = rows.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)))
    counts = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_marks", "n_dup_lines", "n_repeat_words"]
    rows = rows.select("document", "lang", "source", *[F.col(c).cast("long").alias(c) for c in counts])
    return rows.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def _with_vectors(rows: DataFrame) -> DataFrame:
    """Add the estimation group ``unit`` and the transformed statistic vector x0, x1, x2."""
    sums = ["word_chars", "n_capitals", "n_marks"]
    held = rows.where(~F.col("base_failed")).groupBy("lang", "source").agg(*[F.sum(c).alias(c) for c in ["n_words", *sums]])
    whole = Window.partitionBy("lang")
    means = [((F.col(c) + PRIOR_WORDS * F.sum(c).over(whole) / F.sum("n_words").over(whole)) / (
        F.col("n_words") + PRIOR_WORDS)).alias(f"m{i}") for i, c in enumerate(sums)]
    # A row per group.  Written, the table's size is known, so Spark can join it without a shuffle of the documents.
    means = stored(held.select(_unit("lang", "source").alias("unit"), *means), "quality-means")
    rows = rows.withColumn("unit", _unit("lang", "source")).join(means, "unit", "left")
    share = lambda i, c: (F.col(c) + SMOOTHING_WORDS * F.col(f"m{i}")) / (F.col("n_words") + SMOOTHING_WORDS)
    return rows.withColumns({f"x{i}": F.log(share(i, c) + 0.01) for i, c in enumerate(sums)}).drop("m0", "m1", "m2")


def _unit(*columns: str) -> Column:
    """One text for the values of the columns, nulls included."""
    return F.to_json(F.array(*columns))


def _with_inverse(rows: DataFrame) -> DataFrame:
    """Add the inverse v00..v22 of the covariance c00..c22 (closed form for 3x3)."""
    a, b, d, e, f, g = (F.col(x) for x in ("c00", "c01", "c02", "c11", "c12", "c22"))
    minors = {"00": e * g - f * f, "01": d * f - b * g, "02": b * f - d * e,
              "11": a * g - d * d, "12": b * d - a * f, "22": a * e - b * b}
    det = F.greatest(a * minors["00"] + b * minors["01"] + d * minors["02"], F.lit(1e-18))
    return rows.withColumns({f"v{k}": m / det for k, m in minors.items()})


def _distance() -> Column:
    x = [F.col(f"x{i}") - F.col(f"mu{i}") for i in range(3)]
    return F.greatest(F.lit(0.0), reduce(lambda p, q: p + q, [
        (1 if i == j else 2) * x[i] * x[j] * F.col(f"v{i}{j}") for i in range(3) for j in range(i, 3)]))


def robust_scatter(rows: DataFrame) -> DataFrame:
    """MCD estimate per unit for rows of (unit, x0, x1, x2): its rows ``n_unit``, mean, covariance and inverse.

    Starts from medians and concentrates ``STEPS`` times; every step lowers the determinant or keeps it.  Each
    estimate is written: it has a row per unit, so joining it needs no shuffle of the rows, however many share a unit.
    """
    pairs = [(i, j) for i in range(3) for j in range(i, 3)]
    moments = [F.count("*").alias("n")] + [F.sum(f"x{i}").alias(f"s{i}") for i in range(3)] + [
        F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i, j in pairs]
    middle = rows.groupBy("unit").agg(*[
        F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(3)])
    spread = lambda i: F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, F.lit(1e-3))
    fit = middle.select("unit", *[F.col(f"q{i}")[1].alias(f"mu{i}") for i in range(3)], *[
        (spread(i) * spread(i) if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in pairs])
    for _ in range(STEPS):
        near = rows.join(stored(_with_inverse(fit), "quality-fit"), "unit").withColumn(
            "bin", F.floor(BINS_PER_DOUBLING * F.log2(1 + _distance())))
        bins = near.groupBy("unit", "bin").agg(*moments)
        group = Window.partitionBy("unit")
        before = F.sum("n").over(group.orderBy("bin")) - F.col("n")
        core = bins.withColumn("before", before).withColumn("n_unit", F.sum("n").over(group)).where(
            F.col("before") < CORE_SHARE * F.col("n_unit"))
        sums = core.groupBy("unit", "n_unit").agg(*[F.sum(c).alias(c) for c in bins.columns if c not in ("unit", "bin")])
        mean = [F.col(f"s{i}") / F.col("n") for i in range(3)]
        # A small ridge keeps groups of identical texts invertible.
        fit = sums.select("unit", "n_unit", *[m.alias(f"mu{i}") for i, m in enumerate(mean)], *[
            (F.col(f"s{i}{j}") / F.col("n") - mean[i] * mean[j] + (1e-6 if i == j else 0.0)).alias(f"c{i}{j}") for i, j in pairs])
    return _with_inverse(fit)


def blended(own: DataFrame, wider: DataFrame, parents: DataFrame) -> DataFrame:
    """Each unit's estimate mixed with its parent's; ``parents`` has (unit, parent).

    The result is the mean and covariance of a mixture of both, in which the parent weighs ``PRIOR_ROWS`` rows.
    """
    pairs = [(i, j) for i in range(3) for j in range(i, 3)]
    theirs = wider.select(F.col("unit").alias("parent"), *[F.col(c).alias(f"p_{c}") for c in wider.columns if c[0] in "mc"])
    rows = own.join(parents, "unit").join(theirs, "parent")
    w = F.col("n_unit") / (F.col("n_unit") + PRIOR_ROWS)
    mix = lambda c: w * F.col(c) + (1 - w) * F.col(f"p_{c}")
    apart = [F.col(f"mu{i}") - F.col(f"p_mu{i}") for i in range(3)]
    return _with_inverse(rows.select("unit", *[mix(f"mu{i}").alias(f"mu{i}") for i in range(3)], *[
        (mix(f"c{i}{j}") + w * (1 - w) * apart[i] * apart[j]).alias(f"c{i}{j}") for i, j in pairs]))


def quality_verdicts(docs: DataFrame, *carried: str) -> DataFrame:
    """Statistics, ``base_failed``, ``distance`` (squared, Mahalanobis) and ``kept`` per document."""
    rows = _with_vectors(stored(text_statistics(docs, *carried), "quality-counts"))
    x = ["x0", "x1", "x2"]
    vectors = stored(rows.where(~F.col("base_failed")).select("unit", _unit("lang").alias("parent"), *x), "quality-vectors")
    # One search fits groups and languages together.
    both = vectors.select(F.explode(F.array("unit", "parent")).alias("unit"), *x)
    fits = stored(robust_scatter(both), "quality-scatter")
    fit = stored(blended(fits, fits, vectors.select("unit", "parent").distinct()), "quality-blend")
    judged = rows.join(fit, "unit", "left").withColumn("distance", _distance() / CORE_SCALE)
    return judged.withColumn("kept", ~F.col("base_failed") & (
        F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE))


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality counts and verdict."""
    rows = quality_verdicts(corpus_table(spark, base, "documents"), "doc_id")
    return rows.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "kept", "distance", "lang", "source")


def accepted_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass both rules, with the input's columns."""
    return quality_verdicts(docs, *docs.columns).where("kept").select("document.*")
