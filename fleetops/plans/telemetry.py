"""Log and metric jobs: parsed logs, scrape windows, gaps, staleness and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.logs import parse_line
from ..functions.text import strip_ansi, utc_hour
from ..operators.compaction import with_previous
from ..operators.shifts import level_shifts, numbered_samples
from ..session import cut_lineage, job_dir
from ..sources.results import write_table
from ..sources.tables import distinct_rows
from .fleet import Fleet

LOG_COLUMNS = ["line_id", "stream", "received_at", "recipe", "level", "deployment", "application", "message",
               "parsed"]
WINDOW = "30 seconds"
WINDOW_SECONDS = 30
LATENESS = "10 minutes"


def parsed_logs(lines: DataFrame) -> DataFrame:
    """Colour escapes stripped and every line format parsed; unparsed lines flagged."""
    s = lines.select("line_id", "stream", "received_at", "deployment", "application",
                     strip_ansi(F.col("line")).alias("_s"))
    cols = parse_line(F.col("_s"), F.col("deployment"), F.col("application"))
    return s.select("line_id", "stream", "received_at", *[c.alias(n) for n, c in cols.items()]).select(*LOG_COLUMNS)


def distinct_lines(parsed: DataFrame) -> DataFrame:
    """Drop repeated lines after parsing, so that only the columns in use are shuffled."""
    return distinct_rows(parsed, "log_lines")


def error_lines(fl: Fleet) -> DataFrame:
    """Parsed lines of level ERROR in any case."""
    return distinct_lines(parsed_logs(fl.table("log_lines")).where(F.upper("level") == "ERROR"))


def parse_logs(spark: SparkSession, base: str) -> DataFrame:
    """Raw log lines parsed into recipe, level, deployment, application and message."""
    return distinct_lines(parsed_logs(Fleet(spark, base).table("log_lines")))


def log_level_counts(spark: SparkSession, base: str) -> DataFrame:
    """Parsed log lines per deployment, level and UTC hour."""
    p = parse_logs(spark, base)
    return p.groupBy("deployment", "level", utc_hour(F.col("received_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(~F.col("parsed"), 1)).alias("unparsed"))


TOP_MESSAGES = 20
# A sketch that tracks n messages is off by at most about 3.5 / n of all lines.
TRACKED_MESSAGES = 10_000
CANDIDATES = 1000


def approx_top_log_messages(spark: SparkSession, base: str) -> DataFrame:
    """The twenty most frequent error messages, from a frequent-items sketch.

    Tasks build partial sketches of bounded size that merge, so the many messages that occur once are never shuffled.
    The sketch also counts repeated copies of a line.  These are few, so they are counted exactly and taken off.
    """
    errors = parsed_logs(Fleet(spark, base).table("log_lines")).where(F.upper("level") == "ERROR").select("line_id", "message")
    top = errors.agg(F.call_function("approx_top_k", "message", F.lit(CANDIDATES), F.lit(TRACKED_MESSAGES)).alias("t")).select(F.inline("t")) \
        .toDF("message", "uses")
    copied = errors.groupBy("line_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    extra = errors.join(copied, "line_id").groupBy("line_id").agg(F.first("message").alias("message"), F.first("copies").alias("copies")) \
        .groupBy("message").agg(F.sum(F.col("copies") - 1).alias("extra"))
    counts = top.join(extra, "message", "left").select("message", (F.col("uses") - F.coalesce("extra", F.lit(0))).alias("est_count"))
    return counts.where(F.col("est_count") > 0).orderBy(F.col("est_count").desc(), F.col("message")).limit(TOP_MESSAGES)


# A longest run of name characters that holds a digit.  It starts where no name character stands before it, and gives
# up at once if it has no digit, so long words cost no more than a single pass.
VARIABLE_PART = "(?<![A-Za-z0-9_.-])[A-Za-z_.-]*+[0-9][A-Za-z0-9_.-]*+"
PLACEHOLDER = "<*>"


def log_message_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Messages that differ only in ids and numbers, grouped by level, with how often, where and since when they occur."""
    parsed = parsed_logs(Fleet(spark, base).table("log_lines"))
    lines = distinct_lines(parsed.select("line_id", F.upper("level").alias("level"), "deployment", "received_at",
                                         F.regexp_replace("message", VARIABLE_PART, PLACEHOLDER).alias("pattern")))
    # Counting by deployment first leaves few rows to count deployments from, however common a pattern is.
    by_deployment = lines.groupBy("level", "pattern", "deployment").agg(
        F.count(F.lit(1)).alias("lines"), F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))
    return by_deployment.groupBy("level", "pattern").agg(
        F.sum("lines").alias("lines"), F.count("deployment").alias("deployments"), F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"))


def distinct_samples(fl: Fleet) -> DataFrame:
    return fl.distinct("metric_samples")


def windowed(samples: DataFrame) -> DataFrame:
    """Samples with their 30-second window and whether they arrived in time."""
    w = F.window("ts", WINDOW)
    s = samples.select("*", w.start.alias("window_start"), w.end.alias("window_end"))
    return s.withColumn("late", F.col("ingested_at") > F.col("window_end") + F.expr(f"interval {LATENESS}"))


def window_aggregate(kept: DataFrame) -> DataFrame:
    """Last value (greatest ts, sample_id) and sample count per series and window."""
    agg = kept.groupBy("target_id", "metric", "window_start", "window_end").agg(
        F.max(F.struct("ts", "sample_id", "value")).alias("_last"), F.count(F.lit(1)).alias("n_samples"))
    return agg.select("target_id", "metric", "window_start", "window_end",
                      F.col("_last.value").alias("last_value"), "n_samples")


def scrape_windows_batch(spark: SparkSession, base: str) -> DataFrame:
    """Samples aligned to the scrape grid: last value and count per series and window."""
    return window_aggregate(windowed(distinct_samples(Fleet(spark, base))).where(~F.col("late")))


def late_sample_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Samples that arrived more than ten minutes after their window closed; written aside."""
    late = windowed(distinct_samples(Fleet(spark, base))).where("late").select(
        "sample_id", "target_id", "metric", "ts", "ingested_at",
        ((F.unix_micros("ingested_at") - F.unix_micros("window_end")) / 1e6).alias("delay_seconds"))
    path = f"{job_dir(spark, 'late_sample_quarantine', base)}/late"
    write_table(late, path)
    return spark.read.parquet(path)


def scrape_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Missed scrapes per series between its first and last window."""
    w = scrape_windows_batch(spark, base)
    agg = w.groupBy("target_id", "metric").agg(
        F.min("window_start").alias("first_window"), F.max("window_start").alias("last_window"),
        F.count(F.lit(1)).alias("_n"))
    span = (F.unix_seconds("last_window") - F.unix_seconds("first_window")) / WINDOW_SECONDS
    expected = (span + 1).cast("bigint")
    return agg.select("target_id", "metric", "first_window", "last_window", expected.alias("expected"),
                      (expected - F.col("_n")).alias("missing"))


def metric_rate_per_window(spark: SparkSession, base: str) -> DataFrame:
    """Increase of each counter series per 30-second window, with counter resets handled.

    A sample adds its difference from the previous one, or its whole value if
    the counter started again.  Gaps lose nothing: the step after one counts in full.
    """
    # NaN compares greater than infinity, so the upper bound removes both.
    usable = F.col("metric").endswith("_total") & (F.col("value") >= 0) & (F.col("value") < float("inf"))
    samples = Fleet(spark, base).distinct("metric_samples", usable).select("target_id", "metric", "ts", "sample_id", "value")
    steps = with_previous(samples, ["target_id", "metric"], ["ts", "sample_id"], "value", "before").where(
        F.col("before").isNotNull())
    reset = F.col("value") < F.col("before.v")
    step = F.when(reset, F.col("value")).otherwise(F.col("value") - F.col("before.v"))
    agg = steps.groupBy("target_id", "metric", F.window("ts", WINDOW).alias("w")).agg(
        F.sum(step).alias("increase"), F.count(F.when(reset, 1)).alias("resets"))
    return agg.select("target_id", "metric", F.col("w.start").alias("window_start"), "increase",
                      (F.col("increase") / WINDOW_SECONDS).alias("rate"), "resets")


def metric_level_shifts(spark: SparkSession, base: str) -> DataFrame:
    """Moments at which a gauge metric of a target moved to a lasting higher or lower level."""
    series, order = ["target_id", "metric"], ["ts", "sample_id"]
    gauges = valid_values(Fleet(spark, base).distinct("metric_samples", ~F.col("metric").endswith("_total")))
    samples = cut_lineage(numbered_samples(gauges.select(*series, *order, "value"), series, order))
    shifts = level_shifts(samples, series, "value")
    return shifts.join(samples.select(*series, "position", *order), [*series, "position"]).select(
        *series, "sample_id", F.col("ts").alias("shifted_at"), "score", "level_before", "level_after")


def stale_series(spark: SparkSession, base: str) -> DataFrame:
    """Series with no sample in the five minutes before the newest sample of the table."""
    s = Fleet(spark, base).table("metric_samples")
    ref = s.select(F.max("ts")).scalar()
    agg = s.groupBy("target_id", "metric").agg(F.max("ts").alias("last_ts"), F.max("deployment").alias("deployment"))
    gap = (F.unix_micros(ref) - F.unix_micros("last_ts")) / 1e6
    return agg.select("target_id", "metric", "deployment", "last_ts", gap.alias("stale_seconds")) \
        .where(F.col("stale_seconds") > 300)


def valid_values(df: DataFrame) -> DataFrame:
    return df.where(F.col("value").isNotNull() & ~F.isnan("value"))


def target_availability(spark: SparkSession, base: str) -> DataFrame:
    """Share of each target's 'up' samples equal to 1."""
    up = valid_values(distinct_samples(Fleet(spark, base)).where(F.col("metric") == "up"))
    agg = up.groupBy("target_id").agg(F.max("deployment").alias("deployment"),
                                      F.count(F.lit(1)).alias("n_samples"),
                                      F.count(F.when(F.col("value") == 1.0, 1)).alias("_ones"))
    return agg.select("target_id", "deployment", "n_samples", (F.col("_ones") / F.col("n_samples")).alias("up_ratio"))


# log2 of the HLL sketch's register count: 2^16 registers give 0.4% standard error.
SERIES_SKETCH_LG_K = 16


def approx_series_count(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct series per deployment from a mergeable HLL sketch.

    Tasks build partial sketches that merge after the shuffle, so a deployment
    with a third of all samples still sends one sketch per task.  While a
    deployment has few series the sketch holds their hashes as a list and
    counts them almost exactly; larger ones get 0.4% standard error.
    """
    s = Fleet(spark, base).table("metric_samples")
    sketch = F.hll_sketch_agg(F.xxhash64("target_id", "metric"), SERIES_SKETCH_LG_K)
    return s.groupBy("deployment").agg(F.hll_sketch_estimate(sketch).cast("double").alias("series_estimate"))


QUANTILE_ACCURACY = 10000


def approx_metric_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median, 90th and 99th percentile of each metric's values (rank error 1/10000)."""
    v = valid_values(distinct_samples(Fleet(spark, base)))
    agg = v.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"))
    return agg.select("metric", "n_values", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
