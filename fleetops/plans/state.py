"""Key-value state jobs over the installer's changelog.

The installer keeps its state as ``recipe.step.key`` strings written and read
one at a time.  Here the whole changelog is a table: compaction gives the
current value of every key, the as-of join answers every read, and result,
flag and variable keys feed the reports built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import base64_text, missing_text
from ..operators.compaction import collapse_repeats, latest_per_key, state_as_of as as_of
from ..session import job_dir
from ..sources.results import read_results, write_results
from .fleet import Fleet

WRITE_COLUMNS = ["deployment", "kv_key", "kv_value", "ts", "op_id"]


def kv_writes(fl: Fleet) -> DataFrame:
    return fl.table("kv_log").where(F.col("op") == "set").select(*WRITE_COLUMNS)


def compact_state(writes: DataFrame) -> DataFrame:
    """Last write (greatest ts, then op_id) of every (deployment, kv_key)."""
    return latest_per_key(writes.select(*WRITE_COLUMNS), ["deployment", "kv_key"], ["ts", "op_id"])


def latest_state(spark: SparkSession, base: str) -> DataFrame:
    """The last write of every key per deployment."""
    return compact_state(kv_writes(Fleet(spark, base)))


def state_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Every read answered with the value last written to its key at or before it."""
    fl = Fleet(spark, base)
    log = fl.table("kv_log")
    reads = log.where(F.col("op") == "get").select("op_id", "deployment", "kv_key", "ts").dropDuplicates(["op_id"])
    writes = log.where(F.col("op") == "set").select("deployment", "kv_key", "ts", "op_id", "kv_value")
    return as_of(reads, writes, ["deployment", "kv_key"], ["ts", "op_id"], "kv_value", out="value")


def kv_value_history(spark: SparkSession, base: str) -> DataFrame:
    """Each key's writes that changed its value."""
    writes = kv_writes(Fleet(spark, base)).dropDuplicates(["op_id"])
    out = collapse_repeats(writes, ["deployment", "kv_key"], ["ts", "op_id"], "kv_value")
    return out.select("op_id", "deployment", "kv_key", "ts", "kv_value")


ADDON_FLAG = r"^[^.]+\.addon\.installed\.(.+)$"


def addon_install_flags(spark: SparkSession, base: str) -> DataFrame:
    """Per deployment session: is the add-on install flag set, and when was it first set."""
    w = kv_writes(Fleet(spark, base)).where(F.col("kv_key").rlike(ADDON_FLAG)) \
        .withColumn("session", F.regexp_extract("kv_key", ADDON_FLAG, 1))
    agg = w.groupBy("deployment", "session").agg(
        F.max(F.struct("ts", "op_id", "kv_value")).alias("_last"),
        F.min(F.when(F.col("kv_value") == "true", F.col("ts"))).alias("first_set_at"),
    )
    return agg.select("deployment", "session",
                      F.coalesce(F.col("_last.kv_value") == "true", F.lit(False)).alias("installed"),
                      "first_set_at")


RESULT_SCHEMA = ("deployment string, phase string, message string, return_code int, "
                 "is_complete boolean, step string")


def result_writes(writes: DataFrame) -> DataFrame:
    """Writes of ``recipe.step.phase.result`` keys, with the step and phase they name."""
    parts = F.split("kv_key", r"\.")
    return writes.where((F.size(parts) == 4) & (F.try_element_at(parts, F.lit(4)) == "result")).select(
        "deployment", F.try_element_at(parts, F.lit(2)).alias("step"),
        F.try_element_at(parts, F.lit(3)).alias("phase"),
        "ts", "op_id", F.col("kv_value").alias("message"))


def step_results(writes: DataFrame) -> DataFrame:
    """Latest result message per (deployment, step, phase) with its return code."""
    last = latest_per_key(result_writes(writes), ["deployment", "step", "phase"], ["ts", "op_id"])
    rc = F.when(F.col("message").startswith("Failed"), 1).otherwise(0)
    return last.select("deployment", "step", "phase", "message", rc.alias("return_code"),
                       ((rc == 0) & F.col("message").isNotNull()).alias("is_complete"))


def deployment_step_timeline(spark: SparkSession, base: str) -> DataFrame:
    """When each step's settings were last entered, when its last result was written, and the seconds between."""
    fl = Fleet(spark, base)
    entered = fl.table("step_settings").select("deployment", "step", F.col("entered_at").alias("entered"),
                                               F.lit(None).cast("timestamp").alias("written"))
    results = result_writes(kv_writes(fl)).select("deployment", "step", F.lit(None).cast("timestamp").alias("entered"),
                                                  F.col("ts").alias("written"))
    # '_options' holds settings of the whole deployment.
    times = entered.unionByName(results).where(F.col("step") != "_options").groupBy("deployment", "step").agg(
        F.max("entered").alias("settings_at"), F.max("written").alias("result_at"))
    return times.withColumn("seconds", (F.unix_micros("result_at") - F.unix_micros("settings_at")) / 1e6)


def step_results_write(spark: SparkSession, base: str) -> DataFrame:
    """Write the latest step result records as JSON partitioned by step and read them back."""
    results = step_results(kv_writes(Fleet(spark, base)))
    path = job_dir(spark, "step_results", base)
    write_results(results, path, ["step"])
    back = read_results(spark, path, RESULT_SCHEMA)
    return back.select("deployment", "step", "phase", "message", "return_code", "is_complete")


def deployment_vars(fl: Fleet) -> DataFrame:
    """(deployment, token, value): current ``<recipe>.vars.<TOKEN>`` values of each deployment."""
    state = compact_state(kv_writes(fl).where(F.col("kv_key").contains(".vars.")))
    dep = fl.deployments.select("deployment", "recipe")
    j = state.join(dep, "deployment")
    prefix = F.concat(F.col("recipe"), F.lit(".vars."))
    return j.where(F.col("kv_key").startswith(prefix)).select(
        "deployment", F.substring(F.col("kv_key"), F.length(prefix) + 1, 1 << 30).alias("token"),
        F.col("kv_value").alias("value"))


def resolve_with_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Each deployment's upstream address from the first usable candidate, and its source."""
    fl = Fleet(spark, base)
    kv = deployment_vars(fl).where(F.col("token") == "UPSTREAM").select("deployment", F.col("value").alias("_kv"))
    first = fl.required.where(F.col("pos") == 0).select("deployment", F.concat("app", F.lit("/0")).alias("unit"))
    addr = first.join(fl.current_units.select("deployment", "unit", "public_address"), ["deployment", "unit"]) \
        .groupBy("deployment").agg(F.max("public_address").alias("_status"))
    d = fl.deployments.select("deployment").join(kv, "deployment", "left").join(addr, "deployment", "left")
    candidates = [("kv", F.col("_kv")), ("status", F.col("_status")), ("default", F.lit("unresolved"))]
    value, source = None, None
    for name, c in reversed(candidates):
        usable = ~missing_text(c)
        value = c if value is None else F.when(usable, c).otherwise(value)
        source = F.lit(name) if source is None else F.when(usable, F.lit(name)).otherwise(source)
    return d.select("deployment", value.alias("value"), source.alias("source"))


def render(body, bindings):
    """Replace placeholders of every binding, in the array's order, literally.

    For each binding the forms ``##T##``, ``{{T}}`` and ``{{ T }}`` are
    replaced, then bare ``T``.
    """
    def step(acc, b):
        t, v = b["token"], b["value"]
        for form in (F.concat(F.lit("##"), t, F.lit("##")), F.concat(F.lit("{{"), t, F.lit("}}")),
                     F.concat(F.lit("{{ "), t, F.lit(" }}")), t):
            acc = F.replace(acc, form, v)
        return acc
    return F.aggregate(bindings, body, step)


def render_templates(spark: SparkSession, base: str) -> DataFrame:
    """Each deployment's template rendered with its stored variables, plus base64."""
    fl = Fleet(spark, base)
    tpl = fl.distinct("yaml_files", F.col("kind") == "template").select("file_id", "deployment", "body")
    binds = deployment_vars(fl).where(F.col("value").isNotNull()).groupBy("deployment").agg(
        F.array_sort(F.collect_list(F.struct("token", "value"))).alias("_b"))
    j = tpl.join(binds, "deployment", "left")
    b = F.coalesce(F.col("_b"), F.array().cast("array<struct<token:string,value:string>>"))
    rendered = render(F.col("body"), b)
    return j.select("file_id", "deployment", rendered.alias("rendered")) \
        .withColumn("rendered_b64", base64_text(F.col("rendered")))


PLACEHOLDERS = [r"##([A-Z0-9_]+)##", r"\{\{([A-Z0-9_]+)\}\}", r"\{\{ ([A-Z0-9_]+) \}\}"]


def unresolved_template_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Placeholders left in rendered templates because no value is stored for them."""
    r = render_templates(spark, base)
    found = F.array_distinct(F.concat(*[F.regexp_extract_all("rendered", F.lit(p), 1) for p in PLACEHOLDERS]))
    return r.select("file_id", "deployment", F.explode(found).alias("token"))
