"""Recipe settings: effective values, validation, patch selection and their spread.

Each recipe declares typed inputs per step, patch rules keyed on input
values or on the provider type, allowed clouds and an option whitelist.
Deployments enter values, sometimes several times; the latest entry counts
and a missing entry takes the input's default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import missing_text
from ..operators.compaction import latest_per_key
from ..session import job_dir
from ..sources.results import kept_table
from .fleet import Fleet

VIOLATION_COLUMNS = ["deployment", "rule", "step", "key", "severity", "value"]


def latest_settings(fl: Fleet) -> DataFrame:
    """Latest entered value per (deployment, step, key), kept exactly (NULL included)."""
    s = fl.table("step_settings").select("deployment", "step", "key", "value", "entered_at", "setting_id")
    return latest_per_key(s, ["deployment", "step", "key"], ["entered_at", "setting_id"])


def recipe_rows(fl: Fleet, *fields: str) -> DataFrame:
    return fl.deployments.select("deployment", "recipe", "provider_type").join(
        fl.recipes.select("recipe", *fields), "recipe")


def input_values(fl: Fleet) -> DataFrame:
    """Every deployment's value for every input of its recipe.

    Columns: deployment, recipe, provider_type, step, key, type, choices,
    required (of the step), max_length, value.
    """
    step_required = F.expr("exists(inputs, x -> x.step = i.step and coalesce(x.required, false))")
    inputs = recipe_rows(fl, "inputs").select(
        "deployment", "recipe", "provider_type", "inputs", F.explode("inputs").alias("i")
    ).select("deployment", "recipe", "provider_type", "i", step_required.alias("step_required"))
    latest = latest_settings(fl).select("deployment", "step", "key", F.col("value").alias("_v"),
                                        F.lit(True).alias("_has"))
    j = inputs.join(latest, (inputs.deployment == latest.deployment) & (F.col("i.step") == latest.step)
                    & (F.col("i.key") == latest.key), "left").drop(latest.deployment)
    return j.select(
        "deployment", "recipe", "provider_type", F.col("i.step").alias("step"), F.col("i.key").alias("key"),
        F.col("i.type").alias("type"), F.col("i.choices").alias("choices"),
        F.col("step_required").alias("required"), F.col("i.max_length").alias("max_length"),
        F.when(F.col("_has"), F.col("_v")).otherwise(F.col("i.default_value")).alias("value"))


def patches_selected(fl: Fleet) -> DataFrame:
    """(deployment, step, op, patch) of every patch rule that applies."""
    rules = recipe_rows(fl, "patches", "inputs").select(
        "deployment", "provider_type", "inputs", F.explode("patches").alias("r"))
    latest = latest_settings(fl).select("deployment", "step", "key", F.col("value").alias("_v"),
                                        F.lit(True).alias("_has"))
    j = rules.join(latest, (rules.deployment == latest.deployment) & (F.col("r.step") == latest.step)
                   & (F.col("r.key") == latest.key), "left").drop(latest.deployment)
    default = F.expr("try_element_at(filter(inputs, x -> x.step = r.step and x.key = r.key), 1).default_value")
    value = F.when(F.col("_has"), F.col("_v")).otherwise(default)
    applies = F.when(F.col("r.key") == "provider", F.col("provider_type") == F.col("r.value")) \
        .otherwise(value == F.col("r.value"))
    return j.where(F.coalesce(applies, F.lit(False))).select(
        "deployment", F.col("r.step").alias("step"), F.col("r.op").alias("op"),
        F.col("r.patch").alias("patch")).distinct()


def select_patches(spark: SparkSession, base: str) -> DataFrame:
    """Overlay patches to add and remove for each deployment's choices and provider."""
    return patches_selected(Fleet(spark, base))


def violations(fl: Fleet) -> DataFrame:
    """Every settings violation of every deployment."""
    v = input_values(fl)
    val = F.col("value")
    broken = F.array_compact(F.array(
        F.when((F.col("type") == "choice") & ~missing_text(val) & F.col("choices").isNotNull()
               & ~F.coalesce(F.array_contains("choices", val), F.lit(False)), "not_a_choice"),
        F.when(F.col("required") & missing_text(val), "missing_required"),
        F.when(F.length(val) > F.col("max_length"), "too_long")))
    per_input = v.select("deployment", F.explode(broken).alias("rule"), "step", "key", F.lit("error").alias("severity"), "value")

    cloud = recipe_rows(fl, "clouds").where(
        F.col("clouds").isNotNull() & ~F.coalesce(F.array_contains("clouds", F.col("provider_type")), F.lit(False))
    ).select("deployment", F.lit("cloud_not_allowed").alias("rule"), F.lit(None).cast("string").alias("step"),
             F.lit(None).cast("string").alias("key"), F.lit("error").alias("severity"),
             F.col("provider_type").alias("value"))

    opts = latest_settings(fl).where(F.col("step") == "_options")
    wl = recipe_rows(fl, "options_whitelist").where(F.col("options_whitelist").isNotNull())
    oj = opts.join(wl, "deployment")
    has_dot = F.instr("key", ".") > 0
    app = F.when(has_dot, F.substring_index("key", ".", 1)).otherwise(F.col("key"))
    opt = F.when(has_dot, F.substring(F.col("key"), F.instr("key", ".") + 1, 1 << 30))
    listed = F.exists("options_whitelist", lambda w: (w["application"] == app) & (w["option"] == opt))
    unlisted = oj.where(~F.coalesce(listed, F.lit(False))).select(
        "deployment", F.lit("option_not_listed").alias("rule"), "step", "key",
        F.lit("warning").alias("severity"), "value")

    return cloud.unionByName(per_input).unionByName(unlisted).select(*VIOLATION_COLUMNS)


def validate_settings(spark: SparkSession, base: str) -> DataFrame:
    """Audit settings against recipes: choices, required values, length, clouds, options.

    The violations are written to the job's quarantine table.
    """
    return kept_table(violations(Fleet(spark, base)), f"{job_dir(spark, 'validate_settings', base)}/violations")


def settings_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Deployments per recipe, input and chosen value, defaults included."""
    v = input_values(Fleet(spark, base))
    return v.groupBy("recipe", "step", "key", "value").agg(F.count(F.lit(1)).alias("deployments"))


def failure_factors(spark: SparkSession, base: str) -> DataFrame:
    """How often deployments with a choice, or with two together, are in error, against their whole recipe.

    A deployment's choices are its provider and its value for every input that offers choices, defaults included.
    Their number is fixed by the recipe, so the pairs of a deployment stay few.
    """
    fl = Fleet(spark, base)
    name = F.concat_ws(".", "step", "key")
    chosen = input_values(fl).where(F.col("type") == "choice").select(
        "deployment", F.when(F.col("value").isNull(), name).otherwise(F.concat(name, F.lit("="), "value")).alias("choice"))
    provider = fl.deployments.select("deployment", F.concat(F.lit("provider="), "provider_type").alias("choice"))
    sets = chosen.unionByName(provider).groupBy("deployment").agg(F.sort_array(F.collect_set("choice")).alias("choices"))
    judged = fl.deployments.select("deployment", "recipe").join(sets, "deployment").join(
        fl.readiness.select("deployment", (F.col("verdict") == "error").alias("bad")), "deployment")
    judged = judged.withColumn("a", F.explode("choices"))
    others = F.concat(F.array(F.lit(None).cast("string")), F.filter("choices", lambda b: b > F.col("a")))
    rates = judged.select("recipe", "bad", "a", F.explode(others).alias("b")).groupBy("recipe", "a", "b").agg(
        F.count("*").alias("deployments"), F.count_if("bad").alias("failed"))
    # Each deployment has one provider, so these rows add up to the whole recipe.
    whole = Window.partitionBy("recipe")
    is_provider = F.col("b").isNull() & F.col("a").startswith("provider=")
    total = lambda c: F.sum(F.when(is_provider, F.col(c))).over(whole)
    rate = F.col("failed") / F.col("deployments")
    return rates.select("recipe", F.col("a").alias("choice_a"), F.col("b").alias("choice_b"), "deployments", "failed",
                        rate.alias("failure_rate"), F.try_divide(rate, total("failed") / total("deployments")).alias("lift"))
