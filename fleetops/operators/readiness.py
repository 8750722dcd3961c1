"""Readiness verdicts from unit 0 of each required application.

A deployment is 'error' when the unit 0 of any required application is in
error, else 'waiting' when any is missing or not 'active', else 'ready'.  The
blocker is the first offending application in the recipe's list order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def required_apps(deployments: DataFrame, recipes: DataFrame) -> DataFrame:
    """(deployment, pos, app) for every required application, in list order."""
    req = deployments.select("deployment", "recipe").join(
        recipes.select("recipe", "required_apps"), "recipe", "left")
    return req.select("deployment", F.posexplode_outer("required_apps").alias("pos", "app"))


def judge(frame: DataFrame, required: DataFrame, observed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Judge every row of ``frame`` (columns ``keys``, including ``deployment``).

    ``observed`` holds ``keys``, ``unit`` and ``workload_status``: the units
    visible to each judged row.  Returns ``keys`` plus verdict and blocker.
    """
    keys = list(keys)
    slots = frame.select(*keys).join(required, "deployment", "left")
    obs = observed.select(*keys, F.col("unit").alias("_unit"), F.col("workload_status").alias("_ws"))
    looked = slots.join(
        obs,
        [slots[k] == obs[k] for k in keys] + [F.concat(slots["app"], F.lit("/0")) == obs["_unit"]],
        "left",
    ).select(*[slots[k] for k in keys], "pos", "app", "_ws")
    is_err = F.col("app").isNotNull() & (F.col("_ws") == "error")
    is_wait = F.col("app").isNotNull() & (F.col("_ws").isNull() | (F.col("_ws") != "active"))
    agg = looked.groupBy(*keys).agg(
        F.min(F.when(is_err, F.struct("pos", "app"))).alias("_err"),
        F.min(F.when(is_wait, F.struct("pos", "app"))).alias("_wait"),
    )
    verdict = F.when(F.col("_err").isNotNull(), "error").when(F.col("_wait").isNotNull(), "waiting").otherwise("ready")
    blocker = F.when(F.col("_err").isNotNull(), F.col("_err.app")).otherwise(F.col("_wait.app"))
    return agg.select(*keys, verdict.alias("verdict"), blocker.alias("blocker"))


def unit0_status(status: Column, app: Column) -> Column:
    """Workload status of unit ``<app>/0`` in a parsed status document, NULL when absent."""
    key = F.concat(app, F.lit("/0"))
    # Subordinate applications have no units; flatten() would turn their NULL into a NULL result.
    with_units = F.filter(F.map_values(status["applications"]), lambda a: a["units"].isNotNull())
    found = F.flatten(F.transform(with_units, lambda a: F.map_values(F.map_filter(a["units"], lambda k, u: k == key))))
    return F.try_element_at(found, F.lit(1))["workload-status"]["current"]


def snapshot_verdict(status: Column, required: Column) -> Column:
    """Verdict and blocker of one parsed status document, as a struct.

    A per-row form of :func:`judge` for streams, where each snapshot is
    judged on its own without a shuffle.
    """
    looked = F.transform(required, lambda app: F.struct(app.alias("app"), unit0_status(status, app).alias("ws")))
    errs = F.filter(looked, lambda s: s["ws"] == "error")
    waits = F.filter(looked, lambda s: s["ws"].isNull() | (s["ws"] != "active"))
    verdict = F.when(F.size(errs) > 0, "error").when(F.size(waits) > 0, "waiting").otherwise("ready")
    blocker = F.when(F.size(errs) > 0, F.try_element_at(errs, F.lit(1))["app"]) \
        .when(F.size(waits) > 0, F.try_element_at(waits, F.lit(1))["app"])
    return F.struct(verdict.alias("verdict"), blocker.alias("blocker"))
