"""The plan catalogue as a table to join: prices, tiers and each plan's place on the ladder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def direction(before: Column, after: Column) -> Column:
    """``up``, ``down`` or ``same`` by the tiers of two plans; ``unknown`` where one has none."""
    return (
        F.when(before.isNull() | after.isNull(), "unknown").when(after > before, "up").when(after < before, "down").otherwise("same")
    )


def read_catalogue(plans: DataFrame) -> DataFrame:
    """Each plan with its ``position`` on the ladder, from 1.

    The ladder lists plans with a tier in tier order (name breaks ties); others have no position.
    """
    rungs = F.sort_array(F.collect_list(F.struct("tier", "plan_name", "monthly_price")))
    ladder = plans.where("plan_name is not null").groupBy(F.col("tier").isNull()).agg(rungs.alias("rungs")).select(F.posexplode("rungs").alias("place", "plan"))
    return ladder.select("plan.plan_name", F.when(F.col("plan.tier").isNotNull(), F.col("place") + 1).alias("position"), "plan.tier", "plan.monthly_price")


def look_up(df: DataFrame, catalogue: DataFrame, column: str, by: str = "plan_name", **found: str) -> DataFrame:
    """Add catalogue columns under new names, from the plan whose ``by`` equals ``column``; null where there is none."""
    plan = catalogue.select(F.col(by).alias("_by"), *[F.col(source).alias(name) for name, source in found.items()])
    return df.join(plan, F.col(column) == F.col("_by"), "left").drop("_by")


def with_next_step(subscriptions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ``next_step``: the plan one above the initial one if the current plan is two or more above it, else the current one."""
    placed = look_up(look_up(subscriptions, catalogue, "initial_plan", _from="position"), catalogue, "current_plan", _to="position")
    stepped = placed.withColumn("_next", F.when(F.col("_to") - F.col("_from") >= 2, F.col("_from") + 1))
    named = look_up(stepped, catalogue, "_next", "position", _next_plan="plan_name")
    return named.withColumn("next_step", F.coalesce("_next_plan", "current_plan")).drop("_from", "_to", "_next", "_next_plan")
