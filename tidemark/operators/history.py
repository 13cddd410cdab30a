"""Subscription state as it was: dated periods from the change log, and the fact as of each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.fact import FACT_COLUMNS

STATE = ["status", "plan_name", "health_band"]
PERIOD_COLUMNS = ["customer_id", "valid_from", "valid_to", *STATE]


def subscription_state_history(changes: DataFrame) -> DataFrame:
    """One row per period in which a customer's status, plan and health band stay the same.

    Of the entries for one customer and effective date the last recorded counts, the
    largest ``change_id`` on a tie.  A period ends the day before the next begins; the last
    one is open.  Entries that restate the state, as renewals do, begin no period.
    """
    latest = F.max_by(F.struct(*STATE), F.struct("recorded_at", "change_id"))
    entries = changes.groupBy("customer_id", "effective_date").agg(latest.alias("state"))
    by_date = Window.partitionBy("customer_id").orderBy("effective_date")
    begins = entries.withColumn("before", F.lag("state").over(by_date)).where(~F.col("state").eqNullSafe(F.col("before")))
    return begins.select(
        "customer_id",
        F.col("effective_date").alias("valid_from"),
        F.date_sub(F.lead("effective_date").over(by_date), 1).alias("valid_to"),
        "state.*",
    )


def with_churn_date(periods: DataFrame) -> DataFrame:
    """Add ``churned_on``: the first day of the unbroken churned stretch a period belongs to, else null."""
    by_date = Window.partitionBy("customer_id").orderBy("valid_from")
    churned = F.col("status").eqNullSafe("churned")
    starts = churned & ~F.coalesce(F.lag(churned).over(by_date), F.lit(False))
    first_day = F.last(F.when(F.col("_starts"), F.col("valid_from")), ignorenulls=True).over(by_date)
    return periods.withColumn("_starts", starts).withColumn("churned_on", F.when(churned, first_day)).drop("_starts")


def point_in_time_metrics(fact: DataFrame, periods: DataFrame, latest: Column | None = None) -> DataFrame:
    """The customer-month fact with status, plan, health band and end date as of each month's last day.

    All four are null in months before the customer's first period.  A period is spread
    over the months whose last day it contains, up to the fact's ``latest`` month, so the
    join is on equal keys and a fact row meets one period at most.
    """
    if latest is None:
        latest = fact.select(F.max("metric_month")).scalar()
    months = (
        with_churn_date(periods)
        .withColumn("_until", F.least("valid_to", F.last_day(latest)))
        .where(F.last_day("valid_from") <= F.col("_until"))
        .withColumn("metric_month", F.explode(F.sequence(F.trunc("valid_from", "MM"), F.trunc("_until", "MM"), F.expr("interval 1 month"))))
        .where(F.last_day("metric_month") <= F.col("_until"))
        .select("customer_id", "metric_month",
                F.struct("status", F.col("plan_name").alias("current_plan"), "health_band", F.col("churned_on").alias("end_date")).alias("then"))
    )
    replaced = ("status", "current_plan", "health_band", "end_date")
    return fact.drop(*replaced).join(months, ["customer_id", "metric_month"], "left").select(
        *[F.col(f"then.{c}").alias(c) if c in replaced else F.col(c) for c in FACT_COLUMNS]
    )
