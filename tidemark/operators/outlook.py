"""What is ahead: renewals, lifetime value and early signs of falling use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF, DEFAULT_RISK
from tidemark.functions.dates import calendar_month_diff
from tidemark.functions.numeric import ratio_half_even
from tidemark.operators.fact import latest_month_rows


def _date(day: dt.date | str) -> Column:
    return F.lit(day).cast("date")


def renewal_outlook(contracts: DataFrame, fact: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, horizon_months: int = 3) -> DataFrame:
    """Contracts of paying customers that renew after ``as_of`` and within the horizon.

    A contract renews for its own term each time, counted from signup, so a month without the
    signup day doesn't shift later renewals.  Contracts without a term don't renew.
    """
    today, term = _date(as_of), F.col("term_months")
    terms = F.greatest(F.floor(calendar_month_diff(today, "signup_date") / term), F.lit(1))

    def after(n: Column) -> Column:
        return F.add_months("signup_date", (n * term).cast("int"))

    due = contracts.where(term >= 1).withColumn("renewal_date", F.when(after(terms) > today, after(terms)).otherwise(after(terms + 1)))
    accounts = latest_month_rows(fact).where("ending_mrr > 0").select(
        "customer_id", "company_name", "plan_name", F.col("ending_mrr").alias("mrr_at_stake"), "risk_score", "risk_band")
    return (
        due.where(F.col("renewal_date") <= F.add_months(today, horizon_months))
        .join(accounts, "customer_id")
        .select("contract_id", "customer_id", "company_name", "renewal_date", "cancel_requested", "plan_name", "mrr_at_stake", "risk_score", "risk_band")
        .orderBy("renewal_date", F.desc("mrr_at_stake"), "contract_id")
    )


def monthly_survival(aged: DataFrame) -> DataFrame:
    """Per health band, the share of subscriptions that outlive each month of age: a map ``survive`` by age.

    ``aged`` has ``health_band``, ``age_months`` and ``ended``.  Ages at which none ended are left out.
    """
    older = Window.partitionBy("health_band").orderBy(F.desc("age_months"))
    at_age = aged.groupBy("health_band", "age_months").agg(F.count("*").alias("n"), F.count_if("ended").alias("ended"))
    share = at_age.withColumn("share", 1 - F.col("ended") / F.sum("n").over(older)).where("ended > 0")
    return share.groupBy("health_band").agg(F.map_from_entries(F.collect_list(F.struct("age_months", "share"))).alias("survive"))


def customer_lifetime_value(subscriptions: DataFrame, fact: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, horizon_months: int = 24) -> DataFrame:
    """Revenue to expect from each paying account over the horizon.

    Each coming month counts with today's MRR times the chance that the subscription is still
    there, given how long subscriptions of its health band have lasted so far.
    Subscriptions that sign up after ``as_of`` are left out.
    """
    ended = F.coalesce(F.col("end_date") <= _date(as_of), F.lit(False))
    until = F.when(ended, F.col("end_date")).otherwise(_date(as_of))
    aged = subscriptions.select("customer_id", "health_band", ended.alias("ended"), calendar_month_diff(until, "signup_date").alias("age_months")).where("age_months >= 0")
    curves = monthly_survival(aged).withColumnRenamed("health_band", "_band")
    ages = aged.where("not ended").select("health_band", "age_months").distinct()
    ahead = F.sequence(F.col("age_months") + 1, F.col("age_months") + horizon_months)
    start = F.struct(F.lit(1.0).alias("alive"), F.lit(0.0).alias("months"))

    def month(state: Column, age: Column) -> Column:
        alive = state["alive"] * F.coalesce(F.try_element_at("survive", age), F.lit(1.0))
        return F.struct(alive.alias("alive"), (state["months"] + alive).alias("months"))

    # Once for each band and age, not for each account.
    outlook = ages.join(curves, F.col("health_band").eqNullSafe(F.col("_band")), "left").select(
        F.col("health_band").alias("_band"), F.col("age_months").alias("_age"), F.aggregate(ahead, start, month).alias("ahead"))
    paying = latest_month_rows(fact).where("ending_mrr > 0").select("customer_id", F.col("ending_mrr").alias("current_mrr"))
    return (
        aged.where("not ended").join(paying, "customer_id")
        .join(outlook, F.col("health_band").eqNullSafe(F.col("_band")) & (F.col("age_months") == F.col("_age")))
        .select("customer_id", "health_band", "age_months", "current_mrr", F.col("ahead.alive").alias("survival_probability"),
                (F.col("current_mrr").cast("double") * F.col("ahead.months")).alias("expected_revenue"))
    )


def usage_decline_episodes(usage: DataFrame, subscriptions: DataFrame, below: float = DEFAULT_RISK.usage_ratio_below,
                           short_days: int = 28, long_days: int = 84, gap_days: int = 28) -> DataFrame:
    """Spells in which a customer's use stays well below what it was.

    On a decline day the mean of active users over the last ``short_days`` is less than
    ``below`` times that over the last ``long_days``, days without use counting as 0.
    Decline days at most ``gap_days`` apart form one episode.  All workspaces count together.
    Use is added up by day first, so an account that reports all day has a row per day.
    """
    daily = usage.groupBy("customer_id", "usage_date").agg(F.coalesce(F.sum("active_users"), F.lit(0)).alias("users"))
    latest = usage.select(F.max("usage_date")).scalar()
    first = usage.groupBy("customer_id").agg(F.min("usage_date").alias("first"))
    every_day = first.select("customer_id", "first", F.explode(F.sequence("first", latest)).alias("usage_date"))
    days = every_day.join(daily, ["customer_id", "usage_date"], "left").fillna({"users": 0}).withColumn("day", F.unix_date("usage_date"))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    short, long = (F.sum("users").over(by_day.rangeBetween(1 - n, 0)) for n in (short_days, long_days))
    ratio = ratio_half_even(F.col("short") * F.lit(long_days), F.col("long") * F.lit(short_days), 3)
    falling = (
        days.withColumns({"short": short, "long": long})
        .where((F.col("day") >= F.unix_date("first") + (long_days - 1)) & (F.col("long") > 0))
        .withColumn("ratio", ratio).where(F.col("ratio") < below)
    )
    begins = F.coalesce(F.col("day") - F.lag("day").over(by_day) > gap_days, F.lit(True))
    episode = F.sum(F.col("begins").cast("int")).over(by_day)
    episodes = falling.withColumn("begins", begins).withColumn("episode", episode).groupBy("customer_id", "episode").agg(
        F.min("usage_date").alias("started_on"), F.max("usage_date").alias("last_decline_on"), F.count("*").alias("decline_days"), F.min("ratio").alias("lowest_ratio"))
    return episodes.join(subscriptions.select("customer_id", "end_date"), "customer_id", "left").select(
        "customer_id", "started_on", "last_decline_on", "decline_days", "lowest_ratio", F.datediff("end_date", "started_on").alias("days_before_end"))
