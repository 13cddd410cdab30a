"""Revenue movements: gaps between schedule and billing, plan moves, cohort revenue,
KPIs on clean feeds, and how well risk signals foretold churn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import month_start
from tidemark.functions.numeric import pct_half_even
from tidemark.operators.catalogue import direction
from tidemark.operators.fact import risk_signals

MONEY = "decimal(18,2)"
RESTATED = (
    "active_customers", "mrr", "collected_revenue", "churned_customers", "payment_failures",
    "avg_feature_adoption", "net_revenue_retention_pct",
)


def revenue_leakage(schedule: DataFrame, subscriptions: DataFrame, plans: DataFrame, events: DataFrame) -> DataFrame:
    """Customer-months whose billed amount differs from the price of the plan in force.

    ``schedule`` has the plan in force per subscription month and ``events`` one row per
    billing event.  A plan without a price, and the month in which a subscription churns,
    are expected to bill nothing.  A side that lacks the month is null and counts as 0.
    """
    ends = subscriptions.where(F.col("status") == "churned").select("customer_id", month_start("end_date").alias("_churn_month")).distinct()
    prices = plans.select("plan_name", "monthly_price")
    price = F.when(F.col("metric_month") == F.col("_churn_month"), F.lit(0)).otherwise(F.coalesce("monthly_price", F.lit(0)))
    expected = (
        schedule.join(prices, "plan_name", "left")
        .join(ends, "customer_id", "left")
        .groupBy("customer_id", F.col("metric_month").alias("billing_month"))
        .agg(F.sum(price).cast(MONEY).alias("expected_amount"))
    )
    billed = events.groupBy("customer_id", month_start("billing_month").alias("billing_month")).agg(
        F.coalesce(F.sum("invoice_amount"), F.lit(0)).cast(MONEY).alias("billed_amount")
    )
    difference = (F.coalesce("billed_amount", F.lit(0)) - F.coalesce("expected_amount", F.lit(0))).cast(MONEY)
    issue = (
        F.when(F.col("billed_amount").isNull(), "not_billed")
        .when(F.col("expected_amount").isNull(), "not_expected")
        .when(F.col("difference") < 0, "underbilled")
        .otherwise("overbilled")
    )
    return (
        expected.join(billed, ["customer_id", "billing_month"], "full_outer")
        .withColumn("difference", difference)
        .where("difference <> 0")
        .select("customer_id", "billing_month", issue.alias("issue"), "expected_amount", "billed_amount", "difference")
    )


def expansion_by_plan_move(events: DataFrame, plans: DataFrame) -> DataFrame:
    """MRR gained and lost per month and pair of plans that customers moved between.

    ``events`` has one row per billing event.  A move is an event under another plan than
    the customer's event before, neither being a churn; events without a plan are passed
    over.  ``direction`` compares the plans' tiers, ``unknown`` where one has none.
    """
    churn = F.coalesce(F.col("event_type") == "churn", F.lit(False))
    by_date = Window.partitionBy("customer_id").orderBy("event_date", "event_id", "received_at")
    plan = F.when(~churn, F.col("plan_name"))
    tiers = plans.select("plan_name", "tier")
    return (
        events.where(F.col("plan_name").isNotNull() | churn)
        .select("customer_id", month_start("billing_month").alias("metric_month"), "delta_mrr",
                F.lag(plan).over(by_date).alias("from_plan"), plan.alias("to_plan"))
        .where("from_plan <> to_plan")
        .groupBy("metric_month", "from_plan", "to_plan")
        .agg(
            F.count("*").alias("moves"),
            F.coalesce(F.sum(F.greatest("delta_mrr", F.lit(0))), F.lit(0)).cast(MONEY).alias("mrr_gained"),
            F.coalesce(F.sum(F.least("delta_mrr", F.lit(0))), F.lit(0)).cast(MONEY).alias("mrr_lost"),
        )
        .join(tiers.withColumnsRenamed({"plan_name": "from_plan", "tier": "_from"}), "from_plan", "left")
        .join(tiers.withColumnsRenamed({"plan_name": "to_plan", "tier": "_to"}), "to_plan", "left")
        .select("metric_month", "from_plan", "to_plan", direction(F.col("_from"), F.col("_to")).alias("direction"),
                "moves", "mrr_gained", "mrr_lost")
    )


def cohort_revenue_retention(fact: DataFrame) -> DataFrame:
    """MRR of each signup cohort's active accounts by tenure, over that at tenure 0.

    Upgrades count, so retention can exceed 100 %.  A cohort with nobody active at tenure 0
    has no cohort MRR and no rate.
    """
    at_start = F.max(F.when(F.col("months_since_signup") == 0, F.col("retained_mrr"))).over(Window.partitionBy("signup_month"))
    return (
        fact.where((F.col("active_customer") == 1) & F.col("signup_month").isNotNull())
        .groupBy("signup_month", "months_since_signup")
        .agg(F.sum("ending_mrr").cast(MONEY).alias("retained_mrr"))
        .withColumn("cohort_mrr", at_start)
        .withColumn("net_revenue_retention_pct", pct_half_even(F.col("retained_mrr"), F.col("cohort_mrr")))
    )


def kpi_restatement(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Monthly KPIs from the feeds as delivered beside those from validated feeds, for every month of either."""
    def side(kpis: DataFrame, name: str) -> DataFrame:
        return kpis.select("metric_month", *[F.col(c).alias(f"{name}_{c}") for c in RESTATED])

    both = side(raw, "raw").join(side(clean, "clean"), "metric_month", "full_outer")
    return both.select("metric_month", *[f"{name}_{c}" for c in RESTATED for name in ("raw", "clean")])


def risk_signal_backtest(fact: DataFrame, horizon_months: int = 3, latest: Column | None = None) -> DataFrame:
    """How often active account-months with each risk signal or band were followed by churn.

    An account-month is followed by churn if the account churns in any of the next
    ``horizon_months`` months; months too recent to tell are left out.  ``lift`` is the
    churn rate over that of all account-months.
    """
    if latest is None:
        latest = fact.select(F.max("metric_month")).scalar()
    number = F.year("metric_month") * 12 + F.month("metric_month")
    ahead = Window.partitionBy("customer_id").orderBy("_month").rangeBetween(1, horizon_months)
    signals = {name: shows for name, (shows, _) in risk_signals(
        F.col("usage_ratio_vs_trailing_3m"), F.col("payment_failures"), F.col("high_priority_tickets"),
        F.col("avg_csat"), F.col("contraction_mrr")).items()}
    signals |= {f"band_{b}": F.col("risk_band") == b for b in ("high", "medium", "low")} | {"all": F.lit(True)}
    seen = (
        fact.withColumn("_month", number)
        .withColumn("_churns", F.coalesce(F.max("churned_customer").over(ahead), F.lit(0)) == 1)
        .where((F.col("active_customer") == 1) & (F.col("metric_month") <= F.add_months(latest, -horizon_months)))
    )
    counts = seen.agg(*[F.struct(F.lit(name).alias("signal"), F.count_if(shows).alias("account_months"),
                                 F.count_if(shows & F.col("_churns")).alias("churned")).alias(name) for name, shows in signals.items()])
    exact = "decimal(38,10)"
    share = F.try_divide(F.col("churned").cast("decimal(20,0)"), F.col("account_months").cast("decimal(20,0)"))
    lift = F.try_divide((F.col("churned") * F.col("total.account_months")).cast(exact), (F.col("account_months") * F.col("total.churned")).cast(exact))
    return counts.select(F.explode(F.array(*signals)).alias("s"), F.col("all").alias("total")).select("s.*", "total").select(
        "signal", "account_months", "churned",
        F.bround(share * 100, 2).cast("double").alias("churn_rate_pct"),
        pct_half_even(F.col("churned"), F.col("total.churned")).alias("churn_share_pct"),
        F.bround(lift, 2).cast("double").alias("lift"),
    )


DRIVER_DIMENSIONS = ("plan_name", "region", "industry", "acquisition_channel", "company_segment")


def revenue_anomaly_drivers(fact: DataFrame, anomalies: DataFrame) -> DataFrame:
    """What moved MRR in each flagged month: its change against the month before, by value of five dimensions.

    The month before is the latest earlier one in the fact.  A null value is a value of its own.
    ``contribution_pct`` relates a change to all MRR of the month before.
    """
    months = fact.select("metric_month").distinct().withColumn("before", F.lag("metric_month").over(Window.orderBy("metric_month")))
    flagged = months.join(anomalies.select("metric_month"), "metric_month")
    values = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DRIVER_DIMENSIONS])).alias("v")
    by_value = (
        fact.groupBy("metric_month", *DRIVER_DIMENSIONS).agg(F.sum("ending_mrr").alias("mrr"))
        .select("metric_month", values, "mrr").groupBy(F.col("metric_month").alias("month"), "v.dimension", "v.value")
        .agg(F.coalesce(F.sum("mrr"), F.lit(0)).cast(MONEY).alias("mrr"))
    )
    side = F.explode(F.array(F.struct(F.col("metric_month").alias("month"), F.lit(True).alias("now")), F.struct(F.col("before").alias("month"), F.lit(False).alias("now"))))
    moved = (
        flagged.select("metric_month", side.alias("s")).select("metric_month", "s.*").join(by_value, "month")
        .groupBy("metric_month", "dimension", "value")
        .agg(*[F.coalesce(F.sum(F.when(when, F.col("mrr"))), F.lit(0)).cast(MONEY).alias(name) for name, when in (("mrr", F.col("now")), ("prior_mrr", ~F.col("now")))])
        .withColumn("mrr_change", (F.col("mrr") - F.col("prior_mrr")).cast(MONEY))
    )
    total = F.sum("prior_mrr").over(Window.partitionBy("metric_month", "dimension"))
    return moved.withColumn("contribution_pct", pct_half_even(F.col("mrr_change"), total))
