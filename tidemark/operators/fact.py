"""The customer-month fact and its churn-risk score.

Billing drives the fact: one row per billed customer-month.  Usage and ticket
rollups attach by ``(customer_id, metric_month)``, customer attributes by
``customer_id``.  All joins are left joins onto aggregated or dimension tables
with unique keys, so the fact never fans out.  Spark's adaptive execution picks
the join algorithm at run time from measured sizes; nothing is force-broadcast,
because the customer dimension grows with the business.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_RISK, RiskPolicy
from tidemark.functions.dates import calendar_month_diff, month_start
from tidemark.operators.rollups import KEY, monthly_billing, monthly_tickets, monthly_usage, usage_trend

FACT_SCHEMA = (
    "customer_id string, metric_month date, plan_name string, invoice_amount decimal(18,2), payment_collected decimal(18,2), "
    "mrr_before decimal(18,2), ending_mrr decimal(18,2), net_mrr_change decimal(18,2), expansion_mrr decimal(18,2), "
    "contraction_mrr decimal(18,2), payment_failures bigint, churned_customer int, active_customer int, active_users_avg double, "
    "active_users_peak bigint, api_calls_total bigint, workflow_runs_total bigint, feature_adoption_avg double, "
    "usage_ratio_vs_trailing_3m double, ticket_count bigint, high_priority_tickets bigint, avg_resolution_hours double, avg_csat double, "
    "company_name string, signup_date date, region string, industry string, acquisition_channel string, company_segment string, "
    "status string, initial_plan string, current_plan string, health_band string, end_date date, signup_month date, "
    "months_since_signup int, risk_score int, risk_band string"
)
FACT_COLUMNS = [column.split()[0] for column in FACT_SCHEMA.split(", ")]

CUSTOMER_ATTRIBUTES = [
    "company_name", "signup_date", "region", "industry", "acquisition_channel", "company_segment",
    "initial_plan", "current_plan", "end_date",
]

# Values a customer-month takes when it has no usage or ticket row.
FILL_DEFAULTS = {
    "active_users_avg": 0.0,
    "active_users_peak": 0,
    "api_calls_total": 0,
    "workflow_runs_total": 0,
    "feature_adoption_avg": 0.0,
    "usage_ratio_vs_trailing_3m": 1.0,
    "ticket_count": 0,
    "high_priority_tickets": 0,
    "avg_resolution_hours": 0.0,
    "avg_csat": 5.0,
}


def risk_signals(
    usage_ratio: Column,
    payment_failures: Column,
    high_priority_tickets: Column,
    avg_csat: Column,
    contraction_mrr: Column,
    policy: RiskPolicy = DEFAULT_RISK,
) -> dict[str, tuple[Column, int]]:
    """The five churn-risk signals by name: when each shows, and its weight in the score."""
    return {
        "usage_drop": (usage_ratio < policy.usage_ratio_below, policy.usage_weight),
        "payment_failure": (payment_failures >= policy.failures_at_least, policy.failures_weight),
        "urgent_tickets": (high_priority_tickets >= policy.urgent_tickets_at_least, policy.urgent_tickets_weight),
        "low_csat": (avg_csat < policy.csat_below, policy.csat_weight),
        "contraction": (contraction_mrr < policy.contraction_below, policy.contraction_weight),
    }


def risk_score_expr(
    usage_ratio: Column,
    payment_failures: Column,
    high_priority_tickets: Column,
    avg_csat: Column,
    contraction_mrr: Column,
    policy: RiskPolicy = DEFAULT_RISK,
) -> Column:
    """Churn-risk score from five signals; a null signal adds nothing.

    Thresholds are strict: a signal exactly at its threshold adds nothing.
    """
    signals = risk_signals(usage_ratio, payment_failures, high_priority_tickets, avg_csat, contraction_mrr, policy)
    total = sum((F.when(shows, F.lit(weight)).otherwise(F.lit(0)) for shows, weight in signals.values()), F.lit(0))
    return F.least(total, F.lit(policy.cap)).cast("int")


def risk_band_expr(score: Column, policy: RiskPolicy = DEFAULT_RISK) -> Column:
    """``high`` from ``policy.high_from``, ``medium`` from ``policy.medium_from``, else ``low``."""
    return (
        F.when(score >= policy.high_from, "high").when(score >= policy.medium_from, "medium").otherwise("low")
    )


def with_risk(df: DataFrame, policy: RiskPolicy = DEFAULT_RISK) -> DataFrame:
    """Add ``risk_score`` and ``risk_band`` from the fact's filled signal columns."""
    score = risk_score_expr(
        F.col("usage_ratio_vs_trailing_3m"),
        F.col("payment_failures"),
        F.col("high_priority_tickets"),
        F.col("avg_csat"),
        F.col("contraction_mrr"),
        policy,
    )
    return df.withColumns({"risk_score": score, "risk_band": risk_band_expr(score, policy)})


def assemble_fact(
    billing: DataFrame,
    usage: DataFrame,
    tickets: DataFrame,
    customers: DataFrame,
    subscriptions: DataFrame,
    policy: RiskPolicy = DEFAULT_RISK,
) -> DataFrame:
    """Join customer-month rollups and dimensions into the scored fact.

    ``billing``, ``usage`` and ``tickets`` are the outputs of :func:`monthly_billing`,
    :func:`usage_trend` and :func:`monthly_tickets`.  Customers supply descriptive
    attributes and plans; subscriptions supply today's status and health band.
    Both are expected to be unique per ``customer_id``.
    """
    cust = customers.select("customer_id", *CUSTOMER_ATTRIBUTES)
    subs = subscriptions.select("customer_id", "status", "health_band")
    fact = (
        billing.join(usage, KEY, "left")
        .join(tickets, KEY, "left")
        .join(cust, "customer_id", "left")
        .join(subs, "customer_id", "left")
        .fillna(FILL_DEFAULTS)
        .withColumns(
            {
                "signup_month": month_start("signup_date"),
                "months_since_signup": calendar_month_diff("metric_month", month_start("signup_date")),
            }
        )
    )
    return with_risk(fact, policy).select(*FACT_COLUMNS)


def customer_monthly_metrics(
    customers: DataFrame,
    subscriptions: DataFrame,
    billing_events: DataFrame,
    usage: DataFrame,
    tickets: DataFrame,
    policy: RiskPolicy = DEFAULT_RISK,
) -> DataFrame:
    """Build the scored customer-month fact from the five raw feeds."""
    return assemble_fact(
        monthly_billing(billing_events),
        usage_trend(monthly_usage(usage)),
        monthly_tickets(tickets),
        customers,
        subscriptions,
        policy,
    )


def risk_scores(fact: DataFrame) -> DataFrame:
    return fact.select("customer_id", "metric_month", "risk_score")


def risk_bands(fact: DataFrame) -> DataFrame:
    return fact.select("customer_id", "metric_month", "risk_score", "risk_band")


def latest_month_rows(fact: DataFrame, latest: Column | None = None) -> DataFrame:
    """Rows of the fact's latest ``metric_month``.

    ``latest`` may name that month; by default it is a scalar subquery over the fact itself,
    which on a stored fact reads no column and prunes the scan to one partition.
    """
    if latest is None:
        latest = fact.select(F.max("metric_month")).scalar()
    return fact.where(F.col("metric_month") == latest)
