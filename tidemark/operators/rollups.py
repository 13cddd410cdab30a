"""Customer-month rollups of the billing, usage and ticket feeds.

Each rollup is one hash aggregate keyed on ``(customer_id, metric_month)``.  Spark
combines rows map-side before the shuffle, so even an account that holds a large
share of all telemetry rows arrives at its reducer as one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_RISK, HIGH_PRIORITY_SEVERITIES
from tidemark.functions.dates import month_start
from tidemark.functions.numeric import as_decimal, exact_mean_double, quotient

KEY = ["customer_id", "metric_month"]

BILLING_COLUMNS = [
    "customer_id", "metric_month", "plan_name", "invoice_amount", "payment_collected", "mrr_before",
    "ending_mrr", "net_mrr_change", "expansion_mrr", "contraction_mrr", "payment_failures",
    "churned_customer", "active_customer",
]
USAGE_COLUMNS = [
    "customer_id", "metric_month", "active_users_avg", "active_users_peak", "api_calls_total",
    "workflow_runs_total", "feature_adoption_avg",
]
TICKET_COLUMNS = [
    "customer_id", "metric_month", "ticket_count", "high_priority_tickets", "avg_resolution_hours", "avg_csat",
]


def _money_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)")


# -- mergeable partial rollups -----------------------------------------------------------------
#
# Each rollup is ``finalize(partials(rows))``.  Partials hold per customer-month state
# that merges exactly: decimal sums and counts, maxima, and for the "last" values the
# ordering key of the last row with its values.  ``merge_*`` combines partial rows of
# the same key with the same aggregate functions, so the rollup of old rows plus new
# rows equals the merge of their partials.  The batch jobs, the streaming jobs and the
# incremental refresh all go through these functions.

BILLING_PARTIAL_SUMS = ("invoice_sum", "collected_sum", "delta_sum", "expansion_sum", "contraction_sum")


def billing_partials(billing_events: DataFrame, by: list[str] = KEY) -> DataFrame:
    order = F.struct("event_date", "event_id")
    delta = F.col("delta_mrr")
    plan_order = F.when(F.col("plan_name").isNotNull(), order)

    def total(c) -> F.Column:
        return F.sum(c).cast("decimal(38,2)")

    return (
        billing_events.where(F.col("customer_id").isNotNull() & F.col("billing_month").isNotNull())
        .withColumn("metric_month", month_start("billing_month"))
        .groupBy(*by)
        .agg(
            total("invoice_amount").alias("invoice_sum"),
            total("payment_collected").alias("collected_sum"),
            total(delta).alias("delta_sum"),
            total(F.greatest(delta, F.lit(0))).alias("expansion_sum"),
            total(F.least(delta, F.lit(0))).alias("contraction_sum"),
            F.count_if(F.col("event_type") == "payment_failed").alias("failures"),
            F.max(F.when(F.col("event_type") == "churn", 1).otherwise(0)).cast("int").alias("churn"),
            F.max(order).alias("last_key"),
            F.max_by("mrr_before", order).alias("last_before"),
            F.max_by("mrr_after", order).alias("last_after"),
            F.max(plan_order).alias("plan_key"),
            F.max_by("plan_name", plan_order).alias("last_plan"),
        )
    )


def merge_billing(partials: DataFrame, by: list[str] = KEY) -> DataFrame:
    return partials.groupBy(*by).agg(
        *[F.sum(c).cast("decimal(38,2)").alias(c) for c in BILLING_PARTIAL_SUMS],
        F.sum("failures").cast("bigint").alias("failures"),
        F.max("churn").alias("churn"),
        F.max("last_key").alias("last_key"),
        F.max_by("last_before", "last_key").alias("last_before"),
        F.max_by("last_after", "last_key").alias("last_after"),
        F.max("plan_key").alias("plan_key"),
        F.max_by("last_plan", "plan_key").alias("last_plan"),
    )


def finalize_billing(partials: DataFrame, by: list[str] = KEY) -> DataFrame:
    money = {
        "invoice_amount": "invoice_sum", "payment_collected": "collected_sum", "net_mrr_change": "delta_sum",
        "expansion_mrr": "expansion_sum", "contraction_mrr": "contraction_sum",
    }
    out = partials.select(
        *by,
        F.col("last_plan").alias("plan_name"),
        *[F.coalesce(F.col(src), F.lit(0)).cast("decimal(18,2)").alias(dst) for dst, src in money.items()],
        F.col("last_before").alias("mrr_before"),
        F.col("last_after").alias("ending_mrr"),
        F.col("failures").alias("payment_failures"),
        F.col("churn").alias("churned_customer"),
    )
    return out.withColumn("active_customer", F.when(F.col("ending_mrr") > 0, 1).otherwise(0).cast("int")).select(
        *by, *BILLING_COLUMNS[len(KEY):]
    )


def monthly_billing(billing_events: DataFrame) -> DataFrame:
    """Roll billing events up to one row per customer and billing month.

    Every delivered row counts, repeats included.  Within a month, events are ordered
    by ``(event_date, event_id)``; ``mrr_before``/``ending_mrr`` come from the last
    event and ``plan_name`` is the last non-null plan.  Deltas are split by sign per
    event, so ``net_mrr_change = expansion_mrr + contraction_mrr``.  A failed payment
    keeps the account active at full MRR; only the collected amount is zero.
    """
    return finalize_billing(billing_partials(billing_events))


def usage_partials(usage: DataFrame) -> DataFrame:
    return (
        usage.where(F.col("customer_id").isNotNull() & F.col("usage_date").isNotNull())
        .withColumn("metric_month", month_start("usage_date"))
        .groupBy(*KEY)
        .agg(
            F.sum(as_decimal("active_users", 0)).cast("decimal(38,0)").alias("users_sum"),
            F.count("active_users").alias("users_n"),
            F.max("active_users").alias("users_max"),
            F.sum("api_calls").cast("bigint").alias("calls_sum"),
            F.sum("workflow_runs").cast("bigint").alias("runs_sum"),
            F.sum(as_decimal("feature_adoption_score", 6)).cast("decimal(38,6)").alias("adoption_sum"),
            F.count("feature_adoption_score").alias("adoption_n"),
        )
    )


def merge_usage(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*KEY).agg(
        F.sum("users_sum").cast("decimal(38,0)").alias("users_sum"),
        F.sum("users_n").cast("bigint").alias("users_n"),
        F.max("users_max").alias("users_max"),
        F.sum("calls_sum").cast("bigint").alias("calls_sum"),
        F.sum("runs_sum").cast("bigint").alias("runs_sum"),
        F.sum("adoption_sum").cast("decimal(38,6)").alias("adoption_sum"),
        F.sum("adoption_n").cast("bigint").alias("adoption_n"),
    )


def finalize_usage(partials: DataFrame) -> DataFrame:
    return partials.select(
        *KEY,
        quotient(F.col("users_sum"), F.col("users_n")).cast("double").alias("active_users_avg"),
        F.col("users_max").alias("active_users_peak"),
        F.coalesce(F.col("calls_sum"), F.lit(0)).cast("bigint").alias("api_calls_total"),
        F.coalesce(F.col("runs_sum"), F.lit(0)).cast("bigint").alias("workflow_runs_total"),
        quotient(F.col("adoption_sum"), F.col("adoption_n")).cast("double").alias("feature_adoption_avg"),
    )


def monthly_usage(usage: DataFrame) -> DataFrame:
    """Roll daily product usage up to customer-months, all workspaces pooled.

    Means count non-null values only and are computed on exact decimals, so the
    result does not depend on how rows are partitioned.  Nothing is rounded.
    """
    return finalize_usage(usage_partials(usage))


def usage_trend(monthly: DataFrame, window_rows: int = 3) -> DataFrame:
    """Add ``usage_ratio_vs_trailing_3m`` to monthly usage rows.

    The ratio divides a month's mean active users by the mean over that row and the
    customer's previous ``window_rows - 1`` usage rows (rows, not calendar months),
    nulls left out; rounded to 3 places half to even; null on a null or zero mean.
    The window is partitioned by customer, so it runs in parallel across customers.
    """
    w = Window.partitionBy("customer_id").orderBy("metric_month").rowsBetween(-(window_rows - 1), 0)
    # Decimal precisions are chosen so the quotient keeps 14 places and the
    # half-to-even rounding to 3 places is decided on an exact value.
    avg_dec = F.col("active_users_avg").cast("decimal(20,10)")
    trailing = F.avg(avg_dec).over(w).cast("decimal(24,14)")
    ratio = F.try_divide(avg_dec, F.when(trailing != 0, trailing))
    return monthly.withColumn("usage_ratio_vs_trailing_3m", F.bround(ratio, 3).cast("double"))


def ticket_partials(tickets: DataFrame, severities=HIGH_PRIORITY_SEVERITIES) -> DataFrame:
    return (
        tickets.where(F.col("customer_id").isNotNull() & F.col("opened_at").isNotNull())
        .withColumn("metric_month", month_start("opened_at"))
        .groupBy(*KEY)
        .agg(
            F.count("ticket_id").alias("tickets_n"),
            F.count_if(F.col("severity").isin(*severities)).alias("high_n"),
            F.sum(as_decimal("resolution_hours", 6)).cast("decimal(38,6)").alias("hours_sum"),
            F.count("resolution_hours").alias("hours_n"),
            F.sum(as_decimal("csat", 6)).cast("decimal(38,6)").alias("csat_sum"),
            F.count("csat").alias("csat_n"),
        )
    )


def merge_tickets(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*KEY).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("tickets_n", "high_n", "hours_n", "csat_n")],
        F.sum("hours_sum").cast("decimal(38,6)").alias("hours_sum"),
        F.sum("csat_sum").cast("decimal(38,6)").alias("csat_sum"),
    )


def finalize_tickets(partials: DataFrame) -> DataFrame:
    return partials.select(
        *KEY,
        F.col("tickets_n").alias("ticket_count"),
        F.col("high_n").alias("high_priority_tickets"),
        F.bround(quotient(F.col("hours_sum"), F.col("hours_n")), 1).cast("double").alias("avg_resolution_hours"),
        F.bround(quotient(F.col("csat_sum"), F.col("csat_n")), 2).cast("double").alias("avg_csat"),
    )


def monthly_tickets(tickets: DataFrame, severities=HIGH_PRIORITY_SEVERITIES) -> DataFrame:
    """Roll support tickets up to customer-months by month opened.

    Means skip nulls, so open tickets and tickets without a survey reply do not pull
    them down; resolution hours round to 1 place and CSAT to 2, half to even.
    """
    return finalize_tickets(ticket_partials(tickets, severities))


def workspace_usage_rollup(usage: DataFrame) -> DataFrame:
    """Usage per customer, workspace and month; a null workspace is its own group.

    Shows how the load of a multi-workspace account spreads over its workspaces.
    """
    return (
        usage.where(F.col("customer_id").isNotNull())
        .withColumn("metric_month", month_start("usage_date"))
        .groupBy("customer_id", "workspace_id", "metric_month")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("usage_date").alias("active_days"),
            F.max("active_users").alias("active_users_peak"),
            exact_mean_double("active_users", scale=0).alias("active_users_avg"),
            F.coalesce(F.sum("api_calls"), F.lit(0)).cast("bigint").alias("api_calls_total"),
        )
    )


def usage_health_by_workspace(usage: DataFrame, customers: DataFrame, declining_below: float = DEFAULT_RISK.usage_ratio_below) -> DataFrame:
    """Monthly users and adoption per workspace against their trailing three-row means.

    A null workspace is its own group within its customer.  A ratio is null where its
    average is, or where the trailing mean is 0.  A workspace is declining when its ratio of
    users falls below ``declining_below``.
    """
    trailing = Window.partitionBy("customer_id", "workspace_id").orderBy("metric_month").rowsBetween(-2, 0)
    monthly = usage.groupBy("customer_id", "workspace_id", month_start("usage_date").alias("metric_month")).agg(
        exact_mean_double("active_users", scale=0).alias("active_users_avg"),
        exact_mean_double("feature_adoption_score").alias("feature_adoption_avg"),
    )
    users = F.col("active_users_avg").cast("decimal(20,10)")
    mean_users = F.avg(users).over(trailing).cast("decimal(24,14)")
    mean_adoption = F.avg("feature_adoption_avg").over(trailing)
    ratio = F.bround(F.try_divide(users, F.when(mean_users != 0, mean_users)), 3).cast("double")
    return (
        monthly.withColumn("users_ratio_vs_trailing_3m", ratio)
        .withColumn("adoption_ratio_vs_trailing_3m", F.try_divide("feature_adoption_avg", F.when(mean_adoption != 0, mean_adoption)))
        .join(customers.select("customer_id", "company_segment"), "customer_id", "left")
        .select("customer_id", "workspace_id", "metric_month", "company_segment", "active_users_avg", "feature_adoption_avg",
                "users_ratio_vs_trailing_3m", "adoption_ratio_vs_trailing_3m",
                F.coalesce(F.col("users_ratio_vs_trailing_3m") < declining_below, F.lit(False)).alias("declining"))
    )
