"""Subscription lifecycle rules: contract state, month and day calendars, plan in
force and the expected billing ledger.

Calendars are generated with ``sequence`` + ``explode``, a narrow operation: each
subscription expands inside the task that holds it, so no shuffle is needed until
rows are grouped again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF
from tidemark.functions.dates import calendar_month_diff
from tidemark.operators.catalogue import direction, look_up, with_next_step

SUBSCRIPTION_COLUMNS = [
    "customer_id", "company_name", "signup_date", "start_date", "end_date", "status", "initial_plan",
    "current_plan", "health_band",
]
LIFECYCLE_COLUMNS = [
    "contract_id", "customer_id", "signup_date", "start_date", "end_date", "status", "initial_plan",
    "current_plan", "health_band",
]
LEDGER_COLUMNS = [
    "event_id", "customer_id", "event_date", "billing_month", "plan_name", "event_type", "invoice_amount",
    "payment_collected", "mrr_before", "mrr_after", "delta_mrr",
]
PROFILE_COLUMNS = [
    "customer_id", "company_name", "signup_date", "region", "industry", "acquisition_channel",
    "company_segment", "status", "initial_plan", "current_plan", "health_band", "end_date",
]


def _lit_date(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d)).cast("date")


def customer_profile(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each customer with its subscription's status, plans, health band and end date."""
    own = customers.select(
        "customer_id", "company_name", "signup_date", "region", "industry", "acquisition_channel", "company_segment"
    )
    subs = subscriptions.select("customer_id", "status", "initial_plan", "current_plan", "health_band", "end_date")
    return own.join(subs, "customer_id", "left").select(*PROFILE_COLUMNS)


def subscription_lifecycle(contracts: DataFrame, catalogue: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Subscription state of each contract as of ``as_of``.

    A cancelled contract with a term ends at signup + term months (day clamped to the
    month's end) if that is on or before ``as_of`` and is then churned.  The current
    plan is the initial plan moved ``tier_steps`` along the ladder, clamped to its
    ends; a plan off the ladder stays as it is.
    """
    candidate = F.add_months("signup_date", F.col("term_months"))
    ends = (
        F.coalesce(F.col("cancel_requested"), F.lit(False))
        & F.col("term_months").isNotNull()
        & (candidate <= _lit_date(as_of))
    )
    placed = look_up(contracts, catalogue, "initial_plan", _position="position")
    moved = F.greatest(F.col("_position") + F.coalesce(F.col("tier_steps"), F.lit(0)), F.lit(1))
    top = catalogue.select(F.max("position")).scalar()
    target = F.when(F.col("_position").isNotNull(), F.least(moved, top))
    return look_up(placed.withColumn("_target", target), catalogue, "_target", "position", _plan="plan_name").select(
        "contract_id",
        "customer_id",
        "signup_date",
        F.col("signup_date").alias("start_date"),
        F.when(ends, candidate).alias("end_date"),
        F.when(ends, F.lit("churned")).otherwise(F.lit("active")).alias("status"),
        "initial_plan",
        F.coalesce("_plan", "initial_plan").alias("current_plan"),
        "health_band",
    )


def latest_contract_state(lifecycle: DataFrame) -> DataFrame:
    """One lifecycle row per customer: the one with the largest contract id."""
    cols = [c for c in LIFECYCLE_COLUMNS if c != "customer_id"]
    picked = lifecycle.groupBy("customer_id").agg(
        F.max_by(F.struct(*cols), F.col("contract_id")).alias("s")
    )
    return picked.select("customer_id", *[F.col(f"s.{c}").alias(c) for c in cols])


def _months(subscriptions: DataFrame, as_of, keep: list[str]) -> DataFrame:
    first = F.trunc("signup_date", "MM")
    last = F.trunc(F.coalesce(F.col("end_date"), _lit_date(as_of)), "MM")
    return (
        subscriptions.where(F.col("signup_date").isNotNull())
        .withColumn("_first", first)
        .withColumn("_last", last)
        .where(F.col("_last") >= F.col("_first"))
        .select(
            "customer_id",
            *keep,
            F.posexplode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month_index", "metric_month"),
        )
        .withColumn("month_index", F.col("month_index").cast("int"))
    )


def subscription_months(subscriptions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per subscription and calendar month from signup month to end month.

    Open subscriptions run to the month of ``as_of``.  ``month_index`` counts from 0.
    """
    return _months(subscriptions, as_of, []).select("customer_id", "metric_month", "month_index")


def plan_in_force() -> Column:
    """Plan in force at a month index, by the health band's timing along the ladder.

    Expansion: initial through index 2, then one step up through index 6 when the
    total move is two steps or more (else current), current from index 7.  At risk:
    initial through index 4, then current.  Other bands: current throughout.
    Reads ``month_index``, the two plans, ``health_band`` and ``next_step``.
    """
    index, initial, current, band = (F.col(c) for c in ("month_index", "initial_plan", "current_plan", "health_band"))
    expansion = F.when(index <= 2, initial).when(index <= 6, F.col("next_step")).otherwise(current)
    at_risk = F.when(index <= 4, initial).otherwise(current)
    return (
        F.when(initial == current, initial)
        .when(band == "expansion", expansion)
        .when(band == "at_risk", at_risk)
        .otherwise(current)
    )


def plan_schedule(subscriptions: DataFrame, catalogue: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Plan in force for every subscription month.

    The plan columns ride along through the month expansion, so no join back to the
    subscriptions is needed.
    """
    months = _months(with_next_step(subscriptions, catalogue), as_of, ["initial_plan", "current_plan", "health_band", "next_step"])
    return months.select("customer_id", "metric_month", "month_index", plan_in_force().alias("plan_name"))


def subscription_days(
    subscriptions: DataFrame,
    customers: DataFrame,
    catalogue: DataFrame,
    as_of=DEFAULT_AS_OF,
    from_date="2023-01-01",
    to_date=None,
) -> DataFrame:
    """Subscribed days within ``[from_date, to_date]`` with segment, tenure, plan and weekend flag.

    The range is applied before the expansion, so only days in range are generated.
    """
    to_date = to_date or as_of
    subs = with_next_step(subscriptions, catalogue).where(F.col("signup_date").isNotNull()).join(
        customers.select("customer_id", "company_segment"), "customer_id", "inner"
    )
    start = F.greatest(F.col("signup_date"), _lit_date(from_date))
    stop = F.least(F.coalesce(F.col("end_date"), _lit_date(as_of)), _lit_date(to_date))
    days = (
        subs.withColumn("_start", start)
        .withColumn("_stop", stop)
        .where(F.col("_stop") >= F.col("_start"))
        .select(
            "customer_id", "company_segment", "signup_date", "initial_plan", "current_plan", "health_band", "next_step",
            F.explode(F.sequence("_start", "_stop")).alias("usage_date"),
        )
        .withColumn("month_index", calendar_month_diff("usage_date", "signup_date"))
    )
    return days.select(
        "customer_id",
        "usage_date",
        "company_segment",
        "month_index",
        plan_in_force().alias("plan_name"),
        F.dayofweek("usage_date").isin(1, 7).alias("is_weekend"),
    )


def billing_ledger(
    subscriptions: DataFrame,
    catalogue: DataFrame,
    payment_attempts: DataFrame,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Expected billing ledger: one event per subscribed month at the plan's price.

    A churned subscription's end month is a churn event with nothing billed or kept.
    Otherwise a month with any failed attempt is ``payment_failed`` (billed, nothing
    collected, MRR kept), else ``invoice_paid``.  ``mrr_before`` carries the MRR of the
    customer's latest earlier event that did not fail, so a failed month's change is
    booked again the month after.
    """
    months = _months(with_next_step(subscriptions, catalogue), as_of,
                     ["initial_plan", "current_plan", "health_band", "next_step", "status", "end_date"])
    outcomes = (
        payment_attempts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.col("billing_month").alias("metric_month"))
        .agg(F.bool_or("failed").alias("_failed"), F.min("day_offset").alias("_offset"))
    )
    priced = (
        look_up(months.withColumn("plan_name", plan_in_force()), catalogue, "plan_name", _price="monthly_price")
        .join(outcomes, ["customer_id", "metric_month"], "left")
    )
    churn = (F.col("status") == "churned") & (F.col("metric_month") == F.trunc("end_date", "MM"))
    failed = F.coalesce(F.col("_failed"), F.lit(False))
    zero = F.lit(0).cast("decimal(18,2)")
    events = priced.select(
        "customer_id",
        "metric_month",
        "plan_name",
        F.when(F.col("_offset").isNotNull(), F.date_add("metric_month", F.col("_offset"))).otherwise(F.col("metric_month")).alias("event_date"),
        F.when(churn, "churn").when(failed, "payment_failed").otherwise("invoice_paid").alias("event_type"),
        F.when(churn, zero).otherwise(F.col("_price")).alias("invoice_amount"),
        F.when(churn | failed, zero).otherwise(F.col("_price")).alias("payment_collected"),
        F.when(churn, zero).otherwise(F.col("_price")).alias("mrr_after"),
    )
    history = Window.partitionBy("customer_id").orderBy("metric_month").rowsBetween(Window.unboundedPreceding, -1)
    # A struct, so that an event without a known price still counts as the latest one.
    carried = F.last(F.when(F.col("event_type") != "payment_failed", F.struct("mrr_after")), ignorenulls=True).over(history)
    return (
        events.withColumn("mrr_before", F.when(carried.isNull(), zero).otherwise(carried["mrr_after"]).cast("decimal(18,2)"))
        .withColumn("delta_mrr", (F.col("mrr_after") - F.col("mrr_before")).cast("decimal(18,2)"))
        .withColumn("event_id", F.concat(F.lit("BE-"), F.col("customer_id"), F.lit("-"), F.date_format("metric_month", "yyyyMM")))
        .withColumn("billing_month", F.col("metric_month"))
        .select(*LEDGER_COLUMNS)
    )


def subscription_upsert(subscriptions: DataFrame, customers: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Merge contract-derived state into the subscriptions table.

    Customers in the lifecycle take its dates, status, plans and band (largest
    contract id wins); those only in the table keep their row.  Existing rows keep
    their start date and company name; new ones start at signup and take the name
    from customers.  The merge is idempotent.
    """
    latest = latest_contract_state(lifecycle).drop("contract_id", "start_date").withColumn("_in_l", F.lit(True))
    target = subscriptions.select(*SUBSCRIPTION_COLUMNS).withColumn("_in_t", F.lit(True))
    merged = (
        target.alias("t")
        .join(latest.alias("l"), "customer_id", "full_outer")
        .join(customers.select("customer_id", F.col("company_name").alias("_crm_name")), "customer_id", "left")
    )
    from_lifecycle = F.col("_in_l").isNotNull()
    in_target = F.col("_in_t").isNotNull()

    def pick(c: str) -> Column:
        return F.when(from_lifecycle, F.col(f"l.{c}")).otherwise(F.col(f"t.{c}")).alias(c)

    return merged.select(
        "customer_id",
        F.when(in_target, F.col("t.company_name")).otherwise(F.col("_crm_name")).alias("company_name"),
        pick("signup_date"),
        F.when(in_target, F.col("t.start_date")).otherwise(F.col("l.signup_date")).alias("start_date"),
        pick("end_date"),
        pick("status"),
        pick("initial_plan"),
        pick("current_plan"),
        pick("health_band"),
    )


def contract_subscription_drift(lifecycle: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Customers whose contract-derived state and subscription row disagree."""
    c = latest_contract_state(lifecycle).select(
        "customer_id", F.lit(True).alias("_c"),
        F.col("status").alias("contract_status"), F.col("end_date").alias("contract_end_date"),
        F.col("current_plan").alias("contract_current_plan"),
    )
    s = subscriptions.select(
        "customer_id", F.lit(True).alias("_s"),
        F.col("status").alias("subscription_status"), F.col("end_date").alias("subscription_end_date"),
        F.col("current_plan").alias("subscription_current_plan"),
    )
    j = c.join(s, "customer_id", "full_outer")
    same = (
        F.col("contract_status").eqNullSafe(F.col("subscription_status"))
        & F.col("contract_end_date").eqNullSafe(F.col("subscription_end_date"))
        & F.col("contract_current_plan").eqNullSafe(F.col("subscription_current_plan"))
    )
    kind = (
        F.when(F.col("_s").isNull(), "only_contract")
        .when(F.col("_c").isNull(), "only_subscription")
        .when(~same, "differs")
    )
    return j.withColumn("drift_kind", kind).where(F.col("drift_kind").isNotNull()).select(
        "customer_id", "drift_kind", "contract_status", "subscription_status", "contract_end_date",
        "subscription_end_date", "contract_current_plan", "subscription_current_plan",
    )


def plan_migration_matrix(subscriptions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Subscriptions by initial and current plan, with churn and ladder direction."""
    counted = subscriptions.groupBy("initial_plan", "current_plan").agg(
        F.count(F.lit(1)).alias("subscription_count"), F.count_if(F.col("status") == "churned").alias("churned"))
    tiered = look_up(look_up(counted, catalogue, "initial_plan", _from="tier"), catalogue, "current_plan", _to="tier")
    return tiered.withColumn("direction", direction(F.col("_from"), F.col("_to"))).drop("_from", "_to")
