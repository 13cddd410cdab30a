"""Declared schemas of the raw source tables.

Columns bind by name.  Money is ``decimal(18,2)``; timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS = T.StringType(), T.DateType(), T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PLANS = _schema(
    ("plan_name", S), ("tier", T.IntegerType()), ("monthly_price", MONEY), ("is_retired", T.BooleanType())
)

CUSTOMERS = _schema(
    ("customer_id", S), ("company_name", S), ("signup_date", D), ("region", S), ("industry", S),
    ("acquisition_channel", S), ("company_segment", S), ("status", S), ("initial_plan", S),
    ("current_plan", S), ("health_band", S), ("end_date", D),
)

SUBSCRIPTIONS = _schema(
    ("customer_id", S), ("company_name", S), ("signup_date", D), ("start_date", D), ("end_date", D),
    ("status", S), ("initial_plan", S), ("current_plan", S), ("health_band", S),
)

CONTRACTS = _schema(
    ("contract_id", T.LongType()), ("customer_id", S), ("signup_date", D), ("initial_plan", S),
    ("health_band", S), ("term_months", T.IntegerType()), ("cancel_requested", T.BooleanType()),
    ("tier_steps", T.IntegerType()),
)

BILLING_EVENTS = _schema(
    ("event_id", S), ("customer_id", S), ("event_date", D), ("billing_month", D), ("plan_name", S),
    ("event_type", S), ("invoice_amount", MONEY), ("payment_collected", MONEY), ("mrr_before", MONEY),
    ("mrr_after", MONEY), ("delta_mrr", MONEY), ("received_at", TS),
)

DAILY_PRODUCT_USAGE = _schema(
    ("usage_date", D), ("customer_id", S), ("workspace_id", S), ("active_users", T.LongType()),
    ("api_calls", T.LongType()), ("workflow_runs", T.LongType()), ("feature_adoption_score", T.DoubleType()),
    ("received_at", TS),
)

SUPPORT_TICKETS = _schema(
    ("ticket_id", S), ("customer_id", S), ("opened_at", TS), ("ticket_category", S), ("severity", S),
    ("resolution_hours", T.DoubleType()), ("csat", T.DoubleType()),
)

PAYMENT_ATTEMPTS = _schema(
    ("attempt_id", T.LongType()), ("customer_id", S), ("billing_month", D), ("failed", T.BooleanType()),
    ("day_offset", T.IntegerType()),
)

SUBSCRIPTION_HISTORY = _schema(
    ("change_id", T.LongType()), ("customer_id", S), ("effective_date", D), ("status", S), ("plan_name", S),
    ("health_band", S), ("recorded_at", TS),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "plans": PLANS,
    "customers": CUSTOMERS,
    "subscriptions": SUBSCRIPTIONS,
    "contracts": CONTRACTS,
    "billing_events": BILLING_EVENTS,
    "daily_product_usage": DAILY_PRODUCT_USAGE,
    "support_tickets": SUPPORT_TICKETS,
    "payment_attempts": PAYMENT_ATTEMPTS,
    "subscription_history": SUBSCRIPTION_HISTORY,
}

# The five feeds the customer-month fact is built from.
CORE_SOURCES = ("customers", "subscriptions", "billing_events", "daily_product_usage", "support_tickets")
