"""Data-quality jobs over the raw feeds: de-duplication, rule checks with
quarantine, column profiles, orphan ids, arrival delays, restatements and
payment reconciliation.

Skew: a single event may be redelivered many times and a single account may own a
large share of telemetry.  Identical rows are therefore counted first, which Spark
does map-side before the shuffle, and where every copy needs its own verdict the
counted row is unfolded again afterwards.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import month_start
from tidemark.functions.numeric import pct_half_even
from tidemark.operators.rollups import BILLING_COLUMNS, KEY, billing_partials, finalize_billing, merge_billing
from tidemark.sources.schemas import BILLING_EVENTS, DAILY_PRODUCT_USAGE

BILLING_COLS = BILLING_EVENTS.fieldNames()
BILLING_CONTENT = [c for c in BILLING_COLS if c != "received_at"]
USAGE_COLS = DAILY_PRODUCT_USAGE.fieldNames()
COPIES_AT_ONCE = 100_000
EVENT_TYPES = ("invoice_paid", "payment_failed", "plan_change", "churn")


def billing_event_dedup(billing_events: DataFrame) -> DataFrame:
    """One row per billing event, keeping its first arrival.

    Copies agree in every column but ``received_at`` (nulls equal); the result keeps
    the earliest ``received_at``.  Idempotent.
    """
    return billing_events.groupBy(*BILLING_CONTENT).agg(F.min("received_at").alias("received_at")).select(*BILLING_COLS)


def _counted(rows: DataFrame) -> DataFrame:
    """Each distinct row once, with the number of its copies as ``_copies``; Spark combines copies before the shuffle."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))


def _each_copy(counted: DataFrame) -> DataFrame:
    """A row per copy again, numbered from 0 as ``_copy``.

    Copies unfold in two steps, so no array grows beyond COPIES_AT_ONCE numbers.
    """
    last = F.col("_copies") - 1
    begin = F.col("_begin")
    return (
        counted.withColumn("_begin", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(COPIES_AT_ONCE).cast("long"))))
        .withColumn("_copy", F.explode(F.sequence(begin, F.least(last, begin + (COPIES_AT_ONCE - 1)))))
        .drop("_copies", "_begin")
    )


def _known_ids(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct().withColumn(
        "_known", F.lit(True)
    )


def _first_rule(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failed check, or null when all pass (a null test passes)."""
    expr = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        expr = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def billing_validation(billing_events: DataFrame, customers: DataFrame) -> DataFrame:
    """Every billing row with the first ledger rule it breaks (null when clean).

    Rules in order: unknown_customer, unknown_event_type, delta_mismatch,
    negative_amount, overcollected, month_mismatch, missing_plan, duplicate (a later
    copy of an event, or all but one of identical rows).
    """
    arrival = F.struct("received_at")
    first = F.min(arrival).over(Window.partitionBy(*BILLING_CONTENT))
    marked = _each_copy(_counted(billing_events.select(*BILLING_COLS)).withColumn("_first", arrival == first)).join(
        _known_ids(customers), "customer_id", "left"
    )
    c = F.col
    checks = [
        ("unknown_customer", c("_known").isNull()),
        ("unknown_event_type", ~F.coalesce(c("event_type").isin(*EVENT_TYPES), F.lit(False))),
        ("delta_mismatch", ~c("delta_mrr").eqNullSafe(c("mrr_after") - c("mrr_before"))),
        (
            "negative_amount",
            (c("invoice_amount") < 0) | (c("payment_collected") < 0) | (c("mrr_before") < 0) | (c("mrr_after") < 0),
        ),
        ("overcollected", c("payment_collected") > c("invoice_amount")),
        ("month_mismatch", ~c("billing_month").eqNullSafe(month_start("event_date"))),
        ("missing_plan", c("plan_name").isNull()),
        ("duplicate", ~c("_first") | (c("_copy") > 0)),
    ]
    return marked.select(*BILLING_COLS, _first_rule(checks).alias("rule"))


def usage_validation(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Every usage row with the first check it fails (null when clean).

    Checks in order: unknown_customer, missing_users, negative_count,
    adoption_out_of_range, duplicate (all but one of identical rows).  A null
    workspace or adoption score alone is clean.
    """
    marked = _each_copy(_counted(usage.select(*USAGE_COLS))).join(_known_ids(customers), "customer_id", "left")
    c = F.col
    checks = [
        ("unknown_customer", c("_known").isNull()),
        ("missing_users", c("active_users").isNull()),
        ("negative_count", (c("active_users") < 0) | (c("api_calls") < 0) | (c("workflow_runs") < 0)),
        (
            "adoption_out_of_range",
            c("feature_adoption_score").isNotNull()
            & ((c("feature_adoption_score") < 0) | (c("feature_adoption_score") > 1)),
        ),
        ("duplicate", c("_copy") > 0),
    ]
    return marked.select(*USAGE_COLS, _first_rule(checks).alias("rule"))


def rule_counts(validated: DataFrame) -> DataFrame:
    """Rows per rule (null rule = clean)."""
    return validated.groupBy("rule").agg(F.count(F.lit(1)).alias("row_count"))


def source_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, exact distinct non-null values, repeated rows.

    Each column is counted by value on its own, so a count reads that column alone and
    its values are combined before the shuffle.
    """
    parts = []
    for name, df in tables.items():
        copies = F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("repeated_rows")
        repeated = _counted(df).agg(copies).withColumn("table_name", F.lit(name))
        columns = []
        for c in df.columns:
            values = df.groupBy(F.col(f"`{c}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
            columns.append(values.agg(
                F.lit(c).alias("column_name"),
                F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
                F.count("value").alias("distinct_count"),
            ))
        profile = reduce(DataFrame.unionByName, columns).withColumn("table_name", F.lit(name))
        parts.append(profile.join(F.broadcast(repeated), "table_name").select(  # one row
            "table_name", "column_name", "row_count", "null_count", "distinct_count", "repeated_rows"))
    return reduce(DataFrame.unionByName, parts)


def orphan_accounts(billing: DataFrame, usage: DataFrame, tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids used by billing, usage or tickets but missing from customers.

    Each source is first reduced to one row per id (map-side combined, so a busy id
    costs nothing extra), then anti-joined with the customer ids.
    """
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull())
    sources = [
        ("billing_events", billing, F.col("event_date")),
        ("daily_product_usage", usage, F.col("usage_date")),
        ("support_tickets", tickets, F.to_date("opened_at")),
    ]
    parts = []
    for name, df, day in sources:
        per_id = (
            df.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("row_count"), F.min(day).alias("first_date"), F.max(day).alias("last_date"))
        )
        parts.append(
            per_id.join(known, "customer_id", "left_anti").select(
                F.lit(name).alias("source_table"), "customer_id", "row_count", "first_date", "last_date"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def late_arrivals_report(billing: DataFrame, usage: DataFrame, allowed_delay_days: int = 7) -> DataFrame:
    """Arrival delay per source and month: rows, rows later than allowed, longest delay."""
    parts = []
    for name, df, day in (("billing_events", billing, "event_date"), ("daily_product_usage", usage, "usage_date")):
        delay = F.datediff(F.to_date("received_at"), F.col(day))
        parts.append(
            df.select(F.lit(name).alias("source_table"), month_start(day).alias("metric_month"), delay.alias("_d"))
            .groupBy("source_table", "metric_month")
            .agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col("_d") > allowed_delay_days).alias("late_rows"),
                F.max("_d").cast("int").alias("max_delay_days"),
            )
            .withColumn("late_share_pct", pct_half_even(F.col("late_rows"), F.col("row_count")))
        )
    return reduce(DataFrame.unionByName, parts)


def late_data_restatement(billing: DataFrame, cutoff: dt.datetime | str = "2026-01-01 00:00:00") -> DataFrame:
    """Customer-months whose billing rollup changed because rows arrived after ``cutoff``.

    One pass over the events rolls those in time and the late ones up apart; the first count
    for both dates, the others only for today.
    """
    cut = F.lit(cutoff if isinstance(cutoff, dt.datetime) else dt.datetime.fromisoformat(str(cutoff))).cast(
        "timestamp_ntz"
    )
    apart = billing_partials(billing.withColumn("in_time", F.coalesce(F.col("received_at") <= cut, F.lit(False))), [*KEY, "in_time"])
    dated = apart.withColumn("as_of", F.explode(F.when(F.col("in_time"), F.array(F.lit("then"), F.lit("now"))).otherwise(F.array(F.lit("now")))))
    by = [*KEY, "as_of"]
    rollup = F.struct(*BILLING_COLUMNS[len(KEY):])
    both = finalize_billing(merge_billing(dated, by), by).groupBy(*KEY).agg(
        *[F.max(F.when(F.col("as_of") == date, rollup)).alias(date) for date in ("then", "now")]
    )
    return both.where(~F.col("then").eqNullSafe(F.col("now"))).select(
        *KEY,
        F.when(F.col("then").isNull(), "added").otherwise("changed").alias("change_kind"),
        F.col("then.ending_mrr").alias("ending_mrr_at_cutoff"),
        F.col("now.ending_mrr").alias("ending_mrr_now"),
        F.col("then.net_mrr_change").alias("net_mrr_change_at_cutoff"),
        F.col("now.net_mrr_change").alias("net_mrr_change_now"),
    )


def payment_outcome_reconciliation(billing: DataFrame, attempts: DataFrame) -> DataFrame:
    """Billed payment failures against processor outcomes per customer and billing month."""
    billed = (
        billing.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "billing_month")
        .agg(F.bool_or(F.col("event_type") == "payment_failed").alias("billed_failed"))
    )
    tried = (
        attempts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "billing_month")
        .agg(F.bool_or("failed").alias("attempt_failed"))
    )
    status = (
        F.when(F.col("attempt_failed").isNull(), "no_attempt")
        .when(F.col("billed_failed").isNull(), "no_billing")
        .when(F.col("billed_failed") == F.col("attempt_failed"), "match")
        .otherwise("mismatch")
    )
    return billed.join(tried, ["customer_id", "billing_month"], "full_outer").select(
        "customer_id", "billing_month", "billed_failed", "attempt_failed", status.alias("status")
    )
