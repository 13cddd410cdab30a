"""Business rules on small hand-built inputs with hand-worked answers.

Every customer, company and event in this file is made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators import cohorts, fact, lifecycle, quality, reporting, revenue, risk, rollups, segments
from tidemark.operators.catalogue import read_catalogue
from tidemark.sources.schemas import (
    BILLING_EVENTS, CUSTOMERS, DAILY_PRODUCT_USAGE, PAYMENT_ATTEMPTS, PLANS, SUBSCRIPTIONS, SUPPORT_TICKETS,
)

D = dt.date
M = Decimal


def plans_df(spark):
    rows = [
        ("Lite", 0, M("39.00"), False), ("Team", 1, M("129.00"), False), ("Business", 2, M("349.00"), False),
        ("Enterprise", 3, M("899.00"), False), ("Legacy Plus", None, M("79.00"), True),
    ]
    return spark.createDataFrame(rows, PLANS)


def billing_row(cid, month, date, eid, plan, etype, before, after, collected=None, received=None):
    amount = M("0.00") if etype == "churn" else M(after)
    coll = M(collected) if collected is not None else (M("0.00") if etype in ("churn", "payment_failed") else amount)
    return (
        eid, cid, date, month, plan, etype, amount, coll, M(before), M(after), M(after) - M(before),
        received or dt.datetime(2026, 1, 1),
    )


RISK_CASES = [
    (0.51, 2, 3, 3.1, "-149", 100, "high"),
    (1.02, 0, 0, 4.6, "0", 0, "low"),
    (0.72, 0, 1, 3.9, "0", 0, "low"),
    (0.719, 0, 2, 5.0, "0", 55, "high"),
    (1.0, 1, 2, 5.0, "-1", 53, "medium"),
    (1.0, 0, 2, 3.89, "0", 32, "medium"),
    (1.0, 0, 2, 5.0, "-1", 28, "low"),
    (None, None, None, None, None, 0, "low"),
]


def test_risk_score_and_band(spark):
    rows = [(r[0], r[1], r[2], r[3], M(r[4]) if r[4] is not None else None) for r in RISK_CASES]
    df = spark.createDataFrame(
        rows,
        "usage_ratio_vs_trailing_3m double, payment_failures bigint, high_priority_tickets bigint, "
        "avg_csat double, contraction_mrr decimal(18,2)",
    )
    got = [(r.risk_score, r.risk_band) for r in fact.with_risk(df).collect()]
    assert got == [(c[5], c[6]) for c in RISK_CASES]


def test_usage_ratio_counts_rows_across_gaps(spark):
    days = [(D(2025, 1, 5), 100), (D(2025, 2, 5), 100), (D(2025, 3, 5), 40), (D(2025, 6, 5), 40)]
    usage = spark.createDataFrame(
        [(d, "C1", "w", u, 10, 1, 0.5, dt.datetime(2025, 7, 1)) for d, u in days], DAILY_PRODUCT_USAGE
    )
    out = rollups.usage_trend(rollups.monthly_usage(usage)).orderBy("metric_month").collect()
    assert [r.usage_ratio_vs_trailing_3m for r in out] == [1.0, 1.0, 0.5, 0.667]


def test_monthly_billing_takes_last_event_by_date_then_id(spark):
    rows = [
        billing_row("C1", D(2025, 3, 1), D(2025, 3, 20), "E2", "Team", "plan_change", "399", "149"),
        billing_row("C1", D(2025, 3, 1), D(2025, 3, 2), "E1", "Business", "invoice_paid", "49", "399"),
    ]
    out = rollups.monthly_billing(spark.createDataFrame(rows, BILLING_EVENTS)).collect()[0]
    assert (out.mrr_before, out.ending_mrr, out.expansion_mrr, out.contraction_mrr, out.net_mrr_change) == (
        M("399.00"), M("149.00"), M("350.00"), M("-250.00"), M("100.00"),
    )
    assert out.plan_name == "Team" and out.active_customer == 1


def test_repeated_delivery_counts_again(spark):
    row = billing_row("C1", D(2025, 3, 1), D(2025, 3, 2), "E1", "Lite", "invoice_paid", "0", "39")
    out = rollups.monthly_billing(spark.createDataFrame([row, row], BILLING_EVENTS)).collect()[0]
    assert out.invoice_amount == M("78.00") and out.ending_mrr == M("39.00")


def test_ticket_means_round_half_to_even_on_exact_values(spark):
    opened = dt.datetime(2025, 4, 2, 9)
    rows = [
        ("T1", "C1", opened, "Billing", "high", 1.5, 4.0),
        ("T2", "C1", opened, "Billing", "critical", 3.0, 4.1),
        ("T3", "C1", opened, "Billing", "High", None, 4.1),
        ("T4", "C1", opened, "Billing", "low", None, 4.1),
    ]
    out = rollups.monthly_tickets(spark.createDataFrame(rows, SUPPORT_TICKETS)).collect()[0]
    # 16.3 / 4 = 4.075 exactly, which rounds half to even to 4.08; (1.5 + 3.0) / 2 = 2.25 gives 2.2.
    assert (out.ticket_count, out.high_priority_tickets, out.avg_resolution_hours, out.avg_csat) == (4, 2, 2.2, 4.08)


def _fact_from_billing(spark, billing_rows, signup=D(2025, 1, 10), extra_customers=()):
    customers = spark.createDataFrame(
        [("C1", "Acme", signup, "EMEA", "SaaS", "Organic", "SMB", "active", "Lite", "Lite", "stable", None),
         *extra_customers],
        CUSTOMERS,
    )
    subs = spark.createDataFrame(
        [("C1", "Acme", signup, signup, None, "active", "Lite", "Lite", "stable")], SUBSCRIPTIONS
    )
    usage = spark.createDataFrame([], DAILY_PRODUCT_USAGE)
    tickets = spark.createDataFrame(
        [("T9", "C1", dt.datetime(2024, 12, 3), "Billing", "high", 2.0, 1.0)], SUPPORT_TICKETS
    )
    billing = spark.createDataFrame(billing_rows, BILLING_EVENTS)
    return fact.customer_monthly_metrics(customers, subs, billing, usage, tickets)


def test_fact_defaults_tenure_and_unbilled_months(spark):
    rows = [billing_row("C1", D(2025, 2, 1), D(2025, 2, 1), "E1", "Lite", "invoice_paid", "0", "39")]
    out = _fact_from_billing(spark, rows, signup=D(2025, 1, 31)).collect()
    assert len(out) == 1  # the December ticket has no billed month
    r = out[0]
    assert (r.avg_csat, r.usage_ratio_vs_trailing_3m, r.ticket_count, r.active_users_avg) == (5.0, 1.0, 0, 0.0)
    assert r.months_since_signup == 1 and r.signup_month == D(2025, 1, 1)


def test_ledger_carries_mrr_past_failures_and_kpis_of_churn(spark):
    subs = spark.createDataFrame(
        [("C1", "Acme", D(2025, 1, 10), D(2025, 1, 10), D(2025, 3, 5), "churned", "Lite", "Lite", "stable")],
        SUBSCRIPTIONS,
    )
    attempts = spark.createDataFrame(
        [(1, "C1", D(2025, 1, 1), True, 3), (2, "C1", D(2025, 2, 1), False, 0), (3, "C1", D(2025, 3, 1), True, 1)],
        PAYMENT_ATTEMPTS,
    )
    ledger = lifecycle.billing_ledger(subs, read_catalogue(plans_df(spark)), attempts).orderBy("billing_month")
    got = [(r.event_type, r.mrr_before, r.mrr_after, r.delta_mrr, r.payment_collected) for r in ledger.collect()]
    assert got == [
        ("payment_failed", M("0.00"), M("39.00"), M("39.00"), M("0.00")),
        ("invoice_paid", M("0.00"), M("39.00"), M("39.00"), M("39.00")),
        ("churn", M("39.00"), M("0.00"), M("-39.00"), M("0.00")),
    ]
    assert ledger.collect()[0].event_date == D(2025, 1, 4)
    assert ledger.collect()[0].event_id == "BE-C1-202501"
    billing = ledger.withColumn("received_at", F.lit(dt.datetime(2025, 4, 1)).cast("timestamp_ntz"))
    kpis = revenue.monthly_kpis(_fact_from_billing(spark, [tuple(r) for r in billing.collect()]))
    march = kpis.where(F.col("metric_month") == D(2025, 3, 1)).collect()[0]
    assert (march.arpa, march.mrr_growth_pct, march.logo_churn_rate_pct, march.net_revenue_retention_pct) == (
        None, -100.0, 100.0, 0.0,
    )


def test_growth_uses_previous_present_month(spark):
    rows = [
        billing_row("C1", D(2025, 1, 1), D(2025, 1, 1), "E1", "Lite", "invoice_paid", "0", "100"),
        billing_row("C1", D(2025, 3, 1), D(2025, 3, 1), "E3", "Lite", "invoice_paid", "100", "150"),
    ]
    kpis = revenue.monthly_kpis(_fact_from_billing(spark, rows)).orderBy("metric_month").collect()
    assert [k.mrr_growth_pct for k in kpis] == [0.0, 50.0]
    assert kpis[1].prior_month_mrr == M("100.00")


def _fact_rows(spark, rows):
    schema = (
        "customer_id string, metric_month date, signup_month date, months_since_signup int, active_customer int"
    )
    return spark.createDataFrame(rows, schema)


def test_cohort_without_tenure_zero_has_null_size(spark):
    rows = [("C1", D(2025, 2, 1), D(2025, 1, 1), 1, 1), ("C2", D(2025, 1, 1), D(2025, 1, 1), 0, 0)]
    out = cohorts.cohort_retention(_fact_rows(spark, rows)).collect()
    assert [(r.months_since_signup, r.retained_customers, r.cohort_size, r.retention_rate_pct) for r in out] == [
        (1, 1, None, None)
    ]


def test_retention_rate(spark):
    rows = [(f"C{i}", D(2025, 1, 1), D(2025, 1, 1), 0, 1) for i in range(24)]
    rows += [(f"C{i}", D(2025, 2, 1), D(2025, 1, 1), 1, 1) for i in range(23)]
    out = {r.months_since_signup: r for r in cohorts.cohort_retention(_fact_rows(spark, rows)).collect()}
    assert out[0].retention_rate_pct == 100.0 and out[1].retention_rate_pct == 95.83


def _kpi_frame(spark, growth, churn=0.0):
    months = [D(2024, 1, 1) + dt.timedelta(days=31 * i) for i in range(len(growth))]
    months = [D(m.year, m.month, 1) for m in months]
    rows = [(m, M("100.00"), float(g), churn, 100.0) for m, g in zip(months, growth)]
    return spark.createDataFrame(
        rows,
        "metric_month date, mrr decimal(18,2), mrr_growth_pct double, logo_churn_rate_pct double, "
        "net_revenue_retention_pct double",
    )


def test_anomalies_flag_by_z_score_alone(spark):
    out = revenue.revenue_anomalies(_kpi_frame(spark, [0, 0, 0, 0, 0, 0, 0, 0, 5.0])).collect()
    assert [(r.mrr_growth_pct, r.growth_z_score) for r in out] == [(5.0, 2.0)]


@pytest.mark.parametrize("growth", [[1.0] * 9, [50.0] * 4])
def test_anomalies_none_for_constant_growth_or_warmup_only(spark, growth):
    assert revenue.revenue_anomalies(_kpi_frame(spark, growth)).count() == 0


def test_watchlist_breaks_ties_by_customer_id(spark):
    rows = [(f"C{i:02d}", D(2025, 5, 1), M("10.00"), 40) for i in range(21, 0, -1)]
    df = spark.createDataFrame(rows, "customer_id string, metric_month date, ending_mrr decimal(18,2), risk_score int")
    for c in risk.WATCHLIST_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    ids = [r.customer_id for r in risk.churn_risk_watchlist(df).collect()]
    assert ids == [f"C{i:02d}" for i in range(1, 21)]


def test_plan_schedule_timing(spark):
    subs = spark.createDataFrame(
        [
            ("C1", "A", D(2025, 1, 1), D(2025, 1, 1), D(2025, 10, 15), "churned", "Lite", "Business", "expansion"),
            ("C2", "B", D(2025, 1, 1), D(2025, 1, 1), D(2025, 10, 15), "churned", "Business", "Team", "at_risk"),
        ],
        SUBSCRIPTIONS,
    )
    out = lifecycle.plan_schedule(subs, read_catalogue(plans_df(spark))).orderBy("customer_id", "month_index").collect()
    c1 = [r.plan_name for r in out if r.customer_id == "C1"]
    c2 = [r.plan_name for r in out if r.customer_id == "C2"]
    assert c1 == ["Lite"] * 3 + ["Team"] * 4 + ["Business"] * 3
    assert c2 == ["Business"] * 5 + ["Team"] * 5


def test_lifecycle_clamps_day_and_ladder(spark):
    from tidemark.sources.schemas import CONTRACTS

    contracts = spark.createDataFrame(
        [
            (1, "C1", D(2024, 1, 31), "Team", "at_risk", 1, True, 5),
            (2, "C2", D(2024, 1, 31), "Team", "stable", None, True, -5),
            (3, "C3", D(2026, 6, 1), "Legacy Plus", "stable", 12, True, 1),
        ],
        CONTRACTS,
    )
    out = {r.contract_id: r for r in lifecycle.subscription_lifecycle(contracts, read_catalogue(plans_df(spark))).collect()}
    assert (out[1].end_date, out[1].status, out[1].current_plan) == (D(2024, 2, 29), "churned", "Enterprise")
    assert (out[2].end_date, out[2].status, out[2].current_plan) == (None, "active", "Lite")
    assert (out[3].status, out[3].current_plan) == ("active", "Legacy Plus")


def test_subscription_months_inclusive(spark):
    subs = spark.createDataFrame(
        [("C1", "A", D(2025, 1, 31), D(2025, 1, 31), D(2025, 3, 2), "churned", "Lite", "Lite", "stable")],
        SUBSCRIPTIONS,
    )
    assert [r.month_index for r in lifecycle.subscription_months(subs).collect()] == [0, 1, 2]


def test_stationary_shares():
    cyclic = [[0.0, 1.0, 0.0], [0.0, 0.0, 1.0], [1.0, 0.0, 0.0]]
    assert risk.stationary_shares(cyclic) == pytest.approx([1 / 3] * 3)
    absorbing = [[1.0, 0.0, 0.0], [0.5, 0.5, 0.0], [0.0, 0.5, 0.5]]
    assert risk.stationary_shares(absorbing) == pytest.approx([1.0, 0.0, 0.0], abs=1e-9)


def test_anomaly_digest_fallback_and_format(spark):
    empty = _kpi_frame(spark, [1.0] * 9)
    out = reporting.anomaly_digest(revenue.revenue_anomalies(empty)).collect()
    assert [(r.metric_month, r.message) for r in out] == [(None, reporting.NO_ANOMALY_MESSAGE)]
    flagged = spark.createDataFrame(
        [(D(2025, 5, 1), 31.29, 1.12, 132.89), (D(2025, 6, 1), -2.5, None, 100.0)],
        "metric_month date, mrr_growth_pct double, logo_churn_rate_pct double, net_revenue_retention_pct double",
    )
    msgs = [r.message for r in reporting.anomaly_digest(flagged).orderBy("metric_month").collect()]
    assert msgs == [
        "2025-05-01: MRR growth 31.29%, logo churn 1.12%, NRR 132.89%",
        "2025-06-01: MRR growth -2.50%, logo churn n/a%, NRR 100.00%",
    ]


def test_risk_digest_keeps_text_and_blanks_nulls(spark):
    # Made-up account rows for the test.
    rows = [("C1", "  Ünïcode Co ", None, "Team", M("129.00"), 80, "high", 0.5, 2, 3, 3.125)]
    wl = spark.createDataFrame(
        rows,
        "customer_id string, company_name string, region string, plan_name string, ending_mrr decimal(18,2), "
        "risk_score int, risk_band string, usage_ratio_vs_trailing_3m double, payment_failures bigint, "
        "high_priority_tickets bigint, avg_csat double",
    )
    out = reporting.risk_digest(wl).collect()[0]
    assert out.rank == 1
    assert out.message == (
        "C1 |   Ünïcode Co  | plan=Team | region= | risk=80 (high) | payment_failures=2 | "
        "high_priority_tickets=3 | avg_csat=3.12"
    )


def test_segment_slice_and_top_region_ties(spark):
    seg = spark.createDataFrame(
        [("Team", "EMEA", M("10.00"), 1), ("Lite", "AMER", M("10.00"), 0), ("Lite", "emea", M("5.00"), 2)],
        "plan_name string, region string, mrr decimal(18,2), high_risk_customers bigint",
    )
    assert segments.top_region(seg).collect()[0].region == "AMER"
    assert segments.top_plan(seg).collect()[0].plan_name == "Lite"
    labels = [r.slice_label for r in segments.segment_slice(seg, region="EMEA").collect()]
    assert labels == ["Team | EMEA"]
    assert segments.segment_slice(seg, region="APAC").count() == 0


def test_validation_marks_later_copies_as_duplicates(spark):
    base = billing_row("C1", D(2025, 3, 1), D(2025, 3, 2), "E1", "Lite", "invoice_paid", "0", "39",
                       received=dt.datetime(2025, 3, 5))
    late = base[:-1] + (dt.datetime(2025, 4, 5),)
    bad = billing_row("C9", D(2025, 3, 1), D(2025, 3, 2), "E9", "Lite", "invoice_paid", "0", "39")
    billing = spark.createDataFrame([late, base, base, bad], BILLING_EVENTS)
    customers = spark.createDataFrame(
        [("C1", "Acme", D(2025, 1, 1), "EMEA", "SaaS", "Organic", "SMB", None, None, None, None, None)], CUSTOMERS
    )
    rules = sorted((r.rule or "") for r in quality.billing_validation(billing, customers).collect())
    assert rules == ["", "duplicate", "duplicate", "unknown_customer"]
    deduped = quality.billing_event_dedup(billing).collect()
    assert len(deduped) == 2
    assert min(r.received_at for r in deduped if r.customer_id == "C1") == dt.datetime(2025, 3, 5)


def test_high_risk_accounts_are_those_of_the_latest_month(spark):
    from tidemark.plans import catalog

    rows = [("a", D(2025, 2, 1), 5, 60, "high"), ("b", D(2025, 2, 1), 9, 60, "high"), ("c", D(2025, 2, 1), 1, 90, "high"), ("d", D(2025, 2, 1), 1, 54, "medium"),
            ("e", D(2025, 1, 1), 1, 95, "high"), ("f", D(2025, 2, 1), 9, 60, "high")]
    fact = spark.createDataFrame(rows, "customer_id string, metric_month date, ending_mrr int, risk_score int, risk_band string").selectExpr(
        "*", "'Acme' company_name", "'EMEA' region", "'Lite' plan_name", "0 payment_failures", "0 high_priority_tickets", "5.0 avg_csat")
    got = catalog.run_sql(spark, catalog.HIGH_RISK_ACCOUNTS, customer_monthly_metrics=fact).collect()
    assert [r.customer_id for r in got] == ["c", "b", "f", "a"]
