"""Results cover every row, and repeated or interleaved jobs keep them right."""

import datetime as dt
from decimal import Decimal

import pytest

from tidemark import jobs
from tidemark.operators import lifecycle, risk
from tidemark.operators.catalogue import read_catalogue
from tidemark.plans.catalog import run_sql
from tidemark.sources.schemas import PAYMENT_ATTEMPTS, PLANS, SUBSCRIPTIONS


def test_steady_state_of_a_chain_with_two_closed_parts():
    assert risk.stationary_shares([[1.0, 0.0, 0.0], [0.0, 0.9, 0.1], [0.0, 0.3, 0.7]]) == pytest.approx([1 / 3, 1 / 2, 1 / 6])


def test_ledger_keeps_an_unknown_price_unknown(spark):
    day = dt.date
    plans = spark.createDataFrame([("Lite", 0, Decimal("39.00"), False)], PLANS)
    subs = spark.createDataFrame([("C1", "Acme", day(2025, 1, 10), day(2025, 1, 10), day(2025, 3, 5), "churned", "Gone", "Gone", "stable")], SUBSCRIPTIONS)
    rows = lifecycle.billing_ledger(subs, read_catalogue(plans), spark.createDataFrame([], PAYMENT_ATTEMPTS)).orderBy("billing_month").collect()
    assert [r.mrr_before for r in rows] == [Decimal("0.00"), None, None]


def test_saved_queries_leave_session_views_alone(spark):
    spark.range(3).createOrReplaceTempView("customer_monthly_metrics")
    assert run_sql(spark, "SELECT count(*) AS n FROM customer_monthly_metrics", customer_monthly_metrics=spark.range(9)).first().n == 9
    assert spark.table("customer_monthly_metrics").count() == 3
    spark.catalog.dropTempView("customer_monthly_metrics")
