"""Predictive jobs: forecast against a brute-force fit, held-out model quality, clusters."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from tidemark import jobs


def test_churn_model_beats_chance_on_held_out_accounts(spark, data_root, out_dir):
    metrics = {r.metric: r.value for r in jobs.churn_model_training(spark, f"{data_root}/sf0.01", out_dir).collect()}
    assert metrics["holdout_rows"] > 0 and metrics["train_rows"] > metrics["holdout_rows"]
    assert metrics["holdout_roc_auc"] > 0.7


def test_propensity_scores_cover_latest_month(spark, data_root, out_dir):
    folder = f"{data_root}/sf0.001"
    scored = jobs.churn_propensity_scoring(spark, folder, out_dir).collect()
    latest = jobs.latest_customer_snapshot(spark, folder).count()
    assert len(scored) == latest
    assert [r.rank for r in scored] == list(range(1, latest + 1))
    assert all(0.0 <= r.churn_probability <= 1.0 for r in scored)
    assert all(a.churn_probability >= b.churn_probability for a, b in zip(scored, scored[1:]))


def test_clusters_partition_the_billed_customers(spark, data_root):
    folder = f"{data_root}/sf0.01"
    profile = jobs.customer_usage_clusters(spark, folder, k=3).collect()
    billed = jobs.build_fact(spark, folder).select("customer_id").distinct().count()
    assert sum(r.customers for r in profile) == billed and len(profile) <= 3
