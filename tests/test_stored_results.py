"""Stored results: reused while the sources stay the same, rebuilt after any change, replaced in one step."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans import audit, dashboard, fact_store, releases
from tidemark.sources.readers import SourceError
from tidemark.sources.schemas import BILLING_EVENTS, CORE_SOURCES, CUSTOMERS, DAILY_PRODUCT_USAGE, SUBSCRIPTIONS, SUPPORT_TICKETS

DAY = dt.date


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def sources(spark, data_root, out_dir):
    """A folder of its own with the five sources, so that a test may change them."""
    folder = f"{out_dir}/raw"
    for name in CORE_SOURCES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def _alter_customer(spark, folder):
    """Rewrite the customers in place, with as many rows: the first latest account moves to another region."""
    path = f"{folder}/customers.parquet"
    moved = jobs.latest_customer_snapshot(spark, folder).first().customer_id
    rows = spark.read.parquet(path).withColumn("region", F.when(F.col("customer_id") == moved, "Antarctica").otherwise(F.col("region")))
    rows.checkpoint().write.mode("overwrite").parquet(path)
    return moved


def test_results_scan_only_the_stored_fact_until_a_source_changes(spark, sources):
    before = jobs.segment_history(spark, sources).collect()
    release = releases.current(spark, jobs._fact_root(spark, sources))
    bridge, latest = jobs.mrr_bridge(spark, sources), jobs.latest_customer_snapshot(spark, sources)
    assert releases.current(spark, jobs._fact_root(spark, sources)) == release
    for result in (bridge, latest):
        assert result.inputFiles() and all(release.folder in file for file in result.inputFiles())
    scan = next(line for line in latest._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line)
    assert re.search(r"PartitionFilters: \[isnotnull\(metric_month#\d+\), \(metric_month#\d+ = ", scan)

    moved = _alter_customer(spark, sources)
    after = jobs.segment_history(spark, sources).collect()
    assert after != before and any(r.region == "Antarctica" for r in after)
    assert releases.current(spark, jobs._fact_root(spark, sources)).number == release.number + 1
    assert _same(jobs.customer_monthly_metrics(spark, sources), jobs.build_fact(spark, sources))
    assert jobs.latest_customer_snapshot(spark, sources).where(F.col("customer_id") == moved).first().region == "Antarctica"


def test_a_repeated_customer_is_an_error_that_names_it(spark, sources):
    rows = spark.read.parquet(f"{sources}/subscriptions.parquet").orderBy("customer_id").limit(1)
    twice = rows.first().customer_id
    rows.write.mode("append").parquet(f"{sources}/subscriptions.parquet")
    with pytest.raises(SourceError, match=f"'subscriptions' must have one row per customer, but repeats {twice}"):
        jobs.monthly_kpis(spark, sources)


def test_a_stopped_job_leaves_the_earlier_table(spark, out_dir, monkeypatch):
    first = releases.replace_table(spark.range(3), f"{out_dir}/t")
    with monkeypatch.context() as patched:
        patched.setattr(releases, "make_current", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            releases.replace_table(spark.range(5), f"{out_dir}/t")
    assert releases.read_table(spark, f"{out_dir}/t").count() == 3
    releases.replace_table(spark.range(7), f"{out_dir}/t")
    assert (releases.read_table(spark, f"{out_dir}/t").count(), first.count()) == (7, 3)


def test_source_version_follows_every_file(spark, out_dir):
    path = f"{out_dir}/customers.parquet"
    versions = []
    for mode in ("append", "append", "overwrite", "overwrite"):
        spark.range(4).write.mode(mode).parquet(path)
        versions.append(releases.source_version(spark, out_dir, ["customers"]))
        assert releases.source_version(spark, out_dir, ["customers"]) == versions[-1]
    assert len(set(versions)) == 4


def test_dashboard_panels_hold_what_their_queries_return(spark, sources, out_dir):
    root = f"{out_dir}/dashboard"
    first = jobs.dashboard_refresh(spark, sources, out_dir).collect()
    release = releases.current(spark, root)
    assert jobs.dashboard_refresh(spark, sources, out_dir).collect() == first and releases.current(spark, root) == release
    _alter_customer(spark, sources)
    counts = {r.panel: r.row_count for r in jobs.dashboard_refresh(spark, sources, out_dir).collect()}
    assert tuple(counts) == dashboard.PANELS
    for name, rows in counts.items():
        panel, query = dashboard.read_panel(spark, root, name), getattr(jobs, name)(spark, sources)
        assert panel.count() == rows and _same(panel, query), name
    assert dashboard.read_panel(spark, root, "segment_values").where("value = 'Antarctica'").count() == 1


def _made_up_sources(spark, folder, months=(1, 2), customers=("C1",), billed=("C1",), mrr="10.00", adoption=0.5):
    """A few made-up customers billed in the given months of 2025."""
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    write("customers", [(c, "Acme", DAY(2025, 1, 1), "EMEA", None, None, "SMB", None, None, None, None, None) for c in customers], CUSTOMERS)
    write("subscriptions", [("C1", "Acme", DAY(2025, 1, 1), DAY(2025, 1, 1), None, "active", "Lite", "Lite", "stable")], SUBSCRIPTIONS)
    amount, now = Decimal(mrr), dt.datetime(2025, 1, 1)
    write("billing_events", [(f"{c}-{m}", c, DAY(2025, m, 1), DAY(2025, m, 1), "Lite", "invoice_paid", amount, amount, amount, amount, Decimal(0), now)
                             for c in billed for m in months], BILLING_EVENTS)
    write("daily_product_usage", [(DAY(2025, m, 1), "C1", None, 3, 1, 1, adoption, now) for m in months], DAILY_PRODUCT_USAGE)
    write("support_tickets", [], SUPPORT_TICKETS)


@pytest.mark.parametrize(("changes", "found", "published"), [
    ({}, {}, True),
    ({"customers": ("C1", "C1", "C1")}, {"repeated_customer": 1}, False),
    ({"months": ()}, {"empty_fact": 1}, False),
    ({"months": (1, 4)}, {"missing_month": 2}, False),
    ({"billed": ("C1", "c1"), "mrr": "-1.00", "adoption": 50.0}, {"unknown_customer": 2, "negative_mrr": 4, "adoption_out_of_range": 2}, True),
])
def test_only_a_sound_fact_replaces_the_published_one(spark, out_dir, changes, found, published):
    root = f"{out_dir}/fact"
    _made_up_sources(spark, f"{out_dir}/raw", months=(5,))
    audit.publish_audited(spark, f"{out_dir}/raw", root)
    earlier = releases.current(spark, root)
    _made_up_sources(spark, f"{out_dir}/raw", **changes)
    rows = audit.publish_audited(spark, f"{out_dir}/raw", root).collect()
    assert {r.check_name: r.violations for r in rows if r.violations} == found
    assert len(rows) == 7 and {r.published for r in rows} == {published}
    assert {r.check_name for r in rows if r.blocking} == {"repeated_customer", "repeated_subscription", "empty_fact", "missing_month"}
    current = releases.current(spark, root)
    assert (current == earlier) != published
    assert fact_store.read_fact(spark, current.folder).where("metric_month = '2025-05-01'").count() == (0 if published else 1)
