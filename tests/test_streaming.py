"""Streaming jobs over files that land in a folder, restarted in between."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators import quality, rollups
from tidemark.sources.readers import read_source
from tidemark.streaming import rollups as live


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize(("feed", "start", "batch"), [
    ("support_tickets", live.monthly_tickets_stream, rollups.monthly_tickets),
    ("billing_events", live.monthly_billing_stream, rollups.monthly_billing),
])
def test_rollups_go_on_after_a_restart(spark, data_root, out_dir, feed, start, batch):
    rows = read_source(spark, f"{data_root}/sf0.001", feed).where(F.xxhash64("customer_id") % 4 == 0)
    for part in range(2):
        rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == part).coalesce(1).write.mode("append").parquet(f"{out_dir}/landing")
        start(spark, f"{out_dir}/landing", f"{out_dir}/table", f"{out_dir}/checkpoint").awaitTermination()
    expected = batch(rows)
    assert _same(spark.read.parquet(f"{out_dir}/table").select(*expected.columns), expected)


def test_events_pass_once_at_their_first_arrival(spark, data_root, out_dir):
    rows = read_source(spark, f"{data_root}/sf0.001", "billing_events").where(F.xxhash64("customer_id") % 4 == 0)
    again = rows.limit(30).withColumn("received_at", F.col("received_at") + F.expr("interval 1 day")).checkpoint()
    for part in (rows.unionByName(again), again, rows.limit(40)):  # redelivered within a batch, then in later ones
        part.coalesce(1).write.mode("append").parquet(f"{out_dir}/landing")
        query = live.dedup_billing_stream(spark, f"{out_dir}/landing", f"{out_dir}/events", f"{out_dir}/checkpoint")
        query.awaitTermination()
    assert _same(spark.read.parquet(f"{out_dir}/events").drop("batch_id"), quality.billing_event_dedup(rows))


def test_the_live_deduplication_has_no_python_node(spark, out_dir):
    from tidemark.sources.schemas import BILLING_EVENTS

    spark.createDataFrame([], BILLING_EVENTS).write.parquet(f"{out_dir}/landing")
    plan = live.first_arrivals(live.read_feed(spark, f"{out_dir}/landing", BILLING_EVENTS))._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Python" not in plan and "Pandas" not in plan


def test_alert_feeds_are_read_in_small_pieces(spark, out_dir, monkeypatch):
    from tidemark.streaming import alerts

    monkeypatch.setattr(alerts, "PIECE_BYTES", 2000)
    spark.range(0, 20_000, 1, 1).write.parquet(f"{out_dir}/rows")
    session = alerts._feed_session(spark)
    assert session.read.parquet(f"{out_dir}/rows").rdd.getNumPartitions() > 10
    assert session.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
