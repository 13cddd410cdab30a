"""Live churn-risk alerts from the billing, usage and ticket streams.

The three feeds are read as streams and unioned into one stream of tagged rows.
Each micro-batch is folded into the incrementally maintained fact (see
:mod:`tidemark.plans.incremental`), with the batch id as its version, so a replayed
batch changes nothing twice.  The alert list after each batch is stored as its own
snapshot; the batch's raised, withdrawn and rescored alerts are the difference of
that snapshot and the previous one, so they too come out the same on a replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.incremental import apply_delta
from tidemark.sources.schemas import BILLING_EVENTS, DAILY_PRODUCT_USAGE, SUPPORT_TICKETS
from tidemark.sources.writers import stored_table
from tidemark.streaming.rollups import read_feed

FEEDS = {
    "billing_events": BILLING_EVENTS,
    "daily_product_usage": DAILY_PRODUCT_USAGE,
    "support_tickets": SUPPORT_TICKETS,
}
#: Kept in memory, rows take about ten times their space in the feed files, so tasks read smaller pieces of them.
PIECE_BYTES = 16 << 20
ALERT_COLUMNS = ["customer_id", "metric_month", "risk_score"]
ALERT_SCHEMA = "customer_id string, metric_month date, risk_score int"


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream with a struct column per feed (null for the other feeds' rows)."""
    parts = []
    for name in FEEDS:
        cols = []
        for other, schema in FEEDS.items():
            if other == name:
                cols.append(F.struct(*[F.col(c) for c in schema.fieldNames()]).alias(other))
            else:
                cols.append(F.lit(None).cast(schema).alias(other))
        parts.append(streams[name].select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _snapshot(spark: SparkSession, base: str, before_batch: int | None = None) -> DataFrame:
    """The alerts after the latest finished batch (or the latest one before ``before_batch``).

    Finished batches are recorded apart from the alerts: one that withdraws the last alert
    stores no rows.
    """
    batches = stored_table(spark, f"{base}/alert_batches")
    if batches is None:
        return spark.createDataFrame([], ALERT_SCHEMA)
    if before_batch is not None:
        batches = batches.where(F.col("batch_id") < before_batch)
    latest = batches.agg(F.max("batch_id")).first()[0]
    if latest is None:
        return spark.createDataFrame([], ALERT_SCHEMA)
    snaps = spark.read.schema(f"{ALERT_SCHEMA}, batch_id long").parquet(f"{base}/alerts")
    return snaps.where(F.col("batch_id") == latest).select(*ALERT_COLUMNS)


def process_batch(batch: DataFrame, batch_id: int, base: str, customers: DataFrame, subscriptions: DataFrame) -> None:
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        new_rows = {name: batch.where(F.col(name).isNotNull()).select(f"{name}.*") for name in FEEDS}
        affected = apply_delta(spark, f"{base}/fact", new_rows, batch_id, customers, subscriptions)
        previous = _snapshot(spark, base, before_batch=batch_id)
        fact = stored_table(spark, f"{base}/fact/customer_monthly_metrics")
        now_high = fact.join(affected, "customer_id", "left_semi").where(F.col("risk_band") == "high").select(*ALERT_COLUMNS)
        current = previous.join(affected, "customer_id", "left_anti").unionByName(now_high)
        current.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(f"{base}/alerts")
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(f"{base}/alert_batches")
        snapshot = _snapshot(spark, base)
        was = previous.join(affected, "customer_id", "left_semi")
        now = snapshot.join(affected, "customer_id", "left_semi")
        keys = ["customer_id", "metric_month"]
        events = (
            now.join(was, keys, "left_anti").withColumn("change", F.lit("raised"))
            .unionByName(was.join(now, keys, "left_anti").withColumn("change", F.lit("withdrawn")))
            .unionByName(now.join(was, keys, "left_semi").join(was, ALERT_COLUMNS, "left_anti").withColumn("change", F.lit("rescored")))
        )
        events.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(f"{base}/alert_events")
    finally:
        batch.unpersist()


def _feed_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` whose tasks read the feeds in pieces of PIECE_BYTES."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", str(PIECE_BYTES))
    return session


def risk_alert_stream(
    spark: SparkSession,
    landing_dirs: dict[str, str],
    customers: DataFrame,
    subscriptions: DataFrame,
    base: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the alert stream over the three landing folders; state lives below ``base``."""
    session = _feed_session(spark)
    streams = {name: read_feed(session, landing_dirs[name], schema) for name, schema in FEEDS.items()}
    writer = (
        tagged_union(streams)
        .writeStream.option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, base, customers, subscriptions))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_alerts(spark: SparkSession, base: str) -> DataFrame:
    return _snapshot(spark, base)
