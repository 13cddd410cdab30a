"""Continuously maintained customer-month rollups and live de-duplication.

Each feed is read as a stream (files landing in a folder, in arrival order).  The
rollups are the same operators as the batch jobs, applied to the streaming
DataFrame: Spark keeps their partial aggregates in the checkpointed state store,
with no watermark, so a late row updates its month however late it arrives.  In
update mode each micro-batch emits the customer-months it changed, and
:func:`upsert_months` merges them into the stored table, replacing only the
touched month partitions.  Replaying a batch after a restart re-emits the same rows
and the merge is idempotent, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.operators import rollups
from tidemark.operators.quality import BILLING_CONTENT
from tidemark.sources.schemas import BILLING_EVENTS, DAILY_PRODUCT_USAGE, SUPPORT_TICKETS
from tidemark.sources.writers import write_table

KEY = ["customer_id", "metric_month"]


def read_feed(spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A feed as a stream of the Parquet files landing in ``landing_dir``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def upsert_months(updates: DataFrame, table_path: str, key: list[str] = KEY, month: str = "metric_month") -> None:
    """Merge updated rows into a table partitioned by ``month``, replacing rows by ``key``.

    Only the month partitions the updates touch are read and rewritten.  The merged
    rows are checkpointed first, so the write never reads the files it replaces.
    """
    spark = updates.sparkSession
    columns = updates.columns
    existing = _stored(spark, table_path)
    if existing is None:
        write_table(updates, table_path, partition_by=[month])
        return
    touched = updates.select(month).distinct()
    kept = (
        existing.join(touched, month, "left_semi")
        .join(updates.select(*key), key, "left_anti")
        .select(*columns)
    )
    merged = kept.unionByName(updates).checkpoint()
    write_table(merged, table_path, partition_by=[month], replace_partitions_only=True)


def maintain(
    stream: DataFrame,
    rollup: Callable[[DataFrame], DataFrame],
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a streaming rollup that keeps ``table_path`` equal to the rollup of all rows read."""
    aggregated = rollup(stream)
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda batch, _id: upsert_months(batch, table_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_usage_stream(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_path: str, **kw) -> StreamingQuery:
    return maintain(read_feed(spark, landing_dir, DAILY_PRODUCT_USAGE), rollups.monthly_usage, table_path, checkpoint_path, **kw)


def monthly_billing_stream(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_path: str, **kw) -> StreamingQuery:
    return maintain(read_feed(spark, landing_dir, BILLING_EVENTS), rollups.monthly_billing, table_path, checkpoint_path, **kw)


def monthly_tickets_stream(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_path: str, **kw) -> StreamingQuery:
    return maintain(read_feed(spark, landing_dir, SUPPORT_TICKETS), rollups.monthly_tickets, table_path, checkpoint_path, **kw)


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Each billing event once, with its earliest arrival in the first micro-batch that carries it.

    The state keeps an event's first micro-batch, by the batch's own time, which a replay
    repeats.  In update mode a redelivered event comes out again, but of an earlier batch.
    """
    dated = stream.withColumn("batch", F.current_timestamp())
    seen = dated.groupBy(*BILLING_CONTENT).agg(F.min(F.struct("batch", "received_at")).alias("first"))
    return seen.where(F.col("first.batch") == F.current_timestamp()).withColumn("received_at", F.col("first.received_at")).select(*BILLING_EVENTS.fieldNames())


def dedup_billing_stream(spark: SparkSession, landing_dir: str, output_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Pass each billing event on once, at its first arrival; seen events live in checkpointed state.

    Each micro-batch's new events are written to their own ``batch_id`` partition
    (replaced on replay), so a restart never emits an event twice.
    """
    stream = read_feed(spark, landing_dir, BILLING_EVENTS)
    firsts = first_arrivals(stream)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(output_path)

    writer = firsts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
