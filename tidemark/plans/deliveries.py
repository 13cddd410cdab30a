"""Load CSV deliveries into typed tables, and set broken records aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import releases
from tidemark.sources.readers import conform, read_csv, source_path
from tidemark.sources.schemas import CORE_SOURCES
from tidemark.sources.writers import write_table

OUTCOMES = ("loaded", "too_few_fields", "too_many_fields", "bad_value")
BROKEN = "broken_records"
_BROKEN_SCHEMA = "source_name string, outcome string, record string"


def broken_outcome(record: Column, fields: int) -> Column:
    """Why a record was not loaded, from its text; separators within quotes don't count."""
    found = F.regexp_count(F.regexp_replace(record, '"(?:[^"]|"")*"', ""), F.lit(",")) + 1
    return F.when(found < fields, "too_few_fields").when(found > fields, "too_many_fields").otherwise("bad_value")


def load(spark: SparkSession, delivery_dir: str, root: str) -> DataFrame:
    """Load the five sources from ``<name>.csv`` in ``delivery_dir``; count the records by source and outcome.

    The release below ``root`` (see :func:`loaded_folder`) then holds ``<name>.parquet`` tables for
    all other jobs, and the broken records with their text.  A delivery that is already loaded
    is not read again.
    """
    version = releases.source_version(spark, delivery_dir, CORE_SOURCES, "csv")
    release = releases.current(spark, root)
    if release is None or release.built_from != version:
        folder = releases.new_folder(root)
        for name in CORE_SOURCES:
            read = read_csv(spark, source_path(delivery_dir, name, "csv"), name, broken="_record")
            conform(read.drop("_record"), name)
            write_table(read, f"{folder}/parsed/{name}")
            parsed = spark.read.schema(read.schema).parquet(f"{folder}/parsed/{name}")
            write_table(conform(parsed.where("_record is null").drop("_record"), name), source_path(folder, name))
            broken = parsed.where("_record is not null").select(
                F.lit(name).alias("source_name"), broken_outcome(F.col("_record"), len(read.columns) - 1).alias("outcome"), F.col("_record").alias("record"))
            broken.write.mode("append").parquet(f"{folder}/{BROKEN}")
        release = releases.make_current(spark, root, folder, version)
    counts = {(r.source_name, r.outcome): r["count"] for r in broken_records(spark, root).groupBy("source_name", "outcome").count().collect()}
    counts |= {(name, "loaded"): release.table(spark, f"{name}.parquet").count() for name in CORE_SOURCES}
    rows = [(name, outcome, counts.get((name, outcome), 0)) for name in CORE_SOURCES for outcome in OUTCOMES]
    return spark.createDataFrame(rows, "source_name string, outcome string, record_count long")


def loaded_folder(spark: SparkSession, root: str) -> str:
    """The folder of the tables last loaded, to use as the source folder of other jobs."""
    release = releases.current(spark, root)
    if release is None:
        raise LookupError(f"no delivery has been loaded at {root}")
    return release.folder


def broken_records(spark: SparkSession, root: str) -> DataFrame:
    """The records set aside, each with its source, the reason and its original text."""
    return spark.read.schema(_BROKEN_SCHEMA).parquet(f"{loaded_folder(spark, root)}/{BROKEN}")
