"""Stored results that are replaced in one step and reused while their sources stay the same.

A release is a folder of finished tables.  It is written apart from all earlier ones and
becomes current by one small file that names it, so readers find the old release or the new
one, complete, wherever a job stops.  Each release records the version of the source files
it was built from.  Earlier releases stay on disk for their readers; clear them by age.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.readers import source_path
from tidemark.sources.writers import stored_table, write_table

_LOG = "number long, folder string, built_from string"


class Release(NamedTuple):
    folder: str
    built_from: str
    number: int

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/{name}")


def source_files(spark: SparkSession, source_dir: str, names: Iterable[str], fmt: str = "parquet") -> DataFrame:
    """Path, size and modification time of every file of the sources; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([source_path(source_dir, n, fmt) for n in names])
    return files.select("path", "length", "modificationTime")


def source_version(spark: SparkSession, source_dir: str, names: Iterable[str], fmt: str = "parquet") -> str:
    """A text that changes with every file of the sources that is added, removed or replaced."""
    file = F.xxhash64("path", "length", "modificationTime")
    totals = source_files(spark, source_dir, names, fmt).agg(F.count("*"), F.sum("length"), F.bit_xor(file), F.sum(file.cast("decimal(38,0)")))
    return "-".join(map(str, totals.first()))


def new_folder(root: str) -> str:
    """A folder for the tables of the next release."""
    return f"{root}/releases/{uuid.uuid4().hex}"


def current(spark: SparkSession, root: str) -> Release | None:
    """The latest release below ``root``, or None before the first."""
    log = stored_table(spark, f"{root}/current")
    latest = log.orderBy(F.desc("number"), "folder").first() if log is not None else None
    return latest and Release(latest["folder"], latest["built_from"], latest["number"])


def make_current(spark: SparkSession, root: str, folder: str, built_from: str = "") -> Release:
    """Let the finished tables in ``folder`` replace the current release."""
    before = current(spark, root)
    release = Release(folder, built_from, before.number + 1 if before else 1)
    spark.createDataFrame([(release.number, folder, built_from)], _LOG).coalesce(1).write.mode("append").parquet(f"{root}/current")
    return release


def replace_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the new content of the single table kept at ``root``; return it as stored."""
    folder = new_folder(root)
    write_table(df, f"{folder}/rows", partition_by)
    make_current(df.sparkSession, root, folder)
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows").select(*df.columns)


def read_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The table last stored with :func:`replace_table`, or None."""
    release = current(spark, root)
    return release and release.table(spark, "rows")
