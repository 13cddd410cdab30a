"""Publishing result tables.

Published tables go to a folder of their own each time (see :mod:`tidemark.plans.releases`).
Incremental refreshes replace only the partitions they recompute (dynamic overwrite).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

#: CSV in which every value survives: quotes are doubled, padding, line breaks and microseconds
#: stay, null is an empty field and empty text a quoted one.
CSV_OPTIONS = {
    "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
#: An empty field reads as ``nullValue``, which no text holds, and a quoted empty one as ``emptyValue``.
CSV_READ_OPTIONS = {"multiLine": True, "mode": "FAILFAST", "nullValue": "\x00null\x00", "emptyValue": ""}

#: A CSV file with line breaks in its values is read by one task, so exports come in files of so many records at most.
CSV_RECORDS_PER_FILE = 500_000


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    replace_partitions_only: bool = False,
) -> int:
    """Write ``df`` to ``path`` and return the number of rows now stored there.

    The count is read back from the written files; for Parquet it comes from the file
    footers, so it scans no data.
    """
    if partition_by:
        # Cluster rows by the partition columns so each task writes few files; adaptive
        # execution sizes the tasks, splitting a large partition value over several.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if replace_partitions_only else "static"
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path).count()


def write_all(tables: dict[str, DataFrame], folder: str) -> dict[str, int]:
    """Write independent tables below ``folder`` as concurrent Spark jobs; return their row counts.

    Each write is its own job submitted from a driver thread, so small writes share
    the cluster instead of queueing behind each other.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(tables)))) as pool:
        futures = {name: pool.submit(write_table, df, f"{folder}/{name}") for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def write_text(lines: DataFrame, path: str) -> None:
    """Write a one-column frame of text lines as a single ordered text file."""
    lines.coalesce(1).write.mode("overwrite").text(path)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header row, replacing ``path``; returns the table read back from it."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=CSV_RECORDS_PER_FILE).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**CSV_OPTIONS, **CSV_READ_OPTIONS).csv(path)


def stored_table(spark, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table stored at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException:
        return None
