"""Cut long jobs into steps whose results lie in the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tables of a few numbers a row are sent to every executor up to this many rows (under 100 MB).
MOST_SENT_ROWS = 1_000_000

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder of the session; a temporary one only where none is set."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-checkpoints-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return the written table.

    Later steps read the files, so a lost executor costs only its running tasks.  The
    shuffle files behind the write are released as soon as it ends.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/tidemark-steps/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def sent_if_small(staged: DataFrame) -> DataFrame:
    """A staged table of narrow rows for a join: sent to every executor if it is small, else left to a shuffle."""
    return F.broadcast(staged) if staged.count() <= MOST_SENT_ROWS else staged
