"""Typed readers for the raw source tables.

Each source lives in ``<folder>/<name>.parquet`` (or ``.csv``).  Readers check that
every requested input exists before any is used, bind columns by name and reject a
file whose columns differ in name or type from the declared schema.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.sources.schemas import SOURCE_SCHEMAS
from tidemark.sources.writers import CSV_OPTIONS, CSV_READ_OPTIONS

#: Larger CSV files are read in pieces by many tasks, unless a value in them may hold a line break.
LARGE_CSV_BYTES = 128 << 20
#: A quoted field that ends on the line it starts on.
_QUOTED_FIELD = r'(?:^|,)"[^"]*+(?:""[^"]*+)*+"(?=,|\r?\z)'


class SourceError(ValueError):
    """A source file is missing or does not have its declared shape."""


def source_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def _every_line_is_a_record(spark: SparkSession, path: str) -> bool:
    """Whether the CSV file at ``path`` can be split at any line.

    Not if a line has a quote outside its quoted fields, as that may open a value which goes on
    below, holds nothing but blanks, or has another line end than the others.
    """
    line = F.col("value")
    open_quote = F.regexp_replace(line, _QUOTED_FIELD, "").contains('"')
    returned = line.endswith("\r")
    found = spark.read.text(path, lineSep="\n").agg(
        F.bool_or(open_quote | line.rlike(r"\r(?!\z)|^[\x00-\x20]+\z")).alias("odd"),
        (F.bool_or(returned) != F.bool_and(returned)).alias("mixed"),
    ).first()
    return not (found.odd or found.mixed)


def read_csv(spark: SparkSession, path: str, name: str, broken: str | None = None) -> DataFrame:
    """A CSV source with its declared types, bound by the names in its header.

    A record with a field too few or too many, or with a value of another type, is an error,
    unless ``broken`` names a column to take its text.
    """
    reader = spark.read.options(**CSV_OPTIONS, **CSV_READ_OPTIONS)
    types = {f.name: f.dataType for f in SOURCE_SCHEMAS[name]}
    in_file = [StructField(c, types.get(c, StringType())) for c in reader.csv(path).columns]
    if broken:
        reader = reader.options(mode="PERMISSIVE", columnNameOfCorruptRecord=broken)
        in_file.append(StructField(broken, StringType()))
    reader = reader.schema(StructType(in_file))
    files = spark.read.format("binaryFile").load(path).select("path", "length").collect()
    by_line = [f.path for f in files if f.length > LARGE_CSV_BYTES and _every_line_is_a_record(spark, f.path)]
    if not by_line:
        return reader.csv(path)
    whole = [f.path for f in files if f.path not in by_line]
    pieces = reader.csv(by_line, multiLine=False)
    return pieces.unionByName(reader.csv(whole, multiLine=True)) if whole else pieces


def _open(spark: SparkSession, path: str, name: str, fmt: str) -> DataFrame:
    try:
        if fmt == "csv":
            return read_csv(spark, path, name)
        return spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        raise SourceError(f"cannot read source {name!r} at {path}: {exc}") from exc


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check columns by name and type; return them in declared order."""
    declared = SOURCE_SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in declared.fields}
    if set(found) != set(wanted):
        raise SourceError(
            f"source {name!r} has columns {sorted(found)}, expected {sorted(wanted)}"
        )
    wrong = [c for c, t in wanted.items() if found[c] != t]
    if wrong:
        detail = ", ".join(f"{c}: {found[c].simpleString()} != {wanted[c].simpleString()}" for c in wrong)
        raise SourceError(f"source {name!r} has mistyped columns: {detail}")
    return df.select(*declared.fieldNames())


def read_sources(
    spark: SparkSession, folder: str, names: Iterable[str], fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Open every named source, failing before any is returned if one is absent or mis-shaped.

    Opening is cheap (file listing and footer reads); no data is scanned.
    """
    names = list(names)
    unknown = [n for n in names if n not in SOURCE_SCHEMAS]
    if unknown:
        raise SourceError(f"unknown sources: {unknown}")
    # Opening infers each file's schema from its footer; the files are independent, so
    # they are opened concurrently.
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(names)))) as pool:
        opened = dict(zip(names, pool.map(lambda n: _open(spark, source_path(folder, n, fmt), n, fmt), names)))
    return {n: conform(df, n) for n, df in opened.items()}


def read_source(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    return read_sources(spark, folder, [name], fmt)[name]
