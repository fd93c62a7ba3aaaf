"""Readers for Parquet, CSV, seeds and catalog tables, plus file-system helpers.

Readers only declare scans; Spark reads on the executors when an action runs,
so filters and projections applied later still reach the scan.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("quarry")


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one named Parquet table of a data folder."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_parquet(spark: SparkSession, paths: str | Sequence[str],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Scan a Parquet file, folder, glob or list of them, optionally some columns."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.parquet(*paths)
    return df.select(*columns) if columns else df


def read_csv_typed(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                   **options) -> DataFrame:
    """Headered CSV (plain or gzip, file or folder) with declared types.

    The header must name the schema's columns in their order; a file with other or
    swapped columns fails instead of being read into the wrong ones.
    """
    reader = spark.read.schema(schema).option("header", True).option("enforceSchema", False)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with inferred types (one extra pass over the file)."""
    return spark.read.csv(path, header=True, inferSchema=True)


# Stands for an unquoted empty field while a CSV is read, so that a quoted one stays text.
_NO_VALUE = "\x00"


def read_csv_raw(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Land every field of a comma-separated export as text, exactly as it was exported.

    Each file starts with a header row, which names the columns in their order or the read
    fails.  Quoted fields may hold line breaks, commas and doubled quotes; a backslash is
    an ordinary character.  A quoted empty field is empty text, an unquoted one is NULL.  A
    record with too few or too many fields fails the read.

    As a record may span lines, a file is read by one task: a large export should come as
    many files.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_csv_typed(spark, path, schema, multiLine=True, quote='"', escape='"', nullValue=_NO_VALUE,
                          emptyValue="", mode="FAILFAST", maxColumns=max(len(columns) + 1, 512))


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A lookup or seed CSV read with its declared schema; fields may hold line breaks and quotes."""
    text = read_csv_raw(spark, path, schema.names)
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_catalog_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Scan a named source or upstream model from the catalog."""
    return spark.table(f"{database}.{name}" if database else name)


def copy_table(spark: SparkSession, source_format: str, destination: str,
               options: dict | None = None, path: str | None = None) -> DataFrame:
    """Copy any Spark source unchanged into a Parquet table and return the copy."""
    reader = spark.read.format(source_format)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load(path) if path else reader.load()
    df.write.mode("overwrite").parquet(destination)
    return spark.read.parquet(destination)


def sql_query(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Expose frames under names and run SQL over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


# -- file system --------------------------------------------------------------

def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing file (not a folder)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Child paths of a folder (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().toString()) for s in fs.listStatus(p)]


def file_states(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time (ms) of a file, or of all files below a folder."""
    fs, p = _fs_path(spark, path)
    found, out = fs.listFiles(p, True), []
    while found.hasNext():
        status = found.next()
        out.append((str(status.getPath().toString()), int(status.getLen()), int(status.getModificationTime())))
    return sorted(out)


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a path recursively; only for paths the caller created."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def rename_path(spark: SparkSession, source: str, target: str) -> bool:
    """Move a file or folder, creating the target's parent folder."""
    fs, src = _fs_path(spark, source)
    _, dst = _fs_path(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(src, dst))
