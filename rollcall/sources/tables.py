"""Readers for the warehouse tables.

Tables are parquet datasets named ``<base>/<table>.parquet``.  They are read
with their declared schema so that only the projected columns are scanned and
filters reach the parquet reader as pushed predicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.schemas import TABLE_SCHEMAS


class MissingColumnsError(ValueError):
    """A frame lacks columns an operator needs."""


def require_columns(df: DataFrame, columns) -> DataFrame:
    """Fail fast when ``df`` lacks any of ``columns``; return ``df`` unchanged."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise MissingColumnsError(f"missing required columns: {missing}")
    return df


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str, as_folder: bool = False) -> bool:
    """Whether a path (or a folder of that name) exists, in any storage that Hadoop's file systems reach."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    storage = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return storage.exists(found) and (not as_folder or storage.getFileStatus(found).isDirectory())


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared schema.

    The file schema is checked against the declared one first: a named column
    missing from the files is an error, not a silent column of NULLs.
    """
    path = table_path(base_dir, name)
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    require_columns(spark.read.parquet(path), schema.fieldNames())
    return spark.read.schema(schema).parquet(path)


def table_version(spark: SparkSession, base_dir: str, name: str) -> tuple:
    """What tells one state of a table from another: its files with their sizes and times."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(base_dir, name))
             .select(F.xxhash64("path", "modificationTime", "length").alias("state")))
    return tuple(files.agg(F.count("state"), F.bit_xor("state")).first())


def read_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "enrollment_raw")


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "enrollment_feed")


def read_twentieth_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "twentieth_day")


def read_school_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "school_dim")


def read_city_births(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "city_births")
