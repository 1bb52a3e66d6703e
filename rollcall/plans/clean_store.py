"""The clean fact, stored once for each state of its input and read by every report.

Cleaning compares whole rows, so it has to read and shuffle every raw column.
A report over the stored fact scans its own few columns instead.  The store
lies in the shared checkpoint folder, where other applications find it too,
and is never overwritten: a changed input or other parameters have a folder of
their own, so a report follows its input and never sees half a table.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import CleanParams
from rollcall.operators.clean import KEY, clean_enrollment, quality_checks
from rollcall.operators.dedup import dealt_by_key
from rollcall.sources.sinks import checkpoint_dir, require_passed
from rollcall.sources.tables import path_exists, read_raw


def read_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw fact for jobs that compare the whole rows of each record."""
    return dealt_by_key(read_raw(spark, base_dir), KEY)


def stored_clean(raw: DataFrame, state: tuple, params: CleanParams = CleanParams()) -> DataFrame:
    """The clean fact of ``raw``, whose present state ``state`` names.

    If none is stored, the raw rows are cleaned and written, and the store is
    marked ready once the six quality checks pass on what was written.  Two
    applications that do so at once each write a copy; later ones read the first by name.
    """
    spark = raw.sparkSession
    version = hashlib.sha256(repr((state, params)).encode()).hexdigest()[:32]
    folder = f"{checkpoint_dir(spark).rstrip('/')}/clean-enrollment/{version}"
    ready = f"{folder}/ready"
    copy = spark.read.schema("copy string").parquet(ready).agg(F.min("copy")).first()[0] if path_exists(spark, ready) else None
    if copy is None:
        copy = uuid.uuid4().hex
        clean = clean_enrollment(raw, params)
        clean.write.parquet(f"{folder}/{copy}")
        written = spark.read.schema(clean.schema).parquet(f"{folder}/{copy}")
        require_passed(quality_checks(dealt_by_key(written, KEY), params))
        spark.range(1).select(F.lit(copy).alias("copy")).write.mode("append").parquet(ready)
    return spark.read.parquet(f"{folder}/{copy}")
