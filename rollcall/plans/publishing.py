"""The yearly run on catalog tables: clean fact, feature table and forecast, published together."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import CleanParams, ModelParams
from rollcall.operators import model as M
from rollcall.operators import panel as P
from rollcall.operators.clean import KEY, clean_enrollment, quality_checks
from rollcall.operators.dedup import dealt_by_key
from rollcall.sources.catalog import in_schema, read_catalog_table, register_tables, replace_together, stage
from rollcall.sources.sinks import cut_lineage, require_passed

CLEAN, FEATURES, FORECAST = "fact_enrollment_annualized_clean", "ml_enrollment_feature_table", "future_forecast"


def publish(spark: SparkSession, raw_table: str, school_table: str, schema: str | None = None,
            clean_params: CleanParams = CleanParams(), model_params: ModelParams = ModelParams()) -> DataFrame:
    """Build the three tables, each from the one before, and publish them in ``schema`` (default: the current one).

    Nothing is published until all three are complete.  If a quality check of
    the clean fact fails, or a later step does, the published tables stay as
    they were, and what this run staged is dropped.

    Returns ``table_name, row_count, column_count, first_year, last_year`` of
    each table, as read back from the catalog.
    """
    run = uuid.uuid4().hex[:12]
    staged: dict[str, str] = {}

    def staged_table(table: str, df: DataFrame) -> DataFrame:
        name = in_schema(schema, table)
        staged[name] = f"{name}_staged_{run}"
        return spark.table(stage(df, name, run))

    try:
        records = dealt_by_key(read_catalog_table(spark, raw_table), KEY)
        clean = staged_table(CLEAN, clean_enrollment(records, clean_params))
        require_passed(quality_checks(clean, clean_params))
        features = staged_table(FEATURES, P.feature_table(P.enrollment_panel(clean)))
        frame = cut_lineage(M.training_frame(features, read_catalog_table(spark, school_table)))
        staged_table(FORECAST, M.forecast_hold(M.fit_model(frame, model_params), frame))
        replace_together(spark, staged, run)
    except Exception:
        for name in staged.values():
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        raise
    return published(spark, schema)


def published(spark: SparkSession, schema: str | None = None) -> DataFrame:
    """Rows, columns and school years of the published tables."""
    rows = None
    for table in (CLEAN, FEATURES, FORECAST):
        df = spark.table(in_schema(schema, table))
        row = df.agg(F.count(F.lit(1)).alias("row_count"), F.min("school_year").alias("first_year"), F.max("school_year").alias("last_year"))
        row = row.select(F.lit(table).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"), "first_year", "last_year")
        rows = row if rows is None else rows.union(row)
    return rows


def publish_catalog_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register a folder's tables in a schema of their own and publish from there."""
    schema = f"enrollment_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE SCHEMA {schema}")
    register_tables(spark, base_dir, ("enrollment_raw", "school_dim"), schema)
    return publish(spark, f"{schema}.enrollment_raw", f"{schema}.school_dim", schema)
