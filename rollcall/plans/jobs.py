"""Pipeline jobs that write tables: clean fact, feature table, merged feed, forecast.

Each job writes whole datasets with overwrite (a retried or re-run job
replaces its output), checks what it wrote by reading it back, and returns a
small summary.  An intermediate that feeds several actions is checkpointed
in the cluster's shared checkpoint folder so the actions do not repeat the
upstream shuffles and a lost executor does not send the job back to the
raw scan.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import CleanParams, ModelParams
from rollcall.operators import clean as C
from rollcall.operators import feed as FD
from rollcall.operators import model as M
from rollcall.operators import panel as P
from rollcall.operators.history import enrollment_record_history
from rollcall.plans.clean_store import read_records
from rollcall.sources.sinks import checkpoint_dir, cut_lineage, write_if_passed, write_table
from rollcall.sources.tables import read_feed, read_raw, read_school_dim


@dataclass
class CleanJobResult:
    path: str
    rows_written: int
    checks: list = field(default_factory=list)
    audit: list = field(default_factory=list)


def run_clean_job(spark: SparkSession, base_dir: str, out_path: str,
                  params: CleanParams = CleanParams()) -> CleanJobResult:
    """Clean the raw fact and write it only if the six checks pass.

    Steps: read with the declared schema (missing columns fail), dedup and
    keep-latest once (checkpointed), evaluate the checks, write with
    overwrite, confirm the row count by reading back, compute the audit.
    """
    versions = cut_lineage(C.deduplicated_with_counts(read_records(spark, base_dir)))
    clean = C.clean_from_versions(versions, params)
    checks = C.quality_checks(clean, params)
    check_rows = checks.collect()
    rows = write_if_passed(clean, spark.createDataFrame(check_rows, checks.schema), out_path)
    audit = C.cleaning_audit(versions, params).collect()
    final_after = audit[-1]["rows_after"]
    if final_after != rows:
        raise RuntimeError(f"audit says {final_after} clean rows, wrote {rows}")
    return CleanJobResult(out_path, rows, check_rows, audit)


@dataclass
class FeatureJobResult:
    path: str
    rows: int
    columns: int
    first_year: int | None
    last_year: int | None
    grades: list


def run_feature_job(spark: SparkSession, clean: DataFrame, out_path: str, lag_mode: str = "row") -> FeatureJobResult:
    """Build the feature table from a clean fact, write it, and describe what was written."""
    features = P.feature_table(P.enrollment_panel(clean), lag_mode=lag_mode)
    write_table(features, out_path)
    back = spark.read.parquet(out_path)
    stats = back.agg(F.count(F.lit(1)).alias("rows"), F.min("school_year").alias("first"),
                     F.max("school_year").alias("last"),
                     F.sort_array(F.collect_set("grade")).alias("grades")).first()
    return FeatureJobResult(out_path, stats["rows"], len(back.columns), stats["first"], stats["last"],
                            list(stats["grades"]))


@dataclass
class FeedJobResult:
    merged_path: str
    rejects_path: str
    merged_rows: int
    rejected_rows: int


def run_feed_merge_job(spark: SparkSession, base_dir: str, merged_path: str, rejects_path: str) -> FeedJobResult:
    """Merge the change feed into the snapshot and write the merged table and the rejects.

    The merge is deterministic (a total order over versions), so re-running
    on the same input rewrites the same table.
    """
    raw, feed = read_raw(spark, base_dir), read_feed(spark, base_dir)
    write_table(FD.upsert_enrollment_feed(raw, feed), merged_path)
    write_table(FD.feed_rejects(feed), rejects_path)
    merged = spark.read.parquet(merged_path).count()
    rejected = spark.read.parquet(rejects_path).count()
    return FeedJobResult(merged_path, rejects_path, merged, rejected)


@dataclass
class ForecastJobResult:
    path: str
    rows: int
    metrics: dict


def run_forecast_job(spark: SparkSession, features: DataFrame, dim: DataFrame, out_path: str,
                     params: ModelParams = ModelParams()) -> ForecastJobResult:
    """Fit on years up to max - 1, report validation metrics on max, write the max + 1 forecast."""
    frame = cut_lineage(M.training_frame(features, dim))
    fitted = M.fit_model(frame, params)
    metrics = M.validation_metrics(fitted, frame).first().asDict()
    forecast = M.forecast_hold(fitted, frame)
    write_table(forecast, out_path)
    rows = spark.read.parquet(out_path).count()
    return ForecastJobResult(out_path, rows, metrics)


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh output folder for one run under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"rollcall-{label}-{uuid.uuid4().hex}")


def clean_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the gated clean job into a fresh folder and return the written table."""
    path = run_folder(spark, "clean")
    run_clean_job(spark, base_dir, path)
    return spark.read.parquet(path)


def feature_table_written(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write the feature table from the clean fact; return the written table."""
    path = run_folder(spark, "features")
    run_feature_job(spark, C.clean_enrollment(read_records(spark, base_dir)), path)
    return spark.read.parquet(path)


def merged_feed_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the feed, write merged and rejected rows; return the merged table."""
    root = run_folder(spark, "feed-merge")
    res = run_feed_merge_job(spark, base_dir, os.path.join(root, "merged"), os.path.join(root, "rejects"))
    return spark.read.parquet(res.merged_path)


def forecast_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, validate and write the next-year forecast; return the written forecast."""
    path = run_folder(spark, "forecast")
    features = P.feature_table(P.enrollment_panel(C.clean_enrollment(read_records(spark, base_dir))))
    run_forecast_job(spark, features, read_school_dim(spark, base_dir), path)
    return spark.read.parquet(path)


def run_history_job(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Write every record's versions to ``path/history`` and rejected changes to ``path/rejects``; return the history."""
    raw, feed = read_raw(spark, base_dir), read_feed(spark, base_dir)
    history = enrollment_record_history(raw, feed)
    write_table(history, f"{path}/history")
    write_table(FD.feed_rejects(feed), f"{path}/rejects")
    return spark.read.schema(history.schema).parquet(f"{path}/history")


def record_history_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every enrollment record, with the time it was valid."""
    return run_history_job(spark, base_dir, run_folder(spark, "history"))
