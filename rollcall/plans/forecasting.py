"""Forecast reports: training frame, model validation, forecasts and baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import ModelParams
from rollcall.operators import cohort as CO
from rollcall.operators import model as M
from rollcall.operators import panel as P
from rollcall.plans import features
from rollcall.plans.jobs import run_folder
from rollcall.sources.sinks import cut_lineage, write_table
from rollcall.sources.tables import read_school_dim, table_version

_FITTED: dict = {}
_SHARED: dict = {}


def _inputs(spark: SparkSession, base_dir: str) -> tuple:
    return base_dir, *(table_version(spark, base_dir, t) for t in ("enrollment_raw", "school_dim"))


def _shared(spark: SparkSession, base_dir: str, name: str, build) -> DataFrame:
    """An intermediate several reports read, checkpointed once for each state of the tables.

    The panel and the training frame are aggregates (schools x grades x
    years), small next to the raw fact; materialising them in the shared
    checkpoint folder means each report starts from them instead of
    re-deduplicating the raw fact, and a lost executor does not send the
    work back to the raw scan.  The key holds the tables' files and their
    times, so reports follow when a table is rewritten.
    """
    key = (spark.sparkContext.applicationId, _inputs(spark, base_dir), name)
    if key not in _SHARED:
        _SHARED[key] = cut_lineage(build(spark, base_dir))
    return _SHARED[key]


def enrollment_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enrollment panel, checkpointed for the forecast reports."""
    return _shared(spark, base_dir, "panel", features.enrollment_panel)


def _training_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = enrollment_panel(spark, base_dir)
    return M.training_frame(P.feature_table(panel), read_school_dim(spark, base_dir))


def training_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dim-matched feature rows ready for fitting."""
    return _shared(spark, base_dir, "training_frame", _training_frame)


def fitted_model(spark: SparkSession, base_dir: str, params: ModelParams = ModelParams()) -> M.FittedModel:
    """The enrollment model for a dataset, fitted once for each state of the tables and reused by every report."""
    key = (spark.sparkContext.applicationId, _inputs(spark, base_dir), params)
    if key not in _FITTED:
        _FITTED[key] = M.fit_model(training_frame(spark, base_dir), params)
    return _FITTED[key]


def time_split_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years and rows of the train, validate and forecast splits."""
    return M.time_split_counts(training_frame(spark, base_dir))


def latest_per_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest feature row per school and grade, marking stale groups."""
    return M.latest_per_group(training_frame(spark, base_dir))


def enrollment_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-year forecast per school and grade (history held), written and read back.

    The model's errors on the held-out year are written beside it.
    """
    path = run_folder(spark, "forecast")
    forecast = M.forecast_hold(fitted_model(spark, base_dir), training_frame(spark, base_dir))
    write_table(validation_metrics(spark, base_dir), f"{path}/validation_metrics")
    write_table(forecast, f"{path}/forecast")
    return spark.read.schema(forecast.schema).parquet(f"{path}/forecast")


def validation_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE, MAE and R2 of the model on the held-out latest year."""
    return M.validation_metrics(fitted_model(spark, base_dir), training_frame(spark, base_dir))


def validation_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual vs predicted for the first 50 validation rows by school and grade."""
    return M.validation_sample(fitted_model(spark, base_dir), training_frame(spark, base_dir))


def forecast_advance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-year forecast with history rolled forward."""
    return M.forecast_advance(fitted_model(spark, base_dir), training_frame(spark, base_dir),
                              enrollment_panel(spark, base_dir))


def metrics_by_size_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation errors per school size band."""
    return M.metrics_by_size_band(fitted_model(spark, base_dir), training_frame(spark, base_dir))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative importance of each model input."""
    return M.feature_importance(fitted_model(spark, base_dir), spark)


def last_year_baseline_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of the 'same as last year' forecast on the validation year."""
    rows = M.validation_rows(training_frame(spark, base_dir))
    return M.error_metrics(rows.withColumn("prediction", F.col("same_grade_last_year")))


def cohort_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort survival rate per school, grade and year."""
    return CO.cohort_rates(enrollment_panel(spark, base_dir))


def cohort_window_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best averaging window of past rates per school and grade."""
    return CO.cohort_window_selection(cohort_rates(spark, base_dir))


def cohort_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-year cohort-survival projection."""
    return CO.cohort_projection(enrollment_panel(spark, base_dir))


def cohort_projection_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-year chained cohort-survival projection."""
    return CO.cohort_projection_horizon(enrollment_panel(spark, base_dir))


def cohort_validation_predictions(frame: DataFrame, panel: DataFrame) -> DataFrame:
    """Validation rows with the cohort forecast: feeder x mean of the chosen window of earlier rates (else 0)."""
    rates = CO.cohort_rates(panel)
    mx = M.max_year(frame)
    rate = CO.chosen_rate(CO.cohort_window_selection(rates), CO.latest_rate_means(rates, before_year=mx))
    rows = M.validation_rows(frame).join(rate, ["school_key", "grade"], "left")
    return rows.withColumn("prediction", F.coalesce(F.col("feeder_grade_last_year") * F.col("mean_rate"),
                                                    F.lit(0.0)))


def method_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model, last-year and cohort forecasts scored on the same held-out year."""
    frame = training_frame(spark, base_dir)
    rows = M.validation_rows(frame)
    gbt = M.score(fitted_model(spark, base_dir), rows)
    last = rows.withColumn("prediction", F.col("same_grade_last_year").cast("double"))
    coh = cohort_validation_predictions(frame, enrollment_panel(spark, base_dir))
    out = None
    for name, scored in (("gbt", gbt), ("last_year", last), ("cohort", coh)):
        m = M.error_metrics(scored).select(F.lit(name).alias("method"), "rows", "rmse", "mae")
        out = m if out is None else out.unionByName(m)
    return out


def unmatched_school_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows whose school key has no row in the school dimension."""
    feats = features.feature_table(spark, base_dir)
    dim = read_school_dim(spark, base_dir).select("school_key")
    lost = feats.join(dim, "school_key", "left_anti")
    return lost.groupBy("school_key").agg(F.count(F.lit(1)).alias("feature_rows"),
                                          F.min("school_year").alias("first_year"),
                                          F.max("school_year").alias("last_year"))


def features_with_school(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature table with school name, type and community area (NULL when unmatched)."""
    feats = features.feature_table(spark, base_dir).drop("grade_numeric")
    dim = read_school_dim(spark, base_dir).select("school_key", "school_name", "school_type", "community_area")
    return feats.join(dim, "school_key", "left")
