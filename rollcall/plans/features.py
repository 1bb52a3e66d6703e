"""The enrollment panel and the forecasting feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import panel as P
from rollcall.plans.cleaning import clean_fact


def enrollment_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct students per school, grade and school year."""
    return P.enrollment_panel(clean_fact(spark, base_dir))


def lag_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous one and two panel rows of the same school and grade."""
    return P.lag_row(enrollment_panel(spark, base_dir))


def lag_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same school and grade exactly one and two years earlier."""
    return P.lag_calendar(enrollment_panel(spark, base_dir))


def lag3_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three previous panel rows of the same school and grade."""
    return P.lag3_features(enrollment_panel(spark, base_dir))


def feeder_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feeder grade (grade - 1) last year at the same school."""
    return P.feeder_feature(enrollment_panel(spark, base_dir))


def school_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """School total enrollment in the same and the prior year."""
    return P.school_total(enrollment_panel(spark, base_dir))


def anomaly_year_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel rows marked when their year is a listed anomaly year."""
    return P.anomaly_year_panel(enrollment_panel(spark, base_dir))


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forecasting feature table (row-mode lags)."""
    return P.feature_table(enrollment_panel(spark, base_dir))


def feeder_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows whose feeder value disagrees with the panel."""
    panel = enrollment_panel(spark, base_dir)
    return P.feeder_violations(P.feature_table(panel), panel)


def feature_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill rate of each feature column."""
    return P.feature_fill(feature_table(spark, base_dir))
