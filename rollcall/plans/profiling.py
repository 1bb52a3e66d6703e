"""Reports over the raw fact and its cleaning stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import clean as C
from rollcall.operators import quality as Q
from rollcall.operators.analysis import ml_aggregate
from rollcall.plans.clean_store import read_records
from rollcall.sources.tables import read_raw


def key_multiplicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many raw rows each enrollment key has, as a distribution."""
    return Q.key_multiplicity(read_raw(spark, base_dir))


def full_row_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surplus exact-copy rows of the raw fact."""
    return Q.full_row_duplicates(read_records(spark, base_dir))


def near_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys with several differing versions after exact copies are removed."""
    return Q.near_duplicate_keys(read_records(spark, base_dir))


def delete_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of rows per soft-delete status after deduplication."""
    return Q.value_share(C.deduplicated(read_records(spark, base_dir)), "sys_delete_status")


def school_year_cast_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """What converting the double school year to int does to live, deduplicated rows."""
    return Q.school_year_cast_check(C.live_rows(C.deduplicated(read_records(spark, base_dir))))


def sentinel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows carrying the year-9999 sentinel per exit-date column, before nulling."""
    return Q.sentinel_counts(C.live_rows(C.deduplicated(read_records(spark, base_dir))))


def invalid_date_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose entry date lies after their exit date."""
    return Q.invalid_date_ranges(C.before_range_rule(read_records(spark, base_dir)))


def date_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of date-order problems before the range rule."""
    return Q.date_order_summary(C.before_range_rule(read_records(spark, base_dir)))


def sparse_fill_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill rate of the two free-text reason columns dropped by cleaning."""
    kept = C.drop_invalid_ranges(C.before_range_rule(read_records(spark, base_dir)))
    return Q.fill_rates(kept)


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, NULLs, fill rate and distinct values of every raw column."""
    return Q.column_profile(read_raw(spark, base_dir))


def sparse_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw columns filled below 50 %."""
    return Q.sparse_columns(read_raw(spark, base_dir))


def pk_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary-key uniqueness of the raw fact."""
    return Q.pk_check(read_raw(spark, base_dir))


def pk_offenders_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw keys with the most rows."""
    return Q.pk_offenders_topk(read_raw(spark, base_dir))


def meta_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct counts of load-metadata columns."""
    return Q.meta_cardinality(read_raw(spark, base_dir))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roll-up data-quality report of the raw fact."""
    return Q.quality_report(read_raw(spark, base_dir))


def ml_aggregate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modelling aggregate per school, grade and year from live primary raw rows."""
    return ml_aggregate(read_raw(spark, base_dir))
