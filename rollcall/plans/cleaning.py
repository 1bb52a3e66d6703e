"""The clean fact and the reports computed over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.config import CleanParams
from rollcall.operators import analysis as A
from rollcall.operators import clean as C
from rollcall.operators import quality as Q
from rollcall.plans.clean_store import read_records, stored_clean
from rollcall.sources.tables import table_version


def clean_fact(spark: SparkSession, base_dir: str, params: CleanParams = CleanParams()) -> DataFrame:
    """The clean enrollment fact, cleaned and stored when a report first needs this state of the raw table."""
    return stored_clean(read_records(spark, base_dir), table_version(spark, base_dir, "enrollment_raw"), params)


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows removed by each cleaning step."""
    return C.cleaning_audit(C.deduplicated_with_counts(read_records(spark, base_dir)))


def clean_quality_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six checks that gate the write of the clean fact."""
    return C.quality_checks(C.clean_enrollment(read_records(spark, base_dir)))


def _over_clean(op):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return op(clean_fact(spark, base_dir))
    run.__name__ = op.__name__
    run.__doc__ = op.__doc__ or f"{op.__name__} over the clean fact."
    return run


yearly_summary = _over_clean(A.yearly_summary)
period_summary = _over_clean(A.period_summary)
records_per_student_by_year = _over_clean(A.records_per_student_by_year)
grade_distribution = _over_clean(A.grade_distribution)
grade_transition_topk = _over_clean(A.grade_transition_topk)
grade_year_matrix = _over_clean(A.grade_year_matrix)
school_size_topk = _over_clean(A.school_size_topk)
school_size_buckets = _over_clean(A.school_size_buckets)
active_schools_by_year = _over_clean(A.active_schools_by_year)
entry_months = _over_clean(A.entry_months)
days_histogram = _over_clean(A.days_histogram)
annual_window_topk = _over_clean(A.annual_window_topk)
entry_code_share = _over_clean(A.entry_code_share)
exit_code_share = _over_clean(A.exit_code_share)
entry_code_by_year = _over_clean(A.entry_code_by_year)
current_breakdown = _over_clean(A.current_breakdown)
current_by_year = _over_clean(A.current_by_year)
student_mobility = _over_clean(A.student_mobility)
grade_retention = _over_clean(A.grade_retention)
overview = _over_clean(A.overview)
enrollment_trend = _over_clean(A.enrollment_trend)
latest_year_size = _over_clean(A.latest_year_size)
clean_view_counts = _over_clean(A.clean_view_counts)
headcount_dedup = _over_clean(A.headcount_dedup)
approx_students_by_school_year = _over_clean(A.approx_students_by_school_year)
approx_median_days_by_year = _over_clean(A.approx_median_days_by_year)
flag_distribution = _over_clean(Q.flag_distribution)
duration_stats = _over_clean(Q.duration_stats)
measure_check = _over_clean(Q.measure_check)
future_periods = _over_clean(Q.future_periods)
zero_day_by_year = _over_clean(Q.zero_day_by_year)
yoy_flags = _over_clean(Q.yoy_flags)
category_check = _over_clean(Q.category_check)
composite_key_check = _over_clean(Q.composite_key_check)
