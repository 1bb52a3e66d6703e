"""Jobs that bring published results up to date with the change feed, and say what it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.parallel import in_parallel
from rollcall.operators import analysis as A
from rollcall.operators import feed as FD
from rollcall.operators import refresh as R
from rollcall.operators.panel import feature_table
from rollcall.plans import forecasting
from rollcall.plans.clean_store import stored_clean
from rollcall.plans.cleaning import clean_fact
from rollcall.plans.jobs import run_folder
from rollcall.sources.sinks import cut_lineage, write_table
from rollcall.sources.tables import read_feed, read_raw, table_version

REPORTS = (A.yearly_summary, A.grade_distribution, A.grade_transition_topk, A.grade_year_matrix, A.school_size_topk,
           A.school_size_buckets, A.active_schools_by_year, A.entry_months, A.days_histogram, A.annual_window_topk,
           A.entry_code_share, A.exit_code_share, A.entry_code_by_year, A.current_breakdown, A.current_by_year,
           A.student_mobility, A.overview, A.enrollment_trend, A.latest_year_size)


def run_feature_refresh(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Write the feature table as the feed leaves it to ``path/features``; return its rows that changed.

    The changed rows are in ``path/changes`` too, and feed rows that can't be applied in ``path/rejects``.
    """
    raw, feed = read_raw(spark, base_dir), read_feed(spark, base_dir)
    panel = forecasting.enrollment_panel(spark, base_dir)
    cells = cut_lineage(R.changed_cells(raw, feed, clean_fact(spark, base_dir)))
    features, changes = R.refreshed_features(feature_table(panel), R.refreshed_panel(panel, cells), cells)
    write_table(features, f"{path}/features")
    write_table(changes, f"{path}/changes")
    write_table(FD.feed_rejects(feed), f"{path}/rejects")
    return spark.read.schema(changes.schema).parquet(f"{path}/changes")


def refresh_features_from_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the feature table that the change feed adds, removes or changes."""
    return run_feature_refresh(spark, base_dir, run_folder(spark, "feature-refresh"))


def run_report_refresh(spark: SparkSession, base_dir: str, path: str, reports=REPORTS) -> DataFrame:
    """Write every analysis report as the feed leaves it to ``path/<report>``; return how many rows that changed.

    The clean fact before the feed and the one after it are each cleaned once
    for a state of their input, checked and stored, and all reports read them.
    """
    before = clean_fact(spark, base_dir)
    states = [table_version(spark, base_dir, t) for t in ("enrollment_raw", "enrollment_feed")]
    after = stored_clean(FD.upsert_enrollment_feed(read_raw(spark, base_dir), read_feed(spark, base_dir)), tuple(states))

    def refresh(report) -> tuple:
        old, new, where = report(before), report(after), f"{path}/{report.__name__}"
        write_table(new, where)
        new, old = spark.read.schema(new.schema).parquet(where), cut_lineage(old)
        return report.__name__, old.count(), new.count(), R.matching(new, old, "left_anti").count()

    return spark.createDataFrame(in_parallel(spark, [lambda r=r: refresh(r) for r in reports]),
                                 "report string, rows_before long, rows_after long, rows_changed long")


def refresh_reports_from_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which analysis reports the change feed altered, and by how many rows."""
    return run_report_refresh(spark, base_dir, run_folder(spark, "report-refresh"))
