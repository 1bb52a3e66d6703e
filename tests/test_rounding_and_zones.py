"""Shares round half up, bins start at their edge, and dates don't follow the session's time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rollcall.functions.columns import pct
from rollcall.operators.analysis import equal_width_histogram
from rollcall.operators.clean import clean_enrollment
from rollcall.plans import cleaning, profiling
from rollcall.sources.tables import read_raw


def test_exact_half_rounds_up(spark):
    assert spark.range(1).select(pct(F.lit(29), F.lit(800))).first()[0] == 3.63


def test_value_on_an_edge_is_in_the_bin_that_starts_there(spark):
    values = spark.createDataFrame([(1,), (24,), (47,)], "v int")
    rows = equal_width_histogram(values, "v", 30).where("rows > 0").collect()
    assert [r["bin"] for r in rows] == [1, 16, 30]


def durations(spark, base_dir):
    """Days of enrollment, cleaned anew in the session's time zone."""
    return clean_enrollment(read_raw(spark, base_dir)).groupBy("enrollment_duration_days").count()


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Chicago"])
def test_dates_are_the_same_in_every_zone(spark, small_dir, zone):
    reports = (profiling.sentinel_counts, profiling.invalid_date_ranges, cleaning.entry_months, cleaning.annual_window_topk,
               durations)
    expected = [sorted(map(str, r(spark, small_dir).collect())) for r in reports]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert [sorted(map(str, r(spark, small_dir).collect())) for r in reports] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
