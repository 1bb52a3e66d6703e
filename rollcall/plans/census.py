"""Count-day, zoning, birth and school-dimension reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import census as CE
from rollcall.plans.cleaning import clean_fact
from rollcall.sources.tables import read_city_births, read_school_dim, read_twentieth_day


def zoned_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each school's count-day students zoned to it."""
    return CE.zoned_share(read_twentieth_day(spark, base_dir))


def zoned_outflow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zoned students of each neighborhood school attending elsewhere."""
    return CE.zoned_outflow(read_twentieth_day(spark, base_dir))


def headcount_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count-day students vs clean-fact students per school and year."""
    return CE.headcount_reconciliation(read_twentieth_day(spark, base_dir), clean_fact(spark, base_dir))


def births_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest published birth count per year."""
    return CE.births_latest(read_city_births(spark, base_dir))


def kindergarten_birth_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kindergarten students per birth six years earlier."""
    return CE.kindergarten_birth_ratio(read_twentieth_day(spark, base_dir), read_city_births(spark, base_dir))


def entry_grade_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next year's citywide kindergarten count from births."""
    return CE.entry_grade_forecast(read_twentieth_day(spark, base_dir), read_city_births(spark, base_dir))


def school_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """School names shared by several keys after trimming and lower-casing."""
    return CE.school_name_collisions(read_school_dim(spark, base_dir))


def school_type_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct students, schools and records per school type and school year."""
    return CE.students_by_school_attribute(clean_fact(spark, base_dir), read_school_dim(spark, base_dir),
                                           "school_type")


def community_area_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct students, schools and records per community area and school year."""
    return CE.students_by_school_attribute(clean_fact(spark, base_dir), read_school_dim(spark, base_dir),
                                           "community_area")
