"""Reports on renamed and merged schools, moves between schools, and applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import schools as SC
from rollcall.operators.admissions import admissions_match as matched
from rollcall.operators.flows import flow_projection as projected
from rollcall.plans.cleaning import clean_fact
from rollcall.sources.tables import read_city_births, read_table, read_twentieth_day


def enrollment_by_school_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students per school and year under the name and type of that year."""
    return SC.enrollment_by_school_version(clean_fact(spark, base_dir), read_table(spark, base_dir, "school_history"))


def panel_by_current_school(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enrollment panel restated to today's schools."""
    return SC.panel_by_current_school(clean_fact(spark, base_dir), read_table(spark, base_dir, "school_history"))


def student_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves of students between schools from one count day to the next."""
    return SC.student_flows(read_twentieth_day(spark, base_dir))


def application_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many applicants are admitted and then attend."""
    return SC.application_yield(read_table(spark, base_dir, "applications"), read_twentieth_day(spark, base_dir))


def admissions_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every applicant's place, by choices and lottery, within last year's seats."""
    return matched(read_table(spark, base_dir, "applications"), read_twentieth_day(spark, base_dir))


def flow_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five years of headcounts, following students between schools."""
    return projected(read_twentieth_day(spark, base_dir), read_city_births(spark, base_dir))
