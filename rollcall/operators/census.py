"""Count-day snapshot, zoning and birth-based reports.

The official count-day snapshot (``twentieth_day``) may contain exact copies
of rows; every measure here is a distinct count of students, so copies never
change a result and no separate dedup pass is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.config import PRIMARY_TYPE
from rollcall.functions.columns import pct
from rollcall.operators.dedup import latest_by

KINDERGARTEN = "K"
BIRTH_TO_KINDERGARTEN_YEARS = 6


def zoned_share(snapshot: DataFrame) -> DataFrame:
    """Per attending school and year: students, those zoned to it, those with unknown zone."""
    s = F.col("student_key")
    out = snapshot.groupBy("attending_school_key", "school_year").agg(
        F.count_distinct(s).alias("students"),
        F.count_distinct(F.when(F.col("zoned_school_key") == F.col("attending_school_key"), s)).alias("zoned_here"),
        F.count_distinct(F.when(F.col("zoned_school_key").isNull(), s)).alias("zoned_unknown"),
    )
    return out.withColumn("zoned_pct", pct("zoned_here", "students"))


def zoned_outflow(snapshot: DataFrame) -> DataFrame:
    """Per neighborhood school and year: zoned residents and those attending elsewhere."""
    s = F.col("student_key")
    out = (snapshot.filter(F.col("zoned_school_key").isNotNull())
           .groupBy("zoned_school_key", "school_year").agg(
               F.count_distinct(s).alias("residents"),
               F.count_distinct(F.when(F.col("attending_school_key") != F.col("zoned_school_key"), s))
               .alias("attending_elsewhere")))
    return out.withColumn("retention_pct", pct(F.col("residents") - F.col("attending_elsewhere"), "residents"))


def headcount_reconciliation(snapshot: DataFrame, clean: DataFrame, first_year: int = 2008,
                             last_year: int = 2026) -> DataFrame:
    """Official count-day students vs. live primary non-zero-day students of the clean fact."""
    official = (snapshot.filter(F.col("school_year").between(first_year, last_year))
                .groupBy(F.col("attending_school_key").alias("school_key"), "school_year")
                .agg(F.count_distinct("student_key").alias("official")))
    fact = (clean.filter((F.col("enrollment_type") == PRIMARY_TYPE) & ~F.col("is_zero_day_enrollment")
                         & F.col("school_key").isNotNull() & F.col("school_year").between(first_year, last_year))
            .groupBy("school_key", "school_year")
            .agg(F.count_distinct(F.col("student_key")).alias("fact")))
    out = official.join(fact, ["school_key", "school_year"], "full")
    return out.select("school_key", "school_year",
                      F.coalesce("official", F.lit(0)).cast("long").alias("official"),
                      F.coalesce("fact", F.lit(0)).cast("long").alias("fact")) \
        .withColumn("difference", F.col("fact") - F.col("official"))


def births_latest(births: DataFrame) -> DataFrame:
    """Latest revision per birth year (ties: latest publication)."""
    latest = latest_by(births.select("birth_year", "revision", "published_ts", "births", "status_note"),
                       "birth_year", ["revision", "published_ts"])
    return latest.select("birth_year", "births", "revision", "status_note",
                         F.coalesce(F.col("status_note") == "final", F.lit(False)).alias("is_final"))


def kindergarten_birth_ratio(snapshot: DataFrame, births: DataFrame) -> DataFrame:
    """Kindergarten count-day students per city birth six years earlier."""
    k = (snapshot.filter(F.col("grade_level") == KINDERGARTEN).groupBy("school_year")
         .agg(F.count_distinct("student_key").alias("k_students"))
         .withColumn("birth_year", F.col("school_year") - BIRTH_TO_KINDERGARTEN_YEARS))
    b = births_latest(births).select("birth_year", "births")
    out = k.join(b, "birth_year", "left")
    return out.select("school_year", "k_students", "birth_year", "births",
                      F.try_divide(F.col("k_students").cast("double"), F.col("births")).alias("ratio"))


def entry_grade_forecast(snapshot: DataFrame, births: DataFrame) -> DataFrame:
    """Next year's citywide kindergarten count from births six years earlier.

    A least-squares line k_students ~ births is fitted over the years with a
    birth count (one aggregation: covariance and variance), and applied to the
    births of the forecast year's cohort; the estimate is floored at 0, and NULL without such births.  With a
    single fitted year the line degenerates to that year's ratio.
    """
    hist = kindergarten_birth_ratio(snapshot, births).filter(F.col("births").isNotNull())
    fit = hist.agg(
        F.max("school_year").alias("last_year"),
        F.covar_pop("births", "k_students").alias("cov"),
        F.var_pop("births").alias("var"),
        F.avg("births").alias("mb"), F.avg("k_students").alias("mk"),
        F.avg("ratio").alias("mean_ratio"),
    )
    slope = F.when(F.col("var") > 0, F.col("cov") / F.col("var"))
    b = births_latest(births).select(F.col("birth_year").alias("_by"), F.col("births"))
    target = fit.withColumn("school_year", (F.col("last_year") + 1).cast("int")) \
        .withColumn("_by", F.col("school_year") - BIRTH_TO_KINDERGARTEN_YEARS)
    out = target.join(b, "_by", "left")
    line = F.col("mk") + slope * (F.col("births") - F.col("mb"))
    pred = F.coalesce(line, F.col("births") * F.col("mean_ratio"))
    return out.select("school_year", "births", F.when(pred.isNotNull(), F.greatest(pred, F.lit(0.0))).alias("prediction"))


def school_name_collisions(dim: DataFrame) -> DataFrame:
    """Names held by two or more school keys once trimmed and lower-cased."""
    norm = F.lower(F.regexp_replace(F.col("school_name"), r"^\s+|\s+$", ""))
    return (dim.groupBy(norm.alias("name_norm"))
            .agg(F.count_distinct("school_key").alias("schools"), F.min("school_key").alias("min_key"),
                 F.max("school_key").alias("max_key"))
            .filter(F.col("schools") > 1))


def students_by_school_attribute(clean: DataFrame, dim: DataFrame, attribute: str) -> DataFrame:
    """Distinct students and schools, and records, per value of a school attribute and school year.

    Non-future rows of the clean fact.  Schools missing from the dimension,
    or with a NULL attribute, form the NULL group.  The
    distinct counts shuffle on (value, year, student) and (value, year,
    school) after map-side combine, so an attribute value holding most rows
    is still spread over many tasks.
    """
    rows = clean.filter(~F.col("is_future_school_year")).select("school_key", "school_year", "student_key")
    joined = rows.join(dim.select("school_key", attribute), "school_key", "left")
    return joined.groupBy(attribute, "school_year").agg(
        F.count_distinct("student_key").alias("students"),
        F.count_distinct("school_key").alias("schools"),
        F.count(F.lit(1)).alias("records"),
    )
