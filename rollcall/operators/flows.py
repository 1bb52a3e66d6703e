"""Headcounts projected by following students between schools.

A cell is a school and grade.  Of the last ten years' students of a cell, some
share was found in each cell a year later; those shares move today's students
forward, year by year, and newcomers join them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.columns import grade_ordinal, grade_with_ordinal, plain_grade
from rollcall.operators.census import BIRTH_TO_KINDERGARTEN_YEARS, KINDERGARTEN, births_latest
from rollcall.operators.schools import present_students
from rollcall.sources.sinks import cut_lineage

WINDOW_YEARS = 10
HORIZON_YEARS = 5


def _cell(school, grade):
    return F.struct(F.col(school).alias("school_key"), F.col(grade).alias("grade"))


def _moves(present: DataFrame, first: int, last: int) -> DataFrame:
    """Students by cell of the year before and cell of the year, over the years ``first`` to ``last``.

    ``origin`` is NULL for newcomers, ``cell`` for those who left.
    """
    here = present.select("student_key", "school_year", F.lit(None).cast(present.schema["cell"].dataType).alias("origin"), "cell")
    before = present.select("student_key", F.col("school_year") + 1, "cell", F.lit(None).cast(present.schema["cell"].dataType))
    return (here.union(before).filter(F.col("school_year").between(first, last))
            .groupBy("student_key", "school_year").agg(F.max("origin").alias("origin"), F.max("cell").alias("cell"))
            .groupBy("origin", "cell").agg(F.count(F.lit(1)).alias("moved")))


def _birth_factors(births: DataFrame, first: int, last: int, horizon: int) -> dict[int, float]:
    """For each projected year, births of its kindergarten children over those of the years learned from; 1 if unknown."""
    lag = BIRTH_TO_KINDERGARTEN_YEARS
    rows = births_latest(births).filter(F.col("birth_year").between(first - lag, last + horizon - lag)).select("birth_year", "births")
    known = {year + lag: n for year, n in rows.collect() if n is not None}  # one row a year
    past = [n for year, n in known.items() if year <= last]
    usual = sum(past) / len(past) if past else 0
    return {year: known[year] / usual if usual and known.get(year) else 1.0 for year in range(last + 1, last + horizon + 1)}


def flow_projection(snapshot: DataFrame, births: DataFrame, window: int = WINDOW_YEARS, horizon: int = HORIZON_YEARS) -> DataFrame:
    """Expected students per school, grade and year, for ``horizon`` years after the latest count day.

    Grades that are no grade from PE to 12 count as one, NULL.  New
    kindergarten students follow the births.  A cell with no students in the
    years learned from moves up a grade within its school.  Only projections
    above 0 have a row.
    """
    start, last = snapshot.agg(F.min("school_year"), F.max("school_year")).first()
    if last is None:
        return snapshot.select(F.col("attending_school_key").alias("school_key"), F.col("grade_level").alias("grade"),
                               "school_year", F.lit(0.0).alias("projection")).limit(0)
    first = max(last - window + 1, start + 1)
    grade = plain_grade("grade_level")
    present = (present_students(snapshot.filter(F.col("school_year") >= first - 1))
               .withColumn("grade", F.when(grade_ordinal(grade).isNotNull(), grade))
               .select("student_key", "school_year", _cell("attending_school_key", "grade").alias("cell")))
    present = cut_lineage(present)
    moves = cut_lineage(_moves(present, first, last))

    left = moves.filter("origin IS NOT NULL")
    totals = left.groupBy("origin").agg(F.sum("moved").alias("total"))
    shares = cut_lineage(left.join(totals, "origin").select(F.col("origin").alias("from"), F.col("cell").alias("to"),
                                                            (F.col("moved") / F.col("total")).alias("share")))
    arrivals = moves.filter("origin IS NULL").select("cell", (F.col("moved") / max(1, last - first + 1)).alias("students"))
    factors = _birth_factors(births, first, last, horizon)

    above = F.struct(F.col("cell.school_key").alias("school_key"), grade_with_ordinal(grade_ordinal("cell.grade") + 1).alias("grade"))
    risen = F.when(F.col("cell.grade") != "12", above)
    now = present.filter(F.col("school_year") == last).groupBy("cell").agg(F.count(F.lit(1)).cast("double").alias("students"))
    years = []
    for year in range(last + 1, last + horizon + 1):
        moved = now.join(shares, F.col("cell") == F.col("from"), "left").select(
            F.when(F.col("from").isNull(), risen).otherwise(F.col("to")).alias("cell"),
            (F.col("students") * F.coalesce("share", F.lit(1.0))).alias("students"))
        born = F.when(F.col("cell.grade") == KINDERGARTEN, factors[year]).otherwise(1.0)
        coming = arrivals.select("cell", (F.col("students") * born).alias("students"))
        now = cut_lineage(moved.filter("cell IS NOT NULL").union(coming).groupBy("cell").agg(F.sum("students").alias("students"))
                          .filter("students > 0"))
        years.append(now.select("cell.school_key", "cell.grade", F.lit(year).alias("school_year"), F.col("students").alias("projection")))
    return reduce(DataFrame.union, years)
