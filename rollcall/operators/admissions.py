"""Placing applicants by their choices and a lottery, within the seats of last year.

Each school has a bar: the greatest lottery number that still gets in.  All
bars start open.  In every round each student takes the most wanted school
whose bar they pass, and a school with more takers than seats lowers its bar to
the last taker that fits.  Bars only fall, so this ends, and it ends in the
stable placement that is best for every student, as if students had applied one
after another and schools had held the best so far.

Rounds pass on the bars alone, one row a school; the choices are stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.columns import flag, plain_grade
from rollcall.operators.schools import latest_applications
from rollcall.sources.sinks import cut_lineage

MARKET = ("school_year", "grade")
SCHOOL = (*MARKET, "school_key")
STUDENT = (*MARKET, "student_key")
PARTS = 32  # into which the takers of a school are split before they are ranked


def lottery_number():
    """The same for a student, school and year in every run; lower is better."""
    return F.sha2(F.concat_ws("-", "student_key", "school_key", "school_year"), 256)


def seats(snapshot: DataFrame) -> DataFrame:
    """Places per school, grade and year: the students counted there the year before."""
    return (snapshot.select((F.col("school_year") + 1).alias("school_year"), plain_grade("grade_level").alias("grade"),
                            F.col("attending_school_key").alias("school_key"), "student_key")
            .groupBy(*SCHOOL).agg(F.count_distinct("student_key").alias("seats")))


def _favourites(choices: DataFrame, bars: DataFrame) -> DataFrame:
    """Each student's most wanted school among those whose bar they pass."""
    open_to = choices.join(bars, list(SCHOOL), "left").filter(F.col("bar").isNull() | (F.col("lottery") <= F.col("bar")))
    best = open_to.groupBy(*STUDENT).agg(F.min(F.struct("wish", "school_key", "choice_rank", "lottery", "seats")).alias("_best"))
    return best.select(*STUDENT, "_best.*")


def _lowered_bars(takers: DataFrame) -> DataFrame:
    """New bars of the schools with more takers than seats.

    Takers are ranked in parts first; whoever is beyond the seats in a part is
    beyond them in the school, so a school that all want isn't sorted whole.
    """
    part = F.pmod(F.xxhash64("student_key"), F.lit(PARTS))
    in_part = F.row_number().over(Window.partitionBy(*SCHOOL, "_part").orderBy("lottery"))
    in_school = F.row_number().over(Window.partitionBy(*SCHOOL).orderBy("lottery"))
    crowded = takers.groupBy(*SCHOOL).agg(F.count(F.lit(1)).alias("_takers"), F.first("seats").alias("_seats")).filter("_takers > _seats")
    return (takers.join(crowded.select(*SCHOOL), list(SCHOOL), "left_semi")
            .withColumn("_part", part).withColumn("_rank", in_part).filter("_rank <= seats")
            .withColumn("_rank", in_school).filter("_rank = seats").select(*SCHOOL, F.col("lottery").alias("bar")))


def admissions_match(applications: DataFrame, snapshot: DataFrame) -> DataFrame:
    """One row per applicant, grade and year, with ``school_key`` and ``choice_rank`` of their place.

    Both are NULL for students without a place.  Withdrawn applications don't
    count, and a student with no others has no row.  Schools are wanted by
    ``choice_rank``, NULL last, then by the smaller ``application_id``.
    """
    latest = latest_applications(applications).filter(~flag(F.upper("status") == "WITHDRAWN"))
    wish = F.struct(F.col("choice_rank").isNull().alias("unranked"), F.col("choice_rank").alias("rank"), "application_id")
    applied = cut_lineage(latest.select(*STUDENT, "school_key", "choice_rank", wish.alias("wish"), lottery_number().alias("lottery")))
    choices = cut_lineage(applied.join(seats(snapshot), list(SCHOOL)))
    bars = choices.select(*SCHOOL, F.col("lottery").alias("bar")).limit(0)
    while True:
        takers = cut_lineage(_favourites(choices, bars))
        lowered = cut_lineage(_lowered_bars(takers))
        if lowered.isEmpty():
            break
        bars = cut_lineage(bars.union(lowered).groupBy(*SCHOOL).agg(F.min("bar").alias("bar")))
    return (applied.select(*STUDENT).distinct().join(takers.select(*STUDENT, "school_key", "choice_rank"), list(STUDENT), "left")
            .select(*STUDENT, "school_key", "choice_rank"))
