"""Schools over time: renamed and merged schools, moves between them, and applications.

A school keeps its old key in the enrollment tables after it is renamed or
merged.  These reports bring the school history to the enrollment figures, so
that a series is neither broken by a merger nor labelled with a later name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.columns import flag, grade_ordinal, plain_grade, ratio
from rollcall.sources.sinks import cut_lineage

APPLICATION_GRADES = ("K", "9")
ADMITTED = ("OFFERED", "ACCEPTED")


def _latest(rows: DataFrame, keys, order, values) -> DataFrame:
    """Per key, the values of the row that is greatest in the order columns (NULL lowest)."""
    best = rows.groupBy(*keys).agg(F.max(F.struct(*dict.fromkeys((*order, *values)))).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


def enrollment_by_school_version(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Students per school and year, with the name and type the school had on 1 September.

    Students are counted before the history is joined, so versions that
    overlap never count one twice.
    """
    counts = (clean.filter(~F.col("is_future_school_year")).groupBy("school_key", "school_year")
              .agg(F.count_distinct("student_key").alias("students")))
    start = F.try_make_timestamp(F.col("school_year") - 1, F.lit(9), F.lit(1), F.lit(0), F.lit(0), F.lit(0),
                                 F.lit("UTC"))
    version = ("school_version_key", "school_name", "school_type")
    versions = history.select(F.col("school_key").alias("_school"), "valid_from", "valid_to", *version)
    valid = ((F.col("school_key") == F.col("_school")) & (F.col("valid_from") <= start)
             & (F.col("valid_to").isNull() | (F.col("valid_to") > start)))
    return _latest(counts.join(versions, valid, "left"), ("school_key", "school_year", "students"),
                   ("valid_from",), version)


def current_schools(history: DataFrame) -> DataFrame:
    """Map every school that has merged to the school that has its students today.

    Returns ``school_key, current_key``.  Each round doubles the number of
    mergers that a row has followed, so the rounds grow with the logarithm of
    the number of mergers.  Chains that run in a circle have no end; their
    schools are left out.
    """
    merged = _latest(history.filter(F.col("school_key").isNotNull()), ("school_key",),
                     ("valid_from", "school_version_key"), ("merged_into_key",))
    links = cut_lineage(merged.filter(F.col("merged_into_key").isNotNull())
                        .select("school_key", F.col("merged_into_key").alias("current_key")))
    reached = links
    for _ in range(links.count().bit_length()):
        further = reached.select(F.col("school_key").alias("current_key"), F.col("current_key").alias("_next"))
        reached = cut_lineage(reached.join(further, "current_key", "left")
                              .select("school_key", F.coalesce("_next", "current_key").alias("current_key")))
    return reached.join(links.select(F.col("school_key").alias("current_key")), "current_key", "left_anti") \
        .select("school_key", "current_key")


def panel_by_current_school(clean: DataFrame, history: DataFrame) -> DataFrame:
    """The enrollment panel with each school's rows moved to the school it is part of today.

    Students are counted anew, so one who was recorded at two schools that
    have merged since counts once.
    """
    rows = (clean.filter(~F.col("is_future_school_year") & grade_ordinal("entry_grade_level").isNotNull())
            .select("school_key", "school_year", F.col("entry_grade_level").alias("grade"), "student_key"))
    moved = rows.join(current_schools(history), "school_key", "left")
    return (moved.groupBy(F.coalesce("current_key", "school_key").alias("school_key"), "school_year", "grade")
            .agg(F.count_distinct("student_key").alias("enrollment"),
                 F.count_distinct(moved["school_key"]).alias("source_schools")))


def present_students(snapshot: DataFrame) -> DataFrame:
    """One count-day row per student and year, the latest; rows without a student or a year are left out."""
    return _latest(snapshot.filter(F.col("student_key").isNotNull() & F.col("school_year").isNotNull()),
                   ("student_key", "school_year"), ("snapshot_date", "snapshot_row_id"),
                   ("attending_school_key", "grade_level"))


def student_flows(snapshot: DataFrame) -> DataFrame:
    """Students by the school they left and the school they attend a year later.

    Each count-day row stands once for its own year and once, as the origin,
    for the next year; one aggregation per student and year brings the two
    together without a join.  Rows without a student or a year are no move.
    """
    present = present_students(snapshot)
    none = F.lit(None)
    here = present.select("student_key", "school_year", none.cast("long").alias("from_school_key"),
                          none.cast("string").alias("from_grade"), F.col("attending_school_key").alias("to_school_key"))
    before = present.select("student_key", F.col("school_year") + 1, "attending_school_key", "grade_level",
                            none.cast("long"))
    moves = here.union(before).groupBy("student_key", "school_year").agg(
        *[F.max(c).alias(c) for c in ("from_school_key", "from_grade", "to_school_key")])
    years = snapshot.agg(F.min("school_year").alias("_first"), F.max("school_year").alias("_last"))
    origin = ("school_year", "from_school_key", "from_grade")
    flows = (moves.join(years, (F.col("school_year") > F.col("_first")) & (F.col("school_year") <= F.col("_last")))
             .groupBy(*origin, "to_school_key").agg(F.count(F.lit(1)).alias("students")))
    share = ratio("students", F.sum("students").over(Window.partitionBy(*origin)))
    return flows.withColumn("share", F.when(F.col("from_school_key").isNotNull(), share))


def latest_applications(applications: DataFrame) -> DataFrame:
    """The latest application of each student to a school, grade (K or 9) and year."""
    graded = applications.withColumn("grade", plain_grade("grade_level")).filter(F.col("grade").isin(*APPLICATION_GRADES))
    return _latest(graded, ("school_key", "grade", "school_year", "student_key"), ("submitted_ts", "application_id"),
                   ("application_id", "choice_rank", "status"))


def application_yield(applications: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Applicants per school, entry grade and year, those admitted, and those who attend on count day.

    Only the latest of several applications of a student to the same school,
    grade and year counts.  Years without a count day have no attendance yet.
    """
    target = ("school_key", "grade", "school_year")
    latest = latest_applications(applications)
    attending = snapshot.select("student_key", "school_year", F.col("attending_school_key").alias("school_key"),
                                F.lit(True).alias("_attends")).distinct()
    counts = (latest.join(attending, ["student_key", "school_year", "school_key"], "left").groupBy(*target)
              .agg(F.count(F.lit(1)).alias("applicants"),
                   F.count_if(flag(F.col("choice_rank") == 1)).alias("first_choice"),
                   F.count_if(flag(F.upper("status").isin(*ADMITTED))).alias("admitted"),
                   F.count("_attends").alias("_attending")))
    counted = snapshot.select("school_year", F.lit(True).alias("_counted")).distinct()
    return (counts.join(counted, "school_year", "left")
            .withColumn("attending", F.when(F.col("_counted"), F.col("_attending")))
            .select(*target, "applicants", "first_choice", "admitted", "attending",
                    ratio("attending", "applicants").alias("yield_share")))
