"""Descriptive analysis of the clean enrollment fact.

Each function takes the clean fact (or any frame with its columns) and
returns a small aggregate.  Shares of a total are computed with an empty
window over the already-aggregated rows, so the total never costs a second
pass over the fact.  Distinct counts use Spark's partial aggregation, which
pre-combines (group, value) pairs map-side: a very large school only ships its
partial counts through the shuffle, never all of its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.config import (
    CURRENT_YES, DAYS_HISTOGRAM_BINS, LATEST_SIZE_BINS, PRIMARY_TYPE, SIZE_BAND_EDGES, SIZE_BAND_LABELS,
    TRANSFER_RATIO_LIMIT, CONTINUING_CODE, ENTRY_GRADES, CURRENT_YEAR, YOY_ANOMALOUS_PCT, YOY_NOTABLE_PCT,
    ZERO_DAY_WARN_PCT,
)
from rollcall.functions.columns import count_where, flag, grade_class, grade_ordinal, grade_with_ordinal, pct, ratio, size_band, utc



def distinct_nonnull(c):
    return F.count_distinct(F.col(c))


def share_of_total(counts: DataFrame, count_col: str, out: str = "pct", places: int = 2) -> DataFrame:
    """Add ``out`` = count / sum(count) * 100 over an aggregated frame."""
    whole = Window.partitionBy()  # the whole (small, aggregated) result as one frame
    return counts.withColumn(out, pct(F.col(count_col), F.sum(count_col).over(whole), places))


def yearly_summary(clean: DataFrame, limit: float = TRANSFER_RATIO_LIMIT) -> DataFrame:
    out = clean.groupBy("school_year").agg(
        F.count(F.lit(1)).alias("records"),
        distinct_nonnull("student_key").alias("students"),
        distinct_nonnull("school_key").alias("schools"),
        F.avg("enrollment_days").alias("avg_days"),
    )
    rps = ratio("records", "students", 3)
    return out.withColumns({"records_per_student": rps, "transfer_flag": rps > limit})


def period_summary(clean: DataFrame) -> DataFrame:
    return clean.groupBy("school_year").agg(
        F.count(F.lit(1)).alias("records"), distinct_nonnull("student_key").alias("students"))


def records_per_student_by_year(clean: DataFrame) -> DataFrame:
    return period_summary(clean).withColumn("ratio", ratio("records", "students", 3))


def grade_distribution(clean: DataFrame) -> DataFrame:
    out = clean.groupBy("entry_grade_level").agg(
        F.count(F.lit(1)).alias("records"), distinct_nonnull("student_key").alias("students"))
    return out.select(
        "entry_grade_level",
        grade_ordinal("entry_grade_level").alias("grade_ord"),
        grade_class("entry_grade_level").alias("grade_class"),
        "records", "students",
    ).orderBy(F.asc_nulls_last("grade_ord"), F.asc_nulls_last("entry_grade_level"))


def top_k(counts: DataFrame, k: int, order) -> DataFrame:
    """First ``k`` rows by ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a bounded top-k (each task keeps k rows),
    so only k rows per partition reach the final merge.
    """
    top = counts.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def grade_transition_topk(clean: DataFrame, k: int = 20) -> DataFrame:
    counts = clean.groupBy("entry_grade_level", "exit_grade_level").agg(F.count(F.lit(1)).alias("rows"))
    out = top_k(counts, k, [F.desc("rows"), F.asc_nulls_first("entry_grade_level"),
                            F.asc_nulls_first("exit_grade_level")])
    return out.select("rank", "entry_grade_level", "exit_grade_level", "rows")


def grade_year_matrix(clean: DataFrame, last_n: int | None = None) -> DataFrame:
    """Dense grade x year grid of distinct students (0 where a cell is empty).

    One aggregation of the clean fact by (grade label, year) feeds all three
    parts: the cells (ordered grades, known years), the grade axis (ordered
    grades) and the year axis (every year, any grade).  The axes are small:
    the year axis is a sorted set, one entry per school year, computed as a
    scalar subquery and exploded onto the ordered grades.
    """
    groups = (clean.groupBy("entry_grade_level", "school_year")
              .agg(distinct_nonnull("student_key").alias("students"))
              .withColumn("grade_ord", grade_ordinal("entry_grade_level")))
    ordered = groups.filter(F.col("grade_ord").isNotNull())
    cells = ordered.filter(F.col("school_year").isNotNull())
    years = F.sort_array(F.collect_set("school_year"), asc=False)
    if last_n is not None:
        years = F.slice(years, 1, last_n)
    year_axis = groups.agg(years.alias("years")).select("years").scalar()
    grades = ordered.select("entry_grade_level", "grade_ord").distinct()
    grid = grades.select("entry_grade_level", "grade_ord", F.explode(year_axis).alias("school_year"))
    out = grid.join(cells.select("entry_grade_level", "grade_ord", "school_year", "students"),
                    ["entry_grade_level", "grade_ord", "school_year"], "left")
    return out.select("entry_grade_level", "grade_ord", "school_year",
                      F.coalesce("students", F.lit(0)).cast("long").alias("students"))


def school_size(clean: DataFrame) -> DataFrame:
    return clean.groupBy("school_key").agg(
        distinct_nonnull("student_key").alias("students"),
        F.count(F.lit(1)).alias("records"),
        distinct_nonnull("school_year").alias("years_active"),
        distinct_nonnull("entry_grade_level").alias("grades_served"),
    )


def school_size_topk(clean: DataFrame, k: int = 15) -> DataFrame:
    out = top_k(school_size(clean), k, [F.desc("students"), F.desc("records"), F.asc_nulls_first("school_key")])
    return out.select("rank", "school_key", "students", "records", "years_active", "grades_served")


def school_size_buckets(clean: DataFrame) -> DataFrame:
    sizes = (clean.filter(F.col("school_key").isNotNull())
             .groupBy("school_key").agg(distinct_nonnull("student_key").alias("students")))
    banded = sizes.withColumn("size_bucket", size_band("students")).filter(F.col("size_bucket").isNotNull())
    return banded.groupBy("size_bucket").agg(
        F.count(F.lit(1)).alias("schools"),
        F.avg("students").alias("avg_students"),
        F.sum("students").cast("long").alias("total_students"),
    )


def active_schools_by_year(clean: DataFrame) -> DataFrame:
    return clean.groupBy("school_year").agg(distinct_nonnull("school_key").alias("schools"))


def entry_months(clean: DataFrame) -> DataFrame:
    d = utc("source_enrollment_entry_date")
    return (clean.groupBy(F.year(d).alias("entry_year"), F.month(d).alias("entry_month"))
            .agg(F.count(F.lit(1)).alias("enrollments")))


def equal_width_histogram(values: DataFrame, value_col: str, bins: int, count_name: str = "rows",
                          extra=()) -> DataFrame:
    """Equal-width histogram with every bin present.

    Range = min..max of the values; bin i covers [lo + (i-1)w, lo + iw), the
    last bin also holds max.  All values equal -> everything in bin 1.

    The bounds (and any ``extra`` (name, aggregate) pairs, returned on every
    row) are one scalar subquery, attached once as a column so the values are
    aggregated for it a single time.  Rows are counted per bin with map-side
    combine, the at most ``bins`` counts are folded into one map, and the
    bins 1..bins are generated from that single row, so empty bins appear
    without a join and no value is sorted or collected.
    """
    v = F.col(value_col).cast("double")
    bounds = values.agg(F.struct(F.min(v).alias("lo"), F.max(v).alias("hi"),
                                 *[agg.alias(name) for name, agg in extra])).scalar()
    lo, hi = F.col("_b.lo"), F.col("_b.hi")
    width = (hi - lo) / bins
    x = F.col("_v")
    idx = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.floor((x - lo) * bins / (hi - lo)).cast("int") + 1, F.lit(bins)))
    per_bin = (values.select(v.alias("_v"), bounds.alias("_b")).filter(x.isNotNull())
               .groupBy("_b", idx.alias("bin")).agg(F.count(F.lit(1)).alias("_n")))
    one = per_bin.groupBy("_b").agg(F.map_from_entries(F.collect_list(F.struct("bin", "_n"))).alias("_m"))
    grid = one.select("_b", "_m", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.select("bin",
                       (lo + (F.col("bin") - 1) * width).alias("bin_low"),
                       (lo + F.col("bin") * width).alias("bin_high"),
                       F.coalesce(F.col("_m")[F.col("bin")], F.lit(0)).cast("long").alias(count_name),
                       *[F.col(f"_b.{name}").alias(name) for name, _ in extra])


def days_histogram(clean: DataFrame, bins: int = DAYS_HISTOGRAM_BINS) -> DataFrame:
    positive = clean.filter(F.col("enrollment_days") > 0).select("enrollment_days")
    return equal_width_histogram(positive, "enrollment_days", bins, "rows")


def annual_window_topk(clean: DataFrame, k: int = 15) -> DataFrame:
    counts = clean.groupBy(
        F.date_format(utc("enrollment_annualized_start_date"), "yyyy-MM-dd").alias("start_date"),
        F.date_format(utc("enrollment_annualized_exit_date"), "yyyy-MM-dd").alias("end_date"),
    ).agg(F.count(F.lit(1)).alias("record_count"))
    out = top_k(counts, k, [F.desc("record_count"), F.asc_nulls_first("start_date"), F.asc_nulls_first("end_date")])
    return out.select("rank", "start_date", "end_date", "record_count")


def code_share(clean: DataFrame, code: str, description: str) -> DataFrame:
    counts = clean.groupBy(code, description).agg(F.count(F.lit(1)).alias("rows"))
    return share_of_total(counts, "rows")


def entry_code_share(clean: DataFrame) -> DataFrame:
    return code_share(clean, "entry_code", "entry_code_description")


def exit_code_share(clean: DataFrame) -> DataFrame:
    return code_share(clean, "exit_code", "exit_code_description")


def entry_code_by_year(clean: DataFrame) -> DataFrame:
    return clean.groupBy("school_year", "entry_code").agg(F.count(F.lit(1)).alias("rows"))


def current_breakdown(clean: DataFrame) -> DataFrame:
    counts = clean.groupBy("current_enrollment_indicator").agg(
        F.count(F.lit(1)).alias("records"), distinct_nonnull("student_key").alias("students"))
    return share_of_total(counts, "records")


def current_by_year(clean: DataFrame) -> DataFrame:
    return (clean.filter(F.col("current_enrollment_indicator") == CURRENT_YES)
            .groupBy("school_year")
            .agg(distinct_nonnull("student_key").alias("students"), distinct_nonnull("school_key").alias("schools")))


def mobile_pairs(df: DataFrame) -> DataFrame:
    """(student_key, school_year) pairs seen at more than one distinct school."""
    return (df.groupBy("student_key", "school_year")
            .agg(distinct_nonnull("school_key").alias("n_schools"))
            .filter(F.col("n_schools") > 1))


def student_mobility(clean: DataFrame) -> DataFrame:
    return mobile_pairs(clean).groupBy("school_year").agg(
        F.count(F.lit(1)).alias("mobile_students"), F.max("n_schools").cast("long").alias("max_schools"))


def ml_aggregate(raw: DataFrame, enrollment_type: str | None = PRIMARY_TYPE,
                 max_year: int = CURRENT_YEAR) -> DataFrame:
    """Modelling aggregate per school, grade and year straight from live raw rows.

    Reads live rows of the raw fact (optionally one enrollment type, years up
    to ``max_year``), as the profiling stage does, without deduplication.
    """
    rows = raw.filter((F.col("sys_delete_status") == 0) & (F.col("school_year") <= max_year))
    if enrollment_type is not None:
        rows = rows.filter(F.col("enrollment_type") == enrollment_type)
    code = F.col("entry_code")
    out = rows.groupBy("school_key", F.col("entry_grade_level").alias("grade"), "school_year").agg(
        distinct_nonnull("student_key").alias("enrollment_count"),
        F.count(F.lit(1)).alias("record_count"),
        F.avg("enrollment_days").alias("avg_enrollment_days"),
        count_where(code == CONTINUING_CODE).alias("continuing_students"),
        count_where(code.isNotNull() & (code != CONTINUING_CODE)).alias("new_entry_students"),
        count_where(F.col("current_enrollment_indicator") == CURRENT_YES).alias("currently_enrolled"),
    )
    return out.withColumn("is_entry_grade", F.when(flag(F.col("grade").isin(*ENTRY_GRADES)), 1).otherwise(0))


def overview(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count(F.lit(1)).alias("records"),
        distinct_nonnull("student_key").alias("students"),
        distinct_nonnull("school_key").alias("schools"),
        distinct_nonnull("school_year").alias("years"),
        F.min("school_year").alias("min_year"),
        F.max("school_year").alias("max_year"),
    )


def enrollment_trend(clean: DataFrame) -> DataFrame:
    return (clean.filter(~F.col("is_future_school_year")).groupBy("school_year")
            .agg(distinct_nonnull("student_key").alias("students"), distinct_nonnull("school_key").alias("schools")))


def latest_year_size(clean: DataFrame, bins: int = LATEST_SIZE_BINS) -> DataFrame:
    """Size distribution of schools in the latest non-future year.

    The latest year is a scalar subquery used once, in the filter; the
    summary statistics ride along with the histogram bounds, so the sizes
    are aggregated once for both.
    """
    current = clean.filter(~F.col("is_future_school_year"))
    year = current.agg(F.max("school_year")).scalar()
    sizes = (current.filter(F.col("school_year") == year)
             .groupBy("school_key", "school_year").agg(distinct_nonnull("student_key").alias("students")))
    stats = [
        ("school_year", F.max("school_year").cast("int")),
        ("mean_students", F.avg("students")),
        ("median_students", F.median("students").cast("double")),
        ("min_students", F.min("students")),
        ("max_students", F.max("students")),
    ]
    return equal_width_histogram(sizes, "students", bins, "schools", extra=stats)


def clean_view_counts(clean: DataFrame) -> DataFrame:
    """Rows and students of the four downstream subsets, in one aggregation."""
    fut = F.col("is_future_school_year")
    views = [
        ("training", ~fut),
        ("actual_headcount", ~fut & ~F.col("is_zero_day_enrollment")),
        ("entry_grade", F.col("is_entry_grade")),
        ("current", F.col("is_currently_enrolled")),
    ]
    aggs = []
    for name, cond in views:
        aggs += [count_where(cond).alias(f"{name}_rows"),
                 F.count_distinct(F.when(cond, F.col("student_key"))).alias(f"{name}_students")]
    t = clean.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(n).alias("view"), F.col(f"{n}_rows").alias("rows"),
                             F.col(f"{n}_students").alias("students")) for n, _ in views])
    return t.select(F.inline(arr))


def headcount_dedup(clean: DataFrame) -> DataFrame:
    """One record per (student, school, year): primary first, then current, latest entry, greatest key.

    Written as a max over a struct of the preference keys, so it is a hash
    aggregation with map-side combine rather than a sort of every group.
    """
    keys = ["student_key", "school_key", "school_year"]
    pref = F.struct(
        flag(F.col("enrollment_type") == PRIMARY_TYPE).alias("p"),
        F.col("is_currently_enrolled").alias("c"),
        F.col("source_enrollment_entry_date").alias("e"),
        F.col("enrollment_annualized_key").alias("k"),
        F.col("enrollment_type").alias("t"),
    )
    out = clean.groupBy(*keys).agg(F.max(pref).alias("_w"))
    return out.select(*keys, F.col("_w.k").alias("enrollment_annualized_key"),
                      F.col("_w.t").alias("enrollment_type"), F.col("_w.c").alias("is_currently_enrolled"),
                      F.col("_w.e").alias("source_enrollment_entry_date"))


def approx_students_by_school_year(clean: DataFrame, precision: int = 14) -> DataFrame:
    """Distinct students per school and year by a HyperLogLog sketch of 2^precision cells.

    Small counts and the records are exact.
    """
    return clean.groupBy("school_key", "school_year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("student_key", F.lit(precision))).alias("approx_students"),
        F.count(F.lit(1)).alias("records"))


def approx_median_days_by_year(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median of enrollment days per year (a value present in the group)."""
    return (clean.filter(F.col("enrollment_days").isNotNull()).groupBy("school_year")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("enrollment_days", 0.5, accuracy).cast("int").alias("approx_median")))


def grade_retention(clean: DataFrame) -> DataFrame:
    """Students of each school year and grade by their grade the next year.

    A student's grade in a year is the highest ordered grade among their
    non-future records of that year.  Per year and grade: students, those
    with a graded record the next year, and of those the retained (same
    grade), promoted (higher) and demoted (lower), with the retained share.

    One aggregation to (student, year) rows, bounded by the school years a
    student spans, then a range window per student looks up the next year:
    no self-join, and no student's history grows with the table.
    """
    graded = (clean.filter(~F.col("is_future_school_year"))
              .select("student_key", "school_year", grade_ordinal("entry_grade_level").alias("_ord"))
              .filter(F.col("_ord").isNotNull() & F.col("student_key").isNotNull()
                      & F.col("school_year").isNotNull()))
    per_year = graded.groupBy("student_key", "school_year").agg(F.max("_ord").alias("_ord"))
    nxt = Window.partitionBy("student_key").orderBy("school_year").rangeBetween(1, 1)
    rows = per_year.withColumn("_next", F.max("_ord").over(nxt))
    out = rows.groupBy("school_year", "_ord").agg(
        F.count(F.lit(1)).alias("students"),
        F.count("_next").alias("with_next_year"),
        F.count_if(F.col("_next") == F.col("_ord")).alias("retained"),
        F.count_if(F.col("_next") > F.col("_ord")).alias("promoted"),
        F.count_if(F.col("_next") < F.col("_ord")).alias("demoted"),
    )
    return out.select("school_year", grade_with_ordinal("_ord").alias("grade"), F.col("_ord").alias("grade_numeric"),
                      "students", "with_next_year", "retained", "promoted", "demoted",
                      pct("retained", "with_next_year").alias("retained_pct"))
