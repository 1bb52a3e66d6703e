"""Data-quality profiling and checks of the raw and clean enrollment fact.

Checks that look at many columns are written as one aggregation whose
result row is unpivoted with ``inline(array(struct...))``; nothing loops over
columns launching one job each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.config import (
    CURRENT_YEAR, META_COLUMN_PATTERNS, PRIMARY_TYPE, SENTINEL_YEAR, SPARSE_FILL_THRESHOLD,
    YOY_ANOMALOUS_PCT, YOY_NOTABLE_PCT, ZERO_DAY_WARN_PCT,
)
from rollcall.functions.columns import count_where, flag, pct, utc, year_to_int
from rollcall.operators.analysis import mobile_pairs, top_k

KEY = "enrollment_annualized_key"


def _unpivot(one_row: DataFrame, structs) -> DataFrame:
    return one_row.select(F.inline(F.array(*structs)))


def column_profile(df: DataFrame, columns=None) -> DataFrame:
    """Type, NULLs, fill % and distinct non-NULL values of every column, or of those named.

    Each column is grouped on its own, from a scan that reads no other one,
    so rows are never copied once per column and a value that fills a column
    is counted before the shuffle.
    """
    profile = None
    for c, data_type in df.select(*(df.columns if columns is None else columns)).dtypes:
        values = df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        one = values.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.count("value").alias("distinct_values"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("nulls"),
        ).select(F.lit(c).alias("column_name"), F.lit(data_type).alias("data_type"), "nulls",
                 pct(F.col("rows") - F.col("nulls"), "rows").alias("fill_pct"), "distinct_values")
        profile = one if profile is None else profile.unionAll(one)
    return profile


def sparse_columns(df: DataFrame, threshold: float = SPARSE_FILL_THRESHOLD) -> DataFrame:
    """Profile of the columns that are filled in fewer than ``threshold`` % of the rows.

    One pass finds these columns by their fill (one row of counts), and only
    they have their distinct values counted.
    """
    fill = df.agg(*[pct(F.count(F.col(c)), F.count(F.lit(1))).alias(c) for c in df.columns]).first()
    sparse = [c for c, filled in zip(df.columns, fill) if filled is not None and filled < threshold]
    return column_profile(df, sparse) if sparse else column_profile(df, df.columns[:1]).limit(0)


def key_counts(df: DataFrame, key: str = KEY) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def key_multiplicity(df: DataFrame, key: str = KEY) -> DataFrame:
    """How many keys have 1, 2, 3 ... rows (a NULL key is one more group)."""
    return (key_counts(df, key).groupBy(F.col("rows").alias("rows_per_key"))
            .agg(F.count(F.lit(1)).alias("num_keys")))


def pk_check(df: DataFrame, key: str = KEY) -> DataFrame:
    per_key = key_counts(df, key)
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    ).select(
        "total_rows", "distinct_keys", (F.col("total_rows") - F.col("distinct_keys")).alias("surplus_rows"),
        per_key.agg(F.max("rows")).scalar().alias("max_rows_per_key"),
        per_key.agg(F.count_if(F.col("rows") > 2)).scalar().alias("keys_over_two"),
    )


def pk_offenders_topk(df: DataFrame, k: int = 20, key: str = KEY) -> DataFrame:
    multi = key_counts(df, key).filter(F.col("rows") > 1)
    return top_k(multi, k, [F.desc("rows"), F.asc_nulls_first(key)]).select("rank", key, "rows")


def full_row_duplicates(df: DataFrame) -> DataFrame:
    """Total, distinct and surplus rows over all columns (NULL equals NULL)."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    t = distinct_rows.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
                          F.count(F.lit(1)).alias("distinct_rows"))
    surplus = F.col("total_rows") - F.col("distinct_rows")
    return t.select("total_rows", "distinct_rows", surplus.alias("surplus_rows"),
                    pct(surplus, "total_rows").alias("surplus_pct"))


def near_duplicate_keys(df: DataFrame, key: str = KEY, ts: str = "last_updated_ts") -> DataFrame:
    """Keys with several differing versions once exact copies are dropped.

    Versions are counted per key and timestamp and then per key, so the count
    at the greatest timestamp tells a tie without a second scan.  Versions
    that have no timestamp at all are not tied.
    """
    per_time = df.dropDuplicates().groupBy(key, ts).agg(F.count(F.lit(1)).alias("_n"))
    return (per_time.groupBy(key).agg(
        F.sum("_n").alias("versions"),
        F.min(ts).alias("min_last_updated_ts"),
        F.max(ts).alias("max_last_updated_ts"),
        F.max(F.struct(ts, "_n")).alias("_latest"),
    ).filter(F.col("versions") > 1)
        .select(key, "versions", "min_last_updated_ts", "max_last_updated_ts",
                (F.col(f"_latest.{ts}").isNotNull() & (F.col("_latest._n") >= 2)).alias("tied_latest")))


def value_share(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return counts.withColumn("pct", pct(F.col(count_name), F.sum(count_name).over(Window.partitionBy())))


def school_year_cast_check(df: DataFrame) -> DataFrame:
    y = F.col("school_year")
    as_int = year_to_int("school_year")
    finite = y.isNotNull() & ~F.isnan(y) & (F.abs(y) != float("inf"))
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y.isNull()).alias("null_before"),
        F.count_if(as_int.isNull()).alias("null_after"),
        count_where(finite & (y != F.floor(y))).alias("non_whole"),
        F.min(as_int).alias("min_year"),
        F.max(as_int).alias("max_year"),
    )


def sentinel_counts(df: DataFrame, columns=("source_enrollment_exit_date", "enrollment_annualized_exit_date"),
                    sentinel_year: int = SENTINEL_YEAR) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [count_where(F.year(utc(c)) == sentinel_year).alias(f"s{i}") for i, c in enumerate(columns)]
    t = df.agg(*aggs)
    return _unpivot(t, [F.struct(F.lit(c).alias("column_name"), F.col(f"s{i}").alias("sentinel_rows"),
                                 pct(f"s{i}", "_rows").alias("pct")) for i, c in enumerate(columns)])


def invalid_date_ranges(df: DataFrame) -> DataFrame:
    e, x = F.col("source_enrollment_entry_date"), F.col("source_enrollment_exit_date")
    return (df.filter(e.isNotNull() & x.isNotNull() & (e > x))
            .select(KEY, "student_key", "school_key", "school_year", e.alias("source_enrollment_entry_date"),
                    x.alias("source_enrollment_exit_date"), F.datediff(utc(e), utc(x)).alias("gap_days")))


def date_order_summary(df: DataFrame) -> DataFrame:
    e, x = F.col("source_enrollment_entry_date"), F.col("source_enrollment_exit_date")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(e.isNotNull() & x.isNotNull()).alias("both_dates"),
        count_where(e.isNotNull() & x.isNotNull() & (e > x)).alias("entry_after_exit"),
        count_where(e.isNull() & x.isNotNull()).alias("null_entry_with_exit"),
        count_where(x.isNull()).alias("open_ended"),
    ).withColumn("removed", F.col("entry_after_exit") + F.col("null_entry_with_exit"))


def fill_rates(df: DataFrame, columns=("entry_reason", "exit_reason")) -> DataFrame:
    t = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"f{i}") for i, c in enumerate(columns)])
    return _unpivot(t, [F.struct(F.lit(c).alias("column_name"), F.col(f"f{i}").alias("non_null"),
                                 pct(f"f{i}", "_rows").alias("pct")) for i, c in enumerate(columns)])


def flag_distribution(clean: DataFrame,
                      flags=("is_future_school_year", "is_entry_grade", "is_zero_day_enrollment",
                             "is_currently_enrolled")) -> DataFrame:
    t = clean.agg(F.count(F.lit(1)).alias("_rows"), *[count_where(F.col(f)).alias(f"t{i}") for i, f in enumerate(flags)])
    return _unpivot(t, [F.struct(F.lit(f).alias("flag"), F.col(f"t{i}").alias("true_rows"),
                                 pct(f"t{i}", "_rows").alias("pct")) for i, f in enumerate(flags)])


def lower_median(c):
    """Exact lower median: smallest value with at least half of the values at or below it."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})")


def duration_stats(clean: DataFrame, col: str = "enrollment_duration_days") -> DataFrame:
    d = F.col(col)
    return clean.filter(d.isNotNull()).agg(
        F.count(F.lit(1)).alias("non_null"),
        F.min(d).alias("min_days"),
        F.max(d).alias("max_days"),
        F.avg(d).alias("mean_days"),
        lower_median(col).cast("int").alias("median_days"),
        F.count_if(d < 0).alias("negatives"),
        F.count_if(d > 3650).alias("over_3650"),
    )


def measure_check(clean: DataFrame, col: str = "enrollment_days", warn_pct: float = ZERO_DAY_WARN_PCT) -> DataFrame:
    d = F.col(col)
    t = clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(d).alias("min_days"),
        F.max(d).alias("max_days"),
        F.avg(d).alias("mean_days"),
        lower_median(col).cast("int").alias("median_days"),
        count_where(d == 0).alias("zero_rows"),
        count_where(d < 0).alias("negative_rows"),
    )
    return t.withColumn("zero_pct", pct("zero_rows", "rows")).withColumn("zero_warning", F.col("zero_pct") > warn_pct)


def future_periods(clean: DataFrame, current_year: int = CURRENT_YEAR) -> DataFrame:
    return (clean.filter(F.col("school_year") > current_year).groupBy("school_year")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct(F.col("student_key")).alias("students")))


def zero_day_by_year(clean: DataFrame) -> DataFrame:
    t = clean.groupBy("school_year").agg(
        F.count(F.lit(1)).alias("records"), count_where(F.col("enrollment_days") == 0).alias("zero_day"))
    return t.withColumn("pct", pct("zero_day", "records"))


def yoy_flags(clean: DataFrame, hi: float = YOY_ANOMALOUS_PCT, lo: float = YOY_NOTABLE_PCT) -> DataFrame:
    per_year = (clean.filter(F.col("school_year").isNotNull()).groupBy("school_year")
                .agg(F.count_distinct(F.col("student_key")).alias("students")))
    prev = F.lag("students").over(Window.orderBy("school_year"))  # a few dozen yearly rows
    out = per_year.withColumn("yoy_pct", F.try_divide((F.col("students") - prev).cast("double"), prev) * 100.0)
    a = F.abs(F.col("yoy_pct"))
    return out.withColumn("flag", F.when(a > hi, "anomalous").when(a > lo, "notable"))


def category_check(clean: DataFrame, column: str = "enrollment_type", expected: str = PRIMARY_TYPE) -> DataFrame:
    return (clean.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("expected", F.coalesce(F.col(column) == expected, F.lit(False))))


def meta_cardinality(df: DataFrame, patterns=META_COLUMN_PATTERNS, precision: int = 14) -> DataFrame:
    """Approximate distinct counts of columns whose names look like load metadata; small counts are exact."""
    cols = [c for c in df.columns if any(p.lower() in c.lower() for p in patterns)]
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, approx_distinct bigint")
    hashed = lambda c: F.when(F.col(c).isNotNull(), F.xxhash64(c))
    t = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(hashed(c), F.lit(precision))).alias(f"a{i}") for i, c in enumerate(cols)])
    return _unpivot(t, [F.struct(F.lit(c).alias("column_name"), F.col(f"a{i}").alias("approx_distinct"))
                        for i, c in enumerate(cols)])


def composite_key_check(clean: DataFrame, k: int = 20,
                        keys=("student_key", "school_key", "school_year")) -> DataFrame:
    groups = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    total = groups.agg(F.count(F.lit(1))).scalar()
    multi = groups.filter(F.col("rows") > 1)
    out = top_k(multi, k, [F.desc("rows")] + [F.asc_nulls_first(c) for c in keys])
    return out.select("rank", *keys, "rows", total.alias("total_groups"))


def quality_report(raw: DataFrame, current_year: int = CURRENT_YEAR,
                   threshold: float = SPARSE_FILL_THRESHOLD) -> DataFrame:
    """Roll-up of the raw-fact checks as (metric, value) rows.

    Live rows are read as the profiling stage reads them (no dedup).  Three
    passes over the raw fact, each computed once: one aggregation of the wide
    rows for counts and fill rates (live-only metrics are conditional
    aggregates), one over the key columns alone for the distinct counts
    (Spark expands those narrow rows once per distinct column and
    pre-aggregates map-side), and one per-student grouping for mobility.
    The last two enter as single-row scalar subqueries, each referenced once.
    """
    status = F.col("sys_delete_status")
    live = flag(status == 0)
    y = F.col("school_year")

    def distinct_with_null(c: str, where=None):
        """Distinct values of ``c`` (among rows ``where`` holds), NULL counted as one value."""
        v, is_null = F.col(c), F.col(c).isNull()
        if where is not None:
            v, is_null = F.when(where, v), where & is_null
        return F.count_distinct(v) + F.coalesce(F.max(F.when(is_null, 1)), F.lit(0))

    distinct = raw.select(KEY, "student_key", "school_key", "school_year", "sys_delete_status").agg(F.struct(
        distinct_with_null("student_key", live).alias("unique_students"),
        distinct_with_null("school_key", live).alias("unique_schools"),
        distinct_with_null("school_year", live).alias("school_years"),
        distinct_with_null(KEY).alias("distinct_keys"),
    )).scalar()
    mobile = mobile_pairs(raw.filter(live)).agg(F.count(F.lit(1))).scalar()
    wide = raw.agg(
        F.count_if(live).alias("total_records"),
        F.min(F.when(live, y)).alias("min_year"), F.max(F.when(live, y)).alias("max_year"),
        F.count_if(live & flag(F.col("enrollment_days") == 0)).alias("zero_day_records"),
        F.count_if(live & flag(y > current_year)).alias("future_records"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~live).alias("deleted_filtered"),
        *[F.count(c).alias(f"_f{i}") for i, c in enumerate(raw.columns)],
    )
    t = wide.select("*", distinct.alias("_d"), mobile.alias("_mobile"))
    # Columns whose fill % (2 places) is below the threshold, as one expression.
    sparse = F.expr(" + ".join(
        f"CAST(round(try_divide(_f{i} * 100.0D, raw_rows), 2) < {float(threshold)} AS INT)"
        for i in range(len(raw.columns))))
    metrics = [
        ("total_records", F.col("total_records")),
        ("unique_students", F.col("_d.unique_students")),
        ("unique_schools", F.col("_d.unique_schools")),
        ("school_years", F.col("_d.school_years")),
        ("min_year", F.col("min_year")),
        ("max_year", F.col("max_year")),
        ("deleted_filtered", F.col("deleted_filtered")),
        ("pk_duplicates", F.col("raw_rows") - F.col("_d.distinct_keys")),
        ("sparse_columns", sparse),
        ("zero_day_records", F.col("zero_day_records")),
        ("zero_day_pct", pct("zero_day_records", "total_records")),
        ("future_records", F.col("future_records")),
        ("mobile_students", F.col("_mobile")),
    ]
    return _unpivot(t, [F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value")) for m, v in metrics])
