"""Cleaning of the raw enrollment fact.

The raw fact holds every record twice (double load) and sometimes several
versions of a record.  Cleaning keeps one current, live, valid version per
record and derives flags and a duration:

1. exact copies dropped, then the latest version per key kept
   (``last_updated_ts``, then ``created_ts``, then the remaining columns);
2. rows that are not live (``sys_delete_status`` other than 0, or NULL) removed;
3. ``school_year`` truncated to int (NaN / out-of-range become NULL);
4. sentinel exit dates (year 9999) set to NULL, and the exit keys with them;
5. rows with an exit date but no entry, or entry after exit, removed;
6. the sparse free-text reason columns dropped;
7. four boolean flags and a capped duration added.

Dedup runs before the delete filter on purpose: the latest version of a
record may be the deleted one.  All step counts for the audit and the six
gating checks come from single aggregations over the deduplicated frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.config import CleanParams, CURRENT_YES
from rollcall.functions.columns import count_where, flag, is_sentinel, pct, sentinel_to_null, utc, year_to_int
from rollcall.operators.dedup import RAW_ROWS, VERSIONS, latest_versions
from rollcall.sources.schemas import RAW_COLUMNS
from rollcall.sources.tables import require_columns

KEY = "enrollment_annualized_key"
VERSION_ORDER = ("last_updated_ts", "created_ts")
ENTRY = "source_enrollment_entry_date"
EXIT = "source_enrollment_exit_date"

FLAG_COLUMNS = ("is_future_school_year", "is_entry_grade", "is_zero_day_enrollment", "is_currently_enrolled")


def deduplicated_with_counts(raw: DataFrame) -> DataFrame:
    """Latest version per key of the raw fact, plus ``_raw_rows`` and ``_versions``."""
    require_columns(raw, RAW_COLUMNS)
    return latest_versions(raw.select(*RAW_COLUMNS), KEY, VERSION_ORDER)


def deduplicated(raw: DataFrame) -> DataFrame:
    """Exact dedup + keep-latest: one row per key with the 24 raw columns."""
    return deduplicated_with_counts(raw).drop(RAW_ROWS, VERSIONS)


def live_rows(df: DataFrame) -> DataFrame:
    """Rows with ``sys_delete_status = 0``; NULL status is not live."""
    return df.filter(F.col("sys_delete_status") == 0)


def cast_school_year(df: DataFrame) -> DataFrame:
    return df.withColumn("school_year", year_to_int("school_year"))


def null_sentinel_dates(df: DataFrame, params: CleanParams = CleanParams()) -> DataFrame:
    """Sentinel exit dates become NULL; exit keys follow a NULL source exit date."""
    repl = {c: sentinel_to_null(c, params.sentinel_year) for c in params.sentinel_columns}
    exit_after = repl.get(EXIT, F.col(EXIT))
    for c in params.exit_key_columns:
        repl[c] = F.when(exit_after.isNull(), F.lit(None).cast("int")).otherwise(F.col(c))
    return df.withColumns(repl)


def invalid_range(entry=ENTRY, exit_=EXIT):
    """Removal rule: an exit date with no entry date, or entry after exit."""
    e, x = F.col(entry), F.col(exit_)
    return flag(x.isNotNull() & (e.isNull() | (e > x)))


def drop_invalid_ranges(df: DataFrame) -> DataFrame:
    return df.filter(~invalid_range())


def add_flags(df: DataFrame, params: CleanParams = CleanParams()) -> DataFrame:
    """Boolean flags and the open-ended, capped duration in days."""
    entry_day = F.to_date(utc(ENTRY))
    end_day = F.coalesce(F.to_date(utc(EXIT)), F.lit(params.as_of))
    duration = F.datediff(end_day, entry_day)
    return df.withColumns({
        "is_future_school_year": flag(F.col("school_year") > params.current_year),
        "is_entry_grade": flag(F.col("entry_grade_level").isin(*params.entry_grades)),
        "is_zero_day_enrollment": flag(F.col("enrollment_days") == 0),
        "is_currently_enrolled": flag(F.col("current_enrollment_indicator") == CURRENT_YES),
        "enrollment_duration_days": F.when(duration > params.duration_cap, F.lit(params.duration_cap))
                                     .otherwise(duration).cast("int"),
    })


def before_range_rule(raw: DataFrame, params: CleanParams = CleanParams()) -> DataFrame:
    """Deduplicated, live, year-cast and sentinel-nulled rows (input of the range rule)."""
    return null_sentinel_dates(cast_school_year(live_rows(deduplicated(raw))), params)


def finish(df: DataFrame, params: CleanParams = CleanParams()) -> DataFrame:
    """Steps after dedup: delete filter, cast, sentinels, range rule, drop sparse, flags."""
    staged = null_sentinel_dates(cast_school_year(live_rows(df)), params)
    kept = drop_invalid_ranges(staged).drop(*params.sparse_columns)
    return add_flags(kept, params)


def clean_enrollment(raw: DataFrame, params: CleanParams = CleanParams()) -> DataFrame:
    """The clean fact: one current, live, valid version per record, with flags."""
    return finish(deduplicated(raw), params)


def clean_from_versions(versions: DataFrame, params: CleanParams = CleanParams()) -> DataFrame:
    """The clean fact from the output of :func:`deduplicated_with_counts`."""
    return finish(versions.drop(RAW_ROWS, VERSIONS), params)


AUDIT_STEPS = ("exact_duplicates", "older_versions", "deleted", "null_status", "invalid_dates")


def cleaning_audit(versions: DataFrame, params: CleanParams = CleanParams()) -> DataFrame:
    """Rows removed by each cleaning step, from one aggregation.

    ``versions`` is the output of :func:`deduplicated_with_counts`.  Columns:
    step_order, step, rows_before, rows_after, removed, removed_pct.
    """
    status = F.col("sys_delete_status")
    live = status == 0
    exit_after = sentinel_to_null(EXIT, params.sentinel_year)
    e = F.col(ENTRY)
    invalid = live & exit_after.isNotNull() & (e.isNull() | (e > exit_after))
    totals = versions.agg(
        F.coalesce(F.sum(RAW_ROWS), F.lit(0)).cast("long").alias("raw"),
        F.coalesce(F.sum(VERSIONS), F.lit(0)).cast("long").alias("exact"),
        F.count(F.lit(1)).alias("latest"),
        count_where(status.isNotNull() & (status != 0)).alias("deleted"),
        count_where(status.isNull()).alias("null_status"),
        count_where(invalid).alias("invalid"),
    )
    after_deleted = F.col("latest") - F.col("deleted")
    after_null = after_deleted - F.col("null_status")
    bounds = [
        ("exact_duplicates", F.col("raw"), F.col("exact")),
        ("older_versions", F.col("exact"), F.col("latest")),
        ("deleted", F.col("latest"), after_deleted),
        ("null_status", after_deleted, after_null),
        ("invalid_dates", after_null, after_null - F.col("invalid")),
    ]
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("step_order"), F.lit(name).alias("step"),
                 before.alias("rows_before"), after.alias("rows_after"))
        for i, (name, before, after) in enumerate(bounds)
    ])
    out = totals.select(F.inline(rows))
    return out.select(
        "step_order", "step", "rows_before", "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("removed"),
        pct(F.col("rows_before") - F.col("rows_after"), "rows_before").alias("removed_pct"),
    )


QUALITY_CHECKS = ("pk_unique", "no_soft_deletes", "school_year_int", "no_sentinel_dates",
                  "no_invalid_ranges", "sparse_dropped")


def quality_checks(clean: DataFrame, params: CleanParams = CleanParams()) -> DataFrame:
    """The six checks that gate the write of the clean fact.

    Columns: check, passed, failures, detail.  Row checks come from one pass:
    a per-key aggregate (no extra shuffle when the frame is already
    partitioned by key) rolled up into totals.
    """
    types = dict(clean.dtypes)
    year_is_int = types.get("school_year") == "int"
    sparse_left = [c for c in params.sparse_columns if c in types]
    sentinel_any = None
    for c in params.sentinel_columns:
        p = is_sentinel(c, params.sentinel_year)
        sentinel_any = p if sentinel_any is None else (sentinel_any | p)
    e, x = F.col(ENTRY), F.col(EXIT)
    per_key = clean.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        count_where(F.col("sys_delete_status") == 1).alias("deleted"),
        F.count_if(sentinel_any).alias("sentinel"),
        count_where(x.isNotNull() & (e > x)).alias("invalid"),
    )
    t = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("dup_rows"),
        F.coalesce(F.sum("deleted"), F.lit(0)).cast("long").alias("deleted"),
        F.coalesce(F.sum("sentinel"), F.lit(0)).cast("long").alias("sentinel"),
        F.coalesce(F.sum("invalid"), F.lit(0)).cast("long").alias("invalid"),
    )

    def row(name, failures, detail):
        return F.struct(F.lit(name).alias("check"), (failures == 0).alias("passed"),
                        failures.cast("long").alias("failures"), F.lit(detail).alias("detail"))

    rows = F.array(
        row("pk_unique", F.col("dup_rows"), f"rows whose {KEY} occurs more than once"),
        row("no_soft_deletes", F.col("deleted"), "rows with sys_delete_status = 1"),
        row("school_year_int", F.lit(0 if year_is_int else 1), f"school_year type is {types.get('school_year')}"),
        row("no_sentinel_dates", F.col("sentinel"),
            f"rows with year {params.sentinel_year} in {', '.join(params.sentinel_columns)}"),
        row("no_invalid_ranges", F.col("invalid"), "rows with an exit date and entry after exit"),
        row("sparse_dropped", F.lit(len(sparse_left)),
            "still present: " + (", ".join(sparse_left) if sparse_left else "none")),
    )
    return t.select(F.inline(rows))
