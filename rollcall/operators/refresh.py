"""Carry a change feed through to the panel and the feature table, touching only what it changes.

A change moves a student between cells of the panel, each a school, year and
grade.  Only these cells are counted anew, and since lags, feeders and totals
stay within a school, only the schools of these cells get new features.  The
work follows the feed, but for a scan of the few columns that the panel needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.config import CleanParams
from rollcall.functions.columns import grade_ordinal
from rollcall.operators import feed as FD
from rollcall.operators.clean import KEY, clean_enrollment
from rollcall.operators.panel import FEATURE_COLUMNS, GRADE, N, ORD, PANEL_COLUMNS, SITE, YEAR, feature_table
from rollcall.sources.sinks import cut_lineage

CELL = (SITE, YEAR, GRADE, ORD)
ROW = (SITE, GRADE, YEAR)


def matching(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows that ``keys`` has in all its columns, NULL equal to NULL; with ``left_anti`` those that it lacks."""
    wanted = keys.select(*[F.col(c).alias(f"_wanted_{c}") for c in keys.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_wanted_{c}")) for c in keys.columns]
    return rows.join(wanted, same, how)


def counted_records(clean: DataFrame) -> DataFrame:
    """The clean records behind the panel: key, cell and student."""
    rows = clean.filter(~F.col("is_future_school_year")).select(
        KEY, SITE, YEAR, F.col("entry_grade_level").alias(GRADE), grade_ordinal("entry_grade_level").alias(ORD), "student_key")
    return rows.filter(F.col(ORD).isNotNull())


def changed_cells(raw: DataFrame, feed: DataFrame, clean: DataFrame, params: CleanParams = CleanParams()) -> DataFrame:
    """The panel's cells that the feed changes, with their new ``enrollment``; NULL where a cell is no more.

    ``clean`` was made from ``raw``, the records before the feed.
    """
    keys = feed.filter(FD.valid_op()).select(KEY).distinct()
    records = counted_records(clean)
    before = matching(records, keys)
    after = cut_lineage(counted_records(clean_enrollment(FD.upsert_enrollment_feed(matching(raw, keys), feed), params)))
    sides = before.withColumn("_side", F.lit(-1)).unionByName(after.withColumn("_side", F.lit(1)))
    cells = cut_lineage(sides.groupBy(*before.columns).agg(F.sum("_side").alias("_moved")).filter("_moved != 0")
                        .select(*CELL).distinct())
    students = matching(matching(records, keys, "left_anti"), cells).unionByName(matching(after, cells))
    counts = students.groupBy(*CELL).agg(F.count_distinct("student_key").alias(N))
    return counts.unionByName(matching(cells, counts.select(*CELL), "left_anti").withColumn(N, F.lit(None).cast("long")))


def refreshed_panel(panel: DataFrame, changes: DataFrame) -> DataFrame:
    """The panel with the cells of :func:`changed_cells` in place of the old ones."""
    return matching(panel, changes.select(*CELL), "left_anti").unionByName(changes.filter(F.col(N).isNotNull())).select(*PANEL_COLUMNS)


def refreshed_features(features: DataFrame, panel: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The feature table after a change of the panel, and what became of each row that changed.

    ``panel`` is the refreshed one, ``features`` the table before.  The second
    result has ``school_key, grade, school_year``, ``change`` (added, removed or
    changed) and the enrollment and school total before and after.
    """
    schools = changes.select(SITE).distinct()
    new = cut_lineage(feature_table(matching(panel, schools)))
    old = matching(features, schools)
    side = lambda df, name: df.select(*ROW, F.struct(*FEATURE_COLUMNS).alias(name))
    both = side(old, "before").unionByName(side(new, "after"), allowMissingColumns=True)
    rows = both.groupBy(*ROW).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    kind = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    differing = rows.filter(~F.col("before").eqNullSafe(F.col("after"))).select(
        *ROW, kind.alias("change"), *[F.col(f"{when}.{c}").alias(f"{short}_{when}")
                                      for c, short in ((N, N), ("school_total_enrollment", "school_total")) for when in ("before", "after")])
    return matching(features, schools, "left_anti").unionByName(new), differing
