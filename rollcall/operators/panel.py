"""The annual enrollment panel and its forecasting features.

The panel has one row per school, grade and school year with the number of
distinct students.  It is an aggregate of the clean fact, so it is small
(schools x grades x years) and bounded by the calendar per school.

All features are computed with window functions over a panel that is
repartitioned once by ``school_key``: a hash partitioning on school satisfies
every later window (school+grade, school+year, school+cohort), so the
features cost exactly one small shuffle of the panel and no self-joins.

* row lags: previous rows of the same school and grade ordered by year (a gap
  year is skipped over, as the original feature pipeline did);
* calendar lags: the row exactly 1 / 2 years earlier (range frame on year);
* feeder: grade - 1 in year - 1 at the same school.  Along a cohort the
  value ``school_year - grade_numeric`` is constant, so the feeder is the
  previous grade within (school, cohort): again a range frame, not a join;
* school totals: sum over (school, year), and the prior-year total by a
  range frame over (school) ordered by year.

Matches never pair NULL keys: features that look up another row are NULL
where the school or year is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.config import ANOMALY_YEARS, TARGET_GRADES
from rollcall.functions.columns import grade_ordinal

SITE, YEAR, GRADE, ORD, N = "school_key", "school_year", "grade", "grade_numeric", "enrollment"
PANEL_COLUMNS = (SITE, YEAR, GRADE, ORD, N)


def enrollment_panel(clean: DataFrame) -> DataFrame:
    """Distinct students per school, year and ordered grade of non-future rows."""
    rows = (clean.filter(~F.col("is_future_school_year"))
            .select(SITE, YEAR, F.col("entry_grade_level").alias(GRADE),
                    grade_ordinal("entry_grade_level").alias(ORD), "student_key")
            .filter(F.col(ORD).isNotNull()))
    return (rows.groupBy(SITE, YEAR, GRADE, ORD)
            .agg(F.count_distinct("student_key").alias(N))
            .select(*PANEL_COLUMNS))


def by_school(panel: DataFrame) -> DataFrame:
    """Hash-partition the panel by school once, for all the feature windows."""
    return panel.repartition(SITE)


def _known(*cols):
    cond = None
    for c in cols:
        p = F.col(c).isNotNull()
        cond = p if cond is None else cond & p
    return cond


def _at_offset(value, partition, order, offset: int):
    """Value of the row whose ``order`` equals this row's minus ``offset`` (unique per partition)."""
    w = Window.partitionBy(*partition).orderBy(order).rangeBetween(-offset, -offset)
    return F.max(value).over(w)


def add_row_lags(panel: DataFrame, n: int = 2) -> DataFrame:
    """lag1..lagN: enrollment of the previous 1..N rows of the school and grade by year (NULL year first)."""
    w = Window.partitionBy(SITE, GRADE).orderBy(F.asc_nulls_first(YEAR))
    return panel.withColumns({f"lag{i}": F.lag(N, i).over(w) for i in range(1, n + 1)})


def add_calendar_lags(panel: DataFrame, n: int = 2) -> DataFrame:
    """lag1..lagN: enrollment of the same school and grade exactly 1..N years earlier."""
    known = _known(SITE, YEAR)
    cols = {}
    for i in range(1, n + 1):
        cols[f"lag{i}"] = F.when(known, _at_offset(F.col(N), [SITE, GRADE], F.col(YEAR), i))
    return panel.withColumns(cols)


def add_feeder(panel: DataFrame, name: str = "feeder") -> DataFrame:
    """Enrollment of grade - 1 in year - 1 at the same school (NULL if absent)."""
    cohort = F.col(YEAR) - F.col(ORD)
    v = _at_offset(F.col(N), [F.col(SITE), cohort], F.col(ORD), 1)
    return panel.withColumn(name, F.when(_known(SITE, YEAR), v))


def add_feeder_presence(panel: DataFrame, name: str = "_has_feeder") -> DataFrame:
    """True where a panel row for grade - 1 in year - 1 exists at the school."""
    cohort = F.col(YEAR) - F.col(ORD)
    w = Window.partitionBy(F.col(SITE), cohort).orderBy(F.col(ORD)).rangeBetween(-1, -1)
    return panel.withColumn(name, _known(SITE, YEAR) & (F.count(F.lit(1)).over(w) > 0))


def add_school_totals(panel: DataFrame, total: str = "school_total",
                      prior: str | None = "prior_year_total") -> DataFrame:
    """Same-year school total (includes the row itself) and, optionally, the prior-year total."""
    known = _known(SITE, YEAR)
    same = F.sum(N).over(Window.partitionBy(SITE, YEAR))
    out = panel.withColumn(total, F.when(known, same))
    if prior:
        # Range frame over all rows of the school in year - 1: their enrollment sum.
        w = Window.partitionBy(SITE).orderBy(F.col(YEAR)).rangeBetween(-1, -1)
        out = out.withColumn(prior, F.when(known, F.sum(N).over(w)))
    return out


def lag_row(panel: DataFrame) -> DataFrame:
    return add_row_lags(by_school(panel), 2).select(*PANEL_COLUMNS, "lag1", "lag2")


def lag_calendar(panel: DataFrame) -> DataFrame:
    return add_calendar_lags(by_school(panel), 2).select(*PANEL_COLUMNS, "lag1", "lag2")


def lag3_features(panel: DataFrame) -> DataFrame:
    return add_row_lags(by_school(panel), 3).select(*PANEL_COLUMNS, "lag1", "lag2", "lag3")


def feeder_feature(panel: DataFrame) -> DataFrame:
    return add_feeder(by_school(panel)).select(*PANEL_COLUMNS, "feeder")


def school_total(panel: DataFrame) -> DataFrame:
    return add_school_totals(by_school(panel)).select(*PANEL_COLUMNS, "school_total", "prior_year_total")


def anomaly_year_panel(panel: DataFrame, years=ANOMALY_YEARS) -> DataFrame:
    return panel.withColumn("is_anomaly_year", F.coalesce(F.col(YEAR).isin(*years), F.lit(False)))


FEATURE_COLUMNS = (
    "school_key", "grade", "grade_numeric", "school_year", "enrollment",
    "same_grade_last_year", "same_grade_2yr_ago", "feeder_grade_last_year", "school_total_enrollment",
)


def feature_table(panel: DataFrame, target_grades=TARGET_GRADES, lag_mode: str = "row") -> DataFrame:
    """The forecasting feature table: target grades with at least one year of history.

    ``lag_mode="row"`` takes previous panel rows (the original behaviour,
    which reaches across gap years); ``"calendar"`` takes exact prior years.
    """
    p = by_school(panel)
    p = add_row_lags(p, 2) if lag_mode == "row" else add_calendar_lags(p, 2)
    p = add_school_totals(add_feeder(p, "feeder_grade_last_year"), "school_total_enrollment", None)
    p = p.withColumnsRenamed({"lag1": "same_grade_last_year", "lag2": "same_grade_2yr_ago"})
    return (p.filter(F.col(GRADE).isin(*target_grades) & F.col("same_grade_last_year").isNotNull())
            .select(*FEATURE_COLUMNS))


def feeder_violations(features: DataFrame, panel: DataFrame) -> DataFrame:
    """Feature rows whose feeder value differs from the panel (empty when features are right).

    Expected values come from the panel by a left join on (school, grade - 1,
    year - 1); the comparison is NULL-safe, so absent == NULL.
    """
    prev = panel.select(F.col(SITE).alias("_s"), F.col(ORD).alias("_o"), F.col(YEAR).alias("_y"),
                        F.col(N).alias("expected"))
    cond = ((F.col(SITE) == F.col("_s")) & (F.col(ORD) - 1 == F.col("_o")) & (F.col(YEAR) - 1 == F.col("_y")))
    joined = features.join(prev, cond, "left")
    bad = ~F.col("feeder_grade_last_year").eqNullSafe(F.col("expected"))
    return joined.filter(bad).select(SITE, GRADE, YEAR, "feeder_grade_last_year", "expected")


def feature_fill(features: DataFrame, ok_pct: float = 80.0) -> DataFrame:
    """Fill rate of each feature column, with an ok flag, from one aggregation."""
    cols = ("same_grade_last_year", "same_grade_2yr_ago", "feeder_grade_last_year", "school_total_enrollment")
    t = features.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in cols])
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"),
                             F.round(F.try_divide(F.col(c) * F.lit(100.0), F.col("_rows")), 2).alias("fill_pct"))
                    for c in cols])
    return t.select(F.inline(arr)).withColumn("ok", F.col("fill_pct") > ok_pct)
