"""Next year's headcount per school and grade, from what is known the year before.

Every row stands for a school and grade in a base year: the headcount, its
history, the grade below that will move up, and outside signals for the year
after, which are applications and births.  ``next_enrollment`` is the headcount
one year later, to learn from; it is NULL in the latest year.  History comes
from windows over the panel, which is partitioned by school once.

Kindergarten and ninth grade take in students from outside, so each has a model
of its own.  All models are regressions pooled over schools: a school with a
short or small history is forecast from what schools like it did.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.config import ANOMALY_YEARS, ENTRY_GRADES, PRIMARY_TYPE
from rollcall.functions.columns import grade_ordinal, plain_grade
from rollcall.operators.census import BIRTH_TO_KINDERGARTEN_YEARS, KINDERGARTEN, births_latest
from rollcall.operators.model import error_metrics
from rollcall.operators.panel import GRADE, N, ORD, SITE, YEAR, by_school, enrollment_panel

NEXT, PREDICTION = "next_enrollment", "prediction"
HISTORY = (N, "one_year_ago", "two_years_ago", "grade_below", "grade_below_one_year_ago", "school_total", "is_anomaly_year")
APPLICATIONS = ("applicants", "has_applications")
FEATURES = {"K": (*HISTORY, *APPLICATIONS, "births_or_mean"), "9": (*HISTORY, *APPLICATIONS), "other": HISTORY}
RIDGE = 1e-3


def headcount_panel(clean: DataFrame) -> DataFrame:
    """The enrollment panel of primary enrollments with at least one day."""
    return enrollment_panel(clean.filter((F.col("enrollment_type") == PRIMARY_TYPE) & ~F.col("is_zero_day_enrollment")))


def applicants(applications: DataFrame) -> DataFrame:
    """Students who applied, per school, entry grade and the year before the one applied for; each counts once."""
    return (applications.select(SITE, plain_grade("grade_level").alias(GRADE), (F.col(YEAR) - 1).alias(YEAR), "student_key")
            .filter(F.col(GRADE).isin(*ENTRY_GRADES) & F.col(SITE).isNotNull())
            .groupBy(SITE, GRADE, YEAR).agg(F.count_distinct("student_key").alias("applicants")))


def model_of(grade: str) -> Column:
    """The model that a grade belongs to: its own for kindergarten and ninth grade."""
    return F.when(F.col(grade).isin(*ENTRY_GRADES), F.col(grade)).otherwise("other")


def with_history(rows: DataFrame, last: int) -> DataFrame:
    """Add the :data:`HISTORY` of each school, grade and year, and the next year's headcount for years before ``last``."""
    rows = by_school(rows.withColumn(ORD, grade_ordinal(GRADE)))

    def at(keys, order, offset: int):
        window = Window.partitionBy(*keys).orderBy(order).rangeBetween(offset, offset)
        return F.coalesce(F.max(N).over(window), F.lit(0))

    return rows.withColumns({
        "one_year_ago": at([SITE, GRADE], YEAR, -1), "two_years_ago": at([SITE, GRADE], YEAR, -2),
        "grade_below": at([SITE, YEAR], ORD, -1), "grade_below_one_year_ago": at([SITE, F.col(YEAR) - F.col(ORD)], ORD, -1),
        "school_total": F.sum(N).over(Window.partitionBy(SITE, YEAR)),
        "is_anomaly_year": (F.col(YEAR) + 1).isin(*ANOMALY_YEARS).cast("int"),
        NEXT: F.when(F.col(YEAR) < last, at([SITE, GRADE], YEAR, 1)),
    })


def outlook(panel: DataFrame, applications: DataFrame, births: DataFrame) -> DataFrame:
    """A row per school, grade and base year of the panel or with applicants for the year after.

    Rows without a school or year are left out.  ``in_panel`` tells whether the
    panel has the row; without it the headcount is 0, as history that is missing.
    ``births`` are those of next year's kindergarten children, for that grade alone.
    """
    panel = panel.filter(F.col(SITE).isNotNull() & F.col(YEAR).isNotNull())
    applied = applicants(applications)
    last = panel.agg(F.max(YEAR)).scalar()
    known = applied.select(YEAR, F.lit(1).alias("has_applications")).distinct()
    rows = (panel.select(SITE, GRADE, YEAR, N, F.lit(True).alias("in_panel")).join(applied, [SITE, GRADE, YEAR], "full")
            .filter(F.col(YEAR) <= last).join(known, YEAR, "left")
            .fillna(0, [N, *APPLICATIONS]).fillna(False, ["in_panel"]))

    rows = with_history(rows, last)
    born = births_latest(births).select((F.col("birth_year") + BIRTH_TO_KINDERGARTEN_YEARS - 1).alias(YEAR), "births")
    usual = F.coalesce(born.agg(F.avg("births")).scalar(), F.lit(0.0))
    return (rows.join(born, YEAR, "left").withColumn("births_or_mean", F.coalesce("births", usual))
            .withColumn("births", F.when(F.col(GRADE) == KINDERGARTEN, F.col("births")))
            .withColumn("model", model_of(GRADE)))


def fit_headcount(rows: DataFrame, features) -> PipelineModel | None:
    """A regression of next year's headcount; none without rows to learn from."""
    if rows.isEmpty():
        return None
    regression = LinearRegression(labelCol=NEXT, predictionCol=PREDICTION, regParam=RIDGE, solver="normal")
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), regression]).fit(rows)


def predict_headcount(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """The headcount expected next year, not below 0; this year's where there is no model."""
    if model is None:
        return rows.withColumn(PREDICTION, F.col(N).cast("double"))
    return model.transform(rows).drop("features").withColumn(PREDICTION, F.greatest(F.col(PREDICTION), F.lit(0.0)))


def forecast_next_year(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Forecast the year after the latest, and test the same models on the latest year.

    ``rows`` come from :func:`outlook`; they are read several times, so store
    them first.  Returns the latest rows with ``prediction``, from models that
    learned from all years; and ``model, rows, rmse, mae, last_year_rmse,
    last_year_mae``, the errors with the latest year held out, beside those of
    expecting this year's headcount again.
    """
    latest = rows.agg(F.max(YEAR)).first()[0] or 0
    predicted, errors = [], []
    for name, features in FEATURES.items():
        own = rows.filter(F.col("model") == name)
        predicted.append(predict_headcount(fit_headcount(own.filter(F.col(YEAR) < latest), features), own.filter(F.col(YEAR) == latest)))
        held_out = predict_headcount(fit_headcount(own.filter(F.col(YEAR) < latest - 1), features), own.filter(F.col(YEAR) == latest - 1))
        naive = error_metrics(held_out, NEXT, N).select(F.col("rmse").alias("last_year_rmse"), F.col("mae").alias("last_year_mae"))
        errors.append(error_metrics(held_out, NEXT).select(F.lit(name).alias("model"), "rows", "rmse", "mae").join(naive))
    union = lambda frames: frames[0].unionByName(frames[1]).unionByName(frames[2])
    return union(predicted), union(errors)
