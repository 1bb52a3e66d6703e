"""A low and a high case of next year's headcount per school and grade.

A regression gives the headcount to expect.  How far earlier years were off,
among schools and grades with a like expectation, gives the range: one case in
ten should lie below it and one in ten above.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.panel import GRADE, N, SITE, YEAR
from rollcall.operators.planning import FEATURES, HISTORY, NEXT, PREDICTION, fit_headcount, model_of, predict_headcount, with_history

TAIL = 0.1
LEAST_IN_BAND = 100
MOST_BANDS = 40


def _ranges(known: DataFrame, asked: DataFrame) -> DataFrame:
    """Add ``low`` and ``high`` to the rows asked about, from the errors in the known rows."""
    model = fit_headcount(known, HISTORY)
    learned, expected = (predict_headcount(model, rows) for rows in (known, asked))
    bands = max(1, min(MOST_BANDS, known.count() // LEAST_IN_BAND))
    cuts = learned.agg(F.percentile_approx(PREDICTION, [i / bands for i in range(1, bands)] or [0.5]).alias("cuts"))
    cuts = (cuts.first()["cuts"] or []) if bands > 1 else []  # fewer than 40 numbers
    band = reduce(lambda a, b: a + b, [(F.col(PREDICTION) > c).cast("int") for c in cuts], F.lit(0))
    scale = F.sqrt(F.col(PREDICTION) + 1)
    off = (learned.withColumn("band", band).groupBy("band")
           .agg(F.percentile_approx((F.col(NEXT) - F.col(PREDICTION)) / scale, [TAIL, 1 - TAIL]).alias("off")))
    at = lambda i: F.greatest(F.lit(0.0), F.col(PREDICTION) + F.coalesce(F.col("off")[i], F.lit(0.0)) * scale)
    return expected.withColumn("band", band).join(off, "band", "left").withColumn("low", at(0)).withColumn("high", at(1))


def forecast_ranges(rows: DataFrame, schools: DataFrame) -> DataFrame:
    """Ranges for the year after the latest, and for the latest year as a test.

    ``rows`` come from :func:`panel_history`; they are read several times, so
    store them first.  Each base year's ranges are learned from that year and
    earlier ones.  Only schools in ``schools`` that stay open after the base
    year have rows.  ``actual`` is NULL for the year to come.
    """
    latest = rows.agg(F.max(YEAR)).first()[0] or 0
    stays = F.col("close_year").isNull() | (F.col("close_year") > F.col(YEAR))
    asked = rows.join(schools.select(SITE, "close_year"), SITE).filter(stays)
    found = []
    for base in (latest - 1, latest):
        for name in FEATURES:
            own = F.col("model") == name
            found.append(_ranges(rows.filter(own & (F.col(YEAR) < base)), asked.filter(own & (F.col(YEAR) == base))))
    return reduce(DataFrame.unionByName, found).select(
        SITE, GRADE, (F.col(YEAR) + 1).alias(YEAR), N, F.col(NEXT).alias("actual"), "low", "high")


def panel_history(panel: DataFrame) -> DataFrame:
    """Rows of the headcount panel with their history and the model they belong to."""
    known = panel.filter(F.col(SITE).isNotNull() & F.col(YEAR).isNotNull()).select(SITE, GRADE, YEAR, N)
    return with_history(known, known.agg(F.max(YEAR)).scalar()).withColumn("model", model_of(GRADE))


def range_quality(ranges: DataFrame) -> DataFrame:
    """How the tested ranges did: ``rows, below, inside, above`` (shares) and ``mean_width``."""
    share = lambda condition: F.avg(condition.cast("double"))
    return ranges.filter("actual IS NOT NULL").agg(
        F.count(F.lit(1)).alias("rows"), share(F.col("actual") < F.col("low")).alias("below"),
        share(F.col("actual").between(F.col("low"), F.col("high"))).alias("inside"),
        share(F.col("actual") > F.col("high")).alias("above"), F.avg(F.col("high") - F.col("low")).alias("mean_width"))
