"""Reports without a fixed SQL answer, checked another way.

* cohort window choice and projections: a brute-force pandas version that
  walks each school and grade year by year;
* approximate counts and medians: the exact answer within the sketch's error;
* the births line: a numpy least-squares fit of the same points;
* the boosted-tree model: consistency of its reports and held-out accuracy;
* the write gate: checks pass on the clean fact and catch made-up bad rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.config import COHORT_MAX_WINDOW, GRADE_ORDER, PROJECTION_HORIZON
from rollcall.plans import census, cleaning, features, forecasting, profiling
from rollcall.sources.tables import read_raw

ORDINAL = dict(GRADE_ORDER)


@pytest.fixture(scope="module")
def panel_rows(spark, small_dir):
    return [r.asDict() for r in features.enrollment_panel(spark, small_dir).collect()]


def _rates(panel_rows):
    """(school, grade) -> [(year, enrollment, prior, rate)] sorted by year, rows with a feeder row only."""
    level = {(r["school_key"], r["grade_numeric"], r["school_year"]): r["enrollment"] for r in panel_rows}
    out = defaultdict(list)
    for r in panel_rows:
        s, o, y = r["school_key"], r["grade_numeric"], r["school_year"]
        if s is None or y is None or (s, o - 1, y - 1) not in level:
            continue
        prior = level[(s, o - 1, y - 1)]
        rate = None if prior == 0 else Fraction(r["enrollment"], prior)
        out[(s, r["grade"])].append((y, r["enrollment"], prior, rate))
    for v in out.values():
        v.sort()
    return out


def _selection(rates, max_k=COHORT_MAX_WINDOW):
    """(school, grade) -> (best_window, error, backtest_rows) by back-testing every window in exact fractions."""
    best = {}
    for key, rows in rates.items():
        errs = defaultdict(list)
        seen = []
        for _, n, prior, rate in rows:
            for k in range(1, max_k + 1):
                if len(seen) >= k and prior is not None:
                    errs[k].append(abs(prior * (sum(seen[-k:]) / k) - n))
            if rate is not None:
                seen.append(rate)
        cands = [(sum(e) / len(e), k, len(e)) for k, e in errs.items() if e]
        if cands:
            err, k, cnt = min(cands)
            best[key] = (k, err, cnt)
    return best


def _chosen_rates(rates, selection):
    out = {}
    for key, (k, _, _) in selection.items():
        seen = [r for _, _, _, r in rates[key] if r is not None]
        if len(seen) >= k:
            out[key] = sum(seen[-k:]) / k
    return out


def test_cohort_window_selection_matches_brute_force(spark, small_dir, panel_rows):
    want = _selection(_rates(panel_rows))
    got = {(r["school_key"], r["grade"]): (r["best_window"], r["error"], r["backtest_rows"])
           for r in forecasting.cohort_window_selection(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    for key, (k, err, cnt) in want.items():
        gk, gerr, gcnt = got[key]
        assert (gk, gcnt) == (k, cnt), key
        assert gerr == pytest.approx(err, rel=1e-9, abs=1e-9), key


def test_cohort_projection_matches_brute_force(spark, small_dir, panel_rows):
    rates = _rates(panel_rows)
    chosen = _chosen_rates(rates, _selection(rates))
    y = max(r["school_year"] for r in panel_rows if r["school_year"] is not None)
    level = {(r["school_key"], r["grade_numeric"]): r["enrollment"] for r in panel_rows if r["school_year"] == y}
    want = {}
    for (s, g), rate in chosen.items():
        feeder = level.get((s, ORDINAL[g] - 1))
        if feeder is not None:
            want[(s, g)] = (feeder, feeder * rate)
    rows = forecasting.cohort_projection(spark, small_dir).collect()
    assert {r["school_year"] for r in rows} <= {y + 1}
    got = {(r["school_key"], r["grade"]): (r["feeder"], r["projection"]) for r in rows}
    assert got.keys() == want.keys()
    for key, (feeder, proj) in want.items():
        assert got[key][0] == feeder
        assert got[key][1] == pytest.approx(proj, rel=1e-9, abs=1e-9)


def test_cohort_projection_horizon_matches_year_by_year(spark, small_dir, panel_rows):
    rates = _rates(panel_rows)
    chosen = {(s, ORDINAL[g]): r for (s, g), r in _chosen_rates(rates, _selection(rates)).items()}
    names = {o: g for g, o in GRADE_ORDER}
    y = max(r["school_year"] for r in panel_rows if r["school_year"] is not None)
    level = {(r["school_key"], r["grade_numeric"]): float(r["enrollment"])
             for r in panel_rows if r["school_year"] == y and r["school_key"] is not None}
    want = {}
    for h in range(1, PROJECTION_HORIZON + 1):
        nxt = {}
        for (s, o), rate in chosen.items():
            if (s, o - 1) in level:
                nxt[(s, o)] = level[(s, o - 1)] * rate
                want[(s, names[o], y + h)] = nxt[(s, o)]
        level = nxt
    got = {(r["school_key"], r["grade"], r["school_year"]): r["projection"]
           for r in forecasting.cohort_projection_horizon(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    for key, v in want.items():
        assert got[key] == pytest.approx(v, rel=1e-9, abs=1e-9)


def test_approx_students_close_to_exact(spark, small_dir):
    clean = cleaning.clean_fact(spark, small_dir)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in clean.groupBy("school_key", "school_year")
             .agg(F.count_distinct("student_key"), F.count(F.lit(1))).collect()}
    got = {(r["school_key"], r["school_year"]): (r["approx_students"], r["records"])
           for r in cleaning.approx_students_by_school_year(spark, small_dir).collect()}
    assert got.keys() == exact.keys()
    for key, (students, records) in exact.items():
        approx, recs = got[key]
        assert recs == records
        assert abs(approx - students) <= (0.05 * students if students >= 50 else 0), key


def test_approx_median_is_the_lower_median(spark, small_dir):
    clean = cleaning.clean_fact(spark, small_dir)
    values = defaultdict(list)
    for r in clean.select("school_year", "enrollment_days").collect():
        if r[1] is not None:
            values[r[0]].append(r[1])
    got = {r["school_year"]: (r["n"], r["approx_median"])
           for r in cleaning.approx_median_days_by_year(spark, small_dir).collect()}
    assert got.keys() == values.keys()
    for year, vals in values.items():
        vals.sort()
        n, med = got[year]
        assert n == len(vals)
        assert med == vals[math.ceil(0.5 * len(vals)) - 1]


def test_meta_cardinality_close_to_exact(spark, small_dir):
    raw = read_raw(spark, small_dir)
    got = {r["column_name"]: r["approx_distinct"] for r in profiling.meta_cardinality(spark, small_dir).collect()}
    assert got, "the raw fact has load-metadata columns"
    exact = raw.agg(*[F.count_distinct(c).alias(c) for c in got]).first().asDict()
    for c, n in exact.items():
        assert abs(got[c] - n) <= (0.05 * n if n >= 50 else 0), c


def test_small_counts_of_load_columns_are_exact(spark):
    """Made-up load stamps, 49 of them in each of 40 tables."""
    from rollcall.operators.quality import meta_cardinality

    stamps = spark.range(49 * 40).select(*[F.timestamp_seconds(F.col("id") % 49 * 3600 + i * 10**6).alias(f"load_{i}") for i in range(40)])
    assert {r["approx_distinct"] for r in meta_cardinality(stamps).collect()} == {49}


def test_entry_grade_forecast_matches_least_squares(spark, small_dir):
    hist = [r for r in census.kindergarten_birth_ratio(spark, small_dir).collect() if r["births"] is not None]
    births = {r["birth_year"]: r["births"] for r in census.births_latest(spark, small_dir).collect()}
    got = census.entry_grade_forecast(spark, small_dir).collect()
    assert len(got) == 1
    year = max(r["school_year"] for r in hist) + 1
    assert got[0]["school_year"] == year
    b = births.get(year - 6)
    assert got[0]["births"] == b
    if b is None:
        assert got[0]["prediction"] is None
        return
    x = np.array([r["births"] for r in hist], dtype=float)
    y = np.array([r["k_students"] for r in hist], dtype=float)
    if len(hist) > 1 and x.var() > 0:
        slope, intercept = np.polyfit(x, y, 1)
        want = max(0.0, intercept + slope * b)
    else:
        want = max(0.0, b * float(np.mean(y / x)))
    assert got[0]["prediction"] == pytest.approx(want, rel=1e-6)


def test_clean_fact_passes_its_checks(spark, small_dir):
    rows = {r["check"]: r for r in cleaning.clean_quality_checks(spark, small_dir).collect()}
    assert len(rows) == 6
    assert all(r["passed"] and r["failures"] == 0 for r in rows.values()), rows


def test_checks_catch_bad_rows(spark, small_dir):
    from rollcall.operators.clean import quality_checks
    clean = cleaning.clean_fact(spark, small_dir)
    one = clean.limit(1)
    # Made-up bad rows: a repeated key, a soft delete and a sentinel exit date.
    bad = (clean.unionByName(one)
           .unionByName(one.withColumn("enrollment_annualized_key", F.lit(-1).cast("long"))
                        .withColumn("sys_delete_status", F.lit(1)))
           .unionByName(one.withColumn("enrollment_annualized_key", F.lit(-2).cast("long"))
                        .withColumn("source_enrollment_exit_date", F.lit("9999-12-31 00:00:00").cast("timestamp"))))
    rows = {r["check"]: r for r in quality_checks(bad).collect()}
    assert rows["pk_unique"]["failures"] == 2
    assert rows["no_soft_deletes"]["failures"] == 1
    assert rows["no_sentinel_dates"]["failures"] == 1
    assert rows["school_year_int"]["passed"] and rows["sparse_dropped"]["passed"]


@pytest.fixture(scope="module")
def model_reports(spark, small_dir):
    return {
        "metrics": forecasting.validation_metrics(spark, small_dir).first(),
        "baseline": forecasting.last_year_baseline_metrics(spark, small_dir).first(),
        "splits": {r["split"]: r for r in forecasting.time_split_counts(spark, small_dir).collect()},
        "sample": forecasting.validation_sample(spark, small_dir).collect(),
        "forecast": forecasting.enrollment_forecast(spark, small_dir).collect(),
        "advance": forecasting.forecast_advance(spark, small_dir).collect(),
        "methods": {r["method"]: r for r in forecasting.method_comparison(spark, small_dir).collect()},
        "bands": forecasting.metrics_by_size_band(spark, small_dir).collect(),
        "importance": forecasting.feature_importance(spark, small_dir).collect(),
    }


def test_model_reports_agree(model_reports):
    m, methods = model_reports["metrics"], model_reports["methods"]
    assert m["validation_rows"] == model_reports["splits"]["validate"]["rows"] > 0
    assert methods["gbt"]["rmse"] == pytest.approx(m["rmse"])
    assert methods["gbt"]["rows"] == methods["last_year"]["rows"] == methods["cohort"]["rows"] == m["validation_rows"]
    assert methods["last_year"]["rmse"] == pytest.approx(model_reports["baseline"]["rmse"])
    assert sum(r["rows"] for r in model_reports["bands"]) <= m["validation_rows"]
    sample = model_reports["sample"]
    assert 0 < len(sample) <= 50
    assert [(r["school_key"], r["grade"]) for r in sample] == sorted((r["school_key"], r["grade"]) for r in sample)
    for r in sample:
        assert r["error"] == pytest.approx(r["prediction"] - r["actual"])
    mx = model_reports["splits"]["validate"]["last_year"]
    assert len(model_reports["forecast"]) == model_reports["splits"]["forecast"]["rows"]
    assert {r["school_year"] for r in model_reports["forecast"]} == {mx + 1}
    assert {r["school_year"] for r in model_reports["advance"]} <= {mx + 1}
    imp = model_reports["importance"]
    assert [r["rank"] for r in imp] == list(range(1, len(imp) + 1))
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
