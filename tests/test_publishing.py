"""Catalog tables are published together or not at all."""

from __future__ import annotations

import pytest

from rollcall.config import CleanParams, ModelParams
from rollcall.plans import cleaning, features, publishing
from rollcall.sources import catalog
from rollcall.sources.sinks import ChecksFailedError
from rollcall.sources.tables import MissingColumnsError

QUICK = ModelParams(max_iter=2)


@pytest.fixture
def schema(spark, small_dir, request):
    name = f"published_{abs(hash(request.node.name))}"
    spark.sql(f"CREATE SCHEMA {name}")
    catalog.register_tables(spark, small_dir, ("enrollment_raw", "school_dim"), name)
    yield name
    spark.sql(f"DROP SCHEMA {name} CASCADE")


def run(spark, schema, prefix="", **params):
    where = prefix + schema
    rows = publishing.publish(spark, f"{where}.enrollment_raw", f"{where}.school_dim", where, model_params=QUICK, **params)
    return {r["table_name"]: tuple(r)[1:] for r in rows.collect()}


def test_published_tables_hold_the_reports(spark, small_dir, schema):
    first = run(spark, schema)
    clean, feats = cleaning.clean_fact(spark, small_dir), features.feature_table(spark, small_dir)
    assert first[publishing.CLEAN][:2] == (clean.count(), len(clean.columns))
    assert first[publishing.FEATURES][:2] == (feats.count(), 9)
    assert first[publishing.FORECAST][2:] == (first[publishing.FEATURES][3] + 1,) * 2
    assert spark.table(f"{schema}.{publishing.FEATURES}").exceptAll(feats).count() == 0
    # A second run, by names with a catalog, gives the same and keeps the first version.
    assert run(spark, schema, "spark_catalog.") == first
    names = [t.name for t in spark.catalog.listTables(schema)]
    assert sum("_until_" in n for n in names) == 3 and not any("_staged_" in n for n in names)


@pytest.mark.parametrize("failure", ["check", "model", "rename"])
def test_a_failed_run_leaves_every_published_table(spark, schema, failure, monkeypatch):
    before = run(spark, schema)
    fails = {"check": (publishing, "quality_checks", lambda clean, _: spark.sql("SELECT 'made up' AS `check`, false AS passed, 7L AS failures")),
             "model": (publishing.M, "fit_model", lambda *_: 1 / 0)}
    if failure == "rename":
        rename = catalog._rename
        monkeypatch.setattr(catalog, "_rename", lambda s, old, new: 1 / 0 if publishing.FORECAST + "_staged" in old else rename(s, old, new))
    else:
        monkeypatch.setattr(*fails[failure])
    with pytest.raises(ChecksFailedError if failure == "check" else ZeroDivisionError):
        run(spark, schema, clean_params=CleanParams(current_year=2020))
    assert {r["table_name"]: tuple(r)[1:] for r in publishing.published(spark, schema).collect()} == before
    assert len(spark.catalog.listTables(schema)) == 5


def test_a_missing_column_is_an_error(spark, schema):
    spark.sql(f"CREATE TABLE {schema}.applications USING parquet AS SELECT 1L AS application_id")
    with pytest.raises(MissingColumnsError):
        catalog.read_catalog_table(spark, f"{schema}.applications")
