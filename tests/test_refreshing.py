"""Results refreshed from the change feed equal those built anew from the merged records."""

from __future__ import annotations

import pytest

from compare import duck
from rollcall.operators import feed as FD
from rollcall.operators import refresh as R
from rollcall.operators.clean import clean_enrollment
from rollcall.operators.panel import enrollment_panel, feature_table
from rollcall.plans.reference_sql import reference_sql
from rollcall.sources.tables import read_feed, read_raw


def before_and_after(base: str, report: str) -> tuple[list, list]:
    """A report's reference rows over the snapshot, and over the snapshot merged with the feed."""
    con = duck(base)
    before = con.execute(reference_sql(report)).fetchall()
    con.execute(f"CREATE TABLE merged AS {reference_sql('upsert_enrollment_feed')}")
    con.execute("CREATE OR REPLACE VIEW enrollment_raw AS SELECT * FROM merged")
    return before, con.execute(reference_sql(report)).fetchall()


def test_the_same_feed_again_changes_nothing(spark, small_dir):
    feed = read_feed(spark, small_dir)
    merged = FD.upsert_enrollment_feed(read_raw(spark, small_dir), feed)
    assert R.changed_cells(merged, feed, clean_enrollment(merged)).count() == 0
    panel = enrollment_panel(clean_enrollment(merged))
    none = R.changed_cells(merged, feed.limit(0), clean_enrollment(merged))
    features, changes = R.refreshed_features(feature_table(panel), R.refreshed_panel(panel, none), none)
    assert changes.count() == 0 and features.exceptAll(feature_table(panel)).count() == 0
