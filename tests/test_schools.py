"""Chains of school mergers, with rows made up for these tests."""

from __future__ import annotations

import datetime as dt

from rollcall.operators.schools import current_schools
from rollcall.sources.schemas import TABLE_SCHEMAS


def test_current_school_follows_long_chains_and_leaves_circles_alone(spark):
    start = dt.datetime(2010, 7, 1)
    chain = [(k, k, start, None, "", "", k + 1) for k in range(1, 12)]
    circle = [(20, 20, start, None, "", "", 21), (21, 21, start, None, "", "", 20), (22, 22, start, None, "", "", 21),
              (30, 30, start, None, "", "", 30)]
    # School 40 was to merge, but a later version takes that back.
    undone = [(40, 40, start, None, "", "", 1), (41, 40, dt.datetime(2012, 7, 1), None, "", "", None)]
    history = spark.createDataFrame(chain + circle + undone, TABLE_SCHEMAS["school_history"])
    assert dict(map(tuple, current_schools(history).collect())) == {k: 12 for k in range(1, 12)}
    assert current_schools(history.limit(0)).count() == 0
