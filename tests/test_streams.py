"""Streams over small record sets made up for these tests: split feeds, restarts and retractions."""

from __future__ import annotations

import datetime as dt

import pytest

from rollcall.sources.schemas import FEED_SCHEMA, RAW_SCHEMA
from rollcall.streaming import feed_stream as S


def record(key, school, student, day, **more):
    base = dict.fromkeys(FEED_SCHEMA.fieldNames())
    return base | {"enrollment_annualized_key": key, "school_key": school, "student_key": student,
                   "school_year": 2026.0, "sys_delete_status": 0,
                   "last_updated_ts": dt.datetime(2025, 9, day)} | more


def add(spark, path, schema, rows):
    values = [tuple(r[c] for c in schema.fieldNames()) for r in rows]
    spark.createDataFrame(values, schema).coalesce(1).write.mode("append").parquet(path)


@pytest.fixture
def run(spark, tmp_path):
    snapshot, feed, out = (str(tmp_path / n) for n in ("snapshot", "feed", "out"))
    add(spark, snapshot, RAW_SCHEMA, [record(1, 10, 100, 1), record(2, 10, 200, 1), record(3, None, 300, 1)])

    def step(changes):
        """Add changes to the feed, start the stream again and return the counts."""
        add(spark, feed, FEED_SCHEMA, changes)
        S.start_current_year_headcount(spark, snapshot, feed, out, max_files_per_trigger=1).awaitTermination()
        return {r["school_key"]: (r["students"], r["records"]) for r in S.read_latest_headcount(spark, out).collect()}

    return step


def test_headcount_follows_moves_and_deletes_across_restarts(run):
    assert run([record(4, 20, 100, 2, change_id=1, change_op="I")]) == {10: (2, 2), 20: (1, 1), None: (1, 1)}
    # Record 2 moves to school 20, and the school without a key loses its only record.
    moved = [record(2, 20, 200, 3, change_id=2, change_op="U"), record(3, None, 300, 3, change_id=3, change_op="D")]
    assert run(moved) == {10: (1, 1), 20: (2, 2)}
    assert run(moved) == {10: (1, 1), 20: (2, 2)}  # a replayed batch changes nothing
    gone = [record(k, s, p, 4, change_id=3 + k, change_op="D") for k, s, p in ((1, 10, 100), (2, 20, 200), (4, 20, 100))]
    assert run(gone) == {}


def test_late_changes_do_not_revive_a_record_after_merges(spark, tmp_path):
    snapshot, feed, out = (str(tmp_path / n) for n in ("snapshot", "feed", "out"))
    add(spark, snapshot, RAW_SCHEMA, [record(k, 10, k, 1) for k in range(20)])
    steps = [[record(k, 10, k, 9, change_id=k, change_op="D") for k in range(6)],  # enough for a merge
             [record(0, 30, 0, 5, change_id=20, change_op="U"), record(6, 30, 6, 5, change_id=21, change_op="U")],
             [record(1, 40, 1, 10, change_id=22, change_op="I"), record(6, 10, 6, 4, change_id=23, change_op="U")]]
    for changes in steps:
        add(spark, feed, FEED_SCHEMA, changes)
        for query in S.start_current_state(spark, snapshot, feed, out, max_files_per_trigger=1):
            query.awaitTermination()
    schools = {r["enrollment_annualized_key"]: r["school_key"] for r in S.read_current_state(spark, out).collect()}
    assert schools == {1: 40, 6: 30} | dict.fromkeys(range(7, 20), 10)
    log = S.current_versions(spark, out)
    assert log.read().count() == 20 and log.parts().count() < 26  # merged since the deletes
