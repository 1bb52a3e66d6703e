"""Jobs over whole rows get more tasks as their table grows."""

import pytest
from pyspark.sql import functions as F

from rollcall.operators import clean, dedup, feed, history, quality
from rollcall.plans.clean_store import read_records
from rollcall.sources.tables import read_feed, read_raw

JOBS = {
    "clean": lambda spark, base: clean.clean_enrollment(read_records(spark, base)),
    "merged feed": lambda spark, base: feed.upsert_enrollment_feed(read_raw(spark, base), read_feed(spark, base)),
    "near duplicates": lambda spark, base: quality.near_duplicate_keys(read_records(spark, base)),
    "history": lambda spark, base: history.enrollment_record_history(read_raw(spark, base), read_feed(spark, base)),
}


@pytest.mark.parametrize("job", JOBS)
def test_tasks_follow_the_rows(spark, small_dir, monkeypatch, job):
    whole = JOBS[job](spark, small_dir)
    expected = whole.agg(F.count("*"), F.sum(F.xxhash64(*whole.columns) % 1_000_003)).first()
    monkeypatch.setattr(dedup, "ROWS_A_TASK", 100)
    dealt = JOBS[job](spark, small_dir)
    assert dealt.agg(F.count("*"), F.sum(F.xxhash64(*dealt.columns) % 1_000_003)).first() == expected
    assert dealt.rdd.getNumPartitions() >= read_raw(spark, small_dir).count() // 100


def test_rows_scanned_by_one_task_are_dealt_before_they_are_sorted(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_A_TASK", 600)
    rows = spark.range(1_000).selectExpr("id % 400 AS key", "id").coalesce(1)
    dealt = dedup.dealt_by_key(rows, "key").withColumn("part", F.spark_partition_id())
    assert dealt.groupBy("part").count().agg(F.max("count")).first()[0] <= 600
    assert dealt.groupBy("key").agg(F.count_distinct("part").alias("parts")).where("parts > 1").count() == 0
    assert dealt.count() == 1_000
