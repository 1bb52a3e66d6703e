"""Change-feed reports: the merged current state, rejects, replays, late changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import feed as FD
from rollcall.sources.tables import read_feed, read_raw


def upsert_enrollment_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version of every enrollment record after applying the feed."""
    return FD.upsert_enrollment_feed(read_raw(spark, base_dir), read_feed(spark, base_dir))


def feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows with an operation that cannot be applied."""
    return FD.feed_rejects(read_feed(spark, base_dir))


def feed_replays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows that repeat an earlier change."""
    return FD.feed_replays(read_feed(spark, base_dir))


def late_feed_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes older than the current version of their record."""
    return FD.late_feed_changes(read_raw(spark, base_dir), read_feed(spark, base_dir))
