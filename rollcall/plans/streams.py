"""Streaming reports over the change feed, each run to completion.

Each call starts the stream with an ``availableNow`` trigger in a fresh run
folder under the shared checkpoint folder, waits until all available input
is processed, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.tables import table_path
from rollcall.streaming import feed_stream as S


def _wait(*queries):
    for q in queries:
        q.awaitTermination()


def stream_feed_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every record after streaming the whole feed."""
    out = S.new_run_dir(spark, "feed-state")
    _wait(*S.start_current_state(spark, table_path(base_dir, "enrollment_raw"),
                                 table_path(base_dir, "enrollment_feed"), out))
    return S.read_current_state(spark, out)


def stream_feed_batch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed changes per load batch and operation, counted by a stream."""
    out = S.new_run_dir(spark, "feed-counts")
    _wait(S.start_batch_counts(spark, table_path(base_dir, "enrollment_feed"), out))
    return S.read_batch_counts(spark, out)


def stream_current_year_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-year headcount per school, maintained as the feed streams in."""
    out = S.new_run_dir(spark, "headcount")
    _wait(S.start_current_year_headcount(spark, table_path(base_dir, "enrollment_raw"),
                                         table_path(base_dir, "enrollment_feed"), out))
    return S.read_latest_headcount(spark, out)
