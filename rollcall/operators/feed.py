"""Applying the enrollment change feed to the raw snapshot.

Every version of a record (snapshot rows and applicable feed rows) competes
under one total order: greatest ``last_updated_ts`` (NULL lowest), then the
later arrival (snapshot before every feed row, feed rows by ``change_id``),
then ``created_ts`` and the remaining columns as in cleaning.  The current
version is the maximum under that order, so merging is associative,
commutative and idempotent: the result does not depend on how the feed is
batched, and a replayed batch changes nothing.  A winning ``D`` change
removes the record.

The merge is a grouped ``max(struct(...))`` per key: a hash aggregation with
map-side combine, safe for keys with very many versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.config import FEED_OPS
from rollcall.operators.dedup import dealt_by_key
from rollcall.sources.schemas import RAW_COLUMNS

KEY = "enrollment_annualized_key"
ARRIVAL, OP = "_arrival", "_op"
_ORDER_HEAD = ("last_updated_ts", ARRIVAL, "created_ts")


def valid_op():
    return F.coalesce(F.col("change_op").isin(*FEED_OPS), F.lit(False))


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Feed rows whose ``change_op`` is not exactly U, I or D; never applied."""
    return (feed.filter(~valid_op())
            .select("change_id", "batch_id", "change_op", KEY, F.lit("bad_op").alias("reason")))


def snapshot_versions(raw: DataFrame) -> DataFrame:
    """Snapshot rows as versions: arrival NULL (before all feed rows), no operation."""
    return raw.select(*RAW_COLUMNS, F.lit(None).cast("long").alias(ARRIVAL), F.lit(None).cast("string").alias(OP))


def feed_versions(feed: DataFrame) -> DataFrame:
    """Applicable feed rows as versions: arrival = change_id."""
    return feed.filter(valid_op()).select(*RAW_COLUMNS, F.col("change_id").alias(ARRIVAL),
                                          F.col("change_op").alias(OP))


def winners(versions: DataFrame) -> DataFrame:
    """Current version per key (still carrying ``_arrival`` and ``_op``)."""
    rest = [c for c in RAW_COLUMNS if c != KEY and c not in _ORDER_HEAD]
    w = versions.groupBy(KEY).agg(F.max(F.struct(*_ORDER_HEAD, *rest, OP)).alias("_w"))
    return w.select(KEY, *[F.col(f"_w.{c}").alias(c) for c in RAW_COLUMNS if c != KEY],
                    F.col(f"_w.{ARRIVAL}").alias(ARRIVAL), F.col(f"_w.{OP}").alias(OP))


def without_deleted(current: DataFrame) -> DataFrame:
    """Current versions that don't delete their record, in the 24 raw columns."""
    return current.filter(~F.coalesce(F.col(OP) == "D", F.lit(False))).select(*RAW_COLUMNS)


def current_state(versions: DataFrame) -> DataFrame:
    """Winning versions without deleted records, in the 24 raw columns."""
    return without_deleted(winners(versions))


def upsert_enrollment_feed(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge the change feed into the raw snapshot: the current version of every record."""
    return current_state(dealt_by_key(snapshot_versions(raw).unionByName(feed_versions(feed)), KEY))


def feed_replays(feed: DataFrame) -> DataFrame:
    """Feed rows repeating an earlier row (all record columns and the operation equal).

    Identical rows are grouped by an aggregation (map-side combine), and only
    groups with more than one row are joined back, NULL-safely, to name the
    replays and their original.
    """
    cols = list(RAW_COLUMNS) + ["change_op"]
    groups = (feed.groupBy(*cols)
              .agg(F.min(F.struct("change_id", "batch_id")).alias("_orig"), F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") > 1).drop("_n"))
    g = groups.select(*[F.col(c).alias(f"_g_{c}") for c in cols], "_orig")
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"_g_{c}"))
        cond = e if cond is None else cond & e
    joined = feed.join(g, cond)
    return (joined.filter(F.col("change_id") != F.col("_orig.change_id"))
            .select("change_id", F.col("_orig.change_id").alias("original_change_id"),
                    "batch_id", F.col("_orig.batch_id").alias("original_batch_id")))


def late_feed_changes(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Applicable changes older than the current version of their record when they arrive.

    The snapshot side is pre-aggregated to one max timestamp per key; only the
    (much smaller) feed is windowed per key in arrival order.
    """
    snap = raw.groupBy(KEY).agg(F.max("last_updated_ts").alias("_snap_ts"))
    changes = feed.filter(valid_op()).select("change_id", KEY, "last_updated_ts")
    w = Window.partitionBy(KEY).orderBy("change_id").rowsBetween(Window.unboundedPreceding, -1)
    changes = changes.withColumn("_feed_ts", F.max("last_updated_ts").over(w))
    joined = changes.join(snap, KEY, "left")
    current = F.greatest(F.col("_snap_ts"), F.col("_feed_ts"))
    micros = F.unix_micros(current) - F.unix_micros(F.col("last_updated_ts"))
    return (joined.withColumn("current_ts", current)
            .filter(F.col("last_updated_ts") < F.col("current_ts"))
            .select("change_id", KEY, "last_updated_ts", "current_ts",
                    F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("lag_days")))


def feed_batch_counts(feed: DataFrame) -> DataFrame:
    """Changes per load batch and operation, with first and last load time."""
    return feed.groupBy("batch_id", "change_op").agg(
        F.count(F.lit(1)).alias("changes"), F.min("load_ts").alias("first_load_ts"),
        F.max("load_ts").alias("last_load_ts"))
