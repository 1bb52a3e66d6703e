"""Deduplication of versioned records.

Two rules, both written as aggregations so that Spark combines rows map-side
before the shuffle.  A hot key (one record with very many versions or copies)
is therefore reduced to one row per map task before it reaches a reducer,
instead of landing whole in a single window partition.

A task sorts the whole rows of its keys, so a large table needs more tasks than
a small one: :func:`dealt_by_key` gives it as many as its rows call for.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = "_copies"
RAW_ROWS = "_raw_rows"
VERSIONS = "_versions"
ROWS_A_TASK = 250_000  # some 100 MB of whole enrollment rows


def dealt_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Partition a large table by ``keys``, with at most about ``ROWS_A_TASK`` rows in each part.

    Aggregations and windows over these keys then follow without another
    shuffle.  Without this they would first sort whole rows as they are scanned,
    and a task may scan millions from one compressed file.  A table of one part
    stays as it is.  Rows are counted first, which takes a Parquet table's
    footers only.
    """
    parts = math.ceil(df.count() / ROWS_A_TASK)
    return df.repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism), *keys) if parts > 1 else df


def latest_by(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
              count_columns: bool = False) -> DataFrame:
    """Keep per ``key`` the row that is greatest by ``order``, then by every other column.

    The winner is ``max(struct(order..., other columns in table order))``; struct
    comparison is field by field with NULL lowest, so the choice is total and
    repeatable (no arbitrary pick among ties).  With ``count_columns`` the
    result also carries ``_versions``: rows of the key in ``df``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    winner = F.max(F.struct(*order, *rest)).alias("_w")
    aggs = [winner]
    if count_columns:
        aggs.append(F.count(F.lit(1)).alias(VERSIONS))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(c) if c in keys else F.col("_w")[c].alias(c) for c in df.columns]
    if count_columns:
        cols.append(F.col(VERSIONS))
    return out.select(*cols)


def latest_versions(raw: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Exact dedup followed by keep-latest, with per-key counts for the audit.

    Returns the columns of ``raw`` plus ``_raw_rows`` (rows of the key in raw)
    and ``_versions`` (distinct rows of the key); the two shuffles are hash
    aggregations with partial combine.
    """
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias(COPIES))
    rest = [c for c in raw.columns if c != key and c not in order]
    out = copies.groupBy(key).agg(
        F.max(F.struct(*order, *rest)).alias("_w"),
        F.sum(COPIES).alias(RAW_ROWS),
        F.count(F.lit(1)).alias(VERSIONS),
    )
    cols = [F.col(c) if c == key else F.col("_w")[c].alias(c) for c in raw.columns]
    return out.select(*cols, RAW_ROWS, VERSIONS)
