"""Every version of every enrollment record, with the time in which it was valid.

Reports and forecasts can be rerun on the data of any date: the rows valid then
are those with ``last_updated_ts <= date < valid_to``, NULL counting as open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.dedup import dealt_by_key
from rollcall.operators.feed import ARRIVAL, KEY, OP, feed_versions, snapshot_versions
from rollcall.sources.schemas import RAW_COLUMNS

TS = "last_updated_ts"
SPAN, SPAN_DAYS = "_span", 30


def _versions_by_time(versions: DataFrame) -> DataFrame:
    """Per record and time of change the version that wins: the latest arrival, then as in cleaning."""
    rest = [c for c in (ARRIVAL, "created_ts", *RAW_COLUMNS, OP) if c not in (KEY, TS)]
    order = list(dict.fromkeys(rest))
    best = versions.groupBy(KEY, SPAN, TS).agg(F.max(F.struct(*order)).alias("_best"))
    return best.select(KEY, SPAN, TS, *[F.col(f"_best.{c}").alias(c) for c in order])


def _with_next_change(versions: DataFrame) -> DataFrame:
    """Add ``valid_to``, the time of the record's next version.

    The versions of a record are split into spans of 30 days, so that a record
    with very many changes isn't sorted in one task.  The last version of a span
    takes the first time of the next span that has any.
    """
    firsts = versions.groupBy(KEY, SPAN).agg(F.min(TS).alias("_first"))
    after = firsts.select(KEY, SPAN, F.lead("_first").over(Window.partitionBy(KEY).orderBy(SPAN)).alias("_after"))
    within = F.lead(TS).over(Window.partitionBy(KEY, SPAN).orderBy(TS))
    return (versions.withColumn("_within", within).join(after, [KEY, SPAN], "left")
            .withColumn("valid_to", F.coalesce("_within", "_after")))


def enrollment_record_history(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """The 24 raw columns of every version, and ``valid_to``, NULL for the current one.

    A version holds from its ``last_updated_ts`` (NULL: from the beginning) to
    the next one of its record.  Late changes take their place between others,
    copies and replays add nothing.  A deletion ends the version before it and
    has no row of its own.  ``enrollment_annualized_key`` must not be NULL.
    """
    versions = snapshot_versions(raw).unionByName(feed_versions(feed)).withColumn(
        SPAN, F.coalesce(F.floor(F.unix_seconds(TS) / (SPAN_DAYS * 86_400)), F.lit(-2**40)))
    versions = _versions_by_time(dealt_by_key(versions, KEY, SPAN))
    return (_with_next_change(versions).filter(F.coalesce(F.col(OP) != "D", F.lit(True)))
            .select(*RAW_COLUMNS, "valid_to"))
