"""Apply the enrollment change feed as a stream.

The current version of a record is the greatest of its versions under one total
order (see :mod:`rollcall.operators.feed`).  Such maxima can be taken in parts
and in any order, so the stream needs no state: every micro-batch is reduced to
its own winners, which go to a log.  The result doesn't depend on how the feed
is cut into micro-batches, on replays, or on stops and restarts, after which
Spark resumes from the last committed offsets.

A log keeps its rows in folders by epoch.  Once the epochs since the last merge
hold a quarter as many rows as the merged table, they are merged into a new
one, so the work follows the batches, and a reader finds one table and a few
batches.  Folders that a merge has replaced are no longer read; they stay until
whoever keeps the storage removes them.

Feed rows with an invalid operation go to a rejects table through a file sink.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.config import CURRENT_YEAR
from rollcall.operators import feed as FD
from rollcall.operators.dedup import dealt_by_key
from rollcall.operators.refresh import matching
from rollcall.sources.schemas import FEED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from rollcall.sources.sinks import checkpoint_dir
from rollcall.sources.tables import path_exists

MERGE_FROM = 0.25  # new rows for each row of the merged table
VERSIONS = T.StructType([*RAW_SCHEMA.fields, T.StructField(FD.ARRIVAL, T.LongType()), T.StructField(FD.OP, T.StringType())])
COUNTS = T.StructType([T.StructField(c, T.LongType()) for c in ("school_key", "student_key", "records")])
STATES = "epoch long, merged long, merged_rows long, new_rows long"
BATCHES = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("change_op", T.StringType()),
                        T.StructField("changes", T.LongType()), T.StructField("first_load_ts", T.TimestampType()),
                        T.StructField("last_load_ts", T.TimestampType())])


class EpochLog:
    """A table kept as its last merge and the micro-batches since then.

    ``combine`` reduces rows to one for each key, and gives the same whether it
    sees all rows at once or what it made of parts of them.  Merges are sorted
    by the first column of the schema, so that a few of its values are found
    without reading the rest.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, combine: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.combine = spark, path, schema, combine

    def _states(self, before: int | None) -> list:
        """The last merge, its rows and those since, after each batch since that merge (and before an epoch)."""
        if not path_exists(self.spark, f"{self.path}/states"):
            return []
        states = self.spark.read.schema(STATES).parquet(f"{self.path}/states")
        rows = states if before is None else states.filter(F.col("epoch") < before)
        last = rows.agg(F.max(F.struct("epoch", "merged")).alias("last"))
        return rows.join(last, F.col("merged") == F.col("last.merged")).select(*rows.columns[:4]).orderBy("epoch").collect()

    def parts(self, before: int | None = None) -> DataFrame:
        """Rows of the last merge and of the batches since, up to an epoch; a key may have several."""
        states = self._states(before)
        paths = [f"{self.path}/{'merged' if s['epoch'] == s['merged'] else 'batches'}/{s['epoch']}" for s in states]
        return self._read(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self.combine(self.parts())

    def add(self, rows: DataFrame, epoch: int) -> DataFrame:
        """Write a batch and return its combined rows; a repeated epoch replaces what it wrote before."""
        states = self._states(epoch)
        merged, merged_rows, new_rows = states[-1][1:] if states else (epoch, 0, 0)
        path = f"{self.path}/{'batches' if states else 'merged'}/{epoch}"
        written = self._write(self.combine(rows), path)
        if not states:
            merged_rows = written
        elif (new_rows := new_rows + written) > MERGE_FROM * merged_rows:
            merged, new_rows = epoch, 0
            merged_rows = self._write(self.combine(self.parts(epoch).unionByName(self._read(path))).orderBy(self.schema[0].name),
                                      f"{self.path}/merged/{epoch}")
        state = self.spark.createDataFrame([(epoch, merged, merged_rows, new_rows)], STATES)
        state.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/states/of={epoch}")
        return self._read(path)

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    @staticmethod
    def _write(df: DataFrame, path: str) -> int:
        rows = Observation()
        df.observe(rows, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        return rows.get["rows"]


def _stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    """A file stream over a table: its folder, or a single file picked out of its parent folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not path_exists(spark, path, as_folder=True):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def _run(writer, available_now: bool):
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _versions(spark: SparkSession, snapshot_path: str, feed_path: str, max_files_per_trigger: int | None) -> DataFrame:
    """Every version of every record: the snapshot's rows, and the feed's as they arrive."""
    snap = _stream(spark, snapshot_path, RAW_SCHEMA, max_files_per_trigger)
    feed = _stream(spark, feed_path, FEED_SCHEMA, max_files_per_trigger)
    return FD.snapshot_versions(snap).unionByName(FD.feed_versions(feed))


def current_versions(spark: SparkSession, out_dir: str) -> EpochLog:
    """The log of current versions; those that delete a record stay in it, so that a late change doesn't revive it."""
    return EpochLog(spark, os.path.join(out_dir, "versions"), VERSIONS, lambda rows: FD.winners(dealt_by_key(rows, FD.KEY)))


def start_current_state(spark: SparkSession, snapshot_path: str, feed_path: str, out_dir: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that keeps the current version of every record.

    Returns ``(state_query, rejects_query)``.  ``out_dir`` holds the log, the
    rejects table and both checkpoints; re-starting with the same ``out_dir``
    resumes where the last run stopped.
    """
    state_q = _run(_versions(spark, snapshot_path, feed_path, max_files_per_trigger).writeStream
                   .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "state"))
                   .foreachBatch(lambda batch, epoch: current_versions(batch.sparkSession, out_dir).add(batch, epoch)), available_now)
    rejects_q = _run(FD.feed_rejects(_stream(spark, feed_path, FEED_SCHEMA, max_files_per_trigger))
                     .writeStream.outputMode("append").format("parquet")
                     .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "rejects"))
                     .option("path", os.path.join(out_dir, "rejects")), available_now)
    return state_q, rejects_q


def read_current_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current records: the winner of each key, deleted ones removed."""
    return FD.without_deleted(current_versions(spark, out_dir).read())


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "rejects"))


def _added_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("batch_id", "change_op").agg(
        F.sum("changes").alias("changes"), F.min("first_load_ts").alias("first_load_ts"), F.max("last_load_ts").alias("last_load_ts"))


def batch_counts(spark: SparkSession, out_dir: str) -> EpochLog:
    return EpochLog(spark, os.path.join(out_dir, "counts"), BATCHES, _added_counts)


def start_batch_counts(spark: SparkSession, feed_path: str, out_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream counting feed changes per load batch and operation."""
    feed = _stream(spark, feed_path, FEED_SCHEMA, max_files_per_trigger)
    return _run(feed.writeStream.option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "counts"))
                .foreachBatch(lambda batch, epoch: batch_counts(batch.sparkSession, out_dir).add(FD.feed_batch_counts(batch), epoch)),
                available_now)


def read_batch_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return batch_counts(spark, out_dir).read()


def _summed_records(rows: DataFrame) -> DataFrame:
    return rows.groupBy("school_key", "student_key").agg(F.sum("records").alias("records"))


def student_records(spark: SparkSession, out_dir: str) -> EpochLog:
    """The log of how many live records of the year each student has at each school."""
    return EpochLog(spark, os.path.join(out_dir, "students"), COUNTS, _summed_records)


def _counted(versions: DataFrame, year: int, sign: int) -> DataFrame:
    """One count, up or down, for every version that is a live record of the year."""
    live = FD.without_deleted(versions).filter((F.col("school_year") == year) & (F.col("sys_delete_status") == 0))
    return live.select("school_key", "student_key", F.lit(sign).cast("long").alias("records"))


def start_current_year_headcount(spark: SparkSession, snapshot_path: str, feed_path: str, out_dir: str,
                                 year: int = CURRENT_YEAR, max_files_per_trigger: int | None = None,
                                 available_now: bool = True):
    """Keep the current versions and, with every micro-batch, the records of ``year`` per school and student.

    A batch takes back what the former versions of its own records counted,
    and counts the new ones, so updates, deletes and moves need no recount.
    """

    def on_batch(batch: DataFrame, epoch: int) -> None:
        log = current_versions(batch.sparkSession, out_dir)
        new = log.add(batch, epoch)
        first, last = new.agg(F.min(FD.KEY), F.max(FD.KEY)).first()
        former = FD.winners(matching(log.parts(epoch).filter(F.col(FD.KEY).between(first, last)), new.select(FD.KEY)))
        present = FD.winners(former.unionByName(new))
        student_records(batch.sparkSession, out_dir).add(_counted(former, year, -1).union(_counted(present, year, 1)), epoch)

    return _run(_versions(spark, snapshot_path, feed_path, max_files_per_trigger).writeStream
                .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "headcount")).foreachBatch(on_batch), available_now)


def read_latest_headcount(spark: SparkSession, out_dir: str) -> DataFrame:
    """Students and records per school that has a record; a record without a student counts as a record only."""
    present = student_records(spark, out_dir).read().filter(F.col("records") > 0)
    return present.groupBy("school_key").agg(F.count("student_key").alias("students"), F.sum("records").alias("records"))


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one streaming run under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"rollcall-{label}-{uuid.uuid4().hex}")
