"""Writers: overwrite a table, gate a write on checks, read a table back.

Outputs are parquet datasets under a caller-given directory.  Writes are
whole-dataset overwrites, so re-running a job after a lost executor or a
failed attempt replaces the partial output instead of appending to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class ChecksFailedError(RuntimeError):
    """Raised when a gated write finds a failing check."""


class ReadBackMismatchError(RuntimeError):
    """Raised when a written table does not read back as written."""


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder and register it.

    The folder comes from ``spark.checkpoint.dir``; it must be storage every
    executor can reach.  Where the setting is unset, a folder in the SQL
    warehouse is used, which executors share as well.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the copy.

    Used where one intermediate feeds several actions (checks, audit, write),
    so each action reads the checkpoint instead of re-running the shuffles,
    and a lost executor does not force recomputation from the raw scan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Overwrite the parquet dataset at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back_count(spark: SparkSession, path: str, expected_rows: int) -> int:
    """Re-read a written table and confirm its row count."""
    got = spark.read.parquet(path).count()
    if got != expected_rows:
        raise ReadBackMismatchError(f"{path}: wrote {expected_rows} rows, read back {got}")
    return got


def failed_checks(checks: DataFrame) -> list:
    """Rows of a ``(check, passed, ...)`` frame that did not pass (small, one action)."""
    return [r for r in checks.collect() if not r["passed"]]


def require_passed(checks: DataFrame) -> None:
    """Raise :class:`ChecksFailedError`, naming the checks, unless all passed."""
    bad = failed_checks(checks)
    if bad:
        names = ", ".join(f"{r['check']} ({r['failures']})" for r in bad)
        raise ChecksFailedError(f"not written, failing checks: {names}")


def write_if_passed(df: DataFrame, checks: DataFrame, path: str) -> int:
    """Write ``df`` only when every check passes, then verify by reading back.

    The row count is taken with ``observe`` during the write itself, so the
    data is not scanned twice.  Returns the number of rows written.
    """
    require_passed(checks)
    obs = Observation("write_rows")
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    rows = obs.get["rows"]
    read_back_count(df.sparkSession, path, rows)
    return rows
