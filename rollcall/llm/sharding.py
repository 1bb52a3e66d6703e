"""Histogram sort: split documents into shards of nearly equal bytes.

Documents are ordered by the hash of their text and then by id, so that equal
texts lie together.  Candidate boundaries (probes) between shards are refined
round by round: every round counts, exactly and in every partition, the bytes
between the probes, and looks again only inside the gap that holds the wanted
cut.  Once every cut is within the tolerance, the rows are exchanged once.
A group of equal texts is cut only if keeping it whole would break the
tolerance, so even one text with a third of all rows leaves the shards even.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.sources.sinks import cut_lineage
from rollcall.sources.tables import read_table

Key = tuple[int, int]  # text hash, document id
LEAST, MOST = -(2**63), 2**63 - 1
PROBES = 31
COUNTS = "gap int, size long, rows long, lo_hash long, lo_id long, hi_hash long, hi_id long"


def sort_keys(text: Column, doc_id: Column) -> list[Column]:
    """Columns of the sort order, and the size of a row: its UTF-8 bytes and one more (NULL text: none)."""
    return [F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_hash"), doc_id.cast("long").alias("doc_id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size")]


def _gap_counter(probes: list[Key]):
    """A task function that sums sizes and finds the outermost keys between sorted probes."""
    probe_hash = np.array([p[0] for p in probes], dtype=np.int64)
    probe_id = np.array([p[1] for p in probes], dtype=np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            order = np.lexsort((rows["doc_id"], rows["text_hash"]))
            hashes, ids = rows["text_hash"].to_numpy()[order], rows["doc_id"].to_numpy()[order]
            below = np.append(0, np.cumsum(rows["size"].to_numpy()[order]))
            at, end = np.searchsorted(hashes, probe_hash), np.searchsorted(hashes, probe_hash, side="right")
            for i in np.flatnonzero(end > at):
                at[i] += np.searchsorted(ids[at[i]:end[i]], probe_id[i])
            first, last = np.append(0, at), np.append(at, len(ids))
            gap = np.flatnonzero(last > first)
            first, last = first[gap], last[gap]
            yield pd.DataFrame({
                "gap": gap, "size": below[last] - below[first], "rows": last - first,
                "lo_hash": hashes[first], "lo_id": ids[first], "hi_hash": hashes[last - 1], "hi_id": ids[last - 1]})

    return count


def _gaps(keys: DataFrame, probes: list[Key]) -> list:
    """Per gap between probes that holds rows: total size, rows, smallest and largest key (in order)."""
    return (keys.mapInPandas(_gap_counter(probes), COUNTS).groupBy("gap")
            .agg(F.sum("size").alias("size"), F.sum("rows").alias("rows"),
                 F.min(F.struct("lo_hash", "lo_id")).alias("lo"), F.max(F.struct("hi_hash", "hi_id")).alias("hi"))
            .orderBy("gap").collect())


def _probes(lo: Key, hi: Key) -> set[Key]:
    """Evenly spaced keys above ``lo`` and up to ``hi``; between texts, unless one text fills the range."""
    (a, b) = (lo[0], hi[0]) if lo[0] < hi[0] else (lo[1], hi[1])
    steps = {b - (b - a) * i // (PROBES + 1) for i in range(PROBES + 1)}
    return {(x, LEAST) if lo[0] < hi[0] else (lo[0], x) for x in steps}


def shard_cuts(keys: DataFrame, shards: int, tolerance: float = 0.005) -> list[Key]:
    """First keys of shards 1, 2, ...: each cut is off by at most ``tolerance`` shards,
    or else lies at the nearest document.  The driver sees a few hundred counts a round."""
    found: dict[int, Key] = {}
    probes: set[Key] = set()
    total = 0
    while True:
        wanted: set[Key] = set()
        below, gaps = 0, _gaps(keys, sorted(probes))
        total = total or sum(g["size"] for g in gaps)
        for n, gap in enumerate(gaps):
            after = gaps[n + 1]["lo"] if n + 1 < len(gaps) else (MOST, MOST)
            for k in (k for k in range(1, shards) if k not in found):
                goal = total * k / shards
                if not below <= goal <= below + gap["size"]:
                    continue
                off, cut = min((goal - below, tuple(gap["lo"])), (below + gap["size"] - goal, tuple(after)))
                if off <= tolerance * total / shards or tuple(gap["lo"]) == tuple(gap["hi"]):
                    found[k] = cut
                else:
                    wanted |= {tuple(gap["lo"]), tuple(after)} | _probes(gap["lo"], gap["hi"])
            below += gap["size"]
        if not wanted:
            return [found[k] for k in sorted(found)]
        probes = wanted


def shard_of(text_hash: Column, doc_id: Column, cuts: list[Key]) -> Column:
    """Shard of a row: how many cuts lie at or below its key."""
    after = [((text_hash > h) | ((text_hash == h) & (doc_id >= i))).cast("int") for h, i in cuts]
    return sum(after, F.lit(0))


def assign_shards(docs: DataFrame, shards: int, tolerance: float = 0.005) -> DataFrame:
    """Shard and slot of every document: ``doc_id, size, text_crc32, shard, slot``.

    Slots count from 0 in every shard without gaps, in sort order.  ``docs``
    needs ``doc_id`` and ``text``; other columns are ignored.  A NULL text
    counts as empty, repeated rows each get a slot, and an empty table gives
    no rows.
    """
    keys = cut_lineage(docs.select(*sort_keys(F.col("text"), F.col("doc_id")),
                                   F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")))
    order = ["shard", "text_hash", "doc_id"]
    placed = (keys.withColumn("shard", shard_of(F.col("text_hash"), F.col("doc_id"), shard_cuts(keys, shards, tolerance)))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .select("doc_id", "size", "text_crc32", "shard", F.spark_partition_id().alias("part"),
                      F.monotonically_increasing_id().alias("place")))
    placed = cut_lineage(placed)
    # One row for each partition and shard: how many rows of the shard lie in earlier partitions.
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
              .select("shard", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return placed.join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") + F.col("shift")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, tolerance: float = 0.005) -> None:
    """Write documents, all columns, as one folder ``shard=N`` for each shard, sorted, by one exchange."""
    text_hash, doc_id, size = sort_keys(F.col("text"), F.col("doc_id"))
    cuts = shard_cuts(cut_lineage(docs.select(text_hash, doc_id, size)), shards, tolerance)
    order = ["shard", text_hash, "doc_id"]
    (docs.withColumn("shard", shard_of(text_hash, F.col("doc_id"), cuts))
     .repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("shard").parquet(path))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = assign_shards(read_table(spark, sf_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
