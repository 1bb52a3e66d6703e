"""SimHash near-duplicates: fingerprints that differ in a few bits are linked.

A fingerprint's 64 bits fall into 32 segments of two bits.  The number of set
bits of each segment embeds the fingerprint in a 32-dimensional grid, where
the Manhattan distance never exceeds the number of differing bits.  If two
points lie within distance d, and the dimensions are dealt into d + 2 groups,
they agree fully in at least two groups.  So every fingerprint goes to one grid
cell for each pair of groups, and near points share a cell.  Inside a cell the
Manhattan distance is the first test and the exact bit distance the second.

Only different fingerprints are compared, and a cell gives a chain of links
that spans its near points, not all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.components import components
from rollcall.sources.sinks import cut_lineage
from rollcall.sources.tables import read_table

SEED = 42
SEGMENT_BITS, SEGMENTS = 2, 32
LOW_BITS = 0x5555555555555555
SHORT_RUN = 24


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """XXH64 of every run of so many words, A-Z in lower case, parted by one space."""
    found = text.encode().lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    joined = b" ".join(found)
    ends = list(accumulate(map(len, found), lambda end, n: end + 1 + n))
    starts = [0, *(e + 1 for e in ends[:-1])]
    parts = map(joined.__getitem__, map(slice, starts, ends[min(words, len(found)) - 1:]))
    count = max(1, len(found) - words + 1)
    return np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), dtype=np.uint64, count=count)


def simhash(text: str, words: int) -> int:
    """Bit i is set if it is set in over half the shingle hashes; 0 for a text without words."""
    hashes = shingle_hashes(text, words)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    over_half = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(over_half, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, words: int = 4) -> Column:
    """SimHash of a text column as a signed 64-bit integer; NULL counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return of(F.coalesce(text, F.lit("")))


def grid_point(fingerprint: Column) -> Column:
    """The count of set bits in each segment: 00, 01 or 11 for none, one or two.

    In this form the Manhattan distance of two points is the bit distance of their codes.
    """
    high = F.shiftrightunsigned(fingerprint, 1)
    return fingerprint.bitwiseOR(high).bitwiseAND(F.lit(LOW_BITS)).bitwiseOR(
        F.shiftleft(fingerprint.bitwiseAND(high).bitwiseAND(F.lit(LOW_BITS)), 1))


def cell_masks(max_distance: int) -> list[int]:
    """For each pair of groups of dimensions, the bits of a grid point that lie in them."""
    groups = max_distance + 2
    masks = []
    for pair in combinations(range(groups), 2):
        bits = sum(3 << (SEGMENT_BITS * s) for s in range(SEGMENTS) if s % groups in pair)
        masks.append(bits - (1 << 64) if bits >> 63 else bits)
    return masks


def _chain(point: np.ndarray, near: int) -> list[tuple[int, int]]:
    """Links that span the near points of one cell; a point that is linked is not compared with its like again."""
    codes = (point[:, 0], point[:, 1])
    left, links = np.arange(len(point)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            close = np.bitwise_count(codes[0][left] ^ codes[0][at]) <= near
            close[close] = np.bitwise_count(codes[1][left[close]] ^ codes[1][at]) <= near
            links += [(at, x) for x in left[close]]
            queue += left[close].tolist()
            left = left[~close]
    return links


def _cell_links(near: int):
    """A task function: links within each cell, from rows sorted by cell."""

    def of(rows: pd.DataFrame) -> pd.DataFrame:
        cell = rows[["mask", "cell"]].to_numpy()
        point = rows[["point", "fingerprint"]].to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.append(True, (cell[1:] != cell[:-1]).any(axis=1)))
        length = np.diff(np.append(starts, len(cell)))
        small = np.repeat(length <= SHORT_RUN, length)
        run = np.repeat(np.arange(len(starts)), length)
        links = []
        for step in range(1, min(SHORT_RUN, length.max())):
            at = np.flatnonzero((run[step:] == run[:-step]) & small[step:])
            for code in (0, 1):
                at = at[np.bitwise_count(point[at, code] ^ point[at + step, code]) <= near]
            links.append(np.column_stack((at, at + step)))
        for i in np.flatnonzero(length > SHORT_RUN):
            links.append(np.array(_chain(point[starts[i]:starts[i] + length[i]], near), dtype=int).reshape(-1, 2) + starts[i])
        ends = np.concatenate(links) if links else np.empty((0, 2), dtype=int)
        prints = rows["fingerprint"].to_numpy()
        return pd.DataFrame({"a": prints[ends[:, 0]], "b": prints[ends[:, 1]]})

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for rows in batches:
            if not len(rows):
                continue
            last = rows["cell"].iloc[-1], rows["mask"].iloc[-1]
            open_from = int(((rows["cell"] != last[0]) | (rows["mask"] != last[1])).to_numpy()[::-1].argmax())
            cut = len(rows) - open_from if open_from else 0
            if cut:  # else the whole batch belongs to one cell that may go on
                yield of(pd.concat([*held, rows.iloc[:cut]]))
                held = []
            held.append(rows.iloc[cut:])
        if held:
            yield of(pd.concat(held))

    return task


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within the bit distance."""
    point = grid_point(F.col("fingerprint"))
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("point").bitwiseAND(F.lit(m)).alias("cell"))
                                for i, m in enumerate(cell_masks(max_distance))]))
    rows = (prints.select("fingerprint", point.alias("point"))
            .select("fingerprint", "point", cells.alias("at")).select("fingerprint", "point", "at.mask", "at.cell"))
    return (rows.repartition("mask", "cell").sortWithinPartitions("mask", "cell")
            .mapInPandas(_cell_links(max_distance), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked: ``doc_id, fingerprint, component_id``.

    Fingerprints link at ``max_distance`` or fewer differing bits, and links
    chain; ``component_id`` is the smallest ``doc_id`` reachable.  Texts that
    are NULL or have no word share fingerprint 0.  Repeated rows stay; rows
    without a ``doc_id`` get the group of the others.  Other columns are
    ignored, and an empty table gives no rows.
    """
    prints = cut_lineage(docs.select("doc_id", fingerprints(F.col("text"), words).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(near_links(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(first, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    groups = near_duplicates(read_table(spark, sf_dir, "documents"), words=4, max_distance=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
