"""Substring dedup: remove every passage of so many words that also occurs anywhere else.

The texts are cut into fixed blocks of half a passage, so that a repeated
passage holds a whole block wherever it starts.  These blocks are the anchors:
each is looked up among the rolling windows of all texts, at every word.  Only
passages around an anchor that occurs twice can repeat, and these are extended
and compared at full length; together they make up the maximal repeats.

Documents are dealt into slices of a few megabytes by a hash.  A slice asks
each bucket of hashes about its own windows, twice at most for each hash, and
the bucket answers which ones occur again.  So a passage that all documents
share costs a bucket two numbers from each slice, and no pairs are made.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.tables import read_table

PASSAGE = 35  # words
SLICE_BYTES = 12_000_000
ODD, INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)
SHORT, LONG = "<u4", "<u8"  # hashes of blocks, which are confirmed later, and of whole passages


class Texts:
    """The words of a column of texts, one after the other, with a hash for each."""

    def __init__(self, texts: pa.ChunkedArray):
        lists = pc.ascii_split_whitespace(pa.concat_arrays(texts.chunks).fill_null("") if texts.num_chunks else pa.array([], pa.string()))
        found = lists.flatten()
        filled = pc.not_equal(found, "")
        self.words = found.filter(filled)
        ends = np.append(0, np.cumsum(filled.to_numpy(zero_copy_only=False)))
        self.bounds = ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        coded = self.words.dictionary_encode()
        known = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, coded.dictionary.to_pylist())), "<u8").reshape(-1, 2)
        self.hashes = known[coded.indices.to_numpy()]
        sizes = np.diff(self.bounds)
        self.place = np.arange(len(self.words)) - np.repeat(self.bounds[:-1], sizes)  # within the text
        self.left = np.repeat(sizes, sizes) - self.place

    def windows(self, size: int, half: int = 0) -> np.ndarray:
        """A hash of the ``size`` words from each word on, also across texts; 0 at the very end."""
        n, hashes = len(self.words), self.hashes[:, half]
        found = np.zeros(n, np.uint64)
        if n >= size:
            up = np.multiply.accumulate(np.full(n, ODD, np.uint64))
            down = np.multiply.accumulate(np.full(n - size + 1, INVERSE, np.uint64))
            sums = np.append(np.uint64(0), np.cumsum(hashes * up))
            mixed = (sums[size:] - sums[:-size]) * down
            found[:n - size + 1] = (mixed ^ mixed >> np.uint64(31)) * np.uint64(ODD)
        return found


def contained(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in an ordered array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def questions(part: int, buckets: np.ndarray, values: np.ndarray, asked: np.ndarray) -> pa.Table:
    """A slice's hashes for each bucket: all of them, twice at most, and those it wants to know about."""
    order = np.argsort(buckets, kind="stable")
    buckets, values, asked = buckets[order], values[order], asked[order]
    named = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])) if len(buckets) else np.array([], int)
    rows = []
    for a, b in zip(named, np.append(named[1:], len(buckets))):
        seen = np.sort(values[a:b])
        wanted = np.sort(values[a:b][asked[a:b]])
        rows.append((int(buckets[a]), part, seen[np.append([True, True], seen[2:] != seen[:-2])[:len(seen)]].tobytes(),
                     wanted[np.append(True, wanted[1:] != wanted[:-1])[:len(wanted)]].tobytes()))
    kinds = [("bucket", pa.int32()), ("slice", pa.int32()), ("seen", pa.binary()), ("asked", pa.binary())]
    return pa.Table.from_arrays([pa.array(c, k) for c, (_, k) in zip(list(zip(*rows)) or [[]] * 4, kinds)], [n for n, _ in kinds])


QUESTIONS, ANSWERS = "bucket int, slice int, seen binary, asked binary", "slice int, bucket int, again binary"


def answered(asked: DataFrame, kind: str) -> DataFrame:
    """Which of the hashes that each slice asks about occur at least twice among all slices."""

    def answer(table: pa.Table) -> pa.Table:
        seen = np.sort(np.concatenate([np.frombuffer(b.as_py(), kind) for b in table["seen"]]))
        again = seen[1:][seen[1:] == seen[:-1]]
        rows = []
        for row in table.select(["slice", "bucket", "asked"]).to_pylist():
            values = np.frombuffer(row["asked"], kind)
            if len(found := values[contained(values, again)]):
                rows.append((row["slice"], row["bucket"], found.tobytes()))
        return pa.table([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 3, (pa.int32(), pa.int32(), pa.binary()))],
                        ["slice", "bucket", "again"])

    return asked.groupBy("bucket").applyInArrow(answer, ANSWERS)


def known_again(answers: pa.Table, buckets: np.ndarray, values: np.ndarray, kind: str) -> np.ndarray:
    """Which of a slice's hashes its answers name."""
    found = np.zeros(len(values), bool)
    order = np.argsort(buckets, kind="stable")
    ordered = buckets[order]
    for row in answers.to_pylist():
        at = order[np.searchsorted(ordered, row["bucket"]):np.searchsorted(ordered, row["bucket"], "right")]
        found[at] = contained(values[at], np.frombuffer(row["again"], kind))
    return found


def spread(starts: np.ndarray, before: int, size: int) -> np.ndarray:
    """Words that lie in a stretch of ``size`` words that begins ``before`` words ahead of a start."""
    n = len(starts)
    at = np.flatnonzero(starts)
    edges = np.bincount(np.maximum(at - before, 0), minlength=n + 1) - np.bincount(np.minimum(at - before + size, n), minlength=n + 1)
    return np.cumsum(edges)[:n] > 0


def without_repeats(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """The documents, all columns, without the words of any passage that occurs elsewhere, in this document or another.

    A passage is ``passage`` (2 or more) consecutive words, parted by ASCII white space.
    All occurrences go, the first one too, and what goes is decided on the texts as they
    came.  The words that stay are joined by one space, so a text of which nothing stays
    is empty; a NULL text stays NULL.  ``n_words`` and ``n_removed`` are added, in place of
    columns with these names.  Repeated rows are repeats of each other.

    Passages are compared by hashes of 64 bits beside the bucket, so a wrong match is
    as likely as one in 10^12 passages.
    """
    block = (passage + 1) // 2
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / SLICE_BYTES))
    docs = docs.drop("n_words", "n_removed", "slice")
    dealt = docs.withColumn("slice", F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices)).cast("int"))
    by_slice = lambda rows: rows.groupBy("slice")

    def blocks(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = np.flatnonzero(texts.left >= block)
        found = texts.windows(block)[at]
        return at, (found % np.uint64(slices)).astype(np.int32), (found // np.uint64(slices)).astype(SHORT)

    def passages(texts: Texts, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (texts.windows(passage, 1)[at] % np.uint64(slices)).astype(np.int32), texts.windows(passage)[at]

    def ask_blocks(table: pa.Table) -> pa.Table:
        texts = Texts(table["text"])
        at, buckets, values = blocks(texts)
        return questions(table["slice"][0].as_py(), buckets, values, texts.place[at] % block == 0)

    def ask_passages(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = Texts(table["text"])
        at, buckets, values = blocks(texts)
        own = texts.place[at] % block == 0
        at = at[own]
        anchors = np.zeros(len(texts.words), bool)
        anchors[at[known_again(answers, buckets[own], values[own], SHORT)]] = True
        at = np.flatnonzero(spread(anchors, passage - block, passage - block + 1) & (texts.left >= passage))
        buckets, values = passages(texts, at)
        return questions(table["slice"][0].as_py() if len(table) else 0, buckets, values, np.ones(len(at), bool))

    def clean(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = Texts(table["text"])
        at = np.flatnonzero(texts.left >= passage)
        repeated = np.zeros(len(texts.words), bool)
        repeated[at[known_again(answers, *passages(texts, at), LONG)]] = True
        gone = spread(repeated, 0, passage)
        removed = np.append(0, np.cumsum(gone))[texts.bounds]
        left = pa.ListArray.from_arrays(pa.array(texts.bounds - removed, pa.int32()), texts.words.filter(pa.array(~gone)))
        text = pc.if_else(pc.is_valid(table["text"]), pc.binary_join(left, " "), None)
        table = table.drop_columns("slice").set_column(table.schema.get_field_index("text"), "text", text)
        return table.append_column("n_words", pa.array(np.diff(texts.bounds))).append_column("n_removed", pa.array(np.diff(removed)))

    anchors = answered(by_slice(dealt).applyInArrow(ask_blocks, QUESTIONS), SHORT)
    repeats = answered(by_slice(dealt).cogroup(by_slice(anchors)).applyInArrow(ask_passages, QUESTIONS), LONG)
    schema = docs.schema.add("n_words", "long").add("n_removed", "long")
    return by_slice(dealt).cogroup(by_slice(repeats)).applyInArrow(clean, schema)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document go, with a digest of the rest."""
    kept = without_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
