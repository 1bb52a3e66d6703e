"""Pack documents into training sequences, like with like.

Documents are dealt into shards of bounded size by their likeness to topics, which
are found by k-means on a sample, so related documents meet.  Each shard has its
own BM25 inverted index over token ids.  A window starts with a seed document; the
index returns the seed's nearest unused documents, which fill the window, the
best first.  The best one that no longer fits is cut to close the gap, and its
rest is the seed of the next window.  So only the last window of a shard has
padding.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.bpe import byte_letters, default_vocabulary
from rollcall.sources.sinks import checkpoint_dir
from rollcall.sources.tables import read_table

WINDOW = 2048
END = 1
SHARD_BYTES = 6_000_000
K1, B = 1.2, 0.75
SPARSE = 0.85  # an index with a smaller share of unused documents is made anew from these
SAMPLE = 16_000  # documents that topics are learned from, at most
DIMENSIONS = 2_048
ROUNDS = 8
TOGETHER = 200  # texts that a task encodes, or compares with topics, at once
# Words as the vocabulary was built on: contractions, letters, digits, other marks, white space.
# All but white space is one group without look-ahead or possessive runs, which is matched in a single pass.
PATTERN = r"(?:'(?:[stmd]|re|ve|ll)| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+))|\s++$|\s+(?!\S)|\s"


@lru_cache(maxsize=2)
def tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a ``tokenizers`` file, whose ids are in the order of its merges."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    value = {c: b for b, c in byte_letters().items()}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(map(value.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def counted(docs: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, term and times of all terms below ``size``, by document and term."""
    narrow = np.min_scalar_type(max(len(docs) * size, 1))  # narrow numbers sort faster
    pairs = np.concatenate([d[d < size].astype(narrow) + narrow.type(i * size) for i, d in enumerate(docs)])
    pairs, times = np.unique(pairs, return_counts=True)
    return *np.divmod(pairs.astype(np.int64), size), times


class Index:
    """BM25 inverted index of one shard's documents, given as arrays of token ids."""

    def __init__(self, docs: list[np.ndarray]):
        self.length = length = np.fromiter(map(len, docs), dtype=np.int64, count=len(docs))
        size = 1 + max((int(d.max()) for d in docs if len(d)), default=0)
        doc, term, times = counted(docs, size)
        held = np.bincount(term, minlength=size)
        idf = np.log(1 + (len(docs) - held + 0.5) / (held + 0.5))
        weight = idf[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * length[doc] / length.mean()))
        self.ends = np.append(0, np.cumsum(held))
        by_term = np.argsort(term.astype(np.min_scalar_type(size)), kind="stable")
        self.doc, self.weight = doc[by_term], weight[by_term]
        # All terms that another document has too are a document's query.
        asked = np.flatnonzero(held[term] > 1)
        first = np.searchsorted(doc[asked], np.arange(len(docs) + 1))
        self.query = [term[asked[a:b]] for a, b in zip(first[:-1], first[1:])]
        self.unused = np.ones(len(docs), dtype=bool)
        self.listed = len(docs)

    def _forget_used(self) -> None:
        """Take used documents out of the lists once they are a good part of them, so that searches get shorter."""
        left = np.count_nonzero(self.unused)
        if left < SPARSE * self.listed:
            kept = self.unused[self.doc]
            self.ends = np.append(0, np.cumsum(kept))[self.ends]
            self.doc, self.weight, self.listed = self.doc[kept], self.weight[kept], left

    def neighbours(self, seed: int) -> np.ndarray:
        """Unused documents that share a term with the seed, the nearest first."""
        self._forget_used()
        terms = self.query[seed]
        first, held = self.ends[terms], self.ends[terms + 1] - self.ends[terms]
        at = np.repeat(first - np.cumsum(held) + held, held) + np.arange(held.sum())  # the terms' lists, one after the other
        scores = np.bincount(self.doc[at], self.weight[at], minlength=len(self.unused))
        found = np.flatnonzero((scores > 0) & self.unused)
        return found[np.argsort(-scores[found], kind="stable")]


def pack(docs: list[np.ndarray], window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces of documents in windows: document, start, length, window number, offset in the window."""
    pieces: list[tuple[int, int, int, int, int]] = []
    index = Index(docs) if docs else None
    number = offset = 0

    def put(doc: int, start: int, length: int) -> None:
        nonlocal number, offset
        while length:
            part = min(length, window - offset)
            pieces.append((doc, start, part, number, offset))
            start, length, offset = start + part, length - part, offset + part
            if offset == window:
                number, offset = number + 1, 0

    for seed in range(len(docs)):
        rest = 0
        while index.unused[seed] or rest:
            if not rest:
                at, rest = seed, len(docs[seed])
                index.unused[at] = False
            put(at, len(docs[at]) - rest, rest)
            rest, cut = 0, None
            if not offset:
                continue
            found = index.neighbours(at)
            lengths = index.length[found]
            while offset and len(found):
                fits = lengths <= window - offset
                first = int(fits.argmax()) if fits.any() else len(found)
                if first and cut is None:
                    cut = found[0]
                if first < len(found):
                    index.unused[found[first]] = False
                    put(found[first], 0, int(lengths[first]))
                found, lengths = found[first + 1:], lengths[first + 1:]
            if offset and cut is not None:
                index.unused[cut] = False
                gap = window - offset
                put(cut, 0, gap)
                at, rest = cut, len(docs[cut]) - gap
    return pieces


class Topics:
    """Topics of a corpus: centres of TF-IDF vectors, whose terms are spread over a fixed number of dimensions."""

    def __init__(self, sample: list[np.ndarray], topics: int):
        terms = [np.unique(d) for d in sample]
        held = np.bincount(np.concatenate(terms))
        # A term of one document in the sample links no two of them.
        self.idf = np.where(held > 1, np.log(len(sample) / np.maximum(held, 1)), 0).astype(np.float32)
        rng = np.random.default_rng(0)
        self.dimension, self.sign = rng.integers(0, DIMENSIONS, len(held)), rng.choice([-1.0, 1.0], len(held))
        vectors = self.vectors(sample)
        self.centres = vectors[rng.choice(len(sample), min(topics, len(sample)), replace=False)]
        for _ in range(ROUNDS):
            nearest = self._nearest(vectors)
            order = np.argsort(nearest, kind="stable")
            used, first = np.unique(nearest[order], return_index=True)
            sums = np.add.reduceat(vectors[order], first)
            self.centres[used] = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)

    def vectors(self, docs: list[np.ndarray]) -> np.ndarray:
        """A vector of length 1 for each document, or 0 if it has no known term."""
        out = np.zeros((len(docs), DIMENSIONS), dtype=np.float32)
        for a in range(0, len(docs), TOGETHER):
            part = out[a:a + TOGETHER]
            doc, terms, times = counted(docs[a:a + TOGETHER], len(self.idf))
            part += np.bincount(doc * DIMENSIONS + self.dimension[terms], self.sign[terms] * self.idf[terms] * (1 + np.log(times)),
                                part.size).reshape(part.shape)
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def _nearest(self, vectors: np.ndarray) -> np.ndarray:
        return np.concatenate([(vectors[a:a + 1_000] @ self.centres.T).argmax(axis=1) for a in range(0, len(vectors), 1_000)])

    def nearest(self, docs: list[np.ndarray]) -> np.ndarray:
        """The topic of each document."""
        return self._nearest(self.vectors(docs))


def _encoded(vocabulary: str, topics: Topics | None):
    """A task function: token ids and topic of each text.  Only a few texts at a time leave their Arrow batch."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, end = tokenizer(vocabulary), np.array([END], dtype=np.uint32)
        for rows in batches:
            for a in range(0, rows.num_rows, TOGETHER):
                part = rows.slice(a, TOGETHER)
                ids = [np.append(encoding.encode_to_numpy(t, allowed_special="all"), end).astype("<u4") for t in part["text"].to_pylist()]
                topic = topics.nearest(ids) if topics else np.zeros(len(ids))
                yield pa.RecordBatch.from_arrays([pa.array(topic.astype(np.int32)), part["doc_id"], pa.array([d.tobytes() for d in ids], pa.binary())],
                                                 names=["topic", "doc_id", "ids"])

    return encode


ENCODED = "topic int, doc_id long, ids binary"


def dealt(docs: DataFrame, vocabulary: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Deal documents (``doc_id, text``, no NULL text) into shards: ``shard, doc_id, ids``.

    Documents of one topic share a shard.  A topic that is larger than a shard
    gets several, and its documents are dealt to these by hash.
    """
    spark = docs.sparkSession
    size, count = docs.agg(F.sum(F.octet_length("text").cast("long")), F.count("*")).first()
    shards, topics = max(1, math.ceil((size or 0) / shard_bytes)), None
    if shards > 1:
        wanted = min(SAMPLE, 20 * shards)
        some = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)) < wanted) if wanted < count else docs
        sample = [np.frombuffer(r["ids"], dtype="<u4") for r in some.mapInArrow(_encoded(vocabulary, None), ENCODED).select("ids").limit(2 * SAMPLE).collect()]
        topics = Topics(sample, min(shards, SAMPLE // 4)) if sample else None
    path = f"{checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    docs.mapInArrow(_encoded(vocabulary, topics), ENCODED).write.parquet(path)
    encoded = spark.read.schema(ENCODED).parquet(path)
    # Shards hold equal numbers of tokens, as far as topics allow.
    sizes = {r["topic"]: r["size"] for r in encoded.groupBy("topic").agg(F.sum(F.octet_length("ids").cast("long")).alias("size")).collect()}
    most = max(1, math.ceil(sum(sizes.values()) / shards))
    parts, first = [], 0
    for topic, held in sorted(sizes.items()):
        parts.append((topic, first, math.ceil(held / most)))
        first += parts[-1][2]
    places = spark.createDataFrame(parts, "topic int, first long, parts long")
    return encoded.join(F.broadcast(places), "topic").select(  # a row for each topic
        (F.col("first") + F.pmod(F.xxhash64("doc_id", "ids"), F.col("parts"))).alias("shard"), "doc_id", "ids")


PIECES = "doc_id long, start long, length long, doc_tokens long, token_ids binary, sequence_id long, offset long"


def packed(docs: DataFrame, vocabulary: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Pack all documents (``doc_id, text``) into sequences; one row for each piece.

    A document is its token ids and an end mark; ``token_ids`` holds those of
    the piece as little-endian unsigned 32-bit integers.  NULL counts as an
    empty text, repeated rows are packed each, other columns are ignored, and
    an empty table gives no rows.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def of(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "ids"])
        ids = [np.frombuffer(d, dtype="<u4") for d in rows["ids"]]
        names, found = rows["doc_id"].to_numpy(), pack(ids)
        doc, start, length, number, offset = map(np.array, zip(*found))
        return pd.DataFrame({
            "doc_id": names[doc], "start": start, "length": length, "doc_tokens": [len(ids[d]) for d in doc],
            "token_ids": [ids[d][s:s + n].tobytes() for d, s, n in zip(doc, start, length)],
            "sequence_id": (key[0] << 32) + number, "offset": offset})

    return dealt(docs, vocabulary, shard_bytes).groupBy("shard").applyInPandas(of, PIECES)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packed(read_table(spark, sf_dir, "documents"), default_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
