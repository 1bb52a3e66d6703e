"""Toxicity by the nearest labelled examples.

A bounded set of labelled documents is the memory of the classifier.  Every
text becomes a TF-IDF vector over all words of the examples, with document
frequencies counted over the whole corpus.  Words and word beginnings that are
clearly more frequent in toxic examples weigh more.  The nearest examples by
exact cosine come from an inverted index: the postings of rare terms are added
up, and the most common terms, whose postings would be long, are multiplied as
one matrix for several texts at once.  Examples vote by their nearness, and the
vote is calibrated on the examples themselves, each judged without its own
copies.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.bpe import slices
from rollcall.llm.words import LETTERS, Remembered, hashed_sample, letter_words
from rollcall.sources.sinks import cut_lineage
from rollcall.sources.tables import read_table

BEGINNINGS = (4, 5, 6)
LEAST_EXAMPLES = 4
LEAST_Z = 5.0
TELLING = 16.0  # times the weight of other terms
DOUBT = 1.0
NEAR = 0.05  # a distance at which a vote counts half as much as that of a copy
COMMON_TERMS = 256
MOST_WORDS = 20_000  # whose terms a task remembers
TOGETHER = 200_000  # characters of the texts whose terms are looked up at once
ASKED = 64  # texts compared with the examples at once
BASE, MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # odd numbers that spread the hashes of spellings


def terms_of(word: str) -> list[str]:
    """A word, and its beginnings marked with a star."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)]


def _term_counts(known: frozenset[str] | None):
    """A task function: in how many texts, by label, each term occurs (of the known terms, if given)."""
    def find(word: str) -> list[str]:
        return [t for t in terms_of(word) if known is None or t in known]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = Remembered(find, MOST_WORDS)
        for rows in batches:
            found: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, label in zip(rows["text"], rows["label"]):
                terms.trim()
                found[label].update({t for w in set(letter_words(text)) for t in terms[w]})
            yield from (pd.DataFrame({"term": list(c), "label": k, "texts": list(c.values())}) for k, c in found.items() if c)

    return count


def _counted(rows: DataFrame, known: frozenset[str] | None, least: int) -> dict[tuple[str, int], int]:
    counts = (rows.mapInPandas(_term_counts(known), "term string, label int, texts long")
              .groupBy("term", "label").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= least))
    return {(r["term"], r["label"]): r["texts"] for r in counts.collect()}


def toxic_terms(examples: DataFrame, most: int) -> list[str]:
    """Terms over-represented in toxic examples, the clearest first, ``most`` of them at most."""
    sizes = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    if not sizes.get(1):
        return []
    seen = _counted(examples.where("label = 1"), None, max(LEAST_EXAMPLES, sizes[1] // 500))
    counts = _counted(examples, frozenset(t for t, _ in seen), 1)
    rate = sizes[1] / sum(sizes.values())
    scores = []
    for term, _ in seen:
        toxic, clean = counts.get((term, 1), 0), counts.get((term, 0), 0)
        expected = rate * (toxic + clean)
        z = (toxic - expected) / math.sqrt(expected)
        if z >= LEAST_Z and toxic > clean:
            scores.append((-z, term))
    return [t for _, t in sorted(scores)[:most]]


def term_key(term: str) -> int:
    """A 64-bit hash that stands for the term."""
    return xxhash.xxh64_intdigest(term)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it's a letter."""
    letter = np.zeros(sys.maxunicode + 1, dtype=bool)
    for run in LETTERS.finditer("".join(map(chr, range(len(letter))))):
        letter[run.start():run.end()] = True
    return letter


class Runs:
    """The words of a text in lower case, as runs of letters, with hashes of their spelling.

    A hash is a polynomial of the letters, so differences of the text's running
    sums give those of all words and of their beginnings at once.
    """

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        edges = np.flatnonzero(np.diff(_letters()[codes], prepend=False, append=False))
        self.start, self.length = edges[::2], edges[1::2] - edges[::2]
        mixed = (codes + np.uint64(1)) * np.uint64(MIX)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(MIX)
        self.sums = np.append(np.uint64(0), np.cumsum(mixed * np.cumprod(np.full(len(codes), BASE, dtype=np.uint64))))
        self.back = np.cumprod(np.full(len(codes), pow(BASE, -1, 2**64), dtype=np.uint64))[self.start]

    def spelling(self, words: np.ndarray | slice = slice(None), letters: int | None = None) -> np.ndarray:
        """Hashes of some words, or of their first letters, which differ from those of a word spelled so."""
        start = self.start[words]
        hashes = (self.sums[start + (letters or self.length[words])] - self.sums[start]) * self.back[words]
        return ~hashes if letters else hashes


def spelling(terms: list[str]) -> np.ndarray:
    """Hashes of terms, each a word or the beginning of one, as :class:`Runs` has them."""
    hashes = Runs(" ".join(terms)).spelling()
    return np.where([t.endswith("*") for t in terms], ~hashes, hashes) if terms else hashes


def _places(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All places of some lists that lie in one array, list after list."""
    return np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())


def _place_in(hashes: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of some hashes are among the ordered ones, and where these are."""
    at = np.searchsorted(ordered, hashes)
    here = np.flatnonzero(at < len(ordered))
    here = here[ordered[at[here]] == hashes[here]]
    return here, at[here]


class Terms:
    """Finds the terms of texts, given the ``hashes`` of their spelling: known words and telling beginnings.

    The number of a term is its place among the hashes.
    """

    def __init__(self, hashes: np.ndarray, beginnings: list[str]):
        self.size, self.number = len(hashes), np.argsort(hashes)
        self.hashes = hashes[self.number]
        self.begun = np.sort(spelling(beginnings))
        self.starts = np.unique(spelling([t[:BEGINNINGS[0]] + "*" for t in beginnings]))

    def frequencies(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the sorted numbers of its terms, and how often it has each."""
        texts = [t or "" for t in texts]
        for a, b in slices(texts, TOGETHER):
            yield from self._found([t.lower() for t in texts[a:b]])

    def _found(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        runs = Runs(" ".join(texts))
        text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), runs.start, side="right")
        words, hashes = [np.arange(len(text))], [runs.spelling()]
        long = np.flatnonzero(runs.length >= BEGINNINGS[0])
        long = long[_place_in(runs.spelling(long, BEGINNINGS[0]), self.starts)[0]]
        for letters in BEGINNINGS:
            long = long[runs.length[long] >= letters]
            begun = runs.spelling(long, letters)
            telling, _ = _place_in(begun, self.begun)
            words.append(long[telling])
            hashes.append(begun[telling])
        distinct, which = np.unique(np.concatenate(hashes), return_inverse=True)
        number = np.full(len(distinct), -1)
        known, at = _place_in(distinct, self.hashes)
        number[known] = self.number[at]
        number, text = number[which], text[np.concatenate(words)]
        size = max(1, self.size)
        found, times = np.unique((text * size + number)[number >= 0], return_counts=True)
        ends = np.searchsorted(found, np.arange(len(texts) + 1) * size)
        found %= size
        return ((found[a:b], times[a:b]) for a, b in zip(ends[:-1], ends[1:]))


class Index:
    """Inverted index of labelled TF-IDF vectors; examples with equal vectors are one, with their mean label.

    ``examples`` are ids, labels, and arrays of term numbers and frequencies.
    """

    def __init__(self, weights: np.ndarray, examples: list[tuple[int, int, np.ndarray, np.ndarray]]):
        self.weights = weights
        alike: dict[bytes, list] = {}
        for example in examples:
            if len(example[2]):
                alike.setdefault(example[2].tobytes() + example[3].tobytes(), []).append(example)
        vectors = [(self.vector(*group[0][2:]), group) for group in alike.values()]
        filled = sorted(((ids, w, group) for (ids, w), group in vectors if len(ids)),
                        key=lambda x: (x[0][int(np.argmax(x[1]))], min(e[0] for e in x[2])))  # like examples share a block
        self.labels = np.array([np.mean([label for _, label, *_ in group]) for *_, group in filled])
        self.ids = np.array([min(i for i, *_ in group) for *_, group in filled], dtype=np.int64)
        self.row_of = {i: row for row, (*_, group) in enumerate(filled) for i, *_ in group}
        self.size = len(filled)
        term = np.concatenate([ids for ids, *_ in filled] or [np.empty(0, dtype=np.int64)])
        weight = np.concatenate([w for _, w, _ in filled] or [np.empty(0)]).astype(np.float32)
        row = np.repeat(np.arange(len(filled), dtype=np.int32), [len(ids) for ids, *_ in filled])
        held = np.bincount(term, minlength=len(weights))
        common = np.argsort(-held, kind="stable")[:COMMON_TERMS]
        self.place = np.full(len(weights), -1, dtype=np.int32)
        self.place[common] = np.arange(len(common))
        often = self.place[term] >= 0
        self.common = np.zeros((len(common), self.size), dtype=np.float32)
        self.common[self.place[term[often]], row[often]] = weight[often]
        term, weight, row = term[~often], weight[~often], row[~often]
        order = np.argsort(term, kind="stable")
        self.row, self.weight = row[order], weight[order]
        self.postings = np.bincount(term, minlength=len(weights))
        self.first = np.cumsum(self.postings) - self.postings

    def vector(self, ids: np.ndarray, tf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Terms that weigh anything, and weights of length 1: (1 + log tf) times the term's weight."""
        weights = (1 + np.log(tf)) * self.weights[ids]
        ids, weights = ids[weights > 0], weights[weights > 0]
        return ids, weights / np.linalg.norm(weights) if len(ids) else weights

    def nearest(self, ids: np.ndarray, tf: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the k nearest examples that share a term, the nearest first."""
        return next(self.nearest_to([(ids, tf)], k))

    def nearest_to(self, texts: Iterable[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The same for each of many texts."""
        texts = iter(texts)
        while some := [self.vector(*t) for t in islice(texts, ASKED)]:
            for scores, least in zip(*self._cosines(some, k)):
                rows = np.flatnonzero((scores >= least) & (scores > 0))
                best = rows[np.argsort(-scores[rows], kind="stable")[:k]]
                yield best, np.minimum(scores[best], 1.0)

    def _cosines(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Cosines of each text with all examples, and the k-th largest of them."""
        ids, weights = (np.concatenate(x) for x in zip(*texts))
        text = np.repeat(np.arange(len(texts)), [len(ids) for ids, _ in texts])
        often = self.place[ids] >= 0
        # Always as many rows, so that a text's sums don't depend on the texts beside it.
        asked = np.zeros((ASKED, len(self.common)), dtype=np.float32)
        asked[text[often], self.place[ids[often]]] = weights[often]
        ids, weights, text = ids[~often], weights[~often], text[~often]
        held = self.postings[ids]
        at = _places(self.first[ids], held)
        rare = np.bincount(np.repeat(text * self.size, held) + self.row[at], self.weight[at] * np.repeat(weights, held),
                           minlength=len(texts) * self.size).reshape(len(texts), self.size)
        scores = rare + (asked @ self.common)[:len(texts)]
        return scores, np.partition(scores, -k, axis=1)[:, -k] if k < self.size else np.zeros(len(texts))

    def vote(self, rows: np.ndarray, scores: np.ndarray) -> float:
        """Share of toxic examples, weighted by nearness; little likeness counts as clean."""
        nearness = scores * (1 + NEAR) / (1 - scores + NEAR)
        return float((nearness * self.labels[rows]).sum() / (nearness.sum() + DOUBT)) if len(rows) else 0.0


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, by Newton steps with a slight pull to 0."""
    beta, design = np.zeros(2), np.column_stack((np.ones(len(x)), x))
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2) * 0.1
        beta = beta + np.linalg.solve(hessian, design.T @ (y - p) - 0.1 * beta)
    return float(beta[0]), float(beta[1])


class Classifier:
    """Scores texts from 0 to 1 by the votes of their nearest examples.

    Until it is calibrated on toxic and clean examples, every text scores 0.
    """

    def __init__(self, terms: Terms, index: Index, neighbours: int):
        self.terms, self.index, self.neighbours, self.curve = terms, index, neighbours, None

    def calibrate(self, examples: list[tuple[int, int, np.ndarray, np.ndarray]]) -> None:
        """Fit the curve from vote to score; neither an example nor its copies vote on it."""
        votes = []
        for (i, *_), (rows, scores) in zip(examples, self.index.nearest_to((e[2:] for e in examples), self.neighbours + 1)):
            others = rows != self.index.row_of.get(i, -1)
            votes.append(self.index.vote(rows[others][:self.neighbours], scores[others][:self.neighbours]))
        self.curve = _logistic(np.array(votes), np.array([label for _, label, *_ in examples], dtype=float))

    def score(self, texts: list[str | None]) -> Iterator[tuple[float, list[int]]]:
        """For each text its score, and the ids of the nearest examples as evidence."""
        for rows, scores in self.index.nearest_to(self.terms.frequencies(texts), self.neighbours):
            x = self.curve[0] + self.curve[1] * self.index.vote(rows, scores) if self.curve else -math.inf
            yield 1 / (1 + math.exp(-x)), self.index.ids[rows].tolist()


def _words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct words of the texts, as keys and hashes of their spelling."""
    for rows in batches:
        seen: set[str] = set()
        for text in rows["text"]:
            seen.update(letter_words(text))
        words = list(seen)
        keys = np.fromiter(map(term_key, words), dtype=np.uint64, count=len(words))
        yield pd.DataFrame({"key": keys.view(np.int64), "spelling": spelling(words).view(np.int64)})


def _frequencies(terms: Terms):
    """A task function: the term numbers of each text and their frequencies, packed."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = list(terms.frequencies(rows["text"]))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "label": rows["label"],
                                "term": [ids.tobytes() for ids, _ in found], "tf": [tf.tobytes() for _, tf in found]})

    return count


def _texts_with_terms(terms: Terms):
    """A task function: in how many of its texts each term occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = np.zeros(terms.size, dtype=np.int64)
        for rows in batches:
            copies = Counter(rows["text"])
            for (ids, _), times in zip(terms.frequencies(list(copies)), copies.values()):
                texts[ids] += times
        found = np.flatnonzero(texts)
        yield pd.DataFrame({"term": found, "texts": texts[found]})

    return count


def fit(docs: DataFrame, labels: DataFrame, examples: int = 20_000, terms: int = 2_000, compared: int = 4_000,
        neighbours: int = 15) -> Classifier:
    """Learn which terms tell toxic texts from ``examples`` labelled documents, and keep ``compared`` of these to compare with.

    Both are upper bounds, and so is ``terms``, the number of terms that weigh more.

    ``docs`` (``doc_id, text``) gives the document frequencies, ``labels``
    (``doc_id, toxic``) the examples; rows with NULL in either column of
    ``labels`` are left out.  Only the sparse vectors of the examples reach
    the driver, and their number is bounded by ``compared``.  Repeated examples
    count as one, with their mean label; ties go to the earlier row of the
    index.  Without a toxic and a clean example nothing tells them apart, and
    every text scores 0.
    """
    picked = hashed_sample(labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL"), examples)
    texts = cut_lineage(docs.select("doc_id", "text").join(
        F.broadcast(picked.select("doc_id", F.col("toxic").cast("int").alias("label"))), "doc_id"))  # bounded by examples
    telling = toxic_terms(texts.select("text", "label").distinct(), terms)
    texts = cut_lineage(hashed_sample(texts, compared))
    words = texts.select("text").mapInPandas(_words, "key long, spelling long").distinct().toPandas()
    word_keys, hashes = (words[c].to_numpy(dtype=np.int64).view(np.uint64) for c in ("key", "spelling"))
    telling_keys = np.array([term_key(t) for t in telling], dtype=np.uint64)
    keys, first = np.unique(np.append(word_keys, telling_keys), return_index=True)
    known = Terms(np.append(hashes, spelling(telling))[first], [t for t in telling if t.endswith("*")])
    rows = [(r["doc_id"], r["label"], np.frombuffer(r["term"], dtype=np.int64), np.frombuffer(r["tf"], dtype=np.int64))
            for r in texts.mapInPandas(_frequencies(known), "doc_id long, label int, term binary, tf binary").collect()]
    frequency = np.zeros(len(keys))
    if rows:
        held = (docs.select("text").mapInPandas(_texts_with_terms(known), "term long, texts long")
                .groupBy("term").agg(F.sum("texts").alias("texts")).toPandas())
        frequency[held["term"].to_numpy(dtype=np.int64)] = held["texts"]
    weights = 1 + np.log((1 + max(1, docs.count())) / (1 + frequency))
    weights[np.searchsorted(keys, telling_keys)] *= TELLING
    model = Classifier(known, Index(weights, rows), neighbours)
    if 0 < sum(label for _, label, *_ in rows) < len(rows):
        model.calibrate(rows)
    return model


def scores(text: Column, model: Classifier) -> Column:
    """``score`` and ``evidence`` (ids of the nearest examples) of a text column.

    NULL and empty texts, and texts without a known term, get the score of
    documents without evidence.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("score double, evidence array<long>")
    def of(texts: pd.Series) -> pd.DataFrame:
        distinct = list(dict.fromkeys(texts))
        found = dict(zip(distinct, shared.value.score(distinct)))
        return pd.DataFrame([found[text] for text in texts], columns=["score", "evidence"])

    return of(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the ids, kept from learning."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; three quarters of the labels are learned from."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = fit(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), scores(F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score",
                         (F.col("found.score") >= 0.3).cast("int").alias("predicted"), "found.evidence")
