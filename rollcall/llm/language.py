"""Language identification by interpolated Kneser-Ney character models.

Every language has a model of the letters in its words, up to runs of four.
The runs' hashes lie in one sorted array, with a column of log probabilities
for each language, and are found by binary search.  A text gets the language
with the lowest cross-entropy per letter.  It is rejected if even that is
above what texts of that language showed when the model was calibrated, or if
the text has no letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.words import letter_words
from rollcall.sources.tables import read_table

ORDER = 4
START, END = "\x02", "\x03"
CALIBRATION_SHARE = 5  # one in so many sampled documents is kept for calibration
SURE_LETTERS = 40  # letters that count towards the confidence
# Nats per letter allowed above the highest calibrated cross-entropy, and nats more for a whole text,
# which count only in short ones.
MARGIN, SHORT_MARGIN = 0.5, 60.0
SAMPLE_PARTS = 16
CACHED_WORDS = 300_000
PRIME = np.uint64(0x9E3779B97F4A7C15)


def padded(word: str) -> str:
    return START * (ORDER - 1) + word + END


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of so many code points, by its last place; codes are uint64."""
    out = np.full(len(codes) - length + 1, length, dtype=np.uint64)
    for i in range(length):
        out = (out ^ codes[i:len(codes) - length + 1 + i]) * PRIME
        out ^= out >> np.uint64(29)
    return out


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.uint64)


class LanguageModel:
    """Kneser-Ney models of several languages, for words."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        """``counts``: for each language, how often each run of ``ORDER`` letters occurs."""
        self.languages = sorted(counts)
        self.ceiling = np.full(len(self.languages), np.inf)
        self.words: dict[str, int] = {}
        self.scores = np.empty((0, len(self.languages)))
        self.runs, self.tails = {}, {}
        if not counts:
            return
        tables = [self._estimate(counts[x]) for x in self.languages]
        letters = len({g[-1] for t in tables for g in t[0][ORDER]}) + 1
        self.floor = -np.log(letters)
        known: dict[str, np.ndarray] = {}
        for n in range(1, ORDER + 1):
            contexts = sorted({g[:-1] for t in tables for g in t[0][n]})
            left = {c: np.array([t[1][n].get(c, 1.0) for t in tables]) for c in contexts}
            now = {}
            for gram in sorted({g for t in tables for g in t[0][n]}):
                lower = known[gram[1:]] if n > 1 else np.full(len(tables), 1 / letters)
                now[gram] = np.array([t[0][n].get(gram, 0.0) for t in tables]) + left[gram[:-1]] * lower
            known = now
            self.runs[n] = self._sorted(now, n)
            self.tails[n] = self._sorted(left, n - 1)

    @staticmethod
    def _sorted(values: dict[str, np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of runs, and the logarithms of their values, with a last row of zeros."""
        keys = code_points("".join(values)).reshape(len(values), length)
        hashes = np.array([run_hashes(k, length)[0] if length else 0 for k in keys], dtype=np.uint64)
        order = np.argsort(hashes)
        logs = np.log(np.array(list(values.values())))[order]
        return np.append(hashes[order], np.uint64(2**64 - 1)), np.vstack([logs, np.zeros(logs.shape[1])])

    @staticmethod
    def _estimate(counts: dict[str, int]):
        """Discounted shares of runs, and the share each context leaves to shorter runs, by length."""
        share, rest = {}, {}
        for n in range(ORDER, 0, -1):
            total, kinds = Counter(), Counter()
            for gram, c in counts.items():
                total[gram[:-1]] += c
                kinds[gram[:-1]] += 1
            ones, twos = (sum(c == k for c in counts.values()) for k in (1, 2))
            discount = min(0.9, max(0.1, ones / (ones + 2 * twos))) if ones else 0.5
            share[n] = {g: max(c - discount, 0) / total[g[:-1]] for g, c in counts.items()}
            rest[n] = {c: discount * kinds[c] / total[c] for c in total}
            counts = Counter(g[1:] for g in counts)  # in how many ways a shorter run is continued to the left
        return share, rest

    def _score_words(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        codes = code_points("".join(map(padded, words)))
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
        starts = np.cumsum(lengths + ORDER - 1) - lengths
        at = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        value = np.full((len(at), len(self.languages)), self.floor)
        for n in range(1, ORDER + 1):
            keys, logs = self.runs[n]
            gram = run_hashes(codes, n)[at - n + 1]
            place = np.searchsorted(keys, gram)
            found = keys[place] == gram
            tail_keys, tail_logs = self.tails[n]
            tail = run_hashes(codes, n - 1)[at - n + 1][~found] if n > 1 else np.zeros((~found).sum(), dtype=np.uint64)
            behind = np.searchsorted(tail_keys, tail)
            behind[tail_keys[behind] != tail] = len(tail_keys) - 1
            value[~found] += tail_logs[behind]
            value[found] = logs[place[found]]
        return np.add.reduceat(value, np.append(0, np.cumsum(lengths)[:-1]))

    def cross_entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per letter of each text in each language, and its number of letters with word ends."""
        if len(self.words) > CACHED_WORDS:
            self.words, self.scores = {}, self.scores[:0]
        found = [letter_words(t) for t in texts]
        new = list(set().union(*found).difference(self.words)) if found else []
        if new:
            self.words.update(zip(new, range(len(self.words), len(self.words) + len(new))))
            parts = [self._score_words(new[i:i + 50_000]) for i in range(0, len(new), 50_000)]
            self.scores = np.concatenate([self.scores, *parts])
        total, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), dtype=np.int64)
        for i, words in enumerate(found):
            if words:
                total[i] = self.scores[np.fromiter(map(self.words.__getitem__, words), dtype=np.int64, count=len(words))].sum(axis=0)
                letters[i] = sum(map(len, words)) + len(words)
        return -total / np.maximum(letters, 1)[:, None], letters

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Best language, confidence from 0 to 1, and whether the text is accepted as that language."""
        if not self.languages:
            return pd.DataFrame({"lang": ["und"] * len(texts), "confidence": 0.0, "accepted": [bool(letter_words(t)) for t in texts]})
        nats, letters = self.cross_entropies(texts)
        best = nats.argmin(axis=1)
        lowest = nats.min(axis=1)
        odds = np.exp((lowest[:, None] - nats) * np.minimum(letters, SURE_LETTERS)[:, None])
        names = np.array(self.languages, dtype=object)[best]
        names[letters == 0] = "und"
        return pd.DataFrame({"lang": names, "confidence": np.where(letters > 0, 1 / odds.sum(axis=1), 0.0),
                             "accepted": (letters > 0) & (lowest <= self.ceiling[best] + SHORT_MARGIN / np.maximum(letters, 1))})

    def __getstate__(self):
        return self.__dict__ | {"words": {}, "scores": self.scores[:0]}


def _run_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for lang, texts in rows.groupby("lang")["text"]:
            words = Counter(w for t in texts for w in letter_words(t))
            runs: Counter = Counter()
            for word, count in words.items():
                letters = padded(word)
                for i in range(len(letters) - ORDER + 1):
                    runs[letters[i:i + ORDER]] += count
            yield pd.DataFrame({"lang": lang, "run": list(runs), "count": list(runs.values())})


def fit(docs: DataFrame, per_language: int = 2_000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``per_language`` documents a language.

    Rows with NULL in ``lang`` or ``doc_id`` are left out.  With none left the
    model knows no language and accepts every text with a letter.  The driver gets
    counts of letter runs, whose number the sample bounds.
    """
    order = (F.xxhash64("doc_id"), "doc_id")
    # Each part of a language gives its share first, so no task ranks a whole language.
    first = F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))
    picked = (docs.where("lang IS NOT NULL AND doc_id IS NOT NULL")
              .select("doc_id", "lang", F.pmod(F.hash("doc_id"), F.lit(SAMPLE_PARTS)).alias("part"))
              .withColumn("in_part", first).where(F.col("in_part") <= -(-per_language // SAMPLE_PARTS))
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
              .where(F.col("place") <= per_language).select("doc_id", "lang", "place"))
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # bounded by per_language
    kept = F.col("place") % CALIBRATION_SHARE == 0
    counts: dict[str, dict[str, int]] = {}
    for r in (sample.where(~kept).select("lang", "text").mapInPandas(_run_counts, "lang string, run string, count long")
              .groupBy("lang", "run").agg(F.sum("count").alias("count")).collect()):
        counts.setdefault(r["lang"], {})[r["run"]] = r["count"]
    model = LanguageModel(counts)
    names = model.languages
    if not names:
        return model

    def entropies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            nats, letters = model.cross_entropies(rows["text"].tolist())
            own = nats[np.arange(len(rows)), [names.index(x) for x in rows["lang"]]]
            yield pd.DataFrame({"lang": rows["lang"], "nats": own})[letters > 0]

    highest = (sample.where(kept & F.col("lang").isin(names)).select("lang", "text")
               .mapInPandas(entropies, "lang string, nats double").groupBy("lang").agg(F.max("nats").alias("nats")).collect())
    for r in highest:
        model.ceiling[names.index(r["lang"])] = r["nats"] + MARGIN
    return model


def identified(text: Column, model: LanguageModel) -> Column:
    """``lang``, ``confidence`` and ``accepted`` of a text column; NULL and texts without letters are ``und``."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, confidence double, accepted boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = texts.tolist()
        parts = [shared.value.predict(rows[i:i + 500]) for i in range(0, len(rows), 500)]
        return pd.concat(parts) if parts else shared.value.predict([])

    return of(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of the ids, kept from learning."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language and confidence of every document; two thirds of the documents are learned from."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), identified(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.confidence").alias("score"), "found.accepted")
