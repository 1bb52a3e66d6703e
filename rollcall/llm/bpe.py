"""Byte-level BPE: encode texts to token ids and decode ids to texts.

The vocabulary and merges come from a ``tokenizers`` JSON file.  A batch of
texts is split into words; the distinct words not seen before are merged
together in numpy: their symbols lie in one flat array, each round finds the
lowest-ranked pair of every word by binary search over the sorted pair keys,
and merges it.  A word that nothing more can merge leaves the array.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.tables import read_table

# Words of a text: contractions, letters, digits, other marks (each with a leading space), white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# A single space between two other characters always starts a word.
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
SPACE_RUN = re.compile(r"\s | \s")

CACHED_CHUNKS = 100_000
CACHED_LENGTH = 64
NONE = np.iinfo(np.int64).max


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Encoder:
    """Encodes and decodes with one vocabulary file; keeps the ids of common words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = byte_letters()
        value = {c: b for b, c in letters.items()}
        self.byte_id = np.array([vocab[letters[b]] for b in range(256)], dtype=np.int64)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = 1 + max([*vocab.values(), *self.special.values()])
        self.size = size
        token_bytes = [b""] * size
        for token, i in vocab.items():
            if token not in self.special:
                token_bytes[i] = bytes(value[c] for c in token)
        for token, i in self.special.items():
            token_bytes[i] = token.encode()
        self.tokens = pa.array(token_bytes, pa.binary())  # side by side, so that a text's tokens are taken as one
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        left = np.array([vocab[a] for a, _ in pairs], dtype=np.int64)
        right = np.array([vocab[b] for _, b in pairs], dtype=np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self._check_order(left, right, made, size)
        key = left * size + right
        order = np.argsort(key, kind="stable")
        self.pair_key, self.pair_rank, self.pair_id = key[order], order.astype(np.int64), made[order]
        self.cache: dict[str, bytes] = {token: int(i).to_bytes(4, "little") for token, i in self.special.items()}
        marks = sorted(self.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None

    @staticmethod
    def _check_order(left, right, made, size) -> None:
        """A round merges all places of a word's best pair at once.  That equals
        merging them one by one if no later pair can outrank it: every token is
        made by one merge, which comes after those that made its parts."""
        born = np.full(size, -1, dtype=np.int64)
        rank = np.arange(len(made))
        born[made] = rank
        if len(np.unique(made)) != len(made) or (born[left] >= rank).any() or (born[right] >= rank).any():
            raise ValueError("merges are not listed in the order in which they build tokens")

    def _pairs(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the pair that starts at each of some places, and the token it makes."""
        after = np.minimum(at + 1, len(symbol) - 1)
        key = symbol[at] * self.size + symbol[after]
        found = np.searchsorted(self.pair_key, key)
        found[found == len(self.pair_key)] = 0
        known = (self.pair_key[found] == key) & (word[at] == word[after]) & (after > at)
        return np.where(known, self.pair_rank[found], NONE), self.pair_id[found]

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as little-endian unsigned 32-bit integers.

        Only the pairs beside a merged one are looked up again.
        """
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        symbol = self.byte_id[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        rank, made = self._pairs(symbol, word, np.arange(len(symbol)))
        done_symbol, done_word = [symbol[:0]], [word[:0]]
        while len(symbol):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            live = best < NONE
            done_symbol.append(symbol[~live])
            done_word.append(word[~live])
            hit = np.flatnonzero(live & (rank == best))
            if not len(hit):
                break
            # Of places that follow each other (a pair of equal symbols) every second one merges.
            new_run = np.append(True, np.diff(hit) > 1)
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run_start) % 2 == 0]
            symbol[hit] = made[hit]
            live[hit + 1] = False
            hit = np.cumsum(live)[hit] - 1
            symbol, word, rank, made = symbol[live], word[live], rank[live], made[live]
            changed = np.concatenate((hit, hit[hit > 0] - 1))
            rank[changed], made[changed] = self._pairs(symbol, word, changed)
        symbol, word = np.concatenate(done_symbol), np.concatenate(done_word)
        ids = symbol[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(word, minlength=len(words)))
        return [ids[a:b] for a, b in zip(chain((0,), ends[:-1].tolist()), ends.tolist())]

    def _chunks(self, text: str) -> list[str]:
        """Parts of a text that can be encoded on their own: mostly a word with its space and marks."""
        if self.marks is not None and self.marks.search(text):
            parts = self.marks.split(text)
            return [c for i, p in enumerate(parts) for c in ([p] if i % 2 else self._chunks(p))]
        parts = SINGLE_SPACE.split(text) if SPACE_RUN.search(text) else text.split(" ")
        return parts[:1] + [" " + p for p in parts[1:]]

    def _encode_chunks(self, chunks: list[str]) -> dict[str, bytes]:
        """Ids of chunks: those that aren't one word are split, and each distinct word is merged once."""
        mixed = {c: WORDS.findall(c) for c in chunks if not c.removeprefix(" ").isalpha()}
        distinct = list(set().union(*mixed.values(), (c for c in chunks if c not in mixed)))
        ids = dict(zip(distinct, self._merge([w.encode() for w in distinct])))
        return {c: b"".join(map(ids.__getitem__, mixed[c])) if c in mixed else ids[c] for c in chunks}

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        chunks, ids = [self._chunks(t) for t in texts], self.cache
        new = [c for c in set().union(*chunks) if c not in ids]
        full = len(ids) >= CACHED_CHUNKS  # common chunks came early; later ones are mostly rare
        if new:
            ids.update(self._encode_chunks(new))
        out = [b"".join(map(ids.__getitem__, c)) for c in chunks]
        for chunk in new:
            if full or len(chunk) > CACHED_LENGTH:
                del ids[chunk]
        return out

    def decode(self, ids: bytes) -> str:
        """Text of token ids; bytes that are no UTF-8 become U+FFFD."""
        tokens = self.tokens.take(pa.array(np.frombuffer(ids, dtype="<u4")))
        return tokens.buffers()[2].to_pybytes().decode("utf-8", errors="replace") if len(tokens) else ""


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """The encoder of a file, loaded once per Python process."""
    return Encoder(path)


def default_vocabulary() -> str:
    """Path of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_ids(text: Column, vocabulary: str) -> Column:
    """Token ids of a text column, as little-endian unsigned 32-bit integers in one binary.

    NULL counts as an empty text, which has no ids.  Special tokens are added
    nowhere, but their strings in a text become their ids.
    """

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoder, rows = load_encoder(vocabulary), texts.tolist()
        return pd.Series([ids for a, b in slices(rows) for ids in encoder.encode_batch(rows[a:b])], dtype=object)

    # Spark copies a deterministic call into every column that reads it, and would encode again for each.
    return encode.asNondeterministic()(F.coalesce(text, F.lit("")))


def decoded_text(ids: Column, vocabulary: str) -> Column:
    """Text of a column of token ids made by :func:`token_ids`; NULL for NULL."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        encoder = load_encoder(vocabulary)
        return pd.Series([None if ids is None else encoder.decode(ids) for ids in rows], dtype=object)

    return decode(ids)


def round_trip(text: Column, vocabulary: str) -> Column:
    """``ids`` of a text column, as :func:`token_ids` makes them, and ``text``, what they decode to, by one Python worker."""

    @F.pandas_udf("ids binary, text string")
    def encode_and_decode(texts: pd.Series) -> pd.DataFrame:
        encoder, rows, ids = load_encoder(vocabulary), texts.tolist(), []
        for a, b in slices(rows):
            ids += encoder.encode_batch(rows[a:b])
        return pd.DataFrame({"ids": ids, "text": [encoder.decode(i) for i in ids]}, dtype=object)

    return encode_and_decode(F.coalesce(text, F.lit("")))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and hashes of ids and text."""
    tokens = read_table(spark, sf_dir, "documents").select("doc_id", round_trip(F.col("text"), default_vocabulary()).alias("found"))
    return tokens.select(
        "doc_id",
        (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("found.text").cast("binary"), 256).alias("decoded_sha256"))


def slices(texts: list[str], characters: int = 1_000_000):
    """(from, to) ranges of texts with about so many characters each, to bound memory."""
    start = held = 0
    for i, t in enumerate(texts):
        held += len(t)
        if held >= characters:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
