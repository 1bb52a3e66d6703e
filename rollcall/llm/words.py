"""Words of a text, and a bounded store of what is known about each word."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")


def letter_words(text: str | None) -> list[str]:
    """Runs of letters in lower case; none for NULL."""
    return LETTERS.findall(text.lower()) if text else []


class Remembered(dict):
    """Calls ``find`` once for a key and keeps the answer, for so many keys at most.

    :meth:`trim` is called between texts, so that a text never loses a key midway.
    """

    def __init__(self, find: Callable, most: int = 100_000):
        self.find, self.most = find, most

    def __missing__(self, key):
        value = self[key] = self.find(key)
        return value

    def trim(self) -> None:
        if len(self) > self.most:
            self.clear()


def hashed_sample(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """At most ``size`` rows, the first by the hash of their key: the same ones on every run."""
    return rows.orderBy(F.xxhash64(key), key).limit(size)
