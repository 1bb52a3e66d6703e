"""Document fingerprints: the k smallest hashes of a text's word shingles.

A sketch is an ascending array of at most ``SIZE`` distinct hashes.  Sketches
of parts merge into the sketch of the whole, and two sketches estimate how
much their texts resemble or contain each other.  All functions build Spark
expressions; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 5
SIZE = 128
SPACE = r"[ \t-\r]+"


def with_sketch(rows: DataFrame, text: str, name: str, words: int = WORDS, size: int = SIZE) -> DataFrame:
    """Add the sketch of a text column as column ``name``.

    Words are in lower case and parted by white space.  A text with fewer than
    ``words`` words has one shingle; NULL and texts without words have none
    and an empty sketch.
    """
    found = f"{name}_words"
    rows = rows.withColumn(found, F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACE), ""))
    starts = F.sequence(F.lit(0), F.greatest(F.size(found) - words, F.lit(0)))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(F.col(found), i + n) for n in range(words)]))
    sketch = F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)
    return rows.withColumn(name, F.when(F.size(found) > 0, sketch).otherwise(F.array().cast("array<long>"))).drop(found)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """Sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merged_by(rows: DataFrame, key: str, sketch: str, size: int = SIZE) -> DataFrame:
    """Sketch of all rows of each key: ``key, sketch``.

    Every task keeps only the smallest hashes of a key before the shuffle, so
    a key with most of the rows stays small.  Keys with empty sketches only
    are left out.
    """
    hashes = rows.select(key, F.explode(sketch).alias("hash")).distinct()
    place = F.row_number().over(Window.partitionBy(key).orderBy("hash"))
    return (hashes.withColumn("place", place).where(F.col("place") <= size)
            .groupBy(key).agg(F.sort_array(F.collect_list("hash")).alias(sketch)))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of shingles that two texts have in common, of all they have; 1 for two empty texts."""
    both = F.size(F.array_intersect(F.array_intersect(a, b), merged(a, b, size)))
    return F.coalesce(F.try_divide(both.cast("double"), F.size(merged(a, b, size))), F.lit(1.0))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second one has; 1 if the first has none.

    NULL if the first text is so much shorter that the sketches can't tell.
    """
    end = F.least(*[F.when(F.size(x) >= size, F.array_max(x)).otherwise(F.lit(2**63 - 1)) for x in (a, b)])
    shared = F.size(F.filter(F.array_intersect(a, b), lambda h: h <= end))
    share = F.try_divide(shared.cast("double"), F.size(F.filter(a, lambda h: h <= end)))
    return F.when(F.size(a) == 0, 1.0).otherwise(share)


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.array_max(sketch).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / share)


def as_text(sketch: Column) -> Column:
    """A sketch as one string, 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
