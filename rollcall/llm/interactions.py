"""Filter interactions: what each quality filter removes alone, after others, and by its fair share.

Every document gets one bit for each filter that it fails.  The documents of a
part, counted by these bits, say how many any coalition of filters removes, and
differences between coalitions give every step of every order of the filters.

A filter's Shapley value is its number of removals, averaged over all orders.
It is the constrained least-squares fit of one number per filter to what the
coalitions remove, weighted by the Shapley kernel, where the numbers add up to
what all filters remove.  The normal equations are solved in fractions, so the
values are exact.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.sinks import cut_lineage
from rollcall.sources.tables import read_table

SPACE = r"[ \t-\r]+"
LEAST_WORDS = 200
LEAST_DISTINCT = 50  # distinct words in 100 words
MOST_CAPITALS = 2  # capitals in 100 characters
MARKUP = "[#$%&*|]"
MEASURES = ("documents", "good", "toxic")


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """Filters on a text alone, by letter: A short, B repetitive, C capitals, D markup.  True: the text fails."""
    return {
        "A": F.size(words) < LEAST_WORDS,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * LEAST_DISTINCT,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.char_length(text) * MOST_CAPITALS,
        "D": text.rlike(MARKUP),
    }


def _bits(failures: dict[str, Column]) -> Column:
    bits = F.lit(0)
    for i, failed in enumerate(failures.values()):
        bits = bits + F.when(failed, 1 << i).otherwise(0)
    return bits


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and failed filters: ``part, failed, documents, good, toxic``.

    ``part`` is the document's source, empty for NULL; ``failed`` has bit 0 for
    filter A and so on.  Filter E, the last, fails a document whose text one
    with a smaller ``doc_id`` has, in any part; a NULL id is the smallest, and
    of rows equal in text and id one passes.  A NULL text counts as empty.
    Labels come by ``doc_id``; one of several is enough.

    A text's copies are never brought together: all count as failing E, and
    the first of each text, found by partial aggregation, is moved back.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
                        F.array_remove(F.split(text, SPACE), "").alias("words"))
    failures = text_failures(F.col("text"), F.col("words"))
    rows = split.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("text"), _bits(failures).alias("failed"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = cut_lineage(rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]))
    repeated = F.col("failed") + (1 << len(failures))
    first = rows.groupBy("text").agg(F.min(F.struct("doc_id", "part", "failed", "good", "toxic")).alias("first")).select("first.*")
    counted = (rows.select("part", repeated.alias("failed"), F.lit(1).alias("documents"), "good", "toxic")
               .union(first.select("part", "failed", F.lit(1), "good", "toxic"))
               .union(first.select("part", repeated, F.lit(-1), -F.col("good"), -F.col("toxic"))))
    return counted.groupBy("part", "failed").agg(*[F.sum(m).alias(m) for m in MEASURES])


def shapley_weights(players: int) -> list[list[Fraction]]:
    """For each player, what the value of every coalition counts in its Shapley value.

    A coalition's number has a bit for each member.  The normal equations have
    the same left side for all values, so they are solved once, for a right
    side with a column for each coalition.
    """
    whole = 2**players - 1
    of = range(players)
    kernel = {s: Fraction(players - 1, math.comb(players, s.bit_count()) * s.bit_count() * (players - s.bit_count()))
              for s in range(1, whole)}
    rows = [[sum(w for s, w in kernel.items() if s >> i & s >> j & 1) for j in of] + [Fraction(1)]
            + [kernel.get(s, Fraction(0)) * (s >> i & 1) for s in range(whole + 1)] for i in of]
    rows.append([Fraction(1)] * players + [Fraction(0)] * (whole + 1) + [Fraction(1)])
    for i in range(players + 1):
        pivot = next(r for r in range(i, players + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(players + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[players + 1:] for row in rows[:players]]


def interactions(counts: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """Every step of every order of the filters, for each part of :func:`failure_counts`.

    Returns ``part, filter_order, step`` and document counts: ``kept`` after
    the step, ``removed`` by it, ``redundant`` (fail this filter, but went
    earlier), ``unique_fails`` (fail this filter only), ``good_lost``,
    ``toxic_lost``, and ``shapley``, the filter's removals summed over all orders.
    """
    n, whole = len(letters), 2 ** len(letters) - 1
    removed = counts.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(whole))))
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    table = (removed.groupBy("part", "coalition")
             .agg(*[F.sum(F.when(hit, F.col(m)).otherwise(0)).alias(m) for m in MEASURES], F.sum("documents").alias("all"))
             .groupBy("part").agg(F.first("all").alias("all"), F.sort_array(F.collect_list(F.struct("coalition", *MEASURES))).alias("gone")))
    orders = math.factorial(n)
    shares = [F.aggregate(F.zip_with("gone.documents", F.array(*[F.lit(int(w * orders)) for w in weights]), lambda v, w: v * w),
                          F.lit(0).cast("long"), lambda a, b: a + b) for weights in shapley_weights(n)]
    steps = (table.withColumn("shares", F.array(*shares))
             .withColumn("filter_order", F.explode(F.split(F.lit(" ".join(map("".join, permutations(letters)))), " ")))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n)))))
    place = F.instr(F.lit(letters), F.substring("filter_order", F.col("step"), F.lit(1)))
    earlier = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    before = sum((F.when(F.contains(earlier, F.lit(x)), 1 << i).otherwise(0) for i, x in enumerate(letters)), F.lit(0))
    steps = steps.select("*", place.alias("place"), before.alias("before"), F.pow(F.lit(2), place - 1).cast("int").alias("own"))
    gone = lambda coalition, measure="documents": F.get("gone", coalition)[measure]
    after = F.col("before") + F.col("own")
    lost = lambda measure: gone(after, measure) - gone(F.col("before"), measure)
    return steps.select(
        "part", "filter_order", "step", (F.col("all") - gone(after)).alias("kept"), lost("documents").alias("removed"),
        (gone(F.col("own")) - lost("documents")).alias("redundant"), (gone(F.lit(whole)) - gone(whole - F.col("own"))).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"), F.get("shares", F.col("place") - 1).alias("shapley"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the five filters remove from the documents of each source, in every order."""
    return interactions(failure_counts(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")))
