"""Line dedup: drop lines that an earlier document, or line, already has, up to one word.

A line goes only if an earlier line that stays is that near, so of a chain of
lines, each one word from the next, every second one stays at least.

Lines are compared by their words, in lower case, and equal ones are found at
any length, also in scripts without spaces, where a line is one word.  A deletion variant of a
line is the line without one word.  Two lines of equal length that share a
variant with the gap at the same place differ in that word alone; a line that
equals another's variant lacks that word.  So joining equal variants finds
every pair within one word of each other.  Only lines that share their first
or last half with another one can have such a partner, and only these emit
variants.  Hashes of variants are differences of sums, so a line of n words
costs n steps.

All steps are Spark expressions, joins and aggregations.  Lines that share a
variant are a group, in which only the earliest line matters; so groups are
reduced by partial aggregation, never to pairs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.sinks import checkpoint_dir, cut_lineage
from rollcall.sources.tables import read_table

LEAST_WORDS = 10  # that the longer of two lines has, if they may differ in a word
BITS = 2**62 - 1
SPACE = r"[ \t-\r]+"


def _plus(a: Column, b: Column) -> Column:
    """Sum of two hashes within 62 bits."""
    return (a + b).bitwiseAND(F.lit(BITS))


def _minus(a: Column, b: Column) -> Column:
    return (a - b).bitwiseAND(F.lit(BITS))


def _mark(*of: Column) -> Column:
    return F.xxhash64(*of).bitwiseAND(F.lit(BITS))


def line_hashes(docs: DataFrame) -> DataFrame:
    """Every line that may go: ``doc_id, line, n`` (words), ``words`` (a hash each) and ``hash``."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    found = lines.select("doc_id", "line", F.array_remove(F.split(F.lower("content"), SPACE), "").alias("found"))
    hashed = found.select("doc_id", "line", F.size("found").alias("n"), F.xxhash64("found").alias("hash"),
                          F.transform("found", lambda w: F.hash(w)).alias("words"))
    return hashed.where("n > 0")


def _halves() -> Column:
    """Hashes of the first and last half of a line, as the longer and as the shorter line of a pair."""
    keys = []
    for longer in (F.col("n"), F.col("n") + 1):
        first = F.floor((longer - 1) / 2).cast("int")
        last = longer - 1 - first
        half = lambda start, size, name: F.when(longer >= LEAST_WORDS, F.xxhash64(F.slice("words", start, size), longer, F.lit(name)))
        keys += [half(F.lit(1), first, "first"), half(F.col("n") - last + 1, last, "last")]
    return F.when(F.col("n") + 1 >= LEAST_WORDS, F.array_compact(F.array(*keys)))


def _stored(rows: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint folder and read them from there."""
    path = f"{checkpoint_dir(rows.sparkSession).rstrip('/')}/lines-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _likely_in(rows: DataFrame, some: DataFrame, key: str) -> DataFrame:
    """Leave out most rows whose ``key`` isn't in ``some``, without a shuffle.

    A bitmap marks the last 24 bits of each key's hash.  It has 2 MB at most,
    however many keys there are, so every task gets it whole.
    """
    bit = F.xxhash64(key).bitwiseAND(F.lit(2**24 - 1))
    maps = (some.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) != 0
    return rows.withColumn("part", F.bitmap_bucket_number(bit)).join(F.broadcast(maps), "part").where(marked).drop("part", "bits")


def like_lines(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Groups of distinct lines that are all within one word of each other: ``line, group``.

    ``distinct`` holds ``hash``, ``first``, the earliest place of a line, which
    names it here, and ``halves``.
    """
    halves = distinct.select("hash", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("lines")).where("lines > 1").select("half")
    partnered = _stored(halves.join(shared, "half", "left_semi").select("hash").distinct().join(distinct.select("hash", "first"), "hash"))
    # Only documents in which such a line comes first are split again.
    sources = _likely_in(docs, partnered.select("first.doc_id"), "doc_id")
    found = line_hashes(sources).select(F.struct("doc_id", "line").alias("first"), "n", "words")
    long = _stored(found.join(partnered.select("first"), "first"))

    word = lambda w, i: _mark(w, i)
    zero = F.lit(0).cast("long")
    sums = long.select(
        "first", "n", "words",
        F.aggregate(F.transform("words", word), zero, _plus).alias("placed"),
        F.aggregate(F.transform("words", lambda w: _mark(w)), zero, _plus).alias("bag"))
    gaps = sums.select("first", "n", "placed", "bag", F.posexplode("words").alias("gap", "word"))
    texts = lambda name: sums.select(F.col("first").alias(name), F.col("words").alias(f"{name}_words"))

    # One word replaced: equal length, gap and other words.  Each is compared with the first of its group.
    variant = F.xxhash64(_minus(F.col("placed"), word(F.col("word"), F.col("gap"))), "gap", "n").alias("group")
    replaced = gaps.where(F.col("n") >= LEAST_WORDS).select(F.col("first").alias("line"), variant)
    groups = replaced.groupBy("group").agg(F.min("line").alias("lead"), F.count("*").alias("lines")).where("lines > 1").drop("lines")
    differing = F.size(F.filter(F.zip_with("line_words", "lead_words", lambda a, b: a != b), lambda x: x))
    by_replacing = (replaced.join(groups, "group").join(texts("line"), "line").join(texts("lead"), "lead")
                    .where(differing <= 1).select("line", "group"))

    # One word missing: the variant has the words of a whole line, and then their order is compared too.
    lacking = gaps.where(F.col("n") >= LEAST_WORDS).select(
        F.col("first").alias("line"), "gap", (F.col("n") - 1).alias("n"), _minus(F.col("bag"), _mark(F.col("word"))).alias("bag"))
    pairs = lacking.join(sums.select(F.col("first").alias("short"), "n", "bag"), ["n", "bag"]).join(texts("line"), "line").join(texts("short"), "short")
    rest = F.concat(F.slice("line_words", F.lit(1), F.col("gap")), F.slice("line_words", F.col("gap") + 2, F.col("n")))
    by_lacking = (pairs.where(rest == F.col("short_words")).select(F.explode(F.array("line", "short")).alias("line"), F.xxhash64("line", "short").alias("group")))
    return by_replacing.union(by_lacking).distinct()


def near_kept_lines(groups: DataFrame) -> DataFrame:
    """Lines to drop, in order, with the earliest line near them that stays: ``line, kept``.

    A line stays if it comes first in all its groups.  Then the others of these
    groups go, and the same is asked of the lines that are left.
    """
    left, gone = cut_lineage(groups), None
    while not left.isEmpty():
        led = left.join(left.groupBy("group").agg(F.min("line").alias("lead")), "group")
        stay = led.groupBy("line").agg(F.bool_and(F.col("line") == F.col("lead")).alias("stays")).where("stays").select(F.col("line").alias("lead"))
        go = cut_lineage(led.where("line != lead").join(stay, "lead").groupBy("line").agg(F.min("lead").alias("kept")))
        gone = go if gone is None else gone.union(go)
        decided = go.select("line").union(stay)
        left = cut_lineage(left.join(decided, "line", "left_anti"))
    return groups.sparkSession.createDataFrame([], groups.select("line", F.col("line").alias("kept")).schema) if gone is None else gone


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to drop, with the place of the line that stays: ``doc_id, line, kept_doc_id, kept_line``.

    Lines are ordered by ``doc_id`` and place.  A line goes if an earlier one
    that stays has the same words, or all but one of them, where the longer
    line has ten words or more.
    """
    places = _stored(line_hashes(docs).select("doc_id", "line", "hash", _halves().alias("halves")))
    distinct = places.groupBy("hash").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.first("halves").alias("halves"))
    near = near_kept_lines(like_lines(docs, distinct)).select(F.col("line").alias("first"), "kept")
    kept = distinct.select("hash", "first").join(near, "first", "left").select("hash", F.coalesce("kept", "first").alias("kept"))
    return (places.select("doc_id", "line", "hash").join(kept, "hash").where(F.struct("doc_id", "line") != F.col("kept"))
            .select("doc_id", "line", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line").alias("kept_line")))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents, all columns, without their repeated lines, and ``dropped_lines``, how many went.

    ``doc_id`` must be unique and not NULL; a row with NULL as ``doc_id`` keeps
    its text.  Blank lines stay, so does the rest of the text, byte for byte.
    A NULL text stays NULL; a text whose every line went is empty.
    """
    gone = repeated_lines(docs.select("doc_id", "text")).groupBy("doc_id").agg(F.collect_set("line").alias("gone_lines"))
    joined = docs.drop("dropped_lines").join(gone, "doc_id", "left")
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("gone_lines", i))
    text = F.when(F.col("gone_lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return joined.select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "dropped_lines"],
                         F.coalesce(F.size("gone_lines"), F.lit(0)).alias("dropped_lines"))


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that earlier ones have."""
    return without_repeated_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
