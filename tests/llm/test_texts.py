"""Tokens, fingerprints, lines, near-duplicates, packing and shards against plain versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollcall.llm import bpe, fingerprint, lines, packing, sharding, simhash
from rollcall.llm.components import components

DOCS = "doc_id long, text string, lang string, size int, label string, part int"
# Made up for these tests: copies, near copies, odd white space, special tokens, empty and NULL texts, clashing columns.
TEXTS = [
    "The quick brown fox jumps over the lazy dog near the old river bank today",
    "The quick brown fox jumps over the lazy dog near the old river bank today",
    "The quick brown fox jumps over the lazy cat near the old river bank today",
    "", None, "   \n\n  \t", "<|endoftext|> it's  we'll é 漢字 🙂 <|endoftext|>",
    "a b c\nshort\nThe quick brown fox jumps over lazy dog near the old river bank today",
    "x" * 5_000, " ".join(f"word{i % 700}" for i in range(6_000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", 1, "x", 2) for i, t in enumerate(TEXTS)], DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_ids_equal_the_tokenizers_library():
    path = bpe.default_vocabulary()
    texts = [t or "" for t in TEXTS] + [c + "a " + c + c + "  " + c for c in map(chr, [*range(1, 0xD800, 7), 0x1F600])]
    encoder, reference = bpe.Encoder(path), Tokenizer.from_file(path)
    ids = encoder.encode_batch(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [e.ids for e in reference.encode_batch(texts, add_special_tokens=False)]
    assert [encoder.decode(x) for x in ids] == texts


def test_token_columns_round_trip(docs, empty):
    path = bpe.default_vocabulary()
    ids = docs.select("text", bpe.token_ids(F.col("text"), path).alias("ids"))
    back = ids.select("text", bpe.decoded_text(F.col("ids"), path).alias("back")).collect()
    assert all(r["back"] == (r["text"] or "") for r in back)
    both = docs.select("text", bpe.round_trip(F.col("text"), path).alias("found")).select("text", "found.*").toDF("text", "ids", "back")
    assert both.exceptAll(ids.select("text", "ids", F.coalesce("text", F.lit("")))).count() == 0
    assert empty.select(bpe.token_ids(F.col("text"), path)).count() == 0


def shingles(text, n):
    words = (text or "").lower().encode().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_sketches_estimate_sets(docs):
    rows = fingerprint.with_sketch(docs, "text", "sketch").select("doc_id", "text", "sketch").cache()
    pairs = rows.alias("a").join(rows.alias("b"), F.col("a.doc_id") < F.col("b.doc_id")).select(
        F.col("a.text"), F.col("b.text").alias("other"), fingerprint.resemblance(F.col("a.sketch"), F.col("b.sketch")).alias("alike"),
        fingerprint.containment(F.col("a.sketch"), F.col("b.sketch")).alias("inside")).collect()
    for r in pairs:
        a, b = shingles(r["text"], 5), shingles(r["other"], 5)
        assert r["alike"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.15)
        if r["inside"] is None:  # one shingle against thousands
            assert len(a) < 10 and len(b) > fingerprint.SIZE
        else:
            assert r["inside"] == pytest.approx(len(a & b) / len(a) if a else 1, abs=0.15)
    for r in rows.select("text", fingerprint.distinct_shingles(F.col("sketch")).alias("n")).collect():
        assert r["n"] == pytest.approx(len(shingles(r["text"], 5)), rel=0.3)
    whole = fingerprint.merged_by(rows.withColumn("key", F.lit(1)), "key", "sketch").first()["sketch"]
    assert whole == sorted({h for r in rows.collect() for h in r["sketch"]})[:fingerprint.SIZE]


def test_lines_within_one_word_of_an_earlier_one_go(spark, empty):
    base = "a b c d e f g h i j k"
    rows = [(1, base + "\nshort\nthe quick brown fox"), (2, "a b c X e f g h i j k\nshort\nThe quick  brown fox\nnew line here now"),
            (3, "a b c d e f g h i j"), (4, None), (5, ""), (6, "a b c d e f g h j i k"), (7, "b c d e f g h i j k\n\nend"), (8, "one two\none two")]
    got = dict(lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text").collect())
    assert got == {1: rows[0][1], 2: "new line here now", 3: "", 4: None, 5: "", 6: rows[5][1], 7: "\nend", 8: "one two"}
    assert lines.without_repeated_lines(empty).count() == 0


def lines_left(texts: list[str], least: int = 10) -> list[str]:
    """Lines kept one after the other, unless one that was kept is within a word."""
    kept, out = [], []
    for text in texts:
        left = []
        for line in text.split("\n"):
            words = line.lower().split()
            near = lambda k: k == words or max(len(k), len(words)) >= least and (
                len(k) == len(words) and sum(a != b for a, b in zip(k, words)) == 1
                or abs(len(k) - len(words)) == 1 and any(max(k, words, key=len)[:i] + max(k, words, key=len)[i + 1:] == min(k, words, key=len) for i in range(max(len(k), len(words)))))
            if words and any(near(k) for k in kept):
                continue
            kept += [words] if words else []
            left.append(line)
        out.append("\n".join(left))
    return out


def test_a_line_goes_only_if_a_near_one_stays(spark):
    """Made-up lines: a chain, each one word from the next, and random changes of a few lines around ten words."""
    base = [f"w{i}" for i in range(12)]
    chain = [" ".join(["x"] * i + base[i:]) for i in range(6)]
    rng, texts = np.random.default_rng(9), ["\n".join(chain[:3]), "\n".join(chain[3:]), " ".join(base[:9]), " ".join(base[:10])]
    for _ in range(60):
        words = [f"{'ab'[int(rng.integers(2))]}{i}" for i in range(int(rng.integers(8, 13)))] if rng.random() < 0.3 else base[:int(rng.integers(8, 13))]
        for _ in range(int(rng.integers(0, 3))):
            at = int(rng.integers(len(words)))
            words[at:at + 1] = [[], ["x"], ["y", "z"]][int(rng.integers(3))]
        texts.append(" ".join(words))
    got = lines.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["text"] for r in got.orderBy("doc_id").collect()] == lines_left(texts)


def test_short_lines_and_lines_without_spaces_go_when_repeated(spark):
    rows = [(1, "今天天气很好我们一起去公园散步吧\nSee also"), (2, "see also\n \n今天天气很好我们一起去公园散步吧\n今天天气很好\n ")]
    got = lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["text"], r["dropped_lines"]) for r in got] == [(rows[0][1], 0), (" \n今天天气很好\n ", 2)]


def groups_of(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance:
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicates_are_linked_in_chains(spark, docs, empty):
    got = simhash.near_duplicates(docs, words=4, max_distance=4).collect()
    prints = {r["doc_id"]: r["fingerprint"] & (2**64 - 1) for r in got}
    assert {r["doc_id"]: r["component_id"] for r in got} == groups_of(prints, 4) and len(got) == len(TEXTS)
    assert prints[3] == prints[4] == prints[5] == 0
    assert simhash.near_duplicates(empty).count() == 0


def test_every_pair_within_the_distance_is_connected(spark):
    rng = np.random.default_rng(5)
    prints = [int(x) for x in rng.integers(-(2**62), 2**62, 60)]
    for _ in range(240):  # chains of neighbours around a few fingerprints, enough for crowded cells
        prints.append(prints[int(rng.integers(0, len(prints)))] ^ sum(1 << int(b) for b in rng.choice(62, int(rng.integers(1, 6)), replace=False)))
    prints = list(dict.fromkeys(prints))
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4)
    roots = {r["node"]: r["root"] for r in components(links).collect()}
    low = {p: p for p in prints}
    for _ in range(12):
        for a in prints:
            low[a] = min(low[b] for b in prints if ((a ^ b) & (2**64 - 1)).bit_count() <= 4)
    assert {p: roots.get(p, p) for p in prints} == low


def test_pieces_cover_every_token_once(docs, empty):
    path = bpe.default_vocabulary()
    pieces = packing.packed(docs, path, shard_bytes=20_000).toPandas()
    encoder = bpe.Encoder(path)
    for doc_id, rows in pieces.sort_values("start").groupby("doc_id"):
        assert b"".join(rows["token_ids"]) == encoder.encode_batch([TEXTS[doc_id] or ""])[0] + (1).to_bytes(4, "little")
        assert rows["start"].tolist() == [0, *rows["length"].cumsum()[:-1]]
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= packing.WINDOW
    assert pieces["doc_id"].nunique() == len(TEXTS) and packing.packed(empty, path).count() == 0


def test_a_window_holds_the_nearest_documents():
    cats, dogs = np.arange(100, 160, dtype=np.uint32), np.arange(500, 560, dtype=np.uint32)
    pieces = packing.pack([cats, dogs, cats[:50], dogs[:50], cats[5:], dogs[5:]], window=165)
    assert {doc for doc, _, _, window, _ in pieces if window == 0} == {0, 2, 4}


def test_related_documents_share_a_shard(spark):
    """Made-up texts on 10 subjects with 40 words each."""
    rng = np.random.default_rng(6)
    rows = [(i, " ".join(f"{chr(97 + i % 10) * 3}{w}" for w in rng.integers(0, 40, 60))) for i in range(400)]
    got = packing.dealt(spark.createDataFrame(rows, "doc_id long, text string"), bpe.default_vocabulary(), 14_000).toPandas()
    alike = got.groupby(got["doc_id"] % 10)["shard"].agg(lambda s: s.value_counts(normalize=True).pow(2).sum())
    assert len(got) == 400 and got["shard"].nunique() >= 8 and alike.mean() > 0.4


def test_neighbours_are_ranked_by_all_shared_terms():
    seed = np.arange(100, 200, dtype=np.uint32)
    few, many = np.append(seed[:17], np.arange(300, 383)), np.append(seed[17:], np.arange(400, 417))
    index = packing.Index([d.astype(np.uint32) for d in (seed, few, many)])
    index.unused[0] = False
    assert index.neighbours(0).tolist() == [2, 1]


def test_searches_get_shorter_as_documents_are_used():
    rng = np.random.default_rng(7)
    docs = [rng.integers(0, 60, 40).astype(np.uint32) for _ in range(100)]
    index, whole = packing.Index(docs), packing.Index(docs)
    ranked = whole.neighbours(0)
    index.unused[10:] = False
    assert index.neighbours(0).tolist() == ranked[ranked < 10].tolist()
    assert len(index.doc) < len(whole.doc) / 5


def test_shards_are_even_and_slots_gapless(spark, tmp_path, empty):
    rows = [(i, "copy " * 40 if i % 3 == 0 else f"text {i} " * (i % 50)) for i in range(3_000)] + [(3_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.assign_shards(docs, 8).toPandas()
    size = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and len(size) == 8 and size.max() - size.min() <= 2 * got["size"].max() + 0.02 * size.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    sharding.write_shards(docs, str(tmp_path / "shards"), 8)
    assert {r["shard"]: r["count"] for r in spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().collect()} == got["shard"].value_counts().to_dict()
    assert sharding.assign_shards(empty, 8).count() == 0


def test_topic_vectors_of_many_documents_are_those_of_each():
    rng = np.random.default_rng(7)
    docs = [rng.integers(0, 500, n).astype(np.uint32) for n in rng.integers(0, 40, packing.TOGETHER + 50)]
    topics = packing.Topics(docs[:100], 5)
    assert np.array_equal(topics.vectors(docs), np.concatenate([topics.vectors([d]) for d in docs]))
    doc, term, times = packing.counted(docs, 300)
    assert [(d, t, n) for d, t, n in zip(doc, term, times)] == [
        (i, t, n) for i, d in enumerate(docs) for t, n in zip(*np.unique(d[d < 300], return_counts=True))]
