"""Trained operators: held-out accuracy, proper probabilities, and recall against brute force."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollcall.llm import language, neighbours, toxicity

WORDS = {"en": "the of and to in is that it was for on are with his they".split(), "de": "der die und den von das mit sich des auf für ist im dem nicht".split()}


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts in two word lists; every fifth one has an insult and is labelled toxic."""
    rng, rows = np.random.default_rng(3), []
    for i in range(600):
        lang = "en" if i % 2 else "de"
        words = [*rng.choice(WORDS[lang], 30), *(f"{a}{b}" for a, b in rng.choice(WORDS[lang], (10, 2)))]
        rows.append((i, " ".join([*words, *(["blockhead"] if i % 5 == 0 else [])]), lang, int(i % 5 == 0)))
    return spark.createDataFrame([*rows, (600, None, None, None), (601, "123 !", "en", 0), (602, "", None, 0)],
                                 "doc_id long, text string, lang string, toxic int").cache()


def test_languages_of_held_out_texts(corpus):
    model = language.fit(corpus.where("doc_id % 3 != 1"))
    got = corpus.select("doc_id", "lang", language.identified(F.col("text"), model).alias("found")).collect()
    assert all(r["found"]["lang"] == r["lang"] and r["found"]["accepted"] for r in got if r["doc_id"] < 600)
    assert all(r["found"]["lang"] == "und" and not r["found"]["accepted"] for r in got if r["doc_id"] >= 600)
    strange = model.predict(["xqzj wvkq zzxw qqjx " * 20])
    assert not strange["accepted"][0]


def test_language_shares_add_up_to_one():
    model = language.LanguageModel({"a": {"\x02\x02\x02a": 3, "\x02\x02aa": 2, "\x02\x02a\x03": 1, "\x02aa\x03": 2}})
    total = np.exp(model._score_words(["a", "aa"])).sum()
    assert 0 < total <= 1


def test_nothing_to_learn_from(corpus):
    none = corpus.where("false")
    assert language.fit(none).predict(["text", None])["accepted"].tolist() == [True, False]
    assert corpus.select(toxicity.scores(F.col("text"), toxicity.fit(none, none))["score"].alias("score")).where("score IS NULL").count() == 0


@pytest.mark.parametrize("known", ["false", "toxic = 0 AND doc_id = 1", "toxic = 1"])
def test_no_text_is_toxic_without_both_kinds_of_examples(spark, tmp_path, corpus, known):
    corpus.where(known).select("doc_id", F.col("toxic").cast("int").alias("toxic")).write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.without_toxic(spark, corpus.select("doc_id", "text"), str(tmp_path))
    assert kept.count() == corpus.count()


def test_toxicity_of_held_out_texts(corpus):
    model = toxicity.fit(corpus, corpus.where("doc_id % 4 != 2"))
    got = corpus.select("doc_id", "toxic", toxicity.scores(F.col("text"), model).alias("found")).where("doc_id % 4 = 2").collect()
    assert all((r["found"]["score"] >= 0.3) == (r["toxic"] == 1) for r in got)


def test_the_copy_of_an_example_finds_it(spark, corpus):
    """Also when it has no word that tells toxic texts."""
    rare = spark.createDataFrame([(900, " ".join(f"rareword{chr(97 + i)}" for i in range(20)), None, 1)], corpus.schema)
    model = toxicity.fit(corpus.union(rare), corpus.union(rare))
    found = rare.select(toxicity.scores(F.concat("text", F.lit(" !")), model).alias("found")).first()["found"]
    assert found["evidence"] == [900]


def test_terms_of_many_texts_are_found_at_once():
    """Made-up texts with marks, digits, letters of several scripts, and no letters at all."""
    rng = np.random.default_rng(5)
    texts = [None, "", " ", "4 + 4", *("".join(rng.choice(list("abAB\u00df\u0130\u03a3\u0436\u4e2d\u00bd\U0001d49c_ 7-\n"), 80)) for _ in range(300))]
    words = [toxicity.letter_words(t) for t in texts]
    some = sorted({w for x in words for w in x})[::2]
    beginnings = sorted({w[:n] + "*" for x in words for w in x for n in toxicity.BEGINNINGS if len(w) >= n})[::3]
    number = {t: i for i, t in enumerate([*some, *beginnings])}
    found = toxicity.Terms(toxicity.spelling(list(number)), beginnings).frequencies(texts)
    for mine, (ids, times) in zip(words, found, strict=True):
        want = Counter(number[t] for w in mine for t in toxicity.terms_of(w) if t in number)
        assert dict(zip(ids.tolist(), times.tolist())) == want and ids.tolist() == sorted(want)


def test_a_text_scores_the_same_in_any_company(corpus):
    model = toxicity.fit(corpus, corpus)
    texts = [r["text"] for r in corpus.collect()]
    together = list(model.score(texts))
    assert together[::37] == [next(model.score([t])) for t in texts[::37]]


def test_block_bounds_lose_no_neighbour():
    rng = np.random.default_rng(1)
    weights = rng.uniform(1, 3, 600)
    examples = [(i, int(rng.integers(2)), np.unique(rng.zipf(1.3, 12) % 600), None) for i in range(1_000)]
    examples = [(i, label, ids, rng.integers(1, 4, len(ids))) for i, label, ids, _ in examples]
    index = toxicity.Index(weights, examples)
    dense = np.zeros((len(examples), 600))
    for i, _, ids, tf in examples:
        ids, weight = index.vector(ids, tf)
        dense[i, ids] = weight
    dense = np.unique(dense, axis=0)  # equal examples count as one
    for _, _, ids, tf in examples[:60]:
        at, weight = index.vector(ids, tf)
        assert index.nearest(ids, tf, 10)[1] == pytest.approx(np.sort(dense[:, at] @ weight)[::-1][:10], abs=1e-5)


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 8))
    rows = [(i, (centres[i % 30] + 0.1 * rng.normal(size=8)).tolist()) for i in range(4_000)]
    rows += [(4_000 + i, rows[0][1]) for i in range(60)]  # equal vectors
    odd = [(5_000, None), (5_001, [0.0] * 8), (5_002, [float("nan")] * 8), (5_003, [None] * 8), (5_004, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10).toPandas()
    ids, matrix, found = np.array([i for i, _ in rows]), np.array([v for _, v in rows]), 0
    for query, mine in got.groupby("query_id"):
        scores = neighbours.inner_products(matrix[ids == query], matrix)[0]
        order = [int(ids[i]) for i in np.lexsort((ids, -scores)) if ids[i] != query][:10]
        found += len(set(order) & set(mine["vec_id"]))
        assert mine.sort_values("rank")["score"].is_monotonic_decreasing and len(mine) == 10
    assert got["query_id"].nunique() == 41 and found >= 0.9 * len(got)
    assert neighbours.nearest_neighbours(vectors.where("false"), vectors, k=10).count() == 0
