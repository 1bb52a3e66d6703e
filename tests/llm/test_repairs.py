"""Repeated passages, filter interactions and conversation repair against plain versions."""

from __future__ import annotations

import heapq
import re
from collections import Counter
from itertools import permutations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import conversations, interactions, repeats

DOCS = "doc_id long, text string, source string, slice int, n_words string"


def without_repeats(texts: list[str | None], size: int) -> list[tuple]:
    words = [re.findall(r"[^ \t-\r]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for text, w in zip(texts, words):
        gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for j in range(i, i + size)}
        out.append((None if text is None else " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return out


@pytest.mark.parametrize("size", [2, 5, 8])
def test_repeated_passages_go_wherever_they_are(spark, size):
    """Made-up texts of few words, so that passages repeat within and across texts, cut anywhere."""
    rng = np.random.default_rng(size)
    texts = [" ".join(rng.choice(list("abcdefgh"), int(n))) for n in rng.integers(0, 60, 60)]
    texts += [None, "", " \n\v ", "x" * 3_000, "é\x1fü 漢字 字 " * 9, "same same " * 50, texts[3], texts[3], "  " + texts[5] + " \t tail"]
    rows = [(i % 67, t, None, 7, "x") for i, t in enumerate(texts)] + [(None, texts[8], "s", None, None)]
    got = repeats.without_repeats(spark.createDataFrame(rows, DOCS), size)
    assert [f.name for f in got.schema] == ["doc_id", "text", "source", "n_words", "n_removed"]
    want = [(r[0], *x) for r, x in zip(rows, without_repeats([r[1] for r in rows], size))]
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r) for r in got.select("doc_id", "text", "n_words", "n_removed").collect()), key=key) == sorted(want, key=key)


def test_no_documents_have_no_repeats(spark):
    assert repeats.without_repeats(spark.createDataFrame([], DOCS)).count() == 0


def fails(rows: list[tuple]) -> dict:
    """The filters that each row fails, by row number."""
    found = {}
    for i, (doc_id, text, _) in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        found[i] = {x for x, bad in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            re.search("[#$%&*|]", text), any((t or "") == text and d < doc_id for d, t, _ in rows))) if bad}
    return found


def test_interactions_equal_every_order_played_out(spark):
    """Made-up texts that fail every mix of filters."""
    long = " ".join(f"w{i}" for i in range(210))
    texts = [long, long, long + " #", "word " * 220, "word " * 220, "WORD " * 220 + "|", "short", "SHORT", None, "", "\n", long.upper() + " $", long.upper()]
    rows = [(i, t, (None, "", "web")[i % 3]) for i, t in enumerate(texts * 3)]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 39, 2)] + [(None, 1, 1), (1, None, None), (0, 0, 1)]
    counts = interactions.failure_counts(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                                         spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r["part"], r["filter_order"], r["step"]): r for r in interactions.interactions(counts).collect()}
    failed = fails(rows)
    good, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))
    assert len(got) == 2 * 120 * 5
    for part in ("", "web"):
        own = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        total = Counter()
        for order in permutations("ABCDE"):
            left = set(own)
            for step, x in enumerate(order, 1):
                gone = {i for i in left if x in failed[i]}
                bad = {i for i in own if x in failed[i]}
                redundant, left = len(bad - left), left - gone
                total[x] += len(gone)
                r = got[part, "".join(order), step]
                assert (r["kept"], r["removed"], r["redundant"]) == (len(left), len(gone), redundant)
                assert r["unique_fails"] == sum(failed[i] == {x} for i in own)
                assert (r["good_lost"], r["toxic_lost"]) == (len(gone & good), len(gone & toxic))
        assert all(r["shapley"] == total[r["filter_order"][r["step"] - 1]] for k, r in got.items() if k[0] == part)


def test_no_documents_have_no_parts(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert interactions.interactions(interactions.failure_counts(none, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).count() == 0


def cheapest(symbols: list[int]) -> tuple[int, str]:
    """The first by cost and letters among all ways to edit, found one edit at a time."""
    ahead, done = [(0, "", 0, "")], set()
    while ahead:
        cost, edits, i, roles = heapq.heappop(ahead)
        if i == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        state = roles[-1:] or "-"
        if (i, state) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((i, state))
        for role in "ua":
            heapq.heappush(ahead, (cost + 5, edits + "I", i, roles + role))
        if i < len(symbols):
            heapq.heappush(ahead, (cost + 2, edits + "D", i + 1, roles))
            if symbols[i] != conversations.GONE:
                late = 5 * (symbols[i] >= 4)
                heapq.heappush(ahead, (cost + late, edits + "K", i + 1, roles + "sua?"[symbols[i] % 4]))
                for role in "ua":
                    heapq.heappush(ahead, (cost + late + 1, edits + "R", i + 1, roles + role))


def test_edits_are_the_cheapest_and_first():
    rng = np.random.default_rng(1)
    short = [list(s) for n in range(4) for s in product(range(conversations.SYMBOLS), repeat=n)]
    for symbols in short + [rng.integers(0, 9, n).tolist() for n in range(4, 14) for _ in range(40)]:
        assert conversations.cheapest_edits(symbols) == cheapest(symbols)


def test_a_conversation_is_repaired(spark):
    """Made-up chats: a gap, a repeated, a blank and a cut-off turn, roles in a row, NULLs."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "user", "Hello."), (1, 5, "assistant", " \n"),
            (2, None, "user", "Why?"), (2, 3, None, "So."), (3, 0, None, None), (4, 0, "user", "Cut"), (4, 1, "assistant", "Yes. "), (None, 1, "user", "A?"), (None, 2, "assistant", "B.")]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, audit string, turns int")
    got = {r["conv_id"]: r for r in conversations.repaired_conversations(turns).collect()}
    said = {k: [tuple(t) for t in r["repaired"]] for k, r in got.items()}
    assert tuple(got[1])[1:8] == (2, 1, 1, 0, 2, 5, "KKDRD") and said[1] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")]
    assert tuple(got[2])[1:8] == (0, 0, 0, 0, 1, 1, "KR") and said[2][1] == ("assistant", "So.")
    assert tuple(got[3])[1:8] == (0, 1, 0, 0, 0, 2, "D") and said[3] == []
    assert tuple(got[4])[1:8] == (0, 0, 0, 1, 0, 4, "DD") and got[None]["audit"] == "KK"
    assert conversations.repaired_conversations(turns.where("false")).count() == 0
