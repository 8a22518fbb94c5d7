"""Ranked search against scoring every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from rebound.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranked_by_hand(docs, items, best):
    counted = [(i, terms(t)) for i, t in docs if terms(t)]
    n, length = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    rows = []
    for item in sorted({i for i, _ in items if i is not None}):
        asked = sum((terms(t) for t in {t for i, t in items if i == item}), Counter())
        scores = []
        for doc_id, c in counted:
            m = 75 + 25 * c.total() * n // length
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t, times in asked.items() if c[t])
            if score:
                scores.append((-score, math.inf if doc_id is None else doc_id, doc_id))
        rows += [(item, k, doc_id, -score) for k, (score, _, doc_id) in enumerate(sorted(scores, key=lambda s: s[:2])[:best], 1)]
    return rows


@pytest.mark.parametrize(("width", "block"), [(4096, 1000), (8, 2)])
def test_equals_scoring_all_documents(spark, documents, monkeypatch, width, block):
    """Also where most terms share a coordinate of the sketch, and where items take several passes."""
    monkeypatch.setattr(lexical_search, "WIDTH", width)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block)
    pick = random.Random(5)
    words = [f"{a}{b}" for a in ("Ab", "é", "12", "Zo") for b in range(12)]

    def text(size):
        return pick.choice([" ", "-", "\n"]).join(pick.choices(words, range(1, len(words) + 1), k=size))

    docs = [(k, text(pick.randrange(1, 30))) for k in range(300)]
    docs += [(400, None), (401, ""), (402, " .;"), (None, docs[0][1]), (7, docs[7][1]), (8, "12 " * 50_000), *[(k, "Ab1 Ab2") for k in range(500, 560)]]
    items = [(1, "ab1 AB1 zo3"), (2, text(12)), (3, "unheard"), (4, None), (5, text(40)), (5, text(5)), (None, "ab1"), (1, "ab1 AB1 zo3")]
    got = lexical_search.best_documents(documents(docs), spark.createDataFrame(items, "item_id bigint, text string"), 7)
    assert sorted(map(tuple, got.collect())) == ranked_by_hand(docs, items, 7)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert lexical_search.best_documents(documents([]), items).isEmpty()
    assert lexical_search.best_documents(documents([(1, "a")]), items.limit(0)).isEmpty()
