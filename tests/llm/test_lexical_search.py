"""Lexical search against a full scoring of all documents, on small invented texts."""

import math
import random
import re
from collections import Counter

import pytest

from clinic_warehouse.llm import lexical_search

ODD = [None, "", " .,", "One", "one ONE é É", "a_b-c@d", "word " * 3000, "漢字 漢字", "\u0000 x"]


def plain_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def full_ranking(docs, items, k):
    counts = {i: Counter(plain_terms(text)) for i, text in docs}
    counts = {i: own for i, own in counts.items() if own}
    n, total = len(counts), sum(own.total() for own in counts.values())
    holders = Counter(term for own in counts.values() for term in own)
    rows = []
    for item, text in items:
        scores = []
        for i, own in counts.items():
            length = 75 + 25 * own.total() * n // total
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * length))
                for t in plain_terms(text) if own[t]), i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("settings", [{}, {"BLOCK_DOCUMENTS": 50, "PILOT": 2, "QUERIES_AT_ONCE": 9, "SHARED": 1}])
def test_rankings_equal_a_full_scoring(spark, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(7)
    words = [f"w{i}" for i in range(200)]
    odds = [1 / (i + 1) for i in range(200)]

    def text(n):
        return " ".join(rng.choices(words, odds, k=n))

    docs = [*ODD, *[text(rng.randint(1, 120)) for _ in range(700)]]
    docs += docs[-30:] * 3
    items = [*ODD, *[text(rng.randint(1, 40)) for _ in range(25)], docs[300]]
    docs, items = list(enumerate(docs, 5)), [(f"q{i}", t) for i, t in enumerate(items)]
    rows = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, n int, score int").repartition(3)
    got = lexical_search.search(rows, spark.createDataFrame(items * 2, "item_id string, text string"), k=7).collect()
    assert sorted(map(tuple, got)) == full_ranking(docs, items, 7)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "A"), (None, None)], "item_id long, text string")
    assert [tuple(r)[:3] for r in lexical_search.search(docs, items).collect()] == [(None, 1, 1)]
    assert lexical_search.search(docs.limit(0), items).count() == lexical_search.search(docs, items.limit(0)).count() == 0
