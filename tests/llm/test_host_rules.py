"""Document and host rules against a plain recount, on small invented texts."""

import random
import re
from collections import Counter

import pytest

from clinic_warehouse.llm import host_rules

ODD = [None, "", " \n\t", "one", "a b c a b c", "a b c d\n\na b c d\n \n \na b c", "é é é\r\né #$% |<>&*", "x " * 40_000, "😀 a\n" * 60]


def plain(seed, n=80):
    return " ".join(f"w{random.Random(seed * 1000 + i).randint(0, 10**6)}" for i in range(n))


def recount(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(covered)


def judged(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, host string, n_words int, short string")
    return host_rules.judge_documents(docs).collect()


def test_counts_equal_a_recount(spark):
    rng = random.Random(1)
    texts = [*ODD, *["".join(rng.choices(["a", "b", " ", "  ", "\n", "#", " "], k=rng.randint(1, 200))) for _ in range(200)]]
    got = judged(spark, [(i, t, None, "h", 1, "x") for i, t in enumerate(texts)])
    assert {r.doc_id: tuple(r[c] for c in host_rules.COUNTS) for r in got} == dict(enumerate(map(recount, texts)))
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept != r.base_failed and not r.host_failed


@pytest.mark.parametrize("limit", [host_rules.BROADCAST_ROWS, 0])
def test_only_hosts_with_many_failures_are_rejected(spark, monkeypatch, limit):
    monkeypatch.setattr(host_rules, "BROADCAST_ROWS", limit)
    rows = [(i, plain(i), f"host{i % 20}") for i in range(400)]
    rows += [(1000 + i, "too short" if i % 10 else plain(i), "bad") for i in range(200)]
    rows += [(2000, "short", "new"), (2001, plain(1), "new"), (2002, plain(2), None), (2002, plain(2), None)]
    got = judged(spark, [(i, t, s, "h", 1, "x") for i, t, s in rows])
    assert len(got) == len(rows)
    assert {r.host for r in got if r.host_failed} == {"bad"}
    assert {r.doc_id for r in got if not r.kept} == {*range(1000, 1200), 2000}


def test_no_documents(spark):
    assert judged(spark, []) == []
