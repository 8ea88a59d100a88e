"""Recurring lines against a plain recount, and content that must stay, on invented texts."""

import random
import re
from collections import defaultdict

from clinic_warehouse.llm import line_dedup


def words(seed, n=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklm", k=6)) for _ in range(n))


def cleaned(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "_hash long, text string")
    got = {r["_hash"]: r.text for r in line_dedup.drop_recurring_lines(docs).collect()}
    return [got[i] for i in range(len(texts))]


def test_numbers_and_short_sentences_stay(spark):
    own = [words(i) for i in range(12)]
    texts = [f"{text}\n{100 + i}\n{i} , {i + 7}\nThe answer is {words(50 + i, 1)}\nHe saw the {words(70 + i, 1)} again" for i, text in enumerate(own)]
    assert cleaned(spark, texts) == texts


def test_page_numbers_and_notices_go(spark):
    own = [words(i) for i in range(12)]
    notice = "This copy for {} may not be lent, sold or shown to others without our consent in writing"
    texts = [f"{text}\nPage {i} of {i + 30}\n{notice.format(words(50 + i, 1))}\np. {i}" for i, text in enumerate(own)]
    assert cleaned(spark, texts) == own


def patterns(line):
    """What a line may share with others, stated over its fields."""
    fields = line.split()
    if len(fields) < 3:
        fields = [re.sub("[0-9]+", "*", f) for f in fields]
    else:
        fields = ["*" if re.search("[0-9]", f) else f for f in fields]
    half = 3 + (len(fields) - 3) // 2
    if any(re.search(r"[^\W\d_]", f) for f in fields):
        yield tuple(fields)
        for side, kept in enumerate(([*range(half)], [*range(3), *range(half, len(fields))])):
            if len(fields) > 3 and sum(fields[i] != "*" for i in kept) >= line_dedup.FIXED_WORDS:
                yield side, len(fields), tuple(fields[i] for i in kept)


def test_dropped_lines_equal_a_recount(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["ab", "cd", "7", "x9"]
    long = words(1, 14).split()
    texts = []
    for i in range(60):
        lines = [words(100 + i)]
        for _ in range(6):
            lines.append(" ".join(rng.choices(vocabulary, k=rng.randint(0, 4))))
        lines.append(" ".join(w if rng.random() < 0.9 else rng.choice("qrst") for w in long))
        texts.append("\n".join(lines))
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            for pattern in patterns(line):
                holders[pattern].add(i)
    want = ["\n".join(line for line in text.split("\n") if all(len(holders[p]) < 10 for p in patterns(line))) for text in texts]
    for limit in (line_dedup.BROADCAST_ROWS, 0):
        monkeypatch.setattr(line_dedup, "BROADCAST_ROWS", limit)
        assert cleaned(spark, texts) == want != texts
