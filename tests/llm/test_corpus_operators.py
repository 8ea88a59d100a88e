"""Corpus operators against brute-force versions, on small invented texts."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clinic_warehouse.llm import (
    decontamination,
    fingerprints,
    line_dedup,
    mixing,
    paragraph_dedup,
    quality,
    set_join,
    token_counts,
    toxicity,
    url_rules,
)
from clinic_warehouse.llm.banded_join import similar_texts
from clinic_warehouse.operators.components import components

DOCS = "doc_id long, text string, source string, size int, rule string, label string, line string"


def vocabulary(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnoprstuvéß", k=rng.randint(2, 8))) for _ in range(n)]


WORDS = vocabulary(3000, 1)


def prose(seed, n):
    rng = random.Random(seed)
    words = rng.choices(WORDS, k=n)
    return " ".join(w + ("\n" if i % 12 == 11 else "") for i, w in enumerate(words))


def documents(spark, texts):
    """Rows with the texts, numbered from 0, and columns whose names the operators use themselves."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, 1, "r", None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " ", "\n\n", "one", "One", "a b c d", "a b c d", "é" * 5000, "\u0000 x", "😀 😀 😀 😀 😀 😀", "word " * 3000]


def test_token_counts_equal_the_encoders_own(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder = SentencePieceProcessor(model_file=path)
    rng = random.Random(2)
    noise = ["".join(rng.choices(" ▁ab.\n\té漢<s>", k=4000)) for _ in range(20)]
    texts = [*ODD, *noise, prose(1, 5000), " " * 3000 + "a" + " " * 3000, "<s> </s> <unk> <0x0A>"]
    got = documents(spark, texts).select("doc_id", token_counts.token_count(F.col("text"), path).alias("n")).collect()
    assert {r.doc_id: r.n for r in got} == {i: len(encoder.encode(t or "")) for i, t in enumerate(texts)}
    assert documents(spark, []).select(token_counts.token_count(F.col("text"), path)).count() == 0


def test_url_rules_equal_a_search_of_all_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en", "allow"), ("example.net", "/en/a", "block"),
             ("a.example.net", "/", "allow"), ("org", "/fr/", "allow"), ("org", "/fr/", "block"), ("", "/x", "block")]
    hosts = ["net", "example.net", "EXAMPLE.net", "a.example.net", "b.a.example.net", "anet", "x.org", "org", "", "net."]
    paths = ["", "/", "/en", "/en/", "/english", "/en/a", "/en/b?x=/en/a", "/fr/1#a", "/x"]
    urls = [None, "", "no scheme", "://", "a://b://c/d"] + [f"http://{h}{p}" for h in hosts for p in paths] * 2

    def judge(url):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fit = [(len(h), len(p), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fit, default=(0, 0, "allow", None))
        return host, path, best[3], best[2]

    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    for sweeps in (1, 5):
        got = url_rules.match_url_rules(pages, table, sweeps=sweeps).collect()
        assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == dict(enumerate(map(judge, urls)))
    assert {r.verdict for r in url_rules.match_url_rules(pages, table.limit(0)).collect()} == {"allow"}


def test_fingerprints_add_up_and_measure_likeness(spark):
    first, second = prose(3, 200).replace("\n", " "), prose(4, 300)
    texts = [f"{first}\n{second}", f"{second}\n{first}", first, second, *ODD]
    fp = documents(spark, texts).select("doc_id", fingerprints.fingerprint(F.col("text")).alias("fp"))
    own = {r.doc_id: str(r.fp) for r in fp.collect()}
    assert own[0] == own[1] != own[2]
    assert own[4] == own[5] and len({f for i, f in own.items() if texts[i] and i != 1}) == len({t for t in texts if t}) - 1
    whole, a, b = (fp.filter(F.col("doc_id") == i).select(F.col("fp").alias(n)) for i, n in ((0, "w"), (2, "a"), (3, "b")))
    row = whole.join(a, F.lit(True)).join(b, F.lit(True)).select(
        (fingerprints.with_paragraphs(F.col("a"), F.col("b")) == F.col("w")).alias("added"),
        (fingerprints.without_paragraphs(F.col("w"), F.col("b")) == F.col("a")).alias("removed"),
        fingerprints.likeness(F.col("a"), F.col("b")).alias("unlike"),
        fingerprints.likeness(F.col("w"), F.col("b")).alias("like"),
    ).first()
    assert row.added and row.removed and row.unlike < 0.5 < row.like


def test_likeness_of_very_long_texts(spark):
    n = 600_000
    lines = [f"w{i}" for i in range(2 * n)]
    pairs = [(lines[:n], lines[n:]), (lines[:n], lines[n // 4 : n + n // 4]), (["same"] * 300_000, ["same"] * 10)]
    rows = spark.createDataFrame([("\n".join(a), "\n".join(b)) for a, b in pairs], "a string, b string").repartition(3)
    both = rows.select(F.length("b").alias("n"), *[fingerprints.fingerprint(F.col(c)).alias(c) for c in "ab"]).localCheckpoint()
    got = {r.n: r.like for r in both.select("n", fingerprints.likeness(F.col("a"), F.col("b")).alias("like")).collect()}
    unlike, edited_quarter, repeated = (got[len("\n".join(b))] for _, b in pairs)
    assert unlike < 0.4 and 0.55 < edited_quarter < 0.95 and repeated > 0.99


def test_next_document_replaces_the_last_quarter(spark):
    texts = [*ODD, prose(5, 40), "😀bcdefgh"]
    ids = [7 * i - 20 for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.edited for r in fingerprints.compare_with_next(docs).collect()}
    full = [t or "" for t in texts]
    want = {d: t[: len(t) - len(t) // 4] + n[: len(t) // 4] for d, t, n in zip(ids, full, full[1:] + full[:1])}
    assert got == want
    assert fingerprints.compare_with_next(docs.limit(0)).count() == 0


def test_contamination_equals_a_search_for_every_window(spark):
    items = [prose(i, 40) for i in range(6)] + ["tiny item here", "tiny item here", "", None, prose(1, 40).upper(), "Zz"]
    rng = random.Random(6)
    texts = [*ODD, "Tiny, item: HERE. and more", "zz top"]
    for i in range(40):
        words = prose(100 + i, rng.randint(1, 200)).split(" ")
        passage = (items[i % 6] or "").split(" ")
        start, length = rng.randint(0, 20), rng.choice([5, 12, 13, 14, 20])
        at = rng.randint(0, len(words))
        texts.append(" ".join(words[:at] + passage[start : start + length] + words[at:]))

    def split(text):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def judge(text):
        words, hit, found = split(text), set(), set()
        for n, item in enumerate(items):
            own = split(item)
            size = min(13, len(own))
            for window in {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else ():
                for i in range(len(words) - size + 1):
                    if tuple(words[i : i + size]) == window:
                        hit.update(range(i, i + size))
                        found.add(str(n))
        return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)

    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, texts)
    for limit in (decontamination.BROADCAST_ROWS, 0):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(decontamination, "BROADCAST_ROWS", limit)
            got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in decontamination.contamination(docs, table).collect()}
        assert got == dict(enumerate(map(judge, texts)))
    assert decontamination.drop_contaminated(docs, table.limit(0)).count() == len(texts)


def edited(text, seed, share):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) if rng.random() < share else w for w in text.split())


def test_similar_documents_equal_a_comparison_of_all_pairs(spark):
    texts = [*ODD, *[prose(i, 120) for i in range(10)]]
    texts += [edited(prose(i % 4, 120), i, 0.005 * (i % 9)) for i in range(120)]
    texts += [prose(9, 60) + " " + prose(50 + i, 60) for i in range(20)]
    texts += ["x y z", "X  y\tz", "x y z w"]

    def shingle_set(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = list(map(shingle_set, texts))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    for block in (set_join.BLOCK_SHINGLES, 700):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(set_join, "BLOCK_SHINGLES", block)
            got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_documents(documents(spark, texts)).collect()}
        assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert set_join.drop_similar(documents(spark, texts)).count() == len(set(group))
    assert set_join.similar_documents(documents(spark, [])).count() == 0


def test_shingles_of_the_same_words_in_another_order_differ():
    for n in range(1, 6):
        runs = [" ".join(words) for words in itertools.product("abcde", repeat=n)]
        assert len({set_join.shingles(run).tobytes() for run in runs}) == len(runs)


def test_components_equal_a_search(spark):
    rng = random.Random(8)
    links = [(rng.randint(0, 400), rng.randint(0, 400)) for _ in range(250)] + [(i, i + 1) for i in range(500, 560)] + [(3, None)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    root = {n: n for link in links for n in link if n is not None}
    for _ in root:
        for a, b in links:
            if b is not None:
                root[a] = root[b] = min(root[a], root[b])
    assert {n: got.get(n, n) for n in root} == root


def test_repeated_passages_are_found_across_documents(spark):
    passage = prose(10, 70)
    near = passage.replace(passage.split()[35], "changed", 1).replace("\n", " ")
    flat = passage.replace("\n", " ")
    texts = [f"{prose(20 + i, 40)}\n{passage if i < 3 else flat if i < 5 else near}\n{prose(40 + i, 30)}" for i in range(6)]
    texts += [prose(60 + i, 80) + "\nAll rights reserved." for i in range(5)] + [f"{flat} x\n" * 2 + prose(90, 9)] + ODD
    rows = paragraph_dedup.repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id for r in rows} == {0, 1, 2, 3, 4, 5, 11}
    assert {r.doc_id for r in rows if r.duplicate} == {1, 2, 3, 4, 5, 11}
    assert len({r.cluster for r in rows if r.doc_id < 3}) == 1
    assert paragraph_dedup.repeated_passages(documents(spark, [])).count() == 0


def test_repeated_passages_equal_a_search_of_all_runs(spark):
    """Invented texts, with and without line breaks, that share 50 to 100 words or somewhat fewer."""
    rng = random.Random(5)
    texts, planted = [], {}
    for i in range(120):
        size = rng.randint(50, 100) if i % 4 else rng.randint(20, 44)
        shared = prose(2000 + i, size).split()
        for copy in range(2):
            around = [prose(3000 + 4 * i + 2 * copy + end, rng.randint(0, 90)).split() for end in range(2)]
            if i % 4:
                planted[len(texts)] = (len(around[0]), size)
            words = around[0] + shared + around[1]
            texts.append("".join(w + ("\n" if i % 2 and rng.random() < 0.1 else " ") for w in words))
    docs = documents(spark, texts)
    rows = paragraph_dedup.repeated_passages(docs.unionByName(docs)).collect()
    assert sorted(r.doc_id for r in rows) == sorted(planted)
    for row in rows:
        start, size = planted[row.doc_id]
        missing = [row.first_word - start, start + size - row.first_word - row.n_words]
        assert min(missing) >= 0 and max(missing) <= paragraph_dedup.PASSAGE_WORDS - paragraph_dedup.SHARED_WORDS
        assert row.duplicate == (row.doc_id % 2 == 1)
    assert len({r.cluster for r in rows}) == len(planted) // 2


def test_lines_shared_with_different_documents_are_no_passage(spark):
    lines = [prose(4000 + i, 20).replace("\n", " ") for i in range(4)]
    texts = ["\n".join(lines), *[f"{prose(4100 + i, 30)}\n{line}\n{prose(4200 + i, 30)}" for i, line in enumerate(lines)]]
    assert paragraph_dedup.repeated_passages(documents(spark, texts)).count() == 0


def test_recurring_templates_are_dropped_but_copies_stay(spark):
    notice = [f"Page {i} of {i + 9} printed on 2024-01-{i:02}" for i in range(1, 15)]
    own = [prose(200 + i, 30) for i in range(14)]
    texts = [f"{a}\n{n}\n{b}" for a, n, b in zip(own, notice, reversed(own[:7] + own[:7]))]
    copies = [prose(300, 60)] * 30
    docs = documents(spark, [*texts, *copies, *ODD])
    got = {r.doc_id: r.text for r in line_dedup.drop_recurring_lines(docs).collect()}
    assert len(got) == len(texts) + len(copies) + len(ODD)
    assert all("printed" not in got[i] and own[i] in got[i] for i in range(14))
    assert [got[i] for i in range(14, 14 + 30 + len(ODD))] == [*copies, *ODD]
    assert line_dedup.drop_recurring_lines(docs).columns == docs.columns


def test_similar_texts_are_linked_among_many_that_are_less_so(spark):
    base = prose(950, 200).split()

    def with_new_words(words, seed):
        at = set(random.Random(seed).sample(range(4, 196), 3))
        return [f"new{seed}x{i}" if i in at else w for i, w in enumerate(words)]

    texts = []
    for i in range(300):
        texts.append(with_new_words(base, i))
        if i % 5 == 0:
            texts.append(with_new_words(texts[-1], 1000 + i))
    sets = [{tuple(t[i : i + 5]) for i in range(196)} for t in texts]
    group = list(range(len(texts)))
    for i, own in enumerate(sets):
        for j in range(i):
            shared = len(own & sets[j])
            if group[i] != group[j] and 100 * shared >= 80 * (392 - shared):
                group = [group[j] if g == group[i] else g for g in group]
    keyed = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "key long, text string")
    found, want = {}, {}
    for row in components(similar_texts(keyed)).collect():
        found.setdefault(row.component, {row.component}).add(row.node)
    for i, g in enumerate(group):
        want.setdefault(g, set()).add(i)
    assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def near_copies(seed, n):
    """Invented copies of one document, each with a few words of its own in most lines."""
    lines = [prose(seed + i, 100).replace("\n", "") for i in range(8)]
    return ["\n".join(edited(line, 1000 * i + j, 0.01) for j, line in enumerate(lines)) for i in range(n)]


def without_recurring_lines(spark, texts):
    got = {r.doc_id: r.text for r in line_dedup.drop_recurring_lines(documents(spark, texts)).collect()}
    return [got[i] for i in range(len(texts))]


def test_near_copies_keep_their_lines(spark):
    copies = near_copies(400, 60)
    assert without_recurring_lines(spark, copies) == copies


def test_notices_of_several_lines_are_dropped(spark):
    notice = ["Terms of use apply here", "Copying needs our written consent", "Write to the office below"]
    own = [[prose(500 + i, 40).replace("\n", ""), prose(600 + i, 40).replace("\n", "")] for i in range(24)]
    close = ["\n".join([a, *notice, b]) for a, b in own[:12]]
    spaced = ["\n\n".join([a, *notice, b]) for a, b in own[12:]]
    got = without_recurring_lines(spark, close)
    assert got == ["\n".join(texts) for texts in own[:12]]
    got = without_recurring_lines(spark, spaced)
    assert got == [f"{a}\n\n\n\n\n{b}" for a, b in own[12:]]


def test_near_copies_do_not_shield_a_recurring_line(spark):
    line = "Subscribe to our weekly letter"
    copies = near_copies(700, 40)
    own = [prose(800 + i, 40) for i in range(12)]
    got = without_recurring_lines(spark, [f"{text}\n{line}" for text in copies + own])
    assert got == copies + own


def test_short_lines_and_lines_without_spaces_recur_too(spark):
    own = [prose(900 + i, 40).replace("\n", "") for i in range(12)]
    unspaced = [f"在{2000 + i}年{chr(0x4E00 + 50 * i)}{chr(0x5E00 + 70 * i)}去了城里" for i in range(12)]
    texts = [f"{a}\nRead more\n\n{b}\n第{i}页版权所有" for i, (a, b) in enumerate(zip(own, unspaced))]
    assert without_recurring_lines(spark, texts) == [f"{a}\n\n{b}" for a, b in zip(own, unspaced)]


def test_mixture_keeps_every_document_and_its_limits(spark):
    rows = [(i, f"word{i} " * (1 + i % 50), "big" if i % 10 else None if i % 20 else "small") for i in range(4000)]
    docs = spark.createDataFrame([*rows, (None, None, "big")], "doc_id long, text string, source string")
    out = mixing.mix_sources(docs, max_repeats=3.0).withColumn("tokens", mixing.estimated_tokens(F.col("text"))).collect()
    uses = Counter(r.doc_id for r in out)
    assert set(uses) == {*range(4000), None} and set(uses.values()) <= {1, 2, 3}
    assert all(n == 1 for i, n in uses.items() if i is None or i % 10)
    tokens = Counter()
    for r in out:
        tokens[r.source] += r.tokens
    once = sum(-(-len(t) // 4) for _, t, s in rows if s == "small")
    assert tokens["small"] / once == pytest.approx(3, rel=0.05)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_temperature_meets_a_target_entropy(spark):
    shares = np.array([0.7, 0.2, 0.06, 0.04])
    totals = spark.createDataFrame([(float(s),) for s in shares], "share double")
    exponent = mixing.temperature(totals, max_repeats=1e9, min_entropy=0.9)
    weights = shares**exponent / (shares**exponent).sum()
    assert -(weights * np.log(weights)).sum() / np.log(4) == pytest.approx(0.9, abs=1e-3)


def labelled(spark, n):
    """Invented documents: every fourth one is shouted, and every fifth one holds two made-up insults."""
    texts, rows = [], []
    for i in range(n):
        text = prose(1000 + i, 60)
        text = text.upper().replace(" ", "!! ") if i % 4 == 0 else text
        text = text + " you zorgface and you blubbermug " + prose(i, 20) if i % 5 == 0 else text
        texts.append(text)
        rows.append((i, int(i % 4 != 0), int(i % 5 == 0)))
    return documents(spark, [*texts, *ODD]), spark.createDataFrame([*rows, (None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")


def test_quality_selection_on_held_out_documents(spark):
    docs, labels = labelled(spark, 600)
    got = quality.select_documents(docs, labels.filter("doc_id < 300")).collect()
    right = [r.selected == (r.doc_id % 4 != 0) for r in got if 300 <= r.doc_id < 600]
    assert len(got) == 600 + len(ODD) and np.mean(right) > 0.95
    assert quality.keep_selected(docs, labels.limit(0)).count() == docs.count()
    assert quality.keep_selected(docs.limit(0), labels).count() == 0


def test_toxicity_on_held_out_documents(spark):
    docs, labels = labelled(spark, 600)
    score = toxicity.toxicity(docs, labels.filter("doc_id < 300"))
    got = docs.select("doc_id", score.alias("score")).collect()
    right = [(r.score >= 0.3) == (r.doc_id % 5 == 0) for r in got if 300 <= r.doc_id < 600]
    assert np.mean(right) > 0.95 and all(0 <= r.score <= 1 for r in got)
    assert {r[0] for r in docs.select(toxicity.toxicity(docs, labels.limit(0))).collect()} == {0.0}


def test_maximal_passages():
    def best(scores):
        sums = [(sum(scores[i:j]), -i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        top = max(sums, default=(0, 0, 0), key=lambda s: (round(s[0], 9), s[1] - s[2]))
        if top[0] <= 0:
            return []
        start, end = -top[1], top[2]
        return best(scores[:start]) + [(round(top[0], 6))] + best(scores[end:])

    rng = np.random.default_rng(3)
    for _ in range(60):
        scores = rng.normal(-0.3, 1, rng.integers(0, 25))
        assert [round(s, 6) for _, _, s in toxicity.passages(scores)] == best(list(scores))
