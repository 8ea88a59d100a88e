"""Conversation repair against a search of all edits, on invented turns."""

import hashlib
import heapq
import random
import re

from clinic_warehouse.llm import conversation_repair as repair

TURNS = "conv_id long, turn long, role string, text string, position string, fault int, plan string"


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        found.append(
            "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        )
        seen.add((role, text))
    return found


def cheapest(turns):
    """Cost, initials and result of the best edits, by a search over whole edit sequences."""
    found = faults(turns)
    queue, done = [(0, "", 0, ())], set()
    while True:
        cost, edits, at, kept = heapq.heappop(queue)
        roles = "".join(role[:1] or "x" for role, _ in kept)
        if not re.fullmatch(r"s?(ua)*u?", roles) or (at, roles[-1:]) in done:
            continue
        if at == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            return cost, edits, kept
        done.add((at, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, edits + "I", at, (*kept, (role, ""))))
        if at < len(turns):
            (role, text), fault = turns[at], found[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, kept))
            if fault in (None, "truncated"):
                extra = 3 if fault else 0
                heapq.heappush(queue, (cost + extra, edits + "K", at + 1, (*kept, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + extra + 3, edits + "R", at + 1, (*kept, (other, text))))


def check(spark, rows):
    turns = spark.createDataFrame([(*row, "x", 1, "y") for row in rows], TURNS).repartition(5)
    report, repaired = repair.repair_conversations(turns)
    hashes = {r.conv_id: r.sha256 for r in repair.conversation_hashes(repaired).collect()}
    got = {r.conv_id: r for r in report.collect()}
    assert set(got) == {row[0] for row in rows}
    for conv_id, row in got.items():
        own = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id))
        numbers = {t for there, t, _, _ in own if there}
        own = [(r, x) for _, _, r, x in own]
        found = faults(own)
        cost, edits, kept = cheapest(own)
        assert (row.cost, row.edits) == (cost, edits), own
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [row[name] for name in repair.FAULTS] == [found.count(name) for name in repair.FAULTS]
        assert row.illegal == sum((a[:1] or "x") + (b[:1] or "x") not in ("su", "ua", "au") for (a, _), (b, _) in zip(own, own[1:]))
        lines = "\n".join(f"{r}:{x}" for r, x in kept)
        assert hashes.get(conv_id) == (hashlib.sha256(lines.encode()).hexdigest() if kept else None)


def invented_turns(rng, n):
    texts = ["Hello.", "Yes!", "No", "", " \n", "Why?", "é", "Well. "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    return [
        (rng.choice([None, *range(n + 3)]) if i % 5 == 0 else i, rng.choice(roles), rng.choice([*texts, f"Line {i}.", f"Line {i}.", f"Part {i}", None]))
        for i in range(n)
    ]


def test_repairs_equal_a_search_of_all_edits(spark):
    rng = random.Random(4)
    rows = [(c, *turn) for c in [None, *range(250)] for turn in invented_turns(rng, rng.randint(1, 9))]
    check(spark, rows + rows[:40])


def test_a_conversation_over_many_blocks(spark):
    rng = random.Random(5)
    check(spark, [(1, *turn) for turn in invented_turns(rng, 400)] + [(2, 1, "user", "Hi.")])


def test_no_turns(spark):
    report, repaired = repair.repair_conversations(spark.createDataFrame([], TURNS))
    assert report.count() == repaired.count() == repair.conversation_hashes(repaired).count() == 0
