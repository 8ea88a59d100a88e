"""Repair conversations with the fewest edits that make their turns alternate.

A sound conversation is one optional system turn, then user and assistant turns
in pairs. A turn may be kept, given another role, or deleted, and empty turns
may be inserted; each edit has a cost. The cheapest edits are the shortest path
through four states (what the last turn was), found backwards from the end.

A whole path of cost vectors would need memory for every turn. So all turns of
the table stand in one sequence, cut into blocks of about the square root of
its length. Cost vectors are kept at the blocks' ends only (checkpoints), and
each block computes its own again while it walks forward. A conversation may
span any number of blocks: what a block does to a cost vector is a small
matrix, so blocks are worked on in parallel, and only matrices and states are
put in a conversation's order.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_warehouse.operators.keys import assign_keys_counted

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
NEVER = 1 << 40
SPACES = " \t\n\v\f\r"
FAULTS = ["blank", "duplicate", "truncated"]

# States: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
# An inserted or renamed turn takes the only role that may follow.
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {
    "s": {START: SYSTEM},
    "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}
# Plans name the resulting roles: i/j insert, r/q rename to user/assistant, k keep, d delete.
INSERTED = {USER: "i", ASSISTANT: "j"}
RENAMED = {USER: "r", ASSISTANT: "q"}
PLAN_LETTERS, EDIT_LETTERS = "dijkrq", "DIIKRR"
END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, ...]


def _choices(turn: str, state: int, after: Costs) -> Iterator[tuple[str, int, int]]:
    """Edits of ``turn`` in ASCII order of their initials: letter, next state and cost to the end.

    ``turn`` is its role's initial, in upper case if truncated, or ``-`` if it must go.
    """
    yield "d", state, DELETE + after[state]
    if turn != "-":
        extra = TRUNCATED if turn.isupper() else 0
        kept = KEPT.get(turn.lower(), {}).get(state)
        if kept is not None:
            yield "k", kept, extra + after[kept]
        yield RENAMED[NEXT[state]], NEXT[state], REROLE + extra + after[NEXT[state]]


@lru_cache(maxsize=1 << 16)
def costs_before(turn: str, after: Costs) -> Costs:
    """Lowest cost to the end from each state before ``turn``, given those behind it."""
    costs = [min(cost for _, _, cost in _choices(turn, state, after)) for state in STATES]
    for _ in range(2):
        costs = [min(costs[state], INSERT + costs[NEXT[state]]) for state in STATES]
    return tuple(min(cost, NEVER) for cost in costs)


@lru_cache(maxsize=1 << 16)
def least_edits(turn: str, after: Costs) -> tuple[tuple[str, int], ...]:
    """From each state: the plan for ``turn`` (inserts before it, then its own edit) and the next state.

    Of the cheapest edits, those whose initials come first in ASCII order.
    """
    before = costs_before(turn, after)
    plans = []
    for state in STATES:
        plan = ""
        while True:
            tight = [(letter, then) for letter, then, cost in _choices(turn, state, after) if cost == before[state]]
            insert = before[state] == INSERT + before[NEXT[state]]
            if tight and (tight[0][0] == "d" or not insert):
                plans.append((plan + tight[0][0], tight[0][1]))
                break
            state = NEXT[state]
            plan += INSERTED[state]
    return tuple(plans)


def _backwards(turns: str, after: Costs) -> tuple[list[Costs], int, Costs]:
    """Cost vectors behind each turn, each less its lowest cost, which keeps them few; then the total and the first."""
    vectors, total = [], 0
    for turn in reversed(turns):
        low = min(after)
        total += low
        after = tuple(cost - low if cost < NEVER else NEVER for cost in after)
        vectors.append(after)
        after = costs_before(turn, after)
    return vectors[::-1], total, after


def block_matrix(turns: str) -> list[int]:
    """Lowest cost from each state before the block to each state behind it, by the latter."""
    costs = []
    for end in STATES:
        _, total, first = _backwards(turns, tuple(0 if state == end else NEVER for state in STATES))
        costs += [total + cost if cost < NEVER else NEVER for cost in first]
    return costs


def checkpoints(matrices: list[list[int]]) -> list[list[int]]:
    """Cost vectors at the start of a conversation and behind each of its blocks."""
    vectors = [list(END)]
    for matrix in reversed(matrices):
        after = vectors[-1]
        vectors.append([min(after[end] + matrix[4 * end + state] for end in STATES) for state in STATES])
    return vectors[::-1]


def block_exits(turns: str, after: list[int]) -> list[int]:
    """The state behind the block by the state before it."""
    vectors, _, _ = _backwards(turns, tuple(after))
    exits = list(STATES)
    for turn, vector in zip(turns, vectors):
        step = least_edits(turn, vector)
        exits = [step[state][1] for state in exits]
    return exits


def entries(exits: list[list[int]]) -> list[int]:
    """The state before each block of a conversation, then the last one."""
    states = [START]
    for block in exits:
        states.append(block[states[-1]])
    return states


def block_plans(turns: str, after: list[int], state: int, last: bool) -> list[str]:
    """The plan for each turn of a block that is entered in ``state``; the conversation ends with its ``last``."""
    vectors, _, _ = _backwards(turns, tuple(after))
    plans = []
    for turn, vector in zip(turns, vectors):
        plan, state = least_edits(turn, vector)[state]
        plans.append(plan)
    while last and END[state]:
        state = NEXT[state]
        plans[-1] += INSERTED[state]
    return plans


def find_faults(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, int]:
    """Turns in order, with ``position`` (from 0, over the whole table) and ``fault``; and their number.

    Turns of a conversation are ordered by number (missing ones first), then
    role and text. Faults: ``blank`` without text, ``duplicate`` if role and
    text occurred before, ``truncated`` unless the text ends a sentence. A
    missing role or text counts as empty.
    """
    named = turns.select(
        F.col(conv_id).alias("conv_id"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    rows, count = assign_keys_counted(
        named, ["conv_id", "turn", "role", "text"], "position", start=0, range_by=["conv_id", "turn", "role"]
    )
    # Joined back by position, which is unique, so that no common text is joined on.
    said = [F.col("conv_id"), F.col("role"), F.sha2("text", 256)]
    firsts = rows.groupBy(*said).agg(F.min("position").alias("position")).select("position", F.lit(True).alias("first"))
    trimmed = F.rtrim(F.col("text"), F.lit(SPACES))
    fault = (
        F.when(trimmed == "", "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return rows.join(firsts, "position", "left").withColumn("fault", fault).drop("first"), count


def _blocks(found: DataFrame, size: int) -> DataFrame:
    """The turns of each conversation within each block of ``size`` positions, as one letter a turn."""
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    turn = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(letter))
    listed = F.array_sort(F.collect_list(F.struct("position", turn.otherwise(letter).alias("turn"), letter.alias("initial"))))
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in FAULTS]
    return (
        found.groupBy("conv_id", F.floor(F.col("position") / size).alias("block"))
        .agg(listed.alias("listed"), *faults)
        .select(
            "conv_id",
            F.col("listed")[0]["position"].alias("position"),
            F.array_join("listed.turn", "").alias("turns"),
            F.array_join("listed.initial", "").alias("initials"),
            *FAULTS,
        )
    )


def _in_order(blocks: DataFrame, value: str) -> DataFrame:
    """``position`` and ``value`` of each conversation's blocks, as arrays in order."""
    listed = F.array_sort(F.collect_list(F.struct("position", value)))
    return blocks.groupBy("conv_id").agg(listed.alias("listed")).select("listed.position", f"listed.{value}")


def _planned(blocks: DataFrame) -> DataFrame:
    """``blocks`` with ``plans`` for their turns and the ``cost`` of the whole conversation."""
    matrix = F.udf(block_matrix, "array<long>", useArrow=True)
    vectors = F.udf(checkpoints, "array<array<long>>", useArrow=True)
    exits = F.udf(block_exits, "array<int>", useArrow=True)
    states = F.udf(entries, "array<int>", useArrow=True)
    plans = F.udf(block_plans, "array<string>", useArrow=True)

    blocks = blocks.withColumn("matrix", matrix("turns")).checkpoint()
    costs = _in_order(blocks, "matrix").withColumn("costs", vectors("matrix"))
    after = costs.select(
        F.col("costs")[0][START].alias("cost"),
        F.inline(F.arrays_zip("position", F.slice("costs", 2, F.size("position")).alias("after"))),
    )
    walked = blocks.drop("matrix").join(after, "position").withColumn("exits", exits("turns", "after")).checkpoint()
    entered = _in_order(walked, "exits").withColumn("states", states("exits"))
    before = entered.select(
        F.element_at("position", -1).alias("last"),
        F.inline(F.arrays_zip("position", F.slice("states", 1, F.size("position")).alias("state"))),
    )
    last = F.col("position") == F.col("last")
    return walked.join(before, "position").withColumn("plans", plans("turns", "after", "state", last)).checkpoint()


def _report(found: DataFrame, planned: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost of its repair and the edits."""
    legal = "(?=su|ua|au)"
    initials = F.col("initials")
    # Between blocks, only the last initial of one and the first of the next are neighbours.
    ends = F.concat(F.left(initials, F.lit(1)), F.lit(" "), F.right(initials, F.lit(1)))
    edits = F.translate(F.array_join("plans", ""), PLAN_LETTERS, EDIT_LETTERS)
    listed = F.array_sort(F.collect_list(F.struct("position", edits.alias("edits"), ends.alias("ends"))))
    repaired = planned.groupBy("conv_id").agg(
        *[F.sum(name).alias(name) for name in FAULTS],
        F.sum(F.length(initials) - F.regexp_count(initials, F.lit(legal))).alias("unpaired"),
        F.max("cost").alias("cost"),
        listed.alias("listed"),
    )
    illegal = F.col("unpaired") - 1 - F.regexp_count(F.array_join("listed.ends", ""), F.lit(legal))
    turns = found.groupBy(F.col("conv_id").alias("id")).agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps")
    )
    return repaired.join(turns, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id",
        F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
        *FAULTS,
        illegal.cast("long").alias("illegal"),
        "cost",
        F.array_join("listed.edits", "").alias("edits"),
    )


def _repaired_turns(found: DataFrame, planned: DataFrame) -> DataFrame:
    """The turns of repaired conversations, ordered by ``position`` and ``step``."""
    by_turn = planned.select(F.col("position").alias("first"), F.posexplode("plans").alias("place", "plan"))
    plan = by_turn.select((F.col("first") + F.col("place")).alias("position"), "plan")
    edit = F.col("edit")
    role = F.when(edit.isin("i", "r"), "user").when(edit.isin("j", "q"), "assistant").otherwise(F.col("role"))
    return (
        found.join(plan, "position")
        .select("conv_id", "position", "role", "text", F.posexplode(F.split("plan", "")).alias("step", "edit"))
        .filter(edit.isin(*PLAN_LETTERS[1:]))
        .select(
            "conv_id",
            "position",
            "step",
            F.translate("edit", PLAN_LETTERS, EDIT_LETTERS).alias("edit"),
            role.alias("role"),
            F.when(edit.isin("i", "j"), "").otherwise(F.col("text")).alias("text"),
        )
    )


def repair_conversations(turns: DataFrame, **columns: str) -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the repaired turns.

    ``columns`` names the columns of ``turns`` if they are not ``conv_id``,
    ``turn``, ``role`` and ``text``. The report has ``gaps`` (turn numbers
    missing between the first and the last), the number of turns by fault,
    ``illegal`` (neighbours whose roles may not follow each other), and the
    ``cost`` and initials of the ``edits``: Delete, Insert, Keep, Rerole. Of
    equally cheap edits, those first in ASCII order are made. Repeated rows are
    turns of their own, and duplicates; turns without a ``conv_id`` are one
    conversation; a conversation of which no turn is left has no repaired turns.
    """
    found, count = find_faults(turns, **columns)
    found = found.checkpoint()
    planned = _planned(_blocks(found, max(1, math.isqrt(count))))
    return _report(found, planned), _repaired_turns(found, planned)


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text`` lines.

    A conversation's turns pass through one task in order, one at a time, as
    the hash demands; none is held as a whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            ids, hashes = [], []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].cast(pa.binary()).to_pylist()):
                if running and conv_id == current:
                    running.update(b"\n" + line)
                    continue
                if running:
                    ids.append(current)
                    hashes.append(running.hexdigest())
                current, running = conv_id, hashlib.sha256(line)
            yield pa.record_batch([pa.array(ids, batch["conv_id"].type), pa.array(hashes, pa.string())], ["conv_id", "sha256"])
        if running:
            yield pa.record_batch([pa.array([current], batch["conv_id"].type), pa.array([running.hexdigest()])], ["conv_id", "sha256"])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return (
        repaired.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position", "step")
        .select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"))
        .mapInArrow(digest, f"conv_id {kind}, sha256 string")
    )
