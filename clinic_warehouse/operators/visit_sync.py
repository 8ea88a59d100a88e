"""What to change in the visits table so that it holds what the clinics sent.

Sent and held visits are compared as counts of equal visits. What is left over
on both sides of a clinic's day is paired where possible: a held visit that
differs from a sent one in a single value is taken for a wrong entry of it and
updated in place. As many visits as possible are paired, each at most once.

Visits that differ in one value agree in the four others, so each visit is
listed under five keys, one for each value left out, and visits that meet under
a key may be paired. No pairs are written out. Keys link visits to small
groups, since patients and doctors grow in number with the visits; each group
is solved on its own.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinic_warehouse.operators.components import components
from clinic_warehouse.operators.facts import Dim
from clinic_warehouse.operators.keys import assign_keys
from clinic_warehouse.schemas import VISIT_VALUES

CORRECTED = ["Date", "Patient", "Doctor", "Procedure", "Charge"]


def _day() -> Column:
    return F.to_date("Date")


def covered_visits(sent: DataFrame, visits: DataFrame) -> DataFrame:
    """The ``visits`` of the clinics' days that files cover; the others are passed over where they are read."""
    covered = sent.select("Clinic", _day().alias("visit_day")).distinct().checkpoint()
    days = Dim(covered, covered.count()).side()
    return visits.withColumn("visit_day", _day()).join(days, ["Clinic", "visit_day"], "left_semi").select("ID", *VISIT_VALUES)


def count_copies(sent: DataFrame, held: DataFrame) -> DataFrame:
    """Each different visit of the clinics' days that files cover, with its ``sent`` and ``held`` copies."""
    sides = sent.select(*VISIT_VALUES, F.lit(1).alias("sent"), F.lit(0).alias("held")).unionByName(
        held.select(*VISIT_VALUES, F.lit(0).alias("sent"), F.lit(1).alias("held"))
    )
    return sides.groupBy(*VISIT_VALUES).agg(F.sum("sent").alias("sent"), F.sum("held").alias("held"))


def differences(copies: DataFrame, held: DataFrame) -> DataFrame:
    """Visits that are missing (without ``ID``) or held beyond what was sent, each with a number ``node``."""
    missing = copies.filter("sent > held").withColumn("copy", F.explode(F.expr("sequence(1, sent - held)")))
    beyond = copies.filter("held > sent").select(*[F.col(c).alias(f"_{c}") for c in VISIT_VALUES], "sent")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in VISIT_VALUES]
    by_id = Window.partitionBy(*VISIT_VALUES).orderBy("ID")
    surplus = held.join(beyond, same).withColumn("copy", F.row_number().over(by_id)).filter("copy > sent")
    both = missing.select(F.lit(None).cast("long").alias("ID"), *VISIT_VALUES).unionByName(surplus.select("ID", *VISIT_VALUES))
    return both.withColumn("node", F.monotonically_increasing_id()).checkpoint()


def _keys() -> Column:
    """One key for each value left out; none where another value is missing."""
    keys = []
    for number, left_out in enumerate(CORRECTED):
        others = ["Clinic", *[c for c in CORRECTED if c != left_out]]
        known = reduce(and_, [F.col(c).isNotNull() for c in others])
        # Negative, to tell keys from the visits' numbers.
        key = -1 - F.shiftrightunsigned(F.xxhash64(F.lit(number), _day(), *others), 1)
        keys.append(F.when(known, key))
    return F.array_compact(F.array(*keys))


def most_pairs(sent: dict[int, list[int]], held: dict[int, list[int]]) -> dict[int, int]:
    """As many pairs of a held and a sent visit as possible, each visit in one at most.

    Both map visits to their keys; a pair shares a key. Each sent visit looks
    for a free held one, along a path on which others make room.
    """
    under = defaultdict(list)
    for visit, keys in held.items():
        for key in keys:
            under[key].append(visit)
    paired: dict[int, int] = {}
    partner: dict[int, int] = {}
    for start in sent:
        came_from: dict[int, int] = {}
        seen_keys: set[int] = set()
        waiting, free = deque([start]), None
        while waiting and free is None:
            visit = waiting.popleft()
            for other in (o for key in sent[visit] if key not in seen_keys for o in under[key]):
                if other not in came_from:
                    came_from[other] = visit
                    if other not in paired:
                        free = other
                        break
                    waiting.append(paired[other])
            seen_keys.update(sent[visit])
        while free is not None:
            visit = came_from[free]
            paired[free], partner[visit], free = visit, free, partner.get(visit)
    return paired


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of every group; rows come sorted by group."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=lambda row: row["component"]):
        sides: tuple[dict, dict] = ({}, {})
        for row in group:
            sides[row["ID"] is not None][row["node"]] = row["keys"]
        pairs = most_pairs(*sides)
        yield pa.record_batch([pa.array(pairs.keys(), pa.int64()), pa.array(pairs.values(), pa.int64())], ["held", "sent"])


def pair_corrections(differing: DataFrame) -> DataFrame:
    """``held`` and ``sent``: numbers of the visits that are one visit with a value corrected."""
    listed = differing.select("node", "ID", F.explode(_keys()).alias("key"))
    # Counted over each key's rows where they meet, so that visits are shuffled once.
    by_key = Window.partitionBy("key")
    counted = listed.withColumns({"held": F.count("ID").over(by_key), "all": F.count(F.lit(1)).over(by_key)})
    links = counted.filter("held > 0 AND held < all").select("node", "ID", "key").checkpoint()
    groups = components(links.select("node", "key"))
    return (
        links.groupBy("node", "ID")
        .agg(F.array_sort(F.collect_list("key")).alias("keys"))
        .join(groups, "node")
        .repartition("component")
        .sortWithinPartitions("component", "node")
        .select("component", "node", "ID", "keys")
        .mapInArrow(_solve, "held long, sent long")
        .checkpoint()
    )


def visit_changes(copies: DataFrame, held: DataFrame, top: int) -> DataFrame:
    """Every change the visits table needs: ``change``, ``ID``, and the ``old`` and ``new`` values.

    Updated visits keep their ID; inserted ones get IDs above ``top``, the highest of the whole table.
    """
    differing = differences(copies, held)
    pairs = pair_corrections(differing)
    values = F.struct(*VISIT_VALUES)
    old = differing.filter("ID IS NOT NULL").select("ID", F.col("node").alias("held"), values.alias("old"))
    new = differing.filter("ID IS NULL").select(F.col("node").alias("sent"), values.alias("new"))
    changed = old.join(pairs, "held", "left").join(new, "sent", "left")
    change = F.when(F.col("new").isNull(), "delete").otherwise("update")
    inserted = new.join(pairs, "sent", "left_anti").withColumn("old", F.lit(None).cast(old.schema["old"].dataType))
    numbered = assign_keys(inserted, ["sent"], "ID", start=top + 1).withColumn("change", F.lit("insert"))
    columns = ["change", "ID", "old", "new"]
    return changed.withColumn("change", change).select(columns).unionByName(numbered.select(columns))


def sync_summary(copies: DataFrame, changes: DataFrame) -> DataFrame:
    """Per clinic and day that files cover: visits kept, updated, inserted and deleted."""
    kept = copies.select("Clinic", _day().alias("visit_day"), F.least("sent", "held").alias("kept"), F.lit(None).alias("change"))
    visit = F.coalesce("new", "old")
    changed = changes.select(visit["Clinic"].alias("Clinic"), F.to_date(visit["Date"]).alias("visit_day"), F.lit(0).alias("kept"), "change")
    return (
        kept.unionByName(changed)
        .groupBy("Clinic", "visit_day")
        .agg(
            F.sum("kept").cast("long").alias("kept"),
            *[F.count_if(F.col("change") == c).alias(n) for c, n in (("update", "updated"), ("insert", "inserted"), ("delete", "deleted"))],
        )
    )
