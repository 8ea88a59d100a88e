"""Duplicate registrations against a comparison of all pairs, on made-up names."""

import random

from clinic_warehouse.operators import duplicate_patients as duplicates
from clinic_warehouse.schemas import OPERATIONAL


def close(a, b):
    """Equal, or one character inserted, dropped or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    start = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[start + (len(a) == len(b)) :] == b[start + 1 :]


def test_persons_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    names = ["Ann", "An", "anna", "Éva", "Eva", "Bo", "", "😀n", None]
    rows = [(i, rng.choice(names), rng.choice([*names, "Lee", "Le", "Lees", "eel"]), "C", "WA", rng.choice([1, 1, 2, None])) for i in range(60)]
    kept = list(range(60))
    for i, a in enumerate(rows):
        for b in rows[:i]:
            if None not in (*a, *b) and a[5] == b[5] and close(f"{a[1]} {a[2]}".lower(), f"{b[1]} {b[2]}".lower()):
                low, high = sorted((kept[i], kept[b[0]]))
                kept = [low if k == high else k for k in kept]
    found = duplicates.duplicate_patients(spark.createDataFrame(rows, OPERATIONAL["patients"]))
    want = {i: k for i, k in enumerate(kept) if kept.count(k) > 1}
    assert {r.PatientID: r.kept_id for r in found.collect()} == want

    visits = spark.createDataFrame([(i, None, 100, p, 1, 1, None) for i, p in enumerate([*range(60), 5, 5, None, 99])], OPERATIONAL["visits"])
    moved = duplicates.with_kept_ids(visits, found)
    assert moved.columns == visits.columns
    assert [r.Patient for r in moved.orderBy("ID").collect()] == [*kept, kept[5], kept[5], None, 99]
    assert {r.PatientID: r.visits for r in duplicates.visits_by_duplicate(visits, found).collect()} == {i: 3 if i == 5 else 1 for i in want}
