"""Type-2 patient history against a plain-Python model of the same rules."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F
import pytest

from clinic_warehouse.operators import audits
from clinic_warehouse.operators import history as H
from clinic_warehouse.plans.history import load_patient_history
from clinic_warehouse.schemas import OPERATIONAL
from clinic_warehouse.sources.store import TableStore

MISSING = "Missing Data"


def _text(v):
    return MISSING if v is None else v[:100]


def _tracked(row):
    _, _, f, l, city, state, zip_ = row
    name = MISSING if f is None or l is None else (f + l)[:100]
    return (name, _text(city), _text(state), 0 if zip_ is None else zip_)


def model_history(rows):
    """The history rules applied row by row: list of version tuples with keys."""
    days = sorted({r[0] for r in rows})
    versions, current = [], {}
    for d in days:
        distinct = {r for r in rows if r[0] == d}
        per_id = {}
        for r in distinct:
            per_id.setdefault(r[1], []).append(r)
        present = {i: _tracked(rs[0]) for i, rs in per_id.items() if len(rs) == 1}
        skipped = {i for i, rs in per_id.items() if len(rs) > 1}
        for i in list(current):
            if i not in present and i not in skipped:
                versions[current.pop(i)]["end"] = d
        for i, t in present.items():
            if i in current:
                if versions[current[i]]["t"] == t:
                    continue
                versions[current.pop(i)]["end"] = d
            versions.append({"id": i, "t": t, "start": d, "end": None})
            current[i] = len(versions) - 1
    ordered = sorted(versions, key=lambda v: (v["start"], v["id"]))
    return [
        (k + 1, v["id"], *v["t"], v["start"], v["end"], 1 if v["end"] is None else 0)
        for k, v in enumerate(ordered)
    ]


def _run(spark, rows, scratch, until=None):
    df = spark.createDataFrame(rows, OPERATIONAL["patient_snapshots"])
    store = TableStore(spark, scratch)
    return load_patient_history(spark, df, store, until=until).df, store, df


D1, D2, D3 = dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 3)

# Made-up patients for the test.
EDGE_ROWS = [
    (D1, 1, "Ada", "Lin", "A", "WA", 98001),
    (D2, 1, "Ada", "Lin", "B", "WA", 98001),
    (D3, 1, "Ada", "Lin", "C", "WA", 98001),
    (D1, 2, "Bo", "Ek", "Kent", "WA", None),
    (D3, 2, "Bo", "Ek", "Kent", "WA", None),
    (D1, 3, "Cy", None, "Kent", "WA", 1),
    (D2, 3, "Cy", None, "KENT", "WA", 1),
    (D2, 3, "Cy", None, "KENT", "WA", 1),
    (D1, 4, "Di", "Ro", "X", "WA", 1),
    (D2, 4, "Di", "Ro", "Y", "WA", 1),
    (D2, 4, "Di", "Ro", "Z", "WA", 1),
    (D3, 5, "Ed", "Up", "Q", None, 2),
]


def test_edge_cases_match_model(spark, scratch):
    hist, _, _ = _run(spark, EDGE_ROWS, scratch)
    got = sorted(tuple(r) for r in hist.collect())
    assert got == model_history(EDGE_ROWS)
    by_id = {}
    for r in got:
        by_id.setdefault(r[1], []).append(r)
    # A then B then C: A ends on day 2, B on day 3, C is current.
    assert [(r[3], r[7]) for r in sorted(by_id[1], key=lambda r: r[6])] == [("A", D2), ("B", D3), ("C", None)]
    # Present, absent, present again: a closed version and a new current one.
    assert [(r[6], r[7], r[8]) for r in by_id[2]] == [(D1, D2, 0), (D3, None, 1)]
    # A case-only change opens a new version.
    assert len(by_id[3]) == 2
    # Conflicting rows on day 2 are skipped: the day-1 version stays current
    # through day 2, and closes on day 3, when the patient is absent.
    assert [(r[3], r[7], r[8]) for r in by_id[4]] == [("X", D3, 0)]


def test_changes_moves_and_point_in_time(spark, scratch):
    hist, _, _ = _run(spark, EDGE_ROWS, scratch)
    changes = {(r.SnapshotDate, r.PatientID): r.change for r in H.snapshot_changes(hist).collect()}
    assert changes[(D2, 1)] == "changed"
    assert changes[(D2, 2)] == "deleted"
    assert changes[(D3, 2)] == "added"
    assert (D2, 4) not in changes
    moves = sorted((r.PatientID, r.moved_on, r.from_city, r.to_city) for r in H.patient_moves(hist).collect())
    assert (3, D2, "Kent", "KENT") in moves and (1, D3, "B", "C") in moves
    assert not any(m[0] == 2 for m in moves)
    on_d2 = {r.PatientID: r.PatientCity for r in H.versions_as_of(hist, D2).collect()}
    assert on_d2 == {1: "B", 3: "KENT", 4: "X"}


def test_history_audit_is_clean_and_finds_overlaps(spark, scratch):
    hist, _, _ = _run(spark, EDGE_ROWS, scratch)
    assert {r.check: r.violations for r in audits.audit_patient_history(hist).collect()} == {
        "is_current_domain": 0, "two_current": 0, "overlap": 0
    }
    bad = spark.createDataFrame(
        [(1, 7, "n", "c", "s", 0, D1, None, 1), (2, 7, "n", "c", "s", 0, D2, None, 1),
         (3, 8, "n", "c", "s", 0, D2, D1, 2), (4, 9, "n", "c", "s", 0, D1, D1, None)],
        H.history_schema(),
    )
    assert {r.check: r.violations for r in audits.audit_patient_history(bad).collect()} == {
        "is_current_domain": 1, "two_current": 1, "overlap": 2
    }


def test_restart_resumes_at_first_unapplied_snapshot(spark, scratch):
    _, store, df = _run(spark, EDGE_ROWS, scratch, until=D1)
    assert len(store.versions("DimPatientsHistory_current")) == 1
    # Simulate a stop after day 2's closed versions were appended but before
    # day 2's current versions were written.
    day2 = H.accepted_snapshot_rows(df).filter(F.col("SnapshotDate") == F.lit(D2))
    current = store.read_latest("DimPatientsHistory_current")
    _, closed, _ = H.scd2_step(current, day2, D2, 1000)
    store.append(closed, "DimPatientsHistory_closed", batch="through20200102")
    resumed = load_patient_history(spark, df, store).df
    assert len(store.versions("DimPatientsHistory_current")) == 3
    assert sorted(tuple(r) for r in resumed.collect()) == model_history(EDGE_ROWS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_table_history_matches_model(spark, data_root, scratch, folder):
    table = pq.read_table(data_root / folder / "patient_snapshots.parquet").to_pylist()
    rows = [tuple(r[c] for c in OPERATIONAL["patient_snapshots"].names) for r in table]
    df = spark.read.parquet(str(data_root / folder / "patient_snapshots.parquet"))
    hist = load_patient_history(spark, df, TableStore(spark, scratch)).df
    assert sorted(tuple(r) for r in hist.collect()) == model_history(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_three_steps_equal_one_join(spark, data_root, folder):
    snaps = spark.read.parquet(str(data_root / folder / "patient_snapshots.parquet"))
    accepted = H.accepted_snapshot_rows(snaps)
    days = sorted(r[0] for r in snaps.select("SnapshotDate").distinct().collect())
    one = steps = spark.createDataFrame([], H.history_schema())
    for day in days:
        snap = accepted.filter(F.col("SnapshotDate") == F.lit(day))
        key = (one.agg(F.max("PatientKey")).first()[0] or 0) + 1
        one = spark.createDataFrame(H.scd2_apply(one, snap, day, key).collect(), H.history_schema())
        steps = spark.createDataFrame(H.scd2_apply_in_steps(steps, snap, day, key).collect(), H.history_schema())
    assert sorted(tuple(r) for r in one.collect()) == sorted(tuple(r) for r in steps.collect())


def test_conflicts_are_found_in_one_shuffle(spark):
    rows = [(D2, 1, "A", None), (D2, 1, "A", None), (D2, 2, "B", "X"), (D2, 2, "B", None), (D2, None, "C", "X")]
    extract = spark.createDataFrame([(d, i, n, "L", c, "WA", 1) for d, i, n, c in rows], OPERATIONAL["patient_snapshots"])
    accepted = H.accepted_snapshot_rows(extract)
    assert accepted._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.PatientID, r._skip, r.PatientState) for r in accepted.collect()) == [(1, False, "WA"), (2, True, None)]
