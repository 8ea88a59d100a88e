"""Visits brought in line with files, and the report kept current from the changes."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from test_plans import physical_plan

from clinic_warehouse.operators import facts, reports
from clinic_warehouse.operators.visit_sync import _keys, covered_visits, most_pairs
from clinic_warehouse.plans import queries
from clinic_warehouse.plans.monthly_revenue import MonthlyRevenue
from clinic_warehouse.plans.visit_sync import SyncedVisits
from clinic_warehouse.schemas import OPERATIONAL, VISIT_VALUES
from clinic_warehouse.sources.store import TableStore


def most(sent, held):
    """The size of the largest pairing, by trying all."""
    if not sent:
        return 0
    (first, keys), rest = sent[0], sent[1:]
    tries = [1 + most(rest, held[:i] + held[i + 1 :]) for i, own in enumerate(held) if keys & own]
    return max([most(rest, held), *tries])


def test_pairings_are_as_large_as_possible():
    rng = random.Random(1)
    for _ in range(400):
        sides = [[set(rng.sample(range(7), rng.randint(0, 3))) for _ in range(rng.randint(0, 6))] for _ in range(2)]
        sent, held = ({offset + i: sorted(keys) for i, keys in enumerate(side)} for offset, side in zip((0, 100), sides))
        pairs = most_pairs(sent, held)
        assert len(set(pairs.values())) == len(pairs) == most(list(enumerate(sides[0])), sides[1])
        assert all(set(held[h]) & set(sent[s]) for h, s in pairs.items())


def invented_visits(rng, n):
    def value(high):
        return rng.randint(1, high)

    return [
        (dt.datetime(2019, 10 + value(2), value(3), 9, value(2)), 100 * value(2), value(3), value(2), value(2), Decimal(value(2)))
        for _ in range(n)
    ]


def expected_updates(sent, held):
    """The most updates within a clinic's day, from the differing visits of both sides."""
    a, b = list((Counter(sent) - Counter(held)).elements()), list((Counter(held) - Counter(sent)).elements())

    def close(x, y):
        return sum(p != q or p is None for p, q in zip(x, y)) == 1

    edges = {i: [100 + j for j, y in enumerate(b) if close(x, y)] for i, x in enumerate(a)}
    return len(most_pairs(edges, {100 + j: [100 + j] for j in range(len(b))})), len(a), len(b)


def test_synced_days_hold_exactly_what_was_sent(spark, data_root, scratch):
    rng = random.Random(2)
    sent = invented_visits(rng, 150)
    held = rng.sample(sent, 90) + invented_visits(rng, 60)
    held = [(*v[:3], None, *v[4:]) if i % 9 == 0 else v for i, v in enumerate(held)] + [(None, 100, 1, 1, 1, None)]
    sent = [v for v in sent if (v[1], v[0].date()) != (100, dt.date(2019, 11, 1))]
    base = spark.createDataFrame([(i, *v) for i, v in enumerate(held)], OPERATIONAL["visits"])
    visits = SyncedVisits(base, TableStore(spark, scratch))
    table = spark.createDataFrame([(1, *v) for v in sent], OPERATIONAL["visits"])
    rows = {(r.Clinic, r.visit_day): r for r in visits.sync(table).collect()}

    days = {(v[1], v[0].date()) for v in sent}
    assert set(rows) == days
    for day in days:
        ours, theirs = ([v for v in side if v[0] and (v[1], v[0].date()) == day] for side in (sent, held))
        updates, missing, surplus = expected_updates(ours, theirs)
        row = rows[day]
        assert (row.kept, row.updated, row.inserted, row.deleted) == (len(ours) - missing, updates, missing - updates, surplus - updates)

    after = {r.ID: tuple(r[c] for c in VISIT_VALUES) for r in visits.read().collect()}
    untouched = [v for v in held if v[0] is None or (v[1], v[0].date()) not in days]
    assert Counter(after.values()) == Counter(sent + untouched)
    (log,) = visits.changes().values()
    for r in log.collect():
        assert (r.old and tuple(r.old)) == (held[r.ID] if r.ID < len(held) else None)
        assert (r.new and tuple(r.new)) == after.get(r.ID)
    again = visits.sync(table).collect()
    assert sum(r.kept for r in again) == len(sent) and not any(r.updated + r.inserted + r.deleted for r in again)
    assert len(visits.changes()) == 1


def test_refreshed_revenue_equals_a_recount(spark, data_root, scratch):
    build = queries.warehouse_build(spark, str(data_root / "sf0.001"), "revenue_test")
    given = build.sources["visits"].filter("Date >= '2019-10-01'")
    visits = SyncedVisits(given, TableStore(spark, f"{scratch}/visits"))
    revenue = MonthlyRevenue(build, TableStore(spark, f"{scratch}/revenue"))
    revenue.load(visits)
    # What the clinics send later: some visits dropped, moved to another patient, or with another charge.
    for part in (3, 4):
        sent = given.filter(f"ID % {part} != 0 AND Patient IS NOT NULL").selectExpr(
            "ID", "Date", "Clinic", f"IF(ID % 5 = {part}, 1, Patient) AS Patient", "Doctor", "Procedure",
            f"IF(ID % 7 = {part}, NULL, Charge) AS Charge",
        )
        visits.sync(sent)
        if part == 4:
            revenue.refresh(visits)
            revenue.refresh(visits)
    got, want = revenue.report(), reports.monthly_clinic_revenue(facts.fact_visit_rows(build.matched_visits(visits.read())))
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_keys_are_made_without_text(spark):
    # Made-up visits: one with all values and one without a doctor.
    rows = [(1, dt.datetime(2019, 11, 2, 9), 100, 1, doctor, 1, Decimal(5)) for doctor in (1, None)]
    keys = spark.createDataFrame(rows, OPERATIONAL["visits"]).repartition(2).select(_keys().alias("keys"))
    assert sorted(len(r["keys"]) for r in keys.collect()) == [1, 5]
    assert "as string" not in keys._jdf.queryExecution().optimizedPlan().toString()


def test_visits_of_other_days_are_not_shuffled(spark, scratch):
    # Made-up visits of two days, of which a file covers one.
    rows = [(i, dt.datetime(2019, 11, i, 9), 100, i, 1, 1, Decimal(5)) for i in (1, 2)]
    visits = spark.createDataFrame(rows, OPERATIONAL["visits"])
    held = covered_visits(visits.filter("ID = 2"), visits)
    assert "hashpartitioning" not in physical_plan(held)
    assert [r.ID for r in held.collect()] == [2]


def test_revenue_is_loaded_with_one_shuffle_of_visits_and_one_to_write(spark, data_root, scratch, monkeypatch):
    build = queries.warehouse_build(spark, str(data_root / "sf0.001"), "revenue_plan")
    build.prepare(("DimClinics", "DimDates", "DimPatients", "DimDoctors", "DimProcedures"))
    written = []
    revenue = MonthlyRevenue(build, TableStore(spark, f"{scratch}/revenue"))
    monkeypatch.setattr(revenue.table, "replace", lambda rows, **_: written.append(physical_plan(rows)))
    revenue.load(SyncedVisits(build.sources["visits"], TableStore(spark, f"{scratch}/visits")))
    assert [plan.count("hashpartitioning(Patient") for plan in written] == [1]
    assert written[0].count("hashpartitioning") == 1
