"""Reports from a published load equal those built from the operational tables."""

import random
from itertools import product

import pytest

from clinic_warehouse.operators.reports import clinic_scorecard
from clinic_warehouse.plans import queries
from clinic_warehouse.plans.published import PublishedWarehouse, publish_reports, report_store


@pytest.fixture(scope="module")
def load(spark, data_root):
    return PublishedWarehouse(queries.warehouse_build(spark, str(data_root / "sf0.001"), "published_test").run().store)


def test_standing_reports(spark, data_root, load):
    summary = {r.report: r for r in publish_reports(load).collect()}
    visits, hours = load.table("FactVisits").count(), load.table("FactDoctorShifts").agg({"HoursWorked": "sum"}).first()[0]
    paths = report_store(load).published_tables()
    assert set(summary) == set(paths) and len(paths) == 6
    for name, path in paths.items():
        written, own = spark.read.parquet(path), getattr(queries, name)(spark, str(data_root / "sf0.001"))
        assert written.columns == own.columns and written.count() == own.count() == summary[name].rows
        assert written.exceptAll(own).count() == 0
        for column, total in (("visits", visits), ("hours", hours)):
            assert summary[name][column] == (total if column in own.columns else None)


def test_only_the_months_asked_for_are_read(load):
    part = load.table("FactVisits", 201801, 201802)
    assert part.count() == load.table("FactVisits").filter("DateKey BETWEEN 20180101 AND 20180231").count() > 0
    scan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in scan
    assert "part" not in part.columns


def test_scorecard_counts_patients_once_in_each_group(spark):
    rng = random.Random(3)
    visits = [(rng.choice([20181205, 20190107, 20190215]), rng.randint(1, 4), rng.choice([None, *range(1, 9)]), 1) for _ in range(60)]
    # Two keys of one clinic count as that clinic.
    clinics = {1: 1, 2: 2, 3: 3, 4: 3}
    report = clinic_scorecard(
        spark.createDataFrame(visits, "DateKey int, ClinicKey long, PatientKey long, ProcedureVisitCharge int"),
        spark.createDataFrame([(20190101, 1, 8)], "ShiftDateKey int, ClinicKey long, HoursWorked int"),
        spark.createDataFrame(list(clinics.items()), "ClinicKey long, ClinicID long"),
    )
    want = {}
    for day, clinic, patient, _ in visits:
        year, month = day // 10000, day // 100 % 100
        for of, period in product((clinics[clinic], None), ((year, month), (year, None), (None, None))):
            want.setdefault((of, *period), []).append(patient)
    got = {(r.ClinicID, r.year, r.month): (r.visits, r.patients) for r in report.collect() if r.visits}
    assert got == {group: (len(seen), len(set(seen) - {None})) for group, seen in want.items()}
    # Patients are counted before the subtotals repeat rows.
    assert "distinct" not in report._jdf.queryExecution().executedPlan().toString()
