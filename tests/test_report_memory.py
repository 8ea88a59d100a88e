"""Reports over nearly unique values shuffle their rows before they group them, so that
a task's memory does not grow with the rows that it reads."""

import datetime as dt
from decimal import Decimal

from test_plans import physical_plan

from clinic_warehouse.operators import reports

VISITS = "ID long, Date timestamp_ntz, Clinic long, Patient long, Doctor long, Procedure long, Charge decimal(19,4)"
NOON, ONE = dt.datetime(2019, 5, 1, 12), Decimal("1.0000")


def groups_before_shuffle(df) -> bool:
    """Whether rows are grouped in the tasks that read them."""
    return "Aggregate" in physical_plan(df).rsplit("Exchange", 1)[-1]


def test_repeated_visits_are_found_after_one_shuffle(spark):
    rows = [
        (4, NOON, 100, 1, None, 1, ONE),
        (2, NOON, 100, 1, None, 1, ONE),
        (3, NOON, 100, 2, 7, 1, None),
        (5, NOON, 100, 2, 7, 1, ONE),
        (6, NOON, 100, 3, 7, 1, None),
        (7, NOON, 100, 3, 7, 1, None),
    ]
    visits = spark.createDataFrame(rows, VISITS)
    twice, corrected = reports.duplicate_visits(visits), reports.corrected_charge_visits(visits)
    for found in (twice, corrected):
        assert physical_plan(found).count("Exchange") == 1
        assert not groups_before_shuffle(found)
    assert sorted((r.Patient, r.copies, r.ids) for r in twice.collect()) == [(1, 2, [2, 4]), (3, 2, [6, 7])]
    assert [(r.Patient, r.rows, r.charges, r.ids) for r in corrected.collect()] == [(2, 2, [ONE], [3, 5])]


def test_patients_are_counted_after_the_shuffle(spark):
    visits = [(1, 20190501, 1, 7), (1, 20190502, 1, 7), (1, 20190502, 2, 8), (2, 20190601, 1, 7)]
    rows = spark.createDataFrame(visits, "ClinicID long, DateKey int, PatientKey long, DoctorKey long").selectExpr(
        "*", "CAST(2 AS decimal(19,4)) AS ProcedureCharge", "CAST(NULL AS decimal(19,4)) AS Charge"
    )
    monthly, daily = reports.monthly_clinic_revenue(rows), reports.clinic_daily_visits(rows)
    assert not groups_before_shuffle(monthly)
    assert not groups_before_shuffle(daily)
    assert sorted(map(tuple, monthly.collect())) == [(1, 201905, 3, 2, 6, None), (2, 201906, 1, 1, 2, None)]
    assert sorted(map(tuple, daily.collect())) == [(1, 20190501, 1, 1, 1), (1, 20190502, 2, 2, 2), (2, 20190601, 1, 1, 1)]
