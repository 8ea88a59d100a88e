"""The visit fact by month, and the patient history computed anew."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinic_warehouse.operators.landing import SITE_LAYOUTS
from clinic_warehouse.plans import history, ingest, queries
from clinic_warehouse.plans.monthly_fact import MonthlyVisitFact
from clinic_warehouse.schemas import OPERATIONAL
from clinic_warehouse.sources.store import TableStore
from compare import diff


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_corrected_snapshot_replaces_the_kept_history(spark, scratch):
    days = [dt.date(2020, 1, d) for d in (1, 2, 3)]
    # Made-up patients: the first day's city was wrong.
    wrong = [(days[0], 1, "A", "B", "Rome", "WA", 1), (days[1], 1, "A", "B", "Oslo", "WA", 1)]
    right = [(days[0], 1, "A", "B", "Oslo", "WA", 1), (days[1], 1, "A", "B", "Oslo", "WA", 1)]
    later = [*right, (days[2], 2, "C", "D", "Oslo", "WA", 1)]
    store = TableStore(spark, scratch)

    def table(rows):
        return spark.createDataFrame(rows, OPERATIONAL["patient_snapshots"])

    assert history.load_patient_history(spark, table(wrong), store).df.count() == 2
    history.rebuild_patient_history(spark, table(right), store)
    problems = store.read_latest(f"{history.HISTORY_TABLE}_differences")
    assert sorted((r.StartDate, r.problem) for r in problems.collect()) == [(days[0], "different"), (days[1], "surplus")]
    assert history.read_history(spark, store).count() == 1
    kept = history.load_patient_history(spark, table(later), store).df
    assert sorted((r.PatientID, r.StartDate, r.EndDate) for r in kept.collect()) == [(1, days[0], days[2]), (2, days[2], None)]


def test_new_visits_enter_only_their_months(spark, data_root, scratch):
    build = queries.warehouse_build(spark, str(data_root / "sf0.001"), "monthly_test")
    fact, visits = MonthlyVisitFact(TableStore(spark, f"{scratch}/fact")), TableStore(spark, f"{scratch}/visits")
    base = build.sources["visits"]
    fact.load(build)
    before = fact.store.published_tables()
    ingest.ingest_visit_files(spark, build.sources["visit_lines"], base, visits)
    report = fact.add_appended(build, visits).collect()
    assert report and all(r.appended == r.added + r.dropped for r in report)
    after = fact.store.published_tables()
    assert {m for m in before if before[m] != after[m]} <= {str(r.month) for r in report}
    grown = ingest.current_visits(spark, base, visits)
    full = MonthlyVisitFact(TableStore(spark, f"{scratch}/full"))
    build.sources = build.sources.with_table("visits", grown)
    assert _rows(fact.read()) == _rows(full.load(build))

    ingest.ingest_visit_files(spark, build.sources["visit_lines"], base, visits)
    assert fact.add_appended(build, visits).count() == 0
    # A reload replaces the months given, and empties one without visits.
    build.sources = build.sources.with_table("visits", grown.filter(F.year("Date") != 2019))
    fact.load(build, [201911])
    assert fact.read([201911]).count() == 0
    assert fact.read().count() == full.read().filter("month != 201911").count()


def test_a_further_site_needs_only_a_further_layout(spark, tmp_path):
    folder = tmp_path / "landing" / "gw" / "Oak"
    folder.mkdir(parents=True)
    # A made-up site whose files name no clinic.
    (folder / "20200101Visits.csv").write_text("Patient,Time,Doctor,Procedure,Charge\n7,9:30,3,4,25\n7,9:70,3,4,25\n")
    base = spark.createDataFrame([], OPERATIONAL["visits"])
    store = TableStore(spark, str(tmp_path / "store"))
    layouts = SITE_LAYOUTS | {"Oak": "Patient,Time,Doctor,Procedure,Charge"}
    args = (spark, str(tmp_path / "landing"), base, store, layouts, {"Oak": {"Clinic": "41"}})
    (row,) = ingest.load_visit_folder(*args).collect()
    assert (row.ID, row.Date, row.Clinic, row.file_name, row.line_no) == (
        1, dt.datetime(2020, 1, 1, 9, 30), 4100, "gw/Oak/20200101Visits.csv", 2
    )
    assert [r.reason for r in store.read_latest(ingest.QUARANTINE).collect()] == ["time"]
    assert ingest.load_visit_folder(*args).count() == 0
