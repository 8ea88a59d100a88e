"""Fact matching modes, the capped fact, load failures, snapshots and sketches."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clinic_warehouse.operators import approx, facts
from clinic_warehouse.operators.facts import Dim
from clinic_warehouse.plans.warehouse import LoadFailed, WarehouseBuild
from clinic_warehouse.schemas import OPERATIONAL
from clinic_warehouse.sources import snapshots
from clinic_warehouse.sources.operational import OperationalTables
from clinic_warehouse.sources.store import TableStore

D1, D2 = dt.date(2019, 11, 1), dt.date(2019, 12, 1)


def _dims(spark, history_rows):
    clinics = Dim(spark.createDataFrame([(1, 1)], "ClinicKey long, ClinicID long"), 1)
    dates = Dim(spark.createDataFrame([(20191105,), (20191205,), (20191020,)], "DateKey int"), 3)
    doctors = Dim(spark.createDataFrame([(1, 3)], "DoctorKey long, DoctorID long"), 1)
    procs = Dim(
        spark.createDataFrame([(1, 4, "P", Decimal("25"))],
                              "ProcedureKey long, ProcedureID long, ProcedureName string, ProcedureCharge decimal(19,4)"),
        1,
    )
    hist = Dim(
        spark.createDataFrame(
            history_rows,
            "PatientKey long, PatientID long, PatientCity string, StartDate date, EndDate date, IsCurrent int",
        ),
        len(history_rows),
    )
    return clinics, dates, hist, doctors, procs


def _visits(spark, rows):
    return spark.createDataFrame(rows, OPERATIONAL["visits"])


def test_patient_matching_modes(spark):
    history = [(1, 7, "A", D1, D2, 0), (2, 7, "B", D2, None, 1), (3, 8, "C", D1, D2, 0)]
    visits = _visits(spark, [
        (10, dt.datetime(2019, 11, 5, 9), 100, 7, 3, 4, Decimal("10")),
        (11, dt.datetime(2019, 12, 5, 9), 100, 7, 3, 4, Decimal("10")),
        (12, dt.datetime(2019, 10, 20, 9), 100, 7, 3, 4, None),
        (13, dt.datetime(2019, 12, 5, 9), 100, 8, 3, 4, Decimal("10")),
    ])
    c, d, h, dr, p = _dims(spark, history)

    def keys(mode):
        m = facts.fact_visits(facts.match_visits(visits, c, d, h, dr, p, patient_match=mode))
        return sorted((r.VisitKey, r.PatientKey) for r in m.collect())

    assert keys("as_of") == [(10, 1), (11, 2), (12, 1), (13, 3)]
    assert keys("latest") == [(10, 2), (11, 2), (12, 2), (13, 3)]
    assert keys("all") == [(10, 1), (10, 2), (11, 1), (11, 2), (12, 1), (12, 2), (13, 3)]
    measure = facts.fact_visits(facts.match_visits(visits, c, d, h, dr, p, patient_match="latest"))
    assert {r.ProcedureVisitCharge for r in measure.collect()} == {Decimal("25.0000")}


def test_drop_reasons_cover_every_visit(spark):
    c, d, h, dr, p = _dims(spark, [(1, 7, "A", D1, None, 1)])
    visits = _visits(spark, [
        (1, dt.datetime(2019, 11, 5, 9), 150, 7, 3, 4, None),
        (2, dt.datetime(2021, 1, 1, 9), 100, 7, 3, 4, None),
        (3, dt.datetime(2019, 11, 5, 9), 100, 9, 3, 4, None),
        (4, dt.datetime(2019, 11, 5, 9), 100, 7, -1, 4, None),
        (5, dt.datetime(2019, 11, 5, 9), 100, 7, 3, None, None),
        (6, dt.datetime(2019, 11, 5, 9), 100, 7, 3, 4, None),
    ])
    matched = facts.match_visits(visits, c, d, h, dr, p)
    dropped = {r.reason: r.dropped_rows for r in facts.dropped_counts(matched, facts.VISIT_REASONS).collect()}
    assert dropped == {"clinic": 1, "date": 1, "patient": 1, "doctor": 1, "procedure": 1}
    assert facts.fact_visits(matched).count() + sum(dropped.values()) == visits.count()


def test_top_visits_keeps_lowest_keys(spark):
    fact = spark.createDataFrame([(k, k % 2) for k in (5, 3, 9, 1, 7)], "VisitKey long, PatientKey long")
    assert sorted(r.VisitKey for r in facts.top_visits(fact, 3).collect()) == [1, 3, 5]
    assert facts.top_visits(fact, 10).count() == 5


def test_capped_load_keeps_lowest_visit_keys(spark, data_root, scratch):
    src = OperationalTables(spark, str(data_root / "sf0.001"))
    full = WarehouseBuild(spark, src, TableStore(spark, f"{scratch}/a"), as_of=dt.date(2020, 1, 2))
    capped = WarehouseBuild(spark, src, TableStore(spark, f"{scratch}/b"), as_of=dt.date(2020, 1, 2), limit=100)
    keys = sorted(r.VisitKey for r in full.table("FactVisits").collect())
    got = capped.table("FactVisits")
    assert capped.rows["FactVisits"] == 100
    assert sorted(r.VisitKey for r in got.collect()) == keys[:100]


def test_failed_audit_keeps_last_good_load(spark, data_root, scratch):
    src = OperationalTables(spark, str(data_root / "sf0.001"))
    store = TableStore(spark, scratch)
    good = WarehouseBuild(spark, src, store, as_of=dt.date(2020, 1, 2)).run()
    published = store.published_tables()
    assert set(published) == set(good.paths)
    # A dimension with a NULL key must fail the NOT NULL audit.
    bad_doctors = src["doctors"].withColumn("DoctorID", F.when(F.col("DoctorID") == 1, None).otherwise(F.col("DoctorID")))
    bad = WarehouseBuild(spark, src.with_table("doctors", bad_doctors), store, as_of=dt.date(2020, 1, 2))
    with pytest.raises(LoadFailed) as failure:
        bad.run()
    assert failure.value.report[-1].status == -1
    assert store.published_tables() == published
    assert store.read(published["FactVisits"]).count() == good.rows["FactVisits"]


def test_versions_and_load_if_empty(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.read_latest("T") is None
    store.write_version(spark.createDataFrame([], "a int"), "T")
    written, _ = store.write_if_empty(spark.createDataFrame([(1,)], "a int"), "T")
    assert written
    written, path = store.write_if_empty(spark.createDataFrame([(2,)], "a int"), "T")
    assert not written and path == store.latest_version("T")
    assert [r.a for r in store.read_latest("T").collect()] == [1]
    store.write_version(spark.createDataFrame([(3,)], "a int"), "T")
    assert [r.a for r in store.read_latest("T").collect()] == [3]


def test_snapshot_round_trip_and_tamper(spark, data_root, scratch):
    tables = {n: spark.read.parquet(str(data_root / "odd" / f"{n}.parquet")) for n in ("visits", "clinics")}
    folder, manifest = snapshots.snapshot_tables(spark, tables, scratch, dt.date(2020, 1, 2))
    assert {r.table_name: r.row_count for r in manifest.collect()} == {n: t.count() for n, t in tables.items()}
    report = snapshots.restore_tables(spark, folder, f"{scratch}/restored")
    assert all(r.matches for r in report.collect())
    restored = spark.read.parquet(f"{scratch}/restored/visits")
    assert restored.exceptAll(tables["visits"]).count() == 0 and tables["visits"].exceptAll(restored).count() == 0
    # Order and partitioning do not change a fingerprint; a changed value does.
    v = tables["visits"]
    assert snapshots.fingerprint(v.repartition(5).orderBy("Charge")) == snapshots.fingerprint(v)
    assert snapshots.fingerprint(v.withColumn("Charge", F.col("Charge") + 1)) != snapshots.fingerprint(v)
    moved = v.withColumn("Doctor", F.when(F.col("ID") == 1, None).otherwise(F.col("Doctor")))
    assert snapshots.fingerprint(moved) != snapshots.fingerprint(v)


def test_restore_refuses_a_damaged_snapshot(spark, scratch):
    from clinic_warehouse.sources.store import Files

    tables = {"a": spark.range(0, 1000).repartition(4), "b": spark.range(0, 10)}
    folder, _ = snapshots.snapshot_tables(spark, tables, scratch)
    files = Files(spark)
    part = [f for f in files.list_files(f"{folder}/a") if f.endswith(".parquet")][0]
    files.delete_own(f"{folder}/a/{part}")
    report = {r.table_name: r for r in snapshots.restore_tables(spark, folder, f"{scratch}/target").collect()}
    assert not report["a"].matches and report["b"].matches
    assert not files.exists(f"{scratch}/target")


def test_sketch_is_exact_small_and_close_large(spark):
    rows = spark.range(0, 60000).select(
        (F.col("id") % 50).alias("ClinicID"),
        F.lit(20190101).alias("DateKey"),
        F.when(F.col("id") % 50 < 25, F.col("id") % 97).otherwise(F.col("id")).alias("PatientKey"),
    )
    out = approx.approx_distinct_patients_by_clinic_month(rows).collect()
    exact = {
        r.ClinicID: r.n
        for r in rows.groupBy("ClinicID").agg(F.count_distinct("PatientKey").alias("n")).collect()
    }
    for r in out:
        n = exact[r.ClinicID]
        if n < 100:
            assert r.approx_patients == n
        else:
            assert abs(r.approx_patients - n) <= 0.05 * n


def test_shuffled_joins_give_the_same_rows(spark, data_root, scratch):
    """With every broadcast refused, the fact and the ingest match take shuffled joins."""
    from clinic_warehouse.operators import landing

    src = OperationalTables(spark, str(data_root / "odd"))
    build = WarehouseBuild(spark, src, TableStore(spark, scratch), as_of=dt.date(2020, 1, 2))
    dims = [build.dim(n) for n in ("DimClinics", "DimDates", "DimPatients", "DimDoctors", "DimProcedures")]
    classified, _ = landing.classify_lines(src["visit_lines"])
    parsed = landing.parsed_visits(classified)

    def results(limit):
        fact = facts.fact_visits(facts.match_visits(src["visits"], *dims, broadcast_rows=limit))
        fresh = landing.new_visits(parsed, src["visits"], broadcast_rows=limit)
        return sorted(tuple(r) for r in fact.collect()), sorted(tuple(r) for r in fresh.collect())

    broadcast = results(facts.BROADCAST_ROWS)
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        shuffled = results(0)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert shuffled == broadcast


def test_daily_run_reports_every_step_and_stops_at_a_failure(spark, data_root, scratch):
    from clinic_warehouse.plans import jobs

    src = OperationalTables(spark, str(data_root / "sf0.001"))
    report = jobs.run_daily(spark, src, f"{scratch}/ok", dt.date(2020, 1, 2)).collect()
    steps = [r.step for r in report if r.step != "dropped"]
    assert steps[0] == "ingest" and steps[-1] == "snapshot" and "publish" in steps
    assert all(r.status == 1 for r in report)
    # A landing table that fails to read, made up for the test: the run stops
    # after the failed ingest and reports it.
    broken = src.with_table("visit_lines", src["visit_lines"].withColumn("line", F.raise_error(F.lit("unreadable"))))
    failed = jobs.run_daily(spark, broken, f"{scratch}/bad", dt.date(2020, 1, 2)).collect()
    assert [(r.step, r.status) for r in failed] == [("ingest", -1)]


def test_half_written_batch_does_not_block_the_next_attempt(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    rows = spark.range(10)
    with monkeypatch.context() as stopped:
        stopped.setattr(store.files, "committed", lambda path: False)
        left, _ = store.append(rows, "t", batch="epoch1")
    Path(left, "_SUCCESS").unlink()
    path, written = store.append(rows, "t", batch="epoch1")
    assert written == 10 and path != left
    assert store.append(rows, "t", batch="epoch1") == (path, -1)
    assert store.read_appended("t").count() == 10


def test_restore_reports_what_the_copy_holds(spark, scratch, monkeypatch):
    folder, _ = snapshots.snapshot_tables(spark, {"t": spark.range(10)}, scratch)
    read = snapshots.fingerprint

    def damaged(df):
        return read(df.limit(9) if "/restored/" in df.inputFiles()[0] else df)

    monkeypatch.setattr(snapshots, "fingerprint", damaged)
    report = snapshots.restore_tables(spark, folder, f"{scratch}/restored").collect()
    assert [(r.restored_rows, r.matches) for r in report] == [(9, False)]
