"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the operational tables as ``<name>.parquet``. Queries that
write tables (dimension and fact versions, quarantine tables, snapshots) write
them into a fresh run folder under the session's work root (see
``clinic_warehouse.session``), and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinic_warehouse import functions
from clinic_warehouse.operators import approx, audits, dimensions, facts, history, landing, reports, research
from clinic_warehouse.plans import history as history_load
from clinic_warehouse.plans import ingest, jobs, published
from clinic_warehouse.plans.monthly_fact import MonthlyVisitFact
from clinic_warehouse.plans.warehouse import WarehouseBuild, table_counts
from clinic_warehouse.session import configure, new_run_root
from clinic_warehouse.sources import operational, snapshots
from clinic_warehouse.sources.operational import OperationalTables
from clinic_warehouse.sources.store import TableStore

# The live patient table is an extract taken on this day; it is the load date
# of a full-refresh patient dimension.
PATIENTS_AS_OF = dt.date(2020, 1, 2)
# The rows the warehouse load keeps in its visit fact when capped.
TOP_VISITS = 10_000_000


def _sources(spark: SparkSession, data_dir: str) -> OperationalTables:
    configure(spark)
    return OperationalTables(spark, data_dir)


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, new_run_root(spark, name))


def warehouse_build(spark: SparkSession, data_dir: str, name: str, **options) -> WarehouseBuild:
    """A full-refresh warehouse build of the tables in ``data_dir``."""
    src = _sources(spark, data_dir)
    return WarehouseBuild(spark, src, _store(spark, name), as_of=PATIENTS_AS_OF, **options)


# Dimensions ------------------------------------------------------------------
def dim_clinics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinic dimension, written as a new table version."""
    return warehouse_build(spark, data_dir, "dim_clinics").table("DimClinics")


def dim_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctor dimension, written as a new table version."""
    return warehouse_build(spark, data_dir, "dim_doctors").table("DimDoctors")


def dim_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Procedure dimension, written as a new table version."""
    return warehouse_build(spark, data_dir, "dim_procedures").table("DimProcedures")


def dim_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift dimension with repaired times, written as a new table version."""
    return warehouse_build(spark, data_dir, "dim_shifts").table("DimShifts")


def dim_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-refresh patient dimension as of the live extract's date."""
    return warehouse_build(spark, data_dir, "dim_patients").table("DimPatients")


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar, 2000-01-01 to 2020-12-31, written as a new table version."""
    return warehouse_build(spark, data_dir, "dim_dates").table("DimDates")


def shift_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per shift pattern on the repaired times, plain and wrapped past midnight."""
    shifts = dimensions.shift_rows(_sources(spark, data_dir)["shifts"])
    return shifts.select(
        "ShiftID",
        "ShiftStart",
        "ShiftEnd",
        functions.hours_worked("ShiftStart", "ShiftEnd").alias("hours"),
        functions.hours_worked("ShiftStart", "ShiftEnd", overnight=True).alias("overnight_hours"),
    )


# Facts -----------------------------------------------------------------------
def fact_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit fact over freshly written dimensions; drops are counted in the load report."""
    return warehouse_build(spark, data_dir, "fact_visits").table("FactVisits")


def fact_visits_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits the fact drops, by the first dimension they fail to match."""
    build = warehouse_build(spark, data_dir, "fact_visits_dropped")
    return facts.dropped_counts(build.matched_visits(), facts.VISIT_REASONS)


def fact_doctor_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctor-shift fact with hours from the repaired shift times."""
    return warehouse_build(spark, data_dir, "fact_doctor_shifts").table("FactDoctorShifts")


def fact_shifts_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled shifts the fact drops, by the first dimension they fail to match."""
    build = warehouse_build(spark, data_dir, "fact_shifts_dropped")
    return facts.dropped_counts(build.matched_doctor_shifts(), facts.SHIFT_REASONS)


def visit_fact_daily_partitioned(spark: SparkSession, data_dir: str, months: list[int] | None = None) -> DataFrame:
    """The visit fact kept by visit month; ``months`` reloads only those."""
    build = warehouse_build(spark, data_dir, "visit_fact_daily_partitioned")
    return MonthlyVisitFact(_store(spark, "monthly_visit_fact")).load(build, months)


def refresh_visit_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed visits added to the stored visit fact, month by month."""
    build = warehouse_build(spark, data_dir, "refresh_visit_fact")
    fact, visits = MonthlyVisitFact(_store(spark, "monthly_visit_fact")), _store(spark, "visits")
    fact.load(build)
    ingest.ingest_visit_files(spark, build.sources["visit_lines"], build.sources["visits"], visits)
    return fact.add_appended(build, visits)


def top_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visit fact capped at the ten million lowest visit keys."""
    return warehouse_build(spark, data_dir, "top_visits", limit=TOP_VISITS).table("FactVisits")


# Loads -----------------------------------------------------------------------
def warehouse_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each of the eight tables after a full-refresh build."""
    build = warehouse_build(spark, data_dir, "warehouse_table_counts").run()
    return table_counts(build.tables())


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-refresh load; returns the published tables with their row counts."""
    build = warehouse_build(spark, data_dir, "load_warehouse").run()
    published = build.store.published_tables()
    rows = [(name, path, build.rows[name]) for name, path in sorted(published.items())]
    return spark.createDataFrame(rows, "table_name string, path string, row_count bigint")


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-step status of a full-refresh load, with rows written and dropped."""
    return warehouse_build(spark, data_dir, "load_report").run().report()


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight empty typed tables plus their contracts, written to a new warehouse folder."""
    configure(spark)
    return jobs.create_warehouse(spark, new_run_root(spark, "create_warehouse"))


# Audits ----------------------------------------------------------------------
def audit_warehouse_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine fact foreign keys after a full load (the load fails on a violation)."""
    build = warehouse_build(spark, data_dir, "audit_warehouse_foreign_keys").run()
    return audits.audit_foreign_keys(build.tables())


def audit_warehouse_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in NOT NULL warehouse columns after a full load (the load fails on one)."""
    build = warehouse_build(spark, data_dir, "audit_warehouse_not_null").run()
    return audits.audit_not_null(build.tables())


def audit_dimension_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension values wider than their declared widths."""
    build = warehouse_build(spark, data_dir, "audit_dimension_conformance")
    names = ("DimClinics", "DimDoctors", "DimProcedures", "DimPatients", "DimDates")
    return audits.audit_conformance({n: build.table(n) for n in names})


# Keys of the operational tables, in the order they are audited.
OPERATIONAL_KEYS = (
    ("clinics", ["ClinicID"]),
    ("shifts", ["ShiftID"]),
    ("procedures", ["ID"]),
    ("doctors", ["DoctorID"]),
    ("patients", ["ID"]),
    ("doctor_shifts", ["DoctorsShiftID"]),
    ("visits", ["ID"]),
    ("patient_snapshots", ["SnapshotDate", "ID"]),
)


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key uniqueness of each operational table, and one row per patient per snapshot."""
    src = _sources(spark, data_dir)
    return audits.audit_primary_keys({t: (src[t], key) for t, key in OPERATIONAL_KEYS})


def audit_operational_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan ids between the operational tables."""
    return audits.audit_operational_references(_sources(spark, data_dir))


# Patient history -----------------------------------------------------------
# The day a point-in-time patient dimension is taken on by default.
VERSIONS_AS_OF = dt.date(2019, 12, 10)


def _history(spark: SparkSession, data_dir: str, name: str):
    src = _sources(spark, data_dir)
    store = _store(spark, name)
    return src, store, history_load.load_patient_history(spark, src["patient_snapshots"], store)


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history from every patient snapshot, one table version per snapshot."""
    return _history(spark, data_dir, "patient_history")[2].df


def patient_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history computed anew from all snapshots, put in place of the kept one."""
    src, store, _ = _history(spark, data_dir, "patient_history_rebuild")
    return history_load.rebuild_patient_history(spark, src["patient_snapshots"], store)


def patient_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients added, changed or deleted by each snapshot."""
    return history.snapshot_changes(_history(spark, data_dir, "patient_snapshot_changes")[2].df)


def patient_versions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patient version valid on a given day (2019-12-10 by default)."""
    return history.versions_as_of(_history(spark, data_dir, "patient_versions_as_of")[2].df, VERSIONS_AS_OF)


def current_patient_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versions of the patient history."""
    return history.current_versions(_history(spark, data_dir, "current_patient_versions")[2].df)


def patient_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """City changes between consecutive versions of each patient."""
    return history.patient_moves(_history(spark, data_dir, "patient_moves")[2].df)


def patient_snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient IDs with conflicting rows in one snapshot, which the history skips."""
    return history.snapshot_rejects(_sources(spark, data_dir)["patient_snapshots"])


def audit_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag domain, single current version and non-overlapping validity of the history."""
    return audits.audit_patient_history(_history(spark, data_dir, "audit_patient_history")[2].df)


def history_build(spark: SparkSession, data_dir: str, name: str, patient_match: str) -> WarehouseBuild:
    """A warehouse build whose patient dimension is the kept type-2 history."""
    src, store, hist = _history(spark, data_dir, name)
    return WarehouseBuild(
        spark, src, store, as_of=PATIENTS_AS_OF, patient_history=hist, patient_match=patient_match
    )


def fact_visits_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit fact joined to the patient version valid on each visit day."""
    return history_build(spark, data_dir, "fact_visits_as_of", "as_of").table("FactVisits")


def fact_visits_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit fact joined to each patient's latest version, deleted patients included."""
    return history_build(spark, data_dir, "fact_visits_latest_version", "latest").table("FactVisits")


def fact_visits_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit fact joined to every version of its patient."""
    return history_build(spark, data_dir, "fact_visits_all_versions", "all").table("FactVisits")


def load_warehouse_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse load keeping the patient history, visits matched by version valid on their day."""
    return history_build(spark, data_dir, "load_warehouse_with_history", "as_of").run().report()


# Landing zone --------------------------------------------------------------
def _landing(spark: SparkSession, data_dir: str, name: str):
    src = _sources(spark, data_dir)
    store = _store(spark, name)
    return src, store, ingest.classify_landing(spark, src["visit_lines"], store)


def stage_visit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines split into fields by site layout; written as the run's staging table."""
    _, store, run = _landing(spark, data_dir, "stage_visit_lines")
    return ingest.write_staging(run, store)


def parse_visit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines typed into visit rows."""
    return _landing(spark, data_dir, "parse_visit_lines")[2].parsed()


def reject_visit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line the load cannot accept, with its reason; written as a quarantine table."""
    _, store, run = _landing(spark, data_dir, "reject_visit_lines")
    return ingest.write_quarantine(run, store)


def ingest_visit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed file into visits; returns the appended rows."""
    src = _sources(spark, data_dir)
    return ingest.ingest_visit_files(spark, src["visit_lines"], src["visits"], _store(spark, "ingest_visit_files"))


def replay_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files whose header names the site's fields in another order, after all others; returns the appended rows."""
    src, store = _sources(spark, data_dir), _store(spark, "replay_rejected_files")
    ingest.ingest_visit_files(spark, src["visit_lines"], src["visits"], store)
    return ingest.replay_rejected_files(spark, src["visits"], store)


def merge_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visits table after an insert-only merge of the typed landed rows."""
    src, _, run = _landing(spark, data_dir, "merge_visits")
    merged, _ = landing.merge_visits(src["visits"], run.parsed())
    return merged


def landing_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per landed file: site, day, landings, lateness, lines loaded and failed."""
    src, _, run = _landing(spark, data_dir, "landing_file_summary")
    return landing.file_summary(src["visit_lines"], run.classified, run.files)


def reconcile_visits_with_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic and day, how the visits table differs from the files that the clinics sent."""
    src, _, run = _landing(spark, data_dir, "reconcile_visits_with_files")
    return reports.reconcile_visits_with_files(run.parsed(), src["visits"])


# Reports -------------------------------------------------------------------
def _visit_rows(build: WarehouseBuild) -> DataFrame:
    return facts.fact_visit_rows(build.matched_visits())


def _shift_rows(build: WarehouseBuild) -> DataFrame:
    return facts.fact_doctor_shift_rows(build.matched_doctor_shifts())


def monthly_clinic_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic and month: visits, distinct patients, list-price revenue, amount charged."""
    return reports.monthly_clinic_revenue(_visit_rows(warehouse_build(spark, data_dir, "monthly_clinic_revenue")))


def procedure_volume_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly volume, revenue and share per procedure."""
    return reports.procedure_volume_by_year(_visit_rows(warehouse_build(spark, data_dir, "procedure_volume_by_year")))


def clinic_daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily visits, patients and doctors per clinic."""
    return reports.clinic_daily_visits(_visit_rows(warehouse_build(spark, data_dir, "clinic_daily_visits")))


def visits_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per clinic and hour of day, with each hour's share of the clinic."""
    return reports.visits_by_hour_of_day(_visit_rows(warehouse_build(spark, data_dir, "visits_by_hour_of_day")))


def top_procedures_per_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most performed procedures at each clinic."""
    return reports.top_procedures_per_clinic(_visit_rows(warehouse_build(spark, data_dir, "top_procedures_per_clinic")))


def patient_yearly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, clinics and list-price spend per patient and year."""
    return reports.patient_yearly_visits(_visit_rows(warehouse_build(spark, data_dir, "patient_yearly_visits")))


def new_patients_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """New patients per clinic and month of their first visit."""
    return reports.new_patients_by_month(_visit_rows(warehouse_build(spark, data_dir, "new_patients_by_month")))


def patient_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the patients first seen in a month that come back in later months."""
    return reports.patient_retention_by_cohort(_visit_rows(warehouse_build(spark, data_dir, "patient_retention")))


def _published(spark: SparkSession, data_dir: str, name: str) -> published.PublishedWarehouse:
    """The newest published load, after a first one if there is none."""
    build = warehouse_build(spark, data_dir, name)
    if not build.store.published_loads():
        build.run()
    return published.PublishedWarehouse(build.store)


def published_clinic_scorecard(
    spark: SparkSession, data_dir: str, from_month: int | None = None, to_month: int | None = None
) -> DataFrame:
    """Visits, patients, revenue and staffed hours per clinic and period, read from a published load."""
    load = _published(spark, data_dir, "published_clinic_scorecard")
    visits, shifts = (load.table(name, from_month, to_month) for name in ("FactVisits", "FactDoctorShifts"))
    return reports.clinic_scorecard(visits, shifts, load.table("DimClinics"), from_month, to_month)


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standing reports from a published load; returns their row counts and totals."""
    return published.publish_reports(_published(spark, data_dir, "publish_reports"))


def charge_vs_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and by how much charges differ from list prices, per procedure."""
    src = _sources(spark, data_dir)
    return reports.charge_vs_list_price(src["visits"], src["procedures"])


def research_extract(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Visits without direct identifiers; patients get the same pseudonyms only under the same ``secret``."""
    build = warehouse_build(spark, data_dir, "research_warehouse")
    rows = research.extract(_visit_rows(build), build.table("DimPatients"), secret or secrets.token_hex(32))
    store = _store(spark, "research_extract")
    return store.read(store.write_version(rows, "visits")[0])


def revenue_by_patient_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue by the city of the patient version valid on each visit day."""
    return reports.revenue_by_patient_city(_visit_rows(history_build(spark, data_dir, "revenue_by_patient_city", "as_of")))


def doctor_hours_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled shifts, clinics and hours per doctor and month."""
    return reports.doctor_hours_by_month(_shift_rows(warehouse_build(spark, data_dir, "doctor_hours_by_month")))


def doctor_visits_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per scheduled hour for each doctor and month."""
    build = warehouse_build(spark, data_dir, "doctor_visits_per_hour")
    return reports.doctor_visits_per_hour(_visit_rows(build), _shift_rows(build))


def visits_without_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic and month, visits whose doctor had no shift at that clinic that day."""
    build = warehouse_build(spark, data_dir, "visits_without_shift")
    return reports.visits_without_shift(_visit_rows(build), build.sources["doctor_shifts"])


def doctor_clinic_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per doctor, clinics seen at and scheduled at, and first and last visit day."""
    build = warehouse_build(spark, data_dir, "doctor_clinic_coverage")
    return reports.doctor_clinic_coverage(build.sources["doctors"], _visit_rows(build), _shift_rows(build))


def shift_coverage_by_clinic_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctors, shifts and hours scheduled per clinic and day."""
    return reports.shift_coverage_by_clinic_day(_shift_rows(warehouse_build(spark, data_dir, "shift_coverage_by_clinic_day")))


def doctor_shift_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled shifts that a doctor cannot work, being booked at another clinic at the same time."""
    src = _sources(spark, data_dir)
    return reports.doctor_shift_conflicts(src["doctor_shifts"], dimensions.shift_rows(src["shifts"]))


def duplicate_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits entered more than once with all six values equal."""
    return reports.duplicate_visits(_sources(spark, data_dir)["visits"])


def corrected_charge_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits entered again with a different charge."""
    return reports.corrected_charge_visits(_sources(spark, data_dir)["visits"])


def duplicate_shift_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts booked twice for one doctor, clinic, shift and day."""
    return reports.duplicate_shift_bookings(_sources(spark, data_dir)["doctor_shifts"])


# Approximate reports -------------------------------------------------------
def approx_distinct_patients_by_clinic_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients per clinic and month, estimated with a mergeable sketch."""
    return approx.approx_distinct_patients_by_clinic_month(_visit_rows(warehouse_build(spark, data_dir, "approx_distinct_patients")))


def approx_charge_quantiles_by_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of the amount charged per procedure."""
    return approx.approx_charge_quantiles_by_procedure(_sources(spark, data_dir)["visits"])


def approx_top_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Procedures holding at least 2% of all visits, with their counts."""
    return approx.approx_top_procedures(_sources(spark, data_dir)["visits"])


# Snapshots and the daily job -------------------------------------------------
def _operational(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    src = _sources(spark, data_dir)
    return {name: src[name] for name in operational.TABLES}


def snapshot_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every operational table into a new dated snapshot; returns its manifest."""
    tables = _operational(spark, data_dir)
    return snapshots.snapshot_tables(spark, tables, new_run_root(spark, "snapshot_tables"), PATIENTS_AS_OF)[1]


def restore_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the operational tables, then restore and verify them in a new location."""
    tables = _operational(spark, data_dir)
    root = new_run_root(spark, "restore_tables")
    folder, _ = snapshots.snapshot_tables(spark, tables, f"{root}/snapshots", PATIENTS_AS_OF)
    return snapshots.restore_tables(spark, folder, f"{root}/restored")


def run_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job: ingest landed files, reload the warehouse, snapshot all tables."""
    src = _sources(spark, data_dir)
    return jobs.run_daily(spark, src, new_run_root(spark, "run_daily"), PATIENTS_AS_OF)
