"""Reports read from a published warehouse load, without building any table of it again.

The standing reports are written as tables and then published together, so
readers see either all of the old ones or all of the new ones.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_warehouse.operators import reports
from clinic_warehouse.sources.store import TableStore

REPORT_SUMS = ("visits", "hours")


class PublishedWarehouse:
    """The newest load that ``store`` had published when this was made; later loads do not change it."""

    def __init__(self, store: TableStore):
        self.store = store
        self.paths = store.published_tables()

    def table(self, name: str, from_month: int | None = None, to_month: int | None = None) -> DataFrame:
        """A table of the load; of a fact, only the months asked for (``year * 100 + month``)."""
        return self.store.read(self.paths[name], from_month, to_month)

    def _with_ids(self, fact: DataFrame, *dimensions: str) -> DataFrame:
        """``fact`` with the operational ids that its keys stand for."""
        for name in dimensions:
            ids = self.table(f"Dim{name}s").select(f"{name}Key", f"{name}ID")
            fact = fact.join(ids, f"{name}Key")
        return fact

    def visit_rows(self) -> DataFrame:
        """The visit fact as the reports take it."""
        fact = self.table("FactVisits").withColumnRenamed("ProcedureVisitCharge", "ProcedureCharge")
        return self._with_ids(fact, "Clinic", "Patient", "Doctor")

    def shift_rows(self) -> DataFrame:
        """The doctor-shift fact as the reports take it."""
        return self._with_ids(self.table("FactDoctorShifts"), "Clinic", "Doctor")


def standing_reports(load: PublishedWarehouse) -> dict[str, DataFrame]:
    """The reports that go with every load, by name."""
    visits, shifts = load.visit_rows(), load.shift_rows()
    return {
        "clinic_daily_visits": reports.clinic_daily_visits(visits),
        "patient_yearly_visits": reports.patient_yearly_visits(visits),
        "patient_retention_by_cohort": reports.patient_retention_by_cohort(visits),
        "doctor_hours_by_month": reports.doctor_hours_by_month(shifts),
        "doctor_visits_per_hour": reports.doctor_visits_per_hour(visits, shifts),
        "shift_coverage_by_clinic_day": reports.shift_coverage_by_clinic_day(shifts),
    }


def report_store(load: PublishedWarehouse) -> TableStore:
    """Where the reports on a warehouse are published."""
    return TableStore(load.store.spark, f"{load.store.root}/reports")


def publish_reports(load: PublishedWarehouse) -> DataFrame:
    """Write and publish the standing reports; return each one's rows and its total visits and hours.

    A total is NULL for a report without such a column, and 0 for one without rows.
    """
    store = report_store(load)
    made = standing_reports(load)
    with ThreadPoolExecutor(max_workers=len(made)) as pool:
        written = {name: pool.submit(store.write_version, report, name) for name, report in made.items()}
        paths = {name: future.result()[0] for name, future in written.items()}
    store.publish(paths)

    summaries = []
    for name, path in store.published_tables().items():
        report = store.read(path)
        totals = [F.coalesce(F.sum(c), F.lit(0)) if c in report.columns else F.lit(None) for c in REPORT_SUMS]
        summaries.append(
            report.agg(
                F.lit(name).alias("report"),
                F.count(F.lit(1)).alias("rows"),
                *[total.cast("long").alias(c) for c, total in zip(REPORT_SUMS, totals)],
            )
        )
    summary = summaries[0]
    for other in summaries[1:]:
        summary = summary.unionByName(other)
    return summary
