"""The monthly revenue report of the clinics, kept current from changes to visits.

Beside the report's sums, one row is kept per clinic, month and patient, so that
a patient counts until their last visit of the month is withdrawn. A change is
added as a new visit with its amounts and taken off as an old one; only the
months of changed visits are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_warehouse.operators.facts import fact_visit_rows
from clinic_warehouse.plans.visit_sync import SyncedVisits
from clinic_warehouse.plans.warehouse import WarehouseBuild
from clinic_warehouse.sources.monthly import MonthlyTable
from clinic_warehouse.sources.store import TableStore

SCHEMA = (
    "ClinicID bigint, month int, PatientKey bigint, visits bigint, "
    "list_revenue decimal(29,4), charges bigint, charged decimal(29,4)"
)
KEY = ["ClinicID", "month", "PatientKey"]
SUMS = {"visits": "bigint", "list_revenue": "decimal(29,4)", "charges": "bigint", "charged": "decimal(29,4)"}
APPLIED = "applied"


def _summed(rows: DataFrame, *more: str) -> DataFrame:
    """The sums of each clinic, month and patient. The columns ``more`` must follow from these."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in SUMS.items()]
    return rows.groupBy(*KEY, *more).agg(*sums).filter("visits != 0").drop(*more)


def _contributions(matched: DataFrame, sign: int) -> DataFrame:
    """What each visit in the fact adds to the report, or takes off it."""
    return fact_visit_rows(matched).select(
        "ClinicID",
        F.floor(F.col("DateKey") / 100).cast("int").alias("month"),
        "PatientKey",
        "Patient",
        F.lit(sign).cast("long").alias("visits"),
        (F.col("ProcedureCharge") * sign).alias("list_revenue"),
        F.when(F.col("Charge").isNotNull(), sign).otherwise(0).cast("long").alias("charges"),
        (F.col("Charge") * sign).alias("charged"),
    )


class MonthlyRevenue:
    """The stored report; ``build`` holds the dimensions that visits must match."""

    def __init__(self, build: WarehouseBuild, store: TableStore):
        self.build = build
        self.table = MonthlyTable(store, SCHEMA)

    def load(self, visits: SyncedVisits) -> None:
        """Count all visits once.

        Visits are dealt out by patient, which serves both the look-up of
        patients and the sums. Those without a patient are not in the fact.
        """
        applied = max(visits.changes(), default="")
        by_patient = visits.read().filter("Patient IS NOT NULL").repartition("Patient")
        contributions = _contributions(self.build.matched_visits(by_patient), 1)
        self.table.replace(_summed(contributions, "Patient"), **{APPLIED: applied})

    def refresh(self, visits: SyncedVisits) -> None:
        """Apply the changes since the last call; those already in the report are left out."""
        for name, changes in visits.changes(after=self.table.marks().get(APPLIED, "")).items():
            sides = [
                _contributions(self.build.matched_visits(changes.filter(f"{side} IS NOT NULL").select("ID", f"{side}.*")), sign)
                for side, sign in (("old", -1), ("new", 1))
            ]
            delta = sides[0].unionByName(sides[1]).drop("Patient").checkpoint()
            months = [row["month"] for row in delta.select("month").distinct().collect()]
            self.table.replace(_summed(self.table.read(months).unionByName(delta)), months, **{APPLIED: name})

    def report(self) -> DataFrame:
        """Per clinic and month: visits, patients, list-price revenue, and the amount charged (NULL if none is known)."""
        return self.table.read().groupBy("ClinicID", "month").agg(
            F.sum("visits").alias("visits"),
            F.count(F.lit(1)).alias("patients"),
            F.sum("list_revenue").cast("decimal(29,4)").alias("list_revenue"),
            F.when(F.sum("charges") > 0, F.sum("charged")).cast("decimal(29,4)").alias("charged"),
        )
