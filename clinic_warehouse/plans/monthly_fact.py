"""The visit fact kept by month, so that a daily load touches only some months."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_warehouse.operators import audits, facts
from clinic_warehouse.plans import ingest
from clinic_warehouse.plans.warehouse import WarehouseBuild
from clinic_warehouse.schemas import VISIT_VALUES
from clinic_warehouse.sources.monthly import MonthlyTable, month_of
from clinic_warehouse.sources.store import TableStore

FACT_SCHEMA = (
    "VisitKey bigint, DateKey int, ClinicKey bigint, PatientKey bigint, DoctorKey bigint, ProcedureKey bigint, "
    "ProcedureVisitCharge decimal(19,4), month int"
)
# Marks the last batch of visits that the fact holds.
THROUGH = "through"


def _fact(matched: DataFrame) -> DataFrame:
    return facts.fact_visits(matched).withColumn("month", F.floor(F.col("DateKey") / 100).cast("int"))


class MonthlyVisitFact(MonthlyTable):
    """The visit fact in ``store``, by month."""

    def __init__(self, store: TableStore):
        super().__init__(store, FACT_SCHEMA)

    def load(
        self, build: WarehouseBuild, months: Collection[int] | None = None, appended: TableStore | None = None
    ) -> DataFrame:
        """Load ``months`` (all, if not given) from the visits table; return the whole fact.

        ``appended`` holds the append batches of the visit load. A full load
        takes them all and notes the last one; a load of some months takes only
        those that the other months hold, so that ``add_appended`` can go on
        from there.
        """
        visits = build.sources["visits"]
        marks = {}
        if appended is not None:
            batches = appended.batches(ingest.APPENDED)
            through = (batches or [""])[-1] if months is None else self.marks().get(THROUGH, "")
            rows = appended.read_appended(ingest.APPENDED, ingest.APPENDED_SCHEMA, until=through)
            if rows is not None:
                visits = visits.select("ID", *VISIT_VALUES).unionByName(rows.select("ID", *VISIT_VALUES))
            marks = {THROUGH: through}
        if months is not None:
            visits = visits.filter(month_of("Date").isin(list(months)))
        self.replace(_fact(build.matched_visits(visits)), months, **marks)
        return self.read()

    def add_appended(self, build: WarehouseBuild, visits: TableStore) -> DataFrame:
        """Add the visits appended since the last call; return a row per month with any.

        ``visits`` holds the append batches of the visit load. The batches that
        the fact holds are published with it, so a run that was stopped between
        load and fact is made up for, and no visit is added twice. The keys of
        the months that change are checked before they are published.
        """
        through = self.marks().get(THROUGH, "")
        appended = visits.read_appended(ingest.APPENDED, ingest.APPENDED_SCHEMA, after=through)
        if appended is None:
            appended = build.spark.createDataFrame([], ingest.APPENDED_SCHEMA)
        path, _ = self.store.write_version(build.matched_visits(appended), "matched")
        matched = self.store.read(path).withColumn("visit_month", month_of("Date"))

        added = F.col("drop_reason").isNull()
        months = matched.groupBy(F.col("visit_month").alias("month")).agg(
            F.count(F.lit(1)).alias("appended"),
            F.count_if(added).alias("added"),
            F.count_if(~added).alias("dropped"),
            F.coalesce(F.sum(F.when(added, F.col("ProcedureCharge"))), F.lit(0)).cast("decimal(29,4)").alias("added_revenue"),
        )
        touched = [row["month"] for row in months.select("month").collect()]
        before = self.read(touched)
        if touched:
            after = before.unionByName(_fact(matched))
            repeated = audits.audit_primary_keys({"FactVisits": (after, ["VisitKey"])}).first()["repeated_keys"]
            if repeated:
                raise ValueError(f"{repeated} visits would be in the fact twice")
            self.replace(after, touched, **{THROUGH: visits.batches(ingest.APPENDED)[-1]})
        counts = before.groupBy("month").agg(F.count(F.lit(1)).alias("rows_before"))
        return months.join(counts, "month", "left").select(
            "month",
            F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"),
            "appended",
            "added",
            "dropped",
            "added_revenue",
        )
