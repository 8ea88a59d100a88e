"""The warehouse load: dimensions, then facts, then audits, then publish.

``WarehouseBuild`` writes each table as a new version in a ``TableStore`` the
first time it is asked for, after the tables it depends on, and re-reads it
from the written version. Re-reading pins the surrogate keys, cuts the
lineage and gives the planner real sizes for the fact joins. Each step is
recorded with its status (+1 or -1), rows written and rows dropped; a failed
step records -1 and raises ``LoadFailed``, and since nothing is published
until every audit passes, readers keep seeing the last good load.
"""

from __future__ import annotations

import datetime as dt
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clinic_warehouse.operators import audits, dimensions, facts
from clinic_warehouse.operators.facts import Dim
from clinic_warehouse.schemas import CONTRACTS
from clinic_warehouse.sources.operational import OperationalTables
from clinic_warehouse.sources.store import TableStore

DIMENSIONS = ("DimClinics", "DimDates", "DimDoctors", "DimPatients", "DimProcedures", "DimShifts")
FACTS = ("FactDoctorShifts", "FactVisits")
VISIT_DIMENSIONS = ("DimClinics", "DimDates", "DimPatients", "DimDoctors", "DimProcedures")
SHIFT_DIMENSIONS = ("DimClinics", "DimDates", "DimShifts", "DimDoctors")


class LoadFailed(RuntimeError):
    def __init__(self, message: str, report: list["Step"]):
        super().__init__(message)
        self.report = report


@dataclass
class Step:
    step: str
    target: str
    status: int
    rows_written: int | None = None
    rows_dropped: int | None = None
    detail: str = ""
    dropped_by_reason: dict = field(default_factory=dict)


REPORT_SCHEMA = (
    "step_no int, step string, target string, status int, "
    "rows_written bigint, rows_dropped bigint, detail string"
)


class WarehouseBuild:
    """One load of the warehouse into ``store``.

    ``patient_history``, when given, is a kept type-2 patient history used as
    DimPatients; ``patient_match`` then picks how visits find their version
    (``latest``, ``as_of`` or ``all``). ``limit`` caps the visit fact.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: OperationalTables,
        store: TableStore,
        as_of: dt.date,
        calendar: tuple[dt.date, dt.date] = (dimensions.CALENDAR_START, dimensions.CALENDAR_END),
        patient_history: Dim | None = None,
        patient_match: str | None = None,
        limit: int | None = None,
        broadcast_rows: int = facts.BROADCAST_ROWS,
    ):
        self.spark = spark
        self.sources = sources
        self.store = store
        self.as_of = as_of
        self.calendar = calendar
        self.patient_history = patient_history
        self.patient_match = patient_match or ("latest" if patient_history is not None else "dim")
        self.limit = limit
        # Facts that are published are split by month, so that reports open only the months they need.
        self.by_month = False
        self.broadcast_rows = broadcast_rows
        self.paths: dict[str, str] = {}
        self.rows: dict[str, int] = {}
        self.steps: list[Step] = []
        self._lock = threading.RLock()
        self._table_locks: dict[str, threading.Lock] = {}

    # Steps ------------------------------------------------------------------
    def _record(self, step: Step) -> None:
        with self._lock:
            self.steps.append(step)

    def _table_lock(self, name: str) -> threading.Lock:
        with self._lock:
            return self._table_locks.setdefault(name, threading.Lock())

    def _run(self, step: str, target: str, fn):
        try:
            return fn()
        except LoadFailed:
            raise
        except Exception as exc:
            self._record(Step(step, target, -1, detail=f"{type(exc).__name__}: {exc}"))
            raise LoadFailed(f"{step} {target} failed: {exc}", self.steps) from exc

    def _write(self, df: DataFrame, name: str, step: str, dropped: dict | None = None) -> Dim:
        path, rows = self.store.write_version(df, name)
        with self._lock:
            self.paths[name], self.rows[name] = path, rows
        total_dropped = sum(dropped.values()) if dropped is not None else None
        self._record(Step(step, name, 1, rows, total_dropped, dropped_by_reason=dropped or {}))
        return Dim(self.store.read(path), rows)

    def prepare(self, names) -> None:
        """Build the named tables that are not built yet, concurrently.

        Independent dimensions are separate Spark jobs; submitting them from
        several driver threads lets the scheduler run their tasks side by
        side instead of one small job after another.
        """
        todo = [n for n in names if n not in self.paths]
        if len(todo) <= 1:
            for n in todo:
                self.table(n)
            return
        with ThreadPoolExecutor(max_workers=len(todo)) as pool:
            for f in [pool.submit(self.table, n) for n in todo]:
                f.result()

    def _dimension_frame(self, name: str) -> DataFrame:
        src = self.sources
        if name == "DimClinics":
            return dimensions.dim_clinics(src["clinics"])
        if name == "DimDates":
            return dimensions.dim_dates(self.spark, *self.calendar)
        if name == "DimDoctors":
            return dimensions.dim_doctors(src["doctors"])
        if name == "DimProcedures":
            return dimensions.dim_procedures(src["procedures"])
        if name == "DimShifts":
            return dimensions.dim_shifts(src["shifts"])
        if name == "DimPatients":
            if self.patient_history is not None:
                return self.patient_history.df
            return dimensions.dim_patients(src["patients"], self.as_of)
        raise KeyError(name)

    def dim(self, name: str) -> Dim:
        with self._table_lock(name):
            if name in self.paths:
                return Dim(self.store.read(self.paths[name]), self.rows[name])
            return self._run("fill", name, lambda: self._write(self._dimension_frame(name), name, "fill"))

    def matched_visits(self, visits: DataFrame | None = None) -> DataFrame:
        """Every visit (of ``visits``, if given) with its keys and drop reason, over the written dimensions."""
        self.prepare(VISIT_DIMENSIONS)
        return facts.match_visits(
            self.sources["visits"] if visits is None else visits,
            self.dim("DimClinics"),
            self.dim("DimDates"),
            self.dim("DimPatients"),
            self.dim("DimDoctors"),
            self.dim("DimProcedures"),
            patient_match=self.patient_match,
            broadcast_rows=self.broadcast_rows,
        )

    def matched_doctor_shifts(self) -> DataFrame:
        self.prepare(SHIFT_DIMENSIONS)
        return facts.match_doctor_shifts(
            self.sources["doctor_shifts"],
            self.dim("DimClinics"),
            self.dim("DimDates"),
            self.dim("DimShifts"),
            self.dim("DimDoctors"),
            broadcast_rows=self.broadcast_rows,
        )

    def _write_fact(self, name: str, matched: DataFrame, reasons, to_fact) -> Dim:
        obs = Observation(f"dropped_{name}_{id(matched)}")
        observed = matched.observe(
            obs, *[F.count_if(F.col("drop_reason") == r).alias(r) for r in reasons]
        )
        fact = to_fact(observed)
        month = F.floor(F.col(facts.DATE_KEYS[name]) / 100).cast("int") if self.by_month else None
        path, rows = self.store.write_version(fact, name, by=month)
        dropped = {r: int(obs.get[r]) for r in reasons}
        if name == "FactVisits" and self.limit is not None and rows > self.limit:
            # Cap from the written fact: its row count is known, and ranking
            # reads the written table instead of recomputing the joins.
            capped = facts.top_visits(self.store.read(path), self.limit, rows)
            path, rows = self.store.write_version(capped, name, by=month)
        with self._lock:
            self.paths[name], self.rows[name] = path, rows
        self._record(Step("fill", name, 1, rows, sum(dropped.values()), dropped_by_reason=dropped))
        return Dim(self.store.read(path), rows)

    def fact(self, name: str) -> Dim:
        with self._table_lock(name):
            return self._fact(name)

    def _fact(self, name: str) -> Dim:
        if name in self.paths:
            return Dim(self.store.read(self.paths[name]), self.rows[name])
        if name == "FactVisits":
            matched, reasons, to_fact = self.matched_visits, facts.VISIT_REASONS, facts.fact_visits
        elif name == "FactDoctorShifts":
            matched, reasons, to_fact = (
                self.matched_doctor_shifts, facts.SHIFT_REASONS, facts.fact_doctor_shifts
            )
        else:
            raise KeyError(name)

        def fn():
            return self._write_fact(name, matched(), reasons, to_fact)

        return self._run("fill", name, fn)

    def table(self, name: str) -> DataFrame:
        return (self.fact(name) if name in FACTS else self.dim(name)).df

    def tables(self) -> dict[str, DataFrame]:
        self.prepare(DIMENSIONS)
        self.prepare(FACTS)
        return {name: self.table(name) for name in (*DIMENSIONS, *FACTS)}

    # Audits and publish -----------------------------------------------------
    def audit(self) -> dict[str, DataFrame]:
        """Run the key, NOT NULL and check audits; raise if any finds a violation."""
        tables = self.tables()

        def check():
            results = {
                "foreign_keys": audits.audit_foreign_keys(tables),
                "not_null": audits.audit_not_null(tables),
                "primary_keys": audits.audit_primary_keys(
                    {n: (tables[n], list(CONTRACTS[n].key)) for n in tables}
                ),
                "checks": audits.audit_checks(tables),
            }
            measures = {
                "foreign_keys": "violations", "not_null": "null_rows",
                "primary_keys": "repeated_keys", "checks": "violations",
            }

            def total(name):
                return results[name].agg(F.sum(measures[name])).first()[0] or 0

            with ThreadPoolExecutor(max_workers=len(measures)) as pool:
                futures = {name: pool.submit(total, name) for name in measures}
                counts = {name: f.result() for name, f in futures.items()}
            for name, n in counts.items():
                status = 1 if n == 0 else -1
                self._record(Step("audit", name, status, detail=f"{n} violations"))
                if n:
                    raise LoadFailed(f"audit {name} found {n} violations", self.steps)
            return results

        return self._run("audit", "warehouse", check)

    def publish(self) -> str:
        path = self._run("publish", "warehouse", lambda: self.store.publish(dict(self.paths)))
        self._record(Step("publish", "warehouse", 1, detail=path))
        return path

    def run(self) -> "WarehouseBuild":
        """The full load: flush, six dimensions, two facts, audits, publish."""
        self._record(Step("flush", "warehouse", 1, detail="new table versions"))
        self.by_month = True
        self.prepare(DIMENSIONS)
        self.prepare(FACTS)
        self.audit()
        self.publish()
        return self

    def report(self) -> DataFrame:
        return report_frame(self.spark, self.steps)


def report_frame(spark: SparkSession, steps: list[Step]) -> DataFrame:
    """One row per step: status +1 or -1, rows written and dropped."""
    rows = [
        (i + 1, s.step, s.target, s.status, s.rows_written, s.rows_dropped, s.detail)
        for i, s in enumerate(steps)
    ]
    for s in steps:
        for reason, n in s.dropped_by_reason.items():
            rows.append((len(rows) + 1, "dropped", f"{s.target}.{reason}", 1, None, n, ""))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, one row per table, in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("long")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
