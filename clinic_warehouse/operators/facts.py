"""Fact builders: swap natural keys for surrogate keys through dimension lookups.

Every lookup is a left join, and each row records the first lookup it failed
(``drop_reason``). The fact keeps the rows that matched everything; the load
report counts the rest per reason from the same pass. Visits keep their own
columns (``Date``, ``Charge``, natural ids) beside the keys, so reports never
join the fact back to the visits table.

Join strategy: a dimension is broadcast only when its row count, measured
when it was written, is under a limit (``broadcast_rows``); otherwise Spark
shuffles both sides, and adaptive execution may still pick a broadcast from
measured sizes or split a skewed key. The small, bounded dimensions (clinics,
calendar, procedures, shifts) are joined first and the patient dimension last.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinic_warehouse.functions import date_key, hours_worked
from clinic_warehouse.operators.keys import assign_keys

BROADCAST_ROWS = 1_000_000
# Share of the rows on either side of a quantile within which a sketch mostly finds it.
SKETCH_MARGIN = 0.02


@dataclass
class Dim:
    """A dimension table and, when known, its row count."""

    df: DataFrame
    rows: int | None = None

    def side(self, limit: int = BROADCAST_ROWS) -> DataFrame:
        if self.rows is not None and self.rows <= limit:
            return F.broadcast(self.df)
        return self.df


DATE_KEYS = {"FactVisits": "DateKey", "FactDoctorShifts": "ShiftDateKey"}
VISIT_REASONS = ("clinic", "date", "patient", "doctor", "procedure")
SHIFT_REASONS = ("clinic", "date", "shift", "doctor")


def fact_visit_columns() -> list[Column]:
    """The FactVisits columns over a matched-visits frame."""
    return [
        F.col("ID").cast("long").alias("VisitKey"),
        F.col("DateKey").cast("int").alias("DateKey"),
        F.col("ClinicKey").cast("long").alias("ClinicKey"),
        F.col("PatientKey").cast("long").alias("PatientKey"),
        F.col("DoctorKey").cast("long").alias("DoctorKey"),
        F.col("ProcedureKey").cast("long").alias("ProcedureKey"),
        F.col("ProcedureCharge").cast("decimal(19,4)").alias("ProcedureVisitCharge"),
    ]


def patient_lookup(patients: Dim, match: str = "dim") -> tuple[Dim, Column | None]:
    """The patient side of the visit fact and its extra join condition.

    ``dim``: a full-refresh dimension, one row per patient.
    ``latest``: the highest PatientKey of each patient in a kept history,
    current or closed, so visits of deleted patients stay.
    ``all``: every version; a visit repeats once per version.
    ``as_of``: the version with the greatest StartDate on or before the visit
    day, else the patient's first version. Each version is given the half-open
    range of visit days it serves, ``[StartDate, next StartDate)``, the first
    one open to the left, so the join yields exactly one version per visit
    without grouping the visits.
    """
    h = patients.df
    cols = ["PatientKey", "PatientID", "PatientCity"]
    if match in ("dim", "all"):
        return Dim(h.select(*cols), patients.rows), None
    if match == "latest":
        latest = h.groupBy("PatientID").agg(
            F.max_by(F.struct("PatientKey", "PatientCity"), "PatientKey").alias("_v")
        ).select("_v.PatientKey", "PatientID", "_v.PatientCity")
        return Dim(latest, patients.rows), None
    if match == "as_of":
        w = Window.partitionBy("PatientID").orderBy("StartDate", "PatientKey")
        ranged = h.select(
            *cols,
            F.when(F.row_number().over(w) > 1, F.col("StartDate")).alias("_from"),
            F.lead("StartDate").over(w).alias("_until"),
        )
        cond = (F.col("_from").isNull() | (F.col("_visit_day") >= F.col("_from"))) & (
            F.col("_until").isNull() | (F.col("_visit_day") < F.col("_until"))
        )
        return Dim(ranged, patients.rows), cond
    raise ValueError(f"unknown patient match {match!r}")


def match_visits(
    visits: DataFrame,
    clinics: Dim,
    dates: Dim,
    patients: Dim | None,
    doctors: Dim,
    procedures: Dim,
    patient_match: str = "dim",
    broadcast_rows: int = BROADCAST_ROWS,
    more: Sequence[str] = (),
) -> DataFrame:
    """Every visit with the surrogate keys it matched and its ``drop_reason``.

    A clinic matches when ClinicID * 100 equals the visit's Clinic, so 150
    matches nothing; the calendar matches the visit's day; NULLs match nothing.
    Without ``patients``, any patient matches and keeps their ID as key. The
    columns ``more`` of the visits are kept.
    """
    v = visits.select(
        "ID", "Date", "Clinic", "Patient", "Doctor", "Procedure", "Charge",
        date_key("Date").alias("_visit_key"),
        F.to_date("Date").alias("_visit_day"),
        *more,
    )
    c = clinics.side(broadcast_rows).select(
        "ClinicKey", "ClinicID", (F.col("ClinicID") * 100).alias("_clinic_code")
    )
    d = dates.side(broadcast_rows).select("DateKey")
    pr = procedures.side(broadcast_rows).select(
        "ProcedureKey", "ProcedureID", "ProcedureName", "ProcedureCharge"
    )
    dr = doctors.side(broadcast_rows).select("DoctorKey", "DoctorID")

    joined = (
        v.join(c, F.col("Clinic") == F.col("_clinic_code"), "left")
        .join(d, F.col("_visit_key") == F.col("DateKey"), "left")
        .join(pr, F.col("Procedure") == F.col("ProcedureID"), "left")
        .join(dr, F.col("Doctor") == F.col("DoctorID"), "left")
    )
    if patients is None:
        joined = joined.withColumns({"PatientKey": F.col("Patient"), "PatientID": F.col("Patient")})
    else:
        pside, extra = patient_lookup(patients, patient_match)
        cond = F.col("Patient") == F.col("PatientID")
        if extra is not None:
            cond = cond & extra
        joined = joined.join(pside.side(broadcast_rows), cond, "left")
    reason = (
        F.when(F.col("ClinicKey").isNull(), "clinic")
        .when(F.col("DateKey").isNull(), "date")
        .when(F.col("PatientKey").isNull(), "patient")
        .when(F.col("DoctorKey").isNull(), "doctor")
        .when(F.col("ProcedureKey").isNull(), "procedure")
    )
    return joined.withColumn("drop_reason", reason).drop("_clinic_code", "_from", "_until")


def fact_visit_rows(matched: DataFrame) -> DataFrame:
    """The matched visits, still carrying their own columns for reports."""
    return matched.filter(F.col("drop_reason").isNull()).drop("drop_reason")


def fact_visits(matched: DataFrame) -> DataFrame:
    """FactVisits: the visit's ID as key and the procedure's list price as measure."""
    return fact_visit_rows(matched).select(*fact_visit_columns())


def dropped_counts(matched: DataFrame, reasons: tuple[str, ...]) -> DataFrame:
    """Rows dropped per reason, every reason listed, zero included.

    The counts come from one aggregate of ``count_if`` per reason, so the
    result has a fixed number of rows and needs no join.
    """
    aggs = [
        F.count_if(F.col("drop_reason") == r).alias(f"n{i}") for i, r in enumerate(reasons)
    ]
    totals = matched.agg(*aggs)
    stacked = ", ".join(f"'{r}', n{i}" for i, r in enumerate(reasons))
    return totals.selectExpr(f"stack({len(reasons)}, {stacked}) as (reason, dropped_rows)").select(
        F.col("reason").cast("string"), F.col("dropped_rows").cast("long")
    )


def match_doctor_shifts(
    doctor_shifts: DataFrame,
    clinics: Dim,
    dates: Dim,
    shifts: Dim,
    doctors: Dim,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Every scheduled shift with its keys, hours and ``drop_reason``.

    The calendar matches only a ShiftDate exactly at midnight of a calendar day.
    """
    s = doctor_shifts.select(
        "DoctorsShiftID", "ShiftDate",
        F.col("ClinicID").alias("_clinic_id"),
        F.col("ShiftID").alias("_shift_id"),
        F.col("DoctorID").alias("_doctor_id"),
    )
    c = clinics.side(broadcast_rows).select("ClinicKey", "ClinicID")
    d = dates.side(broadcast_rows).select(F.col("DateKey").alias("ShiftDateKey"), "FullDate")
    sh = shifts.side(broadcast_rows).select("ShiftKey", "ShiftID", "ShiftStart", "ShiftEnd")
    dr = doctors.side(broadcast_rows).select("DoctorKey", "DoctorID")
    joined = (
        s.join(c, F.col("_clinic_id") == F.col("ClinicID"), "left")
        .join(d, F.col("ShiftDate") == F.col("FullDate"), "left")
        .join(sh, F.col("_shift_id") == F.col("ShiftID"), "left")
        .join(dr, F.col("_doctor_id") == F.col("DoctorID"), "left")
    )
    reason = (
        F.when(F.col("ClinicKey").isNull(), "clinic")
        .when(F.col("ShiftDateKey").isNull(), "date")
        .when(F.col("ShiftKey").isNull(), "shift")
        .when(F.col("DoctorKey").isNull(), "doctor")
    )
    return joined.select(
        "DoctorsShiftID", "ShiftDate", "ShiftDateKey", "ClinicKey", "ClinicID",
        "ShiftKey", "ShiftID", "DoctorKey", "DoctorID",
        hours_worked("ShiftStart", "ShiftEnd").alias("HoursWorked"),
        reason.alias("drop_reason"),
    )


def fact_doctor_shift_rows(matched: DataFrame) -> DataFrame:
    return matched.filter(F.col("drop_reason").isNull()).drop("drop_reason")


def fact_doctor_shifts(matched: DataFrame) -> DataFrame:
    return fact_doctor_shift_rows(matched).select(
        F.col("DoctorsShiftID").cast("long"),
        F.col("ShiftDateKey").cast("int"),
        F.col("ClinicKey").cast("long"),
        F.col("ShiftKey").cast("long"),
        F.col("DoctorKey").cast("long"),
        F.col("HoursWorked").cast("int"),
    )


def top_visits(fact: DataFrame, n: int, rows: int | None = None) -> DataFrame:
    """The ``n`` fact rows with the lowest (VisitKey, PatientKey).

    When the fact holds at most ``n`` rows it is returned whole. Otherwise a
    quantile sketch tells about where the ``n``-th key lies. Rows below that
    neighbourhood are in, rows above it are out, and only those inside it are
    ranked, so a cap of any size sorts a small part of the fact.
    """
    total = fact.count() if rows is None else rows
    if total <= n:
        return fact
    key = F.col("VisitKey")
    sketch = fact.agg(F.kll_sketch_agg_bigint(key).alias("sketch"), F.min(key).alias("lowest"), F.max(key).alias("highest"))
    margin = SKETCH_MARGIN
    while True:
        ends = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(min(1.0, max(0.0, n / total + m)))) for m in (-margin, margin)]
        low, high, lowest, highest = sketch.select(*ends, "lowest", "highest").first()
        if margin >= 1:
            low, high = lowest, highest
        below, reached = fact.agg(F.count_if(key < low), F.count_if(key <= high)).first()
        if below <= n <= reached:
            break
        margin *= 4
    near = assign_keys(fact.filter(key.between(low, high)), ["VisitKey", "PatientKey"], "_rank")
    return fact.filter(key < low).unionByName(near.filter(F.col("_rank") <= n - below).drop("_rank"))
