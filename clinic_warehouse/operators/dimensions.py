"""Dimension builders: cleanse operational rows and give them dense keys.

Each builder is a pure DataFrame function. Text attributes default to
``'Missing Data'`` and are cut to their declared width; keys follow the
natural key order, so the same input always gets the same keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinic_warehouse.functions import (
    date_key,
    date_labels,
    default_missing,
    full_name,
    repair_time,
    text_attribute,
)
from clinic_warehouse.operators.keys import assign_keys

# The two times entered on a 12-hour clock, in seconds since midnight:
# a start of 01:00 means 13:00, an end of 05:00 means 17:00.
START_FIXES = {3600: 46800}
END_FIXES = {18000: 61200}

CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2020, 12, 31)


def clinic_rows(clinics: DataFrame) -> DataFrame:
    return clinics.select(
        F.col("ClinicID").cast("long").alias("ClinicID"),
        text_attribute("ClinicName").alias("ClinicName"),
        text_attribute("City").alias("ClinicCity"),
        text_attribute("State").alias("ClinicState"),
        text_attribute("Zip").alias("ClinicZip"),
    )


def dim_clinics(clinics: DataFrame) -> DataFrame:
    """One row per clinic; zips are kept whole and audited for width."""
    out = assign_keys(clinic_rows(clinics), ["ClinicID"], "ClinicKey")
    return out.select("ClinicKey", "ClinicID", "ClinicName", "ClinicCity", "ClinicState", "ClinicZip")


def doctor_rows(doctors: DataFrame) -> DataFrame:
    return doctors.select(
        F.col("DoctorID").cast("long").alias("DoctorID"),
        full_name("FirstName", "LastName").alias("DoctorFullName"),
        text_attribute("EmailAddress").alias("DoctorEmailAddress"),
        text_attribute("City").alias("DoctorCity"),
        text_attribute("State").alias("DoctorState"),
        text_attribute("Zip").alias("DoctorZip"),
    )


def dim_doctors(doctors: DataFrame) -> DataFrame:
    """Full name is first name then last name with no separator."""
    out = assign_keys(doctor_rows(doctors), ["DoctorID"], "DoctorKey")
    return out.select(
        "DoctorKey", "DoctorID", "DoctorFullName", "DoctorEmailAddress",
        "DoctorCity", "DoctorState", "DoctorZip",
    )


def procedure_rows(procedures: DataFrame) -> DataFrame:
    return procedures.select(
        F.col("ID").cast("long").alias("ProcedureID"),
        text_attribute("Name").alias("ProcedureName"),
        text_attribute("Desc").alias("ProcedureDesc"),
        default_missing(F.col("Charge").cast("decimal(19,4)"), F.lit(0).cast("decimal(19,4)"))
        .alias("ProcedureCharge"),
    )


def dim_procedures(procedures: DataFrame) -> DataFrame:
    """Names and descriptions cut to 100 characters; a missing list price is 0."""
    out = assign_keys(procedure_rows(procedures), ["ProcedureID"], "ProcedureKey")
    return out.select("ProcedureKey", "ProcedureID", "ProcedureName", "ProcedureDesc", "ProcedureCharge")


def shift_rows(shifts: DataFrame, start_fixes=START_FIXES, end_fixes=END_FIXES) -> DataFrame:
    return shifts.select(
        F.col("ShiftID").cast("long").alias("ShiftID"),
        repair_time(F.col("ShiftStart").cast("int"), start_fixes).cast("int").alias("ShiftStart"),
        repair_time(F.col("ShiftEnd").cast("int"), end_fixes).cast("int").alias("ShiftEnd"),
    )


def dim_shifts(shifts: DataFrame, start_fixes=START_FIXES, end_fixes=END_FIXES) -> DataFrame:
    """Shift patterns with the 12-hour-clock times repaired, each on its own."""
    out = assign_keys(shift_rows(shifts, start_fixes, end_fixes), ["ShiftID"], "ShiftKey")
    return out.select("ShiftKey", "ShiftID", "ShiftStart", "ShiftEnd")


def patient_attributes(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The four tracked patient values, cleansed, beside the patient ID and ``keep``."""
    return rows.select(
        *keep,
        F.col("ID").cast("long").alias("PatientID"),
        full_name("FName", "LName").alias("PatientFullName"),
        text_attribute("City").alias("PatientCity"),
        text_attribute("State").alias("PatientState"),
        default_missing(F.col("ZipCode").cast("int"), 0).cast("int").alias("PatientZipCode"),
    )


PATIENT_TRACKED = ["PatientFullName", "PatientCity", "PatientState", "PatientZipCode"]
PATIENT_COLUMNS = [
    "PatientKey", "PatientID", *PATIENT_TRACKED, "StartDate", "EndDate", "IsCurrent",
]


def dim_patients(patients: DataFrame, as_of: dt.date) -> DataFrame:
    """Full-refresh patient dimension: one current version per patient."""
    rows = patient_attributes(patients).select(
        "*",
        F.lit(as_of).cast("date").alias("StartDate"),
        F.lit(None).cast("date").alias("EndDate"),
        F.lit(1).cast("int").alias("IsCurrent"),
    )
    return assign_keys(rows, ["PatientID"], "PatientKey").select(*PATIENT_COLUMNS)


def dim_dates(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, from a range, not a loop."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(0, max(days, 0), numPartitions=max(1, min(8, days // 2000 + 1))).select(
        d.alias("_day")
    )
    labels = date_labels("_day")
    return base.select(
        date_key("_day").alias("DateKey"),
        F.col("_day").cast("timestamp_ntz").alias("FullDate"),
        labels["FullDateName"].alias("FullDateName"),
        F.month("_day").cast("int").alias("MonthID"),
        labels["MonthName"].alias("MonthName"),
        F.year("_day").cast("int").alias("YearID"),
        labels["YearName"].alias("YearName"),
    )


def current_rows(dim: DataFrame) -> DataFrame:
    """Versions flagged current."""
    return dim.filter(F.col("IsCurrent") == 1)
