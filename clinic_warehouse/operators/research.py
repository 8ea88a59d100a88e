"""Visit data for research, in which no patient stands out by where they live.

Patients are named by a keyed hash, and their home is told only as exactly as
enough others share it: by city, else by state, else not at all, in which case
the patient is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinic_warehouse.operators.facts import Dim

# Patients that must share a stated home area.
SHARED_BY = 10


def pseudonym(patient_id: Column, secret: str) -> Column:
    """A name for a patient that nobody can work out without ``secret``."""
    key = F.sha2(F.lit(secret), 256)
    return F.sha2(F.concat(key, F.sha2(F.concat(key, patient_id.cast("string")), 256)), 256)


def home_areas(patients: DataFrame) -> DataFrame:
    """Patients with the ``PatientState`` and ``PatientCity`` to tell; without those who would stand out."""
    places = ["PatientState", "PatientCity"]
    per_city = patients.groupBy(*places).agg(F.count(F.lit(1)).alias("patients"))
    named = F.col("patients") >= SHARED_BY
    # Those left over in cities with few patients are counted by state.
    left = per_city.filter(~named).groupBy(F.col("PatientState").alias("state")).agg(F.sum("patients").alias("left"))
    areas = (
        per_city.join(left, F.col("PatientState").eqNullSafe(F.col("state")), "left")
        .filter(named | (F.col("left") >= SHARED_BY))
        .select(*[F.col(c).alias(f"_{c}") for c in places], F.when(named, F.col("PatientCity")).alias("_area"))
        .checkpoint()
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in places]
    return patients.join(Dim(areas, areas.count()).side(), same).select(
        "PatientKey", "PatientID", "PatientState", F.col("_area").alias("PatientCity")
    )


def extract(visit_rows: DataFrame, patients: DataFrame, secret: str) -> DataFrame:
    """The visits of patients whose stated home area at least ``SHARED_BY`` patients with visits share."""
    seen = patients.join(visit_rows.select("PatientKey").distinct(), "PatientKey", "left_semi")
    visits = visit_rows.select("PatientKey", "DateKey", "ProcedureID", "ProcedureCharge")
    return visits.join(home_areas(seen), "PatientKey").select(
        pseudonym(F.col("PatientID"), secret).alias("person"),
        "PatientState",
        "PatientCity",
        F.floor(F.col("DateKey") / 10000).cast("int").alias("year"),
        "ProcedureID",
        F.col("ProcedureCharge").alias("ProcedureVisitCharge"),
    )
