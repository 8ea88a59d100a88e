"""Table contracts: the schema of each warehouse table plus its keys, widths and checks.

Parquet tables enforce none of these, so the contracts are data that the
audits in ``operators.audits`` check after every load.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MISSING = "Missing Data"  # default for a missing text attribute


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = False
    width: int | None = None  # declared width in characters, for text columns


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    checks: dict[str, tuple] = field(default_factory=dict)  # column -> allowed values

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.dtype, c.nullable) for c in self.columns]
        )

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def not_null_columns(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    def widths(self) -> dict[str, int]:
        return {c.name: c.width for c in self.columns if c.width is not None}


LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
MONEY = T.DecimalType(19, 4)
DATE = T.DateType()
TS = T.TimestampNTZType()

DIM_DATES = TableContract(
    "DimDates",
    (
        Column("DateKey", INT),
        Column("FullDate", TS),
        Column("FullDateName", STR, width=50),
        Column("MonthID", INT),
        Column("MonthName", STR, width=50),
        Column("YearID", INT),
        Column("YearName", STR, width=50),
    ),
    key=("DateKey",),
)

DIM_CLINICS = TableContract(
    "DimClinics",
    (
        Column("ClinicKey", LONG),
        Column("ClinicID", LONG),
        Column("ClinicName", STR, width=100),
        Column("ClinicCity", STR, width=100),
        Column("ClinicState", STR, width=100),
        Column("ClinicZip", STR, width=5),
    ),
    key=("ClinicKey",),
)

DIM_DOCTORS = TableContract(
    "DimDoctors",
    (
        Column("DoctorKey", LONG),
        Column("DoctorID", LONG),
        Column("DoctorFullName", STR, width=200),
        Column("DoctorEmailAddress", STR, width=100),
        Column("DoctorCity", STR, width=100),
        Column("DoctorState", STR, width=100),
        Column("DoctorZip", STR, width=5),
    ),
    key=("DoctorKey",),
)

DIM_SHIFTS = TableContract(
    "DimShifts",
    (
        Column("ShiftKey", LONG),
        Column("ShiftID", LONG),
        Column("ShiftStart", INT),
        Column("ShiftEnd", INT),
    ),
    key=("ShiftKey",),
)

DIM_PROCEDURES = TableContract(
    "DimProcedures",
    (
        Column("ProcedureKey", LONG),
        Column("ProcedureID", LONG),
        Column("ProcedureName", STR, width=100),
        Column("ProcedureDesc", STR, width=1000),
        Column("ProcedureCharge", MONEY),
    ),
    key=("ProcedureKey",),
)

DIM_PATIENTS = TableContract(
    "DimPatients",
    (
        Column("PatientKey", LONG),
        Column("PatientID", LONG),
        Column("PatientFullName", STR, width=100),
        Column("PatientCity", STR, width=100),
        Column("PatientState", STR, width=100),
        Column("PatientZipCode", INT),
        Column("StartDate", DATE),
        Column("EndDate", DATE, nullable=True),
        Column("IsCurrent", INT, nullable=True),
    ),
    key=("PatientKey",),
    checks={"IsCurrent": (0, 1)},
)

FACT_DOCTOR_SHIFTS = TableContract(
    "FactDoctorShifts",
    (
        Column("DoctorsShiftID", LONG),
        Column("ShiftDateKey", INT),
        Column("ClinicKey", LONG),
        Column("ShiftKey", LONG),
        Column("DoctorKey", LONG),
        Column("HoursWorked", INT, nullable=True),
    ),
    key=("DoctorsShiftID", "ShiftDateKey", "ClinicKey", "ShiftKey", "DoctorKey"),
)

FACT_VISITS = TableContract(
    "FactVisits",
    (
        Column("VisitKey", LONG),
        Column("DateKey", INT),
        Column("ClinicKey", LONG),
        Column("PatientKey", LONG),
        Column("DoctorKey", LONG),
        Column("ProcedureKey", LONG),
        Column("ProcedureVisitCharge", MONEY),
    ),
    key=("VisitKey", "DateKey", "ClinicKey", "PatientKey", "DoctorKey", "ProcedureKey"),
)

WAREHOUSE = (
    DIM_DATES,
    DIM_CLINICS,
    DIM_DOCTORS,
    DIM_SHIFTS,
    DIM_PROCEDURES,
    DIM_PATIENTS,
    FACT_DOCTOR_SHIFTS,
    FACT_VISITS,
)
CONTRACTS = {c.name: c for c in WAREHOUSE}

# Foreign keys from the facts: (fact, column, dimension, dimension key).
FOREIGN_KEYS = (
    ("FactVisits", "DateKey", "DimDates", "DateKey"),
    ("FactVisits", "ClinicKey", "DimClinics", "ClinicKey"),
    ("FactVisits", "PatientKey", "DimPatients", "PatientKey"),
    ("FactVisits", "DoctorKey", "DimDoctors", "DoctorKey"),
    ("FactVisits", "ProcedureKey", "DimProcedures", "ProcedureKey"),
    ("FactDoctorShifts", "ShiftDateKey", "DimDates", "DateKey"),
    ("FactDoctorShifts", "ClinicKey", "DimClinics", "ClinicKey"),
    ("FactDoctorShifts", "ShiftKey", "DimShifts", "ShiftKey"),
    ("FactDoctorShifts", "DoctorKey", "DimDoctors", "DoctorKey"),
)

# Operational tables, as the load jobs receive them.
OPERATIONAL = {
    "clinics": T.StructType(
        [
            T.StructField("ClinicID", LONG),
            T.StructField("ClinicName", STR),
            T.StructField("City", STR),
            T.StructField("State", STR),
            T.StructField("Zip", STR),
        ]
    ),
    "doctors": T.StructType(
        [
            T.StructField("DoctorID", LONG),
            T.StructField("FirstName", STR),
            T.StructField("LastName", STR),
            T.StructField("EmailAddress", STR),
            T.StructField("City", STR),
            T.StructField("State", STR),
            T.StructField("Zip", STR),
        ]
    ),
    "shifts": T.StructType(
        [
            T.StructField("ShiftID", LONG),
            T.StructField("ShiftStart", INT),
            T.StructField("ShiftEnd", INT),
        ]
    ),
    "procedures": T.StructType(
        [
            T.StructField("ID", LONG),
            T.StructField("Name", STR),
            T.StructField("Desc", STR),
            T.StructField("Charge", MONEY),
        ]
    ),
    "patients": T.StructType(
        [
            T.StructField("ID", LONG),
            T.StructField("FName", STR),
            T.StructField("LName", STR),
            T.StructField("City", STR),
            T.StructField("State", STR),
            T.StructField("ZipCode", INT),
        ]
    ),
    "patient_snapshots": T.StructType(
        [
            T.StructField("SnapshotDate", DATE),
            T.StructField("ID", LONG),
            T.StructField("FName", STR),
            T.StructField("LName", STR),
            T.StructField("City", STR),
            T.StructField("State", STR),
            T.StructField("ZipCode", INT),
        ]
    ),
    "doctor_shifts": T.StructType(
        [
            T.StructField("DoctorsShiftID", LONG),
            T.StructField("ShiftDate", TS),
            T.StructField("ClinicID", LONG),
            T.StructField("ShiftID", LONG),
            T.StructField("DoctorID", LONG),
        ]
    ),
    "visits": T.StructType(
        [
            T.StructField("ID", LONG),
            T.StructField("Date", TS),
            T.StructField("Clinic", LONG),
            T.StructField("Patient", LONG),
            T.StructField("Doctor", LONG),
            T.StructField("Procedure", LONG),
            T.StructField("Charge", MONEY),
        ]
    ),
    "visit_lines": T.StructType(
        [
            T.StructField("file_name", STR),
            T.StructField("line_no", INT),
            T.StructField("line", STR),
            T.StructField("landed_at", TS),
        ]
    ),
}

VISIT_VALUES = ["Date", "Clinic", "Patient", "Doctor", "Procedure", "Charge"]
