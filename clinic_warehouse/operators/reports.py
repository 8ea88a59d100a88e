"""Reports over the facts, and finders of repeated operational rows.

The visit reports take the matched visit rows of ``facts.fact_visit_rows``,
which carry each visit's own Date and Charge beside its keys, so no report
joins the fact back to the visits table on VisitKey. Every aggregate is a
built-in one with map-side partial aggregation, so a hot clinic, procedure or
patient adds one partial row per task rather than a skewed shuffle; windows
run only over aggregated rows (one row per group), partitioned by their group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clinic_warehouse.schemas import VISIT_VALUES


def _month(date_key: str) -> F.Column:
    return F.floor(F.col(date_key) / 100).cast("int")


def _year(date_key: str) -> F.Column:
    return F.floor(F.col(date_key) / 10000).cast("int")


def _money_sum(c: str) -> F.Column:
    return F.sum(F.col(c)).cast("decimal(29,4)")


def monthly_clinic_revenue(rows: DataFrame) -> DataFrame:
    """Per clinic and month: visits, distinct patients, list-price revenue, amount charged.

    Few patients come back within a month. So visits are shuffled before patients
    are counted; counted first, all those that a task reads would be in memory.
    """
    monthly = rows.withColumn("month", _month("DateKey")).repartition("ClinicID", "month", "PatientKey")
    return monthly.groupBy("ClinicID", "month").agg(
        F.count(F.lit(1)).cast("long").alias("visits"),
        F.count_distinct("PatientKey").cast("long").alias("patients"),
        _money_sum("ProcedureCharge").alias("list_revenue"),
        _money_sum("Charge").alias("charged"),
    )


def procedure_volume_by_year(rows: DataFrame) -> DataFrame:
    """Per procedure and year: visits, revenue, amount charged and share of the year."""
    per = rows.groupBy(F.col("ProcedureID"), _year("DateKey").alias("year")).agg(
        F.count(F.lit(1)).cast("long").alias("visits"),
        _money_sum("ProcedureCharge").alias("list_revenue"),
        _money_sum("Charge").alias("charged"),
    )
    year_total = F.sum("visits").over(Window.partitionBy("year"))
    return per.select(
        "ProcedureID", "year", "visits", "list_revenue", "charged",
        (F.col("visits") / year_total).cast("double").alias("share"),
    )


def clinic_daily_visits(rows: DataFrame) -> DataFrame:
    return rows.repartition("ClinicID", "DateKey").groupBy("ClinicID", "DateKey").agg(
        F.count(F.lit(1)).cast("long").alias("visits"),
        F.count_distinct("PatientKey").cast("long").alias("patients"),
        F.count_distinct("DoctorKey").cast("long").alias("doctors"),
    )


def visits_by_hour_of_day(rows: DataFrame) -> DataFrame:
    per = rows.groupBy("ClinicID", F.hour("Date").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("visits")
    )
    clinic_total = F.sum("visits").over(Window.partitionBy("ClinicID"))
    return per.select("ClinicID", "hour", "visits", (F.col("visits") / clinic_total).cast("double").alias("share"))


def top_procedures_per_clinic(rows: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most performed procedures of each clinic, ties to the smaller ID."""
    per = rows.groupBy("ClinicID", "ProcedureID").agg(
        F.count(F.lit(1)).cast("long").alias("visits"), F.first("ProcedureName").alias("ProcedureName")
    )
    w = Window.partitionBy("ClinicID").orderBy(F.col("visits").desc(), F.col("ProcedureID").asc())
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("ClinicID", "rank", "ProcedureID", "ProcedureName", "visits")
    )


def patient_yearly_visits(rows: DataFrame) -> DataFrame:
    return rows.groupBy("PatientID", _year("DateKey").alias("year")).agg(
        F.count(F.lit(1)).cast("long").alias("visits"),
        F.count_distinct("ClinicKey").cast("long").alias("clinics"),
        _money_sum("ProcedureCharge").alias("list_spend"),
    )


def new_patients_by_month(rows: DataFrame) -> DataFrame:
    """Patients counted at the clinic and month of their first visit (earliest Date, then ID)."""
    first = rows.groupBy("PatientKey").agg(
        F.min(F.struct("Date", "ID", "ClinicID", "DateKey")).alias("f")
    )
    return first.groupBy(F.col("f.ClinicID").alias("ClinicID"), _month("f.DateKey").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("new_patients")
    )


def charge_vs_list_price(visits: DataFrame, procedures: DataFrame) -> DataFrame:
    """Per procedure: visits with a charge, how many differ from the list price, and by how much."""
    v = visits.filter(F.col("Charge").isNotNull()).select("Procedure", "Charge")
    p = procedures.filter(F.col("Charge").isNotNull()).select(
        F.col("ID").alias("ProcedureID"), F.col("Charge").alias("ListPrice")
    )
    diff = F.col("Charge") - F.col("ListPrice")
    return (
        v.join(p, F.col("Procedure") == F.col("ProcedureID"), "inner")
        .groupBy("ProcedureID")
        .agg(
            F.count(F.lit(1)).cast("long").alias("visits"),
            F.count_if(F.col("Charge") != F.col("ListPrice")).cast("long").alias("differing"),
            F.sum(diff).cast("decimal(29,4)").alias("diff_sum"),
            F.max(F.abs(diff)).cast("decimal(19,4)").alias("max_abs_diff"),
        )
    )


def revenue_by_patient_city(rows: DataFrame) -> DataFrame:
    """Per patient city (as in the matched version) and year: visits, patients, revenue."""
    return rows.groupBy("PatientCity", _year("DateKey").alias("year")).agg(
        F.count(F.lit(1)).cast("long").alias("visits"),
        F.count_distinct("PatientID").cast("long").alias("patients"),
        _money_sum("ProcedureCharge").alias("list_revenue"),
    )


def doctor_hours_by_month(shift_rows: DataFrame) -> DataFrame:
    return shift_rows.groupBy("DoctorID", _month("ShiftDateKey").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("shifts"),
        F.count_distinct("ClinicKey").cast("long").alias("clinics"),
        F.sum("HoursWorked").cast("long").alias("hours"),
    )


def doctor_visits_per_hour(visit_rows: DataFrame, shift_rows: DataFrame) -> DataFrame:
    """Visits per scheduled hour for each doctor and month present in either fact."""
    v = visit_rows.groupBy("DoctorID", _month("DateKey").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("visits")
    )
    h = shift_rows.groupBy("DoctorID", _month("ShiftDateKey").alias("month")).agg(
        F.sum("HoursWorked").cast("long").alias("hours")
    )
    both = v.join(h, ["DoctorID", "month"], "full_outer")
    visits = F.coalesce(F.col("visits"), F.lit(0)).cast("long")
    hours = F.coalesce(F.col("hours"), F.lit(0)).cast("long")
    return both.select(
        "DoctorID",
        "month",
        visits.alias("visits"),
        hours.alias("hours"),
        F.when(hours != 0, visits / hours).cast("double").alias("visits_per_hour"),
    )


def visits_without_shift(visit_rows: DataFrame, doctor_shifts: DataFrame) -> DataFrame:
    """Per clinic and month: visits, and those whose doctor had no shift there that day."""
    scheduled = doctor_shifts.select(
        F.col("DoctorID").alias("_doctor"),
        (F.col("ClinicID") * 100).alias("_clinic"),
        F.to_date("ShiftDate").alias("_day"),
        F.lit(True).alias("_scheduled"),
    ).dropDuplicates(["_doctor", "_clinic", "_day"])
    cond = (
        (F.col("Doctor") == F.col("_doctor"))
        & (F.col("Clinic") == F.col("_clinic"))
        & (F.col("_visit_day") == F.col("_day"))
    )
    flagged = visit_rows.join(scheduled, cond, "left")
    return flagged.groupBy("ClinicID", _month("DateKey").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("visits"),
        F.count_if(F.col("_scheduled").isNull()).cast("long").alias("unscheduled"),
    )


def doctor_clinic_coverage(doctors: DataFrame, visit_rows: DataFrame, shift_rows: DataFrame) -> DataFrame:
    """Per doctor: clinics seen at, clinics scheduled at, first and last visit day."""
    v = visit_rows.groupBy("DoctorID").agg(
        F.count_distinct("ClinicKey").alias("clinics_visited"),
        F.min("DateKey").alias("first_visit"),
        F.max("DateKey").alias("last_visit"),
    )
    s = shift_rows.groupBy("DoctorID").agg(F.count_distinct("ClinicKey").alias("clinics_scheduled"))
    return (
        doctors.select("DoctorID")
        .join(v, "DoctorID", "left")
        .join(s, "DoctorID", "left")
        .select(
            "DoctorID",
            F.coalesce(F.col("clinics_visited"), F.lit(0)).cast("long").alias("clinics_visited"),
            F.coalesce(F.col("clinics_scheduled"), F.lit(0)).cast("long").alias("clinics_scheduled"),
            F.col("first_visit").cast("int"),
            F.col("last_visit").cast("int"),
        )
    )


def shift_coverage_by_clinic_day(shift_rows: DataFrame) -> DataFrame:
    return shift_rows.groupBy("ClinicID", "ShiftDateKey").agg(
        F.count_distinct("DoctorKey").cast("long").alias("doctors"),
        F.count(F.lit(1)).cast("long").alias("shifts"),
        F.sum("HoursWorked").cast("long").alias("hours"),
    )


def patient_retention_by_cohort(rows: DataFrame) -> DataFrame:
    """Of the patients first seen in a month, how many come back in each later month."""
    seen = rows.select("PatientKey", _month("DateKey").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("PatientKey"))

    def months(c: str) -> F.Column:
        return F.floor(F.col(c) / 100) * 12 + F.col(c) % 100

    per = (
        seen.withColumn("cohort", first)
        .groupBy("cohort", (months("month") - months("cohort")).cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("patients"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("patients"))).over(Window.partitionBy("cohort"))
    return per.withColumn("cohort_size", size).withColumn("retention", F.col("patients") / F.col("cohort_size"))


def clinic_scorecard(
    visits: DataFrame,
    doctor_shifts: DataFrame,
    clinics: DataFrame,
    from_month: int | None = None,
    to_month: int | None = None,
) -> DataFrame:
    """Visits, patients, revenue and staffed hours per clinic and period, with subtotals.

    Takes the two fact tables and the clinic dimension. Months are
    ``year * 100 + month``, both ends included. A NULL clinic stands for all
    clinics, a NULL month for the whole year and a NULL year for the whole range.
    """

    def within(fact: DataFrame, date_key: str) -> DataFrame:
        if from_month is not None:
            fact = fact.filter(F.col(date_key) >= from_month * 100)
        if to_month is not None:
            fact = fact.filter(F.col(date_key) < (to_month + 1) * 100)
        return fact.withColumns({"year": _year(date_key), "month": (_month(date_key) % 100).cast("int")})

    keys = ["ClinicID", "year", "month"]
    ids = clinics.select("ClinicKey", "ClinicID")
    seen = within(visits, "DateKey").join(ids, "ClinicKey").groupBy(*keys, "PatientKey").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("ProcedureVisitCharge").alias("revenue")
    )

    def first(*of: str) -> F.Column:
        """1 for a patient's first row in a group of the columns ``of``, else 0."""
        order = keys if "ClinicID" in of else ["year", "month", "ClinicID"]
        group = F.struct(F.lit(1), *of)
        before = F.lag(group).over(Window.partitionBy("PatientKey").orderBy(*order))
        return (F.col("PatientKey").isNotNull() & ~before.eqNullSafe(group)).cast("long")

    # A patient counts at their first row of each group, so that subtotals add up numbers and
    # never gather patients. By grouping ID: a bit for each key that the group has not.
    firsts = {
        0b000: first("ClinicID", "year", "month"),
        0b001: first("ClinicID", "year"),
        0b011: first("ClinicID"),
        0b100: first("year", "month"),
        0b101: first("year"),
        0b111: first(),
    }
    counted = seen.withColumns({f"patients_{group}": flag for group, flag in firsts.items()})
    monthly = counted.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counted.columns if c not in (*keys, "PatientKey")])
    staffed = within(doctor_shifts, "ShiftDateKey").join(ids, "ClinicKey").groupBy(*keys).agg(F.sum("HoursWorked").alias("hours"))
    both = monthly.withColumn("hours", F.lit(None).cast("long")).unionByName(staffed, allowMissingColumns=True)
    clinic, year, month = map(F.col, keys)
    periods = [[year, month], [year], []]

    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0))

    patients = F.coalesce(*[F.when(F.grouping_id() == group, total(f"patients_{group}")) for group in firsts])
    return (
        both.groupingSets([[*of, *period] for of in ([clinic], []) for period in periods], clinic, year, month)
        .agg(
            total("visits").cast("long").alias("visits"),
            patients.cast("long").alias("patients"),
            total("revenue").cast("decimal(29,4)").alias("list_revenue"),
            total("hours").cast("long").alias("shift_hours"),
        )
        .select(*keys, "visits", "patients", "list_revenue", "shift_hours")
    )


def reconcile_visits_with_files(sent: DataFrame, visits: DataFrame) -> DataFrame:
    """Per clinic and day that files cover: visits held as sent, missing, and held beyond what was sent.

    Equal visits are counted on both sides and the counts compared, so copies
    count. A visit with a NULL value equals nothing that was sent.
    """
    day = F.to_date("Date").alias("visit_day")
    covered = sent.select("Clinic", day).distinct()
    held = visits.select(*VISIT_VALUES, day).join(covered, ["Clinic", "visit_day"], "left_semi")
    sides = sent.select(*VISIT_VALUES, day, F.lit(1).alias("sent"), F.lit(0).alias("held")).unionByName(
        held.select(*VISIT_VALUES, "visit_day", F.lit(0).alias("sent"), F.lit(1).alias("held"))
    )
    per_visit = sides.groupBy(*VISIT_VALUES, "visit_day").agg(F.sum("sent").alias("sent"), F.sum("held").alias("held"))
    missing = F.greatest(F.col("sent") - F.col("held"), F.lit(0))
    return per_visit.groupBy("Clinic", "visit_day").agg(
        F.sum("sent").alias("file_visits"),
        F.sum("held").alias("table_visits"),
        F.sum(F.least("sent", "held")).alias("matched"),
        F.sum(missing).alias("missing"),
        F.sum(F.greatest(F.col("held") - F.col("sent"), F.lit(0))).alias("surplus"),
        F.coalesce(F.sum(F.when(missing > 0, F.col("Charge") * missing)), F.lit(0)).cast("decimal(29,4)").alias("missing_charge"),
    )


def doctor_shift_conflicts(doctor_shifts: DataFrame, shifts: DataFrame) -> DataFrame:
    """Scheduled shifts that overlap another of the same doctor at another clinic.

    ``shifts`` has the repaired times. Equal bookings are counted and compared
    once. A shift is at most a day long, so it lies in one or two days; two
    bookings are compared on the day on which the later one starts. So a doctor
    with very many bookings is spread over days, and a day's bookings that
    differ are at most clinics times shift patterns.
    """
    midnight = F.to_date("ShiftDate").cast("timestamp_ntz")

    def at(c: str) -> F.Column:
        return midnight + F.make_dt_interval(secs=F.col(c))

    end = at("ShiftEnd") + F.make_dt_interval(days=(F.col("ShiftEnd") <= F.col("ShiftStart")).cast("int"))
    timed = shifts.filter("ShiftStart BETWEEN 0 AND 86399 AND ShiftEnd BETWEEN 0 AND 86399")
    booked = (
        doctor_shifts.dropna(subset=["DoctorID", "ClinicID", "ShiftDate"])
        .join(timed, "ShiftID")
        .select("DoctorsShiftID", "DoctorID", "ClinicID", at("ShiftStart").alias("starts_at"), end.alias("ends_at"))
    )
    slot = ["DoctorID", "ClinicID", "starts_at", "ends_at"]
    last_day = F.to_date(F.col("ends_at") - F.make_dt_interval(secs=F.lit(1)))
    days = F.explode(F.array_distinct(F.array(F.to_date("starts_at"), last_day))).alias("day")
    slots = booked.groupBy(*slot).agg(F.count(F.lit(1)).alias("bookings")).select(*slot, "bookings", days)
    a, b = slots.alias("a"), slots.alias("b")
    overlap = (
        (F.col("a.DoctorID") == F.col("b.DoctorID"))
        & (F.col("a.day") == F.col("b.day"))
        & (F.col("a.ClinicID") != F.col("b.ClinicID"))
        & (F.col("a.starts_at") < F.col("b.ends_at"))
        & (F.col("b.starts_at") < F.col("a.ends_at"))
        & (F.to_date(F.greatest("a.starts_at", "b.starts_at")) == F.col("a.day"))
    )
    conflicts = a.join(b, overlap).groupBy(*[F.col(f"a.{c}") for c in slot]).agg(F.sum("b.bookings").alias("conflicts"))
    return booked.join(conflicts, slot).select("DoctorsShiftID", *slot, "conflicts")


# Repeated operational rows ----------------------------------------------------
def _members(df: DataFrame, keys: list[str], qualifies: Callable[[WindowSpec], F.Column]) -> DataFrame:
    """Rows of the groups (NULL equal to NULL) for which ``qualifies`` holds over their window.

    Nearly every row is a group of its own. Grouping before the shuffle would
    save nothing and hold all the rows that a task reads in memory, so rows are
    shuffled first, and once.
    """
    return df.withColumn("_member", qualifies(Window.partitionBy(*keys))).filter("_member").drop("_member")


def _repeats(group: WindowSpec) -> F.Column:
    return F.count(F.lit(1)).over(group) >= 2


def duplicate_visits(visits: DataFrame) -> DataFrame:
    """Groups of visits equal in all six values, with their IDs ascending.

    ID lists are built only for the rows of groups that repeat.
    """
    return _members(visits, VISIT_VALUES, _repeats).groupBy(*VISIT_VALUES).agg(
        F.count(F.lit(1)).cast("long").alias("copies"),
        F.array_sort(F.collect_list("ID")).alias("ids"),
    )


def corrected_charge_visits(visits: DataFrame) -> DataFrame:
    """Visits entered again with another charge: same date, clinic, patient, doctor, procedure.

    A group qualifies with two or more distinct charges, NULL counting as one.
    """
    keys = ["Date", "Clinic", "Patient", "Doctor", "Procedure"]

    def charges_differ(group: WindowSpec) -> F.Column:
        known = F.count("Charge").over(group)
        partly_known = (known > 0) & (known < F.count(F.lit(1)).over(group))
        return partly_known | (F.min("Charge").over(group) < F.max("Charge").over(group))

    return _members(visits, keys, charges_differ).groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.array_sort(F.collect_set("Charge")).alias("charges"),
        F.array_sort(F.collect_list("ID")).alias("ids"),
    )


def duplicate_shift_bookings(doctor_shifts: DataFrame) -> DataFrame:
    """Shifts booked more than once for one doctor, clinic, shift and calendar day."""
    keys = ["DoctorID", "ClinicID", "ShiftID", "shift_day"]
    days = doctor_shifts.withColumn("shift_day", F.to_date("ShiftDate"))
    return _members(days, keys, _repeats).groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("bookings"),
        F.array_sort(F.collect_list("DoctorsShiftID")).alias("ids"),
    )
