"""Landing-zone visit files: stage, type, reject and merge into the visits table.

The landing zone holds one row per delivered text line: ``file_name``
(``<gateway>/<Site>/<yyyyMMdd>Visits.csv``; the visit day exists only in the
name), ``line_no`` (1 is the header), ``line`` and ``landed_at``. A file may
land more than once; only its latest landing counts, and rows repeated within
a landing count once.

Each site writes its own layout, and fields are bound by position, so each
site is read with its own layout and the three are combined. A file whose
header does not match its site's layout is rejected whole, which keeps a file
written in another site's layout from loading with its columns swapped.

Everything here is built-in column expressions: ``split`` on every comma (the
files have no quoting), regular expressions for validation and ``try_cast``
for conversion, so the whole path runs inside generated code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinic_warehouse.functions import visit_timestamp
from clinic_warehouse.operators.keys import assign_keys
from clinic_warehouse.schemas import VISIT_VALUES

# Site layouts: the header each site writes, naming its fields in file order.
SITE_LAYOUTS = {
    "Alder": "Time,Patient,Doctor,Procedure,Charge",
    "Birch": "Time,Patient,Clinic,Doctor,Procedure,Charge",
    "Cedar": "Time,Clinic,Patient,Doctor,Procedure,Charge",
}
# Values a site's files leave out: Alder files are always clinic 1.
SITE_CONSTANTS = {"Alder": {"Clinic": "1"}}

STAGED_FIELDS = ["Time", "Clinic", "Patient", "Doctor", "Procedure", "Charge"]
# Patterns end in \z (end of input): Java's $ would also accept a trailing
# line terminator such as a stray carriage return.
FILE_NAME_PATTERN = r"^(.+)/([^/]+)/([0-9]{8})Visits\.csv\z"
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?\z"
ID_PATTERN = r"^-?[0-9]+\z"
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,4})?\z"
REJECT_REASONS = ("layout", "field_count", "empty", "time", "number")

STAGE_COLUMNS = ["file_name", "line_no", "site", "visit_day", *STAGED_FIELDS]
PARSED_COLUMNS = ["file_name", "line_no", *VISIT_VALUES]


def strip_line_end(c: Column) -> Column:
    """Drop one trailing carriage return (files with CRLF line ends)."""
    return F.regexp_replace(c, r"\r\z", "")


def strip_bom(c: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(c, "^﻿", "")


def file_parts(file_name: Column) -> dict[str, Column]:
    """Gateway, site and visit day from a file name; NULL where it does not parse."""
    site = F.regexp_extract(file_name, FILE_NAME_PATTERN, 2)
    day = F.regexp_extract(file_name, FILE_NAME_PATTERN, 3)
    return {
        "site": F.when(site != "", site),
        "visit_day": F.when(day != "", F.try_to_date(day, "yyyyMMdd")),
    }


def latest_times(lines: DataFrame) -> DataFrame:
    """When each file landed last: one row per file."""
    return lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))


def latest_landings(lines: DataFrame, times: DataFrame | None = None) -> DataFrame:
    """The rows of each file's latest landing, with repeated rows counted once.

    ``times`` are the ``latest_times`` of ``lines``. Given as a broadcast table,
    they leave one shuffle of the lines: copies are removed on (file, landing,
    line number), a key with no hot value, dealt out anew so that one large
    landing is spread over many tasks.
    """
    key = ["file_name", "landed_at", "line_no"]
    latest = latest_times(lines) if times is None else times
    return lines.join(latest, key[:2], "left_semi").repartition(*key).dropDuplicates(key)


def landed_files(latest: DataFrame, layouts: dict[str, str] = SITE_LAYOUTS) -> DataFrame:
    """One row per file and landing: site, day, header and whether it is accepted."""
    parts = file_parts(F.col("file_name"))
    files = latest.groupBy("file_name", "landed_at").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header_line"),
        F.count_if(F.col("line_no") >= 2).alias("data_lines"),
    )
    expected = F.create_map(*[x for site, h in layouts.items() for x in (F.lit(site), F.lit(h))])
    header = strip_line_end(strip_bom(F.col("header_line")))
    layout_header = F.element_at(expected, parts["site"])
    return files.select(
        "file_name",
        "landed_at",
        parts["site"].alias("site"),
        parts["visit_day"].alias("visit_day"),
        "header_line",
        "data_lines",
        (
            parts["site"].isNotNull()
            & parts["visit_day"].isNotNull()
            & layout_header.isNotNull()
            & F.coalesce(header == layout_header, F.lit(False))
        ).alias("header_ok"),
    )


def reordered_files(latest: DataFrame, files: DataFrame, layouts: dict[str, str] = SITE_LAYOUTS) -> DataFrame:
    """Lines of rejected files whose header names just the site's fields in another order, put in the site's order.

    ``files`` are the ``landed_files`` of ``latest``. A line with another number of fields stays as it is.
    """
    headers = F.create_map(*[x for site, header in layouts.items() for x in (F.lit(site), F.lit(header))])
    names = F.split(strip_line_end(strip_bom(F.col("header_line"))), ",", -1)
    rejected = files.filter("NOT header_ok AND visit_day IS NOT NULL").select(
        "file_name", "landed_at", names.alias("names"), F.element_at(headers, F.col("site")).alias("header")
    )
    wanted = F.split("header", ",", -1)
    renamed = rejected.filter(F.array_sort("names") == F.array_sort(wanted))
    fields = F.split(strip_line_end(F.col("line")), ",", -1)
    in_order = F.transform(wanted, lambda name: F.get(fields, F.array_position("names", name).cast("int") - 1))
    line = (
        F.when(F.col("line_no") == 1, F.col("header"))
        .when(F.size(fields) == F.size("names"), F.array_join(in_order, ","))
        .otherwise(F.col("line"))
    )
    return latest.join(renamed, ["file_name", "landed_at"]).withColumn("line", line).select(latest.columns)


def bind_fields(
    lines: DataFrame,
    layouts: dict[str, str] = SITE_LAYOUTS,
    constants: dict[str, dict[str, str]] = SITE_CONSTANTS,
) -> DataFrame:
    """Lines with fields bound by position to their own site's layout.

    Every site is read with its own layout: a field's position, the field
    count, and the constants a site leaves out all depend on the line's site.
    The layouts are applied in one pass over the lines (one ``CASE`` per
    field over the sites) rather than as one filtered scan per site, which
    would read and shuffle the landing zone once per layout.
    """
    site = F.col("site")
    layout_names = {s: h.split(",") for s, h in layouts.items()}

    def by_site(values: dict) -> Column:
        out = F.lit(None)
        for s, v in values.items():
            out = F.when(site == s, F.lit(v)).otherwise(out)
        return out

    def field(name: str) -> Column:
        places = {s: names.index(name) for s, names in layout_names.items() if name in names}
        left_out = {s: constants[s][name] for s in layout_names if s not in places and name in constants.get(s, {})}
        own = F.trim(F.get("_fields", by_site(places).cast("int")))
        return F.coalesce(own, by_site(left_out).cast("string")) if left_out else own

    # Each line is split once and each field taken once: an expression that is repeated for every
    # site and field makes more code than Spark can compile, and it then interprets each row.
    split = lines.withColumn("_fields", F.split(strip_line_end(F.col("line")), ",", -1))
    size = by_site({s: len(names) for s, names in layout_names.items()}).cast("int")
    bound = split.withColumn("_count_ok", F.coalesce(F.size("_fields") == size, F.lit(False))).select(
        "file_name", "line_no", "landed_at", "site", "visit_day", "line", "_count_ok", *[field(n).alias(n) for n in STAGED_FIELDS]
    )
    return bound.withColumns({n: F.when(F.col("_count_ok") & (F.col(n) != ""), F.col(n)) for n in STAGED_FIELDS})


def classify_lines(
    lines: DataFrame,
    layouts: dict[str, str] = SITE_LAYOUTS,
    constants: dict[str, dict[str, str]] = SITE_CONSTANTS,
) -> tuple[DataFrame, DataFrame]:
    """Data lines of accepted files with staged fields, typed values and a reject reason.

    Returns (lines, files): ``lines`` has one row per data line of an accepted
    file; ``files`` has one row per file of the latest landings.
    """
    latest = latest_landings(lines)
    files = landed_files(latest, layouts)
    return classify_latest(latest, files, layouts, constants), files


def every_landing(lines: DataFrame) -> DataFrame:
    """The rows of all landings, with repeated rows counted once; to classify each landing by itself."""
    key = ["file_name", "landed_at", "line_no"]
    return lines.repartition(*key).dropDuplicates(key)


def classify_latest(
    latest: DataFrame,
    files: DataFrame,
    layouts: dict[str, str] = SITE_LAYOUTS,
    constants: dict[str, dict[str, str]] = SITE_CONSTANTS,
) -> DataFrame:
    """The classified data lines, from the ``latest`` landings and the ``landed_files`` of them."""
    accepted = files.filter("header_ok").select("file_name", "landed_at", "site", "visit_day")
    data = latest.filter(F.col("line_no") >= 2).join(accepted, ["file_name", "landed_at"], "inner")
    return type_fields(bind_fields(data, layouts, constants))


def _long(c: Column) -> Column:
    return F.when(c.rlike(ID_PATTERN), c.try_cast("long"))


def type_fields(staged: DataFrame) -> DataFrame:
    """Typed visit values and the first failing check of each staged line.

    Each check and conversion is computed once, then the reason from the
    checks, then the typed columns from the reason, so no expression is
    repeated inside another.
    """
    t = F.col("Time")
    typed = staged.select(
        "*",
        t.rlike(TIME_PATTERN).alias("_time_ok"),
        F.regexp_extract(t, TIME_PATTERN, 1).alias("_hour"),
        F.regexp_extract(t, TIME_PATTERN, 2).alias("_minute"),
        F.regexp_extract(t, TIME_PATTERN, 4).alias("_second"),
        F.try_multiply(_long(F.col("Clinic")), F.lit(100).cast("long")).alias("_clinic"),
        *[_long(F.col(c)).alias(f"_{c.lower()}") for c in ("Patient", "Doctor", "Procedure")],
        F.when(F.col("Charge").rlike(MONEY_PATTERN), F.col("Charge").try_cast("decimal(19,4)")).alias("_charge"),
    )
    numbers = ["_clinic", "_patient", "_doctor", "_procedure", "_charge"]
    numbers_ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in numbers])
    empty = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in STAGED_FIELDS])
    reasoned = typed.withColumn(
        "reason",
        F.when(~F.col("_count_ok"), "field_count")
        .when(empty, "empty")
        .when(~F.col("_time_ok"), "time")
        .when(~numbers_ok, "number"),
    )
    ok = F.col("reason").isNull()
    date = visit_timestamp(
        "visit_day",
        F.col("_hour").cast("int"),
        F.col("_minute").cast("int"),
        F.when(F.col("_second") == "", F.lit("0")).otherwise(F.col("_second")).cast("int"),
    )
    return reasoned.select(
        "file_name",
        "line_no",
        "landed_at",
        "site",
        "visit_day",
        "line",
        *STAGED_FIELDS,
        "reason",
        F.when(ok, date).alias("Date"),
        F.when(ok, F.col("_clinic")).alias("ClinicCode"),
        F.when(ok, F.col("_patient")).alias("PatientId"),
        F.when(ok, F.col("_doctor")).alias("DoctorId"),
        F.when(ok, F.col("_procedure")).alias("ProcedureId"),
        F.when(ok, F.col("_charge")).alias("ChargeValue"),
        "_count_ok",
    )


def staged_lines(classified: DataFrame) -> DataFrame:
    """Lines split into the six string fields, for lines with the right field count."""
    return classified.filter("_count_ok").select(
        "file_name", F.col("line_no").cast("int"), "site", "visit_day", *STAGED_FIELDS
    )


def parsed_visits(classified: DataFrame, *more: str) -> DataFrame:
    """Lines that pass every check, as typed visit rows, with the columns ``more``."""
    return classified.filter(F.col("reason").isNull()).select(
        "file_name",
        F.col("line_no").cast("int"),
        F.col("Date").cast("timestamp_ntz").alias("Date"),
        F.col("ClinicCode").alias("Clinic"),
        F.col("PatientId").alias("Patient"),
        F.col("DoctorId").alias("Doctor"),
        F.col("ProcedureId").alias("Procedure"),
        F.col("ChargeValue").cast("decimal(19,4)").alias("Charge"),
        *more,
    )


def rejected_lines(classified: DataFrame, files: DataFrame) -> DataFrame:
    """Every line the load cannot accept, with one reason each.

    A file that fails its layout gives one row at line 1; other files give one
    row per data line that fails a check.
    """
    bad_files = files.filter(~F.col("header_ok")).select(
        "file_name",
        F.lit(1).cast("int").alias("line_no"),
        F.lit("layout").alias("reason"),
        F.col("header_line").alias("line"),
    )
    bad_lines = classified.filter(F.col("reason").isNotNull()).select(
        "file_name", F.col("line_no").cast("int"), "reason", "line"
    )
    return bad_files.unionByName(bad_lines)


BATCH_BROADCAST_ROWS = 1_000_000


def _values_match(a: str, b: str, values: list[str]) -> Column:
    return reduce(lambda x, y: x & y, [F.col(f"{a}.{c}") == F.col(f"{b}.{c}") for c in values])


def new_visits(
    source: DataFrame,
    target: DataFrame,
    prune: bool = True,
    broadcast_rows: int = BATCH_BROADCAST_ROWS,
    values: list[str] = VISIT_VALUES,
) -> DataFrame:
    """Source rows equal to no target row on all ``values`` (plain equality).

    A target row with a NULL in any value matches nothing, and duplicates in
    the source are all kept.

    The target is the whole visits table and the source one load's rows, so
    the target is never shuffled when the load is small: the source's
    distinct value tuples (counted first, and broadcast only under
    ``broadcast_rows``) probe a scan of the target restricted to the load's
    date range (which Parquet row-group statistics skip cheaply), and only
    the few matching target rows meet the source in the final anti join.
    A larger load falls back to a shuffled anti join.
    """
    t = target.select(*values)
    profile = source.agg(
        F.min("Date").cast("string").alias("lo"), F.max("Date").cast("string").alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    if profile["n"] == 0:
        return source
    if prune:
        # As text: a Python datetime would be read in the driver's time zone.
        lo, hi = (F.lit(profile[end]).cast("timestamp_ntz") for end in ("lo", "hi"))
        t = t.filter(F.col("Date").between(lo, hi))
    if profile["n"] <= broadcast_rows:
        keys = source.select(*values).dropDuplicates()
        t = t.alias("t").join(F.broadcast(keys).alias("k"), _values_match("t", "k", values), "left_semi")
    return source.alias("s").join(t.alias("t"), _values_match("s", "t", values), "left_anti")


def merge_visits(target: DataFrame, source: DataFrame, prune: bool = True) -> tuple[DataFrame, DataFrame]:
    """Insert-only merge: (next state of the visits table, the inserted rows).

    Inserted rows get IDs above the target's maximum, numbered in
    (file_name, line_no) order without a single-partition sort.
    """
    fresh = new_visits(source, target, prune)
    top = target.agg(F.max("ID")).first()[0] or 0
    inserted = assign_keys(fresh, ["file_name", "line_no"], "ID", start=top + 1).select(
        "ID", *VISIT_VALUES, "file_name", "line_no"
    )
    merged = target.select("ID", *VISIT_VALUES).unionByName(inserted.select("ID", *VISIT_VALUES))
    return merged, inserted


def file_summary(lines: DataFrame, classified: DataFrame, files: DataFrame) -> DataFrame:
    """One row per landed file: landings, lateness, and lines loaded or rejected.

    ``classified`` and ``files`` are what ``classify_lines`` makes of ``lines``.
    """
    parts = file_parts(F.col("file_name"))
    landings = lines.groupBy("file_name").agg(
        F.count_distinct("landed_at").alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    valid = classified.groupBy("file_name").agg(F.count_if(F.col("reason").isNull()).alias("valid_rows"))
    out = landings.join(files.select("file_name", "data_lines", "header_ok"), "file_name", "left").join(
        valid, "file_name", "left"
    )
    midnight = parts["visit_day"].cast("timestamp_ntz")
    delay_seconds = F.unix_timestamp(F.col("first_landed_at")) - F.unix_timestamp(midnight)
    valid_rows = F.coalesce(F.col("valid_rows"), F.lit(0)).cast("long")
    return out.select(
        "file_name",
        parts["site"].alias("site"),
        parts["visit_day"].alias("visit_day"),
        F.col("landings").cast("long"),
        "first_landed_at",
        "last_landed_at",
        F.floor(delay_seconds / 3600).cast("long").alias("delay_hours"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
        valid_rows.alias("valid_rows"),
        (F.coalesce(F.col("data_lines"), F.lit(0)) - valid_rows).cast("long").alias("rejected_rows"),
    )
