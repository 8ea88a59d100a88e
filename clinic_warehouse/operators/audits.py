"""Table audits: the constraints Parquet does not enforce, as distributed queries.

Each audit returns violations as a small DataFrame with a fixed set of rows
(one per table, key or column), so a load can fail on a non-zero count. Key
audits aggregate the referencing side to its distinct values first (with
map-side partial aggregation), and only those values meet the parent keys,
so a hot key costs one row, not one row per reference.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinic_warehouse.schemas import CONTRACTS, FOREIGN_KEYS, MISSING


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def reference_violations(child: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """NULL rows, orphan rows and orphan values of every referencing column of ``child``, in one scan of it.

    ``parents`` maps each column to a one-column frame of the keys that it may
    hold. Equal values are counted before the shuffle, so a value in very many
    rows costs one row a task.
    """
    names = list(parents)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("value")) for c in names]
    counts = child.select(F.inline(F.array(*pairs))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # A row without any count, so that a column of an empty table is listed too.
    listed = child.sparkSession.createDataFrame([(c, None, 0) for c in names], "column_name string, value bigint, n bigint")
    keys = _union(
        [keys.select(F.lit(c).alias("column_name"), F.col(keys.columns[0]).cast("long").alias("value")) for c, keys in parents.items()]
    ).distinct()
    found = counts.unionByName(listed).join(keys.withColumn("known", F.lit(True)), ["column_name", "value"], "left")
    orphan = F.col("value").isNotNull() & F.col("known").isNull()
    return found.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(orphan, F.col("n")).otherwise(0)).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_values"),
    )


def audit_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """The nine fact-to-dimension keys: fact rows whose non-NULL key is absent."""
    parts = []
    for fact in dict.fromkeys(fact for fact, *_ in FOREIGN_KEYS):
        parents = {column: tables[dim].select(key) for f, column, dim, key in FOREIGN_KEYS if f == fact}
        checked = reference_violations(tables[fact], parents)
        parts.append(checked.select(F.lit(fact).alias("table_name"), "column_name", F.col("orphan_rows").alias("violations")))
    return _union(parts)


def audit_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every column declared NOT NULL, one aggregate per table."""
    parts = []
    for name, df in tables.items():
        cols = CONTRACTS[name].not_null_columns()
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(
            agg.selectExpr(f"stack({len(cols)}, {stacked}) as (column_name, null_rows)").select(
                F.lit(name).alias("table_name"),
                F.col("column_name").cast("string"),
                F.col("null_rows").cast("long"),
            )
        )
    return _union(parts)


def audit_primary_keys(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per table and key: key values held by more than one row, and extra rows.

    NULL counts as a value; exact repeated rows count as repeats.
    """
    parts = []
    for name, (df, key) in tables.items():
        per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
        parts.append(
            per_key.agg(
                F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
                (F.coalesce(F.sum("_rows"), F.lit(0)) - F.count(F.lit(1))).alias("extra_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(key)).alias("key_columns"),
                F.col("repeated_keys").cast("long"),
                F.col("extra_rows").cast("long"),
            )
        )
    return _union(parts)


def audit_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Values outside a column's allowed set; NULL passes."""
    parts = []
    for name, df in tables.items():
        for column, allowed in CONTRACTS[name].checks.items():
            parts.append(
                df.agg(
                    F.count_if(F.col(column).isNotNull() & ~F.col(column).isin(*allowed)).alias("v")
                ).select(
                    F.lit(name).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.col("v").cast("long").alias("violations"),
                )
            )
    return _union(parts)


# Surrogate key of each audited dimension, for locating a wide value.
ROW_KEYS = {
    "DimClinics": "ClinicKey",
    "DimDoctors": "DoctorKey",
    "DimProcedures": "ProcedureKey",
    "DimPatients": "PatientKey",
    "DimDates": "DateKey",
}


def audit_conformance(tables: dict[str, DataFrame], default=MISSING) -> DataFrame:
    """Values longer than their declared width, except the default text.

    Each table is scanned once: its text columns are turned into (name, value)
    pairs and filtered, rather than one scan per column.
    """
    parts = []
    for name, row_key in ROW_KEYS.items():
        if name not in tables:
            continue
        widths = CONTRACTS[name].widths()
        pairs = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).cast("string").alias("value"),
                        F.lit(w).alias("width"),
                    )
                    for c, w in widths.items()
                ]
            )
        ).alias("p")
        parts.append(
            tables[name]
            .select(F.col(row_key).cast("long").alias("row_key"), pairs)
            .filter(
                (F.length("p.value") > F.col("p.width")) & (F.col("p.value") != F.lit(default))
            )
            .select(
                F.lit(name).alias("table_name"),
                "row_key",
                F.col("p.column_name").alias("column_name"),
                F.col("p.value").alias("value"),
                F.length("p.value").cast("int").alias("length"),
            )
        )
    return _union(parts)


def audit_operational_references(src) -> DataFrame:
    """Orphan references between the operational tables, one row per reference."""
    doctors = src["doctors"].select("DoctorID")
    references = {
        "visits": {
            "Clinic": src["clinics"].select(F.col("ClinicID") * 100),
            "Patient": src["patients"].select("ID"),
            "Doctor": doctors,
            "Procedure": src["procedures"].select("ID"),
        },
        "doctor_shifts": {
            "ClinicID": src["clinics"].select("ClinicID"),
            "ShiftID": src["shifts"].select("ShiftID"),
            "DoctorID": doctors,
        },
        "patient_snapshots": {"ID": src["patients"].select("ID")},
    }
    return _union(
        [
            reference_violations(src[table], parents).select(F.lit(table).alias("table_name"), "*")
            for table, parents in references.items()
        ]
    )


def audit_patient_history(history: DataFrame) -> DataFrame:
    """Flag domain, one current version per patient, and no overlapping validity.

    Overlapping pairs are counted with a sweep over each patient's interval
    ends and starts, never by pairing versions: a start meets as many earlier
    intervals as are open at that moment. Validity is ``[StartDate, EndDate)``
    with NULL open; empty intervals hold no day and reversed ones are counted
    on their own.
    """
    domain = history.agg(
        F.count_if(F.col("IsCurrent").isNotNull() & ~F.col("IsCurrent").isin(0, 1)).alias("v")
    )
    two_current = (
        history.groupBy("PatientID")
        .agg(F.count_if(F.col("IsCurrent") == 1).alias("_current"))
        .agg(F.count_if(F.col("_current") > 1).alias("v"))
    )
    reversed_ = history.agg(F.count_if(F.col("EndDate") < F.col("StartDate")).alias("v"))
    valid = history.filter(F.col("EndDate").isNull() | (F.col("EndDate") > F.col("StartDate")))
    events = valid.select(
        "PatientID",
        F.explode(
            F.array(
                F.struct(F.col("StartDate").alias("at"), F.lit(1).alias("is_start")),
                F.struct(F.col("EndDate").alias("at"), F.lit(0).alias("is_start")),
            )
        ).alias("e"),
    ).filter(F.col("e.at").isNotNull())
    w = (
        Window.partitionBy("PatientID")
        .orderBy(F.col("e.at"), F.col("e.is_start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    delta = F.when(F.col("e.is_start") == 1, 1).otherwise(-1)
    swept = events.select(
        F.col("e.is_start").alias("is_start"),
        F.coalesce(F.sum(delta).over(w), F.lit(0)).alias("open_before"),
    )
    overlaps = swept.filter(F.col("is_start") == 1).agg(F.sum("open_before").alias("v"))
    total = overlaps.unionByName(reversed_).agg(F.coalesce(F.sum("v"), F.lit(0)).alias("v"))
    return _union(
        [
            domain.select(F.lit("is_current_domain").alias("check"), F.col("v").cast("long").alias("violations")),
            two_current.select(F.lit("two_current").alias("check"), F.col("v").cast("long").alias("violations")),
            total.select(F.lit("overlap").alias("check"), F.col("v").cast("long").alias("violations")),
        ]
    )
