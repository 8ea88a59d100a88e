"""End-to-end jobs: create the warehouse, and the daily run.

The daily run is one Spark application: ingest the landed visit files into
the visits table, reload the warehouse from the operational tables, then
snapshot every operational table. It stops at the first failed step and
reports every step it ran with +1 or -1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinic_warehouse.operators.landing import SITE_CONSTANTS, SITE_LAYOUTS
from clinic_warehouse.plans import ingest
from clinic_warehouse.plans.warehouse import LoadFailed, Step, WarehouseBuild, report_frame
from clinic_warehouse.schemas import WAREHOUSE
from clinic_warehouse.sources import snapshots
from clinic_warehouse.sources.landing_files import read_landed_files
from clinic_warehouse.sources.operational import TABLES, OperationalTables
from clinic_warehouse.sources.store import TableStore

CONTRACTS_TABLE = "_contracts"
CONTRACT_SCHEMA = (
    "table_name string, column_name string, position int, data_type string, nullable boolean, "
    "width int, key_position int, allowed_values string"
)


def create_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Write the eight warehouse tables empty, with their contracts as a table.

    Returns the contracts table: one row per column with its type,
    nullability, declared width, position in the primary key and allowed values.
    """
    store = TableStore(spark, root)
    rows = []
    for contract in WAREHOUSE:
        store.write_version(spark.createDataFrame([], contract.schema), contract.name)
        for i, c in enumerate(contract.columns):
            key_pos = contract.key.index(c.name) + 1 if c.name in contract.key else None
            allowed = contract.checks.get(c.name)
            rows.append(
                (
                    contract.name, c.name, i + 1, c.dtype.simpleString(), c.nullable, c.width, key_pos,
                    None if allowed is None else ",".join(str(a) for a in allowed),
                )
            )
    path, _ = store.write_version(spark.createDataFrame(rows, CONTRACT_SCHEMA), CONTRACTS_TABLE)
    return store.read(path)


def run_daily(
    spark: SparkSession,
    sources: OperationalTables,
    root: str,
    as_of: dt.date,
    snapshot_root: str | None = None,
    landing_folder: str | None = None,
    layouts: dict[str, str] = SITE_LAYOUTS,
    constants: dict[str, dict[str, str]] = SITE_CONSTANTS,
) -> DataFrame:
    """Ingest, reload the warehouse, snapshot; stop at the first failed step.

    Visits come from the CSV files below ``landing_folder``, or without one
    from the ``visit_lines`` table.
    """
    store = TableStore(spark, root)
    steps: list[Step] = []
    try:
        lines = read_landed_files(spark, landing_folder) if landing_folder else sources["visit_lines"]
        appended = ingest.ingest_visit_files(spark, lines, sources["visits"], store, layouts, constants)
        steps.append(Step("ingest", "visits", 1, appended.count()))
    except Exception as exc:
        steps.append(Step("ingest", "visits", -1, detail=f"{type(exc).__name__}: {exc}"))
        return report_frame(spark, steps)

    visits = ingest.current_visits(spark, sources["visits"], store)
    loaded = sources.with_table("visits", visits)
    build = WarehouseBuild(spark, loaded, TableStore(spark, f"{root}/warehouse"), as_of=as_of)
    try:
        build.run()
        steps.extend(build.steps)
    except LoadFailed as exc:
        steps.extend(exc.report)
        return report_frame(spark, steps)

    try:
        tables = {name: loaded[name] for name in TABLES}
        folder, manifest = snapshots.snapshot_tables(spark, tables, snapshot_root or f"{root}/snapshots", as_of)
        steps.append(Step("snapshot", "operational", 1, manifest.agg(F.sum("row_count")).first()[0], detail=folder))
    except Exception as exc:
        steps.append(Step("snapshot", "operational", -1, detail=f"{type(exc).__name__}: {exc}"))
    return report_frame(spark, steps)
