"""The daily visit load: landed visit files into the operational visits table.

The lines of each file's latest landing are written once and classified from
there; the staging table, the quarantine table and the typed rows all read the
classified table. So a run reads the landing zone's lines once, after a pass
over file names and landing times alone.

The visits table is append-only: the operational table a run starts from,
plus the committed append batches of earlier runs. New rows are those equal
to no existing visit on all six values, so a rerun, or a restart after a
stop, inserts nothing twice; a batch is visible only once Spark committed it.
Its files are kept by visit month.

Site layouts are parameters: a further site needs its header and, if its files
name no clinic, the clinic as a constant.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinic_warehouse.operators import landing
from clinic_warehouse.operators.facts import Dim
from clinic_warehouse.operators.keys import assign_keys
from clinic_warehouse.schemas import OPERATIONAL, VISIT_VALUES
from clinic_warehouse.sources.landing_files import read_landed_files
from clinic_warehouse.sources.store import TableStore

STAGING = "staged_visit_lines"
QUARANTINE = "rejected_visit_lines"
LATEST = "latest_visit_lines"
CLASSIFIED = "classified_visit_lines"
APPENDED = "visits"
APPENDED_SCHEMA = (
    "ID bigint, Date timestamp_ntz, Clinic bigint, Patient bigint, Doctor bigint, Procedure bigint, "
    "Charge decimal(19,4), file_name string, line_no int"
)


@dataclass
class LandingRun:
    classified: DataFrame
    files: DataFrame

    def staged(self) -> DataFrame:
        return landing.staged_lines(self.classified)

    def parsed(self) -> DataFrame:
        return landing.parsed_visits(self.classified)

    def rejected(self) -> DataFrame:
        return landing.rejected_lines(self.classified, self.files)


def classify_landing(
    spark: SparkSession,
    lines: DataFrame,
    store: TableStore,
    layouts: dict[str, str] = landing.SITE_LAYOUTS,
    constants: dict[str, dict[str, str]] = landing.SITE_CONSTANTS,
) -> LandingRun:
    """Classify the latest landing of every file once and keep the result as a table."""

    def written(df: DataFrame, table: str) -> DataFrame:
        path, _ = store.write_version(df, table)
        return store.read(path)

    path, landed = store.write_version(landing.latest_times(lines), f"{LATEST}_times")
    times = Dim(store.read(path), landed).side()
    latest = written(landing.latest_landings(lines, times), LATEST)
    files = written(landing.landed_files(latest, layouts), CLASSIFIED + "_files")
    return LandingRun(written(landing.classify_latest(latest, files, layouts, constants), CLASSIFIED), files)


def write_staging(run: LandingRun, store: TableStore) -> DataFrame:
    path, _ = store.write_version(run.staged(), STAGING)
    return store.read(path)


def write_quarantine(run: LandingRun, store: TableStore) -> DataFrame:
    path, _ = store.write_version(run.rejected(), QUARANTINE)
    return store.read(path)


def current_visits(spark: SparkSession, base: DataFrame, store: TableStore) -> DataFrame:
    """The visits table: the starting table plus every committed append batch."""
    appended = store.read_appended(APPENDED, APPENDED_SCHEMA)
    out = base.select("ID", *VISIT_VALUES)
    if appended is not None:
        out = out.unionByName(appended.select("ID", *VISIT_VALUES))
    return out


def append_new_visits(spark: SparkSession, parsed: DataFrame, base: DataFrame, store: TableStore) -> DataFrame:
    """Append the parsed rows the visits table does not hold; return the appended rows."""
    existing = current_visits(spark, base, store)
    fresh = landing.new_visits(parsed, existing)
    top = existing.agg(F.max("ID")).first()[0] or 0
    inserted = assign_keys(fresh, ["file_name", "line_no"], "ID", start=top + 1).select(
        F.col("ID").cast("long"), *VISIT_VALUES, "file_name", F.col("line_no").cast("int")
    )
    path, _ = store.append(inserted, APPENDED, by=F.date_format("Date", "yyyyMM"))
    return spark.read.schema(APPENDED_SCHEMA).option("recursiveFileLookup", True).parquet(path)


def ingest_visit_files(
    spark: SparkSession,
    lines: DataFrame,
    base: DataFrame,
    store: TableStore,
    layouts: dict[str, str] = landing.SITE_LAYOUTS,
    constants: dict[str, dict[str, str]] = landing.SITE_CONSTANTS,
) -> DataFrame:
    """Stage, quarantine and append one run of landed files; return the appended rows."""
    run = classify_landing(spark, lines, store, layouts, constants)
    write_staging(run, store)
    write_quarantine(run, store)
    return append_new_visits(spark, run.parsed(), base, store)


def replay_rejected_files(
    spark: SparkSession,
    base: DataFrame,
    store: TableStore,
    layouts: dict[str, str] = landing.SITE_LAYOUTS,
    constants: dict[str, dict[str, str]] = landing.SITE_CONSTANTS,
) -> DataFrame:
    """Load the files that the last run rejected only for the order of their fields; return the appended rows.

    Their fields are bound by the names in their own header. Lines that are
    still invalid go to the quarantine below ``replayed``, as they were written.
    """
    latest, files = store.read_latest(LATEST), store.read_latest(CLASSIFIED + "_files")
    replayed = TableStore(spark, f"{store.root}/replayed")
    run = classify_landing(spark, landing.reordered_files(latest, files, layouts), replayed, layouts, constants)
    as_written = latest.select("file_name", "line_no", "line")
    rejected = run.rejected().drop("line").join(as_written, ["file_name", "line_no"])
    replayed.write_version(rejected, QUARANTINE)
    return append_new_visits(spark, run.parsed(), base, store)


def load_visit_folder(
    spark: SparkSession,
    folder: str,
    base: DataFrame,
    store: TableStore,
    layouts: dict[str, str] = landing.SITE_LAYOUTS,
    constants: dict[str, dict[str, str]] = landing.SITE_CONSTANTS,
) -> DataFrame:
    """Load the CSV visit files below ``folder``; return the appended rows."""
    return ingest_visit_files(spark, read_landed_files(spark, folder), base, store, layouts, constants)


def empty_visits(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], OPERATIONAL["visits"])
