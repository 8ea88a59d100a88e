"""The type-2 patient history load: apply full snapshots in date order.

The history is kept as two tables in a ``TableStore``:

- ``<table>_closed``: closed versions, appended once per applied snapshot
  (a batch named after the snapshot day). A closed version never changes, so
  it is written once and never rewritten, however long the history grows.
- ``<table>_current``: the current versions, one row per live patient,
  written as a new version per applied snapshot and tagged with its day.

Each snapshot is applied with one full outer join of the current versions
with that day's rows. The history is the union of the two tables. A run
starts from the newest current version and applies only later snapshots, so a
run that stopped half way resumes at the first snapshot not yet applied; the
closed batch of a day is written before that day's current version and is
skipped if already committed, so a restart never appends it twice, and the
last good state stays readable throughout.

Before the loop, the snapshots are checked once: conflicting rows for one
patient on one day go to a rejects table, and the accepted, cleansed rows are
written partitioned by snapshot day, so each step reads only its own day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinic_warehouse.operators import history as H
from clinic_warehouse.operators.dimensions import PATIENT_COLUMNS
from clinic_warehouse.operators.facts import Dim
from clinic_warehouse.sources.store import TableStore, new_stamp

HISTORY_TABLE = "DimPatientsHistory"


def _through(tag: str | None) -> dt.date | None:
    if not tag or not tag.startswith("through"):
        return None
    return dt.datetime.strptime(tag[len("through"):], "%Y%m%d").date()


def _rebuilds(store: TableStore) -> TableStore:
    return TableStore(store.spark, f"{store.root}/_rebuilt_histories")


def _in_force(store: TableStore, table: str) -> str:
    """The name under which the history is kept: that of its last rebuild, if any."""
    return _rebuilds(store).published_tables().get(table, table)


def read_history(spark: SparkSession, store: TableStore, table: str = HISTORY_TABLE) -> DataFrame | None:
    """The kept history: the closed versions up to the newest current state, plus that state."""
    table = _in_force(store, table)
    latest = store.latest_version(f"{table}_current")
    if latest is None:
        return None
    done = f"{_through(TableStore.version_tag(latest)):%Y%m%d}"
    out = store.read(latest).select(*PATIENT_COLUMNS)
    closed = [p for p in store.batches(f"{table}_closed") if store.batch_name(p) <= f"through{done}"]
    if closed:
        older = spark.read.schema(H.history_schema()).parquet(*closed).select(*PATIENT_COLUMNS)
        out = older.unionByName(out)
    return out


def load_patient_history(
    spark: SparkSession,
    snapshots: DataFrame,
    store: TableStore,
    table: str = HISTORY_TABLE,
    until: dt.date | None = None,
    collation: str | None = None,
) -> Dim:
    """Bring the history in ``store`` up to date with ``snapshots``.

    ``until`` stops after the last snapshot on or before that day. Texts are
    compared exactly, or by the rules of ``collation``.
    """
    table = _in_force(store, table)
    store.write_version(H.snapshot_rejects(snapshots), f"{table}_rejects")
    latest = store.latest_version(f"{table}_current")
    if latest is None:
        current = spark.createDataFrame([], H.history_schema())
        done, next_key = None, 1
    else:
        current = store.read(latest)
        done = _through(TableStore.version_tag(latest))
        next_key = None
    wanted = F.lit(True)
    if done is not None:
        wanted = wanted & (F.col("SnapshotDate") > F.lit(done))
    if until is not None:
        wanted = wanted & (F.col("SnapshotDate") <= F.lit(until))
    fresh = snapshots.filter(wanted)
    days = sorted(r[0] for r in fresh.select("SnapshotDate").distinct().collect())
    accepted_path = f"{store.table_path(table + '_accepted')}/v{new_stamp()}"
    if days:
        H.accepted_snapshot_rows(fresh).write.partitionBy("SnapshotDate").parquet(accepted_path)
        accepted = spark.read.parquet(accepted_path)
    for day in days:
        if next_key is None:
            next_key = (read_history(spark, store, table).agg(F.max("PatientKey")).first()[0] or 0) + 1
        snap = accepted.filter(F.col("SnapshotDate") == F.lit(day))
        nxt, closed, opened = H.scd2_step(current, snap, day, next_key, collation)
        store.append(closed, f"{table}_closed", batch=f"through{day:%Y%m%d}")
        path, _ = store.write_version(nxt, f"{table}_current", tag=f"through{day:%Y%m%d}")
        current = store.read(path)
        next_key += opened
    history = read_history(spark, store, table)
    if history is None:
        history = spark.createDataFrame([], H.history_schema())
    return Dim(history, None)


def rebuild_patient_history(
    spark: SparkSession, snapshots: DataFrame, store: TableStore, table: str = HISTORY_TABLE
) -> DataFrame:
    """Replace the kept history by one computed anew from ``snapshots``; return that.

    What the kept history had missing, surplus or different goes to
    ``<table>_differences``. The rebuilt one is written under a name of its own
    and put in force last; until then the kept one is read, and later snapshots
    are applied to whichever is in force.
    """
    path, _ = store.write_version(H.rebuilt_history(snapshots), f"{table}_all")
    rebuilt = store.read(path)
    kept = read_history(spark, store, table)
    if kept is None:
        kept = spark.createDataFrame([], H.history_schema())
    store.write_version(H.history_differences(kept, rebuilt), f"{table}_differences")
    last = snapshots.agg(F.max("SnapshotDate")).first()[0]
    if last is not None:
        name, tag = f"{table}_{new_stamp()}", f"through{last:%Y%m%d}"
        store.append(rebuilt.filter("IsCurrent = 0"), f"{name}_closed", batch=tag)
        store.write_version(rebuilt.filter("IsCurrent = 1"), f"{name}_current", tag=tag)
        published = _rebuilds(store)
        published.publish(published.published_tables() | {table: name})
    return rebuilt


def snapshot_rejects_table(store: TableStore, table: str = HISTORY_TABLE) -> DataFrame | None:
    return store.read_latest(f"{table}_rejects")
