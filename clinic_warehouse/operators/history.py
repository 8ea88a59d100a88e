"""Type-2 patient history from full daily snapshots of the patient table.

A snapshot is a full extract, so a patient missing from it has been deleted.
Applying a snapshot taken on day ``d`` to the history:

- a patient present whose current version differs (exact comparison; case and
  trailing spaces count) gets that version closed and a new one opened;
- a patient present with no current version (new, or back after a deletion)
  gets a new version;
- a current patient missing from the snapshot gets its version closed;
- a patient with conflicting rows in the snapshot is skipped: its versions
  neither change nor close.

Closing sets EndDate = d and IsCurrent = 0 on the current version only; closed
versions are never rewritten. Opening sets StartDate = d, EndDate NULL and
IsCurrent = 1. Validity is ``[StartDate, EndDate)`` in whole days.

The apply is one full outer join of the current versions with the snapshot,
classified with null-safe comparisons; closed versions pass through.
Snapshots are applied in ascending date order, so new versions always start
after every existing one and their keys continue the numbering by
(StartDate, PatientID).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinic_warehouse.operators.dimensions import (
    PATIENT_COLUMNS,
    PATIENT_TRACKED,
    patient_attributes,
)
from clinic_warehouse.operators.keys import assign_keys, assign_keys_counted
from clinic_warehouse.session import ensure_checkpoint_dir
from clinic_warehouse.schemas import CONTRACTS

# Texts that differ only in case and trailing spaces are equal, as on many database servers.
IGNORE_CASE_AND_SPACES = "UTF8_LCASE_RTRIM"
SNAPSHOT_COLUMNS = ["SnapshotDate", "ID", "FName", "LName", "City", "State", "ZipCode"]


def history_schema():
    return CONTRACTS["DimPatients"].schema


def snapshot_variants(snapshots: DataFrame) -> DataFrame:
    """Per snapshot day and patient ID: rows and distinct rows (NULL equals NULL).

    Exact repeats collapse in the first, map-side-combined aggregate, so a row
    repeated many times costs one row after it.
    """
    distinct_rows = snapshots.groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy("SnapshotDate", "ID").agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("variants")
    )


def snapshot_rejects(snapshots: DataFrame) -> DataFrame:
    """Patient IDs with conflicting rows in one snapshot; the history skips them that day."""
    return snapshot_variants(snapshots).filter(F.col("variants") > 1).select(
        "SnapshotDate", "ID", "rows", "variants"
    )


def accepted_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """One cleansed row per snapshot day and patient without conflicts, plus skip markers.

    ``_skip`` is true for a patient whose rows conflict that day; its tracked
    values are NULL. Rows conflict if the lowest and the highest differ, so one
    shuffle finds conflicts, repeats and the row to keep.
    """
    values = F.struct(*SNAPSHOT_COLUMNS[2:])
    patients = (
        snapshots.filter("SnapshotDate IS NOT NULL AND ID IS NOT NULL")
        .groupBy("SnapshotDate", "ID")
        .agg(F.min(values).alias("lowest"), F.max(values).alias("highest"))
        .select("SnapshotDate", "ID", "lowest.*", (F.col("lowest") != F.col("highest")).alias("_skip"))
    )
    cleansed = patient_attributes(patients, keep=("SnapshotDate", "_skip"))
    return cleansed.withColumns({c: F.when(~F.col("_skip"), F.col(c)) for c in PATIENT_TRACKED})


def _same(a: str, b: str, collation: str | None = None):
    """Whether the tracked values are equal; texts by the rules of ``collation``, if given."""
    texts = {f.name for f in history_schema() if f.dataType.typeName() == "string"} if collation else set()

    def value(side: str, c: str):
        return F.collate(F.col(f"{side}.{c}"), collation) if c in texts else F.col(f"{side}.{c}")

    return reduce(lambda x, y: x & y, [value(a, c).eqNullSafe(value(b, c)) for c in PATIENT_TRACKED])


def scd2_step(
    current: DataFrame,
    snapshot: DataFrame,
    as_of: dt.date,
    next_key: int,
    collation: str | None = None,
) -> tuple[DataFrame, DataFrame, int]:
    """Apply one day's snapshot to the current versions only.

    Returns (the next current versions, the versions closed by this snapshot,
    the number of versions opened). Closed versions never change again, so a
    history store can append them and rewrite only the current versions.
    ``snapshot`` holds PatientID, the tracked values and ``_skip``, one row per
    patient (as made by ``accepted_snapshot_rows`` for that day). Texts are
    compared exactly, or by ``collation``: under ``IGNORE_CASE_AND_SPACES``, a
    change of case or trailing spaces alone opens no version.
    """
    d = F.lit(as_of).cast("date")
    src = snapshot.select("PatientID", *PATIENT_TRACKED, "_skip")
    j = current.alias("c").join(src.alias("s"), F.col("c.PatientID") == F.col("s.PatientID"), "full_outer")
    has_c = F.col("c.PatientKey").isNotNull()
    has_s = F.col("s._skip").isNotNull()
    skip = F.coalesce(F.col("s._skip"), F.lit(False))
    same = _same("c", "s", collation)
    close = has_c & (~has_s | (~skip & ~same))
    opens = has_s & ~skip & (~has_c | ~same)
    kept_cols = [F.col(f"c.{c}").alias(c) for c in PATIENT_COLUMNS]
    # Written once: the three parts below are read by jobs of their own.
    ensure_checkpoint_dir(current.sparkSession)
    changes = j.select(
        F.struct("c.*").alias("c"),
        F.struct("s.*").alias("s"),
        close.alias("close"),
        opens.alias("opens"),
        (has_c & ~close).alias("keep"),
    ).checkpoint()

    kept = changes.filter("keep").select(*kept_cols)
    closed = changes.filter("close").select(
        *[F.col(f"c.{c}").alias(c) for c in ["PatientKey", "PatientID", *PATIENT_TRACKED, "StartDate"]],
        d.alias("EndDate"),
        F.lit(0).cast("int").alias("IsCurrent"),
    )
    opened = changes.filter("opens").select(
        F.col("s.PatientID").alias("PatientID"),
        *[F.col(f"s.{c}").alias(c) for c in PATIENT_TRACKED],
        d.alias("StartDate"),
        F.lit(None).cast("date").alias("EndDate"),
        F.lit(1).cast("int").alias("IsCurrent"),
    )
    keyed, n_opened = assign_keys_counted(opened, ["PatientID"], "PatientKey", start=next_key)
    next_current = kept.unionByName(keyed.select(*PATIENT_COLUMNS))
    return next_current, closed.select(*PATIENT_COLUMNS), n_opened


def scd2_apply(
    history: DataFrame,
    snapshot: DataFrame,
    as_of: dt.date,
    next_key: int,
) -> DataFrame:
    """The next state of the whole history after applying one day's snapshot.

    Versions closed earlier pass through untouched; only current versions
    take part in the join with the snapshot.
    """
    is_current = F.col("IsCurrent").eqNullSafe(F.lit(1))
    nxt, closed, _ = scd2_step(history.filter(is_current), snapshot, as_of, next_key)
    return history.filter(~is_current).select(*PATIENT_COLUMNS).unionByName(closed).unionByName(nxt)


# The same apply as three steps over set differences -------------------------
# Expire the changed, insert the added and changed, expire the deleted. Each
# step reads the history the previous step left. The one-join apply above is
# what the loads use; these steps state the same rules one at a time.
TRACKED_ROW = ["PatientID", *PATIENT_TRACKED]


def added_or_changed(source: DataFrame, current: DataFrame) -> DataFrame:
    """Source rows equal to no current row (distinct; NULL equals NULL)."""
    return source.select(*TRACKED_ROW).subtract(current.select(*TRACKED_ROW))


def removed_or_changed(current: DataFrame, source: DataFrame) -> DataFrame:
    """Current rows equal to no source row (distinct; NULL equals NULL)."""
    return current.select(*TRACKED_ROW).subtract(source.select(*TRACKED_ROW))


def rows_with_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` value appears in ``keys``."""
    return df.join(keys.select(on).distinct(), on, "left_semi")


def _close_current(history: DataFrame, ids: DataFrame, as_of: dt.date) -> DataFrame:
    d = F.lit(as_of).cast("date")
    marked = history.join(ids.select("PatientID").distinct().withColumn("_close", F.lit(True)), "PatientID", "left")
    close = F.coalesce(F.col("_close"), F.lit(False)) & F.col("IsCurrent").eqNullSafe(F.lit(1))
    return marked.select(
        *[c for c in PATIENT_COLUMNS if c not in ("EndDate", "IsCurrent")],
        F.when(close, d).otherwise(F.col("EndDate")).alias("EndDate"),
        F.when(close, F.lit(0)).otherwise(F.col("IsCurrent")).cast("int").alias("IsCurrent"),
    ).select(*PATIENT_COLUMNS)


def _accepted(snapshot: DataFrame) -> DataFrame:
    return snapshot.filter(~F.col("_skip"))


def scd2_expire_changed(history: DataFrame, snapshot: DataFrame, as_of: dt.date) -> DataFrame:
    """Step 1: close the current version of every patient whose values changed."""
    current = history.filter(F.col("IsCurrent") == 1)
    changed = rows_with_keys(added_or_changed(_accepted(snapshot), current), current, "PatientID")
    return _close_current(history, changed, as_of)


def scd2_insert_versions(history: DataFrame, snapshot: DataFrame, as_of: dt.date, next_key: int) -> DataFrame:
    """Step 2: open a version for every new, changed or returning patient."""
    current = history.filter(F.col("IsCurrent") == 1)
    opened = added_or_changed(_accepted(snapshot), current).select(
        *TRACKED_ROW,
        F.lit(as_of).cast("date").alias("StartDate"),
        F.lit(None).cast("date").alias("EndDate"),
        F.lit(1).cast("int").alias("IsCurrent"),
    )
    keyed, _ = assign_keys_counted(opened, ["PatientID"], "PatientKey", start=next_key)
    return history.select(*PATIENT_COLUMNS).unionByName(keyed.select(*PATIENT_COLUMNS))


def scd2_expire_deleted(history: DataFrame, snapshot: DataFrame, as_of: dt.date) -> DataFrame:
    """Step 3: close the current version of every patient gone from the snapshot.

    After steps 1 and 2 the only current rows unlike the snapshot belong to
    patients missing from it; patients skipped for conflicting rows stay.
    """
    current = history.filter(F.col("IsCurrent") == 1)
    gone = removed_or_changed(current, _accepted(snapshot)).join(
        snapshot.select("PatientID"), "PatientID", "left_anti"
    )
    return _close_current(history, gone, as_of)


def scd2_apply_in_steps(history: DataFrame, snapshot: DataFrame, as_of: dt.date, next_key: int) -> DataFrame:
    """The three steps in turn; equal to ``scd2_apply``."""
    expired = scd2_expire_changed(history, snapshot, as_of)
    inserted = scd2_insert_versions(expired, snapshot, as_of, next_key)
    return scd2_expire_deleted(inserted, snapshot, as_of)


def snapshot_changes(history: DataFrame) -> DataFrame:
    """Per snapshot day and patient: 'added', 'changed' or 'deleted'.

    Read off the history itself: a version starting on a day is an opening, a
    version ending on it a closing; both on one day is a change.
    """
    opens = history.select("PatientID", F.col("StartDate").alias("SnapshotDate"), F.lit(1).alias("o"), F.lit(0).alias("c"))
    closes = history.filter(F.col("EndDate").isNotNull()).select(
        "PatientID", F.col("EndDate").alias("SnapshotDate"), F.lit(0).alias("o"), F.lit(1).alias("c")
    )
    events = opens.unionByName(closes).groupBy("SnapshotDate", "PatientID").agg(
        F.max("o").alias("o"), F.max("c").alias("c")
    )
    change = (
        F.when((F.col("o") == 1) & (F.col("c") == 1), "changed")
        .when(F.col("o") == 1, "added")
        .otherwise("deleted")
    )
    return events.select("SnapshotDate", F.col("PatientID").cast("long"), change.alias("change"))


def versions_as_of(history: DataFrame, as_of: dt.date) -> DataFrame:
    """The version of each patient valid on ``as_of``."""
    d = F.lit(as_of).cast("date")
    valid = (F.col("StartDate") <= d) & (F.col("EndDate").isNull() | (F.col("EndDate") > d))
    return history.filter(valid).select(
        "PatientKey", "PatientID", *PATIENT_TRACKED, "StartDate"
    )


def current_versions(history: DataFrame) -> DataFrame:
    return history.filter(F.col("IsCurrent") == 1).select(
        "PatientKey", "PatientID", *PATIENT_TRACKED, "StartDate"
    )


def patient_moves(history: DataFrame) -> DataFrame:
    """City changes between consecutive versions of each patient, gaps included."""
    w = Window.partitionBy("PatientID").orderBy("StartDate", "PatientKey")
    with_prev = history.select(
        "PatientID",
        "StartDate",
        "PatientCity",
        F.lag("PatientCity").over(w).alias("from_city"),
        F.row_number().over(w).alias("_n"),
    )
    return with_prev.filter(
        (F.col("_n") > 1) & ~F.col("from_city").eqNullSafe(F.col("PatientCity"))
    ).select(
        "PatientID",
        F.col("StartDate").alias("moved_on"),
        "from_city",
        F.col("PatientCity").alias("to_city"),
    )


def rebuilt_history(snapshots: DataFrame) -> DataFrame:
    """The whole history from all snapshots at once, as applying them day by day gives it.

    Days on which a patient's rows conflict are left out for that patient. The
    days that hold rows are numbered, so an absence shows as a gap. A version
    ends with the next one or with the first day of the gap, whichever is first.
    """
    days = [row[0] for row in snapshots.select("SnapshotDate").distinct().orderBy("SnapshotDate").collect()]
    calendar = snapshots.sparkSession.createDataFrame(
        list(zip(days, range(len(days)), [*days[1:], None])), "SnapshotDate date, _day int, _following date"
    )
    own = Window.partitionBy("PatientID").orderBy("SnapshotDate")
    span = Window.partitionBy("PatientID", "_span")
    placed = (
        accepted_snapshot_rows(snapshots)
        .join(F.broadcast(calendar), "SnapshotDate")
        .withColumn("_span", F.col("_day") - F.row_number().over(own))
        .withColumn("_gap", F.max_by("_following", "_day").over(span))
    )
    values = F.struct("_span", *PATIENT_TRACKED)
    opened = (
        placed.filter(~F.col("_skip"))
        .withColumn("_same", values.eqNullSafe(F.lag(values).over(own)))
        .filter(~F.col("_same"))
        .withColumn("_next", F.lead(F.struct("_span", "SnapshotDate")).over(own))
    )
    end = F.when(F.col("_next._span") == F.col("_span"), F.col("_next.SnapshotDate")).otherwise(F.col("_gap"))
    versions = opened.select(
        F.col("PatientID").cast("long"),
        *PATIENT_TRACKED,
        F.col("SnapshotDate").alias("StartDate"),
        end.alias("EndDate"),
        end.isNull().cast("int").alias("IsCurrent"),
    )
    return assign_keys(versions, ["StartDate", "PatientID"], "PatientKey").select(*history_schema().names)


def history_differences(kept: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Versions ``missing`` or ``surplus`` in the kept history, or ``different`` from the rebuilt ones."""
    key = ["PatientID", "StartDate"]
    values = F.struct("PatientKey", *PATIENT_TRACKED, "EndDate", "IsCurrent")
    both = kept.select(*key, values.alias("kept")).join(rebuilt.select(*key, values.alias("rebuilt")), key, "full")
    problem = (
        F.when(F.col("kept").isNull(), "missing")
        .when(F.col("rebuilt").isNull(), "surplus")
        .when(F.col("kept") != F.col("rebuilt"), "different")
    )
    return both.withColumn("problem", problem).filter("problem is not null")
