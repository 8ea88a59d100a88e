"""The visits table kept in line with the clinics' files, by month.

The operational table stays as it is. The months in which a sync changes
anything are written anew and stand in for the table's own rows from then on.
Each sync's log of changes, with old and new values, is published together with
the months, so readers see a sync whole or not at all, log included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_warehouse.operators.visit_sync import count_copies, covered_visits, sync_summary, visit_changes
from clinic_warehouse.schemas import VISIT_VALUES
from clinic_warehouse.sources.monthly import MonthlyTable, month_of
from clinic_warehouse.sources.store import TableStore

_VALUES = "Date timestamp_ntz, Clinic bigint, Patient bigint, Doctor bigint, Procedure bigint, Charge decimal(19,4)"
CHANGES = "visit_changes"


class SyncedVisits:
    """The visits table ``base`` with the changes of all syncs in ``store``."""

    def __init__(self, base: DataFrame, store: TableStore):
        self.base = base.select("ID", *VISIT_VALUES)
        self.months = MonthlyTable(store, f"ID bigint, {_VALUES}, month int")
        self.store = store

    def read(self) -> DataFrame:
        """The whole visits table as of the last sync."""
        replaced = self.months.months()
        if not replaced:
            return self.base
        own = F.coalesce(~month_of("Date").isin(replaced), F.lit(True))
        return self.base.filter(own).unionByName(self.months.read().drop("month"))

    def changes(self, after: str = "") -> dict[str, DataFrame]:
        """The published logs of changes behind ``after``, oldest first, by name."""
        # One mark for each log, since a stopped sync may have left one that no months go with.
        logs = sorted(path for name, path in self.months.marks().items() if name.startswith(CHANGES))
        return {path: self.store.read(path) for path in logs if path > after}

    def sync(self, sent: DataFrame) -> DataFrame:
        """Make each clinic's day that ``sent`` covers hold exactly the visits sent; return a row for each.

        A second sync finds nothing to change. Visits of other days are not touched.
        """
        visits = self.read()
        held = covered_visits(sent, visits)
        copies = count_copies(sent, held).checkpoint()
        top = visits.agg(F.max("ID")).first()[0] or 0
        path, n = self.store.append(visit_changes(copies, held, top), CHANGES)
        changes = self.store.read(path)
        if n:
            visit = F.coalesce("new", "old")
            months = [row[0] for row in changes.select((F.year(visit["Date"]) * 100 + F.month(visit["Date"]))).distinct().collect()]
            gone = changes.filter("old IS NOT NULL").select("ID")
            kept = visits.filter(month_of("Date").isin(months)).join(gone, "ID", "left_anti")
            rows = kept.unionByName(changes.filter("new IS NOT NULL").select("ID", "new.*"))
            self.months.replace(rows.withColumn("month", month_of("Date")), months, **{f"{CHANGES} {len(self.changes())}": path})
        return sync_summary(copies, changes)
