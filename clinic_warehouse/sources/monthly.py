"""A table kept by month, so that a change to some months leaves the others alone.

Each month lies in a folder of its own. A write makes new folders for the
months it replaces and then publishes the list of all months' folders. Readers
take the newest list, so a write that was stopped changes nothing for them.
Marks, such as the last input that the table holds, are published in the same
list, so they always fit the rows.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinic_warehouse.sources.store import TableStore


def month_of(date: str) -> Column:
    """``year * 100 + month`` of a date."""
    return (F.year(date) * 100 + F.month(date)).cast("int")


class MonthlyTable:
    """The table of ``store`` with the columns ``schema``, which has ``month`` as an int."""

    def __init__(self, store: TableStore, schema: str):
        self.store = store
        self.schema = schema

    def exists(self) -> bool:
        return bool(self.store.published_loads())

    def _published(self) -> tuple[dict[int, str], dict[str, str]]:
        entries = self.store.published_tables()
        months = {int(name): path for name, path in entries.items() if name.isdigit()}
        return months, {name: value for name, value in entries.items() if not name.isdigit()}

    def marks(self) -> dict[str, str]:
        return self._published()[1]

    def months(self) -> list[int]:
        """The months ever written, emptied ones included."""
        return sorted(self._published()[0])

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """The whole table, or only the folders of ``months``."""
        paths = [path for month, path in self._published()[0].items() if path and (months is None or month in months)]
        spark = self.store.spark
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, months: Collection[int] | None = None, **marks: str) -> None:
        """Replace ``months`` (all, if not given) by ``rows``; a month without rows is emptied."""
        published, kept_marks = self._published()
        replaced = published if months is None else months
        entries = {str(month): path for month, path in published.items()} | {str(month): "" for month in replaced}
        written = self.store.write_parts(rows, "months", F.col("month"))
        self.store.publish(entries | written | kept_marks | marks)
