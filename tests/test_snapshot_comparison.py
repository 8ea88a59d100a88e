"""What changed between two snapshots."""

import pytest
from pyspark.sql import functions as F

from clinic_warehouse.sources import snapshots

SCHEMA = "ID long, Name string, Charge int"


def test_changes_are_listed_and_swap_with_the_snapshots(spark, scratch, monkeypatch):
    monkeypatch.setattr(snapshots, "RANGE_BITS", 4)
    old = {i: (i, f"n{i}" if i % 5 else None, i) for i in range(-40, 400)}
    new = {i: row for i, row in old.items() if i not in (7, 399)} | {500: (500, None, None)}
    new |= {9: (9, "N9", 9), 10: (10, None, None), 200: (200, "x ", 1), -3: (-3, "n-3", None)}
    want = {(7, "removed", ()), (399, "removed", ()), (500, "added", ()), (9, "changed", ("Name",)), (10, "changed", ("Charge",)),
            (200, "changed", ("Name", "Charge")), (-3, "changed", ("Charge",))}
    folders = []
    for rows, parts in ((old, 3), (new, 5)):
        tables = {"visits": spark.createDataFrame(list(rows.values()), SCHEMA).repartition(parts),
                  "shifts": spark.range(30).repartition(parts)}
        folders.append(snapshots.snapshot_tables(spark, tables, scratch)[0])
    got = {tuple(r)[1:3] + (tuple(r.changed_columns),) for r in snapshots.compare_snapshots(spark, *folders).collect()}
    assert got == want
    other = {"removed": "added", "added": "removed", "changed": "changed"}
    back = snapshots.compare_snapshots(spark, *folders[::-1]).collect()
    assert {(r.id, other[r.change], tuple(r.changed_columns)) for r in back} == want
    assert snapshots.compare_snapshots(spark, folders[0], folders[0]).count() == 0

    spark.range(1).write.mode("append").parquet(f"{folders[1]}/shifts")
    with pytest.raises(ValueError, match="manifest"):
        snapshots.compare_snapshots(spark, *folders)


def test_fingerprints_add_hashes_exactly_and_not_as_decimals(spark):
    ends = [-(1 << 63), (1 << 63) - 1, -1, 0, 1, 1 << 22, -(1 << 44), *[(1 << 63) - 5] * 9]
    numbers = spark.createDataFrame([(n,) for n in ends], "n long")
    total = numbers.agg(snapshots._exact_sum(F.col("n")).alias("total"))
    assert int(total.first()["total"]) == sum(ends)
    assert int(numbers.filter("n = 7").agg(snapshots._exact_sum(F.col("n"))).first()[0]) == 0
    assert "cast(n" not in total._jdf.queryExecution().optimizedPlan().toString()
