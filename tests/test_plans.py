"""Plan checks over every named query: no Python UDF, no Cartesian product or
nested-loop join, and no window without a partition key. Checked are the plans
of the returned rows and of every table and checkpoint written on the way."""

import inspect
import re

import pytest

from clinic_warehouse.plans import ingest, queries
from clinic_warehouse.sources.store import TableStore


def takes_only_a_folder(fn) -> bool:
    """Whether ``fn`` can be called with a session and a folder alone."""
    parameters = inspect.signature(fn).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


NAMES = sorted(
    name
    for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__ and not name.startswith("_") and takes_only_a_folder(fn)
)

FORBIDDEN = (
    "BatchEvalPython",
    "ArrowEvalPython",
    "FlatMapGroupsInPandas",
    "MapInPandas",
    "PythonUDF",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def written_plans(spark, monkeypatch) -> list[str]:
    """Collects the plan of every table and checkpoint that is written during a test."""
    plans = []
    frame = type(spark.range(1))
    write, checkpoint = TableStore._write, frame.checkpoint

    def recorded_write(df, *args, **kwargs):
        plans.append(physical_plan(df))
        return write(df, *args, **kwargs)

    def recorded_checkpoint(df, *args, **kwargs):
        plans.append(physical_plan(df))
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(TableStore, "_write", staticmethod(recorded_write))
    monkeypatch.setattr(frame, "checkpoint", recorded_checkpoint)
    return plans


def windows_over_one_partition(plan: str) -> list[str]:
    """Window operators whose input is gathered into a single partition."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if re.search(r"\bWindow \[", line):
            below = lines[i + 1 : i + 4]
            if any("Exchange SinglePartition" in b for b in below):
                found.append(line.strip()[:120])
    return found


def test_the_window_check_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert windows_over_one_partition(physical_plan(df))


def test_written_tables_are_checked(spark, data_root, written_plans):
    queries.fact_visits(spark, str(data_root / "sf0.001"))
    assert any("Join" in plan for plan in written_plans)


def test_a_load_reads_the_landed_lines_once(spark, data_root, written_plans, scratch):
    lines = spark.read.parquet(str(data_root / "sf0.001" / "visit_lines.parquet"))
    ingest.classify_landing(spark, lines, TableStore(spark, scratch))
    scans = [line for plan in written_plans for line in plan.splitlines() if "visit_lines.parquet" in line]
    assert sum("line:string" in scan for scan in scans) == 1
    assert any(re.search(r"Exchange hashpartitioning\(file_name\S* landed_at\S* line_no", plan) for plan in written_plans)


def test_every_query_is_checked():
    assert len(NAMES) >= 60


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_slow_or_unbounded_operators(spark, data_root, written_plans, name):
    df = getattr(queries, name)(spark, str(data_root / "sf0.001"))
    for plan in [*written_plans, physical_plan(df)]:
        for node in FORBIDDEN:
            assert node not in plan, f"{name}: {node}"
        assert not windows_over_one_partition(plan), f"{name}: window without partition key"
