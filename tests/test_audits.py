"""Audits, merges and selections on small tables with planted cases."""

import datetime as dt

from pyspark.sql import functions as F

from clinic_warehouse.operators import audits, facts, history, landing
from clinic_warehouse.schemas import OPERATIONAL


def test_orphans_of_all_columns_are_found_in_one_scan(spark):
    child = spark.createDataFrame([(1, 20, 5), (1, 30, None), (9, None, 5), (9, 40, 5), (8, 20, 5)], "a int, b long, c int")
    parents = {
        "a": spark.createDataFrame([(1,), (1,), (None,)], "k int"),
        "b": spark.createDataFrame([(2,), (3,)], "k int").selectExpr("k * 10"),
        "c": spark.createDataFrame([], "k long"),
    }
    found = audits.reference_violations(child, parents)
    assert {tuple(r) for r in found.collect()} == {("a", 0, 3, 2), ("b", 1, 1, 1), ("c", 1, 4, 1)}
    assert str(found._jdf.queryExecution().optimizedPlan()).count("LogicalRDD [a#") == 1
    assert {tuple(r) for r in audits.reference_violations(child.limit(0), parents).collect()} == {(c, 0, 0, 0) for c in "abc"}


def test_values_outside_their_set_are_counted(spark):
    patients = spark.createDataFrame([(0,), (1,), (2,), (2,), (None,)], "IsCurrent int")
    found = audits.audit_checks({"DimPatients": patients}).collect()
    assert [(r.table_name, r.column_name, r.violations) for r in found] == [("DimPatients", "IsCurrent", 2)]


def test_merge_keeps_old_visits_and_adds_those_not_held(spark):
    day = dt.datetime(2019, 11, 2, 9, 30)
    held = [(4, day, 100, 1, 1, 1, 5), (9, day, 100, 1, 1, 1, 5), (7, day, 100, 2, None, 1, 5), (8, None, 100, 2, 1, 1, 5)]
    sent = [(day, 100, 1, 1, 1, 5), (day, 100, 2, 1, 1, 5), (day, 100, 2, 1, 1, 5), (day, 100, 1, 1, 1, 6)]
    values = "Date timestamp_ntz, Clinic long, Patient long, Doctor long, Procedure long, Charge int"
    source = spark.createDataFrame([("f", i, *v) for i, v in enumerate(sent)], f"file_name string, line_no int, {values}")
    merged, inserted = landing.merge_visits(spark.createDataFrame(held, f"ID long, {values}"), source)
    rows = sorted(map(tuple, merged.collect()))
    assert rows == sorted([*held, (10, *sent[1]), (11, *sent[2]), (12, *sent[3])]) and inserted.count() == 3


def test_lowest_keys_among_many(spark):
    fact = spark.range(60_000).selectExpr("(id * 7919) % 20011 AS VisitKey", "id AS PatientKey").repartition(6).cache()
    ranked = sorted(map(tuple, fact.collect()))
    for n in (1, 17, 30_000, 59_999):
        assert sorted(map(tuple, facts.top_visits(fact, n).collect())) == ranked[:n]
    same = fact.withColumn("VisitKey", F.lit(3).cast("long"))
    assert sorted(r.PatientKey for r in facts.top_visits(same, 5).collect()) == [0, 1, 2, 3, 4]


def test_a_change_of_case_alone_opens_no_version_when_asked(spark):
    """Made-up patients: one city changes in case and trailing spaces, the other in a letter."""
    rows = [(day, i, "A", "B", city, "WA", 1) for day, cities in ((1, ["Oslo", "Rome"]), (2, ["OSLO  ", "Roma"])) for i, city in enumerate(cities)]
    extracts = [(dt.date(2020, 1, day), *rest) for day, *rest in rows]
    accepted = history.accepted_snapshot_rows(spark.createDataFrame(extracts, OPERATIONAL["patient_snapshots"]))
    for collation, opened in ((None, 2), (history.IGNORE_CASE_AND_SPACES, 1)):
        current = spark.createDataFrame([], history.history_schema())
        for day in (1, 2):
            date = dt.date(2020, 1, day)
            current, _, n = history.scd2_step(current, accepted.filter(F.col("SnapshotDate") == F.lit(date)), date, 1, collation)
        assert n == opened
