"""Column expressions and dense key assignment on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from clinic_warehouse import session
from clinic_warehouse.functions import full_name, hours_worked, text_attribute
from clinic_warehouse.operators import dimensions
from clinic_warehouse.operators.keys import assign_keys
from clinic_warehouse.session import FIRST_PARTITIONS, TASK_INPUT, configure
from clinic_warehouse.sources.operational import read_table


def test_hours_count_hour_boundaries(spark):
    rows = [(8 * 3600 + 59 * 60, 9 * 3600 + 60), (22 * 3600, 6 * 3600), (9 * 3600, 17 * 3600), (None, 3600)]
    df = spark.createDataFrame(rows, "s int, e int").select(
        hours_worked("s", "e").alias("h"), hours_worked("s", "e", overnight=True).alias("o")
    )
    assert [tuple(r) for r in df.collect()] == [(1, 1), (16, 8), (8, 8), (None, None)]


def test_shift_repairs_are_independent(spark):
    shifts = spark.createDataFrame(
        [(1, 9 * 3600, 5 * 3600), (2, 1 * 3600, 21 * 3600), (3, 21 * 3600, 5 * 3600), (4, None, None)],
        "ShiftID long, ShiftStart int, ShiftEnd int",
    )
    out = dimensions.shift_rows(shifts).select(
        "ShiftID", "ShiftStart", "ShiftEnd", hours_worked("ShiftStart", "ShiftEnd").alias("h")
    ).orderBy("ShiftID")
    assert [tuple(r) for r in out.collect()] == [
        (1, 9 * 3600, 17 * 3600, 8),
        (2, 13 * 3600, 21 * 3600, 8),
        (3, 21 * 3600, 17 * 3600, 4),
        (4, None, None, None),
    ]


def test_names_and_text_defaults(spark):
    df = spark.createDataFrame(
        [("Ada", "Lin", "x" * 150), ("Ada", None, None), ("", "", "")], "f string, l string, t string"
    ).select(full_name("f", "l").alias("n"), text_attribute("t").alias("t"))
    assert [tuple(r) for r in df.collect()] == [("AdaLin", "x" * 100), ("Missing Data", "Missing Data"), ("", "")]


def test_calendar_bounds_and_labels(spark):
    cal = dimensions.dim_dates(spark)
    assert cal.count() == 7671
    first = cal.orderBy("DateKey").first()
    assert tuple(first) == (
        20000101, dt.datetime(2000, 1, 1), "2000 - January - 1", 1, "January - 2000", 2000, "2000"
    )


def test_keys_do_not_depend_on_partitioning(spark):
    rows = spark.range(0, 2000).select((F.col("id") * 7919 % 2003).alias("k"), F.col("id").alias("v"))
    one = assign_keys(rows.coalesce(1), ["k"], "key", partitions=1)
    many = assign_keys(rows.repartition(7), ["k"], "key", partitions=7)
    a = sorted((r.k, r.key) for r in one.collect())
    b = sorted((r.k, r.key) for r in many.collect())
    assert a == b
    assert sorted(x[1] for x in a) == list(range(1, 2001))
    assert [x[0] for x in sorted(a, key=lambda x: x[1])] == sorted(x[0] for x in a)


def test_keys_start_after_offset(spark):
    rows = spark.createDataFrame([(3,), (1,), (2,)], "k long")
    out = assign_keys(rows, ["k"], "key", start=11, partitions=3)
    assert sorted((r.k, r.key) for r in out.collect()) == [(1, 11), (2, 12), (3, 13)]


def test_keys_of_a_small_table_use_few_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        out = assign_keys(spark.range(100).toDF("k"), ["k"], "key")
        assert out.rdd.getNumPartitions() <= 2
        assert all(r.key == r.k + 1 for r in out.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_configure_bounds_what_a_task_reads(spark):
    own = spark.newSession()
    for setting in TASK_INPUT:
        own.conf.unset(setting)
    configure(own)
    assert {setting: own.conf.get(setting) for setting in TASK_INPUT} == TASK_INPUT
    own.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    assert configure(own).conf.get("spark.sql.files.maxPartitionBytes") == "1m"


def test_shuffles_of_larger_tables_start_from_more_partitions(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "SHUFFLED_BYTES", 100)
    spark.range(10_000).toDF("ClinicID").write.parquet(f"{scratch}/clinics.parquet")
    own = spark.newSession()
    assert read_table(own, scratch, "clinics").count() == 10_000
    assert int(own.conf.get(FIRST_PARTITIONS)) > 100
    own.conf.set(FIRST_PARTITIONS, "1000000")
    read_table(own, scratch, "clinics")
    assert own.conf.get(FIRST_PARTITIONS) == "1000000"
