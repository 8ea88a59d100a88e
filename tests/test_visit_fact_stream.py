"""Visits enter the growing fact once, in whatever order they and their patients arrive."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinic_warehouse.operators.landing import SITE_LAYOUTS
from clinic_warehouse.plans import queries
from clinic_warehouse.schemas import OPERATIONAL
from clinic_warehouse.sources.store import TableStore
from clinic_warehouse.streaming.visit_fact_stream import VisitFactStream

FILE = "gw/Alder/2019110{}Visits.csv"
DAY = {n: dt.datetime(2019, 11, n) for n in range(1, 9)}


def arrivals(spark, lines=(), patients=()):
    """One micro-batch of made-up landed lines (file day, landing day, patients) and extracts (day, IDs)."""
    rows = [
        (FILE.format(day), number, line, DAY[landed])
        for day, landed, seen in lines
        for number, line in enumerate([SITE_LAYOUTS["Alder"], *[f"9:30,{p},1,1,100" for p in seen]], 1)
    ]
    extracts = [(DAY[day].date(), p, "A", "B", "C", "WA", 1) for day, seen in patients for p in seen]
    lines = spark.createDataFrame(rows, OPERATIONAL["visit_lines"])
    extracts = spark.createDataFrame(extracts, OPERATIONAL["patient_snapshots"])
    return lines.select(F.struct("*").alias("line")).unionByName(
        extracts.select(F.struct("*").alias("patient")), allowMissingColumns=True
    )


VISITS = [(2, 3, [11, 12, 13]), (3, 4, [11, 12])]
PATIENTS = [(1, [11]), (5, [11, 12, 12])]


@pytest.mark.parametrize(
    "batches",
    [
        [(VISITS, PATIENTS)],
        [((), PATIENTS), (VISITS, ())],
        [(VISITS[:1], ()), ((), PATIENTS[:1]), (VISITS[1:], ()), ((), PATIENTS[1:])],
    ],
)
def test_each_visit_enters_once(spark, data_root, scratch, batches):
    build = queries.warehouse_build(spark, str(data_root / "sf0.001"), "fact_stream_test")
    job = VisitFactStream(build, TableStore(spark, scratch))
    for epoch, (lines, patients) in enumerate(batches):
        job.process(arrivals(spark, lines, patients), epoch)
        # Started again after a stop, the last micro-batch changes nothing.
        job = VisitFactStream(build, TableStore(spark, scratch))
        job.process(arrivals(spark, lines, patients), epoch)
    entered = sorted((r.DateKey % 100, r.PatientID, r.entered_at.day) for r in job.fact().collect())
    assert entered == [(2, 11, 3), (2, 12, 5), (3, 11, 4), (3, 12, 5)]
    assert [(r.line_no, r.PatientID) for r in job.waiting().collect()] == [(4, 13)]
