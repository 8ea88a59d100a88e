"""Landing-zone load against a plain-Python model of the file rules."""

import datetime as dt
import re
import time
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clinic_warehouse.operators import landing
from clinic_warehouse.plans import ingest
from clinic_warehouse.schemas import OPERATIONAL
from clinic_warehouse.sources.store import TableStore

LAYOUTS = {
    "Alder": "Time,Patient,Doctor,Procedure,Charge",
    "Birch": "Time,Patient,Clinic,Doctor,Procedure,Charge",
    "Cedar": "Time,Clinic,Patient,Doctor,Procedure,Charge",
}
FIELDS = ["Time", "Clinic", "Patient", "Doctor", "Procedure", "Charge"]


def _strip_cr(s):
    return s[:-1] if s is not None and s.endswith("\r") else s


def model(rows):
    """(parsed rows, rejected rows) by the rules, one file at a time."""
    latest = {}
    for f, n, line, at in rows:
        latest[f] = max(latest.get(f, at), at)
    files = {}
    for f, n, line, at in rows:
        if at == latest[f]:
            files.setdefault(f, {})[n] = line
    parsed, rejected = [], []
    for f, lines in files.items():
        m = re.fullmatch(r"(.+)/([^/]+)/([0-9]{8})Visits\.csv", f)
        day = None
        if m:
            try:
                day = dt.datetime.strptime(m.group(3), "%Y%m%d").date()
            except ValueError:
                day = None
        site = m.group(2) if m else None
        header = lines.get(1)
        clean = _strip_cr(header[1:] if header and header.startswith("﻿") else header)
        if site not in LAYOUTS or day is None or clean != LAYOUTS[site]:
            rejected.append((f, 1, "layout", header))
            continue
        names = LAYOUTS[site].split(",")
        for n, line in lines.items():
            if n < 2:
                continue
            parts = _strip_cr(line).split(",")
            if len(parts) != len(names):
                rejected.append((f, n, "field_count", line))
                continue
            v = {k: parts[i].strip(" ") or None for i, k in enumerate(names)}
            if site == "Alder":
                v["Clinic"] = "1"
            if any(v[k] is None for k in FIELDS):
                rejected.append((f, n, "empty", line))
                continue
            t = re.fullmatch(r"([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?", v["Time"])
            if not t:
                rejected.append((f, n, "time", line))
                continue
            ids = []
            for k in ("Clinic", "Patient", "Doctor", "Procedure"):
                ok = re.fullmatch(r"-?[0-9]+", v[k]) and -(2**63) <= int(v[k]) < 2**63
                ids.append(int(v[k]) if ok else None)
            charge = None
            if re.fullmatch(r"-?[0-9]+(\.[0-9]{1,4})?", v["Charge"]):
                c = Decimal(v["Charge"]).quantize(Decimal("0.0001"))
                charge = c if abs(c) < Decimal(10) ** 15 else None
            if any(x is None for x in ids) or charge is None or not -(2**63) <= ids[0] * 100 < 2**63:
                rejected.append((f, n, "number", line))
                continue
            when = dt.datetime.combine(day, dt.time(int(t.group(1)), int(t.group(2)), int(t.group(4) or 0)))
            parsed.append((f, n, when, ids[0] * 100, ids[1], ids[2], ids[3], charge))
    return parsed, rejected


def _lines_df(spark, rows):
    return spark.createDataFrame(rows, OPERATIONAL["visit_lines"])


T1 = dt.datetime(2020, 1, 2, 3, 0)
T2 = dt.datetime(2020, 1, 2, 9, 0)
# Made-up landed files for the test, one per rule.
EDGE = [
    ("gw/Alder/20200101Visits.csv", 1, "﻿Time,Patient,Doctor,Procedure,Charge\r", T1),
    ("gw/Alder/20200101Visits.csv", 2, "9:05, 12,3,4,25\r", T1),
    ("gw/Alder/20200101Visits.csv", 3, "25:05,12,3,4,25\r", T1),
    # Only one of two carriage returns belongs to the line end.
    ("gw/Alder/20200101Visits.csv", 90, "9:05,12,3,4,25\r\r", T1),
    ("gw2/Alder/20200101Visits.csv", 1, "Time,Patient,Doctor,Procedure,Charge\r\r", T1),
    ("gw2/Alder/20200101Visits.csv", 2, "9:05,12,3,4,25\r", T1),
    ("gw/Alder/20200101Visits.csv", 4, "9:5x,12,3,4,25", T1),
    ("gw/Alder/20200101Visits.csv", 5, "10:00,abc,3,4,25", T1),
    ("gw/Alder/20200101Visits.csv", 6, "10:00,12,,4,25", T1),
    ("gw/Alder/20200101Visits.csv", 7, "10:00,12,3,4", T1),
    ("gw/Alder/20200101Visits.csv", 8, "10:00,12,3,4,25,9", T1),
    ("gw/Alder/20200101Visits.csv", 9, "10:00:30,12,3,4,25.50", T1),
    ("gw/Alder/20200101Visits.csv", 9, "10:00:30,12,3,4,25.50", T1),
    ("gw/Birch/20200101Visits.csv", 1, "Time,Patient,Clinic,Doctor,Procedure,Charge", T1),
    ("gw/Birch/20200101Visits.csv", 2, "11:00,7,2,3,4,10", T1),
    ("gw/Birch/20200101Visits.csv", 1, "Time,Patient,Clinic,Doctor,Procedure,Charge", T2),
    ("gw/Birch/20200101Visits.csv", 2, "11:00,7,3,3,4,10", T2),
    ("gw/Cedar/20200101Visits.csv", 1, "Time,Patient,Clinic,Doctor,Procedure,Charge", T1),
    ("gw/Cedar/20200101Visits.csv", 2, "11:00,7,22,3,4,10", T1),
    ("gw/Cedar/20201301Visits.csv", 1, "Time,Clinic,Patient,Doctor,Procedure,Charge", T1),
    ("gw/Oak/20200101Visits.csv", 1, "Time,Clinic,Patient,Doctor,Procedure,Charge", T1),
]


def test_edge_lines(spark):
    classified, files = landing.classify_lines(_lines_df(spark, EDGE))
    parsed = sorted(tuple(r) for r in landing.parsed_visits(classified).collect())
    rejected = sorted(tuple(r) for r in landing.rejected_lines(classified, files).collect())
    exp_parsed, exp_rejected = model(EDGE)
    assert parsed == sorted(exp_parsed)
    assert rejected == sorted(exp_rejected)
    reasons = {(r[0].split("/")[1], r[1]): r[2] for r in rejected}
    assert reasons[("Alder", 3)] == "time" and reasons[("Alder", 4)] == "time"
    assert reasons[("Alder", 5)] == "number" and reasons[("Alder", 6)] == "empty"
    assert reasons[("Alder", 7)] == "field_count" and reasons[("Alder", 8)] == "field_count"
    assert reasons[("Cedar", 1)] == "layout" and reasons[("Oak", 1)] == "layout"
    by_line = {(r[0].split("/")[1], r[1]): r for r in parsed}
    assert by_line[("Alder", 2)][2:4] == (dt.datetime(2020, 1, 1, 9, 5), 100)
    assert by_line[("Alder", 9)][2] == dt.datetime(2020, 1, 1, 10, 0, 30)
    # Only the latest landing of a file counts.
    assert by_line[("Birch", 2)][3] == 300


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_table_matches_model(spark, data_root, folder):
    table = pq.read_table(data_root / folder / "visit_lines.parquet").to_pylist()
    rows = [(r["file_name"], r["line_no"], r["line"], r["landed_at"]) for r in table]
    classified, files = landing.classify_lines(spark.read.parquet(str(data_root / folder / "visit_lines.parquet")))
    exp_parsed, exp_rejected = model(rows)
    assert sorted(tuple(r) for r in landing.parsed_visits(classified).collect()) == sorted(exp_parsed)
    assert sorted(tuple(r) for r in landing.rejected_lines(classified, files).collect()) == sorted(exp_rejected)


def test_ingest_appends_new_rows_once(spark, scratch):
    base = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 1, 11, 0), 300, 7, 3, 4, Decimal("10")),
         (5, None, 300, 7, 3, 4, Decimal("10"))],
        OPERATIONAL["visits"],
    )
    lines = _lines_df(spark, EDGE + [
        ("gw/Birch/20200101Visits.csv", 3, "11:00,7,3,3,4,10", T2),
        ("gw/Birch/20200101Visits.csv", 4, "11:00,7,3,3,4,11", T2),
        ("gw/Birch/20200101Visits.csv", 5, "12:00,8,3,3,4,10", T2),
        ("gw/Birch/20200101Visits.csv", 6, "12:00,8,3,3,4,10", T2),
    ])
    store = TableStore(spark, scratch)
    first = ingest.ingest_visit_files(spark, lines, base, store)
    got = sorted((r.file_name.split("/")[1], r.line_no, r.Charge) for r in first.collect())
    # Known visits (Birch 2 and 3) are skipped, a new charge is a new visit,
    # copies in the batch are all kept, the Cedar file has the wrong layout.
    assert [g[:2] for g in got] == [("Alder", 2), ("Alder", 9), ("Birch", 4), ("Birch", 5), ("Birch", 6)]
    ids = sorted(r.ID for r in first.collect())
    assert ids == list(range(6, 6 + len(ids)))
    again = ingest.ingest_visit_files(spark, lines, base, store)
    assert again.count() == 0
    quarantine = store.read_latest(ingest.QUARANTINE)
    assert quarantine.count() == len(model(EDGE)[1])


def test_files_on_disk_read_as_landed_lines(spark, data_root, scratch):
    import os

    from clinic_warehouse.sources.landing_files import read_landed_files

    lines = spark.read.parquet(str(data_root / "sf0.001" / "visit_lines.parquet"))
    latest = landing.latest_landings(lines).collect()
    files = {}
    for r in latest:
        files.setdefault(r.file_name, {})[r.line_no] = r.line
    for name, by_no in files.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        text = "\n".join(by_no[n] for n in sorted(by_no)) + "\n"
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    read = read_landed_files(spark, scratch)
    assert sorted((r.file_name, r.line_no, r.line) for r in read.collect()) == sorted(
        (f, n, line) for f, by_no in files.items() for n, line in by_no.items()
    )
    from_disk, disk_files = landing.classify_lines(read)
    from_table, table_files = landing.classify_lines(lines)
    assert sorted(tuple(r) for r in landing.parsed_visits(from_disk).collect()) == sorted(
        tuple(r) for r in landing.parsed_visits(from_table).collect()
    )
    assert sorted(tuple(r) for r in landing.rejected_lines(from_disk, disk_files).collect()) == sorted(
        tuple(r) for r in landing.rejected_lines(from_table, table_files).collect()
    )


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Tokyo"])
def test_known_visits_are_known_in_any_time_zone(spark, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        columns = "Date timestamp_ntz, Clinic long, Patient long, Doctor long, Procedure long, Charge decimal(19,4)"
        day = dt.datetime(2020, 1, 1)
        rows = [(day + dt.timedelta(hours=h), 100, 1, 2, 3, Decimal(50)) for h in range(0, 24, 3)]
        visits = spark.createDataFrame(rows, columns)
        assert landing.new_visits(visits, visits).count() == 0
    finally:
        monkeypatch.undo()
        time.tzset()


def test_each_line_is_split_once(spark):
    lines = spark.createDataFrame([("gw/Alder/20191102Visits.csv", 2, None, "Alder", None, "9:30,1,1,1,5")],
                                  "file_name string, line_no int, landed_at timestamp_ntz, site string, visit_day date, line string")
    plan = landing.bind_fields(lines.repartition(2))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_lines_are_shuffled_once_to_find_the_latest_landings(spark):
    # Made-up lines: a file that landed twice, the second time with a repeated row.
    rows = [("a", 1, "old", dt.datetime(2019, 11, 3)), *[("a", 1, "new", dt.datetime(2019, 11, 4))] * 2]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp_ntz")
    latest = landing.latest_landings(lines, F.broadcast(landing.latest_times(lines).checkpoint()))
    assert latest._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 1
    assert [r.line for r in latest.collect()] == ["new"]
