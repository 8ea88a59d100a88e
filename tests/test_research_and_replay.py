"""The research extract, and files loaded after all under their own header."""

import datetime as dt

from clinic_warehouse.operators import research
from clinic_warehouse.operators.landing import SITE_LAYOUTS
from clinic_warehouse.plans import ingest
from clinic_warehouse.schemas import OPERATIONAL
from clinic_warehouse.sources.store import TableStore


def test_every_stated_area_is_shared(spark):
    homes = [("WA", "A")] * 12 + [("WA", "B")] * 6 + [("WA", "C")] * 5 + [("OR", "A")] * 9 + [("OR", "D")] * 10 + [("ID", "A")] * 11
    patients = spark.createDataFrame([(i, 100 + i, *home) for i, home in enumerate(homes)], "PatientKey long, PatientID long, PatientState string, PatientCity string")
    # The last patient has no visit, and does not count.
    seen = [i for i in range(len(homes) - 2)]
    visits = spark.createDataFrame([(i, 20190101 + 10000 * (i % 2), 7, 5) for i in [*seen, *seen]], "PatientKey long, DateKey int, ProcedureID long, ProcedureCharge int")
    rows = research.extract(visits, patients, "one").collect()
    areas = {}
    for r in rows:
        areas.setdefault((r.PatientState, r.PatientCity), set()).add(r.person)
    assert {area: len(people) for area, people in areas.items()} == {("WA", "A"): 12, ("WA", None): 11, ("OR", "D"): 10}
    assert len(rows) == 2 * 33
    again, other = ({r.person for r in research.extract(visits, patients, secret).collect()} for secret in ("one", "two"))
    assert again == {r.person for r in rows} and not again & other


def test_files_with_reordered_fields_are_replayed_once(spark, scratch):
    """Made-up files: one as agreed, one in another order, and two with other headers."""
    files = {
        "gw/Alder/20191102Visits.csv": [SITE_LAYOUTS["Alder"], "9:30,7,3,1,100"],
        "gw/Birch/20191102Visits.csv": ["﻿Clinic,Charge,Time,Patient,Doctor,Procedure\r", "2,50,9:30,7,3,1\r", "2,x,9:30,7,3,1", "2,50,9:30"],
        "gw/Cedar/20191102Visits.csv": ["Time,Clinic,Patient,Doctor,Procedure,charge", "9:30,2,7,3,1,5"],
        "gw/Cedar/20191103Visits.csv": ["Time,Clinic,Patient,Doctor,Doctor,Charge", "9:30,2,7,3,1,5"],
    }
    rows = [(name, i, line, dt.datetime(2019, 11, 4)) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    base, store = ingest.empty_visits(spark), TableStore(spark, scratch)
    assert ingest.ingest_visit_files(spark, spark.createDataFrame(rows, OPERATIONAL["visit_lines"]), base, store).count() == 1
    (visit,) = ingest.replay_rejected_files(spark, base, store).collect()
    assert (visit.ID, visit.Clinic, visit.Patient, visit.Doctor, visit.Procedure, int(visit.Charge)) == (2, 200, 7, 3, 1, 50)
    assert (visit.file_name, visit.line_no, visit.Date) == ("gw/Birch/20191102Visits.csv", 2, dt.datetime(2019, 11, 2, 9, 30))
    rejected = TableStore(spark, f"{scratch}/replayed").read_latest(ingest.QUARANTINE)
    assert {(r.line_no, r.reason, r.line) for r in rejected.collect()} == {(3, "number", "2,x,9:30,7,3,1"), (4, "field_count", "2,50,9:30")}
    assert ingest.replay_rejected_files(spark, base, store).count() == 0
