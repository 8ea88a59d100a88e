"""Landed files of any size and name, and landings of one file in any batches."""

import datetime as dt
from pathlib import Path

import pytest

from clinic_warehouse.operators.landing import SITE_LAYOUTS
from clinic_warehouse.plans import ingest
from clinic_warehouse.sources.landing_files import landed_files_stream, read_landed_files
from clinic_warehouse.sources.store import TableStore

HEADER = SITE_LAYOUTS["Alder"]
VISIT = "9:30,7,3,1,100"


def write(folder, files):
    for name, text in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, newline="")


def test_lines_of_a_file_in_many_blocks_keep_their_numbers(spark, scratch):
    lines = [f"line {i}" + "x" * (i % 90) + "\r" * (i % 3 == 0) for i in range(5000)]
    lines[7] = lines[4000] = ""
    files = {
        "gw/Alder/20191102Visits.csv": "\n".join(lines),
        "gw/Birch/20191102Visits.csv": "\n".join(["\ufeff" + lines[0], *lines[1:900]]) + "\n",
        "gw/Cedar/20191102Visits.csv": "",
        "gw/Cedar/notes.txt": "no visits",
    }
    write(scratch, files)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_landed_files(spark, scratch)
        got = {(r.file_name, r.line_no): r.line for r in rows.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    want = {(list(files)[0], i): line for i, line in enumerate(lines, 1)}
    want |= {(list(files)[1], i): line for i, line in enumerate(["\ufeff" + lines[0], *lines[1:900]], 1)}
    assert got == want


def test_every_file_is_loaded_under_its_own_path(spark, scratch):
    names = ["x/gw/Alder/20191102Visits.csv", "y/gw/Alder/20191102Visits.csv", "my gw+100%/Alder/20191102Visits.csv"]
    files = {name: f"{HEADER}\n{VISIT}{i}\n" for i, name in enumerate(names)}
    write(f"{scratch}/in here", files | {"Alder/20191102Visits.csv": f"{HEADER}\n{VISIT}9"})
    store = TableStore(spark, f"{scratch}/tables")
    loaded = ingest.load_visit_folder(spark, f"{scratch}/in here", ingest.empty_visits(spark), store)
    assert {(r.file_name, r.line_no, int(r.Charge)) for r in loaded.collect()} == {(n, 2, 1000 + i) for i, n in enumerate(names)}
    rejected = store.read_latest(ingest.QUARANTINE).collect()
    assert [(r.file_name, r.reason) for r in rejected] == [("Alder/20191102Visits.csv", "layout")]


def test_streamed_files_give_the_same_lines(spark, scratch):
    write(f"{scratch}/in", {"a b/Alder/20191102Visits.csv": f"\ufeff{HEADER}\r\n{VISIT}\n\n", "c/Birch/20191102Visits.csv": "x"})
    query = landed_files_stream(spark, f"{scratch}/in").writeStream.format("memory").queryName("landed").trigger(availableNow=True)
    query.start().awaitTermination()
    both = (spark.table("landed"), read_landed_files(spark, f"{scratch}/in"))
    streamed, read = (sorted((r.file_name, r.line_no, r.line, r.landed_at) for r in rows.collect()) for rows in both)
    assert streamed == read and len(read) == 4
