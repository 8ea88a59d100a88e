"""People registered under several patient IDs, found despite a typing error in the name.

Two patients match if they live in the same zip code and their names, upper or
lower case, are equal or one character apart. Names that are one character
apart either agree once the same place is left out of both, or one of them is
the other with a place left out. So patients meet under those shortened names,
and everyone who meets there does match: no pairs are written out or compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_warehouse.operators.components import components
from clinic_warehouse.operators.facts import BROADCAST_ROWS, Dim
from clinic_warehouse.session import ensure_checkpoint_dir


def duplicate_patients(patients: DataFrame) -> DataFrame:
    """``PatientID`` and ``kept_id``, the person's lowest, for everyone with at least two IDs.

    Matches count through others: if A matches B and B matches C, all three are
    one person. A patient without first name, last name or zip code matches nobody.
    """
    ensure_checkpoint_dir(patients.sparkSession)
    name = F.lower(F.concat("FName", F.lit(" "), "LName"))
    known = patients.select("ID", F.col("ZipCode").alias("zip"), name.alias("name")).dropna()
    # Equal names are one node, so that the links below do not grow with them.
    people = known.groupBy("zip", "name").agg(F.min("ID").alias("node")).checkpoint()
    places = F.sequence(F.lit(1), F.char_length("name"))
    without = F.transform(
        places,
        lambda i: F.struct(
            i.alias("place"), F.concat(F.left("name", i - 1), F.substr("name", i + 1)).alias("rest")
        ),
    )
    shorter = people.select("zip", "node", F.inline(without))
    replaced = shorter.groupBy("zip", "place", "rest").agg(F.min("node").alias("lowest"), F.collect_set("node").alias("nodes"))
    dropped = shorter.join(people.select("zip", F.col("name").alias("rest"), F.col("node").alias("lowest")), ["zip", "rest"])
    links = replaced.select(F.explode("nodes").alias("node"), "lowest").unionByName(dropped.select("node", "lowest"))
    persons = components(links)
    ids = (
        known.join(people, ["zip", "name"])
        .join(persons, "node", "left")
        .select(F.col("ID").alias("PatientID"), F.coalesce("component", "node").alias("kept_id"))
        .checkpoint()
    )
    several = ids.filter("PatientID != kept_id").select("kept_id").distinct()
    return ids.join(several, "kept_id", "left_semi").select("PatientID", "kept_id")


def with_kept_ids(visits: DataFrame, duplicates: DataFrame) -> DataFrame:
    """``visits`` with each person's visits under their kept ID."""
    moved = duplicates.filter("PatientID != kept_id")
    side = Dim(moved, moved.count()).side(BROADCAST_ROWS)
    patient = F.coalesce("kept_id", "Patient").alias("Patient")
    joined = visits.join(side, F.col("Patient") == F.col("PatientID"), "left")
    return joined.select(*[patient if c == "Patient" else c for c in visits.columns])


def visits_by_duplicate(visits: DataFrame, duplicates: DataFrame) -> DataFrame:
    """``duplicates`` with the number of ``visits`` that each ID has."""
    counts = visits.groupBy(F.col("Patient").alias("PatientID")).agg(F.count(F.lit(1)).alias("visits"))
    return duplicates.join(counts, "PatientID", "left").select(
        "PatientID", "kept_id", F.coalesce("visits", F.lit(0)).cast("long").alias("visits")
    )
