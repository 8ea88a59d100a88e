"""Approximate reports: sketches where an exact answer needs a wide shuffle.

- Distinct patients use Spark's HyperLogLog sketch aggregate
  (``hll_sketch_agg``). Sketches merge map-side, so a group costs one sketch
  per task whatever its size. With ``lg_config_k`` = 14 the relative standard
  error is about 0.8%, so a 5% bound is more than six standard errors; below
  a few thousand distinct values the sketch keeps the hashed values
  themselves and the estimate is the exact count.
- Charge quantiles use ``percentile_approx`` with accuracy 10,000, a rank
  error of at most 1/10,000 of the group.
- Heavy hitters are exact counts: a count per procedure is a partial
  aggregate with one row per procedure and task, as cheap as any sketch, and
  a share threshold picks the procedures to report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str, lg_k: int = HLL_LG_K) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).cast("double")


def approx_distinct_patients_by_clinic_month(rows: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    return rows.groupBy("ClinicID", F.floor(F.col("DateKey") / 100).cast("int").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("visits"),
        approx_distinct("PatientKey", lg_k).alias("approx_patients"),
    )


def approx_charge_quantiles_by_procedure(visits: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx(F.col("Charge"), [0.5, 0.9], accuracy)
    return (
        visits.filter(F.col("Procedure").isNotNull() & F.col("Charge").isNotNull())
        .groupBy("Procedure")
        .agg(F.count(F.lit(1)).cast("long").alias("visits"), q.alias("_q"))
        .select(
            "Procedure",
            "visits",
            F.col("_q")[0].cast("double").alias("median_charge"),
            F.col("_q")[1].cast("double").alias("p90_charge"),
        )
    )


def approx_top_procedures(visits: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Procedures (NULL included) holding at least ``min_share`` of all visits."""
    counts = visits.groupBy("Procedure").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.filter(F.col("n") >= F.lit(min_share * total)).select(
        "Procedure", F.col("n").cast("double").alias("approx_visits")
    )
