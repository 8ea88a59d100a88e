"""Approximate reports checked against exact answers computed in Python."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from clinic_warehouse.operators import approx


def _visits(data_root, folder):
    return pq.read_table(data_root / folder / "visits.parquet", columns=["Procedure", "Charge"]).to_pylist()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quantiles_within_rank_error(spark, data_root, folder):
    rows = _visits(data_root, folder)
    charges = defaultdict(list)
    for r in rows:
        if r["Procedure"] is not None and r["Charge"] is not None:
            charges[r["Procedure"]].append(float(r["Charge"]))
    got = approx.approx_charge_quantiles_by_procedure(
        spark.read.parquet(str(data_root / folder / "visits.parquet"))
    ).collect()
    assert {r.Procedure for r in got} == set(charges)
    for r in got:
        values = charges[r.Procedure]
        n = len(values)
        assert r.visits == n
        for q, v in ((0.5, r.median_charge), (0.9, r.p90_charge)):
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_heavy_hitters_by_share(spark, data_root, folder):
    rows = _visits(data_root, folder)
    counts = Counter(r["Procedure"] for r in rows)
    total = len(rows)
    got = {r.Procedure: r.approx_visits for r in approx.approx_top_procedures(
        spark.read.parquet(str(data_root / folder / "visits.parquet"))
    ).collect()}
    for proc, n in counts.items():
        if n >= 0.02 * total:
            assert proc in got and abs(got[proc] - n) <= 0.01 * n
        if n < 0.01 * total:
            assert proc not in got
