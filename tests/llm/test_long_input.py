"""Very long texts and hosts take time in proportion to their length."""

import time

import numpy as np

from clinic_warehouse.llm import toxicity, url_rules


def test_passages_of_a_very_long_text():
    rng = np.random.default_rng(1)
    falling = np.where(np.arange(2_000_000) % 2, 1.0, -0.999)
    for scores in (rng.normal(-0.1, 1, 2_000_000), falling, falling[::-1] * -1):
        start = time.monotonic()
        runs = toxicity.passages(scores)
        assert runs and time.monotonic() - start < 60
        assert all(a[1] <= b[0] for a, b in zip(runs, runs[1:]))


def test_a_host_of_very_many_labels(spark):
    host = "a." * 100_000 + "example.net"
    pages = spark.createDataFrame([(1, f"http://{host}/x"), (2, "http://net/")], "page_id long, url string")
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/x", "allow")], "host string, path string, verdict string")
    start = time.monotonic()
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.match_url_rules(pages, rules).collect()}
    assert got == {1: ("example.net/x", "allow"), 2: ("net/", "block")} and time.monotonic() - start < 60
