"""Link similar texts that MinHash bands bring together.

Each text gets ``BANDS`` bands of ``ROWS`` MinHash values of its word shingles.
Texts that agree in a band, directly or through others, form a candidate class,
and the sets of a class are compared exactly, by Jaccard similarity. Two texts
at the threshold of 0.8 agree in at least one band in all but
(1 - 0.8^3)^10 = 0.08 % of cases, and every pair that does is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clinic_warehouse.llm.set_join import links_within, shingles
from clinic_warehouse.operators.components import components

BANDS = 10
ROWS = 3
_FACTORS = np.random.default_rng(0).integers(1, 2**63, (BANDS * ROWS, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def bands(own: np.ndarray) -> list[int]:
    """One hash per band of the MinHash values of a set of shingles."""
    lowest = (own.view(np.uint64) * _FACTORS).min(axis=1).reshape(BANDS, ROWS)
    return [xxh64_intdigest(row.tobytes(), seed=i) >> 1 for i, row in enumerate(lowest)]


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        keys, found = [], []
        for key, text in zip(batch["key"].to_pylist(), batch["text"]):
            if key not in seen:
                seen.add(key)
                own = shingles(text.as_py())
                if len(own):
                    keys.append(key)
                    found.extend(bands(own))
        yield pa.record_batch([pa.array(np.repeat(np.array(keys, np.int64), BANDS)), pa.array(found, pa.int64())], ["key", "band"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        classes, keys, sets = [], [], []
        for named, key, text in zip(batch["class"].to_pylist(), batch["key"].to_pylist(), batch["text"]):
            if key not in seen:
                seen.add(key)
                classes.append(named)
                keys.append(key)
                sets.append(shingles(text.as_py()))
        columns = [
            pa.array(classes, pa.int64()),
            pa.array(keys, pa.int64()),
            pa.array([len(own) for own in sets], pa.int64()),
            pa.array(sets, pa.list_(pa.int64())),
        ]
        yield pa.record_batch(columns, ["class", "set_id", "size", "shingles"])


def similar_texts(texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect the keys of similar texts.

    ``texts`` has ``key``, a long that equal texts share, and ``text``.
    """
    banded = texts.mapInArrow(_bands, "key long, band long")
    first = F.min("key").over(Window.partitionBy("band"))
    classes = components(banded.select("key", first.alias("first")))
    lowest = classes.select(F.col("component").alias("key"), F.col("component").alias("class")).distinct()
    named = classes.select(F.col("node").alias("key"), F.col("component").alias("class")).unionByName(lowest)
    sets = texts.join(named, "key").select("class", "key", "text")
    return links_within(sets.mapInArrow(_sets, "class long, set_id long, size long, shingles array<long>").checkpoint())
