"""Counts of hashed text features over a corpus, by label.

Features are counted in a table of fixed size, one per task, so memory does not
grow with the vocabulary; all documents count, labelled or not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, label: str, limit: int, doc_id: str = "doc_id") -> DataFrame:
    """At most ``limit`` labelled ids as ``doc_id`` and ``label`` (0 or 1), chosen by their hash; one row per id."""
    rows = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")).dropna()
    rows = rows.filter("label IN (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def count_features(
    docs: DataFrame, sample: DataFrame, features: Callable[[str], np.ndarray], buckets: int
) -> np.ndarray:
    """Counts in all documents, and in those labelled 0 and 1: an array of 3 by ``buckets``.

    ``docs`` has ``doc_id`` and ``text``; ``sample`` comes from
    ``labelled_sample``, whose limit bounds its broadcast. ``features`` turns a
    text into bucket numbers.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((3, buckets), np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                found = np.bincount(features(text.as_py() or ""), minlength=buckets)
                counts[0] += found
                if label.is_valid:
                    counts[1 + label.as_py()] += found
        used = np.flatnonzero(counts[0])
        yield pa.record_batch([pa.array(used), *[pa.array(row[used]) for row in counts]], ["bucket", "n", "n0", "n1"])

    labelled = docs.join(F.broadcast(sample), "doc_id", "left").select("text", "label")
    totals = (
        labelled.mapInArrow(count, "bucket long, n long, n0 long, n1 long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"), F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
        .toPandas()
    )
    counts = np.zeros((3, buckets))
    counts[:, totals["bucket"].to_numpy(np.int64)] = totals[["n", "n0", "n1"]].to_numpy().T
    return counts
