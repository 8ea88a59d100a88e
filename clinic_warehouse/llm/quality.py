"""Select good documents by importance resampling.

Two bag models of hashed word and punctuation n-grams are counted: one of
documents labelled good, one of the whole corpus. The ratio of a document's
likelihoods under the two is its importance weight. Adding Gumbel noise to the
log weights and keeping the k highest draws k documents without replacement, in
proportion to their weights.

k is the number of documents whose weight is on the good side of the labelled
ones: above the middle between the best of the bad and the worst of the good.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clinic_warehouse.llm.hashed_counts import count_features, labelled_sample
from clinic_warehouse.operators.keys import assign_keys
from clinic_warehouse.session import ensure_checkpoint_dir

BUCKETS = 1 << 16
# Labelled documents that the models are fitted on, at most.
LABELLED_ROWS = 50_000
# Added to each count, as a share of what evenly spread n-grams would have.
SMOOTHING = 0.1
_TOKEN = re.compile(r"\w+|[^\w\s]+")
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def ngrams(text: str) -> np.ndarray:
    """Bucket numbers of the words and punctuation marks of ``text``, and of its pairs of them."""
    one = np.fromiter(map(xxh64_intdigest, _TOKEN.findall(text)), np.uint64)
    return (np.concatenate([one, one[:-1] * _PAIR + one[1:]]) % np.uint64(BUCKETS)).astype(np.int64)


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Per bucket, the log of its share among good documents over its share in the corpus."""
    corpus, good = counts[0] + 1e-9, counts[2]
    prior = SMOOTHING * good.sum() * corpus / corpus.sum() + SMOOTHING
    likely = (good + prior) / (good + prior).sum()
    return np.log(likely) - np.log((corpus + SMOOTHING) / (corpus + SMOOTHING).sum())


def weigh(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """``docs`` with ``log_weight``: how much likelier the text is among good documents than in the corpus.

    ``docs`` has ``doc_id`` and ``text``. Texts without words, and all texts
    if no document is labelled good, weigh 0.
    """
    counts = count_features(
        docs.select("doc_id", "text"), labelled_sample(labels, label, LABELLED_ROWS), ngrams, BUCKETS
    )
    ratios = log_ratios(counts) if counts[2].any() else np.zeros(BUCKETS)

    @F.arrow_udf("double")
    def log_weight(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([float(ratios[ngrams(text.as_py() or "")].sum()) for text in texts])

    return docs.withColumn("log_weight", log_weight(F.col("text")))


def _noisy(log_weight: Column, seed: int) -> Column:
    """``log_weight`` plus Gumbel noise that depends on ``doc_id`` and ``seed`` alone."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return log_weight - F.log(-F.log(uniform))


def _middle(scores: DataFrame, labels: DataFrame, label: str) -> float:
    """The log weight midway between good and bad labelled documents, leaving out 1 % of each."""
    sample = labelled_sample(labels, label, LABELLED_ROWS)
    good, bad = (
        scores.join(F.broadcast(sample), "doc_id")
        .agg(
            F.percentile_approx(F.when(F.col("label") == 1, F.col("log_weight")), 0.01),
            F.percentile_approx(F.when(F.col("label") == 0, F.col("log_weight")), 0.99),
        )
        .first()
    )
    return -math.inf if good is None or bad is None else (good + bad) / 2


def select_documents(docs: DataFrame, labels: DataFrame, label: str = "quality", seed: int = 0) -> DataFrame:
    """``docs`` with ``log_weight`` and ``selected``, true for the k documents drawn.

    The draw depends only on the documents and ``seed``. Ties go to the lower
    ``doc_id``; rows that share a ``doc_id`` and a text share their fate.
    Columns of ``docs`` with one of the two names are replaced. Without good
    or without bad labels there is nothing to tell apart, and all are drawn.
    """
    weighed = weigh(docs, labels, label)
    ensure_checkpoint_dir(docs.sparkSession)
    scores = weighed.select("doc_id", "log_weight").checkpoint()
    k = scores.filter(F.col("log_weight") >= _middle(scores, labels, label)).count()
    costs = scores.select((-_noisy(F.col("log_weight"), seed)).alias("cost"), F.coalesce("doc_id", F.lit(-1)).alias("id"))
    last = assign_keys(costs, ["cost", "id"], "place").filter(F.col("place") == k).first()
    if last is None:
        return weighed.withColumn("selected", F.lit(False))
    cost, own_id = -_noisy(F.col("log_weight"), seed), F.coalesce("doc_id", F.lit(-1))
    chosen = (cost < last["cost"]) | ((cost == last["cost"]) & (own_id <= last["id"]))
    return weighed.withColumn("selected", chosen)


def keep_selected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The selected rows of ``docs``."""
    return select_documents(docs, labels).filter("selected").select(docs.columns)
