"""Score documents for toxic passages.

Each word gets the log odds of standing in a toxic document rather than in
another, with a Dirichlet prior from the whole corpus, so that rare words stay
near zero. A passage is a run of words whose odds add up; one scan finds every
maximal run (Ruzzo and Tompa's algorithm). Among n harmless words of which a
share k has positive odds, the best run exceeds a sum s by chance with a
probability near k * n * exp(-s), so a passage is significant by what its sum
exceeds log(k * n). The significant excess of a document is turned into a
probability by a logistic curve fitted on labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clinic_warehouse.llm.hashed_counts import count_features, labelled_sample

BUCKETS = 1 << 18
# Labelled documents that odds and curve are fitted on, at most.
LABELLED_ROWS = 50_000
# Words of corpus text that the prior is worth.
PRIOR_WORDS = 20_000.0
# Taken off every word, so that a passage ends soon after its toxic words.
DRIFT = 0.2
# Odds closer to zero than so many standard deviations count as none.
CERTAIN = 3.0
_WORD = re.compile(r"[^\W\d_]+")


def word_buckets(text: str) -> np.ndarray:
    """Bucket numbers of the words of ``text``, lower-cased."""
    return (np.fromiter(map(xxh64_intdigest, _WORD.findall(text.lower())), np.uint64) % np.uint64(BUCKETS)).astype(np.int64)


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Per bucket, the log odds of toxic against other documents; zero where uncertain."""
    corpus, clean, toxic = counts
    prior = PRIOR_WORDS * (corpus + 0.01) / (corpus + 0.01).sum()
    a, b = toxic + prior, clean + prior
    odds = np.log(a / (a.sum() - a)) - np.log(b / (b.sum() - b))
    return np.where(np.abs(odds) >= CERTAIN * np.sqrt(1 / a + 1 / b), odds, 0.0)


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs: first position, position behind the last, and sum.

    Only positive scores begin or end a run, so only they are visited; the
    sums before and after each come from one running total.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    runs: list[tuple[int, int, float, float]] = []
    # For each run, the nearest one before it whose start has a lower sum. Following
    # these instead of trying every earlier run keeps the scan linear.
    lower: list[int] = []
    for i in np.flatnonzero(scores > 0):
        start, end, left, right = int(i), int(i) + 1, total[i], total[i + 1]
        j = len(runs) - 1
        while True:
            while j >= 0 and runs[j][2] >= left:
                j = lower[j]
            if j < 0 or runs[j][3] >= right:
                break
            start, left, before = runs[j][0], runs[j][2], lower[j]
            del runs[j:], lower[j:]
            j = before
        runs.append((start, end, left, right))
        lower.append(j)
    return [(start, end, float(right - left)) for start, end, left, right in runs]


def excess(odds: np.ndarray, positive_share: float) -> float:
    """By how much the significant passages of a document exceed what chance gives.

    ``positive_share`` is the share of harmless words with positive odds.
    """
    chance = np.log1p(positive_share * len(odds))
    return float(sum(max(0.0, score - chance) for _, _, score in passages(odds - DRIFT)))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve of ``y`` over ``x``, lightly held towards zero."""
    design = np.stack([x, np.ones(len(x))], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        slope = design.T @ (y - p) - 1e-3 * weights
        weights += np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> Column:
    """The probability, by its text alone, that a document of ``docs`` is labelled toxic.

    A column over ``text``. ``docs`` has ``doc_id`` and ``text``; odds and
    curve are learnt from ``labels``. Null and empty texts get the probability
    of a text without toxic passages; without toxic or without other labelled
    documents, every text gets 0.
    """
    docs = docs.select("doc_id", "text")
    sample = labelled_sample(labels, label, LABELLED_ROWS)
    counts = count_features(docs, sample, word_buckets, BUCKETS)
    if not (counts[1].any() and counts[2].any()):
        return F.lit(0.0)
    odds = log_odds(counts).astype(np.float32)
    positive_share = float(counts[1][odds > DRIFT].sum() / max(counts[1].sum(), 1))

    @F.arrow_udf("double")
    def exceeds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([excess(odds[word_buckets(text.as_py() or "")], positive_share) for text in texts])

    # Damped, so that a few extreme documents do not set the curve.
    strength = F.log1p(exceeds(F.col("text")))
    fitted = docs.join(F.broadcast(sample), "doc_id").select(strength.alias("x"), "label").toPandas()
    slope, offset = _fit_curve(fitted["x"].to_numpy(float), fitted["label"].to_numpy(float))
    return 1 / (1 + F.exp(-(F.lit(slope) * strength + F.lit(offset))))
