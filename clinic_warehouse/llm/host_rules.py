"""Reject documents by rules on their text, and hosts whose documents mostly fail them.

A document that passes every rule may still come from a host of little worth.
So each rule's failures are counted by host, and a host's rate of failure is
shrunk towards that of all hosts: the hosts' rates are taken as draws from a
beta distribution, fitted to their mean and spread, and a host's own documents
move its estimate away from that mean only as far as their number warrants. A
host with a few bad pages is thus not condemned, one with many is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinic_warehouse.session import ensure_checkpoint_dir

SPACES = [b" ", b"\t", b"\n", b"\v", b"\f", b"\r"]
SYMBOLS = [b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">"]
RUN = 3
MIN_WORDS = 50
REPEATED_PERCENT = 50
SYMBOL_PERCENT = 10
# A host is rejected when more than this share of its documents is expected to fail a rule.
HOST_SHARE = 0.5
# The most documents that the mean of all hosts may weigh in a host's estimate.
MAX_PRIOR = 1_000.0
# Rejected hosts up to which a join sends them to every executor.
BROADCAST_ROWS = 1_000_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """How many of ``words`` stand in a run of ``RUN`` words that occurs more than once."""
    if len(words) <= RUN:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    runs = ids
    for place in range(1, RUN):
        # Numbered anew each time, so that the product below stays small.
        runs = np.unique(runs[:-1] * len(numbers) + ids[place:], return_inverse=True)[1]
    again = np.bincount(runs)[runs] > 1
    covered = np.zeros(len(words), bool)
    for place in range(RUN):
        covered[place : place + len(again)] |= again
    return int(covered.sum())


def repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines of ``text`` that hold a word, and how many of them equal an earlier one."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def text_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Counts over whole texts. Words are what ASCII white space separates; a null text has none."""
    for texts in batches:
        rows = []
        for text, chars in zip(texts.cast(pa.binary()), pc.utf8_length(texts)):
            raw = text.as_py() or b""
            words = raw.split()
            rows.append(
                (
                    len(words),
                    (chars.as_py() or 0) - sum(map(raw.count, SPACES)),
                    sum(map(raw.count, SYMBOLS)),
                    *repeated_lines(raw),
                    repeated_words(words),
                )
            )
        columns = np.array(rows, np.int64).reshape(-1, len(COUNTS)).T
        yield pa.StructArray.from_arrays([pa.array(column) for column in columns], COUNTS)


def rules() -> dict[str, Column]:
    """What counts as a failure, by rule. Only the first two reject a document by themselves."""
    return {
        "short": F.col("n_words") < MIN_WORDS,
        "repetitive": 100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"),
        "symbols": 100 * F.col("n_symbols") > SYMBOL_PERCENT * F.col("word_chars"),
        "repeated_lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
    }


def fitted_prior(moments: Row, rule: str) -> tuple[float, float]:
    """Mean of the hosts' failure rates, and how many documents it is worth.

    The rates spread more than chance explains if hosts differ; the less they
    do, the more the mean is worth.
    """
    mean, spread = moments[f"{rule}_mean"] or 0.0, moments[f"{rule}_spread"] or 0.0
    chance = mean * (1 - mean) * (moments["mean_inverse"] or 0.0)
    between = spread - chance
    weight = mean * (1 - mean) / between - 1 if between > 0 else MAX_PRIOR
    return mean, float(np.clip(weight, 1.0, MAX_PRIOR))


def host_rates(checked: DataFrame) -> DataFrame:
    """Per ``host`` of ``checked``: its documents and its shrunk failure rate by rule.

    Hosts are counted map-side first, so one with very many documents costs one
    row a task.
    """
    names = list(rules())
    hosts = (
        checked.filter("host is not null")
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("documents"), *[F.count_if(name).alias(name) for name in names])
        .checkpoint()
    )
    rates = {name: F.col(name) / F.col("documents") for name in names}
    moments = hosts.agg(
        F.avg(1 / F.col("documents")).alias("mean_inverse"),
        *[F.avg(rate).alias(f"{name}_mean") for name, rate in rates.items()],
        *[F.var_pop(rate).alias(f"{name}_spread") for name, rate in rates.items()],
    ).first()
    priors = {name: fitted_prior(moments, name) for name in names}
    shrunk = [
        ((F.lit(mean * weight) + F.col(name)) / (F.lit(weight) + F.col("documents"))).alias(name)
        for name, (mean, weight) in priors.items()
    ]
    return hosts.select("host", "documents", *shrunk)


def judge_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source"
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``host``, its counts, ``base_failed``, ``host_failed`` and ``kept``.

    ``base_failed`` holds for documents that are short or repeat themselves,
    ``host_failed`` for all documents of a rejected host. Documents without a
    host are judged alone; null and empty texts are short. Repeated rows are
    judged, and counted for their host, each by itself.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), text_counts(F.col(text)).alias("counts")
    )
    checked = own.select("doc_id", "host", "counts.*").withColumns(rules()).checkpoint()
    failed = host_rates(checked).filter(F.greatest(*rules()) > HOST_SHARE).select("host", F.lit(True).alias("host_failed"))
    if failed.count() <= BROADCAST_ROWS:
        failed = F.broadcast(failed)
    return (
        checked.join(failed, "host", "left")
        .withColumn("base_failed", F.col("short") | F.col("repetitive"))
        .withColumn("host_failed", F.coalesce("host_failed", F.lit(False)))
        .select("doc_id", "host", *COUNTS, "base_failed", "host_failed", (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"))
    )
