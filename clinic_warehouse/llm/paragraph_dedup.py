"""Find passages that repeat across documents, wherever in a text they stand.

Two kinds of paragraph are compared:

- Every run of ``PASSAGE_WORDS`` words, over line ends too. Its band is one
  MinHash value: the lowest hash of its five-word shingles. Neighbouring runs
  mostly have the same one, so a text keeps a value for about 23 words. Equal
  runs always agree in it. Where documents agree, the words around are compared
  exactly: two runs with ``SHARED_WORDS`` consecutive words in common are
  0.8 similar.
- Every line of ``SHARED_WORDS`` words or more, by ``banded_join``, which also
  links lines that differ in words here and there. In shorter lines, a single
  word changed amid the line already leaves less than 0.8.

Paragraphs found elsewhere that overlap in a text make one passage. Each is
linked to the passage where its paragraph first stands, by document and word,
never to every copy, and linked passages are clustered by components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clinic_warehouse.llm.banded_join import similar_texts
from clinic_warehouse.llm.set_join import SHINGLE_WORDS
from clinic_warehouse.operators.components import components
from clinic_warehouse.session import ensure_checkpoint_dir, new_run_root

PASSAGE_WORDS = 50
# Of two runs of 50 words, 45 in common give 41 of 51 shingles: 0.804.
SHARED_WORDS = 45
# Where the words to compare start, seen from the shingle that gives the band:
# each of its runs of 50 words has one of these starts among its first six words.
_STEP = PASSAGE_WORDS - SHARED_WORDS + 1
_FIRST = SHINGLE_WORDS - SHARED_WORDS
_OFFSETS = np.arange(_FIRST, _STEP, _STEP)
# The seed of Spark's own xxhash64.
_SPARK_SEED = 42
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_TYPES = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64())]


class _Runs:
    """Hashes of any run of a text's words, from running sums."""

    def __init__(self, hashes: np.ndarray):
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(hashes), base, np.uint64))

        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(_BASE))])
        self._shift = powers(pow(_BASE, -1, 2**64))

    def __call__(self, starts: np.ndarray, length: int) -> np.ndarray:
        mixed = (self._sums[starts + length] - self._sums[starts]) * self._shift[starts]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX
        return mixed ^ (mixed >> np.uint64(29))


def _banded_runs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The bands of a text's runs, where their shingles stand, and hashes of the words around to compare.

    A hash is null where the text ends too early.
    """
    runs = _Runs(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)))
    shingles = runs(np.arange(len(words) - SHINGLE_WORDS + 1), SHINGLE_WORDS)
    windows = np.lib.stride_tricks.sliding_window_view(shingles, PASSAGE_WORDS - SHINGLE_WORDS + 1)
    lowest = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    starts = (lowest[:, None] + _OFFSETS).ravel()
    outside = (starts < 0) | (starts + SHARED_WORDS > len(words))
    keys = runs(np.where(outside, 0, starts), SHARED_WORDS).view(np.int64)
    return shingles[lowest].view(np.int64), lowest, pa.array(keys, mask=outside)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per band of a text, and one per long line, which has no band."""
    names = ["doc_id", "band", "place", "n_words", "keys"]
    for batch in batches:
        found = []
        for row, text in enumerate(batch["text"]):
            words: list[bytes] = []
            lines = []
            for line in (text.as_py() or "").encode().split(b"\n"):
                own = line.lower().split()
                if len(own) >= SHARED_WORDS:
                    key = np.uint64(xxh64_intdigest(line, _SPARK_SEED)).astype(np.int64)
                    lines.append((None, len(words), len(own), [key]))
                words += own
            if lines:
                columns = [pa.array(v, t) for v, t in zip(zip(*lines), _TYPES)]
                found.append(pa.record_batch([batch["doc_id"].take(pa.array([row] * len(lines))), *columns], names))
            if len(words) >= PASSAGE_WORDS:
                band, place, keys = _banded_runs(words)
                n = len(band)
                offsets = pa.array(np.arange(n + 1, dtype=np.int32) * len(_OFFSETS))
                columns = [pa.array(v) for v in (band, place.astype(np.int32), np.full(n, SHARED_WORDS, np.int32))]
                columns.append(pa.ListArray.from_arrays(offsets, keys))
                found.append(pa.record_batch([batch["doc_id"].take(pa.array([row] * n)), *columns], names))
        if found:
            yield from pa.Table.from_batches(found).combine_chunks().to_batches()


def _line_clusters(docs: DataFrame) -> DataFrame:
    """``node`` and ``component``: the hashes of long lines, and of the clusters of similar ones."""
    lines = docs.select(F.explode(F.split("text", "\n")).alias("text"))
    long_lines = lines.filter(F.size(F.split("text", r"\s+")) >= SHARED_WORDS)
    return components(similar_texts(long_lines.select(F.xxhash64("text").alias("key"), "text")))


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per passage that a document shares with another one.

    ``doc_id``; ``first_word``, the passage's place among the text's words from
    0; ``n_words``; ``cluster``, shared by passages with text in common; and
    ``duplicate``, false where the text first stands, by document and word,
    which is the one to keep. Words are what white space separates, and A-Z
    count as a-z. Up to five shared words may be missing at either end of a
    passage.

    Every passage of 50 words or more that is the same in two documents is
    found. Repeats inside one document do not count, nor do repeated rows of
    one ``doc_id``, rows without one, or texts that are null or shorter.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = _stored(
        docs.mapInArrow(_runs, f"doc_id {id_type}, band long, place int, n_words int, keys array<long>"), "passage_runs"
    )

    bands = found.filter("band is not null").groupBy("band")
    agreeing = bands.agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first != last")
    runs = (
        found.join(agreeing, "band", "left_semi")
        .select("doc_id", "place", F.posexplode("keys").alias("nth", "key"))
        .filter("key is not null")
        .select(
            "doc_id",
            (F.col("place") + _FIRST + F.col("nth") * _STEP).alias("first_word"),
            F.lit(SHARED_WORDS).alias("n_words"),
            "key",
        )
    )
    lines = (
        found.filter("band is null")
        .select("doc_id", F.col("place").alias("first_word"), "n_words", F.col("keys")[0].alias("node"))
        .join(_line_clusters(docs), "node", "left")
        .select("doc_id", "first_word", "n_words", F.coalesce("component", "node").alias("key"))
    )
    places = runs.unionByName(lines)
    originals = (
        places.groupBy("key")
        .agg(F.min(F.struct("doc_id", "first_word")).alias("original"), F.max("doc_id").alias("last"))
        .filter("original.doc_id != last")
    )
    return _clustered(places.join(originals.select("key", "original"), "key"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder, computed once and read by column."""
    path = new_run_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _clustered(copies: DataFrame) -> DataFrame:
    """Passages of ``copies`` that overlap, with the cluster that their originals put them in."""
    until = F.col("first_word") + F.col("n_words")
    in_order = Window.partitionBy("doc_id", "duplicate").orderBy("first_word", "until")
    reached = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.coalesce(F.col("first_word") > reached, F.lit(True)), F.col("first_word"))
    placed = _stored(
        copies.withColumns({"until": until, "duplicate": F.struct("doc_id", "first_word") != F.col("original")})
        .withColumn("begins", begins)
        .withColumn("begins", F.last("begins", ignorenulls=True).over(in_order))
        .select("doc_id", "first_word", "until", "original", "duplicate", "begins")
        .withColumn("passage", F.xxhash64("doc_id", "duplicate", "begins")),
        "passages",
    )
    kept = placed.filter("not duplicate").select("original", F.col("passage").alias("kept")).distinct()
    links = placed.filter("duplicate").join(kept, "original").select("passage", "kept").distinct()
    passages = placed.groupBy("passage", "doc_id", "duplicate").agg(
        F.min("first_word").alias("first_word"), F.max("until").alias("until")
    )
    return passages.join(components(links), F.col("passage") == F.col("node"), "left").select(
        "doc_id",
        "first_word",
        (F.col("until") - F.col("first_word")).alias("n_words"),
        F.coalesce("component", "passage").alias("cluster"),
        "duplicate",
    )
