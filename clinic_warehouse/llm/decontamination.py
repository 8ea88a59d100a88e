"""Find documents that hold passages of benchmark items.

A passage is a run of ``WINDOW`` words of an item, or a whole shorter item.
Comparing every run of every document would be costly, so documents are first
narrowed down by winnowing: hash every run of ``GRAM`` words, and of each
window of consecutive hashes keep the lowest. Two texts that share ``WINDOW``
words in a row share all the hashes of that span. Items keep the lowest hash of
the windows at every position, documents only of windows side by side: a
shared span is long enough to hold one of those whole, whose lowest hash both
keep. The join on kept hashes therefore finds every document with a passage;
in those, all runs are then compared word by word and the hits extended over
the words they cover.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinic_warehouse.llm.text import ascii_lower, bind, grams, positions

WINDOW = 13
GRAM = 5
# Hashes in a window: WINDOW words hold WINDOW - GRAM + 1 hashes, and wherever
# they begin, half of those (rounded up) make up one whole window side by side.
HASHES = (WINDOW - GRAM + 2) // 2
# Words are runs of digits, letters and characters beyond ASCII; this is all else.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Benchmark rows up to which a join sends them to every executor.
BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    """The words of ``text``; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def kept_hashes(words: Column, step: int) -> Column:
    """The lowest hash of every ``step``-th window of ``HASHES`` hashes, once each."""

    def lowest(hashes: Column) -> Column:
        windows = F.floor((F.size(hashes) - HASHES) / step).cast("int") + 1
        return F.transform(positions(windows), lambda i: F.least(*[hashes[i * step + n] for n in range(HASHES)]))

    return F.array_distinct(bind(grams(words, GRAM), lowest))


def _runs(words: Column, length: int) -> Column:
    """Every run of ``length`` words with its first word's position, as text."""
    return F.transform(
        positions(F.size(words) - F.lit(length - 1)),
        lambda i: F.struct(
            (i + 1).alias("first"),
            F.lit(length).alias("length"),
            F.concat_ws(" ", *[words[i + n] for n in range(length)]).alias("run"),
        ),
    )


def _whole_run(words: Column) -> Column:
    """All words as one run; nothing without words."""
    run = F.struct(F.lit(1).alias("first"), F.size(words).alias("length"), F.array_join(words, " ").alias("run"))
    return F.filter(F.array(run), lambda r: r["length"] > 0)


def _small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if its counted rows allow it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def contamination(
    docs: DataFrame,
    items: DataFrame,
    share: int = 20,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    ``n_hit`` counts the words inside passages of ``items``, and ``items`` is
    the sorted array of the ids, as strings, of the items they are from. A
    document is contaminated if at least one in ``share`` of its words is hit.
    Case matters only beyond A-Z. Rows that share a ``doc_id`` are judged
    together and give one row, with the most words that any of them has.
    Documents and items without words, or without an id, have no passages.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")).dropna()
    lengths = items.select(F.size(words(F.col("text"))).alias("n")).filter(F.col("n").between(1, WINDOW - 1))
    short = sorted(row["n"] for row in lengths.distinct().collect())

    # Upper case is quick and tells apart less than the rule does, so that
    # nothing is missed here; the comparison below is exact.
    rough = F.upper("text")
    # A shorter item is a run of its own length.
    whole = [
        bind(words(rough), lambda w, n=n: F.when(F.size(w) == n, grams(w, n)).otherwise(F.array().cast("array<bigint>")))
        for n in short
    ]
    kept = items.select(F.explode(F.concat(kept_hashes(words(rough), step=1), *whole)).alias("hash")).distinct()

    def summary(own: Column) -> Column:
        hashes = F.concat(kept_hashes(own, step=HASHES), *[grams(own, n) for n in short])
        return F.struct(F.size(own).cast("long").alias("n_words"), hashes.alias("hashes"))

    checked = (
        docs.select("doc_id", bind(words(rough), summary).alias("own"))
        .select("doc_id", "own.n_words", F.explode_outer("own.hashes").alias("hash"))
        .join(_small(kept.withColumn("suspect", F.lit(True))), "hash", "left")
        .groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"), F.max("suspect").alias("suspect"))
    )

    def runs(own: Column, lengths: list[int]) -> Column:
        return F.concat(*[_runs(own, n) for n in lengths])

    exact = words(ascii_lower(F.col("text")))
    item_runs = items.select(
        "item",
        F.inline(bind(exact, lambda w: F.when(F.size(w) >= WINDOW, _runs(w, WINDOW)).otherwise(_whole_run(w)))),
    )
    by_run = item_runs.groupBy("run").agg(F.collect_set("item").alias("items"))
    hits = (
        docs.join(checked.filter("suspect").select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", F.inline(bind(exact, lambda w: runs(w, [*short, WINDOW]))))
        .join(_small(by_run), "run")
    )
    last = F.col("first") + F.col("length") - 1
    earlier = Window.partitionBy("doc_id").orderBy("first", "length").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), last - F.greatest(F.col("first") - 1, F.coalesce(F.max(last).over(earlier), F.lit(0))))
    found = (
        hits.withColumn("covered", covered)
        .groupBy("doc_id")
        .agg(
            F.sum("covered").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return checked.join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (F.lit(share) * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents; rows without a ``doc_id`` stay."""
    flagged = contamination(docs, items).filter("contaminated").select("doc_id")
    return docs.join(flagged, "doc_id", "left_anti").select(docs.columns)
