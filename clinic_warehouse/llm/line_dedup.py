"""Drop lines whose template recurs across documents.

A template tree of fixed depth sorts lines by their number of fields, then by
their first fields. Fields with digits are variable from the start, and a line
is a template with those left open. A longer line is held to two more, each
with one half of its remaining fields left open; so a line that differs from
others in some fields still shares a template with them. What is left of a
template must be text: numbers alone never recur, and a line may differ in its
words only if enough others stay the same, since short sentences of one pattern
are content.

A template recurs if documents of many groups hold it. Similar documents are
one group, so copies of a document, edited or not, do not make its lines
recurrent: whole copies are left to document deduplication.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clinic_warehouse.llm.banded_join import similar_texts
from clinic_warehouse.operators.components import components
from clinic_warehouse.session import ensure_checkpoint_dir, new_run_root

LEADING = 3
# Fixed words that a template needs if other words are left open.
FIXED_WORDS = 8
# Groups of similar documents that make a template recurrent.
GROUPS = 10
# Rows up to which a join sends templates, or texts with recurring lines, to every executor.
BROADCAST_ROWS = 1_000_000
_DIGITS = re.compile(rb"[0-9]+")
_LETTER = re.compile(rb"[A-Za-z\x80-\xff]")


def templates(line: bytes) -> list[bytes]:
    """The templates of ``line``; none without fixed text."""
    fields = line.split()
    n = len(fields)
    if _DIGITS.search(line):
        # In a line of few fields, as any without spaces, only the numbers are variable.
        fields = [_DIGITS.sub(b"*", f) if n < LEADING else b"*" if _DIGITS.search(f) else f for f in fields]
    whole = b" ".join(fields)
    if not _LETTER.search(whole):
        return []
    found = [whole]
    half = LEADING + (n - LEADING) // 2
    for place, kept in enumerate((fields[:half], fields[:LEADING] + fields[half:])):
        if len(kept) >= FIXED_WORDS and len(kept) - kept.count(b"*") >= FIXED_WORDS:
            found.append(b"%d %d " % (n, place) + b" ".join(kept))
    return found


def _template_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, lines, hashes = [], [], []
        for row, text in enumerate(batch["text"].cast(pa.binary())):
            for number, line in enumerate((text.as_py() or b"").split(b"\n")):
                for template in templates(line):
                    rows.append(row)
                    lines.append(number)
                    hashes.append(xxh64_intdigest(template))
        template = pa.array(np.array(hashes, np.uint64).view(np.int64))
        columns = [batch["text_id"].take(pa.array(rows, pa.int32())), pa.array(lines, pa.int32()), template]
        yield pa.record_batch(columns, ["text_id", "line", "template"])


def _text_id(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("hash"), F.char_length(text).alias("n_chars"))


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table of its own, which takes less room than a checkpoint and is read by column."""
    path = new_run_root(df.sparkSession, "recurring_lines")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if its counted rows allow it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def recurring_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Texts with recurring lines: ``text_id`` and ``dropped``, those lines' numbers from 0."""
    ensure_checkpoint_dir(docs.sparkSession)
    lines = _written(
        docs.select(_text_id(F.col(text)).alias("text_id"), F.col(text).alias("text")).mapInArrow(
            _template_rows, "text_id struct<hash: long, n_chars: int>, line int, template long"
        )
    )
    # Only templates of that many texts can be in that many groups.
    common = lines.groupBy("template").agg(F.count_distinct("text_id").alias("texts")).filter(F.col("texts") >= GROUPS)
    held = _written(lines.join(_small(_written(common.select("template"))), "template", "left_semi"))
    similar = components(similar_texts(docs.select(F.xxhash64(text).alias("key"), F.col(text).alias("text"))))
    group = F.coalesce("component", "text_id.hash")
    recurring = (
        held.select("template", "text_id")
        .distinct()
        .join(similar, F.col("text_id.hash") == F.col("node"), "left")
        .groupBy("template")
        .agg(F.count_distinct(group).alias("groups"))
        .filter(F.col("groups") >= GROUPS)
        .select("template")
    )
    dropped = held.join(_small(_written(recurring)), "template", "left_semi")
    return _written(dropped.groupBy("text_id").agg(F.collect_set("line").alias("dropped")))


def drop_recurring_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``.

    Every row stays, with an empty text if all its lines recur; null stays
    null. Equal texts lose the same lines.
    """
    found = recurring_lines(docs, text).select(F.struct("text_id.hash", "text_id.n_chars", "dropped").alias("_recurring"))
    # Keys are columns, so that the text is hashed once and not at each comparison.
    keyed = docs.select(F.struct(*docs.columns).alias("_doc"), F.xxhash64(text).alias("_hash"), F.char_length(text).alias("_n_chars"))
    same = (F.col("_hash") == F.col("_recurring.hash")) & (F.col("_n_chars") == F.col("_recurring.n_chars"))
    own = F.col("_doc")[text]
    kept = F.filter(F.split(own, "\n"), lambda line, i: ~F.array_contains("_recurring.dropped", i))
    shorter = F.when(F.col("_recurring").isNull(), own).otherwise(F.array_join(kept, "\n"))
    columns = [shorter.alias(c) if c == text else F.col("_doc")[c].alias(c) for c in docs.columns]
    return keyed.join(_small(found), same, "left").select(columns)
