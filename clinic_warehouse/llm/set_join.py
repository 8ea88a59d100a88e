"""Join documents whose sets of word shingles are similar, exactly.

Two documents link when the shared shingles are at least ``SIMILAR`` per cent
of all shingles of both. The join works in four steps:

1. Shingles are dealt out by hash, and each one's documents are counted. Only
   shingles that different sets share go on; they are a small part.
2. Each set's shingles are ordered from the rarest. A set that is similar to
   another shares one of its first few, so only those are indexed. A shingle's
   list is ordered by set size and split into blocks wherever the next set is
   too large to be similar to any before it: pairs across blocks are skipped.
3. Sets that lie in a common block, directly or through others, form a
   candidate class; similar sets are always in one class.
4. Within a class, sets are compared one against all. A set that is very
   similar to one compared before gets its answers from that one's: its
   distance to any other set differs by no more than their own distance. If
   that rules out every set that is not connected yet, its turn is skipped.

Equal sets are one set from the start. Large classes are split into pairs of
blocks of bounded size. Results are links that connect each class of similar
sets, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clinic_warehouse.operators.components import components
from clinic_warehouse.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILAR = 80
# Shingles of the sets that one comparing task holds, at 8 bytes each.
BLOCK_SHINGLES = 1_000_000
# Shingles that are dealt out together.
DEALT_SHINGLES = 250_000
# Odd multipliers, one for each place in a shingle, and the mixing steps' own. As powers of one
# number they have no equal sums, so that runs of the same few words in another order differ.
_PLACES = np.array([pow(0x9E3779B97F4A7C15, i + 1, 2**64) for i in range(SHINGLE_WORDS)], np.uint64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words; of fewer words, of the whole text.

    Words are what white space separates, A-Z lower-cased. Without words there are none.
    """
    words = (text or "").encode().lower().split()
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    runs = len(words) - size + 1
    mixed = np.full(runs, size, np.uint64)
    for place in range(size):
        mixed += hashes[place : place + runs] * _PLACES[place]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX
    return np.unique((mixed ^ (mixed >> np.uint64(29))).view(np.int64))


def _set_id(hashes: np.ndarray) -> int:
    return int(np.uint64(xxh64_intdigest(hashes.tobytes())).astype(np.int64))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py()) for text in batch["text"]]
        size, ids = [len(s) for s in sets], [_set_id(s) if len(s) else None for s in sets]
        yield pa.record_batch([batch["doc_id"], pa.array(size, pa.int64()), pa.array(ids, pa.int64())], ["doc_id", "size", "set_id"])


def _deal(parts: int):
    """Deal out shingles to ``parts`` ranges of hashes, many sets to a row; equal sets of a task once."""
    edges = np.linspace(-(2.0**63), 2.0**63, parts + 1)[1:-1].astype(np.int64)
    names = ["part", "shingles", "set_ids", "sizes"]

    def row_per_part(sets: list[np.ndarray]) -> pa.RecordBatch:
        tokens = np.concatenate(sets)
        sizes = np.array([len(own) for own in sets])
        ids = np.repeat(np.array([_set_id(own) for own in sets], np.int64), sizes)
        part = np.searchsorted(edges, tokens, side="right")
        order = np.argsort(part, kind="stable")
        used, counts = np.unique(part, return_counts=True)
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(v[order])) for v in (tokens, ids, np.repeat(sizes, sizes))]
        return pa.record_batch([pa.array(used.astype(np.int32)), *lists], names)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        sets: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for text in batch["text"]:
                own = shingles(text.as_py())
                if not len(own) or (set_id := _set_id(own)) in seen:
                    continue
                seen.add(set_id)
                sets.append(own)
                held += len(own)
                if held >= DEALT_SHINGLES:
                    yield row_per_part(sets)
                    sets, held = [], 0
        if sets:
            yield row_per_part(sets)

    return deal


def connect(sizes: np.ndarray, offsets: np.ndarray, tokens: np.ndarray, similar: int = SIMILAR) -> list[tuple[int, int]]:
    """Links that connect the sets of a class as all similar pairs would.

    Set ``i`` has ``sizes[i]`` shingles; those that it may share are
    ``tokens[offsets[i]:offsets[i + 1]]``.
    """
    n = len(sizes)
    values, dense = np.unique(tokens, return_inverse=True)
    held = np.zeros(len(values) + 1, np.int64)
    group, skip, links = np.arange(n), np.zeros(n, bool), []
    for i in range(n):
        if skip[i] or (group == group[i]).all():
            continue
        own = dense[offsets[i] : offsets[i + 1]]
        held[own] = 1
        sums = np.concatenate([[0], np.cumsum(held[dense])])
        held[own] = 0
        shared = sums[offsets[1:]] - sums[offsets[:-1]]
        union = sizes + sizes[i] - shared
        for j in np.flatnonzero(100 * shared >= similar * union):
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
        apart = group != group[i]
        distance = 1 - shared / union
        nearest = distance[apart].min() if apart.any() else 2.0
        skip |= ~apart & (distance + (1 - similar / 100) < nearest - 1e-9)
    return links


def _connect_block(block: pa.Table) -> pa.Table:
    block = block.combine_chunks()
    tokens = block["shingles"].combine_chunks()
    offsets = tokens.offsets.to_numpy() - tokens.offsets[0].as_py()
    links = connect(block["size"].to_numpy(), offsets, tokens.flatten().to_numpy())
    ids = block["set_id"].to_numpy()
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": ids[a], "b": ids[b]})


def _indexed_sets(docs: DataFrame) -> DataFrame:
    """Sets that may have a similar one: ``set_id``, ``size``, shared ``shingles`` and the ``first`` to index."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.select("text").mapInArrow(
        _deal(parts), "part int, shingles array<long>, set_ids array<long>, sizes array<long>"
    )
    # Dealt by part, so that all rows of a shingle are together already.
    holders = Window.partitionBy("shingle", "part")
    shared = (
        dealt.repartitionById(parts, F.col("part"))
        .select("part", "set_ids", "sizes", F.posexplode("shingles").alias("place", "shingle"))
        .select("part", "shingle", F.get("set_ids", "place").alias("set_id"), F.get("sizes", "place").alias("size"))
        .withColumns(
            {
                "sets": F.count(F.lit(1)).over(holders),
                "lowest": F.min("set_id").over(holders),
                "highest": F.max("set_id").over(holders),
            }
        )
        .filter("lowest != highest")
    )
    needed = F.ceil(F.col("size") * SIMILAR / 100)
    unshared = F.col("size") - F.size("ordered")
    wanted = (F.col("size") - needed + 1 - unshared).cast("int")
    return (
        shared.groupBy("set_id", "size")
        .agg(F.array_sort(F.collect_set(F.struct("sets", "shingle"))).alias("ordered"))
        .withColumn("wanted", wanted)
        .filter("wanted > 0")
        .select("set_id", "size", F.col("ordered.shingle").alias("shingles"), F.slice("ordered.shingle", 1, F.col("wanted")).alias("first"))
    )


def _links(sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between similar sets, enough to connect them."""
    listed = sets.select("set_id", "size", F.explode("first").alias("shingle"))
    # One row per size, so that a common shingle's list never has to be in one task.
    sizes = listed.groupBy("shingle", "size").agg(F.min("set_id").alias("lowest"))
    by_size = Window.partitionBy("shingle").orderBy("size")
    apart = F.lag("size").over(by_size) * 100 < F.col("size") * SIMILAR
    head = F.when(F.coalesce(apart, F.lit(True)), F.col("lowest"))
    heads = sizes.withColumn("head", head).withColumn("head", F.last("head", ignorenulls=True).over(by_size))
    blocks = listed.join(heads, ["shingle", "size"])
    classes = components(blocks.select("set_id", "head"))

    member = sets.join(classes, sets["set_id"] == classes["node"], "left").select(
        F.coalesce("component", "set_id").alias("class"), "set_id", "size", "shingles"
    )
    return links_within(member)


def links_within(member: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect similar sets of one class.

    ``member`` has ``class``, ``set_id``, ``size``, and the ``shingles`` that
    the set may share with others.
    """
    volume = member.groupBy("class").agg(F.count(F.lit(1)).alias("sets"), F.sum(F.size("shingles")).alias("volume"))
    n = F.ceil(F.col("volume") / BLOCK_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(own, other).alias("left"), F.greatest(own, other).alias("right")),
    )
    return (
        member.join(volume.filter("sets > 1").withColumn("blocks", n), "class")
        .select("class", "set_id", "size", "shingles", F.explode(pairs).alias("pair"))
        .groupBy("class", "pair")
        .applyInArrow(_connect_block, "a long, b long")
    )


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the lowest ``doc_id`` that can be reached over links,
    the document's own included. A document without words has no shingles and
    links with nothing. Rows without a ``doc_id`` are compared, but name no
    component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = docs.mapInArrow(_describe, "doc_id long, size long, set_id long").checkpoint()
    links = _links(_indexed_sets(docs).checkpoint())
    lowest = described.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("lowest"))
    joined = lowest.join(components(links), F.col("set_id") == F.col("node"), "left").select(
        "set_id", "lowest", F.coalesce("component", "set_id").alias("class")
    )
    named = joined.groupBy("class").agg(F.min("lowest").alias("component_id"))
    by_set = joined.join(named, "class").select("set_id", "component_id")
    return described.join(by_set, "set_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones: the one with the lowest ``doc_id``."""
    dropped = similar_documents(docs).filter("component_id != doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
