"""Mix the sources of a corpus by temperature.

A source's weight is its share of tokens to the power of an exponent: 1 keeps
the corpus as it is, 0 gives every source the same weight. The exponent is
found by bisection, as flat a mixture as the limits allow.

Each source then gets its weight's part of the token budget, as passes over its
documents, each in a new random order; the last pass ends when the budget does.
The mixture is cut into blocks in which every source has its weight.

Orders come from hashes. A source's documents are dealt by hash into slots of
a few thousand; tokens are summed per slot, and only the running total inside a
slot needs its rows in order. So a source of any size is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinic_warehouse.session import ensure_checkpoint_dir

BYTES_PER_TOKEN = 4
SLOT_ROWS = 5_000
BLOCK_TOKENS = 1_000_000
# Sources up to which every executor gets the plan, so that no source is gathered.
BROADCAST_ROWS = 1_000_000
# Exponents tried in one pass over the sources.
_PROBES = 16


def estimated_tokens(text: Column) -> Column:
    """About how many tokens ``text`` has: one for four bytes, and at least one."""
    return F.greatest(F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / BYTES_PER_TOKEN), F.lit(1)).cast("long")


def temperature(totals: DataFrame, max_repeats: float, min_entropy: float = 0.0) -> float:
    """The exponent for sources with ``share``, each above 0 and 1 in sum.

    The highest exponent whose weights have ``min_entropy`` (as a part of the
    entropy of equal weights), or a higher one where that would repeat a source
    more than ``max_repeats`` times as often as the largest. Without
    ``min_entropy``, the lowest exponent that keeps the repetition limit.
    """
    log_share = F.log("share")

    def measures(exponent: float) -> Column:
        power = F.exp(F.lit(exponent) * log_share)
        return F.struct(
            F.sum(power).alias("total"),
            F.sum(power * log_share).alias("logs"),
            F.count(F.lit(1)).alias("sources"),
            F.max((1 - F.lit(exponent)) * -log_share).alias("rarest"),
            F.min((1 - F.lit(exponent)) * -log_share).alias("commonest"),
        )

    def entropy_part(m, exponent: float) -> float:
        return (math.log(m.total) - exponent * m.logs / m.total) / math.log(m.sources) if m.sources > 1 else 1.0

    def lowest(holds) -> float:
        """The lowest exponent from which on ``holds`` is true; it is true at 1."""
        low, high = 0.0, 1.0
        while high - low > 1e-6:
            tried = [low + (high - low) * i / _PROBES for i in range(_PROBES)]
            found = totals.agg(*[measures(e).alias(f"e{i}") for i, e in enumerate(tried)]).first()
            good = next((i for i, e in enumerate(tried) if holds(found[i], e)), _PROBES)
            if good == 0:
                return low
            low, high = tried[good - 1], tried[good] if good < _PROBES else high
        return high

    unrepeated = lowest(lambda m, e: m.rarest - m.commonest <= math.log(max_repeats) + 1e-12)
    if not min_entropy:
        return unrepeated
    return max(unrepeated, lowest(lambda m, e: entropy_part(m, e) < min_entropy or e == 1.0))


def mix_sources(
    docs: DataFrame,
    max_repeats: float = 2.0,
    min_entropy: float = 0.0,
    source: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Rows of ``docs``, repeated as the mixture asks, with ``pass`` and ``block``.

    The budget is the smallest that uses the largest source once in full, so
    every document is in the mixture. ``pass`` counts a document's uses from 0.
    Blocks hold about ``BLOCK_TOKENS`` tokens; training reads them in order,
    and the rows of a block in any order. A null source is a source of its
    own. Columns of ``docs`` with one of the two names are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    tokens = estimated_tokens(F.col(text))
    # Never null, so that joins and windows can share one shuffle by it.
    named = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    totals = docs.groupBy(named.alias("_source")).agg(F.sum(tokens).alias("_total"), F.count(F.lit(1)).alias("_rows"))
    totals = totals.checkpoint()
    corpus, largest, n_sources = totals.agg(F.sum("_total"), F.max("_total"), F.count(F.lit(1))).first()
    if corpus is None:
        return docs.withColumns({"pass": F.lit(0), "block": F.lit(0).cast("long")})
    exponent = temperature(totals.select((F.col("_total") / corpus).alias("share")), max_repeats, min_entropy)
    # Uses of each document: weight over share, and 1 for the largest source.
    plan = totals.withColumn("_uses", F.pow(F.lit(largest) / F.col("_total"), F.lit(1 - exponent)))
    budget = plan.agg(F.sum(F.col("_uses") * F.col("_total"))).first()[0]
    blocks = math.ceil(budget / BLOCK_TOKENS)

    uniform = F.pmod(F.xxhash64(F.lit(seed), "pass", doc_id), F.lit(1 << 52)) / float(1 << 52)
    slots = F.ceil(F.col("_rows") / SLOT_ROWS)
    used = (
        docs.drop("pass", "block")
        .withColumn("_tokens", tokens)
        .withColumn("_source", named)
        .join(F.broadcast(plan) if n_sources <= BROADCAST_ROWS else plan, "_source")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil("_uses").cast("int") - 1)))
        .withColumn("_order", uniform)
        .withColumn("_slot", F.floor(F.col("_order") * slots))
    )
    key = ["_source", "pass", "_slot"]
    before = Window.partitionBy("_source", "pass").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    sums = used.groupBy(*key).agg(F.sum("_tokens").alias("_slot_tokens"))
    starts = sums.select(*key, F.coalesce(F.sum("_slot_tokens").over(before), F.lit(0)).alias("_start"))

    earlier = Window.partitionBy(*key).orderBy("_order", doc_id).rowsBetween(Window.unboundedPreceding, -1)
    position = F.col("pass") * F.col("_total") + F.col("_start") + F.coalesce(F.sum("_tokens").over(earlier), F.lit(0))
    columns = [c for c in docs.columns if c not in ("pass", "block")]
    return (
        used.join(starts, key)
        .withColumn("_part", position / (F.col("_uses") * F.col("_total")))
        .filter("_part < 1")
        .select(*columns, "pass", F.floor(F.col("_part") * blocks).alias("block"))
    )
