"""Document fingerprints that add up over paragraphs.

A paragraph (a line) is hashed to a wide vector, and a document's fingerprint
is the sum of its paragraphs' vectors, lane by lane, modulo a power of two. So
the order of paragraphs does not matter, and inserting or deleting one adds or
subtracts its vector, without reading the rest of the document.

The vector has two parts:

- identity: 32-bit hashes of the whole paragraph, with different seeds. Their
  sums are equal for equal multisets of paragraphs, and by chance for two
  others in one of 2^128 cases.
- likeness: the paragraph's words in groups of up to four; each group adds the
  bits of its hash, one to a lane. A lane's distance from half the number of
  groups is a random projection of the document's group counts, so the cosine
  of two documents' lanes estimates the cosine of their group counts, within
  about 0.13.

A likeness lane has 31 bits, enough for the groups of the longest possible
text, and two lanes share a long, so that the sum of both is one addition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinic_warehouse.llm.text import bind, positions
from clinic_warehouse.operators.keys import assign_keys_counted

IDENTITY_LANES = 4
LANE_BITS = 31
LIKENESS_LONGS = 24
GROUP_WORDS = 4
_WORD = 0xFFFFFFFF
_LANE = (1 << LANE_BITS) - 1
_LANES = (1 << 2 * LANE_BITS) - 1
_ONE_EACH = 1 | 1 << LANE_BITS


def fingerprint(text: Column) -> Column:
    """Fingerprint of ``text``: a struct of ``identity``, ``groups`` and ``likeness``.

    A null text counts as empty. Equal texts have equal fingerprints.
    """
    text = F.coalesce(text, F.lit(""))

    def sums(paragraphs: Column) -> Column:
        return bind(F.flatten(F.transform(paragraphs, _word_groups)), lambda groups: _sums(paragraphs, groups))

    return bind(F.split(text, "\n"), sums)


def _word_groups(paragraph: Column) -> Column:
    """Hashes of the paragraph's words, in groups of up to ``GROUP_WORDS``."""

    def hashed(words: Column) -> Column:
        starts = positions(F.ceil(F.size(words) / GROUP_WORDS).cast("int"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i * GROUP_WORDS + n) for n in range(GROUP_WORDS)]))

    return bind(F.split(paragraph, " "), hashed)


def _sums(paragraphs: Column, hashes: Column) -> Column:
    zero = F.lit(0).cast("long")

    def identity_lane(seed: int) -> Column:
        return F.aggregate(
            paragraphs,
            zero,
            lambda total, p: (total + F.xxhash64(F.lit(seed), p).bitwiseAND(F.lit(_WORD))).bitwiseAND(F.lit(_WORD)),
        )

    def likeness_long(bit: int) -> Column:
        return F.aggregate(
            hashes,
            zero,
            lambda total, h: total + F.shiftright(h, bit).bitwiseAND(F.lit(_ONE_EACH)),
            lambda total: total.bitwiseAND(F.lit(_LANES)),
        )

    return F.struct(
        F.array(*map(identity_lane, range(IDENTITY_LANES))).alias("identity"),
        F.size(hashes).cast("long").alias("groups"),
        F.array(*map(likeness_long, range(LIKENESS_LONGS))).alias("likeness"),
    )


def _lane_by_lane(a: Column, b: Column, sign: int) -> Column:
    def combined(name: str, mask: int) -> Column:
        return F.zip_with(a[name], b[name], lambda x, y: (x + F.lit(sign) * y).bitwiseAND(F.lit(mask)))

    return F.struct(
        combined("identity", _WORD).alias("identity"),
        (a["groups"] + F.lit(sign) * b["groups"]).alias("groups"),
        combined("likeness", _LANES).alias("likeness"),
    )


def with_paragraphs(document: Column, paragraphs: Column) -> Column:
    """Fingerprint of a document after the paragraphs with that fingerprint are inserted."""
    return _lane_by_lane(document, paragraphs, 1)


def without_paragraphs(document: Column, paragraphs: Column) -> Column:
    """Fingerprint of a document after the paragraphs with that fingerprint are deleted."""
    return _lane_by_lane(document, paragraphs, -1)


def as_text(fp: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.concat(
        F.array_join(F.transform(fp["identity"], lambda x: F.lpad(F.hex(x), 8, "0")), ""),
        F.lpad(F.hex(fp["groups"]), 8, "0"),
        F.array_join(F.transform(fp["likeness"], lambda x: F.lpad(F.hex(x), 16, "0")), ""),
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two documents' word groups, from 0 to 1; 1 for equal fingerprints."""

    def lanes(fp: Column) -> Column:
        return F.flatten(
            F.transform(
                fp["likeness"],
                lambda x: F.array(
                    *[
                        (F.lit(2) * F.shiftright(x, i * LANE_BITS).bitwiseAND(F.lit(_LANE)) - fp["groups"]).cast("double")
                        for i in range(2)
                    ]
                ),
            )
        )

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    def cosine(v: Column) -> Column:
        norms = F.sqrt(dot(v["a"], v["a"]) * dot(v["b"], v["b"]))
        return F.when(norms > 0, F.least(F.greatest(dot(v["a"], v["b"]) / norms, F.lit(0.0)), F.lit(1.0))).otherwise(0.0)

    return F.when(a == b, 1.0).otherwise(bind(F.struct(lanes(a).alias("a"), lanes(b).alias("b")), cosine))


def compare_with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each document, an edited version of it, and the next document.

    The next document is the one with the next higher ``doc_id``; after the
    last comes the first. In the edited text, the last quarter (rounded down)
    is replaced by as many characters from the start of the next document.
    ``doc_id`` must be unique; null texts count as empty. Returns ``doc_id``,
    ``text``, ``edited``, and the fingerprints ``own``, ``changed`` and
    ``following``.

    Whole texts are shuffled once; a neighbour gets only the characters it needs.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    lengths = docs.select("doc_id", F.char_length("text").alias("n_chars"))
    ranked, n = assign_keys_counted(lengths, ["doc_id"], "place", start=0)
    before = ranked.select(F.col("doc_id").alias("before"), F.floor(F.col("n_chars") / 4).cast("int").alias("wanted"), "place")
    links = before.withColumn("place", F.pmod(F.col("place") + 1, F.lit(max(n, 1)))).join(
        ranked.select("doc_id", "place"), "place"
    ).drop("place")

    own = docs.withColumn("own", fingerprint(F.col("text")))
    heads = own.join(links, "doc_id").select(
        F.col("before").alias("doc_id"),
        F.substring("text", F.lit(1), F.col("wanted")).alias("head"),
        F.col("own").alias("following"),
    )
    n_chars = F.char_length("text")
    kept = F.substring("text", F.lit(1), n_chars - F.floor(n_chars / 4).cast("int"))
    return (
        own.join(heads, "doc_id")
        .withColumn("edited", F.concat(kept, F.col("head")))
        .withColumn("changed", fingerprint(F.col("edited")))
        .select("doc_id", "text", "edited", "own", "changed", "following")
    )
