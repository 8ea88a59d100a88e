"""Corpus queries: each takes ``(spark, data_dir)`` and applies one operator to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinic_warehouse.llm import (
    decontamination,
    fingerprints,
    host_rules,
    lexical_search,
    line_dedup,
    mixing,
    paragraph_dedup,
    quality,
    set_join,
    token_counts,
    toxicity,
    url_rules,
)
from clinic_warehouse.session import configure

TOKEN_LIMIT = 4096
TOXIC_FROM = 0.3
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, to find those longer than a model's context."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _table(spark, data_dir, "documents")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), model).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the crawl rules allow or block, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.match_url_rules(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of documents and of edited versions, and how alike they are."""
    compared = fingerprints.compare_with_next(_table(spark, data_dir, "documents"))
    own, changed, following = F.col("own"), F.col("changed"), F.col("following")
    return compared.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(own).alias("fingerprint"),
        fingerprints.as_text(changed).alias("edited_fingerprint"),
        fingerprints.likeness(own, changed).alias("near_edited"),
        fingerprints.likeness(own, following).alias("near_next"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is taken from benchmark items, and from how many."""
    docs, items = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    return decontamination.contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by similar wording, to keep one of each group."""
    return set_join.similar_documents(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share, with the copies to remove."""
    return paragraph_dedup.repeated_passages(_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a training run reads in which block, with small sources repeated."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select("doc_id", "source", "pass", "block")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt without a quarter of the labels, held out to test it."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    score = toxicity.toxicity(docs, labels.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like those labelled good, drawn by importance."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return quality.select_documents(docs.select("doc_id", "text"), labels).select("doc_id", "log_weight", "selected")


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that recur across them."""
    return line_dedup.drop_recurring_lines(_table(spark, data_dir, "documents")).select("doc_id", "text")


def documents_by_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep by rules on their text and on the sources they come from."""
    return host_rules.judge_documents(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def documents_by_benchmark_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share the most, and the rarest, words with each benchmark item."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
