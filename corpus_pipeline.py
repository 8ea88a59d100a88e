"""Clean and mix a corpus of documents for training.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
in the same columns; the last one returns the mixture. ``run`` writes every
stage's result and starts the next one from what was written, so a lost
executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinic_warehouse.llm import decontamination, line_dedup, mixing, quality, set_join
from clinic_warehouse.session import configure, new_run_root


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like those labelled good."""
    return quality.keep_selected(docs, configure(spark).read.parquet(f"{data_dir}/labels.parquet"))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that recur across them; ``n_chars`` is counted anew."""
    configure(spark)
    n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return line_dedup.drop_recurring_lines(docs).withColumn("n_chars", n_chars)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    configure(spark)
    return set_join.drop_similar(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, configure(spark).read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mixture: documents by pass and block."""
    configure(spark)
    return mixing.mix_sources(docs)


STAGES = [
    ("quality", select_quality),
    ("recurring lines", drop_recurring_lines),
    ("similar documents", drop_similar),
    ("benchmark passages", drop_contaminated),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir`` and return the mixture."""
    root = new_run_root(configure(spark), "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
