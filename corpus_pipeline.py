"""From raw documents to packed training sequences, one written table after each stage.

Each stage takes (spark, docs, folder) and returns the documents that stay, with
all their columns; the last one returns pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetry.llm import language, near_copies, packing, repetition, site_lines
from cinemetry.llm.tables import read_corpus
from cinemetry.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts that are too short or repeat themselves go."""
    return repetition.drop_repetitive(docs)


def language_id(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without letters, or in no language the model is sure of, go."""
    return language.drop_unclear(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that a source repeats on many pages go; the documents stay."""
    return site_lines.drop_site_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return near_copies.drop_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining texts, tokenized and packed into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's table lies in the shared folder."""
    target = work_dir(spark, "corpus")
    docs = read_corpus(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
