"""Corpus preprocessing pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last return
the columns of `documents`. `sf_dir` contains `documents.parquet` and `benchmark.parquet`.

Edge cases: null and empty texts are dropped in the first stage, and duplicate rows are removed in the second.
Ties are broken by smallest id, nulls last. Texts are never truncated, extra columns pass through regardless of
name, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from cartilha.llm.decontamination import Benchmark, remove_leaks
from cartilha.llm.exact_dedup import drop_exact_duplicates
from cartilha.llm.language_id import (
    has_letter,
    filter_by_language_confidence,
    train_language_classifier,
)
from cartilha.llm.near_dedup import drop_near_duplicates
from cartilha.llm.reports import read_table, tokenize_documents
from cartilha.session import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the documents' labels and drop texts that match no known language.

    If no text is labelled there is no training data, so only texts containing no letters are dropped.
    """
    classifier = train_language_classifier(docs)
    return (
        filter_by_language_confidence(docs, classifier)
        if classifier.languages
        else docs.where(has_letter("text"))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster.

    Clusters are connected components of texts whose five-word shingle sets meet an 80% similarity threshold.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages from the texts and drop texts that are mostly benchmark content."""
    return remove_leaks(
        docs, Benchmark(read_table(spark, sf_dir, "benchmark")), length_col="n_chars"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every text, then decode and hash it as a round-trip check on the token ids."""
    return tokenize_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
