"""Reports that run each operator on a full table with standard settings, giving one summary row per document or page.

Long results are reduced to digests so that two runs or two engines can be compared row by row. Input tables are read
from `<data_dir>/<name>.parquet`: `documents` (doc_id, text, lang), `benchmark` (item_id, text) and `pages` (page_id,
url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm import byte_bpe, warc
from cartilha.llm.decontamination import Benchmark, find_leaks
from cartilha.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from cartilha.llm.frames import sanitized_text
from cartilha.llm.language_id import identify_languages, train_language_classifier
from cartilha.llm.lm_scoring import score_texts, train_language_model
from cartilha.llm.minhash import MinHash
from cartilha.llm.near_dedup import find_near_duplicates
from cartilha.llm.secret_scan import GENERIC_RULES, BlobLedger, scan_history
from cartilha.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    judge_urls,
    train_url_model,
)
from cartilha.llm.vocabulary import read_ranks
from cartilha.session import scratch_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, folds: int) -> Column:
    """Return a deterministic, hash-based predicate for membership in `fold`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """List the secrets in each document as `kind:start:end`, with counts and a digest of the generic rule matches.

    Pass the `ledger_dir` of an earlier run to scan incrementally, covering only new texts and new rules.
    """

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)),
            ",",
        )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda x: x.kind.isin(*kinds))

    ledger = BlobLedger(spark, ledger_dir or scratch_path(spark, "ledger"))
    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return scan_history(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), ledger
    ).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_findings(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram or by a full match of a shorter item."""
    benchmark = Benchmark(read_table(spark, data_dir, "benchmark"))
    return find_leaks(read_table(spark, data_dir, "documents"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is excluded from training and marked `held_out`."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, 5)
    )
    classifier = train_language_classifier(documents.where("NOT held_out"))
    return identify_languages(documents, classifier).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def tokenize_documents(
    documents: DataFrame, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's `token_ids`, its token count, and digests of the ids and the decoded bytes."""
    ranks = read_ranks(documents.sparkSession, ranks_path)
    return byte_bpe.encode(
        documents.select("doc_id", "text"), ranks, verify=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_digests(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and the decoded bytes."""
    return tokenize_documents(
        read_table(spark, data_dir, "documents"), ranks_path
    ).drop("token_ids")


def language_model_scores(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Score each document with unigram and attention models. One of seven folds is `held_out` from training."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(2, 7).alias("held_out"), "text"
    )
    model = train_language_model(
        documents.where("NOT held_out"), read_ranks(spark, ranks_path)
    )
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    scored = score_texts(documents, model)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "n_subwords",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to a model trained on rule labels."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = judge_urls(
        pages, train_url_model(apply_rules(pages, URL_RULES)), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to deduplicated WARC files, read them back, and report how each page was stored."""
    path = archive_dir or scratch_path(spark, "archives")
    warc.write_archives(
        warc.pages_to_captures(read_table(spark, data_dir, "pages")), path
    )
    records = warc.resolve_revisits(warc.read_archives(spark, path))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and mark the longest in each group as kept."""
    documents = read_table(spark, data_dir, "documents")
    digest = F.sha2(remove_whitespace(sanitized_text("text")), 256).alias("text_sha256")
    groups = find_exact_duplicates(documents.select("doc_id", "text", digest))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates and mark the document with the smallest id in each cluster as kept.

    Documents are linked transitively when their three-word shingle sets have a Jaccard similarity of at least 0.85.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_near_duplicates(
        documents, MinHash(shingle_words=3, threshold=0.85)
    ).drop("text")
