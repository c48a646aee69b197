"""Test the pipeline stages on sample documents mixed with synthetic invalid text, duplicates and benchmark leaks."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cartilha.llm.decontamination import Benchmark, find_leaks
from cartilha.llm.reports import read_table
from cartilha.session import materialize
from tests.llm.texts import collect_sorted_by_id, with_clashing_columns
from tests.support import read_rows


def corpus(corpus_dir, sample: str, documents: list[dict]) -> str:
    schema = pq.read_schema(f"{sample}/documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(documents, schema), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        pq.read_table(f"{sample}/benchmark.parquet"), corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture
def planted(sample) -> dict[str, dict]:
    source_doc = max(
        read_rows(sample, "documents"), key=lambda row: len(set(row["text"].split()))
    )
    words = source_doc["text"].split()[::-1]
    benchmark_text = read_rows(sample, "benchmark")[0]["text"]
    texts = {
        "clean": " ".join(words[:300]),
        "null": None,
        "no_letter": "12345 ###",
        "copy": " ".join(words[:300]).replace(" ", "\n"),
        "near_copy": " ".join(words[:290]),
        "leak": " ".join([*words[300:600], benchmark_text]),
    }
    return {
        name: {"doc_id": 1000 + index, "text": text}
        for index, (name, text) in enumerate(texts.items())
    }


def test_each_stage_removes_its_target_defect(spark, sample, planted, tmp_path):
    corpus_dir = corpus(
        tmp_path,
        sample,
        [*read_rows(sample, "documents"), *planted.values(), planted["clean"]],
    )
    docs_df, removed_by_stage = (
        with_clashing_columns(read_table(spark, corpus_dir, "documents")),
        [],
    )
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        docs_by_id = {row["doc_id"]: row for row in collect_sorted_by_id(docs_df)}
        removed_by_stage.append(
            [name for name, row in planted.items() if row["doc_id"] not in docs_by_id]
        )
        assert docs_df.dtypes == input_dtypes
    assert removed_by_stage == [list(planted)[1:end] for end in (3, 4, 5, 5)]
    assert (
        len(docs_by_id) == docs_df.count() > 170
        and docs_by_id[1000]["text"] == planted["clean"]["text"]
    )
    assert (
        docs_by_id[1005]["n_chars"]
        == len(docs_by_id[1005]["text"])
        < len(planted["leak"]["text"])
    )
    assert (
        find_leaks(docs_df, Benchmark(read_table(spark, corpus_dir, "benchmark")))
        .where("n_hit > 0")
        .isEmpty()
    )

    digests = {
        doc_id: hashlib.sha256(row["text"].encode()).hexdigest()
        for doc_id, row in docs_by_id.items()
    }
    assert {
        row["doc_id"]: row["decoded_sha256"]
        for row in collect_sorted_by_id(corpus_pipeline.run(spark, corpus_dir))
    } == digests


def test_empty_corpus_produces_no_tokens(spark, sample, tmp_path):
    assert corpus_pipeline.run(spark, corpus(tmp_path, sample, [])).isEmpty()


def test_language_filter_retains_unlabeled_corpus(spark, sample, planted, tmp_path):
    corpus_dir = corpus(tmp_path, sample, list(planted.values()))
    filtered_df = corpus_pipeline.identify_language(
        spark, read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    assert [row["doc_id"] for row in collect_sorted_by_id(filtered_df)] == [
        1000,
        1003,
        1004,
        1005,
    ]
