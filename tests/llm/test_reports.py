"""Tests for the full-table reports against their reference SQL and on empty inputs."""

import pyarrow.parquet as pq
import pytest

from cartilha.llm import reports
from tests.support import STATEMENTS, assert_matches_statement, read_rows, rows_of

REPORTS_WITH_SQL = [
    "benchmark_overlap",
    "url_verdicts",
    "archived_pages",
    "exact_duplicates",
    "near_duplicates",
]
REPORTS_WITHOUT_SQL = [
    "secret_findings",
    "language_predictions",
    "token_digests",
    "language_model_scores",
]


@pytest.fixture(scope="module")
def no_rows(sample, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("no_rows")
    for name in ("documents", "benchmark", "pages"):
        pq.write_table(
            pq.read_schema(f"{sample}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(spark, sample, side_by_side, name):
    def check(name):
        assert_matches_statement(
            getattr(reports, name)(spark, sample).toArrow(), STATEMENTS[name], sample
        )

    side_by_side(check)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL + REPORTS_WITHOUT_SQL)
def test_report_is_empty_for_empty_inputs(spark, no_rows, side_by_side, name):
    def check(name):
        assert getattr(reports, name)(spark, no_rows).collect() == []

    side_by_side(check)


def test_language_predictions_are_accurate_on_held_out_documents(spark, larger_sample):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(larger_sample, "documents")
    }
    predictions = rows_of(reports.language_predictions(spark, larger_sample))
    held_out = [row for row in predictions if row["held_out"]]
    assert len(predictions) == len(true_labels) and len(held_out) > 150
    assert sum(
        row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out
    ) >= 0.98 * len(held_out)
    assert sum(row["rejected"] for row in predictions) <= 0.01 * len(predictions)
