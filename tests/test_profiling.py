"""Test profiling estimates against exact counts, and the test sample against its source tables."""

import hashlib
import re
from collections import defaultdict
from datetime import timedelta

import pytest

from cartilha import jobs
from cartilha.profiling.columns import LARGE_SOURCES
from cartilha.profiling.sample import SAMPLES_FOLDER
from tests.rows import event
from tests.support import assert_same_rows, at, read_rows, rows_of


@pytest.fixture
def many_codes(awkward, given) -> str:
    """Write the edge-case rows and, after days with no events, more distinct codes than a sketch counts exactly."""
    burst_events = [
        event(
            i,
            id_municipio=str(i),
            taxa_alfabetizacao=i / 60_000,
            _ingestion_timestamp=at(8, 20 + i % 9),
        )
        for i in range(60_000)
    ]
    given(
        **{
            name: read_rows(awkward, name)
            for name in ("avaliacao_alfabetizacao", "eventos_streaming")
        }
    )
    return given(eventos_streaming=burst_events)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_approx_profile_is_within_error_bounds(spark, many_codes):
    groups = defaultdict(list)
    for table in ("avaliacao_alfabetizacao", "eventos_streaming"):
        for row in read_rows(many_codes, table):
            groups[
                table, row["sigla_uf"] and row["sigla_uf"].strip(" ").upper()
            ].append(row)

    profiles = {
        (row["table_name"], row["sigla_uf"]): row
        for row in rows_of(jobs.approx_source_profile(spark, many_codes))
    }
    assert profiles.keys() == groups.keys()
    for key, rows in groups.items():
        profile = profiles[key]
        rates = [
            rate
            for row in rows
            if (rate := row["taxa_alfabetizacao"]) is not None and 0 <= rate <= 1
        ]
        assert (profile["row_count"], profile["rate_count"]) == (len(rows), len(rates))
        assert profile["distinct_municipalities"] == approx_count(
            len({row["id_municipio"] for row in rows} - {None})
        )
        assert profile["distinct_files"] == approx_count(
            len({row["_source_file"] for row in rows})
        )
        for percentile in (25, 50, 75):
            estimate = profile[f"rate_p{percentile}"]
            assert (estimate is None) == (not rates)
            assert 100 * sum(rate < estimate for rate in rates) <= (
                percentile + 1
            ) * len(rates)
            assert 100 * sum(rate <= estimate for rate in rates) >= (
                percentile - 1
            ) * len(rates)


def test_rolling_coverage_is_within_error_bounds(spark, many_codes):
    codes_by_date = defaultdict(list)
    for row in read_rows(many_codes, "eventos_streaming"):
        code = "" if row["id_municipio"] is None else row["id_municipio"].rjust(7, "0")
        codes_by_date[row["_ingestion_timestamp"].date()] += (
            [code] if re.fullmatch("[0-9]{7}", code) else []
        )

    actual = rows_of(jobs.approx_rolling_coverage(spark, many_codes))
    assert (
        len({row["ingestion_date"] for row in actual})
        == len(actual)
        == (max(codes_by_date) - min(codes_by_date)).days + 1
    )
    for row in actual:
        assert row["events"] == len(codes_by_date[row["ingestion_date"]])
        for days in (1, 7, 30):
            window_codes = {
                code
                for lag in range(days)
                for code in codes_by_date[row["ingestion_date"] - timedelta(lag)]
            }
            assert row[f"covered_{days}d"] == approx_count(len(window_codes))


def test_sample_is_versioned_and_preserves_all_rows_of_sampled_municipalities(
    spark, sample, lake
):
    def is_sampled(code):
        return code is not None and hashlib.sha256(
            code.rjust(7, "0").encode()
        ).hexdigest().startswith("0")

    for _ in range(2):
        assert not jobs.versioned_test_sample(spark, sample, lake).isEmpty()
    for name in LARGE_SOURCES:
        expected = [
            row for row in read_rows(sample, name) if is_sampled(row["id_municipio"])
        ]
        assert_same_rows(
            spark.read.parquet(f"{lake.path(SAMPLES_FOLDER)}/v0002/{name}.parquet"),
            expected,
        )
