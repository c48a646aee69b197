"""Test each job against its reference SQL query on realistic, edge-case and empty tables."""

import pytest

from cartilha import jobs
from tests.support import STATEMENTS, assert_matches_statement

JOBS_WITH_SQL = [name for name in jobs.__all__ if name in STATEMENTS]


def matches_on(spark, data_dir):
    def check(name):
        assert_matches_statement(
            getattr(jobs, name)(spark, data_dir).toArrow(), STATEMENTS[name], data_dir
        )

    return check


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_result_on_sample_data(spark, sample, side_by_side, name):
    side_by_side(matches_on(spark, sample))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_result_on_edge_cases(spark, awkward, side_by_side, name):
    side_by_side(matches_on(spark, awkward))


@pytest.mark.parametrize("name", jobs.__all__)
def test_result_on_empty_tables(spark, empty, side_by_side, name):
    def check(name):
        if name in STATEMENTS:
            matches_on(spark, empty)(name)
        else:
            assert getattr(jobs, name)(spark, empty).isEmpty()

    side_by_side(check)
