"""Test the generic operators against plain Python reference implementations."""

import math
import random
import statistics

import pytest

from cartilha.operators import clipping, joins, ordered
from cartilha.operators.chains import with_roots
from cartilha.operators.winners import greatest_per_key, least_per_key
from tests.brute_force import clipped
from tests.support import assert_same_rows, rows_of, values


@pytest.fixture
def scores(spark):
    """Yield (rows, DataFrame) with many tied scores in three groups, one large and one with a null key.

    AQE partition coalescing is disabled during the test so that a group spans multiple slices.
    """
    rng = random.Random(2)
    rows = [
        (number, rng.choice(["a", "a", "b", None]), rng.randrange(41) / 40)
        for number in range(400)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield rows, spark.createDataFrame(rows, "number int, key string, score double")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_greatest_and_least_per_key_order_null_lowest_and_nan_highest(spark):
    rows = [(None, 1.0, "one"), (None, math.nan, "nan"), (None, None, "null")]
    df = spark.createDataFrame(rows, "k int, v double, n string")
    assert values(greatest_per_key(df, ["k"], ["v"]), "n") == ["nan"]
    assert values(least_per_key(df, ["k"], ["v"]), "n") == ["null"]


def test_tie_breaking_is_independent_of_input_order(spark):
    rows = [(1, 0, None, 3), (1, 0, 3, None), (1, 0, 4, 4)]
    dfs = [
        spark.createDataFrame(data, "k int, v int, a int, b int").coalesce(1)
        for data in (rows, rows[::-1])
    ]
    assert len({greatest_per_key(df, ["k"], ["v"]).first() for df in dfs}) == 1


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, monkeypatch, scores, how):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 10)
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 1)
    fact_df = scores[1].unionAll(scores[1])
    dim_df = spark.createDataFrame(
        [("a", "first"), ("b", "second"), ("c", "unused")], "key string, name string"
    )
    assert_same_rows(
        joins.lookup(fact_df, dim_df, ["key"], how), fact_df.join(dim_df, "key", how)
    )


@pytest.mark.parametrize("zero", ["-0.0D", "0"])
def test_hot_key_matches_across_numeric_representations(spark, monkeypatch, zero):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 10)
    fact_df = spark.range(100).selectExpr("id", f"{zero} AS key")
    dim_df = spark.range(2).selectExpr("double(id) AS key")
    assert joins.lookup(fact_df, dim_df, ["key"], "inner").count() == 100


def test_size_estimate_uses_uncompressed_bytes(spark):
    df = spark.range(1000).selectExpr(
        "repeat('x', 5000) AS a", "array_repeat(id, 500) AS b", "string(NULL) AS c"
    )
    assert 6_000_000 < joins.estimate_size_bytes(df) < 10_000_000
    assert joins.estimate_size_bytes(df.limit(0)) == 0


def test_tied_rows_share_rank_and_leave_gaps(scores):
    rows, df = scores
    keyed_rows = [row for row in rows if row[1]]
    ranked_df = ordered.with_ranks(
        df.dropna(), "score", ordered.fixed_width_slice("score"), own=["key"]
    )
    expected = [
        (
            number,
            1 + sum(k == key and other > score for _, k, other in keyed_rows),
            sum(k == key for _, k, _ in keyed_rows),
        )
        for number, key, score in keyed_rows
    ]
    assert sorted(values(ranked_df, "number", "own_rank", "own_count")) == expected


@pytest.mark.parametrize("fixed", [True, False])
def test_quantiles_are_exact(scores, fixed):
    rows, df = scores
    freq_df = ordered.build_frequency_distribution(
        df,
        ["key"],
        "score",
        slices=ordered.fixed_width_slice("score") if fixed else None,
    )
    actual = (
        freq_df.groupBy("key")
        .agg(ordered.exact_median("score"), ordered.exact_percentile("score", 95))
        .collect()
    )
    assert len(actual) == 3
    for key, median, p95 in actual:
        group = sorted(score for _, row_key, score in rows if row_key == key)
        assert (median, p95) == (
            statistics.median(group),
            group[math.ceil(len(group) * 95 / 100) - 1],
        )


def test_trailing_sum_crosses_block_boundaries(monkeypatch, scores):
    monkeypatch.setattr(ordered, "_ROWS_PER_BLOCK", 10)
    result_df = ordered.with_trailing_sum(scores[1], ["number"], "number", 7)
    expected = {
        number: sum(range(number - 7, number)) if number >= 7 else None
        for number in range(400)
    }
    assert dict(values(result_df, "number", "trailing_sum")) == expected


def test_with_roots_resolves_deep_hierarchies_and_flags_cycles(spark):
    chain = {node: node - 1 for node in range(1, 300)}
    parents = {**chain, 500: None, 501: 500, 600: 601, 601: 602, 602: 600, 603: 600}
    result_df = with_roots(
        spark.createDataFrame(list(parents.items()), "id int, parent int"),
        "id",
        "parent",
    )
    assert {
        row[0]: row[1:] for row in values(result_df, "id", "root", "depth", "in_loop")
    } == {
        **{node: (0, node, False) for node in chain},
        500: (500, 0, False),
        501: (500, 1, False),
        **dict.fromkeys((600, 601, 602, 603), (None, None, True)),
    }


@pytest.mark.parametrize("bins", [clipping.BINS, 4])
def test_sigma_clip_matches_brute_force_regardless_of_bin_count(
    spark, monkeypatch, bins
):
    monkeypatch.setattr(clipping, "BINS", bins)
    rng = random.Random(3)
    groups = {
        "single": [0.3],
        "equal": [0.1] * 40,
        "ten": [0.5] * 9 + [1.0],
        "eleven": [0.5] * 10 + [1.0],
        "cascade": [0.0] * 30 + [1.0, 0.1, 0.01, 0.001, 0.00001],
        "tails": [
            min(1.0, abs(rng.gauss(0.5, 0.01 if i % 20 else 0.2))) for i in range(600)
        ],
    }
    df = spark.createDataFrame(
        [(name, x) for name, group in groups.items() for x in group],
        "k string, v double",
    )
    actual = rows_of(clipping.sigma_clip(df, ["k"], "v", 3, 1e-9))
    assert_same_rows(
        actual, [{"k": name, **clipped(group)} for name, group in groups.items()]
    )
