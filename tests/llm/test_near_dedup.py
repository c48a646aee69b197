"""Tests for near-duplicate detection and connected components against brute-force references."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from cartilha.llm import near_dedup
from cartilha.llm.components import connected_components
from cartilha.llm.minhash import MinHash
from cartilha.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from cartilha.operators import joins
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_df,
    keeps_clashing_columns,
    generate_prose,
    with_clashing_columns,
    words,
)

STRICT_MINHASH = MinHash(shingle_words=3, threshold=0.85)


def label_connected_components(node_count: int, edges) -> list[int]:
    labels = list(range(node_count))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def replace_random_words(
    base_words: list[str], edit_count: int, rng: random.Random, vocabulary: int = 10**9
) -> list[str]:
    edit_indices = set(rng.sample(range(len(base_words)), edit_count))
    return [
        f"e{rng.randrange(vocabulary)}" if index in edit_indices else word
        for index, word in enumerate(base_words)
    ]


def assert_matches_brute_force(spark, texts, minhash, **options):
    shingle_size = minhash.shingle_words
    shingle_sets = []
    for tokens in ((text or "").encode().lower().split() for text in texts):
        shingle_sets.append(
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(1, len(tokens) - shingle_size + 1))
            }
            - {()}
        )
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in enumerate(shingle_sets)
            if shingles
        ],
        2,
    )
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if Fraction(len(x & y), len(x | y)) >= minhash.threshold
    ]
    rows = collect_sorted_by_id(
        find_near_duplicates(make_documents(spark, texts), minhash, **options)
    )
    assert [row["component_id"] for row in rows] == label_connected_components(
        len(texts), edges
    )
    assert [row["n_shingles"] for row in rows] == list(map(len, shingle_sets))
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)


@pytest.mark.parametrize(
    "minhash, block_bytes", [(STRICT_MINHASH, 10_000), (MinHash(), 10**6)]
)
def test_finds_all_near_duplicates_in_large_buckets(spark, minhash, block_bytes):
    rng, base_words = random.Random(1), words(1, 100)
    variants = [
        replace_random_words(base_words, rng.randint(1, 5), rng, vocabulary=2)
        for _ in range(150)
    ]
    derived_variants = [
        replace_random_words(variant, rng.randint(1, 3), rng) for variant in variants
    ]
    sliding_windows = [words(2, 400)[start : start + 100] for start in range(0, 200, 7)]
    texts = [
        *map(" ".join, variants + derived_variants + sliding_windows),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A\tb",
        "a B",
        "a b a",
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, minhash, block_bytes=block_bytes)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    boundary_texts = [
        generate_prose(seed, count + 2)
        for seed in range(40)
        for count in (100, 85 - seed % 2)
    ]
    long_text = generate_prose(50, 60_000)
    assert_matches_brute_force(
        spark,
        [
            *boundary_texts,
            long_text,
            f"{long_text} end",
            f"{long_text} {generate_prose(51, 20_000)}",
        ],
        STRICT_MINHASH,
    )


def test_large_cluster_and_shared_passage_need_no_tiled_comparisons(spark, monkeypatch):
    tiled_row_counts = []
    original_tile_links = near_dedup._tile_links
    monkeypatch.setattr(
        near_dedup,
        "_tile_links",
        lambda *args: tiled_row_counts.append(args[0].count())
        or original_tile_links(*args),
    )
    rng, base_words = random.Random(2), words(1, 120)
    cluster = [
        base_words,
        *(replace_random_words(base_words, 1, rng) for _ in range(1000)),
    ]
    shared_passage_docs = [words(2, 60) + words(seed, 40) for seed in range(10, 510)]
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, map(" ".join, cluster + shared_passage_docs))
    )
    assert deduplicated_df.count() == 1 + len(
        shared_passage_docs
    ) and tiled_row_counts == [0]


def test_handles_null_and_duplicate_ids(spark):
    text = generate_prose(1, 100)
    other_text = generate_prose(2, 100)
    rows = [
        (None, text),
        (5, text + " x"),
        (5, text + " x"),
        (5, other_text),
        (None, "alone"),
        (6, None),
        (7, None),
    ]
    df = with_clashing_columns(make_df(spark, "doc_id long, text string", rows))
    deduplicated_df = drop_near_duplicates(df)
    assert sorted(
        (tuple(row[:2]) for row in deduplicated_df.collect()), key=repr
    ) == sorted(rows[2:], key=repr)
    assert deduplicated_df.columns == df.columns and keeps_clashing_columns(
        deduplicated_df
    )


def test_signatures_estimate_jaccard_similarity():
    signatures = [
        [STRICT_MINHASH.sketch(generate_prose(seed, count))[2] for count in (202, 102)]
        for seed in range(100)
    ]
    similarities = [STRICT_MINHASH.agreement(*pair).mean() for pair in signatures]
    assert (
        sum(similarities) / 100 == pytest.approx(0.5, abs=0.015)
        and min(similarities) > 0.35
    )


def test_connected_components_on_path_star_and_random_graphs(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 40)
    rng = random.Random(3)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *((199, leaf) for leaf in range(100, 200)),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    actual = connected_components(
        make_df(spark, "a long, b long", [*edges, *edges[:9], (None, 1)])
    ).collect()
    assert sorted(actual) == [
        (node, label)
        for node, label in enumerate(label_connected_components(400, edges))
        if label < node
    ]
