"""Test the suffix automaton and benchmark leak detection against brute-force implementations."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.llm.decontamination import (
    Benchmark,
    LeakThresholds,
    find_leaks,
    remove_leaks,
)
from cartilha.llm.frames import sanitized_text
from cartilha.llm.suffix_automaton import SuffixAutomaton
from cartilha.llm.window_filter import WindowFilter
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


def make_benchmark(spark, texts, *args, **kwargs) -> Benchmark:
    return Benchmark(
        make_df(spark, "item_id long, text string", enumerate(texts)), *args, **kwargs
    )


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.text("abc", max_size=10), max_size=4), st.text("abcd", max_size=25))
def test_automaton_finds_longest_match_at_each_position(sequences, text):
    length_by_end = {
        end: length for end, length, _ in SuffixAutomaton(sequences).matches(text, 1)
    }
    for end in range(1, len(text) + 1):
        match_lengths = [
            size
            for size in range(1, end + 1)
            if any(text[end - size : end] in seq for seq in sequences)
        ]
        assert length_by_end.get(end, 0) == max(match_lengths, default=0)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.tuples(st.text("abc", max_size=10), st.integers(1, 5)), max_size=4),
    st.lists(st.text("abcd", max_size=12), max_size=5),
    st.sampled_from([1, 4096]),
)
def test_filter_has_no_false_negatives_and_false_positives_only_when_undersized(
    items, texts, size_bytes
):
    prefilter = WindowFilter(size_bytes)
    prefilter.add(
        [list(map(str.encode, item)) for item, _ in items], [size for _, size in items]
    )
    ngrams = {
        item[start : start + size]
        for item, size in items
        for start in range(len(item) - size + 1)
    }
    for text, flagged in zip(
        texts,
        prefilter.suspects([list(map(str.encode, doc)) for doc in texts]),
        strict=True,
    ):
        has_match = any(ngram in text for ngram in ngrams)
        assert flagged == has_match or (flagged and size_bytes == 1)


@pytest.mark.parametrize(
    "filter_bytes, suspects",
    [(10_000, range(1, 13)), (1, [112])],
    ids=["roomy", "overfilled"],
)
def test_sharded_search_prefilters_candidates_without_missing_leaks(
    spark, filter_bytes, suspects
):
    items = [generate_prose(seed, 30) for seed in range(12)]
    clean_texts = [generate_prose(seed, 200) for seed in range(50, 150)]
    docs_df = make_documents(
        spark, [*(f"before {item} after" for item in items), *clean_texts, None]
    )
    benchmark = make_benchmark(
        spark, items, shard_bytes=1_000, filter_bytes=filter_bytes
    )
    assert benchmark.suspects(docs_df, sanitized_text("text")).count() in suspects
    assert [
        row["n_hit"] for row in collect_sorted_by_id(find_leaks(docs_df, benchmark))
    ] == [30] * 12 + [0] * 101


@pytest.mark.parametrize("shard_bytes", [1_000, 100_000], ids=["sharded", "whole"])
def test_automata_and_filter_are_built_on_executors(spark, monkeypatch, shard_bytes):
    driver_pid = os.getpid()

    def forbid_on_driver(method):
        def wrapper(*args):
            if os.getpid() == driver_pid:
                raise AssertionError("built outside a task")
            return method(*args)

        return wrapper

    monkeypatch.setattr(
        SuffixAutomaton, "_extend", forbid_on_driver(SuffixAutomaton._extend)
    )
    monkeypatch.setattr(WindowFilter, "add", forbid_on_driver(WindowFilter.add))
    items = [generate_prose(seed, 30) for seed in range(12)]
    benchmark = make_benchmark(spark, items, shard_bytes=shard_bytes)
    results = collect_sorted_by_id(
        find_leaks(make_documents(spark, [*items, " ".join(items)]), benchmark)
    )
    item_ids = list(map(str, range(12)))
    assert [row["item_ids"] for row in results] == [
        *([item_id] for item_id in item_ids),
        sorted(item_ids),
    ]
    assert [
        row["n_hit"]
        for row in collect_sorted_by_id(
            find_leaks(make_documents(spark, ["clean"]), benchmark)
        )
    ] == [0]


@pytest.mark.parametrize(
    "limits, shard_bytes",
    [
        (LeakThresholds(), 10_000),
        (LeakThresholds(6, 0.7), 10_000),
        (LeakThresholds(), 400),
    ],
)
def test_leaks_match_brute_force(spark, limits, shard_bytes):
    rng = random.Random(1)
    items = [words(seed, rng.randint(5, 25), vocabulary=2) for seed in range(25)]
    texts = [
        words(seed, rng.randint(0, 80), vocabulary=2 + seed % 2)
        for seed in range(100, 200)
    ]
    benchmark = make_benchmark(
        spark, map(" ".join, items), limits, shard_bytes=shard_bytes
    )
    assert (benchmark.shards > 1) == (shard_bytes == 400)

    for row, text in zip(
        collect_sorted_by_id(
            find_leaks(make_documents(spark, map(", ".join, texts)), benchmark)
        ),
        texts,
        strict=True,
    ):
        hit_positions, leaked_ids = set(), set()
        for item_id, item in enumerate(items):
            size = limits.window(len(item))
            ngrams = [
                item[start : start + size] for start in range(len(item) - size + 1)
            ]
            for start in (
                start
                for start in range(len(text))
                if text[start : start + size] in ngrams
            ):
                hit_positions.update(range(start, start + size))
                leaked_ids.add(str(item_id))
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(text),
            len(hit_positions),
            sorted(leaked_ids),
        )
        span_words = [
            word
            for span in row["spans"]
            for word in row["text"][span["start"] : span["end"]].split(", ")
        ]
        assert span_words == [text[position] for position in sorted(hit_positions)]


def test_handles_edge_case_texts_and_benchmark_items(spark):
    items_df = make_df(
        spark,
        "item_id long, text string",
        [(1, None), (2, "?!"), (None, "X"), (3, "école"), (3, "école")],
    )
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 300_000) + " école"]
    results = collect_sorted_by_id(
        find_leaks(make_documents(spark, texts), Benchmark(items_df))
    )
    assert [(row["n_words"], row["n_hit"], row["item_ids"]) for row in results] == [
        *[(0, 0, [])] * 3,
        *[
            (1, 1, []),
            (1, 0, []),
            (3, 1, ["3"]),
            (2, 0, []),
            (40, 0, []),
            (300_001, 1, ["3"]),
        ],
    ]


def test_removes_leaks_iteratively_until_none_remain(spark):
    item_words = words(1, 12)
    clean_text = generate_prose(2, 40)
    leak = " ".join(item_words)
    nested_leak = " ".join([*item_words[:6], "SHORT item", *item_words[6:]])
    texts = [
        clean_text,
        None,
        f"{clean_text} 😀 {leak.upper()}.",
        f"{clean_text} ({nested_leak})",
        f"only {leak}",
    ]
    df = make_df(
        spark,
        "doc_id long, text string, n_chars long",
        [(i, text, -1) for i, text in enumerate(texts)],
    )
    cleaned_df = remove_leaks(
        df.union(df.limit(1)),
        make_benchmark(spark, [leak, "short item"]),
        length_col="n_chars",
    )
    assert cleaned_df.dtypes == df.dtypes
    assert [
        (row["text"], row["n_chars"]) for row in collect_sorted_by_id(cleaned_df)
    ] == [
        *[(clean_text, -1), (clean_text, -1), (None, -1)],
        *[
            (f"{clean_text} 😀 .", len(clean_text) + 4),
            (f"{clean_text} ()", len(clean_text) + 3),
        ],
    ]


def test_preserves_other_columns(spark):
    df = with_clashing_columns(make_documents(spark, ["a b c leak", "d"]))
    benchmark = make_benchmark(spark, ["leak"])
    assert keeps_clashing_columns(find_leaks(df, benchmark)) and keeps_clashing_columns(
        remove_leaks(df, benchmark)
    )
