"""Test exact deduplication by block ID against a reference that groups by full text."""

import random
import re
from collections import defaultdict

import pytest

from cartilha.llm import exact_dedup
from cartilha.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_df,
    keeps_clashing_columns,
    generate_prose,
    with_clashing_columns,
)


def assert_grouped_by_whole_text(spark, texts, **kwargs):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    expected = sorted(
        (doc_id, min(group)[1], len(group))
        for group in groups.values()
        for _, doc_id in group
    )
    results = collect_sorted_by_id(
        find_exact_duplicates(make_documents(spark, texts), **kwargs)
    )
    assert [
        (row["doc_id"], row["keep_id"], row["group_size"]) for row in results
    ] == expected
    assert all(row["kept"] == (row["doc_id"] == row["keep_id"]) for row in results)


@pytest.mark.parametrize("bucket_bits", [0, 24])
def test_block_ids_match_iff_texts_match(spark, monkeypatch, stored_plans, bucket_bits):
    monkeypatch.setattr(exact_dedup, "_BUCKET_BITS", bucket_bits)
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaé \n", k=rng.randint(0, 14))) for _ in range(800)]
    assert_grouped_by_whole_text(
        spark,
        [*EDGE_CASE_TEXTS, *texts, *("a" * size for size in range(34))],
        block_bytes=3,
    )
    assert not re.search("Python|Arrow|Pandas", "".join(stored_plans))


def test_skewed_blocks_use_broadcast_join(spark, stored_plans):
    texts = [
        *["same text"] * 900,
        *(f"same {index}" for index in range(200)),
        "same  text",
    ]
    assert_grouped_by_whole_text(spark, texts, block_bytes=4)
    assert (
        "BroadcastHashJoin" in stored_plans[0]
        and "BroadcastHashJoin" in stored_plans[1]
    )


def test_distinguishes_long_texts_with_different_suffixes(spark):
    text = generate_prose(1, 150_000)
    assert_grouped_by_whole_text(
        spark, [text, text + "x", text.replace(" ", "\r\n")], block_bytes=65_536
    )


def test_handles_null_and_duplicate_ids(spark):
    rows = [(None, "a"), (1, "a"), (1, "a"), (1, "b"), (None, "c"), (2, None), (3, "")]
    df = with_clashing_columns(make_df(spark, "doc_id long, text string", rows))
    groups_df = find_exact_duplicates(df)
    deduped_df = drop_exact_duplicates(df)
    assert {
        (row.doc_id, row.text): (row.keep_id, row.group_size)
        for row in groups_df.collect()
    } == {
        **{(None, "a"): (1, 2), (1, "a"): (1, 2), (1, "b"): (1, 1)},
        **{(None, "c"): (None, 1), (2, None): (2, 2), (3, ""): (2, 2)},
    }
    assert sorted((tuple(row[:2]) for row in deduped_df.collect()), key=repr) == [
        (1, "a"),
        (1, "b"),
        (2, None),
        (None, "c"),
    ]
    assert (
        deduped_df.columns == df.columns
        and keeps_clashing_columns(deduped_df)
        and keeps_clashing_columns(groups_df)
    )
