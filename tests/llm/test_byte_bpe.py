"""Test that chunked BPE encoding matches tiktoken on unchunked text and that decoding round-trips."""

import base64
import random
import sys

import pytest
import regex
import tiktoken

from cartilha.llm.byte_bpe import SPLIT_PATTERN, decode, encode
from cartilha.llm.vocabulary import read_ranks
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_df,
    keeps_clashing_columns,
    generate_prose,
    with_clashing_columns,
)

FRAGMENTS = [
    "'s",
    "'ll",
    "'",
    "l",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\xa0",
    "\x1c",
    "word",
    "É",
    "中文",
    "😀",
    "12345",
    "!",
]
THREE_DIGIT_PATTERN = r" ?\p{L}+|\p{N}{1,3}|[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 90))) for _ in range(400)
    ]
    repetitive_texts = [f"a {fragment * 150}'s b" for fragment in FRAGMENTS]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *repetitive_texts,
        "<|endoftext|>",
        *(("ab " * 30)[:n] for n in range(90)),
    ]


def assert_matches_tiktoken(encoded_df, ranks, expected_count, pattern=SPLIT_PATTERN):
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    rows = collect_sorted_by_id(decode(encoded_df, ranks))
    assert len(rows) == expected_count
    assert (
        "decoded" not in encoded_df.columns or collect_sorted_by_id(encoded_df) == rows
    )
    for row in rows:
        assert row["token_ids"] == reference_encoding.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


@pytest.mark.parametrize(
    "pattern, chunk, overlap",
    [(SPLIT_PATTERN, 24, 16), (SPLIT_PATTERN, 7, 7), (THREE_DIGIT_PATTERN, 25, 12)],
    ids=["wide_overlap", "narrow_overlap", "pattern_that_stays_out_of_step"],
)
def test_chunked_encoding_matches_tiktoken(spark, ranks, pattern, chunk, overlap):
    texts = make_edge_case_texts()
    chunk_options = {"chunk_chars": chunk, "overlap_chars": overlap}
    encoded_df = encode(
        make_documents(spark, texts),
        ranks,
        pattern=pattern,
        **chunk_options,
        verify=True,
    )
    assert_matches_tiktoken(encoded_df, ranks, len(texts), pattern)


def test_encodes_long_texts_with_duplicate_rows_and_null_ids(spark, ranks):
    long_text = generate_prose(1, 40_000)
    rows = [
        (1, long_text),
        (1, long_text),
        (None, long_text[5:]),
        (2, "ab" * 20_000),
        (3, "short"),
    ]
    assert_matches_tiktoken(
        encode(make_df(spark, "doc_id long, text string", rows), ranks), ranks, 5
    )


def test_pretokenization_matches_tiktoken_for_all_assigned_code_points(spark, ranks):
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # `'s` is one token after a letter or number, but two after any other symbol.
    texts = [
        "'s".join(assigned_chars[start : start + 8_000])
        for start in range(0, len(assigned_chars), 8_000)
    ]
    assert_matches_tiktoken(
        encode(make_documents(spark, texts), ranks), ranks, len(texts)
    )


def test_decode_handles_edge_case_token_ids(spark, ranks):
    token_id_lists = [
        [],
        None,
        [ranks[b"\xf0"]],
        [0, None],
        [-1],
        [50_256],
        [ranks[b"a"], ranks[b" b"]],
    ]
    decoded_df = decode(
        make_df(spark, "doc_id long, token_ids array<int>", enumerate(token_id_lists)),
        ranks,
    )
    assert [row["decoded"] for row in collect_sorted_by_id(decoded_df)] == [
        b"",
        None,
        b"\xf0",
        None,
        None,
        None,
        b"a b",
    ]


def test_preserves_other_columns(spark, ranks):
    docs_df = with_clashing_columns(
        make_documents(spark, ["short", generate_prose(1, 30)])
    )
    assert keeps_clashing_columns(
        decode(encode(docs_df, ranks, chunk_chars=32, overlap_chars=16), ranks)
    )


def test_rejects_vocabulary_with_missing_byte_tokens(spark, tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="256 bytes"):
        read_ranks(spark, str(tmp_path / "ranks"))
