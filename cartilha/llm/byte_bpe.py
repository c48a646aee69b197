"""Byte-level BPE encoding and decoding, with long texts encoded in overlapping chunks.

A regex pre-tokenizes text into *pieces*, and BPE merges are applied to each piece independently. Long texts are split
into overlapping chunks that are pre-tokenized by separate tasks. A chunk may start inside a piece, so its first
boundaries can be wrong, but it agrees with the previous chunk from their first shared boundary, the *sync point*,
onward. Encoding the pieces between each chunk's sync points yields exactly the same IDs as encoding the whole text.
"""

import sys
from collections.abc import Mapping
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.llm.frames import (
    with_row_id,
    sanitized_text,
    with_batch_results,
    with_row_results,
)
from cartilha.llm.piece_merges import PieceMerger
from cartilha.llm.ragged import Ragged
from cartilha.operators.columns import column, temp_column_name
from cartilha.session import materialize

# Pre-tokenization pattern used by the 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256

# Maximum number of characters after a piece that can affect where it ends.
_LOOKAHEAD = 2

_UNASSIGNED_CHAR = "\uffff"


@cache
def _unknown_to_tiktoken() -> frozenset[str]:
    """Return the characters that `regex` recognizes but that are newer than tiktoken's Unicode tables."""
    assigned_chars = regex.sub(
        r"[\p{Cn}\p{Co}\p{Cs}]+", "", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    unassigned_encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(
        bytes(unassigned_encoding.encode_ordinary(assigned_chars)).decode()
    )


class _PreTokenizer:
    """Split text into pieces, treating `unknown_chars` as unassigned code points (neither letters nor numbers)."""

    def __init__(self, pattern: str, unknown_chars: frozenset[str]):
        self.pattern = regex.compile(pattern)
        self.unknown = unknown_chars

    def __call__(self, text: str, start: int = 0) -> list[str]:
        if text.isascii() or not (unknown_chars := self.unknown.intersection(text)):
            return self.pattern.findall(text, start)
        masked = text.translate(
            dict.fromkeys(map(ord, unknown_chars), _UNASSIGNED_CHAR)
        )
        boundaries = accumulate(
            map(len, self.pattern.findall(masked, start)), initial=start
        )
        return [
            text[piece_start:piece_end]
            for piece_start, piece_end in pairwise(boundaries)
        ]


class _Decoder:
    """Decode lists of token IDs by concatenating the bytes of their tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )

    def __call__(self, id_lists: pa.Array) -> list[pa.Array]:
        ids = id_lists.values
        in_range_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens))), ids, None
        )
        token_bytes = pa.ListArray.from_arrays(
            id_lists.offsets, self.tokens.take(in_range_ids), mask=id_lists.is_null()
        )
        return [pc.binary_join(token_bytes, b"")]


class _Encoder:
    """Executor-side encoding steps, each exposed as a DataFrame transformation."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        splitter: _PreTokenizer,
        chunk_chars: int,
        overlap_chars: int,
    ):
        if not _LOOKAHEAD < overlap_chars <= chunk_chars:
            raise ValueError(
                f"the overlap must be over {_LOOKAHEAD} characters, and at most a chunk"
            )
        self.merger = PieceMerger(ranks)
        self.splitter = splitter
        self.step = chunk_chars
        self.overlap = overlap_chars

    def with_chunks(self, df: DataFrame, text: Column) -> DataFrame:
        """Split the text into `chunks`. Every chunk but the last overlaps the next by the full overlap length."""
        step, overlap = self.step, self.overlap

        def split_into_chunks(full_text: str) -> tuple[list[str]]:
            return (
                [
                    full_text[start : start + step + overlap]
                    for start in range(0, len(full_text) - overlap, step)
                ],
            )

        return with_row_results(df, split_into_chunks, "chunks array<string>", text)

    def with_boundaries(self, df: DataFrame, chunk: Column) -> DataFrame:
        """Add `head` and `tail`, the piece boundaries in the chunk's overlaps, relative to each overlap's start."""
        splitter = self.splitter
        step = self.step
        max_stable_offset = self.overlap - _LOOKAHEAD

        def find_boundaries(text: str) -> tuple[list[int], list[int]]:
            boundaries = list(accumulate(map(len, splitter(text)), initial=0))
            tail = [
                offset - step
                for offset in boundaries
                if step <= offset <= step + max_stable_offset
            ]
            return [
                offset for offset in boundaries if offset <= max_stable_offset
            ], tail

        return with_row_results(
            df, find_boundaries, "head array<int>, tail array<int>", chunk
        )

    def with_ids(
        self,
        df: DataFrame,
        text: Column,
        start: str = "0",
        end: str = "int(NULL)",
        decoder: _Decoder | None = None,
    ) -> DataFrame:
        """Add `token_ids` between two boundaries (the whole text by default), plus `decoded` if a decoder is given."""
        splitter, merger = self.splitter, self.merger

        def split_between(
            chunk: str, start_offset: int, end_offset: int | None
        ) -> pa.Array:
            # Split past the end boundary and then truncate, because the last piece may depend on what follows.
            pieces = splitter(chunk, start_offset)
            if end_offset is not None:
                del pieces[
                    list(accumulate(map(len, pieces), initial=start_offset)).index(
                        end_offset
                    ) :
                ]
            return pa.array([pieces], pa.list_(pa.string()))

        def encode_batch(*arrays: pa.Array) -> list[pa.Array]:
            piece_lists = pa.concat_arrays(
                list(map(split_between, *(values.to_pylist() for values in arrays)))
            )
            pieces = piece_lists.values.dictionary_encode()
            ids = Ragged(
                pieces.indices.to_numpy(), piece_lists.offsets.to_numpy()
            ).expand(merger.merge(pieces.dictionary))
            id_lists = pa.ListArray.from_arrays(ids.offsets, ids.values)
            return [id_lists, *(decoder(id_lists) if decoder else ())]

        schema = "token_ids array<int>" + (", decoded binary" if decoder else "")
        return with_batch_results(
            df, encode_batch, schema, text, F.expr(start), F.expr(end)
        )


def _encode_in_chunks(texts: DataFrame, encoder: _Encoder) -> DataFrame:
    """Encode long texts in overlapping chunks and return the `token_ids` for each `row`."""
    exploded_chunks = encoder.with_chunks(texts, F.col("text")).select(
        "row", F.posexplode("chunks").alias("index", "chunk")
    )
    chunks = exploded_chunks.repartition("row", "index")

    chunk_window = Window.partitionBy("row").orderBy("index")
    first_shared_boundary = F.array_min(
        F.array_intersect(F.lag("tail").over(chunk_window), "head")
    )
    sync_points = materialize(
        encoder.with_boundaries(chunks, F.col("chunk"))
        .select(
            "row",
            "index",
            F.when(F.col("index") == 0, 0)
            .otherwise(first_shared_boundary)
            .alias("start"),
        )
        .withColumn("end", F.lead("start").over(chunk_window) + encoder.step)
        .withColumn(
            "stitched",
            F.every(F.col("start").isNotNull()).over(Window.partitionBy("row")),
        )
    )
    aligned_chunks = chunks.join(sync_points.where("stitched"), ["row", "index"])
    # A piece that spans an entire overlap leaves no sync point, so fall back to encoding its text as a single chunk.
    fallback_texts = texts.join(
        sync_points.where("index = 0 AND NOT stitched"), "row", "semi"
    )
    encoded_chunks = (
        encoder.with_ids(aligned_chunks, F.col("chunk"), "start", "end")
        .select("row", "index", "token_ids")
        .union(
            encoder.with_ids(fallback_texts, F.col("text")).select(
                "row", F.lit(0), "token_ids"
            )
        )
    )
    sorted_chunks = F.array_sort(F.collect_list(F.struct("index", "token_ids")))
    return encoded_chunks.groupBy("row").agg(
        F.flatten(sorted_chunks["token_ids"]).alias("token_ids")
    )


def encode(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    verify: bool = False,
) -> DataFrame:
    """Add `token_ids` for each row's text. Null or empty text yields an empty list; special tokens are never emitted.

    With `verify`, also add the `decoded` column, avoiding the second Python worker that chaining `decode` requires.

    Texts that fit in one chunk are encoded without a shuffle. Duplicate rows are preserved. A custom `pattern` must
    match every character, use no capturing groups or lookbehind, and look ahead at most two characters.
    """
    encoder = _Encoder(
        ranks,
        _PreTokenizer(pattern, _unknown_to_tiktoken()),
        chunk_chars,
        overlap_chars,
    )
    text = sanitized_text(text_col)
    row_id_col = temp_column_name("row")
    is_long = F.length(text) > chunk_chars + overlap_chars
    encoded_short_docs = encoder.with_ids(
        documents.where(~is_long), text, decoder=_Decoder(ranks) if verify else None
    )

    long_docs = with_row_id(documents.where(is_long), row_id_col)
    token_ids = _encode_in_chunks(
        long_docs.select(F.col(row_id_col).alias("row"), text.alias("text")), encoder
    )
    encoded_long_docs = (
        long_docs.drop("token_ids")
        .join(token_ids.withColumnRenamed("row", row_id_col), row_id_col)
        .drop(row_id_col)
    )
    return encoded_short_docs.unionByName(
        decode(encoded_long_docs, ranks) if verify else encoded_long_docs
    )


def decode(
    df: DataFrame, ranks: Mapping[bytes, int], *, ids_col: str = "token_ids"
) -> DataFrame:
    """Add `decoded`, the concatenated token bytes. The column is binary because the IDs may end mid-character.

    An empty list yields empty bytes. The result is null if the list is null or contains a null or unknown ID.
    """
    return with_batch_results(df, _Decoder(ranks), "decoded binary", column(ids_col))
