"""Benchmark decontamination: find and remove passages that documents share with benchmark items.

The items' words are indexed in a generalised suffix automaton. Each task streams its documents through it and tracks
the longest match at each word, so the corpus is never shuffled. A word is a run of ASCII letters, digits and non-ASCII
characters, with A-Z lowercased, so matching ignores ASCII whitespace, punctuation and case.

A large benchmark is sharded across many automata, but the corpus is still read only twice: the first automaton scans
every text, and the rest scan only the candidates flagged by a prefilter of their word windows (n-grams). The automata
and the filter are built on the executors.
"""

import hashlib
import math
import operator
import pickle
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, partial
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartilha.llm.frames import (
    BATCH_BYTES,
    SLICE_BYTES,
    join_lookup,
    sha256_digest,
    sanitized_text,
    with_batch_results,
    with_row_results,
)
from cartilha.llm.suffix_automaton import SuffixAutomaton
from cartilha.llm.window_filter import BITS_PER_WINDOW, WindowFilter
from cartilha.operators.columns import column, temp_column_name
from cartilha.operators.joins import lookup
from cartilha.session import materialize, materialize_with_metric

# Bytes of item text per automaton. The automaton uses about 100 times this much memory in each Python worker.
SHARD_BYTES = 2 * 1024 * 1024

# Maximum size of the filter sent to tasks. It rules out nearly all clean texts for up to 100 MB of item text.
FILTER_BYTES = 64 * 1024 * 1024

_BYTES_PER_WORD = 4
_NORMALIZATION_TABLE = "sizes"
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_FOLDED = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_LEAKS_SCHEMA = "longest_match int, item_ids array<string>, spans array<struct<start: int, end: int, word: int, words: int>>"
_NO_LEAKS = f"cast(NULL AS array<struct<{_LEAKS_SCHEMA}>>)"


class LeakThresholds(NamedTuple):
    """A match is a leak if it has at least `words` words or covers the fraction `item_coverage` of an item's words."""

    words: int = 10
    item_coverage: float = 1.0

    def window(self, item_words: int) -> int:
        """Return the minimum number of consecutive matching words that count as a leak for an item of this length."""
        return max(1, min(self.words, math.ceil(self.item_coverage * item_words)))


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_FOLDED).split()


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


class _Matcher:
    """A suffix automaton over benchmark items that maps each state to the windows its substrings end with."""

    def __init__(self, items: Sequence[tuple[str | None, str]], limits: LeakThresholds):
        tokenized = [
            (item_id, words) for item_id, text in items if (words := _tokenize(text))
        ]
        self.automaton = SuffixAutomaton(words for _, words in tokenized)
        self.shortest = min(
            (limits.window(len(words)) for _, words in tokenized), default=1
        )

        link = self.automaton.link
        length = self.automaton.length
        item_ids_by_state = defaultdict(lambda: defaultdict(set))
        for item_id, words in tokenized:
            size = limits.window(len(words))
            state = 0
            for end, word in enumerate(words, 1):
                state = self.automaton.moves[state][word]
                while length[link[state]] >= size:
                    state = link[state]
                if end >= size:
                    item_ids_by_state[state][size].add(item_id)

        self.windows: list[tuple] = [()] * len(length)
        for state in sorted(range(1, len(length)), key=length.__getitem__):
            state_windows = tuple(
                (size, tuple(ids))
                for size, ids in item_ids_by_state.pop(state, {}).items()
            )
            self.windows[state] = state_windows + self.windows[link[state]]

    def packed(self) -> bytes:
        """Serialize the matcher using only built-in types, since executors may not have this package installed."""
        return zlib.compress(
            pickle.dumps((vars(self.automaton), self.shortest, self.windows)), 1
        )

    @classmethod
    def unpacked(cls, serialized: bytes) -> "_Matcher":
        """Deserialize a matcher from the output of `packed`."""
        matcher = cls([], LeakThresholds())
        automaton_attrs, matcher.shortest, matcher.windows = pickle.loads(
            zlib.decompress(serialized)
        )
        vars(matcher.automaton).update(automaton_attrs)
        return matcher

    def report(self, text: str, prior_leaks: list[dict] | None) -> tuple:
        """Find the text's leaks and merge them with the `prior_leaks` found by other automata."""
        words = _tokenize(text)
        ranges, item_ids, longest_match = [], set(), 0
        for leaks in prior_leaks or ():
            ranges += [
                (span["word"], span["word"] + span["words"]) for span in leaks["spans"]
            ]
            item_ids.update(leaks["item_ids"])
            longest_match = max(longest_match, leaks["longest_match"])
        for end, length, state in self.automaton.matches(words, self.shortest):
            for size, ids in self.windows[state]:
                if size <= length:
                    ranges.append((end - size, end))
                    item_ids.update(ids)
                    longest_match = max(longest_match, length)
        offsets = [word.span() for word in _WORD.finditer(text)] if ranges else []
        spans = [
            (offsets[start][0], offsets[end - 1][1], start, end - start)
            for start, end in _merge_ranges(ranges)
        ]
        return (
            len(words),
            sum(span[3] for span in spans),
            longest_match,
            sorted(item_ids - {None}),
            spans,
        )


class _LazyMatcher:
    """A serialized matcher that is deserialized on first use inside a task."""

    def __init__(self, serialized: bytes):
        self._packed = serialized

    @cached_property
    def _matcher(self) -> _Matcher:
        return _Matcher.unpacked(self._packed)

    def report(self, text: str, prior_leaks: list[dict] | None) -> tuple:
        """Delegate to `_Matcher.report`."""
        return self._matcher.report(text, prior_leaks)


def _build_filter_segments(
    size_bytes: int, limits: LeakThresholds, shards: Iterable[Row]
) -> Iterator[tuple]:
    """Build a filter for these shards and yield its window sizes, then its bit segments keyed by byte offset."""
    window_filter = WindowFilter(size_bytes)
    for shard in shards:
        tokenized = [words for _, text in shard["items"] if (words := _tokenize(text))]
        window_filter.add(tokenized, [limits.window(len(words)) for words in tokenized])
    yield _NORMALIZATION_TABLE, window_filter.sizes
    for start in range(0, size_bytes, SLICE_BYTES):
        yield start, window_filter.bits[start : start + SLICE_BYTES]


def _batch_texts(rows: Iterable[Row]) -> Iterator[list[str]]:
    """Yield the rows' texts in batches of roughly `BATCH_BYTES`."""
    texts, size = [], 0
    for (text,) in rows:
        texts.append(text)
        size += len(text)
        if size >= BATCH_BYTES:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def _find_leaks_in_pairs(pairs: Iterable[tuple[Row, list[str]]]) -> Iterator[tuple]:
    for matcher_row, shard_pairs in groupby(pairs, operator.itemgetter(0)):
        matcher = _Matcher.unpacked(matcher_row["matcher"])
        for text in chain.from_iterable(texts for _, texts in shard_pairs):
            _, n_hit, *leaks = matcher.report(text, None)
            if n_hit:
                yield hashlib.sha256(text.encode()).digest(), leaks


class Benchmark:
    """Benchmark items, hash-partitioned into shards of about `shard_bytes`.

    Neither `shard_bytes` nor `filter_bytes` affects the results. Items are deduplicated, and those without words are
    ignored. An item with a null id is still matched but is not listed in `item_ids`.
    """

    def __init__(
        self,
        items: DataFrame,
        limits: LeakThresholds = LeakThresholds(),
        *,
        id_col: str = "item_id",
        text_col: str = "text",
        shard_bytes: int = SHARD_BYTES,
        filter_bytes: int = FILTER_BYTES,
    ):
        distinct = items.select(
            column(id_col).cast("string").alias("id"),
            sanitized_text(text_col).alias("text"),
        ).distinct()
        self._items, total_bytes = materialize_with_metric(
            distinct, F.sum(F.octet_length("text"))
        )
        self._limits = limits
        self.shards = max(1, math.ceil((total_bytes or 0) / shard_bytes))
        self._filter_bytes = min(
            filter_bytes,
            1 + (total_bytes or 0) // _BYTES_PER_WORD * BITS_PER_WINDOW // 8,
        )

    @cached_property
    def _shard_items(self) -> DataFrame:
        """One row per `shard`, with its `items`."""
        sharded = self._items.withColumn(
            "shard", F.pmod(F.xxhash64("id", "text"), F.lit(self.shards))
        )
        grouped = sharded.repartition(self.shards, "shard").groupBy("shard")
        return grouped.agg(F.collect_list(F.struct("id", "text")).alias("items"))

    @cached_property
    def _matchers(self) -> DataFrame:
        """The serialized `matcher` of each non-empty `shard`, built once on executors and saved to shared storage."""
        limits = self._limits

        def build(items: list[dict]) -> tuple:
            return (
                _Matcher(
                    [(item["id"], item["text"]) for item in items], limits
                ).packed(),
            )

        return materialize(
            with_row_results(
                self._shard_items, build, "matcher binary", F.col("items")
            ).drop("items")
        )

    @cached_property
    def _first_matcher(self) -> bytes:
        """The first shard's serialized matcher, which is the only one sent to every task."""
        matcher_rows = self._matchers.where("shard = 0").collect()
        return (
            matcher_rows[0]["matcher"]
            if matcher_rows
            else _Matcher([], self._limits).packed()
        )

    @cached_property
    def _filter(self) -> WindowFilter:
        """The window filter for all shards after the first. Tasks set the bits and OR them together per segment."""
        num_partitions = self._items.sparkSession.sparkContext.defaultParallelism
        remaining_shards = self._shard_items.where("shard > 0").rdd.coalesce(
            num_partitions
        )
        segments = remaining_shards.mapPartitions(
            partial(_build_filter_segments, self._filter_bytes, self._limits)
        )
        merged = segments.reduceByKey(operator.or_).collectAsMap()
        window_filter = WindowFilter(self._filter_bytes)
        window_filter.sizes = merged.pop(_NORMALIZATION_TABLE, set())
        for start, bits in merged.items():
            window_filter.bits[start : start + len(bits)] = bits
        return window_filter

    def suspects(self, rows: DataFrame, text: Column) -> DataFrame:
        """Return the `text` of every row with a leak from a shard after the first, plus a few false positives."""
        window_filter = self._filter

        def prefilter(texts: pa.Array) -> tuple:
            return (window_filter.suspects(list(map(_tokenize, texts.to_pylist()))),)

        flagged = with_batch_results(
            rows.select(text.alias("text")),
            prefilter,
            "suspected boolean",
            F.col("text"),
        )
        return flagged.where("suspected").select("text")

    def further_leaks(self, candidates: DataFrame) -> DataFrame:
        """Find `leaks` from each shard after the first in the materialized `candidates`, keyed by text `digest`.

        Each task reads one partition of matchers and one partition of texts from shared storage, so neither is
        shuffled.
        """
        pairs = self._matchers.where("shard > 0").rdd.cartesian(
            candidates.rdd.mapPartitions(_batch_texts)
        )
        schema = f"digest binary, leaks struct<{_LEAKS_SCHEMA}>"
        return candidates.sparkSession.createDataFrame(
            pairs.mapPartitions(_find_leaks_in_pairs), schema
        ).distinct()

    def scan(self, rows: DataFrame, text: Column, prior_leaks: Column) -> DataFrame:
        """Add each row's leaks from the first shard, merged with `prior_leaks`."""
        report = _LazyMatcher(self._first_matcher).report
        return with_row_results(
            rows,
            report,
            f"n_words bigint, n_hit bigint, {_LEAKS_SCHEMA}",
            text,
            prior_leaks,
        )


def find_leaks(
    documents: DataFrame, benchmark: Benchmark, *, text_col: str = "text"
) -> DataFrame:
    """Add columns describing each row's overlap with the benchmark. Duplicate rows are preserved.

    - `n_words` and `n_hit`: the total and leaked word counts. Both are 0 for a null or empty text.
    - `longest_match`: the length in words of the longest match that counts as a leak, or 0.
    - `item_ids`: the leaked items' ids as sorted strings.
    - `spans`: each run of leaked words, with its `start` and `end` character offsets, the index of its first `word`
      and its length in `words`.
    """
    text = sanitized_text(text_col)
    if benchmark.shards == 1:
        return benchmark.scan(documents, text, F.expr(_NO_LEAKS))

    prior_leaks_col = temp_column_name("earlier")
    shard_leaks = materialize(
        benchmark.further_leaks(materialize(benchmark.suspects(documents, text)))
    )
    leaks_by_digest = shard_leaks.groupBy("digest").agg(
        F.collect_list("leaks").alias(prior_leaks_col)
    )
    joined = join_lookup(documents, sha256_digest(text), leaks_by_digest, join=lookup)
    return benchmark.scan(joined, text, F.col(prior_leaks_col)).drop(prior_leaks_col)


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    return F.array_join(
        F.zip_with(
            starts, ends, lambda start, end: F.substr(text, start + 1, end - start)
        ),
        "",
    )


def remove_leaks(
    documents: DataFrame,
    benchmark: Benchmark,
    *,
    max_coverage: float = 0.5,
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Remove all leaked spans, and drop documents that would lose more than `max_coverage` of their words.

    Rows without leaks, including those with null or empty text, are returned unchanged. In modified rows,
    `length_col` is set to the new length. Removing a span can create a new leak from the words on either side, so
    modified texts are rescanned until no leaks remain.
    """

    def materialize_leaks(
        rows: DataFrame, condition: str = "true"
    ) -> tuple[DataFrame, int]:
        return materialize_with_metric(
            find_leaks(rows, benchmark).where(condition), F.count_if(F.col("n_hit") > 0)
        )

    updated_cols = {text_col: F.col("text"), length_col: F.length("text")}
    output_cols = [
        updated_cols.get(name, F.col("row")[name]) for name in documents.columns
    ]
    metadata = F.struct(
        *(
            F.lit("").alias(name) if name == text_col else column(name)
            for name in documents.columns
        )
    )

    text = sanitized_text(text_col)
    leaked, n_leaked = materialize_leaks(
        documents.select(text.alias("text"), metadata.alias("row")), "n_hit > 0"
    )
    digests = leaked.select(sha256_digest(F.col("text")).alias("digest")).distinct()
    clean_documents = join_lookup(
        documents, sha256_digest(text), digests, "anti", lookup
    )
    leaked = leaked.withColumn("least_words", F.col("n_words") * (1 - max_coverage))
    while n_leaked:
        cleanable = leaked.where("n_hit > 0 AND n_words - n_hit >= least_words")
        leaked, n_leaked = materialize_leaks(
            cleanable.withColumn("text", _remove_spans(F.col("text"), F.col("spans")))
        )
        clean_documents = clean_documents.union(
            leaked.where("n_hit = 0").select(*output_cols)
        )
    return clean_documents
