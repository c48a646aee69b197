"""Score text likelihood with a language model trained on the corpus, alongside a unigram baseline.

No sampling is used. Spark counts every training word, and the attention model takes gradient steps over every
training token: each task trains a replica on its partition, and Spark averages the parameters (McDonald et al., 2010).
Text is split on ASCII whitespace, with A-Z lowercased. Every text ends with one end-of-sequence (EOS) token.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.attention import AttentionModel, ModelShape, Trainer
from cartilha.llm.frames import (
    BATCH_BYTES,
    map_batches,
    with_row_id,
    sanitized_text,
    with_batch_results,
)
from cartilha.llm.ragged import Ragged, lengths_to_offsets, split_words
from cartilha.operators.columns import temp_column_name
from cartilha.operators.joins import salted_join
from cartilha.session import materialize_with_metric

# Size limit for the frequent words and counts sent to every task. All other words are looked up with a join.
MAX_LEXICON_BYTES = 8 * 1024 * 1024

# Texts are split into training phases in these proportions, and replicas are averaged after each phase. Short early
# phases keep the replicas from diverging too far to be averaged.
PHASES = (1, 7, 56)

# Subwords never cross word boundaries, and very long words are encoded in chunks.
_WORD_PIECES = " [^ ]{0,63}|[^ ]{1,64}"


class _SubwordTokenizer:
    """Encodes words with a byte-level vocabulary, prefixing each word with a space."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = dict(ranks)
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "words", pat_str=_WORD_PIECES, mergeable_ranks=self.ranks, special_tokens={}
        )

    def of(self, words: pa.Array) -> Ragged:
        """Return the token ids of each word."""
        text = " ".join(["", *words.to_numpy(zero_copy_only=False)])
        ids = self._encoding.encode_to_numpy(text, disallowed_special=()).astype(
            np.int32
        )
        word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
        return Ragged(
            ids,
            np.searchsorted(
                lengths_to_offsets(self.token_bytes.take(ids)), word_starts
            ),
        )


class _Lexicon:
    """Caches the counts and subword ids of frequent words, so tasks only need to encode rare words."""

    def __init__(self, word_counts: pa.Table, tokenizer: _SubwordTokenizer):
        self.words = word_counts["word"].combine_chunks()
        self.subwords = tokenizer
        self.counts = word_counts["count"].to_numpy()
        self.spelled = tokenizer.of(self.words)

    def read(self, texts: pa.Array) -> tuple[pa.Array, Ragged, Ragged]:
        """Tokenize texts and return the out-of-lexicon words, the word ids per text and the subword ids per text.

        Word ids index into the lexicon's words followed by the out-of-lexicon words.
        """
        words, word_indices = split_words(texts)
        batch_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        id_map = np.full(len(words), -1)
        id_map[batch_indices[batch_indices >= 0]] = np.flatnonzero(batch_indices >= 0)
        rare_words = words.filter(id_map < 0)
        id_map[id_map < 0] = len(self.words) + np.arange(len(rare_words))
        word_ids = Ragged(id_map.take(word_indices.values), word_indices.offsets)
        return (
            rare_words,
            word_ids,
            word_ids.expand(self.spelled.followed_by(self.subwords.of(rare_words))),
        )


class LanguageModel(NamedTuple):
    """A trained model: total, distinct and EOS token counts, per-word counts, and the attention model."""

    tokens: int
    distinct: int
    ends: int
    frequent: _Lexicon
    rare: DataFrame
    attention: AttentionModel


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts for each batch. A null word represents the EOS token."""
    for batch in batches:
        words, word_indices = split_words(batch["text"])
        counts = np.bincount(word_indices.values, minlength=len(words))
        yield pa.record_batch({"word": words, "count": counts}).filter(counts > 0)
        yield pa.record_batch({"word": pa.nulls(1, words.type), "count": [len(batch)]})


def _count_subwords(word_counts: DataFrame, tokenizer: _SubwordTokenizer) -> np.ndarray:
    """Compute the frequency of each token id from the word counts."""
    vocab_size = len(tokenizer.token_bytes)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size)
        for batch in batches:
            ids = tokenizer.of(batch["word"])
            totals += np.bincount(
                ids.values,
                np.repeat(batch["count"].to_numpy(), ids.lengths),
                vocab_size,
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    counts = (
        map_batches(word_counts, count_partition, "id bigint, count double")
        .groupBy("id")
        .agg(F.sum("count"))
        .toArrow()
    )
    return np.bincount(counts[0].to_numpy(), counts[1].to_numpy(), vocab_size)


def _find_frequency_cutoff(counts: DataFrame, max_bytes: int) -> int:
    """Return the lowest count cutoff such that the words at or above it fit in `max_bytes`."""
    # Bucket counts by their four most significant bits, which yields at most a few hundred buckets.
    shift = "greatest(0, length(bin(count)) - 4)"
    upper_bound = F.expr(f"shiftleft(shiftright(count, {shift}) + 1, {shift})")
    total_bytes = 0
    for cutoff, size in sorted(
        counts.groupBy(upper_bound).agg(F.sum(F.octet_length("word") + 12)).collect()
    )[::-1]:
        total_bytes += size
        if total_bytes > max_bytes:
            return cutoff
    return 1


def _train_phase(
    model: AttentionModel, lexicon: _Lexicon, texts: DataFrame, tokens_seen: int
) -> int:
    """Train one replica per partition and update `model` with their token-weighted average parameters.

    Return the largest number of tokens processed by any replica.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(model, tokens_seen)
        for batch in batches:
            trainer.learn(lexicon.read(batch["text"])[2])
        if trainer.tokens:
            param_indices = np.arange(len(trainer.parameters), dtype=np.int32)
            token_counts = np.full(len(param_indices), trainer.tokens)
            yield pa.record_batch(
                {
                    "cell": param_indices,
                    "value": trainer.parameters,
                    "tokens": token_counts,
                }
            )

    replicas = map_batches(
        texts, train_partition, "cell int, value float, tokens bigint"
    )
    means = replicas.groupBy("cell").agg(
        F.expr("sum(double(value) * tokens) / sum(tokens)"), F.max("tokens")
    )
    _, values, max_tokens = means.toArrow().sort_by("cell").columns
    if not len(values):
        return 0
    model.parameters = values.to_numpy().astype(np.float32)
    return max_tokens[0].as_py()


def train_language_model(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    text_col: str = "text",
    shape: ModelShape = ModelShape(),
    phases: Sequence[int] = PHASES,
    frequent_bytes: int = MAX_LEXICON_BYTES,
) -> LanguageModel:
    """Train a language model on every row, including duplicates. Null or empty text contributes only an EOS token.

    The counts are exact. The attention weights also depend on partitioning and row order. Training on an empty
    table gives a uniform distribution over tokens.
    """
    texts = documents.select(sanitized_text(text_col).alias("text"))
    tokenizer = _SubwordTokenizer(ranks)
    batch_counts = map_batches(texts, _count_words, "word string, count bigint")
    corpus_counts = batch_counts.groupBy("word").agg(F.sum("count").alias("count"))
    totals = F.expr(
        "struct(coalesce(sum(count), 0), count(1), coalesce(sum(if(word IS NULL, count, 0)), 0))"
    )
    materialized_counts, (n_tokens, n_distinct, n_eos) = materialize_with_metric(
        corpus_counts, totals
    )

    counts = materialized_counts.where("word IS NOT NULL")
    is_frequent = F.col("count") >= _find_frequency_cutoff(counts, frequent_bytes)
    lexicon = _Lexicon(
        counts.where(is_frequent).toArrow().sort_by([("count", "descending")]),
        tokenizer,
    )
    word_start_ids = [rank for token, rank in ranks.items() if token.startswith(b" ")]
    attention = AttentionModel(
        np.append(_count_subwords(counts, tokenizer), n_eos),
        shape,
        openers=word_start_ids,
    )
    tokens_seen = 0
    bucket = F.pmod(F.xxhash64("text"), F.lit(sum(phases)))
    for start, end in pairwise(accumulate(phases, initial=0)):
        tokens_seen += _train_phase(
            attention, lexicon, texts.where(bucket.between(start, end - 1)), tokens_seen
        )
    return LanguageModel(
        n_tokens, n_distinct, n_eos, lexicon, counts.where(~is_frequent), attention
    )


def score_texts(
    documents: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Score every row, including duplicates, replacing the text column with the columns below.

    - `n_tokens`: the number of words plus the EOS token.
    - `n_known`: how many of those tokens were seen in training.
    - `base_score`: their log10 probability under the unigram model with add-one smoothing.
    - `n_subwords`: the number of subwords plus the EOS token.
    - `score`: their log10 probability under the attention model.

    Null text is treated as empty. Frequent words are looked up within each task and only rare words are joined,
    which avoids shuffling the text and prevents skew from hot join keys.
    """
    lexicon = model.frequent
    attention = model.attention
    n_eos = model.ends
    log_counts = np.log10(lexicon.counts + 1)

    def score_batch(texts: pa.Array) -> tuple:
        rare_words, word_ids, subword_ids = lexicon.read(texts)
        is_rare = word_ids.values >= len(lexicon.words)
        rare_offsets = lengths_to_offsets(is_rare)[word_ids.offsets]
        return (
            word_ids.lengths + 1,
            word_ids.lengths - np.diff(rare_offsets) + (n_eos > 0),
            word_ids.totals(np.pad(log_counts, (0, len(rare_words))))
            + math.log10(n_eos + 1),
            subword_ids.lengths + 1,
            attention.log10_probabilities(subword_ids),
            pa.LargeListArray.from_arrays(
                rare_offsets,
                rare_words.take(word_ids.values[is_rare] - len(lexicon.words)),
            ),
        )

    row_id_col, rare_col, stats_col = (
        temp_column_name(stem) for stem in ("row", "rare", "found")
    )
    schema = f"n_tokens long, n_known long, base_score double, n_subwords long, score double, {rare_col} array<string>"
    # Each call looks up every frequent word, so avoid splitting batches further.
    scored = with_batch_results(
        documents,
        score_batch,
        schema,
        sanitized_text(text_col),
        slice_bytes=2 * BATCH_BYTES,
    )
    partial_scores = with_row_id(scored.drop(text_col), row_id_col)

    rare_occurrences = partial_scores.select(
        row_id_col, F.explode(rare_col).alias("word")
    )
    rare_counts = salted_join(rare_occurrences, model.rare, ["word"], "inner")
    rare_stats = rare_counts.groupBy(row_id_col).agg(
        F.expr("struct(count(1) AS known, sum(log10(count + 1)) AS logs)").alias(
            stats_col
        )
    )
    log_normalizer = math.log10(model.tokens + model.distinct + 1)
    final_cols = {
        "n_known": F.col("n_known") + F.coalesce(F.col(stats_col).known, F.lit(0)),
        "base_score": F.col("base_score")
        + F.coalesce(F.col(stats_col).logs, F.lit(0.0))
        - F.col("n_tokens") * log_normalizer,
    }
    return (
        partial_scores.join(rare_stats, row_id_col, "left")
        .withColumns(final_cols)
        .drop(row_id_col, rare_col, stats_col)
    )
