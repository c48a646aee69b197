"""Language identification from the mean embedding of a text's hashed subwords (Joulin et al., 2017).

A linear softmax classifier over that mean is trained by stochastic gradient descent on a bounded sample. Its
probabilities are calibrated on held-out examples, so the confidence threshold is also reliable for short texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.llm.frames import sanitized_text, with_batch_results
from cartilha.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, split_words
from cartilha.operators.columns import column
from cartilha.operators.joins import lookup
from cartilha.session import materialize_with_metric

UNDETERMINED = "und"

BUCKET_BITS = 18
DIMENSIONS = 16
MAX_SUBWORD_BYTES = 5

_BATCH_SIZE = 32
_MAX_PHRASE_WORDS = 24
_EMBEDDING_LEARNING_RATE = 4.0
_OUTPUT_LEARNING_RATE = 0.05
_CALIBRATION_SHARE = 5
_WORDS_PER_BATCH = 8192


def has_letter(text_col: str) -> Column:
    """Check whether the text contains a Unicode letter, without which it has no language."""
    return sanitized_text(text_col).rlike(r"\p{L}")


def _hash_subwords(words: pa.Array) -> Ragged:
    """Hash each word's byte n-grams into buckets, using only its letters and marks, wrapped in `<` and `>`."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "").cast(
        pa.string()
    )
    delimited = pc.binary_join_element_wise("<", letters, ">", "")
    delimited = pc.if_else(pc.match_substring_regex(letters, r"\pL"), delimited, "")
    lengths = pc.binary_length(delimited).to_numpy()
    offsets = lengths_to_offsets(lengths)
    size = offsets[-1]
    data = np.pad(
        np.frombuffer(delimited.buffers()[2] or b"", np.uint8, size),
        (0, MAX_SUBWORD_BYTES),
    )
    remaining_bytes = np.repeat(offsets[1:], lengths) - np.arange(size)

    buckets = np.empty((size, MAX_SUBWORD_BYTES - 1), np.int32)
    hashes = np.zeros(size, np.uint32)
    for byte_index in range(MAX_SUBWORD_BYTES):
        hashes = (
            hashes ^ (hashes >> 15) ^ data[byte_index : byte_index + size]
        ) * np.uint32(0x9E3779B1)
        if byte_index:
            buckets[:, byte_index - 1] = hashes >> (32 - BUCKET_BITS)
    within_word = remaining_bytes[:, None] > np.arange(1, MAX_SUBWORD_BYTES)
    return Ragged(
        buckets[within_word],
        lengths_to_offsets(np.minimum(remaining_bytes, MAX_SUBWORD_BYTES) - 1)[offsets],
    )


def _iter_subword_batches(words: pa.Array) -> Iterator[Ragged]:
    """Yield hashed subwords in batches, since they use 30 times as much memory as the words."""
    return (
        _hash_subwords(words[start : start + _WORDS_PER_BATCH])
        for start in range(0, len(words), _WORDS_PER_BATCH)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageClassifier:
    """Embeddings (dimension by bucket), output weights (dimension by language) and calibration parameters.

    The logits of a text with `n` subwords are scaled by `sharpness * n / (n + half_evidence)`.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 1.0

    def logits(self, texts: Ragged, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and subword counts of texts encoded as indices into `words`.

        Each word is embedded once. The output layer is linear, so it is applied before pooling when that leaves fewer
        dimensions to sum.
        """
        table, output = self.embeddings, self.output
        if len(self.languages) < DIMENSIONS:
            table, output = output.T.astype(np.float32) @ table, np.eye(
                len(self.languages)
            )
        word_totals = np.hstack(
            [
                [batch.lengths, *map(batch.totals, table)]
                for batch in _iter_subword_batches(words)
            ]
        )
        counts, *sums = map(texts.totals, word_totals)
        return np.transpose(sums / np.maximum(counts, 1)) @ output, counts

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language."""
        return _softmax(
            logits * (self.sharpness * counts / (counts + self.half_evidence))[:, None]
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability.

        The result is `und` and 0 if the text has no subwords or the model has no languages.
        """
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        words, tokenized = split_words(texts)
        logits, counts = self.logits(tokenized, words)
        predictions = np.array(self.languages, object)[logits.argmax(axis=1)]
        confidence = self.probabilities(logits, counts).max(axis=1)
        return np.where(counts > 0, predictions, UNDETERMINED), np.where(
            counts > 0, confidence, 0.0
        )


def _sample_phrases(
    texts: Ragged, indices: np.ndarray, max_words: int, rng: np.random.Generator
) -> Ragged:
    """Sample a span of words from each selected text, biased towards short spans, which are harder to classify."""
    word_counts = texts.offsets[indices + 1] - texts.offsets[indices]
    lengths = np.minimum(
        word_counts, np.ceil(max_words ** rng.random(len(indices))).astype(np.int64)
    )
    starts = texts.offsets[indices] + rng.integers(word_counts - lengths + 1)
    return Ragged(
        texts.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def _apply_gradient_step(
    model: LanguageClassifier, phrases: Ragged, labels: np.ndarray, lr_scale: float
) -> None:
    """Apply one in-place gradient step on the cross-entropy loss of phrases encoded as subword buckets."""
    pooling_weights = 1 / np.maximum(phrases.lengths, 1)[:, None]
    hidden = (
        np.stack([phrases.totals(row) for row in model.embeddings], axis=1)
        * pooling_weights
    )
    errors = _softmax(hidden @ model.output)
    errors[np.arange(len(labels)), labels] -= 1
    updates = (
        lr_scale
        * _EMBEDDING_LEARNING_RATE
        * pooling_weights
        * (errors @ model.output.T)
    ).astype(np.float32)
    for row, update in zip(model.embeddings, updates.T):
        np.subtract.at(row, phrases.values, np.repeat(update, phrases.lengths))
    model.output[...] -= lr_scale * _OUTPUT_LEARNING_RATE * hidden.T @ errors


def _calibrate(
    model: LanguageClassifier,
    logits: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
) -> LanguageClassifier:
    """Grid-search the calibration parameters and return the model with the lowest cross-entropy on these labels."""
    # Smooth the targets as in Platt scaling: a finite sample without errors does not justify a probability of 1.
    targets = (np.eye(len(model.languages))[labels] * len(labels) + 1) / (
        len(labels) + len(model.languages)
    )
    candidates = (
        replace(model, sharpness=sharpness, half_evidence=half_evidence)
        for sharpness in np.geomspace(1 / 8, 8, 19)
        for half_evidence in (1, 4, 16, 64)
    )
    return min(
        candidates,
        key=lambda m: -np.sum(
            targets * np.log(m.probabilities(logits, counts) + 1e-30)
        ),
    )


def _sample_examples(
    labelled: DataFrame, max_examples: int, example_chars: int
) -> pa.Table:
    """Sample up to `max_examples` distinct excerpts, balanced across languages and selected by content hash."""
    label_counts, num_languages = materialize_with_metric(
        labelled.groupBy("label").count(), F.count("*")
    )
    max_per_language = max(1, max_examples // max(1, num_languages))
    text_hash = F.xxhash64("text")
    sampled = lookup(labelled, label_counts, ["label"]).where(
        F.pmod(text_hash, F.col("count")) < 2 * max_per_language
    )
    start = F.pmod(
        F.xxhash64(text_hash),
        F.greatest(F.length("text") - example_chars + 1, F.lit(1)),
    ).cast("int")
    excerpts = sampled.select(
        "label", F.substring("text", start + 1, example_chars).alias("text")
    ).distinct()
    ranked = excerpts.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("label").orderBy(text_hash, "text")),
    )
    return (
        ranked.where(F.col("place") <= max_per_language)
        .orderBy("place", "label")
        .limit(max_examples)
        .toArrow()
    )


def train_language_classifier(
    documents: DataFrame,
    *,
    text_col: str = "text",
    label_col: str = "lang",
    max_examples: int = 8_000,
    example_chars: int = 1_000,
    steps: int = 1_500,
    seed: int = 0,
) -> LanguageClassifier:
    """Train a language classifier on the rows that have a non-null label and at least one letter.

    Training uses at most `max_examples` rows, taking an excerpt of up to `example_chars` characters from anywhere in
    each text. One fifth of the examples are held out for calibration. Duplicate rows count once, and row order does
    not affect the result. Increase `max_examples` and `steps` with the number of languages. If no rows are usable,
    the classifier has no languages and predicts `und` for every text.
    """
    labelled = documents.select(
        column(label_col).cast("string").alias("label"),
        sanitized_text(text_col).alias("text"),
    )
    usable = labelled.where(F.col("label").isNotNull() & has_letter("text"))
    sample = _sample_examples(usable, max_examples, example_chars)
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)

    # Initialize embeddings to zero so that unseen subwords favour no language and lower the confidence.
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((DIMENSIONS, 1 << BUCKET_BITS), np.float32)
    model = LanguageClassifier(
        list(languages), embeddings, rng.normal(0, 0.25, (DIMENSIONS, len(languages)))
    )
    if not model.languages:
        return model

    words, texts = split_words(sample["text"].combine_chunks())
    subwords = reduce(Ragged.followed_by, _iter_subword_batches(words))
    is_holdout = sample["place"].to_numpy() % _CALIBRATION_SHARE == 0
    for step, indices in enumerate(
        rng.choice(np.flatnonzero(~is_holdout), (steps, _BATCH_SIZE))
    ):
        phrases = _sample_phrases(texts, indices, _MAX_PHRASE_WORDS, rng)
        _apply_gradient_step(
            model, phrases.expand(subwords), labels[indices], 1 - step / steps
        )
    if not is_holdout.any():
        return model
    indices = np.repeat(np.flatnonzero(is_holdout), 4)
    phrases = _sample_phrases(texts, indices, texts.lengths.max(), rng)
    return _calibrate(model, *model.logits(phrases, words), labels[indices])


def identify_languages(
    documents: DataFrame,
    classifier: LanguageClassifier,
    *,
    min_confidence: float = 0.6,
    text_col: str = "text",
) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and a `rejected` flag for scores below `min_confidence`.

    Prediction uses the full text and no other columns, and needs no shuffle. Text that is null or has no letters gets
    `und` with score 0. Ties between languages are broken alphabetically. Duplicate rows are preserved.
    """

    def classify(texts: pa.Array) -> tuple:
        languages, scores = classifier.predict(texts)
        return languages, scores, scores < min_confidence

    return with_batch_results(
        documents,
        classify,
        "lang_pred string, score double, rejected boolean",
        sanitized_text(text_col),
    )


def filter_by_language_confidence(
    documents: DataFrame,
    classifier: LanguageClassifier,
    *,
    min_confidence: float = 0.6,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that `identify_languages` rejects and return the rest unchanged."""
    nested = documents.select(
        F.struct("*").alias("row"), column(text_col).alias("text")
    )
    return (
        identify_languages(nested, classifier, min_confidence=min_confidence)
        .where("NOT rejected")
        .select("row.*")
    )
