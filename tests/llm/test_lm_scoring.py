"""Tests for the attention model against a token-by-token reference, and for DataFrame scoring."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from cartilha.llm.attention import AttentionModel, ModelShape
from cartilha.llm.lm_scoring import score_texts, train_language_model
from cartilha.llm.ragged import Ragged, lengths_to_offsets
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_df,
    keeps_clashing_columns,
    generate_prose,
    with_clashing_columns,
)

SHAPE = ModelShape(width=6, block=4, classes=5, inputs=7)
PHRASES = [
    "the cat sat down",
    "a dog ran home",
    "my bird flew away",
    "our fish swam off",
]


@pytest.fixture
def model() -> AttentionModel:
    random_model = AttentionModel(np.arange(20.0) ** 2, SHAPE)
    random_model.parameters += np.random.default_rng(1).normal(
        0, 0.3, random_model.parameters.shape
    )
    return random_model


def make_ragged(*lengths: int) -> Ragged:
    return Ragged(
        np.random.default_rng(2).integers(19, size=sum(lengths)),
        lengths_to_offsets(np.array(lengths)),
    )


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum()


def next_token_probabilities(model: AttentionModel, context: list[int]) -> np.ndarray:
    weights = model.views(model.parameters)
    window_size = model.shape.block + 1
    nearest_first = weights.embeddings[
        model.row_of[([model.end] * window_size + context)[::-1][:window_size]]
    ]
    attention = softmax(
        nearest_first @ (nearest_first[0] @ weights.query) + weights.distance
    )
    hidden = np.maximum(attention @ nearest_first @ weights.mix + nearest_first[0], 0)
    return softmax(weights.output[0] + hidden[1:] @ weights.output[1:])[
        model.class_of
    ] * np.exp(model.log_share)


def test_windows_score_each_token_once_using_only_preceding_tokens(model):
    texts = make_ragged(0, 1, 3, 4, 5, 8, 2_500, 2)
    for score, start, end in zip(
        model.log10_probabilities(texts), texts.offsets, texts.offsets[1:]
    ):
        tokens = [*texts.values[start:end], model.end]
        expected = sum(
            math.log10(next_token_probabilities(model, tokens[:i])[token])
            for i, token in enumerate(tokens)
        )
        assert score == pytest.approx(expected, rel=1e-5)
    assert next_token_probabilities(model, [3, 4]).sum() == pytest.approx(1)


@pytest.mark.parametrize(
    "openers", [[], [0], [19], range(0, 20, 2), range(1, 20), range(20)]
)
def test_word_start_tokens_have_separate_classes(openers):
    model = AttentionModel(np.arange(20.0) ** 4, SHAPE, openers=openers)
    is_word_start = np.isin(np.arange(20), openers)
    assert set(model.class_of) == set(range(SHAPE.classes))
    assert not set(model.class_of[is_word_start]) & set(model.class_of[~is_word_start])
    assert next_token_probabilities(model, [3, 4]).sum() == pytest.approx(1)


def test_gradients_match_finite_differences(model):
    texts = make_ragged(9, 0, 14)
    model.parameters, model.log_share = model.parameters.astype(
        float
    ), model.log_share.astype(float)
    stream, positions = model.lay_out(texts)
    ((tokens, target_positions),) = model.steps(stream)
    loss_mask = np.isin(np.arange(len(stream)), positions.values).astype(float)
    gradient = model.gradient(
        model.views(model.parameters),
        tokens,
        stream[target_positions],
        loss_mask[target_positions],
    )

    def loss(index: int, delta: float) -> float:
        model.parameters[index] += delta
        value = -model.log10_probabilities(texts).sum() * math.log(10)
        model.parameters[index] -= delta
        return value

    numerical_gradient = [
        (loss(index, 1e-6) - loss(index, -1e-6)) / 2e-6
        for index in range(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_model_learns_word_order(spark, ranks):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(PHRASES, k=100)) for _ in range(601)]
    trained_model = train_language_model(make_documents(spark, texts[1:]), ranks)
    shuffled_text = " ".join(rng.sample(texts[0].split(), 400))
    ordered_row, shuffled_row = collect_sorted_by_id(
        score_texts(make_documents(spark, [texts[0], shuffled_text]), trained_model)
    )
    assert ordered_row["base_score"] == pytest.approx(shuffled_row["base_score"])
    assert shuffled_row["score"] < ordered_row["base_score"] < 4 * ordered_row["score"]


@pytest.mark.parametrize("frequent_bytes", [0, 300, 10**6])
def test_baseline_matches_reference_unigram_model(spark, ranks, frequent_bytes):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *PHRASES,
        *PHRASES[:2],
        generate_prose(1, 3_000),
        "x" * 500,
    ]
    eval_texts = [*train_texts, "THE unseen\tcat", generate_prose(2, 60_000)]

    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    trained_model = train_language_model(
        make_documents(spark, train_texts), ranks, frequent_bytes=frequent_bytes
    )
    assert (trained_model.tokens, trained_model.distinct) == (
        counts.total(),
        len(counts),
    )
    rows = collect_sorted_by_id(
        score_texts(make_documents(spark, eval_texts), trained_model)
    )
    for row, tokens in zip(rows, map(tokenize, eval_texts), strict=True):
        expected_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert (
            row["base_score"] == pytest.approx(expected_score)
            and -math.inf < row["score"] < 0
        )


def test_untrained_model_scores_duplicate_rows_and_preserves_extra_columns(
    spark, ranks
):
    df = with_clashing_columns(
        make_df(spark, "doc_id long, text string", [(1, "a"), (1, "a"), (None, "a")])
    )
    scored_df = score_texts(df, train_language_model(df.limit(0), ranks))
    assert keeps_clashing_columns(scored_df)
    assert [(row.n_known, row.score) for row in scored_df.collect()] == [
        (0, pytest.approx(-2 * math.log10(50_257)))
    ] * 3


def test_model_avoids_exp2_which_is_not_vectorized_on_many_cpus(model, monkeypatch):
    monkeypatch.delattr(np, "exp2")
    assert np.isfinite(model.log10_probabilities(make_ragged(0, 9))).all()
