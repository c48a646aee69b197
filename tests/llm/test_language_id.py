"""Test language identification accuracy, calibration and confidence filtering on synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cartilha.llm.language_id import (
    identify_languages,
    filter_by_language_confidence,
    train_language_classifier,
)
from tests.llm.texts import (
    collect_sorted_by_id,
    make_documents,
    make_df,
    keeps_clashing_columns,
    with_clashing_columns,
)

SYLLABLES = {
    "aa": "ka ki to mu na re lo",
    "bb": "sch ung ei ber na re lo",
    "cc": "ção lh ões da na re ber",
}


def generate_text(language: str, n_words: int, rng: random.Random) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_examples(seed: int, n_rows: int, n_words: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (language, generate_text(language, n_words, rng))
        for language in list(SYLLABLES) * (n_rows // 3)
    ]


def train(spark, rows, **kwargs):
    return train_language_classifier(
        make_df(spark, "lang string, text string", rows), **kwargs
    )


@pytest.fixture(scope="module")
def classifier(spark):
    duplicates = [("aa", "kaki tomu")] * 3000
    return train(
        spark,
        [
            *make_examples(1, 900, 30),
            *duplicates,
            (None, "zzz"),
            ("dd", None),
            ("ee", "123"),
        ],
    )


def test_classifies_held_out_texts(classifier):
    labels, texts = zip(*make_examples(2, 600, 15))
    predictions, scores = classifier.predict(pa.array(texts))
    assert classifier.languages == ["aa", "bb", "cc"]
    assert np.mean(predictions == labels) >= 0.99 and np.mean(scores >= 0.6) >= 0.99


def test_single_word_scores_are_calibrated(classifier):
    labels, texts = zip(*make_examples(3, 3000, 1))
    predictions, scores = classifier.predict(pa.array(texts))
    is_correct = predictions == labels
    assert is_correct.mean() < 0.9 and abs(scores.mean() - is_correct.mean()) < 0.06
    assert is_correct[scores >= 0.6].mean() > is_correct[scores < 0.6].mean() + 0.3


def test_handles_edge_cases_unknown_languages_and_long_texts(spark, classifier):
    rng = random.Random(4)
    bilingual_text = (
        generate_text("aa", 5_000, rng) + " " + generate_text("bb", 200_000, rng)
    )
    docs_df = make_documents(
        spark,
        [
            None,
            "",
            "12 ?! 😀 \u0301",
            "совсем другой язык и другие буквы",
            "KAKI, Tomu!",
            bilingual_text,
        ],
    )
    predictions = collect_sorted_by_id(identify_languages(docs_df, classifier))
    assert [(row["lang_pred"], row["score"]) for row in predictions[:3]] == [
        ("und", 0)
    ] * 3
    assert predictions[3]["lang_pred"] in SYLLABLES and [
        row["lang_pred"] for row in predictions[4:]
    ] == ["aa", "bb"]
    assert (
        collect_sorted_by_id(filter_by_language_confidence(docs_df, classifier))
        == collect_sorted_by_id(docs_df)[4:]
    )


def test_training_is_independent_of_row_order_and_partitioning(spark):
    rows = make_examples(5, 90, 10)
    model, reversed_model = (
        train(spark, examples, max_examples=30, steps=20)
        for examples in (rows, rows[::-1])
    )
    assert np.array_equal(model.embeddings, reversed_model.embeddings)


@pytest.mark.parametrize("rows, expected", [([], "und"), ([("aa", "ka")], "aa")])
def test_handles_insufficient_training_data(spark, rows, expected):
    predictions_df = identify_languages(
        make_documents(spark, ["kaki"]), train(spark, rows, steps=5)
    )
    assert predictions_df.first().lang_pred == expected


def test_preserves_other_columns(spark, classifier):
    docs_df = with_clashing_columns(make_documents(spark, ["kaki tomu kito"]))
    assert keeps_clashing_columns(identify_languages(docs_df, classifier))
    assert keeps_clashing_columns(filter_by_language_confidence(docs_df, classifier))
