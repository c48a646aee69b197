"""Tests for URL rules, and for character n-gram models against a reference implementation. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from cartilha.llm.reports import URL_RULES
from cartilha.llm.url_filter import UrlRule, apply_rules, judge_urls, train_url_model
from tests.llm.texts import (
    collect_sorted_by_id,
    make_df,
    keeps_clashing_columns,
    with_clashing_columns,
)

TOPICS = {
    "allow": ["library", "school", "science", "history"],
    "block": ["casino", "pills", "bets", "jackpot"],
}


def make_pages(spark, urls):
    return make_df(spark, "page_id long, url string", enumerate(urls))


def make_examples(seed: int, count: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (
            f"https://{'-'.join(rng.sample(TOPICS[verdict], 2))}.example.com/{rng.randrange(9999)}",
            verdict,
        )
        for verdict in list(TOPICS) * (count // 2)
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [*make_examples(1, 400), *make_examples(1, 50), ("x", None), (None, "maybe")]
    return make_df(spark, "url string, verdict string", rows)


@pytest.fixture(scope="module")
def model(labelled):
    return train_url_model(labelled)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.NET/en/a?x=/de/": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/#top": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://org/fr/://net/": ("org", "/fr/://net/", "org/fr/", "allow"),
        "http://a.net?/": ("a.net", "", None, None),
        "http://É.planet/\n": ("É.planet", "/\n", None, None),
        "example.net/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = collect_sorted_by_id(apply_rules(make_pages(spark, expected), URL_RULES))
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    ] == list(expected.values())


def test_log_ratios_match_reference_witten_bell(spark, labelled, model):
    def extract_ngrams(url):
        padded = "\x02" * 4 + url.encode().lower().decode() + "\x03"
        return [padded[start : start + 5] for start in range(len(padded) - 4)]

    def log_probability(url, verdict):
        train_rows = (
            labelled.distinct()
            .where(f"verdict = '{verdict}' AND pmod(xxhash64(url), 5) <> 0")
            .collect()
        )
        counts = Counter(
            ngram[start:]
            for row in train_rows
            for ngram in extract_ngrams(row.url)
            for start in range(5)
        )
        total = 0
        for ngram, frequency in Counter(extract_ngrams(url)).items():
            probability = 1 / 256
            for suffix in (ngram[start:] for start in range(4, -1, -1)):
                if successor_counts := [
                    count
                    for seen_ngram, count in counts.items()
                    if seen_ngram[:-1] == suffix[:-1]
                ]:
                    probability = (
                        counts[suffix] + len(successor_counts) * probability
                    ) / (sum(successor_counts) + len(successor_counts))
            total += frequency * math.log(probability)
        return total

    urls = [
        "https://School-bets.example.com/12",
        "",
        None,
        "ftp://😀\n",
        "https://pills.example.com/" + "ab" * 100_000,
    ]
    for row in collect_sorted_by_id(judge_urls(make_pages(spark, urls), model)):
        url = row["url"] or ""
        expected = (log_probability(url, "block") - log_probability(url, "allow")) / (
            len(url) + 1
        )
        assert row["log_ratio"] == pytest.approx(expected)


def test_model_classifies_unseen_urls_unless_a_rule_matches(spark, model):
    urls, verdicts = zip(
        *make_examples(2, 200), ("https://casino-bets.example.org/1", "allow")
    )
    rows = collect_sorted_by_id(
        judge_urls(make_pages(spark, urls), model, [UrlRule("allow", "example.org")])
    )
    assert (
        tuple(row["verdict"] for row in rows) == verdicts
        and rows[-1]["block_probability"] > 0.9
    )


def test_model_trained_on_single_class_blocks_nothing(spark, labelled, stored_plans):
    pages_df = with_clashing_columns(
        make_pages(spark, ["https://casino.example.com/"] * 2)
    )
    classified_df = judge_urls(
        pages_df, train_url_model(labelled.where("verdict = 'block'"))
    )
    assert [
        (row.verdict, row.block_probability) for row in classified_df.collect()
    ] == [("allow", 0.5)] * 2
    assert keeps_clashing_columns(classified_df) and not re.search(
        "Python|Arrow|Pandas", "".join(stored_plans)
    )
