"""URL classification by explicit rules, falling back to a character n-gram model. Uses only built-in Spark SQL.

Two character language models are trained, one on accepted and one on rejected URLs. Each interpolates all context
lengths with Witten-Bell smoothing, which gives more weight to frequently observed contexts. A URL's `log_ratio` is
the mean per-character log-likelihood ratio of the two models, calibrated to a probability on held-out URLs.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.frames import join_lookup, sha256_digest, sanitized_text
from cartilha.operators.columns import alias_columns, column
from cartilha.operators.joins import lookup
from cartilha.session import materialize

ALLOW, BLOCK = "allow", "block"

CONTEXT_CHARS = 4

_CLASSES = ("accepted", "rejected")
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_CALIBRATION_SHARE = 5
_MIN_VARIANCE = 1e-4


class UrlRule(NamedTuple):
    """An allow or block rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The name reported in the `rule` column."""
        return self.host + self.path


class UrlModel(NamedTuple):
    """Per-class n-gram counts and the linear calibration that maps a log ratio to the log-odds of rejection."""

    counts: DataFrame
    context_chars: int
    slope: float = 0.0
    midpoint: float = 0.0


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def apply_rules(
    pages: DataFrame, rules: Sequence[UrlRule], *, url_col: str = "url"
) -> DataFrame:
    """Add `host`, `path`, the longest matching `rule` and its `verdict`. The last two are null if no rule matches.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lower-cased. The path continues to a `?`
    or `#`. Both are empty if the URL is null or has no `://`. Ties between equally long rules go to the first listed.
    """
    if unknown_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"unknown verdicts: {sorted(unknown_verdicts)}")
    host, path = (
        F.regexp_extract(sanitized_text(url_col), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _lower_ascii(host), "path": path})

    def get_longest_match_field(field: str) -> Column:
        matches = [
            F.when(
                F.concat(F.lit("."), "host").endswith(f".{rule.host}")
                & F.col("path").startswith(rule.path),
                getattr(rule, field),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.name))
        ]
        return F.coalesce(*matches, F.lit(None).cast("string"))

    return parsed.withColumns(
        {
            "rule": get_longest_match_field("name"),
            "verdict": get_longest_match_field("verdict"),
        }
    )


def _explode_ngrams(url: Column, context_chars: int) -> Column:
    """Explode a URL into one `gram` per character and end marker, each prefixed with its preceding context."""
    padded = F.concat(F.lit(_START * context_chars), _lower_ascii(url), F.lit(_END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{context_chars + 1}}}))."), 1)
    ).alias("gram")


def _explode_ngram_suffixes(context_chars: int) -> Column:
    """Explode `gram` into its suffixes, one for each context length from 0 to `context_chars`."""
    return F.explode(
        F.array(
            *(F.right("gram", F.lit(size + 1)) for size in range(context_chars + 1))
        )
    ).alias("ending")


def _compute_ngram_log_ratios(ngrams: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the `log_ratio` of each distinct `gram`'s last character, conditioned on the preceding characters."""
    context = F.expr("left(ending, length(ending) - 1)").alias("context")
    counts = model.counts.withColumnRenamed("gram", "ending")
    context_counts = counts.groupBy(context).agg(
        *(F.sum(label).alias(f"{label}_total") for label in _CLASSES),
        *(F.count_if(F.col(label) > 0).alias(f"{label}_kinds") for label in _CLASSES),
    )
    suffixes = (
        ngrams.select("gram")
        .distinct()
        .select("gram", _explode_ngram_suffixes(model.context_chars))
        .select("*", context)
    )
    suffix_stats = lookup(
        lookup(suffixes, counts, ["ending"]), context_counts, ["context"], like=suffixes
    )
    stats_struct = F.struct(
        F.length("ending"), *suffix_stats.drop("gram", "ending", "context").columns
    )
    ngram_stats = suffix_stats.groupBy("gram").agg(
        F.array_sort(F.collect_list(stats_struct)).alias("orders")
    )

    def compute_log_probability(label: str) -> Column:
        def interpolate(lower_order_prob: Column, stats: Column) -> Column:
            count = F.coalesce(stats[label], F.lit(0))
            total = stats[f"{label}_total"]
            num_types = stats[f"{label}_kinds"]
            return F.when(
                total > 0, (count + num_types * lower_order_prob) / (total + num_types)
            ).otherwise(lower_order_prob)

        return F.log(
            F.aggregate("orders", F.lit(_UNSEEN_CHAR_PROBABILITY), interpolate)
        )

    return ngram_stats.select(
        "gram",
        (
            compute_log_probability("rejected") - compute_log_probability("accepted")
        ).alias("log_ratio"),
    )


def _compute_url_log_ratios(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the `log_ratio` of each distinct row, replacing `url` with its `digest`."""
    passthrough_cols = urls.drop("url").columns
    hashed_urls = urls.distinct().withColumn("digest", sha256_digest(F.col("url")))
    ngrams = hashed_urls.select(
        "digest", *passthrough_cols, _explode_ngrams(F.col("url"), model.context_chars)
    )
    scored_ngrams = lookup(
        ngrams, materialize(_compute_ngram_log_ratios(ngrams, model)), ["gram"]
    )
    return scored_ngrams.groupBy("digest", *passthrough_cols).agg(
        F.avg("log_ratio").alias("log_ratio")
    )


def train_url_model(
    examples: DataFrame,
    *,
    url_col: str = "url",
    verdict_col: str = "verdict",
    context_chars: int = CONTEXT_CHARS,
) -> UrlModel:
    """Train a model on the URLs labelled `allow` or `block`; rows with a null or any other verdict are ignored.

    Examples are deduplicated by URL and verdict. A fifth of the URLs are held out for calibration, which models their
    log ratios as two normal distributions with equal variance and priors. If the holdout set is missing a class or
    the classes are not separated, every URL gets a probability of 0.5.
    """
    verdict = column(verdict_col)
    labelled = examples.where(verdict.isin(ALLOW, BLOCK))
    urls = materialize(
        labelled.select(
            sanitized_text(url_col).alias("url"), (verdict == BLOCK).alias("blocked")
        ).distinct()
    )
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_SHARE)) == 0

    ngrams = urls.where(~is_holdout).select(
        "blocked", _explode_ngrams(F.col("url"), context_chars)
    )
    max_order_counts = ngrams.groupBy("gram").agg(
        *alias_columns(accepted="count_if(NOT blocked)", rejected="count_if(blocked)")
    )
    suffixes = max_order_counts.select(
        _explode_ngram_suffixes(context_chars), *_CLASSES
    )
    counts = suffixes.groupBy(F.col("ending").alias("gram")).agg(
        *(F.sum(label).alias(label) for label in _CLASSES)
    )
    model = UrlModel(materialize(counts), context_chars)

    ratios_by_class = _compute_url_log_ratios(urls.where(is_holdout), model).groupBy(
        "blocked"
    )
    class_stats = sorted(
        ratios_by_class.agg(
            *alias_columns(mean="avg(log_ratio)", variance="var_pop(log_ratio)")
        ).collect()
    )
    if len(class_stats) < 2:
        return model
    accepted, rejected = class_stats
    variance = max(_MIN_VARIANCE, (accepted.variance + rejected.variance) / 2)
    mean_diff = max(0.0, rejected.mean - accepted.mean)
    return model._replace(
        slope=mean_diff / variance, midpoint=(accepted.mean + rejected.mean) / 2
    )


def judge_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    *,
    block_threshold: float = 0.9,
    url_col: str = "url",
) -> DataFrame:
    """Classify every URL, adding the `apply_rules` columns, `log_ratio` and `block_probability`.

    If no rule matches, a URL is blocked when its probability is at least `block_threshold`, so `verdict` is never
    null. A null URL is treated as an empty string. Duplicate rows are preserved, but each distinct URL is scored once.
    """
    log_ratios = _compute_url_log_ratios(
        pages.select(sanitized_text(url_col).alias("url")), model
    )
    scored = join_lookup(
        apply_rules(pages, rules, url_col=url_col),
        sha256_digest(sanitized_text(url_col)),
        materialize(log_ratios),
    )
    probability = (
        1 + F.tanh(model.slope * (F.col("log_ratio") - model.midpoint) / 2)
    ) / 2
    verdict = F.coalesce(
        "verdict", F.when(probability >= block_threshold, BLOCK).otherwise(ALLOW)
    )
    return scored.withColumns({"block_probability": probability, "verdict": verdict})
