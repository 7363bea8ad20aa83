"""Rule-based URL filtering, falling back to a classifier over host and path tokens.

Names such as ``bestonlinecasino`` are segmented into words with a unigram model and scored with
multinomial naive Bayes. Both models are fitted from Spark counts over all rows and have a fixed
size, so classification needs no shuffle, however many URLs share a host.
"""

from collections.abc import Sequence
from math import log
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatch.functions import ColumnOrName
from haulwatch.llm.columns import (
    ascii_lower,
    null_to_empty,
    pack_columns,
    record,
    unpack_columns,
)
from haulwatch.llm.kernels import host_words
from haulwatch.llm.kernels.host_words import (
    NUM_FEATURES,
    MAX_WORD_LENGTH,
    UnigramModel,
    UrlClassifier,
)
from haulwatch.llm.tasks import apply_kernel
from haulwatch.sinks.scratch import stage, temporary_scratch

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*>"

# Words that indicate a gambling, pornography, pill-selling or spam host.
SEED_WORDS = (
    *("casino", "poker", "roulette", "jackpot", "bets", "betting", "gambling"),
    *("adult", "porn", "porno", "xxx", "escort", "camgirls"),
    *("pills", "viagra", "cialis", "steroids"),
    *("spam", "ads", "adserver", "popunder", "warez", "keygen"),
)
# Minimum unigram probability given to a seed word during segmentation.
SEED_SHARE = 1e-4


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str


def extract_visible_text(html: ColumnOrName) -> Column:
    """Strip tags, scripts and styles from HTML."""
    return F.regexp_replace(html, MARKUP_PATTERN, " ")


def count_unigrams(
    documents: DataFrame,
    seed_words: Sequence[str] = SEED_WORDS,
    vocabulary_size: int = 100_000,
) -> UnigramModel:
    """Build a unigram model for word segmentation from ``text``, ignoring nulls.

    Words outside the ``vocabulary_size`` most frequent ones get a cost based on their length.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)
    words = documents.select(F.explode_outer(words).alias("word"))
    with temporary_scratch():
        counts_df = stage(
            words.where(F.length("word") <= MAX_WORD_LENGTH).groupBy("word").count()
        )
        total = (counts_df.agg(F.sum("count")).first()[0] or 0) + 1
        # Stage first: collecting directly would send every task's top words to the driver.
        top_words_df = stage(
            counts_df.orderBy(F.desc("count"), "word").limit(vocabulary_size)
        )
        word_counts = dict(top_words_df.collect())
    probs = {word: count / total for word, count in word_counts.items()}
    probs |= {word: max(SEED_SHARE, probs.get(word, 0)) for word in seed_words}
    min_prob = min(probs.values(), default=SEED_SHARE)
    return UnigramModel(
        {word: -log(prob) for word, prob in probs.items()}, -log(min_prob)
    )


def tokenize(pages: DataFrame, unigrams: UnigramModel) -> DataFrame:
    """Add or replace ``tokens``: the host words of ``url``, then its slash-prefixed path words."""
    spark = pages.sparkSession
    kernel = host_words.tokenize_urls
    parts = record(**_split_url())
    return pages.withColumn(
        "tokens", apply_kernel(spark, kernel, unigrams, parts, "array<string>")
    )


def has_seed_word(seed_words: Sequence[str] = SEED_WORDS) -> Column:
    """Return whether the host ``tokens`` contain a seed word, as a weak label for unlabelled URLs."""
    return F.arrays_overlap("tokens", F.lit(list(seed_words)))


def fit_url_classifier(
    examples: DataFrame,
    is_blocked: Column,
    unigrams: UnigramModel,
    smoothing: float = 0.5,
) -> UrlClassifier:
    """Fit a naive Bayes classifier from per-label counts of ``url`` tokens.

    Args:
        is_blocked: The label expression, which may reference ``tokens``. Rows with a null label
            are ignored. If no rows are blocked, the classifier never blocks.
        smoothing: Pseudocount added to each token and split between the classes in proportion to
            their sizes, so that unseen tokens favour neither class.
    """
    # Append one extra feature to every URL to get the URL count per class.
    features = F.array_append(
        F.transform("tokens", lambda token: F.crc32(token) % NUM_FEATURES), NUM_FEATURES
    )
    labelled_df = tokenize(examples, unigrams).select(
        is_blocked.cast("int").alias("label"), "tokens"
    )
    features_df = labelled_df.dropna().select(
        "label", F.explode(features).alias("feature")
    )
    table = features_df.groupBy("label", "feature").count().toArrow()
    counts = np.zeros((2, NUM_FEATURES + 1))
    counts[table["label"].to_numpy(), table["feature"].to_numpy()] = table[
        "count"
    ].to_numpy()

    token_counts = counts[:, :NUM_FEATURES]
    url_counts = counts[:, NUM_FEATURES]
    class_totals = token_counts.sum(axis=1, keepdims=True) + 1
    log_likelihoods = np.log(
        token_counts / class_totals + smoothing / class_totals.sum()
    )
    prior_log_odds = log((url_counts[1] + 1) / (url_counts[0] + 1))
    return UrlClassifier(
        unigrams,
        prior_log_odds,
        (log_likelihoods[1] - log_likelihoods[0]).astype(np.float32),
    )


def classify_urls(
    pages: DataFrame, classifier: UrlClassifier, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Classify each row's ``url`` as allowed or blocked.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, and is ASCII-lowercased.
    The path runs from there to ``?``, ``#`` or the end. If the URL is null or has no ``://``, both
    are empty and the classifier's prior decides. All rows are preserved, including duplicates.

    Args:
        rules: Rules to evaluate against every row, so keep the list short. The longest matching
            rule takes precedence, and block rules win ties.

    Returns:
        The input rows with ``host``, ``path``, the matched ``rule`` or null, ``tokens``, the
        classifier's ``block_score`` from 0 to 1, and ``verdict``. The verdict comes from the
        matched rule, or is otherwise ``block`` for a score above 0.5. Existing columns with these
        names are replaced.
    """
    prediction = apply_kernel(
        pages.sparkSession,
        host_words.weigh_urls,
        classifier,
        F.struct("host", "path"),
        "tokens array<string>, odds double",
    )
    scored_df = pack_columns(pages, **_split_url()).withColumns(
        {"weighed": prediction, "fit": _longest_matching_rule(rules)}
    )
    log_odds = F.col("weighed.odds")
    output_cols = {
        "rule": F.col("fit.rule"),
        "tokens": F.col("weighed.tokens"),
        "block_score": 1 / (1 + F.exp(-log_odds)),
        "verdict": F.coalesce(
            "fit.verdict", F.when(log_odds > 0, BLOCK).otherwise(ALLOW)
        ),
    }
    return unpack_columns(
        scored_df.withColumns(output_cols), "host", "path", *output_cols
    )


def _split_url() -> dict[str, Column]:
    host, path = (
        F.regexp_extract(null_to_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": ascii_lower(host), "path": path}


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule must allow or block, not {', '.join(sorted(invalid_verdicts))}"
        )
    dotted_host = F.concat(F.lit("."), "host")
    cases = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            record(rule=rule.host + rule.path, verdict=rule.verdict),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK)
        )
    )
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))
