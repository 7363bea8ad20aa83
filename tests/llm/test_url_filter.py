"""Tests for URL rules, hostname segmentation and naive Bayes. All hosts here are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulwatch.llm import url_filter
from haulwatch.llm.corpus import URL_RULES
from haulwatch.llm.kernels.host_words import UnigramModel
from haulwatch.llm.reports import url_verdicts
from tests.llm.support import (
    preserves_colliding_columns,
    get_physical_plan,
    read_sample_table,
    with_colliding_columns,
)
from tests.support.tables import create_dataframe, collect_dicts

PAGE_SCHEMA = "page_id bigint, url string"
SPAM_WORDS = "casino poker bonus jackpot pills cheap winner spins".split()
BENIGN_WORDS = "garden library school recipe museum travel science weather".split()
COMMON_WORDS = "best online free the my world daily specialist".split()


@pytest.fixture(scope="module")
def unigrams(spark):
    html = f"<script>var x = '<p>';</script><p class='a'>{' '.join(SPAM_WORDS + BENIGN_WORDS + COMMON_WORDS)}</p>"
    pages = create_dataframe(spark, "html string", [(html,), (None,)])
    return url_filter.count_unigrams(
        pages.select(url_filter.extract_visible_text("html").alias("text"))
    )


def make_labelled_urls(rng, count):
    for _ in range(count):
        is_blocked = rng.random() < 0.2
        words = rng.sample(SPAM_WORDS if is_blocked else BENIGN_WORDS, 2)
        name = "".join(rng.sample([words[0], *rng.sample(COMMON_WORDS, 2)], 3))
        yield f"https://{name}.test/{words[1]}{rng.randrange(99)}", is_blocked


@pytest.fixture(scope="module")
def classifier(spark, unigrams):
    train_df = create_dataframe(
        spark, "url string, label boolean", make_labelled_urls(random.Random(1), 400)
    )
    return url_filter.fit_url_classifier(train_df, F.col("label"), unigrams)


def expected_rule_match(url):
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    host, path = (
        host.encode().lower().decode(),
        re.split("[?#]", without_scheme[len(host) :])[0],
    )
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda match: len(match[0]), default=(None, None)),
    )


def assert_matches_rules(rows):
    for row in rows:
        *expected_fields, verdict = expected_rule_match(row["url"])
        assert [row["host"], row["path"], row["rule"]] == expected_fields
        assert row["verdict"] == (
            verdict or ("block" if row["block_score"] > 0.5 else "allow")
        )


@given(st.text("abc", max_size=9))
def test_viterbi_finds_minimum_cost_segmentation(name):
    model = UnigramModel(
        {"a": 3.0, "ab": 4.0, "bc": 2.5, "abc": 6.0, "cab": 1.0}, unknown_cost=2.0
    )

    def compute_min_cost(suffix):
        ends = range(1, len(suffix) + 1)
        return min(
            (model.cost(suffix[:end]) + compute_min_cost(suffix[end:]) for end in ends),
            default=0,
        )

    words = model.segment(name)
    assert "".join(words) == name
    assert sum(map(model.cost, words)) == pytest.approx(compute_min_cost(name))


def test_segments_hostnames_using_visible_text_vocabulary(unigrams):
    assert unigrams.segment("bestonlinecasino") == ["best", "online", "casino"]
    assert unigrams.segment("myqzxwvspecialist") == ["my", "qzxwv", "specialist"]
    assert not {"var", "class"} & unigrams.costs.keys()


def test_classifies_held_out_urls_accurately_without_shuffle(spark, classifier):
    held_out_df = create_dataframe(
        spark, "url string, label boolean", make_labelled_urls(random.Random(2), 300)
    )
    classified_df = url_filter.classify_urls(held_out_df, classifier)
    assert "Exchange" not in get_physical_plan(classified_df)
    assert (
        sum(
            (row["verdict"] == "block") == row["label"]
            for row in collect_dicts(classified_df)
        )
        >= 297
    )


def test_scores_match_naive_bayes_on_seed_labels(spark, unigrams):
    hosts = [
        "casinobonus",
        "pokerbonusbonus",
        "garden",
        "freegarden",
        "school",
        "freebonus",
    ]
    pages = create_dataframe(
        spark, PAGE_SCHEMA, enumerate(f"http://{host}.test/casino" for host in hosts)
    )
    model = url_filter.fit_url_classifier(pages, url_filter.has_seed_word(), unigrams)
    rows = collect_dicts(url_filter.classify_urls(pages, model).sort("page_id"))
    blocked_counts = Counter(token for row in rows[:2] for token in row["tokens"])
    allowed_counts = Counter(token for row in rows[2:] for token in row["tokens"])

    def likelihood(counts, token):
        return counts[token] / (counts.total() + 1) + 0.5 / (
            blocked_counts.total() + allowed_counts.total() + 2
        )

    for row in rows:
        ratios = (
            likelihood(blocked_counts, token) / likelihood(allowed_counts, token)
            for token in row["tokens"]
        )
        odds = 3 / 5 * math.prod(ratios)
        assert row["block_score"] == pytest.approx(odds / (1 + odds), rel=1e-5)


def test_edge_case_urls_use_longest_matching_rule(spark, classifier):
    urls = [
        *(None, "", "example.com/en/", "://", "http://example.com", "http://net/es/"),
        *(
            "HTTP://WWW.Example.COM/en/x?y#z",
            "http://a.www.example.com/en/",
            "x://É.com/EN/",
        ),
        *(
            "http://awww.example.com/en/",
            "http://notexample.com/en/",
            "http://example.com:80/en/",
        ),
        *(
            "http://a.net?u=http://b.net/fr/",
            "http://a.net#/fr/",
            "http://a.net/fr/\n%ff%20",
        ),
        *("http://casinobonus.com/poker", "http://casinobonus.org/poker") * 2,
        f"http://{'xy' * 5_000}.org/{'/z' * 50_000}",
    ]
    pages = with_colliding_columns(
        create_dataframe(spark, PAGE_SCHEMA, ((None, url) for url in urls)),
        "host",
        "verdict",
    )
    rows = collect_dicts(url_filter.classify_urls(pages, classifier, URL_RULES))
    assert len(rows) == len(urls) and preserves_colliding_columns(rows)
    assert_matches_rules(rows)
    verdicts = {row["host"]: row["verdict"] for row in rows}
    assert (verdicts["casinobonus.com"], verdicts["casinobonus.org"]) == (
        "allow",
        "block",
    )


def test_model_trained_on_empty_input_allows_urls(spark):
    empty_df = create_dataframe(spark, f"{PAGE_SCHEMA}, text string", [])
    unigrams = url_filter.count_unigrams(empty_df)
    model = url_filter.fit_url_classifier(
        empty_df, url_filter.has_seed_word(), unigrams
    )
    assert url_filter.classify_urls(empty_df, model).isEmpty()
    page = create_dataframe(spark, PAGE_SCHEMA, [(1, "http://casino.test/")])
    assert url_filter.classify_urls(page, model).first().verdict == "allow"


def test_sample_verdicts_match_rules(spark, sample_dir):
    pages = {page["page_id"]: page for page in read_sample_table(sample_dir, "pages")}
    rows = [
        row | pages.pop(row["page_id"])
        for row in collect_dicts(url_verdicts(spark, sample_dir))
    ]
    assert not pages
    assert_matches_rules(rows)
