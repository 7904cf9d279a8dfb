"""Tests for URL classification. All URLs in this module are synthetic."""

from collections import Counter, defaultdict
from math import log
from random import Random

import pytest
from pyspark.sql.functions import avg, expr

from starmart.errors import InvalidRequest
from starmart.llm import frames, urls
from starmart.llm.jobs import URL_RULES, url_verdicts
from starmart.llm.urls import ALLOW, BLOCK, MarkovModels, Rule, classify_urls
from tests.comparing import assert_same_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.llm.stated import assert_matches_reference


def reference_log_likelihood(examples: list[str], url: str, order: int) -> float:
    def iter_transitions(text: str):
        padded = "\x02" * order + text + "\x03"
        for index in range(order, len(padded)):
            yield [
                padded[index - length : index] for length in range(order + 1)
            ], padded[index]

    transition_counts = defaultdict(Counter)
    log_likelihood = 0.0
    for contexts, character in (
        transition for example in examples for transition in iter_transitions(example)
    ):
        for context in contexts:
            transition_counts[context][character] += 1
    for contexts, character in iter_transitions(url):
        probability = 1 / 256
        for counts in filter(None, map(transition_counts.get, contexts)):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_likelihood += log(probability)
    return log_likelihood / (len(url) + 1)


@pytest.mark.parametrize(
    ("broadcast_bytes", "common_grams"),
    [(0, 5), (frames.BROADCAST_BYTES, urls.COMMON_GRAMS)],
)
def test_scores_match_brute_force(spark, monkeypatch, broadcast_bytes, common_grams):
    monkeypatch.setattr(urls, "COMMON_GRAMS", common_grams)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    allowed = ["docs.test/guide", "docs.test/api", "news.test/é😀"]
    blocked = ["win-win.test/777", "pills.test/buy"]
    examples = [(url, ALLOW) for url in allowed] + [(url, BLOCK) for url in blocked]
    cases = list(enumerate([*allowed, *blocked, "", "docs.test/777", "😀\nnever seen"]))
    models = MarkovModels.fit(
        spark.createDataFrame(examples, "address string, verdict string"), order=3
    )
    scores = dict(
        models.scores(
            spark.createDataFrame(cases, "address_id bigint, address string")
        ).collect()
    )
    expected = {
        url_id: reference_log_likelihood(allowed, url, 3)
        - reference_log_likelihood(blocked, url, 3)
        for url_id, url in cases
    }
    assert scores == pytest.approx(expected, abs=1e-5)


def test_models_generalize_to_hosts_without_rules(spark):
    rng = Random(0)
    topics = {
        ALLOW: ["science", "library", "history", "manual"],
        BLOCK: ["casino", "jackpot", "pills", "xxx-777"],
    }
    hosts = {ALLOW: ["good.test", "other.test"], BLOCK: ["bad.test", "other.test"]}
    rows = [
        (
            f"https://{rng.choice(words)}.{rng.choice(hosts[label])}/{rng.choice(words)}/{index}",
            label,
        )
        for label, words in topics.items()
        for index in range(400)
    ]
    rules = [Rule(ALLOW, "good.test"), Rule(BLOCK, "bad.test")]
    classified_df = classify_urls(
        spark.createDataFrame(rows, "url string, truth string"), rules
    )
    assert (
        classified_df.where("rule is null")
        .select(avg(expr("int(verdict = truth)")))
        .first()[0]
        > 0.98
    )


def test_sample_page_verdicts_match_rules(spark, medium):
    verdicts_df = url_verdicts(spark, medium)
    assert_matches_reference(
        verdicts_df.where("rule is not null"), medium, "ruled_urls"
    )
    assert_same_rows(
        verdicts_df.where("rule is null").select("verdict").distinct(),
        [(ALLOW,), (BLOCK,)],
    )


def test_edge_case_urls_are_parsed_matched_and_classified(spark):
    expected = [
        (None, "", "", None),
        ("", "", "", None),
        ("example.org/es/", "", "", None),
        ("http://example.org", "example.org", "", None),
        ("http://example.org?a=/es/", "example.org", "", None),
        ("HTTP://WWW.Éxample.ORG/ES/#x", "www.Éxample.org", "/ES/", "org/"),
        ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/"),
        (
            "http://a.example.org/en/12?to=http://b.com/fr/",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
        ),
        ("http://com/de/\nx", "com", "/de/\nx", "com/de/"),
        ("http://com/de/\nx", "com", "/de/\nx", "com/de/"),
        ("http://long.test/" + "y" * 100_000, "long.test", "/" + "y" * 100_000, None),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(row[0], 1) for row in expected], "url string, host int")
    )
    classified_df = classify_urls(pages_df, URL_RULES)
    assert_same_rows(classified_df.select("url", "host", "path", "rule"), expected)
    assert all(
        row.verdict in (ALLOW, BLOCK)
        and row[2 : 2 + len(CONFLICTING_COLUMNS)] == CONFLICTING_COLUMNS
        for row in classified_df.collect()
    )


def test_defaults_to_allow_without_training_data(spark):
    pages_df = spark.createDataFrame([("http://a.test/",)], "url string")
    assert_same_rows(
        classify_urls(pages_df, []).select("rule", "verdict"), [(None, ALLOW)]
    )
    assert classify_urls(pages_df.limit(0), URL_RULES).count() == 0
    with pytest.raises(InvalidRequest):
        classify_urls(pages_df, [Rule("maybe", "a.test")])
