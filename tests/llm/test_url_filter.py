"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallymill import limits
from tallymill.llm.markov import MarkovModel, count_ngrams, longest_ngrams
from tallymill.llm.recipe import URL_RULES
from tallymill.llm.url_filter import (
    fit_url_model,
    classify_urls,
    label_urls_by_rules,
    with_rules,
)
from tallymill.sources.tables import create_small_df
from tests.llm.corpora import (
    assert_columns_unchanged,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, rows, settings

URL_PARSE_CASES = [
    (None, "", "", None),
    ("example.net/en/", "", "", None),
    ("http://", "", "", None),
    ("http://a.net", "a.net", "", None),
    ("http://a.net?x=/", "a.net", "", None),
    ("http://net/", "net", "/", "net/"),
    ("http://internet/", "internet", "/", None),
    ("http://a.net:80/", "a.net:80", "/", None),
    ("HTTP://WWW.Example.NET/en/X#y?z", "www.example.net", "/en/X", "example.net/en/"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/"),
    ("http://example.com/de", "example.com", "/de", None),
    ("x?://É.org/fr/a\nb://c", "É.org", "/fr/a\nb://c", "org/fr/"),
]


def make_labelled_urls_df(spark, seeds):
    def generate_url(seed):
        if seed % 4:
            return f"https://{generate_text(seed, 1)}.example.org/{generate_text(seed, 3).replace(' ', '/')}"
        return f"https://{random.Random(seed).randbytes(4).hex()}.example.org/{generate_text(seed, 1)}?id={seed}"

    records = [(generate_url(seed), seed % 4 > 0) for seed in seeds]
    return create_small_df(spark, records, "url string, good boolean").repartition(3)


def test_parses_host_and_path_and_matches_longest_rule(spark):
    pages_df = create_small_df(
        spark, [row[:1] for row in URL_PARSE_CASES], "url string"
    )
    actual = rows(
        with_rules(pages_df, URL_RULES), "url", "host", "path", "rule", "verdict"
    )
    assert set(actual) == {(*row, URL_RULES.get(row[3])) for row in URL_PARSE_CASES}


def test_markov_model_matches_recursive_reference():
    training_texts = ["abab", "abc", "", "cab"]
    order = 2

    def get_transitions(text):
        padded = f"{'^' * order}{text}$"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    def witten_bell_probability(context, symbol):
        lower_order_probability = (
            witten_bell_probability(context[1:], symbol) if context else 1 / 257
        )
        counts = Counter(
            s
            for text in training_texts
            for c, s in get_transitions(text)
            if c.endswith(context)
        )
        if not counts:
            return lower_order_probability
        return (counts[symbol] + len(counts) * lower_order_probability) / (
            counts.total() + len(counts)
        )

    model = MarkovModel.from_counts(
        *count_ngrams(pa.array(training_texts), order), order
    )
    actual = model.log_probabilities(longest_ngrams(pa.array(["abxab", ""]), order)[0])
    assert actual == pytest.approx(
        [
            math.log(witten_bell_probability(*t))
            for t in get_transitions("abxab") + get_transitions("")
        ]
    )


@pytest.mark.parametrize("max_ngrams", [500_000, 400])
def test_model_is_accurate_and_calibrated_on_unseen_urls(spark, max_ngrams):
    model = fit_url_model(
        make_labelled_urls_df(spark, range(2000)), max_ngrams=max_ngrams
    )
    assert len(model.accepted.ngrams) + len(model.rejected.ngrams) <= max_ngrams
    classified_pdf = frame(
        classify_urls(make_labelled_urls_df(spark, range(2000, 3000)), {}, model)
    )
    assert ((classified_pdf.verdict == "allow") == classified_pdf.good).mean() > 0.98
    assert (
        np.mean((classified_pdf.accept_probability - classified_pdf.good) ** 2) < 0.02
    )


@pytest.mark.parametrize(
    "max_ngrams, limit", [(0, {}), (2000, {limits.BROADCAST_BYTES_KEY: "0"})]
)
def test_results_are_unchanged_when_ngrams_exceed_memory_limit(
    spark, max_ngrams, limit
):
    train_df = make_labelled_urls_df(spark, range(400))
    edge_cases_df = create_small_df(
        spark, zip([None, "", "http://é.org/", "http://é.org/"]), "url string"
    )
    pages_df = (
        make_labelled_urls_df(spark, range(350, 450)).select("url").union(edge_cases_df)
    )
    expected_df = classify_urls(pages_df, {}, fit_url_model(train_df))
    with settings(spark, limit):
        classified_df = classify_urls(
            pages_df, {}, fit_url_model(train_df, max_ngrams=max_ngrams)
        )
    assert classified_df.dtypes == expected_df.dtypes
    assert_same_rows(rows(classified_df), rows(expected_df))


def test_rule_overrides_model(spark):
    train_df = make_labelled_urls_df(spark, range(300))
    classified_df = classify_urls(
        train_df, {"example.org/": "block"}, fit_url_model(train_df)
    )
    assert set(rows(classified_df, "verdict")) == {("block",)}


def test_handles_edge_case_rows_empty_input_and_conflicting_columns(spark):
    urls = [
        None,
        "",
        "http://a.net/",
        "http://a.net/",
        f"http://b.org/{generate_text(1, 50_000)}",
    ]
    pages_df = create_small_df(spark, zip(urls), "url string")
    pages_df = with_conflicting_columns(pages_df, "good", "score", "host", "rule")
    classified_df = classify_urls(
        pages_df, URL_RULES, fit_url_model(label_urls_by_rules(pages_df, URL_RULES))
    )
    expected = [("allow", 0.5)] * 3 + [("block", 0.5)] * 2
    assert rows(classified_df, "verdict", "accept_probability") == expected
    assert_columns_unchanged(classified_df, "good", "score")
    untrained_model = fit_url_model(label_urls_by_rules(pages_df.limit(0), URL_RULES))
    assert classify_urls(pages_df.limit(0), URL_RULES, untrained_model).collect() == []
