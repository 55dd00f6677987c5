import math
from collections import Counter

import numpy as np
import pytest

from tallymill.llm.calibration import (
    Histogram,
    find_min_cost_threshold,
    fit_platt_scaling,
)
from tallymill.llm.quality import (
    QUALITY_METRICS,
    QualityModel,
    fit_quality_model,
    with_quality,
)
from tallymill.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import LARGE_DATA_SETTINGS, rows, settings

LABELS_SCHEMA = "doc_id bigint, good boolean"
NEUTRAL_MODEL = QualityModel(np.zeros(16, np.float32), -math.inf)


def plain_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents, every fifth of which is synthetic spam, and labels for half of them."""
    texts = [generate_text(i, 150) for i in range(400)]
    texts[::5] = [text.upper().replace(" ", "!! ") for text in texts[::5]]
    labels = [(i, i % 5 > 0) for i in range(200)] + [
        (None, True),
        (300, None),
        (5, True),
    ]
    return documents(spark, enumerate(texts)), create_small_df(
        spark, labels, LABELS_SCHEMA
    )


def test_quality_metrics_match_reference(spark):
    boundary_texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        "x " * 30 + generate_text(2, 30),
        "x " * 31 + generate_text(2, 30),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b c",
        *boundary_texts,
        generate_text(3, 200_000),
        "a b",
        "a b",
    ]
    scored_df = with_quality(documents(spark, enumerate(texts), 1), NEUTRAL_MODEL)
    assert [row[1:] for row in rows(scored_df, "doc_id", *QUALITY_METRICS)] == [
        *map(plain_measures, texts)
    ]
    verdicts = rows(scored_df, "n_words", "n_repeat_words", "base_failed", "kept")
    for n_words, n_repeat_words, base_failed, kept in verdicts:
        assert (
            base_failed
            == (n_words < 50 or 100 * n_repeat_words > 50 * n_words)
            == (not kept)
        )


def test_drops_unlabelled_spam_and_keeps_unlabelled_prose(corpus):
    docs_df, labels_df = corpus
    scored_df = with_quality(docs_df, fit_quality_model(docs_df, labels_df))
    expected = [(i, False, i % 5 > 0) for i in range(400)]
    assert rows(scored_df, "doc_id", "base_failed", "kept") == expected


@pytest.mark.parametrize("n_copies", [8, 200, 3000])
def test_keeps_clean_text_regardless_of_duplicate_count(spark, corpus, n_copies):
    docs_df, labels_df = corpus
    duplicates_df = documents(
        spark, enumerate([generate_text(999, 150)] * n_copies, 1000)
    )
    model = fit_quality_model(docs_df.union(duplicates_df), labels_df)
    assert set(rows(with_quality(duplicates_df, model), "kept")) == {(True,)}


def test_keeps_near_duplicate_prose_and_drops_near_duplicate_spam(spark, corpus):
    docs_df, labels_df = corpus
    clean = generate_text(998, 150)
    spam = generate_text(997, 150).upper().replace(" ", "!! ")
    near_duplicates = [
        (i, f"{clean if i % 5 else spam} {generate_text(i, 2)}")
        for i in range(400, 650)
    ]
    combined_df = docs_df.union(documents(spark, near_duplicates))
    scored_df = with_quality(combined_df, fit_quality_model(combined_df, labels_df))
    assert rows(scored_df, "doc_id", "kept") == [(i, i % 5 > 0) for i in range(650)]


def test_threshold_ignores_texts_that_fail_base_rules(spark, corpus):
    docs_df, labels_df = corpus
    short_doc_ids = range(1000, 4000)
    combined_df = docs_df.union(
        documents(spark, [(i, generate_text(i, 3)) for i in short_doc_ids])
    )
    extended_labels_df = labels_df.union(
        create_small_df(spark, [(i, False) for i in short_doc_ids], LABELS_SCHEMA)
    )
    models = [
        fit_quality_model(combined_df, df) for df in (labels_df, extended_labels_df)
    ]
    assert models[0].threshold == models[1].threshold > -math.inf


def test_model_is_independent_of_partitioning(spark, corpus, tiny_batches):
    docs_df, labels_df = corpus
    model = fit_quality_model(docs_df, labels_df, bucket_bits=12, max_trusted=50)
    with settings(spark, LARGE_DATA_SETTINGS):
        refitted_model = fit_quality_model(
            docs_df.repartition(5), labels_df, bucket_bits=12, max_trusted=50
        )
    assert np.array_equal(model.log_ratios, refitted_model.log_ratios)
    assert model.threshold == refitted_model.threshold > -math.inf


def test_score_is_mean_over_ngrams(spark):
    model = QualityModel(np.full(16, -0.25, np.float32), -0.25)
    docs_df = documents(
        spark, enumerate([generate_text(1, 60), generate_text(2, 6000), None])
    )
    actual = rows(with_quality(docs_df, model), "doc_id", "quality_score", "kept")
    assert actual == [(0, -0.25, True), (1, -0.25, True), (2, 0, False)]


def test_falls_back_to_base_rules_without_labels(spark):
    docs_df = documents(spark, [(None, generate_text(1, 60)), (1, None), (1, None)])
    model = fit_quality_model(docs_df, create_small_df(spark, [], LABELS_SCHEMA))
    verdicts = rows(with_quality(docs_df, model), "doc_id", "kept")
    assert verdicts == [(None, True), (1, False), (1, False)]


def test_handles_empty_input_and_conflicting_columns(spark, corpus):
    docs_df, labels_df = corpus
    assert (
        with_quality(
            docs_df.limit(0), fit_quality_model(docs_df.limit(0), labels_df)
        ).count()
        == 0
    )
    conflicting_df = with_conflicting_columns(
        docs_df, "_quality", "good", "id", "kept", "n_words"
    )
    scored_df = with_quality(
        conflicting_df,
        fit_quality_model(conflicting_df, with_conflicting_columns(labels_df, "text")),
    )
    assert_columns_unchanged(scored_df, "_quality", "good", "id")
    assert scored_df.filter("kept").count() == 320


def test_higher_false_rejection_cost_lowers_threshold():
    histogram = Histogram(
        np.arange(4.0), good=np.array([0, 1, 0, 50]), bad=np.array([9, 0, 5, 0])
    )
    assert find_min_cost_threshold(histogram, loss_cost=10) == 0.5
    assert find_min_cost_threshold(histogram, loss_cost=1) == 2.5


def test_platt_scaling_recovers_log_odds_of_two_gaussians():
    scores = np.linspace(-8, 8, 801)
    good_counts, bad_counts = (
        size * np.exp(-((scores - mean) ** 2) / 2)
        for size, mean in [(1e6, 2), (1e4, 0)]
    )
    assert fit_platt_scaling(
        Histogram(scores, good_counts, bad_counts)
    ) == pytest.approx((2, -2), abs=1e-3)
