"""Quality filtering by the likelihood ratio between trusted documents and the raw corpus.

Word unigrams and bigrams are hashed into buckets. One multinomial over the buckets is fitted on
trusted documents and another on the whole corpus. A text's score is its log-likelihood ratio under
the two, averaged per n-gram (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). A text is kept if it passes two base rules and its score reaches a threshold,
so the decision depends only on the text and the model.

At full weight, duplicates of a clean text would make its rare n-grams look typical of the raw
corpus. Texts are therefore clustered by MinHash key, and each cluster's total weight is capped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bool_and, broadcast, ceil, col
from xxhash import xxh3_64_intdigest

from tallymill.functions.names import unique_column_name
from tallymill.functions.sampling import in_sample
from tallymill.llm.calibration import find_min_cost_threshold, score_histogram
from tallymill.llm.texts import (
    Words,
    as_bytes,
    index_ranges,
    limit_arrow_batch_size,
    lengths_to_offsets,
    null_to_empty,
    split_words,
)
from tallymill.operators.sampling import sample_exact_rows
from tallymill.operators.skew import fits_broadcast
from tallymill.sources.scratch import checkpoint

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Fraction of trusted documents eligible for the target model; the rest calibrate the threshold.
_TARGET_SHARE = 0.75
# Additive smoothing per bucket, so that rare n-grams have little effect on the score.
_PSEUDO_COUNT = 8
_SHINGLE_WORDS = 5
# Fixed-point scale for weights, so that their sums do not depend on summation order.
_FULL_WEIGHT = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log ratios of trusted to raw probability, and the minimum score to keep a text."""

    log_ratios: np.ndarray
    threshold: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    bucket_bits: int = 18,
    max_trusted: int = 200_000,
    false_reject_cost: float = 10.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a model on all `docs`, given `labels` (`id_column`, good boolean) for a subset of them.

    The raw multinomial is fitted on every document, the trusted one on a sample of at most
    `max_trusted` good ones. All other labelled documents that pass the base rules calibrate the
    threshold, where rejecting a good document costs as much as keeping `false_reject_cost` bad
    ones. Null labels and ids are ignored, and an id with conflicting labels is treated as bad.
    Unless both classes are present, there is no threshold and only the base rules apply. The weight
    of a near-duplicate cluster is capped at one document or 1 / `max_trusted` of the corpus,
    whichever is larger.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col(id_column).alias("id"), null_to_empty(text_column).alias("text")
    )
    valid_labels = labels.select(col(id_column).alias("id"), "good").dropna()
    deduped_labels = checkpoint(
        valid_labels.groupBy("id").agg(bool_and("good").alias("good"))
    )
    in_target_split = col("good") & in_sample("id", _TARGET_SHARE, seed)

    trusted = sample_exact_rows(
        deduped_labels.filter(in_target_split), "id", max_trusted, seed
    )
    train_df = texts.join(broadcast(trusted), "id", "left")
    log_ratios = _fit_log_ratios(
        train_df, _find_large_clusters(texts, max_trusted), bucket_bits
    )

    held_out = deduped_labels.join(broadcast(trusted), "id", "left_anti")
    # Avoid shuffling texts: filter by broadcast if the labels fit, otherwise join only the scores.
    if fits_broadcast(deduped_labels):
        texts = texts.join(broadcast(held_out), "id", "left_semi")
    quality_df = with_quality(texts, QualityModel(log_ratios, -math.inf))
    scores = quality_df.filter("kept").select("id", col("quality_score").alias("score"))
    histogram = score_histogram(scores.join(held_out, "id"))
    threshold = (
        find_min_cost_threshold(histogram, false_reject_cost)
        if histogram.has_both_labels
        else -math.inf
    )
    return QualityModel(log_ratios, threshold)


def with_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add the `QUALITY_METRICS`, `base_failed`, `kept` and `quality_score` columns in one scan.

    - `word_chars`: code points in words; `n_symbols`: characters in `SYMBOLS`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in a trigram that occurs more than once in the text.

    A text fails the base rules if it has fewer than `MIN_WORDS` words, or if more than
    `MAX_REPEAT_PERCENT` percent are repeated. Null and empty texts therefore fail, and score 0. A
    score equal to the threshold passes. Each text is scored in full and independently, so duplicate
    rows get the same result and empty input gives empty output. Input columns with these names are
    replaced.
    """
    limit_arrow_batch_size(docs.sparkSession)
    metrics_col = unique_column_name("quality", docs)
    metrics = {name: col(metrics_col)[name] for name in QUALITY_METRICS}
    n_words = metrics["n_words"]
    score = col(metrics_col)["score"]
    is_repetitive = 100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    decision_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (score >= model.threshold),
        "quality_score": score,
    }
    metrics_df = docs.withColumn(
        metrics_col, _compute_metrics(null_to_empty(text_column), model.log_ratios)
    )
    return metrics_df.withColumns(metrics | decision_columns).drop(metrics_col)


class _ClusterWeights(NamedTuple):
    """The keys of the downweighted clusters, and the per-document weight for each."""

    keys: pa.Array
    weights: pa.Array

    def weigh(self, keys: np.ndarray) -> np.ndarray:
        """Look up the per-document weight for each cluster key, defaulting to `_FULL_WEIGHT`."""
        return (
            self.weights.take(pc.index_in(keys, self.keys))
            .fill_null(_FULL_WEIGHT)
            .to_numpy()
        )


def _find_large_clusters(texts: DataFrame, max_clusters: int) -> _ClusterWeights:
    """Return weights for non-singleton clusters larger than 1 / `max_clusters` of the corpus."""

    @arrow_udf("bigint")
    def compute_cluster_key(batch: pa.Array) -> pa.Array:
        words = split_words(batch)
        return pa.array(_minhash_keys(words, _word_hashes(words)))

    size_cap = max(texts.count() / max(max_clusters, 1), 1.0)
    large_df = (
        texts.groupBy(compute_cluster_key("text").alias("key"))
        .count()
        .filter(col("count") > size_cap)
        .select("key", ceil(_FULL_WEIGHT * size_cap / col("count")))
    )
    return _ClusterWeights(
        *(column.combine_chunks() for column in large_df.toArrow().columns)
    )


def _fit_log_ratios(
    texts: DataFrame, clusters: _ClusterWeights, bucket_bits: int
) -> np.ndarray:
    """Count n-grams of (text, good) rows per partition, and return trusted-to-raw log ratios."""
    n_buckets = 1 << bucket_bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, trusted = np.zeros((2, n_buckets), np.int64)
        for batch in batches:
            words = split_words(batch["text"])
            hashes = _word_hashes(words)
            weights = np.repeat(
                clusters.weigh(_minhash_keys(words, hashes)), words.counts
            )
            is_trusted = np.repeat(
                batch["trusted"].to_numpy(zero_copy_only=False), words.counts
            )
            for buckets in _ngram_buckets(words, hashes, bucket_bits):
                np.add.at(raw, buckets, weights)
                np.add.at(trusted, buckets[is_trusted], weights[is_trusted])
        nonzero = np.flatnonzero(raw)
        yield pa.record_batch(
            {"bucket": nonzero, "raw": raw[nonzero], "trusted": trusted[nonzero]}
        )

    totals = (
        texts.select("text", col("good").isNotNull().alias("trusted"))
        .mapInArrow(count_ngrams, "bucket bigint, raw bigint, trusted bigint")
        .groupBy("bucket")
        .agg(F.sum("raw") / _FULL_WEIGHT, F.sum("trusted") / _FULL_WEIGHT)
        .toArrow()
        .sort_by("bucket")
    )
    buckets, raw, trusted = (column.to_numpy() for column in totals.columns)
    # Rescale raw counts to the trusted total, so that both distributions are smoothed equally.
    expected = raw * (trusted.sum() / max(raw.sum(), 1))
    log_ratios = np.zeros(n_buckets, np.float32)
    log_ratios[buckets] = np.log((trusted + _PSEUDO_COUNT) / (expected + _PSEUDO_COUNT))
    return log_ratios


def _compute_metrics(text: Column, log_ratios: np.ndarray) -> Column:
    @arrow_udf(
        ", ".join([*(f"{name} bigint" for name in QUALITY_METRICS), "score double"])
    )
    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        contents = as_bytes(texts)
        lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        counts = [
            words.counts,
            np.diff(lengths_to_offsets(lengths)[words.offsets]),
            [
                len(content) - len(content.translate(None, SYMBOLS))
                for content in contents
            ],
            [_count_duplicate_lines(content) for content in contents],
            _count_repeated_words(words),
        ]
        columns = [pa.array(column, pa.int64()) for column in counts]
        scores = pa.array(_mean_log_ratios(words, log_ratios))
        return pa.StructArray.from_arrays(
            [*columns, scores], [*QUALITY_METRICS, "score"]
        )

    # Mark as nondeterministic so that filtering on the result does not duplicate the UDF call.
    return compute_batch_metrics.asNondeterministic()(text)


def _word_hashes(words: Words) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, as_bytes(words.vocabulary)), np.uint64)[
        words.codes
    ]


def _extend_ngram_hashes(
    words: Words, hashes: np.ndarray, ngrams: np.ndarray
) -> np.ndarray:
    """Combine each word's hash with the preceding n-gram's hash (0 at the start of a text)."""
    prefix_hashes = np.roll(ngrams, 1)
    prefix_hashes[words.offsets[:-1][words.counts > 0]] = 0
    return (prefix_hashes * _HASH_MULTIPLIER + hashes) * _HASH_MULTIPLIER


def _minhash_keys(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return each text's MinHash, shared by most of its near duplicates; 0 if it has no words."""
    shingles = hashes
    for _ in range(_SHINGLE_WORDS - 1):
        shingles = _extend_ngram_hashes(words, hashes, shingles)
    has_words = words.counts > 0
    starts = words.offsets[:-1]
    # Unrelated texts often share a prefix, so use a partial shingle only if it is the whole text.
    partial_indices = index_ranges(
        starts, np.clip(words.counts - 1, 0, _SHINGLE_WORDS - 1)
    )
    shingles[partial_indices] = np.iinfo(np.uint64).max
    keys = np.zeros(len(starts), np.uint64)
    keys[has_words] = np.minimum.reduceat(shingles, starts[has_words])
    return keys.view(np.int64)


def _ngram_buckets(
    words: Words, hashes: np.ndarray, bucket_bits: int
) -> list[np.ndarray]:
    """Return each word's unigram bucket and bigram bucket (with the previous word or text start)."""
    bigrams = _extend_ngram_hashes(words, hashes, hashes)
    return [
        (ngrams >> np.uint64(64 - bucket_bits)).view(np.int64)
        for ngrams in (hashes, bigrams)
    ]


def _mean_log_ratios(words: Words, log_ratios: np.ndarray) -> np.ndarray:
    unigrams, bigrams = _ngram_buckets(
        words, _word_hashes(words), len(log_ratios).bit_length() - 1
    )
    sums = np.bincount(
        words.owners, log_ratios[unigrams] + log_ratios[bigrams], len(words.counts)
    )
    return sums / np.maximum(2 * words.counts, 1)


def _count_duplicate_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, window: int = 3) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram of `window` words.

    N-grams are extended one word at a time, dropping those that become unique within their text.
    """
    text_indices = words.owners
    starts = np.flatnonzero(text_indices[: 1 - window] == text_indices[window - 1 :])
    group_ids = text_indices[starts]
    for offset in range(window):
        keys = (
            group_ids.astype(np.int64) * len(words.vocabulary)
            + words.codes[starts + offset]
        )
        group_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    is_covered = np.zeros(len(text_indices), bool)
    is_covered[starts[:, None] + np.arange(window)] = True
    return np.bincount(text_indices[is_covered], minlength=len(words.counts))
