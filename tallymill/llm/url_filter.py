"""URL filtering with allow/block rules, falling back to two language models if no rule matches.

One character n-gram model is trained on accepted URLs and one on rejected URLs (see `markov`).
A URL's score is its per-character log-likelihood ratio, which is calibrated on held-out URLs to
give the probability that the URL would be accepted.
"""

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    monotonically_increasing_id,
    regexp_extract,
    translate,
    when,
    zeroifnull,
)

from tallymill.functions.names import unique_column_name
from tallymill.functions.sampling import in_sample
from tallymill.llm.calibration import fit_platt_scaling, score_histogram
from tallymill.llm.markov import (
    MAX_ORDER,
    MarkovModel,
    ngram_context,
    count_ngrams,
    longest_ngrams,
    ngram_mask,
)
from tallymill.llm.texts import limit_arrow_batch_size, null_to_empty
from tallymill.operators.skew import lookup_join
from tallymill.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"
# Maps a host and path prefix, such as 'example.org/docs/', to a verdict.
Rules = Mapping[str, str]

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HELD_OUT_SHARE = 0.2
_LABELS = {"accepted": True, "rejected": False}
_SCORED_URL_BYTES = 256


@dataclass(frozen=True)
class UrlModel:
    """The two language models and the Platt scaling parameters that map their score to log-odds.

    `stored` maps each context length that does not fit in memory to a staged table of all its
    counts (good, ngram, n), which persists until the application ends.
    """

    accepted: MarkovModel
    rejected: MarkovModel
    slope: float
    intercept: float
    stored: Mapping[int, DataFrame] = field(default_factory=dict)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first '://' to '/', '?' or '#'; empty if none."""
    host = regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, up to '?' or '#'; empty if the URL is null or has no '://'."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def with_rules(pages: DataFrame, rules: Rules, url_column: str = "url") -> DataFrame:
    """Add `host`, `path`, the longest matching `rule` and its `verdict` (both null if no match).

    A rule matches its host and all subdomains, provided its path is a prefix of the URL's path.
    Ties between rules of equal length go to the one with the longer host.
    """
    host, path = col("host"), col("path")
    rule_exprs, verdict_exprs = [], []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        rule_host, slash, rule_path = rule.partition("/")
        matches = (
            (host == rule_host) | host.endswith(f".{rule_host}")
        ) & path.startswith(slash + rule_path)
        rule_exprs.append(when(matches, rule))
        verdict_exprs.append(when(matches, rules[rule]))
    null_string = lit(None).cast("string")
    parsed = pages.withColumns(
        {"host": url_host(url_column), "path": url_path(url_column)}
    )
    return parsed.withColumns(
        {
            "rule": coalesce(*rule_exprs, null_string),
            "verdict": coalesce(*verdict_exprs, null_string),
        }
    )


def label_urls_by_rules(
    pages: DataFrame, rules: Rules, url_column: str = "url"
) -> DataFrame:
    """Return labeled training examples (url, good) for the URLs that match a rule."""
    with_verdicts = with_rules(pages.select(col(url_column).alias("url")), rules)
    return with_verdicts.select("url", (col("verdict") == ALLOW).alias("good")).dropna()


def fit_url_model(
    examples: DataFrame, order: int = 4, max_ngrams: int = 500_000, seed: int = 0
) -> UrlModel:
    """Train both models on 80% of the examples (url, good) and calibrate on the held-out rest.

    No n-grams are pruned. At most `max_ngrams` short ones are held in memory; longer ones stay in
    tables and are joined to the URLs, which gives the same scores. Examples with a null are
    dropped. Unless the held-out set contains both labels, every URL gets probability 0.5.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_ORDER}")
    limit_arrow_batch_size(examples.sparkSession)
    examples = examples.select("url", "good").dropna()
    is_held_out = in_sample("url", _HELD_OUT_SHARE, seed)

    def count_ngrams_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_accepted in (True, False):
                ngrams, n = count_ngrams(
                    batch["url"].filter(pc.equal(batch["good"], is_accepted)), order
                )
                yield pa.record_batch(
                    {"good": np.full(len(n), is_accepted), "ngram": ngrams, "n": n}
                )

    ngram_counts = stage(
        examples.filter(~is_held_out)
        .mapInArrow(count_ngrams_by_label, "good boolean, ngram bigint, n bigint")
        .groupBy("good", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    within_length = {
        length: col("ngram") <= ngram_mask(length) for length in range(-1, order + 1)
    }
    cumulative_sizes = ngram_counts.agg(
        *(count_if(within_length[length]) for length in range(order + 1))
    ).first()
    stored_lengths = range(
        sum(size <= max_ngrams for size in cumulative_sizes), order + 1
    )
    stored = {
        length: ngram_counts.filter(within_length[length] & ~within_length[length - 1])
        for length in stored_lengths
    }
    in_memory_counts = ngram_counts.filter(
        within_length[stored_lengths.start - 1]
    ).toArrow()
    is_accepted, ngrams, counts = (
        column.to_numpy() for column in in_memory_counts.columns
    )
    accepted = MarkovModel.from_counts(ngrams[is_accepted], counts[is_accepted], order)
    rejected = MarkovModel.from_counts(
        ngrams[~is_accepted], counts[~is_accepted], order
    )
    model = UrlModel(accepted, rejected, 0.0, 0.0, stored)

    histogram = score_histogram(
        _with_score(examples.filter(is_held_out), "url", model, "score")
    )
    slope, intercept = (
        fit_platt_scaling(histogram) if histogram.has_both_labels else (0.0, 0.0)
    )
    return replace(model, slope=slope, intercept=intercept)


def classify_urls(
    pages: DataFrame,
    rules: Rules,
    model: UrlModel,
    min_probability: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Apply `with_rules` and add `accept_probability`, which sets the verdict if no rule matches.

    URLs are scored in full, with null treated as empty. `min_probability` is inclusive, and
    identical URLs get the same verdict. Empty input produces empty output, and input columns that
    share a name with an output column are overwritten.
    """
    limit_arrow_batch_size(pages.sparkSession)
    scored = _with_score(pages, url_column, model, "accept_probability")
    probability = 1 / (
        1 + exp(-(model.slope * col("accept_probability") + model.intercept))
    )
    model_verdict = when(col("accept_probability") >= min_probability, ALLOW).otherwise(
        BLOCK
    )
    with_verdicts = with_rules(
        scored.withColumn("accept_probability", probability), rules, url_column
    )
    return with_verdicts.withColumn("verdict", coalesce("verdict", model_verdict))


def _with_score(
    df: DataFrame, url_column: str, model: UrlModel, output_column: str
) -> DataFrame:
    """Add each URL's score as `output_column`."""
    url = null_to_empty(url_column)
    order = model.accepted.order
    if not model.stored:
        return df.withColumn(output_column, _score(url, model.accepted, model.rejected))

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams, lengths = longest_ngrams(batch["url"], order)
            url_ids = np.repeat(batch["url_no"].to_numpy(), lengths)
            yield pa.record_batch({"url_no": url_ids, "longest": ngrams})

    distinct_urls = df.select(url.alias("url")).distinct()
    urls = stage(distinct_urls.withColumn("url_no", monotonically_increasing_id()))
    url_ngrams = urls.mapInArrow(explode_ngrams, "url_no bigint, longest bigint")
    log_ratios = stage(
        _log_likelihood_ratios(url_ngrams.select("longest").distinct(), model)
    )
    means = (
        lookup_join(url_ngrams, log_ratios, "longest")
        .groupBy("url_no")
        .agg(avg("gain").alias("mean"))
    )
    join_key = unique_column_name("scored_url", df)
    score_column = unique_column_name("url_score", df)
    scores = stage(
        urls.join(means, "url_no").select("url", "mean").toDF(join_key, score_column)
    )
    scored = lookup_join(
        df.withColumn(join_key, url), scores, join_key, "left", _SCORED_URL_BYTES
    )
    return scored.withColumn(output_column, col(score_column)).drop(
        join_key, score_column
    )


def _log_likelihood_ratios(ngrams: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the accepted-to-rejected log-likelihood ratio (`gain`) of each `longest` n-gram.

    Smoothing starts with the in-memory contexts and continues through the stored ones.
    """
    probabilities = ngrams.withColumns(
        {
            "accepted": _ngram_probability(model.accepted),
            "rejected": _ngram_probability(model.rejected),
        }
    )
    ngram_aggs, context_aggs, smoothed = [], [], []
    for label, is_accepted in _LABELS.items():
        n, total, successors = (
            f"{label}_{suffix}" for suffix in ("n", "total", "successors")
        )
        label_count = when(col("good") == is_accepted, col("n"))
        ngram_aggs.append(F.sum(label_count).alias(n))
        context_aggs += [
            F.sum(label_count).alias(total),
            count(label_count).alias(successors),
        ]
        numerator = zeroifnull(n) + col(successors) * col(label)
        smoothed.append(
            coalesce(numerator / (col(total) + col(successors)), label).alias(label)
        )
    for length, table in sorted(model.stored.items()):
        contexts = table.groupBy(ngram_context("ngram").alias("context")).agg(
            *context_aggs
        )
        probabilities = (
            probabilities.withColumn(
                "ngram", col("longest").bitwiseAND(ngram_mask(length))
            )
            .join(table.groupBy("ngram").agg(*ngram_aggs), "ngram", "left")
            .withColumn("context", ngram_context("ngram"))
            .join(contexts, "context", "left")
            .select("longest", *smoothed)
        )
    return probabilities.select(
        "longest", (log("accepted") - log("rejected")).alias("gain")
    )


def _ngram_probability(model: MarkovModel) -> Column:
    @arrow_udf("double")
    def compute_probability(ngrams: pa.Array) -> pa.Array:
        return pa.array(np.exp(model.log_probabilities(ngrams.to_numpy())))

    return compute_probability("longest")


def _score(url: Column, accepted: MarkovModel, rejected: MarkovModel) -> Column:
    @arrow_udf("double")
    def score(urls: pa.Array) -> pa.Array:
        ngrams, lengths = longest_ngrams(urls, accepted.order)
        distinct, inverse_indices = np.unique(ngrams, return_inverse=True)
        log_ratios = accepted.log_probabilities(distinct) - rejected.log_probabilities(
            distinct
        )
        url_indices = np.repeat(np.arange(len(lengths)), lengths)
        return pa.array(np.bincount(url_indices, log_ratios[inverse_indices]) / lengths)

    return score(url)
