"""Prepare labelled training and test examples from connection records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.functions.labels import target
from tallymill.functions.numbers import is_finite
from tallymill.operators.sampling import train_test_split
from tallymill.sources.schemas import CONNECTION_FIELDS, TRAFFIC_FEATURES
from tallymill.sources.scratch import stage

# Parameters of the standard train/test split.
TRAIN_SHARE = 0.7
SPLIT_SEED = 42


def filter_complete_examples(
    connections: DataFrame, features: Sequence[str] = TRAFFIC_FEATURES
) -> DataFrame:
    """Keep connections whose `features` are all non-null and finite, and add `target`."""
    double_cols = [name for name in features if CONNECTION_FIELDS[name] == "double"]
    non_null_df = connections.dropna(subset=list(features))
    return (
        non_null_df.filter(is_finite(*double_cols)) if double_cols else non_null_df
    ).withColumn("target", target())


def deduplicate_examples(
    connections: DataFrame,
    features: Sequence[str] = TRAFFIC_FEATURES,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply `filter_complete_examples` and drop the exact duplicates caused by redelivery.

    The result is materialised so that fitting and scoring do not each repeat the shuffle.
    """
    examples = filter_complete_examples(connections, features)
    return stage(
        examples.select("conn_id", *features, *extra_cols, "target").distinct()
    )


def split_examples(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets of the standard random split."""
    return train_test_split(examples, "conn_id", TRAIN_SHARE, SPLIT_SEED)
