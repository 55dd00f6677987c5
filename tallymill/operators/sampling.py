"""Deterministic splits and samples based on a hash of a key column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallymill.functions.sampling import in_sample, uniform


def train_test_split(
    df: DataFrame, key: str, train_fraction: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Split all rows into disjoint training and test sets. Rows with the same key stay together."""
    is_train = in_sample(key, train_fraction, seed)
    return df.filter(is_train), df.filter(~is_train)


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both sets and label each row in a `split` column. Missing columns become null."""
    labelled_train = train.withColumn("split", lit("train"))
    labelled_test = test.withColumn("split", lit("test"))
    return labelled_test.unionByName(labelled_train, allowMissingColumns=True)


def sample_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of about `size` rows, or all rows if there are fewer."""
    return df.filter(in_sample(key, size / max(df.count(), 1), seed))


def sample_exact_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of exactly `size` rows. The sample must fit in a single task."""
    return df.orderBy(uniform(key, seed)).limit(size)
