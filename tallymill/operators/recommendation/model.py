"""A matrix factorisation model, stored as a table with one latent vector per user and movie."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallymill.operators.ratings import ID_COLUMNS
from tallymill.operators.skew import lookup_join
from tallymill.sources.tables import write_table

FACTORS_SCHEMA = "kind string, id bigint, n_ratings bigint, factor array<double>"


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. `penalty` is the L2 regularisation weight on each rating's two factors."""

    dimensions: int = 10
    penalty: float = 0.1
    iterations: int = 10
    nonnegative: bool = False
    seed: int = 0


DEFAULT_ALS_SETTINGS = AlsSettings()
NONNEGATIVE_ALS_SETTINGS = AlsSettings(nonnegative=True)


@dataclass(frozen=True)
class FactorModel:
    """A fitted model. `factors` has one row (kind, id, n_ratings, factor) per 'user' and 'movie'."""

    factors: DataFrame
    dimensions: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load a saved model from Parquet."""
        factors = spark.read.schema(FACTORS_SCHEMA).parquet(path)
        first_row = factors.first()
        return cls(factors, 1 if first_row is None else len(first_row.factor))

    def save(self, path: str, replace: bool = False) -> "FactorModel":
        """Write the factors as a Parquet table and return a model backed by that table."""
        return FactorModel(write_table(self.factors, path, replace), self.dimensions)

    def side(self, kind: str) -> DataFrame:
        """Return the user or movie factors as (id, n_ratings, factor), depending on `kind`."""
        return self.factors.filter(col("kind") == kind).drop("kind")

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The user and movie counts, keyed by kind."""
        return dict.fromkeys(ID_COLUMNS, 0) | dict(
            self.factors.groupBy("kind").count().collect()
        )

    def attach(
        self, ratings: DataFrame, kind: str, output_col: str, how: str = "inner"
    ) -> DataFrame:
        """Join each rating to its user or movie factor, added as `output_col`."""
        join_key = ID_COLUMNS[kind]
        lookup = self.side(kind).select(
            col("id").alias(join_key), col("factor").alias(output_col)
        )
        return lookup_join(
            ratings, lookup, join_key, how, 64 + 8 * self.dimensions, self.sizes[kind]
        )

    def with_factors(self, pairs: DataFrame) -> DataFrame:
        """Add `user_factor` and `movie_factor`, which are null for IDs not in the model.

        The larger side is joined first, so that if only that join needs a shuffle, the pairs are
        shuffled before any factor columns are added.
        """
        for kind in sorted(ID_COLUMNS, key=self.sizes.get, reverse=True):
            pairs = self.attach(pairs, kind, f"{kind}_factor", "left")
        return pairs

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the unclipped `prediction`, which is null if the user or movie is not in the model."""
        prediction_col = prediction(range(self.dimensions)).alias("prediction")
        return self.with_factors(pairs).select(*pairs.columns, prediction_col)


def prediction(indices: range) -> Column:
    """Return the dot product of `user_factor` and `movie_factor` over the given indices."""
    return expr(" + ".join(f"user_factor[{i}] * movie_factor[{i}]" for i in indices))
