"""Tests for partitioning clustering input vectors across tasks."""

from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import spark_partition_id

from tallymill import limits
from tallymill.operators.clustering.vectors import fit_mllib_kmeans
from tests.support import rows, settings


def test_partition_sizes_do_not_exceed_row_limit(spark, monkeypatch):
    original_fit, partition_sizes = KMeans.fit, []

    def fit_spy(kmeans, features_df):
        partition_sizes.extend(
            n for _, n in rows(features_df.groupBy(spark_partition_id()).count())
        )
        return original_fit(kmeans, features_df)

    monkeypatch.setattr(KMeans, "fit", fit_spy)
    vectors_df = spark.range(1000, numPartitions=1).selectExpr(
        "array(double(id % 2)) AS vector"
    )
    with settings(spark, {limits.GROUP_ROWS_KEY: "100"}):
        centroids = fit_mllib_kmeans(vectors_df, 2, 1)
    assert sum(partition_sizes) == 1000
    assert max(partition_sizes) <= 100
    assert sorted(centroids.centres.ravel()) == [0, 1]
