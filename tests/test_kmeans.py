"""Compare k-means with delta updates against Spark ML's KMeans."""

import pickle
import random

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors

from tests.support import collect_sorted_tuples
from ticketloom.learning import kmeans
from ticketloom.learning.sparse import merged_by_key


def test_matches_spark_kmeans_and_collects_less_data_than_one_centroid_set(
    spark, monkeypatch
):
    rng = random.Random(1)
    num_features = 20_000
    collected = []

    def make_random_vector():
        indices = [*rng.sample(range(25), 4), rng.randrange(num_features)]
        return Vectors.sparse(num_features, {index: rng.random() for index in indices})

    def merge_spy(*args):
        collected.append(merged_by_key(*args))
        return collected[-1]

    monkeypatch.setattr(kmeans, "merged_by_key", merge_spy)
    vectors = [
        *(make_random_vector() for _ in range(300)),
        Vectors.sparse(num_features, {}),
        Vectors.dense(make_random_vector().toArray()),
    ]
    df = spark.createDataFrame(list(enumerate(vectors)), ["id", "features"])
    estimator = KMeans(k=8, seed=0, maxIter=100, solver="row")
    cluster_col, iterations = kmeans.fit_clusters(estimator, df, len(vectors))
    expected = estimator.fit(df).summary
    assert collect_sorted_tuples(
        df.select("id", cluster_col.alias("cluster"))
    ) == collect_sorted_tuples(expected.predictions, "id", "prediction")
    assert iterations == expected.numIter > 3
    assert len(pickle.dumps(collected)) < 8 * num_features
