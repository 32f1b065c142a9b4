"""Clustering of issues by text similarity, used to propose taxonomy refinements."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, desc, explode, expr, lit

from ticketloom.learning.features import hashing_stages, tokenize_words
from ticketloom.learning.kmeans import fit_clusters
from ticketloom.learning.predictor import MAX_ITERATIONS, check_convergence
from ticketloom.operators.issues import technical_issues
from ticketloom.operators.relational import broadcast_if_small, top_n_per_group
from ticketloom.sources.scratch import materialize, materialize_with_metrics
from ticketloom.sources.tables import read_table

# Number of buckets that words are hashed into. Each centroid has one weight per bucket.
WORD_BUCKETS = 1 << 17
TERMS_PER_TOPIC = 5


def cluster_issues(report: DataFrame, topics: int = 48, seed: int = 0) -> DataFrame:
    """Return each issue's ``topic_id`` and that topic's top terms, using only its summary and raw tags.

    Runs k-means on L2-normalized TF-IDF vectors, so issues with the same words get the same topic.
    """
    words = tokenize_words(concat_ws(" ", "summary", "raw_discovery_tags"))
    tokenized = technical_issues(report).select("row_no", words.alias("words"))
    tokenized, metrics = materialize_with_metrics(tokenized, {"rows": "count(*)"})
    if metrics["rows"] > 1:
        stages = [
            *hashing_stages("words", WORD_BUCKETS, "counts"),
            IDF(inputCol="counts", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="features"),
        ]
        vectors = Pipeline(stages=stages).fit(tokenized).transform(tokenized)
        # The default solver fails if there are fewer distinct texts than topics.
        estimator = KMeans(k=topics, seed=seed, maxIter=MAX_ITERATIONS, solver="row")
        topic_id, iterations = fit_clusters(estimator, vectors, metrics["rows"])
        check_convergence("the clustering of issues", iterations)
        clustered = materialize(
            vectors.select(*tokenized.columns, topic_id.alias("topic_id"))
        )
    else:
        clustered = tokenized.withColumn("topic_id", lit(0))
    return clustered.join(
        broadcast_if_small(_topic_terms(clustered), topics), "topic_id", "left"
    ).selectExpr("row_no", "topic_id", "coalesce(topic_terms, array()) AS topic_terms")


def discover_issue_topics(
    spark: SparkSession, data_dir: str, *, topics: int = 48
) -> DataFrame:
    """Cluster all issues by their text into at most ``topics`` topics."""
    return cluster_issues(read_table(spark, data_dir, "issue_rows"), topics)


def _topic_terms(clustered: DataFrame) -> DataFrame:
    """Return each topic's top terms: the words that are both frequent in it and specific to it."""
    term_weights = (
        clustered.select("topic_id", explode("words").alias("word"))
        .groupBy("topic_id", "word")
        .agg(count("*").alias("uses"))
        .withColumn(
            "weight", F.pow("uses", 2) / F.sum("uses").over(Window.partitionBy("word"))
        )
    )
    return (
        top_n_per_group(
            term_weights,
            ["topic_id"],
            [desc("weight"), "word"],
            TERMS_PER_TOPIC,
            "place",
        )
        .groupBy("topic_id")
        .agg(expr("sort_array(collect_list(struct(place, word))).word AS topic_terms"))
    )
