"""Text models that predict whether a ticket is technical, its category, its tags and its resolution time."""

import math
import sys
from datetime import date

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_remove,
    arrays_zip,
    col,
    expr,
    least,
    lit,
    percentile_approx,
    sort_array,
)

from ticketloom.analytics.service import with_resolution_hours
from ticketloom.functions.dates import utc_midnight
from ticketloom.functions.json_values import string_array
from ticketloom.learning.features import (
    TERM_BUCKETS,
    with_filing_terms,
    hashing_stages,
    with_ticket_terms,
)
from ticketloom.learning.predictor import TOLERANCE, Predictor, area_under_curve
from ticketloom.operators.taxonomy import tag_names
from ticketloom.settings import DEFAULT_AS_OF, months_before
from ticketloom.sources.scratch import materialize
from ticketloom.sources.store import Metrics, open_store
from ticketloom.sources.tables import read_table, read_tables
from ticketloom.vocabulary import CATEGORIES, NO_ISSUE

# Tickets from this many months before the reporting date onward are scored; earlier ones are used for training.
SCORED_MONTHS = 6
# A model has one weight per class and hash bucket, so models with more classes use fewer buckets.
CATEGORY_BUCKETS = 1 << 16
TAG_BUCKETS = 1 << 13
# Class probabilities sum to 1, so the threshold must be low enough for a ticket to get several tags.
MIN_TAG_PROBABILITY = 0.2

_LABELS = ("reviewed_category", "reviewed_tags")


class TechnicalTriage(Predictor):
    """Predicts the probability (``score``) that a ticket describes a technical issue."""

    _FEATURES_ARE_COUNTS = True
    _IS_TECHNICAL = f"reviewed_category != '{NO_ISSUE}'"

    @classmethod
    def evaluate(cls, predictions: DataFrame) -> Metrics:
        return {
            "area_under_curve": area_under_curve(
                predictions, "score", cls._IS_TECHNICAL
            )
        }

    @classmethod
    def _examples(cls, train_df: DataFrame) -> DataFrame:
        return train_df.selectExpr(
            "terms", f"double({cls._IS_TECHNICAL}) AS label"
        ).dropna()

    @classmethod
    def _stages(cls, num_examples: int) -> list[Estimator]:
        classifier = LogisticRegression(
            family="binomial", **_ridge_params(num_examples)
        )
        return [*hashing_stages("terms", TERM_BUCKETS, "features"), classifier]

    def _answer(self, model: PipelineModel) -> dict[str, Column]:
        return {"score": vector_to_array(col("probability"))[1]}

    def _neutral_answer(self) -> dict[str, Column]:
        return {"score": lit(0.5)}


class CategoryClassifier(Predictor):
    """Outputs a ticket's ``predicted_category``, which may be 'none', and the prediction's ``confidence``."""

    _FEATURES_ARE_COUNTS = True

    @classmethod
    def evaluate(cls, predictions: DataFrame) -> Metrics:
        accuracy = "avg(int(predicted_category = reviewed_category))"
        by_category = (
            f"{accuracy} FILTER (WHERE reviewed_category = '{name}') AS `{name}`"
            for name in (*CATEGORIES, NO_ISSUE)
        )
        metrics = predictions.selectExpr(
            f"{accuracy} AS accuracy",
            f"struct({', '.join(by_category)}) AS by_category",
        )
        return metrics.first().asDict(recursive=True)

    @classmethod
    def _examples(cls, train_df: DataFrame) -> DataFrame:
        return train_df.selectExpr("terms", "reviewed_category AS class_name").dropna()

    @classmethod
    def _stages(cls, num_examples: int) -> list[Estimator]:
        return _classifier_stages(CATEGORY_BUCKETS, num_examples)

    def _answer(self, model: PipelineModel) -> dict[str, Column]:
        top_class = array_max(_class_probabilities(model))
        return {
            "predicted_category": top_class["name"],
            "confidence": top_class["probability"],
        }

    def _neutral_answer(self) -> dict[str, Column]:
        return {"predicted_category": lit(NO_ISSUE), "confidence": lit(0.0)}


class TagClassifier(Predictor):
    """Outputs a ticket's ``predicted_tags`` as a sorted, possibly empty array.

    A single model is trained on one example per (ticket, tag) pair, so the training cost does not multiply with the
    size of the taxonomy. Tickets without tags are examples of the class ''.
    """

    _FEATURES_ARE_COUNTS = True

    @classmethod
    def evaluate(cls, predictions: DataFrame) -> Metrics:
        true_positives = "sum(size(array_intersect(predicted_tags, reviewed_tags)))"
        total_tags = "sum(size(predicted_tags) + size(array_distinct(array_compact(reviewed_tags))))"
        labelled = predictions.filter("reviewed_tags IS NOT NULL")
        return (
            labelled.selectExpr(f"try_divide(2 * {true_positives}, {total_tags}) AS f1")
            .first()
            .asDict()
        )

    @classmethod
    def _examples(cls, train_df: DataFrame) -> DataFrame:
        labelled = train_df.filter("reviewed_tags IS NOT NULL")
        return labelled.selectExpr(
            "terms", "explode_outer(array_distinct(reviewed_tags)) AS class_name"
        ).fillna("")

    @classmethod
    def _stages(cls, num_examples: int) -> list[Estimator]:
        return _classifier_stages(TAG_BUCKETS, num_examples)

    def _answer(self, model: PipelineModel) -> dict[str, Column]:
        likely_tags = F.filter(
            _class_probabilities(model),
            lambda tag: tag["probability"] >= MIN_TAG_PROBABILITY,
        )
        return {"predicted_tags": sort_array(array_remove(likely_tags["name"], ""))}

    def _neutral_answer(self) -> dict[str, Column]:
        return {"predicted_tags": string_array([])}


class ResolutionTimeModel(Predictor):
    """Outputs a ticket's ``predicted_hours``. The target is ln(1 + hours), so a few slow tickets do not dominate."""

    _FEATURES_ARE_COUNTS = True

    @classmethod
    def evaluate(cls, predictions: DataFrame) -> Metrics:
        errors = predictions.selectExpr(
            "avg(abs(log1p(predicted_hours) - log1p(hours))) AS error",
            "avg(abs(log1p(median_hours) - log1p(hours))) AS error_of_median",
        )
        return errors.first().asDict()

    @classmethod
    def _examples(cls, train_df: DataFrame) -> DataFrame:
        return train_df.selectExpr("terms", "log1p(hours) AS label").dropna()

    @classmethod
    def _stages(cls, num_examples: int) -> list[Estimator]:
        regression = LinearRegression(
            solver="l-bfgs", **_elastic_net_params(num_examples)
        )
        return [*hashing_stages("terms", TERM_BUCKETS, "features"), regression]

    def _answer(self, model: PipelineModel) -> dict[str, Column]:
        # Clamp the prediction to a non-negative, finite number of hours.
        return {
            "predicted_hours": least(
                expr("greatest(expm1(prediction), 0D)"), lit(sys.float_info.max)
            )
        }

    def _neutral_answer(self) -> dict[str, Column]:
        return {"predicted_hours": lit(24.0)}


def triage_technical_tickets(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    tolerance: float = TOLERANCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Score recent tickets by their probability of being technical, to prioritize model calls."""
    train_df, recent_df = _load_labelled_tickets(spark, data_dir, as_of)
    store = open_store(spark, output_dir, "triage_model")
    scored = TechnicalTriage.train_and_score(train_df, recent_df, store, tolerance)
    return scored.rows.selectExpr("id AS ticket_id", "score")


def predict_issue_category(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    tolerance: float = TOLERANCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each recent ticket's primary category, training on earlier manual labels."""
    train_df, recent_df = _load_labelled_tickets(spark, data_dir, as_of)
    store = open_store(spark, output_dir, "category_model")
    scored = CategoryClassifier.train_and_score(train_df, recent_df, store, tolerance)
    return scored.rows.selectExpr("id AS ticket_id", "predicted_category", "confidence")


def predict_taxonomy_tags(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    tolerance: float = TOLERANCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict zero or more taxonomy tags for each recent ticket, training on earlier manual labels."""
    valid_tags = tag_names(read_table(spark, data_dir, "issue_taxonomy"))
    train_df, recent_df = _load_labelled_tickets(spark, data_dir, as_of)
    train_df = train_df.withColumn(
        "reviewed_tags", array_intersect("reviewed_tags", valid_tags)
    )
    store = open_store(spark, output_dir, "tag_model")
    scored = TagClassifier.train_and_score(train_df, recent_df, store, tolerance)
    return scored.rows.selectExpr("id AS ticket_id", "predicted_tags")


def predict_resolution_time(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    tolerance: float = TOLERANCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each recent ticket's resolution time, training on tickets solved before the cutoff."""
    tickets, comments = read_tables(
        spark, data_dir, "support_tickets", "ticket_comments"
    )
    features_df = with_filing_terms(with_resolution_hours(tickets), comments)
    features_df = materialize(
        features_df.select("id", "created_at", "solved_at", "hours", "terms")
    )
    train_df = features_df.filter(col("solved_at") < _cutoff(as_of))
    median = train_df.agg(percentile_approx("hours", 0.5)).scalar()
    recent_df = features_df.filter(col("created_at") >= _cutoff(as_of)).withColumn(
        "median_hours", median
    )
    store = open_store(spark, output_dir, "resolution_model")
    scored = ResolutionTimeModel.train_and_score(train_df, recent_df, store, tolerance)
    return scored.rows.selectExpr("id AS ticket_id", "predicted_hours")


def _cutoff(as_of: date) -> Column:
    return utc_midnight(months_before(as_of, SCORED_MONTHS))


def _load_labelled_tickets(
    spark: SparkSession, data_dir: str, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Return the labelled tickets from before the cutoff and all later tickets, both with terms and manual labels."""
    tickets, comments = read_tables(
        spark, data_dir, "support_tickets", "ticket_comments"
    )
    is_history = col("created_at") < _cutoff(as_of)
    eligible = tickets.filter(
        ~is_history | expr(" OR ".join(f"{label} IS NOT NULL" for label in _LABELS))
    )
    tickets = materialize(
        with_ticket_terms(eligible, comments).select(
            "id", "created_at", *_LABELS, "terms"
        )
    )
    return tickets.filter(is_history), tickets.filter(~is_history)


def _ridge_params(num_examples: int) -> dict[str, float]:
    """Return L2 parameters for a standard normal prior on each weight, which keeps the weights of rare terms small."""
    return {"regParam": 1 / num_examples, "standardization": False}


def _elastic_net_params(num_examples: int) -> dict[str, float]:
    """Return elastic net parameters for sparse weights. Larger training sets overfit less and get a lower penalty."""
    return {"regParam": 2 / math.sqrt(num_examples), "elasticNetParam": 0.5}


def _classifier_stages(buckets: int, num_examples: int) -> list[Estimator]:
    return [
        StringIndexer(
            inputCol="class_name", outputCol="label", stringOrderType="alphabetAsc"
        ),
        *hashing_stages("terms", buckets, "features"),
        LogisticRegression(family="multinomial", **_ridge_params(num_examples)),
    ]


def _class_probabilities(model: PipelineModel) -> Column:
    class_names = string_array(model.stages[0].labels)
    return arrays_zip(
        vector_to_array(col("probability")).alias("probability"),
        class_names.alias("name"),
    )
