"""Shared training, scoring, evaluation and persistence logic for supervised models."""

import logging
import math
from abc import ABC, abstractmethod
from typing import Self

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame

from ticketloom.learning.linear import fit_linear_model
from ticketloom.learning.sparse import in_even_tasks
from ticketloom.sources.scratch import materialize, materialize_with_metrics
from ticketloom.sources.store import Metrics, JobResult, Store

log = logging.getLogger(__name__)

# Training stops once the loss stops improving. A fit that reaches this limit is reported as not converged.
MAX_ITERATIONS = 1000
# A fit has converged once the gradient norm, or the improvement over 20 iterations, is below this fraction of the loss.
TOLERANCE = 1e-3
# Up to this many examples, each pass is cheap enough that Spark's built-in estimator is fastest.
SMALL_HISTORY = 10_000

# Each task returns a full gradient per iteration, so it needs many examples to amortize that cost.
_EXAMPLES_PER_TASK = 5000


class Predictor(ABC):
    """Wraps a model and maps its output to prediction columns. Predicts neutral defaults if it had no training data."""

    _FEATURES_ARE_COUNTS = False

    def __init__(self, model: PipelineModel | None, fit_metrics: Metrics | None = None):
        self.model = model
        self.fit_figures = fit_metrics or {}

    @classmethod
    def fit(
        cls, history_df: DataFrame, path: str, tolerance: float = TOLERANCE
    ) -> Self:
        """Train on the labeled rows of ``history_df`` and save the model to a new directory at ``path``."""
        train_df, metrics = materialize_with_metrics(
            cls._examples(history_df), {"rows": "count(*)"}
        )
        if not metrics["rows"]:
            log.warning("%s has no examples to learn from", cls.__name__)
            return cls(None)
        *feature_stages, estimator = cls._stages(metrics["rows"])
        estimator.setMaxIter(MAX_ITERATIONS).setTol(tolerance)
        if cls._FEATURES_ARE_COUNTS and metrics["rows"] > SMALL_HISTORY:
            featurizer = Pipeline(stages=feature_stages).fit(train_df)
            model, iterations = fit_linear_model(
                estimator,
                featurizer.transform(in_even_tasks(train_df, metrics["rows"])),
            )
            pipeline_model = PipelineModel([*featurizer.stages, model])
        else:
            train_df = train_df.coalesce(
                math.ceil(metrics["rows"] / _EXAMPLES_PER_TASK)
            )
            pipeline_model = Pipeline(stages=[*feature_stages, estimator]).fit(train_df)
            iterations = pipeline_model.stages[-1].summary.totalIterations
        pipeline_model.save(path)
        # A freshly fitted model references its session, which Spark 4.1 cannot serialize for tasks once the session
        # has observed a DataFrame. Reloading the saved model drops that reference.
        return cls(
            PipelineModel.load(path), check_convergence(cls.__name__, iterations)
        )

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load the latest model that ``train_and_score`` saved to ``store``."""
        return cls(PipelineModel.load(store.latest("model")))

    @classmethod
    def train_and_score(
        cls,
        history_df: DataFrame,
        rows: DataFrame,
        store: Store,
        tolerance: float = TOLERANCE,
    ) -> JobResult:
        """Fit on ``history_df``, score ``rows``, and commit the model with its metrics on the labeled ``rows``."""
        with store.commit("model") as commit:
            predictor = cls.fit(history_df, commit.reserve("model"), tolerance)
            scored_df = materialize(predictor.score(rows).drop("terms"))
            commit.figures.update(cls.evaluate(scored_df), **predictor.fit_figures)
        return JobResult(scored_df, commit.figures)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the prediction columns to ``rows``."""
        if self.model is None:
            return rows.withColumns(self._neutral_answer())
        prediction_cols = self._answer(self.model)
        return (
            self.model.transform(rows)
            .withColumns(prediction_cols)
            .select(*rows.columns, *prediction_cols)
        )

    @classmethod
    @abstractmethod
    def evaluate(cls, scored_df: DataFrame) -> Metrics:
        """Compute evaluation metrics for the scored rows. A metric is None if there is no data to compute it from."""

    @classmethod
    @abstractmethod
    def _examples(cls, history_df: DataFrame) -> DataFrame:
        """Return the training rows with the columns that the pipeline stages require."""

    @classmethod
    @abstractmethod
    def _stages(cls, num_examples: int) -> list[Estimator | Transformer]:
        """Return the pipeline stages for a training set of ``num_examples`` rows."""

    @abstractmethod
    def _answer(self, model: PipelineModel) -> dict[str, Column]:
        """Return the prediction columns derived from the model's output."""

    @abstractmethod
    def _neutral_answer(self) -> dict[str, Column]:
        """Return the default prediction columns to use when there is no model."""


def check_convergence(name: str, iterations: int) -> Metrics:
    """Return convergence metrics, logging a warning if the fit reached the iteration limit."""
    if iterations >= MAX_ITERATIONS:
        log.warning("%s has not converged after %d iterations", name, iterations)
    return {"iterations": iterations, "converged": iterations < MAX_ITERATIONS}


def area_under_curve(scored_df: DataFrame, score: str, label_expr: str) -> float | None:
    """Compute the ROC AUC of ``score`` against a boolean SQL expression. Return None unless both classes occur."""
    eval_df = scored_df.selectExpr(
        f"{score} AS rawPrediction", f"double({label_expr}) AS label"
    ).dropna()
    return (
        BinaryClassificationEvaluator().evaluate(eval_df)
        if eval_df.select("label").distinct().count() == 2
        else None
    )
