"""Fit linear models to large term-count datasets in few passes.

Each pass scans all rows and collects one dense gradient to the driver. Spark's estimators scale all terms to unit
variance, which makes them need hundreds of passes when there are many rare terms. This module minimizes the same
loss and penalty to the same tolerance with a preconditioner suited to rare terms, and transfers gradients in single
precision.
"""

from collections import deque
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.learning.sparse import Entries, SparseMatrix, cached_blocks, merged_by_key, narrow

# Maps a batch's (margins, labels) to (total loss, gradient with respect to the margins).
Loss = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray]]

# Curvature estimate for the preconditioner. Only terms that occur in hundreds of examples get smaller steps;
# for rarer terms, regularization dominates the data loss.
_LOGISTIC_CURVATURE = 0.003
_LBFGS_HISTORY_SIZE = 10
_GAIN_ITERATIONS = 20
_MAX_LINE_SEARCH_STEPS = 20
_GRADIENT_SLICES = 64


def fit_linear_model(estimator: LogisticRegression | LinearRegression, train_df: DataFrame) -> tuple[Model, int]:
    """Fit count-valued ``features`` with the parameters of ``estimator``. Return the model and iteration count."""
    if train_df.selectExpr("min(label) = max(label)").first()[0]:
        # Spark's estimator handles a constant label without iterating.
        return estimator.fit(train_df), 0
    num_features = train_df.schema["features"].metadata["ml_attr"]["num_attrs"]
    is_classifier = isinstance(estimator, LogisticRegression)
    with cached_blocks(train_df.select(F.unwrap_udt("features").alias("features"), "label"), _Block) as blocks:
        moments = merged_by_key(blocks, (num_features, is_classifier), _moments, _padded_sum)
        count, y_sums = moments[0][0], moments[3]
        means = moments[1] / count
        variances = np.maximum(moments[2] - count * means**2, 0) / max(1, count - 1)
        solve = partial(_solve, blocks, count, means, variances, estimator.getTol(), estimator.getMaxIter())
        if is_classifier:
            return _fit_classifier(estimator, solve, variances, y_sums / count)
        mean = y_sums[0] / count
        return _fit_regression(estimator, solve, variances, mean, np.sqrt((y_sums[1] - count * mean**2) / (count - 1)))


class _Block:
    def __init__(self, batch: pa.RecordBatch):
        entries = Entries.of(batch["features"])
        sum_squares = np.bincount(entries.columns, entries.values**2)
        self.used = narrow(np.flatnonzero(sum_squares))
        self.squares = narrow(sum_squares[self.used])
        entries = entries._replace(values=narrow(entries.values))
        self.by_example, self.by_term = SparseMatrix(entries), SparseMatrix(entries.transposed())
        self.labels = batch["label"].to_numpy().copy()


def _fit_classifier(
    estimator: LogisticRegression, solve: Callable, variances: np.ndarray, priors: np.ndarray
) -> tuple[Model, int]:
    is_multinomial, ridge = estimator.getFamily() == "multinomial", estimator.getRegParam()
    if estimator.getStandardization() or estimator.getElasticNetParam():
        raise ValueError("a classifier must have a plain ridge penalty")
    logits = np.log(priors) - np.log(priors).mean() if is_multinomial else np.log(priors[1:] / priors[0])
    loss = _softmax_loss if is_multinomial else _logistic_loss
    weights, intercepts, iterations = solve(loss, logits, _LOGISTIC_CURVATURE, np.full_like(variances, ridge), None)
    coefficients = DenseMatrix(*weights.T.shape, weights.T.ravel(), isTransposed=True)
    model_args = estimator.uid, coefficients, DenseVector(intercepts), len(priors), is_multinomial
    return _build_spark_model(LogisticRegressionModel, *model_args), iterations


def _fit_regression(
    estimator: LinearRegression, solve: Callable, variances: np.ndarray, label_mean: float, deviation: float
) -> tuple[Model, int]:
    if not estimator.getStandardization():
        raise ValueError("a regression's penalty must be on standardized weights")
    reg_param, l1_ratio = estimator.getRegParam(), estimator.getElasticNetParam()
    ridge, lasso = reg_param * (1 - l1_ratio) * variances / deviation, reg_param * l1_ratio * np.sqrt(variances)
    weights, intercepts, iterations = solve(_squared_loss, np.array([label_mean]), 1.0, ridge, lasso, deviation)
    model_args = estimator.uid, DenseVector(weights[:, 0]), float(intercepts[0])
    return _build_spark_model(LinearRegressionModel, *model_args), iterations


def _build_spark_model(kind: type[Model], *parts: object) -> Model:
    """Build a native Spark ML model from fitted weights, so it supports standard scoring and persistence."""
    return kind(kind._new_java_obj(f"{kind.__module__.replace('pyspark', 'org.apache.spark')}.{kind.__name__}", *parts))


def _solve(
    blocks: RDD,
    count: float,
    means: np.ndarray,
    variances: np.ndarray,
    tolerance: float,
    limit: int,
    loss: Loss,
    intercepts: np.ndarray,
    curvature: float,
    ridge: np.ndarray,
    lasso: np.ndarray | None,
    label_unit: float = 1.0,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Minimize the regularized loss and return the weights (terms x outputs), intercepts and iteration count.

    The last row of the parameter matrix holds the intercepts for mean-centered features.
    """
    mask, safe_vars = np.append(variances > 0, True)[:, None], np.append(np.where(variances > 0, variances, 1), 1)
    safe_vars, ridge = safe_vars[:, None], np.append(ridge, 0)[:, None]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        shared = loss, params[:-1].astype(np.float32), params[-1] - means @ params[:-1]
        totals, *slices = (part for _, part in sorted(merged_by_key(blocks, shared, _gradient, np.add).items()))
        gradient = np.vstack([np.vstack(slices) - np.outer(means, totals[1:]), totals[1:]]) / count
        return totals[0] / count + np.vdot(ridge * params, params) / 2, (gradient + ridge * params) * mask

    def should_stop(losses: list[float], gradient: np.ndarray) -> bool:
        is_stationary = label_unit * np.sqrt(np.vdot(gradient / safe_vars, gradient)) <= tolerance * losses[-1]
        improvement = losses[-_GAIN_ITERATIONS - 1] - losses[-1] if len(losses) > _GAIN_ITERATIONS else np.inf
        return is_stationary or improvement <= tolerance * losses[0] or len(losses) > limit

    initial_params = np.vstack([np.zeros((len(means), len(intercepts))), intercepts])
    lasso = None if lasso is None else np.append(lasso, 0)[:, None]
    solution, iterations = _minimize(objective, initial_params, 1 / (curvature * safe_vars + ridge), lasso, should_stop)
    return solution[:-1], solution[-1] - means @ solution[:-1], iterations


def _minimize(
    objective: Callable, params: np.ndarray, preconditioner: np.ndarray, lasso: np.ndarray | None, should_stop: Callable
) -> tuple[np.ndarray, int]:
    """Minimize ``objective`` with L-BFGS.

    With a ``lasso`` penalty, use OWL-QN (Andrew and Gao, 2007), in which no step moves a weight across zero.
    """
    loss_value, gradient = objective(params)
    losses, history = [loss_value], deque(maxlen=_LBFGS_HISTORY_SIZE)
    while not should_stop(losses, pseudo_grad := _pseudo_gradient(params, gradient, lasso)):
        direction = -_quasi_newton_step(pseudo_grad, preconditioner, history)
        if lasso is not None:
            orthant = np.where(params != 0, np.sign(params), -np.sign(pseudo_grad))
            direction *= direction * pseudo_grad < 0
        step_size = 1.0 if history else min(1.0, loss_value / -np.vdot(pseudo_grad, direction))
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            candidate = params + step_size * direction
            if lasso is not None:
                candidate *= candidate * orthant > 0
            loss_value, next_gradient = objective(candidate)
            loss_value += 0 if lasso is None else np.sum(lasso * np.abs(candidate))
            if loss_value < losses[-1] + 1e-4 * min(0, np.vdot(pseudo_grad, candidate - params)):
                break
            step_size /= 3
        else:
            # The line search failed: any remaining improvement is lost to floating-point rounding.
            break
        step, grad_delta = candidate - params, next_gradient - gradient
        if (curvature := np.vdot(step, grad_delta)) > 0:
            history.append((step.astype(np.float32), grad_delta.astype(np.float32), curvature))
        params, gradient = candidate, next_gradient
        losses.append(loss_value)
    return params, len(losses) - 1


def _pseudo_gradient(params: np.ndarray, gradient: np.ndarray, lasso: np.ndarray | None) -> np.ndarray:
    if lasso is None:
        return gradient
    return gradient + np.where(params != 0, lasso * np.sign(params), -np.clip(gradient, -lasso, lasso))


def _quasi_newton_step(gradient: np.ndarray, preconditioner: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the L-BFGS two-loop recursion."""
    result, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(np.vdot(step, result) / curvature)
        result -= alphas[-1] * grad_delta
    result *= preconditioner
    if history:
        _, grad_delta, curvature = history[-1]
        result *= curvature / np.vdot(preconditioner * grad_delta, grad_delta)
    for step, grad_delta, curvature in history:
        result += (alphas.pop() - np.vdot(grad_delta, result) / curvature) * step
    return result


def _moments(blocks: Iterator[_Block], shared: tuple[int, bool]) -> Iterator[tuple[int, np.ndarray]]:
    """Compute a partition's row count, per-term sums, per-term sums of squares and label statistics.

    The label statistics are class counts for classification, or the sum and sum of squares for regression.
    """
    num_terms, is_classifier = shared
    num_rows, term_sums, sum_squares, y_sums = np.zeros(1), np.zeros((num_terms, 1)), np.zeros(num_terms), np.zeros(2)
    for block in blocks:
        y = block.labels
        num_rows += len(y)
        block.by_term.add_product(np.ones((len(y), 1)), term_sums)
        sum_squares[block.used] += block.squares
        y_sums = _padded_sum(y_sums, np.bincount(y.astype(int)) if is_classifier else [y.sum(), y @ y])
    return enumerate([num_rows, term_sums[:, 0], sum_squares, y_sums])


def _padded_sum(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return sum(np.pad(array, (0, max(len(first), len(second)) - len(array))) for array in (first, second))


def _gradient(
    blocks: Iterator[_Block], shared: tuple[Loss, np.ndarray, np.ndarray]
) -> Iterator[tuple[int, np.ndarray]]:
    """Compute a partition's loss and intercept gradient (key 0), followed by slices of its weight gradient."""
    loss, weights, intercepts = shared
    totals, gradient = np.zeros(1 + len(intercepts)), np.zeros_like(weights)
    for block in blocks:
        loss_value, errors = loss(block.by_example.times(weights) + intercepts, block.labels)
        totals += loss_value, *errors.sum(axis=0)
        block.by_term.add_product(errors.astype(np.float32), gradient)
    return enumerate([totals, *np.array_split(gradient, _GRADIENT_SLICES)])


def _logistic_loss(margins: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    log_sum_exp = np.logaddexp(0, margins)
    return log_sum_exp.sum() - labels @ margins[:, 0], np.exp(margins - log_sum_exp) - labels[:, None]


def _softmax_loss(margins: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    label_indices = np.arange(len(labels)), labels.astype(int)
    margins -= margins.max(axis=1, keepdims=True)
    errors = np.exp(margins)
    sum_exp = errors.sum(axis=1, keepdims=True)
    errors /= sum_exp
    errors[label_indices] -= 1
    return np.log(sum_exp).sum() - margins[label_indices].sum(), errors


def _squared_loss(margins: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    errors = margins - labels[:, None]
    return np.vdot(errors, errors) / 2, errors
