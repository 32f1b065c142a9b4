"""Compare the solver for large training sets against Spark ML's estimators on the same data."""

import random

import pytest

from tests.support import collect_sorted_tuples
from ticketloom.learning import linear, predictor, ticket_models
from ticketloom.learning.sparse import merged_by_key


def scores_by_ticket(fitted, history, column):
    return dict(collect_sorted_tuples(fitted.score(history), "id", column))


@pytest.fixture
def history(spark):
    rng = random.Random(1)

    def make_ticket(ticket_id):
        label = rng.randrange(3)
        terms = {label, *(int(rng.paretovariate(0.25)) % 100_000 for _ in range(40))}
        tags = [[], ["Slow"], ["Down", "Slow"]][label]
        return (
            ticket_id,
            sorted(terms),
            ["none", "Other", "API"][label],
            tags,
            rng.lognormvariate(label, 0.5),
        )

    schema = "id int, terms array<int>, reviewed_category string, reviewed_tags array<string>, hours double"
    return spark.createDataFrame(list(map(make_ticket, range(300))), schema)


@pytest.fixture
def fit_both_ways(history, tmp_path, monkeypatch):
    def fit(model_cls):
        expected = model_cls.fit(history, str(tmp_path / "short"), 1e-5)
        collected = []

        def merge_spy(*args):
            collected.append(merged_by_key(*args))
            return collected[-1]

        monkeypatch.setattr(predictor, "SMALL_HISTORY", 0)
        monkeypatch.setattr(predictor, "in_even_tasks", lambda df, _: df.repartition(4))
        monkeypatch.setattr(linear, "merged_by_key", merge_spy)
        actual = model_cls.fit(history, str(tmp_path / "long"), 1e-5)
        return actual, expected, sum(block.nbytes for block in collected[-1].values())

    return fit


def test_triage_matches_spark_ml_with_four_bytes_per_weight_per_pass(
    history, fit_both_ways
):
    actual, expected, bytes_per_pass = fit_both_ways(ticket_models.TechnicalTriage)
    assert scores_by_ticket(actual, history, "score") == pytest.approx(
        scores_by_ticket(expected, history, "score"), abs=1e-3
    )
    assert bytes_per_pass <= 4 * actual.model.stages[-1].numFeatures + 16


def test_tag_classifier_matches_spark_ml_in_fewer_iterations(history, fit_both_ways):
    actual, expected, _ = fit_both_ways(ticket_models.TagClassifier)
    predictions = (
        fitted.model.transform(history).orderBy("id").select("probability").collect()
        for fitted in (actual, expected)
    )
    for actual_row, expected_row in zip(*predictions, strict=True):
        assert actual_row.probability.toArray() == pytest.approx(
            expected_row.probability.toArray(), abs=2e-3
        )
    assert actual.fit_figures["iterations"] < expected.fit_figures["iterations"]


def test_resolution_time_matches_spark_ml_with_four_bytes_per_weight_per_pass(
    history, fit_both_ways
):
    actual, expected, bytes_per_pass = fit_both_ways(ticket_models.ResolutionTimeModel)
    actual_hours, expected_hours = (
        scores_by_ticket(fitted, history, "predicted_hours")
        for fitted in (actual, expected)
    )
    assert actual_hours == pytest.approx(expected_hours, rel=2e-3)
    assert bytes_per_pass <= 4 * actual.model.stages[-1].numFeatures + 16
