"""Evaluate the trained models on held-out months."""

import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from statistics import mean, median

import pytest

from tests.awkward_tables import EdgeCaseTableGenerator
from tests.support import (
    collect_dicts,
    fold,
    read_input_rows,
    table,
    collect_sorted_tuples,
    utc,
    values,
    write_tables,
)
from ticketloom.learning.dormancy import predict_merchant_dormancy
from ticketloom.learning.features import with_ticket_terms
from ticketloom.learning.forecast import forecast_issue_volume
from ticketloom.learning.ticket_models import (
    TechnicalTriage,
    predict_issue_category,
    predict_resolution_time,
    predict_taxonomy_tags,
    triage_technical_tickets,
)
from ticketloom.learning.topics import cluster_issues, discover_issue_topics
from ticketloom.sources.schemas import TABLE_SCHEMAS
from ticketloom.sources.store import open_store
from ticketloom.sources.tables import read_tables

CUTOFF = utc("2025-01-01")
TICKET_MODELS = [
    triage_technical_tickets,
    predict_issue_category,
    predict_taxonomy_tags,
    predict_resolution_time,
]


@pytest.fixture(scope="module")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def merge_with_tickets(predictions, data_dir: str) -> list[dict]:
    """Assert that exactly the holdout tickets were scored, then merge each prediction with its ticket."""
    holdout = {
        row["id"]: row
        for row in read_input_rows(data_dir, "support_tickets")
        if row["created_at"] >= CUTOFF
    }
    rows = collect_dicts(predictions)
    assert sorted(row["ticket_id"] for row in rows) == sorted(holdout)
    return [{**holdout[row["ticket_id"]], **row} for row in rows]


def area_under_curve(scores: list[tuple[float, bool]]) -> float:
    positives, negatives = (
        [score for score, label in scores if label is target]
        for target in (True, False)
    )
    return mean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def log_hours(ticket: dict) -> float | None:
    if ticket["solved_at"] is None or ticket["solved_at"] < ticket["created_at"]:
        return None
    return math.log1p((ticket["solved_at"] - ticket["created_at"]) / timedelta(hours=1))


def test_triage_meets_auc_threshold_and_saved_model_reproduces_scores(
    spark, small_dir, tmp_path
):
    rows = merge_with_tickets(
        triage_technical_tickets(spark, small_dir, output_dir=tmp_path), small_dir
    )
    labelled = [row for row in rows if row["reviewed_category"]]
    auc = area_under_curve(
        [(row["score"], row["reviewed_category"] != "none") for row in labelled]
    )
    store = open_store(spark, tmp_path, "triage_model")
    assert auc >= 0.8
    assert store.figures()["area_under_curve"] == pytest.approx(auc)

    tickets = with_ticket_terms(
        *read_tables(spark, small_dir, "support_tickets", "ticket_comments")
    )
    rescored = dict(
        collect_sorted_tuples(TechnicalTriage.load(store).score(tickets), "id", "score")
    )
    assert [rescored[row["id"]] for row in rows] == pytest.approx(
        [row["score"] for row in rows]
    )


def test_category_model_distinguishes_tickets_by_error_code(spark, tmp_path):
    labels = {"404": "Other", "500": "API & Integrations"}
    training_rows = [
        {"subject": f"Error {code}", "reviewed_category": labels[code]}
        for code in labels
    ] * 10
    tickets = [
        {"id": i, "created_at": utc("2024-01-01"), **row}
        for i, row in enumerate(training_rows)
    ]
    tickets += [
        {"id": int(code), "created_at": CUTOFF, "subject": f"Error {code}"}
        for code in labels
    ]
    predictions = predict_issue_category(
        spark, write_tables(tmp_path, {"support_tickets": tickets}), output_dir=tmp_path
    )
    assert collect_sorted_tuples(predictions, "ticket_id", "predicted_category") == [
        (int(code), labels[code]) for code in labels
    ]
    assert open_store(spark, tmp_path, "category_model").figures()["converged"]


def test_category_model_meets_accuracy_threshold(spark, large_dir, tmp_path):
    rows = merge_with_tickets(
        predict_issue_category(spark, large_dir, output_dir=tmp_path), large_dir
    )
    accuracy = mean(
        row["predicted_category"] == row["reviewed_category"]
        for row in rows
        if row["reviewed_category"]
    )
    metrics = open_store(spark, tmp_path, "category_model").figures()
    assert accuracy >= 0.75
    assert (
        metrics["accuracy"] == pytest.approx(accuracy)
        and min(metrics["by_category"].values()) > 0.5
    )
    assert all(0 <= row["confidence"] <= 1 for row in rows)


def test_tag_model_meets_f1_threshold(spark, large_dir, tmp_path):
    rows = merge_with_tickets(
        predict_taxonomy_tags(spark, large_dir, output_dir=tmp_path), large_dir
    )
    taxonomy_tags = {
        tag["tag_name"] for tag in read_input_rows(large_dir, "issue_taxonomy")
    }
    assert all(
        row["predicted_tags"]
        == sorted(taxonomy_tags.intersection(row["predicted_tags"]))
        for row in rows
    )
    labelled = [row for row in rows if row["reviewed_tags"] is not None]
    pairs = [
        (set(row["predicted_tags"]), set(row["reviewed_tags"])) for row in labelled
    ]
    f1 = (
        2
        * sum(len(predicted & actual) for predicted, actual in pairs)
        / sum(len(predicted) + len(actual) for predicted, actual in pairs)
    )
    assert f1 >= 0.45
    assert open_store(spark, tmp_path, "tag_model").figures()["f1"] == pytest.approx(f1)


def test_resolution_time_model_beats_median_baseline(spark, small_dir):
    rows = merge_with_tickets(predict_resolution_time(spark, small_dir), small_dir)
    solved = [
        row
        for row in read_input_rows(small_dir, "support_tickets")
        if log_hours(row) is not None
    ]
    baseline = median(log_hours(row) for row in solved if row["solved_at"] < CUTOFF)
    pairs = [
        (math.log1p(row["predicted_hours"]), log_hours(row))
        for row in rows
        if log_hours(row) is not None
    ]
    assert mean(abs(predicted - actual) for predicted, actual in pairs) <= 0.9 * mean(
        abs(baseline - actual) for _, actual in pairs
    )


@pytest.mark.parametrize("query", TICKET_MODELS)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query
):
    null_outcomes = dict.fromkeys(
        ["reviewed_category", "reviewed_tags", "solved_at", "satisfaction", "status"]
    )
    tickets = read_input_rows(awkward_dir, "support_tickets")
    tickets = [
        {**row, **null_outcomes} if row["created_at"] >= CUTOFF else row
        for row in tickets
    ]
    masked_dir = write_tables(
        tmp_path,
        {**EdgeCaseTableGenerator(seed=1).tables(), "support_tickets": tickets},
    )
    with ThreadPoolExecutor() as pool:
        results = list(
            pool.map(
                lambda data_dir: collect_sorted_tuples(query(spark, data_dir)),
                [awkward_dir, masked_dir],
            )
        )
    for original, masked in zip(*results, strict=True):
        assert original[:-1] == masked[:-1] and original[-1] == pytest.approx(
            masked[-1]
        )


@pytest.mark.parametrize("labelled", [0, 1])
@pytest.mark.parametrize("query", TICKET_MODELS)
def test_scores_every_ticket_with_little_or_no_training_data(
    spark, tmp_path, query, labelled
):
    training_ticket = {
        "id": 1,
        "created_at": utc("2024-01-01"),
        "solved_at": utc("2024-01-02"),
    }
    tickets = [
        {**training_ticket, "reviewed_category": "Other", "reviewed_tags": []}
    ] * labelled
    data_dir = write_tables(
        tmp_path, {"support_tickets": [*tickets, {"id": 2, "created_at": CUTOFF}]}
    )
    [(ticket_id, *prediction)] = collect_sorted_tuples(query(spark, data_dir))
    assert ticket_id == 2 and None not in prediction
    assert all(
        0 <= value < math.inf for value in prediction if isinstance(value, float)
    )


def test_unsupervised_topics_align_with_categories(spark, small_dir):
    issues = {
        row["row_no"]: row
        for row in read_input_rows(small_dir, "issue_rows")
        if fold(row["category"])
    }
    assignments = collect_sorted_tuples(discover_issue_topics(spark, small_dir))
    assert [row_no for row_no, _, _ in assignments] == sorted(issues)

    topics = defaultdict(list)
    for row_no, topic_id, terms in assignments:
        topics[topic_id, *terms].append(issues[row_no])
    assert len({topic_id for topic_id, *_ in topics} & set(range(48))) == len(topics)
    for (_, *terms), rows in topics.items():
        text = " ".join(
            fold(part)
            for row in rows
            for part in [row["summary"], *(row["raw_discovery_tags"] or [])]
        )
        assert len(set(terms)) == len(terms) <= 5 and all(
            term in text for term in terms
        )
    majority_count = sum(
        max(Counter(fold(row["category"]) for row in rows).values())
        for rows in topics.values()
    )
    assert majority_count / len(issues) >= 0.6


@pytest.mark.parametrize(
    "summaries",
    [[], [None], [None, "", "404"], ["Gate down", "GATE DOWN", "Ledger slow"]],
)
def test_topic_clustering_handles_tiny_input_and_empty_vocabulary(spark, summaries):
    rows = [
        {"row_no": i, "category": "Other", "summary": summary}
        for i, summary in enumerate(summaries)
    ]
    topics = cluster_issues(table(spark, "issue_rows", rows))
    assert topics.dropna().count() == len(rows)
    assert len(set(values(topics.filter("row_no < 2"), "topic_id"))) <= 1


def test_forecast_is_no_worse_than_weekday_mean_baseline(spark, large_dir):
    created_on = {
        row["id"]: row["created_at"].date()
        for row in read_input_rows(large_dir, "support_tickets")
    }
    category_tickets = {
        (fold(row["category"]), row["ticket_id"])
        for row in read_input_rows(large_dir, "issue_rows")
    }
    counts = Counter(
        (category, created_on.get(ticket_id))
        for category, ticket_id in category_tickets
    )
    history_days = [date(2025, 6, 1) - timedelta(days=lag) for lag in range(1, 57)]

    rows = collect_sorted_tuples(forecast_issue_volume(spark, large_dir))
    assert len(rows) == 140 and all(
        actual == counts[fold(category), day] for category, day, _, actual in rows
    )
    baseline_error = sum(
        abs(
            mean(
                counts[fold(category), past_day]
                for past_day in history_days
                if past_day.weekday() == day.weekday()
            )
            - actual
        )
        for category, day, _, actual in rows
    )
    assert (
        sum(abs(forecast - actual) for _, _, forecast, actual in rows) <= baseline_error
    )


def test_forecast_does_not_leak_future_data(spark, tmp_path):
    tables = {
        "support_tickets": [{"id": 1, "created_at": utc("2025-06-01")}],
        "issue_rows": [{"ticket_id": 1, "category": "other"}],
    }
    forecast = forecast_issue_volume(spark, write_tables(tmp_path, tables))
    assert collect_sorted_tuples(
        forecast.selectExpr(
            "max(forecast_tickets) AS most", "sum(actual_tickets) AS came"
        )
    ) == [(0.0, 1)]


def test_dormancy_model_meets_auc_threshold_without_future_data(
    spark, small_dir, tmp_path
):
    tables = {name: read_input_rows(small_dir, name) for name in TABLE_SCHEMAS}
    paid_orders = [
        (row["entity_id"], row["created_at"])
        for row in tables["fct_orders"]
        if row["status"] == "paid"
    ]

    def get_active_businesses(start: date, end: date) -> set[int]:
        return {
            business_id
            for business_id, day in paid_orders
            if day and start <= day <= end
        }

    active = get_active_businesses(date(2025, 1, 1), date(2025, 3, 31)) & {
        row["entity_id"] for row in tables["dim_businesses"]
    }
    retained = get_active_businesses(date(2025, 4, 1), date(2025, 6, 30))
    rows = collect_sorted_tuples(predict_merchant_dormancy(spark, small_dir))
    assert [(business_id, dormant) for business_id, _, dormant in rows] == [
        (business_id, business_id not in retained) for business_id in sorted(active)
    ]
    assert area_under_curve([(risk, dormant) for _, risk, dormant in rows]) >= 0.65

    tables["fct_orders"] = [
        row
        for row in tables["fct_orders"]
        if (row["created_at"] or date.max) < date(2025, 4, 1)
    ]
    tables["issue_rows"] = [
        row for row in tables["issue_rows"] if row["analysed_at"] < utc("2025-04-01")
    ]
    point_in_time_rows = collect_sorted_tuples(
        predict_merchant_dormancy(spark, write_tables(tmp_path, tables))
    )
    assert [risk for _, risk, _ in point_in_time_rows] == pytest.approx(
        [risk for _, risk, _ in rows]
    )
