"""Build the ``issue_rows`` and ``model_calls`` reporting tables from the output of the model stages."""

from functools import reduce

from pyspark.sql import DataFrame

from ticketloom.operators.ordering import scan_in_order
from ticketloom.sources.store import Store
from ticketloom.sources.tables import conform_to_schema
from ticketloom.vocabulary import EXTRACT_STAGE, TAG_STAGE


def build_issue_rows(extraction_store: Store) -> DataFrame:
    """Return the issue report with ``row_no`` assigned in write order. Row numbers stay stable as the report grows.

    Rows imported from a report CSV are excluded because they have no analysis timestamp.
    """
    sort_keys = ["commit_no", "ticket_id", "issue_no"]
    return conform_to_schema(
        scan_in_order(
            extraction_store.read_history("report"), [], sort_keys, {"row_no": "1"}
        ),
        "issue_rows",
    )


def build_model_calls(extraction_store: Store, tagging_store: Store) -> DataFrame:
    """Return one row per call attempt from both stages.

    Extraction uses even call ids and tagging uses odd ones, so ids stay stable as the logs grow.
    """
    logs = []
    for parity, (stage, store) in enumerate(
        [(EXTRACT_STAGE, extraction_store), (TAG_STAGE, tagging_store)]
    ):
        replies = store.read_history("replies")
        if "asked_for" in replies.columns:
            # Tickets with the same prompt share one set of calls, so keep only the ticket they were made for.
            replies = replies.filter("asked_for IS NULL OR asked_for = ticket_id")
        request_keys = [
            column
            for column in ("commit_no", "ticket_id", "piece_no")
            if column in replies.columns
        ]
        attempts = replies.selectExpr(
            *request_keys, "posexplode(calls) AS (attempt, call)"
        )
        calls = attempts.selectExpr(
            *request_keys, "attempt", "call.*", f"'{stage}' AS stage"
        )
        numbered = scan_in_order(
            calls, [], [*request_keys, "attempt"], {"position": "1"}
        )
        logs.append(
            conform_to_schema(
                numbered.selectExpr("*", f"2 * position + {parity} AS call_id"),
                "model_calls",
            )
        )
    return reduce(DataFrame.union, logs)


def write_analysis_tables(
    extraction_store: Store, tagging_store: Store, data_dir: str
) -> None:
    """Write both tables as Parquet to the input table directory. Fails if either table already exists."""
    build_issue_rows(extraction_store).write.parquet(f"{data_dir}/issue_rows.parquet")
    build_model_calls(extraction_store, tagging_store).write.parquet(
        f"{data_dir}/model_calls.parquet"
    )
