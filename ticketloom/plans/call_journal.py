"""Send extraction requests and record every attempt in a journal."""

from pyspark.sql import Column, DataFrame, SparkSession

from ticketloom.model.backends import CALL_METRICS, LiveBackend, DryRunBackend
from ticketloom.model.journal import Journal
from ticketloom.model.prompts import BRIEF_EXTRACTION_TEMPLATE, extraction_prompt
from ticketloom.operators.listings import listed_tickets
from ticketloom.operators.replies import parse_analyses
from ticketloom.operators.transcripts import build_selected_transcripts
from ticketloom.sources.store import JobResult, Store, open_store
from ticketloom.sources.tables import read_table, read_tables
from ticketloom.vocabulary import EXTRACT_STAGE


def send_with_journal(
    requests: DataFrame,
    prompt: Column,
    model: LiveBackend | DryRunBackend,
    store: Store,
) -> JobResult:
    """Send the attempts missing from the store's journal, and return all journalled attempts with their ``verdict``.

    Task retries and restarts resume from the journal regardless of how the tickets are partitioned. The ``sent`` and
    ``recovered`` metrics count attempts from successful tasks only.
    """
    journal = Journal.at(store.spark, store.folder.child("journal"))
    replies = model.ask(requests, prompt, EXTRACT_STAGE, journal).select(
        "ticket_id", "calls", "recovered"
    )
    with store.commit("replies") as commit:
        commit.overwrite("replies", replies, tally=CALL_METRICS)
    is_last_expr = f"readable OR attempt_no = {model.policy.max_attempts} AS is_last"
    attempts = parse_analyses(journal.read(store.spark))
    rows = attempts.selectExpr(
        "ticket_id", "attempt_no", "http_status", "reply", "verdict", is_last_expr
    )
    return JobResult(rows, commit.figures["replies"])


def model_call_journal(
    spark: SparkSession,
    data_dir: str,
    *,
    model: LiveBackend | DryRunBackend | None = None,
    template: str = BRIEF_EXTRACTION_TEMPLATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run extraction on the listed tickets and return every attempt, journalled by workers as each response arrives.

    If ``model`` is omitted, the recorded calls are replayed on the workers.
    """
    tickets, comments, metadata = read_tables(
        spark, data_dir, "support_tickets", "ticket_comments", "ticket_metadata"
    )
    model = model or DryRunBackend(read_table(spark, data_dir, "model_calls"))
    requests = build_selected_transcripts(
        listed_tickets(tickets, metadata).select("ticket_id", "requester_id"), comments
    )
    return send_with_journal(
        requests,
        extraction_prompt(template),
        model,
        open_store(spark, output_dir, "calls"),
    ).rows
