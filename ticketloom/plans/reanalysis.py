"""Reanalyse and retag tickets that have received new comments."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ticketloom.model.backends import ModelBackend, recorded_backend, with_last_call
from ticketloom.model.batches import in_batches
from ticketloom.model.prompts import (
    EXTRACTION_TEMPLATE,
    TAGGING_TEMPLATE,
    extraction_prompt,
    tagging_prompt,
)
from ticketloom.model.reply_store import paying_once
from ticketloom.operators.issues import format_report_text, explode_issues
from ticketloom.operators.listings import listed_tickets
from ticketloom.operators.relational import join_lookup
from ticketloom.operators.replies import parse_analyses, parse_tag_names
from ticketloom.operators.report_records import (
    damaged_records,
    parse_records,
    sound_records,
)
from ticketloom.operators.transcripts import build_selected_transcripts
from ticketloom.plans.recovery import find_outdated_analyses
from ticketloom.settings import DEFAULT_LINKS, LinkPrefixes
from ticketloom.sources.scratch import materialize, materialize_with_metrics
from ticketloom.sources.store import Metrics, Store, open_store
from ticketloom.sources.tables import read_tables
from ticketloom.vocabulary import (
    BUSINESS_COLUMNS,
    EXTRACT_STAGE,
    REPORT_COLUMNS,
    TAG_STAGE,
)

_ROW_COLUMNS = (
    "report",
    "ticket_id",
    "entry_no",
    "is_new",
    *REPORT_COLUMNS[1:],
    "analysed_at",
)

_FAILURE_REASON_SQL = """
    CASE WHEN verdict != 'complete' THEN 'extraction_' || verdict
         WHEN raw_discovery_tags != '' AND tag_names IS NULL THEN 'tagging_failed' END
"""


class Reanalysis:
    """Maintains the issue and final reports in one store, so a single commit replaces a ticket in both.

    Each commit appends new ``rows`` and records their tickets in ``replaced``. Superseded rows are filtered on read,
    so a run's cost is proportional to its changes. Live model replies are cached, so a tagging failure does not
    cause extraction to be repeated.
    """

    def __init__(
        self,
        store: Store,
        backend: ModelBackend,
        taxonomy: DataFrame,
        extraction_template: str = EXTRACTION_TEMPLATE,
        tagging_template: str = TAGGING_TEMPLATE,
    ):
        self.store = store
        self.backend = paying_once(backend, store)
        self._prompts = {
            EXTRACT_STAGE: extraction_prompt(extraction_template),
            TAG_STAGE: tagging_prompt(tagging_template, taxonomy),
        }

    def adopt(
        self,
        issue_report: DataFrame,
        final_records: DataFrame,
        links: LinkPrefixes = DEFAULT_LINKS,
    ) -> None:
        """Seed the store from both reports, writing malformed records to ``quarantine``. No-op if already seeded."""
        if self.store.folders("rows"):
            return
        parsed = parse_records(final_records, links)
        issue_rows = format_report_text(issue_report).selectExpr(
            "*", "'issue' AS report", "row_no AS entry_no"
        )
        final_rows = sound_records(parsed).selectExpr(
            "*", "'final' AS report", "record_no AS entry_no"
        )
        rows = issue_rows.unionByName(final_rows, allowMissingColumns=True).withColumn(
            "is_new", lit(False)
        )
        with self.store.commit("adoption") as commit:
            commit.overwrite("rows", rows.select(*_ROW_COLUMNS))
            commit.overwrite("quarantine", damaged_records(parsed))

    def rows(self) -> DataFrame:
        """Return the current rows of both reports. The ``report`` column is 'issue' or 'final'."""
        if not self.store.folders("replaced"):
            return self.store.read("rows")
        replaced = (
            self.store.read_history("replaced")
            .groupBy("ticket_id")
            .agg(F.max("commit_no").alias("replaced_in"))
        )
        history = join_lookup(
            self.store.read_history("rows"), replaced, ["ticket_id"], "left"
        )
        return history.filter("replaced_in IS NULL OR commit_no = replaced_in").select(
            *_ROW_COLUMNS
        )

    def queue(self, comments: DataFrame) -> DataFrame:
        """Return the tickets with comments newer than their latest analysis."""
        return find_outdated_analyses(self.rows().filter("report = 'issue'"), comments)

    def not_replaced(self) -> DataFrame:
        """Return the queued tickets that the latest run did not replace, each with its ``reason``."""
        return self.store.read("not_replaced")

    def run(self, listed: DataFrame, comments: DataFrame) -> Metrics:
        """Process the queued tickets that appear in ``listed``, which must include a ``requester_id`` column."""
        listed = listed.select("ticket_id", "requester_id", *BUSINESS_COLUMNS)
        queued = (
            self.queue(comments)
            .select("ticket_id", "last_comment_at")
            .join(listed, "ticket_id", "left")
        )
        queued, counts = materialize_with_metrics(
            queued, {"queued": "count(*)", "listed": "count(business_type)"}
        )
        with self.store.commit("queue") as commit:
            unlisted = queued.filter("business_type IS NULL").selectExpr(
                "ticket_id", "'not_listed' AS reason"
            )
            commit.overwrite("not_replaced", unlisted)

        metrics = Counter(counts)
        requests = build_selected_transcripts(
            queued.filter("business_type IS NOT NULL"), comments
        )
        for batch, _ in in_batches(
            requests, counts["listed"], "ticket_id", self.backend.requests_per_commit
        ):
            outcomes = self._outcomes(batch)
            with self.store.commit("replacement") as commit:
                commit.append(
                    "rows", _build_report_rows(outcomes.filter("reason IS NULL"))
                )
                commit.append(
                    "replaced", outcomes.filter("reason IS NULL").select("ticket_id")
                )
                commit.append(
                    "not_replaced",
                    outcomes.filter("reason IS NOT NULL").select("ticket_id", "reason"),
                )
            metrics.update(replaced=commit.figures["replaced"]["rows"])
        return dict(metrics)

    def _outcomes(self, transcripts: DataFrame) -> DataFrame:
        """Run extraction and tagging, and return each ticket's analysis and ``tag_names`` or its failure ``reason``."""
        analyses = parse_analyses(self._ask(transcripts, EXTRACT_STAGE)).select(
            "ticket_id",
            *BUSINESS_COLUMNS,
            "last_comment_at",
            "verdict",
            "summary",
            "raw_discovery_tags",
            "issues"
        )
        analyses = materialize(format_report_text(analyses))
        tag_requests = analyses.filter("raw_discovery_tags != ''").select(
            "ticket_id", "summary", "raw_discovery_tags"
        )
        tags = (
            parse_tag_names(self._ask(tag_requests, TAG_STAGE))
            .filter("readable")
            .select("ticket_id", "tag_names")
        )
        return materialize(
            analyses.join(tags, "ticket_id", "left").withColumn(
                "reason", expr(_FAILURE_REASON_SQL)
            )
        )

    def _ask(self, requests: DataFrame, stage: str) -> DataFrame:
        return with_last_call(
            materialize(self.backend.ask(requests, self._prompts[stage], stage))
        )


def reanalyze_changed_tickets(
    spark: SparkSession,
    data_dir: str,
    *,
    backend: ModelBackend | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Reanalyse and retag tickets with new comments, and return both reports with those tickets' rows replaced.

    If ``backend`` is omitted, the recorded calls are replayed.
    """
    issue_report, final_records, taxonomy = read_tables(
        spark, data_dir, "issue_rows", "report_records", "issue_taxonomy"
    )
    tickets, metadata, comments = read_tables(
        spark, data_dir, "support_tickets", "ticket_metadata", "ticket_comments"
    )
    store = open_store(spark, output_dir, "current_reports")
    job = Reanalysis(store, backend or recorded_backend(spark, data_dir), taxonomy)
    job.adopt(issue_report, final_records)
    job.run(listed_tickets(tickets, metadata), comments)
    return job.rows().drop("analysed_at")


def _build_report_rows(outcomes: DataFrame) -> DataFrame:
    """Build rows for both reports, timestamped with the last analysed comment so a newer one requeues the ticket."""
    report_type = expr(
        "explode(IF(raw_discovery_tags = '', array('issue'), array('issue', 'final')))"
    )
    derived_columns = {
        "entry_no": col("issue_no").cast("bigint"),
        "is_new": lit(True),
        "subcategory": expr("IF(report = 'final', tag_names, subcategory)"),
        "analysed_at": col("last_comment_at"),
    }
    return (
        explode_issues(outcomes)
        .withColumn("report", report_type)
        .withColumns(derived_columns)
        .select(*_ROW_COLUMNS)
    )
