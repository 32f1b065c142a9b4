"""Stage 3 for models with a limited context window: analyse each conversation in chunks and merge the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ticketloom.model.backends import ModelBackend, with_last_call
from ticketloom.model.batches import Batches, in_batches
from ticketloom.model.phrase_backend import PhraseBackend
from ticketloom.model.prompts import EXTRACTION_TEMPLATE
from ticketloom.model.reply_store import paying_once
from ticketloom.operators.relational import first_row_per_group, join_lookup
from ticketloom.operators.replies import parse_analyses
from ticketloom.operators.ticket_pieces import split_into_chunks, merge_analyses
from ticketloom.operators.transcripts import (
    select_ticket_comments,
    comment_turns,
    transcript_turns,
)
from ticketloom.plans.extraction import ISSUE_REPORT_COLUMNS, IssueExtraction
from ticketloom.settings import DEFAULT_LINKS, LinkPrefixes
from ticketloom.sources.buckets import BucketedCopy
from ticketloom.sources.scratch import materialize, materialize_with_metrics
from ticketloom.sources.store import Commit, Store, open_store
from ticketloom.sources.tables import read_tables

_NULL_BUSINESS_COLUMNS = (
    "bigint(NULL) AS business_id",
    "string(NULL) AS business_type",
    "bigint(NULL) AS business_order_count",
)


class ChunkedExtraction(IssueExtraction):
    """Issue extraction that limits each prompt to ``max_characters`` of conversation text.

    Report rows also include ``piece_nos`` and ``piece_lengths``. A ticket with a failed chunk produces no rows, and its
    failure record holds the first failed ``piece_no``. A rerun resends only the failed chunks to a live model.
    """

    def __init__(
        self,
        store: Store,
        backend: ModelBackend,
        max_characters: int,
        template: str = EXTRACTION_TEMPLATE,
        links: LinkPrefixes = DEFAULT_LINKS,
    ):
        super().__init__(store, paying_once(backend, store), template, links)
        self.max_characters = max_characters

    def _from_transcripts(self, pending: DataFrame) -> DataFrame:
        return split_into_chunks(
            pending.drop("cleaned_conversation"),
            transcript_turns(pending),
            self.max_characters,
        )

    def _from_threads(
        self, pending: DataFrame, comments: DataFrame | BucketedCopy
    ) -> DataFrame:
        tickets, ticket_comments = select_ticket_comments(pending, comments)
        return split_into_chunks(
            tickets.drop("requester_id"),
            comment_turns(tickets, ticket_comments),
            self.max_characters,
        )

    def _batches(self, requests: DataFrame, ticket_count: int) -> Batches:
        chunks, metrics = materialize_with_metrics(requests, {"pieces": "count(*)"})
        return in_batches(
            chunks,
            metrics["pieces"],
            "ticket_id",
            self.backend.requests_per_commit,
            within="piece_no",
        )

    def _settle(
        self, replies: DataFrame, inputs: DataFrame, commit: Commit
    ) -> DataFrame:
        analyses = materialize(parse_analyses(with_last_call(replies)).drop("reply"))
        first_failures = first_row_per_group(
            analyses.filter("verdict != 'complete'"), ["ticket_id"], ["piece_no"]
        )
        reason = col("verdict").alias("reason")
        commit.append(
            "failures",
            first_failures.select(
                "ticket_id", reason, "attempts", "http_status", "piece_no"
            ),
        )
        merged = merge_analyses(
            join_lookup(
                analyses, commit.written("failures"), ["ticket_id"], "left_anti"
            )
        )
        return merged.select(
            *ISSUE_REPORT_COLUMNS, "analysed_at", "piece_nos", "piece_lengths"
        )


def create_extraction_stage(
    store: Store,
    backend: ModelBackend,
    template: str,
    links: LinkPrefixes,
    max_characters: int | None,
) -> IssueExtraction:
    """Create a chunked extraction stage if ``max_characters`` is set, otherwise one that sends whole conversations."""
    if max_characters is None:
        return IssueExtraction(store, backend, template, links)
    return ChunkedExtraction(store, backend, max_characters, template, links)


def long_ticket_extraction(
    spark: SparkSession,
    data_dir: str,
    *,
    max_characters: int = 400,
    model: ModelBackend | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Analyse every ticket in chunks, and return each distinct issue with the chunks it was found in.

    If ``model`` is omitted, taxonomy phrase matching is used instead.
    """
    tickets, comments, taxonomy = read_tables(
        spark, data_dir, "support_tickets", "ticket_comments", "issue_taxonomy"
    )
    store = open_store(spark, output_dir, "piecewise_report")
    stage = ChunkedExtraction(store, model or PhraseBackend(taxonomy), max_characters)
    stage.run_on_threads(
        tickets.selectExpr("id AS ticket_id", "requester_id", *_NULL_BUSINESS_COLUMNS),
        comments,
    )
    output_columns = ("subcategory", "piece_nos", "raw_discovery_tags", "piece_lengths")
    return stage.report().select("ticket_id", "issue_no", *output_columns)
