"""End-to-end pipeline, from warehouse and helpdesk data to the tagged final report."""

import logging
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from ticketloom.model.backends import ModelBackend, configured_backend, recorded_backend
from ticketloom.model.prompts import EXTRACTION_TEMPLATE, TAGGING_TEMPLATE
from ticketloom.operators.contacts import build_segments_and_contacts
from ticketloom.operators.issues import format_report_text
from ticketloom.operators.report_lines import damaged_lines, report_rows
from ticketloom.plans.archive import publish_archive
from ticketloom.plans.directory import (
    publish_directory,
    publish_ticket_lists,
    read_published_owners,
)
from ticketloom.plans.extraction import IssueExtraction
from ticketloom.plans.long_tickets import create_extraction_stage
from ticketloom.plans.model_stage import ModelStage, whole_report
from ticketloom.plans.tagging import TagStandardization
from ticketloom.plans.transcripts import (
    publish_export_transcripts,
    publish_thread_transcripts,
)
from ticketloom.settings import DEFAULT_LINKS, DEFAULT_RULES, LinkPrefixes, SegmentRules
from ticketloom.sources.filesystem import Folder
from ticketloom.sources.json_files import read_lines, read_taxonomy
from ticketloom.sources.report_csv import read_report_lines
from ticketloom.sources.schemas import WAREHOUSE_TABLES
from ticketloom.sources.scratch import new_output_path
from ticketloom.sources.segment_files import read_transcripts
from ticketloom.sources.store import Metrics, JobResult, Store, open_store
from ticketloom.sources.tables import read_table
from ticketloom.vocabulary import BUSINESS_COLUMNS, EXTRACT_STAGE, TAG_STAGE

log = logging.getLogger(__name__)

STAGES = ("directory", "ticket_lists", "transcripts", "issue_report", "final_report")


@dataclass(frozen=True)
class InputFiles:
    """Files that override an input table or an upstream stage's output.

    The two ``earlier_*`` reports are externally generated CSV files and may be missing or partially written. Tickets
    with a valid record in them are treated as already processed.
    """

    ticket_lists: str | None = None
    ticket_export: str | None = None
    transcripts: str | None = None
    issue_report: str | None = None
    taxonomy: str | None = None
    earlier_issue_report: str | None = None
    earlier_final_report: str | None = None


@dataclass
class Workflow:
    """Runs the five stages in one output directory. Each reads persisted upstream output, so it can run on its own.

    A model stage without a backend uses the model configured in the session settings.
    If ``flat_contacts`` is set, directory emails are published only as rows, without the per-business arrays.
    If ``max_characters`` is set, longer conversations are sent to the model in chunks.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    rules: SegmentRules = DEFAULT_RULES
    extraction_backend: ModelBackend | None = None
    tagging_backend: ModelBackend | None = None
    extraction_template: str = EXTRACTION_TEMPLATE
    tagging_template: str = TAGGING_TEMPLATE
    links: LinkPrefixes = DEFAULT_LINKS
    files: InputFiles = InputFiles()
    flat_contacts: bool = False
    max_characters: int | None = None

    def __post_init__(self) -> None:
        self._table = cache(partial(read_table, self.spark, self.data_dir))

    def run_all(self) -> dict[str, Metrics]:
        """Open every input up front, then run the stages in order, skipping tickets completed by a previous run."""
        for name in (*WAREHOUSE_TABLES, "support_tickets"):
            self._table(name)
        if self.files.ticket_export:
            read_lines(self.spark, self.files.ticket_export)
        else:
            self._table("ticket_comments")
        extraction = self.extraction()
        tagging = self.tagging()
        return {
            "directory": self.directory().figures,
            "ticket_lists": self.ticket_lists().figures,
            "transcripts": self.transcripts().figures,
            "issue_report": extraction.run(self._stored_transcripts()).figures,
            "final_report": tagging.run(self._stored_issue_report()).figures,
        }

    def directory(self) -> JobResult:
        """Publish the business directory."""
        segments, contacts = build_segments_and_contacts(
            *map(self._table, WAREHOUSE_TABLES), self.rules
        )
        return publish_directory(
            segments,
            contacts,
            self.store("directory"),
            with_lists=not self.flat_contacts,
        )

    def ticket_lists(self) -> JobResult:
        """Match tickets to businesses in the published directory and write the ticket lists."""
        owners = read_published_owners(self.store("directory"))
        return publish_ticket_lists(
            self._table("support_tickets"), owners, self.store("ticket_lists")
        )

    def transcripts(self) -> JobResult:
        """Build and publish transcripts for the listed tickets."""
        lists_dir = self._lists_dir()
        if self.files.ticket_export:
            return publish_export_transcripts(
                self.files.ticket_export, lists_dir, self.store("transcripts")
            )
        tickets = self._table("support_tickets")
        comments = self._table("ticket_comments")
        return publish_thread_transcripts(
            tickets, comments, lists_dir, self.store("transcripts")
        )

    def archive(self) -> JobResult:
        """Publish the listed tickets' transcripts as pretty-printed arrays. No other stage depends on this output."""
        tickets = self._table("support_tickets")
        comments = self._table("ticket_comments")
        return publish_archive(
            tickets, comments, self._lists_dir(), self.store("archive")
        )

    def issue_report(self) -> JobResult:
        """Analyse the transcripts of tickets not yet in the issue report."""
        return self.extraction().run(self._stored_transcripts())

    def final_report(self) -> JobResult:
        """Tag the tickets not yet in the final report."""
        return self.tagging().run(self._stored_issue_report())

    def extraction(self) -> IssueExtraction:
        """Create the extraction stage, which maintains the issue report."""
        backend = self.extraction_backend or configured_backend(
            self.spark, EXTRACT_STAGE
        )
        store = self.store("issue_report")
        stage = create_extraction_stage(
            store, backend, self.extraction_template, self.links, self.max_characters
        )
        self._adopt(self.files.earlier_issue_report, stage)
        return stage

    def tagging(self) -> TagStandardization:
        """Create the tagging stage, which maintains the final report."""
        backend = self.tagging_backend or configured_backend(self.spark, TAG_STAGE)
        path = self.files.taxonomy
        taxonomy = (
            read_taxonomy(self.spark, path) if path else self._table("issue_taxonomy")
        )
        store = self.store("final_report")
        stage = TagStandardization(
            store, backend, taxonomy, self.tagging_template, self.links
        )
        self._adopt(self.files.earlier_final_report, stage)
        return stage

    def store(self, stage: str) -> Store:
        """Open the output store for a stage."""
        return open_store(self.spark, self.output_dir, stage)

    def _lists_dir(self) -> str:
        return self.files.ticket_lists or self.store("ticket_lists").latest("lists")

    def _stored_transcripts(self) -> DataFrame:
        if self.files.transcripts:
            return read_transcripts(self.spark, self.files.transcripts)
        return read_transcripts(
            self.spark, self.store("transcripts").latest("transcripts")
        )

    def _stored_issue_report(self) -> DataFrame:
        if not (path := self.files.issue_report):
            return whole_report(self.store("issue_report"))
        if not Folder(self.spark, path).exists():
            raise FileNotFoundError(f"there is no issue report at {path}")
        lines = read_report_lines(self.spark, path, self.links)
        if malformed_count := damaged_lines(lines).count():
            log.warning(
                "%d damaged lines of %s are left out; the command 'repair' lists them",
                malformed_count,
                path,
            )
        return report_rows(lines, self.links)

    def _adopt(self, path: str | None, stage: ModelStage) -> None:
        if path:
            stage.adopt_file(path)


def all_stages_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: SegmentRules = DEFAULT_RULES,
    backend: ModelBackend | None = None,
    flat_contacts: bool = Workflow.flat_contacts,
    output_dir: str | None = None,
) -> DataFrame:
    """Run every stage and return the final report's main columns. Use ``Workflow`` for custom templates or input files.

    If ``backend`` is omitted, the recorded calls are replayed.
    """
    backend = backend or recorded_backend(spark, data_dir)
    output_dir = output_dir or new_output_path(spark, "stages")
    workflow = Workflow(
        spark,
        data_dir,
        output_dir,
        rules,
        backend,
        backend,
        flat_contacts=flat_contacts,
    )
    workflow.run_all()
    return format_report_text(workflow.store("final_report").read("report")).select(
        "ticket_id",
        "issue_no",
        *BUSINESS_COLUMNS,
        "summary",
        "raw_discovery_tags",
        "category",
        "subcategory",
        "error_code",
        "affected_component",
    )
