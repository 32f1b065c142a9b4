"""Stage 4: classify each ticket into taxonomy tags with a model to produce the final report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, length, lit

from ticketloom.model.backends import (
    ModelBackend,
    configured_backend,
    recorded_backend,
    with_last_call,
)
from ticketloom.model.prompts import (
    BRIEF_TAGGING_TEMPLATE,
    TAGGING_TEMPLATE,
    tagging_prompt,
)
from ticketloom.model.reply_store import answer_once, paying_once
from ticketloom.operators.issues import (
    format_report_text,
    filter_taggable_rows,
    build_tagging_inputs,
)
from ticketloom.operators.relational import first_row_per_group, join_lookup
from ticketloom.operators.replies import parse_tag_names
from ticketloom.operators.report_records import (
    damaged_records,
    parse_records,
    sound_records,
)
from ticketloom.operators.taxonomy import count_unknown_tags
from ticketloom.plans.model_stage import ModelStage
from ticketloom.settings import DEFAULT_LINKS, LinkPrefixes
from ticketloom.sources.store import Commit, JobResult, Store, open_store
from ticketloom.sources.tables import read_tables
from ticketloom.vocabulary import TAG_STAGE


class TagStandardization(ModelStage):
    """Appends issue report rows that have raw tags to the final report, with tag names as ``subcategory``.

    All rows of a ticket get the same tags. Tag names missing from the taxonomy are kept and also recorded in the
    ``unknown_names`` dataset. Live model replies are cached per case and reused across tickets and runs.
    """

    stage = TAG_STAGE

    def __init__(
        self,
        store: Store,
        backend: ModelBackend,
        taxonomy: DataFrame,
        template: str = TAGGING_TEMPLATE,
        links: LinkPrefixes = DEFAULT_LINKS,
    ):
        super().__init__(
            store,
            paying_once(backend, store),
            tagging_prompt(template, taxonomy),
            links,
        )
        self.taxonomy = taxonomy

    def adopt_records(self, records: DataFrame) -> None:
        """Import a partial report's raw CSV records. Malformed ones are quarantined and do not complete a ticket."""
        parsed = parse_records(records, self.links)
        valid_records = sound_records(parsed).withColumn(
            "raw_discovery_tags", array("raw_discovery_tags")
        )
        self.adopt(valid_records, quarantine=damaged_records(parsed))

    def run(self, issue_report: DataFrame) -> JobResult:
        """Tag the pending tickets of an issue report and return the appended rows."""
        taggable = filter_taggable_rows(issue_report).filter("ticket_id IS NOT NULL")
        return self._run(taggable, _select_most_detailed_cases(taggable))

    def run_with_status(self, issue_report: DataFrame) -> DataFrame:
        """Like ``run``, but also return the untagged rows of failed tickets; ``status`` is 'ok' or 'failed'."""
        tagged = self.run(issue_report).rows.withColumn("status", lit("ok"))
        failed = self.pending(filter_taggable_rows(issue_report))
        return tagged.unionByName(
            failed.withColumns({"subcategory": lit(""), "status": lit("failed")})
        )

    def _settle(
        self, replies: DataFrame, inputs: DataFrame, commit: Commit
    ) -> DataFrame:
        parsed_replies = parse_tag_names(with_last_call(replies))
        ticket_tags = parsed_replies.filter("readable").select("ticket_id", "tag_names")
        reason_expr = "IF(http_status = 200, 'unreadable', 'no_reply') AS reason"
        failed = parsed_replies.filter("NOT readable").selectExpr(
            "ticket_id", reason_expr, "attempts", "http_status"
        )
        commit.append("failures", failed)
        commit.append("unknown_names", count_unknown_tags(ticket_tags, self.taxonomy))
        tagged = join_lookup(inputs, ticket_tags, ["ticket_id"])
        return tagged.withColumn("subcategory", col("tag_names")).drop("tag_names")


def tag_cases(
    report: DataFrame,
    taxonomy: DataFrame,
    backend: ModelBackend,
    store: Store,
    template: str = TAGGING_TEMPLATE,
) -> DataFrame:
    """Return each distinct case with the model's ``tag_names`` and a ``status`` of 'ok' or 'failed'.

    Replies are cached as they arrive. Later runs call the model only for new and failed cases. Changing the backend,
    template or taxonomy invalidates the cache.
    """
    replies = answer_once(
        _deduplicate_cases(report),
        tagging_prompt(template, taxonomy),
        TAG_STAGE,
        backend,
        store,
    ).rows
    return parse_tag_names(replies.withColumn("http_status", lit(200))).select(
        "summary",
        "raw_discovery_tags",
        "row_count",
        "provider",
        "attempts",
        "status",
        "tag_names",
    )


def final_report_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    backend: ModelBackend | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Resume from the partial CSV in ``report_records``: tag the missing tickets and return the new rows."""
    report, records, taxonomy = read_tables(
        spark, data_dir, "issue_rows", "report_records", "issue_taxonomy"
    )
    store = open_store(spark, output_dir, "final_report")
    stage = TagStandardization(
        store, backend or recorded_backend(spark, data_dir), taxonomy
    )
    stage.adopt_records(records)
    return format_report_text(stage.run(report).rows).select(
        "row_no",
        "ticket_id",
        "business_id",
        "business_type",
        "raw_discovery_tags",
        "category",
        "subcategory",
    )


def tagging_prompts(
    spark: SparkSession, data_dir: str, *, template: str = BRIEF_TAGGING_TEMPLATE
) -> DataFrame:
    """Return each distinct case with its prompt length (for cost estimates) and prompt hash (for use as a cache key)."""
    report, taxonomy = read_tables(spark, data_dir, "issue_rows", "issue_taxonomy")
    return (
        _deduplicate_cases(report)
        .withColumn("prompt", tagging_prompt(template, taxonomy))
        .selectExpr(
            "summary",
            "raw_discovery_tags",
            "row_count",
            "length(prompt) AS prompt_length",
            "sha2(prompt, 256) AS prompt_sha256",
        )
    )


def standardize_tags_live_model(
    spark: SparkSession,
    data_dir: str,
    *,
    backend: ModelBackend | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Deduplicate cases across tickets and tag each one once with a model.

    If ``backend`` is omitted, a model must be set in the session config.
    """
    report, taxonomy = read_tables(spark, data_dir, "issue_rows", "issue_taxonomy")
    backend = backend or configured_backend(spark, TAG_STAGE)
    return tag_cases(
        report, taxonomy, backend, open_store(spark, output_dir, "case_tags")
    )


def _deduplicate_cases(report: DataFrame) -> DataFrame:
    cases = build_tagging_inputs(report).groupBy("summary", "raw_discovery_tags")
    return cases.agg(
        count("*").alias("row_count"), F.min("ticket_id").alias("ticket_id")
    )


def _select_most_detailed_cases(report: DataFrame) -> DataFrame:
    """Return one case per ticket, preferring the longest ``raw_discovery_tags`` if it was analysed more than once."""
    order_by = [length("raw_discovery_tags").desc(), "raw_discovery_tags", "summary"]
    return first_row_per_group(build_tagging_inputs(report), ["ticket_id"], order_by)
