"""Detect personal data (PII) in text using known identifier formats and bootstrapped context patterns.

Validated addresses and numbers are the seeds. The words around each identifier yield lexical patterns, such as
``call me at <code>``. Patterns and instances form a bipartite graph that is scored iteratively, one generation at a
time (Agichtein and Gravano, 2000). A pattern's confidence is the fraction of its distinct instances labelled with a
given kind, each weighted by its own confidence. A trusted pattern propagates its kind and confidence to its unlabelled
instances, which can in turn promote more patterns to trusted.

Scores are fixed once assigned, so a pattern cannot reinforce itself and confidence decays along a chain of inferences.
Edges are deduplicated, so duplicate texts add no evidence.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    signum,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ticketloom.llm import identifiers
from ticketloom.llm.arrays import map_texts
from ticketloom.llm.frames import (
    DOCUMENT_KEY,
    join_document_results,
    document_key,
    join_salted,
    sanitize_text,
)
from ticketloom.llm.identifiers import BASE_KINDS
from ticketloom.sources.scratch import checkpoint_iteration
from ticketloom.sources.tables import open_table

_MENTIONS_SCHEMA = "array<struct<start: int, end: int, kind: string, instance: string, patterns: array<string>>>"
_ROW_COUNT_METRIC = {"rows": "count(*)"}


@dataclass(frozen=True)
class BootstrapRules:
    """Pattern scoring settings.

    A pattern is trusted when its confidence is at least ``min_confidence``. ``doubt`` is a smoothing pseudocount:
    each pattern is scored as if it had that many additional unlabelled instances.
    """

    min_confidence: float = 0.7
    doubt: float = 2
    generations: int = 5

    def __post_init__(self) -> None:
        if not 0.5 < self.min_confidence <= 1 or self.doubt < 0 or self.generations < 1:
            raise ValueError(
                "min_confidence must exceed 0.5, doubt not be negative, and generations be at least 1"
            )


@dataclass(frozen=True)
class PersonalData:
    """``documents`` has ``doc_id``, ``text_hash`` and ``spans``; ``patterns`` lists the trusted patterns for review."""

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    rules: BootstrapRules = BootstrapRules(),
) -> PersonalData:
    """Detect the personal data ``spans`` in each row.

    Each span has ``kind``, ``start`` and ``end`` (in code points), ``confidence`` and ``is_base``. Base spans are
    validated matches of known formats. They are always retained, and those of different kinds may overlap. All other
    spans are discovered by bootstrapping and never overlap another span. Spans are sorted by start, with ties broken
    in ``BASE_KINDS`` order. Pass extra ``seeds`` (``kind``, ``instance``), such as customer numbers, to learn new kinds.

    Null and empty texts have no spans, and long texts are never truncated. Every input row produces one output row,
    including duplicate rows and those with null or duplicate ids. Empty input gives empty output. Other columns are
    ignored.
    """
    mention_type = to_arrow_type(DataType.fromDDL(_MENTIONS_SCHEMA))

    def extract_mentions(texts: pa.Array) -> pa.Array:
        matches = pc.match_substring_regex(
            texts, identifiers.PREFILTER_PATTERN
        ).to_pylist()
        mention_lists = [
            identifiers.mentions(texts[row].as_py()) if is_match else []
            for row, is_match in enumerate(matches)
        ]
        return pa.array(mention_lists, mention_type)

    mentions_col = map_texts(
        sanitize_text(), lambda: extract_mentions, _MENTIONS_SCHEMA
    ).alias("mentions")
    row_id = monotonically_increasing_id().alias("row_id")
    scanned, _ = checkpoint_iteration(
        docs.select(*document_key(), row_id, mentions_col), _ROW_COUNT_METRIC
    )
    mentions = scanned.selectExpr("row_id", "inline(mentions)")
    base_seeds = mentions.select("instance", "kind")
    all_seeds = (
        base_seeds
        if seeds is None
        else base_seeds.union(seeds.select("instance", "kind"))
    ).dropna()
    edges = mentions.selectExpr("explode(patterns) AS pattern", "instance")
    instances, patterns = bootstrap(edges, all_seeds, rules)

    unlabelled_mentions = mentions.where("kind IS NULL").select(
        "row_id", "start", "end", "instance"
    )
    discovered = (
        join_salted(unlabelled_mentions, instances, "instance", spread_by="row_id")
        .groupBy("row_id")
        .agg(
            expr(
                "collect_list(struct(kind, start, end, confidence, false AS is_base)) AS discovered"
            )
        )
    )
    span_sql = "struct(m.kind, m.start, m.end, 1D AS confidence, true AS is_base)"
    base_spans_sql = (
        f"transform(filter(mentions, m -> m.kind IS NOT NULL), m -> {span_sql})"
    )
    spans = _sort_spans(
        expr(f"concat({base_spans_sql}, coalesce(discovered, array()))")
    ).alias("spans")
    return PersonalData(
        scanned.join(discovered, "row_id", "left").select(*DOCUMENT_KEY, spans),
        patterns,
    )


def bootstrap(
    edges: DataFrame, seeds: DataFrame, rules: BootstrapRules = BootstrapRules()
) -> tuple[DataFrame, DataFrame]:
    """Propagate labels from ``seeds`` (``instance``, ``kind``) over a graph of ``edges`` (``pattern``, ``instance``).

    Returns the labelled instances and the trusted patterns, each with ``kind``, ``confidence`` and ``generation``. A
    seed with multiple kinds takes the one that sorts first. An instance matched by multiple trusted patterns takes its
    label from the highest-confidence one, with ties going to the kind that sorts last.
    """
    edges, _ = checkpoint_iteration(edges.distinct(), _ROW_COUNT_METRIC)
    labelled = seeds.groupBy("instance").agg(F.min("kind").alias("kind"))
    labelled, _ = checkpoint_iteration(
        labelled.selectExpr("*", "1D AS confidence", "0 AS generation"),
        _ROW_COUNT_METRIC,
    )
    smoothed_counts = edges.groupBy("pattern").agg(
        (count("*") + rules.doubt).alias("size")
    )
    trusted = labelled.withColumnRenamed("instance", "pattern").limit(0)
    for generation in range(1, rules.generations + 1):
        # Decimal sums are order-independent, so the result is deterministic for patterns exactly at the threshold.
        support = (
            join_salted(edges, labelled, "instance", spread_by="pattern")
            .groupBy("pattern", "kind")
            .agg(expr("double(sum(CAST(confidence AS decimal(10, 9)))) AS support"))
        )
        scored = support.join(smoothed_counts, "pattern").selectExpr(
            "pattern",
            "kind",
            "support / size AS confidence",
            f"{generation} AS generation",
        )
        promoted = scored.where(col("confidence") >= rules.min_confidence).join(
            trusted, "pattern", "left_anti"
        )
        promoted, metrics = checkpoint_iteration(promoted, _ROW_COUNT_METRIC)
        if not metrics["rows"]:
            break
        trusted = trusted.union(promoted)
        candidates = (
            join_salted(edges, promoted, "pattern", spread_by="instance")
            .groupBy("instance")
            .agg(F.max(struct("confidence", "kind", "generation")).alias("best"))
            .select("instance", "best.kind", "best.confidence", "best.generation")
        )
        new_instances, metrics = checkpoint_iteration(
            candidates.join(labelled, "instance", "left_anti"), _ROW_COUNT_METRIC
        )
        if not metrics["rows"]:
            break
        labelled = labelled.union(new_instances)
    return labelled, trusted


def redact(docs: DataFrame, detections: PersonalData) -> DataFrame:
    """Replace each span with a ``[kind]`` placeholder. Overlapping spans are merged and use the first span's kind.

    Texts without spans (including nulls), duplicate rows and all other columns are preserved.
    """

    def redact_text(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                redact_text(text, row_spans) if row_spans else None
                for text, row_spans in pairs
            ],
            pa.string(),
        )

    docs_with_spans = detections.documents.where("size(spans) > 0").dropDuplicates(
        list(DOCUMENT_KEY)
    )
    docs, result_column = join_document_results(docs, docs_with_spans)
    spans = col(result_column)["spans"]
    redacted_text = arrow_udf(redact_batch, "string")(
        when(spans.isNotNull(), sanitize_text()), spans
    )
    return docs.withColumn("text", coalesce(redacted_text, "text")).drop(result_column)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, a base span digest, and all spans as ``kind:start:end``."""

    def format_spans_sql(column: str) -> str:
        return f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    doc_spans = find_personal_data(open_table(spark, data_dir, "documents")).documents
    return doc_spans.selectExpr(
        "*", "filter(spans, span -> span.is_base) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        "bigint(size(spans) - size(base)) AS n_discovered",
    )


def _sort_spans(spans: Column) -> Column:
    def sort_key(span: Column) -> Column:
        kind_rank = array_position(lit(list(BASE_KINDS)), span["kind"])
        return span["start"].cast("bigint") * (len(BASE_KINDS) + 1) + kind_rank

    return array_sort(
        spans, lambda left, right: signum(sort_key(left) - sort_key(right)).cast("int")
    )
