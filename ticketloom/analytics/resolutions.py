"""Suggest resolutions for unsolved tickets based on solved tickets with similar raw tags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    lit,
    lower,
    regexp_extract,
    size,
    when,
)

from ticketloom.analytics.remedies import closing_notes, rank_remedies
from ticketloom.functions.json_values import string_array
from ticketloom.functions.templates import fill_template
from ticketloom.functions.text import has_text, trimmed, words
from ticketloom.operators.issues import (
    component_issues,
    ticket_raw_tags,
    join_ticket_columns,
)
from ticketloom.operators.relational import (
    materialize_and_broadcast_if_small,
    first_row_per_group,
    join_lookup,
    with_column_evaluated_once,
)
from ticketloom.operators.set_similarity import find_similar_sets
from ticketloom.operators.transcripts import clean_comments
from ticketloom.operators.wide_sets import match_wide_sets
from ticketloom.sources.scratch import materialize
from ticketloom.sources.tables import has_table, read_table, read_tables

# Tag sets up to this size have few enough combinations to use them as join keys.
MAX_TAGS_FOR_EXACT_MATCH = 10

# Draft reply templates keyed by basis, in priority order.
DRAFT_TEMPLATES = {
    "resolution": "Thank you for your report. We have seen this before, and this solved it: {advice}",
    "closing_note": "Thank you for your report. In such cases, our agents most often advise this: {advice}.",
    "component": "Thank you for your report. For faults in this part of the platform, this has helped most: {advice}",
    "agent_reply": "Thank you for your report. In a similar case that is now solved, our answer was: {advice}",
    "none": "Thank you for your report. Please send us the exact error message and the time at which you saw it.",
}

# An agent's sentence is advice if it starts with one of these verbs (optionally after 'please') and is not a question.
ADVICE_VERBS = (
    *(
        "add",
        "change",
        "check",
        "clear",
        "disable",
        "enable",
        "install",
        "raise",
        "refresh",
        "reinstall",
        "remove",
    ),
    *(
        "reset",
        "restart",
        "retry",
        "rotate",
        "set",
        "sign",
        "switch",
        "try",
        "update",
        "upgrade",
        "upload",
        "use",
    ),
)
_ADVICE_PATTERN = rf"(?im)(?:^|[.!?])\h*+((?:please,? )?(?:{'|'.join(ADVICE_VERBS)}) (?:[^.!?\n]|[.!](?=\w))*+(?:[.!]|$))"


def match_solved_tickets(
    report: DataFrame, tickets: DataFrame, threshold: float = 0.5, exact: bool = False
) -> DataFrame:
    """Match each tagged unsolved ticket to a solved one, if any, with raw-tag Jaccard similarity >= ``threshold``.

    Matching is exact when both tickets have at most ``MAX_TAGS_FOR_EXACT_MATCH`` tags. Otherwise, up to 0.1% of
    matches may be missed. ``exact`` forces exact matching for all set sizes, which is slow when thousands of wide
    sets overlap.
    """
    members = join_ticket_columns(
        ticket_raw_tags(report), tickets, "solved_at IS NULL AS is_seeker"
    )
    members = materialize(
        members.selectExpr("ticket_id AS id", "raw_tag AS item", "is_seeker")
    )
    if exact:
        return find_similar_sets(members, threshold).withColumnRenamed(
            "id", "ticket_id"
        )
    # Only these tickets exceed the tag limit or have enough tags to match a ticket that does.
    wide_set_sizes = materialize(
        members.groupBy("id")
        .count()
        .filter(col("count") >= (MAX_TAGS_FOR_EXACT_MATCH + 1) * threshold)
    )
    narrow_members = join_lookup(
        members,
        wide_set_sizes.filter(col("count") > MAX_TAGS_FOR_EXACT_MATCH),
        ["id"],
        "left_anti",
    )
    wide_members = join_lookup(members, wide_set_sizes, ["id"], "left_semi")
    matches = find_similar_sets(narrow_members, threshold).union(
        match_wide_sets(wide_members, threshold)
    )
    return first_row_per_group(
        matches, ["id"], [desc("similarity"), "match_id"]
    ).withColumnRenamed("id", "ticket_id")


def draft_answers(
    report: DataFrame,
    tickets: DataFrame,
    comments: DataFrame,
    responder_ids: Sequence[int] = (),
    notes: DataFrame | None = None,
) -> DataFrame:
    """Draft a reply for every unsolved ticket. Drafts may quote another merchant's ticket and require agent review.

    ``basis`` is the first available source of advice, in this order:

    1. The resolution recorded for a similar solved ticket.
    2. The top-ranked remedy in the closing ``notes`` for a component of the ticket's issues.
    3. The most common resolution of solved tickets for a component mentioned in the ticket's issues or text.
    4. The latest agent instruction on a similar solved ticket.

    Only tickets with such advice are searched. ``match_id`` is the source ticket when the advice comes from a single
    ticket. Comments from the auto-responders in ``responder_ids`` are ignored.
    """
    unsolved = tickets.filter("solved_at IS NULL")
    advice = materialize(
        _extract_ticket_advice(
            tickets.filter("solved_at IS NOT NULL"), report, comments, responder_ids
        )
    )
    suggestions = _advice_by_component(report, tickets, comments)
    if notes is not None:
        top_remedies = rank_remedies(closing_notes(notes), report).filter(
            "remedy_no = 1"
        )
        note_advice = join_lookup(
            join_ticket_columns(component_issues(report), unsolved),
            top_remedies,
            ["component"],
        )
        note_advice = first_row_per_group(
            note_advice, ["ticket_id"], [desc("tickets"), "remedy"]
        )
        note_advice = note_advice.selectExpr(
            "ticket_id", "'closing_note' AS basis", "remedy AS advice"
        )
        suggestions = suggestions.unionByName(note_advice, allowMissingColumns=True)
    for basis in ("resolution", "agent_reply"):
        basis_advice = advice.filter(col("basis") == basis)
        candidates = unsolved.unionByName(
            tickets.join(basis_advice.selectExpr("match_id AS id"), "id", "left_semi")
        )
        matched = join_lookup(
            match_solved_tickets(report, candidates), basis_advice, ["match_id"]
        )
        suggestions = suggestions.unionByName(matched, allowMissingColumns=True)
    priority = array_position(string_array(DRAFT_TEMPLATES), col("basis"))
    drafts = (
        unsolved.selectExpr("id AS ticket_id")
        .join(
            first_row_per_group(
                suggestions,
                ["ticket_id"],
                [priority, "from_text", "match_id", "advice"],
            ),
            "ticket_id",
            "left",
        )
        .fillna({"basis": "none"})
    )
    draft_exprs = (
        when(col("basis") == basis, fill_template(template, {"advice": "advice"}))
        for basis, template in DRAFT_TEMPLATES.items()
    )
    return drafts.select(
        "ticket_id",
        "match_id",
        "similarity",
        "basis",
        coalesce(*draft_exprs).alias("draft"),
    )


def similar_solved_tickets(
    spark: SparkSession, data_dir: str, *, exact: bool = False
) -> DataFrame:
    """Match each unsolved ticket to a solved one with similar raw tags."""
    return match_solved_tickets(
        *read_tables(spark, data_dir, "issue_rows", "support_tickets"), exact=exact
    )


def draft_issue_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft a reply for each unsolved ticket based on how a similar one was solved."""
    notes = (
        read_table(spark, data_dir, "closing_notes")
        if has_table(spark, data_dir, "closing_notes")
        else None
    )
    return draft_answers(
        *read_tables(
            spark, data_dir, "issue_rows", "support_tickets", "ticket_comments"
        ),
        notes=notes,
    )


def _extract_ticket_advice(
    solved: DataFrame,
    report: DataFrame,
    comments: DataFrame,
    responder_ids: Sequence[int],
) -> DataFrame:
    """Return the latest recorded resolution and the latest agent instruction for each solved ticket."""
    resolutions = (
        join_ticket_columns(report.filter(has_text("resolution")), solved)
        .withColumn("advice", trimmed("resolution"))
        .selectExpr(
            "ticket_id AS match_id",
            "'resolution' AS basis",
            "advice",
            "row_no AS position",
        )
    )
    human_comments = comments.filter(
        ~coalesce(col("author_id").isin(*responder_ids), lit(False))
    )
    agent_comments = join_ticket_columns(human_comments, solved, "requester_id").filter(
        "author_id IS DISTINCT FROM requester_id"
    )
    instruction = regexp_extract("cleaned_text", _ADVICE_PATTERN, 1)
    instructions = clean_comments(agent_comments).select(
        "ticket_id", lit("agent_reply"), instruction, "comment_id"
    )
    advice = resolutions.union(instructions).filter("advice != ''")
    return first_row_per_group(advice, ["match_id", "basis"], [desc("position")]).drop(
        "position"
    )


def _advice_by_component(
    report: DataFrame, tickets: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return the most common resolution among solved tickets for each component of each unsolved ticket."""
    issue_columns = ("ticket_id", "component", "resolution", "unresolved")
    issues = join_ticket_columns(
        component_issues(report).select(*issue_columns).distinct(), tickets, "solved_at"
    )
    resolution_counts = (
        issues.filter("solved_at IS NOT NULL AND NOT unresolved")
        .groupBy("component", trimmed("resolution").alias("advice"))
        .agg(
            count_distinct("ticket_id").alias("tickets"),
            F.max("ticket_id").alias("match_id"),
        )
    )
    top_resolutions = materialize(
        first_row_per_group(
            resolution_counts, ["component"], [desc("tickets"), "advice"]
        )
    )
    reported = issues.filter("solved_at IS NULL").selectExpr(
        "ticket_id", "component", "false AS from_text"
    )
    mentioned = _find_mentioned_components(
        tickets.filter("solved_at IS NULL"), comments, top_resolutions
    ).selectExpr("*", "true")
    return join_lookup(
        reported.union(mentioned), top_resolutions, ["component"]
    ).selectExpr("ticket_id", "match_id", "'component' AS basis", "advice", "from_text")


def _find_mentioned_components(
    tickets: DataFrame, comments: DataFrame, components: DataFrame
) -> DataFrame:
    """Return (``ticket_id``, ``component``) pairs where the subject or a comment contains the component as a phrase."""
    component_tokens = components.select("component", words("component").alias("name"))
    ngram_sizes = (
        component_tokens.filter("size(name) > 0")
        .agg(collect_set(size("name")))
        .scalar()
    )
    bodies = join_ticket_columns(comments, tickets).select("ticket_id", "body")
    texts = tickets.selectExpr("id AS ticket_id", "subject AS text").union(bodies)
    # Build n-grams within the row. Exploding first would copy the full text per token, which is quadratic in its length.
    ngram_expr = "transform(sequence(place, place + length - 1), at -> get(words, at))"
    ngrams = (
        with_column_evaluated_once(texts, "words", words(lower("text")))
        .select("ticket_id", "words", explode(ngram_sizes).alias("length"))
        .selectExpr(
            "ticket_id",
            f"explode(transform(words, (word, place) -> {ngram_expr})) AS name",
        )
    )
    return (
        join_lookup(
            ngrams, materialize_and_broadcast_if_small(component_tokens), ["name"]
        )
        .select("ticket_id", "component")
        .distinct()
    )
