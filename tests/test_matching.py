"""Tests for spelling variants, set similarity and draft answers, using brute-force comparison as the reference."""

import random
from collections import Counter
from itertools import chain, combinations

import pytest

from tests.brute_force import (
    assert_valid_matches,
    connected_components,
    build_adjacency,
    is_one_edit_apart,
    raw_tag_sets,
)
from tests.support import (
    frame,
    read_input_rows,
    table,
    collect_sorted_tuples,
    utc,
    values,
)
from ticketloom.analytics.resolutions import (
    MAX_TAGS_FOR_EXACT_MATCH,
    draft_answers,
    draft_issue_resolutions,
    match_solved_tickets,
    similar_solved_tickets,
)
from ticketloom.operators import spelling
from ticketloom.operators.itemsets import find_frequent_itemsets
from ticketloom.operators.set_similarity import SHORTLIST_SIZE, find_similar_sets
from ticketloom.operators.wide_sets import match_wide_sets


def test_finds_edits_at_and_across_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 3)
    rng = random.Random(0)
    texts = sorted(
        {"".join(rng.choices("ab🙂", k=rng.randint(1, 10))) for _ in range(400)}
    )
    pairs = [
        (left, right)
        for left in texts
        for right in texts
        if is_one_edit_apart(left, right)
    ]
    df = frame(spark, "id text", zip(texts, texts))
    assert (
        collect_sorted_tuples(
            spelling.one_edit_matches(
                df.select("text"), df.selectExpr("text AS phrase")
            )
        )
        == pairs
    )
    edges = collect_sorted_tuples(spelling.one_edit_links(df))
    assert connected_components(texts, build_adjacency(edges)) == connected_components(
        texts, build_adjacency(pairs)
    )


def test_long_texts_are_compared_without_truncation(spark):
    prefix = "".join(random.Random(0).choices("abcdefgh", k=100_000))
    df = frame(spark, "id text", enumerate([f"{prefix}x", f"{prefix}y", f"{prefix}zz"]))
    assert collect_sorted_tuples(spelling.one_edit_links(df).distinct()) == [(1, 0)]


def test_finds_frequent_itemsets_in_large_overlapping_baskets(spark, spread_out):
    rng = random.Random(0)
    baskets = [
        range(22),
        range(22),
        *(sorted(rng.sample(range(30), rng.randint(1, 9))) for _ in range(60)),
    ]
    counts = Counter(
        items
        for basket in baskets
        for size in range(1, 5)
        for items in combinations(basket, size)
    )
    items_df = frame(
        spark,
        "basket item",
        [(i, item) for i, basket in enumerate(baskets) for item in basket],
    )
    expected = sorted(
        (list(items), count) for items, count in counts.items() if count >= 3
    )
    assert (
        collect_sorted_tuples(
            find_frequent_itemsets(items_df, min_baskets=3, max_size=4)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("threshold", "seed", "shortlist"),
    [(0.5, 12, SHORTLIST_SIZE), (0.5, 3, 2), (0.7, 4, 2)],
)
def test_similarity_search_has_no_false_negatives_across_set_sizes(
    spark, threshold, seed, shortlist
):
    rng = random.Random(seed)
    sizes = [
        *(rng.choice([1, 2, 3, 4, 5, 6, 8, 12, 13, 14, 20, 26]) for _ in range(300)),
        500,
    ]
    sets = {
        set_id: set(rng.sample(range(max(30, size)), size))
        for set_id, size in enumerate(sizes)
    }
    for set_id in range(0, 300, 7):
        sets[set_id] = {
            *rng.sample(sorted(sets[set_id + 1]), len(sets[set_id + 1]) * 2 // 3),
            1000 + set_id,
        }
    items_df = frame(
        spark,
        "id item is_seeker",
        [(set_id, item, set_id % 2 == 0) for set_id in sets for item in sets[set_id]],
    )
    queries, candidates = (
        {set_id: items for set_id, items in sets.items() if set_id % 2 == parity}
        for parity in (0, 1)
    )
    assert_valid_matches(
        collect_sorted_tuples(find_similar_sets(items_df, threshold, shortlist)),
        queries,
        candidates,
        threshold,
    )


def wide_tag_sets(count: int) -> dict[int, set[int]]:
    """Generate sets of 24 tags from a pool of 80. Every tenth set shares 16 with the next (Jaccard similarity 0.5)."""
    rng = random.Random(0)
    sets = {set_id: set(rng.sample(range(80), 24)) for set_id in range(count)}
    for set_id in range(0, count, 10):
        sets[set_id] = {
            *rng.sample(sorted(sets[set_id + 1]), 16),
            *rng.sample(sorted(set(range(80)) - sets[set_id + 1]), 8),
        }
    return sets


def match_even_to_odd(spark, sets: dict[int, set[int]], **options):
    issue_rows = [
        {"ticket_id": ticket_id, "raw_discovery_tags": list(map(str, tags))}
        for ticket_id, tags in sets.items()
    ]
    tickets = [
        {"id": ticket_id, "solved_at": utc("2025-01-01") if ticket_id % 2 else None}
        for ticket_id in sets
    ]
    return match_solved_tickets(
        table(spark, "issue_rows", issue_rows),
        table(spark, "support_tickets", tickets),
        **options,
    )


def split_by_parity(sets: dict[int, set[int]]) -> list[dict[int, set[int]]]:
    return [
        {set_id: items for set_id, items in sets.items() if set_id % 2 == parity}
        for parity in (0, 1)
    ]


def test_wide_sets_match_across_blocks_of_large_group(spark, spread_out):
    sets = wide_tag_sets(100) | {
        100: set(range(5000)),
        101: set(range(1000, 5500)),
        102: set(range(9000, 9900)),
    }
    sets |= {set_id: sets[set_id % 2] for set_id in range(200, 300)}
    items_df = frame(
        spark,
        "id item is_seeker",
        [(set_id, item, set_id % 2 == 0) for set_id in sets for item in sets[set_id]],
    )
    assert_valid_matches(
        collect_sorted_tuples(match_wide_sets(items_df, 0.5, block_sets=2)),
        *split_by_parity(sets),
        0.5,
    )


@pytest.mark.parametrize("exact", [False, True])
def test_small_and_large_tag_sets_match_each_other(spark, exact):
    sizes = [
        (MAX_TAGS_FOR_EXACT_MATCH // 2 + 1, MAX_TAGS_FOR_EXACT_MATCH + 1),
        (2 * MAX_TAGS_FOR_EXACT_MATCH, MAX_TAGS_FOR_EXACT_MATCH),
        (MAX_TAGS_FOR_EXACT_MATCH, 2 * MAX_TAGS_FOR_EXACT_MATCH + 1),
        (1, 2),
    ]
    sets = {
        set_id: {100 * (set_id // 2) + tag for tag in range(size)}
        for set_id, size in enumerate(chain(*sizes))
    }
    assert_valid_matches(
        collect_sorted_tuples(match_even_to_odd(spark, sets, exact=exact)),
        *split_by_parity(sets),
        0.5,
    )


def test_intermediate_row_count_is_linear_in_number_of_wide_sets(spark, monkeypatch):
    sets, checkpoints = wide_tag_sets(3100), []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        checkpoints.append(original_checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    matched_ids = values(
        match_even_to_odd(spark, sets).filter("similarity >= 0.5"), "ticket_id"
    )
    assert len(set(range(0, 3100, 10)) - set(matched_ids)) <= 3
    assert max(df.count() for df in checkpoints) <= 30 * len(sets)


def test_similar_solved_tickets(spark, data_dir):
    is_solved = {
        ticket["id"]: ticket["solved_at"] is not None
        for ticket in read_input_rows(data_dir, "support_tickets")
    }
    sets = raw_tag_sets(data_dir)
    queries, candidates = (
        {
            ticket_id: tags
            for ticket_id, tags in sets.items()
            if is_solved.get(ticket_id) is solved
        }
        for solved in (False, True)
    )
    assert_valid_matches(
        collect_sorted_tuples(similar_solved_tickets(spark, data_dir)),
        queries,
        candidates,
        0.5,
    )


def test_draft_uses_highest_priority_source_and_ignores_auto_replies(spark):
    # The tickets and comments are synthetic.
    tag_by_ticket = {1: "a", 2: "b", 3: "c", 11: "a", 12: "b"}
    gate_issue = {"category": "Other", "affected_component": "Gate"}
    issue_rows = [
        *(
            {"ticket_id": ticket_id, "raw_discovery_tags": [tag], "resolution": " "}
            for ticket_id, tag in tag_by_ticket.items()
        ),
        *({"ticket_id": ticket_id, **gate_issue} for ticket_id in (1, 5)),
        {"ticket_id": 11, "resolution": "Raise the limit. "},
        {"ticket_id": 13, "resolution": "Sign in again.", **gate_issue},
    ]
    solved_at = {
        **dict.fromkeys(range(1, 6)),
        **dict.fromkeys(range(11, 14), utc("2025-01-01")),
    }
    tickets = [
        {"id": ticket_id, "requester_id": 7, "solved_at": timestamp}
        for ticket_id, timestamp in solved_at.items()
    ]
    comments = [
        (1, 11, 9, "Done"),
        (2, 12, 9, "Wait"),
        (3, 12, 9, "<b>Clear the cache.</b>"),
        (4, 12, 7, "Thanks"),
    ]
    comments += [
        (100 + ticket_id, ticket_id, 0, "We got your message.")
        for ticket_id in range(30)
    ]
    inputs = {
        "issue_rows": issue_rows,
        "support_tickets": tickets,
        "ticket_comments": comments,
    }

    drafts = collect_sorted_tuples(
        draft_answers(*(table(spark, name, rows) for name, rows in inputs.items()))
    )
    assert [(*fields, draft.partition(": ")[2]) for *fields, draft in drafts] == [
        (1, 11, 1.0, "resolution", "Raise the limit."),
        (2, 12, 1.0, "agent_reply", "Clear the cache."),
        (3, None, None, "none", ""),
        (4, None, None, "none", ""),
        (5, 13, None, "component", "Sign in again."),
    ]


def test_draft_ignores_apologies_and_matches_unanalysed_tickets_by_text(spark):
    # The tickets and comments are synthetic.
    tags_by_ticket = {1: ["a", "b"], 2: ["c"], 11: ["a", "b"], 12: ["a"], 13: ["c"]}
    issue_rows = [
        {"ticket_id": ticket_id, "raw_discovery_tags": tags}
        for ticket_id, tags in tags_by_ticket.items()
    ]
    issue_rows.append(
        {
            "ticket_id": 14,
            "category": "Other",
            "affected_component": "Pay-Gate",
            "resolution": "Reset it.",
        }
    )
    tickets = [
        {"id": ticket_id, "solved_at": utc("2025-01-01") if ticket_id > 10 else None}
        for ticket_id in (1, 2, 3, 11, 12, 13, 14)
    ]
    comments = [
        (1, 11, 9, "Sorry for the wait, the queue is long this week."),
        (2, 12, 9, "Sorry for the wait. Please try version 2.1 instead. Regards"),
        (3, 13, 0, "Check our status page."),
        (4, 13, 9, "Try which card did you?"),
        (5, 3, None, "Since Monday the PAY gate hangs."),
    ]
    inputs = {
        "issue_rows": issue_rows,
        "support_tickets": tickets,
        "ticket_comments": comments,
    }
    drafts = collect_sorted_tuples(
        draft_answers(
            *(table(spark, name, rows) for name, rows in inputs.items()),
            responder_ids=[0],
        )
    )
    assert [(*fields, draft.partition(": ")[2]) for *fields, draft in drafts] == [
        (1, 12, 0.5, "agent_reply", "Please try version 2.1 instead."),
        (2, None, None, "none", ""),
        (3, 14, None, "component", "Reset it."),
    ]


def test_finds_component_at_end_of_long_comment(spark):
    # The pasted log is synthetic.
    log = " ".join(f"entry{i}" for i in range(60_000))
    issue_rows = [
        {
            "ticket_id": 2,
            "category": "Other",
            "affected_component": "Pay-Gate",
            "resolution": "Reset it.",
        }
    ]
    tickets = [{"id": 1}, {"id": 2, "solved_at": utc("2025-01-01")}]
    inputs = {
        "issue_rows": issue_rows,
        "support_tickets": tickets,
        "ticket_comments": [(1, 1, 7, f"{log} pay gate")],
    }
    drafts = draft_answers(*(table(spark, name, rows) for name, rows in inputs.items()))
    assert collect_sorted_tuples(drafts, "ticket_id", "match_id", "basis") == [
        (1, 2, "component")
    ]


def test_every_unsolved_ticket_gets_a_draft(spark, awkward_dir):
    unsolved_ids = sorted(
        row["id"]
        for row in read_input_rows(awkward_dir, "support_tickets")
        if row["solved_at"] is None
    )
    drafts = collect_sorted_tuples(
        draft_issue_resolutions(spark, awkward_dir), "ticket_id", "draft"
    )
    assert [ticket_id for ticket_id, draft in drafts if draft] == unsolved_ids
