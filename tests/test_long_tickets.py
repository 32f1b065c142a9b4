"""Tests for chunked extraction. The model is a stub, and its replies and the conversations are synthetic."""

import json

import pytest

from tests.support import analysis, frame, collect_sorted_tuples, values
from tests.test_model_stages import SpyBackend
from tests.test_paid_calls import CallCounter
from ticketloom.operators.ticket_pieces import split_into_chunks
from ticketloom.operators.transcripts import transcript_turns
from ticketloom.plans.long_tickets import ChunkedExtraction, long_ticket_extraction


def reference_chunks(turns: list[tuple[str, str]], limit: int) -> list[str]:
    chunks = []
    for speaker, text in turns:
        for start in range(0, len(text), limit - 10):
            part = f"{speaker}:\n{text[start : start + limit - 10]}"
            if chunks and len(f"{chunks[-1]}\n\n{part}") <= limit:
                chunks[-1] += f"\n\n{part}"
            else:
                chunks.append(part)
    return chunks or [""]


def transcripts(spark, *conversations: str | None):
    columns = (
        "ticket_id business_id business_type business_order_count cleaned_conversation"
    )
    return frame(
        spark,
        columns,
        [
            (ticket_id, 10, "vip", 3, text)
            for ticket_id, text in enumerate(conversations, 1)
        ],
    )


def format_conversation(turns: list[tuple[str, str]]) -> str:
    return "\n\n".join(f"{speaker}:\n{text}" for speaker, text in turns)


def test_extraction_sends_all_turns_within_size_limit_and_merges_per_ticket(
    spark, store, tmp_path_factory
):
    def stub_model(prompt: str, prior_calls: int) -> str:
        if len(prompt) > 60 or ("flaky" in prompt and not prior_calls):
            raise ValueError("too long, or out of order")
        codes = [word for word in prompt.split() if word.startswith("E")]
        issues = [{"category": "Other", "error_code": code} for code in codes]
        return json.dumps(
            {
                "summary": f"{len(codes)} codes",
                "raw_discovery_tags": codes,
                "technical_issues": issues,
            }
        )

    long_turns = [("Merchant", "Hello " * 9 + "🦜" * 70), ("Agent", "E9 or E1")]
    long_turns += [("Merchant", "x" * 47 + " E9"), ("Agent", "E0")]
    flaky_turns = [("Merchant", "E5 " + "y" * 47), ("Agent", "flaky")]
    tickets = transcripts(
        spark, format_conversation(long_turns), format_conversation(flaky_turns), None
    )
    counter = CallCounter(tmp_path_factory.mktemp("calls"))
    stage = ChunkedExtraction(
        store,
        counter.backend(stub_model, max_attempts=1),
        60,
        template="{conversation}",
    )

    first_run = stage.run(tickets).rows
    assert set(counter.calls) == {
        *reference_chunks(long_turns, 60),
        *reference_chunks(flaky_turns, 60),
        "",
    }
    assert collect_sorted_tuples(
        first_run,
        "ticket_id",
        "issue_no",
        "error_code",
        "piece_nos",
        "summary",
        "raw_discovery_tags",
    ) == [
        (1, 1, "E1", [3], "2 codes", ["E0", "E1", "E9"]),
        (1, 2, "E9", [3, 4], "2 codes", ["E0", "E1", "E9"]),
        (1, 3, "E0", [5], "2 codes", ["E0", "E1", "E9"]),
        (3, 0, "", [], "0 codes", []),
    ]
    assert collect_sorted_tuples(
        stage.failures(), "ticket_id", "reason", "piece_no"
    ) == [(2, "no_reply", 2)]

    assert values(stage.run(tickets).rows, "error_code") == ["E5"]
    assert [prompt for prompt, count in counter.calls.items() if count > 1] == [
        "Agent:\nflaky"
    ]


def test_chunks_of_same_ticket_are_committed_together(spark, store):
    backend = SpyBackend(
        spark, dict.fromkeys((1, 2, 3), analysis()), requests_per_commit=2
    )
    ChunkedExtraction(store, backend, 20).run(
        transcripts(spark, "a", f"Agent:\n{'b' * 70}", "c")
    )
    assert [part.rows for part in store.parts("replies")] == [8, 1]
    assert collect_sorted_tuples(store.read("report"), "ticket_id", "piece_nos") == [
        (1, [1]),
        (2, list(range(1, 8))),
        (3, [1]),
    ]


def test_chunking_keeps_text_without_speaker_and_rejects_too_small_limit(spark):
    tickets = transcripts(spark, "A preface\n\nin two parts\n\nAgent:\nHi")
    chunks = split_into_chunks(
        tickets.select("ticket_id"), transcript_turns(tickets), 33
    )
    assert collect_sorted_tuples(chunks, "piece_no", "cleaned_conversation") == [
        (1, "A preface\n\nin two parts"),
        (2, "Agent:\nHi"),
    ]
    with pytest.raises(ValueError, match="room"):
        split_into_chunks(tickets, transcript_turns(tickets), 10)
