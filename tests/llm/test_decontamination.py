import hashlib
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_documents,
    prose,
    canonical_rows,
    with_clashing_columns,
)
from tests.support import read_input_rows
from ticketloom.llm.decontamination import (
    benchmark_overlap,
    remove_overlap_spans,
    drop_contaminated,
    find_overlap,
)
from ticketloom.llm.words import Words

QUESTION = " ".join(f"q{i}" for i in range(20))
ITEMS = [
    (10, QUESTION),
    *[(9, f"{QUESTION} more")] * 2,
    (2, "Short, ITEM é"),
    (3, None),
    (4, "?!"),
    (None, "z z"),
]
ROWS = [
    (1, f"Über {QUESTION.upper().replace(' ', ', ')}; and a short item é."),
    (2, " ".join(QUESTION.split()[:12])),
    (3, " ".join(QUESTION.split()[12:])),
    (4, f"short item é {prose(57, 1)}"),
    (5, f"short item é {prose(58, 1)}"),
    (6, "short item É z z z"),
    (7, f"{prose(30_000, 2)} {QUESTION}"),
    (None, QUESTION),
    (None, QUESTION),
    *edge_case_documents(),
]


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_overlap(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        hits = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    hits.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        yield doc_id, len(words), len(hits), sorted(map(str, matched_ids)), bool(
            hits
        ) and 20 * len(hits) >= len(words)


def compute_overlap(spark, rows, items, **options):
    docs = documents(spark, rows)
    benchmark = documents(spark, items, "item_id")
    overlap = find_overlap(
        with_clashing_columns(docs), with_clashing_columns(benchmark), **options
    )
    return canonical_rows(
        overlap, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )


@pytest.mark.parametrize("options", [{}, {"broadcast_hashes": 5}])
def test_edge_cases_match_brute_force_regardless_of_benchmark_partitioning(
    spark, spread_out, options
):
    assert compute_overlap(spark, ROWS, ITEMS, **options) == canonical_rows(
        brute_force_overlap(ROWS, ITEMS)
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(Words, "sliding_hashes", lambda words, size: words.hashes % 2)
    assert compute_overlap(spark, ROWS[:6], ITEMS) == canonical_rows(
        brute_force_overlap(ROWS[:6], ITEMS)
    )


def test_removes_overlap_spans_or_contaminated_documents(spark):
    docs = with_clashing_columns(
        documents(spark, [ROWS[0], ROWS[4], (8, None), (None, QUESTION)])
    )
    overlap = find_overlap(docs, documents(spark, ITEMS, "item_id"))
    stripped_docs = remove_overlap_spans(docs, overlap)
    filtered_docs = drop_contaminated(docs, overlap)
    assert canonical_rows(stripped_docs, "doc_id", "text") == [
        (1, "Über ; and a ."),
        (5, f" {prose(58, 1)}"),
        (8, None),
        (None, ""),
    ]
    assert canonical_rows(filtered_docs, "doc_id", "text") == [ROWS[4], (8, None)]
    assert stripped_docs.columns == filtered_docs.columns == docs.columns


def test_empty_tables(spark):
    assert compute_overlap(spark, [(1, QUESTION)], []) == [(1, 20, 0, [], False)]
    assert compute_overlap(spark, [], ITEMS) == []


def test_benchmark_overlap_matches_brute_force(spark, corpus_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(corpus_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_input_rows(corpus_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in brute_force_overlap(
            rows, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert canonical_rows(benchmark_overlap(spark, corpus_dir)) == canonical_rows(
        expected
    )
