import random
import re

from tests.llm.corpus import (
    documents,
    edge_case_documents,
    canonical_rows,
    with_clashing_columns,
)
from tests.support import collect_dicts, read_input_rows, physical_plan
from ticketloom.llm.line_dedup import (
    line_dedup,
    remove_repeated_lines,
    strip_repeated_lines_and_drop_emptied,
)


def brute_force_line_dedup(rows):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        lines = (text or "").split("\n")
        non_blank = [
            (line_no, stripped)
            for line_no, line in enumerate(lines)
            if (stripped := line.strip(" \t\v\f\r"))
        ]
        removed, last_covered = set(), -2
        for start in range(len(non_blank) - 2):
            window = tuple(line for _, line in non_blank[start : start + 3])
            if window in seen:
                span_start = start - 1 if last_covered == start - 1 else start
                removed.update(
                    range(non_blank[span_start][0], non_blank[start + 2][0] + 1)
                )
                last_covered = start + 2
            seen.add(window)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text if removed else text,
            len(removed),
        )
    return canonical_rows(results[row] for row in rows)


def test_removes_later_duplicates_and_merges_overlapping_windows(spark):
    rows = [
        (2, "x\na\n\nb \nc\r\nd\n\ny"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nz"),
        (4, "p\nq\nr\np\nq\nr"),
    ]
    results = collect_dicts(remove_repeated_lines(documents(spark, rows)))
    actual = {row["doc_id"]: (row["text"], row["removed_spans"]) for row in results}
    assert actual == {
        1: ("a\nb\nc\nd", []),
        2: ("x\n\ny", [{"first": 1, "last": 5}]),
        3: ("a\nb\nz", []),
        4: ("p\nq\nr", [{"first": 3, "last": 5}]),
    }


def test_random_and_edge_case_documents_match_brute_force(spark, spread_out):
    rng = random.Random(1)
    lines = [*"abcdefghij", "", " a"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 25))))
        for doc_id in range(150)
    ]
    rows += [*edge_case_documents(), (999, "same\n" * 20_000)]
    result_df = remove_repeated_lines(with_clashing_columns(documents(spark, rows)))
    assert canonical_rows(
        result_df, "doc_id", "text", "n_removed_lines"
    ) == brute_force_line_dedup(rows)
    assert "a.b" in result_df.columns


def test_documents_with_same_id_keep_shared_passage_exactly_once(spark):
    result_df = remove_repeated_lines(
        documents(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    )
    assert canonical_rows(result_df, "n_removed_lines") == [(0,), (3,)]


def test_drops_only_documents_emptied_by_deduplication(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\n"), (3, "a\nb\nc\nown"), (4, None), (5, "")]
    deduped_df = strip_repeated_lines_and_drop_emptied(
        documents(spark, rows).selectExpr("*", "99L AS n_chars")
    )
    assert canonical_rows(deduped_df) == [
        (1, "a\nb\nc", 99),
        (3, "own", 3),
        (4, None, 99),
        (5, "", 99),
    ]


def test_query_matches_brute_force_without_python_udfs(spark, corpus_dir):
    result_df = line_dedup(spark, corpus_dir)
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(corpus_dir, "documents")
    ]
    assert canonical_rows(
        result_df, "doc_id", "text", "n_removed_lines"
    ) == brute_force_line_dedup(rows)
    assert not re.search("Python|Arrow", physical_plan(result_df))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
