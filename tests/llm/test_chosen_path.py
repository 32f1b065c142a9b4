import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_documents,
    prose,
    split_words,
    canonical_rows,
    with_clashing_columns,
)
from tests.support import read_input_rows
from ticketloom.llm import chosen_path, shingles
from ticketloom.llm.chosen_path import (
    JoinSettings,
    jaccard_classes,
    deduplicate_by_class,
    find_similar_pairs,
    similarity_classes,
)

# Small enough to force repeated bucket splits and make neighbourhoods span many tiles.
SMALL_JOIN_SETTINGS = JoinSettings(bucket_texts=12, block_texts=10)


def hash_shingles(text):
    words = split_words(ascii_lower(text))
    return {
        hash(tuple(words[start : start + 5])) for start in range(max(1, len(words) - 4))
    }


def brute_force_links(rows):
    shingle_sets = [hash_shingles(text) for _, text in rows]
    for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2):
        if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) and 9 * len(
            a & b
        ) >= 4 * (len(a) + len(b)):
            yield left, right, len(a & b) / len(a | b)


def brute_force_classes(rows):
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for left, right, _ in brute_force_links(rows):
        degrees[left] += 1
        degrees[right] += 1
        if right not in components[left]:
            for i in (merged := components[left] | components[right]):
                components[i] = merged
    component_doc_ids = [[rows[i][0] for i in component] for component in components]
    class_ids = [
        None if None in doc_ids else min(doc_ids) for doc_ids in component_doc_ids
    ]
    return canonical_rows(zip((doc_id for doc_id, _ in rows), class_ids, degrees))


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def near_duplicate_corpus():
    """Build exact duplicates, a large near-duplicate cluster, a similarity chain and unrelated texts sharing a passage."""
    chain_words = prose(400, 3).split()
    texts = [
        *[prose(80, 1)] * 40,
        *(apply_random_edits(prose(150, 2), seed % 4 + 1, seed) for seed in range(50)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 120, 6)),
        *(
            f"{prose(40, 4)} {prose(70, 100 + seed // 2)} end{seed}"
            for seed in range(60)
        ),
    ]
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "settings", [JoinSettings(), SMALL_JOIN_SETTINGS], ids=["default", "cramped"]
)
def test_classes_and_link_counts_match_brute_force(spark, spread_out, settings):
    rows = [
        *near_duplicate_corpus(),
        *edge_case_documents(),
        (950, "X"),
        (951, prose(30, 907).upper().lower().replace(" ", "\n")),
    ]
    classes = similarity_classes(
        with_clashing_columns(documents(spark, rows)), settings
    )
    assert canonical_rows(
        classes, "doc_id", "class_id", "n_links"
    ) == brute_force_classes(rows)


def test_finds_pairs_at_threshold_and_excludes_pairs_below(spark):
    rows = []
    for seed in range(400):
        words = [f"w{seed}x{i}" for i in range(54)]
        rows += [
            (3 * seed + i, " ".join(words[:size]))
            for i, size in enumerate((54, 44, 35))
        ]
    expected = {(3 * seed, 3 * seed + 1, 0.8) for seed in range(400)}
    actual = set(canonical_rows(find_similar_pairs(documents(spark, rows))))
    assert actual <= expected and len(actual) >= 0.995 * len(expected)


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(shingles, "jaccard_matrix", None)
    rows = [(doc_id, f"{prose(60, 1)} {doc_id % 2000}") for doc_id in range(3000)]
    class_counts = (
        similarity_classes(documents(spark, rows))
        .groupBy("class_id", "n_links")
        .count()
    )
    assert canonical_rows(class_counts) == [(0, 2999, 3000)]


def template_pages(count):
    """Generate pages with pairwise similarity 0.67, except that every tenth and the next differ only in the last word."""
    template = " ".join(f"t{i}" for i in range(84))
    bodies = (
        " ".join(f"p{page_no - (page_no % 10 == 1)}x{i}" for i in range(19))
        for page_no in range(count)
    )
    return [f"{template} {body} end{page_no}" for page_no, body in enumerate(bodies)]


def drifting_chain(count):
    """Generate sliding-window texts, each a near duplicate of the previous and the next."""
    return [
        " ".join(f"w{i}" for i in range(6 * text_no, 6 * text_no + 100))
        for text_no in range(count)
    ]


@pytest.mark.parametrize("corpus", [template_pages, drifting_chain])
def test_block_comparisons_per_text_are_bounded_by_candidate_count(
    spark, monkeypatch, corpus
):
    captured, original_tiles = [], chosen_path._tiles
    monkeypatch.setattr(
        chosen_path, "_tiles", lambda df: captured.append(df) or original_tiles(df)
    )
    rows = list(enumerate(corpus(800)))
    classes = similarity_classes(
        documents(spark, rows), JoinSettings(bucket_texts=64, block_texts=16)
    )
    assert canonical_rows(
        classes, "doc_id", "class_id", "n_links"
    ) == brute_force_classes(rows)
    n_blocks, n_tile_rows = (
        captured[0].selectExpr("max(far_blocks)", "sum(size(partners))").first()
    )
    assert n_blocks == 50 and n_tile_rows < 7 * len(rows)


def test_tiles_emit_each_pair_once(spark):
    rows = near_duplicate_corpus()[40:110]
    expected = (
        (rows[left][0], rows[right][0], similarity)
        for left, right, similarity in brute_force_links(rows)
    )
    assert canonical_rows(
        find_similar_pairs(documents(spark, rows), SMALL_JOIN_SETTINGS)
    ) == canonical_rows(expected)


def test_deduplication_keeps_one_document_per_class(spark):
    rows = [(5, prose(99, 1)), (2, apply_random_edits(prose(99, 1), 1, 1))]
    rows += [(7, "twice"), (7, "twice"), (8, None), (9, ""), (None, "alone")]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_docs = deduplicate_by_class(docs, similarity_classes(docs))
    assert canonical_rows(deduplicated_docs, "doc_id") == [(2,), (7,), (8,), (None,)]
    assert deduplicated_docs.columns == docs.columns


def test_higher_recall_increases_runs_and_lowers_agreement_threshold():
    low = JoinSettings(recall=0.8)
    high = JoinSettings(recall=0.99999)
    assert low.runs < high.runs and high.least_agreement < low.least_agreement < 0.8
    assert (
        JoinSettings(threshold=1).runs,
        JoinSettings(threshold=1).least_agreement,
    ) == (1, 1)


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(documents(spark, [])).count() == 0


def test_jaccard_classes_matches_brute_force(spark, corpus_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(corpus_dir, "documents")
    ]
    assert canonical_rows(jaccard_classes(spark, corpus_dir)) == brute_force_classes(
        rows
    )
