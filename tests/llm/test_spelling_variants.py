import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations, product

import pytest

from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_documents,
    canonical_rows,
    with_clashing_columns,
)
from tests.support import frame, read_input_rows
from ticketloom.llm.spelling_variants import (
    VariantRules,
    group_variants,
    find_one_edit_pairs,
    spelling_variants,
    extract_word_occurrences,
)


def letter_runs(text: str | None) -> list[str]:
    return re.findall("[A-Za-zÀ-ÿ]+", ascii_lower(text))


def is_near(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def expected_groups(
    occurrences: Iterable[str], rules: VariantRules = VariantRules()
) -> list[tuple]:
    counts = {
        w: n
        for w, n in Counter(occurrences).items()
        if len(w) >= rules.min_length and n >= rules.min_count
    }
    neighbours = defaultdict(set)
    wildcard_index = defaultdict(list)
    for word in counts:
        for i in range(len(word)):
            bucket = wildcard_index[word[:i], word[i + 1 :]]
            for other in {word[:i] + word[i + 1 :]} & counts.keys() | {*bucket}:
                neighbours[word].add(other)
                neighbours[other].add(word)
            bucket.append(word)
    best_match = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
    }
    parents = {
        word: other
        for word, other in best_match.items()
        if counts[other] >= rules.min_ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return canonical_rows(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


def test_finds_each_one_edit_pair_exactly_once(spark, spread_out):
    all_words = [
        "".join(letters)
        for size in range(1, 8)
        for letters in product("aé🦜", repeat=size)
    ]
    words = all_words[:120] + random.Random(1).sample(all_words[120:], 700)
    pairs_df = find_one_edit_pairs(frame(spark, "word", zip(words)))
    expected = [
        tuple(sorted(pair)) for pair in combinations(words, 2) if is_near(*pair)
    ]
    assert sorted(tuple(sorted(pair)) for pair in canonical_rows(pairs_df)) == sorted(
        expected
    )


def test_resolves_variants_to_root_and_breaks_ties_alphabetically(spark):
    counts = {
        "separate": 2000,
        "seperate": 200,
        "seperat": 20,
        "saperat": 2,
        "seperata": 21,
        "once-only": 1,
    }
    counts |= {"mountain": 30, "fountain": 30, "lountain": 3, "pountain": 4}
    words_df = frame(
        spark,
        "word",
        [(word,) for word, n in counts.items() for _ in range(n)] + [(None,)],
    )
    assert canonical_rows(group_variants(words_df)) == [
        ("fountain", None, "fountain", 30, 3, None),
        ("lountain", "fountain", "fountain", 3, 3, 30),
        ("mountain", None, "mountain", 30, 3, None),
        ("pountain", None, "pountain", 4, 3, None),
        ("saperat", "seperat", "separate", 2, 1, 20),
        ("separate", None, "separate", 2000, 1, None),
        ("seperat", "seperate", "separate", 20, 3, 200),
        ("seperata", None, "seperata", 21, 2, None),
        ("seperate", "separate", "separate", 200, 3, 2000),
    ]


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_word = "ab" * 1000
    rows = [
        *edge_case_documents(),
        (1, f"{long_word} " * 20),
        (2, f"{long_word[1:]} {long_word}X " * 2),
    ]
    rows.append((3, "ÉCOLIERS " * 2))
    actual = canonical_rows(
        group_variants(
            extract_word_occurrences(with_clashing_columns(documents(spark, rows)))
        )
    )
    assert actual == expected_groups(
        word for _, text in rows for word in letter_runs(text)
    )
    assert {(long_word[1:], long_word), ("Écoliers", None)} <= {
        row[:2] for row in actual
    }


def test_empty_input_returns_no_rows(spark):
    assert group_variants(extract_word_occurrences(documents(spark, []))).count() == 0


def test_min_ratio_must_exceed_one():
    with pytest.raises(ValueError):
        VariantRules(min_ratio=1)


def test_query_matches_reference(spark, corpus_dir):
    expected = expected_groups(
        word
        for row in read_input_rows(corpus_dir, "documents")
        for word in letter_runs(row["text"])
    )
    assert any(parent for _, parent, *_ in expected)
    assert canonical_rows(spelling_variants(spark, corpus_dir)) == expected
