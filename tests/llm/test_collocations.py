import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_documents,
    prose,
    canonical_rows,
    with_clashing_columns,
)
from tests.support import frame, read_input_rows
from ticketloom.llm.collocations import (
    PhraseRules,
    find_collocations,
    phrase_collocations,
    score_phrases,
)
from ticketloom.llm.prefix_free import ParseSizes, build_chunk_dictionary, count_phrases


def phrase_counts(texts: list[str | None], max_words: int) -> Counter:
    segments = (
        segment
        for text in texts
        for segment in re.split(r"[.,;:!?\n-\r]", ascii_lower(text))
    )
    word_lists = (re.findall(r"[^ \t]+", segment) for segment in segments)
    sizes = range(1, max_words + 1)
    return Counter(
        tuple(words[i : i + n])
        for words in word_lists
        for n in sizes
        for i in range(len(words) - n + 1)
    )


def expected_collocations(
    rows: list[tuple[str | None, str | None]], rules: PhraseRules
) -> list[tuple]:
    texts_by_lang, result = defaultdict(list), []
    for lang, text in rows:
        texts_by_lang["und" if lang is None else lang].append(text)
    for lang in texts_by_lang:
        freq = phrase_counts(texts_by_lang[lang], rules.max_words)
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= rules.min_count
        }
        subphrases = (
            (p, p[i:j])
            for p in candidates
            for i in range(len(p))
            for j in range(i + 2, len(p) + 1)
        )
        fragments = {
            sub
            for p, sub in subphrases
            if sub != p and 100 * freq[p] >= rules.fragment_percent * freq[sub]
        }
        scored = []
        for p in candidates - fragments:
            score, k = min(
                (2_000_000 * freq[p] // (freq[p[:k]] + freq[p[k:]]), k)
                for k in range(1, len(p))
            )
            scored.append(
                (" ".join(p), freq[p], freq[p[:k]], freq[p[k:]], total_words, score)
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        result += [
            (lang, rank, *row) for rank, row in enumerate(scored[: rules.top], 1)
        ]
    return canonical_rows(result)


def make_english_df(spark, texts: list[str]):
    return frame(spark, "lang text", [("en", text) for text in texts])


@pytest.mark.parametrize(
    "sizes",
    [
        ParseSizes(),
        ParseSizes(spacing=1, filter_bytes=8),
        ParseSizes(3, combined_phrases=1, bucket_words=300),
    ],
)
def test_phrase_counts_are_exact_regardless_of_parse_sizes(spark, sizes):
    texts = [prose(300, seed % 5).replace(".", "", 25) for seed in range(8)] + [
        "go " * 200,
        "a b",
        "a\tb",
        "",
        "?!",
    ]
    counts, totals = count_phrases(make_english_df(spark, texts), 4, 2, sizes)
    expected = phrase_counts(texts, 4)
    assert canonical_rows(counts) == canonical_rows(
        ("en", " ".join(p), len(p), n) for p, n in expected.items() if n >= 2
    )
    assert canonical_rows(totals) == [
        ("en", sum(n for phrase, n in expected.items() if len(phrase) == 1))
    ]


def test_chunk_dictionary_deduplicates_passages_at_any_offset(spark):
    texts = [
        f"{prose(seed, seed)} {prose(2000, 0)} {prose(5, seed)}"
        for seed in range(1, 41)
    ]
    dictionary = build_chunk_dictionary(
        make_english_df(spark, texts), window=3, spacing=16
    )
    stored_words, parsed_words = dictionary.selectExpr(
        "sum(own_words)", "sum(own_words * frequency)"
    ).first()
    assert parsed_words == sum(len(text.split()) for text in texts)
    assert stored_words < parsed_words / 10


def test_drops_fragments_and_uses_lowest_scoring_split(spark):
    texts = ["New York City"] * 8 + ["new york, new car"] * 2 + ["old city. car"]
    assert canonical_rows(
        find_collocations(make_english_df(spark, texts), PhraseRules(min_count=2))
    ) == [
        ("en", 1, "new york city", 8, 12, 8, 35, 800_000),
        ("en", 2, "new car", 2, 12, 3, 35, 266_666),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    large_count = 2**62 + 1
    rows = [
        ("en", "a", 1, large_count),
        ("en", "b", 1, large_count + 1),
        ("en", "a b", 2, large_count),
    ]
    counts = frame(spark, "lang phrase size count", rows).withColumn(
        "size", col("size").cast("int")
    )
    assert canonical_rows(score_phrases(counts, 80)) == [
        ("en", "a b", large_count, large_count, large_count + 1, 999_999)
    ]


def test_handles_edge_case_rows_ties_and_null_languages(spark, spread_out):
    rows = [*edge_case_documents(), *[(1, "é z. ￿ z. 🦜 z. z z")] * 2]
    lang = expr("CASE doc_id % 3 WHEN 0 THEN 'und' WHEN 1 THEN '' END")
    docs = with_clashing_columns(documents(spark, rows)).withColumn("lang", lang)
    rules = PhraseRules(min_count=2, top=150)
    expected = expected_collocations(canonical_rows(docs.select("lang", "text")), rules)
    assert canonical_rows(find_collocations(docs, rules)) == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " . ")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert (
        find_collocations(documents(spark, rows).withColumn("lang", lit(None))).count()
        == 0
    )


def test_phrase_collocations_matches_brute_force(spark, corpus_dir):
    rows = [
        (row["lang"], row["text"]) for row in read_input_rows(corpus_dir, "documents")
    ]
    expected = expected_collocations(rows, PhraseRules())
    assert len(expected) > 100
    assert canonical_rows(phrase_collocations(spark, corpus_dir)) == expected
