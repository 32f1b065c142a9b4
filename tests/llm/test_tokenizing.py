"""Tests that compare token encoding and token counts with the SentencePiece library."""

import hashlib
import struct
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    documents,
    edge_case_documents,
    prose,
    canonical_rows,
    with_clashing_columns,
)
from tests.support import read_input_rows, physical_plan
from ticketloom.llm import transducer
from ticketloom.llm.pieces import (
    TableSizes,
    decode_ids,
    encode_documents,
    piece_round_trip,
)
from ticketloom.llm.token_counts import count_texts, count_tokens, token_counts

INDENTS = [" " * width + "x" for width in range(40)]
SPACINGS = [
    " ",
    "  ",
    "a ",
    " a",
    "a  ",
    "▁",
    "a▁",
    "\n",
    " \n",
    "a \r\n b",
    "; \r",
    *INDENTS,
]
ROWS = [
    *enumerate(SPACINGS),
    *((100 + seed, prose(60, seed)) for seed in range(20)),
    *edge_case_documents(),
]

SMALL_BLOCKS = TableSizes(block_bytes=700, bucket_chunks=400)

FRAGMENTS = [
    " ",
    "    ",
    "▁",
    "\n",
    "\r",
    "a",
    "aa",
    "ab",
    "in",
    "ter",
    "nation",
    "al",
    "--",
    "=",
    "é",
    "中",
    "🦜",
    "\0",
]
TEXTS = st.text(max_size=40) | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map(
    "".join
)


@pytest.fixture(scope="module")
def counter(piece_model):
    return transducer.CountingTransducer(piece_model.scores())


@pytest.fixture(scope="module")
def library(piece_model):
    return piece_model.processor()


@pytest.mark.parametrize(
    "sizes", [TableSizes(), SMALL_BLOCKS, replace(SMALL_BLOCKS, table_buckets=3)]
)
def test_encode_and_decode_match_sentencepiece_on_edge_cases(
    spark, piece_model, library, spread_out, sizes
):
    encoded_df = encode_documents(
        with_clashing_columns(documents(spark, ROWS)), piece_model, sizes
    )
    expected = [
        (doc_id, library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in ROWS
    ]
    decoded_df = encoded_df.withColumn("text", decode_ids(col("ids"), piece_model))
    assert canonical_rows(decoded_df) == canonical_rows(
        (doc_id, ids, library.decode(ids)) for doc_id, ids in expected
    )


def test_handles_null_and_empty_inputs(spark, piece_model):
    encoded_df = encode_documents(documents(spark, [(1, ""), (2, None)]), piece_model)
    assert canonical_rows(encoded_df) == [(1, [1, 2]), (2, [1, 2])]
    assert encode_documents(documents(spark, []), piece_model).count() == 0
    assert canonical_rows(count_tokens(documents(spark, [(1, None)]), piece_model)) == [
        (1, None, 0)
    ]
    assert count_tokens(documents(spark, []), piece_model).count() == 0
    assert canonical_rows(
        spark.range(1).select(decode_ids(lit(None).cast("array<int>"), piece_model))
    ) == [("",)]


def test_round_trip_query_digests_match_sentencepiece(spark, corpus_dir, library):
    def expected_row(row):
        ids = library.encode(row["text"], add_bos=True, add_eos=True)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode())
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    rows = read_input_rows(corpus_dir, "documents")
    assert canonical_rows(piece_round_trip(spark, corpus_dir)) == canonical_rows(
        map(expected_row, rows)
    )


@settings(deadline=None, max_examples=150, database=None)
@given(
    texts=st.lists(TEXTS, min_size=1, max_size=6),
    chunk_chars=st.sampled_from([1, 2, 3, 7, 192]),
)
def test_token_counts_are_independent_of_chunk_boundaries(
    counter, library, texts, chunk_chars
):
    assert count_texts(pa.array(texts), counter, chunk_chars).to_pylist() == list(
        map(len, library.encode(texts))
    )


def test_token_counts_are_correct_across_transducer_resets(
    piece_model, counter, library, monkeypatch
):
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 100)
    pieces = [piece.strip(" ") for piece in list(piece_model.scores())[::9]]
    texts = ["".join(pieces[start::400]) for start in range(400)]
    assert count_texts(pa.array(texts), counter, 16).to_pylist() == list(
        map(len, library.encode(texts))
    )


def test_counts_tokens_in_edge_case_documents_without_shuffle(
    spark, piece_model, library
):
    counts_df = count_tokens(with_clashing_columns(documents(spark, ROWS)), piece_model)
    expected = (
        (doc_id, len(library.encode(text or "")), "extra") for doc_id, text in ROWS
    )
    assert canonical_rows(counts_df, "doc_id", "n_tokens", "a.b") == canonical_rows(
        expected
    )
    assert "Exchange" not in physical_plan(counts_df)


def test_token_count_query_flags_long_documents(spark, corpus_dir, library):
    rows = read_input_rows(corpus_dir, "documents")
    counts = [
        (row["doc_id"], row["text"], len(library.encode(row["text"]))) for row in rows
    ]
    expected = canonical_rows(
        (doc_id, len(text.encode()), n_tokens, n_tokens > 4096)
        for doc_id, text, n_tokens in counts
    )
    assert canonical_rows(token_counts(spark, corpus_dir)) == expected
    assert {row[-1] for row in expected} == {True, False}
