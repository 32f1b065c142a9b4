"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), for scoring documents by perplexity.

Spark counts n-grams (``ngram_counts``) and writes them as sorted hash arrays (``hash_arrays``). Workers memory-map the
whole model if it fits in ``mapped_bytes``; otherwise each task maps only its assigned shard (``lookups``).
Each text is treated as a single sequence of words, with A-Z lowercased, followed by an end token.
"""

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from ticketloom.llm import ngram_counts
from ticketloom.llm.arrays import (
    TextFunction,
    hash_columns,
    map_texts,
    lengths_to_offsets,
    struct_array,
    text_slices,
)
from ticketloom.llm.frames import (
    in_fold,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from ticketloom.llm.lookups import (
    MAX_MAPPED_BYTES,
    StoredTable,
    Table,
    map_with_shard_lookups,
    make_table_loader,
)
from ticketloom.llm.ngram_counts import BEGIN, NGRAM_WIDTH, VOCABULARY_WIDTH
from ticketloom.llm.shared_files import require_empty_folder_uri
from ticketloom.llm.words import Words
from ticketloom.sources.filesystem import Folder
from ticketloom.sources.scratch import create_working_folder
from ticketloom.sources.tables import open_table

SHARD_ENTRIES = 1_000_000
# Maximum number of downstream tasks that one task sends its counts to.
FAN_OUT = 2048

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small or too atypical to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_METADATA_FILE = "model.json"
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a stored model.

    ``tables`` and ``shards`` list the vocabulary first, then each n-gram order. ``tallies`` holds the count-of-counts
    statistics for each order.
    """

    path: str
    texts: int
    tokens: int
    distinct_tokens: int
    tables: list[str]
    shards: list[int]
    tallies: list[list[int]]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        return cls(
            **json.loads(Folder(spark, path).read_bytes(_METADATA_FILE, 1 << 20))
            | {"path": path}
        )

    def discounts(self, order: int) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2 and 3+ at the given n-gram order."""
        n1, n2, n3, n4 = self.tallies[order - 1][:4]
        if min(n1, n2, n3, n4) > 0:
            base_discount = n1 / (n1 + 2 * n2)
            ratios = (n2 / n1, n3 / n2, n4 / n3)
            estimates = [
                count - (count + 1) * base_discount * ratio
                for count, ratio in enumerate(ratios, 1)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array(FALLBACK_DISCOUNTS)


def train_language_model(
    docs: DataFrame,
    path: str,
    order: int = 3,
    shard_entries: int = SHARD_ENTRIES,
    fan_out: int = FAN_OUT,
    mapped_bytes: int = MAX_MAPPED_BYTES,
) -> LanguageModel:
    """Train a model on ``docs`` and write it to ``path``, which must be an empty folder accessible to all executors.

    A null or empty text contributes only an end token, and long texts are not truncated. Rows are not deduplicated,
    and only ``text`` is read. With empty input, the model contains only the unknown token.
    """
    spark = docs.sparkSession
    texts = docs.select(sanitize_text().alias("text"))
    uri = require_empty_folder_uri(spark, path)
    version = uuid.uuid4().hex[:12]
    tables = [
        f"{name}-{version}"
        for name in (
            "vocabulary",
            *(f"{length}-grams" for length in range(1, order + 1)),
        )
    ]

    stats = ngram_counts.count_words(texts, f"{uri}/{tables[0]}", shard_entries)
    n_tokens = stats["words"] + stats["texts"]
    # Each lower order receives two records per n-gram of the next higher order.
    shards = [
        max(1, math.ceil(n_records / shard_entries))
        for n_records in [*[2 * n_tokens] * (order - 1), n_tokens]
    ]
    vocabulary = _vocabulary_table(f"{path}/{tables[0]}", stats["shards"])
    folder_uris = [f"{uri}/{table}" for table in tables[1:]]
    tallies = ngram_counts.count_ngrams(
        texts, vocabulary, folder_uris, shards, fan_out, mapped_bytes
    )

    distinct_tokens = stats["distinct_words"] + (stats["texts"] > 0)
    model = LanguageModel(
        path,
        stats["texts"],
        n_tokens,
        distinct_tokens,
        tables,
        [stats["shards"], *shards],
        tallies,
    )
    Folder(spark, path).create_file(_METADATA_FILE, json.dumps(asdict(model), indent=2))
    return model


def score_documents(
    docs: DataFrame, model: LanguageModel, mapped_bytes: int = MAX_MAPPED_BYTES
) -> DataFrame:
    """Add ``score`` (the log10 probability of the full text) and ``perplexity`` to each document.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the log10 probability under a
    unigram model with add-0.5 smoothing. A null or empty text is scored as a single end token. Rows are scored
    independently, regardless of length or id, so duplicates get the same scores and empty input produces no rows. Other
    columns pass through unless an output column has the same name.
    """
    schema = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"
    tables = _stored_tables(model)
    if load_tables := make_table_loader(docs.sparkSession, tables, mapped_bytes):
        return with_struct_fields(
            docs,
            map_texts(
                sanitize_text(),
                lambda: _make_scorer(model, *load_tables()),
                schema,
                _SLICE_BYTES,
            ),
        )

    scores_col = temp_column_name()
    rows = docs.select(struct("*").alias("row"), sanitize_text().alias("text"))

    def score_batch(
        batch: pa.RecordBatch, lookup_tables: list[Table]
    ) -> pa.RecordBatch:
        scorer = _make_scorer(model, *lookup_tables)
        texts = batch["text"]
        scores = pa.concat_arrays(
            [scorer(texts[row_slice]) for row_slice in text_slices(texts, _SLICE_BYTES)]
        )
        return batch.select(["row"]).append_column(scores_col, scores)

    output_schema = rows.select(
        "row", lit(None).cast(f"struct<{schema}>").alias(scores_col)
    ).schema
    if load_vocabulary := make_table_loader(
        docs.sparkSession, tables[:1], mapped_bytes
    ):
        scored = map_with_shard_lookups(
            rows, "text", tables[1:], score_batch, output_schema, load_vocabulary
        )
    else:
        scored = map_with_shard_lookups(
            rows, "text", tables, score_batch, output_schema
        )
    return with_struct_fields(scored.select("row.*", scores_col), col(scores_col)).drop(
        scores_col
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a trigram model on 80% of the documents, then score all documents."""
    docs = open_table(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(1, 5).alias("held_out")
    )
    model = train_language_model(
        docs.filter("NOT held_out"),
        model_dir or create_working_folder(spark, "language-model"),
    )
    return score_documents(docs, model).select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def _vocabulary_table(path: str, shards: int) -> StoredTable:
    return StoredTable(path, shards, VOCABULARY_WIDTH, 1, lambda words, _: words.hashes)


def _stored_tables(model: LanguageModel) -> list[StoredTable]:
    def hash_ngrams(
        words: Words, prev_tables: Sequence[Table], order: int
    ) -> np.ndarray:
        word_ids, _ = prev_tables[0].lookup_repeated(words.hashes)
        return _ngram_hashes(
            ngram_counts.pad_word_ids(word_ids, words.counts, len(model.tallies)), order
        )

    vocabulary_spec, *specs = (
        (f"{model.path}/{name}", shards)
        for name, shards in zip(model.tables, model.shards)
    )
    ngram_tables = (
        StoredTable(*spec, NGRAM_WIDTH, 2, partial(hash_ngrams, order=n))
        for n, spec in enumerate(specs, 1)
    )
    return [_vocabulary_table(*vocabulary_spec), *ngram_tables]


def _ngram_hashes(ids: np.ndarray, order: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each position in ``ids``."""
    return hash_columns([np.roll(ids, shift) for shift in reversed(range(order))])


def _make_scorer(
    model: LanguageModel, vocabulary: Table, *tables: Table
) -> TextFunction:
    def compute_probabilities(ids: np.ndarray) -> np.ndarray:
        """Return the probability of each token given the preceding tokens.

        An n-gram's row also holds the context statistics for the next position.
        """
        n1, n2, *n3_plus, total = model.tallies[0]
        context = np.array([[total], [n1], [n2], [sum(n3_plus)]])
        probability = np.full(len(ids), 1 / (model.distinct_tokens + 1))
        for order, table in enumerate(tables, 1):
            lookup = table.lookup_repeated if order == 1 else table.lookup
            rows = lookup(_ngram_hashes(ids, order))
            discounts = model.discounts(order)
            backoff_mass = sum(
                discount * n_successors
                for discount, n_successors in zip(discounts[1:], context[1:])
            )
            smoothed_count = (
                rows[0] - discounts[np.minimum(rows[0], 3)] + backoff_mass * probability
            )
            np.divide(smoothed_count, context[0], out=probability, where=context[0] > 0)
            context = np.roll(rows[1:], 1, axis=1)
        return probability

    def score(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        word_ids, word_counts = vocabulary.lookup_repeated(words.hashes)
        ids = ngram_counts.pad_word_ids(word_ids, words.counts, len(tables))
        counts = np.insert(word_counts, words.firsts[1:], model.texts)
        unigram_probs = (counts + 0.5) / (
            model.tokens + 0.5 * (model.distinct_tokens + 1)
        )
        n_tokens = words.counts + 1
        starts = lengths_to_offsets(n_tokens)[:-1]
        scores = np.add.reduceat(
            np.log10(compute_probabilities(ids)[ids != BEGIN]), starts
        )
        return struct_array(
            n_tokens=n_tokens,
            n_known=np.add.reduceat(counts > 0, starts, dtype=np.int64),
            base_score=np.add.reduceat(np.log10(unigram_probs), starts),
            score=scores,
            perplexity=10 ** (-scores / n_tokens),
        )

    return score
