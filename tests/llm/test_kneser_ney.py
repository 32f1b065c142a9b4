import math
import random
import statistics
import time
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_documents,
    split_words,
    with_clashing_columns,
)
from tests.support import collect_dicts, read_input_rows, physical_plan
from ticketloom.llm import hash_arrays, lookups, ngram_counts
from ticketloom.llm.arrays import mix64, sort_with_indices
from ticketloom.llm.hash_arrays import MappedTable, shard_of, write_shard
from ticketloom.llm.kneser_ney import (
    LanguageModel,
    language_model_scores,
    score_documents,
    train_language_model,
)
from ticketloom.llm.ngram_counts import Route

BEGIN, END = " begin", " end"


def tokenize(text):
    return [*split_words(ascii_lower(text)), END]


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order, self.raw = order, Counter()
        for tokens in ([BEGIN, *tokenize(text)] for text in texts):
            for size in range(1, order + 1):
                self.raw.update(zip(*(tokens[start:] for start in range(size))))
        del self.raw[(BEGIN,)]
        continuation_counts = Counter(ngram[1:] for ngram in self.raw)
        counts = {
            ngram: (
                count
                if len(ngram) == order or ngram[0] == BEGIN
                else continuation_counts[ngram]
            )
            for ngram, count in self.raw.items()
        }
        frequencies = Counter((len(ngram), count) for ngram, count in counts.items())
        discounts = {
            size: self._discounts([frequencies[size, n] for n in range(5)])
            for size in range(1, order + 1)
        }
        self.kept = Counter()
        self.totals = Counter()
        self.freed = defaultdict(float)
        for ngram, count in counts.items():
            discount = discounts[len(ngram)][min(count, 3) - 1]
            self.kept[ngram] = count - discount
            self.totals[ngram[:-1]] += count
            self.freed[ngram[:-1]] += discount
        self.vocabulary = [ngram[0] for ngram in self.raw if len(ngram) == 1]

    @staticmethod
    def _discounts(n):
        values = (
            [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if all(n[1:])
            else [0]
        )
        return values if min(values) > 0 else [0.5, 1, 1.5]

    def probability(self, context, word):
        backoff_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.vocabulary) + 1)
        )
        total = self.totals[context]
        return (
            (self.kept[*context, word] + self.freed[context] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def score(self, text):
        tokens = [BEGIN, *tokenize(text)]
        contexts = (
            tuple(tokens[max(0, i - self.order + 1) : i]) for i in range(1, len(tokens))
        )
        return sum(
            math.log10(self.probability(context, word))
            for context, word in zip(contexts, tokens[1:])
        )


def zipf_texts(count, seed):
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(0, 40)))
        for _ in range(count)
    ]


def test_reference_probabilities_sum_to_one():
    model = ReferenceKneserNey(zipf_texts(200, 1), 3)
    for context in [(BEGIN,), (BEGIN, "w1"), ("w1", "w2"), ("unseen", "w1")]:
        assert sum(
            model.probability(context, word) for word in [*model.vocabulary, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_sharded_model_scores_match_reference(spark, tmp_path, order):
    train_texts = zipf_texts(200, 1)
    train_language_model(
        documents(spark, enumerate(train_texts)),
        str(tmp_path),
        order,
        shard_entries=150,
    )
    reference = ReferenceKneserNey(train_texts, order)
    docs_df = documents(spark, enumerate(train_texts[:20] + zipf_texts(30, 2)))
    scored_df = score_documents(docs_df, LanguageModel.load(spark, str(tmp_path)))
    for row in collect_dicts(scored_df):
        assert row["score"] == pytest.approx(reference.score(row["text"]), rel=1e-9)
        assert row["perplexity"] == pytest.approx(
            10 ** (-row["score"] / row["n_tokens"])
        )
    assert "Exchange" not in physical_plan(scored_df)


def test_multi_stage_count_aggregation_matches_reference(spark, tmp_path):
    train_texts = [*zipf_texts(200, 1), *["one very common text"] * 100]
    docs_df = documents(spark, enumerate(train_texts))
    model = train_language_model(
        docs_df.repartition(7), str(tmp_path), shard_entries=400, fan_out=4
    )
    assert [Route.to(shards, 4).relays for shards in model.shards[1:]] == [2, 2, 1]
    reference = ReferenceKneserNey(train_texts, 3)
    for row in collect_dicts(score_documents(docs_df, model)):
        assert row["score"] == pytest.approx(reference.score(row["text"]), rel=1e-9)


def test_routing_bounds_fan_out_and_fan_in_with_millions_of_shards():
    route = Route.to(30_000_000, 2048)
    hashes = mix64(np.arange(100_000))
    senders = np.arange(1_000_000)
    for hop in (
        replace(route, relays=remaining) for remaining in range(route.relays, -1, -1)
    ):
        destinations = hop.next_stops(hashes, sender=7)
        assert len(np.unique(destinations)) <= 2048
        hashes = hashes[destinations == destinations[0]]
        senders, fan_in = np.unique(
            hop.next_stops(hashes[:1], senders), return_counts=True
        )
        assert fan_in.max() <= 2048
    assert senders.tolist() == shard_of(hashes[:1], route.shards).tolist()


@pytest.mark.parametrize(
    "training",
    [edge_case_documents(), [(1, None)], []],
    ids=["odd", "no words", "no rows"],
)
def test_trains_and_scores_edge_case_documents(spark, tmp_path, training):
    model = train_language_model(
        with_clashing_columns(documents(spark, training)), str(tmp_path)
    )
    reference = ReferenceKneserNey([text for _, text in training], 3)
    scored = collect_dicts(
        score_documents(
            with_clashing_columns(documents(spark, edge_case_documents())), model
        )
    )
    assert len(scored) == len(edge_case_documents())
    for row in scored:
        assert row["score"] == pytest.approx(reference.score(row["text"]), rel=1e-9)
        assert (row["n_tokens"], row["a.b"]) == (len(tokenize(row["text"])), "extra")
    assert score_documents(documents(spark, []), model).count() == 0


def test_remote_model_is_fetched_through_spark(spark, tmp_path):
    docs_df = documents(spark, enumerate(zipf_texts(20, 3)))
    model = train_language_model(docs_df, str(tmp_path / "model"), order=2)
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./all", tmp_path.as_uri()
    )
    remote_model = LanguageModel.load(spark, "viewfs://models/all/model")
    assert collect_dicts(score_documents(docs_df, remote_model)) == collect_dicts(
        score_documents(docs_df, model)
    )


def test_model_over_mmap_limit_uses_per_shard_lookups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lookups, "mappable_folder", None)
    train_texts = [*zipf_texts(200, 1), None]
    model = train_language_model(
        documents(spark, enumerate(train_texts)),
        str(tmp_path),
        3,
        1000,
        mapped_bytes=100,
    )
    rows = [*enumerate(train_texts[:20] + zipf_texts(30, 2)), *edge_case_documents()]
    scored = collect_dicts(
        score_documents(
            with_clashing_columns(documents(spark, rows)), model, mapped_bytes=100
        )
    )
    assert Counter(
        (row["doc_id"], row["text"], row["a.b"]) for row in scored
    ) == Counter((*r, "extra") for r in rows)
    reference = ReferenceKneserNey(train_texts, 3)
    for row in scored:
        assert row["score"] == pytest.approx(reference.score(row["text"]), rel=1e-9)
    for input_rows in ([], [(1, None)]):
        assert score_documents(
            documents(spark, input_rows), model, mapped_bytes=100
        ).count() == len(input_rows)


@pytest.mark.parametrize("maps_vocabulary", [False, True])
def test_batching_preserves_scores_and_cleans_up_shuffle_files(
    spark, tmp_path, monkeypatch, maps_vocabulary
):
    for module in (lookups, ngram_counts):
        monkeypatch.setattr(module, "count_waves", lambda *_: 3, raising=False)
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    train_texts = [*zipf_texts(200, 1), *["one very common text"] * 300]
    docs_df = documents(spark, enumerate(train_texts))
    model = train_language_model(docs_df, str(tmp_path), shard_entries=1500, fan_out=4)
    vocabulary_bytes = sum(
        path.stat().st_size for path in (tmp_path / model.tables[0]).iterdir()
    )
    scored = collect_dicts(
        score_documents(docs_df, model, mapped_bytes=vocabulary_bytes * maps_vocabulary)
    )
    reference = ReferenceKneserNey(train_texts, 3)
    assert sorted(row["doc_id"] for row in scored) == list(range(len(train_texts)))
    for row in scored:
        assert row["score"] == pytest.approx(reference.score(row["text"]), rel=1e-9)
    # Spark deletes shuffle files asynchronously. Only those for the vocabulary and block IDs should remain.
    time.sleep(1)
    assert sum(
        path.stat().st_size for path in list_shuffle_files() - files_before
    ) < sum(map(len, train_texts))


def test_oov_word_with_colliding_hash_prefix_stays_unknown(spark, tmp_path):
    model = train_language_model(documents(spark, [(1, "w206509")]), str(tmp_path))
    scored = collect_dicts(
        score_documents(documents(spark, [(1, "w206509"), (2, "w392183")]), model)
    )
    assert {row["doc_id"]: row["n_known"] for row in scored} == {1: 2, 2: 1}


def test_query_trains_only_on_training_split(spark, corpus_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(corpus_dir, "documents")
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokenize(texts[doc_id])
    )
    total = counts.total()
    rows = collect_dicts(language_model_scores(spark, corpus_dir))
    assert len(rows) == len(texts)
    for row in rows:
        freqs = [counts[token] for token in tokenize(texts[row["doc_id"]])]
        base_score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in freqs
        )
        expected = (
            row["doc_id"] in held_out,
            len(freqs),
            sum(map(bool, freqs)),
            total,
            pytest.approx(base_score),
        )
        assert (
            row["held_out"],
            row["n_tokens"],
            row["n_known"],
            row["train_tokens"],
            row["base_score"],
        ) == expected
    perplexities = (
        [row["perplexity"] for row in rows if row["held_out"] == split]
        for split in (False, True)
    )
    train_perplexity, held_out_perplexity = map(statistics.median, perplexities)
    assert 10 * train_perplexity < held_out_perplexity < len(counts)


@pytest.mark.parametrize("count", [0, 1, 1024, 5000])
def test_sorts_hashes_differing_only_in_low_bits(count):
    for hashes in (
        mix64(np.arange(count)),
        mix64(np.arange(count) % 7) ^ mix64(np.arange(count)) % 50,
    ):
        sorted_hashes, indices = sort_with_indices(hashes)
        assert sorted_hashes.tolist() == sorted(hashes.tolist())
        assert indices.tolist() == np.argsort(hashes, kind="stable").tolist()


def test_lookup_returns_stored_values_and_zero_for_missing_keys(tmp_path):
    hashes = np.sort(
        np.append(mix64(np.arange(50_000)), np.array([0, 2**64 - 1], np.uint64))
    )
    values = [np.arange(len(hashes)) << 20, np.arange(len(hashes)) % 3 + 1]
    write_shard(tmp_path.as_uri(), 0, hashes, values)
    table = MappedTable(str(tmp_path), shards=1, width=2)
    assert (table.lookup(hashes) == values).all()
    assert not table.lookup(mix64(np.arange(50_000, 100_000))).any()


@pytest.mark.parametrize("shards", [1, 5, 64])
def test_lookup_distinguishes_hashes_differing_by_one_bit(tmp_path, shards):
    hashes = (
        mix64(np.arange(40))[:, None] ^ np.uint64(1) << np.arange(64, dtype=np.uint64)
    ).ravel()
    values = np.where(
        mix64(np.arange(len(hashes))) % 2, np.arange(1, len(hashes) + 1), 0
    )
    for shard in range(shards):
        indices = np.flatnonzero((shard_of(hashes, shards) == shard) & (values > 0))
        indices = indices[np.argsort(hashes[indices])]
        write_shard(
            tmp_path.as_uri(), shard, hashes[indices], [values[indices]], shards
        )
    assert MappedTable(str(tmp_path), shards, width=1).lookup(hashes).tolist() == [
        values.tolist()
    ]


@pytest.mark.skipif(
    not Path("/proc/self/maps").exists(), reason="only Linux lists a process's mappings"
)
def test_table_limits_number_of_memory_mapped_shards(tmp_path, monkeypatch):
    monkeypatch.setattr(hash_arrays, "MAPPED_SHARDS", 3)
    hashes = np.sort(mix64(np.arange(500)))
    for shard in range(20):
        indices = np.flatnonzero(shard_of(hashes, 20) == shard)
        write_shard(tmp_path.as_uri(), shard, hashes[indices], [indices])
    table = MappedTable(str(tmp_path), shards=20, width=1)
    assert table.lookup(hashes).tolist() == [list(range(500))]
    assert Path("/proc/self/maps").read_text().count(str(tmp_path)) == 3
