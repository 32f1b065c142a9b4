import math
import random
import re
from collections import Counter
from dataclasses import replace
from itertools import combinations, pairwise, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_documents,
    prose,
    canonical_rows,
    with_clashing_columns,
)
from tests.support import collect_dicts, read_input_rows
from ticketloom.llm.sentences import Sentences
from ticketloom.llm.string_kernel import Spellings, SubsequenceKernel
from ticketloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityTrainingConfig,
    drop_toxic,
    fit_on_training_split,
    fit_texts,
    fit_toxicity,
    score_toxicity,
    make_text_scorer,
    toxicity_scores,
)

# Mild insults to insert into synthetic test sentences.
INSULTS = ["idiot", "moron", "dimwit", "nincompoop"]


def labelled_sentences(count):
    rng = random.Random(0)
    for seed in range(count):
        words = prose(8, seed).split()
        is_toxic = seed % 3 == 0
        if is_toxic:
            words.insert(rng.randrange(8), rng.choice(INSULTS))
        yield " ".join(words), is_toxic


@pytest.fixture(scope="module")
def model():
    sentences, labels = zip(*labelled_sentences(450))
    return fit_texts(
        pa.array(sentences), np.array(labels), ToxicityTrainingConfig(landmarks=200)
    )


def scores(model, texts):
    return make_text_scorer(model)(pa.array(texts)).to_numpy()


def reference_vector(phrase, kernel):
    padded, weights, sum_squares = f" {phrase} ", Counter(), 0.0
    for start, length in product(range(len(padded)), kernel.lengths):
        for rest in combinations(
            range(start + 1, min(len(padded), start + length + kernel.max_gap)),
            length - 1,
        ):
            weight = kernel.decay ** (rest[-1] - start + 1 - length)
            weights["".join(padded[index] for index in (start, *rest))] += weight
            sum_squares += weight**2
    return Counter(
        {
            subsequence: weight / sum_squares**0.5
            for subsequence, weight in weights.items()
        }
    )


def reference_scorer(model):
    """Build a reference scorer for unobfuscated text that evaluates the kernel expansion for each phrase."""
    machine, expansion = model.machine, Counter()
    for (start, end), coefficient in zip(
        pairwise(machine.landmarks.offsets), machine.coefficients
    ):
        landmark = reference_vector(
            "".join(map(chr, machine.landmarks.letters[start:end])), machine.kernel
        )
        expansion.update(
            {
                subsequence: coefficient * weight
                for subsequence, weight in landmark.items()
            }
        )

    def compute_margin(words):
        vector = reference_vector(" ".join(words), machine.kernel)
        return machine.bias + sum(
            weight * expansion[subsequence] for subsequence, weight in vector.items()
        )

    def score(text):
        phrases = [(machine.bias, set())]
        for sentence_index, sentence in enumerate(
            re.split(r"(?<=[.!?])\s", text.lower())
        ):
            words = re.findall(r"\w{1,12}", re.sub(r"[^\w\s]", "", sentence))
            for first in range(len(words)):
                spans = (
                    range(first, min(first + size, len(words)))
                    for size in range(1, model.phrase_words + 1)
                )
                scored = (
                    (
                        compute_margin(words[span.start : span.stop]),
                        {(sentence_index, i) for i in span},
                    )
                    for span in spans
                )
                phrases.append(max(scored, key=itemgetter(0)))
        top_margin, top_positions = max(phrases, key=itemgetter(0))
        second_margin = max(
            margin for margin, positions in phrases if not top_positions & positions
        )
        return 1 / (
            1 + math.exp(-np.dot([top_margin, second_margin, 1], model.calibration))
        )

    return score


def test_kernel_sums_over_all_shared_subsequences():
    kernel = SubsequenceKernel(lengths=(2, 4), max_gap=3, decay=0.5)
    phrases = ["cat", "cart", "banana", "ban dana", "é", "ananas"]
    vectors = [reference_vector(phrase, kernel) for phrase in phrases]
    expected = [
        [sum(weight * b[key] for key, weight in a.items()) for b in vectors]
        for a in vectors
    ]
    assert kernel.matrix(Spellings.of(phrases), Spellings.of(phrases)) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_span_margins_match_kernel_expansion(model):
    machine = model.machine
    sentences = Sentences.of(
        pa.array([" ".join([*INSULTS, "idxiot", "bave", "a", "mo", "ron"])])
    )
    starts, ends = np.triu_indices(len(sentences.spaces), 1)
    phrases = Spellings.of(sentences.phrases(starts, ends - starts))
    expansion = (
        machine.kernel.matrix(phrases, machine.landmarks) @ machine.coefficients
        + machine.bias
    )
    margins = machine.span_margins()(
        sentences.letters, sentences.spaces[starts], sentences.spaces[ends]
    )
    assert margins == pytest.approx(expansion, abs=1e-4)


def test_flags_obfuscated_insults_but_not_clean_text(model):
    obfuscated = ["IDIOT", "i.d.i.o.t", "i d i o t", "m-o-r-o-n!!", "nin*com*poop"]
    obfuscated += [
        "idxiot",
        "mooron",
        "dimwwit",
        "nincoxmpoop",
        "mo ron",
        "m0r0n",
        "dim wit",
    ]
    assert (
        scores(model, [f"what an utter {word} you are" for word in obfuscated])
        >= TOXICITY_THRESHOLD
    ).all()
    clean_texts = [
        "Good morning, tomorrow we dim the lights with a remote.",
        prose(300, 5000),
        "a b c d e",
        "12 34 ...",
    ]
    assert (scores(model, clean_texts) < TOXICITY_THRESHOLD).all()


def test_detects_insults_at_end_of_long_text(model):
    clean_score, toxic_score = scores(
        model, [prose(40_000, 7), f"{prose(40_000, 7)} {' '.join(INSULTS)}"]
    )
    assert clean_score < TOXICITY_THRESHOLD <= toxic_score


def test_surrounding_clean_sentences_do_not_dilute_score(model):
    actual = scores(
        model,
        [f"{prose(size, 1)} You idiot. {prose(size, 2)}" for size in (0, 15, 16, 2000)],
    )
    assert actual.min() == actual[0] > 0.99


def test_appending_sentences_never_lowers_score(model):
    sentences = [sentence for sentence, _ in labelled_sentences(40)]
    recalibrated_model = replace(model, calibration=(0.5, 1.0, -3.0))
    assert (
        np.diff(
            scores(
                recalibrated_model, [" ".join(sentences[1:end]) for end in range(1, 40)]
            )
        )
        >= 0
    ).all()


def test_learns_toxic_bigram_of_benign_words():
    def make_sentence(seed):
        first, second = [("drop dead", ""), ("drop", "dead"), ("dead", "drop")][
            seed % 3
        ]
        return f"{prose(2, seed)[:-1]} {first} {prose(2, -seed - 1)[:-1]} {second} {prose(2, seed + 500)}"

    fitted = fit_texts(
        pa.array(map(make_sentence, range(300))),
        np.arange(300) % 3 == 0,
        ToxicityTrainingConfig(landmarks=200),
    )
    assert (
        scores(fitted, ["Oh, drop dead!", "just dropdead", "drop deaad now"])
        >= TOXICITY_THRESHOLD
    ).all()
    assert (
        scores(fitted, ["drop the dead leaves", "A dead drop", "One drop. Dead calm."])
        < TOXICITY_THRESHOLD
    ).all()


def test_text_with_conflicting_labels_counts_toward_both_classes(spark):
    docs = documents(spark, [(1, "the same words"), (2, "the same words")])
    fitted = fit_toxicity(
        docs,
        spark.createDataFrame([(1, 0), (1, 1), (2, 1)], "doc_id bigint, toxic int"),
    )
    [score] = {row["score"] for row in collect_dicts(score_toxicity(docs, fitted))}
    assert 0 < score < 0.7


def test_query_matches_reference_scorer(spark, corpus_dir):
    tables = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    score = reference_scorer(fit_on_training_split(*tables))
    actual = {
        row["doc_id"]: row["score"]
        for row in collect_dicts(toxicity_scores(spark, corpus_dir))
    }
    obfuscation_pattern = re.compile(r"[\d_@$]|(?:(?<!\S)\W*\w\W*\s){2}\W*\w(?!\w)")
    plain_docs = [
        row
        for row in read_input_rows(corpus_dir, "documents")
        if not obfuscation_pattern.search(row["text"])
    ]
    expected = {
        row["doc_id"]: score(row["text"])
        for row in plain_docs
        if len(row["text"]) < 600
    }
    assert len(expected) > 50 and min(expected.values()) < TOXICITY_THRESHOLD < max(
        expected.values()
    )
    assert {doc_id: actual[doc_id] for doc_id in expected} == pytest.approx(
        expected, rel=1e-3
    )


def test_edge_case_documents_are_scored_independently_and_retained(spark, model):
    rows = [*edge_case_documents(), (1, "you idiot")]
    docs = with_clashing_columns(documents(spark, rows))
    for row in collect_dicts(score_toxicity(docs, model)):
        assert row["score"] == pytest.approx(
            scores(model, [row["text"] or ""])[0], abs=1e-6
        )
    filtered_df = drop_toxic(docs, model)
    assert canonical_rows(filtered_df, "doc_id", "text", "score") == canonical_rows(
        (*row, "extra") for row in edge_case_documents()
    )
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.0), ([(1, 0), (2, None), (None, 1)], 0.0), ([(1, 1), (1, 1)], 1.0)],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, [(1, "one"), (2, "two"), (None, "three"), (4, None)])
    fitted = fit_toxicity(
        docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    assert canonical_rows(score_toxicity(docs, fitted), "score") == [(score,)] * 4


def test_held_out_labels_do_not_leak_into_training(spark):
    docs = documents(
        spark, enumerate(sentence for sentence, _ in labelled_sentences(90))
    ).selectExpr("*", "1 AS toxic")
    true_label = "int(doc_id % 3 = 0)"
    models = [
        fit_on_training_split(docs, docs.selectExpr("doc_id", f"{label} AS toxic"))
        for label in (
            true_label,
            f"IF(crc32(string(doc_id)) % 4 = 2, 1 - {true_label}, {true_label})",
        )
    ]
    assert models[0].machine.coefficients == pytest.approx(
        models[1].machine.coefficients
    )


def test_held_out_f1_score_meets_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(data_dir, "labels")
    }
    held_out = (
        row
        for row in collect_dicts(toxicity_scores(spark, data_dir).filter("held_out"))
        if row["doc_id"] in labels
    )
    confusion = Counter((labels[row["doc_id"]], row["predicted"]) for row in held_out)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.95
    )
