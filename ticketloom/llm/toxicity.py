"""Toxicity scoring with a subsequence-kernel support vector machine (SVM) trained on labelled sentences.

A sentence is scored by its most toxic phrase (a short word n-gram). Training uses multiple-instance learning: it
alternates between finding each labelled sentence's most toxic phrase and fitting to those phrases (Andrews,
Tsochantaridis and Hofmann, 2002). There is no built-in word list. Marks between letters are dropped, and the kernel
treats inserted letters and spaces as gaps.

A labelled text may contain one or more sentences. All sentences in a clean text are negative examples. In a toxic
text, the highest-scoring sentence is a positive example, as is any other that the model already classifies as toxic.

A text's score increases with its top two phrase margins, regardless of length, so adding sentences never lowers it.
The weights of the two margins are learnt from out-of-fold predictions on the training texts.
"""

import ctypes
import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from ticketloom.llm.arrays import (
    TextFunction,
    bounded_slices,
    hash_columns,
    list_array,
    map_texts,
    mix64,
    run_starts,
)
from ticketloom.llm.frames import (
    in_fold,
    sample_training_rows,
    temp_column_name,
    sanitize_text,
)
from ticketloom.llm.optimize import minimize
from ticketloom.llm.sentences import Sentences
from ticketloom.llm.string_kernel import (
    KernelMachine,
    SpanMargins,
    Spellings,
    SubsequenceKernel,
)
from ticketloom.operators.relational import with_column_evaluated_once
from ticketloom.sources.scratch import materialize
from ticketloom.sources.tables import open_table

log = logging.getLogger(__name__)

TOXICITY_THRESHOLD = 0.3

_LETTERS_PER_BATCH = 1 << 15
# A phrase's support (its sample weight) is the number of distinct words that precede it. These fixed values apply to
# obfuscated variants and to phrases selected only for ranking highest in a single text, which may be mislabelled.
_DISGUISE_SUPPORT, _DOUBTFUL_SUPPORT = 1, 0.001
# Cross-validation folds for calibration. Each fold is scored by an SVM fitted on the other folds.
_CALIBRATION_FOLDS = 5
# The calibration prior uses only the top phrase margin: 50% at a margin of 0, and 99.7% at a margin of 1.
_PRIOR_CALIBRATION = (6.0, 0.0, 0.0)
_PRIOR_SPREAD = 3
# Calibration assumes this fraction of incorrect labels, which would otherwise flatten the curve.
_LABEL_NOISE_RATE = 0.005
_SUBSTRING_KERNEL = SubsequenceKernel(lengths=(5, 6, 7, 8), max_gap=0)
_COUNTER_BITS = 22
# Toxic-to-clean frequency ratios above which a substring indicates toxicity: on its own, and when the SVM agrees.
_TELLING_EXCESS, _LEAST_EXCESS = 12, 3
_FITTED_MODEL_SCHEMA = (
    "landmark array<bigint>, weight double, calibration array<double>"
)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. Fitting runs in one task, on at most ``max_texts`` texts and ``max_bytes`` bytes per label."""

    max_texts: int = 3000
    max_bytes: int = 6 << 20
    kernel: SubsequenceKernel = SubsequenceKernel()
    phrase_words: int = 3
    landmarks: int = 1024
    cost: float = 3.0
    # Each fit uses the most common toxic phrases and adds the highest-scoring clean ones (hard negative mining).
    fits: int = 4
    toxic_phrases: int = 2000
    clean_phrases_per_fit: int = 1500
    # Number of top toxic phrases to augment with obfuscated variants: spaces removed, or a letter or space inserted.
    disguised_phrases: int = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM, or a constant fallback score if none could be fitted.

    ``calibration`` holds the log-odds coefficients: the weights of a text's top two margins, then the intercept.
    """

    machine: KernelMachine | None
    constant_score: float = 0.0
    phrase_words: int = ToxicityTrainingConfig.phrase_words
    calibration: Sequence[float] = _PRIOR_CALIBRATION


@dataclass(frozen=True)
class _MostToxicPhrases:
    """The most toxic phrase of each sentence: its ``margin``, ``first`` word index, ``size`` and ``text`` index.

    ``evidence`` has one row per text: the margins of its top two non-overlapping phrases, and a constant 1.
    """

    margin: np.ndarray
    first: np.ndarray
    size: np.ndarray
    text: np.ndarray
    evidence: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model on a sample of the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Rows with a null id, label or text are dropped, and texts are deduplicated within each label.
    Other columns are ignored.
    """
    ids_by_label = [
        labels.selectExpr("doc_id", "int(toxic) AS toxic")
        .where(col("toxic") == label)
        .dropna()
        .distinct()
        for label in (0, 1)
    ]
    clean, toxic = (
        ids.orderBy(xxhash64("doc_id")).limit(training.max_texts)
        for ids in ids_by_label
    )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(clean.union(toxic)), "doc_id")
        .where("text != ''")
    )
    texts = materialize(texts.select(sanitize_text().alias("text"), "toxic"))
    clean, toxic = (
        sample_training_rows(
            texts.where(col("toxic") == label),
            "text",
            training.max_texts,
            training.max_bytes,
        )
        for label in (0, 1)
    )
    fit = partial(_fit_in_task, training=training)
    fitted = (
        clean.union(toxic)
        .repartition(1)
        .mapInArrow(fit, _FITTED_MODEL_SCHEMA)
        .toArrow()
    )
    landmarks = fitted["landmark"].combine_chunks()
    weights = fitted["weight"].to_numpy()
    if not len(landmarks.drop_null()):
        log.warning("toxicity cannot be learnt without both toxic and clean texts")
        return ToxicityModel(None, weights.sum())
    spellings = Spellings(landmarks.values.to_numpy(), landmarks.offsets.to_numpy())
    svm = KernelMachine(training.kernel, spellings, weights)
    return ToxicityModel(
        svm,
        phrase_words=training.phrase_words,
        calibration=fitted["calibration"][0].as_py(),
    )


def fit_texts(
    texts: pa.Array,
    is_toxic: np.ndarray,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit on labelled sentences or longer texts. If either class has no words, predict the toxic base rate."""
    sentences = Sentences.of(texts)
    if len(np.unique(is_toxic[sentences.text])) < 2:
        return ToxicityModel(None, is_toxic.sum() / max(1, len(is_toxic)))

    initial = _find_most_toxic_phrases(
        sentences, _initial_span_margins(sentences, is_toxic), training.phrase_words
    )
    history = [initial]
    folds = mix64(np.arange(len(texts))) % _CALIBRATION_FOLDS

    def fit(held_out_fold: int | None = None) -> KernelMachine:
        is_train = (folds != held_out_fold)[initial.text]
        clean = Counter()
        for current in history:
            hard_negatives = _count_phrase_support(
                sentences, current, is_train & ~is_toxic[initial.text]
            )
            unseen = [item for item in hard_negatives.items() if item[0] not in clean]
            clean.update(dict(unseen[: training.clean_phrases_per_fit]))
        toxic = _select_toxic_phrases(
            sentences, initial, current, is_train & is_toxic[initial.text]
        )
        return _fit_phrases(toxic, clean, hard_negatives, training)

    while len(history) < training.fits:
        history.append(
            _find_most_toxic_phrases(
                sentences, fit().span_margins(), training.phrase_words
            )
        )
    features = np.empty_like(initial.evidence)
    for fold in np.unique(folds):
        held_out = Sentences.of(texts.filter(folds == fold))
        features[folds == fold] = _find_most_toxic_phrases(
            held_out, fit(fold).span_margins(), training.phrase_words
        ).evidence
    return ToxicityModel(
        fit(),
        phrase_words=training.phrase_words,
        calibration=_fit_calibration(features, is_toxic),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add ``column`` with the probability, from 0 to 1, that each ``text`` is toxic.

    Null and empty texts score the same as clearly clean text. Each row is scored independently on its full text, so
    duplicate rows get the same score and empty input gives empty output. Other columns pass through, except that an
    existing column of the same name is replaced.
    """
    return with_column_evaluated_once(
        docs,
        column,
        map_texts(sanitize_text(), lambda: make_text_scorer(model), "double"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, with all columns unchanged regardless of their names.

    Null and empty texts are kept, and long texts are not truncated. Duplicate rows are kept or dropped together, and
    empty input gives empty output.
    """
    score_column = temp_column_name()
    return (
        score_toxicity(docs, model, score_column)
        .where(col(score_column) < threshold)
        .drop(score_column)
    )


def make_text_scorer(model: ToxicityModel) -> TextFunction:
    """Return a function that scores a batch of texts."""
    if model.machine is None:
        return lambda texts: pa.array(np.full(len(texts), model.constant_score))
    span_margins = model.machine.span_margins()

    def score(texts: pa.Array) -> pa.Array:
        features = _find_most_toxic_phrases(
            Sentences.of(texts), span_margins, model.phrase_words
        ).evidence
        return pa.array(1 / (1 + np.exp(-features @ model.calibration)))

    return score


def fit_on_training_split(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on three quarters of the labels, holding out the rest for evaluation."""
    return fit_toxicity(docs, labels.where(~in_fold(2, 4)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the held-out split."""
    docs = open_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(
        docs, fit_on_training_split(docs, open_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", predicted.alias("predicted")
    )


def _fit_in_task(
    batches: Iterator[pa.RecordBatch], training: ToxicityTrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Fit the model and yield each landmark's letters and coefficient, or a null landmark with the fallback score."""
    if not (all_batches := list(batches)):
        return
    sample = pa.Table.from_batches(all_batches).sort_by(
        [("toxic", "ascending"), ("text", "ascending")]
    )
    model = fit_texts(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1, training
    )
    _release_memory()
    landmarks = pa.nulls(1, pa.list_(pa.int64()))
    weights = [model.constant_score]
    if svm := model.machine:
        landmarks = list_array(
            svm.landmarks.letters.astype(np.int64), np.diff(svm.landmarks.offsets)
        )
        weights = svm.coefficients
    yield pa.record_batch(
        {
            "landmark": landmarks,
            "weight": weights,
            "calibration": [model.calibration] * len(weights),
        }
    )


def _release_memory() -> None:
    """Return freed memory to the OS. Later stages reuse the worker, whose allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def _fit_phrases(
    toxic: Counter,
    clean: Counter,
    hard_negatives: Counter,
    training: ToxicityTrainingConfig,
) -> KernelMachine:
    """Fit the SVM on weighted phrases, using the most common toxic phrases and ``hard_negatives`` as landmarks."""
    discriminative = [
        phrase
        for phrase, support in toxic.most_common(training.disguised_phrases)
        if support > 2 + 20 * clean[phrase]
    ]
    without_spaces = {
        phrase.replace(" ", ""): _DISGUISE_SUPPORT for phrase in discriminative
    }
    positives = without_spaces | dict(toxic.most_common(training.toxic_phrases))
    landmarks = [*list(positives)[: training.landmarks // 2], *hard_negatives][
        : training.landmarks
    ]
    with_insertions = (
        f"{phrase[:pos]}{char}{phrase[pos:]}"
        for phrase in discriminative
        for pos in range(1, len(phrase))
        for char in "? "
    )
    positives = dict.fromkeys(with_insertions, _DISGUISE_SUPPORT) | positives
    labels = np.repeat([-1.0, 1.0], [len(clean), len(positives)])
    costs = training.cost * np.array([*clean.values(), *positives.values()])
    return KernelMachine.fit(
        training.kernel,
        Spellings.of(landmarks),
        Spellings.of([*clean, *positives]),
        labels,
        costs,
    )


def _fit_calibration(features: np.ndarray, is_toxic: np.ndarray) -> list[float]:
    """Fit Platt scaling (Platt, 1999). Margin weights are clipped at 0 so a higher margin never lowers the score."""
    prior = np.array(_PRIOR_CALIBRATION)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        prob = np.exp(-np.logaddexp(0, -features @ weights))
        deviation = (weights - prior) / _PRIOR_SPREAD
        likelihood = _LABEL_NOISE_RATE + (1 - 2 * _LABEL_NOISE_RATE) * np.where(
            is_toxic, prob, 1 - prob
        )
        logit_grad = (
            np.where(is_toxic, 1, -1)
            * (1 - 2 * _LABEL_NOISE_RATE)
            * prob
            * (1 - prob)
            / likelihood
        )
        return (
            deviation @ deviation / 2 - np.log(likelihood).sum(),
            deviation / _PRIOR_SPREAD - logit_grad @ features,
        )

    return np.maximum(minimize(objective, prior), [0, 0, -np.inf]).tolist()


def _find_most_toxic_phrases(
    sentences: Sentences, span_margins: SpanMargins, max_phrase_words: int
) -> _MostToxicPhrases:
    """Find the highest-margin phrase in each sentence. Ties go to the shortest phrase, then the earliest."""
    margin = np.empty(len(sentences.text))
    size = np.empty(len(sentences.text), np.int8)
    for words in bounded_slices(sentences.spaces, _LETTERS_PER_BATCH):
        first_words = np.arange(words.start, words.stop)
        last_words = np.minimum(
            first_words + np.arange(max_phrase_words)[:, None], len(margin) - 1
        )
        last_words = np.where(
            sentences.sentence[last_words] == sentences.sentence[first_words],
            last_words,
            first_words,
        )
        starts = sentences.spaces[first_words]
        ends = sentences.spaces[last_words + 1]
        margins = span_margins(
            sentences.letters[starts[0] : ends.max() + 1],
            starts - starts[0],
            ends - starts[0],
        )
        margin[words], size[words] = margins.max(axis=0), margins.argmax(axis=0) + 1
    sentence_top = _argmax_by_group(margin - 1e-9 * size, sentences.sentence)

    features = np.tile(
        [KernelMachine.bias, KernelMachine.bias, 1], (sentences.texts, 1)
    )
    text_top = _argmax_by_group(margin, sentences.text)
    words = np.arange(len(margin))
    top_start = text_top[np.searchsorted(sentences.text[text_top], sentences.text)]
    is_disjoint = (words + size <= top_start) | (words >= top_start + size[top_start])
    np.maximum.at(features[:, 0], sentences.text[text_top], margin[text_top])
    np.maximum.at(features[:, 1], sentences.text[is_disjoint], margin[is_disjoint])
    return _MostToxicPhrases(
        margin[sentence_top],
        sentence_top,
        size[sentence_top],
        sentences.text[sentence_top],
        features,
    )


def _select_toxic_phrases(
    sentences: Sentences,
    initial: _MostToxicPhrases,
    current: _MostToxicPhrases,
    in_toxic_text: np.ndarray,
) -> Counter:
    """Select positive examples. SVM predictions count only if corpus statistics agree, to avoid a feedback loop."""
    is_confirmed = (
        (initial.margin > _LEAST_EXCESS - _TELLING_EXCESS)
        & (current.margin > 0)
        & (current.first == initial.first)
    )
    is_confident = (initial.margin > 0) | is_confirmed
    is_selected = is_confident.copy()
    is_selected[
        _argmax_by_group(np.where(is_confident, np.inf, initial.margin), initial.text)
    ] = True
    confident, selected = (
        _count_phrase_support(sentences, initial, in_toxic_text & mask)
        for mask in (is_confident, is_selected)
    )
    return Counter(
        {
            phrase: count if count > 1 or phrase in confident else _DOUBTFUL_SUPPORT
            for phrase, count in selected.items()
        }
    )


def _count_phrase_support(
    sentences: Sentences, top_phrases: _MostToxicPhrases, is_selected: np.ndarray
) -> Counter:
    """Count the support of the selected sentences' most toxic phrases, ordered by descending margin."""
    selected = np.flatnonzero(is_selected)[
        np.argsort(-top_phrases.margin[is_selected], kind="stable")
    ]
    phrases = sentences.phrases(top_phrases.first[selected], top_phrases.size[selected])
    return Counter(
        phrase
        for phrase, _ in dict.fromkeys(
            zip(phrases, sentences.spelling[top_phrases.first[selected] - 1])
        )
    )


def _initial_span_margins(sentences: Sentences, is_toxic: np.ndarray) -> SpanMargins:
    """Build the initial margin function from the highest toxic-to-clean frequency ratio among a phrase's substrings.

    A word counts at most once per text and once per preceding word, to limit the effect of topic words and duplicates.
    """
    label = is_toxic[sentences.text]
    spelling = sentences.spelling
    context_hashes = (
        hash_columns([context, spelling, label])
        for context in (sentences.text, np.roll(spelling, 1))
    )
    is_counted = ~np.logical_or(
        *(pd.Index(hashes).duplicated() for hashes in context_hashes)
    )
    counts = np.zeros((2, 1 << _COUNTER_BITS), np.float32)
    for words in bounded_slices(sentences.spaces, _LETTERS_PER_BATCH):
        spaces = sentences.spaces[words.start : words.stop + 1]
        word_indices = np.repeat(np.arange(words.start, words.stop), np.diff(spaces))
        for hashes, _, _ in _SUBSTRING_KERNEL.subsequences(
            sentences.letters[spaces[0] : spaces[-1] + 1]
        ):
            positions = np.flatnonzero(is_counted[word_indices[: len(hashes)]])
            for buckets in _counter_indexes(hashes[positions]):
                np.add.at(
                    counts.ravel(),
                    label[word_indices[positions]] * counts.shape[1] + buckets,
                    np.float32(1),
                )
    # For a substring absent from clean texts, the smoothed ratio is the negative log probability of that by chance.
    class_ratio = np.float32(is_counted[label].sum() / is_counted[~label].sum())
    frequency_ratio = counts[1] / (
        counts[0] * class_ratio + 1 / np.log1p(1 / class_ratio)
    )

    def compute_margins(
        letters: np.ndarray, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> np.ndarray:
        max_ratio = np.zeros(span_ends.shape)
        for hashes, length, _ in _SUBSTRING_KERNEL.subsequences(letters):
            ratios = np.pad(
                frequency_ratio[_counter_indexes(hashes)].min(axis=0), (0, length)
            )
            stops = np.maximum(span_starts, span_ends + 2 - length)
            bounds = np.stack(np.broadcast_arrays(span_starts, stops), axis=-1).ravel()
            max_ratio = np.maximum(
                max_ratio,
                np.maximum.reduceat(ratios, bounds)[::2].reshape(span_ends.shape)
                * (stops > span_starts),
            )
        return max_ratio - _TELLING_EXCESS

    return compute_margins


def _counter_indexes(hashes: np.ndarray) -> np.ndarray:
    """Return two hash buckets per substring, since one may collide with that of a toxic substring."""
    return (np.stack([hashes, hashes << _COUNTER_BITS]) >> 64 - _COUNTER_BITS).view(
        np.int64
    )


def _argmax_by_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each run of equal ``groups``."""
    starts = run_starts(groups)
    maxima = np.repeat(
        np.maximum.reduceat(values, starts), np.diff(starts, append=len(values))
    )
    max_indices = np.flatnonzero(values == maxima)
    return max_indices[run_starts(groups[max_indices])]
