"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword. Each bit splits the languages into two classes and is predicted by a naive Bayes
classifier over byte n-grams. A text is assigned the language whose codeword best matches under loss-weighted decoding
(Escalera, Pujol and Radeva, 2010), which weights each bit by its training accuracy on that language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from deedbook.llm.batches import (
    to_binary_array,
    dictionary_encode,
    to_byte_buffer,
    select_id_and_text,
    map_slices,
    splitmix64,
    slice_batches,
    split_words,
    segment_sums,
)
from deedbook.sources.scratch import temporary_workspace, written

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 20_000
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 5
_FEATURE_BITS = 17
# Sentinel feature for positions where no n-gram starts. Its weight is zero.
_NO_FEATURE = 2**_FEATURE_BITS
_SMOOTHING = 0.1 / 2**_FEATURE_BITS
_RIDGE = 0.01
_MAX_EXHAUSTIVE_LANGUAGES = 6
# The margin of a long, typical text, and the n-gram count at which a text reaches half that margin.
_FULL_MARGIN = 3.0
_HALF_EVIDENCE_NGRAMS = 40


class _Ngrams(NamedTuple):
    """N-grams of the distinct words in a batch. ``features`` has one row per n-gram length and one column per byte."""

    features: np.ndarray
    word_offsets: np.ndarray
    occurrences: np.ndarray
    text_offsets: np.ndarray

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum the n-gram weights for each text."""
        word_totals = segment_sums(
            sum(weights[row] for row in self.features), self.word_offsets
        )
        return segment_sums(word_totals[self.occurrences], self.text_offsets)

    def counts(self) -> np.ndarray:
        """Count the occurrences of each feature across all texts."""
        word_counts = np.bincount(
            self.occurrences, minlength=len(self.word_offsets) - 1
        )
        byte_weights = np.repeat(word_counts, np.diff(self.word_offsets))
        return sum(
            np.bincount(row, byte_weights, _NO_FEATURE + 1) for row in self.features
        )[:-1].astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """``codewords`` (+1 or -1) and ``bit_weights`` have one row per language; ``classifiers`` has one row per bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    classifiers: np.ndarray
    bit_weights: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the signed margin per text and bit: the mean n-gram weight, shrunk toward zero for short texts."""
        ngrams = _extract_ngrams(texts)
        smoothed_counts = (
            ngrams.totals(np.append(np.ones(_NO_FEATURE), 0)) + _HALF_EVIDENCE_NGRAMS
        )
        return (
            np.stack([ngrams.totals(weights) for weights in self.classifiers], axis=1)
            / smoothed_counts[:, None]
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return normalized language scores per text, inversely proportional to the weighted exponential loss."""
        weighted_codewords = zip(self.codewords, self.bit_weights)
        losses = [
            (np.exp(-margins * codeword) * weights).sum(axis=1)
            for codeword, weights in weighted_codewords
        ]
        inverse_losses = 1 / np.stack(losses, axis=1)
        return inverse_losses / inverse_losses.sum(axis=1, keepdims=True)


def fit_language_model(
    labelled_docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null label or no letters.

    A language with more than ``rows_per_language`` distinct texts is downsampled by hash to about that many.
    Duplicates do not affect the result. Rows stay on the executors; only counts per language and feature are
    collected. More than ``MAX_LANGUAGES`` labels raise a ValueError. Empty input returns a model with no languages.
    """
    valid_docs = labelled_docs.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    text_counts = dict(
        valid_docs.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    languages = tuple(sorted(text_counts))
    codewords = design_codewords(len(languages))
    model = LanguageModel(
        languages, codewords, np.zeros((1, _NO_FEATURE + 1)), np.ones(codewords.shape)
    )
    if len(languages) < 2:
        return model

    language_index = array_position(lit(list(languages)), col("lang")) - 1
    is_sampled = (
        pmod(
            xxhash64("text"),
            lit([text_counts[language] for language in languages])[language_index],
        )
        < rows_per_language
    )
    with temporary_workspace(labelled_docs.sparkSession) as temp_dir:
        sample = valid_docs.filter(is_sampled).select(
            language_index.alias("language"), make_valid_utf8("text").alias("text")
        )
        sample = written(sample.distinct(), temp_dir)
        model = replace(
            model,
            classifiers=_fit_classifiers(
                _count_ngrams(sample, len(languages)), codewords
            ),
        )
        return replace(model, bit_weights=_compute_bit_weights(sample, model))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.2
) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, a ``score`` from 0 to 1, and ``ambiguous``.

    A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``; ties are broken
    alphabetically. If a text is null or has no letters, or the model has no languages, the result is ``und`` with
    score 0 and is flagged as ambiguous. Only the text is used, and it is never truncated. Null and duplicate ids
    are passed through, extra columns are ignored, and empty input returns no rows.
    """
    labels = pa.array([UNDETERMINED, *model.languages])

    def predict(batch: pa.RecordBatch) -> list:
        scores = np.zeros((len(batch), len(labels) + 1))
        if model.languages:
            has_letter = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
                zero_copy_only=False
            )
            scores[:, 1:-1] = (
                model.decode(model.margins(batch["text"])) * has_letter[:, None]
            )
        second_best, best = np.sort(scores, axis=1)[:, -2:].T
        return [
            batch["doc_id"],
            labels.take(scores.argmax(axis=1)),
            best,
            best - second_best < min_score_gap,
        ]

    return map_slices(
        select_id_and_text(docs),
        predict,
        "doc_id long, lang_pred string, score double, ambiguous boolean",
    )


def design_codewords(num_languages: int) -> np.ndarray:
    """Return an exhaustive code for few languages, otherwise the best separated of many random balanced codes."""
    if num_languages < 2:
        return np.ones((num_languages, 1))
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        return (
            np.arange(1, 2 ** (num_languages - 1)) >> np.arange(num_languages)[:, None]
            & 1
        ) * 2.0 - 1
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2.0 - 1,
        math.ceil(8 * math.log2(num_languages)),
    )
    rng = np.random.default_rng(0)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def _extract_ngrams(texts: pa.Array) -> _Ngrams:
    """Extract hashed n-grams from lowercased, space-padded words. Non-letter ASCII characters delimit words."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    words = split_words(
        to_binary_array(np.where(is_letter, data, np.uint8(ord(" "))), offsets)
    )
    distinct_words, word_indices = dictionary_encode(words.as_array())
    data, offsets = to_byte_buffer(distinct_words)
    data = np.insert(data, np.repeat(offsets, 2)[1:-1], ord(" "))
    offsets = offsets + 2 * np.arange(len(offsets))

    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    ngrams = np.zeros(len(data), np.uint64)
    features = np.empty((_MAX_NGRAM_LENGTH, len(data)), np.int64)
    for shift in range(_MAX_NGRAM_LENGTH):
        ngrams = ngrams << 8 | np.roll(data, -shift)
        features[shift] = np.where(
            remaining_bytes > shift,
            splitmix64(ngrams) >> (64 - _FEATURE_BITS),
            _NO_FEATURE,
        )
    return _Ngrams(features, offsets, word_indices, words.offsets)


def _count_ngrams(sample: DataFrame, num_languages: int) -> np.ndarray:
    """Return a matrix of feature counts with one row per language."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in slice_batches(batches):
            for language in batch["language"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                totals[language] = (
                    totals.get(language, 0) + _extract_ngrams(texts).counts()
                )
        for language, counts in totals.items():
            feature_indices = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": language * _NO_FEATURE + feature_indices,
                    "count": counts[feature_indices],
                }
            )

    cells = (
        sample.mapInArrow(count_partition, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    return np.bincount(
        cells[0].to_numpy(), cells[1].to_numpy(), num_languages * _NO_FEATURE
    ).reshape(num_languages, -1)


def _fit_classifiers(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Fit each bit's weights from the log ratios of its two classes' n-gram frequencies, weighting languages equally.

    Log ratios alone misclassify a language that resembles one in the opposite class. The weights of each language's
    own n-grams are therefore adjusted until its typical text reaches the full margin with the sign of its codeword.
    """
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    positive, negative = (
        (mask / mask.sum(axis=0)).T @ frequencies + _SMOOTHING
        for mask in (codewords > 0, codewords < 0)
    )
    log_ratios = np.log(positive / negative)
    half_gaps = ((positive - negative) * log_ratios).sum(axis=1, keepdims=True) / 2
    weights = log_ratios / (half_gaps + _RIDGE)

    posteriors = frequencies / (frequencies.sum(axis=0) + _SMOOTHING)
    overlap = frequencies @ posteriors.T + _RIDGE * np.eye(len(counts))
    weights += (
        np.linalg.solve(overlap, codewords - frequencies @ weights.T).T @ posteriors
    )
    return np.pad(weights * _FULL_MARGIN, ((0, 0), (0, 1)))


def _compute_bit_weights(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute each bit's accuracy on each language's sample, normalized to sum to one per language."""

    def count_correct(batch: pa.RecordBatch) -> list:
        labels = batch["language"].to_numpy()
        correct = np.zeros(model.codewords.shape, np.int64)
        np.add.at(
            correct, labels, model.margins(batch["text"]) * model.codewords[labels] > 0
        )
        return [np.arange(correct.size), correct.ravel()]

    cells = (
        map_slices(sample, count_correct, "cell long, right long")
        .groupBy("cell")
        .sum("right")
        .toArrow()
    )
    correct = (
        np.bincount(cells[0].to_numpy(), cells[1].to_numpy(), model.codewords.size) + 1
    )
    correct = correct.reshape(model.codewords.shape)
    return correct / correct.sum(axis=1, keepdims=True)
