"""Tests for language identification. The languages are synthetic; adjacent ones share most of their syllables."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from deedbook.llm.language import (
    LanguageModel,
    design_codewords,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import (
    make_edge_case_docs,
    with_extra_columns,
    make_corpus,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows

SYLLABLES = (
    "ka lo mi ne ru sha te vo ün él да ко 語 pa zi qu oo tr ang ish eu ba ny ç".split()
)
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_language_text(language_index: int, seed: int, num_words: int = 60) -> str:
    return generate_text(
        seed, num_words, SYLLABLES[2 * language_index : 2 * language_index + 8]
    )


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [(i, generate_language_text(i % 9, i), f"l{i % 9}") for i in range(180)] + [
        (i, generate_language_text(0, i), "l0") for i in range(900)
    ]
    rows += [
        (None, None, "silent"),
        (1, "123", "silent"),
        (2, generate_language_text(3, 0), None),
    ]
    return fit_language_model(
        with_extra_columns(create_df(spark, rows, LABELLED_SCHEMA)),
        rows_per_language=50,
    )


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 100])
def test_decoding_corrects_bit_errors(languages):
    codewords = design_codewords(languages)
    num_bits = codewords.shape[1]
    min_distance = (
        num_bits - (codewords @ codewords.T)[np.triu_indices(languages, 1)].max()
    ) / 2
    assert min_distance >= num_bits / 4
    assert (np.abs(codewords.sum(axis=0)) < languages).all()
    bit_flips = np.where(np.arange(num_bits) < (min_distance - 1) // 2, -1, 1)
    decoder = LanguageModel(
        (), codewords, np.empty(0), np.full(codewords.shape, 1 / num_bits)
    )
    assert decoder.decode(codewords * bit_flips).argmax(axis=1).tolist() == list(
        range(languages)
    )


def test_identifies_rare_and_frequent_languages_in_unseen_texts(spark, model):
    assert model.languages == tuple(f"l{i}" for i in range(9))
    rows = identify_languages(
        make_corpus(
            spark, [(i, generate_language_text(i % 9, 5000 + i)) for i in range(270)]
        ),
        model,
    ).collect()
    assert sum(row.lang_pred == f"l{row.doc_id % 9}" for row in rows) >= 268
    assert sum(row.ambiguous for row in rows) <= 5


def test_duplicate_training_texts_do_not_change_classifiers(spark):
    rows = [(i, generate_language_text(i % 2, i), f"l{i % 2}") for i in range(20)]
    baseline_model, skewed_model = (
        fit_language_model(create_df(spark, train_rows, LABELLED_SCHEMA))
        for train_rows in (rows, rows + rows[:1] * 500)
    )
    assert np.array_equal(baseline_model.classifiers, skewed_model.classifiers)


def test_flags_mixed_text_as_ambiguous_and_does_not_truncate_long_text(spark, model):
    docs = [
        (1, f"{generate_language_text(0, 1, 300)} {generate_language_text(8, 2, 300)}"),
        (
            2,
            f"{generate_language_text(0, 3, 2000)} {generate_language_text(5, 4, 40_000)}",
        ),
    ]
    mixed_row, long_row = collect_sorted_rows(
        identify_languages(make_corpus(spark, docs), model),
        "doc_id",
        "lang_pred",
        "ambiguous",
    )
    assert mixed_row[2]
    assert long_row == (2, "l5", False)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = identify_languages(
        with_extra_columns(make_corpus(spark, make_edge_case_docs())), model
    ).collect()
    expected = Counter(
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in make_edge_case_docs()
    )
    assert Counter((row.doc_id, row.lang_pred == "und") for row in rows) == expected
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "word", "only")], ("only", 1.0))]
)
def test_model_handles_zero_or_one_language(spark, rows, expected):
    predictions_df = identify_languages(
        make_corpus(spark, [(1, "any text")]),
        fit_language_model(create_df(spark, rows, LABELLED_SCHEMA)),
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [expected]


def test_large_duplicate_group_does_not_skew_training_sample(spark):
    syllables_by_lang = {"aa": ("ka", "lo", "mi"), "bb": ("zu", "dre", "wo")}
    rows = [
        (generate_text(seed, 30, syllables), lang)
        for lang, syllables in syllables_by_lang.items()
        for seed in range(40)
    ]
    distinct_df = spark.createDataFrame(rows, "text string, lang string")
    duplicates_df = spark.range(50_000).select(*map(lit, rows[0]))
    baseline_model, skewed_model = (
        fit_language_model(train_df, rows_per_language=20)
        for train_df in (distinct_df, distinct_df.union(duplicates_df))
    )
    assert np.array_equal(skewed_model.classifiers, baseline_model.classifiers)
    assert np.array_equal(skewed_model.bit_weights, baseline_model.bit_weights)
