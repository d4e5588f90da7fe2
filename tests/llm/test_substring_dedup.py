import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedbook.llm import substring_dedup
from deedbook.llm.batches import splitmix64, split_words
from deedbook.llm.recompression import compute_window_anchors
from deedbook.llm.substring_dedup import remove_repeated_passages
from deedbook.sources.scratch import written
from tests.llm.support import (
    make_edge_case_docs,
    with_extra_columns,
    make_corpus,
    generate_text,
    words_of,
)
from tests.support import get_physical_plan


def brute_force_dedup(docs, width) -> Counter:
    seen_windows, results = set(), {}
    for doc_id, text in sorted(
        set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        words, removed_positions = words_of(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen_windows:
                removed_positions.update(range(start, start + width))
            seen_windows.add(window)
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            deduped_text,
            tuple(sorted(removed_positions)),
        )
    return Counter(results[doc] for doc in docs)


def collect_results(deduped_df) -> Counter:
    def get_removed_positions(row):
        return tuple(position for span in row.removed for position in range(*span))

    return Counter(
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            " ".join(words_of(r.text)),
            get_removed_positions(r),
        )
        for r in deduped_df.collect()
    )


@settings(max_examples=300, deadline=None)
@given(
    data=st.data(),
    alphabet=st.sampled_from([1, 2, 3, 50]),
    width=st.sampled_from([1, 2, 5, 20, 50]),
)
def test_window_anchor_is_independent_of_context(data, alphabet, width):
    word_strategy = st.integers(1, alphabet)
    window = data.draw(st.lists(word_strategy, min_size=width, max_size=width))
    anchors = set()
    for _ in range(4):
        prefix, suffix = (
            data.draw(st.lists(word_strategy, max_size=25) | st.just(window))
            for _ in range(2)
        )
        word_hashes = splitmix64(np.array(prefix + window + suffix, np.uint64))
        _, _, (anchor_hash,), (position,) = compute_window_anchors(
            word_hashes, np.array([len(prefix)]), width
        )
        anchors.add((anchor_hash, position - len(prefix)))
    assert len(anchors) == 1


def test_word_hashes_match_iff_words_are_equal():
    texts = [text or "" for _, text in make_edge_case_docs()] + [
        "a a\0 \0a 12345678 123456789 1234567812345678 12345678 a"
    ]
    words = words_of(" ".join(texts))
    hashes = split_words(pa.array(texts)).hashes().tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_adjacent_windows_share_anchors():
    anchors = compute_window_anchors(
        splitmix64(np.arange(20_019, dtype=np.uint64)), np.arange(20_000), 20
    )
    assert anchors.counts.sum() == 20_000
    assert len(set(anchors.names)) < 0.25 * 20_000


@pytest.mark.parametrize("width", [3, 20])
def test_dedup_of_repetitive_and_spliced_texts_matches_brute_force(spark, width):
    rng = random.Random(width)
    source_words = words_of(generate_text(9, 400))
    texts = [
        "x " * 19,
        "x " * 20,
        "y " * 21,
        "z " * 5000,
        "a b " * 40,
        "b a " * 11,
        "p q r " * 9,
        "k l m n o " * 5,
    ]
    texts += [" ".join(rng.choices("01", weights=(4, 1), k=300)) for _ in range(10)]
    for _ in range(60):
        starts = rng.sample(range(380), 3)
        texts.append(
            "\t".join(
                word
                for start in starts
                for word in source_words[start : start + rng.randint(17, 30)]
            )
        )
    docs = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert collect_results(
        remove_repeated_passages(make_corpus(spark, docs), width)
    ) == brute_force_dedup(docs, width)


def test_windows_around_shared_boilerplate_are_partitioned_by_words(spark, monkeypatch):
    session, plans = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def record_plan(df, path=None):
        plans.append(get_physical_plan(df))
        return written(df, path)

    monkeypatch.setattr(substring_dedup, "written", record_plan)
    docs = [
        (
            i,
            f"{generate_text(i, 25)} {generate_text(0, 22)} {generate_text(1000 + i, 25)}",
        )
        for i in range(1, 200)
    ]
    assert collect_results(
        remove_repeated_passages(make_corpus(session, docs))
    ) == brute_force_dedup(docs, 20)
    assert re.search(r"hashpartitioning\([^)]*words#", plans[-1])


def test_dedup_of_edge_case_docs_matches_brute_force(spark):
    docs = make_edge_case_docs()
    assert collect_results(
        remove_repeated_passages(with_extra_columns(make_corpus(spark, docs)))
    ) == brute_force_dedup(docs, 20)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = [
        (1, "a b c"),
        (2, " Title\n\na\tb  c\nEnd.\n"),
        (3, "x a b c\n"),
        (4, "  y"),
    ]
    deduped_texts = dict(
        remove_repeated_passages(make_corpus(spark, docs, 1), 3)
        .select("doc_id", "text")
        .collect()
    )
    assert deduped_texts == {1: "a b c", 2: " Title\n\nEnd.\n", 3: "x ", 4: "  y"}
