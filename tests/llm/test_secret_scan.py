"""Tests for secret scanning and redaction. All keys, tokens and passwords are fake test values."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from deedbook.llm.secret_scan import (
    CHARACTER_CLASSES,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import make_edge_case_docs, with_extra_columns, make_corpus
from tests.support import get_physical_plan, collect_sorted_rows

ACCESS_KEY = "AKIA" + "MADEUP4TESTS7QZX"
DIGEST = "9f3b2c71d04e8a65"
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)
NON_SECRETS = (
    "3f2b8c1e-9d47-4a60-b5e3-7c1d0f9a2b68",
    "sha256-Zk3Qp9LmX2vB7nRt5YwC8dHs1JfG4aKe",
    "EXAMPLEZk3Qp9LmX2vB7nRt5YwC8dHs1JfG",
    "abcdefghijklmnopqrstuvwxyz",
    "Quickbrownfoxjumpsoverthelazydog",
    "SUBDERMATOGLYPHICWAXJUNK_LIMIT",
    "getQuickBrownFoxJumpsOverLazyDog2",
    "org/docs/v2/quick-brown_fox/jumps-lazy",
)


def find_pattern_spans(text):
    spans = [
        (kind, *match.span(), match.start(group))
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_brute_force(spark):
    fragments = [
        *" \n=:'\"😀é.",
        "token",
        "PassWord",
        "api_key",
        "ApiKey",
        "ſecret",
        "token=",
        "AKIA",
        "ab12",
        "ZZZZZ7Z",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, DIGEST, DIGEST[1:], ACCESS_KEY], k=40))
        for _ in range(400)
    ]
    texts += [f"token=secret: {DIGEST}", f"😀{DIGEST} " * 20_000]
    docs_df = with_extra_columns(
        make_corpus(spark, [*make_edge_case_docs(), *enumerate(texts)])
    ).withColumn("spans", lit(1))
    scanned_df = scan_secrets(docs_df)
    assert "Python" not in get_physical_plan(scanned_df)
    rows = scanned_df.select("text", "spans").collect()
    assert len(rows) == len(make_edge_case_docs()) + len(texts)
    for text, spans in rows:
        assert [
            tuple(span) for span in spans if not span.kind.startswith("entropy")
        ] == find_pattern_spans(text)


def test_sliding_window_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(
            count / 8 * math.log2(count / 8) for count in Counter(window).values()
        )

    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(8, 40)))
        for _ in range(200)
    ]
    entropy_df = make_corpus(spark, enumerate(texts)).select(
        "text", max_window_entropy(col("text"), "abcdefgh", 8)
    )
    for text, max_entropy in entropy_df.collect():
        assert max_entropy == pytest.approx(
            max(entropy(text[start : start + 8]) for start in range(len(text) - 7)),
            abs=1e-9,
        )


@pytest.mark.parametrize(
    "group", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_detects_random_keys_with_low_entropy_padding(spark, group):
    rng = random.Random(2)
    alphabet = (
        group.alphabet.upper() if group.alphabet == string.hexdigits else group.alphabet
    )
    texts = [
        f"é {'0' * 60}{''.join(rng.choices(sorted(set(alphabet)), k=40))} x"
        for _ in range(200)
    ]
    rows = scan_secrets(make_corpus(spark, enumerate(texts))).collect()
    assert sum((group.kind, 2, 102, 2) in map(tuple, row.spans) for row in rows) >= 194


def test_allow_list_suppresses_false_positives(spark):
    docs_df = make_corpus(spark, enumerate(NON_SECRETS))
    assert [row.text for row in scan_secrets(docs_df).collect() if row.spans] == []
    assert (
        sum(bool(row.spans) for row in scan_secrets(docs_df, allow_list=()).collect())
        >= len(NON_SECRETS) - 1
    )


def test_redaction_masks_only_secrets(spark):
    cases = {
        f'😀 token = "{DIGEST}XY" and {ACCESS_KEY}\ufeff.': '😀 token = "[SECRET]" and [SECRET]\ufeff.',
        DIGEST: "[SECRET]",
        "key Zk3Qp9LmX2vB7nRt5YwC8dHs1JfG4aKe": "key [SECRET]",
        f"{DIGEST} é" * 20_000: "[SECRET] é" * 20_000,
    }
    docs_df = with_extra_columns(
        make_corpus(spark, [*make_edge_case_docs(), *enumerate(cases)])
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert Counter(collect_sorted_rows(redacted_df, "doc_id", "text")) == Counter(
        [*make_edge_case_docs(), *enumerate(cases.values())]
    )
