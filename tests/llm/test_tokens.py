"""Tests for encoding, decoding and token counting against the reference tokenizer libraries."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from deedbook.llm.batches import slice_batches
from deedbook.llm.byte_bpe import ID_TYPE, ByteBpe, decode_ids, encode_texts
from deedbook.llm.corpus import tokenizer_file
from deedbook.llm.queries import PIECE_BPE_FILE
from deedbook.llm.token_counts import PieceBpe, count_tokens
from tests.llm.support import (
    make_edge_case_docs,
    with_extra_columns,
    make_corpus,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_rows

FRAGMENTS = [
    *"  \n\t'sdtmaeo1!.é▁\u00a0\u2003",
    "re",
    "ll",
    "ve",
    "the",
    "ing",
    "<|endoftext|>",
    "😀",
    "漢",
    "==",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
    max_size=8,
)
LONG_WORDS = [
    "a" * 100_001,
    "ab" * 30_000,
    " " * 50_003,
    "=" * 777,
    "漢字" * 5000,
    generate_text(1, 20_000).replace(" ", ""),
]
UNICODE_SAMPLE_TEXTS = [
    "".join(
        f"a{chr(code_point)}1 "
        for code_point in range(0, 0x110000, 7)
        if not 0xD800 <= code_point < 0xE000
    )
]


@pytest.fixture(scope="module")
def piece_bpe() -> PieceBpe:
    return PieceBpe.from_file(tokenizer_file(PIECE_BPE_FILE))


@pytest.fixture(scope="module")
def library_pieces() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_file(PIECE_BPE_FILE))


def ids_of(encoding: bytes) -> list[int]:
    return np.frombuffer(encoding, ID_TYPE).tolist()


def assert_matches_reference_encoding(reference_tokenizer, tokenizer, texts):
    encodings = tokenizer.encode(pa.array(texts, pa.string()))
    assert list(map(ids_of, encodings.to_pylist())) == [
        reference_tokenizer.encode(text).ids for text in texts
    ]
    assert tokenizer.decode(encodings).to_pylist() == texts


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_encoding_matches_reference(byte_bpe, library_bpe, texts):
    assert_matches_reference_encoding(library_bpe, byte_bpe, texts)


@settings(max_examples=100, deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12))
def test_decoding_arbitrary_ids_matches_reference(byte_bpe, library_bpe, ids):
    decoded = byte_bpe.decode(pa.array([np.array(ids, ID_TYPE).tobytes(), None]))
    assert decoded.to_pylist() == [
        library_bpe.decode(ids, skip_special_tokens=False),
        "",
    ]


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_token_counts_match_reference(piece_bpe, library_pieces, texts):
    assert piece_bpe.count(pa.array(texts, pa.string())).tolist() == [
        len(library_pieces.encode(t)) for t in texts
    ]


@pytest.mark.parametrize(
    "texts", [LONG_WORDS, UNICODE_SAMPLE_TEXTS], ids=["long words", "all planes"]
)
def test_long_words_and_unicode_match_reference(
    byte_bpe, library_bpe, piece_bpe, library_pieces, texts
):
    assert_matches_reference_encoding(library_bpe, byte_bpe, texts)
    assert piece_bpe.count(pa.array(texts)).tolist() == [
        len(library_pieces.encode(text)) for text in texts
    ]


def test_edge_case_docs_round_trip(spark, byte_bpe, library_bpe):
    docs = make_edge_case_docs()
    rows = decode_ids(
        encode_texts(with_extra_columns(make_corpus(spark, docs)), byte_bpe), byte_bpe
    ).collect()
    expected = Counter(
        (doc_id, text or "", *library_bpe.encode(text or "").ids)
        for doc_id, text in docs
    )
    assert Counter((row.doc_id, row.text, *ids_of(row.ids)) for row in rows) == expected


def test_counts_tokens_in_edge_case_docs(spark, piece_bpe, library_pieces):
    docs = [(doc_id, text or "") for doc_id, text in make_edge_case_docs()]
    expected = Counter(
        (doc_id, len(text.encode()), len(library_pieces.encode(text)))
        for doc_id, text in docs
    )
    assert (
        Counter(
            collect_sorted_rows(
                count_tokens(
                    with_extra_columns(make_corpus(spark, make_edge_case_docs())),
                    piece_bpe,
                )
            )
        )
        == expected
    )


def test_replaces_invalid_utf8_without_shuffle(spark, byte_bpe):
    decoded_df = decode_ids(
        encode_texts(
            spark.sql("select 1 doc_id, cast(x'61ff62' as string) text"), byte_bpe
        ),
        byte_bpe,
    )
    assert decoded_df.first().text == "a\ufffdb"
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        ByteBpe.from_file(tokenizer_file("word_bpe_49k.json"))


def test_slices_batches_by_size_without_dropping_rows():
    texts = ["aa", "", "bb", "c" * 9, None, "dd", "e"]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], max_bytes=4)
    ]
    assert slices == [texts[:3], texts[3:4], texts[4:]]
