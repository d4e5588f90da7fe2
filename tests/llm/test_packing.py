from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from deedbook.limits import TASK_ROWS
from deedbook.llm.byte_bpe import ID_TYPE, encode_texts
from deedbook.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    pack_chunks,
    shortest_pack_first,
)
from tests.llm.support import make_edge_case_docs, with_extra_columns, make_corpus
from tests.support import create_df, collect_sorted_rows

PIECE_SCHEMA = "doc_id long, start long, length long"


def assert_gapless(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_chunks in sequences.values():
        *offsets, total_tokens = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [chunk.offset for chunk in sequence_chunks] == offsets
        assert {chunk.sequence_tokens for chunk in sequence_chunks} == {total_tokens}
        assert total_tokens <= capacity
    return sequences


@given(st.lists(st.integers(1, 32), max_size=120))
def test_packing_plan_matches_worst_fit_decreasing(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        if pack_sizes and min(pack_sizes) + length <= 32:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)
    packs = list(shortest_pack_first(Counter(lengths), 32).elements())
    assert sorted(map(sum, packs)) == sorted(pack_sizes)
    assert sorted(length for pack in packs for length in pack) == sorted(lengths)


def test_packing_plan_size_is_bounded_for_a_trillion_chunks():
    histogram = {length: 10**9 + length**3 % 977 * 10**6 for length in range(1, 1025)}
    patterns = shortest_pack_first(histogram)
    assert len(patterns) <= 2 * 1024
    assert sum(len(pattern) * count for pattern, count in patterns.items()) == sum(
        histogram.values()
    )


def test_packs_every_token_of_edge_case_docs_exactly_once(spark, byte_bpe, library_bpe):
    docs = make_edge_case_docs()
    packed_df = pack_chunks(
        split_into_chunks(
            encode_texts(with_extra_columns(make_corpus(spark, docs)), byte_bpe), 64
        ),
        64,
    )
    chunks = packed_df.collect()
    sequences = assert_gapless(chunks, 64)
    sequence_rows = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 64, pad_id=7).collect()
    }
    tokens = {
        sequence_id: np.frombuffer(row.ids, ID_TYPE).tolist()
        for sequence_id, row in sequence_rows.items()
    }

    encoded_docs = [
        (doc_id, [*library_bpe.encode(text or "").ids, 0]) for doc_id, text in docs
    ]
    expected = [
        (doc_id, start, len(ids), *ids[start : start + 64])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 64)
    ]
    actual = [
        (
            c.doc_id,
            c.start,
            c.doc_tokens,
            *tokens[c.sequence_id][c.offset : c.offset + c.length],
        )
        for c in chunks
    ]
    assert Counter(actual) == Counter(expected)
    for sequence_id, sequence_chunks in sequences.items():
        num_tokens = sequence_chunks[0].sequence_tokens
        assert tokens[sequence_id][num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [7] * (64 - num_tokens)
        )
        assert sequence_rows[sequence_id].doc_ids == [
            chunk.doc_id for chunk in sequence_chunks
        ]


def test_skewed_lengths_pack_efficiently_regardless_of_partitioning(spark):
    chunks_df = create_df(
        spark,
        [(i, 0, 100 if i % 3 == 0 else 1 + i * 7919 % 1024) for i in range(30_000)],
        PIECE_SCHEMA,
    )
    packed_chunks = pack_chunks(chunks_df.repartition(2)).collect()
    assert sum(chunk.length for chunk in packed_chunks) > 0.99 * 1024 * len(
        assert_gapless(packed_chunks, 1024)
    )
    assert sorted(map(tuple, packed_chunks)) == collect_sorted_rows(
        pack_chunks(chunks_df.repartition(7))
    )


@pytest.mark.parametrize("shared_id", [None, 7])
def test_ranking_of_duplicate_chunks_is_distributed_across_tasks(spark, shared_id):
    session = spark.newSession()
    session.conf.set(TASK_ROWS.setting, 50)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        *[(shared_id, 0, 100)] * 6000,
        *((10 + i, 0, 98 + i % 5) for i in range(2000)),
    ]
    chunks_df = create_df(session, rows, PIECE_SCHEMA)
    packed_chunks = (
        pack_chunks(chunks_df.coalesce(1))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_gapless(packed_chunks, 1024)
    assert Counter(chunk[:3] for chunk in packed_chunks) == Counter(rows)
    assert max(Counter(chunk.task for chunk in packed_chunks).values()) < len(rows) / 4
    assert Counter(chunk[:-1] for chunk in packed_chunks) == Counter(
        collect_sorted_rows(pack_chunks(chunks_df.repartition(5)))
    )


def test_rejects_chunks_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            create_df(
                spark, [(1, 0, 5), (2, 0, 0), (3, 0, None), (4, 0, 1025)], PIECE_SCHEMA
            )
        )
