from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from deedbook.limits import BROADCAST_ROWS
from deedbook.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    find_duplicate_fingerprints,
)
from deedbook.llm.quotient_filter import CountingQuotientFilter
from tests.llm.support import make_edge_case_docs, with_extra_columns, make_corpus
from tests.support import create_df, collect_sorted_rows, collect_sorted_values


def counts_to_dict(cqf: CountingQuotientFilter) -> dict[int, int]:
    return dict(zip(*(array.tolist() for array in cqf.items())))


def expected_duplicate_flags(docs) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in docs:
        ids_by_text[text or ""].append(doc_id)
    ranked_groups = (
        sorted(ids, key=lambda i: (i is not None, i or 0), reverse=True)
        for ids in ids_by_text.values()
    )
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in ranked_groups
        for rank, doc_id in enumerate(ids)
    )


@given(bits=st.sampled_from([3, 9, 40, 64]), data=st.data())
def test_filter_merge_split_and_serialization_are_lossless(bits, data):
    values = st.integers(0, 2**bits - 1) | st.sampled_from(
        [0, 1, 2, 2**bits - 2, 2**bits - 1]
    )
    partitions = data.draw(
        st.lists(st.lists(values, max_size=60), min_size=1, max_size=4)
    )
    filters = [
        CountingQuotientFilter.of(np.array(partition * 100, np.uint64), bits)
        for partition in partitions
    ]
    merged = CountingQuotientFilter.merged(
        [CountingQuotientFilter.from_bytes(cqf.to_bytes()) for cqf in filters]
    )
    assert counts_to_dict(merged) == Counter(
        value for partition in partitions for value in partition * 100
    )
    sections = merged.sections(3).items()
    recombined = {
        high << (bits - 3) | low: count
        for high, section in sections
        for low, count in counts_to_dict(section).items()
    }
    assert recombined == counts_to_dict(merged)


def test_finds_only_duplicate_fingerprints(spark):
    values = [-(2**63), -(2**63), -1, -1, -1, 0, 5, 5, 6, 2**63 - 1]
    fingerprints_df = create_df(
        spark, [(value,) for value in values], "fingerprint long"
    ).repartition(5)
    assert collect_sorted_values(
        find_duplicate_fingerprints(fingerprints_df), "fingerprint"
    ) == [-(2**63), -1, 5]


@pytest.mark.parametrize(("bits", "broadcast_rows"), [(64, 10**6), (3, 10**6), (5, 0)])
def test_groups_are_exact_even_when_fingerprints_collide(
    spark, set_limit, bits, broadcast_rows
):
    set_limit(BROADCAST_ROWS, broadcast_rows)
    docs = [*make_edge_case_docs(), (200, "One"), (201, "one "), (202, "one")]
    marked_df = mark_exact_duplicates(
        with_extra_columns(make_corpus(spark, docs)), bits
    )
    assert Counter(
        collect_sorted_rows(marked_df, "doc_id", "keep_id", "group_size", "kept")
    ) == expected_duplicate_flags(docs)


def test_deduplicates_large_group_and_preserves_columns(spark):
    docs_df = with_extra_columns(
        make_corpus(spark, [*[(7, "same")] * 25_000, (3, "same"), (4, None)])
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "Kept") == [
        (4, None, 21),
        (7, "same", 21),
    ]
