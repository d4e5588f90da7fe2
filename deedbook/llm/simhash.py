"""Detect near-duplicates using SimHash fingerprints (Charikar, 2002) and bit-sliced comparison.

Fingerprints within Hamming distance ``radius`` match on at least one of ``radius + 1`` disjoint bit blocks, so they
are bucketed by block and compared only within a bucket. Oversized buckets are split the same way on the remaining
bits, without losing any matches. The search runs on distinct fingerprints, and each task emits a spanning forest of
the edges it finds, so neither exact duplicates nor dense clusters are expanded into all pairs.
"""

from collections.abc import Iterable, Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, isnull, lit, struct

from deedbook.llm.batches import (
    map_slices,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    segment_sums,
)
from deedbook.llm.bit_slices import BITS, find_near_pairs
from deedbook.llm.components import label_components
from deedbook.llm.corpus import ROW_KEY, with_row_key, text_or_empty
from deedbook.operators import kernels
from deedbook.operators.joins import Lookup, join_lookup
from deedbook.sources.scratch import temporary_workspace, written

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
BUCKET_ROWS = 8192

_HASH_SEED = 42
_MAX_SLICE_BYTES = 2**20


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint``, ``component_id`` and ``kept`` flag.

    A connected component contains rows that match directly or transitively, and is identified by its smallest id.
    Nulls sort last, so the component id is null only if all its ids are. Exactly one row per component is kept, even
    if several share that id. Null and blank texts have fingerprint zero and match like any other; long texts are not
    truncated. Other columns are ignored, and empty input returns no rows. ``bucket_rows`` caps the number of
    fingerprints compared with each other; it affects performance but not the result.
    """
    return _group_near_duplicates(
        with_row_key(docs), shingle_words, radius, bucket_rows
    ).drop("twin")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with their columns unchanged."""
    keyed_docs = with_row_key(docs)
    duplicate_keys = (
        _group_near_duplicates(keyed_docs, shingle_words, radius, BUCKET_ROWS)
        .filter(~col("kept"))
        .select(*ROW_KEY)
    )
    return join_lookup(keyed_docs, duplicate_keys, ROW_KEY, "left_anti").select("row.*")


def simhash(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its XXH64 shingle hashes, counting duplicates.

    A shingle is an ASCII-lowercased word n-gram joined by spaces. A text shorter than ``shingle_words`` is one shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    joined, word_offsets = words.single_spaced()
    word_counts = np.diff(words.offsets)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    shingles = (joined[start:end] for start, end in zip(starts.data, ends.data))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)),
        np.uint64,
        len(first_words),
    )

    offsets = lengths_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(BITS):
        fingerprints |= (
            2 * segment_sums(hashes >> bit & 1, offsets) > shingle_counts
        ).astype(np.uint64) << bit
    return fingerprints


def link_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_rows: int, workspace: str
) -> DataFrame:
    """Return ``node, neighbour`` edges between the distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``radius``. The result is backed by tables under
    ``workspace``, which must be a new path.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1} bits")
    # Guarantee that an oversized bucket has more than ``radius`` bits left to split on.
    bucket_rows = max(bucket_rows, 2**radius)
    bucket_key = ["mask", "bits"]
    pending, masks, bucketed = (
        fingerprints.select("fingerprint", lit(0).cast("long").alias("mask")),
        {0},
        None,
    )
    for level in count():
        refined_masks = {mask: _refine_mask(mask, radius) for mask in masks}
        masks = set().union(*refined_masks.values())
        members = pending.select(
            "fingerprint",
            explode(_to_map_literal(refined_masks)[col("mask")]).alias("mask"),
        )
        members = members.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        oversized = Lookup(
            members.groupBy(*bucket_key)
            .count()
            .filter(col("count") > bucket_rows)
            .drop("count"),
            bucket_key,
        )
        within_limit = oversized.join(members, "left_anti")
        bucketed = (
            within_limit if bucketed is None else bucketed.unionByName(within_limit)
        )
        if oversized.is_empty:
            break
        pending = written(
            oversized.join(members, "left_semi"), f"{workspace}/crowded-{level}"
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, bucket_ends in _iter_complete_buckets(batches):
            roots = np.arange(len(values))
            for left, right in find_near_pairs(
                values.view(np.uint64), bucket_ends, radius
            ):
                roots = kernels.min_component_labels(
                    roots[left], roots[right], len(values)
                )[roots]
            has_edge = values != values[roots]
            yield pa.record_batch(
                {"node": values[has_edge], "neighbour": values[roots[has_edge]]}
            )

    return (
        bucketed.repartition(*bucket_key)
        .sortWithinPartitions(*bucket_key)
        .mapInArrow(find_edges, "node long, neighbour long")
    )


def _group_near_duplicates(
    keyed_docs: DataFrame, shingle_words: int, radius: int, bucket_rows: int
) -> DataFrame:
    def compute_fingerprints(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            batch["twin"],
            simhash(batch["text"], shingle_words).view(np.int64),
        ]

    texts = keyed_docs.select(*ROW_KEY, text_or_empty("row.text").alias("text"))
    fingerprints = written(
        map_slices(
            texts,
            compute_fingerprints,
            "doc_id long, twin long, fingerprint long",
            max_bytes=_MAX_SLICE_BYTES,
        )
    )
    sort_key = struct(isnull("doc_id").alias("no_id"), *ROW_KEY)
    with temporary_workspace(keyed_docs.sparkSession) as folder:
        fingerprint_stats = fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
        distinct = written(fingerprint_stats, f"{folder}/distinct")
        edges = link_fingerprints(distinct, radius, bucket_rows, f"{folder}/links")
        labels = label_components(edges, f"{folder}/components").withColumnRenamed(
            "node", "fingerprint"
        )
        labelled = join_lookup(distinct, labels, ["fingerprint"], "left").filter(
            "label is not null or rows > 1"
        )
        grouped = written(
            labelled.withColumn("label", coalesce("label", "fingerprint")),
            f"{folder}/grouped",
        )
        canonical_keys = grouped.groupBy("label").agg(F.min("first").alias("head"))
        canonical_lookup = Lookup(
            join_lookup(grouped, canonical_keys, ["label"]).select(
                "fingerprint", "head"
            ),
            ["fingerprint"],
        )
    canonical_key = coalesce("head", sort_key)
    return canonical_lookup.join(fingerprints, "left").select(
        *ROW_KEY,
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == sort_key).alias("kept"),
    )


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Split a signed 64-bit mask's unset bits evenly into ``radius + 1`` blocks and return it extended by each block."""
    unset_bits = [
        -(2**bit) if bit == BITS - 1 else 2**bit
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    return [
        mask | int(block.sum())
        for block in np.array_split(np.array(unset_bits, np.int64), radius + 1)
    ]


def _to_map_literal(mapping: dict[int, list[int]]) -> Column:
    entries = (
        f"{key}L, array({', '.join(f'{value}L' for value in values)})"
        for key, values in mapping.items()
    )
    return expr(f"map({', '.join(entries)})")


def _iter_complete_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch rows sorted by bucket so no bucket is split. Yield the fingerprints and each one's bucket end index."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                buffered,
                [batch[name].to_numpy() for name in ("fingerprint", "mask", "bits")],
            ]
        )
        bucket_ends = np.flatnonzero((rows[1:, 1:] != rows[1:, :-1]).any(axis=0)) + 1
        complete, buffered = np.hsplit(rows, [bucket_ends.max(initial=0)])
        yield complete[0], np.repeat(bucket_ends, np.diff(bucket_ends, prepend=0))
    yield buffered[0], np.full(buffered.shape[1], buffered.shape[1])
