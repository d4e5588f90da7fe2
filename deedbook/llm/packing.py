"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

Documents are split into chunks no longer than one sequence. The packing plan is built from the chunk length histogram
alone, so its size depends on the sequence capacity and not on the corpus. Each chunk is then assigned a position
in the plan by its rank among chunks of the same length.
"""

import heapq
import math
from collections import Counter
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    rpad,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from deedbook import limits
from deedbook.llm.byte_bpe import ID_TYPE
from deedbook.llm.corpus import unpack_rows
from deedbook.operators.joins import join_lookup
from deedbook.sources.scratch import written

CAPACITY = 1024

# The chunk lengths in one sequence, longest first.
Pattern = tuple[int, ...]

# Chunks are ranked in about this many equal-sized buckets (the ``lane`` column), regardless of length skew.
_RANK_BUCKETS = 16_384
_ID_BYTES = ID_TYPE.itemsize
_CHUNK_COLUMNS = ("doc_id", "start", "length")
_PLAN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
    "sequence_tokens",
)


def split_into_chunks(
    encoded_docs: DataFrame, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Append ``eos_id`` to each row's token ``ids`` and split them into full-length chunks plus a remainder.

    Returns ``doc_id, start, length, ids, doc_tokens`` per chunk. Null or empty ids yield one EOS-only chunk, and long
    documents are never truncated. Null and duplicate document ids are passed through; extra columns are ignored.
    """
    ids_with_eos = concat(coalesce("ids", lit(b"")), lit(_id_to_bytes(eos_id)))
    docs = encoded_docs.select("doc_id", ids_with_eos.alias("ids")).withColumn(
        "doc_tokens", expr(f"length(ids) div {_ID_BYTES}")
    )
    start = col("start")
    doc_tokens = col("doc_tokens")
    return docs.withColumn(
        "start", explode(sequence(lit(0), doc_tokens - 1, lit(capacity)))
    ).select(
        "doc_id",
        "start",
        least(doc_tokens - start, lit(capacity)).alias("length"),
        substring("ids", start * _ID_BYTES + 1, capacity * _ID_BYTES).alias("ids"),
        "doc_tokens",
    )


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id``, its ``offset`` in that sequence, and the total ``sequence_tokens``.

    Requires ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; other columns are passed through. Sequence
    ids and offsets are contiguous from 0 and independent of partitioning. Every chunk gets a unique position, even
    with a null or duplicate id. Chunks that tie on all three columns are assigned in arbitrary order, and very large
    groups of them are spread across tasks. Empty input returns no rows.
    """
    materialized = written(chunks.select(*_CHUNK_COLUMNS, struct("*").alias("row")))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )

    # Safe to broadcast: each length adds at most two patterns, each with under sqrt(2 * capacity) distinct lengths.
    plan = broadcast(
        _build_plan_table(chunks.sparkSession, shortest_pack_first(histogram, capacity))
    )
    rank = col("rank")
    assigned = _rank_by_length(materialized, histogram).join(plan, "length")
    assigned = assigned.filter(
        (rank >= col("first_rank")) & (rank < col("end_rank"))
    ).withColumns(
        {
            "sequence_id": expr("first_sequence + (rank - first_rank) div repeats"),
            "offset": expr("first_offset + (rank - first_rank) % repeats * length"),
        }
    )
    return unpack_rows(assigned, "sequence_id", "offset", "sequence_tokens")


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its chunks' ``doc_ids`` and ``lengths`` for attention masks.

    A sequence is padded to ``capacity`` unless its length is a power of two, which can be batched without padding.
    """
    chunks = col("pieces")
    num_tokens = col("sequence_tokens")
    padded_length = (
        when(bit_count(num_tokens) == 1, num_tokens).otherwise(capacity).cast("int")
    )
    ids = aggregate(
        chunks["ids"], lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return (
        packed_chunks.groupBy("sequence_id", "sequence_tokens")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
                "pieces"
            )
        )
        .select(
            "sequence_id",
            rpad(ids, padded_length * _ID_BYTES, lit(_id_to_bytes(pad_id))).alias(
                "ids"
            ),
            chunks["doc_id"].alias("doc_ids"),
            chunks["length"].alias("lengths"),
        )
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int = CAPACITY
) -> Counter[Pattern]:
    """Return the number of sequences per packing pattern, given a histogram of chunk lengths.

    Lengths are processed longest first. Each chunk goes into the shortest pack, or into a new one if it does not fit.
    Packs with the same pattern are updated in bulk, so the running time does not grow with the counts.
    """
    packs: list[tuple[int, Pattern, int]] = []

    def push_packs(pattern: Pattern, count: int) -> None:
        if pattern and count:
            heapq.heappush(packs, (sum(pattern), pattern, count))

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0][0] + length <= capacity:
            _, pattern, count = heapq.heappop(packs)
            num_assigned = min(count, remaining)
            push_packs((*pattern, length), num_assigned)
            push_packs(pattern, count - num_assigned)
            remaining -= num_assigned
        chunks_per_pack = capacity // length
        push_packs((length,) * chunks_per_pack, remaining // chunks_per_pack)
        push_packs((length,) * (remaining % chunks_per_pack), 1)

    patterns: Counter[Pattern] = Counter()
    for _, pattern, count in packs:
        patterns[pattern] += count
    return patterns


def _build_plan_table(
    spark: SparkSession, patterns: Mapping[Pattern, int]
) -> DataFrame:
    """Build one row per pattern and length, with the rank range of its chunks and the first chunk's position."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, count in sorted(patterns.items(), reverse=True):
        offset = 0
        for length, repeats in Counter(pattern).items():
            first_rank = next_rank[length]
            next_rank[length] += count * repeats
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    repeats,
                    first_sequence,
                    offset,
                    sum(pattern),
                )
            )
            offset += length * repeats
        first_sequence += count
    return _create_long_df(spark, rows, _PLAN_COLUMNS)


def _rank_by_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the materialized chunks of each length from 0.

    Each length gets buckets in proportion to its frequency, and each window partition covers only one bucket.
    """
    total = sum(histogram.values()) or 1
    buckets_per_length = [
        math.ceil(histogram.get(length, 0) * _RANK_BUCKETS / total)
        for length in range(max(histogram, default=0) + 1)
    ]
    num_buckets = expr(f"array({', '.join(map(str, buckets_per_length))})")[
        col("length")
    ]
    bucketed = chunks.withColumn("lane", pmod(xxhash64("doc_id", "start"), num_buckets))

    sizes, rows_per_bucket = _collect_bucket_sizes(bucketed), max(
        math.ceil(total / _RANK_BUCKETS), limits.TASK_ROWS.of(chunks.sparkSession)
    )
    if any(count > 2 * rows_per_bucket for _, _, count in sizes):
        bucketed = _split_skewed_buckets(bucketed, rows_per_bucket)
        sizes = _collect_bucket_sizes(bucketed)

    rows, next_rank = [], Counter()
    for length, bucket, count in sizes:
        rows.append((length, bucket, next_rank[length]))
        next_rank[length] += count
    bucket_offsets = broadcast(
        _create_long_df(chunks.sparkSession, rows, ("length", "lane", "lane_start"))
    )

    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("length", "lane").orderBy("doc_id", "start")
        )
        - 1
    )
    ranked = bucketed.withColumn("in_lane", rank_in_bucket).join(
        bucket_offsets, ["length", "lane"]
    )
    return ranked.withColumn("rank", col("lane_start") + col("in_lane"))


def _collect_bucket_sizes(bucketed: DataFrame) -> list[tuple[int, int, int]]:
    """Collect sorted (length, bucket, count) rows: at most ``3 * _RANK_BUCKETS`` plus one per length for any corpus."""
    return sorted(bucketed.groupBy("length", "lane").count().collect())


def _split_skewed_buckets(bucketed: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Salt each (doc_id, start, length) key with more than ``rows_per_bucket`` chunks across dedicated buckets.

    The salt comes from file name and row index, which alone distinguish these chunks and are stable on task retry.
    """
    hot_keys = (
        bucketed.groupBy(*_CHUNK_COLUMNS)
        .agg(ceil(F.count("*") / rows_per_bucket).alias("shares"))
        .filter("shares > 1")
    )
    with_position_hash = bucketed.withColumn(
        "place", xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    # A hot key's bucket ids are negative and consecutive, so how its rows are salted affects no other chunk's rank.
    first_bucket = shiftleft(
        xxhash64(isnull("doc_id"), *_CHUNK_COLUMNS), _RANK_BUCKETS.bit_length()
    ).bitwiseOR(-(2**63))
    salted_bucket = first_bucket + pmod("place", "shares")
    salted = join_lookup(
        with_position_hash, hot_keys, _CHUNK_COLUMNS, "left"
    ).withColumn("lane", coalesce(salted_bucket, "lane"))
    return salted.drop("place", "shares")


def _create_long_df(
    spark: SparkSession, rows: Sequence[tuple[int, ...]], column_names: Sequence[str]
) -> DataFrame:
    columns = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(column_names)
    }
    return spark.createDataFrame(pa.table(columns))


def _id_to_bytes(token_id: int) -> bytes:
    return token_id.to_bytes(_ID_BYTES, "little")
