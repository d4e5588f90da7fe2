"""Shuffle a corpus into shards with a two-pass external shuffle, using only built-in Spark functions.

The first pass uses a seeded hash to assign rows to buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. Concatenated, the buckets form a uniform permutation of the corpus, which is split into
shards. All randomness comes from hashes, so the order is deterministic across task retries and cluster sizes.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from deedbook.llm.corpus import ROW_KEY, with_row_key, shuffle_partitions, unpack_rows
from deedbook.llm.expressions import doubling_steps, let
from deedbook.operators.joins import join_lookup

BUCKET_BYTES = 8 * 2**20

_BUCKETS_PER_TASK = 8
_BUCKETS_PER_BLOCK = 4096
# Per-row overhead in a bucket, in addition to the row's values.
_ROW_OVERHEAD_BYTES = 128


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard sizes differ by at most one row. The order depends on the rows, ``seed`` and ``bucket_bytes`` (the mean bucket
    size), but not on partitioning. Duplicate texts, null or duplicate ids and identical rows are shuffled like any
    others. Existing ``shard`` and ``slot`` columns are replaced; all other columns are unchanged, including null, empty
    and very long texts. With fewer rows than shards, some shards are empty. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_docs = with_row_key(docs)
    row_bytes = octet_length(col("row").cast("string")) + _ROW_OVERHEAD_BYTES
    total_rows, total_bytes = keyed_docs.agg(count("*"), F.sum(row_bytes)).first()
    num_buckets = math.ceil((total_bytes or 1) / bucket_bytes)
    num_partitions = max(
        shuffle_partitions(docs.sparkSession), num_buckets // _BUCKETS_PER_TASK
    )

    sort_key = xxhash64(lit(seed), *ROW_KEY)
    bucketed = keyed_docs.select(
        pmod(sort_key, lit(num_buckets)).alias("bucket"),
        sort_key.alias("ticket"),
        "row",
    )
    # Each partition gets an even share of consecutive buckets, and therefore a contiguous range of the permutation.
    buckets = (
        join_lookup(bucketed, _compute_bucket_offsets(bucketed), ["bucket"])
        .withColumn("task", expr(f"int(bucket * {num_partitions} div {num_buckets})"))
        .repartitionById(num_partitions, col("task"))
        .groupBy("task", "bucket", "bucket_start")
        .agg(collect_list(struct("ticket", "row")).alias("arrivals"))
    )
    # collect_list order is non-deterministic, so sort by the sort key ("ticket") before shuffling.
    sorted_rows = array_sort("arrivals", _compare_sort_keys)
    shuffled = fisher_yates(
        sorted_rows, lambda step: xxhash64(lit(seed), "bucket", step)
    )
    exploded = buckets.select(
        "bucket_start", posexplode(shuffled["row"]).alias("in_bucket", "row")
    )
    return unpack_rows(
        exploded.withColumns(_shard_and_slot(total_rows, num_shards)), "shard", "slot"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` to a new path as Parquet and read it back.

    Each shard is a partition directory. Reading its files in filename order gives its rows in slot order.
    """
    sharded = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(items: Column, random: Callable[[Column], Column]) -> Column:
    """Shuffle an array by swapping positions ``i`` and ``random(i) mod (i + 1)`` for each ``i`` in descending order.

    Spark arrays are immutable, so the swaps are traced instead (Shun et al., 2015). Swap ``i`` makes two reads: read
    ``2i`` of its own position and read ``2i + 1`` of the random position, whose value ends up at ``i``. Each read sees
    the value written by the previous swap at that position, which came from that swap's other read. Following these
    dependencies by pointer doubling resolves the original position of every value in O(n log n).
    """

    def get_read_positions(values: Column) -> Column:
        return flatten(
            transform(values, lambda _, i: array(i, pmod(random(i), i + 1).cast("int")))
        )

    def build_pointers(positions: Column) -> Column:
        def link_to_source(reads: Column, i: Column) -> Column:
            current, previous = reads[i], get(reads, i + 1)
            source = when(
                previous.place == current.place, previous.read.bitwiseXOR(1)
            ).otherwise(current.read)
            return struct(current.read.alias("read"), source.alias("source"))

        sorted_reads = sort_array(
            transform(
                positions, lambda pos, i: struct(pos.alias("place"), i.alias("read"))
            )
        )
        return sort_array(
            let(
                sorted_reads,
                lambda reads: transform(reads, lambda _, i: link_to_source(reads, i)),
            )
        )["source"]

    def resolve_source_positions(positions: Column) -> Column:
        root_reads = aggregate(
            doubling_steps(size(positions)),
            build_pointers(positions),
            lambda pointers, _: transform(pointers, lambda read: pointers[read]),
        )
        return transform(root_reads, lambda read: positions[read])

    def shuffle(values: Column) -> Column:
        source_positions = let(get_read_positions(values), resolve_source_positions)
        return let(
            source_positions,
            lambda sources: transform(values, lambda _, i: values[sources[2 * i + 1]]),
        )

    return let(items, shuffle)


def _compare_sort_keys(left: Column, right: Column) -> Column:
    return (
        when(left.ticket < right.ticket, -1)
        .when(left.ticket > right.ticket, 1)
        .otherwise(0)
    )


def _compute_bucket_offsets(bucketed: DataFrame) -> DataFrame:
    """Compute each bucket's starting row offset. A two-level prefix sum avoids a single window over all buckets."""
    counts = (
        bucketed.groupBy("bucket")
        .count()
        .withColumn("block", expr(f"bucket div {_BUCKETS_PER_BLOCK}"))
    )
    block_counts = counts.groupBy("block").agg(F.sum("count").alias("count"))
    block_offset = F.sum("count").over(Window.orderBy("block")) - col("count")
    offset_in_block = F.sum("count").over(
        Window.partitionBy("block").orderBy("bucket")
    ) - col("count")
    joined = counts.join(
        block_counts.select("block", block_offset.alias("block_start")), "block"
    )
    return joined.select(
        "bucket", (col("block_start") + offset_in_block).alias("bucket_start")
    )


def _shard_and_slot(total_rows: int, num_shards: int) -> dict[str, Column]:
    """Split the permutation into near-equal ranges: shard ``s`` starts at ``ceil(s * total_rows / num_shards)``."""
    position = "(bucket_start + in_bucket)"
    shard = f"({position} * {num_shards} div {max(total_rows, 1)})"
    shard_start = f"(({shard} * {total_rows} + {num_shards - 1}) div {num_shards})"
    return {
        "shard": expr(shard).cast("int"),
        "slot": expr(f"{position} - {shard_start}"),
    }
