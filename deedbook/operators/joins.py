"""Join a large, possibly skewed table to a lookup table that is usually, but not always, small enough to broadcast."""

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from deedbook import limits
from deedbook.sources.scratch import checkpointed

# The share of rows above which a key is hot, and the maximum number of salt values per hot key.
_HOT_KEY_SHARE = 0.001
_HOT_KEY_SPLITS = 256
_STREAM_SPLITS = 16

_KEY_BUCKETS = 65_536
_BYTES_PER_FIELD = 8

# Blocked Bloom filter: each key sets one bit in every word of a single block.
# At this many keys per block, the false positive rate is about 1 in 300.
_FILTER_WORDS = ("_word_0", "_word_1", "_word_2", "_word_3")
_KEYS_PER_BLOCK = 16
_BYTES_PER_BLOCK = 64


class Lookup:
    """A lookup table for null-safe joins to larger tables on identically named key columns.

    The table is eagerly checkpointed and measured. If it fits the broadcast limits, it is broadcast and the larger
    table is never shuffled. Otherwise both sides are shuffled, with the larger table's hot keys salted. In that
    case ``matched`` and ``unmatched`` shuffle only the rows that pass a Bloom filter on the join keys.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]) -> None:
        observation = Observation()
        row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_FIELD * len(
            table.columns
        )
        self.table = checkpointed(
            table.observe(
                observation, count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
            )
        )
        self._on = on
        spark = table.sparkSession
        metrics = observation.get
        self._rows = metrics["rows"]
        self.is_empty = metrics["rows"] == 0
        within_row_limit = metrics["rows"] <= limits.BROADCAST_ROWS.of(spark)
        self._is_small = within_row_limit and (
            metrics["bytes"] or 0
        ) <= limits.BROADCAST_BYTES.of(spark)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df``, as the left side, to the lookup table."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot be joined with how={how!r}")
        if self._is_small:
            return join_null_safe(df, broadcast(self.table), self._on, how)
        if df.isStreaming:
            # A stream's hot keys cannot be known in advance, so salt every key by a small factor.
            salted = df.withColumn(
                "_salt", pmod(xxhash64(*df.columns), lit(_STREAM_SPLITS))
            )
            return _join_on_salt(salted, self.table, lit(_STREAM_SPLITS), self._on, how)
        return _join_salted(df, self.table, self._on, how)

    def matched(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that have a match in the lookup table."""
        _, candidates = self.screen(df)
        return candidates if self._is_small else self.join(candidates, "left_semi")

    def unmatched(self, df: DataFrame) -> list[DataFrame]:
        """Return DataFrames of unmatched rows: first those found without a shuffle, then any that required one."""
        non_matches, candidates = self.screen(df)
        return (
            [non_matches]
            if self._is_small
            else [non_matches, self.join(candidates, "left_anti")]
        )

    def screen(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into definite non-matches and candidate matches without shuffling it."""
        if self._is_small:
            return self.join(df, "left_anti"), self.join(df, "left_semi")
        flagged = self.mark(df, "_passes")
        might_match = col("_passes")
        return flagged.filter(~might_match).drop("_passes"), flagged.filter(
            might_match
        ).drop("_passes")

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` that is true for candidate matches, as a single-pass alternative to ``screen``.

        The lookup table's join keys must be unique.
        """
        if self._is_small:
            keys = broadcast(self.table.select(*self._on, lit(True).alias(flag_col)))
            return join_null_safe(df, keys, self._on, "left").withColumn(
                flag_col, isnotnull(flag_col)
            )
        if df.select(*self._on).dtypes != self.table.select(*self._on).dtypes:
            # Skip the Bloom filter because equal values of different types hash differently.
            return df.withColumn(flag_col, lit(True))
        block, masks = self._filter_place()
        probed = df.withColumn("_block", block).join(
            broadcast(self._filter), "_block", "left"
        )
        all_bits_set = reduce(
            and_, (col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
        )
        return probed.select(*df.columns, all_bits_set.eqNullSafe(True).alias(flag_col))

    @cached_property
    def _filter(self) -> DataFrame:
        """A Bloom filter on the join keys, with one row per block.

        Its size is capped at the broadcast limits. Reaching the cap only raises the false positive rate.
        """
        block, masks = self._filter_place()
        words = (bit_or(mask).alias(word) for word, mask in masks.items())
        return checkpointed(self.table.groupBy(block.alias("_block")).agg(*words))

    def _filter_place(self) -> tuple[Column, dict[str, Column]]:
        """Return expressions for a key's Bloom filter block index and its bit mask for each word in the block."""
        spark = self.table.sparkSession
        key_hash = xxhash64(*self._on)
        max_blocks = min(
            limits.BROADCAST_ROWS.of(spark),
            limits.BROADCAST_BYTES.of(spark) // _BYTES_PER_BLOCK,
        )
        num_blocks = max(1, min(self._rows // _KEYS_PER_BLOCK, max_blocks))
        positions = (
            shiftright(key_hash, 6 * i).bitwiseAND(63)
            for i in range(len(_FILTER_WORDS))
        )
        masks = (
            call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
            for position in positions
        )
        block = pmod(shiftright(key_hash, 6 * len(_FILTER_WORDS)), lit(num_blocks))
        return block, dict(zip(_FILTER_WORDS, masks, strict=True))


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup`` through a single-use ``Lookup``."""
    return Lookup(lookup, on).join(df, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left side's copy of the join keys."""
    right_aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _join_salted(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with hot keys salted across many tasks, replicating the lookup rows for those keys only.

    Hot-key rows are repartitioned round-robin and salted with their partition ID. This separates even identical
    rows from one input partition, and Spark assigns the same partitions when a task is retried after executor loss.
    """
    bucket = pmod(xxhash64(*on), lit(_KEY_BUCKETS))
    hot_buckets = _find_hot_key_buckets(df, bucket)
    if not hot_buckets:
        return join_null_safe(df, lookup.hint("merge"), on, how)
    is_hot = bucket.isin(hot_buckets)
    num_salts = min(
        _HOT_KEY_SPLITS,
        2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    hot_rows = (
        df.filter(is_hot)
        .repartition(num_salts)
        .withColumn("_salt", spark_partition_id())
    )
    salted = hot_rows.unionByName(df.filter(~is_hot).withColumn("_salt", lit(0)))
    return _join_on_salt(salted, lookup, when(is_hot, num_salts).otherwise(1), on, how)


def _join_on_salt(
    salted: DataFrame, lookup: DataFrame, num_salts: Column, on: Sequence[str], how: str
) -> DataFrame:
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return join_null_safe(salted, replicated.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_key_buckets(df: DataFrame, bucket: Column) -> list[int]:
    """Return the hash buckets of all hot keys. Counting by bucket instead of by key keeps the shuffle small."""
    share = count("*") / F.sum(count("*")).over(Window.partitionBy())
    hot_buckets = (
        df.groupBy(bucket.alias("bucket"))
        .agg(share.alias("share"))
        .filter(col("share") > _HOT_KEY_SHARE)
    )
    return [row.bucket for row in hot_buckets.collect()]
