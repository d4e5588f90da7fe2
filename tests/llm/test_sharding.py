from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence, transform, xxhash64

from deedbook.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.support import make_edge_case_docs, with_extra_columns, make_corpus
from tests.support import get_physical_plan, collect_sorted_rows


def assert_balanced(assignments, num_shards):
    counts = Counter(shard for shard, _ in assignments)
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]


def test_fisher_yates_matches_in_place_shuffle(spark):
    def random_value(step):
        return xxhash64("id", step)

    items = F.slice(sequence(lit(0), col("id")), 1, col("id").cast("int"))
    shuffled_df = spark.range(130).select(
        transform(items, lambda _, i: random_value(i)),
        fisher_yates(items, random_value),
    )
    for random_values, shuffled in shuffled_df.collect():
        expected = list(range(len(random_values)))
        for i in reversed(range(len(random_values))):
            j = random_values[i] % (i + 1)
            expected[i], expected[j] = expected[j], expected[i]
        assert shuffled == expected


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    docs = [(i, "x" * (i % 50)) for i in range(3001)]

    def collect_order(num_partitions, seed):
        sharded_df = shuffle_into_shards(
            make_corpus(spark, docs, num_partitions), 8, seed, bucket_bytes=20_000
        )
        assert "Python" not in get_physical_plan(sharded_df)
        return collect_sorted_rows(sharded_df, "shard", "slot", "doc_id")

    baseline = collect_order(2, seed=0)
    assert_balanced([row[:2] for row in baseline], 8)
    assert abs(np.corrcoef([row[2] for row in baseline], range(len(docs)))[0, 1]) < 0.06
    assert baseline == collect_order(7, seed=0) != collect_order(2, seed=1)


def test_duplicate_rows_are_distributed_across_all_shards(spark):
    docs = [*((i, "other") for i in range(2000)), *[(-1, "same")] * 1000]
    sharded_df = shuffle_into_shards(make_corpus(spark, docs), 4, bucket_bytes=10_000)
    counts = Counter(
        shard
        for doc_id, shard in collect_sorted_rows(sharded_df, "doc_id", "shard")
        if doc_id == -1
    )
    assert all(200 < counts[shard] < 300 for shard in range(4))


def test_writes_edge_case_docs_intact_in_slot_order(spark, tmp_path):
    docs_df = with_extra_columns(make_corpus(spark, make_edge_case_docs())).withColumn(
        "SHARD", lit("old")
    )
    written_df = write_shards(docs_df, str(tmp_path / "shards"), 3, bucket_bytes=50_000)
    assert written_df.columns == [*docs_df.columns[:-1], "slot", "shard"]
    assert Counter(collect_sorted_rows(written_df, "doc_id", "text")) == Counter(
        make_edge_case_docs()
    )
    assert_balanced(collect_sorted_rows(written_df, "shard", "slot"), 3)
    for shard in range(3):
        files = sorted((tmp_path / "shards").glob(f"shard={shard}/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.read_table(file, columns=["slot"])["slot"].to_pylist()
        ]
        assert files
        assert slots == list(range(len(slots)))


def test_fewer_rows_than_shards(spark):
    assert_balanced(
        collect_sorted_rows(
            shuffle_into_shards(make_corpus(spark, enumerate("abc")), 8),
            "shard",
            "slot",
        ),
        8,
    )
