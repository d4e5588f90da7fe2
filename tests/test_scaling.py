"""Test the query plan properties needed to scale to very large, skewed inputs."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    md5,
    sequence,
    spark_partition_id,
)

from deedbook import limits
from deedbook.analysis.estimates import approximate_caps
from deedbook.operators import gold, records
from deedbook.operators.cleaning import clean_sales
from deedbook.operators.joins import Lookup, join_lookup
from deedbook.operators.quantiles import count_values, rank_values
from deedbook.queries.inputs import load_enriched_sales
from deedbook.sources import scratch
from deedbook.sources.dataset import Dataset
from deedbook.sources.files import input_size_at_most
from deedbook.sources.lake import write_silver
from tests.support import create_df, get_physical_plan, make_record

ROW_COUNT = 640_000


@pytest.fixture
def fixed_tasks(spark):
    """Return a session with AQE disabled and a fixed shuffle partition count, so per-task load can be measured."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    return session


def get_max_load_fraction(df):
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == ROW_COUNT
    return max(partition_sizes) / ROW_COUNT


def count_parquet_scans(df):
    return len(
        re.findall(r"^\(\d+\) Scan parquet", get_physical_plan(df), re.MULTILINE)
    )


def test_cleaning_pushes_down_filters_and_prunes_columns(spark, sample_tables):
    plan = get_physical_plan(
        clean_sales(Dataset(spark, sample_tables).history()).select("price")
    )
    assert "EqualTo(record_status,A)" in plan
    assert "GreaterThan(price,0)" in plan
    assert "street" not in plan


@pytest.mark.parametrize(
    "build",
    [
        gold.price_by_postcode_period,
        gold.price_monthly_timeseries,
        gold.uplift_summary,
        gold.hk_vs_national_comparison,
    ],
)
def test_gold_table_scans_sales_once_without_sort_merge_join(
    spark, sample_tables, build
):
    gold_df = build(load_enriched_sales(spark, sample_tables))
    assert count_parquet_scans(gold_df) == 1
    assert "SortMergeJoin" not in get_physical_plan(gold_df)
    assert "street" not in get_physical_plan(gold_df)


def test_merge_scans_each_input_once(spark, sample_tables):
    dataset = Dataset(spark, sample_tables)
    assert (
        count_parquet_scans(records.merge_monthly(dataset.history(), dataset.updates()))
        == 2
    )


@pytest.mark.parametrize("partitioned_by_key", [False, True])
def test_join_avoids_hot_key_skew_when_lookup_is_too_large_to_broadcast(
    fixed_tasks, partitioned_by_key
):
    fixed_tasks.conf.set(limits.BROADCAST_ROWS.setting, 1)
    skewed_df = fixed_tasks.range(0, ROW_COUNT, 1, 64).selectExpr(
        "if(id % 10 = 0, id, 0) AS id"
    )
    skewed_df = skewed_df.repartition("id") if partitioned_by_key else skewed_df
    assert (
        get_max_load_fraction(
            join_lookup(skewed_df, fixed_tasks.range(ROW_COUNT), ["id"])
        )
        < 0.2
    )


def test_large_lookup_prefilter_has_few_false_positives_and_no_false_negatives(
    spark, set_limit
):
    set_limit(limits.BROADCAST_ROWS, 1000)
    lookup = Lookup(spark.range(0, 100_000, 10), ["id"])
    unmatched_df, candidates_df = lookup.screen(spark.range(100_000))
    assert candidates_df.filter("id % 10 = 0").count() == 10_000
    assert 89_000 < unmatched_df.count() == 100_000 - candidates_df.count()
    assert (
        records.union_by_name(lookup.unmatched(spark.range(100_000))).count() == 90_000
    )
    assert (
        lookup.matched(spark.range(100_000).selectExpr("int(id) AS id")).count()
        == 10_000
    )


def test_deduplication_avoids_skew_on_identical_records_with_null_ids(fixed_tasks):
    duplicates_df = fixed_tasks.range(0, ROW_COUNT, 1, 64).selectExpr(
        "string(NULL) AS transaction_id", "1 AS price"
    )
    assert get_max_load_fraction(records.dedupe_transactions(duplicates_df)) < 0.2


def test_ranking_distributes_one_large_group_across_tasks(fixed_tasks):
    sales = fixed_tasks.range(0, ROW_COUNT, 1, 8).selectExpr(
        "'hot' AS key", "int(id * 10) AS price"
    )
    ranked = rank_values(count_values(sales, ["key"], "price"), ["key"], "price")
    assert get_max_load_fraction(ranked.filter("below = price / 10")) < 0.2


def test_ranking_avoids_join_for_many_small_groups(spark):
    sales = spark.range(30_000).selectExpr("id % 10000 AS key", "int(id * 10) AS price")
    ranked = rank_values(count_values(sales, ["key"], "price"), ["key"], "price")
    assert "Join" not in get_physical_plan(ranked)
    assert ranked.filter("size = 3 AND below = price DIV 100000").count() == 30_000


def test_input_size_includes_checkpoints(spark, tmp_path):
    small_df = scratch.written(spark.range(3), str(tmp_path / "small"))
    assert input_size_at_most(small_df, 100_000)
    assert not input_size_at_most(
        scratch.checkpointed(spark.range(ROW_COUNT)).join(small_df, "id", "left"),
        100_000,
    )


def test_write_silver_avoids_small_files_and_splits_large_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    numbered_df = create_df(session, [make_record()]).withColumn(
        "n", explode(sequence(lit(1), lit(120_000)))
    )
    transfer_date = expr("if(n % 20 = 0, 2017 + n % 3, 2024) || '-01-01 00:00'")
    skewed_df = numbered_df.withColumns(
        {"transaction_id": md5(col("n").cast("string")), "transfer_date": transfer_date}
    )
    write_silver(
        clean_sales(scratch.checkpointed(skewed_df.repartition(32))), str(tmp_path)
    )
    file_counts = {
        year_dir.name: len(list(year_dir.glob("*.parquet")))
        for year_dir in tmp_path.glob("year=*")
    }
    assert 1 < file_counts.pop("year=2024") < 16
    assert list(file_counts.values()) == [1, 1, 1]


def test_approximate_caps_leaves_no_scratch_parquet_files(spark):
    def list_scratch_files():
        return set(Path(urlparse(scratch.scratch_root(spark)).path).rglob("*.parquet"))

    files_before = list_scratch_files()
    assert (
        approximate_caps(spark.range(1000).selectExpr("int(id) AS price")).count() == 3
    )
    assert list_scratch_files() == files_before
