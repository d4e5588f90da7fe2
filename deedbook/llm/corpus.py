"""Helpers for reading a corpus and assigning unique row keys, regardless of its ids and extra columns."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    least,
    lit,
    sequence,
    sha2,
    struct,
    to_json,
    xxhash64,
)

from deedbook.operators.joins import Lookup
from deedbook.sources.scratch import written

ROW_KEY = ("doc_id", "twin")

_COPIES_PER_TASK = 10_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct with a unique key ``doc_id, twin`` that is independent of partitioning.

    The tiebreaker ``twin`` is 0 for unique ids, which are found by scanning only the id column. For duplicate ids it
    is a hash of the row's content and copy number. Identical rows are aggregated to a count and re-expanded across
    tasks to avoid skew.
    """
    rows = docs.select("doc_id", struct("*").alias("row"))
    default_tiebreaker = lit(0).cast("long")
    duplicate_ids = (
        docs.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    duplicate_lookup = Lookup(duplicate_ids, ["doc_id"])
    if duplicate_lookup.is_empty:
        return rows.withColumn("twin", default_tiebreaker)

    row_json = to_json(
        "row", {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}
    )
    chunk_start = col("first")
    last_copy = col("copies") - 1
    duplicates = (
        duplicate_lookup.join(rows, "left_semi")
        .groupBy("doc_id", sha2(row_json, 256).alias("content"))
        .agg(first("row").alias("row"), count("*").alias("copies"))
        .withColumn(
            "first", explode(sequence(lit(0), last_copy, lit(_COPIES_PER_TASK)))
        )
        .repartition(shuffle_partitions(docs.sparkSession), "content", "first")
        .withColumn(
            "copy",
            explode(
                sequence(
                    chunk_start, least(chunk_start + _COPIES_PER_TASK - 1, last_copy)
                )
            ),
        )
        .select("doc_id", "row", xxhash64("content", "copy").alias("twin"))
    )
    return (
        duplicate_lookup.join(rows, "left_anti")
        .withColumn("twin", default_tiebreaker)
        .unionByName(written(duplicates))
    )


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append the result columns, which replace any fields of the same name."""
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in fields), *result_cols)
