"""Read and write area lists: JSON documents with a ``version``, a ``description`` and an array of ``areas``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    when,
)

from deedbook import schemas
from deedbook.sources import files

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_area_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file at ``path`` as one row with ``file_name`` and ``body`` columns."""
    whole_files = spark.read.text(path, wholetext=True)
    return whole_files.select(
        col("_metadata.file_name").alias("file_name"), col("value").alias("body")
    )


def parse_area_documents(documents: DataFrame) -> DataFrame:
    """Parse ``version`` and ``areas`` from each document that is a single JSON object, flagged by ``is_readable``."""
    content = when(
        col("is_readable"),
        from_json("body", schemas.AREA_DOCUMENT, _STRICT_JSON_OPTIONS),
    )
    return (
        documents.withColumn("is_readable", _is_one_json_object(col("body")))
        .withColumn("content", content)
        .select("file_name", "is_readable", "content.version", "content.areas")
    )


def flatten_areas(documents: DataFrame) -> DataFrame:
    """Explode each parseable document into one row per area, with a 1-based ``area_no``."""
    exploded = parse_area_documents(documents).select(
        "file_name", "version", posexplode("areas").alias("at", "area")
    )
    return exploded.select(
        "file_name", "version", (col("at") + 1).alias("area_no"), "area.*"
    )


def read_areas(spark: SparkSession, path: str) -> DataFrame:
    """Read the active area list. Raise ``ValueError`` if it is malformed, since no sale would be assigned a tier."""
    documents = read_area_documents(spark, path)
    if not parse_area_documents(documents).agg(bool_and(isnotnull("areas"))).first()[0]:
        raise ValueError(f"{path} is not a JSON object with a list of areas")
    return flatten_areas(documents).select(*schemas.AREA.names)


def write_areas(areas: DataFrame, path: str, version: str = "1.0") -> None:
    """Write a manually maintained table of areas to a new, pretty-printed JSON file."""
    document = struct(
        lit(version).alias("version"),
        collect_list(struct(*schemas.AREA.names)).alias("areas"),
    )
    files.create_text(
        areas.sparkSession,
        path,
        areas.agg(to_json(document, {"pretty": "true"})).first()[0],
    )


def _is_one_json_object(body: Column) -> Column:
    """Check that ``body`` is exactly one JSON object with no trailing content.

    Spark's parser ignores anything after the first value, so the body is wrapped in an array and followed by a
    sentinel that it cannot contain: its own hash. The sentinel is parsed as the second element only if the body
    is exactly one value.
    """
    sentinel = sha2(body, 256)
    wrapped_json = concat(lit("["), body, lit(',{"seal":"'), sentinel, lit('"}]'))
    parsed_sentinel = get(
        from_json(wrapped_json, "array<struct<seal:string>>", _STRICT_JSON_OPTIONS), 1
    )["seal"]
    return body.rlike(r"\A\s*\{") & parsed_sentinel.eqNullSafe(sentinel)
