"""Exact deduplication using counting quotient filters.

Each partition counts its text fingerprints in a filter. The filters are split into sections by fingerprint range
and merged per section. A text whose fingerprint occurs once is unique. Only the remaining candidates are fetched
and compared byte by byte, so a fingerprint collision adds work but never drops a document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from deedbook.llm.corpus import (
    ROW_KEY,
    with_row_key,
    shuffle_partitions,
    text_or_empty,
    unpack_rows,
)
from deedbook.llm.quotient_filter import CountingQuotientFilter
from deedbook.operators.joins import Lookup, join_lookup
from deedbook.sources.scratch import temporary_workspace, written

_FINGERPRINTS_PER_SECTION = 2_000_000


def mark_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Annotate each row with its duplicate ``group_size``, the ``keep_id`` of the retained row, and a ``kept`` flag.

    Texts are compared byte by byte, with null treated as empty. The row with the largest ``doc_id`` is retained; null
    ids sort lowest. Exactly one row per group is kept, even if several share that id or are identical.
    Texts are never truncated, and empty input returns no rows. Extra columns are passed through unless one of the
    three output columns overwrites them. ``fingerprint_bits`` affects performance only, not the result.
    """
    keyed_docs = with_row_key(docs)
    texts = keyed_docs.select(*ROW_KEY, text_or_empty("row.text").alias("text"))
    fingerprint = shiftrightunsigned(xxhash64("text"), 64 - fingerprint_bits)
    # Handle skewed fingerprints on narrow rows. Texts are joined only on their unique row keys.
    with temporary_workspace(docs.sparkSession) as temp_dir:
        fingerprints = written(
            texts.select(*ROW_KEY, fingerprint.alias("fingerprint")),
            f"{temp_dir}/fingerprints",
        )
        candidate_keys = join_lookup(
            fingerprints,
            find_duplicate_fingerprints(fingerprints, fingerprint_bits),
            ["fingerprint"],
            "left_semi",
        )
        candidates = written(
            join_lookup(texts, candidate_keys, ROW_KEY), f"{temp_dir}/suspects"
        )
        group_lookup = Lookup(
            _verify_candidates(candidates, f"{temp_dir}/groups"), ROW_KEY
        )

    row_key = struct(*ROW_KEY)
    retained_key = coalesce("group.keeper", struct(*ROW_KEY))
    dedup_columns = {
        "keep_id": retained_key["doc_id"],
        "group_size": coalesce("group.size", lit(1)),
        "kept": retained_key == row_key,
    }
    return unpack_rows(
        group_lookup.join(keyed_docs, "left").withColumns(dedup_columns), *dedup_columns
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with their columns unchanged."""
    return (
        mark_exact_duplicates(docs.select("doc_id", "text", struct("*").alias("doc")))
        .filter("kept")
        .select("doc.*")
    )


def find_duplicate_fingerprints(df: DataFrame, bits: int = 64) -> DataFrame:
    """Return the duplicated values of ``fingerprint``, a column of uniformly distributed hashes of width ``bits``."""
    fingerprints = df.select("fingerprint")
    target_sections = max(
        shuffle_partitions(df.sparkSession),
        fingerprints.count() // _FINGERPRINTS_PER_SECTION,
    )
    section_bits = min(target_sections.bit_length(), bits)

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [
            CountingQuotientFilter.of(batch[0].to_numpy().view(np.uint64), bits)
            for batch in batches
        ]
        if filters:
            sections = CountingQuotientFilter.merged(filters).sections(section_bits)
            yield pa.record_batch(
                {
                    "section": list(sections),
                    "filter": [section.to_bytes() for section in sections.values()],
                }
            )

    def find_section_duplicates(section: pa.Table) -> pa.Table:
        filters = [
            CountingQuotientFilter.from_bytes(data)
            for data in section["filter"].to_pylist()
        ]
        low_bits, counts = CountingQuotientFilter.merged(filters).items()
        high_bits = np.uint64(section["section"][0].as_py() << (bits - section_bits))
        return pa.table(
            {"fingerprint": (high_bits | low_bits[counts > 1]).view(np.int64)}
        )

    section_filters = fingerprints.mapInArrow(
        build_filters, "section long, filter binary"
    )
    return section_filters.groupBy("section").applyInArrow(
        find_section_duplicates, "fingerprint long"
    )


def _verify_candidates(candidates: DataFrame, path: str) -> DataFrame:
    """Return each candidate's row key and ``group``: the ``keeper`` key and ``size`` of its exact-duplicate group."""
    group = struct(F.max(struct(*ROW_KEY)).alias("keeper"), count("*").alias("size"))
    has_collision = count("*").over(Window.partitionBy("fingerprint")) > 1
    groups = candidates.groupBy("fingerprint", "text").agg(group.alias("group"))
    # When a fingerprint maps to a single text, the fingerprint alone is a sufficient join key.
    groups = written(groups.withColumn("text", when(has_collision, col("text"))), path)
    colliding_groups = groups.filter(isnotnull("text")).withColumnRenamed(
        "group", "group_by_text"
    )
    joined_by_text = join_lookup(
        candidates, colliding_groups, ["fingerprint", "text"], "left"
    )
    assigned = join_lookup(
        joined_by_text,
        groups.filter(isnull("text")).drop("text"),
        ["fingerprint"],
        "left",
    )
    return assigned.select(*ROW_KEY, coalesce("group_by_text", "group").alias("group"))
