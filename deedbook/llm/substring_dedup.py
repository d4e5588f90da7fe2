"""Deduplicate substrings, using the shared symbols of a recompressed corpus to find repeated passages.

Every sliding word window has an anchor, a high-level symbol shared by identical windows (see ``recompression``).
The job operates on *spans*, each running from the first to the last window with a given anchor:

1. Count anchors across the corpus. A span whose anchor occurs only once cannot be a duplicate.
2. Extract the text of the remaining candidate spans and group by it to deduplicate whole spans.
3. Compare individual windows, again by text, only where distinct spans share an anchor.
4. Keep the first occurrence of each candidate window and remove the rest from their documents.

Hashes only select candidates, so a hash collision never causes text to be removed. First occurrences are found with
map-side partial aggregation, so even a passage shared by a third of the corpus does not cause task skew.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from deedbook.llm.batches import (
    Words,
    to_binary_array,
    dictionary_encode,
    to_byte_buffer,
    select_id_and_text,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    segment_sums,
)
from deedbook.llm.recompression import compute_window_anchors
from deedbook.sources.scratch import temporary_workspace, written

WINDOW_WORDS = 20

# Document sort key that determines the first occurrence: id (nulls last), with ties broken by text hash.
_DOC_KEY = ["doc_order", "text_hash"]
_SPAN_SCHEMA = "doc_order long, text_hash long, start int, windows int, anchor long, periodic boolean"
_MAX_SLICE_BYTES = 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window that also occurs under a smaller id or starts earlier in the same text.

    Returns each row's ``doc_id``, remaining ``text`` (formatting preserved), ``n_words``, ``n_removed`` and ``removed``
    word index ranges (end exclusive). Duplicates are determined from the original input. Null texts become empty, and
    texts shorter than a window are unchanged. Null ids sort last. Different texts with the same id are ordered by
    hash; rows with the same id and text count as one document and get the same result. Long texts are not truncated,
    other columns are ignored, and empty input returns no rows.
    """
    if window_words < 1:
        raise ValueError("a window must have at least one word")
    spark = docs.sparkSession
    texts = select_id_and_text(docs).withColumns(
        {"doc_order": coalesce("doc_id", lit(2**63 - 1)), "text_hash": xxhash64("text")}
    )
    with _shuffle_cleanup_enabled(spark), temporary_workspace(spark) as folder:
        with temporary_workspace(spark) as spans_path:
            spans = written(_find_spans(texts, window_words), spans_path)
            candidate_spans = spans.join(
                _find_repeated_anchors(spans, f"{folder}/shared"), "anchor", "left_semi"
            )
            candidates_by_doc = written(
                _group_spans_by_document(candidate_spans, "suspects"),
                f"{folder}/suspects",
            )
        with temporary_workspace(spark) as texts_path:
            span_texts = _explode_candidate_spans(
                written(texts.join(candidates_by_doc, _DOC_KEY), texts_path),
                window_words,
            )
            distinct_spans = written(
                _deduplicate_spans(span_texts), f"{folder}/wordings"
            )
        originals_by_doc = _group_spans_by_document(
            _find_original_windows(distinct_spans, window_words, f"{folder}/contested"),
            "originals",
        )
        spans_by_doc = written(
            candidates_by_doc.join(originals_by_doc, _DOC_KEY, "left")
        )
    return _remove_duplicate_windows(
        texts.join(spans_by_doc, _DOC_KEY, "left"), window_words
    )


def _find_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return each span's document key, start word, window count, anchor, and whether the anchor repeats within it.

    A span includes any intervening windows with other anchors; otherwise its own anchor would be counted twice.
    Spans may therefore overlap, but only if their anchors differ.
    """

    def find_batch_spans(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"])
        window_counts = np.maximum(np.diff(words.offsets) - width + 1, 0)
        runs = compute_window_anchors(
            words.hashes(), concat_ranges(words.offsets[:-1], window_counts), width
        )
        anchor_order = np.argsort(
            dictionary_encode(pa.array(runs.names))[1], kind="stable"
        )
        starts, counts, anchors, positions = (values[anchor_order] for values in runs)

        ends = starts + counts
        doc_idx = np.searchsorted(words.offsets, starts, "right") - 1
        position_changed = np.diff(positions, prepend=-1) != 0
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = position_changed[1:] & (
            (anchors[1:] != anchors[:-1])
            | (doc_idx[1:] != doc_idx[:-1])
            | (starts[1:] > ends[:-1])
        )
        bounds = np.flatnonzero(is_boundary)
        first_runs = bounds[:-1]
        last_runs = bounds[1:] - 1
        keys = [batch[name].take(doc_idx[first_runs]) for name in _DOC_KEY]
        first_words = starts[first_runs] - words.offsets[doc_idx[first_runs]]
        span_lengths = ends[last_runs] - starts[first_runs]
        return [
            *keys,
            first_words,
            span_lengths,
            anchors[first_runs].view(np.int64),
            segment_sums(position_changed, bounds) > 1,
        ]

    return map_slices(
        texts.select(*_DOC_KEY, "text"),
        find_batch_spans,
        _SPAN_SCHEMA,
        max_bytes=_MAX_SLICE_BYTES,
    )


def _find_repeated_anchors(spans: DataFrame, path: str) -> DataFrame:
    """Return the anchors that occur more than once, materialized so that Spark can split a skewed join on them."""
    occurrences = F.sum(when(col("periodic"), 2).otherwise(1)).alias("occurrences")
    return written(
        spans.groupBy("anchor")
        .agg(occurrences)
        .filter("occurrences > 1")
        .select("anchor"),
        path,
    )


def _group_spans_by_document(spans: DataFrame, name: str) -> DataFrame:
    """Collect each document's spans into an array, whose size is bounded by the length of the text."""
    span = struct(*(column for column in spans.columns if column not in _DOC_KEY))
    return spans.groupBy(*_DOC_KEY).agg(collect_set(span).alias(name))


def _explode_candidate_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per candidate span in ``suspects``, with the space-joined ``words`` that its windows cover."""

    def extract_span_texts(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"])
        joined, offsets = words.single_spaced()
        doc_idx, first_words, window_counts = _locate_spans(batch["suspects"], words)
        byte_ranges = zip(
            offsets[first_words].data,
            (offsets[first_words + window_counts + width - 1] - 1).data,
        )
        span_texts = pa.array(
            [joined[start:end] for start, end in byte_ranges], pa.binary()
        )
        fields = map(
            batch["suspects"].flatten().field,
            ("start", "windows", "anchor", "periodic"),
        )
        return [*(batch[name].take(doc_idx) for name in _DOC_KEY), *fields, span_texts]

    schema = f"{_SPAN_SCHEMA}, words string"
    return map_slices(
        texts.select(*_DOC_KEY, "text", "suspects"),
        extract_span_texts,
        schema,
        max_bytes=_MAX_SLICE_BYTES,
    )


def _deduplicate_spans(spans: DataFrame) -> DataFrame:
    """Deduplicate spans by content, keeping the first occurrence."""
    dedup_key = ("anchor", "windows", "periodic", "words")
    return (
        spans.groupBy(*dedup_key)
        .agg(F.min(struct(*_DOC_KEY, "start")).alias("first"))
        .select("first.*", *dedup_key)
    )


def _find_original_windows(
    distinct_spans: DataFrame, width: int, folder: str
) -> DataFrame:
    """Return the first occurrence of each window per ``anchor``, as ranges given by ``start`` and ``windows``.

    If no other span shares a span's anchor, all its windows are first occurrences, unless it is periodic and therefore
    repeats its own windows.
    """
    repeated_anchors = _find_repeated_anchors(
        distinct_spans, f"{folder}/anchors"
    ).withColumn("contested", lit(True))
    flagged_spans = distinct_spans.join(repeated_anchors, "anchor", "left").withColumn(
        "words", when(col("contested"), col("words"))
    )
    # Materialize here, or Spark would reuse the join's partitioning and compare all windows of an anchor in one task.
    flagged_spans = written(flagged_spans.drop("contested"), f"{folder}/wordings")
    windows = (
        flagged_spans.filter(isnotnull("words"))
        .withColumn("words", explode(array(split("words", " "))))
        .withColumn("shift", explode(sequence(lit(0), col("windows") - 1)))
        .withColumns(
            {
                "start": col("start") + col("shift"),
                "windows": lit(1),
                "periodic": lit(False),
                "words": concat_ws(" ", F.slice("words", col("shift") + 1, width)),
            }
        )
    )
    unique_anchor_spans = flagged_spans.filter(isnull("words"))
    return unique_anchor_spans.unionByName(_deduplicate_spans(windows)).select(
        *_DOC_KEY, "anchor", "start", "windows"
    )


def _remove_duplicate_windows(texts: DataFrame, width: int) -> DataFrame:
    """Remove windows covered by more spans in ``suspects`` than in ``originals``, along with trailing whitespace."""

    def deduplicate_batch(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"])
        text_offsets = to_byte_buffer(batch["text"])[1]
        size = len(words.starts)
        candidate_counts, original_counts = (
            _coverage_counts(*_locate_spans(batch[name], words)[1:], size)
            for name in ("suspects", "originals")
        )
        is_removed = (
            _coverage_counts(
                np.flatnonzero(candidate_counts > original_counts), width, size
            )
            > 0
        )

        continues_range = np.zeros(size + 1, bool)
        continues_range[1:-1] = is_removed[1:] & is_removed[:-1]
        continues_range[words.offsets] = False
        starts = np.flatnonzero(is_removed & ~continues_range[:-1])
        ends = np.flatnonzero(is_removed & ~continues_range[1:]) + 1
        doc_idx = np.searchsorted(words.offsets, starts, "right") - 1
        range_offsets = np.searchsorted(starts, words.offsets)
        word_ranges = pa.StructArray.from_arrays(
            [x - words.offsets[doc_idx] for x in (starts, ends)], ["start", "end"]
        )

        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[ends], text_offsets[doc_idx + 1]
        )
        byte_counts = byte_ends - words.starts[starts]
        remaining_bytes = np.delete(
            words.data, concat_ranges(words.starts[starts], byte_counts)
        )
        return [
            batch["doc_id"],
            to_binary_array(
                remaining_bytes,
                text_offsets - lengths_to_offsets(byte_counts)[range_offsets],
            ),
            np.diff(words.offsets),
            segment_sums(is_removed, words.offsets),
            pa.ListArray.from_arrays(range_offsets, word_ranges),
        ]

    schema = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
    return map_slices(
        texts.select("doc_id", "text", "suspects", "originals"),
        deduplicate_batch,
        schema,
        max_bytes=_MAX_SLICE_BYTES,
    )


def _locate_spans(
    spans: pa.ListArray, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index, first word index within the batch, and window count."""
    doc_idx = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    flat = spans.flatten()
    return (
        doc_idx,
        words.offsets[doc_idx] + flat.field("start").to_numpy(),
        flat.field("windows").to_numpy(),
    )


def _coverage_counts(
    starts: np.ndarray, lengths: np.ndarray | int, size: int
) -> np.ndarray:
    """Count how many ranges cover each of ``size`` positions."""
    start_counts, end_counts = (
        np.bincount(positions, minlength=size + 1)
        for positions in (starts, starts + lengths)
    )
    return np.cumsum(start_counts - end_counts)[:-1]


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark delete each step's shuffle files once its output is written, to limit disk usage."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
