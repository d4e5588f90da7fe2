"""Task-level text processing on size-bounded Arrow batches, viewed as flat NumPy arrays with offsets."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedbook.llm.corpus import text_or_empty

MAX_SLICE_BYTES = 4 * 2**20

# The fractional part of the golden ratio in 64 bits, whose multiples are evenly distributed.
GOLDEN_RATIO = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words in a batch of texts, stored as byte ranges in ``data`` with per-text offsets into the word list."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def as_array(self) -> pa.Array:
        bounds = np.append(
            np.stack([self.starts, self.ends], axis=1).ravel(), len(self.data)
        )
        return to_binary_array(self.data, bounds).take(np.arange(0, len(bounds) - 1, 2))

    def hashes(self) -> np.ndarray:
        """Hash each word to 64 bits by mixing each 8-byte block with the remaining length and summing the results."""
        block_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        counts = (self.ends - self.starts + 7) // 8
        starts = np.repeat(self.starts, counts) + 8 * concat_ranges(
            np.zeros_like(counts), counts
        )
        remaining_bytes = (np.repeat(self.ends, counts) - starts).view(np.uint64)
        blocks = block_view[starts] << 64 - 8 * np.minimum(remaining_bytes, 8)
        return segment_sums(
            splitmix64(blocks + remaining_bytes * np.uint64(GOLDEN_RATIO)),
            lengths_to_offsets(counts),
        )

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Concatenate the words with one space after each, and return the bytes and word offsets."""
        empty = pa.scalar(b"", pa.large_binary())
        space = pa.scalar(b" ", pa.large_binary())
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(self.as_array(), empty, space)
        )
        return data.tobytes(), offsets


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text``, replacing null text with '' and invalid UTF-8 with U+FFFD."""
    return docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    size_col: str = "text",
    max_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch slice without a shuffle. It must return the columns of ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size_col, max_bytes):
            yield pa.record_batch(list(func(batch)), names=arrow_schema.names).cast(
                arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    size_col: str = "text",
    max_bytes: int = MAX_SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` in ``size_col``. An oversized value gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[size_col]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the segments of ``data`` between consecutive byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct values and each input value's index into it."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    data, offsets = to_byte_buffer(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets, which must cover the whole array. Empty segments sum to zero."""
    non_empty = offsets[:-1] < offsets[1:]
    totals = np.add.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros(len(non_empty), totals.dtype)
    result[non_empty] = totals
    return result


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a seeded bijective hash of unsigned 64-bit integers."""
    values = values + np.uint64((seed + 1) * GOLDEN_RATIO % 2**64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
