"""Token counts for a SentencePiece BPE model, with merges vectorised across all words in a batch.

The distinct words of a batch are stored in one ragged array of symbols. In each iteration every word merges its
lowest-ranked pair, the leftmost on a tie. A word with no mergeable pair is removed and its remaining symbols counted.
"""

import heapq
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from deedbook.llm.batches import (
    to_binary_array,
    dictionary_encode,
    to_byte_buffer,
    select_id_and_text,
    map_slices,
    lengths_to_offsets,
    segment_sums,
)

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"
_NO_RANK = np.iinfo(np.int32).max
_MAX_SLICE_BYTES = 8 * 2**20

# The vectorised path rescans all of a word's symbols on every merge, so longer words use an equivalent heap-based path.
_MAX_VECTORIZED_SYMBOLS = 512


@dataclass(frozen=True)
class PieceBpe:
    """A BPE vocabulary. A symbol is a piece id, or ``size`` plus the byte length of an out-of-vocabulary character.

    ``pair_ranks`` and ``pair_results`` are aligned with ``pairs``, and ``character_symbols`` with ``characters``. Each
    ends with a sentinel for failed lookups. ``neighbours`` holds the character pairs that are adjacent in some piece.
    """

    size: int
    characters: pd.Index
    character_symbols: np.ndarray
    neighbours: pd.Index
    pairs: pd.Index
    pair_ranks: np.ndarray
    pair_results: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> "PieceBpe":
        """Load a BPE model. Raises ValueError unless it has byte fallback, splits on spaces and does not normalise."""
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in range(size)
            if not any(check(piece_id) for check in reserved_checks)
        )
        ids = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        probe = " A  ﬁ\t"
        if (
            not model.is_byte(model.piece_to_id("<0x00>"))
            or model.normalize(probe).replace(_SPACE_MARK, " ") != f" {probe}"
            or any(
                " " in piece.lstrip(" ") or not ids.keys() >= set(piece)
                for piece in ids
            )
        ):
            raise ValueError(
                f"{path} must fall back to bytes, split at spaces and not normalise texts"
            )

        characters = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        neighbours = {
            _pack_pair(ids[left], ids[right])
            for piece in ids
            for left, right in pairwise(piece)
        }
        merges = {
            _pack_pair(ids[piece[:split]], ids[piece[split:]]): piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        ranks = np.unique(
            [-model.get_score(piece_id) for piece_id in merges.values()],
            return_inverse=True,
        )[1]
        return cls(
            size=size,
            characters=pd.Index(list(characters)),
            character_symbols=np.array([*characters.values(), -1]),
            neighbours=pd.Index(list(neighbours)),
            pairs=pd.Index(list(merges)),
            pair_ranks=np.append(ranks, _NO_RANK),
            pair_results=np.array([*merges.values(), -1]),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text. Non-empty texts are prefixed with a space, and each run of spaces starts a word."""
        data, offsets = to_byte_buffer(pc.replace_substring(texts, _SPACE_MARK, " "))
        non_empty = offsets[:-1] < offsets[1:]
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(non_empty)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words, word_indices = dictionary_encode(to_binary_array(data, word_offsets))
        return segment_sums(
            self._count_words(words)[word_indices],
            np.searchsorted(word_offsets, offsets),
        )

    def _count_words(self, words: pa.Array) -> np.ndarray:
        """Count tokens per word. Splitting where no piece can span keeps segments short in scripts without spaces."""
        data, offsets = to_byte_buffer(words)
        character_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
        symbols = self.character_symbols[self.characters.get_indexer(code_points)]
        symbols = np.where(symbols < 0, self.size + np.diff(character_offsets), symbols)
        word_offsets = np.searchsorted(character_offsets, offsets)

        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self.neighbours.get_indexer(_pack_pair(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[word_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        lengths = np.diff(bounds)

        # A single-symbol segment is one token, or one token per byte if it is out of vocabulary.
        counts = np.maximum(symbols[bounds[:-1]] - self.size, 1)
        is_vectorized = (lengths > 1) & (lengths <= _MAX_VECTORIZED_SYMBOLS)
        counts[is_vectorized] = self._merge_in_step(
            symbols[np.repeat(is_vectorized, lengths)], lengths[is_vectorized]
        )
        long_idx = np.flatnonzero(lengths > _MAX_VECTORIZED_SYMBOLS)
        if len(long_idx):
            merges = dict(
                zip(
                    self.pairs.tolist(),
                    zip(self.pair_ranks.tolist(), self.pair_results.tolist()),
                )
            )
            counts[long_idx] = [
                _merge_from_heap(symbols[bounds[i] : bounds[i + 1]].tolist(), merges)
                for i in long_idx
            ]
        return segment_sums(counts, np.searchsorted(bounds, word_offsets))

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges to all sequences of a ragged array at once and return the token count of each."""
        token_counts = lengths.copy()
        active = np.arange(len(lengths))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            pair_idx = self.pairs.get_indexer(_pack_pair(symbols, np.roll(symbols, -1)))
            pair_idx[offsets[1:] - 1] = -1
            best = np.minimum.reduceat(
                _pack_pair(self.pair_ranks[pair_idx], np.arange(len(symbols))),
                offsets[:-1],
            )
            has_merge = best >> 32 != _NO_RANK
            merge_positions = best[has_merge] & 0xFFFFFFFF
            symbols[merge_positions] = self.pair_results[pair_idx[merge_positions]]
            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[merge_positions + 1] = False
            symbols = symbols[keep_mask]
            lengths = lengths[has_merge] - 1
            active = active[has_merge]
            token_counts[active] = lengths
        return token_counts


def count_tokens(docs: DataFrame, vocabulary: PieceBpe) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, matching SentencePiece without BOS or EOS tokens.

    Null or empty texts have zero tokens, texts are never truncated, and special token strings count as plain text. Null
    and duplicate ids pass through, extra columns are ignored, and empty input returns no rows. No shuffle is needed.
    """

    def count_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            pc.binary_length(batch["text"]),
            vocabulary.count(batch["text"]),
        ]

    return map_slices(
        select_id_and_text(docs),
        count_batch,
        "doc_id long, n_bytes long, n_tokens long",
        max_bytes=_MAX_SLICE_BYTES,
    )


def _pack_pair(high: int | np.ndarray, low: int | np.ndarray) -> int | np.ndarray:
    """Pack two 32-bit integers into one 64-bit key that preserves the pair's sort order."""
    return high << 32 | low


def _merge_from_heap(
    symbols: list[int | None], merges: dict[int, tuple[int, int]]
) -> int:
    """Merge one sequence using a heap and return its token count. ``merges`` maps each pair to its rank and result."""
    size = len(symbols)
    prev_idx = list(range(-1, size))
    next_idx = list(range(1, size + 1))
    heap = []

    def push_candidate(left: int, right: int) -> None:
        if (
            left >= 0
            and right < size
            and (merge := merges.get(_pack_pair(symbols[left], symbols[right])))
        ):
            heapq.heappush(
                heap, (merge[0], left, right, symbols[left], symbols[right], merge[1])
            )

    for i in range(size):
        push_candidate(i, i + 1)
    while heap:
        _, left, right, left_symbol, right_symbol, merged = heapq.heappop(heap)
        if symbols[left] == left_symbol and symbols[right] == right_symbol:
            symbols[left], symbols[right] = merged, None
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            push_candidate(prev_idx[left], left)
            push_candidate(left, next_idx[left])
    return size - symbols.count(None)
