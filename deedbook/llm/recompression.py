"""Compute anchors for sliding word windows using recompression (Jeż, 2015).

Recompression shortens a sequence level by level. Each level first replaces every run of a repeated symbol with a new
symbol. It then randomly partitions the symbols into left and right sets, and replaces every adjacent left-right pair
with a new symbol. A symbol is identified by a hash of its children, so all tasks assign the same identifiers without
sharing a dictionary.

Only a window's two boundary symbols can depend on the surrounding words. Trimming them at each level leaves the
window's interior, which is independent of context. The window's anchor is the widest symbol taken from the interior
before it becomes empty. Identical windows therefore have identical anchors, and adjacent windows usually share one.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np

from deedbook.llm.batches import GOLDEN_RATIO, splitmix64

# Number of words hashed to identify an anchor, counted from its start, or back from its end if they would overrun the
# window. A narrow symbol alone would repeat by chance, and a wide one keeps the hash of the symbol it was built from.
_CONTEXT_WORDS = 8


class _SymbolSequence(NamedTuple):
    """A sequence of symbols, stored as hashes (``names``) and word offsets."""

    names: np.ndarray
    offsets: np.ndarray


class _Peeling(NamedTuple):
    """Maps an interior spanning symbols ``a`` to ``b`` to the possibly empty range ``first[a]`` to ``last[b]``."""

    first: np.ndarray
    last: np.ndarray

    def then(self, other: "_Peeling") -> "_Peeling":
        return _Peeling(
            np.append(other.first, len(other.first))[self.first],
            np.append(other.last, -1)[self.last],
        )


class Anchors(NamedTuple):
    """Runs of consecutive windows that share an anchor: first window, window count, anchor hash and anchor position."""

    starts: np.ndarray
    counts: np.ndarray
    names: np.ndarray
    places: np.ndarray


def compute_window_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> Anchors:
    """Compute anchors from 64-bit word hashes for the windows at ``starts``, which must be ascending.

    An anchor's hash and its position relative to the window depend only on the words in that window.
    """
    widest = _widest_symbols(word_hashes, starts, width)
    context_words = min(_CONTEXT_WORDS, (width + 1) // 2)
    positions = widest & 0xFFFFFFFF
    positions = np.where(
        positions - starts <= width - context_words,
        positions,
        positions + (widest >> 56) - context_words,
    )
    run_starts = np.flatnonzero(
        (np.diff(positions, prepend=-1) != 0) | (np.diff(starts, prepend=-1) > 1)
    )
    positions = positions[run_starts]
    hashes = splitmix64(
        reduce(
            _combine_hashes,
            (word_hashes[positions + offset] for offset in range(context_words)),
        )
    )
    return Anchors(
        starts[run_starts], np.diff(run_starts, append=len(starts)), hashes, positions
    )


def _widest_symbols(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return each window's widest interior symbol, packed into an int64 as width, tie-break hash bits and position."""
    result, widest = np.empty(len(starts), np.int64), np.zeros(len(starts), np.int64)
    windows, first, last = np.arange(len(starts)), starts, starts + width - 1
    levels = _recompress(word_hashes)
    while len(windows):
        (hashes, offsets), peeling = next(levels)
        packed = (
            np.minimum(np.diff(offsets), 127) << 56
            | (hashes >> 40).view(np.int64) << 32
            | offsets[:-1]
        )
        widest = np.maximum(widest, np.maximum(packed[first], packed[last]))
        first, last = peeling.first[first], peeling.last[last]
        if (first > last).any():
            result[windows], active = widest, np.flatnonzero(first <= last)
            windows, first, last, widest = (
                values[active] for values in (windows, first, last, widest)
            )
    return result


def _recompress(word_hashes: np.ndarray) -> Iterator[tuple[_SymbolSequence, _Peeling]]:
    """Yield each level's symbols and the mapping of interiors to the next level. The generator is infinite."""
    symbols = _SymbolSequence(word_hashes, np.arange(len(word_hashes) + 1))
    for level in count():
        run_compressed, run_peeling = _compress_runs(symbols, word_hashes, level)
        pair_compressed, pair_peeling = _compress_pairs(run_compressed, level)
        yield symbols, run_peeling.then(pair_peeling)
        symbols = pair_compressed


def _compress_runs(
    symbols: _SymbolSequence, word_hashes: np.ndarray, level: int
) -> tuple[_SymbolSequence, _Peeling]:
    """Replace each run of a repeated symbol with a single symbol.

    Once a window's outer words are trimmed, the word next to its interior can rule out a run crossing the boundary.
    """
    hashes, offsets = symbols
    first_words = word_hashes[offsets[:-1]]
    last_words = word_hashes[offsets[1:] - 1]
    can_merge_left = (last_words == np.roll(last_words, 1)) | (level == 0)
    can_merge_right = (first_words == np.roll(first_words, -1)) | (level == 0)
    bounds, peeling = _merge_adjacent(
        can_merge_left, can_merge_right, hashes[1:] == hashes[:-1]
    )
    new_hashes = hashes[bounds[:-1]]
    run_lengths = np.diff(bounds)
    runs = np.flatnonzero(run_lengths > 1)
    new_hashes[runs] = splitmix64(
        _combine_hashes(new_hashes[runs], run_lengths[runs].view(np.uint64))
    )
    return _SymbolSequence(new_hashes, offsets[bounds]), peeling


def _compress_pairs(
    symbols: _SymbolSequence, level: int
) -> tuple[_SymbolSequence, _Peeling]:
    hashes, offsets = symbols
    is_right = hashes & np.uint64(1 << level % 64) > 0
    bounds, peeling = _merge_adjacent(is_right, ~is_right, True)
    new_hashes = hashes[bounds[:-1]]
    pairs = np.flatnonzero(np.diff(bounds) > 1)
    new_hashes[pairs] = splitmix64(
        _combine_hashes(new_hashes[pairs], hashes[bounds[pairs] + 1])
    )
    return _SymbolSequence(new_hashes, offsets[bounds]), peeling


def _merge_adjacent(
    can_merge_left: np.ndarray,
    can_merge_right: np.ndarray,
    compatible: np.ndarray | bool,
) -> tuple[np.ndarray, _Peeling]:
    """Merge compatible neighbours where both allow it. Return the new boundaries (as input indices) and the peeling."""
    is_boundary = np.concatenate(
        [[True], ~(can_merge_right[:-1] & can_merge_left[1:] & compatible), [True]]
    )
    new_indices = is_boundary[:-1].astype(np.int64).cumsum() - 1
    return np.flatnonzero(is_boundary), _Peeling(
        new_indices + can_merge_left, new_indices - can_merge_right
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left * np.uint64(GOLDEN_RATIO) + right
