r"""Vectorized pre-tokenization for byte-level BPE, splitting a whole batch of texts into words at once.

Equivalent to matching ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. Whether a
match starts at a character depends only on a few adjacent characters, so array comparisons can replace the regex.
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers import pre_tokenizers

from deedbook.llm.batches import concat_ranges

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# One representative per class: letter, number and symbol. A character takes the class of the representative
# it forms a single pre-token with, or is whitespace if there is none.
_CLASS_MEMBERS = "a1!"
_WHITE_SPACE = len(_CLASS_MEMBERS)


def find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the word byte offsets of the UTF-8 texts delimited by ``offsets``. Each special token is its own word."""
    special_starts, special_ends = _find_special_tokens(data, offsets, special_tokens)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[np.concatenate([offsets, special_starts, special_ends])] = True

    classes = _byte_classes(data)
    is_whitespace = classes == _WHITE_SPACE
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))

    # Split the last whitespace character before a word from the rest of the whitespace run.
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    )
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, start=1):
            matches = matches[~is_hard_boundary[matches + distance]]
            matches = matches[data[matches + distance] == letter]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True

    is_boundary[
        concat_ranges(special_starts + 1, special_ends - special_starts - 1)
    ] = False
    return np.flatnonzero(is_boundary)


def _find_special_tokens(
    data: np.ndarray, offsets: np.ndarray, tokens: Collection[bytes]
) -> np.ndarray:
    """Return the start and end offsets of the leftmost-longest special token matches within each text."""
    spans = []
    if tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
        )
        spans = [
            match.span()
            for bounds in pairwise(offsets.tolist())
            for match in pattern.finditer(data.data, *bounds)
        ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    classes = _character_classes(range(0x80))[data & 0x7F]
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct = np.unique(code_points)
    char_classes = _character_classes(distinct.tolist())[
        np.searchsorted(distinct, code_points)
    ]
    classes[non_ascii] = char_classes[np.cumsum(data[non_ascii] >= 0xC0) - 1]
    return classes


def _character_classes(code_points: Collection[int]) -> np.ndarray:
    """Classify code points using the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(char: str) -> int:
        matching_classes = (
            i
            for i, member in enumerate(_CLASS_MEMBERS)
            if len(pre_tokenize(member + char)) == 1
        )
        return next(matching_classes, _WHITE_SPACE)

    return np.array([classify(chr(code_point)) for code_point in code_points], np.uint8)
