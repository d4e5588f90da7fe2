"""Byte-level BPE encoding and decoding, with a trie-based encoder.

Removing the last token of a BPE encoding leaves the encoding of the remaining prefix, so storing the last token of
each prefix is enough to recover all of their encodings. Each task builds a trie of the distinct words in a batch,
computes these last tokens in a depth-first traversal, and backtracks from each word's node to get its encoding.
Shared prefixes are encoded only once.

Token ids are stored as ``binary``, four little-endian bytes each. Read them with ``numpy.frombuffer(ids, "<u4")``.
"""

import json
from array import array
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from deedbook.llm.batches import (
    to_binary_array,
    dictionary_encode,
    to_byte_buffer,
    select_id_and_text,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
)
from deedbook.llm.pretokens import find_word_boundaries

ID_TYPE = np.dtype("<u4")

# Larger slices would share more words and prefixes, but a task needs about 20 times the slice size in memory.
_MAX_SLICE_BYTES = 2 * 2**20
_NO_TOKEN = -1

# Bytes that map to themselves in a vocabulary file. The rest map to U+0100 and up, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class _Trie(NamedTuple):
    """Trie nodes in depth-first order, numbered from 1 (the root is 0), and the terminal node of each word."""

    depths: np.ndarray
    labels: np.ndarray
    word_nodes: np.ndarray


@dataclass(frozen=True)
class ByteBpe:
    """A BPE vocabulary. ``ranks`` and ``right_parts`` describe the merge that produced each token (-1 if none)."""

    spellings: list[bytes]
    byte_tokens: np.ndarray
    merges: dict[tuple[int, int], int]
    ranks: list[int]
    right_parts: list[int]
    special_tokens: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Read a JSON file of the tokenizers library. Raises ValueError unless it holds a plain byte-level BPE."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        vocab = config["model"]["vocab"]
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        unprintable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        byte_decoder = dict(enumerate(unprintable, start=0x100))
        base_tokens = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        }
        by_id = {
            token_id: piece
            for tokens in (base_tokens, special_tokens)
            for piece, token_id in tokens.items()
        }
        pieces = [by_id.get(token_id, b"") for token_id in range(max(by_id) + 1)]

        merges = {}
        ranks = [_NO_TOKEN] * len(pieces)
        right_parts = [_NO_TOKEN] * len(pieces)
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            merged = vocab[left + right]
            if ranks[merged] >= 0 or any(
                len(part) > 1 and ranks[vocab[part]] < 0 for part in (left, right)
            ):
                raise ValueError(
                    f"{path}: every token must be made by one merge, after those of its parts"
                )
            merges[vocab[left], vocab[right]], ranks[merged], right_parts[merged] = (
                merged,
                rank,
                vocab[right],
            )
        byte_tokens = np.array(
            [base_tokens[bytes([byte])] for byte in range(256)], np.int32
        )
        return cls(pieces, byte_tokens, merges, ranks, right_parts, special_tokens)

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(texts)
        bounds = find_word_boundaries(data, offsets, self.special_tokens)
        words, word_indices = dictionary_encode(to_binary_array(data, bounds))
        ids, id_offsets = to_byte_buffer(self._encode_words(words).take(word_indices))
        return to_binary_array(ids, id_offsets[np.searchsorted(bounds, offsets)])

    def decode(self, encodings: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(encodings.fill_null(b""))
        ids = np.minimum(data.view(ID_TYPE), len(self.spellings))
        text_bytes, token_offsets = to_byte_buffer(
            pa.array([*self.spellings, b""], pa.large_binary()).take(ids)
        )
        texts = to_binary_array(text_bytes, token_offsets[offsets // ID_TYPE.itemsize])
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        trie = _build_trie(words)
        last_tokens, backpointers = self._walk(trie)
        for piece, token in self.special_tokens.items():
            nodes = trie.word_nodes[
                pc.indices_nonzero(pc.equal(words, piece)).to_numpy()
            ]
            last_tokens[nodes], backpointers[nodes] = token, 0
        return _backtrack_tokens(trie.word_nodes, last_tokens, backpointers)

    def _walk(self, trie: _Trie) -> tuple[np.ndarray, np.ndarray]:
        """Return the last token of each node's prefix and a backpointer to the ancestor where that token starts.

        Starting from the node's byte, the token is repeatedly merged with a suffix of the preceding token.
        """
        lengths = [len(piece) for piece in self.spellings]
        merge_cache: list[dict[int, int]] = [{} for _ in lengths]
        height = int(trie.depths.max(initial=0)) + 1
        path_tokens = [0] * height
        path_nodes = [0] * height
        last_tokens = array("i", [0])
        backpointers = array("i", [0])
        for node, (depth, token) in enumerate(
            zip(trie.depths.data, self.byte_tokens[trie.labels].data), start=1
        ):
            start = depth - 1
            while start:
                prev_token = path_tokens[start]
                cached_merges = merge_cache[token]
                merged = cached_merges.get(prev_token)
                if merged is None:
                    merged = cached_merges[prev_token] = self._first_merge_across(
                        prev_token, token
                    )
                if merged == _NO_TOKEN:
                    break
                token, start = merged, depth - lengths[merged]
            path_tokens[depth], path_nodes[depth] = token, node
            last_tokens.append(token)
            backpointers.append(path_nodes[start])
        return np.asarray(last_tokens), np.asarray(backpointers)

    def _first_merge_across(self, prev_token: int, token: int) -> int:
        """Return the result of the first merge of ``token`` with a prefix ending in ``prev_token``, or ``_NO_TOKEN``.

        As the prefix is merged, its last token is each nested right part of ``prev_token`` in turn, shortest first.
        ``token`` merges with the first part for which that merge ranks ahead of the one that would consume the part.
        """
        first_merge = _NO_TOKEN
        consumed_at_rank = len(self.merges)
        while prev_token != _NO_TOKEN:
            merged = self.merges.get((prev_token, token))
            if merged is not None and self.ranks[merged] < consumed_at_rank:
                first_merge = merged
            prev_token, consumed_at_rank = (
                self.right_parts[prev_token],
                self.ranks[prev_token],
            )
        return first_merge


def encode_texts(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching ``tokenizers`` with ``add_special_tokens=False``.

    Null or empty text produces no ids, and text is never truncated. Special token strings in the text are encoded as
    those tokens. Null and duplicate document ids are passed through, extra columns are dropped, and empty input
    returns no rows. No shuffle is required.
    """

    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        return [batch["doc_id"], vocabulary.encode(batch["text"])]

    return map_slices(
        select_id_and_text(docs),
        encode,
        "doc_id long, ids binary",
        max_bytes=_MAX_SLICE_BYTES,
    )


def decode_ids(encoded: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Decode ``ids``, including special tokens, into a ``text`` column that replaces any existing one.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    encoded = encoded.drop("text")
    schema = StructType([*encoded.schema, StructField("text", StringType())])
    return map_slices(
        encoded,
        lambda batch: [*batch.columns, vocabulary.decode(batch["ids"])],
        schema,
        "ids",
    )


def _build_trie(words: pa.Array) -> _Trie:
    """Insert distinct, non-empty words in sorted order, adding a node for each byte after the common prefix."""
    order = pc.sort_indices(words).to_numpy()
    data, offsets = to_byte_buffer(words.take(order))
    starts, lengths = offsets[:-1], np.diff(offsets)
    prefix_lens = np.zeros(len(order), np.int64)
    active = np.arange(1, len(order))
    while len(active):
        depth, previous = prefix_lens[active], active - 1
        matches = (depth < lengths[previous]) & (
            data[starts[active] + depth] == data[starts[previous] + depth]
        )
        active = active[matches]
        prefix_lens[active] += 1
    suffix_lens = lengths - prefix_lens
    word_nodes = np.empty(len(order), np.int64)
    word_nodes[order] = np.cumsum(suffix_lens)
    return _Trie(
        concat_ranges(prefix_lens + 1, suffix_lens),
        data[concat_ranges(starts + prefix_lens, suffix_lens)],
        word_nodes,
    )


def _backtrack_tokens(
    nodes: np.ndarray, last_tokens: np.ndarray, backpointers: np.ndarray
) -> pa.Array:
    """Return the token ids on the path from the root to each node."""
    counts = np.minimum(np.arange(len(last_tokens)), 1)
    ancestors = backpointers
    while ancestors.any():
        counts = counts + counts[ancestors]
        ancestors = ancestors[ancestors]
    offsets = lengths_to_offsets(counts[nodes])
    ids = np.empty(offsets[-1], ID_TYPE)
    positions = offsets[1:] - 1
    while len(nodes):
        ids[positions] = last_tokens[nodes]
        nodes = backpointers[nodes]
        nodes, positions = nodes[nodes > 0], positions[nodes > 0] - 1
    return to_binary_array(ids, offsets * ID_TYPE.itemsize)


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    )
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
