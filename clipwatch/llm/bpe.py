"""Byte-level BPE encoding and decoding from a ranks file, using a segment tree to select each merge."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from clipwatch.llm.batches import (
    RaggedArray,
    map_texts,
    lengths_to_offsets,
    cache_per_worker,
    ranges,
    iter_row_slices,
)
from clipwatch.llm.words import WordCache

# Pre-tokenization pattern: splits text into the pieces that byte-level BPE encodes independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOMBSTONE = -1
_LOW_BITS = 32
_NO_RANK = 1 << 30
_NO_PAIR = _NO_RANK << _LOW_BITS
# One vectorized merge step costs as much as this many scalar merges.
_MIN_VECTORIZED_PIECES = 16


def encode_texts(
    docs: DataFrame, ranks_path: str, round_trip: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, without special tokens.

    Each line of the ranks file holds a base64-encoded token and its rank, which is also its id. ``round_trip`` adds
    a ``decoded`` column with the ids decoded back to bytes. Null or empty text produces an empty array. The output
    has one row per input row, including duplicates, and requires no shuffle. Texts and pieces are never truncated,
    extra columns are ignored, and empty input produces empty output.
    """
    ranks = read_ranks(ranks_path)
    schema = "ids ARRAY<INT>" + ", decoded BINARY" * round_trip
    get_codec = cache_per_worker(docs.sparkSession, _build_codec, ranks)

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        encoder, token_bytes = get_codec()
        ids = encoder(texts)
        return {"ids": ids.to_lists()} | (
            {"decoded": _decode(ids, token_bytes)} if round_trip else {}
        )

    return map_texts(docs, encode_batch, schema)


def decode_ids(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and the bytes ``decoded`` from its ``ids``, which may not be valid UTF-8.

    A null ``ids`` array is treated as empty. Null and out-of-vocabulary ids decode to U+FFFD.
    """
    get_token_bytes = cache_per_worker(
        encoded_df.sparkSession, _spellings, read_ranks(ranks_path)
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for rows in iter_row_slices(lengths):
                ids = RaggedArray(
                    batch["ids"][rows].flatten().fill_null(-1).to_numpy(),
                    lengths_to_offsets(lengths[rows]),
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "decoded": _decode(ids, get_token_bytes()),
                    }
                )

    input_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "cast(ids AS ARRAY<INT>) AS ids"
    )
    return input_df.mapInArrow(decode_batches, "doc_id BIGINT, decoded BINARY")


def read_ranks(path: str) -> dict[bytes, int]:
    fields = Path(path).read_bytes().split()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is no byte-level vocabulary: it lacks a single byte")
    return ranks


def build_pretokenizer() -> Callable[[str], list[str]]:
    """Return a function that splits text into pieces using ``SPLIT_PATTERN``.

    Non-ASCII text goes through the ``tokenizers`` library, because ``regex`` recognizes newer Unicode letters that
    the tokenizers do not.
    """
    split_ascii = regex.compile(SPLIT_PATTERN).findall
    split_unicode = pre_tokenizers.Split(
        Regex(SPLIT_PATTERN), "isolated"
    ).pre_tokenize_str
    return lambda text: (
        split_ascii(text)
        if text.isascii()
        else [piece for piece, _ in split_unicode(text)]
    )


class PieceEncoder:
    """Encodes a piece in O(n log n) by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    Leaf ``i`` of a piece's segment tree holds the rank of the pair that starts at byte ``i``, with ``i`` in its low
    bits to break ties. Internal nodes hold the minimum of their children, so the root identifies the next merge. A
    merge updates three leaves: those of the pair's left and right tokens, and that of the previous live token.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._split = build_pretokenizer()
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            ranks[token[:i]] << _LOW_BITS | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self._rank_of_pair = pair_ranks
        self._pairs = pd.Index(pair_ranks, np.int64)
        self._pair_ranks = np.array([*pair_ranks.values(), _NO_RANK])

    def __call__(self, texts: list[str]) -> RaggedArray:
        pieces_per_text = [self._split(text) for text in texts]
        pieces = [piece.encode() for piece in chain.from_iterable(pieces_per_text)]
        piece_bytes = RaggedArray.of_binary(pa.array(pieces, pa.binary()))
        tokens = self._byte_ids[piece_bytes.values]
        # Pieces that are already in the vocabulary skip merging.
        piece_ids = np.fromiter(
            map(self._ranks.get, pieces, repeat(_TOMBSTONE)), np.int64, len(pieces)
        )
        tokens[(piece_ids != _TOMBSTONE)[piece_bytes.owners]] = _TOMBSTONE
        tokens[piece_bytes.offsets[:-1][piece_ids != _TOMBSTONE]] = piece_ids[
            piece_ids != _TOMBSTONE
        ]
        heights = np.where(piece_ids == _TOMBSTONE, np.frexp(piece_bytes.lengths)[1], 0)
        for height in np.unique(heights[heights > 0]).tolist():
            lengths = piece_bytes.lengths[heights == height]
            positions = ranges(
                piece_bytes.offsets[:-1][heights == height], lengths
            ).values
            is_byte = np.arange(1 << height) < lengths[:, None]
            padded = np.full(is_byte.shape, _TOMBSTONE)
            padded[is_byte] = tokens[positions]
            self._merge(padded, height)
            tokens[positions] = padded[is_byte]
        ids = RaggedArray(
            tokens[tokens != _TOMBSTONE],
            lengths_to_offsets(tokens != _TOMBSTONE)[piece_bytes.offsets],
        )
        return ids.joined(
            lengths_to_offsets(np.fromiter(map(len, pieces_per_text), np.int64))
        )

    def _merge(self, padded: np.ndarray, height: int) -> None:
        """Apply BPE merges in place, vectorized across rows until only a few remain active.

        Every row must end with at least one padding slot.
        """
        n_rows, width = padded.shape
        tokens = padded.ravel()
        positions = np.arange(padded.size)
        next_pos = np.roll(positions, -1)
        prev_pos = np.roll(positions, 1)
        trees = np.full((n_rows, 2 * width), _NO_PAIR)
        trees[:, width:] = self._leaves(tokens, positions, next_pos).reshape(
            n_rows, width
        )
        for level_start in (width >> level for level in range(1, height + 1)):
            children = trees[:, 2 * level_start : 4 * level_start]
            trees[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        nodes = trees.ravel()
        levels = np.arange(height + 1)[:, None]
        tree_offsets = np.arange(n_rows) * 2 * width
        while (
            len(tree_offsets := tree_offsets[nodes[tree_offsets + 1] < _NO_PAIR])
            >= _MIN_VECTORIZED_PIECES
        ):
            ranks, left = np.divmod(nodes[tree_offsets + 1], 1 << _LOW_BITS)
            right = next_pos[left]
            tokens[left], tokens[right] = ranks, _TOMBSTONE
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            # A row's first token is preceded by padding. That update maps to the row's own last leaf, also padding.
            changed = np.concatenate([prev_pos[left], left, right])
            for leaves in self._leaves(tokens, changed, next_pos).reshape(3, -1):
                path = (leaves & (width - 1) | width) >> levels
                nodes[tree_offsets + path] = np.minimum.accumulate(
                    np.vstack([leaves, nodes[tree_offsets + (path[:-1] ^ 1)]])
                )
        for offset in tree_offsets.tolist():
            self._finish(
                *map(
                    memoryview,
                    (nodes[offset : offset + 2 * width], tokens, next_pos, prev_pos),
                )
            )

    def _finish(
        self,
        tree: memoryview,
        tokens: memoryview,
        next_pos: memoryview,
        prev_pos: memoryview,
    ) -> None:
        """Apply one row's remaining merges in a scalar loop. Tree updates stop at the first unchanged node."""
        width = len(tree) // 2
        get_rank = self._rank_of_pair.get
        while tree[1] < _NO_PAIR:
            rank, left = divmod(tree[1], 1 << _LOW_BITS)
            right = next_pos[left]
            tokens[left], tokens[right] = rank, _TOMBSTONE
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for pos in (prev_pos[left], right, left):
                node = pos & (width - 1) | width
                min_key = (
                    get_rank(tokens[pos] << _LOW_BITS | tokens[next_pos[pos]], _NO_RANK)
                    << _LOW_BITS
                    | pos
                )
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    if (sibling_key := tree[node ^ 1]) < min_key:
                        min_key = sibling_key
                    node >>= 1

    def _leaves(
        self, tokens: np.ndarray, positions: np.ndarray, next_pos: np.ndarray
    ) -> np.ndarray:
        pairs = tokens[positions] << _LOW_BITS | tokens[next_pos[positions]]
        return self._pair_ranks[self._pairs.get_indexer(pairs)] << _LOW_BITS | positions


def _build_codec(ranks: dict[bytes, int]) -> tuple[WordCache, RaggedArray]:
    return WordCache(PieceEncoder(ranks), np.int32), _spellings(ranks)


def _spellings(ranks: dict[bytes, int]) -> RaggedArray:
    """Build the id-to-bytes lookup table, with a final U+FFFD entry for unknown ids."""
    tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return RaggedArray.of_lists(tokens, np.uint8)


def _decode(ids: RaggedArray, token_bytes: RaggedArray) -> pa.Array:
    unknown_id = len(token_bytes) - 1
    indices = np.where(ids.values < 0, unknown_id, np.minimum(ids.values, unknown_id))
    return token_bytes.take(indices).joined(ids.offsets).to_binary().cast(pa.binary())
