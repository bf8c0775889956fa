"""Align two tokenizations of the same text into groups of tokens that cover the same byte span.

An aligned text is a row of *codes*. Each group lists the tokens from the first tokenizer, A, followed by those from the
second, B. A code packs the token id, a side bit (set for B), and a bit marking the group's last token on that side.
"""

from __future__ import annotations

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clipwatch.llm.batches import RaggedArray, ranges
from clipwatch.llm.words import WordCache

# A pair of ids is packed into one integer, with A's id shifted left by this many bits.
ID_BITS = 24

_UNALIGNED = -4
_GROUP_END = 3
_SEPARATORS = ",|,;"
_WORDS_PER_CALL = 256
# Byte-level vocabularies map printable bytes to themselves, and all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_UNICODE_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES), start=0x100)
)
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_PROBE_TEXT = "It's  42 o'clock,\n\nÉva said:\t'go on!';\r\n "


class TokenAligner:
    """Aligns a byte-level BPE tokenizer with a lossless SentencePiece model that adds a leading space."""

    def __init__(self, bpe_definition: str, sentencepiece_model: bytes):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(bpe_definition)
        self._b = SentencePieceProcessor(model_proto=sentencepiece_model)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        token_bytes = [
            _get_bpe_token_bytes(self._a),
            _get_sentencepiece_token_bytes(self._b),
        ]
        self._spellings = [
            RaggedArray.of_lists(tokens, np.uint8) for tokens in token_bytes
        ]
        labels = (
            f"{token_id}{sep}".encode()
            for token_id in range(max(map(len, token_bytes)))
            for sep in _SEPARATORS
        )
        self._labels = RaggedArray.of_binary(pa.array(labels, pa.binary()))

        # B has no word boundaries, but text can be split between any two bytes that are never adjacent within a piece.
        inseparable = np.zeros((256, 256), bool)
        inseparable[
            tuple(zip(*(pair for token in token_bytes[1] for pair in pairwise(token))))
        ] = True
        self._barrier = chr(np.argmin(inseparable[:128].any(axis=1)))
        self._words = WordCache(self._align_words, np.int32, inseparable=inseparable)

        codes = self(pa.array([_PROBE_TEXT.encode()])).values
        expected_ids = [
            self._a.encode(f" {_PROBE_TEXT}", add_special_tokens=False).ids,
            self._b.encode(_PROBE_TEXT),
        ]
        if [
            (codes[codes >> 1 & 1 == side] >> 2).tolist() for side in (0, 1)
        ] != expected_ids:
            raise ValueError(
                "These tokenizers change the text, or do not encode it word by word"
            )

    def __call__(self, texts: pa.Array) -> RaggedArray:
        """Return the codes for each space-prefixed text, or no codes if it is empty or either tokenizer alters it."""
        prefixed = pc.binary_replace_slice(texts, 0, 0, b" ")
        codes = self._words(
            pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
        )
        is_unaligned = (
            np.diff(
                np.flatnonzero(codes.values == _UNALIGNED).searchsorted(codes.offsets)
            )
            > 0
        )
        return RaggedArray.of_binary(
            pc.if_else(
                is_unaligned, pa.scalar(b"", pa.large_binary()), codes.to_binary()
            ),
            np.int32,
        )

    def spell_groups(self, codes: RaggedArray) -> pa.Array:
        """Format each row's groups as ``a1,a2|b1;a3|b2,b3``."""
        return pc.binary_slice(
            self._labels.take(codes.values).joined(codes.offsets).to_binary(), 0, -1
        )

    def _align_words(self, words: list[str]) -> RaggedArray:
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        a_ids = [
            encoding.ids
            for batch in batches
            for encoding in self._a.encode_batch_fast(batch, add_special_tokens=False)
        ]
        # Prefix a sentinel character so that the leading space B adds cannot merge with the word.
        n_prefix_tokens = len(self._b.encode(self._barrier))
        b_ids = [
            ids[n_prefix_tokens:]
            for ids in self._b.encode(
                [self._barrier + word for word in words], num_threads=1
            )
        ]
        ids_by_side, word_bytes = [
            RaggedArray.of_lists(ids, np.int32) for ids in (a_ids, b_ids)
        ], pa.array(words, pa.large_binary())
        decoded = (
            table.take(ids.values).joined(ids.offsets)
            for table, ids in zip(self._spellings, ids_by_side)
        )
        is_lossless = pc.and_(
            *(pc.equal(text.to_binary(), word_bytes) for text in decoded)
        ).to_numpy(zero_copy_only=False)

        ids_by_side = [ids.take(np.flatnonzero(is_lossless)) for ids in ids_by_side]
        token_ends = [
            np.cumsum(table.lengths[ids.values])
            for table, ids in zip(self._spellings, ids_by_side)
        ]
        group_ends = np.intersect1d(*token_ends, assume_unique=True)
        group_ids = [group_ends.searchsorted(ends) for ends in token_ends]
        codes = [
            ids_by_side[side].values << 2
            | side << 1
            | (group_ends[group_ids[side]] == token_ends[side])
            for side in (0, 1)
        ]
        order = np.argsort(np.concatenate(group_ids), kind="stable")
        aligned = RaggedArray(
            np.concatenate(codes)[order],
            ids_by_side[0].offsets + ids_by_side[1].offsets,
        )
        n_unaligned = len(words) - len(aligned)
        return RaggedArray.interleaved(
            is_lossless,
            aligned,
            RaggedArray(np.full(n_unaligned, _UNALIGNED), np.arange(n_unaligned + 1)),
        )


def count_codes(codes: RaggedArray) -> dict[str, np.ndarray]:
    """Count the A tokens, B tokens and groups in each row."""
    masks = (codes.values & 2, codes.values & 3 == _GROUP_END)
    n_b, n_groups = (
        np.diff(np.flatnonzero(mask).searchsorted(codes.offsets)) for mask in masks
    )
    return {"n_a": codes.lengths - n_b, "n_b": n_b, "n_groups": n_groups}


def count_links(codes: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the id pairs that co-occur in a group, with their row indices and counts, sorted by pair and row.

    Duplicate groups, and duplicate ids within a group, are aggregated before pairing. This keeps the cost linear for
    a group with a million tokens per side, which a long run of a single character can produce.
    """
    group_ends = np.flatnonzero(codes.values & 3 == _GROUP_END) + 1
    groups = (
        RaggedArray(codes.values, np.append(0, group_ends))
        .to_binary()
        .dictionary_encode()
    )
    groups_by_row = RaggedArray(
        groups.indices.to_numpy().astype(np.int64),
        group_ends.searchsorted(codes.offsets, side="right"),
    )
    group_row_keys, group_counts = np.unique(
        groups_by_row.values * len(codes) + groups_by_row.owners, return_counts=True
    )
    group_idx, row_idx = np.divmod(group_row_keys, len(codes))

    pairs, link_counts = _count_group_links(
        RaggedArray.of_binary(groups.dictionary, np.int32)
    )
    pair_idx = ranges(pairs.offsets[group_idx], pairs.lengths[group_idx])
    keys = pairs.values[pair_idx.values] * len(codes) + np.repeat(
        row_idx, pair_idx.lengths
    )
    order = np.argsort(keys)
    run_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    totals = np.add.reduceat(
        (link_counts[pair_idx.values] * np.repeat(group_counts, pair_idx.lengths))[
            order
        ],
        run_starts,
    )
    return *np.divmod(keys[order[run_starts]], len(codes)), totals


def _count_group_links(groups: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each group's distinct id pairs and the link count for each pair."""
    keys = (
        2 * groups.owners + (groups.values >> 1 & 1)
    ) << ID_BITS | groups.values >> 2
    unique_keys, counts = np.unique(keys, return_counts=True)
    group_sides, ids = np.divmod(unique_keys, 1 << ID_BITS)
    offsets = group_sides.searchsorted(np.arange(2 * len(groups) + 1))
    n_a, n_b = np.diff(offsets).reshape(-1, 2).T
    pair_idx = ranges(np.zeros_like(n_a), n_a * n_b)
    a_idx, b_idx = offsets[:-1].reshape(-1, 2).T[:, pair_idx.owners] + np.divmod(
        pair_idx.values, n_b[pair_idx.owners]
    )
    return (
        RaggedArray(ids[a_idx] << ID_BITS | ids[b_idx], pair_idx.offsets),
        counts[a_idx] * counts[b_idx],
    )


def _get_bpe_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    return [
        token.translate(_UNICODE_TO_BYTE).encode("latin-1", "replace")
        for token in tokens
    ]


def _get_sentencepiece_token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    def get_token_bytes(token_id: int) -> bytes:
        piece = (
            ""
            if model.is_control(token_id) or model.is_unknown(token_id)
            else model.id_to_piece(token_id)
        )
        return (
            bytes([int(piece[1:-1], 16)])
            if model.is_byte(token_id)
            else piece.replace(_PIECE_SPACE, " ").encode()
        )

    return [get_token_bytes(token_id) for token_id in range(model.get_piece_size())]
