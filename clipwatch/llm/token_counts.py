"""Compute the exact token count of every prefix of a text by dynamic programming over a byte-level BPE vocabulary.

The encoding of a prefix is that of a shorter prefix plus one token: the only token that ends there and would not
merge with the preceding token (van Antwerpen and Neubeck, 2024). One pass therefore counts all prefixes, and finding
the truncation point for any budget is a lookup. Counts are not monotonic, since a whole word may be a single token.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate
from pathlib import Path
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, get, least, lit, transform, when

from clipwatch.functions.columns import ColumnOrName, as_column
from clipwatch.llm.batches import (
    RaggedArray,
    map_texts,
    lengths_to_offsets,
    cache_per_worker,
)
from clipwatch.llm.bpe import build_pretokenizer
from clipwatch.llm.words import WordCache

# Contractions in the pre-tokenizer pattern that split into two pieces when their last letter is truncated.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
_PAIR_CACHE_SIZE = 100_000


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    budgets: Sequence[int] = (),
    keep_prefixes: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens``, as the ``tokenizers`` library would count them.

    ``chars_within`` gives, for each of the ``budgets``, the length of the longest prefix with at most that many
    tokens. With ``keep_prefixes``, ``prefix_tokens`` holds the counts of the first 1, 2, 3... characters; store it for
    use with ``tokens_in_prefix`` and ``longest_prefix_within``. A special token string counts as one token.
    Null or empty text has zero bytes and tokens. Returns one row per input row, including duplicates. Long texts are
    not truncated, other columns are ignored, and empty input produces empty output.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, _build_delta_counter, *_read_vocabulary(tokenizer_path)
    )

    def count_batch(texts: pa.Array) -> dict[str, Any]:
        deltas = get_counter()(texts)
        cumulative = lengths_to_offsets(deltas.values)
        prefix_counts = RaggedArray(
            cumulative[1:] - np.repeat(cumulative[deltas.offsets[:-1]], deltas.lengths),
            deltas.offsets,
        )
        max_lengths = np.array(
            [_find_longest_prefixes(prefix_counts, budget) for budget in budgets],
            np.int64,
        )
        return {
            "n_bytes": RaggedArray.of_binary(texts).lengths,
            "n_tokens": np.diff(cumulative[deltas.offsets]),
            "chars_within": RaggedArray(
                max_lengths.T.ravel(), np.arange(len(texts) + 1) * len(budgets)
            ).to_lists(),
            "prefix_tokens": prefix_counts.to_lists(),
        }

    schema = (
        "n_bytes BIGINT, n_tokens BIGINT, chars_within ARRAY<INT>"
        + ", prefix_tokens ARRAY<INT>" * keep_prefixes
    )
    return map_texts(docs, count_batch, schema)


def tokens_in_prefix(prefix_tokens: ColumnOrName, n_chars: Column | int) -> Column:
    """Return the token count of a text truncated to ``n_chars`` characters."""
    last_index = least(lit(n_chars), F.size(prefix_tokens)).cast("int") - 1
    return coalesce(get(prefix_tokens, last_index), lit(0))


def longest_prefix_within(prefix_tokens: ColumnOrName, budget: Column | int) -> Column:
    """Return the length in characters of the longest prefix with at most ``budget`` tokens."""
    lengths = transform(
        as_column(prefix_tokens), lambda count, index: when(count <= budget, index + 1)
    )
    return coalesce(array_max(lengths), lit(0))


def _find_longest_prefixes(prefix_counts: RaggedArray, budget: int) -> np.ndarray:
    ends = np.concatenate([[0], np.flatnonzero(prefix_counts.values <= budget) + 1])
    return np.maximum(
        ends[np.searchsorted(ends, prefix_counts.offsets[1:], "right") - 1]
        - prefix_counts.offsets[:-1],
        0,
    )


def _read_vocabulary(path: str) -> tuple[list[tuple[str, str]], list[str]]:
    """Read the ordered merges (one character per byte) and special token strings from a byte-level BPE file."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    pretokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain = pretokenizer.get("use_regex") and not (
        pretokenizer["add_prefix_space"] or model.get("ignore_merges")
    )
    if config["normalizer"] or model["type"] != "BPE" or not is_plain:
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
    # These files store printable bytes unchanged and map the rest to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - set(printable)), start=0x100)
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        (left.translate(byte_decoder), right.translate(byte_decoder))
        for left, right in pairs
    ]
    if len({left + right for left, right in merges}) < len(merges):
        raise ValueError(f"{path} has several merges for one token")
    return merges, [token["content"] for token in config["added_tokens"]]


def _build_delta_counter(
    merges: list[tuple[str, str]], specials: list[str]
) -> WordCache:
    """Return a callable that computes the token count delta for each character in a batch of texts."""
    counter = _PrefixCounter(merges, specials)

    def compute_deltas(words: list[str]) -> RaggedArray:
        counts = RaggedArray.of_lists(
            [counter.counts(word) for word in words], np.int64
        )
        deltas = np.delete(np.diff(counts.values, prepend=0), counts.offsets[:-1])
        return RaggedArray(deltas, counts.offsets - np.arange(len(words) + 1))

    return WordCache(compute_deltas, np.int16)


class _PrefixCounter:
    """Compute the token counts of the first 0, 1, 2... characters of a string.

    Token ids follow merge rank: first the 256 bytes, then one id per merge.
    """

    def __init__(self, merges: list[tuple[str, str]], specials: list[str]):
        token_ids = {
            token: token_id
            for token_id, token in enumerate(
                [*map(chr, range(256)), *map("".join, merges)]
            )
        }
        self._parts = [None] * 256 + [
            (token_ids[left], token_ids[right]) for left, right in merges
        ]
        self._merged = {pair: token_id for token_id, pair in enumerate(self._parts)}
        self._tokens = ahocorasick.Automaton()
        for token, token_id in token_ids.items():
            self._tokens.add_word(token, (token_id, len(token)))
        self._tokens.make_automaton()
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._encode_to_themselves)
        self._split = build_pretokenizer()
        self._is_space = regex.compile(r"\s+").fullmatch
        specials_pattern = "|".join(
            map(regex.escape, sorted(specials, key=len, reverse=True))
        )
        self._split_specials = regex.compile(f"({specials_pattern or '(?!)'})").split

    def counts(self, text: str) -> list[int]:
        parts = self._split_specials(text)
        counts = []
        total = 0
        for special_index in range(1, len(parts), 2):
            # An incomplete special token string is tokenized as ordinary text.
            counts += self._of_ordinary(
                parts[special_index - 1] + parts[special_index][:-1], total
            )
            total = counts[-len(parts[special_index])] + 1
        return counts + self._of_ordinary(parts[-1], total)

    def _of_ordinary(self, text: str, total: int) -> list[int]:
        counts, previous = [total], ""
        for piece in self._split(text):
            start = len(counts) - 1
            piece_counts = self._of_piece(piece, total)
            counts += piece_counts[1:]
            if piece in _LONG_CONTRACTIONS:
                counts[start + 2] = total + 2
            elif previous.isspace() and self._is_space(previous + piece[0]):
                # The pre-tokenizer splits off the last character of a whitespace run only when more text follows.
                counts[start + 1] = self._of_piece(
                    previous + piece[0], counts[start - len(previous)]
                )[-1]
            previous, total = piece, piece_counts[-1]
        return counts

    def _of_piece(self, piece: str, total: int) -> list[int]:
        byte_chars = piece.encode().decode("latin-1")
        counts = [total]
        last_tokens = [None]
        for end_index, (token, size) in self._tokens.iter(byte_chars):
            if len(counts) == end_index + 1 and (
                size > end_index or self._stay_apart(last_tokens[-size], token)
            ):
                counts.append(counts[-size] + 1)
                last_tokens.append(token)
        if len(byte_chars) == len(piece):
            return counts
        return [
            counts[end]
            for end in accumulate(map(len, map(str.encode, piece)), initial=0)
        ]

    def _encode_to_themselves(self, left: int, right: int) -> bool:
        """Undo two tokens' merges in reverse order and check that no merge across their boundary takes priority."""
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Merges of equal rank apply left to right, so the cross-boundary merge also takes priority on a tie.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False
