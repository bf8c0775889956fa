"""Split batches of texts into words, and process each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.typing import DTypeLike

from clipwatch.llm.batches import RaggedArray, ranges

HASH_SEED = 42

# ASCII and non-ASCII characters with the Unicode White_Space property.
_ASCII_SPACES = b" \t\n\v\f\r"
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_UNICODE_SPACE_BYTES = [
    int.from_bytes(chr(space).encode(), "big") for space in _UNICODE_SPACES
]

# Lookup tables mapping each byte to a class. A word is a run of bytes of the same nonzero class.
WHITESPACE_SPLIT_CLASSES = bytes(byte not in _ASCII_SPACES for byte in range(256))
PUNCTUATION_SPLIT_CLASSES = bytes(
    0 if byte in _ASCII_SPACES else 1 if byte >= 0x80 or chr(byte).isalnum() else 2
    for byte in range(256)
)
_IS_ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))
_IS_SENTENCE_PUNCTUATION = bytes(byte in b".,;:!?" for byte in range(256))

_WORDS_PER_BATCH = 1 << 18
_CACHED_WORDS = 1_500_000
_CACHE_CAPACITY_BYTES = 32 << 20


def split_words(
    texts: pa.Array, class_table: bytes, lower: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and each text's offsets into it. ``lower`` only affects ASCII letters."""
    raw = RaggedArray.of_binary(texts)
    data = raw.values.tobytes().lower() if lower else raw.values.tobytes()
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[raw.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_idx = np.flatnonzero(byte_classes[boundaries[:-1]])
    words = (
        RaggedArray(np.frombuffer(data, np.uint8), boundaries)
        .to_binary()
        .take(word_idx)
    )
    return words, np.searchsorted(boundaries[word_idx], raw.offsets)


def shingle_starts(offsets: np.ndarray, width: int) -> tuple[RaggedArray, np.ndarray]:
    """Return the starting word indices of each text's shingles, and the word count of each shingle.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return ranges(offsets[:-1], n_shingles), np.repeat(
        np.minimum(n_words, width), n_shingles
    )


def xxh64(values: pa.Array) -> np.ndarray:
    hashes = map(
        xxhash.xxh64_intdigest, values.to_numpy(zero_copy_only=False), repeat(HASH_SEED)
    )
    return np.fromiter(hashes, np.uint64, len(values))


def hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.dictionary_encode()
    return xxh64(encoded.dictionary)[encoded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _split_words_lossless(
    texts: pa.Array, inseparable: np.ndarray | None
) -> tuple[pa.Array, np.ndarray]:
    """Like ``split_words``, but preserve every byte: split before whitespace runs and before trailing punctuation."""
    raw = RaggedArray.of_binary(texts)
    data = raw.values.tobytes()
    tables = (WHITESPACE_SPLIT_CLASSES, _IS_ALPHANUMERIC, _IS_SENTENCE_PUNCTUATION)
    is_non_space, is_alphanumeric, is_punctuation = (
        np.frombuffer(data.translate(table), bool) for table in tables
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_non_space[:-1] & ~is_non_space[1:]
        | is_alphanumeric[:-1] & is_punctuation[1:]
    )
    non_ascii_ends = np.flatnonzero(is_boundary[1:] & (raw.values >= 0x80)) + 1
    suffixes = sum(
        raw.values.take(non_ascii_ends - 1 - i, mode="clip").astype(np.int64) << 8 * i
        for i in range(3)
    )
    is_boundary[
        non_ascii_ends[
            np.isin(suffixes, _UNICODE_SPACE_BYTES)
            | np.isin(suffixes & 0xFFFF, _UNICODE_SPACE_BYTES)
        ]
    ] = False
    if inseparable is not None:
        inner_boundaries = np.flatnonzero(is_boundary)
        is_boundary[inner_boundaries] = ~inseparable[
            raw.values[inner_boundaries - 1], raw.values[inner_boundaries]
        ]
    is_boundary[raw.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return RaggedArray(raw.values, boundaries).to_binary(), np.searchsorted(
        boundaries, raw.offsets
    )


class WordCache:
    """Encodes texts word by word, caching the encodings of recent words in at most about 100 MB.

    ``compute`` takes distinct words, including their leading whitespace, and returns one numeric row per word.
    ``inseparable`` is a lookup table of byte pairs that must not be split by a word boundary.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], RaggedArray],
        dtype: DTypeLike,
        inseparable: np.ndarray | None = None,
    ):
        self._compute = compute
        self._dtype = dtype
        self._inseparable = inseparable
        # One byte buffer for the words and one for their encodings.
        self._rooms = [
            RaggedArray(
                np.zeros(_CACHE_CAPACITY_BYTES, np.uint8),
                np.zeros(_CACHED_WORDS + 1, np.int64),
            )
            for _ in range(2)
        ]
        # Each slot points to the latest row whose word hashes to it. Row 0 stays empty, so it never matches a word.
        self._slots = np.zeros(4 * _CACHED_WORDS, np.int32)
        self._n_rows = 1

    def __call__(self, texts: pa.Array) -> RaggedArray:
        words, offsets = _split_words_lossless(texts, self._inseparable)
        batches = (
            words[start : start + _WORDS_PER_BATCH]
            for start in range(0, len(words) + 1, _WORDS_PER_BATCH)
        )
        return RaggedArray.of_binary(
            pa.concat_arrays(map(self._numbers_of, batches)), self._dtype
        ).joined(offsets)

    def _numbers_of(self, words: pa.Array) -> pa.Array:
        dict_array = words.dictionary_encode()
        slots = xxh64(dict_array.dictionary) % len(self._slots)
        rows = self._slots[slots]
        cache_arrays = (
            RaggedArray(buffer.values, buffer.offsets[: self._n_rows + 1]).to_binary()
            for buffer in self._rooms
        )
        cached_words, cached_encodings = (array.take(rows) for array in cache_arrays)
        is_hit = pc.equal(cached_words, dict_array.dictionary).to_numpy(
            zero_copy_only=False
        )
        uncached_words = dict_array.dictionary.filter(~is_hit)
        computed = self._compute(
            uncached_words.cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encodings = RaggedArray.interleaved(
            is_hit,
            RaggedArray.of_binary(cached_encodings.filter(is_hit), self._dtype),
            computed,
        )
        self._remember(
            slots[~is_hit], uncached_words, encodings.to_binary().filter(~is_hit)
        )
        return encodings.to_binary().take(dict_array.indices)

    def _remember(
        self, slots: np.ndarray, words: pa.Array, encodings: pa.Array
    ) -> None:
        """Append the words and their encodings to the cache, or clear the cache instead if they do not fit."""
        start = self._n_rows
        end = self._n_rows + len(words)
        additions = list(
            zip(self._rooms, map(RaggedArray.of_binary, (words, encodings)))
        )
        if end > _CACHED_WORDS or any(
            buffer.offsets[start] + len(entries.values) > _CACHE_CAPACITY_BYTES
            for buffer, entries in additions
        ):
            self._slots[:], self._n_rows = 0, 1
            return
        for buffer, entries in additions:
            buffer.offsets[start : end + 1] = buffer.offsets[start] + entries.offsets
            buffer.values[buffer.offsets[start] : buffer.offsets[end]] = entries.values
        self._slots[slots], self._n_rows = np.arange(start, end), end
