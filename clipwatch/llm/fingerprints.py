"""Document fingerprinting with b-bit one-permutation MinHash.

Each shingle is hashed once and assigned to one bin (Li, Owen and Zhang, 2012). Empty bins are filled by optimal
densification (Shrivastava, 2017), and estimates are corrected for random b-bit collisions (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    bit_count,
    greatest,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    zip_with,
)

from clipwatch.functions.columns import ColumnOrName
from clipwatch.llm.batches import RaggedArray, iter_row_slices, encode_utf8
from clipwatch.llm.words import (
    WHITESPACE_SPLIT_CLASSES,
    hash_words,
    mix64,
    shingle_starts,
    split_words,
)

_EMPTY_HASH = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class MinHasher:
    """Computes MinHash fingerprints. Fingerprints are comparable only if computed with the same settings.

    With the defaults, a fingerprint takes 128 bytes and similarity estimates have a standard error of at most about 0.03.
    """

    n_bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.n_bins < 1
            or self.n_bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be a power of two up to 32, and the bins must fill whole 64-bit words"
            )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return a text's fingerprint as an array of 64-bit words.

        Text is split on ASCII whitespace, and only A to Z are lowercased. Text shorter than the shingle size forms a
        single shingle. Null text and text without words share one fingerprint that is distinct from all others.
        """

        @arrow_udf("array<bigint>")
        def minhash(texts: pa.Array) -> pa.Array:
            row_costs = RaggedArray.of_binary(texts).lengths + 4 * self.n_bins
            return pa.concat_arrays(
                [
                    self._pack(self._densify(self._minima(texts[rows])))
                    for rows in iter_row_slices(row_costs)
                ]
            )

        return minhash(encode_utf8(text))

    def similarity(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints."""
        low_bit_mask = int(
            np.uint64(sum(1 << bit for bit in range(0, 64, self.bits))).view(np.int64)
        )

        def count_mismatched_bins(a: Column, b: Column) -> Column:
            shifted = (
                shiftrightunsigned(a.bitwiseXOR(b), bit) for bit in range(self.bits)
            )
            mismatch_bits = reduce(lambda acc, x: acc.bitwiseOR(x), shifted)
            return bit_count(mismatch_bits.bitwiseAND(lit(low_bit_mask).cast("long")))

        n_mismatches = aggregate(
            zip_with(left, right, count_mismatched_bins), lit(0), lambda acc, n: acc + n
        )
        # Correct for collisions: distinct min-hashes differ in their stored bits only with probability 1 - 2^-bits.
        return greatest(
            1 - n_mismatches / (self.n_bins * (1 - 0.5**self.bits)), lit(0.0)
        )

    def _minima(self, texts: pa.Array) -> np.ndarray:
        words, offsets = split_words(texts, WHITESPACE_SPLIT_CLASSES, lower=True)
        word_hashes, (starts, widths) = hash_words(words), shingle_starts(
            offsets, self.shingle_words
        )
        hashes = np.zeros(len(widths), np.uint64)
        for pos, multiplier in enumerate(
            mix64(np.arange(1, self.shingle_words + 1, dtype=np.uint64)) | 1
        ):
            hashes += (
                word_hashes.take(starts.values + pos, mode="clip")
                * (pos < widths)
                * multiplier
            )
        hashes = mix64(hashes)
        bins = ((hashes >> 32) * self.n_bins >> 32).astype(np.int64)
        min_hashes = np.full((len(texts), self.n_bins), _EMPTY_HASH)
        np.minimum.at(
            min_hashes.ravel(), starts.owners * self.n_bins + bins, hashes >> 1
        )
        min_hashes[starts.lengths == 0, 0] = 0
        return min_hashes

    def _densify(self, min_hashes: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its probe sequence, which is the same for every text."""
        is_filled = min_hashes != _EMPTY_HASH
        # Skip probing for rows with a single non-empty bin, since every probe sequence would end there.
        dense = np.where(
            is_filled.sum(1, keepdims=True) == 1,
            min_hashes.min(1, keepdims=True),
            min_hashes,
        )
        rows, bins = np.nonzero(dense == _EMPTY_HASH)
        for attempt in count(1):
            if not len(rows):
                return dense
            probes = (
                mix64(np.arange(self.n_bins, dtype=np.uint64) + (attempt << 32))
                % self.n_bins
            )
            source_bins = probes.astype(np.int64)[bins]
            found = is_filled[rows, source_bins]
            dense[rows[found], bins[found]] = min_hashes[
                rows[found], source_bins[found]
            ]
            rows, bins = rows[~found], bins[~found]

    def _pack(self, min_hashes: np.ndarray) -> pa.Array:
        # Salt each bin so that densified copies of a min-hash collide independently rather than all together.
        low_bits = mix64(
            min_hashes ^ mix64(np.arange(1, self.n_bins + 1, dtype=np.uint64))
        ) & ((1 << self.bits) - 1)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        packed = np.bitwise_or.reduce(
            low_bits.reshape(-1, len(shifts)) << shifts, axis=1
        ).view(np.int64)
        return RaggedArray(
            packed, np.arange(len(min_hashes) + 1) * (self.n_bins // len(shifts))
        ).to_lists()


def fingerprint_documents(
    docs: DataFrame, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``.

    The output has one row per input row, including duplicates. Null text is treated as empty. Long text is never
    truncated, extra columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", hasher.fingerprint("text").alias("fingerprint"))


def to_hex(fingerprint: ColumnOrName) -> Column:
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )
