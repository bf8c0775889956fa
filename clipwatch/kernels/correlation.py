"""FFT cross-correlation using uniformly partitioned overlap-save (Stockham, 1966; Kulp, 1988).

The taps are split into equal-sized partitions whose FFTs are precomputed. The input is transformed in windows of twice
the partition size. Products are accumulated in the frequency domain, so each output window needs one inverse FFT
regardless of the number of taps.
"""

from __future__ import annotations

import numpy as np

_MIN_PARTITION_SIZE = 64
_MAX_PARTITION_SIZE = 1024


class Correlator:
    """Cross-correlates inputs with fixed ``taps``. All-zero partitions are skipped."""

    def __init__(self, taps: np.ndarray):
        self._n_taps = len(taps)
        self._size = min(
            max(1 << (len(taps) - 1).bit_length(), _MIN_PARTITION_SIZE),
            _MAX_PARTITION_SIZE,
        )
        partitions = np.pad(taps, (0, -len(taps) % self._size)).reshape(-1, self._size)
        self._n_partitions = len(partitions)
        self._used = np.flatnonzero(partitions.any(axis=1)).tolist()
        self._spectra = np.fft.rfft(partitions[self._used], 2 * self._size).conj()

    def __call__(self, values: np.ndarray) -> np.ndarray:
        """Return the sum over ``j`` of ``values[i + j] * taps[j]`` for each ``i`` with full overlap ("valid" mode)."""
        n_outputs = len(values) - self._n_taps + 1
        size = self._size
        n_windows = -(-n_outputs // size)
        blocks = np.zeros((n_windows + self._n_partitions, size))
        blocks.ravel()[: len(values)] = values
        input_spectra = np.fft.rfft(np.concatenate([blocks[:-1], blocks[1:]], axis=1))
        output_spectra = np.zeros((n_windows, size + 1), complex)
        for partition_idx, spectrum in zip(self._used, self._spectra):
            output_spectra += (
                input_spectra[partition_idx : partition_idx + n_windows] * spectrum
            )
        # Discard the second half of each window, which is aliased by circular wraparound.
        return np.fft.irfft(output_spectra)[:, :size].ravel()[:n_outputs]
