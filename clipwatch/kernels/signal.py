"""Audio framing and mel-frequency cepstral coefficient (MFCC) extraction (Davis and Mermelstein, 1980)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clipwatch.kernels.wav import EQUAL_WEIGHTS, MIN_SAMPLE_RATE, AudioSource

N_CEPSTRA = 13
_N_FILTERS = 26
_LIFTER = 22
_MIN_FFT_SIZE = 512
_ENERGY_FLOOR = 2.0**-52
_FRAMES_PER_BATCH = 64
_SAMPLES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class AnalysisConfig:
    """Feature extraction settings and the bin width for peak picking.

    Thresholds are only valid for the settings they were calibrated with. Pre-emphasis is intentionally far above the
    usual 0.97 because existing missions rely on it. Files are analysed at their own rate unless ``common_rate`` is set.
    """

    preemphasis: float = 100.0
    window_ms: int = 25
    hop_ms: int = 10
    low_hz: float = 400.0
    bin_seconds: int = 60
    downmix: tuple[float, float] = EQUAL_WEIGHTS
    common_rate: int = 0

    def __post_init__(self):
        if (
            min(self.window_ms, self.hop_ms, self.bin_seconds) < 1
            or not 0 <= self.low_hz < MIN_SAMPLE_RATE / 2
        ):
            raise ValueError(
                f"Window, hop and bin must be positive, and low_hz below {MIN_SAMPLE_RATE // 2}"
            )
        rate = self.common_rate
        if rate and (
            rate <= 2 * self.low_hz or min(self.window(rate), self.hop(rate)) < 1
        ):
            raise ValueError(
                "A common rate must be over twice low_hz, and give window and hop a sample each"
            )

    @property
    def frames_per_second(self) -> int | Fraction:
        return (
            Fraction(1000, self.hop_ms) if 1000 % self.hop_ms else 1000 // self.hop_ms
        )

    def window(self, rate: int) -> int:
        """Return the window length in samples, rounded half up."""
        return (rate * self.window_ms + 500) // 1000

    def hop(self, rate: int) -> int:
        """Return the hop length in samples, rounded half up."""
        return (rate * self.hop_ms + 500) // 1000


def rms(samples: np.ndarray) -> float:
    return math.sqrt(np.dot(samples, samples) / len(samples))


def preemphasize(samples: np.ndarray, coefficient: float, length: int) -> np.ndarray:
    """Apply the pre-emphasis filter ``y[n] = x[n] - coefficient * x[n - 1]`` and zero-pad to ``length``."""
    emphasised = np.zeros(length)
    np.multiply(samples[:-1], -coefficient, out=emphasised[1 : len(samples)])
    emphasised[: len(samples)] += samples
    return emphasised


def count_frames(audio: AudioSource, analysis: AnalysisConfig) -> int:
    """Return the number of frames needed to cover the audio."""
    return 1 + -(
        -max(audio.n_samples - analysis.window(audio.rate), 0)
        // analysis.hop(audio.rate)
    )


def frame_signal(
    audio: AudioSource, span: range, analysis: AnalysisConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and pre-emphasised samples (one row each) of the overlapping frames that start in a span.

    Also reads the sample before the span and the remainder of its last frame. The end of the audio is zero-padded.
    """
    window = analysis.window(audio.rate)
    hop = analysis.hop(audio.rate)
    n_frames = count_frames(audio, analysis)
    indices = range(n_frames)[
        -(-span.start // hop) : (
            -(-span.stop // hop) if span.stop < audio.n_samples else None
        )
    ]
    start = indices.start * hop
    stop = max(indices.stop - 1, indices.start) * hop + window
    lookback = min(start, 1)
    emphasised = preemphasize(
        audio.read(start - lookback, stop),
        analysis.preemphasis,
        lookback + stop - start,
    )[lookback:]
    return (
        np.arange(indices.start, indices.stop),
        sliding_window_view(emphasised, window)[::hop][: len(indices)],
    )


class MelCepstrum:
    """MFCC extractor with a precomputed mel filter bank and DCT matrix for one sample rate."""

    def __init__(self, rate: int, analysis: AnalysisConfig):
        self.rate, self.analysis = rate, analysis
        self.fft_size = max(
            _MIN_FFT_SIZE, 1 << (analysis.window(rate) - 1).bit_length()
        )
        edges_hz = (
            np.geomspace(700 + analysis.low_hz, 700 + rate / 2, _N_FILTERS + 2) - 700
        )
        edge_bins = sliding_window_view(
            np.floor((self.fft_size + 1) * edges_hz / rate), 3
        )
        bins = np.arange(self.fft_size // 2 + 1)
        mel_filters = [np.interp(bins, edges, (0, 1, 0)) for edges in edge_bins]
        # An extra flat filter measures total frame energy, whose log replaces coefficient 0.
        self.filters = (
            np.column_stack([*mel_filters, np.ones(len(bins))]) / self.fft_size
        )
        order = np.arange(1, N_CEPSTRA)
        dct_basis = np.cos(
            np.pi * np.outer(np.arange(_N_FILTERS) + 0.5, order) / _N_FILTERS
        )
        lifter = 1 + _LIFTER / 2 * np.sin(np.pi * order / _LIFTER)
        self.transform = np.zeros((_N_FILTERS + 1, N_CEPSTRA))
        self.transform[:-1, 1:] = math.sqrt(2 / _N_FILTERS) * dct_basis * lifter
        self.transform[-1, 0] = 1
        self._padded = np.zeros((_FRAMES_PER_BATCH, self.fft_size))
        self._spectrum = np.empty((_FRAMES_PER_BATCH, len(bins)), dtype=complex)

    def __call__(self, samples: np.ndarray) -> np.ndarray:
        """Return one row of 13 coefficients per frame."""
        audio = AudioSource(
            self.rate, 1, len(samples), lambda start, stop: samples[start:stop]
        )
        return self.of_span(audio, range(len(samples)))[1]

    def of_span(self, audio: AudioSource, span: range) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and MFCCs (one row each) of the frames that start in a span.

        The span is read in fixed-size batches because it can contain millions of samples at high sample rates.
        """

        def process_batch(start: int) -> tuple[np.ndarray, np.ndarray]:
            frame_idx, frames = frame_signal(
                audio, span[start : start + _SAMPLES_PER_BATCH], self.analysis
            )
            return frame_idx, self.of_frames(frames)

        frame_idx, features = zip(
            *map(process_batch, range(0, max(len(span), 1), _SAMPLES_PER_BATCH))
        )
        return np.concatenate(frame_idx), np.concatenate(features)

    def of_frames(self, frames: np.ndarray) -> np.ndarray:
        energies = np.empty((len(frames), _N_FILTERS + 1))
        # Use small batches and reuse buffers to keep the working set in the CPU cache.
        for start in range(0, len(frames), _FRAMES_PER_BATCH):
            batch = frames[start : start + _FRAMES_PER_BATCH]
            padded = self._padded[: len(batch)]
            spectrum = self._spectrum[: len(batch)]
            padded[:, : batch.shape[1]] = batch
            squares = np.fft.rfft(padded, out=spectrum).view(np.float64)
            squares *= squares
            energies[start : start + len(batch)] = (
                squares[:, 0::2] + squares[:, 1::2]
            ) @ self.filters
        return (
            np.log(np.maximum(energies, _ENERGY_FLOOR, out=energies), out=energies)
            @ self.transform
        )
