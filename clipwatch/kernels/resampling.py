"""Sample rate conversion using a polyphase low-pass filter (Crochiere and Rabiner, 1981; Smith and Gossett, 1984).

Each output sample is a weighted mean of nearby input samples. The weights depend only on its *phase*, the fractional
position between two input samples. Phases repeat in a *cycle* of at most one second, so weights are looked up once per
tile of adjacent phases and applied to a batch of cycles in one matrix multiplication. This works for any pair of rates.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clipwatch.kernels.wav import AudioSource

# Kaiser-windowed sinc: flat up to 98% of the lower Nyquist frequency, with 85 dB of attenuation above 102%.
_ZERO_CROSSINGS = 144
_KAISER_BETA = 8.6
_POINTS_PER_CROSSING = 1024

_PHASES_PER_TILE = 128
_TAPS_PER_TILE = 1024
_CYCLES_PER_BATCH = 128
_TILE_CACHE_SIZE = 32


def resample(samples: np.ndarray, rate: int, new_rate: int) -> np.ndarray:
    """Resample n samples to ``ceil(n * new_rate / rate)`` with no delay, low-passed at the lower Nyquist frequency."""
    audio = AudioSource(rate, 1, len(samples), lambda start, stop: samples[start:stop])
    return resample_span(audio, range(len(samples)), new_rate)


def resample_lazily(audio: AudioSource, new_rate: int) -> AudioSource:
    """Return a lazy view of the audio at ``new_rate``. Each read resamples only the whole seconds it overlaps."""

    def fetch(start: int, stop: int) -> np.ndarray:
        start_second, offset = divmod(start, new_rate)
        span = range(audio.n_samples)[
            start_second * audio.rate : -(-stop // new_rate) * audio.rate
        ]
        return resample_span(audio, span, new_rate)[offset : offset + stop - start]

    if audio.rate == new_rate:
        return audio
    return AudioSource(
        new_rate, audio.channels, -(-audio.n_samples * new_rate // audio.rate), fetch
    )


def resample_span(audio: AudioSource, span: range, new_rate: int) -> np.ndarray:
    """Resample one span from ``AudioSource.spans``, reading only the extra samples the filter needs on each side.

    Spans start on whole seconds, where the sample grids of any two rates align, so the result is independent of span
    boundaries. The audio is reflect-padded at both ends because zero padding would cause ringing.
    """
    if audio.rate == new_rate or not span:
        return audio.read(span.start, span.stop)
    up, down = (
        rate // math.gcd(audio.rate, new_rate) for rate in (new_rate, audio.rate)
    )
    n_outputs = -(-len(span) * up // down)
    radius = min(-(-_ZERO_CROSSINGS * max(up, down) // up), audio.n_samples)
    periods = max(_PHASES_PER_TILE // up, 1)
    n_phases = min(periods * up, n_outputs)
    stride = periods * down
    n_cycles = -(-n_outputs // n_phases)
    last_centre = (n_cycles - 1) * stride + (n_phases - 1) * down // up
    samples = _read_reflect_padded(
        audio, span.start - radius, span.start + last_centre + radius + 1
    )

    sums = np.zeros((n_cycles, n_phases))
    gains = np.zeros(n_phases)
    for phases in _split_range(range(n_phases), _PHASES_PER_TILE):
        columns = slice(phases.start, phases.stop)
        for taps in _split_range(
            range(
                phases[0] * down // up - radius, phases[-1] * down // up + radius + 1
            ),
            _TAPS_PER_TILE,
        ):
            weights = _compute_polyphase_weights(up, down, taps, phases)
            windows = sliding_window_view(samples[radius + taps.start :], len(taps))[
                ::stride
            ][:n_cycles]
            for start in range(0, n_cycles, _CYCLES_PER_BATCH):
                cycles = slice(start, start + _CYCLES_PER_BATCH)
                sums[cycles, columns] += np.ascontiguousarray(windows[cycles]) @ weights
            gains[columns] += weights.sum(axis=0)
    return np.divide(sums, gains, out=sums).ravel()[:n_outputs]


def _split_range(indices: range, size: int) -> list[range]:
    return [indices[start : start + size] for start in range(0, len(indices), size)]


def _read_reflect_padded(audio: AudioSource, start: int, stop: int) -> np.ndarray:
    return np.pad(
        audio.read(start, stop),
        (max(-start, 0), max(stop - audio.n_samples, 0)),
        mode="reflect",
    )


@lru_cache(maxsize=1)
def _build_prototype_filter() -> np.ndarray:
    """Build a lookup table for the right half of the symmetric filter, padded with two trailing zeros."""
    crossings = np.arange(_ZERO_CROSSINGS * _POINTS_PER_CROSSING) / _POINTS_PER_CROSSING
    window = np.i0(_KAISER_BETA * np.sqrt(1 - (crossings / _ZERO_CROSSINGS) ** 2))
    return np.append(np.sinc(crossings) * window / window[0], (0, 0))


@lru_cache(maxsize=_TILE_CACHE_SIZE)
def _compute_polyphase_weights(
    up: int, down: int, taps: range, phases: range
) -> np.ndarray:
    """Return the weight matrix mapping a cycle's input samples (``taps``) to its output samples (``phases``)."""
    distances = np.abs(np.array(taps)[:, None] * up - np.array(phases) * down) / max(
        up, down
    )
    positions = np.minimum(distances, _ZERO_CROSSINGS) * _POINTS_PER_CROSSING
    table = _build_prototype_filter()
    lower_idx = positions.astype(np.intp)
    return table[lower_idx] + (positions - lower_idx) * (
        table[lower_idx + 1] - table[lower_idx]
    )
