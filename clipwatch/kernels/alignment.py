"""Cross-correlation of a signature with a block of frames."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clipwatch.kernels.correlation import Correlator
from clipwatch.kernels.linear import round_half_up

_COARSE_STEPS = (4, 2, 1)
_COARSE_LEADS = 4
_COARSE_ENERGY = 0.6


class Template:
    """A full or partial signature, projected onto its axes and stored densely with missing frames zero-filled.

    ``n_frames`` and ``self_score`` always refer to the full signature.
    """

    def __init__(
        self,
        frame_idx: list[int],
        axes: list[list[float]],
        values: list[list[float]],
        n_frames: int,
        self_score: float,
    ):
        self.first = frame_idx[0]
        self.last = frame_idx[-1]
        self.span = self.last - self.first + 1
        self.n_frames = n_frames
        self.self_score = self_score
        self.is_whole = len(frame_idx) == n_frames
        self.offsets = np.array(frame_idx) - self.first
        self.axes = np.array(axes)
        self.values = np.zeros((len(values), self.span))
        self.values[:, self.offsets] = values
        self.present = np.zeros(self.span)
        self.present[self.offsets] = 1

    @cached_property
    def correlators(self) -> list[Correlator]:
        """One correlator per projection axis."""
        return [Correlator(values) for values in self.values]

    @cached_property
    def window(self) -> Correlator:
        """Correlator that computes sliding sums over the template's non-missing frames."""
        return Correlator(self.present)

    @cached_property
    def coarse(self) -> tuple[int, Correlator]:
        """The largest pooling step that retains most of the energy, and a correlator for the pooled values."""
        taps = self.values[0]
        step = next(
            step
            for step in _COARSE_STEPS
            if np.sum(_sum_pool(taps, step) ** 2)
            >= _COARSE_ENERGY * step * (taps @ taps)
        )
        return step, Correlator(_sum_pool(taps, step))


class Block:
    """Frames of one series, stored densely with missing frames zero-filled and ``margin`` padding frames per side.

    The block owns the alignments where the template's last frame falls in ``[start, stop)``.
    """

    def __init__(
        self,
        start: int,
        stop: int,
        frame_idx: np.ndarray,
        frames: np.ndarray,
        margin: int,
    ):
        self.start, self.stop = start, stop
        self.first = int(frame_idx.min())
        self.last = int(frame_idx.max())
        self.origin = self.first - margin
        self.has_gaps = len(frame_idx) <= self.last - self.first
        self.positions = frame_idx - self.origin
        self.size = self.last + margin + 1 - self.origin
        self.frames = self.lay_out(frames)
        self.present = self.lay_out(np.ones(len(frame_idx)))

    def lay_out(self, frame_values: np.ndarray) -> np.ndarray:
        dense = np.zeros((self.size, *frame_values.shape[1:]))
        dense[self.positions] = frame_values
        return dense


class Alignment:
    """Alignment of a template with a block at every lag. Methods return one value per entry of ``lags``."""

    def __init__(self, block: Block, template: Template):
        self.block, self.template = block, template
        first_lag = max(block.start, block.first) - template.last
        last_lag = min(block.stop - 1 - template.last, block.last - template.first)
        self.lags = np.arange(first_lag, last_lag + 1)
        # Slice of the block covered by the template across all lags.
        self.swept = slice(
            first_lag + template.first - block.origin,
            last_lag + template.last - block.origin + 1,
        )

    def projected(self, component: int = 0) -> np.ndarray:
        """Project the frames in the ``swept`` slice onto one of the template's axes."""
        return self.block.frames[self.swept] @ self.template.axes[component]

    def raw_scores(self, component: int = 0) -> np.ndarray:
        return (
            self.template.correlators[component](self.projected(component))
            / self.template.n_frames
        )

    def window_sums(self, frame_values: np.ndarray) -> np.ndarray:
        """Compute sliding sums over the template's frames, given one value per frame of the ``swept`` slice."""
        return self.template.window(frame_values)

    def overlaps(self, mask: np.ndarray | None = None) -> np.ndarray:
        """Count the template frames that overlap a block frame, optionally filtering block frames by ``mask``."""
        dense_mask = self.block.present if mask is None else self.block.lay_out(mask)
        return np.rint(self.window_sums(dense_mask[self.swept]))

    def reached(self) -> np.ndarray | slice:
        """Return a mask or slice selecting the lags with at least one overlapping frame."""
        if self.block.has_gaps or len(self.template.offsets) < self.template.span:
            return self.overlaps() > 0
        return slice(None)

    def screened(self) -> tuple[np.ndarray, np.ndarray]:
        """Run a coarse-to-fine search, returning only the lags near the top candidates and their exact scores."""
        positions = np.arange(len(self.lags))[self.reached()]
        (step, correlate), signal, taps = (
            self.template.coarse,
            self.projected(),
            self.template.values[0],
        )
        coarse_scores = round_half_up(correlate(_sum_pool(signal, step)))
        coarse_idx = np.unique(np.minimum(positions // step, len(coarse_scores) - 1))
        candidates = (
            coarse_idx[
                np.argsort(-coarse_scores[coarse_idx], kind="stable")[:_COARSE_LEADS]
            ]
            * step
        )
        fine_idx = np.intersect1d(
            positions, candidates[:, None] + np.arange(-2 * step, 2 * step + 1)
        )
        return (
            self.lags[fine_idx],
            sliding_window_view(signal, len(taps))[fine_idx]
            @ taps
            / self.template.n_frames,
        )


def _sum_pool(values: np.ndarray, step: int) -> np.ndarray:
    return np.add.reduceat(values, np.arange(0, len(values), step))


def lag_to_minute(
    lag: int, steps_per_second: int | Fraction, bin_seconds: int = 60
) -> int:
    """Truncate a lag to whole seconds, then floor it to a bin (a minute by default), so -0.99 s is in minute 0."""
    seconds = abs(lag) // steps_per_second
    return (seconds if lag >= 0 else -seconds) // bin_seconds


def find_minute_peaks(
    lags: np.ndarray,
    scores: np.ndarray,
    steps_per_second: int | Fraction,
    bin_seconds: int = 60,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minute and index of each bin's peak score, taking the first on ties. ``lags`` must be ascending."""
    minutes, peaks, start = [], [], 0
    while start < len(lags):
        end_second = (
            lag_to_minute(int(lags[start]), steps_per_second, bin_seconds) + 1
        ) * bin_seconds
        if end_second > 0:
            end = int(lags.searchsorted(math.ceil(end_second * steps_per_second)))
        else:
            end = int(
                lags.searchsorted(
                    math.floor((end_second - 1) * steps_per_second), side="right"
                )
            )
        peaks.append(start + scores[start:end].argmax())
        minutes.append(lag_to_minute(int(lags[peaks[-1]]), steps_per_second))
        start = end
    return np.array(minutes, dtype=np.int64), np.array(peaks, dtype=np.int64)
