"""Brute-force reference scoring: multiply every frame of a series by every frame of a signature."""

from typing import NamedTuple

import numpy as np


class Series(NamedTuple):
    idx: np.ndarray
    frames: np.ndarray

    @property
    def centred(self):
        return self.frames - self.frames.mean(axis=0)


def compute_principal_axes(frames):
    """Return all eigenvalues and sign-normalised principal axes, using an SVD of the centred frames."""
    n_features = frames.shape[1]
    centred = np.vstack(
        [frames - frames.mean(axis=0), np.zeros((n_features, n_features))]
    )
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    return singular_values**2 / len(frames), np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
    )


def correlate(series_idx, series_values, signature_idx, signature_values):
    """Return the lags with at least one frame pair, and the cross-correlation at each divided by signature length."""
    lags, lag_indices = np.unique(
        np.subtract.outer(series_idx, signature_idx), return_inverse=True
    )
    return lags, np.bincount(
        lag_indices.ravel(), np.outer(series_values, signature_values).ravel()
    ) / len(signature_values)


def score_lags(series, signature, axis):
    lags, scores = correlate(
        series.idx, series.centred @ axis, signature.idx, signature.centred @ axis
    )
    return dict(zip(lags.tolist(), scores.round(6).tolist()))


def minute_of(lag):
    return int(lag / 100) // 60


def sort_lags_by_score(scores):
    return sorted(scores, key=lambda lag: (-scores[lag], lag))


def minute_peaks(scores, lag_to_minute=minute_of):
    """Return (lag, minute, second, score) for the top-scoring lag in each minute, by descending score."""
    peaks = {}
    for lag in sort_lags_by_score(scores):
        peaks.setdefault(lag_to_minute(lag), lag)
    return [
        (lag, minute, (lag - 6000 * minute) / 100, scores[lag])
        for minute, lag in peaks.items()
    ]


def rank_top_peaks(peaks):
    return list(enumerate(peaks[:20], start=1))
