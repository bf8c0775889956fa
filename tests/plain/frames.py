"""Reference implementations of the feature frame, event and vector jobs."""

import math
from collections import Counter
from functools import cached_property

import numpy as np

from tests.plain.scoring import (
    Series,
    sort_lags_by_score,
    correlate,
    minute_of,
    minute_peaks,
    compute_principal_axes,
    rank_top_peaks,
    score_lags,
)
from tests.plain.tables import Row, Tables, group_by


def is_finite(vector):
    return bool(vector) and all(
        value is not None and math.isfinite(value) for value in vector
    )


def group_frames(rows, key_column):
    valid_rows = [
        row for row in rows if is_finite(row.features) and len(row.features) == 13
    ]
    series_by_id = {}
    for source_id, group in group_by(
        valid_rows, lambda row: getattr(row, key_column)
    ).items():
        frames = dict(sorted({row.frame_idx: row.features for row in group}.items()))
        series_by_id[source_id] = Series(
            np.array(list(frames)), np.array(list(frames.values()))
        )
    return series_by_id


class FrameJobs(Tables):
    @cached_property
    def series(self):
        return group_frames(self.table("feature_frames"), "series_id")

    @cached_property
    def signatures(self):
        return group_frames(self.table("signature_frames"), "signature_id")

    @cached_property
    def pairs(self):
        """Return a row per series-signature pair, with their projections ``x`` and ``g`` by frame index and ``scores`` by lag."""
        pairs = []
        for signature_id, signature in self.signatures.items():
            eigenvalues, axes = compute_principal_axes(signature.frames)
            g = signature.centred @ axes[0]
            pairs += [
                Row(
                    key=(series_id, signature_id),
                    series=series,
                    signature=signature,
                    axes=axes[:2][eigenvalues[:2] > 1e-9],
                    x=dict(
                        zip(series.idx.tolist(), (series.centred @ axes[0]).tolist())
                    ),
                    g=dict(zip(signature.idx.tolist(), g.tolist())),
                    self_score=float(np.mean(g**2)),
                    scores=score_lags(series, signature, axes[0]),
                )
                for series_id, series in self.series.items()
            ]
        return pairs

    def validate_feature_frames(self):
        rows = []
        for series_id, raw_rows in group_by(
            self.table("feature_frames"), lambda row: row.series_id
        ).items():
            idx = (
                self.series[series_id].idx.tolist() if series_id in self.series else []
            )
            range_stats = (
                (idx[0], idx[-1], idx[-1] - idx[0] + 1 - len(idx))
                if idx
                else [None] * 3
            )
            rows.append(
                (
                    series_id,
                    len(raw_rows),
                    len(idx),
                    len({row.frame_idx for row in raw_rows}) - len(idx),
                    *range_stats,
                )
            )
        return rows

    def feature_means(self):
        return [
            (series_id, dim, len(values), values.mean())
            for series_id, series in self.series.items()
            for dim, values in enumerate(series.frames.T)
        ]

    def center_and_label_frames(self):
        return [
            (label, source_id, idx, *frame)
            for label, sources in enumerate([self.series, self.signatures])
            for source_id, source in sources.items()
            for idx, frame in zip(source.idx.tolist(), source.centred.tolist())
        ]

    def feature_covariance(self):
        return [
            (series_id, i, j, value)
            for series_id, series in self.series.items()
            for (i, j), value in np.ndenumerate(
                np.mean([np.outer(frame, frame) for frame in series.centred], axis=0)
            )
        ]

    def fit_signature_axes(self):
        return [
            (signature_id, component, dim, loading, eigenvalue)
            for signature_id, signature in self.signatures.items()
            for component, eigenvalue, axis in zip(
                (1, 2), *compute_principal_axes(signature.frames)
            )
            if eigenvalue > 1e-9
            for dim, loading in enumerate(axis)
        ]

    def series_principal_axes(self):
        rows = []
        for series_id, series in self.series.items():
            eigenvalues, axes = compute_principal_axes(series.frames)
            for n, (eigenvalue, axis) in enumerate(zip(eigenvalues, axes)):
                variance_ratio = (
                    eigenvalue / eigenvalues.sum() if eigenvalues.sum() > 1e-9 else None
                )
                projection_range = (
                    np.ptp(series.frames @ axis)
                    if n < 2 and eigenvalue > 1e-9
                    else None
                )
                rows.append(
                    (series_id, n + 1, eigenvalue, variance_ratio, projection_range)
                )
        return rows

    def stream_station_moments(self):
        rows = []
        for station, series_ids in group_by(
            self.series, lambda series_id: series_id.split("_")[0]
        ).items():
            frames = np.vstack(
                [self.series[series_id].frames for series_id in series_ids]
            )
            rows += [
                (station, dim, len(frames), values.mean(), values.var())
                for dim, values in enumerate(frames.T)
            ]
        return rows

    def project_features(self):
        return [
            (*pair.key, idx, *[*scores, None][:2])
            for pair in self.pairs
            if len(pair.axes)
            for idx, scores in zip(pair.x, (pair.series.centred @ pair.axes.T).tolist())
        ]

    def cross_correlate(self):
        return [
            (*pair.key, lag, score)
            for pair in self.pairs
            for lag, score in pair.scores.items()
        ]

    def peak_per_minute(self):
        return [
            (*p.key, minute, lag, *rest)
            for p in self.pairs
            for lag, minute, *rest in minute_peaks(p.scores)
        ]

    def match_feature_frames(self):
        return [
            (*pair.key, rank, *peak)
            for pair in self.pairs
            for rank, peak in rank_top_peaks(minute_peaks(pair.scores))
        ]

    def explain_best_hits(self):
        return [
            (*pair.key, j, lag, pair.x[lag + j], g, pair.x[lag + j] * g / len(pair.g))
            for pair in self.pairs
            if len(pair.axes)
            for lag in sort_lags_by_score(pair.scores)[:1]
            for j, g in pair.g.items()
            if lag + j in pair.x
        ]

    def stream_frame_matches(self):
        return [
            (*pair.key, lag, score)
            for pair in self.pairs
            for lag, score in pair.scores.items()
            if score > pair.self_score / 2 and all(lag + j in pair.x for j in pair.g)
        ]

    def normalized_match(self):
        rows = []
        for pair in self.pairs:
            window_idx = np.add.outer(list(pair.scores), pair.signature.idx)
            is_complete = np.isin(window_idx, pair.series.idx).all(axis=1)
            windows = np.array(list(pair.x.values()))[
                pair.series.idx.searchsorted(window_idx[is_complete])
            ]
            g = np.array(list(pair.g.values()))
            has_variance = (windows.var(axis=1) > 1e-6) & (g.var() > 1e-6)
            windows = windows[has_variance]
            lags = np.array(list(pair.scores))[is_complete][has_variance]
            covariances = (
                (windows - windows.mean(axis=1, keepdims=True)) * (g - g.mean())
            ).mean(axis=1)
            correlations = dict(
                zip(
                    lags.tolist(),
                    (covariances / windows.std(axis=1) / g.std()).round(6),
                )
            )
            rows += [
                (*pair.key, minute, lag, value)
                for lag, minute, _, value in minute_peaks(correlations)
            ]
        return rows

    def multi_axis_match(self):
        rows = []
        for pair in (pair for pair in self.pairs if len(pair.axes)):
            x, g = pair.series.centred, pair.signature.centred
            axis_scores = [
                correlate(pair.series.idx, x @ axis, pair.signature.idx, g @ axis)[1]
                for axis in pair.axes
            ]
            peaks = rank_top_peaks(
                minute_peaks(dict(zip(pair.scores, sum(axis_scores).round(6))))
            )
            rows += [
                (*pair.key, rank, lag, minute, score, pair.scores[lag])
                for rank, (lag, minute, _, score) in peaks
            ]
        return rows

    def tempo_tolerant_match(self):
        rows = []
        for pair in self.pairs:
            peak_by_minute = {}
            for speed in (100, 95, 105, 90, 110):
                candidate_idx = sorted(
                    {
                        j * 100 // speed + offset
                        for j in pair.g
                        for offset in range(-2, 4)
                    }
                )
                resampled = {
                    k: pair.g[k * speed // 100]
                    for k in candidate_idx
                    if k * speed // 100 in pair.g
                }
                lags, scores = correlate(
                    list(pair.x),
                    list(pair.x.values()),
                    list(resampled),
                    list(resampled.values()),
                )
                for lag, score in zip(lags.tolist(), scores.round(6).tolist()):
                    if (
                        minute_of(lag) not in peak_by_minute
                        or score > peak_by_minute[minute_of(lag)][2]
                    ):
                        peak_by_minute[minute_of(lag)] = (speed, lag, score)
            rows += [
                (*pair.key, minute, *peak) for minute, peak in peak_by_minute.items()
            ]
        return rows

    def separate_peaks(self):
        rows = []
        for pair in self.pairs:
            span, accepted_lags = max(pair.g) - min(pair.g) + 1, []
            for lag in sort_lags_by_score(
                {
                    lag: score
                    for lag, score in pair.scores.items()
                    if score > pair.self_score / 2
                }
            ):
                if all(abs(lag - other) >= span for other in accepted_lags):
                    accepted_lags.append(lag)
                    rows.append((*pair.key, lag, pair.scores[lag], len(accepted_lags)))
        return rows

    def refine_signatures(self):
        rows = []
        for signature_id, signature in self.signatures.items():
            g = template = (
                signature.centred @ compute_principal_axes(signature.frames)[1][0]
            )
            if np.mean(g**2) <= 1e-9:
                continue
            for _ in range(3):
                matched_windows = []
                for pair in (
                    pair for pair in self.pairs if pair.key[1] == signature_id
                ):
                    lags, scores = correlate(
                        list(pair.x), list(pair.x.values()), signature.idx, template
                    )
                    if scores.round(6).max() > 0.6 * np.mean(g**2):
                        matched_windows.append(
                            [
                                pair.x.get(lags[scores.round(6).argmax()] + j, np.nan)
                                for j in pair.g
                            ]
                        )
                template = np.nanmean([g, *matched_windows], axis=0)
            rows += [
                (signature_id, j, value, len(matched_windows))
                for j, value in zip(signature.idx.tolist(), template)
            ]
        return rows

    def approx_nearest_frames(self):
        frame_keys = [
            (series_id, idx)
            for series_id in sorted(self.series)
            for idx in self.series[series_id].idx.tolist()
        ]
        frames = np.vstack(
            [
                np.empty((0, 13)),
                *(self.series[series_id].centred for series_id in sorted(self.series)),
            ]
        )
        rows = []
        for signature_id, signature in self.signatures.items():
            for j, frame in zip(signature.idx.tolist(), signature.centred):
                distances = np.linalg.norm(frames - frame, axis=1)
                nearest = enumerate(distances.argsort(kind="stable")[:5], start=1)
                rows += [
                    (
                        signature_id,
                        j,
                        rank,
                        *frame_keys[neighbour],
                        distances[neighbour],
                    )
                    for rank, neighbour in nearest
                ]
        return rows

    def match_event_series(self):
        events = [
            e
            for e in self.table("events")
            if e.event_type is not None and e.ts and is_finite([e.value])
        ]
        events_by_type = group_by(
            sorted(events, key=lambda e: (e.ts, e.event_id, e.value)),
            lambda e: e.event_type,
        )
        g = np.array(
            [event.value for event in events_by_type.get("purchase", [])[50:82]]
        )
        rows = []
        for event_type, group in events_by_type.items() if len(g) else []:
            x = np.array([event.value for event in group])
            lags, scores = correlate(
                np.arange(len(x)), x - x.mean(), np.arange(len(g)), g - g.mean()
            )
            peaks = rank_top_peaks(
                minute_peaks(
                    dict(zip(lags.tolist(), scores.round(4).tolist())),
                    lambda lag: lag // 60,
                )
            )
            rows += [
                (event_type, rank, lag, minute, score, score > 1000)
                for rank, (lag, minute, _, score) in peaks
            ]
        return rows

    def pca_reduce_vectors(self):
        finite_rows = [
            row for row in self.table("embeddings") if is_finite(row.embedding)
        ]
        dim_counts = Counter(len(row.embedding) for row in finite_rows)
        valid_rows = [
            row
            for row in finite_rows
            if len(row.embedding)
            == min(dim_counts, key=lambda dim: (-dim_counts[dim], dim))
        ]
        if not valid_rows:
            return []
        eigenvalues, axes = compute_principal_axes(
            np.array([row.embedding for row in valid_rows])
        )
        axes = axes[:2][eigenvalues[:2] > 1e-9]
        return [
            (row.vec_id, *[*(axes @ row.embedding), None, None][:2])
            for row in valid_rows
        ]
