"""Assertion helpers for comparing job output with expected results."""

import math

import numpy as np
import pytest

# Implementation-defined IDs, messages and paths, excluded from comparisons.
IGNORED_COLUMNS = ("alert_id", "error", "excerpt_path")

# Jobs round to six decimal places. Allow one unit in the last place, plus rounding error.
TOLERANCE = 1.6e-6


def collect_rows(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _row_sort_key(row):
    exact_values = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return [repr(value) for value in exact_values], [
        value for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=TOLERANCE)
    return actual == expected


def assert_same_rows(actual, expected):
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_rows(df, expected):
    """Assert that a DataFrame's rows match the expected tuples, ignoring order and IGNORED_COLUMNS."""
    assert_same_rows(collect_rows(df.drop(*IGNORED_COLUMNS)), expected)


def _check_resample_recordings(df, reference):
    rows = collect_rows(df)
    assert sorted(row[0] for row in rows) == sorted(reference.sounds)
    for path, rate, n_samples, rms in rows:
        samples = reference.sounds[path].samples
        assert (rate, n_samples) == (
            reference.sounds[path].rate,
            math.ceil(len(samples) * 16000 / rate),
        )
        passband = np.fft.fft(samples)[
            np.abs(np.fft.fftfreq(len(samples), 1 / rate)) <= 8000.001
        ]
        if len(samples) >= 1000:
            assert rms == pytest.approx(
                np.linalg.norm(passband) / len(samples), rel=0.01, abs=0.5
            )


def _check_match_across_rates(df, reference):
    """Check that every pair has hits, and that pairs needing no resampling agree with match_signatures."""

    def filter_native_rate_hits(hits):
        return [
            hit[:8]
            for hit in hits
            if reference.sounds[hit[0]].rate == reference.clips[hit[1]].rate == 8000
        ]

    rows = collect_rows(df)
    expected = reference.match_signatures()
    assert {row[:2] for row in rows} == {row[:2] for row in expected}
    assert_same_rows(filter_native_rate_hits(rows), filter_native_rate_hits(expected))


def _check_approx_monitored_reach(df, reference):
    exact = reference.monitored_reach()
    assert {period: n_files for period, n_files, *_ in collect_rows(df)} == {
        period: counts[0] for period, counts in exact.items()
    }
    for period, _, *estimates in collect_rows(df):
        assert estimates == pytest.approx(exact[period][1:], rel=0.05, abs=2)


def _check_approx_score_quantiles(df, reference):
    rows = collect_rows(df)
    assert sorted(row[:2] for row in rows) == [
        (m, p) for m in sorted(reference.hits_by_mission) for p in (50, 90, 95, 99)
    ]
    for mission, percentile, n_hits, score in rows:
        scores = sorted(hit.score for hit in reference.hits_by_mission[mission])
        ranks = [rank for rank, value in enumerate(scores, start=1) if value == score]
        assert n_hits == len(scores)
        assert (
            min(abs(rank - percentile * n_hits / 100) for rank in ranks)
            <= 0.002 * n_hits + 1
        )


def _check_approx_best_match(df, reference):
    matches = {
        (series, signature): (lag, score)
        for series, signature, lag, score in collect_rows(df)
    }
    assert sorted(matches) == sorted(pair.key for pair in reference.pairs)
    assert all(
        _values_match(matches[pair.key][1], pair.scores[matches[pair.key][0]])
        for pair in reference.pairs
    )
    high_score_pairs = [
        pair
        for pair in reference.pairs
        if max(pair.scores.values()) > pair.self_score / 2
    ]
    missed_pairs = [
        pair
        for pair in high_score_pairs
        if matches[pair.key][1] < 0.9 * max(pair.scores.values())
    ]
    assert len(missed_pairs) <= math.ceil(0.05 * len(high_score_pairs))


def _check_hit_verdict_model(df, reference):
    expected, exceeds_threshold = [], {}
    for hit in reference.history:
        key = (hit.mission, hit.station, hit.recorded_at, hit.minute)
        review = reference.deciding_reviews.get((hit.result_path, hit.minute))
        split = (
            "unreviewed" if not review else "train" if review.review_id % 5 else "test"
        )
        expected.append((*key, split, review and review.is_play))
        exceeds_threshold[key] = hit.score > reference.missions[hit.mission].threshold
    assert_rows(df.drop("probability"), expected)
    rows = collect_rows(df)
    assert all(0 <= row[6] <= 1 for row in rows)
    test_rows = [row for row in rows if row[4] == "test"]
    if len(test_rows) >= 100:
        train_rows = [row for row in rows if row[4] == "train"]
        positive_rates = [
            np.mean(
                [row[5] for row in train_rows if exceeds_threshold[row[:4]] == flag]
            )
            for flag in (False, True)
        ]
        baseline_brier_score = np.mean(
            [
                (positive_rates[exceeds_threshold[row[:4]]] - row[5]) ** 2
                for row in test_rows
            ]
        )
        assert (
            np.mean([(row[6] - row[5]) ** 2 for row in test_rows])
            <= baseline_brier_score + 0.02
        )


def _check_signature_frame_classifier(df, reference):
    expected = [
        (*row[:3], "train" if row[2] % 5 else "test")
        for row in reference.center_and_label_frames()
    ]
    assert_rows(df.drop("likeness"), expected)
    rows = collect_rows(df)
    assert all(0 <= row[4] <= 1 for row in rows)
    negative_scores, positive_scores = (
        [row[4] for row in rows if row[3] == "test" and row[0] == label]
        for label in (0, 1)
    )
    if min(len(negative_scores), len(positive_scores)) >= 100:
        assert (
            np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
        ) / 2 >= 0.75


def _check_sound_codebook(df, reference):
    frames = np.vstack(
        [np.empty((0, 13)), *(series.frames for series in reference.series.values())]
    )
    rows = sorted(collect_rows(df))
    assert [row[0] for row in rows] == list(
        range(min(16, len(np.unique(frames, axis=0))))
    )
    if rows:
        squared_distances = np.array(
            [((frames - row[3:]) ** 2).sum(axis=1) for row in rows]
        )
        cluster_masks = [squared_distances.argmin(axis=0) == row[0] for row in rows]
        assert [row[1] for row in rows] == [
            mask.sum() for mask in cluster_masks
        ] and all(row[1] for row in rows)
        assert [row[2] for row in rows] == pytest.approx(
            [d[mask].sum() for d, mask in zip(squared_distances, cluster_masks)]
        )
        updated_inertia = sum(
            ((frames[mask] - frames[mask].mean(axis=0)) ** 2).sum()
            for mask in cluster_masks
        )
        assert updated_inertia >= 0.99 * sum(row[2] for row in rows)


def _check_discover_repeated_clips(df, reference):
    """Check that each candidate clip recurs in other series and does not match a known signature."""

    def max_cross_correlation(clip, frames):
        if len(frames) < len(clip):
            return 0
        windows = np.lib.stride_tricks.sliding_window_view(frames, len(clip), axis=0)
        windows = windows - windows.mean(axis=2, keepdims=True)
        norm_products = (
            np.linalg.norm(windows, axis=(1, 2))
            * np.linalg.norm(clip - clip.mean(axis=0))
            + 1e-9
        )
        return (np.einsum("wdt,td->w", windows, clip) / norm_products).max()

    for _, series_id, first_idx, last_idx, n_plays, n_series in collect_rows(df):
        series = reference.series[series_id]
        middle_frames = series.frames[
            np.abs(series.idx - (first_idx + last_idx) / 2) < 20
        ]
        assert n_plays >= max(3, n_series)
        assert sum(
            max_cross_correlation(middle_frames, other.frames) > 0.8
            for other in reference.series.values()
        ) >= max(2, n_series / 2)
        assert all(
            max_cross_correlation(middle_frames, signature.frames) < 0.8
            for signature in reference.signatures.values()
        )
