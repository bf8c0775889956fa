"""Tests for detecting injected clips at their known offsets, score properties and model behaviour."""

import numpy as np
import pytest

from clipwatch.operators import repeats
from clipwatch.plans import discovery, features, learning, matching, search, series
from clipwatch.sources.inputs import input_table_paths
from tests.compare import assert_rows, collect_rows
from tests.plain import ReferenceJobs
from tests.world import (
    T0,
    make_frame_rows,
    make_jingle,
    make_recording_path,
    make_programme,
    make_series_frames,
    make_tune_frames,
    wav,
    write_tables,
)


@pytest.fixture(scope="module")
def plain_sample(sample_data):
    return ReferenceJobs(sample_data)


def test_detects_jingle_at_injected_offsets_in_long_recording(spark, tmp_path):
    recording = wav(make_programme(0, 25 * 60, [(1, 12.21), (2, 70), (1, 130.5)]))
    data = write_tables(
        tmp_path,
        audio_files=[(make_recording_path("alfa", 0), T0, recording)],
        signature_files=[("clip.wav", T0, wav(make_jingle(1)))],
    )
    hits = search.match_signatures(spark, data).orderBy("rank").collect()
    assert len(hits) == 20
    assert {(hit.minute, hit.second) for hit in hits[:2]} == {(0, 12.21), (2, 10.5)}
    assert hits[1].score > 1.5 * hits[2].score


def test_matching_across_sample_rates_requires_resampling(spark, tmp_path):
    data = write_tables(
        tmp_path,
        audio_files=[
            (
                make_recording_path("alfa", 0),
                T0,
                wav(make_programme(0, 8, [(1, 3.4)], 44100), 44100),
            )
        ],
        signature_files=[("clip.wav", T0, wav(make_jingle(1)))],
    )
    resampled_hit = search.match_across_rates(spark, data).first()
    assert resampled_hit.lag == 340 and resampled_hit.strength > 0.8
    assert search.match_signatures(spark, data).first().score < resampled_hit.score / 2


def test_cross_correlation_score_properties(spark, tmp_path):
    clip = make_tune_frames(1, 40)
    frames = make_frame_rows("itself", clip) + make_frame_rows(
        "coloured", clip + np.arange(13) * 100
    )
    data = write_tables(
        tmp_path, feature_frames=frames, signature_frames=make_frame_rows("clip", clip)
    )
    rows = sorted(collect_rows(matching.cross_correlate(spark, data)))
    scores = {
        name: {lag: score for series_id, _, lag, score in rows if series_id == name}
        for name in ("itself", "coloured")
    }
    assert list(scores["itself"]) == list(range(-39, 40))
    assert sum(scores["itself"].values()) == pytest.approx(0, abs=1e-4)
    assert scores["itself"][0] == pytest.approx(
        np.linalg.eigvalsh(np.cov(clip.T, bias=True))[-1]
    )
    assert scores["coloured"] == pytest.approx(scores["itself"], abs=2e-6)


def test_event_pattern_best_matches_its_source_series(spark, sample_data):
    hits = series.match_event_series(spark, sample_data).collect()
    best_hit = max(hits, key=lambda hit: hit.score)
    assert (len(hits), best_hit.event_type, best_hit.lag) == (100, "purchase", 50)


def test_discovery_proposes_one_matching_signature_per_unknown_clip(
    spark, tmp_path, out
):
    known_clip, unknown_a, unknown_b = (
        make_tune_frames(seed, 100) for seed in (1, 2, 3)
    )
    # The two unknown clips air back to back in series 0 and separately in all other series.
    plays = [[(unknown_a, 50), (unknown_b, 150)]]
    plays += [
        [(known_clip, 20), ([unknown_a, unknown_b][n % 2], 200 + 7 * n)]
        for n in range(1, 13)
    ]
    frames = [
        row
        for n, series_plays in enumerate(plays)
        for row in make_frame_rows(f"s{n}", make_series_frames(n, 450, series_plays))
    ]
    data = write_tables(
        tmp_path,
        feature_frames=frames,
        signature_frames=make_frame_rows("known", known_clip),
    )
    assert_rows(
        discovery.discover_repeated_clips(spark, data, out).select(
            "n_plays", "n_series"
        ),
        [(7, 7), (7, 7)],
    )

    inputs_with_proposals = input_table_paths(data) | {
        "signature_frames": f"{out}/proposed_signatures"
    }
    matches_df = matching.normalized_match(spark, inputs_with_proposals).filter(
        "correlation > 0.85"
    )
    assert_rows(matches_df.select("series_id"), [(f"s{n}",) for n in [0, *range(13)]])


@pytest.mark.parametrize("n_landmarks", [10, 10**6, 10**9])
def test_sketches_at_link_distance_share_an_lsh_bucket_at_any_scale(n_landmarks):
    flipped_bits = np.random.default_rng(1).permuted(
        np.tile(np.arange(512) < 90, (1000, 1)), axis=1
    )
    masked_diffs = np.packbits(flipped_bits, axis=1).view(np.int64)[
        :, None
    ] & repeats._key_masks(n_landmarks)
    assert (masked_diffs == 0).all(axis=2).any(axis=1).mean() >= 0.9


def test_discovery_finds_plays_with_key_masks_for_a_billion_landmarks(
    spark, tmp_path, monkeypatch
):
    masks = repeats._key_masks(10**9)
    monkeypatch.setattr(repeats, "_key_masks", lambda count: masks)
    plays_by_series = (
        [(0.7 * make_tune_frames(100 + n % 10, 100), 20 + n)] for n in range(40)
    )
    frames = [
        row
        for n, plays in enumerate(plays_by_series)
        for row in make_frame_rows(f"s{n}", make_series_frames(n, 200, plays))
    ]
    data = write_tables(tmp_path, feature_frames=frames, signature_frames=[])
    n_plays = [
        row.n_plays for row in discovery.discover_repeated_clips(spark, data).collect()
    ]
    assert len(n_plays) <= 10 and max(n_plays) == 4 and sum(n_plays) >= 0.9 * 40


def test_discovery_does_not_split_clip_spanning_frame_65536(spark, tmp_path):
    clip = make_tune_frames(2, 100)
    frames = [
        row
        for n in range(6)
        for row in make_frame_rows(
            f"s{n}", make_series_frames(n, 300, [(clip, 100)]), 65_386
        )
    ]
    data = write_tables(tmp_path, feature_frames=frames, signature_frames=[])
    (proposal,) = discovery.discover_repeated_clips(spark, data).collect()
    assert (
        proposal.n_plays == 6
        and proposal.first_idx < 65_536 - 32
        and proposal.last_idx > 65_536 + 32
    )


def test_held_out_labels_do_not_leak_into_verdict_model(
    spark, world, world_rows, tmp_path
):
    flipped_reviews = [
        (
            review_id,
            *hit,
            verdict if review_id % 5 or verdict is None else not verdict,
            timestamp,
        )
        for review_id, *hit, verdict, timestamp in world_rows["hit_reviews"]
    ]
    flipped_inputs = input_table_paths(world) | {
        "hit_reviews": input_table_paths(
            write_tables(tmp_path, hit_reviews=flipped_reviews)
        )["hit_reviews"]
    }
    baseline_df = learning.hit_verdict_model(spark, world, f"{tmp_path}/honest").drop(
        "verdict"
    )
    assert_rows(
        learning.hit_verdict_model(spark, flipped_inputs, f"{tmp_path}/flipped").drop(
            "verdict"
        ),
        collect_rows(baseline_df),
    )
    metrics = [
        spark.read.parquet(f"{tmp_path}/{run}/verdict_model_quality").first()
        for run in ("honest", "flipped")
    ]
    assert metrics[0].mean_squared_error < 0.15 < 0.5 < metrics[1].mean_squared_error


def test_models_predict_neutral_probability_without_training_examples(
    spark, world, tmp_path
):
    empty_inputs = input_table_paths(
        write_tables(tmp_path, hit_reviews=[], signature_frames=[])
    )
    data = input_table_paths(world) | {
        name: empty_inputs[name] for name in ("hit_reviews", "signature_frames")
    }
    assert_rows(
        learning.hit_verdict_model(spark, data).select("probability").distinct(),
        [(0.5,)],
    )
    assert_rows(
        learning.signature_frame_classifier(spark, data).select("likeness").distinct(),
        [(0.5,)],
    )


def test_frame_classifier_reports_correct_roc_auc(spark, world, out):
    held_out = (
        learning.signature_frame_classifier(spark, world, out)
        .filter("split = 'test'")
        .collect()
    )
    negative_scores, positive_scores = (
        [row.likeness for row in held_out if row.label == label] for label in (0, 1)
    )
    expected_auc = (
        np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
    ) / 2
    assert_rows(
        spark.read.parquet(f"{out}/frame_model_quality"),
        [("test", len(positive_scores), len(negative_scores), expected_auc)],
    )
