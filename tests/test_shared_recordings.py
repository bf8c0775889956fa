"""Tests that splitting a long recording across tasks gives the same results as a whole-file search. Audio is synthetic."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, expr
from clipwatch.kernels.resampling import resample_lazily, resample
from clipwatch.kernels.signal import AnalysisConfig
from clipwatch.kernels.wav import AudioSource
from clipwatch.operators import recordings
from clipwatch.operators.audio import (
    SPAN_CONFIG_KEY,
    decode_files,
    mfcc_span_blocks,
    find_silent_intervals,
)
from clipwatch.operators.joins import BROADCAST_LIMIT_SETTING
from clipwatch.operators.recordings import (
    FILE_CHANGED_ERROR,
    WHOLE_FILE_SETTING,
    recording_peaks,
    with_file_means,
)
from clipwatch.operators.signatures import TemplateLibrary, audio_templates
from clipwatch.session import pin, settings
from clipwatch.sources.folders import find_files, list_folder
from tests.compare import collect_rows
from tests.world import (
    make_jingle,
    make_recording_path,
    make_programme,
    write_file,
    wav,
)

ONE_SECOND_SPAN_CONF = {SPAN_CONFIG_KEY: "1", WHOLE_FILE_SETTING: "30000"}


def make_library(spark, analysis, **lengths):
    clips = [
        (name, wav(make_jingle(seed, seconds=3)), 0, length)
        for seed, (name, length) in enumerate(lengths.items(), 1)
    ]
    files_df = spark.createDataFrame(
        clips, "clip STRING, file_bytes BINARY, clip_start INT, clip_length INT"
    )
    decoded_df = decode_files(files_df, ["clip", "clip_start", "clip_length"])
    return TemplateLibrary(audio_templates(decoded_df, ["clip"], analysis), ["clip"])


@pytest.fixture
def stored_spans(monkeypatch):
    """Capture the DataFrames of span blocks that are checkpointed when searching long files."""
    checkpoints = []
    monkeypatch.setattr(
        recordings,
        "pin",
        lambda df: checkpoints.append(df.checkpoint()) or checkpoints[-1],
    )
    return checkpoints


@pytest.mark.parametrize(
    ("analysis", "broadcast_bytes"),
    [
        (AnalysisConfig(bin_seconds=2), "33554432"),
        (AnalysisConfig(window_ms=90, hop_ms=7, bin_seconds=1), "100"),
        (AnalysisConfig(bin_seconds=3, common_rate=16000), "33554432"),
    ],
)
def test_peaks_are_independent_of_span_boundaries(
    spark, tmp_path, stored_spans, analysis, broadcast_bytes
):
    write_file(
        tmp_path,
        "plays_on_cuts.wav",
        wav(make_programme(1, 9.5, [(1, -0.4), (2, 3.5), (1, 8.9)])),
    )
    write_file(
        tmp_path,
        "last_span_has_no_frame.wav",
        wav(make_programme(2, 4.001, [(2, 2)], 11025), 11025),
    )
    write_file(tmp_path, "tied_silence.wav", wav(np.zeros(40_000)))
    write_file(tmp_path, "short.wav", wav(make_programme(3, 1.5, [(1, 0.2)])))
    write_file(tmp_path, "no_audio.wav", bytes(100_000))
    files_df = list_folder(spark, str(tmp_path))
    library = make_library(spark, analysis, brief=4000, over_two_spans=0)

    def collect_peaks():
        peaks = (
            recording_peaks(files_df, library, analysis=analysis)
            .orderBy("file_path", "clip", "lag")
            .toPandas()
        )
        return peaks.pop("score").to_numpy(), peaks

    scores, positions = collect_peaks()
    assert not stored_spans and positions["error"].count() == 1
    with settings(
        spark, ONE_SECOND_SPAN_CONF | {BROADCAST_LIMIT_SETTING: broadcast_bytes}
    ):
        split_scores, split_positions = collect_peaks()
    assert stored_spans and split_positions.equals(positions)
    np.testing.assert_allclose(split_scores, scores, rtol=0, atol=2e-6)


def test_hour_long_recording_is_split_across_partitions(spark, tmp_path, stored_spans):
    samples = np.tile(make_programme(1, 60).astype(np.int16), 60)
    for second in (119.5, 1800, 3596):
        samples[int(second * 8000) :][:24_000] += make_jingle(1, seconds=3).astype(
            np.int16
        )
    write_file(tmp_path, make_recording_path("alfa", 0), wav(samples))
    peaks_df = recording_peaks(
        list_folder(spark, str(tmp_path)),
        make_library(spark, AnalysisConfig(), advert=0),
    )
    lags_by_score = [row["lag"] for row in peaks_df.orderBy(desc("score")).collect()]
    assert len(lags_by_score) == 61 and sorted(lags_by_score[:3]) == [
        11_950,
        180_000,
        359_600,
    ]
    blocks = (
        stored_spans[0].selectExpr("size(frame_idx)", "spark_partition_id()").toArrow()
    )
    sizes, partition_ids = (column.to_numpy() for column in blocks.columns)
    assert (
        sizes.max() < 12_300
        and np.bincount(partition_ids, sizes).max() < 0.5 * sizes.sum()
    )


@pytest.mark.parametrize(
    ("column", "value", "error"),
    [("error", "'lost'", "lost"), ("n_samples", "99999", FILE_CHANGED_ERROR)],
)
def test_invalid_span_fails_entire_file(spark, tmp_path, column, value, error):
    for name in ("good.wav", "bad.wav"):
        write_file(tmp_path, name, wav(make_programme(1, 3)))
    with settings(spark, ONE_SECOND_SPAN_CONF):
        spans_df = mfcc_span_blocks(list_folder(spark, str(tmp_path)), overlap=10)
    corrupted_df = spans_df.withColumn(
        column, expr(f"if(file_path = 'bad.wav' AND start = 100, {value}, {column})")
    )
    result_df = with_file_means(pin(corrupted_df)).select("file_path", "error")
    assert Counter(collect_rows(result_df)) == {
        ("bad.wav", error): 1,
        ("good.wav", None): 3,
    }


def test_silent_intervals_are_merged_across_span_boundaries(spark, tmp_path):
    samples = np.full(80_000, 500)
    for start, stop in [
        (4000, 12_000),
        (12_001, 20_000),
        (23_999, 48_000),
        (48_001, 56_001),
        (72_000, 80_000),
    ]:
        samples[start:stop] = 16
    write_file(tmp_path, "gaps.wav", wav(samples))
    write_file(tmp_path, "silent.wav", wav(np.zeros(20_000)))
    write_file(tmp_path, "no_audio.wav", bytes(100_000))
    with settings(spark, ONE_SECOND_SPAN_CONF):
        intervals_df = find_silent_intervals(
            list_folder(spark, str(tmp_path)), level=16, seconds=1
        )
    assert [
        tuple(row)
        for row in intervals_df.drop("duration_s")
        .orderBy("file_path", "start_sample")
        .collect()
    ] == [
        ("gaps.wav", 4000, 8000, False, None),
        ("gaps.wav", 23_999, 24_001, False, None),
        ("gaps.wav", 48_001, 8000, False, None),
        ("gaps.wav", 72_000, 8000, False, None),
        ("no_audio.wav", None, None, None, "not a RIFF/WAVE file"),
        ("silent.wav", 0, 20_000, True, None),
    ]


def test_find_files_returns_sizes_of_existing_files(spark, tmp_path):
    write_file(tmp_path, "alfa/full.wav", bytes(7))
    write_file(tmp_path, "alfa/empty.wav", b"")
    paths_df = spark.createDataFrame(
        [("alfa/full.wav",), ("alfa/empty.wav",), ("alfa",), ("absent.wav",)],
        ["file_path"],
    )
    assert collect_rows(find_files(paths_df, str(tmp_path)).drop("location")) == [
        ("alfa/empty.wav", 0),
        ("alfa/full.wav", 7),
    ]


@search_settings(deadline=None, max_examples=30)
@given(
    st.integers(1, 40_000),
    st.sampled_from([(11025, 8000), (8000, 16000)]),
    st.floats(0, 1),
    st.integers(1, 20_000),
)
def test_lazily_resampled_range_matches_full_resample(
    n_samples, rates, start_fraction, length
):
    samples = np.random.default_rng(n_samples).normal(0, 1000, n_samples)
    view = resample_lazily(
        AudioSource(rates[0], 1, n_samples, lambda start, stop: samples[start:stop]),
        rates[1],
    )
    expected = resample(samples, *rates)
    start = int(start_fraction * view.n_samples)
    assert view.n_samples == len(expected)
    np.testing.assert_allclose(
        view.read(start, start + length),
        expected[start : start + length],
        rtol=0,
        atol=1e-6,
    )
