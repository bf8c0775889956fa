"""Tests that reading a long recording in ranges across multiple tasks gives the same results as a full read."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from clipwatch.kernels.resampling import resample, resample_span
from clipwatch.kernels.signal import AnalysisConfig, frame_signal
from clipwatch.kernels.wav import AudioSource, open_wav
from clipwatch.operators.audio import SPAN_CONFIG_KEY, mfcc_frames
from clipwatch.session import settings
from clipwatch.sources.folders import list_folder
from tests.compare import collect_rows
from tests.world import make_recording_path, make_programme, write_file, wav


def opened(content, read_sizes=None):
    def read_range(start, stop):
        ([] if read_sizes is None else read_sizes).append(stop - start)
        return content[start:stop]

    return open_wav(read_range, len(content))


@search_settings(deadline=None)
@given(
    st.integers(1, 40_000),
    st.sampled_from([8000, 11025]),
    st.sampled_from([(25, 10), (7, 30), (2500, 1300)]),
)
def test_spans_cover_each_frame_exactly_once(n_samples, rate, window_and_hop):
    source = opened(wav(np.arange(2 * n_samples) % 977, rate, channels=2))
    config = AnalysisConfig(100.0, *window_and_hop)
    chunks = zip(*(frame_signal(source, span, config) for span in source.spans(1)))
    for actual, expected in zip(
        map(np.concatenate, chunks), frame_signal(source, range(n_samples), config)
    ):
        assert np.array_equal(actual, expected)


@pytest.mark.parametrize(
    ("rate", "new_rate"), [(8000, 16000), (44100, 16000), (11025, 8000), (8009, 16000)]
)
def test_resampled_spans_have_no_boundary_artifacts(rate, new_rate):
    source = opened(wav(make_programme(1, 6.37, [(1, 1.5), (2, 3.4)], rate), rate))
    actual = np.concatenate(
        [resample_span(source, span, new_rate) for span in source.spans(2)]
    )
    expected = resample(source.read(), rate, new_rate)
    assert (
        len(actual) == len(expected)
        and np.abs(actual - expected)[1000:-1000].max() < 2e-4 * expected.max()
    )


def test_resampling_span_of_day_long_recording_uses_bounded_memory():
    source = AudioSource(
        44100, 1, 86_400 * 44100, lambda start, stop: np.sin(np.arange(start, stop))
    )
    tracemalloc.start()
    resampled = resample_span(source, source.spans(10)[4321], 16000)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(resampled) == 160_000 and peak_bytes < 30 << 20


def test_reads_only_headers_and_requested_range():
    read_sizes = []
    source = opened(
        wav(np.arange(30_000), extra_chunk=b"LIST\0\x10\0\0" + bytes(4096)), read_sizes
    )
    assert (
        source.read(20_000, 20_003).tolist() == [20_000, 20_001, 20_002]
        and sum(read_sizes) < 100
    )


def test_hour_long_recording_is_split_across_partitions(spark, tmp_path):
    write_file(
        tmp_path,
        make_recording_path("alfa", 0),
        wav(np.tile(make_programme(1, 60).astype(np.int16), 60)),
    )
    frames_df = mfcc_frames(list_folder(spark, str(tmp_path))).selectExpr(
        "frame_idx", "c1", "spark_partition_id()"
    )
    frame_idx, values, partition_ids = (
        column.to_numpy() for column in frames_df.toArrow().sort_by("frame_idx").columns
    )
    assert np.array_equal(frame_idx, np.arange(359_999)) and np.bincount(
        partition_ids
    ).max() < 0.4 * len(partition_ids)
    assert np.abs(values[6001:-1] - values[1:-6001]).max() < 2e-6


def test_large_non_audio_file_is_reported_once(spark, tmp_path):
    write_file(tmp_path, make_recording_path("alfa", 0), bytes(100_000))
    with settings(spark, {SPAN_CONFIG_KEY: "1"}):
        assert collect_rows(
            mfcc_frames(list_folder(spark, str(tmp_path))).select("error")
        ) == [("not a RIFF/WAVE file",)]
