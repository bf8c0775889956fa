"""Tests that peak worker memory stays close to the size of a recording's bytes and frames. All audio is synthetic."""

import tracemalloc

import numpy as np
import pytest

from clipwatch.kernels.signal import AnalysisConfig, MelCepstrum, frame_signal
from clipwatch.kernels.wav import open_wav
from clipwatch.operators.audio import decode_files, mfcc_blocks, build_mfcc_reader
from clipwatch.operators.matching import BLOCK_FIELDS, block_peaks, make_peak_finder
from clipwatch.operators.recordings import recording_peaks
from clipwatch.operators.signatures import TemplateLibrary, audio_templates
from clipwatch.sources.inputs import SCHEMAS, empty_dataframe, read_input
from tests.compare import assert_rows, collect_rows
from tests.world import T0, make_jingle, make_programme, wav, write_tables


def measure_peak_memory(generator):
    """Consume a generator and return its items and the peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return list(generator), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def noise(n_values):
    return np.random.default_rng(1).integers(-3000, 3000, n_values, np.int16)


@pytest.mark.parametrize(
    ("rate", "channels", "n_samples"), [(44100, 2, 100 * 44100), (96000, 1, 2**22 + 1)]
)
def test_high_sample_rate_mfcc_matches_full_read_with_bounded_memory(
    spark, rate, channels, n_samples
):
    content = memoryview(wav(noise(channels * n_samples), rate, channels=channels))
    read_mfcc = build_mfcc_reader(empty_dataframe(spark, SCHEMAS["audio_files"])).read
    (block,), peak_bytes = measure_peak_memory(read_mfcc(content))

    source = open_wav(lambda start, stop: content[start:stop], len(content))
    frame_idx, frames = frame_signal(source, range(n_samples), AnalysisConfig())
    assert np.array_equal(block["frame_idx"], frame_idx)
    assert (
        np.abs(
            block["features"]
            - MelCepstrum(rate, AnalysisConfig()).of_frames(frames).ravel()
        ).max()
        < 1e-10
    )
    assert peak_bytes < 25 << 20


@pytest.fixture(scope="module")
def library(spark):
    """Build a template library of three clips, two of which share a name."""
    clips = [
        ("bank", wav(make_jingle(1)), 0, 8000),
        ("cafe", wav(make_jingle(2)), 0, 0),
        ("cafe", wav(make_jingle(3)), 0, 4000),
    ]
    files_df = spark.createDataFrame(
        clips, "clip STRING, file_bytes BINARY, clip_start INT, clip_length INT"
    )
    return TemplateLibrary(
        audio_templates(
            decode_files(files_df, ["clip", "clip_start", "clip_length"]), ["clip"]
        ),
        ["clip"],
    )


def test_searching_hour_long_recording_keeps_one_copy_of_frames_in_memory(
    spark, library
):
    content = memoryview(
        wav(np.tile(make_programme(1, 60, [(1, 43.5)]).astype(np.int16), 60))
    )
    read_mfcc = build_mfcc_reader(empty_dataframe(spark, SCHEMAS["audio_files"])).read
    find_peaks = make_peak_finder(library, 100, 60)
    (signatures,) = library.sweep(spark.range(1), lambda df: df).toArrow()["signatures"]

    def search():
        for block in read_mfcc(content):
            yield from find_peaks(
                0, signatures.values, None, *(block[name] for name in BLOCK_FIELDS)
            )

    results, peak_bytes = measure_peak_memory(search())
    (play_lags,) = (
        peaks["lag"][peaks["minute"] >= 0]
        for peaks in results
        if peaks["clip"] == "bank"
    )
    assert play_lags.tolist() == list(range(4350, 360_000, 6000))
    assert peak_bytes < 1.5 * 360_000 * 13 * 8


@pytest.mark.parametrize("bin_seconds", [1, 60, 1000])
def test_chunked_search_finds_same_peaks_as_full_search(
    spark, library, tmp_path, bin_seconds
):
    recordings = {
        "plays_on_cuts.wav": make_programme(
            1, 400, [(1, -0.4), (1, 163.3), (2, 326.5), (3, 399.8)]
        ),
        "last_part_has_one_frame.wav": make_programme(2, 163.86, [(2, 163)]),
        "tied_silence.wav": np.zeros(170 * 8000),
    }
    data = write_tables(
        tmp_path,
        audio_files=[(name, T0, wav(samples)) for name, samples in recordings.items()],
    )
    files_df = read_input(spark, data, "audio_files")
    columns = ["file_path", "clip", "minute", "lag", "score"]
    expected_df = block_peaks(
        mfcc_blocks(files_df), library, ["file_path"], bin_seconds=bin_seconds
    )
    chunked_df = recording_peaks(
        files_df, library, analysis=AnalysisConfig(bin_seconds=bin_seconds)
    )
    assert_rows(chunked_df.select(columns), collect_rows(expected_df.select(columns)))
