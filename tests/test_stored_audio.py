"""Tests that audio sample tables are stored compactly and losslessly. Audio is synthetic, non-repeating noise."""

from pathlib import Path

import numpy as np
import pytest

from clipwatch.plans import audio
from tests.world import T0, make_programme, wav, write_tables

NOISE = make_programme(1, 20, rate=16000).round()


@pytest.fixture
def recording(tmp_path):
    return write_tables(tmp_path, audio_files=[("noise.wav", T0, wav(NOISE, 16000))])


def assert_exact_and_compact(spark, table_path):
    (row,) = spark.read.parquet(table_path).collect()
    assert np.array_equal(np.frombuffer(row.samples, "<f4"), NOISE)
    assert sum(
        file.stat().st_size for file in Path(table_path).rglob("*.parquet")
    ) < 1.6 * len(NOISE)


def test_resampled_audio_storage_is_lossless_and_compact(spark, recording, out):
    audio.resample_recordings(spark, recording, out)
    assert_exact_and_compact(spark, f"{out}/resampled_audio")


def test_decoded_audio_storage_is_lossless_and_compact(spark, recording, out):
    audio.decode_audio(spark, recording, out)
    assert_exact_and_compact(spark, f"{out}/decoded_audio")
