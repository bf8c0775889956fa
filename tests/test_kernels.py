"""Unit tests for the numeric kernels. No Spark session is required."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clipwatch.errors import RowError
from clipwatch.kernels.alignment import (
    Alignment,
    Block,
    Template,
    lag_to_minute,
    find_minute_peaks,
)
from clipwatch.kernels.linear import principal_axes, round_half_up
from clipwatch.kernels.resampling import resample
from clipwatch.kernels.signal import AnalysisConfig, MelCepstrum
from clipwatch.kernels.wav import decode_wav, encode_wav, quantize_pcm16
from tests.plain import scoring
from tests.plain.sound import compute_cepstra
from tests.world import make_jingle, make_programme

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
sparse_series = st.dictionaries(st.integers(-40, 40), st.floats(-100, 100), min_size=1)


@deterministic_settings
@given(st.lists(st.integers(-32768, 32767), min_size=1), st.integers(8000, 192_000))
def test_wav_round_trip(samples, rate):
    decoded_rate, channels, decoded = decode_wav(
        encode_wav(np.array(samples, "<i2").tobytes(), rate)
    )
    assert (decoded_rate, channels, decoded.tolist()) == (rate, 1, samples)


@deterministic_settings
@given(st.integers(0, 60), st.integers(0, 60), st.binary(max_size=6))
def test_corrupt_wav_is_decoded_or_raises_row_error(length, offset, garbage):
    # Corrupt a valid WAV by overwriting bytes and truncating it.
    valid_wav = encode_wav(bytes(16), 8000)
    try:
        rate, _, samples = decode_wav(
            (valid_wav[:offset] + garbage + valid_wav[offset + len(garbage) :])[:length]
        )
    except RowError as error:
        assert str(error)
    else:
        assert rate >= 8000 and len(samples)


def test_quantization_rounds_half_away_from_zero_and_counts_clamped_samples():
    pcm, n_clamped = quantize_pcm16(
        np.array([0.5, -0.5, 2.5, 0.49, 32767.4, 32767.5, -32768.5])
    )
    assert (pcm.tolist(), n_clamped) == ([1, -1, 3, 0, 32767, 32767, -32768], 2)


def test_round_half_up_tolerates_floating_point_error():
    assert round_half_up(np.nextafter([2638.84075, -0.00005], 0), 4).tolist() == [
        2638.8408,
        -0.0001,
    ]


def test_round_half_up_avoids_negative_zero():
    assert math.copysign(1, round_half_up(np.array([-1e-9]))[0]) == 1


@pytest.mark.parametrize("rate", [8000, 8001, 11025, 22050, 44100, 44101, 48000])
def test_resampling_preserves_tone_amplitude_and_phase(rate):
    def make_tone(rate, n_samples):
        return 1000 * np.sin(2 * np.pi * 3210 * np.arange(n_samples) / rate + 1)

    resampled = resample(make_tone(rate, 9001), rate, 16000)
    assert len(resampled) == math.ceil(9001 * 16000 / rate)
    assert resampled[200:-200] == pytest.approx(
        make_tone(16000, len(resampled))[200:-200], abs=2
    )


def test_resampling_removes_frequencies_above_nyquist():
    stopband_tone = 1000 * np.sin(2 * np.pi * 9000 * np.arange(44100) / 44100)
    assert np.abs(resample(stopband_tone, 44100, 16000)[200:-200]).max() < 5


@pytest.mark.parametrize(
    ("count", "rate"), [(1, 8000), (2, 44100), (5, 1), (1000, 16001), (1000, 2**31 - 1)]
)
def test_resampling_handles_extreme_sizes_and_rates(count, rate):
    assert resample(np.full(count, 7.0), rate, 16000) == pytest.approx(
        np.full(math.ceil(count * 16000 / rate), 7)
    )


@pytest.mark.parametrize("rate", [8000, 16000, 22050, 48000])
def test_cepstra_match_reference_implementation(rate):
    samples = make_programme(0, 0.8, [(1, 0.1)], rate)
    assert MelCepstrum(rate, AnalysisConfig())(samples) == pytest.approx(
        compute_cepstra(rate, samples).frames, abs=1e-8
    )


@pytest.mark.parametrize(("rate", "n_frames"), [(8000, 99), (16000, 49)])
def test_default_clip_length_in_frames(rate, n_frames):
    assert MelCepstrum(rate, AnalysisConfig())(make_jingle(1, rate)[:8000]).shape == (
        n_frames,
        13,
    )


def test_principal_axes_handles_repeated_small_eigenvalues():
    eigenvalues, axes = principal_axes(np.diag([0.0, 2.0, 0.0, 1.0]), 1)
    assert (eigenvalues.tolist(), axes.tolist()) == ([2, 1, 0, 0], [[0, 1, 0, 0]])


def score_by_blocks(series, signature, block_size):
    template = Template(
        sorted(signature),
        [[1.0]],
        [[signature[j] for j in sorted(signature)]],
        len(signature),
        1.0,
    )
    scores = []
    for start in range(
        min(series) // block_size * block_size, max(series) + template.span, block_size
    ):
        idx = np.array(
            [i for i in series if start - template.span < i < start + block_size]
        )
        if len(idx):
            block = Block(
                start,
                start + block_size,
                idx,
                np.array([[series[i]] for i in idx]),
                template.span - 1,
            )
            alignment = Alignment(block, template)
            scores += zip(
                alignment.lags[alignment.reached()],
                alignment.raw_scores()[alignment.reached()],
            )
    return scores


def test_edge_lag_scores_are_normalized_by_full_signature_length():
    assert score_by_blocks({0: 1, 1: 2, 2: 3}, {0: 1, 1: -1}, 100) == [
        (-1, -0.5),
        (0, -0.5),
        (1, -0.5),
        (2, 1.5),
    ]


@deterministic_settings
@given(sparse_series, sparse_series, st.integers(1, 50))
def test_each_lag_is_scored_once_for_any_block_size(series, signature, block_size):
    lags, scores = zip(*score_by_blocks(series, signature, block_size))
    expected_lags, expected_scores = scoring.correlate(
        list(series), list(series.values()), list(signature), list(signature.values())
    )
    assert list(lags) == expected_lags.tolist()
    assert scores == pytest.approx(expected_scores, abs=1e-6)


@pytest.mark.parametrize(
    ("lag", "minute"),
    [(5999, 0), (6000, 1), (49221, 8), (-99, 0), (-100, -1), (-6100, -2)],
)
def test_lag_to_minute(lag, minute):
    assert lag_to_minute(lag, 100) == minute


def test_minute_peak_is_earliest_lag_with_max_score():
    lags = np.arange(-13_000, 13_000)
    for scores in (np.zeros(len(lags)), lags * 1.0):
        minutes, peaks = find_minute_peaks(lags, scores, 100)
        expected = scoring.minute_peaks(dict(zip(lags.tolist(), scores)))
        assert list(zip(lags[peaks], minutes)) == sorted(peak[:2] for peak in expected)
