"""Tests for the polyphase resampler against a per-sample reference and the ideal passband and stopband response."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clipwatch.kernels.resampling import resample, resample_span
from clipwatch.kernels.signal import rms
from clipwatch.kernels.wav import AudioSource

RATE_PAIRS = [
    (8000, 16000),
    (16000, 8000),
    (11025, 16000),
    (44100, 16000),
    (96000, 8000),
    (8009, 16000),
    (22051, 8000),
]


def noise(count):
    return np.random.default_rng(count).normal(0, 1000, count)


def tone(hertz, rate):
    return 1000 * np.sin(2 * np.pi * hertz * np.arange(rate) / rate + 1)


def reference_sample(samples, position, filter_scale):
    """Compute one sample by direct windowed-sinc interpolation, with reflection padding at both ends."""
    tap_indices = np.arange(
        math.ceil(position - 144 * filter_scale),
        math.floor(position + 144 * filter_scale) + 1,
    )
    sinc_offsets = (tap_indices - position) / filter_scale
    last_idx = len(samples) - 1
    weights = np.sinc(sinc_offsets) * np.i0(
        8.6 * np.sqrt(np.maximum(1 - (sinc_offsets / 144) ** 2, 0))
    )
    return (
        samples[last_idx - np.abs(last_idx - np.abs(tap_indices))]
        @ weights
        / weights.sum()
    )


@pytest.mark.parametrize(("rate", "new_rate"), RATE_PAIRS)
def test_resampling_matches_reference_implementation(rate, new_rate):
    samples = noise(2003)
    filter_scale = max(rate / new_rate, 1)
    expected = [
        reference_sample(samples, n * rate / new_rate, filter_scale)
        for n in range(math.ceil(2003 * new_rate / rate))
    ]
    assert resample(samples, rate, new_rate) == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize(("rate", "new_rate"), RATE_PAIRS)
@pytest.mark.parametrize("share", [0.01, 0.5, 0.98])
def test_passband_tone_has_no_distortion_or_phase_shift(rate, new_rate, share):
    hertz = share * min(rate, new_rate) / 2
    assert (
        np.abs(resample(tone(hertz, rate), rate, new_rate) - tone(hertz, new_rate))[
            300:-300
        ].max()
        < 0.2
    )


@pytest.mark.parametrize("rate", [11025, 16000, 44100, 22051])
@pytest.mark.parametrize("hertz", [4081, 4400, 5500])
def test_stopband_tone_is_attenuated_by_85_db(rate, hertz):
    assert rms(resample(tone(hertz, rate), rate, 8000)[300:-300]) < 10 ** (
        -85 / 20
    ) * rms(tone(hertz, rate))


def test_upsampling_by_two_preserves_original_samples():
    assert resample(noise(5000), 8000, 16000)[::2] == pytest.approx(
        noise(5000), abs=1e-8
    )


@settings(deadline=None, max_examples=40)
@given(st.sampled_from(RATE_PAIRS[:5]), st.integers(0, 3), st.integers(1, 2000))
def test_resampling_by_span_matches_full_resampling(rates, seconds, n_extra_samples):
    samples = noise(seconds * rates[0] + n_extra_samples)
    source = AudioSource(
        rates[0], 1, len(samples), lambda start, stop: samples[start:stop]
    )
    actual = np.concatenate(
        [resample_span(source, span, rates[1]) for span in source.spans(1)]
    )
    np.testing.assert_allclose(actual, resample(samples, *rates), rtol=0, atol=1e-8)


def test_span_is_read_once_with_small_overlap():
    read_sizes = []

    def read_range(start, stop):
        read_sizes.append(stop - start)
        return np.zeros(stop - start)

    source = AudioSource(44100, 1, 86_400 * 44100, read_range)
    assert not resample_span(source, source.spans(10)[777], 16000).any()
    assert len(read_sizes) == 1 and read_sizes[0] < 10.02 * 44100


def test_empty_input_returns_empty_output():
    assert len(resample(np.empty(0), 8000, 16000)) == 0
