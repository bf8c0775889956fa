"""Tests that scoring is task-local for any signature length or frame offset, and unaffected by signature splitting."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from clipwatch.kernels.correlation import Correlator
from clipwatch.operators import signatures
from clipwatch.plans import matching
from clipwatch.sources.inputs import read_input, input_table_paths
from tests.compare import assert_rows
from tests.plain import ReferenceJobs
from tests.world import (
    make_frame_rows,
    make_series_frames,
    make_tune_frames,
    write_tables,
)


@pytest.fixture(scope="module")
def advert(tmp_path_factory):
    """Create inputs with a 3000-frame signature that has a short gap and airs across a block boundary."""
    clip = make_tune_frames(1, 3000)
    signature = [
        row for row in make_frame_rows("advert", clip, 500) if not 1600 <= row[1] < 1620
    ]
    frames = make_frame_rows("a", make_series_frames(1, 3200, [(clip, 150)]), 4000)
    frames += make_frame_rows("b", make_series_frames(2, 60, [(clip[900:], 10)]))
    folder = write_tables(
        tmp_path_factory.mktemp("advert"),
        feature_frames=frames,
        signature_frames=signature,
    )
    return folder, ReferenceJobs(folder)


@settings(deadline=None)
@given(st.integers(1, 5000), st.integers(0, 3000), st.integers(0, 2500))
def test_partitioned_fft_matches_direct_correlation(n_taps, n_extra_values, n_zeros):
    taps, values = (
        np.random.default_rng(size).normal(0, 10, size)
        for size in (n_taps, n_taps + n_extra_values)
    )
    taps[n_taps // 5 :][:n_zeros] = 0
    np.testing.assert_allclose(
        Correlator(taps)(values), np.correlate(values, taps), rtol=0, atol=1e-8
    )


@pytest.mark.parametrize(
    ("shift", "length"), [(-500, 20), (0, 20), (-510, 20), (0, 3000), (2**40, 3000)]
)
def test_only_peaks_are_shuffled_for_any_signature_length_and_offset(
    spark, advert, capsys, shift, length
):
    clip_df = read_input(spark, advert[0], "signature_frames").filter(
        f"frame_idx < {500 + length}"
    )
    shifted_inputs = {
        "signature_frames": clip_df.withColumn("frame_idx", clip_df.frame_idx + shift)
    }
    matching.peak_per_minute(
        spark, input_table_paths(advert[0]) | shifted_inputs
    ).explain()
    downstream_plan, scoring_plan = capsys.readouterr().out.split("MapInArrow")
    assert (
        downstream_plan.count("Exchange") == 1
        and "minute" in scoring_plan.splitlines()[0]
    )


@pytest.mark.parametrize("gap", [0, 5000])
def test_screening_prefers_full_match_to_louder_partial_match(spark, tmp_path, gap):
    first_half, second_half = np.split(make_tune_frames(2, 1024), 2)
    plays = [
        (first_half, 100),
        (second_half, 612 + gap),
        (1.5 * first_half, 1500 + gap),
    ]
    data = write_tables(
        tmp_path,
        signature_frames=make_frame_rows("advert", first_half)
        + make_frame_rows("advert", second_half, 512 + gap),
        feature_frames=[
            row
            for n in range(5)
            for row in make_frame_rows(str(n), make_series_frames(n, 2600 + gap, plays))
        ],
    )
    assert_rows(matching.approx_best_match(spark, data).select("lag"), [(100,)] * 5)
