"""Test that recurring jobs detect a clip on a station with a different sample rate. All audio is synthetic."""

import pytest

from clipwatch.kernels.signal import AnalysisConfig
from clipwatch.plans import passes
from tests.compare import assert_rows
from tests.world import (
    CLIP_ROWS,
    T0,
    at,
    mission,
    make_recording_path,
    make_programme,
    wav,
    write_tables,
)


@pytest.fixture
def data(tmp_path):
    """Write input tables for a mission with an 8 kHz clip and a station that plays it at 16 kHz."""
    return write_tables(
        tmp_path / "in",
        recorders=[("alfa", 16000, 60, 60)],
        mission_docs=[("bank.yaml", T0, mission("bank", threshold=800))],
        signature_files=CLIP_ROWS,
        audio_files=[
            (
                make_recording_path("alfa", 0),
                T0,
                wav(make_programme(0, 3, [(1, 0.7)], 16000), 16000),
            )
        ],
        audio_listing=[(make_recording_path("alfa", 0), 96_044, T0)],
        result_files=[],
    )


@pytest.mark.parametrize(("common_rate", "n_alerts"), [(0, 0), (8000, 1)])
def test_mission_pass_detects_play_only_with_common_rate(
    spark, data, common_rate, n_alerts
):
    assert_rows(
        passes.repeat_mission_passes(spark, data, common_rate=common_rate).select(
            "n_alerts"
        ),
        [(n_alerts,)],
    )


def test_backfill_detects_same_play_as_mission_pass(spark, data):
    assert_rows(
        passes.run_missions(spark, data, common_rate=8000)
        .filter("body IS NOT NULL")
        .select("lag"),
        [(70,)],
    )
    write_tables(
        data,
        result_files=[
            (make_recording_path("alfa", 0, ".csv", "bank/csv"), at(-60), "")
        ],
    )
    assert_rows(
        passes.rescore_stale_results(spark, data, common_rate=8000)
        .filter("is_play")
        .select("lag"),
        [(70,)],
    )


@pytest.mark.parametrize(("common_rate", "low_hz"), [(-8000, 400), (800, 400), (20, 0)])
def test_rejects_common_rate_too_low_for_analysis(common_rate, low_hz):
    with pytest.raises(ValueError, match="common rate"):
        AnalysisConfig(low_hz=low_hz, common_rate=common_rate)
