"""Tests that each task uses a single Python worker, which buffers a bounded amount of input. Audio is synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from clipwatch.operators import signatures
from clipwatch.plans import passes
from clipwatch.streaming import frames
from tests.compare import assert_rows
from tests.spies import one_python_worker_per_task
from tests.world import (
    CLIP_ROWS,
    JINGLE_PLAY_WAV,
    T0,
    at,
    mission,
    make_recording_path,
    write_tables,
)

MISSIONS = ["bank", "cafe", "deli"]


@pytest.fixture
def store(tmp_path):
    """Write input tables with three missions, one recording containing their clip and one unreadable recording."""
    return write_tables(
        tmp_path,
        audio_files=[
            (make_recording_path("alfa", 0), T0, JINGLE_PLAY_WAV),
            (make_recording_path("alfa", 60), T0, b"no audio"),
        ],
        signature_files=CLIP_ROWS,
        mission_docs=[(f"{name}.yaml", T0, mission(name)) for name in MISSIONS],
        result_files=[],
    )


def test_frames_are_packed_incrementally_into_bounded_rows():
    def make_full_block(start):
        keys = {
            "series_id": ["alfa"] * 4096,
            "start": [start] * 4096,
            "stop": [start + 4096] * 4096,
        }
        return pa.record_batch(
            keys
            | {"frame_idx": start + np.arange(4096), "features": [[0.0] * 13] * 4096}
        )

    starts = iter(range(0, 40 * 4096, 4096))
    packed_batch = next(frames._pack(map(make_full_block, starts)))
    assert len(list(starts)) >= 30
    assert max(packed_batch["frame_idx"].value_lengths().to_pylist()) <= 512
    assert packed_batch["frame_idx"].flatten().to_pylist() == list(range(8 * 4096))


def test_repeated_passes_use_one_worker_per_task_regardless_of_bank_count(
    spark, store, monkeypatch
):
    monkeypatch.setattr(signatures, "_BANK_BYTES", 500)
    with one_python_worker_per_task(spark):
        attempts_df = passes.repeat_mission_passes(spark, store)
    outcomes = [("scored", 1, 30), ("bad_audio", None, None)]
    expected = [(name, *outcome) for name in MISSIONS for outcome in outcomes]
    assert_rows(attempts_df.select("mission", "status", "n_hits", "best_lag"), expected)


def test_search_worker_rejects_invalid_file_once_per_mission(spark, store):
    with one_python_worker_per_task(spark):
        log_df = passes.reject_change_log(spark, store)
    expected = [
        (name, make_recording_path("alfa", 60), "opened", "bad_audio")
        for name in MISSIONS
    ]
    assert_rows(log_df.select("mission", "file_path", "event", "reason"), expected)


def test_excerpt_is_extracted_and_written_by_same_worker(spark, store, out):
    with one_python_worker_per_task(spark):
        excerpts_df = passes.extract_alert_clips(spark, store, out)
    excerpt_path = Path(out, "excerpts", f"{make_recording_path('alfa', 0)}.lag30.wav")
    assert_rows(
        excerpts_df.selectExpr("excerpt_path AS written_to"),
        [(f"file:{excerpt_path}",)] * len(MISSIONS),
    )
    assert excerpt_path.read_bytes() == JINGLE_PLAY_WAV


def test_single_pass_uses_one_worker_per_task(spark, store):
    with one_python_worker_per_task(spark):
        hits_df = passes.run_missions(spark, store)
    assert_rows(
        hits_df.select("mission", "file_path", "lag"),
        [(name, make_recording_path("alfa", 0), 30) for name in MISSIONS],
    )
