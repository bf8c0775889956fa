"""Tests that mission passes process only pending work, tolerate invalid files, pick up edits and terminate."""

from pathlib import Path

import numpy as np
import pytest

from clipwatch.operators import passes as operators
from clipwatch.operators.joins import BROADCAST_LIMIT_SETTING
from clipwatch.operators.passes import MissionStores
from clipwatch.plans import passes, plays
from clipwatch.session import settings
from tests.compare import assert_rows, collect_rows
from tests.world import (
    CLIP_ROWS,
    JINGLE_PLAY_WAV,
    T0,
    at,
    make_jingle,
    mission,
    make_recording_path,
    make_programme,
    write_file,
    wav,
    write_tables,
)


@pytest.mark.parametrize("limit", ["33554432", "200"])
def test_reads_only_pending_files_and_scores_only_pending_pairs(
    spark, tmp_path, monkeypatch, limit
):
    processed_files = [
        (station, start) for station in ("alfa", "alfa9") for start in range(0, 600, 60)
    ]
    results = [
        (make_recording_path(*file, ".csv", f"{name}/csv"), T0, "")
        for name in ("one", "two")
        for file in processed_files
    ]
    data = write_tables(
        tmp_path,
        audio_files=[
            (make_recording_path(*file), T0, JINGLE_PLAY_WAV)
            for file in processed_files
        ],
        signature_files=CLIP_ROWS,
        mission_docs=[(name, T0, mission(name)) for name in ("one", "two")],
        result_files=[
            *results,
            (make_recording_path("alfa", 900, ".csv", "one/csv"), T0, ""),
        ],
    )
    for station in ("alfa", "alfa9"):
        write_tables(
            data, audio_files=[(make_recording_path(station, 900), T0, JINGLE_PLAY_WAV)]
        )

    def spy_top_hits(peaks_df, key_columns):
        scanned_files.extend(Path(file).name for file in peaks_df.inputFiles())
        scored_pairs.extend(collect_rows(peaks_df.select(*key_columns).distinct()))
        return original_top_hits(peaks_df, key_columns)

    original_top_hits = operators.top_hits
    scanned_files = []
    scored_pairs = []
    monkeypatch.setattr(operators, "top_hits", spy_top_hits)
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        passes.run_missions(spark, data)
    assert sorted(scanned_files) == ["part-1.parquet", "part-2.parquet"]
    assert sorted(scored_pairs) == [
        ("one", make_recording_path("alfa9", 900)),
        ("two", make_recording_path("alfa", 900)),
        ("two", make_recording_path("alfa9", 900)),
    ]


def test_follow_mode_picks_up_edited_mission_with_clip_uri(
    spark, folders, tmp_path, out, monkeypatch
):
    external_clip_path = write_file(tmp_path, "elsewhere/bank.wav", wav(make_jingle(1)))
    edits = [
        mission("bank", f"file://{external_clip_path}", text="found"),
        mission("bank", "unknown://store/bank.wav"),
    ]
    write_file(folders["mission_docs"], "bank.yaml", edits.pop())

    def edit_mission_on_sleep(seconds):
        assert seconds == 30
        if not edits:
            raise KeyboardInterrupt
        write_file(folders["mission_docs"], "bank.yaml", edits.pop())

    monkeypatch.setattr(passes, "sleep", edit_mission_on_sleep)
    with pytest.raises(KeyboardInterrupt):
        passes.repeat_mission_passes(spark, folders, out, follow=True)
    stores = MissionStores(spark, out)
    assert_rows(
        stores.rejects.changes().select("pass_no", "status"),
        [(1, "bad_signature"), (2, None)],
    )
    assert stores.rejects.read().isEmpty()
    assert_rows(stores.outbox.read().select("lag", "body"), [(30, f"found @ {T0}")])


def test_passes_apply_analysis_settings(spark, folders, out):
    left_channel = make_programme(0, 20, [(1, 3.0), (1, 15.6)])
    write_file(
        folders["audio_files"],
        make_recording_path("alfa", 0),
        wav(np.column_stack([left_channel, -left_channel]).ravel(), channels=2),
    )
    analysis_options = {
        "hop_ms": 12,
        "window_ms": 30,
        "low_hz": 300.0,
        "preemphasis": 0.97,
        "bin_seconds": 10,
    }
    report_df = passes.repeat_mission_passes(
        spark,
        folders,
        out,
        passes=2,
        left_weight=1.0,
        right_weight=0.0,
        **analysis_options,
    )
    assert_rows(report_df.select("pass_no", "status", "n_alerts"), [(1, "scored", 2)])
    alerts_df = MissionStores(spark, out).hits.read().filter("body IS NOT NULL")
    assert_rows(
        alerts_df.select("lag", "minute", "second", "hit_time"),
        [(250, 0, 3.0, at(3)), (1300, 0, 15.6, at(16))],
    )
    output_paths = {"result_files": f"{out}/results", "stored_hits": f"{out}/hits"}
    plays_df = plays.distinct_plays(spark, folders | output_paths)
    assert_rows(plays_df.select("aired_at", "n_alerts"), [(at(3), 1), (at(16), 1)])


def test_result_path_collisions_are_reported(spark, folders, out):
    write_file(
        folders["mission_docs"], "twin.yaml", mission("twin", results="bank/csv")
    )
    assert passes.run_missions(spark, folders, out).count() == 2
    collisions_df = MissionStores(spark, out).collisions.read()
    assert_rows(
        collisions_df.select("mission", "has_file"), [("bank", True), ("twin", False)]
    )


def test_backfill_rescores_once_per_clip_update(spark, tmp_path, out):
    def run_backfill(folder, modified_offset):
        data = write_tables(
            tmp_path / folder,
            audio_files=[(make_recording_path("alfa", 0), T0, JINGLE_PLAY_WAV)],
            signature_files=[
                ("clips/bank.wav", at(modified_offset), wav(make_jingle(1)))
            ],
            mission_docs=[("bank.yaml", T0, mission("bank"))],
            result_files=[(make_recording_path("alfa", 0, ".csv", "bank/csv"), T0, "")],
        )
        return passes.rescore_stale_results(spark, data, out).count()

    assert [
        run_backfill("first", 10),
        run_backfill("again", 10),
        run_backfill("replaced", 20),
    ] == [1, 0, 1]
