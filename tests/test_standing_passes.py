"""Tests that recurring passes process new data incrementally and never lose stored data."""

import time
from pathlib import Path

import pytest

from clipwatch.operators.passes import MissionStores
from clipwatch.operators.settlement import CompletedDays
from clipwatch.plans import missions, passes
from clipwatch.session import durable_checkpoint, pin, scratch, stage_to_parquet
from clipwatch.sources.inputs import input_table_paths
from clipwatch.sources.tables import AppendOnlyTable, _find_first_unused_number
from tests.compare import assert_rows, collect_rows
from tests.spies import failing_after, leaving_nothing, scanned_folders
from tests.world import (
    CLIP_ROWS,
    JINGLE_PLAY_WAV,
    T0,
    make_jingle,
    mission,
    make_recording_path,
    make_programme,
    write_file,
    wav,
    write_tables,
)

DAY_S = 86_400
NOISE_ONLY_WAV = wav(make_programme(1, 2))


@pytest.fixture
def opened_days(monkeypatch):
    """Record the open (station, day of month) pairs found by each pass."""

    def spy(*args):
        days = original_find_open(*args)
        days_per_pass.append(
            sorted(collect_rows(days.rows.selectExpr("station", "day(day)")))
        )
        return days

    original_find_open = CompletedDays.find_open
    days_per_pass = []
    monkeypatch.setattr(CompletedDays, "find_open", spy)
    return days_per_pass


def test_idle_passes_do_not_scan_hits_or_leak_resources(spark, folders, out):
    write_file(
        folders["audio_files"], make_recording_path("alfa", DAY_S), JINGLE_PLAY_WAV
    )
    write_file(
        folders["audio_files"],
        make_recording_path("alfa", DAY_S + 60),
        "made-up bytes that are no audio",
    )
    write_file(folders["mission_docs"], "broken.yaml", "[")
    with leaving_nothing(spark):
        assert passes.run_missions(spark, folders, out).count() == 2
    with leaving_nothing(spark, out), scanned_folders(out) as scanned:
        report_df = passes.repeat_mission_passes(spark, folders, out, passes=2)
    assert_rows(
        report_df.select("pass_no", "status"), [(1, "bad_audio"), (2, "bad_audio")]
    )
    small_tables = {
        "settled_days/month=2024-03",
        "rejects/month=2024-03",
        "rejected_missions/version=0",
    }
    assert scanned == {"scored/day=2024-03-11", *small_tables}


def test_late_file_or_deleted_result_reopens_only_affected_day(
    spark, folders, tmp_path, out, opened_days
):
    def run_pass():
        return collect_rows(
            passes.run_missions(spark, folders, out).select("file_path")
        )

    folders["result_files"] = str(tmp_path / "earlier")
    result_file = write_file(
        folders["result_files"],
        make_recording_path("alfa", DAY_S, ".csv", "bank/csv"),
        "",
    )
    for path in (make_recording_path("alfa2", 0), make_recording_path("alfa", DAY_S)):
        write_file(folders["audio_files"], path, JINGLE_PLAY_WAV)
    assert len(run_pass()) == 2
    write_file(folders["audio_files"], make_recording_path("alfa", 60), JINGLE_PLAY_WAV)
    assert run_pass() == [(make_recording_path("alfa", 60),)]
    result_file.unlink()
    assert run_pass() == [(make_recording_path("alfa", DAY_S),)]
    assert opened_days == [
        [("alfa", 10), ("alfa", 11), ("alfa2", 10)],
        [("alfa", 10)],
        [("alfa", 11)],
    ]


def test_pass_recovers_from_failure_after_any_write(spark, tmp_path, out):
    files = [
        (make_recording_path("alfa", 0), T0, JINGLE_PLAY_WAV),
        (make_recording_path("alfa", DAY_S), T0, None),
    ]
    documents = [("bank.yaml", T0, mission("bank"))]
    input_dir = write_tables(
        tmp_path,
        audio_files=files,
        signature_files=CLIP_ROWS,
        mission_docs=documents,
        result_files=[],
    )
    for table in (
        "rejects",
        "outbox",
        "result_claims",
        "hits",
        "scored",
        "settled_days",
    ):
        with leaving_nothing(spark), failing_after(table):
            passes.run_missions(spark, input_dir, out)
    stores = MissionStores(spark, out)
    tables = [
        stores.outbox,
        stores.results.claims,
        stores.hits,
        stores.scored,
        stores.settled.table,
    ]
    assert [
        stores.rejects.changes().count(),
        *(table.read().count() for table in tables),
    ] == [1] * 6
    assert (
        Path(out, "results", make_recording_path("alfa", 0, ".csv", "bank/csv"))
        .read_text()
        .startswith(f"{T0},0,0.3,")
    )


def test_reject_log_records_only_changes(spark, tmp_path, out):
    def write_snapshot(name, clips, **contents):
        files = [
            (make_recording_path("alfa", n, f"_{key}.wav"), T0, contents[key])
            for n, key in enumerate(contents)
        ]
        documents = [("bank.yaml", T0, mission("bank"))]
        inputs = {
            "audio_files": files,
            "signature_files": clips,
            "mission_docs": documents,
            "result_files": [],
        }
        return write_tables(tmp_path / name, **inputs)

    no_clip_snapshot = write_snapshot("first", [], mended=b"", broken=b"", gone=b"")
    passes.reject_change_log(
        spark,
        [
            no_clip_snapshot,
            no_clip_snapshot,
            write_snapshot("third", CLIP_ROWS, mended=b"", broken=b""),
        ],
        out,
    )
    log_df = passes.reject_change_log(
        spark,
        write_snapshot("fourth", CLIP_ROWS, mended=JINGLE_PLAY_WAV, broken=b""),
        out,
    )
    expected = [
        (name, 1, "opened", "bad_signature", None, False)
        for name in ("mended", "broken", "gone")
    ]
    expected += [
        (name, 3, "changed", "bad_audio", "bad_signature", name == "broken")
        for name in ("mended", "broken")
    ]
    expected += [("gone", 3, "resolved", None, "bad_signature", False)]
    expected += [("mended", 4, "resolved", None, "bad_audio", False)]
    assert_rows(
        log_df.selectExpr(
            "regexp_extract(file_path, '([a-z]+).wav')", *log_df.columns[2:]
        ),
        expected,
    )
    assert_rows(
        MissionStores(spark, out).rejects.read().select("file_path"),
        [(make_recording_path("alfa", 1, "_broken.wav"),)],
    )


def test_single_mission_pass_does_not_resolve_rejects_of_other_missions(
    spark, folders, out
):
    write_file(folders["mission_docs"], "lost.yaml", mission("lost", "clips/lost.wav"))
    for document in ("lost.yaml", "bank.yaml"):
        passes.run_missions(spark, folders, out, document)
    assert_rows(MissionStores(spark, out).rejects.read().select("mission"), [("lost",)])


def test_loads_clip_by_uri_alongside_signature_table(spark, folders, tmp_path, out):
    folders["signature_files"] = input_table_paths(
        write_tables(tmp_path, signature_files=CLIP_ROWS)
    )["signature_files"]
    external_clip = write_file(tmp_path, "elsewhere/bank.wav", wav(make_jingle(1)))
    for name, clip_uri in {
        "far": f"file://{external_clip}",
        "gone": f"file://{external_clip}.old",
    }.items():
        write_file(folders["mission_docs"], f"{name}.yaml", mission(name, clip_uri))
    statuses_df = missions.load_signatures(spark, folders).select("mission", "status")
    assert_rows(statuses_df, [("bank", "ok"), ("far", "ok"), ("gone", "missing")])
    assert_rows(
        passes.run_missions(spark, folders, out).select("mission", "lag"),
        [("bank", 30), ("far", 30)],
    )


def test_last_write_wins_when_clock_moves_backwards(spark, out, monkeypatch):
    for value in range(3):
        monkeypatch.setattr(time, "time_ns", lambda: 10 - value)
        AppendOnlyTable(spark, out, "key INT, value INT", ["key"]).write(
            spark.sql(f"SELECT 1 AS key, {value} AS value")
        )
    assert_rows(
        AppendOnlyTable(spark, out, "key INT, value INT", ["key"]).read(), [(1, 2)]
    )
    assert [
        _find_first_unused_number(range(count).__contains__) for count in range(70)
    ] == list(range(70))


def test_scratch_cleans_up_only_its_own_scope(spark):
    outer_df = pin(spark.range(3))
    with scratch(spark):
        staged_df = stage_to_parquet(outer_df)
        with leaving_nothing(spark), scratch(spark):
            assert pin(stage_to_parquet(staged_df)).count() == 3
        durable_df = durable_checkpoint(staged_df)
    assert outer_df.count() == durable_df.count() == 3
