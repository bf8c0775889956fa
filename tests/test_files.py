"""Tests for job file I/O: WAV, YAML and CSV files, tables and quarantined rows."""

import hashlib
import wave
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clipwatch.__main__ import main
from clipwatch.plans import audio, features, matching, missions, passes, search
from clipwatch.session import settings
from clipwatch.sources import tables
from clipwatch.sources.folders import (
    FileSystems,
    list_folder,
    store_files,
    with_content,
)
from clipwatch.sources.inputs import input_table_paths
from clipwatch.sources.tables import AppendOnlyTable, write_table
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def folders(world, world_rows, tmp_path_factory):
    """Return input paths with recordings, clips, missions and results written as files (empty for null content)."""
    root = tmp_path_factory.mktemp("as files")
    input_paths = input_table_paths(world)
    for name in ("audio_files", "signature_files", "mission_docs", "result_files"):
        input_paths[name] = str(root / name)
        for path, _, content in world_rows[name]:
            file = root / name / path
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_bytes(
                content.encode() if isinstance(content, str) else content or b""
            )
    return input_paths


def list_files(folder):
    return {
        str(path.relative_to(folder)): path
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def read_pcm(path):
    with wave.open(str(path)) as file:
        assert (file.getnchannels(), file.getsampwidth()) == (1, 2)
        return file.getframerate(), file.readframes(file.getnframes())


def read_hit_file(path):
    rows = [line.split(",") for line in path.read_text().splitlines()]
    return [
        (start, int(minute), float(second), float(score))
        for start, minute, second, score in rows
    ]


def read_quarantine(spark, table_path):
    return spark.read.parquet(f"{table_path}/outcome=quarantined")


def test_cli_runs_single_mission(spark, world, folders, plain, tmp_path, out):
    input_args = ["--data", world, "--input", f"mission_docs={folders['mission_docs']}"]
    main(
        [
            "run_missions",
            *input_args,
            "--document",
            "missions/02.yaml",
            "--out",
            out,
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "saved")),
        [hit for hit in plain.run_missions() if hit[0] == "cafe"],
    )


def test_unknown_document_or_missing_input_raises(spark, world):
    with pytest.raises(ValueError, match="no mission document 'typo.yaml'"):
        passes.run_missions(spark, world, document="typo.yaml")
    with pytest.raises(ValueError, match="input 'audio_files'"):
        audio.dead_air(spark, {})


def test_excerpts_are_valid_wav_files(spark, world, plain):
    for excerpt in passes.extract_alert_clips(spark, world).collect():
        rate, pcm = read_pcm(excerpt.excerpt_path.removeprefix("file:"))
        assert (rate, hashlib.sha256(pcm).hexdigest()) == (
            plain.sounds[excerpt.file_path].rate,
            excerpt.pcm_sha256,
        )


def test_invalid_frames_are_quarantined_exactly_once(spark, world, plain, out):
    features.validate_feature_frames(spark, world, out)
    matching.match_feature_frames(spark, world, out)
    n_invalid = sum(row[3] for row in plain.validate_feature_frames())
    assert read_quarantine(spark, f"{out}/frames").count() == n_invalid
    invalid_clip_indices = {
        row.frame_idx
        for row in plain.table("signature_frames")
        if row.signature_id == "broken"
    }
    label_counts_df = (
        spark.read.parquet(f"{out}/quarantined_frames").groupBy("label").count()
    )
    assert_rows(label_counts_df, [(0, n_invalid), (1, len(invalid_clip_indices))])


def test_store_files_prevents_path_traversal(spark, tmp_path):
    # Synthetic malicious and edge-case paths.
    paths = [
        "../../escape",
        "/rooted",
        "a//b/./c",
        "nul\0",
        "é" * 200,
        "_hidden/50% [x]:y?#.gz",
    ]
    files_df = spark.createDataFrame(
        [(path, path.encode()) for path in paths], "file_path STRING, file_bytes BINARY"
    )
    store_files(files_df, str(tmp_path / "deep/store"))
    assert all(name.startswith("deep/store/") for name in list_files(tmp_path))
    stored_df = with_content(list_folder(spark, str(tmp_path / "deep/store")))
    assert_rows(stored_df.select("file_bytes"), [(path.encode(),) for path in paths])


def test_object_store_uses_session_endpoint_config(spark):
    # The dummy endpoint is never contacted.
    with settings(
        spark, {"fs.s3a.endpoint": "store.invalid", "fs.s3a.endpoint.region": "nowhere"}
    ):
        file_system, path = FileSystems(spark).resolve("s3a://radio/alfa/a.wav")
    assert (file_system.base_path, path, file_system.base_fs.region) == (
        "radio/",
        "alfa/a.wav",
        "nowhere",
    )


def test_file_and_table_writes_are_idempotent_on_task_retry(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of an executor")

    files_df = spark.range(0, 40, 1, 2).selectExpr(
        "string(id) AS file_path", "binary(string(id)) AS file_bytes"
    )
    flaky_df = files_df.mapInArrow(fail_first_attempt, files_df.schema)
    store_files(flaky_df, str(tmp_path / "files"))
    assert {
        name: path.read_text() for name, path in list_files(tmp_path / "files").items()
    } == {str(n): str(n) for n in range(40)}
    table = AppendOnlyTable(spark, str(tmp_path / "table"), "file_path STRING")
    table.write(flaky_df)
    assert_rows(table.read(), [(str(n),) for n in range(40)])


def test_table_upserts_by_key_and_can_exclude_replayed_batch(spark, tmp_path):
    def make_df(*rows):
        return tables.create_small_dataframe(spark, rows, table.schema)

    table = AppendOnlyTable(
        spark,
        str(tmp_path / "odd [name]"),
        "key STRING, value INT",
        ["key"],
        letter=F.ascii("key"),
    )
    assert not table.exists() and table.read().isEmpty()
    table.write(make_df(("a", 1), ("a", 2), ("b", 3)), 0)
    with pytest.raises(Exception, match="simulated failure"):
        table.write(
            make_df(("b", 0)).selectExpr(
                "key", "int(raise_error('simulated failure')) AS value"
            ),
            1,
        )
    for _ in range(2):
        table.write(make_df(("a", 4)), 1)
    table.write_once(make_df(("b", 5)))
    assert_rows(table.read(), [("a", 4), ("b", 3)])
    previous_df = table.read_matching(make_df(("a", 0), ("c", 0)), before=1)
    assert_rows(previous_df, [("a", 1), ("a", 2)])
    assert {Path(file).parent.name for file in previous_df.inputFiles()} == {
        "letter=97"
    }


def test_snapshot_table_reads_latest_committed_version(spark, out):
    snapshots = tables.SnapshotTable(spark, out, "id BIGINT", ["id"])
    assert snapshots.read().isEmpty()
    for version, n_rows in [(9, 3), (10, 1), (10, 2)]:
        snapshots.write(spark.range(n_rows), version)
    Path(out, "version=11").mkdir()
    assert (snapshots.read().count(), snapshots.read(9).count()) == (1, 3)


def test_existing_output_is_never_overwritten(spark, out):
    write_table(spark.range(3), out)
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), out)
    assert spark.read.parquet(out).count() == 3
