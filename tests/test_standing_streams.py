"""Tests that the recorder, monitor and publisher process data exactly once and do not slow down as history grows."""

import random
import time
from pathlib import Path
from clipwatch.session import settings
from clipwatch.sources.inputs import read_input, stream_input
from clipwatch.streaming import queries
from clipwatch.streaming.publisher import Publisher
from clipwatch.streaming.queries import StreamingRun, await_all
from clipwatch.streaming.recorder import IDLE_TIMEOUT_SETTING, Recorder
from tests.compare import assert_rows, collect_rows
from tests.spies import scanned_folders
from tests.world import T0, at, mission, write_tables


def write_chunks(folder, seconds, station="alfa"):
    """Append a file with a one-second chunk of synthetic 10 Hz audio for each offset in ``seconds``."""
    return write_tables(
        folder,
        stream_chunks=[
            (n, station, at(n), at(n), 10, 1, [n % 999] * 10) for n in seconds
        ],
    )


def list_segment_writes(spark, out):
    """Return a sorted list of (start offset in seconds, chunk count), with one entry per segment write."""
    writes = collect_rows(
        spark.read.parquet(f"{out}/segments").select("recorded_at", "n_chunks")
    )
    return sorted(
        ((start - T0).total_seconds(), n_chunks) for start, n_chunks in writes
    )


def test_idle_feed_flushes_last_segment_without_new_batch(
    spark, tmp_path, out, monkeypatch
):
    def stop_once_written():
        recorder.close_idle()
        if recorder.segments.is_written() or time.monotonic() > deadline:
            query.stop()

    monkeypatch.setattr(queries, "POLL_INTERVAL", "200 milliseconds")
    input_dir = write_chunks(
        write_tables(tmp_path / "in", recorders=[("alfa", 10, 60, 60)]), range(7)
    )
    with settings(spark, {IDLE_TIMEOUT_SETTING: "5"}):
        recorder = Recorder(
            read_input(spark, input_dir, "recorders"), StreamingRun(out, follow=True)
        )
    query = recorder.start(stream_input(spark, input_dir, "stream_chunks"))
    deadline = time.monotonic() + 120
    await_all(query, meanwhile=stop_once_written)
    assert list_segment_writes(spark, out) == [(0, 7)]


def test_publisher_with_random_ids_scans_no_output_and_writes_one_partition(
    spark, tmp_path, out
):
    def make_messages(seeds):
        return [
            (random.Random(seed).randrange(-(2**63), 2**63), T0, "made up")
            for seed in seeds
        ]

    def publish():
        queue_df = stream_input(spark, input_dir, "alert_queue")
        archive_df = read_input(spark, input_dir, "alert_archive")
        publisher = Publisher(queue_df, StreamingRun(out), archive_df)
        await_all(publisher.start())
        return publisher

    input_dir = write_tables(
        tmp_path / "in",
        alert_archive=make_messages(range(3000)),
        alert_queue=make_messages(range(2000, 6000)),
    )
    publish()
    write_tables(
        input_dir, alert_queue=make_messages([*range(0, 9000, 2), *[8000] * 3000])
    )
    with scanned_folders(out) as scanned:
        publisher = publish()
    assert scanned == set()
    assert [
        len(list(Path(out, table).rglob("*.parquet")))
        for table in ("published", "archive/part=0")
    ] == [2, 2]
    new_messages = make_messages([*range(3000, 6000), *range(6000, 9000, 2)])
    assert_rows(publisher.published.read().drop("published_text"), new_messages)

    Path(out, "progress").rename(Path(out, "mislaid progress"))
    assert publish().published.read().count() == 4500
