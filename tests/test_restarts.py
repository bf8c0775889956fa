"""Tests that streaming and incremental jobs produce the same rows regardless of input batching or restarts."""

import random
import time

import pytest
from clipwatch.plans import plays
from clipwatch.sources.inputs import stream_input, input_table_paths
from clipwatch.sources.tables import AppendOnlyTable
from clipwatch.streaming import queries
from clipwatch.streaming.publisher import Publisher
from clipwatch.streaming.queries import StreamingRun
from tests.compare import assert_rows, collect_rows
from tests.world import T0, at, mission, make_recording_path, write_tables


def shuffle_and_split(rows, count):
    rows = random.Random(1).sample(rows, len(rows))
    return [rows[n::count] for n in range(count)]


def override_inputs(base_inputs, folder, **tables):
    """Append rows to the given tables in `folder` and return the base input paths with those tables overridden."""
    write_tables(folder, **tables)
    return input_table_paths(base_inputs) | {
        name: input_table_paths(folder)[name] for name in tables
    }


def test_publisher_in_follow_mode_picks_up_new_messages_and_preserves_archive(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(queries, "POLL_INTERVAL", "100 milliseconds")
    data = write_tables(
        tmp_path / "in", alert_queue=[(1, T0, "old")], alert_archive=[(1, T0, "old")]
    )
    existing_archive_df = spark.read.parquet(input_table_paths(data)["alert_archive"])
    publisher = Publisher(
        stream_input(spark, data, "alert_queue"),
        StreamingRun(out, follow=True),
        existing_archive_df,
    )
    query = publisher.start()
    try:
        query.processAllAvailable()
        write_tables(tmp_path / "next", alert_queue=[(2, T0, f"ad @ {at(36)}")])
        (tmp_path / "next/alert_queue.parquet/part-0.parquet").rename(
            tmp_path / "in/alert_queue.parquet/next.parquet"
        )
        deadline = time.monotonic() + 60
        while publisher.archive.read().count() < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        publisher.published.read().select("published_text"),
        [("ad @ 2024-03-10 02:30",)],
    )
    assert_rows(
        publisher.archive.read().select("message_body"),
        [("old",), ("ad @ 2024-03-10 02:30:36",)],
    )


def test_daily_report_fully_overwrites_only_affected_days(spark, world, tmp_path, out):
    def run_report(folder, *recordings):
        files = [
            (make_recording_path(station, start, ".csv", "bank/csv"), T0, "x,0,1,999")
            for station, start in recordings
        ]
        report_df = plays.daily_play_report(
            spark, override_inputs(world, tmp_path / folder, result_files=files), out
        )
        return sorted((row[1], row[2].day) for row in collect_rows(report_df))

    assert run_report("first", ("alfa", 0), ("alfa2", 0), ("alfa", 86_400)) == [
        ("alfa", 10),
        ("alfa", 11),
        ("alfa2", 10),
    ]
    assert run_report("second", ("alfa3", 0)) == [("alfa", 11), ("alfa3", 10)]


@pytest.mark.parametrize("start", [0, 70_190], ids=["same day", "after midnight"])
def test_daily_report_removes_day_with_no_remaining_plays(
    spark, world, tmp_path, out, start
):
    def run_report(folder, csv_content):
        files = [
            (make_recording_path("alfa", start, ".csv", "bank/csv"), T0, csv_content)
        ]
        return plays.daily_play_report(
            spark, override_inputs(world, tmp_path / folder, result_files=files), out
        )

    assert [
        row.local_day.day for row in run_report("first", "x,0,30,999").collect()
    ] == [11 if start else 10]
    assert run_report("second", "").isEmpty()
