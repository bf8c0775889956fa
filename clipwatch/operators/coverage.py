"""Airtime coverage, overlaps and gaps of each station's recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clipwatch.functions.columns import floor_div, to_aliased_columns
from clipwatch.functions.times import DAY_S, epoch_seconds, from_epoch
from clipwatch.operators.chunks import with_recorder_settings
from clipwatch.operators.joins import Lookup

_WAV_HEADER_BYTES = 44


def covered_spans(recordings: DataFrame, recorders: Lookup) -> DataFrame:
    """Return the ``start`` and ``length`` in seconds of each catalogued recording that has audio, based on file size."""
    length_sql = (
        f"least((size_bytes - {_WAV_HEADER_BYTES}) div (2L * sample_rate), segment_s)"
    )
    with_audio = recordings.filter(
        f"recorded_at IS NOT NULL AND size_bytes > {_WAV_HEADER_BYTES}"
    )
    with_start = with_recorder_settings(with_audio, recorders).withColumn(
        "start", epoch_seconds("recorded_at")
    )
    return with_start.select(
        "file_path",
        "station",
        "recorded_at",
        "start",
        *to_aliased_columns(length=length_sql),
    ).filter("length > 0")


def coverage_steps(recordings: DataFrame, recorders: Lookup) -> DataFrame:
    """Count concurrent recordings per station and ``day`` (days since the Unix epoch) using a sweep line.

    Each row is an interval [``at``, ``until``) in seconds with ``depth`` active recordings, of which ``n_opening``
    start at ``at``. Start and end events are pre-aggregated per second, which bounds each window partition
    to one row per second of the day.
    """
    spans = covered_spans(recordings, recorders)
    days_sql = f"explode(sequence({floor_div('start', DAY_S)}, {floor_div('start + length - 1', DAY_S)})) AS day"
    events_sql = f"stack(2, greatest(start, day * {DAY_S}), 1, least(start + length, (day + 1) * {DAY_S}), -1) AS (at, step)"
    day_window = "OVER (PARTITION BY station, day ORDER BY at)"
    return (
        spans.selectExpr("*", days_sql)
        .selectExpr("station", "day", events_sql)
        .groupBy("station", "day", "at")
        .agg(*to_aliased_columns(step="sum(step)", n_opening="count_if(step > 0)"))
        .selectExpr(
            "* EXCEPT (step)",
            f"lead(at) {day_window} AS until",
            f"sum(step) {day_window} AS depth",
        )
    )


def daily_coverage(steps: DataFrame) -> DataFrame:
    """Return the recording count, covered seconds and overlapping seconds per station and day."""
    daily_totals = steps.groupBy("station", "day").agg(
        *to_aliased_columns(
            n_recordings="sum(n_opening)",
            covered_s="sum(if(depth >= 1, until - at, 0))",
            overlap_s="sum(if(depth >= 2, until - at, 0))",
        )
    )
    return daily_totals.withColumn("day", expr("date_from_unix_date(int(day))"))


def coverage_gaps(steps: DataFrame) -> DataFrame:
    """Return the gaps between covered intervals. The cross-day window needs only one row per station and day."""
    intraday_gaps = steps.filter("depth = 0").select("station", "at", "until")
    cross_day_gaps = (
        steps.groupBy("station", "day")
        .agg(
            *to_aliased_columns(
                opens="min(at)", closes="max(at) FILTER (WHERE depth = 0)"
            )
        )
        .selectExpr(
            "station", "closes", "lead(opens) OVER (PARTITION BY station ORDER BY day)"
        )
    )
    gaps = intraday_gaps.union(cross_day_gaps).filter("until > at")
    return gaps.select(
        "station",
        from_epoch("at").alias("gap_start"),
        from_epoch("until").alias("gap_end"),
        *to_aliased_columns(gap_s="until - at"),
    )
