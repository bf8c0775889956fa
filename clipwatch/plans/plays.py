"""Reports on when and where adverts aired.

All jobs read ``result_files`` and ``mission_docs``. Supply a pass's ``hits`` table as ``stored_hits`` to also include
plays that fall in the same minute as a higher-scoring one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.functions.times import local_time, format_month, seconds_between
from clipwatch.operators.catalog import (
    MISSION_RECORDING_KEY,
    catalog,
    parse_result_names,
    processed,
)
from clipwatch.operators.coverage import covered_spans
from clipwatch.operators.joins import Lookup
from clipwatch.operators.merge import append_new
from clipwatch.operators.misses import absent_stations, explain_absences
from clipwatch.operators.plays import (
    count_station_cooccurrences,
    merge_alerts,
    merge_relays,
    assign_breaks,
    relay_groups,
)
from clipwatch.plans._shared import read_missions, read_timed_hits
from clipwatch.session import output_folder, pin
from clipwatch.sources.inputs import InputSource, list_input, read_input
from clipwatch.sources.tables import AppendOnlyTable

_DAILY_REPORT_SCHEMA = """mission STRING, station STRING, local_day DATE, n_plays BIGINT, first_play TIMESTAMP_NTZ,
    last_play TIMESTAMP_NTZ, mean_score DOUBLE, min_spacing_s BIGINT"""
_OVERRUNS_SCHEMA = (
    "mission STRING, station STRING, recorded_at TIMESTAMP_NTZ, local_day DATE"
)


def distinct_plays(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return one row per play, deduplicating alerts from overlapping recordings or adjacent minutes."""
    return merge_alerts(
        read_timed_hits(spark, data, read_missions(spark, data)).filter(
            "body IS NOT NULL"
        )
    )


def daily_play_report(
    spark: SparkSession, data: InputSource, out: str | None = None
) -> DataFrame:
    """Report how often and when each advert played per station and local day, as evidence for the advertiser.

    Updates and returns ``daily_plays``. Each run fully overwrites every day covered by its results, even days that now
    have no plays. A result covers its recording's start day and any other day on which it has, or once had, an alert.
    """
    out = output_folder(spark, out)
    missions = read_missions(spark, data)
    report_table = AppendOnlyTable(
        spark,
        f"{out}/daily_plays",
        _DAILY_REPORT_SCHEMA,
        ["local_day"],
        month=format_month("local_day"),
    )
    overruns_table = AppendOnlyTable(
        spark,
        f"{out}/daily_overruns",
        _OVERRUNS_SCHEMA,
        month=format_month("recorded_at"),
    )
    alerts = pin(read_timed_hits(spark, data, missions).filter("body IS NOT NULL"))
    start_day = local_time("recorded_at", "hour_offset").cast("date")
    dated_alerts = missions.attach(alerts, "hour_offset").withColumn(
        "local_day", expr("date(hit_time)")
    )
    append_new(
        overruns_table,
        dated_alerts.filter(col("local_day") != start_day),
        *overruns_table.columns,
    )
    results = missions.owning(
        parse_result_names(list_input(spark, data, "result_files")), "hour_offset"
    )
    overrun_days = (
        overruns_table.read()
        .join(results, MISSION_RECORDING_KEY, "left_semi")
        .select("local_day")
    )
    # Write a tombstone (null count) for each covered day, so its old rows are superseded even if it has no new ones.
    covered_days = overrun_days.union(results.select(start_day)).distinct()

    previous_hit_time = expr(
        "lag(hit_time) OVER (PARTITION BY mission, station, local_day ORDER BY hit_time)"
    )
    report = (
        merge_alerts(alerts)
        .withColumn("local_day", expr("date(hit_time)"))
        .withColumn(
            "spacing_s", seconds_between(previous_hit_time, "hit_time").cast("bigint")
        )
        .groupBy("mission", "station", "local_day")
        .agg(
            *to_aliased_columns(
                n_plays="count(*)",
                first_play="min(hit_time)",
                last_play="max(hit_time)",
                mean_score="avg(score)",
                min_spacing_s="min(spacing_s)",
            )
        )
    )
    report_table.write(report.unionByName(covered_days, allowMissingColumns=True))
    return report_table.read().filter("n_plays IS NOT NULL")


def weekly_slot_rollup(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count plays and stations by mission, local weekday (Monday is 1) and hour, with subtotals at each level."""
    slots = distinct_plays(spark, data).select(
        "mission",
        "station",
        *to_aliased_columns(weekday="weekday(hit_time) + 1", hour="hour(hit_time)"),
    )
    totals = slots.rollup("mission", "weekday", "hour").agg(
        *to_aliased_columns(
            level="3 - bit_count(grouping_id())",
            n_plays="count(*)",
            n_stations="count(DISTINCT station)",
        )
    )
    return totals.select("level", "mission", "weekday", "hour", "n_plays", "n_stations")


def share_of_voice(spark: SparkSession, data: InputSource) -> DataFrame:
    """Rank each station's adverts by monthly share of plays, with the month-over-month change in play count."""
    plays = distinct_plays(spark, data).withColumn(
        "month", expr("trunc(date(aired_at), 'month')")
    )
    counts = plays.groupBy("station", "month", "mission").agg(
        *to_aliased_columns(n_plays="count(*)")
    )
    station_month_window = "PARTITION BY station, month"
    previous_month_window = """PARTITION BY station, mission ORDER BY 12 * year(month) + month(month)
                      RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"""
    return counts.select(
        "*",
        *to_aliased_columns(
            share=f"n_plays / sum(n_plays) OVER ({station_month_window})",
            rank=f"rank() OVER ({station_month_window} ORDER BY n_plays DESC)",
            change=f"n_plays - coalesce(sum(n_plays) OVER ({previous_month_window}), 0)",
        ),
    )


def advert_breaks(spark: SparkSession, data: InputSource) -> DataFrame:
    """Reconstruct each station's advert breaks, and the order within them, from the plays of all missions."""
    return assign_breaks(distinct_plays(spark, data))


def _load_airings(spark: SparkSession, data: InputSource) -> DataFrame:
    return pin(distinct_plays(spark, data).select("mission", "station", "aired_at"))


def simulcast_pairs(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find pairs of stations that air the same adverts at the same time, and so probably relay the same feed."""
    return count_station_cooccurrences(_load_airings(spark, data))


def simulcast_groups(spark: SparkSession, data: InputSource) -> DataFrame:
    """Group stations that relay the same feed, directly or transitively, so that their plays can be deduplicated."""
    return relay_groups(_load_airings(spark, data))


def network_plays(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return one row per airing and relay group, with the number of stations on which it was detected."""
    plays = _load_airings(spark, data)
    airings = merge_relays(plays, Lookup.of(relay_groups(plays)))
    return airings.selectExpr(
        "* EXCEPT (stations)", "bigint(size(stations)) AS n_stations"
    )


def explain_missed_plays(spark: SparkSession, data: InputSource) -> DataFrame:
    """Classify why a station has no play for an advert that its relay group aired: a dropped spot or a monitoring gap.

    Also reads ``audio_listing`` and ``recorders``. Only the reason 'not_heard' suggests that the station is at fault.
    """
    missions = read_missions(spark, data)
    hits = read_timed_hits(spark, data, missions).withColumn(
        "is_alert", isnotnull("body")
    )
    hits = pin(
        hits.select(*MISSION_RECORDING_KEY, "aired_at", "hit_time", "score", "is_alert")
    )
    plays = pin(
        merge_alerts(hits.filter("is_alert")).select("mission", "station", "aired_at")
    )
    recorders = Lookup.of(read_input(spark, data, "recorders"))
    spans = covered_spans(catalog(read_input(spark, data, "audio_listing")), recorders)
    processed_keys = processed(
        list_input(spark, data, "result_files"), missions
    ).select(*MISSION_RECORDING_KEY)
    scored_keys = processed_keys.union(hits.select(*MISSION_RECORDING_KEY)).distinct()
    return explain_absences(
        pin(absent_stations(plays)),
        hits.filter("NOT is_alert"),
        spans,
        missions,
        scored_keys,
    )
