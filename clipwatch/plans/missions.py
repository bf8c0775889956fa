"""Jobs that load missions and determine their processed and pending recordings from file names alone."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.functions.names import is_recording, is_result_file
from clipwatch.operators.audio import clip_samples, compute_audio_levels
from clipwatch.operators.catalog import (
    MISSION_RECORDING_KEY,
    RECORDING_KEY,
    catalog,
    flag_recordings,
    parse_recording_names,
    find_pending_recordings,
    processed,
    route_recordings,
    find_stale_results,
    with_name,
)
from clipwatch.operators.chunks import with_recorder_settings
from clipwatch.operators.joins import Lookup, salted_join
from clipwatch.operators.missions import Missions, parse_missions
from clipwatch.plans._shared import read_alerts, read_clips, read_missions
from clipwatch.session import output_folder, pin
from clipwatch.sources.inputs import InputSource, list_input, read_input
from clipwatch.sources.tables import write_with_quarantine


def load_missions(
    spark: SparkSession, data: InputSource, out: str | None = None
) -> DataFrame:
    """Load hand-written mission documents into a typed table, with a status for each document.

    Reads ``mission_docs``; writes ``missions`` and quarantines invalid documents with their rejection reason.
    """
    parsed_missions = parse_missions(
        read_input(spark, data, "mission_docs")
    ).withColumnRenamed("reason", "error")
    return write_with_quarantine(
        parsed_missions, f"{output_folder(spark, out)}/missions"
    ).drop("error")


def load_signatures(spark: SparkSession, data: InputSource) -> DataFrame:
    """Load and trim each mission's clip, and report its status: 'ok', 'missing', 'unreadable' or 'empty'.

    Reads ``mission_docs`` and ``signature_files``.
    """
    missions = read_missions(spark, data)
    clips = clip_samples(missions.decode_signatures(read_clips(spark, data, missions)))
    status_sql = "CASE WHEN error IS NOT NULL THEN 'unreadable' WHEN n_samples IS NULL THEN 'empty' ELSE 'ok' END AS status"
    loaded_clips = compute_audio_levels(clips, ["mission"]).selectExpr(
        "mission", status_sql, "sample_rate", "n_samples", "rms"
    )
    expected_clips = missions.rows.select("mission", "signature_path")
    return expected_clips.join(loaded_clips, "mission", "left").fillna(
        {"status": "missing"}
    )


def rate_mismatches(spark: SparkSession, data: InputSource) -> DataFrame:
    """List mission-station pairs whose clip and station sample rates differ, which causes missed plays.

    Reads ``mission_docs``, ``signature_files``, ``audio_listing`` and ``recorders``. To detect these plays, set
    ``common_rate`` on the batch pass or the monitor.
    """
    missions = read_missions(spark, data)
    clips = missions.decode_signatures(read_clips(spark, data, missions))
    recordings = catalog(read_input(spark, data, "audio_listing")).filter(
        "recorded_at IS NOT NULL"
    )
    recording_counts = (
        missions.watching(recordings)
        .groupBy("mission", "station")
        .agg(*to_aliased_columns(n_recordings="count(*)"))
    )
    stations = with_recorder_settings(
        recording_counts, Lookup.of(read_input(spark, data, "recorders"))
    )
    rates = Lookup.of(clips.selectExpr("mission", "sample_rate AS clip_rate")).join(
        stations, ["mission"]
    )
    mismatches = rates.filter("clip_rate != sample_rate")
    return mismatches.selectExpr(
        "mission", "station", "clip_rate", "sample_rate AS station_rate", "n_recordings"
    )


def route_missions(spark: SparkSession, data: InputSource) -> DataFrame:
    """Join each mission to the recordings under its input prefix, and derive the result path for each pair.

    Reads ``audio_listing`` and ``mission_docs``.
    """
    missions = read_missions(spark, data)
    files = list_input(spark, data, "audio_listing", missions.input_prefixes)
    return route_recordings(
        files.filter(is_recording("file_path")).select("file_path").distinct(),
        missions,
        "signature_path",
    )


def processed_recordings(spark: SparkSession, data: InputSource) -> DataFrame:
    """List the recordings that each mission has scored, based on the names of the stored result files.

    Reads ``result_files`` and ``mission_docs``.
    """
    missions = read_missions(spark, data)
    return processed(
        list_input(spark, data, "result_files", missions.result_prefixes), missions
    )


def _load_routed_and_processed(
    spark: SparkSession, data: InputSource, missions: Missions
) -> tuple[DataFrame, DataFrame]:
    routed_files = missions.watching(
        catalog(read_input(spark, data, "audio_listing", missions.input_prefixes))
    )
    scored_recordings = processed(
        list_input(spark, data, "result_files", missions.result_prefixes), missions
    )
    return routed_files, pin(scored_recordings.select(*MISSION_RECORDING_KEY))


def pending_recordings(spark: SparkSession, data: InputSource) -> DataFrame:
    """List the recordings that each mission has not scored yet, without reading their contents.

    Reads ``audio_listing``, ``mission_docs`` and ``result_files``.
    """
    pending = find_pending_recordings(
        *_load_routed_and_processed(spark, data, read_missions(spark, data))
    )
    return pending.select(
        "mission", "file_path", *RECORDING_KEY, "size_bytes", "same_time_result"
    )


def mission_backlog(spark: SparkSession, data: InputSource) -> DataFrame:
    """Summarise each mission's backlog with counts of processed files, pending files and invalid file names.

    Reads ``audio_listing``, ``mission_docs`` and ``result_files``.
    """
    missions = read_missions(spark, data)
    is_pending = "recorded_at IS NOT NULL AND NOT done"
    files_by_mission = flag_recordings(
        *_load_routed_and_processed(spark, data, missions), "done"
    ).groupBy("mission")
    counts = files_by_mission.agg(
        *to_aliased_columns(
            n_routed="count(*)",
            n_bad_name="count_if(recorded_at IS NULL)",
            n_done="count_if(done)",
            n_pending=f"count_if({is_pending})",
            pending_bytes=f"sum(size_bytes) FILTER (WHERE {is_pending})",
            oldest_pending=f"min(recorded_at) FILTER (WHERE {is_pending})",
        )
    )
    return missions.rows.select("mission").join(counts, "mission", "left").fillna(0)


def stale_results(spark: SparkSession, data: InputSource) -> DataFrame:
    """Plan a backfill: list the results that are older than their mission's clip, with the audio to reprocess.

    Reads ``result_files``, ``mission_docs``, ``signature_files`` and ``audio_listing``.
    """
    missions = read_missions(spark, data)
    scored_recordings = processed(
        list_input(spark, data, "result_files", missions.result_prefixes), missions
    ).drop("n_files")
    stale = find_stale_results(
        scored_recordings, missions, read_clips(spark, data, missions)
    )
    recordings = missions.watching(
        parse_recording_names(list_input(spark, data, "audio_listing"))
    )
    audio_paths = recordings.groupBy(*MISSION_RECORDING_KEY).agg(
        *to_aliased_columns(audio_path="min(file_path)")
    )
    return stale.join(audio_paths, MISSION_RECORDING_KEY, "left")


def orphan_results(spark: SparkSession, data: InputSource) -> DataFrame:
    """List the objects in the result store that lack a matching mission or listed recording. Nothing is deleted.

    Reads ``result_files``, ``mission_docs`` and ``audio_listing``.
    """
    files = list_input(spark, data, "result_files")
    mission_files = (
        read_missions(spark, data)
        .owning(files)
        .selectExpr("file_path", "true AS owned")
        .distinct()
    )
    recording_keys = (
        parse_recording_names(list_input(spark, data, "audio_listing"))
        .select(*RECORDING_KEY)
        .distinct()
    )
    reason = (
        when(~is_result_file("file_path"), "not_result")
        .when(isnull("recorded_at"), "bad_name")
        .when(isnull("owned"), "no_mission")
        .when(~col("listed"), "no_recording")
    )
    flagged_files = flag_recordings(
        with_name(files).join(mission_files, "file_path", "left"),
        recording_keys,
        "listed",
    )
    return flagged_files.select(
        "file_path", reason.alias("reason"), "modified_at"
    ).filter("reason IS NOT NULL")


def plan_audio_retention(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find the recordings that are no longer needed for scoring, for a backfill or as proof of a play.

    Reads ``audio_listing``, ``mission_docs``, ``result_files`` and ``signature_files``. For each audio file, counts
    the missions that monitor it, those that still need to score or reprocess it, and its alerts. A file is
    ``releasable`` if its name is valid and it has no pending scoring, pending backfill or alerts. Nothing is deleted.
    """
    missions = read_missions(spark, data)
    files = pin(catalog(read_input(spark, data, "audio_listing")))
    scored_recordings = pin(
        processed(
            list_input(spark, data, "result_files", missions.result_prefixes), missions
        )
    )
    stale = find_stale_results(
        scored_recordings, missions, read_clips(spark, data, missions)
    )
    routed_files = missions.watching(files.select("file_path", *RECORDING_KEY))
    status_dfs = [
        routed_files.selectExpr(*MISSION_RECORDING_KEY, "file_path"),
        scored_recordings.selectExpr(*MISSION_RECORDING_KEY, "true AS is_done"),
        stale.selectExpr(*MISSION_RECORDING_KEY, "true AS is_stale"),
        read_alerts(spark, data).selectExpr(*MISSION_RECORDING_KEY, "true AS is_alert"),
    ]
    grouped_recordings = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), status_dfs
    ).groupBy(*MISSION_RECORDING_KEY)
    # If a recording has duplicate files, a backfill reads the one whose path sorts first.
    recording_status = grouped_recordings.agg(
        *to_aliased_columns(
            is_done="any(is_done)",
            wanted="if(any(is_stale), min(file_path), NULL)",
            n_alerts="count(is_alert)",
        )
    )
    file_status = salted_join(
        routed_files,
        MISSION_RECORDING_KEY,
        lambda keys: keys.join(recording_status, MISSION_RECORDING_KEY),
        "left",
    )
    count_aggs = {
        "n_missions": "count(*)",
        "n_pending": "count_if(recorded_at IS NOT NULL AND is_done IS NULL)",
        "n_stale": "count_if(wanted = file_path)",
        "n_alerts": "sum(n_alerts)",
    }
    files_with_counts = files.join(
        file_status.groupBy("file_path").agg(*to_aliased_columns(**count_aggs)),
        "file_path",
        "left",
    ).fillna(0, list(count_aggs))
    releasable_sql = (
        "recorded_at IS NOT NULL AND n_pending + n_stale + n_alerts = 0 AS releasable"
    )
    return files_with_counts.selectExpr(
        "file_path", "size_bytes", "recorded_at", *count_aggs, releasable_sql
    )
