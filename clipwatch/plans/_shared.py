"""Readers for derived input tables shared across jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from clipwatch.operators.catalog import MISSION_RECORDING_KEY, MISSION_FILE_KEY
from clipwatch.operators.frames import label_frames
from clipwatch.operators.hits import (
    select_alerts,
    hit_history,
    prefer_stored_hits,
    with_alert_text,
)
from clipwatch.operators.missions import Missions
from clipwatch.operators.rows import drop_failed_rows
from clipwatch.sources.folders import with_content
from clipwatch.sources.inputs import SCHEMAS, InputSource, read_input
from clipwatch.sources.tables import AppendOnlyTable


def read_missions(spark: SparkSession, data: InputSource) -> Missions:
    return Missions.from_documents(read_input(spark, data, "mission_docs"))


def read_clips(spark: SparkSession, data: InputSource, missions: Missions) -> DataFrame:
    """Read ``signature_files`` and any clips that missions reference by full URI, even those outside that input."""
    files = read_input(spark, data, "signature_files")
    uris = missions.clip_uris()
    if uris is None:
        return files
    normalized_uris = uris.withColumn(
        "location", regexp_replace("file_path", "^file:/+", "file:/")
    )
    if "location" in files.columns:
        return files.unionByName(
            normalized_uris.join(files.drop("file_path"), "location", "left")
        )
    external_clips = drop_failed_rows(
        with_content(
            normalized_uris.join(files.select("file_path"), "file_path", "left_anti")
        )
    )
    return files.unionByName(external_clips, allowMissingColumns=True)


def read_history(
    spark: SparkSession, data: InputSource, *mission_columns: str
) -> DataFrame:
    """Return the stored hits of all missions, joined with the requested mission columns."""
    missions = read_missions(spark, data)
    hits = hit_history(read_input(spark, data, "result_files"), missions)
    return missions.attach(hits, *mission_columns) if mission_columns else hits


def read_alerts(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the stored hits above their mission's threshold, with timestamps, alert text and alert ID."""
    missions = read_missions(spark, data)
    hits = hit_history(read_input(spark, data, "result_files"), missions)
    return select_alerts(
        with_alert_text(hits, missions), [*MISSION_RECORDING_KEY, "minute"]
    )


def read_timed_hits(
    spark: SparkSession, data: InputSource, missions: Missions
) -> DataFrame:
    """Return all hits with the ``with_alert_text`` columns. Rows in ``stored_hits``, if provided, take precedence."""
    hits = hit_history(read_input(spark, data, "result_files"), missions)
    source = data.get("stored_hits") if isinstance(data, Mapping) else None
    if source is not None:
        stored_hits = (
            source
            if isinstance(source, DataFrame)
            else AppendOnlyTable(
                spark, source, SCHEMAS["stored_hits"], MISSION_FILE_KEY
            ).read()
        )
        hits = prefer_stored_hits(hits, stored_hits)
    return with_alert_text(hits, missions)


def read_labelled_frames(spark: SparkSession, data: InputSource) -> DataFrame:
    return label_frames(
        read_input(spark, data, "feature_frames"),
        read_input(spark, data, "signature_frames"),
    )
