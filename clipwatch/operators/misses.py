"""Detection and classification of plays that a station missed but other relays of the same feed detected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from clipwatch.functions.columns import floor_div, to_aliased_columns
from clipwatch.functions.times import epoch_seconds
from clipwatch.operators.catalog import MISSION_RECORDING_KEY
from clipwatch.operators.joins import Lookup
from clipwatch.operators.missions import Missions
from clipwatch.operators.plays import SAME_PLAY_GAP_S, merge_relays, relay_groups

_ABSENCE_KEYS = ["mission", "station", "at"]
_SPAN_COLUMNS = ["station", "recorded_at", "start", "length"]
_BUCKET_S = 300
_REASON_SQL = """CASE WHEN score IS NOT NULL THEN 'below_threshold' WHEN n_recordings = 0 THEN 'not_recorded'
    WHEN is_scored IS NULL THEN 'not_watched' WHEN NOT is_scored THEN 'not_scored' ELSE 'not_heard' END"""


def absent_stations(plays: DataFrame) -> DataFrame:
    """For each airing in a relay group, return every ``station`` in the group with no matching play."""
    groups = Lookup.of(relay_groups(plays))
    group_members = Lookup(
        groups.rows.groupBy("group_id").agg(
            *to_aliased_columns(members="collect_list(station)")
        ),
        groups.n_bytes,
    )
    incomplete_airings = merge_relays(plays, groups).filter(
        "size(stations) < group_size"
    )
    absent_station_columns = to_aliased_columns(
        station="explode(array_except(members, stations))"
    )
    return group_members.join(incomplete_airings, ["group_id"]).select(
        "mission", "group_id", "aired_at", *absent_station_columns
    )


def explain_absences(
    absences: DataFrame,
    weak_hits: DataFrame,
    spans: DataFrame,
    missions: Missions,
    scored_recordings: DataFrame,
) -> DataFrame:
    """Add ``n_recordings`` (the number of covering recordings), ``score`` and ``reason`` to each ``absent_stations`` row.

    ``scored_recordings`` must be deduplicated. ``reason`` is the first of these that applies:

    - 'below_threshold': one or more ``weak_hits`` coincide with the absence; ``score`` is their maximum.
    - 'not_recorded': none of the ``covered_spans`` contains the absence.
    - 'not_watched': the mission watches none of the covering recordings.
    - 'not_scored': a watched covering recording is missing from ``scored_recordings``.
    - 'not_heard': none of the above.
    """
    timestamped = absences.withColumn("at", epoch_seconds("aired_at"))
    enriched = timestamped.join(
        _max_nearby_scores(timestamped, weak_hits), _ABSENCE_KEYS, "left"
    )
    enriched = enriched.join(
        _count_covering_recordings(timestamped, spans, missions, scored_recordings),
        _ABSENCE_KEYS,
        "left",
    ).fillna({"n_recordings": 0})
    return enriched.select(
        *absences.columns,
        *to_aliased_columns(reason=_REASON_SQL),
        "n_recordings",
        "score",
    )


def _max_nearby_scores(absences: DataFrame, hits: DataFrame) -> DataFrame:
    hits_by_second = hits.groupBy(
        "mission", "station", epoch_seconds("aired_at").alias("near")
    )
    candidate_seconds = absences.selectExpr(
        *_ABSENCE_KEYS,
        f"explode(sequence(at - {SAME_PLAY_GAP_S}, at + {SAME_PLAY_GAP_S})) AS near",
    )
    nearby_scores = candidate_seconds.join(
        hits_by_second.agg(*to_aliased_columns(score="max(score)")),
        ["mission", "station", "near"],
    )
    return nearby_scores.groupBy(*_ABSENCE_KEYS).agg(
        *to_aliased_columns(score="max(score)")
    )


def _count_covering_recordings(
    absences: DataFrame,
    spans: DataFrame,
    missions: Missions,
    scored_recordings: DataFrame,
) -> DataFrame:
    """Count the recordings covering each absence and flag whether all those its mission watches are scored.

    ``is_scored`` is null if none are watched. Files with the same span are pre-aggregated, and the range join is
    bucketed by time so that each span is compared only with nearby absences.
    """
    file_counts = spans.groupBy(*_SPAN_COLUMNS).agg(
        *to_aliased_columns(n_files="count(*)")
    )
    watched_spans = (
        missions.watching(spans).select("mission", *_SPAN_COLUMNS).distinct()
    )
    flagged_spans = watched_spans.join(
        scored_recordings.withColumn("is_scored", lit(True)),
        MISSION_RECORDING_KEY,
        "left",
    )
    scoring_status = flagged_spans.select(
        *_SPAN_COLUMNS,
        *to_aliased_columns(watcher="mission", is_scored="is_scored IS TRUE"),
    )
    buckets_sql = f"explode(sequence({floor_div('start', _BUCKET_S)}, {floor_div('start + length - 1', _BUCKET_S)}))"
    bucketed_spans = file_counts.unionByName(
        scoring_status, allowMissingColumns=True
    ).withColumn("bucket", expr(buckets_sql))
    return (
        absences.withColumn("bucket", expr(floor_div("at", _BUCKET_S)))
        .join(bucketed_spans, ["station", "bucket"])
        .filter(
            "at >= start AND at < start + length AND (watcher IS NULL OR watcher = mission)"
        )
        .groupBy(*_ABSENCE_KEYS)
        .agg(
            *to_aliased_columns(
                n_recordings="sum(n_files)", is_scored="every(is_scored)"
            )
        )
    )
