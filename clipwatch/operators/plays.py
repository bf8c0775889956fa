"""Plays: the airings of an advert on a station, each of which may have raised several alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.functions.times import HOUR_S, epoch_seconds, from_epoch
from clipwatch.operators.components import connected_components
from clipwatch.operators.joins import Lookup
from clipwatch.operators.runs import label_runs

SAME_PLAY_GAP_S = 2
SAME_BREAK_GAP_S = 60


def merge_alerts(alerts: DataFrame, max_gap_s: int = SAME_PLAY_GAP_S) -> DataFrame:
    """Sessionise alerts into plays per mission and station. A gap longer than ``max_gap_s`` starts a new play."""
    keys = ["mission", "station"]
    events = alerts.select(
        *keys,
        "recorded_at",
        "aired_at",
        "hit_time",
        "score",
        epoch_seconds("aired_at").alias("at"),
    )
    plays = label_runs(events, keys, "at", "recorded_at", max_gap_s, HOUR_S).groupBy(
        *keys, "run_start"
    )
    return plays.agg(
        *to_aliased_columns(
            aired_at="min(aired_at)",
            hit_time="min(hit_time)",
            score="max(score)",
            n_alerts="count(*)",
            n_recordings="count(DISTINCT recorded_at)",
        )
    ).drop("run_start")


def assign_breaks(plays: DataFrame, max_gap_s: int = SAME_BREAK_GAP_S) -> DataFrame:
    """Assign each play to an advert break on its station. A gap longer than ``max_gap_s`` starts a new break."""
    events = plays.select(
        "station", "aired_at", "mission", epoch_seconds("aired_at").alias("at")
    )
    return label_runs(events, ["station"], "at", "mission", max_gap_s, HOUR_S).select(
        "station",
        "aired_at",
        "mission",
        from_epoch("run_start").alias("break_start"),
        *to_aliased_columns(
            position="int(run_position)",
            break_size="int(run_size)",
            previous_mission="run_previous",
        ),
    )


def count_station_cooccurrences(
    plays: DataFrame, max_gap_s: int = SAME_PLAY_GAP_S
) -> DataFrame:
    """Count, per station pair, the plays of the same mission that are at most ``max_gap_s`` apart.

    To avoid a self-join on individual plays, stations that air an advert in the same second are collected into a
    set, which is joined only to the few sets within the time window. The same sets recur often in a network, so
    co-occurrences are counted per pair of sets first and exploded into station pairs once.
    """
    station_sets = plays.groupBy("mission", epoch_seconds("aired_at").alias("at")).agg(
        *to_aliased_columns(stations="sort_array(collect_set(station))")
    )
    leading_sets = station_sets.selectExpr(
        "mission",
        "at",
        "stations AS leaders",
        f"explode(sequence(0, {max_gap_s})) AS delay",
    )
    set_pair_counts = (
        leading_sets.withColumn("at", expr("at + delay"))
        .join(station_sets, ["mission", "at"])
        .filter("delay > 0 OR size(stations) > 1")
        .groupBy("mission", "leaders", "stations", expr("delay = 0").alias("together"))
        .count()
    )
    counts_by_leader = (
        set_pair_counts.selectExpr(
            "mission", "stations", "together", "count", "explode(leaders) AS leader"
        )
        .groupBy("mission", "leader", "stations", "together")
        .agg(*to_aliased_columns(count="sum(count)"))
    )
    station_pair_counts = (
        counts_by_leader.selectExpr("*", "explode(stations) AS follower")
        .filter("if(together, leader < follower, leader != follower)")
        .groupBy(
            *to_aliased_columns(
                station_a="least(leader, follower)",
                station_b="greatest(leader, follower)",
            )
        )
        .agg(
            *to_aliased_columns(
                n_shared="sum(count)", n_missions="count(DISTINCT mission)"
            )
        )
    )
    play_counts = plays.groupBy("station").count()
    return (
        station_pair_counts.join(play_counts.toDF("station_a", "plays_a"), "station_a")
        .join(play_counts.toDF("station_b", "plays_b"), "station_b")
        .select(
            "station_a", "station_b", "n_shared", "n_missions", "plays_a", "plays_b"
        )
    )


def relay_groups(
    plays: DataFrame, min_shared: int = 3, min_percent: int = 20
) -> DataFrame:
    """Group stations into connected components, linking pairs that share enough of the less active station's plays."""
    is_linked = f"n_shared >= {min_shared} AND 100 * n_shared >= {min_percent} * least(plays_a, plays_b)"
    components = connected_components(
        count_station_cooccurrences(plays)
        .filter(is_linked)
        .select("station_a", "station_b")
    )
    stations = plays.select("station").distinct()
    return stations.join(
        components.withColumnRenamed("node", "station"), "station", "left"
    ).select(
        "station",
        *to_aliased_columns(
            group_id="coalesce(component, station)", group_size="coalesce(size, 1)"
        ),
    )


def merge_relays(
    plays: DataFrame, groups: Lookup, max_gap_s: int = SAME_PLAY_GAP_S
) -> DataFrame:
    """Sessionise a mission's plays into airings within each of the ``relay_groups``.

    A gap longer than ``max_gap_s`` starts a new airing. Each airing lists the ``stations`` on which it was detected.
    """
    keys = ["mission", "group_id", "group_size"]
    events = groups.join(plays, ["station"]).select(
        *keys, "station", epoch_seconds("aired_at").alias("at")
    )
    airings = label_runs(events, keys, "at", "station", max_gap_s, HOUR_S).withColumn(
        "aired_at", from_epoch("run_start")
    )
    return airings.groupBy(*keys, "aired_at").agg(
        *to_aliased_columns(stations="collect_set(station)")
    )
