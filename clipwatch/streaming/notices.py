"""A monitor that discovers recordings from upload notifications instead of listing the audio store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.functions.times import format_month
from clipwatch.operators.catalog import (
    INVALID_NAME_REASON,
    MISSION_RECORDING_KEY,
    MISSION_FILE_KEY,
    flag_recordings,
)
from clipwatch.operators.passes import MissionStores, PassResult, Scorer
from clipwatch.operators.settlement import DAY_KEYS, with_day
from clipwatch.session import pin
from clipwatch.sources.tables import AppendOnlyTable
from clipwatch.streaming.queries import StreamingRun

_STATES = ("skipped", "missing", "scored", "rejected")
_MISSING_FILE_ERROR = "the announced file is not in the store"
_PAIRS_SCHEMA = """mission STRING, file_path STRING, station STRING, recorded_at TIMESTAMP_NTZ, state STRING, n_hits INT,
    n_alerts INT, best_score DOUBLE"""
_DAYS_SCHEMA = """mission STRING, station STRING, day DATE, n_skipped BIGINT, n_missing BIGINT, n_scored BIGINT,
    n_rejected BIGINT, n_hits BIGINT, n_alerts BIGINT, best_score DOUBLE, settled BOOLEAN"""


class NoticeMonitor:
    """Scores uploaded recordings into ``stores``, tracking their status in ``pairs`` and daily totals in ``days``.

    Mission-recording pairs in ``finished_table`` are skipped. ``locate_files`` takes the required paths and returns the
    locations of those that exist in the store. A duplicate notification is a no-op for a scored file and retries a
    missing or rejected one. Each batch reads and writes only the days its notifications cover, regardless of age.
    """

    def __init__(
        self,
        scorer: Scorer,
        run: StreamingRun,
        finished_table: AppendOnlyTable,
        locate_files: Callable[[DataFrame], DataFrame],
    ):
        self._scorer = scorer
        self._run = run
        self._done = finished_table
        self._locate = locate_files
        self.stores = MissionStores(finished_table.spark, run.out)
        day = col("recorded_at").cast("date")
        self.pairs = AppendOnlyTable(
            finished_table.spark,
            f"{run.out}/announced_pairs",
            _PAIRS_SCHEMA,
            MISSION_FILE_KEY,
            day=day,
        )
        self.days = AppendOnlyTable(
            finished_table.spark,
            f"{run.out}/announced_days",
            _DAYS_SCHEMA,
            DAY_KEYS,
            month=format_month("day"),
        )

    def start(self, notifications: DataFrame) -> StreamingQuery:
        """Start the query on any stream with a ``file_path`` column."""
        return self._run.start(
            "notices", notifications.select("file_path"), self._work_off
        )

    def _work_off(self, notifications: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. ``pairs`` is written last, so a replay redoes any work that may be incomplete."""
        incoming_pairs = pin(self._scorer.offer(notifications.distinct()))
        existing_pairs = self.pairs.read_current_near(incoming_pairs)
        pending_pairs = incoming_pairs.join(
            existing_pairs.filter("state IN ('skipped', 'scored')"),
            MISSION_FILE_KEY,
            "left_anti",
        )
        finished_pairs = (
            self._done.read_near(incoming_pairs)
            .select(*MISSION_RECORDING_KEY)
            .distinct()
        )
        flagged_pairs = pin(flag_recordings(pending_pairs, finished_pairs, "is_done"))
        if flagged_pairs.isEmpty():
            return
        result = self._score(flagged_pairs.filter("NOT is_done").drop("is_done"))
        self.stores.commit(result, flagged_pairs)

        state_sql = "CASE WHEN is_done THEN 'skipped' WHEN status IN ('scored', 'missing') THEN status ELSE 'rejected' END"
        valid_pairs = flagged_pairs.filter("recorded_at IS NOT NULL").join(
            result.attempts(), MISSION_FILE_KEY, "left"
        )
        updated_pairs = pin(
            valid_pairs.withColumn("state", expr(state_sql)).select(*self.pairs.columns)
        )
        self.days.write(
            _aggregate_daily_counts(
                updated_pairs,
                existing_pairs.join(updated_pairs, MISSION_FILE_KEY, "left_anti"),
            ),
            batch_id,
        )
        self.pairs.write(updated_pairs, batch_id)

    def _score(self, pending_pairs: DataFrame) -> PassResult:
        locations = pin(
            self._locate(
                pending_pairs.filter("recorded_at IS NOT NULL")
                .select("file_path")
                .distinct()
            )
        )
        result = self._scorer.score(pending_pairs.join(locations, "file_path"))
        reject_columns = to_aliased_columns(
            status="nvl2(recorded_at, 'missing', 'bad_name')",
            reason=f"nvl2(recorded_at, '{_MISSING_FILE_ERROR}', '{INVALID_NAME_REASON}')",
        )
        unmatched_pairs = pending_pairs.join(
            locations, "file_path", "left_anti"
        ).select(*MISSION_FILE_KEY, *reject_columns)
        return result._replace(rejects=result.rejects.union(unmatched_pairs))


def _aggregate_daily_counts(
    updated_pairs: DataFrame, unchanged_pairs: DataFrame
) -> DataFrame:
    """Recompute totals over all pairs for each day that appears in ``updated_pairs``."""
    pairs = updated_pairs.withColumn("is_new", lit(True)).unionByName(
        unchanged_pairs, allowMissingColumns=True
    )
    aggregations = to_aliased_columns(
        **{f"n_{state}": f"count_if(state = '{state}')" for state in _STATES},
        n_hits="coalesce(sum(n_hits), 0)",
        n_alerts="coalesce(sum(n_alerts), 0)",
        best_score="max(best_score)",
        settled="every(state IN ('skipped', 'scored'))",
        is_touched="any(is_new)",
    )
    return with_day(pairs).groupBy(*DAY_KEYS).agg(*aggregations).filter("is_touched")
