"""Streaming queries on the alert queue: hourly counts and cooldown-based suppression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from clipwatch.functions.alerts import parse_alert_message, parse_alert_time
from clipwatch.functions.columns import floor_div, to_aliased_columns
from clipwatch.functions.times import DAY_S, HOUR_S, epoch_seconds, from_epoch
from clipwatch.operators.cooldown import COOLDOWN_S, assign_covering_alerts
from clipwatch.operators.joins import Lookup
from clipwatch.sources.tables import AppendOnlyTable
from clipwatch.streaming.queries import StreamingRun, deduplicate_stream

_MESSAGE_COLUMNS = ["message_id", "message_body"]
_MALFORMED_SCHEMA = "message_id BIGINT, message_body STRING"


def _parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse each body into ``message`` and ``second`` (epoch seconds, null if the body is malformed)."""
    return messages_df.withColumns(
        {
            "message": parse_alert_message("message_body"),
            "second": epoch_seconds(parse_alert_time("message_body")),
        }
    )


class HourlyAlertCounter:
    """Counts alerts and distinct alert times per message and hour. Malformed bodies go to ``quarantine``."""

    def __init__(self, spark: SparkSession, run: StreamingRun):
        self._run = run
        schema = "message STRING, hour BIGINT, n_messages BIGINT, seconds ARRAY<BIGINT>"
        day = expr(floor_div("hour", 24))
        self._hours = AppendOnlyTable(
            spark, f"{run.out}/hourly_alerts", schema, ["message", "hour"], day=day
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{run.out}/malformed_alerts", _MALFORMED_SCHEMA, ["message_id"]
        )

    def start(self, queue_df: DataFrame) -> StreamingQuery:
        return self._run.start(
            "hourly_alerts",
            _parse_messages(deduplicate_stream(queue_df, _MESSAGE_COLUMNS)),
            self._count,
            stateful=True,
        )

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.write(batch_df.filter("second IS NULL"), batch_id)
        incoming_df = batch_df.filter("second IS NOT NULL").select(
            "message",
            "second",
            *to_aliased_columns(hour=floor_div("second", HOUR_S), n_messages="1L"),
        )
        stored_df = (
            self._hours.read_matching(incoming_df, before=batch_id)
            .selectExpr("*", "posexplode(seconds) AS (nth, second)")
            .selectExpr("message", "second", "hour", "if(nth = 0, n_messages, 0)")
        )
        hourly_groups = incoming_df.union(stored_df).groupBy(*self._hours.keys)
        self._hours.write(
            hourly_groups.agg(
                *to_aliased_columns(
                    n_messages="sum(n_messages)", seconds="collect_set(second)"
                )
            ),
            batch_id,
        )

    def counts(self) -> DataFrame:
        hour_start = from_epoch("hour", "HOUR").alias("hour_start")
        return self._hours.read().select(
            "message",
            hour_start,
            "n_messages",
            *to_aliased_columns(n_times="bigint(size(seconds))"),
        )


class AlertCooldown:
    """Emits each message at most once per ``cooldown_s``, based on the event time in its body.

    The table has one row per message and second with alerts, recording the time of the emitted alert that
    covers them. A late alert can invalidate later decisions, so each micro-batch recomputes them from the last
    emitted alert that could affect its earliest event. Earlier day partitions are not read.
    """

    def __init__(
        self, spark: SparkSession, run: StreamingRun, cooldown_s: int = COOLDOWN_S
    ):
        self._run, self._wait_s = run, cooldown_s
        schema = "message STRING, second BIGINT, message_id BIGINT, n_alerts BIGINT, kept_at BIGINT"
        day = expr(floor_div("second", DAY_S))
        self._decisions = AppendOnlyTable(
            spark, f"{run.out}/cooldown", schema, ["message", "second"], day=day
        )

    def start(self, queue_df: DataFrame) -> StreamingQuery:
        alerts_df = deduplicate_stream(
            _parse_messages(queue_df).filter("second IS NOT NULL"),
            ["message", "second", "message_id"],
        )
        return self._run.start("cooldown", alerts_df, self._decide, stateful=True)

    def _decide(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = batch_df.withColumn("n_alerts", lit(1))
        if self._decisions.exists() and not batch_df.isEmpty():
            earliest_lookup = Lookup.of(
                batch_df.groupBy("message").agg(
                    *to_aliased_columns(earliest="min(second)")
                )
            )
            first_day = (
                earliest_lookup.rows.agg(F.min("earliest")).first()[0] - self._wait_s
            ) // DAY_S
            stored_df = earliest_lookup.join(
                self._decisions.read_where(lambda day: int(day) >= first_day, batch_id),
                ["message"],
            )
            alerts_df = alerts_df.union(
                stored_df.filter(f"kept_at > earliest - {self._wait_s}").select(
                    *alerts_df.columns
                )
            )
        per_second_df = alerts_df.groupBy("message", "second").agg(
            *to_aliased_columns(message_id="min(message_id)", n_alerts="sum(n_alerts)")
        )
        self._decisions.write(
            assign_covering_alerts(per_second_df, self._wait_s), batch_id
        )

    def kept(self) -> DataFrame:
        cooldown_groups = self._decisions.read().groupBy(
            "message", from_epoch("kept_at").alias("hit_time")
        )
        emitted_df = cooldown_groups.agg(
            *to_aliased_columns(
                message_id="min_by(message_id, second)",
                n_suppressed="sum(n_alerts) - 1",
            )
        )
        return emitted_df.select("message_id", "message", "hit_time", "n_suppressed")
