"""Alert rate limiting: after an alert is sent, alerts with the same message are suppressed for a cooldown period."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clipwatch.functions.columns import floor_div, to_aliased_columns
from clipwatch.functions.times import DAY_S
from clipwatch.operators.rows import ColumnBatch, map_rows
from clipwatch.session import pin

COOLDOWN_S = 60


def assign_covering_alerts(
    alert_counts_df: DataFrame, cooldown_s: int = COOLDOWN_S, bucket_s: int = DAY_S
) -> DataFrame:
    """For each message and second with alerts, find the time of the sent alert whose cooldown covers them.

    ``alert_counts_df`` has one row per ``message`` and ``second``, with its lowest ``message_id`` and ``n_alerts``.
    The result adds ``kept_at``: the row's own second if at least ``cooldown_s`` seconds have passed since the last
    sent alert, and that alert's second otherwise.

    Each decision depends on the previous one, so alerts are bucketed by time to avoid processing a high-volume
    message in a single task. Each bucket precomputes its last sent alert for every possible first sent alert.
    A sequential scan of these small summaries gives each bucket its initial state, and the buckets then run in parallel.
    """
    grouped = alert_counts_df.groupBy(
        "message", *to_aliased_columns(bucket=floor_div("second", bucket_s))
    )
    buckets_df = pin(
        grouped.agg(
            *to_aliased_columns(
                alerts="sort_array(collect_list(struct(second, message_id, n_alerts)))"
            )
        )
    )
    first_sent_candidates_sql = f"""filter(alerts.second, (second, i) ->
                         i = 0 OR get(alerts, i - 1).second < bucket * {bucket_s} + {cooldown_s})"""
    last_sent_sql = f"aggregate(alerts.second, opener, (kept, second) -> if(second >= kept + {cooldown_s}, second, kept))"
    summaries_df = (
        buckets_df.withColumn("openers", expr(first_sent_candidates_sql))
        .withColumn("closers", expr(f"transform(openers, opener -> {last_sent_sql})"))
        .groupBy("message")
        .agg(
            *to_aliased_columns(
                summaries="sort_array(collect_list(struct(bucket, openers, closers)))"
            )
        )
    )

    def compute_initial_states(summaries: pa.StructArray) -> Iterator[ColumnBatch]:
        last_sent_at = None
        for summary in summaries.to_pylist():
            yield {"bucket": summary["bucket"], "kept_before": last_sent_at}
            candidate_idx = (
                0
                if last_sent_at is None
                else bisect_left(summary["openers"], last_sent_at + cooldown_s)
            )
            if candidate_idx < len(summary["closers"]):
                last_sent_at = summary["closers"][candidate_idx]

    def apply_cooldown(
        alerts: pa.StructArray, last_sent_at: int | None
    ) -> Iterator[ColumnBatch]:
        columns = {
            name: alerts.field(name).to_numpy()
            for name in ("second", "message_id", "n_alerts")
        }
        sent_times = []
        for second in columns["second"].tolist():
            if last_sent_at is None or second >= last_sent_at + cooldown_s:
                last_sent_at = second
            sent_times.append(last_sent_at)
        yield {**columns, "kept_at": np.array(sent_times)}

    initial_states_df = map_rows(
        summaries_df,
        compute_initial_states,
        "bucket BIGINT, kept_before BIGINT",
        keep=["message"],
        inputs=["summaries"],
    )
    return map_rows(
        buckets_df.join(initial_states_df, ["message", "bucket"]),
        apply_cooldown,
        "second BIGINT, message_id BIGINT, n_alerts BIGINT, kept_at BIGINT",
        keep=["message"],
        inputs=["alerts", "kept_before"],
    )
