"""Template matching on plain numeric time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.operators.frames import frame_blocks
from clipwatch.operators.matching import best_per_minute, block_peaks, top_hits
from clipwatch.operators.ordering import number_rows
from clipwatch.operators.signatures import (
    SIGNATURE_KEYS,
    TemplateLibrary,
    fit_templates,
)
from clipwatch.sources.inputs import InputSource, read_input

_SERIES_KEYS = ["event_type"]
_ORDER_COLUMNS = ["ts", "event_id", "value"]


def match_event_series(
    spark: SparkSession,
    data: InputSource,
    pattern_type: str = "purchase",
    pattern_start: int = 50,
    pattern_length: int = 32,
    threshold: float = 1000.0,
) -> DataFrame:
    """Search each event type's values for matches to a subsequence taken from ``pattern_type``.

    Reads ``events``. Each event is one step, treated as one second. Returns the 20 top-scoring minutes per type.
    """
    events = read_input(spark, data, "events").filter(
        "event_type IS NOT NULL AND ts IS NOT NULL AND abs(value) < double('inf')"
    )
    source_events = events.filter(col("event_type") == pattern_type)
    subsequence = (
        source_events.orderBy(*_ORDER_COLUMNS)
        .offset(pattern_start)
        .limit(pattern_length)
    )
    values_sql = f"sort_array(collect_list(struct({', '.join(_ORDER_COLUMNS)}))).value"
    pattern = subsequence.groupBy(*to_aliased_columns(signature_id="event_type")).agg(
        *to_aliased_columns(frame_idx="sequence(0, count(*) - 1)", features=values_sql)
    )
    library = TemplateLibrary(fit_templates(pattern, SIGNATURE_KEYS))

    # Duplicate events are interchangeable. A unique tiebreaker lets them be split across tasks, which avoids skew.
    events_with_id = events.withColumn("copy", monotonically_increasing_id())
    numbered_events = number_rows(
        events_with_id, _SERIES_KEYS, [*_ORDER_COLUMNS, "copy"], "step"
    )
    frames = numbered_events.select(
        *_SERIES_KEYS, *to_aliased_columns(frame_idx="step", features="array(value)")
    )
    blocks = frame_blocks(frames, _SERIES_KEYS, library.reach, width=1)
    peaks = best_per_minute(
        block_peaks(blocks, library, _SERIES_KEYS, steps_per_second=1, decimals=4),
        _SERIES_KEYS,
    )
    hits = top_hits(peaks, _SERIES_KEYS).select(
        *_SERIES_KEYS, "rank", "lag", "minute", "score"
    )
    return hits.withColumn("is_alert", col("score") > threshold)
