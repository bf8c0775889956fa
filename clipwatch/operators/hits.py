"""Parsing and formatting of hit files: headerless CSV of recording start, minute, second and score, highest score first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, split, when

from clipwatch.functions.alerts import alert_id, format_alert_text
from clipwatch.functions.columns import to_aliased_columns
from clipwatch.functions.times import air_time, format_time, local_time
from clipwatch.operators.catalog import MISSION_RECORDING_KEY, parse_result_names
from clipwatch.operators.missions import DECIMAL_PATTERN, Missions
from clipwatch.operators.ordering import first_row

PARSED_HIT_SCHEMA = (
    "recorded_at TIMESTAMP_NTZ, minute BIGINT, second DOUBLE, score DOUBLE"
)
LATEST_RESULT_ORDER = "scored_at DESC, result_path DESC"

_WHITESPACE_PATTERN = r"[ \t\r]*"
_HIT_LINE_PATTERN = rf"^[^,]*(?:,{_WHITESPACE_PATTERN}{DECIMAL_PATTERN}{_WHITESPACE_PATTERN}){{3}}(?:,|\z)"
_MAX_OFFSET = 1_000_000


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode ``csv_text`` into one row per non-blank ``line``, with a 1-based ``line_no``."""
    lines = files.selectExpr(
        "* EXCEPT (csv_text)", r"posexplode(split(csv_text, '\n')) AS (line_no, line)"
    )
    return lines.filter(r"btrim(line, ' \t\r') != ''").withColumn(
        "line_no", expr("line_no + 1")
    )


def parse_hit_lines(files: DataFrame) -> DataFrame:
    """Parse each row of ``explode_lines`` into a ``valid`` flag and ``minute``, ``second`` and ``score`` (null if invalid)."""
    is_well_formed = col("line").rlike(_HIT_LINE_PATTERN)
    with_fields = explode_lines(files).withColumn(
        "_fields", when(is_well_formed, split("line", ",", 5))
    )
    # The generator blocks predicate pushdown, which would otherwise re-parse the line for each filter.
    casts_sql = ", ".join(
        f"try_cast(_fields[{field_idx}] AS DOUBLE)" for field_idx in (1, 2, 3)
    )
    parsed = with_fields.selectExpr(
        "* EXCEPT (_fields)",
        f"inline(array(struct({casts_sql}))) AS (minute, second, score)",
    )
    is_valid_sql = f"""(greatest(abs(minute), abs(second)) < {_MAX_OFFSET} AND minute = rint(minute)
                     AND abs(score) < double('inf')) IS TRUE"""
    return parsed.withColumn("valid", expr(is_valid_sql)).selectExpr(
        "* EXCEPT (minute, second, score)",
        "bigint(if(valid, minute, NULL)) AS minute",
        "if(valid, second, NULL) AS second",
        "if(valid, score, NULL) AS score",
    )


def latest_results(result_files: DataFrame, missions: Missions) -> DataFrame:
    """Return the latest result file (``result_path``, ``scored_at``, ``csv_text``) per mission and recording."""
    mission_files = missions.owning(parse_result_names(result_files))
    results = mission_files.withColumnsRenamed(
        {"file_path": "result_path", "modified_at": "scored_at"}
    )
    return first_row(results, MISSION_RECORDING_KEY, LATEST_RESULT_ORDER)


def _best_per_minute(lines: DataFrame) -> DataFrame:
    return first_row(lines, [*MISSION_RECORDING_KEY, "minute"], "score DESC, line_no")


def hit_history(result_files: DataFrame, missions: Missions) -> DataFrame:
    """Return the hits in the latest result file per mission and recording, using a single shuffle.

    Duplicate minutes within a file are resolved by keeping the highest-scoring line.
    """
    valid_lines = parse_hit_lines(latest_results(result_files, missions)).filter(
        "valid"
    )
    return _best_per_minute(valid_lines).select(
        *MISSION_RECORDING_KEY, "minute", "second", "score", "result_path"
    )


def prefer_stored_hits(history: DataFrame, stored_hits: DataFrame) -> DataFrame:
    """Replace a recording's ``hit_history`` rows with the ``stored_hits`` a pass wrote to the hits table, if any.

    A result file yields one hit per minute, whereas the table has one per bin, regardless of bin width.
    """
    stored_keys = stored_hits.select(*MISSION_RECORDING_KEY).distinct()
    return history.join(stored_keys, MISSION_RECORDING_KEY, "left_anti").unionByName(
        stored_hits.select(*history.columns)
    )


def nest_hits(results: DataFrame) -> DataFrame:
    """Replace the ``csv_text`` of ``latest_results`` with a ``hits`` array, using the same rules as ``hit_history``."""
    # Append an invalid sentinel line so that empty result files still produce a row.
    lines = parse_hit_lines(
        results.withColumn("csv_text", expr(r"concat_ws('\n', csv_text, 'end')"))
    )
    grouped = _best_per_minute(lines).groupBy(
        *MISSION_RECORDING_KEY, "result_path", "scored_at"
    )
    return grouped.agg(
        *to_aliased_columns(
            hits="collect_list(struct(minute, second, score)) FILTER (WHERE valid)"
        )
    )


def with_alert_text(
    hits: DataFrame, missions: Missions, *mission_columns: str
) -> DataFrame:
    """Add ``aired_at``, the local ``hit_time`` and, for a hit strictly above its threshold, the alert's ``body``."""
    return (
        missions.attach(hits, "threshold", "hour_offset", "message", *mission_columns)
        .withColumn("aired_at", air_time("recorded_at", "minute", "second"))
        .withColumn("hit_time", local_time("aired_at", "hour_offset"))
        .withColumn(
            "body",
            when(
                expr("score > threshold AND NOT isnan(score)"),
                format_alert_text("message", "hit_time"),
            ),
        )
        .drop("threshold", "hour_offset", "message")
    )


def select_alerts(hits: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Keep the hits that have a ``body`` and add an ``alert_id`` derived only from ``id_columns``."""
    return hits.filter("body IS NOT NULL").withColumn("alert_id", alert_id(*id_columns))


def format_hit_files(hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Serialize each group's top hits, ordered by ``rank``, into the ``file_bytes`` of a hit file."""
    formatted_fields = [
        expr(f"string({name})") for name in ("minute", "second", "score")
    ]
    lines = hits.withColumn(
        "line", concat_ws(",", format_time("recorded_at"), *formatted_fields)
    )
    text_sql = (
        r"array_join(sort_array(collect_list(struct(rank, line))).line, '\n') || '\n'"
    )
    return lines.groupBy(*keys).agg(
        *to_aliased_columns(file_bytes=f"binary({text_sql})")
    )
