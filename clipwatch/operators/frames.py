"""Validation of feature frames and their grouping into blocks for numeric processing.

*Frames* are rows with a series key, ``frame_idx`` and ``features``. A *block* is a single row holding a series'
frames in [``start``, ``stop``): their unordered ``frame_idx``, their flattened ``features`` and the ``mean``
vector of the whole series. Blocks let a series of any length be distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from clipwatch.functions.columns import floor_div, to_aliased_columns
from clipwatch.functions.vectors import difference, is_finite, aggregate_elementwise
from clipwatch.kernels.signal import N_CEPSTRA

WIDTH = N_CEPSTRA
SERIES = ("series_id",)
LABELLED_SOURCE = ("label", "source_id")

BLOCK_FRAMES_SETTING = "spark.clipwatch.blockFrames"
_BLOCK_FRAMES = 4096
_STRIPE_FRAMES = _BLOCK_FRAMES**2


def frame_validation_error(width: int = WIDTH) -> Column:
    """Return a frame's validation error, or null if its features are ``width`` finite numbers."""
    width_error = when(expr(f"NOT size(features) <=> {width}"), f"not {width} values")
    return width_error.when(~is_finite("features"), "a value is not a finite number")


def filter_valid_frames(frames: DataFrame, width: int = WIDTH) -> DataFrame:
    """Keep the frames whose features are ``width`` finite numbers. Does not deduplicate."""
    return frames.filter(f"size(features) = {width}").filter(is_finite("features"))


def deduplicate_frames_with_counts(
    frames: DataFrame, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Deduplicate frames, adding each frame's input row count ``n_rows`` and its validation ``error``."""
    deduplicated = frames.groupBy(*keys, "frame_idx").agg(
        *to_aliased_columns(features="first(features)", n_rows="count(*)")
    )
    return deduplicated.withColumn("error", frame_validation_error())


def frame_counts(deduplicated: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Aggregate ``deduplicate_frames_with_counts`` per series: row count, index range and valid, invalid and missing frames."""
    counts = deduplicated.groupBy(*keys).agg(
        *to_aliased_columns(
            n_rows="sum(n_rows)",
            n_frames="count_if(error IS NULL)",
            n_unusable="count(error)",
            first_idx="min(frame_idx) FILTER (WHERE error IS NULL)",
            last_idx="max(frame_idx) FILTER (WHERE error IS NULL)",
        )
    )
    return counts.withColumn("n_missing", expr("last_idx - first_idx + 1 - n_frames"))


def vector_mean(
    frames: DataFrame, keys: Sequence[str] = SERIES, width: int = WIDTH
) -> DataFrame:
    """Return ``n_frames`` and the ``mean`` vector of each series' valid, deduplicated frames."""
    deduplicated = filter_valid_frames(frames, width).dropDuplicates(
        [*keys, "frame_idx"]
    )
    return deduplicated.groupBy(*keys).agg(
        *to_aliased_columns(n_frames="count(*)"),
        aggregate_elementwise("avg", "features", width).alias("mean"),
    )


def block_size(df: DataFrame, overlap: int) -> int:
    return int(
        df.sparkSession.conf.get(
            BLOCK_FRAMES_SETTING, str(max(_BLOCK_FRAMES, 2 * overlap))
        )
    )


def assign_blocks(
    frames: DataFrame, keys: Sequence[str], overlap: int, width: int = WIDTH
) -> DataFrame:
    """Add the block bounds ``start`` and ``stop`` to each valid frame.

    A frame within ``overlap`` of the next block is also replicated to that block.
    """
    size = block_size(frames, overlap)
    starts_sql = f"explode(sequence({floor_div('frame_idx', size)} * {size}, frame_idx + {overlap}, {size}))"
    valid_frames = filter_valid_frames(frames, width).filter(
        " AND ".join(f"{key} IS NOT NULL" for key in [*keys, "frame_idx"])
    )
    return valid_frames.withColumn("start", expr(starts_sql)).withColumn(
        "stop", expr(f"start + {size}")
    )


def _collect_blocks(
    frames: DataFrame, keys: Sequence[str], overlap: int, width: int
) -> DataFrame:
    # collect_set deduplicates before and after the shuffle, so duplicates cannot grow a group beyond its block.
    grouped = assign_blocks(frames, keys, overlap, width).groupBy(
        *keys, "start", "stop"
    )
    return grouped.agg(
        *to_aliased_columns(frames="collect_set(struct(frame_idx, features))")
    )


def _with_mean(blocks: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Add each series' mean. Only partial sums are shuffled (per block, then per stripe), not the frames."""
    block_keys = [*keys, "start", "stop"]
    sum_columns = ["n", *(f"s{dim}" for dim in range(width))]
    terms = ["1", *(f"features[{dim}]" for dim in range(width))]
    series_window = f"OVER (PARTITION BY {', '.join(keys)})"
    mean_sql = ", ".join(
        f"sum({name}) {series_window} / sum(n) {series_window}"
        for name in sum_columns[1:]
    )
    means = (
        blocks.selectExpr(*block_keys, "inline(frames)")
        .groupBy(*block_keys)
        .agg(
            *(
                expr(f"sum({term}) FILTER (WHERE frame_idx >= start) AS {name}")
                for term, name in zip(terms, sum_columns)
            )
        )
        .groupBy(*keys, expr(f"start div {_STRIPE_FRAMES}"))
        .agg(
            *to_aliased_columns(
                blocks="collect_list(struct(start, stop))",
                **{name: f"sum({name})" for name in sum_columns},
            )
        )
        .selectExpr(*keys, "blocks", f"array({mean_sql}) AS mean")
        .selectExpr(*keys, "inline(blocks)", "mean")
    )
    return blocks.join(means.hint("shuffle_hash"), block_keys)


def frame_blocks(
    frames: DataFrame,
    keys: Sequence[str] = SERIES,
    overlap: int = 0,
    width: int = WIDTH,
    with_mean: bool = True,
) -> DataFrame:
    """Group valid frames into blocks, each including the ``overlap`` frames before its start."""
    collected = _collect_blocks(frames, keys, overlap, width)
    blocks = _with_mean(collected, keys, width) if with_mean else collected
    return blocks.selectExpr(
        "* EXCEPT (frames)", "frames.frame_idx", "flatten(frames.features) AS features"
    )


def center_features(
    frames: DataFrame, keys: Sequence[str] = SERIES, width: int = WIDTH
) -> DataFrame:
    """Deduplicate valid frames and subtract the series' mean vector from their features."""
    frames_with_mean = _with_mean(
        _collect_blocks(frames, keys, 0, width), keys, width
    ).selectExpr(*keys, "mean", "inline(frames)")
    return frames_with_mean.select(
        *keys, "frame_idx", difference("features", "mean", width).alias("features")
    )


def label_frames(series_frames: DataFrame, signature_frames: DataFrame) -> DataFrame:
    """Union series and signature frames, keyed by ``label`` (0 for series, 1 for signatures) and ``source_id``."""
    labelled_series = series_frames.selectExpr(
        "0 AS label", "series_id AS source_id", "frame_idx", "features"
    )
    return labelled_series.union(
        signature_frames.selectExpr("1", "signature_id", "frame_idx", "features")
    )
