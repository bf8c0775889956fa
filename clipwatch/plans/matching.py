"""Jobs that search precomputed ``feature_frames`` for the clips in ``signature_frames``.

See ``clipwatch.operators.matching`` for the definitions of lag and score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.kernels.linear import DECIMALS
from clipwatch.operators import matching
from clipwatch.operators.frames import (
    LABELLED_SOURCE,
    deduplicate_frames_with_counts,
    frame_blocks,
    frame_validation_error,
)
from clipwatch.operators.ordering import number_rows
from clipwatch.operators.signatures import (
    SIGNATURE_KEYS,
    TemplateLibrary,
    time_stretch_templates,
    frame_templates,
    drop_zero_variance_axes,
)
from clipwatch.operators.suppression import suppress_non_maxima
from clipwatch.plans._shared import read_labelled_frames
from clipwatch.session import output_folder, pin
from clipwatch.sources.inputs import InputSource, read_input
from clipwatch.sources.tables import write_table

_PAIR_KEYS = ["series_id", "signature_id"]
_SPEEDS = (90, 95, 100, 105, 110)


def _load_templates(
    spark: SparkSession, data: InputSource, n_components: int = 1
) -> DataFrame:
    return frame_templates(read_input(spark, data, "signature_frames"), n_components)


def _load_blocks(
    spark: SparkSession, data: InputSource, library: TemplateLibrary
) -> DataFrame:
    return frame_blocks(
        read_input(spark, data, "feature_frames"), overlap=library.reach
    )


def cross_correlate(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute the cross-correlation score at every lag for each series-signature pair."""
    library = TemplateLibrary(_load_templates(spark, data))
    return matching.lag_scores(_load_blocks(spark, data, library), library)


def peak_per_minute(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find the highest-scoring lag per minute for each series-signature pair."""
    library = TemplateLibrary(_load_templates(spark, data))
    peaks = matching.best_per_minute(
        matching.block_peaks(_load_blocks(spark, data, library), library), _PAIR_KEYS
    )
    return matching.with_second(peaks).select(
        *_PAIR_KEYS, "minute", "lag", "second", "score"
    )


def match_feature_frames(
    spark: SparkSession, data: InputSource, out: str | None = None
) -> DataFrame:
    """Rank the 20 best minutes of each signature in each series. Stores ``frame_hits`` and ``quarantined_frames``."""
    out = output_folder(spark, out)
    invalid_frames = read_labelled_frames(spark, data).filter(
        frame_validation_error().isNotNull()
    )
    write_table(
        deduplicate_frames_with_counts(invalid_frames, LABELLED_SOURCE),
        f"{out}/quarantined_frames",
    )
    hits = matching.top_hits(peak_per_minute(spark, data), _PAIR_KEYS)
    return write_table(
        hits.select(*_PAIR_KEYS, "rank", "lag", "minute", "second", "score"),
        f"{out}/frame_hits",
    )


def explain_best_hits(spark: SparkSession, data: InputSource) -> DataFrame:
    """Decompose each pair's best score into per-frame products to show which parts of the clip contributed."""
    library = TemplateLibrary(drop_zero_variance_axes(_load_templates(spark, data)))
    return matching.best_lag_products(pin(_load_blocks(spark, data, library)), library)


def normalized_match(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find each minute's best lag by normalised correlation (-1 to 1), so one threshold applies to all signatures."""
    library = TemplateLibrary(_load_templates(spark, data))
    peaks = matching.correlation_peaks(_load_blocks(spark, data, library), library)
    return matching.best_per_minute(peaks, _PAIR_KEYS).withColumnRenamed(
        "score", "correlation"
    )


def multi_axis_match(
    spark: SparkSession, data: InputSource, n_components: int = 2
) -> DataFrame:
    """Rank each pair's top 20 minutes on multiple principal axes to distinguish clips that are similar on the first."""
    library = TemplateLibrary(
        drop_zero_variance_axes(_load_templates(spark, data, n_components))
    )
    peaks = matching.best_per_minute(
        matching.multi_axis_peaks(_load_blocks(spark, data, library), library),
        _PAIR_KEYS,
    )
    return matching.top_hits(peaks, _PAIR_KEYS).select(
        *_PAIR_KEYS, "rank", "lag", "minute", "score", "first_axis_score"
    )


def tempo_tolerant_match(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find each minute's best lag at playback speeds of 90-110%, for stations that time-stretch their adverts."""
    library = TemplateLibrary(
        time_stretch_templates(_load_templates(spark, data), SIGNATURE_KEYS, _SPEEDS),
        [*SIGNATURE_KEYS, "speed"],
    )
    peaks = matching.block_peaks(_load_blocks(spark, data, library), library)
    best_peaks = matching.best_per_minute(
        peaks, _PAIR_KEYS, "score DESC, abs(speed - 100), speed, lag"
    )
    return best_peaks.select(*_PAIR_KEYS, "minute", "speed", "lag", "score")


def separate_peaks(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find and rank distinct plays, even within the same minute, as high-scoring lags at least one clip length apart."""
    library = TemplateLibrary(_load_templates(spark, data), [*SIGNATURE_KEYS, "span"])
    plays = suppress_non_maxima(
        matching.strong_lags(_load_blocks(spark, data, library), library), _PAIR_KEYS
    )
    ranked_plays = number_rows(plays, _PAIR_KEYS, [desc("score"), "lag"], "n_better")
    return ranked_plays.select(
        *_PAIR_KEYS, "lag", "score", *to_aliased_columns(rank="int(n_better + 1)")
    )


def approx_best_match(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate each pair's best lag without scoring every lag. May occasionally miss the true best match."""
    library = TemplateLibrary(_load_templates(spark, data))
    return matching.best_lags(_load_blocks(spark, data, library), library, screen=True)


def refine_signatures(
    spark: SparkSession,
    data: InputSource,
    min_score_ratio: float = 0.6,
    iterations: int = 3,
) -> DataFrame:
    """Refine each signature by iteratively averaging it with its best match in every series that contains it."""
    library = TemplateLibrary(drop_zero_variance_axes(_load_templates(spark, data)))
    refined_templates = matching.refine_templates(
        pin(_load_blocks(spark, data, library)), library, min_score_ratio, iterations
    )
    frames = refined_templates.selectExpr("*", "posexplode(values[0]) AS (j, value)")
    return frames.select(
        *SIGNATURE_KEYS,
        *to_aliased_columns(
            frame_idx="frame_idx[j]", value=f"round(value, {DECIMALS})"
        ),
        "n_members",
    )
