"""Cross-correlation of frame blocks with a template library.

A series and a signature are each mean-centered and projected onto the signature's first axis, giving
x and g. The *score* at a *lag* is the sum of ``x[lag + j] * g[j]`` over the available frames, divided
by the signature's frame count. It is not normalized by energy. Each lag of a template is computed in
exactly one block, using a partitioned FFT regardless of template length. Tasks pre-aggregate each block's
scores as far as possible, and Spark merges the per-block results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit, sort_array, struct

from clipwatch.functions.columns import floor_div, to_aliased_columns, round_fast
from clipwatch.functions.times import FRAMES_PER_SECOND, second_in_minute
from clipwatch.functions.vectors import dot
from clipwatch.kernels.alignment import Alignment, Block, Template, find_minute_peaks
from clipwatch.kernels.linear import DECIMALS, round_half_up
from clipwatch.operators.frames import SERIES, WIDTH, block_size
from clipwatch.operators.ordering import first_row, top_rows
from clipwatch.operators.rows import ColumnBatch, map_rows
from clipwatch.operators.signatures import TemplateLibrary
from clipwatch.session import pin

# Number of per-minute peaks kept as hits for each recording and signature.
HITS_PER_PAIR = 20
BEST_SCORE_ORDER = "score DESC, lag"
BLOCK_FIELDS = ("start", "stop", "frame_idx", "features", "mean")
PEAK_SCHEMA = "minute BIGINT, lag BIGINT, score DOUBLE"

# A lag counts as a play if its score exceeds this fraction of the signature's self-score.
PLAY_SCORE_RATIO = 0.5

_MIN_VARIANCE = 1e-6
_LAGS_PER_GROUP = 4096
_FRAMES_PER_PART = 16_384


class LagScores(NamedTuple):
    """A batch of ascending ``lags`` for a series-signature pair, with per-term ``sums`` and signature statistics."""

    lags: np.ndarray
    sums: Sequence[np.ndarray]
    n_frames: int
    self_score: float


def _compute_scores(
    alignment: Alignment, terms: Sequence[Callable[[Alignment], np.ndarray]]
) -> LagScores:
    overlapping = alignment.reached()
    template = alignment.template
    sums = [term(alignment)[overlapping] for term in terms]
    return LagScores(
        alignment.lags[overlapping], sums, template.n_frames, template.self_score
    )


def _make_aligner(
    library: TemplateLibrary, func: Callable[..., ColumnBatch | None]
) -> Callable[..., Iterator[ColumnBatch]]:
    """Build an executor-side function that applies ``func`` to a block's alignment with each template in a bank."""
    unpack = library.unpacker(Template)
    margin = library.reach
    first_key = library.keys[0]

    def align(
        bank,
        signatures,
        selected_keys,
        start,
        stop,
        frame_idx,
        features,
        mean,
        *extra_inputs,
    ) -> Iterator[ColumnBatch]:
        block = Block(
            start, stop, frame_idx, features.reshape(len(frame_idx), -1) - mean, margin
        )
        selected_keys = (
            None if selected_keys is None else set(selected_keys.to_pylist())
        )
        for key, template in unpack(bank, signatures):
            if selected_keys is None or key[first_key] in selected_keys:
                alignment = Alignment(block, template)
                if len(alignment.lags) and (batch := func(alignment, *extra_inputs)):
                    yield key | batch

    return align


def map_alignments(
    blocks: DataFrame,
    library: TemplateLibrary,
    func: Callable[..., ColumnBatch | None],
    schema: str,
    keys: Sequence[str] = SERIES,
    *,
    inputs: Sequence[str] = (),
    only: str | None = None,
) -> DataFrame:
    """Call ``func(alignment, *inputs)`` for each block and template, with ``map_rows`` semantics.

    ``only`` names an array column that restricts a block to the templates with those keys. If ``blocks``
    has an ``error`` column, it is propagated to the result and rows with an error pass through.
    """
    align = _make_aligner(library, func)

    def align_blocks(blocks_with_banks: DataFrame) -> DataFrame:
        return map_rows(
            blocks_with_banks.withColumn(
                "_wanted", expr(only or "cast(NULL AS ARRAY<STRING>)")
            ),
            align,
            f"{library.key_schema}, {schema}",
            keep=keys,
            inputs=["bank", "signatures", "_wanted", *BLOCK_FIELDS, *inputs],
            failures="error" in blocks.columns,
        )

    return library.sweep(blocks, align_blocks, only)


def map_scores(
    blocks: DataFrame,
    library: TemplateLibrary,
    func: Callable[[LagScores], ColumnBatch | None],
    schema: str,
    keys: Sequence[str] = SERIES,
    *,
    terms: Sequence[Callable[[Alignment], np.ndarray]] = (Alignment.raw_scores,),
    only: str | None = None,
    screen: bool = False,
) -> DataFrame:
    """Call ``func`` on batches of the lags at which a series and a signature overlap. Each lag is in exactly one batch.

    Each of the ``terms`` is a sum over a template's frames. For an unsplit signature, the sum is completed within one
    task, and ``screen`` prunes unlikely lags using a coarse match. For a signature split into widely separated
    templates, the partial sums are aggregated by lag in a shuffle.
    """
    term_columns = [f"term{i}" for i in range(len(terms))]
    pair_keys = [*keys, *library.keys]

    def compute_screened_scores(alignment: Alignment) -> LagScores:
        lags, sums = alignment.screened()
        return LagScores(
            lags, [sums], alignment.template.n_frames, alignment.template.self_score
        )

    def apply_to_unsplit(alignment: Alignment) -> ColumnBatch | None:
        scores = alignment.template.is_whole and (
            compute_screened_scores(alignment)
            if screen
            else _compute_scores(alignment, terms)
        )
        return func(scores) if scores and len(scores.lags) else None

    def compute_partial_sums(alignment: Alignment) -> ColumnBatch | None:
        if alignment.template.is_whole:
            return None
        lags, sums, n_frames, energy = _compute_scores(alignment, terms)
        return {
            "n_frames": n_frames,
            "energy": energy,
            "lag": lags,
            **dict(zip(term_columns, sums)),
        }

    def apply_to_totals(
        n_frames: int, energy: float, lags: np.ndarray, *sums: np.ndarray
    ) -> Iterator[ColumnBatch]:
        return filter(None, [func(LagScores(lags, sums, n_frames, energy))])

    unsplit_results = map_alignments(
        blocks, library, apply_to_unsplit, schema, keys, only=only
    )
    if not library.has_split_signatures:
        return unsplit_results
    partial_schema = ", ".join(
        [
            "n_frames BIGINT, energy DOUBLE, lag BIGINT",
            *(f"{name} DOUBLE" for name in term_columns),
        ]
    )
    totals = (
        map_alignments(blocks, library, compute_partial_sums, partial_schema, keys)
        .groupBy(*pair_keys, "n_frames", "energy", "lag")
        .agg(*(F.sum(name).alias(name) for name in term_columns))
        .groupBy(
            *pair_keys, "n_frames", "energy", expr(floor_div("lag", _LAGS_PER_GROUP))
        )
        .agg(sort_array(collect_list(struct("lag", *term_columns))).alias("group"))
        .select(
            *pair_keys,
            "n_frames",
            "energy",
            *(f"group.{name}" for name in ["lag", *term_columns]),
        )
    )
    inputs = ["n_frames", "energy", "lag", *term_columns]
    return unsplit_results.unionByName(
        map_rows(totals, apply_to_totals, schema, keep=pair_keys, inputs=inputs)
    )


def _centred_frame_sql(index_sql: str) -> str:
    return f"array({', '.join(f'features[({index_sql}) * {WIDTH} + {dim}] - mean[{dim}]' for dim in range(WIDTH))})"


def project_frames(
    blocks: DataFrame, library: TemplateLibrary, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Project each centered frame onto every model's axes as ``pc1`` and ``pc2`` (null for single-axis models)."""

    def project(blocks_with_banks: DataFrame) -> DataFrame:
        return (
            blocks_with_banks.selectExpr(
                *keys,
                "signatures",
                "features",
                "mean",
                "posexplode(frame_idx) AS (row, frame_idx)",
            )
            .selectExpr(
                *keys,
                "frame_idx",
                "signatures",
                f"{_centred_frame_sql('row')} AS frame",
            )
            .selectExpr(*keys, "frame_idx", "frame", "inline(signatures)")
            .select(
                *keys,
                *library.keys,
                "frame_idx",
                round_fast(dot("frame", "axes[0]", WIDTH), DECIMALS).alias("pc1"),
                round_fast(dot("frame", "get(axes, 1)", WIDTH), DECIMALS).alias("pc2"),
            )
        )

    return library.sweep(blocks, project)


def lag_scores(
    blocks: DataFrame, library: TemplateLibrary, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Return the ``score`` of every ``lag`` with at least one overlapping frame."""

    def to_score_batch(scores: LagScores) -> ColumnBatch:
        return {"lag": scores.lags, "score": round_half_up(scores.sums[0])}

    return map_scores(blocks, library, to_score_batch, "lag BIGINT, score DOUBLE", keys)


def strong_lags(
    blocks: DataFrame, library: TemplateLibrary, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Return the rows of ``lag_scores`` whose score exceeds the play threshold."""

    def filter_plays(scores: LagScores) -> ColumnBatch:
        values = round_half_up(scores.sums[0])
        is_play = values > PLAY_SCORE_RATIO * scores.self_score
        return {"lag": scores.lags[is_play], "score": values[is_play]}

    return map_scores(blocks, library, filter_plays, "lag BIGINT, score DOUBLE", keys)


def _find_peaks(
    scores: LagScores,
    steps_per_second: int | Fraction,
    bin_seconds: int,
    decimals: int = DECIMALS,
) -> ColumnBatch:
    values = round_half_up(scores.sums[0], decimals)
    minutes, peak_idx = find_minute_peaks(
        scores.lags, values, steps_per_second, bin_seconds
    )
    return {"minute": minutes, "lag": scores.lags[peak_idx], "score": values[peak_idx]}


def block_peaks(
    blocks: DataFrame,
    library: TemplateLibrary,
    keys: Sequence[str] = SERIES,
    *,
    only: str | None = None,
    steps_per_second: int | Fraction = FRAMES_PER_SECOND,
    bin_seconds: int = 60,
    decimals: int = DECIMALS,
) -> DataFrame:
    """Return the best ``lag``, with its ``score`` and ``minute``, per block and time bin.

    The peaks are final for a recording, which is a single block. Otherwise, reduce them with ``best_per_minute``.
    """
    find_peaks = partial(
        _find_peaks,
        steps_per_second=steps_per_second,
        bin_seconds=bin_seconds,
        decimals=decimals,
    )
    return map_scores(blocks, library, find_peaks, PEAK_SCHEMA, keys, only=only)


def _parts(
    start: int, stop: int, frame_idx: np.ndarray, features: np.ndarray, overlap: int
) -> Iterator[tuple]:
    """Split a block of sorted frames into sub-block views, each including the ``overlap`` frames before its start."""
    frames = features.reshape(len(frame_idx), -1)
    part_size = max(_FRAMES_PER_PART, 4 * overlap)
    split_points = [
        start,
        *frame_idx[part_size::part_size].clip(start, stop).tolist(),
        stop,
    ]
    for part_idx, bounds in enumerate(pairwise(split_points)):
        frame_slice = slice(
            max(part_idx * part_size - overlap, 0), (part_idx + 1) * part_size
        )
        yield *bounds, frame_idx[frame_slice], frames[frame_slice]


def make_peak_finder(
    library: TemplateLibrary, steps_per_second: int | Fraction, bin_seconds: int
) -> Callable[..., Iterator[ColumnBatch]]:
    """Build an executor-side function that computes ``block_peaks`` for one block. Requires unsplit signatures.

    The function takes a bank, its signatures, the selected keys (None for all) and the ``BLOCK_FIELDS`` with sorted
    frames. Matching copies the frames several times, so long blocks are processed in parts to limit memory use.
    """

    def find_alignment_peaks(alignment: Alignment) -> ColumnBatch | None:
        scores = _compute_scores(alignment, [Alignment.raw_scores])
        if not len(scores.lags):
            return None
        return _find_peaks(scores, steps_per_second, bin_seconds) | {
            "template": alignment.template
        }

    def merge_peaks(batches: list[ColumnBatch]) -> ColumnBatch:
        lags, scores = (
            np.concatenate([batch[name] for batch in batches])
            for name in ("lag", "score")
        )
        minutes, peak_idx = find_minute_peaks(
            lags, scores, steps_per_second, bin_seconds
        )
        return batches[0] | {
            "minute": minutes,
            "lag": lags[peak_idx],
            "score": scores[peak_idx],
        }

    align = _make_aligner(library, find_alignment_peaks)
    overlap = library.reach

    def find_block_peaks(
        bank, signatures, selected_keys, start, stop, frame_idx, features, mean
    ) -> Iterator[ColumnBatch]:
        batches_by_template: dict[Template, list[ColumnBatch]] = {}
        for part in _parts(start, stop, frame_idx, features, overlap):
            for batch in align(bank, signatures, selected_keys, *part, mean):
                batches_by_template.setdefault(batch.pop("template"), []).append(batch)
        return (
            merge_peaks(batches) if len(batches) > 1 else batches[0]
            for batches in batches_by_template.values()
        )

    return find_block_peaks


def multi_axis_peaks(
    blocks: DataFrame, library: TemplateLibrary, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Like ``block_peaks``, but with scores summed over all template axes. Adds ``first_axis_score``."""

    def sum_remaining_axes(alignment: Alignment) -> np.ndarray:
        return sum(
            map(alignment.raw_scores, range(1, len(alignment.template.axes))),
            np.zeros(len(alignment.lags)),
        )

    def find_peaks(scores: LagScores) -> ColumnBatch:
        values = round_half_up(sum(scores.sums))
        minutes, peak_idx = find_minute_peaks(scores.lags, values, FRAMES_PER_SECOND)
        first_axis_scores = round_half_up(scores.sums[0][peak_idx])
        return {
            "minute": minutes,
            "lag": scores.lags[peak_idx],
            "score": values[peak_idx],
            "first_axis_score": first_axis_scores,
        }

    schema = "minute BIGINT, lag BIGINT, score DOUBLE, first_axis_score DOUBLE"
    return map_scores(
        blocks,
        library,
        find_peaks,
        schema,
        keys,
        terms=[Alignment.raw_scores, sum_remaining_axes],
    )


def correlation_peaks(
    blocks: DataFrame, library: TemplateLibrary, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Like ``block_peaks``, but with the Pearson correlation as the score.

    A lag is eligible only if every signature frame overlaps a series frame and neither side has near-zero variance.
    """
    terms = [
        Alignment.raw_scores,
        Alignment.overlaps,
        lambda alignment: alignment.window_sums(alignment.projected()),
        lambda alignment: alignment.window_sums(alignment.projected() ** 2),
    ]

    def find_peaks(scores: LagScores) -> ColumnBatch | None:
        if scores.self_score <= _MIN_VARIANCE:
            return None
        # The signature has zero mean, so the raw score equals the covariance.
        covariance, n_overlapping, sum_x, sum_x_squared = scores.sums
        variance = sum_x_squared / scores.n_frames - (sum_x / scores.n_frames) ** 2
        is_eligible = (n_overlapping == scores.n_frames) & (variance > _MIN_VARIANCE)
        correlations = round_half_up(
            covariance[is_eligible] / np.sqrt(variance[is_eligible] * scores.self_score)
        )
        lags = scores.lags[is_eligible]
        minutes, peak_idx = find_minute_peaks(lags, correlations, FRAMES_PER_SECOND)
        return {
            "minute": minutes,
            "lag": lags[peak_idx],
            "score": correlations[peak_idx].clip(-1, 1),
        }

    return map_scores(
        blocks,
        library,
        find_peaks,
        "minute BIGINT, lag BIGINT, score DOUBLE",
        keys,
        terms=terms,
    )


def best_per_minute(
    peaks: DataFrame, pair: Sequence[str], order_by: str = BEST_SCORE_ORDER
) -> DataFrame:
    """Keep the top-ranked row per pair and ``minute``."""
    return first_row(peaks, [*pair, "minute"], order_by)


def top_hits(
    peaks: DataFrame, pair: Sequence[str], count: int = HITS_PER_PAIR
) -> DataFrame:
    """Return each pair's top ``count`` per-minute peaks with their ``rank``. No score threshold is applied."""
    return top_rows(peaks, pair, BEST_SCORE_ORDER, count)


def with_second(peaks: DataFrame, hop_ms: int = 1000 // FRAMES_PER_SECOND) -> DataFrame:
    return peaks.withColumn("second", second_in_minute("lag", "minute", hop_ms))


def best_lags(
    blocks: DataFrame,
    library: TemplateLibrary,
    keys: Sequence[str] = SERIES,
    screen: bool = False,
) -> DataFrame:
    """Return each pair's best ``lag`` and its ``score``.

    With ``screen``, the whole signature is first matched at the lowest resolution that retains most of its energy
    (downsampled by up to 4x). Only lags near each block's top candidates are scored, so the best lag may be missed.
    """

    def find_best_lag(scores: LagScores) -> ColumnBatch:
        values = round_half_up(scores.sums[0])
        return {"lag": int(scores.lags[values.argmax()]), "score": float(values.max())}

    candidates = map_scores(
        blocks, library, find_best_lag, "lag BIGINT, score DOUBLE", keys, screen=screen
    )
    return first_row(candidates, [*keys, *library.keys], BEST_SCORE_ORDER)


def explode_aligned_frames(
    blocks: DataFrame,
    library: TemplateLibrary,
    pair_lags: DataFrame,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Explode each pair and ``lag`` in ``pair_lags`` into one row per signature frame that overlaps a series frame.

    Adds the frame's ``signature_idx``, the aligned values ``x`` and ``g``, and the signature's ``n_frames``.
    """
    size = block_size(blocks, library.reach)
    block_start = expr(f"{floor_div('lag + element_at(wanted, -1)', size)} * {size}")
    templates = library.lookup.join(pair_lags, library.keys).withColumnRenamed(
        "frame_idx", "wanted"
    )
    templates_with_bounds = templates.withColumns(
        {"start": block_start, "stop": block_start + size}
    )
    return (
        blocks.join(templates_with_bounds.hint("merge"), [*keys, "start", "stop"])
        .selectExpr("*", "posexplode(wanted) AS (j, signature_idx)")
        .withColumn(
            "row",
            expr("explode(array(int(array_position(frame_idx, lag + signature_idx))))"),
        )
        .filter("row > 0")
        .withColumn("frame", expr(_centred_frame_sql("row - 1")))
        .withColumns({"x": dot("frame", "axes[0]", WIDTH), "g": expr("values[0][j]")})
        .select(*pair_lags.columns, "signature_idx", "x", "g", "n_frames")
    )


def best_lag_products(
    blocks: DataFrame, library: TemplateLibrary, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Decompose each pair's best score into one ``product`` per signature frame that overlaps a series frame."""
    return explode_aligned_frames(
        blocks, library, best_lags(blocks, library, keys), keys
    ).select(
        *keys,
        *library.keys,
        "signature_idx",
        "lag",
        *to_aliased_columns(
            series_value=f"round(x, {DECIMALS})",
            signature_value=f"round(g, {DECIMALS})",
            product=f"round(x * g / n_frames, {DECIMALS})",
        ),
    )


def refine_templates(
    blocks: DataFrame, library: TemplateLibrary, min_score_ratio: float, iterations: int
) -> DataFrame:
    """Iteratively average each signature with its best match in every series.

    A match is included only if it scores above ``min_score_ratio`` times the signature's self-score. Returns
    the templates with updated ``values`` and ``n_members``, the number of series in the final average.
    ``blocks`` is scanned twice per iteration.
    """
    original = library.rows.withColumns(
        {"needed": expr(f"{min_score_ratio} * energy"), "section": expr("frame_idx[0]")}
    )
    signature_frames = original.selectExpr(
        *library.keys, "section", "explode(frame_idx) AS signature_idx"
    )
    refined = original.withColumn("n_members", lit(0).cast("bigint"))
    for _ in range(iterations):
        current_library = TemplateLibrary(refined, [*library.keys, "needed"])
        members = pin(best_lags(blocks, current_library).filter("score > needed"))
        aligned_sums = (
            explode_aligned_frames(blocks, current_library, members)
            .groupBy(*library.keys, "signature_idx")
            .agg(*to_aliased_columns(total="sum(x)", n="count(*)"))
            .join(signature_frames, [*library.keys, "signature_idx"], "right")
            .groupBy(*library.keys, "section")
            .agg(
                *to_aliased_columns(
                    heard="sort_array(collect_list(struct(signature_idx, total, n)))"
                )
            )
        )
        member_counts = members.groupBy(*library.keys).agg(
            *to_aliased_columns(n_members="count(*)")
        )
        average_sql = "array(transform(values[0], (g, j) -> coalesce((g + heard[j].total) / (1 + heard[j].n), g)))"
        joined = original.join(aligned_sums, [*library.keys, "section"], "left").join(
            member_counts, library.keys, "left"
        )
        refined = (
            joined.withColumn("values", expr(average_sql))
            .drop("heard")
            .fillna({"n_members": 0})
        )
    return refined.drop("needed", "section")
