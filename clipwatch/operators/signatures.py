"""Build templates for signatures, the reference clips to search for, and distribute them to search tasks.

A signature's PCA *model* consists of ``n_frames``, the frame ``mean``, the leading principal ``axes``, all
``eigenvalues``, ``energy`` (the largest eigenvalue) and ``n_components`` (the number of those axes with nonzero variance).

A *template* is a row with the model, sorted ``frame_idx`` and ``values``, the centred frames projected onto each axis.
A signature normally has one template, regardless of its first frame index. It is split only at gaps of over twenty
seconds and every five minutes, which does not affect scores. This keeps search blocks bounded for any signature
length or gap size. A signature's frames are collected into *sections* of a few seconds each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clipwatch.functions.columns import floor_div, to_aliased_columns
from clipwatch.kernels.linear import NEGLIGIBLE_VARIANCE, principal_axes
from clipwatch.kernels.signal import AnalysisConfig
from clipwatch.operators.audio import DEFAULT_ANALYSIS, clip_samples, mfcc_blocks
from clipwatch.operators.frames import filter_valid_frames
from clipwatch.operators.joins import (
    Lookup,
    broadcast_limit,
    estimate_size_sql,
    with_group_aggregates,
)
from clipwatch.operators.rows import ColumnBatch, map_rows
from clipwatch.session import pin, checkpoint_with_metrics

SIGNATURE_KEYS = ("signature_id",)
TEMPLATE_FIELDS = ("frame_idx", "axes", "values", "n_frames", "energy")

# Default signature length in samples from the start of the file. A mission can override it.
DEFAULT_CLIP_LENGTH = 8000

_SECTION_FRAMES = 512
_MAX_GAP_FRAMES = 2048
_MAX_TEMPLATE_FRAMES = 30_000
_BANK_BYTES = 256 << 10
_MAX_CACHED_BANKS = 256
_MODEL_SCHEMA = """n_frames BIGINT, mean ARRAY<DOUBLE>, axes ARRAY<ARRAY<DOUBLE>>, eigenvalues ARRAY<DOUBLE>, energy DOUBLE,
    n_components INT"""
_VALUES_SCHEMA = "values ARRAY<ARRAY<DOUBLE>>"


def collect_sections(signature_frames: DataFrame) -> DataFrame:
    """Collect each section's valid frames into one row with sorted ``frame_idx`` and flattened ``features``."""
    sections = filter_valid_frames(signature_frames).groupBy(
        *SIGNATURE_KEYS, expr(floor_div("frame_idx", _SECTION_FRAMES))
    )
    collected = sections.agg(
        *to_aliased_columns(
            frames="sort_array(collect_set(struct(frame_idx, features)))"
        )
    )
    return collected.selectExpr(
        *SIGNATURE_KEYS, "frames.frame_idx", "flatten(frames.features) AS features"
    )


def _merge_adjacent_sections(sections: DataFrame) -> DataFrame:
    """Merge adjacent sections into one row per template."""
    first = "frame_idx[0]"
    last = "array_max(frame_idx)"
    over_clause = "OVER (PARTITION BY signature_id ORDER BY first)"
    start_after_gap = (
        f"if(first - lag(last) {over_clause} <= {_MAX_GAP_FRAMES}, NULL, first)"
    )
    return (
        sections.select("*", *to_aliased_columns(first=first, last=last))
        .withColumn("after_gap", expr(start_after_gap))
        .withColumn("origin", expr(f"max(after_gap) {over_clause}"))
        .groupBy(
            *SIGNATURE_KEYS,
            "origin",
            expr(f"(last - origin) div {_MAX_TEMPLATE_FRAMES}"),
        )
        .agg(
            *to_aliased_columns(
                sections="sort_array(collect_list(struct(frame_idx, features)))"
            )
        )
        .select(
            *SIGNATURE_KEYS,
            *to_aliased_columns(
                frame_idx="flatten(sections.frame_idx)",
                features="flatten(sections.features)",
            ),
        )
    )


def _summarise_frames(frames: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and scatter matrix of the frames."""
    mean = frames.mean(axis=0)
    return len(frames), mean, (frames - mean).T @ (frames - mean)


def _build_model(
    n_frames: int, mean: np.ndarray, scatter: np.ndarray, n_components: int
) -> ColumnBatch:
    eigenvalues, axes = principal_axes(scatter / n_frames, n_components)
    return {
        "n_frames": n_frames,
        "mean": mean,
        "axes": axes.tolist(),
        "eigenvalues": eigenvalues,
        "energy": float(eigenvalues[0]),
        "n_components": int(
            np.count_nonzero(eigenvalues[:n_components] > NEGLIGIBLE_VARIANCE)
        ),
    }


def fit_models(sections: DataFrame, n_components: int = 1) -> DataFrame:
    """Fit each signature's PCA model from per-section statistics. ``span`` is its length in frames, including gaps."""
    schema = StructType.fromDDL(f"signature_id STRING, span BIGINT, {_MODEL_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def compute_stats(
        frame_idx: np.ndarray, features: np.ndarray
    ) -> Iterator[ColumnBatch]:
        n, mean, scatter = _summarise_frames(features.reshape(len(frame_idx), -1))
        yield {
            "ends": frame_idx[[0, -1]],
            "n": n,
            "mean": mean,
            "scatter": scatter.tolist(),
        }

    def fit_from_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, mean, scatter, bounds = 0, 0.0, 0.0, []
        for stats in (stats for batch in batches for stats in batch.to_pylist()):
            delta = np.subtract(stats["mean"], mean)
            weight = stats["n"] / (n + stats["n"])
            scatter = scatter + np.outer(delta, delta) * n * weight + stats["scatter"]
            n = n + stats["n"]
            mean = mean + delta * weight
            bounds = [min(bounds + stats["ends"]), max(bounds + stats["ends"])]
        row = {"signature_id": stats["signature_id"], "span": bounds[1] - bounds[0] + 1}
        yield pa.RecordBatch.from_pylist(
            [row | _build_model(n, mean, scatter, n_components)], arrow_schema
        )

    stats_schema = (
        "ends ARRAY<BIGINT>, n BIGINT, mean ARRAY<DOUBLE>, scatter ARRAY<ARRAY<DOUBLE>>"
    )
    section_stats = map_rows(
        sections,
        compute_stats,
        stats_schema,
        keep=SIGNATURE_KEYS,
        inputs=["frame_idx", "features"],
    )
    return section_stats.groupBy(*SIGNATURE_KEYS).applyInArrow(fit_from_stats, schema)


def modelled_sections(signature_frames: DataFrame, n_components: int = 1) -> DataFrame:
    """Return the rows of ``collect_sections``, each joined with its signature's model."""
    return _with_models(collect_sections(signature_frames), n_components)


def _with_models(sections: DataFrame, n_components: int) -> DataFrame:
    return sections.join(
        fit_models(sections, n_components).hint("merge"), list(SIGNATURE_KEYS)
    )


def frame_templates(signature_frames: DataFrame, n_components: int = 1) -> DataFrame:
    """Fit the templates of each signature in a table of frames."""

    def project_frames(
        features: np.ndarray, mean: np.ndarray, axes: pa.ListArray
    ) -> Iterator[ColumnBatch]:
        yield {
            "values": (
                axes.to_pylist() @ (features.reshape(-1, len(mean)) - mean).T
            ).tolist()
        }

    sections = _with_models(
        _merge_adjacent_sections(collect_sections(signature_frames)), n_components
    )
    passthrough_cols = sections.drop("features").columns
    return map_rows(
        sections,
        project_frames,
        _VALUES_SCHEMA,
        keep=passthrough_cols,
        inputs=["features", "mean", "axes"],
    )


def fit_templates(
    clips: DataFrame, keys: Sequence[str], n_components: int = 1
) -> DataFrame:
    """Fit one template per row. ``features`` must be flattened in the order of the row's sorted ``frame_idx``."""

    def fit_template(
        frame_idx: np.ndarray, features: np.ndarray
    ) -> Iterator[ColumnBatch]:
        frames = features.reshape(len(frame_idx), -1)
        model = _build_model(*_summarise_frames(frames), n_components)
        yield model | {"values": (model["axes"] @ (frames - model["mean"]).T).tolist()}

    return map_rows(
        clips,
        fit_template,
        f"{_MODEL_SCHEMA}, {_VALUES_SCHEMA}",
        keep=[*keys, "frame_idx"],
        inputs=["frame_idx", "features"],
    )


def audio_templates(
    decoded: DataFrame, keys: Sequence[str], analysis: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Fit one template to each row of decoded audio, trimmed to its ``clip_start`` and ``clip_length``."""
    clips = clip_samples(decoded).where("n_samples > 0")
    # Materialise each step. In one task they would start three Python workers, which Spark would reuse
    # until each had loaded audio into memory.
    return fit_templates(pin(mfcc_blocks(pin(clips), keys, analysis)), keys)


def drop_zero_variance_axes(templates: DataFrame) -> DataFrame:
    """Drop zero-variance axes, and any templates or models with no axes left."""
    per_axis_cols = [name for name in ("axes", "values") if name in templates.columns]
    trimmed_cols = {
        name: expr(f"slice({name}, 1, n_components)") for name in per_axis_cols
    }
    return templates.where("n_components > 0").withColumns(trimmed_cols)


def time_stretch_templates(
    templates: DataFrame, keys: Sequence[str], speeds: Sequence[int]
) -> DataFrame:
    """Resample each template at every ``speed``, in percent, by skipping or repeating frames."""

    def resample(frame_idx: np.ndarray, values: pa.ListArray) -> Iterator[ColumnBatch]:
        for speed in speeds:
            resampled_idx = np.arange(
                frame_idx[0] * 100 // speed, (frame_idx[-1] + 1) * 100 // speed + 1
            )
            resampled_idx = resampled_idx[
                np.isin(resampled_idx * speed // 100, frame_idx)
            ]
            if len(resampled_idx):
                source_positions = frame_idx.searchsorted(resampled_idx * speed // 100)
                yield {
                    "speed": speed,
                    "frame_idx": resampled_idx,
                    "values": np.array(values.to_pylist())[
                        :, source_positions
                    ].tolist(),
                }

    schema = f"speed INT, frame_idx ARRAY<BIGINT>, {_VALUES_SCHEMA}"
    resampled = map_rows(
        templates,
        resample,
        schema,
        keep=[*keys, "axes", "energy"],
        inputs=["frame_idx", "values"],
    )
    return with_group_aggregates(
        pin(resampled), [*keys, "speed"], "frame_idx", n_frames="sum(size(frame_idx))"
    )


class TemplateLibrary:
    """Templates or other signature data, hash-partitioned into *banks* of bounded size.

    Frame blocks are joined to whole banks rather than individual signatures, so a block is serialised to Python once
    for dozens of signatures. ``reach`` is the block overlap needed for every template alignment to fit within
    a single block. ``has_split_signatures`` is true if any signature has multiple templates.
    """

    def __init__(
        self,
        signatures: DataFrame,
        keys: Sequence[str] = SIGNATURE_KEYS,
        fields: Sequence[str] = TEMPLATE_FIELDS,
    ):
        self.keys, self.fields = list(keys), list(fields)
        frame_idx = "frame_idx" if "frame_idx" in fields else "array(0)"
        self.rows, metrics = checkpoint_with_metrics(
            signatures,
            n_bytes=estimate_size_sql(self.keys + self.fields),
            reach=f"coalesce(max(array_max({frame_idx}) - {frame_idx}[0]), 0)",
            is_split=f"any(size({frame_idx}) < n_frames)",
        )
        self.reach = metrics["reach"]
        self.has_split_signatures = metrics["is_split"]
        self.lookup = Lookup(
            self.rows.select(*self.keys, *self.fields), metrics["n_bytes"]
        )
        self._n_banks = metrics["n_bytes"] // _BANK_BYTES + 1
        bank_sql = self._bank_of(", ".join(self.keys), f"{frame_idx}[0]")
        banks = self.lookup.rows.coalesce(self._n_banks).groupBy(
            *to_aliased_columns(bank=bank_sql)
        )
        self._banks = banks.agg(
            *to_aliased_columns(signatures="collect_list(struct(*))")
        )

    def _bank_of(self, key: str, first_frame: str = "0") -> str:
        return f"int(pmod(xxhash64({key}, bigint({first_frame})), {self._n_banks}))"

    @property
    def key_schema(self) -> str:
        return ", ".join(
            f"{name} {dtype}"
            for name, dtype in self.lookup.rows.dtypes
            if name in self.keys
        )

    def n_groups(self, df: DataFrame) -> int:
        """Return the number of bank groups needed to stay within the broadcast limit when joining to ``df``."""
        return min(
            self.lookup.n_bytes // max(broadcast_limit(df), 1) + 1, self._n_banks
        )

    def sweep(
        self,
        blocks: DataFrame,
        search: Callable[[DataFrame], DataFrame],
        only: str | None = None,
    ) -> DataFrame:
        """Broadcast-join each block to each ``bank`` and its ``signatures``, then apply ``search``.

        Blocks are computed once and never shuffled. A library over the broadcast limit is processed one group of
        banks at a time. ``only`` names an array column with keys of templates that start at frame 0, and restricts
        each block to the banks containing those templates. A block with an ``error`` is joined to a single bank.
        """
        all_bank_ids = f"sequence(0, {self._n_banks - 1})"
        bank_ids = (
            f"array_distinct(transform({only}, key -> {self._bank_of('key')}))"
            if only
            else all_bank_ids
        )
        bank_ids = (
            f"nvl2(error, array(0), {bank_ids})"
            if "error" in blocks.columns
            else bank_ids
        )
        n_groups = self.n_groups(blocks)

        def search_group(df: DataFrame, group: int) -> DataFrame:
            group_filter = f"bank % {n_groups} = {group}"
            exploded = df.withColumn("bank", expr(f"explode({bank_ids})")).where(
                group_filter
            )
            return search(
                exploded.join(
                    broadcast(self._banks.where(group_filter)), "bank", "left"
                )
            )

        if n_groups == 1:
            return search_group(blocks, 0)
        materialised_blocks = pin(blocks)
        return reduce(
            DataFrame.union,
            (
                pin(search_group(materialised_blocks, group))
                for group in range(n_groups)
            ),
        )

    def unpacker(
        self, factory: Callable[..., Any]
    ) -> Callable[[int, pa.StructArray | None], list[tuple[ColumnBatch, Any]]]:
        """Return an executor-side function that unpacks a bank into cached ``(keys, factory(*fields))`` pairs."""
        keys, fields = self.keys, self.fields
        cache: dict[int, list[tuple[ColumnBatch, Any]]] = {}

        def unpack_bank(
            bank: int, signatures: pa.StructArray | None
        ) -> list[tuple[ColumnBatch, Any]]:
            if bank not in cache:
                if len(cache) == _MAX_CACHED_BANKS:
                    cache.popitem()
                cache[bank] = [
                    (
                        {key: row[key] for key in keys},
                        factory(*(row[field] for field in fields)),
                    )
                    for row in ([] if signatures is None else signatures.to_pylist())
                ]
            return cache[bank]

        return unpack_bank
