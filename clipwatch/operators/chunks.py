"""Assemble live audio chunks into overlapping mono recordings."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clipwatch.errors import RowError
from clipwatch.functions.columns import floor_div, to_aliased_columns
from clipwatch.functions.names import build_recording_path
from clipwatch.functions.times import epoch_seconds, from_epoch
from clipwatch.kernels.resampling import resample
from clipwatch.kernels.wav import downmix, encode_wav, quantize_pcm16
from clipwatch.operators.joins import Lookup
from clipwatch.operators.ordering import first_row
from clipwatch.operators.rows import ColumnBatch, map_rows
from clipwatch.sources.folders import FileWriter

# Defaults for station settings that are missing or not positive: sample rate in Hz, seconds per file and
# seconds between file start times.
RECORDER_DEFAULTS = {"sample_rate": 16000, "segment_s": 57, "slide_s": 55}


def with_recorder_settings(df: DataFrame, recorders: Lookup) -> DataFrame:
    """Add the ``sample_rate``, ``segment_s`` and ``slide_s`` of each row's station."""
    setting_columns = {
        name: expr(f"if({name} > 0, {name}, {default})")
        for name, default in RECORDER_DEFAULTS.items()
    }
    return recorders.join(df, ["station"], "left").withColumns(setting_columns)


def _to_pcm(
    rate: int | None, channels: int | None, samples: np.ndarray | None
) -> Iterator[ColumnBatch]:
    if rate is None or rate <= 0:
        raise RowError("sample rate is not positive")
    if channels not in (1, 2):
        raise RowError("neither mono nor stereo")
    if samples is None or not len(samples):
        raise RowError("no samples")
    if len(samples) % channels:
        raise RowError("incomplete stereo pair")
    if not np.isfinite(samples).all():
        raise RowError("a sample is not a finite number")
    pcm, n_clamped = quantize_pcm16(downmix(samples, channels))
    peak = max(int(pcm.max()), -int(pcm.min()))
    yield {
        "n_samples": len(pcm),
        "n_clamped": n_clamped,
        "peak": peak,
        "pcm": pcm.tobytes(),
    }


def convert_chunks(chunks: DataFrame) -> DataFrame:
    """Convert chunks to mono 16-bit ``pcm``, keeping the valid chunk with the highest id per station and timestamp.

    Each invalid chunk produces one row with an ``error``. Conversion runs before deduplication because it
    at least halves the shuffle size.
    """
    converted_df = map_rows(
        chunks,
        _to_pcm,
        "n_samples BIGINT, n_clamped BIGINT, peak INT, pcm BINARY",
        keep=["station", "chunk_ts", "chunk_id", "sample_rate"],
        inputs=["sample_rate", "channels", "samples"],
        failures=True,
    )
    return first_row(
        converted_df,
        ["station", "chunk_ts", "nvl2(error, chunk_id, NULL)"],
        "chunk_id DESC",
    )


def assign_segments(chunks: DataFrame, recorders: Lookup) -> DataFrame:
    """Explode each converted chunk into one row per segment it starts in, adding the segment's ``recorded_at``.

    Spark's ``window`` cannot be used because the window length and slide vary by station.
    """
    enriched_df = with_recorder_settings(
        chunks.withColumnRenamed("sample_rate", "chunk_rate"), recorders
    )
    enriched_df = enriched_df.withColumn("_second", epoch_seconds("chunk_ts"))
    slide_indices_sql = f"sequence({floor_div('_second - segment_s', 'slide_s')}, {floor_div('_second', 'slide_s')})"
    return (
        enriched_df.withColumn("_slide", expr(f"explode({slide_indices_sql})"))
        .filter("_second < _slide * slide_s + segment_s")
        .withColumn("recorded_at", from_epoch(expr("_slide * slide_s")))
        .drop("_second", "_slide")
    )


def _concat_chunks(rate: int, chunks: pa.StructArray) -> Iterator[ColumnBatch]:
    # Chunks are sorted by timestamp and id, so deduplicating by timestamp keeps the highest id.
    chunks_by_time = dict(
        zip(chunks.field("chunk_ts").cast(pa.int64()).to_pylist(), chunks)
    )
    pcm_parts, was_resampled = [], False
    for chunk in chunks_by_time.values():
        pcm = np.frombuffer(chunk["pcm"].as_buffer(), "<i2")
        chunk_rate = chunk["chunk_rate"].as_py()
        if chunk_rate != rate:
            pcm, _ = quantize_pcm16(resample(pcm.astype(np.float64), chunk_rate, rate))
            was_resampled = True
        pcm_parts.append(pcm)
    pcm = b"".join(pcm_parts)
    yield {
        "n_chunks": len(pcm_parts),
        "n_samples": len(pcm) // 2,
        "resampled": was_resampled,
        "pcm_sha256": None if was_resampled else hashlib.sha256(pcm).hexdigest(),
        "chunk_offsets": np.cumsum([0, *map(len, pcm_parts[:-1])]),
        "chunk_times": list(chunks_by_time),
        "file_bytes": encode_wav(pcm, rate),
    }


def assemble_segments(
    assigned_df: DataFrame, writer: FileWriter | None = None
) -> DataFrame:
    """Concatenate each segment's chunks in time order into WAV ``file_bytes`` at the recorder's sample rate.

    Gaps are not padded; ``chunk_offsets`` and ``chunk_times`` hold each chunk's sample offset and feed timestamp in
    microseconds. Each group is one output file, so its size is determined by ``segment_s``. The digest is
    null if any chunk was resampled, since it would then depend on the numeric library. With a ``writer``,
    each file is written by the task that builds it, and only its ``location`` is returned.
    """
    group_keys = ["station", "recorded_at", "sample_rate"]
    grouped_df = assigned_df.groupBy(*group_keys).agg(
        *to_aliased_columns(
            chunks="sort_array(collect_list(struct(chunk_ts, chunk_id, chunk_rate, pcm)))"
        )
    )
    schema = """n_chunks BIGINT, n_samples BIGINT, resampled BOOLEAN, pcm_sha256 STRING, chunk_offsets ARRAY<BIGINT>,
        chunk_times ARRAY<BIGINT>, file_bytes BINARY"""
    segments_df = grouped_df.withColumn(
        "file_path", build_recording_path("station", "recorded_at")
    )
    inputs = ["sample_rate", "chunks"]
    return map_rows(
        segments_df,
        _concat_chunks,
        schema,
        keep=["file_path", *group_keys],
        inputs=inputs,
        writer=writer,
    )
