"""Signal processing operators for DataFrames of recordings.

The operators accept *audio* DataFrames: rows with WAV ``file_bytes``, rows with the ``location`` of a WAV file, or
rows with a ``sample_rate`` and mono ``samples``. Files are decoded within the operator's own task, so
samples need not pass through the JVM. An unreadable file produces one row with an ``error``.

Audio is processed in *spans*, two minutes long by default. Each span is read as a byte range, with the margins needed
for framing or filtering, so the number of samples in memory is bounded and results do not depend on span boundaries.

``samples`` is a binary column of little-endian 32-bit floats, which represent the mean of any two 16-bit values
exactly. Arrow and Parquet transfer binary columns many times faster than array columns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from clipwatch.errors import RowError
from clipwatch.functions.columns import to_aliased_columns
from clipwatch.kernels.linear import round_half_up
from clipwatch.kernels.resampling import resample_lazily, resample_span
from clipwatch.kernels.signal import (
    N_CEPSTRA,
    AnalysisConfig,
    MelCepstrum,
    count_frames,
    frame_signal,
    rms,
)
from clipwatch.kernels.wav import (
    EQUAL_WEIGHTS,
    AudioSource,
    encode_wav,
    open_wav,
    quantize_pcm16,
)
from clipwatch.operators.rows import ColumnBatch, map_rows
from clipwatch.operators.runs import merge_spans
from clipwatch.session import spread
from clipwatch.sources.folders import FileSystems, FileWriter

FILE_KEY = ("file_path",)
DEFAULT_ANALYSIS = AnalysisConfig()

SPAN_CONFIG_KEY = "spark.clipwatch.spanSeconds"
_DEFAULT_SPAN_S = 120
_TYPICAL_BYTES_PER_SECOND = 32_000

_DECODED_SCHEMA = "sample_rate INT, channels INT, n_samples BIGINT, peak DOUBLE, rms DOUBLE, samples BINARY"
_BLOCK_SCHEMA = (
    "start BIGINT, stop BIGINT, frame_idx ARRAY<BIGINT>, features ARRAY<DOUBLE>"
)
_COEFFICIENT_COLUMNS = [f"c{index}" for index in range(N_CEPSTRA)]
_SAMPLE_DTYPE = np.dtype("<f4")
_UNBOUNDED_END = 2**62


class AudioReader(NamedTuple):
    """Audio ``rows``, plus the ``read`` function that a task calls with each row's ``columns``."""

    rows: DataFrame
    read: Callable[..., Iterable[ColumnBatch]]
    columns: list[str]


def _get_span_seconds(audio_df: DataFrame) -> int:
    return int(audio_df.sparkSession.conf.get(SPAN_CONFIG_KEY, str(_DEFAULT_SPAN_S)))


def is_file_listing(audio_df: DataFrame) -> bool:
    """Return whether the rows reference files of known size, which multiple tasks can read in parallel."""
    return {"location", "size_bytes"} <= set(audio_df.columns)


def _map_audio(
    audio_df: DataFrame,
    func: Callable[..., Iterable[ColumnBatch]],
    schema: str,
    keep: Sequence[str],
    inputs: Sequence[str] = (),
    analysis: AnalysisConfig = DEFAULT_ANALYSIS,
    writer: FileWriter | None = None,
) -> DataFrame:
    """Apply ``func(sound, *inputs)`` to each row using ``map_rows``."""
    input_df, read, audio_columns = _build_audio_reader(audio_df, func, analysis)
    return map_rows(
        input_df,
        read,
        schema,
        keep=keep,
        inputs=[*audio_columns, *inputs],
        failures=True,
        writer=writer,
    )


def _build_audio_reader(
    audio_df: DataFrame,
    func: Callable[..., Iterable[ColumnBatch]],
    analysis: AnalysisConfig,
) -> AudioReader:
    """Build a reader that calls ``func`` with a row's ``AudioSource`` and any extra arguments.

    The audio is downmixed as configured in ``analysis``, and resampled if ``analysis.common_rate`` is set.
    """
    downmix = analysis.downmix

    def resample_and_apply(sound: AudioSource, *args) -> Iterable[ColumnBatch]:
        return func(resample_lazily(sound, analysis.common_rate or sound.rate), *args)

    def read_samples(rate: int, content: memoryview, *args) -> Iterable[ColumnBatch]:
        samples = np.frombuffer(content, _SAMPLE_DTYPE)
        return resample_and_apply(
            AudioSource(
                rate,
                1,
                len(samples),
                lambda start, stop: samples[start:stop].astype(float),
            ),
            *args,
        )

    def read_bytes(content: memoryview | None, *args) -> Iterable[ColumnBatch]:
        return resample_and_apply(
            open_wav(
                lambda start, stop: content[start:stop], len(content or b""), downmix
            ),
            *args,
        )

    def read_file(location: str, part_idx: int, *args) -> Iterator[ColumnBatch]:
        try:
            with file_systems.ranges(location) as (read_range, n_bytes):
                yield from resample_and_apply(
                    open_wav(read_range, n_bytes, downmix), *args
                )
        except RowError:
            # Every part of a file hits the same header error, so report it only once.
            if part_idx == 0:
                raise
        except OSError as error:
            raise RowError(f"cannot be read: {error}") from error

    if "samples" in audio_df.columns:
        read_row = read_samples
        audio_columns = ["sample_rate", "samples"]
    elif "file_bytes" in audio_df.columns:
        read_row = read_bytes
        audio_columns = ["file_bytes"]
    else:
        read_row = read_file
        audio_columns = ["location", "_part"]
        file_systems = FileSystems(audio_df.sparkSession)
        audio_df = spread(
            (
                audio_df
                if "_part" in audio_df.columns
                else audio_df.withColumn("_part", lit(0))
            ),
            *audio_columns,
        )
    return AudioReader(audio_df, read_row, audio_columns)


def _map_spans(
    audio_df: DataFrame,
    func: Callable[[AudioSource, range], ColumnBatch],
    schema: str,
    keep: Sequence[str],
    analysis: AnalysisConfig = DEFAULT_ANALYSIS,
) -> DataFrame:
    """Apply ``func(sound, span)`` to every span. For file listings, spans are split across tasks based on file size."""
    span_s = _get_span_seconds(audio_df)
    is_listing = is_file_listing(audio_df)
    n_parts_sql = (
        f"coalesce(size_bytes, 0) div {span_s * _TYPICAL_BYTES_PER_SECOND} + 1"
        if is_listing
        else "1"
    )
    part_idx_sql = f"explode(sequence(0, {n_parts_sql} - 1))" if is_listing else "0"
    parts_df = audio_df.select(
        "*", *to_aliased_columns(_n_parts=n_parts_sql, _part=part_idx_sql)
    )

    def process_part(
        sound: AudioSource, part_idx: int, n_parts: int
    ) -> Iterator[ColumnBatch]:
        return (func(sound, span) for span in sound.spans(span_s)[part_idx::n_parts])

    return _map_audio(
        parts_df, process_part, schema, keep, ["_part", "_n_parts"], analysis
    )


def _decode_span(sound: AudioSource, span: range) -> ColumnBatch:
    samples = sound.read(span.start, span.stop)
    return {
        "sample_rate": sound.rate,
        "channels": sound.channels,
        "n_samples": len(samples),
        "peak": float(np.abs(samples).max()),
        "rms": rms(samples),
        "samples": samples.astype(_SAMPLE_DTYPE).tobytes(),
        "first_sample": span.start,
    }


def decode_files(
    files_df: DataFrame,
    keep: Sequence[str] = FILE_KEY,
    downmix: tuple[float, float] = EQUAL_WEIGHTS,
) -> DataFrame:
    """Decode each WAV file into one row of unscaled mono ``samples``, with its format and levels."""
    analysis = AnalysisConfig(downmix=downmix)
    return _map_audio(
        files_df,
        lambda sound: [_decode_span(sound, range(sound.n_samples))],
        _DECODED_SCHEMA,
        keep,
        analysis=analysis,
    )


def decode_spans(files_df: DataFrame, keep: Sequence[str] = FILE_KEY) -> DataFrame:
    """Like ``decode_files``, but return one row per span, with its offset in ``first_sample``."""
    return _map_spans(
        files_df, _decode_span, f"{_DECODED_SCHEMA}, first_sample BIGINT", keep
    )


def clip_samples(decoded_df: DataFrame) -> DataFrame:
    """Trim decoded audio to ``clip_length`` samples from ``clip_start``, or to the end if the length is 0 or less."""
    remaining_sql = "greatest(n_samples - clip_start, 0)"
    resized_df = decoded_df.withColumn(
        "n_samples",
        expr(
            f"if(clip_length > 0, least(clip_length, {remaining_sql}), {remaining_sql})"
        ),
    )
    slice_sql = f"substr(samples, if(n_samples > 0, clip_start, 0) * {_SAMPLE_DTYPE.itemsize} + 1, n_samples * {_SAMPLE_DTYPE.itemsize})"
    return resized_df.withColumn("samples", expr(slice_sql))


def compute_audio_levels(
    audio_df: DataFrame, keep: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Return each row's ``sample_rate``, ``n_samples`` and ``rms``, all null if it has no samples."""

    def compute_levels(sound: AudioSource) -> Iterator[ColumnBatch]:
        levels = (
            (sound.rate, sound.n_samples, rms(sound.read()))
            if sound.n_samples
            else (None, None, None)
        )
        yield dict(zip(("sample_rate", "n_samples", "rms"), levels))

    return _map_audio(
        audio_df, compute_levels, "sample_rate INT, n_samples BIGINT, rms DOUBLE", keep
    )


def resample_audio(
    audio_df: DataFrame, target_rate: int, keep: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Resample each row to ``target_rate``, preserving content below the lower of the two Nyquist frequencies."""
    span_s = _get_span_seconds(audio_df)

    def resample_row(sound: AudioSource) -> Iterator[ColumnBatch]:
        samples = b"".join(
            resample_span(sound, span, target_rate).astype(_SAMPLE_DTYPE)
            for span in sound.spans(span_s)
        )
        yield {
            "sample_rate": target_rate,
            "n_samples": len(samples) // _SAMPLE_DTYPE.itemsize,
            "samples": samples,
        }

    return _map_audio(
        audio_df,
        resample_row,
        "sample_rate INT, n_samples BIGINT, samples BINARY",
        keep,
    )


def resample_spans(
    audio_df: DataFrame, target_rate: int, keep: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Like ``resample_audio``, but return one row per span, with its ``rms`` and ``first_sample`` at the target rate."""

    def build_resampled_row(sound: AudioSource, span: range) -> ColumnBatch:
        resampled = resample_span(sound, span, target_rate)
        return {
            "source_rate": sound.rate,
            "sample_rate": target_rate,
            "n_samples": len(resampled),
            "rms": rms(resampled),
            "samples": resampled.astype(_SAMPLE_DTYPE).tobytes(),
            "first_sample": span.start // sound.rate * target_rate,
        }

    schema = "source_rate INT, sample_rate INT, n_samples BIGINT, rms DOUBLE, samples BINARY, first_sample BIGINT"
    return _map_spans(audio_df, build_resampled_row, schema, keep)


def frame_energies(
    audio_df: DataFrame,
    keep: Sequence[str] = FILE_KEY,
    analysis: AnalysisConfig = DEFAULT_ANALYSIS,
) -> DataFrame:
    """Apply pre-emphasis and framing, and return each frame's index, position and energy."""

    def compute_energies(sound: AudioSource, span: range) -> ColumnBatch:
        frame_idx, frames = frame_signal(sound, span, analysis)
        starts = frame_idx * analysis.hop(sound.rate)
        return {
            "frame_idx": frame_idx,
            "start_sample": starts,
            "n_padded": np.maximum(starts + frames.shape[1] - sound.n_samples, 0),
            "energy": np.einsum("ij,ij->i", frames, frames),
        }

    schema = "frame_idx BIGINT, start_sample BIGINT, n_padded INT, energy DOUBLE"
    return _map_spans(audio_df, compute_energies, schema, keep, analysis)


def _build_mfcc_extractor(
    analysis: AnalysisConfig,
) -> Callable[[AudioSource, range], tuple[np.ndarray, np.ndarray]]:
    """Build a function that returns a span's frame indices and MFCCs, caching filter banks per task and sample rate."""
    cepstrum_by_rate: dict[int, MelCepstrum] = {}

    def extract_mfcc(sound: AudioSource, span: range) -> tuple[np.ndarray, np.ndarray]:
        if sound.rate not in cepstrum_by_rate:
            cepstrum_by_rate[sound.rate] = MelCepstrum(sound.rate, analysis)
        return cepstrum_by_rate[sound.rate].of_span(sound, span)

    return extract_mfcc


def mfcc_frames(
    audio_df: DataFrame,
    keep: Sequence[str] = FILE_KEY,
    analysis: AnalysisConfig = DEFAULT_ANALYSIS,
) -> DataFrame:
    """Return one row per frame, with its rounded MFCCs in ``c0`` to ``c12``."""
    extract_mfcc = _build_mfcc_extractor(analysis)

    def extract_frames(sound: AudioSource, span: range) -> ColumnBatch:
        frame_idx, features = extract_mfcc(sound, span)
        return {
            "frame_idx": frame_idx,
            **dict(zip(_COEFFICIENT_COLUMNS, round_half_up(features).T)),
        }

    schema = ", ".join(
        ["frame_idx BIGINT", *(f"{name} DOUBLE" for name in _COEFFICIENT_COLUMNS)]
    )
    return _map_spans(audio_df, extract_frames, schema, keep, analysis)


def mfcc_blocks(
    audio_df: DataFrame,
    keep: Sequence[str] = FILE_KEY,
    analysis: AnalysisConfig = DEFAULT_ANALYSIS,
) -> DataFrame:
    """Convert each row to one block of unrounded MFCC frames (see ``clipwatch.operators.frames``) without a shuffle."""
    input_df, read, audio_columns = build_mfcc_reader(audio_df, analysis)
    schema = f"{_BLOCK_SCHEMA}, mean ARRAY<DOUBLE>, n_samples BIGINT"
    return map_rows(
        input_df, read, schema, keep=keep, inputs=audio_columns, failures=True
    )


def build_mfcc_reader(
    audio_df: DataFrame, analysis: AnalysisConfig = DEFAULT_ANALYSIS
) -> AudioReader:
    """Build the reader used by ``mfcc_blocks``, so a block can be computed and consumed in the same task."""
    extract_mfcc = _build_mfcc_extractor(analysis)
    span_s = _get_span_seconds(audio_df)

    def extract_block(sound: AudioSource) -> Iterator[ColumnBatch]:
        features = np.empty((count_frames(sound, analysis), N_CEPSTRA))
        for span in sound.spans(span_s):
            frame_idx, span_features = extract_mfcc(sound, span)
            features[frame_idx] = span_features
        yield {
            "start": 0,
            "stop": _UNBOUNDED_END,
            "frame_idx": np.arange(len(features)),
            "features": features.ravel(),
            "mean": features.mean(axis=0),
            "n_samples": sound.n_samples,
        }

    return _build_audio_reader(audio_df, extract_block, analysis)


def mfcc_span_blocks(
    audio_df: DataFrame,
    overlap: int,
    keep: Sequence[str] = FILE_KEY,
    analysis: AnalysisConfig = DEFAULT_ANALYSIS,
) -> DataFrame:
    """Like ``mfcc_blocks``, but return one block per span, including the ``overlap`` frames before its start.

    Instead of the file's mean, each block has the count (``n_frames``) and sum (``total``) of its non-overlap frames.
    """
    extract_mfcc = _build_mfcc_extractor(analysis)

    def extract_block(sound: AudioSource, span: range) -> ColumnBatch:
        hop = analysis.hop(sound.rate)
        start = -(-span.start // hop)
        stop = -(-span.stop // hop)
        frame_idx, features = extract_mfcc(
            sound, range(max(start - overlap, 0) * hop, span.stop)
        )
        span_features = features[frame_idx >= start]
        return {
            "start": start,
            "stop": stop if span.stop < sound.n_samples else _UNBOUNDED_END,
            "frame_idx": frame_idx,
            "features": features.ravel(),
            "n_frames": len(span_features),
            "total": span_features.sum(axis=0),
            "n_samples": sound.n_samples,
        }

    schema = f"{_BLOCK_SCHEMA}, n_frames BIGINT, total ARRAY<DOUBLE>, n_samples BIGINT"
    return _map_spans(audio_df, extract_block, schema, keep, analysis)


def find_silent_intervals(
    audio_df: DataFrame, level: float, seconds: float, keep: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Find intervals of at least ``seconds`` in which no sample's magnitude exceeds ``level``.

    Each span emits the intervals that are long enough or touch a span boundary, and Spark merges adjacent ones. The
    ``keep`` columns must be a unique key. A file that cannot be read in full produces only its ``error`` row.
    """

    def find_candidates(sound: AudioSource, span: range) -> ColumnBatch:
        is_silent = np.abs(sound.read(span.start, span.stop)) <= level
        transitions = span.start + np.flatnonzero(
            np.diff(is_silent, prepend=False, append=False)
        )
        starts = transitions[0::2]
        stops = transitions[1::2]
        at_boundary = (starts == span.start) & (starts > 0) | (stops == span.stop) & (
            stops < sound.n_samples
        )
        is_candidate = at_boundary | (stops - starts >= seconds * sound.rate)
        return {
            "first": starts[is_candidate],
            "last": stops[is_candidate],
            "rate": sound.rate,
            "size": sound.n_samples,
        }

    candidates_df = _map_spans(
        audio_df,
        find_candidates,
        "first BIGINT, last BIGINT, rate INT, size BIGINT",
        keep,
    )
    filtered_df = candidates_df.withColumn(
        "failure", F.min("error").over(Window.partitionBy(*keep))
    ).filter("error <=> failure")
    intervals_df = merge_spans(
        filtered_df, keep, gap=0, rate="max(rate)", size="max(size)", error="min(error)"
    )
    length = expr("last - first")
    return intervals_df.filter(
        isnotnull("error") | (length >= float(seconds) * col("rate"))
    ).select(
        *keep,
        col("first").alias("start_sample"),
        length.alias("n_samples"),
        (length / col("rate")).alias("duration_s"),
        (length == col("size")).alias("whole_file"),
        "error",
    )


def extract_excerpts(
    audio_df: DataFrame,
    before_s: int,
    after_s: int,
    keep: Sequence[str] = FILE_KEY,
    writer: FileWriter | None = None,
) -> DataFrame:
    """Extract a mono WAV excerpt, as ``file_bytes``, around each frame position in a row's ``lags``.

    With a ``writer``, each excerpt is written by the task that extracts it, and only its ``location`` is returned.
    """

    def extract_row_excerpts(
        sound: AudioSource, lags: np.ndarray
    ) -> Iterator[ColumnBatch]:
        for lag in lags.tolist():
            position = lag * DEFAULT_ANALYSIS.hop(sound.rate)
            start = max(position - before_s * sound.rate, 0)
            pcm, _ = quantize_pcm16(sound.read(start, position + after_s * sound.rate))
            yield {
                "lag": lag,
                "start_sample": start,
                "n_samples": len(pcm),
                "pcm_sha256": hashlib.sha256(pcm).hexdigest(),
                "file_bytes": encode_wav(pcm.tobytes(), sound.rate),
            }

    schema = "lag BIGINT, start_sample BIGINT, n_samples BIGINT, pcm_sha256 STRING, file_bytes BINARY"
    return _map_audio(
        audio_df, extract_row_excerpts, schema, keep, inputs=["lags"], writer=writer
    )
