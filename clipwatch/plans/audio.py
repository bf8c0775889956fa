"""Jobs that preprocess and analyse audio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.operators.audio import (
    FILE_KEY,
    decode_spans,
    frame_energies,
    mfcc_frames,
    find_silent_intervals,
    resample_spans,
)
from clipwatch.operators.chunks import convert_chunks
from clipwatch.operators.rows import drop_failed_rows
from clipwatch.session import output_folder, audio_read_settings
from clipwatch.sources.inputs import InputSource, read_input
from clipwatch.sources.tables import write_with_quarantine

_OVERALL_RMS_SQL = "sqrt(sum(rms * rms * n_samples) / sum(n_samples))"


def _write_audio_table(df: DataFrame, out: str | None, table_name: str) -> DataFrame:
    with audio_read_settings(df.sparkSession):
        return write_with_quarantine(
            df, f"{output_folder(df.sparkSession, out)}/{table_name}"
        )


def decode_audio(
    spark: SparkSession, data: InputSource, out: str | None = None
) -> DataFrame:
    """Decode all WAV files to mono samples and return each file's format and levels, or its decoding error.

    Reads ``audio_files``; writes the samples to ``decoded_audio``, one row per two-minute span of a file.
    """
    spans = _write_audio_table(
        decode_spans(read_input(spark, data, "audio_files")), out, "decoded_audio"
    )
    format_aggs = {
        "sample_rate": "max(sample_rate)",
        "channels": "max(channels)",
        "n_samples": "sum(n_samples)",
    }
    summary_aggs = to_aliased_columns(
        readable="count(error) = 0",
        **format_aggs,
        peak="max(peak)",
        rms=_OVERALL_RMS_SQL,
        error="min(error)",
    )
    return spans.groupBy(*FILE_KEY).agg(*summary_aggs)


def condition_chunks(
    spark: SparkSession, data: InputSource, out: str | None = None
) -> DataFrame:
    """Validate and deduplicate stream chunks, convert them to mono 16-bit PCM, and return levels and checksums.

    Reads ``stream_chunks``; writes the samples to ``conditioned_chunks``.
    """
    pcm_chunks = convert_chunks(read_input(spark, data, "stream_chunks")).selectExpr(
        "*", "sha2(pcm, 256) AS pcm_sha256"
    )
    return drop_failed_rows(
        _write_audio_table(pcm_chunks, out, "conditioned_chunks")
    ).drop("pcm")


def resample_recordings(
    spark: SparkSession,
    data: InputSource,
    out: str | None = None,
    target_rate: int = 16000,
) -> DataFrame:
    """Resample all recordings to mono at ``target_rate`` so they can be compared with clips at that sample rate.

    Reads ``audio_files``; writes the samples to ``resampled_audio``, one row per two-minute span of a file.
    """
    spans = _write_audio_table(
        resample_spans(read_input(spark, data, "audio_files"), target_rate),
        out,
        "resampled_audio",
    )
    summary_aggs = to_aliased_columns(
        source_rate="max(source_rate)",
        n_samples="sum(n_samples)",
        rms=_OVERALL_RMS_SQL,
        error="min(error)",
    )
    return drop_failed_rows(spans.groupBy(*FILE_KEY).agg(*summary_aggs))


def frame_recordings(
    spark: SparkSession, data: InputSource, out: str | None = None
) -> DataFrame:
    """Split every recording into overlapping 25 ms frames and compute each frame's energy after pre-emphasis.

    Reads ``audio_files``; writes ``frame_energies``.
    """
    return drop_failed_rows(
        _write_audio_table(
            frame_energies(read_input(spark, data, "audio_files")),
            out,
            "frame_energies",
        )
    )


def mfcc_features(
    spark: SparkSession, data: InputSource, out: str | None = None
) -> DataFrame:
    """Extract 13 mel-frequency cepstral coefficients (MFCCs) per 10 ms from every recording.

    Reads ``audio_files``; writes ``mfcc_features``.
    """
    return drop_failed_rows(
        _write_audio_table(
            mfcc_frames(read_input(spark, data, "audio_files")), out, "mfcc_features"
        )
    )


def dead_air(
    spark: SparkSession,
    data: InputSource,
    out: str | None = None,
    silence_threshold: float = 16.0,
    min_seconds: float = 1.0,
) -> DataFrame:
    """Detect silent intervals in recordings, which indicate a station or recorder outage.

    Reads ``audio_files``; writes ``dead_air``.
    """
    silent_intervals = find_silent_intervals(
        read_input(spark, data, "audio_files"), silence_threshold, min_seconds
    )
    return drop_failed_rows(_write_audio_table(silent_intervals, out, "dead_air"))
