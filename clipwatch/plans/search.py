"""Jobs that search WAV recordings for every clip in the signature library."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, when

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.functions.names import is_recording
from clipwatch.kernels.linear import DECIMALS
from clipwatch.kernels.signal import AnalysisConfig
from clipwatch.operators.audio import (
    DEFAULT_ANALYSIS,
    FILE_KEY,
    decode_files,
    mfcc_blocks,
    resample_audio,
)
from clipwatch.operators.catalog import (
    INVALID_NAME_REASON,
    parse_recording_names,
    with_name,
)
from clipwatch.operators.hits import format_hit_files
from clipwatch.operators.matching import (
    BEST_SCORE_ORDER,
    HITS_PER_PAIR,
    block_peaks,
    top_hits,
    with_second,
)
from clipwatch.operators.ordering import exact_median, first_row
from clipwatch.operators.recordings import recording_peaks
from clipwatch.operators.rows import drop_failed_rows
from clipwatch.operators.signatures import (
    DEFAULT_CLIP_LENGTH,
    TemplateLibrary,
    audio_templates,
)
from clipwatch.session import output_folder, pin, audio_read_settings, spread
from clipwatch.sources.folders import store_files
from clipwatch.sources.inputs import InputSource, read_input
from clipwatch.sources.tables import write_with_quarantine

_CUT_COLUMNS = ["signature_path", "clip_start", "self_score"]
_RECORDING_COLUMNS = [*FILE_KEY, "recorded_at"]
_PAIR_KEYS = [*FILE_KEY, "signature_path"]
_HIT_COLUMNS = [*_PAIR_KEYS, "rank", "recorded_at", "lag", "minute", "second", "score"]


def _decode_clips(spark: SparkSession, data: InputSource) -> DataFrame:
    return decode_files(read_input(spark, data, "signature_files"))


def _library(
    clips: DataFrame,
    offsets_sql: str = "array(0)",
    analysis: AnalysisConfig = DEFAULT_ANALYSIS,
) -> TemplateLibrary:
    """Fit a template for each decoded clip at each start offset in ``offsets_sql``, a SQL array expression."""
    segments = drop_failed_rows(clips).select(
        "*",
        *to_aliased_columns(
            signature_path="file_path",
            clip_start=f"explode({offsets_sql})",
            clip_length=str(DEFAULT_CLIP_LENGTH),
        ),
    )
    templates = audio_templates(segments, ["signature_path", "clip_start"], analysis)
    return TemplateLibrary(
        templates.withColumn("self_score", expr(f"round(eigenvalues[0], {DECIMALS})")),
        _CUT_COLUMNS,
    )


def _read_recordings(spark: SparkSession, data: InputSource) -> DataFrame:
    """Read the audio files, setting ``error`` on those with an invalid file name."""
    files = with_name(
        read_input(spark, data, "audio_files").filter(is_recording("file_path"))
    )
    return files.withColumn("error", when(isnull("recorded_at"), INVALID_NAME_REASON))


def match_signatures(
    spark: SparkSession,
    data: InputSource,
    out: str | None = None,
    hits_per_pair: int = HITS_PER_PAIR,
    preemphasis: float = DEFAULT_ANALYSIS.preemphasis,
) -> DataFrame:
    """Search every recording for every signature, and rank each pair's top-scoring minutes.

    Reads ``audio_files`` and ``signature_files``. Writes ``signature_hits`` and the decoded ``signatures``,
    quarantining the invalid files for each, and one CSV per pair at
    ``hit_files/<signature path>/<recording path>.csv``.
    """
    out = output_folder(spark, out)
    analysis = AnalysisConfig(preemphasis)
    with audio_read_settings(spark):
        library = _library(
            write_with_quarantine(_decode_clips(spark, data), f"{out}/signatures"),
            analysis=analysis,
        )
        peaks = recording_peaks(
            _read_recordings(spark, data), library, _RECORDING_COLUMNS, analysis
        )
        ranked = with_second(top_hits(peaks, _PAIR_KEYS, hits_per_pair))
        hits = drop_failed_rows(
            write_with_quarantine(
                ranked.select(*_HIT_COLUMNS, "error"), f"{out}/signature_hits"
            )
        )
    csv_path = expr("url_encode(signature_path) || '/' || file_path || '.csv'")
    store_files(
        format_hit_files(spread(hits, *FILE_KEY), _PAIR_KEYS).withColumn(
            "file_path", csv_path
        ),
        f"{out}/hit_files",
    )
    return hits


def match_across_rates(
    spark: SparkSession, data: InputSource, out: str | None = None, rate: int = 8000
) -> DataFrame:
    """Search like ``match_signatures``, but resample all audio to ``rate`` so that a clip can match any station.

    Mel bands differ between sample rates, so a clip would not otherwise match its own plays at another rate. Reads
    ``audio_files`` and ``signature_files``; writes ``common_rate_hits``. ``strength`` is the score divided by the
    clip's self-match score.
    """
    with audio_read_settings(spark):
        library = _library(
            resample_audio(read_input(spark, data, "signature_files"), rate)
        )
        peaks = recording_peaks(
            _read_recordings(spark, data),
            library,
            _RECORDING_COLUMNS,
            AnalysisConfig(common_rate=rate),
        )
        ranked = with_second(top_hits(peaks, _PAIR_KEYS))
        hits = ranked.select(
            *_HIT_COLUMNS,
            *to_aliased_columns(strength="try_divide(score, self_score)"),
            "error",
        )
        return drop_failed_rows(
            write_with_quarantine(hits, f"{output_folder(spark, out)}/common_rate_hits")
        )


def signature_confusion(spark: SparkSession, data: InputSource) -> DataFrame:
    """Match the clip library against itself to find clips that would trigger each other's alerts.

    Reads ``signature_files``. A pair is confusable if the played clip scores more than half of the
    signature's self-match score.
    """
    played_clips = read_input(spark, data, "signature_files").withColumnRenamed(
        "file_path", "played_path"
    )
    with audio_read_settings(spark):
        blocks = drop_failed_rows(mfcc_blocks(played_clips, ["played_path"]))
        peaks = pin(
            block_peaks(blocks, _library(_decode_clips(spark, data)), ["played_path"])
        )
    confusable_sql = (
        "played_path != signature_path AND self_score > 0 AND score > self_score / 2"
    )
    best_peaks = first_row(peaks, ["played_path", "signature_path"], BEST_SCORE_ORDER)
    return best_peaks.select(
        "played_path",
        "signature_path",
        "lag",
        "score",
        "self_score",
        *to_aliased_columns(confusable=confusable_sql),
    )


def choose_clip_start(
    spark: SparkSession, data: InputSource, step: int = 1600
) -> DataFrame:
    """Evaluate a segment of each signature every ``step`` samples, and choose the most distinct from broadcast audio.

    Reads ``audio_files`` and ``signature_files``. A segment's ``background`` is the median of its maximum score
    per recording; the chosen segment has the largest margin between its self-match score and that background.
    """
    offsets_sql = (
        f"sequence(0, greatest(int(n_samples) - {DEFAULT_CLIP_LENGTH}, 0), {step})"
    )
    with audio_read_settings(spark):
        library = _library(_decode_clips(spark, data), offsets_sql)
        peaks = recording_peaks(
            parse_recording_names(read_input(spark, data, "audio_files")), library
        )
        max_scores = (
            drop_failed_rows(peaks)
            .groupBy(*FILE_KEY, *_CUT_COLUMNS)
            .agg(*to_aliased_columns(score="max(score)"))
        )
        backgrounds = exact_median(max_scores, _CUT_COLUMNS, "score")
    chosen_sql = "row_number() OVER (PARTITION BY signature_path ORDER BY self_score - median DESC, clip_start) = 1"
    return backgrounds.select(
        *_CUT_COLUMNS, *to_aliased_columns(background="median", chosen=chosen_sql)
    )
