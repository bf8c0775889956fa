"""Search recordings of any length for a library of clips.

A short segment is analysed and searched in the task that reads it. A multi-hour file is split into spans that are
analysed in parallel. Its frames are materialised until the file's mean is known, then searched in place. Both paths give
the same peaks, and neither samples nor frames are shuffled as long as the means, one per long file, can be broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from clipwatch.functions.columns import floor_div, to_aliased_columns
from clipwatch.kernels.signal import N_CEPSTRA, AnalysisConfig
from clipwatch.operators.audio import (
    DEFAULT_ANALYSIS,
    FILE_KEY,
    is_file_listing,
    mfcc_blocks,
    build_mfcc_reader,
    mfcc_span_blocks,
)
from clipwatch.operators.joins import Lookup
from clipwatch.operators.matching import (
    BEST_SCORE_ORDER,
    BLOCK_FIELDS,
    PEAK_SCHEMA,
    block_peaks,
    make_peak_finder,
)
from clipwatch.operators.ordering import first_row
from clipwatch.operators.rows import ColumnBatch, map_rows, drop_failed_rows
from clipwatch.operators.signatures import TemplateLibrary
from clipwatch.session import pin

WHOLE_FILE_SETTING = "spark.clipwatch.wholeFileBytes"
_WHOLE_FILE_BYTES = 32 << 20

FILE_CHANGED_ERROR = "cannot be read: the file changed meanwhile"


def recording_peaks(
    audio: DataFrame,
    library: TemplateLibrary,
    keep: Sequence[str] = FILE_KEY,
    analysis: AnalysisConfig = DEFAULT_ANALYSIS,
    only: str | None = None,
) -> DataFrame:
    """Return the best ``lag`` per recording, clip and time bin, with its ``score`` and ``minute``.

    ``keep`` lists the pass-through columns and must include ``file_path``, which must be unique. ``only`` names one of
    them, an array of the clip keys to search that recording for; it is dropped from the output. Every row includes its
    recording's ``n_samples``. A file that cannot be read in full yields no peaks, just one ``error`` row, or one per
    key if ``only`` is set.
    """
    passthrough_columns = [*(name for name in keep if name != only), "n_samples"]
    bin_options = {
        "steps_per_second": analysis.frames_per_second,
        "bin_seconds": analysis.bin_seconds,
    }

    def search_blocks(blocks: DataFrame) -> DataFrame:
        if only is None:
            return block_peaks(blocks, library, passthrough_columns, **bin_options)
        tagged_blocks = blocks.withColumn(
            "_unserved", expr(f"nvl2(error, {only}, NULL)")
        )
        return _explode_errors_by_key(
            block_peaks(
                tagged_blocks,
                library,
                [*passthrough_columns, "_unserved"],
                only=only,
                **bin_options,
            ),
            library,
        )

    def search_whole_files(files: DataFrame) -> DataFrame:
        if library.has_split_signatures or library.n_groups(files) > 1:
            return search_blocks(mfcc_blocks(files, keep, analysis))
        return _analyse_and_search(files, library, keep, analysis, only)

    max_whole_file_bytes = int(
        audio.sparkSession.conf.get(WHOLE_FILE_SETTING, str(_WHOLE_FILE_BYTES))
    )
    is_long = expr(f"coalesce(size_bytes, 0) > {max_whole_file_bytes}")
    if not is_file_listing(audio) or audio.filter(is_long).isEmpty():
        return search_whole_files(audio)
    spans = pin(mfcc_span_blocks(audio.filter(is_long), library.reach, keep, analysis))
    time_bin = floor_div(f"(lag * {analysis.hop_ms} div 1000)", analysis.bin_seconds)
    long_file_peaks = first_row(
        search_blocks(with_file_means(spans, keep)),
        [*FILE_KEY, *library.keys, time_bin],
        BEST_SCORE_ORDER,
    )
    return search_whole_files(audio.filter(~is_long)).unionByName(long_file_peaks)


def _explode_errors_by_key(peaks: DataFrame, library: TemplateLibrary) -> DataFrame:
    """Explode each failed file's error row into one row per clip key in ``_unserved``."""
    key = library.keys[0]
    return peaks.withColumn(
        key, expr(f"explode(coalesce(_unserved, array({key})))")
    ).drop("_unserved")


def _analyse_and_search(
    audio: DataFrame,
    library: TemplateLibrary,
    keep: Sequence[str],
    analysis: AnalysisConfig,
    only: str | None,
) -> DataFrame:
    """Analyse and search each recording in the same Python worker, caching the frames of one file at a time."""
    input_df, read_mfcc, input_columns = build_mfcc_reader(audio, analysis)
    find_peaks = make_peak_finder(
        library, analysis.frames_per_second, analysis.bin_seconds
    )
    block_cache: dict[int, list[ColumnBatch]] = {}

    def search_bank(
        row_id: int,
        bank: int,
        signatures: pa.StructArray,
        clip_keys: pa.Array | None,
        *reader_args,
    ) -> Iterator[ColumnBatch]:
        # A recording's banks are processed consecutively, so it is analysed (or fails) only once, on the first bank.
        if row_id not in block_cache:
            block_cache.clear()
            block_cache.setdefault(row_id, []).extend(read_mfcc(*reader_args))
        for block in block_cache[row_id]:
            for peaks in find_peaks(
                bank, signatures, clip_keys, *(block[name] for name in BLOCK_FIELDS)
            ):
                yield peaks | {"n_samples": block["n_samples"]}

    def search_recordings(recording_banks: DataFrame) -> DataFrame:
        return map_rows(
            recording_banks.withColumn(
                "_wanted", expr(only or "cast(NULL AS ARRAY<STRING>)")
            ),
            search_bank,
            f"n_samples BIGINT, {library.key_schema}, {PEAK_SCHEMA}",
            keep=[name for name in keep if name != only],
            inputs=["_row", "bank", "signatures", "_wanted", *input_columns],
            failures=True,
            keep_if_failed=["_wanted"] if only else [],
        )

    search_results = library.sweep(
        input_df.withColumn("_row", monotonically_increasing_id()),
        search_recordings,
        only,
    )
    return (
        _explode_errors_by_key(
            search_results.withColumnRenamed("_wanted", "_unserved"), library
        )
        if only
        else search_results
    )


def with_file_means(spans: DataFrame, keep: Sequence[str] = FILE_KEY) -> DataFrame:
    """Add the file-level ``mean`` to the materialised output of ``mfcc_span_blocks``.

    If any task failed to read a file, or tasks disagree on its length, all its blocks are replaced by a single
    ``error`` row. Otherwise a partial result would mark the recording as scored.
    """
    mean_exprs = ", ".join(
        f"try_divide(sum(total[{dim}]), sum(n_frames))" for dim in range(N_CEPSTRA)
    )
    error_expr = f"coalesce(min(error), if(min(n_samples) < max(n_samples), '{FILE_CHANGED_ERROR}', NULL))"
    file_stats = Lookup.of(
        spans.groupBy(*keep).agg(
            *to_aliased_columns(mean=f"array({mean_exprs})", error=error_expr)
        )
    )
    means = Lookup(
        drop_failed_rows(file_stats.rows).select(*FILE_KEY, "mean"), file_stats.n_bytes
    )
    blocks = means.join(
        spans.filter("size(frame_idx) > 0").drop("total", "n_frames"), FILE_KEY
    )
    return blocks.unionByName(
        file_stats.rows.filter("error IS NOT NULL").drop("mean"),
        allowMissingColumns=True,
    )
