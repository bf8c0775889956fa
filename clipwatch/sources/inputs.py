"""Batch and streaming readers for job inputs, with explicit schemas.

``data`` is either a folder that holds each input as ``<name>.parquet``, or a mapping from input names
to locations or DataFrames. For file-based inputs, a location that does not end in ``.parquet`` is a
folder of raw WAV, YAML or CSV files. A streaming input may be any streaming DataFrame.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, unix_micros

from clipwatch.functions.times import from_epoch
from clipwatch.operators.joins import Lookup, broadcast_limit, estimate_size_sql
from clipwatch.session import pin, checkpoint_with_metrics
from clipwatch.sources.folders import (
    find_files,
    list_folder,
    qualify_path,
    with_content,
)

InputSource = str | Mapping[str, str | DataFrame]

SCHEMAS = {
    "recorders": "station STRING, sample_rate INT, segment_s INT, slide_s INT",
    "stream_chunks": (
        "chunk_id BIGINT, station STRING, chunk_ts TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
        "sample_rate INT, channels INT, samples ARRAY<FLOAT>"
    ),
    "audio_listing": "file_path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ",
    "audio_files": "file_path STRING, modified_at TIMESTAMP_NTZ, file_bytes BINARY",
    "signature_files": "file_path STRING, modified_at TIMESTAMP_NTZ, file_bytes BINARY",
    "mission_docs": "file_path STRING, modified_at TIMESTAMP_NTZ, yaml_text STRING",
    "result_files": "file_path STRING, modified_at TIMESTAMP_NTZ, csv_text STRING",
    "stored_hits": (
        "mission STRING, file_path STRING, rank INT, station STRING, recorded_at TIMESTAMP_NTZ, lag BIGINT, "
        "minute BIGINT, second DOUBLE, score DOUBLE, hit_time TIMESTAMP_NTZ, body STRING, result_path STRING"
    ),
    "hit_reviews": (
        "review_id BIGINT, result_path STRING, minute_bin BIGINT, is_play BOOLEAN, reviewed_at TIMESTAMP_NTZ"
    ),
    "alert_queue": "message_id BIGINT, sent_at TIMESTAMP_NTZ, message_body STRING",
    "alert_archive": "message_id BIGINT, archived_at TIMESTAMP_NTZ, message_body STRING",
    "feature_frames": "series_id STRING, frame_idx BIGINT, features ARRAY<DOUBLE>",
    "signature_frames": "signature_id STRING, frame_idx BIGINT, features ARRAY<DOUBLE>",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, event_type STRING, value DOUBLE",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}

FILES_PER_BATCH_SETTING = "spark.clipwatch.maxFilesPerTrigger"
_FILES_PER_BATCH = 10_000

# These inputs do not exist yet in a new installation.
_OPTIONAL_INPUTS = {"recorders", "result_files", "alert_archive"}
_TEXT_COLUMNS = {"mission_docs": "yaml_text", "result_files": "csv_text"}
_FILE_INPUTS = {"audio_listing", "audio_files", "signature_files", *_TEXT_COLUMNS}
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def input_table_paths(folder: str) -> dict[str, str]:
    """Map each input name to its Parquet path in a folder, except ``stored_hits``, which is stored elsewhere."""
    return {
        name: f"{folder}/{name}.parquet" for name in SCHEMAS if name != "stored_hits"
    }


def _locate(data: InputSource, name: str) -> tuple[str, bool]:
    """Return an input's location and whether it is a folder of raw files."""
    if _resolve_input(data, name) is None:
        raise ValueError(f"No location is given for the input '{name}'")
    location = str(_resolve_input(data, name)).rstrip("/")
    return location, name in _FILE_INPUTS and not location.endswith(".parquet")


def _with_text(listing_df: DataFrame, name: str) -> DataFrame:
    """Add the content of text files. Audio keeps its ``location`` and is not read until an operator needs it."""
    if name not in _TEXT_COLUMNS or "location" not in listing_df.columns:
        return listing_df
    text_sql = f"make_valid_utf8(cast(file_bytes AS string)) AS {_TEXT_COLUMNS[name]}"
    return with_content(listing_df).selectExpr("file_path", "modified_at", text_sql)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so that it can eliminate joins and unions with it."""
    return spark.sql(f"SELECT inline(cast(array() AS ARRAY<STRUCT<{schema}>>))").limit(
        0
    )


def is_folder_input(data: InputSource, name: str) -> bool:
    """Return whether an input is a folder of raw files."""
    return (
        not isinstance(_resolve_input(data, name), DataFrame) and _locate(data, name)[1]
    )


def _resolve_input(data: InputSource, name: str) -> str | DataFrame | None:
    return (data if isinstance(data, Mapping) else input_table_paths(data)).get(name)


def _open_input(
    spark: SparkSession, data: InputSource, name: str, prefixes: Sequence[str]
) -> DataFrame:
    """Return an input's table, or the listing of its folder."""
    source = _resolve_input(data, name)
    if isinstance(source, DataFrame):
        return source
    if source is None and name in _OPTIONAL_INPUTS:
        return empty_dataframe(spark, SCHEMAS[name])
    location, is_folder = _locate(data, name)
    return (
        list_folder(spark, location, prefixes)
        if is_folder
        else spark.read.schema(SCHEMAS[name]).parquet(location)
    )


def read_input(
    spark: SparkSession, data: InputSource, name: str, prefixes: Sequence[str] = ("",)
) -> DataFrame:
    """Read an input. For a folder input, only paths that start with any of the ``prefixes`` are listed."""
    return _with_text(_open_input(spark, data, name, prefixes), name)


def list_input(
    spark: SparkSession, data: InputSource, name: str, prefixes: Sequence[str] = ("",)
) -> DataFrame:
    """Like ``read_input``, but return only ``file_path`` and ``modified_at`` of a file-based input."""
    return _open_input(spark, data, name, prefixes).select("file_path", "modified_at")


def _select_file_metadata(files: DataFrame) -> DataFrame:
    if "location" in files.columns:
        return files.select(
            "file_path",
            "modified_at",
            "location",
            *{"size_bytes"}.intersection(files.columns),
        )
    return files.selectExpr(
        "file_path", "modified_at", "_metadata.file_path AS table_file"
    )


def list_audio(
    spark: SparkSession, data: InputSource, prefixes: Sequence[str] = ("",)
) -> DataFrame:
    """Like ``list_input`` for ``audio_files``, plus the location from which ``ListedAudio`` loads each file."""
    return _select_file_metadata(_open_input(spark, data, "audio_files", prefixes))


def locate_audio(spark: SparkSession, data: InputSource, paths: DataFrame) -> DataFrame:
    """Like ``list_audio``, but look up the given distinct ``paths`` without listing folders. Skip missing files."""
    if is_folder_input(data, "audio_files"):
        return find_files(paths, _locate(data, "audio_files")[0])
    return Lookup.of(paths).join(
        list_audio(spark, data), ["file_path"], "left_semi", hot_keys=False
    )


def _open_stream(spark: SparkSession, data: InputSource, name: str) -> DataFrame:
    if isinstance(_resolve_input(data, name), DataFrame):
        return _resolve_input(data, name)
    location, is_folder = _locate(data, name)
    root = qualify_path(spark, location)
    if not is_folder:
        # A streaming source accepts a single file's path only as a glob pattern.
        parent, _, basename = escape_pattern(root).rpartition("/")
        return stream_files(spark, f"{parent}/{{{basename}}}", "parquet", SCHEMAS[name])
    return stream_files(
        spark, escape_pattern(root), "binaryFile", _BINARY_FILE_SCHEMA
    ).select(
        substr("path", lit(len(root) + 2)).alias("file_path"),
        from_epoch(unix_micros("modificationTime"), "MICROSECOND").alias("modified_at"),
        col("length").alias("size_bytes"),
        col("path").alias("location"),
    )


def stream_input(spark: SparkSession, data: InputSource, name: str) -> DataFrame:
    """Read an input as a stream that picks up every file arriving at its location."""
    return _with_text(_open_stream(spark, data, name), name)


def stream_listing(spark: SparkSession, data: InputSource, name: str) -> DataFrame:
    """Stream the metadata of a file-based input, with the same columns as ``list_audio``.

    Spark cannot prune the columns of a micro-batch, so if the batch included the audio, every query on the paths
    would read all of it.
    """
    return _select_file_metadata(_open_stream(spark, data, name))


class ListedAudio:
    """A checkpointed audio listing (``rows``) that loads content for the rows matching the ``wanted`` predicate.

    For a table input, only the Parquet files containing matching rows are read. Their names are collected to the
    driver, which takes less memory than Spark's own file index for the table.
    """

    def __init__(self, listing_df: DataFrame, wanted: str = "true"):
        table_file_sql = (
            f"if({wanted}, table_file, NULL)"
            if "table_file" in listing_df.columns
            else "NULL"
        )
        self.rows, self._measures = checkpoint_with_metrics(
            listing_df,
            n_bytes=estimate_size_sql(listing_df.drop("table_file").columns),
            files=f"collect_set(string({table_file_sql}))",
        )
        self._wanted = self.rows.filter(wanted)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to the audio of the matching rows and checkpoint the result.

        To avoid shuffling the audio, a listing that exceeds the broadcast limit is processed in groups of files.
        """
        spark = self.rows.sparkSession
        selected_df = self._wanted
        files = sorted(self._measures["files"])
        if "location" in selected_df.columns:
            return pin(transform(selected_df))
        if not files:
            return pin(
                transform(
                    selected_df.withColumn("file_bytes", lit(None).cast("binary"))
                )
            )
        n_groups = min(
            2 * self._measures["n_bytes"] // max(broadcast_limit(selected_df), 1) + 1,
            len(files),
        )

        def load_audio(file_group: list[str]) -> DataFrame:
            audio_df = spark.read.schema(SCHEMAS["audio_files"]).parquet(
                *map(escape_pattern, map(unquote, file_group))
            )
            if n_groups == 1:
                lookup = Lookup(
                    selected_df.drop("table_file"), self._measures["n_bytes"]
                )
            else:
                lookup = Lookup.of(
                    selected_df.filter(col("table_file").isin(file_group)).drop(
                        "table_file"
                    )
                )
            return lookup.join(
                audio_df.select("file_path", "file_bytes"),
                ["file_path"],
                hot_keys=False,
            )

        return reduce(
            DataFrame.union,
            (pin(transform(load_audio(files[i::n_groups]))) for i in range(n_groups)),
        )


def stream_files(
    spark: SparkSession, pattern: str, file_format: str, schema: str
) -> DataFrame:
    """Stream the files matching a glob pattern in bounded micro-batches, regardless of file age."""
    return spark.readStream.load(
        pattern,
        file_format,
        schema,
        recursiveFileLookup=True,
        maxFileAge="36500d",
        maxFilesPerTrigger=spark.conf.get(
            FILES_PER_BATCH_SETTING, str(_FILES_PER_BATCH)
        ),
    )


def escape_pattern(path: str) -> str:
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)
