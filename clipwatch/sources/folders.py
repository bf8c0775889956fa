"""Distributed listing, reading and writing of individually named files.

Spark's built-in file sources skip empty files, cannot defer reading until after a join and cannot write a
file under a given name. Recordings and result files need all three capabilities.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, expr, lit
from pyspark.sql.types import StructType

from clipwatch.session import hadoop_path, spread, stage_to_parquet

_LISTING_SCHEMA = "file_path STRING, modified_at TIMESTAMP_NTZ, size_bytes BIGINT"
_TEMP_FILE_MARKER = ".unfinished-"
_MAX_NAME_LENGTH = 255
_LISTING_BATCH = 10_000
_READ_BATCH_BYTES = 8 << 20
_HEAD_BYTES = 4096
_S3_SCHEMES = ("s3", "s3a", "s3n")
# Maps PyArrow options to the equivalent Hadoop config keys for S3-compatible stores.
_S3_SETTINGS = {
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
}


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with the cluster's default file system so that it resolves identically on every node."""
    jvm_path, file_system = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    jvm_path, file_system = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if the folder does not exist."""
    jvm_path, file_system = hadoop_path(spark, folder)
    if not file_system.exists(jvm_path):
        return []
    # Concatenate the paths in the JVM, as fetching them one by one over Py4J is slow.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(jvm_path)
    )
    joined_paths = (
        ","
        + _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
    )
    return (
        joined_paths.split(f",{paths[0].getParent().toString()}/")[1:]
        if len(paths)
        else []
    )


class FileSystems:
    """Executor-side file access. Each task opens its own connections, using any session endpoint and credentials."""

    def __init__(self, spark: SparkSession):
        hadoop_conf = spark._jsc.hadoopConfiguration()
        s3_options = {
            name: spark.conf.get(key, hadoop_conf.get(key))
            for name, key in _S3_SETTINGS.items()
        }
        self._s3 = {name: value for name, value in s3_options.items() if value}
        self._connected = {"file:": fs.LocalFileSystem()}
        self._folders_made = set()

    def resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        """Split a qualified location into its file system and the path within it."""
        # Parse only the URI prefix. It is shared across files, so the call hits urlsplit's cache.
        scheme, authority = urlsplit("/".join(location.split("/", 3)[:3]))[:2]
        root = f"{scheme}://{authority}" if authority else f"{scheme}:"
        if root not in self._connected:
            if scheme in _S3_SCHEMES and self._s3:
                file_system = fs.S3FileSystem(**self._s3)
                base_path = authority
            else:
                file_system, base_path = fs.FileSystem.from_uri(
                    f"s3://{authority}" if scheme in _S3_SCHEMES else f"{root}/"
                )
            self._connected[root] = fs.SubTreeFileSystem(base_path, file_system)
        path = location[len(root) :]
        return self._connected[root], path if root == "file:" else path.lstrip("/")

    def open(self, location: str) -> pa.NativeFile:
        file_system, path = self.resolve(location)
        return file_system.open_input_file(path)

    def read(self, location: str) -> bytes:
        with self.open(location) as file:
            return file.read()

    @contextmanager
    def ranges(
        self, location: str
    ) -> Iterator[tuple[Callable[[int, int], bytes], int]]:
        """Yield a byte-range reader and the file size. The start of the file is prefetched in a single request."""

        def read_range(start: int, stop: int) -> bytes:
            content = (
                head[start:stop]
                if stop <= len(head)
                else file.read_at(stop - start, start)
            )
            if len(content) < stop - start:
                raise OSError("the file has shrunk")
            return content

        try:
            file = self.open(location)
        except ValueError as error:
            raise OSError(error) from error
        with file:
            head = file.read(_HEAD_BYTES)
            yield read_range, file.size()

    def write(self, location: str, chunks: Iterable[bytes | pa.Buffer]) -> None:
        """Write a file atomically, so that task retries are safe."""
        file_system, path = self.resolve(location)
        parent = path[: path.rfind("/") + 1]
        if parent not in self._folders_made:
            file_system.create_dir(os.path.dirname(path))
            self._folders_made.add(parent)
        temp_path = parent + _TEMP_FILE_MARKER + os.urandom(16).hex()
        with file_system.open_output_stream(temp_path, compression=None) as file:
            for chunk in chunks:
                file.write(chunk)
        file_system.move(temp_path, path)


def list_folder(
    spark: SparkSession, folder: str, prefixes: Sequence[str] = ("",)
) -> DataFrame:
    """Recursively list files whose relative ``file_path`` starts with any of the ``prefixes``, without opening them.

    The traversal is breadth-first, with each level's folders distributed across all tasks. Folders that cannot match
    a prefix are pruned. The result includes the ``location`` column required by ``with_content``.
    """
    root, prefixes, file_systems = (
        qualify_path(spark, folder),
        tuple(prefixes),
        FileSystems(spark),
    )

    def should_include(path: str, is_file: bool) -> bool:
        if is_file:
            return path.startswith(prefixes) and not os.path.basename(path).startswith(
                _TEMP_FILE_MARKER
            )
        return path.startswith(prefixes) or any(
            prefix.startswith(f"{path}/") for prefix in prefixes
        )

    def list_children(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = file_systems.resolve(root)
        for parent in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            file_infos = file_system.get_file_info(
                fs.FileSelector(
                    os.path.join(base_path, parent), allow_not_found=bool(parent)
                )
            )
            for start in range(0, len(file_infos), _LISTING_BATCH):
                info_by_path = {
                    os.path.join(parent, e.base_name): e
                    for e in file_infos[start : start + _LISTING_BATCH]
                }
                entries = {
                    path: entry
                    for path, entry in info_by_path.items()
                    if should_include(path, entry.is_file)
                }
                columns = {
                    "file_path": pa.array(entries.keys(), pa.string()),
                    "modified_at": pa.array(
                        [(e.mtime_ns or 0) // 1000 for e in entries.values()],
                        pa.timestamp("us"),
                    ),
                    "size_bytes": pa.array(
                        [e.size if e.is_file else None for e in entries.values()],
                        pa.int64(),
                    ),
                }
                yield pa.record_batch(columns)

    folders_df = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
    level_dfs = []
    while not level_dfs or not folders_df.isEmpty():
        level_dfs.append(
            stage_to_parquet(
                (
                    spread(folders_df, "file_path") if level_dfs else folders_df
                ).mapInArrow(list_children, _LISTING_SCHEMA)
            )
        )
        folders_df = level_dfs[-1].filter("size_bytes IS NULL")
    files_df = reduce(DataFrame.union, level_dfs).filter("size_bytes IS NOT NULL")
    return files_df.withColumn("location", concat(lit(f"{root}/"), "file_path"))


def find_files(paths_df: DataFrame, folder: str) -> DataFrame:
    """Look up ``size_bytes`` and ``location`` of each ``file_path`` that is a file in a folder, without listing it."""
    root = qualify_path(paths_df.sparkSession, folder)
    file_systems = FileSystems(paths_df.sparkSession)

    def get_file_size(location: str) -> int | None:
        file_system, path = file_systems.resolve(location)
        try:
            entry = file_system.get_file_info(path)
        except OSError:
            # The later read will also fail, and will record the error without affecting the other files.
            return 0
        return entry.size if entry.is_file else None

    def add_file_sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch["file_path"].to_pylist()
            sizes = [
                (
                    get_file_size(f"{root}/{path}")
                    if path == _sanitise_path(path)
                    else None
                )
                for path in paths
            ]
            yield batch.append_column(
                "size_bytes", pa.array(sizes, pa.int64())
            ).drop_null()

    files_df = spread(paths_df.select("file_path"), "file_path").mapInArrow(
        add_file_sizes, "file_path STRING, size_bytes BIGINT"
    )
    return files_df.withColumn("location", concat(lit(f"{root}/"), "file_path"))


def with_content(listing_df: DataFrame, is_repartitioned: bool = False) -> DataFrame:
    """Read the file at each row's ``location`` into ``file_bytes``. Filter and join before calling this.

    A missing or unreadable file gets null bytes, with the reason in ``error``. If ``is_repartitioned`` is set, the
    listing is read in its existing order, without a shuffle.
    """
    file_systems = FileSystems(listing_df.sparkSession)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, buffered_bytes = [], 0
            for end, location in enumerate(batch["location"].to_pylist(), start=1):
                try:
                    results.append((file_systems.read(location), None))
                    buffered_bytes += len(results[-1][0])
                except (OSError, ValueError) as error:
                    results.append((None, f"cannot be read: {error}"))
                if buffered_bytes >= _READ_BATCH_BYTES or end == batch.num_rows:
                    new_columns = map(
                        pa.array, zip(*results), (pa.binary(), pa.string())
                    )
                    yield pa.record_batch(
                        [*batch[end - len(results) : end].columns, *new_columns],
                        schema.names,
                    )
                    results, buffered_bytes = [], 0

    schema = (
        listing_df.schema.toNullable()
        .add("file_bytes", "binary")
        .add("_failure", "string")
    )
    loaded_df = (
        listing_df if is_repartitioned else spread(listing_df, "location")
    ).mapInArrow(read_files, schema)
    error = coalesce(
        *(name for name in ("error", "_failure") if name in loaded_df.columns)
    )
    return loaded_df.withColumn("error", error).drop("location", "_failure")


def repartition_by_folder(
    files_df: DataFrame, path_col: str = "file_path"
) -> DataFrame:
    """Distribute files evenly across all tasks and sort each partition by folder.

    File systems lock a folder to add a file, so each task visits the folders in a different order to limit contention.
    """
    folder_sql = f"left({path_col}, length({path_col}) - length(substring_index({path_col}, '/', -1)))"
    return spread(files_df, path_col).sortWithinPartitions(
        expr(f"xxhash64(spark_partition_id(), {folder_sql})")
    )


class FileWriter:
    """Writes each row's ``file_bytes`` under a folder, at the path that ``name`` builds from its ``columns``.

    A task that generates files can call this on its own batches to avoid a second Python worker.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[str] = ("file_path",),
        name: Callable[..., str] = os.fspath,
    ):
        self._root = qualify_path(spark, folder)
        self._file_systems = FileSystems(spark)
        self._columns, self._name = columns, name
        jvm_path, file_system = hadoop_path(spark, self._root)
        file_system.mkdirs(jvm_path)

    @staticmethod
    def schema(input_schema: StructType) -> StructType:
        """Return the output schema, which drops ``file_bytes`` and adds ``location``."""
        metadata_schema = StructType(
            [field for field in input_schema if field.name != "file_bytes"]
        )
        return metadata_schema.toNullable().add("location", "string")

    def write(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write one file per row. Rows with null content, such as failed rows, produce no file."""
        for batch in batches:
            path_parts = (batch[column].to_pylist() for column in self._columns)
            locations = pa.array(
                list(map(self._write_one, batch["file_bytes"], *path_parts)),
                pa.string(),
            )
            yield batch.drop_columns("file_bytes").append_column("location", locations)

    def _write_one(self, content: pa.BinaryScalar, *path_parts) -> str | None:
        if not content.is_valid:
            return None
        location = f"{self._root}/{_sanitise_path(self._name(*path_parts))}"
        self._file_systems.write(location, [content.as_buffer()])
        return location


def write_files(
    files_df: DataFrame, folder: str, path_col: str = "file_path"
) -> DataFrame:
    """Lazily write each row's ``file_bytes`` under a folder, at the relative path in ``path_col``.

    Returns the rows with ``location`` in place of ``file_bytes``. Each file is written atomically.
    """
    writer = FileWriter(files_df.sparkSession, folder, [path_col])
    return files_df.mapInArrow(writer.write, writer.schema(files_df.schema))


def store_files(files_df: DataFrame, folder: str, path_col: str = "file_path") -> None:
    """Run ``write_files`` eagerly."""
    write_files(files_df.select(path_col, "file_bytes"), folder, path_col).write.format(
        "noop"
    ).mode("append").save()


def _sanitise_path(path: str) -> str:
    """Sanitise a data-derived path so that it is valid and cannot escape the output folder."""
    segments = []
    for segment in filter(None, path.replace("\0", "%00").split("/")):
        encoded = segment.encode()
        if len(encoded) > _MAX_NAME_LENGTH:
            segment = hashlib.sha256(encoded).hexdigest() + encoded[-128:].decode(
                errors="ignore"
            )
        segments.append(
            segment.replace(".", "%2E") if segment in (".", "..") else segment
        )
    return "/".join(segments)
