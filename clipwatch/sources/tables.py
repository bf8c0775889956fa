"""Output tables in plain Parquet. Nothing here deletes or overwrites stored data."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, concat_ws, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clipwatch.session import hadoop_path, checkpoint_with_metrics, settings, task_count
from clipwatch.sources.folders import list_child_names, exists
from clipwatch.sources.inputs import escape_pattern, empty_dataframe, stream_files

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    # By default Parquet buffers 100 rows before it first checks their size, too many if they hold audio.
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary#samples": "false",
    "parquet.enable.dictionary#pcm": "false",
}
# With committer algorithm v1, an append would also commit the completed tasks left behind by a crashed append.
_APPEND_OPTIONS = {
    **_WRITE_OPTIONS,
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
}
# File creation has a high fixed cost, so keep small partitions distributed across all cores.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"
}


def _choose_codec(df: DataFrame) -> str | None:
    """Choose Zstandard for audio tables, which the default Snappy codec barely compresses."""
    return "zstd" if {"samples", "pcm"}.intersection(df.columns) else None


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a model's. Using Arrow avoids a Python task on read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Fails if the path already exists."""
    df.write.options(**_WRITE_OPTIONS).parquet(path, compression=_choose_codec(df))
    return df.sparkSession.read.schema(df.schema).parquet(escape_pattern(path))


def write_with_quarantine(df: DataFrame, path: str) -> DataFrame:
    """Write a new table in one pass and read back all rows, including quarantined ones.

    Rows that have an ``error`` go to the ``outcome=quarantined`` partition and the rest to ``outcome=ok``.
    """
    labelled_df = df.withColumn(
        "outcome", expr("if(error IS NULL, 'ok', 'quarantined')")
    )
    # With a writer open for each partition, a task does not have to sort its rows first.
    with settings(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
        labelled_df.write.options(**_WRITE_OPTIONS).partitionBy("outcome").parquet(
            path, compression=_choose_codec(df)
        )
    return (
        df.sparkSession.read.schema(labelled_df.schema)
        .parquet(escape_pattern(path))
        .drop("outcome")
    )


def _find_first_unused_number(is_used: Callable[[int], bool]) -> int:
    """Find the smallest unused number by exponential search. Numbers must be allocated consecutively from 0."""
    bound = 1
    while is_used(bound - 1):
        bound *= 2
    return bisect_left(
        range(bound - 1), True, bound // 2, key=lambda number: not is_used(number)
    )


class AppendOnlyTable:
    """A partitioned, append-only Parquet table. Concurrent writers are not supported.

    ``partitions`` maps partition names to expressions that yield numbers, dates or months. A lookup lists and scans
    only the partitions that its rows belong to, so its cost does not grow with the table's history. If the table has
    ``keys``, which must determine a row's partition, a read returns the rows of the latest write for each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        **partitions: Column,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self._partitions = {
            name: coalesce(value.cast("string"), lit("none"))
            for name, value in partitions.items()
        }

    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def is_written(self) -> bool:
        """Return whether any write to the table has completed."""
        return exists(self.spark, f"{self.path}/_SUCCESS")

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows. In a keyed table, tag them with the write sequence number and the streaming ``batch_id``."""
        metadata_exprs = [f"{self._number_a_write()}L AS _written"] if self.keys else []
        metadata_exprs += [
            f"bigint({'NULL' if batch_id is None else batch_id}) AS _batch"
        ] * bool(self.keys)
        partition_cols = list(self._partitions)
        output_df = df.withColumns(self._partitions).selectExpr(
            *self.columns, *metadata_exprs, *partition_cols
        )
        with settings(
            df.sparkSession, _SMALL_PARTITION_SETTINGS if partition_cols else {}
        ):
            rebalanced_df = (
                output_df.hint("rebalance", *partition_cols)
                if partition_cols
                else output_df
            )
            rebalanced_df.write.options(**_APPEND_OPTIONS).parquet(
                self.path, "append", partition_cols, _choose_codec(output_df)
            )

    def write_any(self, df: DataFrame) -> None:
        """Like ``write``, but skip the write if ``df`` is empty."""
        checkpointed_df, metrics = checkpoint_with_metrics(df, n_rows="count(*)")
        if metrics["n_rows"]:
            self.write(checkpointed_df)

    def write_once(self, df: DataFrame) -> None:
        """Write the table's initial rows, unless a write has already completed."""
        if not self.is_written():
            self.write(df)

    def versions(self) -> DataFrame:
        """Return all rows, including superseded ones. Unlike ``read``, this never shuffles."""
        return self._scan([""]).select(*self.columns)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later writes are not visible in the result."""
        stored_df = self._scan([""])
        # Without this filter, Spark would treat reads before and after a write as identical and reuse the first result.
        return self._latest(
            stored_df.where(f"_written < {self._n_writes()}")
            if self.keys
            else stored_df
        )

    def history(self) -> DataFrame:
        """Return all row versions of a keyed table, with an ``is_latest`` flag."""
        return self._with_age(self._scan([""])).selectExpr(
            *self.columns, "_age = 1 AS is_latest"
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Return all row versions in the partitions that the rows of ``df`` belong to."""
        return self._scan(self._folders_of(df)).select(*self.columns)

    def read_current_near(self, df: DataFrame) -> DataFrame:
        """Like ``read``, restricted to the partitions that the rows of ``df`` belong to."""
        return self._latest(self._scan(self._folders_of(df)))

    def read_last_write(self, df: DataFrame) -> DataFrame:
        """Read back the rows of ``df`` immediately after they have been written to a keyed table."""
        return (
            self._scan(self._folders_of(df))
            .where(f"_written = {self._n_writes() - 1}")
            .select(*self.columns)
        )

    def read_matching(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the latest rows for the keys in ``df``, ignoring writes from earlier attempts at batch ``before``."""
        stored_df = self._scan(self._folders_of(df), before)
        return self._latest(
            stored_df.join(df.select(*self.keys), self.keys, "left_semi")
        )

    def read_where(
        self, predicate: Callable[[str], bool], before: int | None = None
    ) -> DataFrame:
        """Like ``read_matching``, for all keys in the partitions whose value satisfies ``predicate``."""
        folders = [
            name for name in list_child_names(self.spark, self.path) if "=" in name
        ]
        return self._latest(
            self._scan(
                [name for name in folders if predicate(name.partition("=")[2])], before
            )
        )

    def stream(self) -> DataFrame:
        """Read the table as a stream of appended rows."""
        return stream_files(
            self.spark, f"{escape_pattern(self.path)}/*=*", "parquet", self.schema
        )

    def _n_writes(self) -> int:
        return _find_first_unused_number(
            lambda write_id: exists(self.spark, f"{self.path}/_writes/{write_id}")
        )

    def _number_a_write(self) -> int:
        """Reserve the next write sequence number with an empty marker file. Unlike a clock, this is monotonic."""
        write_id = self._n_writes()
        marker_path, file_system = hadoop_path(
            self.spark, f"{self.path}/_writes/{write_id}"
        )
        file_system.create(marker_path, False).close()
        return write_id

    def _folders_of(self, df: DataFrame) -> list[str]:
        if not self.exists():
            return []
        path_parts = (
            concat(lit(f"{name}="), value) for name, value in self._partitions.items()
        )
        return [
            folder
            for (folder,) in df.select(concat_ws("/", *path_parts)).distinct().collect()
        ]

    def _scan(self, folders: Iterable[str], before: int | None = None) -> DataFrame:
        schema = f"{self.schema}, _written BIGINT, _batch BIGINT"
        paths = [
            path
            for path in (f"{self.path}/{folder}" for folder in folders)
            if exists(self.spark, path)
        ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                task_count(self.spark)
            )
        }
        with settings(self.spark, listing_conf):
            stored_df = self.spark.read.schema(schema).parquet(
                *map(escape_pattern, paths), recursiveFileLookup=True
            )
        return (
            stored_df if before is None else stored_df.where(f"NOT _batch <=> {before}")
        )

    def _latest(self, stored_df: DataFrame) -> DataFrame:
        return (
            self._with_age(stored_df).where("_age = 1") if self.keys else stored_df
        ).select(*self.columns)

    def _with_age(self, stored_df: DataFrame) -> DataFrame:
        version_rank = expr(
            f"rank() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _written DESC)"
        )
        return stored_df.withColumn("_age", version_rank)


class BatchTable:
    """A table with one folder per micro-batch, grouped into ``part`` folders of 1,000 batches each."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._whole = AppendOnlyTable(spark, path, schema)

    def write_once(self, df: DataFrame) -> None:
        """Write the initial rows that precede the first batch, unless they have already been written."""
        self._of_batch(-1).write_once(df)

    def add(self, df: DataFrame, batch_id: int, key: str) -> None:
        """Append a batch's rows, skipping any ``key`` already written by an earlier attempt at that batch."""
        table = self._of_batch(batch_id)
        table.write(df.join(table.versions(), key, "left_anti").hint("rebalance"))

    def read(self) -> DataFrame:
        return self._whole.read()

    def _of_batch(self, batch_id: int) -> AppendOnlyTable:
        return AppendOnlyTable(
            self._whole.spark,
            f"{self._whole.path}/part={batch_id // 1000}/batch={batch_id}",
            self._whole.schema,
        )


class SnapshotTable:
    """A small table stored as full snapshots, each in a folder with an increasing ``version``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        # Cache the last version added, so that a writer lists the existing versions only once.
        self._added: int | None = None

    def write(self, df: DataFrame, version: int) -> None:
        self._table(version).write_once(df)

    def add(self, df: DataFrame) -> None:
        """Write ``df`` as the next version."""
        version = self._latest_version() + 1
        self.write(df, version)
        self._added = version

    def update(self, df: DataFrame) -> None:
        """Add a version, unless the latest one contains the same rows."""
        if (version := self._latest_version()) >= 0:
            latest_df = self.read(version)
            if (
                latest_df.union(df.select(*latest_df.columns))
                .groupBy(*latest_df.columns)
                .count()
                .where("count = 1")
                .isEmpty()
            ):
                return
        self.add(df)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, by default the latest completed one. A version that was never written is empty."""
        return self._table(
            self._latest_version() if version is None else version
        ).read()

    def _latest_version(self) -> int:
        if self._added is not None:
            return self._added
        folders = (
            name
            for name in list_child_names(self.spark, self.path)
            if name.startswith("version=")
        )
        versions = sorted(
            (int(name.partition("=")[2]) for name in folders), reverse=True
        )
        return next(
            (version for version in versions if self._table(version).is_written()), -1
        )

    def _table(self, version: int) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.path}/version={version}", self.schema, self.keys
        )
