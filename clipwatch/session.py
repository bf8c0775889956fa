"""Spark session settings, and the shared checkpoint directory that jobs use to truncate lineage."""

from __future__ import annotations

import atexit
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A pass runs many short queries. These settings make each cheaper to build and let them reuse generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# An audio row can be several megabytes, and is much larger in memory than on disk. Use small read batches,
# and allow even small files to be split across tasks.
AUDIO_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.files.openCostInBytes": "128k",
}

_SCRATCH_FOLDERS: ContextVar[list[str]] = ContextVar("scratch_folders")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The jobs also work with any other session."""
    builder = SparkSession.builder.appName("clipwatch").config(
        map={**SESSION_SETTINGS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for the duration of a ``with`` block, then restore the previous values."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def audio_read_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes scan and Arrow batch sizes for audio rows."""
    return settings(spark, AUDIO_SETTINGS)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the partition count to use where AQE cannot adjust it. Spark's default only suits a cluster."""
    key = "spark.sql.shuffle.partitions"
    configured_partitions = (
        spark.conf.get(key, None) if _is_local(spark) else spark.conf.get(key)
    )
    return int(configured_partitions or spark.sparkContext.defaultParallelism)


def shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder, which is removed at exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and posixpath.normpath(urlsplit(configured_dir).path) not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="clipwatch-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``Path`` and ``FileSystem`` for ``path``, as resolved by Spark's readers and writers."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


def output_folder(spark: SparkSession, out: str | None) -> str:
    """Return ``out`` if given, otherwise a unique path under the shared checkpoint directory."""
    return (
        out.rstrip("/") if out else f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition by ``columns`` with a fixed partition count, for work that is expensive even on small rows.

    Without an explicit count, AQE would coalesce the partitions based on their size in bytes.
    """
    return rows.repartition(task_count(rows.sparkSession), *columns)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that ``pin`` and ``stage_to_parquet`` created within the block on this thread.

    Data needed after the block must be read from a stored table or passed to ``durable_checkpoint``.
    """
    scratch_dirs: list[str] = []
    token = _SCRATCH_FOLDERS.set(scratch_dirs)
    try:
        yield
    finally:
        _SCRATCH_FOLDERS.reset(token)
        for scratch_dir in scratch_dirs:
            jvm_path, file_system = hadoop_path(spark, scratch_dir)
            file_system.delete(jvm_path, True)


def durable_checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a reliable checkpoint that survives executor loss and ``scratch`` cleanup."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def pin(rows: DataFrame) -> DataFrame:
    """Like ``durable_checkpoint``, but the checkpoint is deleted when the enclosing ``scratch`` block, if any, exits."""
    checkpointed = durable_checkpoint(rows)
    _SCRATCH_FOLDERS.get([]).append(
        checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return checkpointed


def stage_to_parquet(rows: DataFrame) -> DataFrame:
    """Like ``pin``, but write to Parquet so Spark knows the actual size. A checkpoint keeps its plan's size estimate."""
    staging_dir = output_folder(rows.sparkSession, None)
    _SCRATCH_FOLDERS.get([]).append(staging_dir)
    rows.write.parquet(staging_dir, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` with ``pin`` and compute SQL aggregates over all of them in the same action."""
    observation = Observation()
    checkpointed = pin(
        rows.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
        )
    )
    return checkpointed, observation.get
