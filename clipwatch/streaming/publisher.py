"""Streaming publisher that deduplicates queued alerts, publishes their text and archives them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from clipwatch.functions.alerts import format_publish_text
from clipwatch.functions.times import from_epoch
from clipwatch.session import pin
from clipwatch.sources.inputs import escape_pattern
from clipwatch.sources.tables import BatchTable, AppendOnlyTable
from clipwatch.streaming.queries import StreamingRun


class Publisher:
    """Writes queued messages with their ``published_text`` to ``published``, and their full bodies to ``archive``.

    The queue is a stream with a ``message_id`` of any type and a ``message_body``. Seen ids are tracked as keys in
    Spark's state store, which is seeded from the archive. Each batch therefore does one lookup per message, reads
    neither table and writes one directory to each, whether ids are sequential or random. Delivering the texts is
    left to downstream consumers of the table.
    """

    def __init__(
        self,
        queue: DataFrame,
        run: StreamingRun,
        initial_archive: DataFrame | None = None,
    ):
        self._queue = queue
        self._run = run
        spark = queue.sparkSession
        queue_schema = ", ".join(f"{name} {dtype}" for name, dtype in queue.dtypes)
        id_schema = f"message_id {dict(queue.dtypes)['message_id']}"
        self.published = BatchTable(
            spark, f"{run.out}/published", f"{queue_schema}, published_text STRING"
        )
        self.archive = BatchTable(
            spark,
            f"{run.out}/archive",
            f"{id_schema}, archived_at TIMESTAMP_NTZ, message_body STRING",
        )
        # Stored with the checkpoints, so a stream that loses them is reseeded from the current archive.
        self._archived_at_start = AppendOnlyTable(
            spark, f"{run.out}/progress/archived_ids", id_schema
        )
        if initial_archive is not None:
            self.archive.write_once(initial_archive)

    def start(self) -> StreamingQuery:
        seed_table = self._archived_at_start
        if not seed_table.is_written():
            seed_table.write(self.archive.read().select("message_id").distinct())
        # With no maxFilesPerTrigger limit, all archived ids arrive in the first batch.
        archived_ids = seed_table.spark.readStream.schema(seed_table.schema).parquet(
            escape_pattern(seed_table.path)
        )
        queued = self._queue.mapInArrow(
            _deduplicate_batches, self._queue.schema.toNullable()
        ).withColumn("is_queued", lit(True))
        deduplicated = queued.unionByName(
            archived_ids, allowMissingColumns=True
        ).dropDuplicates(["message_id"])
        return self._run.start("publisher", deduplicated, self._publish, stateful=True)

    def _publish(self, messages: DataFrame, batch_id: int) -> None:
        pending = messages.filter("is_queued")
        if batch_id == 0:
            # Only in the first batch can a queued message reach the state store before its archived id.
            pending = pin(
                pending.join(self._archived_at_start.read(), "message_id", "left_anti")
            )
        if pending.isEmpty():
            return
        now = from_epoch(unix_micros(current_timestamp()), "MICROSECOND")
        self.published.add(
            pending.withColumn("published_text", format_publish_text("message_body")),
            batch_id,
            "message_id",
        )
        self.archive.add(pending.withColumn("archived_at", now), batch_id, "message_id")


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``message_id`` before the shuffle to avoid skew from redelivered messages."""
    for batch in batches:
        id_codes = batch["message_id"].dictionary_encode(null_encoding="encode").indices
        yield batch.take(np.unique(id_codes, return_index=True)[1])
