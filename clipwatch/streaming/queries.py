"""Helpers for starting and awaiting streaming queries, plus shared transformations.

No query uses a watermark, so late files, chunks and messages are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.session import pin, scratch, settings, task_count

POLL_INTERVAL = "30 seconds"

# Without a watermark, state is never evicted and must live on disk, not on the heap. Session config takes precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingRun:
    """Output and checkpoint location for a group of queries, and whether they keep running after catching up."""

    out: str
    follow: bool = False

    def start(
        self,
        name: str,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        stateful: bool = False,
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` with each micro-batch and its id, which is stable across replays.

        Batches of a ``stateful`` stream contain updated rows. They are materialized first, since Spark needs
        them fully computed exactly once to commit the state. Scratch data is cleaned up after each batch.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch(batch_df.sparkSession):
                batch_df = pin(batch_df) if stateful else batch_df
                # Spark disables adaptive query execution for streams, but the work within a batch benefits from it.
                with settings(
                    batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
                ):
                    batch_handler(batch_df, batch_id)

        trigger = (
            {"processingTime": POLL_INTERVAL} if self.follow else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(
            "update" if stateful else "append"
        ).trigger(**trigger)
        spark = stream.sparkSession
        state_store_conf = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_STORE_DEFAULTS.items()
        }
        with settings(
            spark,
            {
                **state_store_conf,
                "spark.sql.shuffle.partitions": str(task_count(spark)),
            },
        ):
            return writer.foreachBatch(process_batch).start(
                checkpointLocation=f"{self.out}/progress/{name}"
            )

    def chain(
        self,
        *stages: Callable[[], StreamingQuery],
        meanwhile: Callable[[], None] | None = None,
    ) -> None:
        """Run a pipeline of dependent queries: concurrently if ``follow`` is set, otherwise sequentially."""
        with ExitStack() as cleanup:
            queries = []
            for start_query in stages:
                queries.append(start_query())
                cleanup.callback(queries[-1].stop)
                if not self.follow:
                    await_all(queries[-1], meanwhile=meanwhile)
            await_all(*queries, meanwhile=meanwhile)


def await_all(
    *queries: StreamingQuery, meanwhile: Callable[[], None] | None = None
) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the others.

    The ``meanwhile`` callback runs every few seconds, and once more at the end.
    """
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
            if meanwhile:
                meanwhile()
    finally:
        for query in queries:
            query.stop()


def deduplicate_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a stateful stream that emits each distinct row in the first micro-batch that contains it.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, which avoids skew
    when a row is redelivered many times.
    """
    timestamped = stream.select(*columns, current_timestamp().alias("batch_time"))
    aggregated = timestamped.groupBy(*columns).agg(
        *to_aliased_columns(is_new="min(batch_time) = max(batch_time)")
    )
    return aggregated.filter("is_new").drop("is_new")
