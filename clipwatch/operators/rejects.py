"""Change log of rejects: records when a file starts failing for a mission, changes failure status or recovers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.functions.names import parse_start_time
from clipwatch.functions.times import format_month
from clipwatch.operators.catalog import MISSION_FILE_KEY
from clipwatch.sources.tables import AppendOnlyTable

_CHANGES_SCHEMA = """mission STRING, file_path STRING, pass_no INT, event STRING, status STRING, previous_status STRING,
    reason STRING"""
_EVENT_SQL = "CASE WHEN previous_status IS NULL THEN 'opened' WHEN status IS NULL THEN 'resolved' ELSE 'changed' END"


class RejectLog:
    """Append-only log of ``status`` changes per mission/file pair. A null status marks a failure as resolved.

    Pass numbers continue from the last pass that logged a change. Rows from streams and backfills have a null ``pass_no``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = AppendOnlyTable(
            spark,
            path,
            _CHANGES_SCHEMA,
            MISSION_FILE_KEY,
            month=format_month(parse_start_time("file_path")),
        )
        self._pass_no: int | None = None

    def read(self) -> DataFrame:
        """Return the currently rejected pairs with their ``status`` and a human-readable ``reason``."""
        return self._still_open(self._log.read())

    def changes(self) -> DataFrame:
        """Return the full change history. ``is_open`` flags the rows that ``read`` returns."""
        return self._log.history().selectExpr(
            *self._log.columns, "is_latest AND status IS NOT NULL AS is_open"
        )

    def update(self, rejects: DataFrame, scope: DataFrame | None = None) -> None:
        """Append the status changes between the previously open rejects and ``rejects``. This is idempotent.

        ``scope`` limits the update to the missions a pass processed, or the pairs a batch processed; others are unchanged.
        """
        if scope is not None and "file_path" in scope.columns:
            previous = (
                self._still_open(self._log.read_matching(scope))
                if self._log.exists()
                else rejects.limit(0)
            )
            pass_no = None
        else:
            previous = (
                self.read()
                if scope is None
                else self.read().join(scope, "mission", "left_semi")
            )
            pass_no = self._number_a_pass()
        joined = rejects.join(
            previous.select(
                *MISSION_FILE_KEY, *to_aliased_columns(previous_status="status")
            ),
            MISSION_FILE_KEY,
            "full",
        )
        changed = joined.filter("status IS DISTINCT FROM previous_status").withColumn(
            "event", expr(_EVENT_SQL)
        )
        self._log.write_any(changed.withColumn("pass_no", lit(pass_no).cast("int")))

    def _number_a_pass(self) -> int:
        if self._pass_no is None:
            self._pass_no = (
                self._log.exists()
                and self._log.versions().agg(F.max("pass_no")).first()[0]
            ) or 0
        self._pass_no += 1
        return self._pass_no

    @staticmethod
    def _still_open(latest_changes: DataFrame) -> DataFrame:
        return latest_changes.filter("status IS NOT NULL").select(
            *MISSION_FILE_KEY, "status", "reason"
        )
