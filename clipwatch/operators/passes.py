"""Mission passes: incrementally score the mission/recording pairs that have no result yet, and persist the results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.functions.names import is_recording, parse_start_time, result_path
from clipwatch.functions.times import format_month
from clipwatch.kernels.signal import AnalysisConfig
from clipwatch.operators.audio import DEFAULT_ANALYSIS, FILE_KEY
from clipwatch.operators.catalog import (
    INVALID_NAME_REASON,
    MISSION_RECORDING_KEY,
    MISSION_FILE_KEY,
    RECORDING_KEY,
    parse_result_names,
    with_name,
)
from clipwatch.operators.claims import ResultFileWriter
from clipwatch.operators.hits import select_alerts, with_alert_text
from clipwatch.operators.joins import Lookup
from clipwatch.operators.matching import top_hits, with_second
from clipwatch.operators.merge import append_new
from clipwatch.operators.missions import Missions
from clipwatch.operators.recordings import recording_peaks
from clipwatch.operators.rejects import RejectLog
from clipwatch.operators.rows import drop_failed_rows
from clipwatch.operators.settlement import CompletedDays, filter_by_days
from clipwatch.operators.signatures import TemplateLibrary, audio_templates
from clipwatch.sources.inputs import SCHEMAS, ListedAudio, empty_dataframe
from clipwatch.sources.tables import AppendOnlyTable

ALERT_ID_COLUMNS = [*MISSION_FILE_KEY, "lag"]
OUTBOX_SCHEMA = """mission STRING, file_path STRING, lag BIGINT, alert_id STRING, score DOUBLE,
    hit_time TIMESTAMP_NTZ, body STRING"""

_BAD_SIGNATURE_REASON = "the clip is missing, unreadable or empty"
_SCORED_SCHEMA = "mission STRING, file_path STRING, station STRING, recorded_at TIMESTAMP_NTZ, result_path STRING"


class PassResult(NamedTuple):
    """The output of a pass: its ``rejects`` (mission/file pairs with a ``status`` and ``reason``) and its ``hits``."""

    rejects: DataFrame
    hits: DataFrame

    def pairs(self) -> DataFrame:
        """Return the mission/file pairs that were scored or rejected."""
        return (
            self.hits.filter("rank = 1")
            .select(*MISSION_FILE_KEY)
            .union(self.rejects.select(*MISSION_FILE_KEY))
        )

    def attempts(self) -> DataFrame:
        """Return the ``status`` of each attempted pair and, if it was scored, a summary of its hits."""
        aggregations = to_aliased_columns(
            status="'scored'",
            result_path="max(result_path)",
            n_hits="max(rank)",
            best_lag="min_by(lag, rank)",
            best_score="max(score)",
            n_alerts="int(count(body))",
        )
        return (
            self.hits.groupBy(*MISSION_FILE_KEY)
            .agg(*aggregations)
            .unionByName(self.rejects, allowMissingColumns=True)
        )


class Backlog(NamedTuple):
    """Pending work: the incomplete ``days`` and the candidate pairs still ``waiting`` for a result."""

    days: Lookup
    waiting: DataFrame


class Scorer:
    """Scores batches of recordings against mission signatures, which are fitted once and reused."""

    def __init__(
        self,
        missions: Missions,
        signature_files: DataFrame,
        analysis: AnalysisConfig = DEFAULT_ANALYSIS,
    ):
        self.missions, self.analysis = missions, analysis
        clips = missions.decode_signatures(signature_files, analysis.downmix)
        self.library = TemplateLibrary(
            audio_templates(clips, ["mission"], analysis), ["mission"]
        )

    def offer(self, listing: DataFrame) -> DataFrame:
        """Build candidate pairs by parsing each recording's file name and joining it to missions on input prefix."""
        return self.missions.watching(
            with_name(listing.filter(is_recording("file_path"))), "result_prefix"
        )

    def score(self, pending_pairs: DataFrame) -> PassResult:
        """Score a subset of the candidate pairs that ``offer`` builds from an audio listing.

        Planning uses file paths only. Each required recording is then read, decoded and analysed once,
        and scored only for its pending missions.
        """
        missions_with_clips = self.library.lookup.select(
            "mission", *to_aliased_columns(has_clip="true")
        )
        status_expr = "CASE WHEN recorded_at IS NULL THEN 'bad_name' WHEN has_clip IS NULL THEN 'bad_signature' END"
        pairs = missions_with_clips.join(pending_pairs, ["mission"], "left").withColumn(
            "status", expr(status_expr)
        )
        files = pairs.groupBy(
            *pending_pairs.drop("mission", "result_prefix", "modified_at").columns
        ).agg(
            *to_aliased_columns(
                missions="collect_set(mission) FILTER (WHERE status IS NULL)",
                refusals="collect_set(struct(mission, status)) FILTER (WHERE status IS NOT NULL)",
            )
        )
        listed_audio = ListedAudio(files, wanted="size(missions) > 0")

        search_results = listed_audio.map(self._search)
        reason_expr = f"if(status = 'bad_name', '{INVALID_NAME_REASON}', '{_BAD_SIGNATURE_REASON}') AS reason"
        invalid_pairs = listed_audio.rows.selectExpr(
            "file_path", "inline(refusals)"
        ).selectExpr(*MISSION_FILE_KEY, "status", reason_expr)
        failed_pairs = search_results.filter("error IS NOT NULL").selectExpr(
            *MISSION_FILE_KEY, "'bad_audio'", "error"
        )
        return PassResult(
            invalid_pairs.union(failed_pairs), drop_failed_rows(search_results)
        )

    def _search(self, audio: DataFrame) -> DataFrame:
        peaks = recording_peaks(
            audio,
            self.library,
            [*FILE_KEY, *RECORDING_KEY, "missions"],
            self.analysis,
            only="missions",
        )
        best_hits = with_second(top_hits(peaks, MISSION_FILE_KEY), self.analysis.hop_ms)
        enriched_hits = with_alert_text(best_hits, self.missions, "result_prefix")
        return enriched_hits.withColumn(
            "result_path", result_path("file_path", "result_prefix")
        )


class MissionStores:
    """The tables and result files that passes write under one output directory.

    Each step of ``commit`` is idempotent. A pair is written to ``scored`` last, as its commit marker: after a failure at
    any point, the next pass reprocesses uncommitted pairs and writes only what is missing. No pass reads earlier hits.
    """

    def __init__(
        self, spark: SparkSession, out: str, outbox_schema: str = OUTBOX_SCHEMA
    ):
        self.out = out
        self.rejects = RejectLog(spark, f"{out}/rejects")
        self.outbox = AppendOnlyTable(
            spark,
            f"{out}/outbox",
            outbox_schema,
            day=parse_start_time("file_path").cast("date"),
        )
        self.results = ResultFileWriter(spark, out)
        self.collisions = self.results.collisions
        self.hits = AppendOnlyTable(
            spark,
            f"{out}/hits",
            SCHEMAS["stored_hits"],
            MISSION_FILE_KEY,
            month=format_month("recorded_at"),
        )
        self.scored = AppendOnlyTable(
            spark, f"{out}/scored", _SCORED_SCHEMA, day=col("recorded_at").cast("date")
        )
        self.settled = CompletedDays(spark, f"{out}/settled_days")

    def backlog(
        self,
        candidates: DataFrame,
        missions: Missions,
        existing_result_files: DataFrame,
    ) -> Backlog:
        """Find the candidate pairs that are not in ``scored`` and whose recording has no stored or pre-existing result file.

        Only days that are not yet complete are checked against the results.
        """
        existing = missions.owning(
            parse_result_names(existing_result_files.select("file_path")),
            "result_prefix",
        )
        open_days = self.settled.find_open(candidates, existing)
        scored = self.scored.read_near(open_days.rows.selectExpr("day AS recorded_at"))
        written = missions.owning(
            parse_result_names(scored.selectExpr("result_path AS file_path"))
        )
        results = filter_by_days(
            existing.select(*MISSION_RECORDING_KEY).union(
                written.select(*MISSION_RECORDING_KEY)
            ),
            open_days,
        )
        return Backlog(
            open_days,
            exclude_finished_pairs(
                filter_by_days(candidates, open_days),
                results,
                filter_by_days(scored, open_days).select(*MISSION_FILE_KEY),
            ),
        )

    def result_paths(self) -> DataFrame:
        """Return the distinct result file paths stored for each mission."""
        return self.scored.read().select("mission", "result_path").distinct()

    def commit(self, result: PassResult, scope: DataFrame | None = None) -> bool:
        """Persist a pass result and return whether it had any hits. See ``RejectLog.update`` for ``scope``."""
        self.rejects.update(result.rejects, scope)
        has_hits = not result.hits.isEmpty()
        if has_hits:
            self.enqueue_alerts(result)
            self.store_results(result)
        return has_hits

    def commit_pass(
        self, backlog: Backlog, result: PassResult, scope: DataFrame | None = None
    ) -> PassResult:
        """Commit a backlog's result and record its completed days. Return the stored hits and all current rejects."""
        has_hits = self.commit(result, scope)
        self.settled.settle(backlog.days, with_name(result.rejects))
        hits = (
            self.hits.read_last_write(result.hits)
            if has_hits
            else empty_dataframe(self.hits.spark, self.hits.schema)
        )
        return PassResult(self.rejects.read(), hits)

    def enqueue_alerts(self, result: PassResult) -> None:
        append_new(
            self.outbox, select_alerts(result.hits, ALERT_ID_COLUMNS), "alert_id"
        )

    def store_results(self, result: PassResult) -> None:
        """Write each pair's CSV file, unless another pair already owns its path, and append all hits to the table."""
        self.results.write(result.hits)
        self.hits.write(result.hits)
        self.scored.write(result.hits.filter("rank = 1"))


def exclude_finished_pairs(pairs: DataFrame, *finished_dfs: DataFrame) -> DataFrame:
    """Anti-join ``pairs`` against each of ``finished_dfs``, using all of that DataFrame's columns as join keys."""
    for finished_df in finished_dfs:
        pairs = pairs.join(finished_df.hint("merge"), finished_df.columns, "left_anti")
    return pairs
