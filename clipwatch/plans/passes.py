"""Jobs that run missions over stored recordings.

All jobs read ``audio_files``, ``signature_files``, ``mission_docs`` and ``result_files``. Directory listings are limited
to the missions' prefixes. Runs are incremental: rerunning with the same ``out`` scores only new recordings. Each pass
cleans up its scratch data, and writes nothing if there is no new data.
"""

from __future__ import annotations

from functools import reduce
from itertools import starmap
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.functions.times import format_month
from clipwatch.kernels.signal import AnalysisConfig
from clipwatch.operators.audio import DEFAULT_ANALYSIS, FILE_KEY, extract_excerpts
from clipwatch.operators.catalog import (
    MISSION_RECORDING_KEY,
    MISSION_FILE_KEY,
    processed,
    find_stale_results,
)
from clipwatch.operators.joins import Lookup
from clipwatch.operators.missions import Missions
from clipwatch.operators.passes import (
    ALERT_ID_COLUMNS,
    MissionStores,
    PassResult,
    Scorer,
    exclude_finished_pairs,
)
from clipwatch.operators.rows import drop_failed_rows
from clipwatch.plans._shared import read_clips, read_missions
from clipwatch.session import (
    durable_checkpoint,
    output_folder,
    audio_read_settings,
    scratch,
)
from clipwatch.sources.folders import FileWriter
from clipwatch.sources.inputs import (
    InputSource,
    ListedAudio,
    list_audio,
    list_input,
    read_input,
)
from clipwatch.sources.tables import SnapshotTable, AppendOnlyTable

PAUSE_S = 30

_HIT_COLUMNS = [
    *MISSION_FILE_KEY,
    "rank",
    "recorded_at",
    "lag",
    "minute",
    "second",
    "score",
    "hit_time",
]
_RESCORED_SCHEMA = "mission STRING, file_path STRING, signature_at TIMESTAMP_NTZ"


def _validated_missions(
    spark: SparkSession, data: InputSource, out: str, document: str | None
) -> Missions:
    documents = read_input(spark, data, "mission_docs")
    missions = Missions.from_documents(
        documents.filter(col("file_path") == document) if document else documents
    )
    if document and missions.documents.isEmpty():
        raise ValueError(f"There is no mission document '{document}'")
    rejected_table = SnapshotTable(
        spark,
        f"{out}/rejected_missions",
        "file_path STRING, status STRING, reason STRING",
        FILE_KEY,
    )
    rejected_table.update(missions.documents.filter("status != 'accepted'"))
    return missions


class _ScoringPass:
    """A single scoring pass over the pending recordings. Its ``outcome`` is not written until ``commit`` is called."""

    def __init__(
        self,
        spark: SparkSession,
        data: InputSource,
        stores: MissionStores,
        document: str | None = None,
        analysis: AnalysisConfig = DEFAULT_ANALYSIS,
    ):
        self._stores, self._document = stores, document
        self.missions = missions = _validated_missions(
            spark, data, stores.out, document
        )
        result_files = list_input(spark, data, "result_files", missions.result_prefixes)
        with audio_read_settings(spark):
            scorer = Scorer(missions, read_clips(spark, data, missions), analysis)
            self.offered = scorer.offer(
                list_audio(spark, data, missions.input_prefixes)
            )
            self._backlog = stores.backlog(self.offered, missions, result_files)
            self.outcome = scorer.score(self._backlog.waiting)

    def commit(self) -> PassResult:
        """Write the outcome to the stores and return it as read back from them."""
        return self._stores.commit_pass(
            self._backlog, self.outcome, self.missions.rows if self._document else None
        )


def _resolve_pass_inputs(
    data: InputSource | list[InputSource], passes: int
) -> list[InputSource]:
    inputs = data if isinstance(data, list) else [data] * passes
    if not inputs:
        raise ValueError("There must be at least one pass")
    return inputs


def run_missions(
    spark: SparkSession,
    data: InputSource,
    out: str | None = None,
    document: str | None = None,
    common_rate: int = 0,
) -> DataFrame:
    """Score each mission's unscored recordings, enqueue their alerts, and write and return the new hits.

    ``document`` limits the pass to the mission defined at that path. Writes ``outbox``, ``hits``, ``results`` (CSV
    files), ``result_collisions`` (pairs that share a result file), ``rejects`` (the log of failed files) and
    ``rejected_missions`` (invalid documents). A failed file gets no result, so the next pass retries it. Days with no
    failed files are added to ``settled_days``, and later passes only list their files.
    See ``repeat_mission_passes`` for ``common_rate``.
    """
    stores = MissionStores(spark, output_folder(spark, out))
    analysis = AnalysisConfig(common_rate=common_rate)
    with scratch(spark):
        return (
            _ScoringPass(spark, data, stores, document, analysis)
            .commit()
            .hits.select(*_HIT_COLUMNS, "body")
        )


def repeat_mission_passes(
    spark: SparkSession,
    data: InputSource | list[InputSource],
    out: str | None = None,
    passes: int = 1,
    follow: bool = False,
    document: str | None = None,
    window_ms: int = DEFAULT_ANALYSIS.window_ms,
    hop_ms: int = DEFAULT_ANALYSIS.hop_ms,
    low_hz: float = DEFAULT_ANALYSIS.low_hz,
    preemphasis: float = DEFAULT_ANALYSIS.preemphasis,
    bin_seconds: int = DEFAULT_ANALYSIS.bin_seconds,
    left_weight: float = DEFAULT_ANALYSIS.downmix[0],
    right_weight: float = DEFAULT_ANALYSIS.downmix[1],
    common_rate: int = DEFAULT_ANALYSIS.common_rate,
) -> DataFrame:
    """Repeat the ``run_missions`` pass, reloading missions and clips each time to pick up edits and retry failures.

    Runs ``passes`` consecutive passes, or one per entry if ``data`` is a list, and returns the files that each pass
    scored or rejected. With ``follow``, runs until stopped instead, sleeping for 30 seconds after each pass. One hit
    is kept per ``bin_seconds``. If ``common_rate`` is set, clips and recordings are resampled to it on read, so a clip
    can match stations at any sample rate. Thresholds are only valid for the analysis settings they were tuned with.
    """
    stores = MissionStores(spark, output_folder(spark, out))
    analysis = AnalysisConfig(
        preemphasis,
        window_ms,
        hop_ms,
        low_hz,
        bin_seconds,
        (left_weight, right_weight),
        common_rate,
    )

    def run_pass(pass_no: int, inputs: InputSource) -> DataFrame:
        with scratch(spark):
            scoring_pass = _ScoringPass(spark, inputs, stores, document, analysis)
            attempts = (
                scoring_pass.commit().attempts().withColumn("pass_no", lit(pass_no))
            )
            # Collect the thresholds (one row per mission) so they outlive this pass; the next may load different ones.
            thresholds = spark.createDataFrame(
                scoring_pass.missions.rows.select("mission", "threshold").toArrow()
            )
        summary_columns = [
            "status",
            "threshold",
            "n_hits",
            "best_lag",
            "best_score",
            "n_alerts",
        ]
        return attempts.join(thresholds, "mission").select(
            "pass_no", *MISSION_FILE_KEY, *summary_columns
        )

    while follow:
        run_pass(0, data)
        sleep(PAUSE_S)
    return reduce(
        DataFrame.union,
        starmap(run_pass, enumerate(_resolve_pass_inputs(data, passes), start=1)),
    )


def reject_change_log(
    spark: SparkSession,
    data: InputSource | list[InputSource],
    out: str | None = None,
    passes: int = 1,
) -> DataFrame:
    """Run passes and return a change log of when each file started failing, changed failure reason or recovered.

    Passes run as in ``repeat_mission_passes``. Rows where ``is_open`` is true are unresolved failures.
    """
    stores = MissionStores(spark, output_folder(spark, out))
    for inputs in _resolve_pass_inputs(data, passes):
        with scratch(spark):
            _ScoringPass(spark, inputs, stores).commit()
    reason_columns = to_aliased_columns(
        reason="status", previous_reason="previous_status"
    )
    return stores.rejects.changes().select(
        *MISSION_FILE_KEY, "pass_no", "event", *reason_columns, "is_open"
    )


def mission_pass_ledger(
    spark: SparkSession, data: InputSource, out: str | None = None
) -> DataFrame:
    """Run a pass and return the status of each mission's candidate files: scored, skipped or the rejection reason."""
    with scratch(spark):
        scoring_pass = _ScoringPass(
            spark, data, MissionStores(spark, output_folder(spark, out))
        )
        scoring_pass.commit()
        ledger = scoring_pass.offered.join(
            scoring_pass.outcome.attempts(), MISSION_FILE_KEY, "left"
        ).fillna({"status": "skipped"})
        return durable_checkpoint(
            ledger.select(*MISSION_FILE_KEY, "status", "result_path", "n_hits")
        )


def resume_mission_pass(
    spark: SparkSession, data: InputSource, out: str | None = None
) -> DataFrame:
    """Simulate crash recovery: interrupt a pass after its alerts are enqueued, then run two full passes.

    Each pass depends only on the inputs and the stores. Returns the final stored counts per mission. They should match
    those of one uninterrupted pass, and ``n_added_last`` (results and alerts added by the last pass) should be 0.
    """
    stores = MissionStores(spark, output_folder(spark, out))
    with scratch(spark):
        uncommitted_outcome = _ScoringPass(spark, data, stores).outcome
        stores.rejects.update(uncommitted_outcome.rejects)
        stores.enqueue_alerts(uncommitted_outcome)
    run_missions(spark, data, stores.out)
    dfs_by_metric = {
        "results_before": durable_checkpoint(stores.result_paths()),
        "alerts_before": durable_checkpoint(stores.outbox.read()),
    }
    run_missions(spark, data, stores.out)
    ever_rejected = stores.rejects.changes().select(*MISSION_FILE_KEY).distinct()
    dfs_by_metric |= {
        "n_results": stores.result_paths(),
        "n_alerts": stores.outbox.read(),
        "n_rejected": ever_rejected,
    }

    tagged_dfs = [
        df.select("mission", lit(metric).alias("kind"))
        for metric, df in dfs_by_metric.items()
    ]
    counts = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("mission")
        .pivot("kind", list(dfs_by_metric))
        .count()
    )
    counts = (
        read_missions(spark, data)
        .rows.select("mission")
        .join(counts, "mission", "left")
        .fillna(0)
    )
    delta_columns = to_aliased_columns(
        n_added_last="n_results + n_alerts - results_before - alerts_before"
    )
    return counts.select(
        "mission", "n_results", "n_alerts", "n_rejected", *delta_columns
    )


def rescore_stale_results(
    spark: SparkSession, data: InputSource, out: str | None = None, common_rate: int = 0
) -> DataFrame:
    """Run the backfill planned by ``stale_results``: rescore recordings whose clip has since been replaced.

    Writes the new ``hits`` and CSV ``results`` and returns the hits. ``rescored`` tracks the clip version used for each
    pair, so a rerun is a no-op until a clip is replaced again. No alerts are enqueued because the plays are historical;
    ``is_play`` flags the hits above the threshold. Use the same ``common_rate`` as the regular passes.
    """
    stores = MissionStores(spark, output_folder(spark, out))
    rescored_table = AppendOnlyTable(
        spark,
        f"{stores.out}/rescored",
        _RESCORED_SCHEMA,
        month=format_month("signature_at"),
    )
    with scratch(spark):
        missions = read_missions(spark, data)
        clips = read_clips(spark, data, missions)
        versions = Lookup.of(
            missions.naming(clips).selectExpr("mission", "modified_at AS signature_at")
        )
        already_rescored = versions.join(
            rescored_table.read_near(versions.rows), ["mission", "signature_at"]
        ).select(*MISSION_FILE_KEY)
        existing_results = processed(
            list_input(spark, data, "result_files", missions.result_prefixes), missions
        )
        with audio_read_settings(spark):
            scorer = Scorer(missions, clips, AnalysisConfig(common_rate=common_rate))
            candidates = scorer.offer(list_audio(spark, data, missions.input_prefixes))
            stale_pairs = candidates.join(
                find_stale_results(existing_results, missions, clips),
                MISSION_RECORDING_KEY,
                "left_semi",
            )
            outcome = scorer.score(
                exclude_finished_pairs(stale_pairs, already_rescored)
            )
        stores.rejects.update(outcome.rejects, outcome.pairs())
        stores.store_results(outcome)
        rescored_table.write(
            versions.join(outcome.hits.filter("rank = 1"), ["mission"])
        )
        return durable_checkpoint(
            outcome.hits.selectExpr(*_HIT_COLUMNS, "body IS NOT NULL AS is_play")
        )


def extract_alert_clips(
    spark: SparkSession,
    data: InputSource,
    out: str | None = None,
    before_s: int = 1,
    after_s: int = 2,
) -> DataFrame:
    """Extract a short excerpt around each alert in the unscored recordings, as proof that the clip played.

    Writes the WAV files to ``excerpts``. Missions that alert on the same recording and lag share a file.
    """
    out = output_folder(spark, out)
    scoring_pass = _ScoringPass(spark, data, MissionStores(spark, out))
    alerts = scoring_pass.outcome.hits.filter("body IS NOT NULL").select(
        *ALERT_ID_COLUMNS
    )
    lags = alerts.groupBy(*FILE_KEY).agg(*to_aliased_columns(lags="collect_set(lag)"))

    def write_excerpts(audio: DataFrame) -> DataFrame:
        writer = FileWriter(
            spark, f"{out}/excerpts", [*FILE_KEY, "lag"], "{}.lag{}.wav".format
        )
        return drop_failed_rows(
            extract_excerpts(audio, before_s, after_s, writer=writer)
        )

    with audio_read_settings(spark):
        files_with_alerts = list_audio(
            spark, data, scoring_pass.missions.input_prefixes
        ).join(lags, "file_path")
        excerpts = alerts.join(
            ListedAudio(files_with_alerts).map(write_excerpts), [*FILE_KEY, "lag"]
        )
    return excerpts.selectExpr(
        *ALERT_ID_COLUMNS,
        "start_sample",
        "n_samples",
        "pcm_sha256",
        "location AS excerpt_path",
    )
