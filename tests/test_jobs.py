"""Job-level tests on edge-case inputs."""

import re
from pathlib import Path

import pytest

from clipwatch.jobs import discover_jobs
from tests.world import COLUMNS, write_tables

JOBS = discover_jobs()
RESULTS_PAGE = (Path(__file__).parents[1] / "docs/results.md").read_text(
    encoding="utf-8"
)
DOCUMENTED_COLUMNS = dict(
    re.findall(r"### (\w+)\n.*?```\n(.*?)\n```", RESULTS_PAGE, re.DOTALL)
)


@pytest.mark.parametrize(
    "name",
    [
        "background_thresholds",
        "cross_correlate",
        "discover_repeated_clips",
        "explain_missed_plays",
        "hit_verdict_model",
        "match_event_series",
        "match_signatures",
        "network_plays",
        "reject_change_log",
        "repeat_mission_passes",
        "sound_codebook",
        "weekly_slot_rollup",
    ],
)
def test_job_handles_empty_inputs(spark, tmp_path, name):
    assert JOBS[name](
        spark, write_tables(tmp_path, **{table: [] for table in COLUMNS})
    ).isEmpty()
