"""Tests for the jobs' physical plans: scans, shuffles, broadcasts and checkpoints."""

import re
from types import SimpleNamespace

import pytest

from clipwatch.operators import passes, signatures
from clipwatch.operators.hits import hit_history
from clipwatch.operators.joins import BROADCAST_LIMIT_SETTING
from clipwatch.operators.missions import Missions
from clipwatch.plans import matching, missions
from clipwatch.session import settings, shared_folder
from clipwatch.sources import inputs
from clipwatch.sources.inputs import read_input


@pytest.fixture
def final_plan(spark, capsys):
    """Yield a function that executes a DataFrame and returns its final physical plan.

    Automatic broadcast joins are disabled, so only DataFrames that pass the library's size check are broadcast.
    """

    def execute_and_explain(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
        assert "CartesianProduct" not in plan and "NestedLoop" not in plan
        return plan

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield execute_and_explain


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def test_matching_scans_and_shuffles_frames_once(spark, world, final_plan):
    plan = final_plan(matching.peak_per_minute(spark, world))
    assert (
        plan.count("FileScan")
        == plan.count("partial_collect_set")
        == plan.count("ReusedExchange")
        == 1
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_hit_history_uses_one_shuffle(spark, world, final_plan):
    valid_missions = Missions.from_documents(read_input(spark, world, "mission_docs"))
    assert (
        count_shuffles(
            final_plan(
                hit_history(read_input(spark, world, "result_files"), valid_missions)
            )
        )
        == 1
    )


@pytest.mark.parametrize("limit", ["33554432", "4000"])
def test_audio_is_decoded_once_without_shuffle_for_any_library_size(
    spark, world, final_plan, monkeypatch, limit
):
    valid_missions = Missions.from_documents(read_input(spark, world, "mission_docs"))
    plans = []
    monkeypatch.setattr(signatures, "_BANK_BYTES", 3000)
    scorer = passes.Scorer(valid_missions, read_input(spark, world, "signature_files"))
    for module in (inputs, signatures):
        monkeypatch.setattr(
            module, "pin", lambda df: plans.append(final_plan(df)) or df.checkpoint()
        )
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        scorer.score(scorer.offer(inputs.list_audio(spark, world)))
    (audio_plan,) = [plan for plan in plans if "file_bytes" in plan]
    assert audio_plan.count("FileScan") == 1
    assert (
        count_shuffles(
            audio_plan[audio_plan.index("MapInArrow") : audio_plan.index("FileScan")]
        )
        == 0
    )
    scoring_plans = [
        plan.partition("MapInArrow")[2] for plan in plans if "_wanted" in plan
    ]
    assert (len(scoring_plans) > 1) == (limit == "4000")
    assert all(
        count_shuffles(plan.partition("Scan ")[0]) == 0 for plan in scoring_plans
    )


def test_missions_are_broadcast_only_within_size_limit(spark, world, final_plan):
    assert "BroadcastHashJoin" in final_plan(missions.route_missions(spark, world))
    with settings(spark, {BROADCAST_LIMIT_SETTING: "100"}):
        assert "Broadcast" not in final_plan(missions.route_missions(spark, world))


def test_settings_are_restored_after_an_error(spark):
    with pytest.raises(KeyError), settings(
        spark, {"spark.sql.shuffle.partitions": "1", "spark.clipwatch.x": "1"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("spark.clipwatch.x", None),
    ) == ("8", None)


def make_stub_session(master, conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_checkpoint_dir():
    assert (
        shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", {}))
