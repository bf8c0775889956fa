import os
from pathlib import Path

import pytest

from clipwatch.session import build_session
from tests.plain import ReferenceJobs
from tests.world import (
    CLIP_ROWS,
    JINGLE_PLAY_WAV,
    build_input_tables,
    mission,
    make_recording_path,
    write_file,
    write_tables,
)

pytest.register_assert_rewrite("tests.compare", "tests.spies")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession that retries failed tasks once and uses a DST time zone, which must not affect results."""
    session = build_session(
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def world_rows():
    return build_input_tables()


@pytest.fixture(scope="session")
def world(world_rows, tmp_path_factory):
    """Write a small input dataset covering edge cases and return its directory."""
    return write_tables(tmp_path_factory.mktemp("odd world é%20"), **world_rows)


@pytest.fixture(scope="session")
def plain(world):
    return ReferenceJobs(world)


@pytest.fixture(scope="session")
def sample_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def folders(tmp_path):
    """Create input directories with one mission, its signature clip and a recording containing that clip."""
    input_dirs = {
        name: str(tmp_path / name)
        for name in ("audio_files", "signature_files", "mission_docs")
    }
    write_file(
        input_dirs["audio_files"], make_recording_path("alfa", 0), JINGLE_PLAY_WAV
    )
    write_file(input_dirs["signature_files"], *CLIP_ROWS[0][::2])
    write_file(input_dirs["mission_docs"], "bank.yaml", mission("bank"))
    return input_dirs
