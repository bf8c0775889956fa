"""Spies and fault injection for the jobs' table reads and writes."""

import re
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clipwatch.session import shared_folder
from clipwatch.sources.tables import AppendOnlyTable


@contextmanager
def failing_after(write):
    """Inject a failure immediately after a table write and assert that the job raises it.

    ``write`` is either a 1-based write number or a folder name, which selects the first write to that folder.
    """
    original_write = AppendOnlyTable.write
    written_tables = []

    def write_then_fail(table, *args):
        original_write(table, *args)
        written_tables.append(table)
        if write == len(written_tables) or write in Path(table.path).parts:
            raise OSError("simulated power cut")

    expected_failure = pytest.raises(
        (StreamingQueryException, OSError), match="simulated power cut"
    )
    with pytest.MonkeyPatch.context() as patch, expected_failure:
        patch.setattr(AppendOnlyTable, "write", write_then_fail)
        yield


@contextmanager
def scanned_folders(out):
    """Record the folders under ``out`` that table scans read from."""
    original_scan = AppendOnlyTable._scan
    folders = set()

    def record_scan(table, *args):
        df = original_scan(table, *args)
        folders.update(
            str(Path(file.partition(f"{out}/")[2]).parent) for file in df.inputFiles()
        )
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(AppendOnlyTable, "_scan", record_scan)
        yield folders


@contextmanager
def leaving_nothing(spark, *folders):
    """Assert that the block leaves no new scratch data and no new files or directories under ``folders``."""

    def list_paths():
        scratch_paths = Path(shared_folder(spark).removeprefix("file:")).iterdir()
        return {
            *scratch_paths,
            *(path for folder in folders for path in Path(folder).rglob("*")),
        }

    paths_before = list_paths()
    yield
    assert list_paths() - paths_before == set()


@contextmanager
def one_python_worker_per_task(spark):
    """Assert that Python operators are not chained within a task, since each needs its own Python worker."""
    dataframe_cls = type(spark.range(0))
    operator_chains = []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow(df, *args):
        mapped_df = original_map_in_arrow(df, *args)
        with redirect_stdout(StringIO()) as plan:
            mapped_df.explain()
        stage_plan = re.split(r"- Exchange |Scan ", plan.getvalue())[0]
        operator_chains.append(re.findall(r"MapInArrow|FlatMapGroupsIn\w+", stage_plan))
        return mapped_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "mapInArrow", map_in_arrow)
        yield
    assert max(operator_chains, key=len) == ["MapInArrow"]
