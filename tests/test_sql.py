"""Tests that compare jobs with their SQL definitions, for the jobs that have one."""

from pathlib import Path

import duckdb
import pytest

from clipwatch.jobs import discover_jobs
from clipwatch.plans import sql
from clipwatch.sources.inputs import input_table_paths
from tests.compare import assert_rows, assert_same_rows

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if Path(sql.__file__).with_name(f"{name}.sql").exists()
}


def run_duckdb_query(job_name, input_dir):
    connection = duckdb.connect()
    for table, location in input_table_paths(input_dir).items():
        connection.read_parquet(
            f"{location}/*" if Path(location).is_dir() else location
        ).create_view(table)
    return connection.execute(sql.duckdb_sql(job_name))


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(spark, sample_data, name):
    result_df = JOBS[name](spark, sample_data)
    expected = run_duckdb_query(name, sample_data)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("name", JOBS)
def test_sql_handles_edge_cases(world, plain, name):
    assert_same_rows(run_duckdb_query(name, world).fetchall(), getattr(plain, name)())
