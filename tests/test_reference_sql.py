"""Every job with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duckdb_rows, tables_dir
from tiffin.plans import jobs, reference_sql, reference_sql_names

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, folder):
    d = tables_dir(folder)
    df = getattr(jobs, name)(spark, d)
    expected = duckdb_rows(d, reference_sql(name))
    # Compare in the job's column order, which the SQL follows.
    assert_same_rows(df.collect(), expected, f"{name}@{folder}")
