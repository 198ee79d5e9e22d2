"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB runner."""

from __future__ import annotations

import os
import tempfile

import pytest

from tiffin.schema import MENU_MACROS, TABLES
from tiffin.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="tiffin-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="tiffin-test-ckpt-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for name in [*TABLES, MENU_MACROS.name]:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()
