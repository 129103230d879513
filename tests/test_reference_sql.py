"""Every library query with reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import os

import pytest

from starmart.queries import history, operators, reports, streams, tables
from starmart.sql import available_sql, load_sql
from tests.compare import diff, duckdb_connection

MODULES = (tables, reports, streams, operators, history)


def library_query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    return None


NAMES = [n for n in available_sql() if library_query(n) is not None]


# The odd tables hold nulls, repeated rows and repeated keys; they are used when present.
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def duck(data_dir):
    return {sub: duckdb_connection(os.path.join(data_dir, sub)) for sub in FOLDERS if os.path.isdir(os.path.join(data_dir, sub))}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, duck, name, folder):
    if folder not in duck:
        pytest.skip(f"no {folder} tables")
    root = os.path.join(data_dir, folder)
    got = library_query(name)(spark, root).collect()
    expected = duck[folder].execute(load_sql(name)).fetchall()
    assert diff(got, expected) == ""
