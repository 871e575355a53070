"""Every job with a DuckDB statement returns the same multiset of rows as that statement.

Runs on the smallest league folder and on the odd folder (nulls, repeated
rows, repeated keys).
"""

import os

import pytest

import oracle
from jobs import job

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: oracle.duck(os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", oracle.sql_names())
def test_job_matches_statement(spark, data_root, connections, folder, name):
    data_dir = os.path.join(data_root, folder)
    want = connections[folder].execute(oracle.sql_text(name)).fetchall()
    got = [tuple(r) for r in job(name)(spark, data_dir).collect()]
    assert oracle.diff(got, want) == ""
