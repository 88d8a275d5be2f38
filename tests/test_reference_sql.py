"""Every job that has reference SQL returns the same rows as DuckDB running
that SQL over the same stored tables."""

import os

import pytest
from compare import compare, duck_rows, spark_rows

from obralens.plans import jobs, reference_sql

# Jobs whose function name differs from the published table name.
RENAMED = {"write_layer": "write_layer_job", "read_layer": "read_layer_job"}
# Large star-schema statements are checked once per folder to keep the run short.
FOLDERS = ["sf0.001", "odd"]


def job(name):
    return getattr(jobs, RENAMED.get(name, name))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    problems = compare(spark_rows(job(name)(spark, path)), duck_rows(path, reference_sql.load(name)))
    assert not problems, problems
