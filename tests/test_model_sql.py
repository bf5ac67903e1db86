"""Every model job equals its reference SQL run on DuckDB."""

import os

import pytest

from stockchain import jobs
from stockchain.plans import model_sql
from tests.oracle import assert_same

NAMES = sorted(n for n in dir(model_sql) if n.isupper() and not n.startswith("_"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    job = getattr(jobs, name.lower())
    assert_same(job(spark, tables), getattr(model_sql, name), tables)
