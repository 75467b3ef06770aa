"""Every read-only job against its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from kpiguard.plans import jobs
from kpiguard.plans.reference_sql import REFERENCE_SQL
from tests.helpers import data_dir, duck, same_rows

READ_ONLY = sorted(name for name in REFERENCE_SQL if hasattr(jobs, name))


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", READ_ONLY)
def test_job_matches_reference_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    expected = con.sql(REFERENCE_SQL[name]).fetchall()
    ok, why = same_rows(df.collect(), expected)
    assert ok, f"{name}: {why}"
