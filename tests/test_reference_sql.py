"""Every job that has reference SQL returns the same rows as DuckDB over the sf0.01 tables."""

from __future__ import annotations

import pytest

from astrorank.plans.catalog import JOBS, SQL_DIR, reference_sql
from tests.frames import assert_same_rows, duckdb_result

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    expected = duckdb_result(folder, reference_sql(name))
    actual = JOBS[name](spark, folder)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual.toPandas(), expected)
