"""Jobs with reference SQL also agree with it on the small tables full of nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from astrorank.plans.catalog import JOBS, SQL_DIR, reference_sql
from astrorank.sources.tables import KeyViolation
from tests.frames import assert_same_rows, duckdb_result

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_tables(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale factors")
    expected = duckdb_result(folder, reference_sql(name))
    try:
        actual = JOBS[name](spark, folder)
    except KeyViolation:
        assert name.startswith("load_"), "only loaders refuse repeated keys"
        return
    assert_same_rows(actual.toPandas(), expected)
