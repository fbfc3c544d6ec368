"""Each job whose result can be stated in SQL equals its DuckDB statement,
on regular tables and on the copy with NULLs, repeated rows and keys."""

from __future__ import annotations

import pytest

from compare import assert_same
from table_folder import data_dir
from strata import jobs
from strata.plans.reports import REPORTS_SQL
from strata.plans.star import STAR_SQL
from strata.plans.typed import SILVER_SQL

CASES = {**SILVER_SQL, **STAR_SQL, **REPORTS_SQL}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, scale, name):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), folder, CASES[name])
