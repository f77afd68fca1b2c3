"""Each job equals its reference SQL (run in DuckDB), on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from callqa.plans import jobs
from callqa.plans.reference_sql import BY_QUERY
from tests.compare import assert_same
from tests.conftest import data_dir

NAMES = sorted(BY_QUERY)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, scale, name):
    root = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, root), root, BY_QUERY[name])
