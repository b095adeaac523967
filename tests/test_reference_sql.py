"""Jobs agree with their DuckDB reference statements on the sf0.01 and odd tables."""

import pytest

from lintas.plans import operations_jobs, warehouse_jobs
from lintas.plans.reference_sql import REFERENCE_SQL
from lintas.testing import compare_with_duckdb


def _job(name):
    for module in (operations_jobs, warehouse_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, which, request):
    compare_with_duckdb(spark, _job(name), REFERENCE_SQL[name], request.getfixturevalue(which))
