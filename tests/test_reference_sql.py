"""Every query that has reference SQL gives the same rows as DuckDB running that SQL."""

import pytest

from casework import jobs
from casework.plans.sql import available, reference_sql
from compare import assert_same

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    tables = f"{data_dir}/{scale}"
    assert_same(getattr(jobs, name)(spark, tables), tables, reference_sql(name))
