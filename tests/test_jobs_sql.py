"""Each job with reference SQL returns exactly what that SQL returns, at sf0.01 and on the odd tables."""

import pytest

from lakestrata import jobs
from lakestrata.oracles import oracle_queries
from tests.conftest import DATA_DIR
from tests.support import assert_matches_sql

SQL = oracle_queries()
JOBS = sorted(name for name in SQL if hasattr(jobs, name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, name, folder):
    sf_dir = f"{DATA_DIR}/{folder}"
    assert_matches_sql(getattr(jobs, name)(spark, sf_dir), SQL[name], sf_dir)
