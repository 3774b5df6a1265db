"""Check that each job with a reference SQL query returns the same result as that query."""

import pytest

from hiremarts.catalog import jobs
from hiremarts.plain_sql import load_job_sql


@pytest.mark.parametrize("job", [job for job in jobs().values() if load_job_sql(job)])
def test_job_output_matches_reference_sql(sql_comparisons, job):
    sql_comparisons[job].result()
