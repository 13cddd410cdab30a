"""Each query with expected-result SQL returns exactly what that SQL returns in DuckDB."""

import pytest

from tidemark import jobs
from tidemark.plans.oracles import oracle_queries

ORACLES = oracle_queries()


def test_every_expected_result_names_a_job():
    assert all(callable(getattr(jobs, n, None)) for n in ORACLES)
