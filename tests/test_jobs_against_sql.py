"""Check that each job with a reference SQL query matches that query's result in DuckDB."""

from __future__ import annotations

import importlib

import pytest

from shelfcast.cli import available_jobs
from shelfcast.session import run_concurrently
from tests.support import assert_same_rows, run_sql


def _get_reference_sql(job) -> str | None:
    if job.__module__.endswith(".files"):
        return None
    return getattr(
        importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
    )


JOBS = {name: job for name, job in available_jobs().items() if _get_reference_sql(job)}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, small_dir, odd_dir, name):
    def assert_matches_sql(data_dir):
        expected = run_sql(_get_reference_sql(JOBS[name]), data_dir)
        assert len(expected) > 0
        assert_same_rows(JOBS[name](spark, data_dir), expected)

    run_concurrently(
        spark,
        lambda: assert_matches_sql(small_dir),
        lambda: assert_matches_sql(odd_dir),
    )
