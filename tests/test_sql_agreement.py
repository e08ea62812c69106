"""Tests that every job with a reference SQL query returns the same rows as DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from casebook.catalog import JOBS
from tests.helpers import assert_matches_sql


def _get_job_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


SQL_BY_JOB = {name: sql for name in JOBS if (sql := _get_job_sql(name))}

FIXTURES_BY_SCENARIO = {
    "sample": ("spark", "sample_dir"),
    "odd": ("spark_at_scale", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def comparisons(request):
    """Yield futures for the selected comparisons, run concurrently as each leaves most cores idle."""

    def compare(job_name, session, data_dir):
        assert_matches_sql(
            JOBS[job_name](session, data_dir), SQL_BY_JOB[job_name], data_dir
        )

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["setting"]): pool.submit(
            compare,
            case["name"],
            *map(request.getfixturevalue, FIXTURES_BY_SCENARIO[case["setting"]]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_JOB)
@pytest.mark.parametrize("setting", FIXTURES_BY_SCENARIO)
def test_job_matches_reference_sql(comparisons, name, setting):
    comparisons[name, setting].result()
