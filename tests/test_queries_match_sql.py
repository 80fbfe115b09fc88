"""Compare every named job that has an equivalent SQL query with that query's result in DuckDB."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from typing import NamedTuple

import pytest

from tests.support import assert_matches_sql


class Case(NamedTuple):
    tables: str
    job: Callable
    sql: str


def collect_sql_cases(dataset: str, *modules: str) -> list[Case]:
    """Return a case for each job in the modules that has a SQL constant with the same name in uppercase."""
    cases = []
    for module in modules:
        jobs = import_module(f"riskloom.queries.{module}")
        queries = import_module(f"riskloom.queries.{module}_sql")
        for name, job in vars(jobs).items():
            is_job = getattr(
                job, "__module__", None
            ) == jobs.__name__ and not name.startswith("_")
            if is_job and hasattr(queries, name.upper()):
                cases.append(Case(dataset, job, getattr(queries, name.upper())))
    return cases


CASES = [
    *collect_sql_cases(
        "odd",
        "extracts",
        "exploration",
        "splits",
        "features",
        "evaluation",
        "diagnostics",
        "streams",
    ),
    *collect_sql_cases("degenerate", "exploration", "features", "streams"),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, degenerate_dir):
    """Run the selected cases concurrently, because a single job on tiny tables leaves most cores idle."""
    data_dirs = {"odd": odd_dir, "degenerate": degenerate_dir}

    def compare(case: Case) -> None:
        assert_matches_sql(
            case.job(spark, str(data_dirs[case.tables])),
            case.sql,
            data_dirs[case.tables],
        )

    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(compare, case) for case in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: f"{case.job.__name__}-{case.tables}"
)
def test_job_matches_reference_sql(comparisons, case):
    comparisons[case].result()
