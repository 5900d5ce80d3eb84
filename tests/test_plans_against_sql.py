"""Every query whose result SQL can state, compared with that SQL on three sets of tables."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path
from threading import Lock

import pytest

from spendwatch.plans import catalog
from tests.support import large_table_paths, run_sql

ORDERED_QUERIES = {"flagged_contracts", "review_queue"}
# These take over the session's view names, so they must not run at the same time.
PUBLISHING_QUERIES = {"publish_store", "live_reporting_views"}


def queries_with_sql():
    for name, query in catalog.QUERIES.items():
        statements = vars(importlib.import_module(f"{query.__module__}_sql"))
        if name.upper() in statements:
            yield name, (query, statements[name.upper()])


QUERIES = dict(queries_with_sql())


@pytest.fixture(scope="module", params=["given", "awkward", "empty"])
def results(request, spark):
    """Both results of each selected query. They run side by side, as none can fill the cores."""
    folder = request.getfixturevalue(request.param)
    tests = (item for item in request.session.items if item.module is request.module)
    names = {
        test.callspec.params["name"] for test in tests if "results" in test.fixturenames
    }

    view_names = Lock()

    def run(query, sql):
        with view_names if query.__name__ in PUBLISHING_QUERIES else nullcontext():
            return query(spark, folder).toArrow(), run_sql(folder, sql)

    paths = large_table_paths(spark) if request.param == "awkward" else nullcontext()
    with paths, ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run, *QUERIES[name])
            for name in sorted(names, reverse=True)
        }


def test_every_query_is_documented():
    listed = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    for name, query in catalog.QUERIES.items():
        assert f"| `{name}` | {query.__doc__} |" in listed
