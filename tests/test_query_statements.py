"""Check that each query with a reference SQL statement matches that statement's result in DuckDB."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from listing_lake import queries
from tests.frames import assert_same_rows
from tests.snapshots import run_duckdb_query


def iter_queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__):
        members = vars(
            importlib.import_module(f"{queries.__name__}.{module_info.name}")
        )
        for name, query in members.items():
            if name.islower() and (statement := members.get(f"{name.upper()}_SQL")):
                yield pytest.param(query, statement, id=name)


@pytest.fixture(scope="module")
def snapshots(snapshots, data_dir):
    """Add the data directory's perturbed copy (extra nulls and duplicates), if any, to the default snapshots."""
    return snapshots | {"perturbed": str(folder) for folder in data_dir.glob("odd")}


@pytest.fixture(scope="module")
def results(request, spark, snapshots):
    """Map each selected query to a future of its results by snapshot. Queries run concurrently in separate sessions."""

    def run_query(query):
        session = spark.newSession()
        return {
            name: query(session, folder).toArrow() for name, folder in snapshots.items()
        }

    selected = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(run_query, query) for query in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "statement"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(results, snapshots, query, statement):
    for name, actual in results[query].result().items():
        expected = run_duckdb_query(snapshots[name], statement)
        assert actual.column_names == expected.column_names
        assert_same_rows(actual, expected)
