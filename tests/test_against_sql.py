"""Check that queries match their reference SQL, where defined, and that every query handles empty input."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from songpost.cli import discover_commands
from tests.compare import assert_tables_equal, run_sql

COMMANDS = discover_commands()


def get_reference_sql(name: str) -> str | None:
    module = f"{COMMANDS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected queries four at a time, since a single query leaves most cores idle on tables this small."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str, input_dir: str):
        return COMMANDS[name](spark, input_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["inputs"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["inputs"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in COMMANDS if get_reference_sql(name)])
@pytest.mark.parametrize("inputs", ["sample_tables", "odd_tables"])
def test_result_matches_reference_sql(request, results, name, inputs):
    expected = run_sql(get_reference_sql(name), request.getfixturevalue(inputs))
    assert assert_tables_equal(results[name, inputs].result(), expected) > 0


@pytest.mark.parametrize("name", COMMANDS)
@pytest.mark.parametrize("inputs", ["empty_tables"])
def test_empty_input_returns_empty_result_with_full_schema(
    empty_tables, results, name, inputs
):
    result = results[name, inputs].result()
    assert result.num_rows == 0
    if get_reference_sql(name):
        assert_tables_equal(result, run_sql(get_reference_sql(name), empty_tables))
