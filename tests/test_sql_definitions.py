"""Test that every query with a SQL definition returns exactly the same result as that SQL."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

from raincheck import queries
from tests.comparison import assert_matches_sql


def _discover_sql_definitions() -> dict:
    """Map each query name to its function and matching constant in the sibling `_sql` module."""
    discovered = {}
    module_names = {
        module.name for module in pkgutil.iter_modules(queries.__path__)
    } - {"inputs"}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        query_module = importlib.import_module(f"raincheck.queries.{name}")
        definitions = vars(importlib.import_module(f"raincheck.queries.{name}_sql"))
        for query_name, query in vars(query_module).items():
            is_defined_in_module = (
                getattr(query, "__module__", None) == query_module.__name__
            )
            if is_defined_in_module and query_name.upper() in definitions:
                discovered[query_name] = query, definitions[query_name.upper()]
    return discovered


SQL_DEFINITIONS = _discover_sql_definitions()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(query, sql, id=name, marks=pytest.mark.runs([query]))
        for name, (query, sql) in SQL_DEFINITIONS.items()
    ],
)
def test_query_matches_sql_definition(result_of, dataset, query, sql):
    assert assert_matches_sql(result_of(query), sql, dataset) > 0
