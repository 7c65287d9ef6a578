"""Each model against its SQL statement, run with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from oracle import duck_connect
from tessera.plans import entrypoints, model_sql_names

HELPERS = {"latest_pipeline_runs"}
MODELS = [n for n in model_sql_names() if n not in HELPERS]


@pytest.fixture(scope="module")
def duck(tables_dir):
    return duck_connect(tables_dir)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_connect(odd_dir)


def test_every_statement_has_a_model():
    assert MODELS and all(hasattr(entrypoints, n) for n in MODELS)
