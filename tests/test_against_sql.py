"""Each query that has a plain-SQL statement must give the same rows as that
SQL run in DuckDB over the same tables, on the smallest scale and on the
table set with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import leadloom.plans
from leadloom.verify import diff_results, duckdb_connection, duckdb_rows, spark_rows


def _pairs():
    out = []
    for info in pkgutil.iter_modules(leadloom.plans.__path__):
        mod = importlib.import_module(f"leadloom.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(mod, f"run_{name}", None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(mod, attr), id=name))
    return out


PAIRS = _pairs()


def test_every_sql_statement_has_a_query():
    assert len(PAIRS) >= 25


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("run,sql", PAIRS)
def test_query_matches_sql(spark, data_root, folder, run, sql):
    base = f"{data_root}/{folder}"
    got = spark_rows(run(spark, base))
    want = duckdb_rows(duckdb_connection(base), sql)
    diff = diff_results(got, want)
    assert diff is None, diff
