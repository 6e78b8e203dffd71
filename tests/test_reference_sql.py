"""Each job that has reference SQL returns the same rows as DuckDB running it."""

import importlib

import pytest

from kassa.plans.reference import reference_sql
from compare import compare, duckdb_result

MODULES = ["customers", "datasets", "messages", "orders", "receipts", "sales"]


def job(name):
    for m in MODULES:
        mod = importlib.import_module(f"kassa.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_job_equals_reference_sql(spark, request, name, scale):
    tables = request.getfixturevalue(scale)
    assert compare(job(name)(spark, tables), duckdb_result(tables, reference_sql()[name])) is None
