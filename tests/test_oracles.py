"""Every job that has a SQL statement of its result must match it on sf0.01 and on odd data."""

import importlib
import os
import pkgutil

import pytest

import tuneval.plans
from tests.compare import assert_same, duck

SQL_DIR = os.path.join(os.path.dirname(tuneval.plans.__file__), "sql")


def _jobs():
    found = {}
    for info in pkgutil.iter_modules(tuneval.plans.__path__):
        mod = importlib.import_module(f"tuneval.plans.{info.name}")
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and getattr(fn, "__module__", None) == mod.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


JOBS = _jobs()
SQL = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, name, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        expected = duck(root).execute(f.read()).df()
    assert_same(JOBS[name](spark, root), expected, f"{name}@{which}")
