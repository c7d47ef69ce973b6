"""Every job with a SQL statement of its result gives the same rows as that SQL run by DuckDB."""

import importlib
import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same

MODULES = [
    "units", "moves", "machine_sessions", "equipment_events", "rover_details", "workorders",
    "monitoring", "operator_sessions", "telemetry", "maintenance", "readings", "publish", "containers", "operator_moves", "links",
]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"quaylake.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[:-4].lower()
                if hasattr(mod, query):
                    out.append((m, query, name))
    return out


CASES = _cases()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,query,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_its_sql(spark, folder, module, query, sql):
    root = os.path.join(data_root(), folder)
    mod = importlib.import_module(f"quaylake.plans.{module}")
    assert_same(getattr(mod, query)(spark, root), root, getattr(mod, sql))


def test_every_listed_job_has_sql():
    assert len(CASES) >= 55
