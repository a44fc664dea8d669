"""Each job equals its DuckDB reference SQL on the sf0.01 tables (as multisets of rows)."""

from __future__ import annotations

import pytest

from patchscope.plans import changes as chg
from patchscope.plans import dashboard as dash
from patchscope.plans import findings as fnd
from patchscope.plans import inventory as inv
from patchscope.plans import loads as lds
from patchscope.plans import priorities as pri
from patchscope.plans import scope as scp

from conftest import duck
from helpers import assert_same_rows

CASES = {}
for _mod in (fnd, inv, chg, dash, scp):
    for _name in dir(_mod):
        if _name.endswith("_SQL"):
            _job = _name[:-4].lower()
            CASES[_job] = (getattr(_mod, _job, None) or getattr(lds, _job), getattr(_mod, _name))


CASES["refresh_consolidation"] = (lds.refresh_consolidation, lds.REFRESH_CONSOLIDATION_SQL)
CASES["host_patch_priority"] = (pri.host_patch_priority, pri.HOST_PATCH_PRIORITY_SQL)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, con, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), con, sql)
