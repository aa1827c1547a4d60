"""Every report plans as JVM-side work: no Python nodes and no Cartesian products."""

from __future__ import annotations

import re

import pytest

from tuneledger.plans.report_run import CLEAN_REPORTS, RAW_REPORTS
from tuneledger.sources.store import open_store

from tests.conftest import data_dir

REPORTS = {**CLEAN_REPORTS, **RAW_REPORTS}


@pytest.fixture(scope="module")
def store(spark):
    return open_store(spark, data_dir("sf0.001"))


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_plan_stays_in_the_jvm(store, capsys, name):
    df = REPORTS[name](store)
    df.collect()
    capsys.readouterr()
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert "CartesianProduct" not in plan
    assert not re.search(r"(Batch|Arrow)EvalPython|FlatMapGroupsInPandas|MapInPandas", plan)
    # Scalars attach as subqueries, so no nested-loop join is needed at all.
    for line in plan.splitlines():
        assert "BroadcastNestedLoopJoin" not in line, line
