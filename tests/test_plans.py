"""Physical plans: deduplication is a group limit on both sides of the
shuffle, the per-file catalog is broadcast, period reads prune partitions,
and no row enters a Python worker."""

from __future__ import annotations

import pytest

from periodmart import queries as q
from periodmart.plans import reports
from periodmart.plans.layers import Layers
from periodmart.session import fresh_folder
from periodmart.storage.backfill import Backfill
from periodmart.storage.warehouse import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def lay(spark, small):
    return Layers.read(spark, small)


def test_dedup_limits_groups_before_the_shuffle(lay):
    text = plan(lay.curated)
    assert text.count("WindowGroupLimit") >= 4  # two dedups, each partial and final


def test_catalog_is_broadcast_to_the_line_scan(lay):
    assert "BroadcastHashJoin" in plan(lay.snapshot)
    assert "SortMergeJoin" not in plan(lay.snapshot)


@pytest.mark.parametrize("name", ["curate_period", "model_period", "channel_totals", "top_customers",
                                  "delivery_diff", "parse_failures", "dealer_scorecard"])
def test_no_python_evaluation(spark, small, name):
    text = plan(getattr(q, name)(spark, small))
    assert not any(node in text for node in PYTHON_NODES)


def test_top_k_keeps_k_per_task(lay):
    assert "WindowGroupLimit" in plan(reports.top_customers(lay.curated))


def test_period_scan_prunes_partitions(spark, small, lay):
    wh = Warehouse(spark, fresh_folder(spark, "wh"))
    Backfill(lay.files, lay.lines, lay.runs.where("run_id <= 3"), wh).run()
    df = wh.read("curated", ["2024-02"])
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in text and "2024-02" in text
    assert df.select("_period").distinct().collect()[0][0] == "2024-02"


def test_report_of_one_period_reads_only_its_partition(spark, small):
    everything = {tuple(r) for r in q.period_kpis(spark, small).collect()}
    one = q.period_kpis(spark, small, "2025-03")
    text = plan(one)
    assert "PartitionFilters: [" in text and "2025-03" in text
    assert {tuple(r) for r in one.collect()} == {r for r in everything if "2025-03" in r}
