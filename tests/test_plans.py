"""Physical plans: no Python in the hot path, no cartesian products, the big join shuffled, scans pruned."""

from __future__ import annotations

from conftest import data_dir
from hashvault.operators.vault import hub, link
from hashvault.plans import stages as stg
from hashvault.plans.models import build_model
from hashvault.plans.warehouse import _Stages
from hashvault.sources.landing import Landing
from hashvault.sources.tables import TableStore, new_store_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _built(spark, landing, name):
    store = TableStore(spark, new_store_root(spark, "plans"))
    return build_model(name, _Stages(landing, store, [name]).of(name))


def test_staging_and_vault_plans_stay_in_the_jvm(spark):
    landing = Landing(spark, data_dir("sf0.001"))
    for name in ("hub_customer", "link_inventory_allocation", "sat_order_lineitem_details", "sat_inv_part_details",
                 "t_link_transactions"):
        plan = _plan(_built(spark, landing, name))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_line_table_is_shuffle_joined_and_scans_are_pruned(spark):
    landing = Landing(spark, data_dir("sf0.001"))
    raw = stg.raw_orders(landing)
    plan = _plan(raw)
    assert "SortMergeJoin" in plan
    hub_plan = _plan(_built(spark, landing, "hub_order"))
    # A hub of orders reads only the columns it needs from the line table.
    line_scan = [p for p in hub_plan.split("\n") if "src_lineitem" in p][0]
    assert "l_comment" not in line_scan and "l_shipinstruct" not in line_scan


def test_hubs_and_links_sort_nothing_that_they_have_only_read(spark):
    """Rows are reduced by hash or dealt by key first; a sort of all that a task reads would grow with its input."""
    rows = spark.range(10).selectExpr("string(id) pk", "string(id) nk", "current_date() load_date", "'x' record_source")
    for by_key in (False, True):
        for loaded in (hub(rows, "pk", "nk", deal_by_key=by_key), link(rows, "pk", ["nk"], deal_by_key=by_key)):
            plan = _plan(loaded)
            before = plan[plan.rindex("Exchange hashpartitioning"):]
            assert "Sort" not in before
            assert by_key or "HashAggregate" in before
