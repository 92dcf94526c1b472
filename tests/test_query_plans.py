"""Check the reports' physical plans for scalability regressions."""

import re

import pytest

from tests.conftest import settings
from tillwatch.operators import enrich
from tillwatch.plans import attempts, funnels, reports, steps
from tillwatch.plans.catalog import get_queries
from tillwatch.sources.tables import read_payments


@pytest.fixture
def plan_of(large_tables, capsys):
    def explain(df):
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search(
            "Python|Cartesian|NestedLoop|SinglePartition", get_main_plan(plan)
        )
        return plan

    return explain


def find_plan_nodes(plan: str, node_name: str) -> list[str]:
    return re.findall(
        rf"^\(\d+\) {node_name}\b.*?(?=\n\n)", plan, re.MULTILINE | re.DOTALL
    )


def get_main_plan(plan: str) -> str:
    """Return the plan without the subqueries that build its Bloom filters."""
    return plan.partition("===== Subqueries")[0]


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        scan
        for scan in find_plan_nodes(get_main_plan(plan), "Scan parquet")
        if table in scan
    ]


def has_response_bloom_filter(plan: str) -> bool:
    filters = find_plan_nodes(get_main_plan(plan), "Filter")
    return any(
        "gateway_succeeded" in node and "might_contain" in node for node in filters
    )


@pytest.mark.parametrize("report", [steps.overall_rate, reports.try_deep_dive])
@pytest.mark.usefixtures("runtime_filters")
def test_reports_push_down_date_filters_and_prefilter_responses(
    spark, sample_dir, plan_of, report
):
    plan = plan_of(report(spark, sample_dir))
    recent_scan, history_scan, recent_orders_scan = find_table_scans(
        plan, "payment_transactions"
    )
    for scan in (recent_scan, recent_orders_scan):
        assert re.search(r"GreaterThanOrEqual\(txn_time,2024-(03-01|02-29)", scan)
    assert "token" not in recent_orders_scan
    assert (
        re.search(r"LessThan\(txn_time,2024-(03-01|02-29)", history_scan)
        and "token" not in history_scan
    )
    assert has_response_bloom_filter(plan) and "loaded_at" not in plan
    assert re.search(r"might_contain\(.*coalesce\(order_id", get_main_plan(plan))
    assert not any(
        "message" in exchange for exchange in find_plan_nodes(plan, "Exchange")
    )


@pytest.mark.usefixtures("runtime_filters")
def test_salted_join_applies_bloom_filter_to_responses(spark, sample_dir, plan_of):
    txns_df, gateway_df = read_payments(spark, sample_dir)
    plan = plan_of(enrich.classify(enrich.try_candidates(txns_df), gateway_df, hot=[1]))
    assert "_salt" in plan and has_response_bloom_filter(plan)


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (steps.try_auth_rates, (3, 0, 0)),
        (steps.try_shipping_rates, (3, 0, 0)),
        (steps.buy_rates, (1, 1, 0)),
        (steps.sub_rates, (1, 1, 1)),
    ],
)
def test_single_funnel_scans_only_required_tables(
    spark, sample_dir, plan_of, query, scans
):
    plan = plan_of(query(spark, sample_dir))
    tables = ("payment_transactions", "shop_orders", "recurring_orders")
    assert tuple(len(find_table_scans(plan, table)) for table in tables) == scans


def capture_executed_plans(spark, action) -> list[str]:
    """Return the plans of all queries run by ``action``, including during DataFrame construction."""

    def get_recent_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        latest = store.executionsList(max(store.executionsCount() - 100, 0), 100)
        executions = (latest.apply(index) for index in range(latest.size()))
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    last_execution_id = max(get_recent_plans(), default=-1)
    action()
    return [
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id > last_execution_id
    ]


@pytest.mark.usefixtures("runtime_filters")
def test_root_cause_search_applies_bloom_filter_to_responses(
    spark, sample_dir, large_tables
):
    plans = capture_executed_plans(
        spark, lambda: attempts.drop_root_cause_search(spark, sample_dir)
    )
    assert [
        has_response_bloom_filter(plan) for plan in plans if "gateway_report" in plan
    ] == [True]


@pytest.mark.parametrize(
    "name",
    [
        "order_outcomes",
        "report_history_backfill",
        "retry_success_curve",
        "try_cohort_conversion",
        "attempt_success_model",
        "auth_capture_match",
        "flagged_try_deep_dive",
    ],
)
@pytest.mark.usefixtures("sliced", "large_tables")
def test_sliced_windows_join_gateway_once(spark, odd_dir, name):
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.exchange.reuse": False}
    ):
        plans = capture_executed_plans(
            spark, lambda: get_queries()[name](spark, odd_dir).collect()
        )
    assert any("_slice" in plan for plan in plans)
    assert sum(len(find_table_scans(plan, "gateway_succeeded")) for plan in plans) == 1


def test_order_outcomes_scan_each_table_once_and_shuffle_by_order_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(funnels.order_outcomes(spark, sample_dir))
    assert len(find_plan_nodes(plan, "Scan parquet")) == 4
    order_shuffles = [
        node
        for node in find_plan_nodes(plan, "Exchange")
        if "hashpartitioning(order_id" in node
    ]
    assert sorted("Input [1]" in node for node in order_shuffles) == [False, True, True]


def test_deep_dive_scans_gateway_once_without_window(spark, sample_dir, plan_of):
    plan = plan_of(reports.try_deep_dive(spark, sample_dir))
    assert len(find_table_scans(plan, "gateway_report")) == 1 and not find_plan_nodes(
        plan, "Window"
    )


def test_failed_order_sample_applies_limit_before_shuffle(spark, sample_dir, plan_of):
    limits = find_plan_nodes(
        plan_of(funnels.failed_order_sample(spark, sample_dir)), "WindowGroupLimit"
    )
    assert any("Partial" in limit for limit in limits)
