"""Test each named query against its reference SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.build import write_tables
from tests.compare import assert_matches_sql, fetch_sql_rows
from tests.conftest import LOW_SKEW_THRESHOLD_CONF, settings
from tillwatch.plans.catalog import get_queries
from tillwatch.plans.sql import has_statement

QUERIES = get_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


@pytest.fixture(scope="module")
def odd_comparisons(spark, odd_dir, request):
    """Compare the selected queries with their SQL concurrently, since planning dominates runtime."""

    def compare(name: str) -> None:
        assert fetch_sql_rows(
            odd_dir, name
        ), "the odd tables must give the query something to return"
        assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, name)

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with settings(spark, LOW_SKEW_THRESHOLD_CONF), ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_hot_groups_sliced(odd_comparisons, name):
    odd_comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "daily_funnel_report",
        "try_deep_dive",
        "try_transactions",
        "purchase_transactions",
        "payment_attempts",
        "auth_capture_match",
        "method_switch_matrix",
        "saved_report_scorecards",
        "gateway_export_load",
    ],
)
def test_matches_sql_on_sample_data_without_slicing(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), sample_dir, name)


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("daily_scorecard", 16),
        ("source_quality_profile", 19),
        ("report_history_upsert", 0),
        ("transaction_log_load", 0),
        ("eventual_success_odds", 0),
        ("drop_root_cause_search", 0),
        ("linked_order_groups", 0),
        ("dunning_recovery_model", 0),
        ("unusual_order_scores", 0),
        ("stream_payment_sessions", 0),
    ],
)
def test_row_count_on_empty_tables(spark, tmp_path, name, rows):
    assert len(QUERIES[name](spark, write_tables(tmp_path)).collect()) == rows
