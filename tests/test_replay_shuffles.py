"""Test that report replay does not explode transactions before materializing or shuffling them."""

import pytest

from tests.compare import assert_matches_sql
from tests.test_data_movement import get_shuffle_nodes
from tillwatch.plans.catalog import get_queries


def verify_query_and_get_shuffles(spark, data_dir: str, name: str) -> list[str]:
    query = get_queries()[name]
    return get_shuffle_nodes(
        spark, lambda: assert_matches_sql(query(spark, data_dir), data_dir, name)
    )


@pytest.mark.usefixtures("sliced")
def test_backtest_explodes_transactions_per_view_only_after_shuffle(spark, odd_dir):
    shuffles = verify_query_and_get_shuffles(spark, odd_dir, "alert_backtest")
    assert any("txn_id#" in node and "_slice#" in node for node in shuffles)
    assert not any("txn_id#" in node and "seen_from#" in node for node in shuffles)


@pytest.mark.usefixtures("sliced")
def test_backfill_shuffles_daily_order_states_once(spark, odd_dir):
    shuffles = verify_query_and_get_shuffles(spark, odd_dir, "report_history_backfill")
    assert sum("order_id#" in node and "untyped#" in node for node in shuffles) == 1
