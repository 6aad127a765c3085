"""Tests that results remain correct after repeated executor loss during a job.

A local session has a single executor that cannot be killed, so loss is simulated by discarding its shuffle output
and cached blocks. The event log confirms that stages actually failed and were retried.
"""

import pytest

from tests.support import (
    run_with_executor_losses,
    assert_matches_sql,
    get_selected_names,
    get_reference_sql,
)
from tillhouse.queries.catalogue import discover_queries

QUERY_NAMES = [
    "nightly_batch_run",
    "product_revenue_concentration",
    "product_copurchase_rank",
    "duplicate_customer_clusters",
    "stream_restart_resume",
    "stream_category_revenue",
]


@pytest.fixture(scope="module")
def disturbed_runs(request, odd_shop, tmp_path_factory):
    def run_query(spark, name: str) -> None:
        assert_matches_sql(
            discover_queries()[name](spark, str(odd_shop)),
            get_reference_sql(name),
            odd_shop,
        )

    return run_with_executor_losses(
        run_query, get_selected_names(request), tmp_path_factory.mktemp("event_log")
    )


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_result_is_correct_after_executor_loss(disturbed_runs, name):
    futures, task_end_reasons = disturbed_runs
    futures[name].result()
    if "FetchFailed" not in task_end_reasons:
        pytest.skip("no loss happened to hit data that a job still needed")
