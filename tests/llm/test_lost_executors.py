"""Verify that multi-stage operators return the same rows under repeated executor loss."""

import pytest

from tests.support import run_with_executor_losses, collect_rows
from tillhouse.llm import queries

QUERY_NAMES = ["repeated_passages", "simhash_groups", "texts_without_boilerplate"]


def test_results_are_unchanged_after_executor_loss(spark, data_root, tmp_path):
    def run_query(session, name: str) -> list[tuple]:
        return collect_rows(getattr(queries, name)(session, str(data_root / "sf0.001")))

    expected = {name: run_query(spark, name) for name in QUERY_NAMES}
    outcomes, task_end_reasons = run_with_executor_losses(
        run_query, QUERY_NAMES, tmp_path
    )
    assert {name: outcome.result() for name, outcome in outcomes.items()} == expected
    if "FetchFailed" not in task_end_reasons:
        pytest.skip("no loss happened to hit data that a job still needed")
