"""Verify that every query expressible in SQL exactly matches its reference SQL on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_selected_names, get_reference_sql
from tillhouse.queries.catalogue import discover_queries

# The edge-case dataset also uses a non-UTC time zone and disables ANSI mode; results must not depend on either.
SETTINGS_BY_DATASET = {
    "sample_shop": {"spark.sql.session.timeZone": "UTC"},
    "odd_shop": {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ansi.enabled": "false",
    },
}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATASET)
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a small Spark job uses only one core."""
    dataset_path = request.getfixturevalue(request.param)

    def compare_with_sql(name: str) -> None:
        session = spark.newSession()
        for key, value in SETTINGS_BY_DATASET[request.param].items():
            session.conf.set(key, value)
        assert_matches_sql(
            discover_queries()[name](session, str(dataset_path)),
            get_reference_sql(name),
            dataset_path,
        )

    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(compare_with_sql, name)
        for name in get_selected_names(request, comparisons=request.param)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if get_reference_sql(name)]
)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
