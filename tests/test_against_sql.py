"""Check that each query matches its reference SQL or, if it has none, runs successfully on empty tables.

Query plans must not contain row-at-a-time Python UDFs. Only all-pairs queries may use Cartesian or nested loop joins.
"""

from __future__ import annotations

import os
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from channelbook.catalog import all_queries
from channelbook.session import configured
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    get_reference_sql,
    get_physical_plan,
)

QUERIES = all_queries()
ALL_PAIRS_QUERIES = {"approx_audience_overlap"}
CASES = [
    (name, dataset)
    for name, query in QUERIES.items()
    for dataset in (
        ["sample", "awkward", "empty"] if get_reference_sql(query) else ["empty"]
    )
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, empty_dir):
    """Run the selected cases concurrently in separate Spark sessions, since a single case leaves most cores idle."""
    sample_dir = "TEST_DATA_DIR" in os.environ and request.getfixturevalue("sample_dir")
    datasets = {
        "sample": (sample_dir, {}),
        "awkward": (awkward_dir, LARGE_SCALE_CONF),
        "empty": (empty_dir, {}),
    }

    def run_case(name: str, dataset: str) -> None:
        (data_dir, conf), query, session = (
            datasets[dataset],
            QUERIES[name],
            spark.newSession(),
        )
        if not data_dir:
            pytest.skip("set TEST_DATA_DIR to the folder of sample datasets")
        with configured(session, conf):
            result = query(session, data_dir)
            assert "BatchEvalPython" not in get_physical_plan(result)
            assert name in ALL_PAIRS_QUERIES or not re.findall(
                "CartesianProduct|NestedLoopJoin", get_physical_plan(result)
            )
            if get_reference_sql(query):
                assert_matches_sql(result, data_dir, get_reference_sql(query))
            else:
                result.collect()

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(6)
    yield {
        item.nodeid: pool.submit(run_case, **item.callspec.params) for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "dataset"), CASES)
def test_query(request, comparisons, name, dataset):
    comparisons[request.node.nodeid].result()
