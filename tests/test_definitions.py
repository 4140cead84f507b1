"""Check that every job with an exact result matches its reference SQL and uses a scalable physical plan."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import FORCE_SHUFFLE_CONF, assert_matches_sql, get_physical_plan
from tillmark.cli import JOBS
from tillmark.plans.definitions import list_definition_names, get_definition_sql

# Spark session config for each dataset, keyed by fixture name.
DATASET_CONFIGS = {
    "sample_data": {},
    "hostile_data": FORCE_SHUFFLE_CONF
    | {"spark.sql.session.timeZone": "America/Los_Angeles"},
    "empty_data": {},
}

# Physical operators that compare every pair of rows or evaluate row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield a future per selected comparison. Small jobs mostly wait, so they run concurrently in separate sessions."""
    write_plans = defaultdict(list)
    original_init = DataFrameWriter.__init__

    def capture_write_plan(writer, df):
        write_plans[df.sparkSession].append(get_physical_plan(df))
        original_init(writer, df)

    def run_comparison(session, name, data_dir):
        result_df = JOBS[name](session, data_dir)
        assert_matches_sql(result_df, data_dir, get_definition_sql(name))
        return [*write_plans.pop(session, []), get_physical_plan(result_df)]

    def submit_comparison(name, setup):
        session = spark.newSession()
        for key, value in DATASET_CONFIGS[setup].items():
            session.conf.set(key, value)
        return pool.submit(
            run_comparison, session, name, request.getfixturevalue(setup)
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(DataFrameWriter, "__init__", capture_write_plan)
        yield {
            (case["name"], case["setup"]): submit_comparison(**case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


def test_every_sql_definition_is_a_job_or_known_helper():
    assert set(list_definition_names()) - set(JOBS) == {
        "decoded_documents",
        "document_alerts",
        "revised_promotions",
    }
