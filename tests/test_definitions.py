"""Tests that every job matches its SQL definition, if it has one, and handles empty input."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from fareline.definitions import has_sql
from fareline.jobs import get_all_jobs
from tests.compare import assert_matches_sql, collect_rows
from tests.tables import LARGE_PATH_SETTINGS, ZONES

JOBS = get_all_jobs()
SORTED_JOBS = {
    "demand_summary",
    "zone_efficiency",
    "top_profitable_zones",
    "sort_group_keys",
    "project_columns",
}
EMPTY_INPUT_ROW_COUNTS = {
    "run_summary": 1,
    "run_report": 1,
    "execution_report_json": 1,
    "sink_report_json": 1,
    "approx_iqr_fences": 2,
    "zone_demand_forecast": len(ZONES) * 28 * 5,
}

# Spark session settings to use for each input fixture.
SETTINGS_BY_DATASET = {
    "small_city": {},
    "awkward_city": LARGE_PATH_SETTINGS
    | {"spark.sql.session.timeZone": "America/New_York"},
    "empty_city": {},
}
CASES = [
    (dataset, name)
    for dataset in SETTINGS_BY_DATASET
    for name, job in JOBS.items()
    if has_sql(job) or dataset == "empty_city"
]


def check(spark, name, data_dir, settings):
    session, job = spark.newSession(), JOBS[name]
    for key, value in settings.items():
        session.conf.set(key, value)
    result_df = job(session, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    if has_sql(job):
        assert_matches_sql(result_df, job, data_dir, ordered=name in SORTED_JOBS)
    else:
        assert len(collect_rows(result_df)) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.fixture(scope="module")
def checks(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since each job uses one core on tables this small."""
    items = request.session.items
    selected_cases = [
        item.callspec.params for item in items if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for dataset, name in ((case["tables"], case["name"]) for case in selected_cases):
        data_dir = request.getfixturevalue(dataset)
        futures[dataset, name] = pool.submit(
            check, spark, name, data_dir, SETTINGS_BY_DATASET[dataset]
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job(checks, tables, name):
    checks[tables, name].result()
