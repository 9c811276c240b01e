"""Compare each job's output with the result of its reference SQL query."""

import inspect
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest
from comparison import assert_matches_sql
from pyspark.sql import DataFrame, SparkSession
from stated_results import EXPECTED_SQL

from tillflow.operators.sequences import MIN_SLICE_ROWS_SETTING
from tillflow.streaming.runtime import UNBOUNDED_RETENTION, RunOptions


class Case(NamedTuple):
    job: Callable[..., DataFrame]
    awkward: bool

    def __str__(self) -> str:
        return f"{self.job.__name__}-{'awkward' if self.awkward else 'sample'}"


CASES = [
    Case(job, use_edge_cases)
    for job in EXPECTED_SQL
    for use_edge_cases in (False, True)
]


def check_sample_data(spark: SparkSession, job, data_dir: str) -> None:
    assert_matches_sql(job(spark, data_dir), EXPECTED_SQL[job], data_dir)


def check_edge_case_data(spark: SparkSession, job, data_dir: str) -> None:
    """Check a job under large-cluster conditions: no broadcast joins, split hot keys and mid-stream restarts."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "1")
    parameters = inspect.signature(job).parameters
    job_kwargs = {}
    if "options" in parameters:
        job_kwargs["options"] = RunOptions(replay_batches=2, join_salts=2)
        retention_params = [
            name for name in ("tolerance", "retention") if name in parameters
        ]
        job_kwargs |= dict.fromkeys(retention_params[:1], UNBOUNDED_RETENTION)
    assert_matches_sql(job(spark, data_dir, **job_kwargs), EXPECTED_SQL[job], data_dir)


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, awkward_dir):
    """Yield a future per selected case. Cases run concurrently because one small job leaves most cores idle."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_case(case: Case) -> None:
        if case.awkward:
            check_edge_case_data(spark.newSession(), case.job, awkward_dir)
        else:
            check_sample_data(spark.newSession(), case.job, sample_dir)

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_case, case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=str)
def test_job_matches_reference_sql(checks, case):
    checks[case].result()
