"""Tests that every job with a reference SQL query returns the same result as that query."""

from functools import partial

import pytest

from cardworth.plans import (
    etl,
    etl_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    preparation,
    preparation_sql,
    steps,
    steps_sql,
    training,
    training_sql,
    valuation,
    valuation_sql,
)
from cardworth.runtime import run_concurrently
from cardworth.streaming import backfills, backfills_sql
from tests.comparing import assert_matches_sql

MODULES = [
    (etl, etl_sql),
    (exploration, exploration_sql),
    (preparation, preparation_sql),
    (training, training_sql),
    (valuation, valuation_sql),
    (evaluation, evaluation_sql),
    (backfills, backfills_sql),
    (steps, steps_sql),
]

JOBS = [
    pytest.param(job, getattr(sql_module, name.upper()), id=name)
    for job_module, sql_module in MODULES
    for name, job in vars(job_module).items()
    if getattr(job, "__module__", None) == job_module.__name__
    and name[0] != "_"
    and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("job", "sql"), JOBS)
def test_job_matches_reference_sql_on_generated_edge_case_and_empty_tables(
    spark, medium, odd, empty, job, sql
):
    def assert_job_matches_sql(data_dir: str) -> None:
        assert_matches_sql(job(spark, data_dir), data_dir, sql)

    run_concurrently(
        spark,
        *(
            partial(assert_job_matches_sql, data_dir)
            for data_dir in (medium, odd, empty)
        )
    )
