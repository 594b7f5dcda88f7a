"""Tests that training produces the same model when tasks fail midway and are retried."""

from contextlib import contextmanager

import numpy as np
from pyspark import TaskContext

from cardworth.models.encoder import TextEncoder
from cardworth.operators import network_training, summaries
from cardworth.plans import study
from cardworth.plans.inputs import load_gold_rows


@contextmanager
def failing_first_attempts(spark, monkeypatch, module):
    """Fail the first task attempt for partition 0 in every pass, after it yields its first result."""
    retries = spark.sparkContext.accumulator(0)

    def summarise_with_failures(df, summarise_partition, *args, **kwargs):
        def flaky_summarise_partition(batches):
            task_context = TaskContext.get()
            retries.add(task_context.attemptNumber())
            for result in summarise_partition(batches):
                yield result
                if (
                    task_context.partitionId() == 0
                    and task_context.attemptNumber() == 0
                ):
                    raise RuntimeError("This failure is made up for the test.")

        return summaries.summarise(df, flaky_summarise_partition, *args, **kwargs)

    monkeypatch.setattr(module, "summarise", summarise_with_failures)
    monkeypatch.setattr(summaries, "MAX_FETCH_BYTES", 0)
    yield
    assert retries.value > 0


def test_network_weights_are_unchanged_by_task_retries(
    spark, odd, monkeypatch, tmp_path
):
    inputs = load_gold_rows(spark, odd), TextEncoder.load(spark, odd)
    config = study.StudyConfig().for_networks(epochs=1)
    baseline_weights = study.train_text(
        *inputs, str(tmp_path / "undisturbed"), config
    ).kept_weights
    with failing_first_attempts(spark, monkeypatch, network_training):
        retried_weights = study.train_text(
            *inputs, str(tmp_path / "disturbed"), config
        ).kept_weights
    assert all(
        np.array_equal(baseline_weights[key], retried_weights[key])
        for key in baseline_weights
    )
