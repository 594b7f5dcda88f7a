"""Tests for the mini-batch gradient descent steps that a training task runs on its shard."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from cardworth.models.encoder import TextEncoder, EmbeddingTable
from cardworth.models.layers import init_weights
from cardworth.operators.network_training import iter_mini_batches
from cardworth.plans import study


def make_shard(num_rows: int) -> pa.Table:
    rng = np.random.default_rng(num_rows)
    token_indices = [
        rng.integers(0, 400, rng.integers(2, 9)).tolist() for _ in range(num_rows)
    ]
    scaled_features = list(rng.standard_normal((num_rows, 3), np.float32))
    return pa.table(
        {
            "places": token_indices,
            "scaled": scaled_features,
            "label": rng.standard_normal(num_rows, np.float32),
        }
    )


@pytest.fixture(scope="module")
def text() -> EmbeddingTable:
    return EmbeddingTable(
        None, np.random.default_rng(0).standard_normal((400, 300), np.float32)
    )


@pytest.mark.parametrize("rows", [1, 33, 671, 672, 673, 1_500])
def test_batches_embedded_together_preserve_rows_and_text_vectors(text, rows):
    shard = make_shard(rows)
    reference_batches = iter_mini_batches(shard.to_batches(), 32)
    embedded_batches = iter_mini_batches(shard.to_batches(50), 32, text)
    for expected, batch in zip(reference_batches, embedded_batches, strict=True):
        assert batch.labels.tolist() == expected.labels.tolist()
        assert abs(batch.text - text.mean(expected.places)).max() < 1e-6


def test_optimizer_moments_of_inactive_units_never_become_subnormal(
    spark, small, tmp_path
):
    has_flying = col("card_id") % 3 == 0
    gold_df = (
        spark.range(6_000)
        .toDF("card_id")
        .withColumns(
            {
                "oracle_text": when(has_flying, "Flying").otherwise("Haste"),
                "price_usd": when(has_flying, 9.0).otherwise(0.5),
            }
        )
    )
    config = study.StudyConfig().for_networks(
        epochs=1, shards=1, batch_size=4, max_stretches=1, max_local_steps=2_000
    )
    optimizer = study.train_text(
        gold_df, TextEncoder.load(spark, small), str(tmp_path), config
    ).optimizer
    moments = abs(optimizer.first_moments["text_1", "weights"])
    assert (
        optimizer.steps > 1_000
        and moments[moments > 0].min() >= np.finfo(np.float32).smallest_normal
    )
