"""Fine-tune the output layer of a trained network on current prices."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardworth.models.layers import as_type
from cardworth.models.network import PriceNetwork
from cardworth.operators.gradients import AdamW, Descent
from cardworth.operators.moments import compute_moments
from cardworth.tasks import to_matrix


class RefitEpoch(NamedTuple):
    """Losses after an epoch's update, and the L2 distance of the output layer from its initial parameters."""

    epoch: int
    train_loss: float | None
    val_loss: float | None
    weight_shift: float


def refit_output_layer(
    df: DataFrame,
    network: PriceNetwork,
    epochs: int = 10,
    learning_rate: float = 1e-4,
    weight_decay: float = 0.01,
) -> Iterator[tuple[RefitEpoch, PriceNetwork]]:
    """Yield the metrics and network before training and after each epoch (one full-batch AdamW step).

    The earlier layers are frozen, so the loss is quadratic in the output layer's parameters. A single pass
    over the data computes its coefficients, which give the exact gradient and losses for every epoch.
    """
    scorer = network.scorer()

    def compute_last_hidden(texts: pa.Array, scaled: pa.ListArray) -> np.ndarray:
        return scorer.last_hidden(
            scorer.text.embed(texts) + scorer.statistics_share(to_matrix(scaled))
        )

    split_filters = [col("split") == "train", col("split") == "test"]
    train_moments, test_moments = compute_moments(
        df, network.inputs(), network.head[-2].units, compute_last_hidden, split_filters
    )
    param_keys = [(network.head[-1].name, "weights"), (network.head[-1].name, "bias")]
    initial_params = as_type(
        {key: network.weights[key] for key in param_keys}, np.float64
    )
    optimizer = Descent(AdamW.start(initial_params))
    state = optimizer.state

    def get_output_params() -> tuple[np.ndarray, float]:
        return state.weights[param_keys[0]][0], state.weights[param_keys[1]][0]

    for epoch in range(epochs + 1):
        if epoch and train_moments:
            weight_grad, bias_grad = train_moments.gradient(*get_output_params())
            optimizer.step(
                {
                    param_keys[0]: np.array([weight_grad]),
                    param_keys[1]: np.array([bias_grad]),
                },
                learning_rate,
                weight_decay,
            )
        losses = [
            moments.loss(*get_output_params()) if moments else None
            for moments in (train_moments, test_moments)
        ]
        weight_shift = np.sqrt(
            sum(
                np.sum((state.weights[key] - initial_params[key]) ** 2)
                for key in param_keys
            )
        )
        yield RefitEpoch(epoch, *losses, float(weight_shift)), network.with_weights(
            as_type(state.weights, np.float32)
        )
