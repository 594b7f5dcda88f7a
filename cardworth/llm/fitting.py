"""Shared training utilities for the classifiers: bounded sampling of labelled documents, and an optimiser."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    xxhash64,
)

from cardworth.runtime import checkpoint, collect_bounded, scratch_folder

MAX_CLASSES = 2_000

Weights = dict[str, np.ndarray]


def select_binary_labels(
    docs: DataFrame, labels: DataFrame, label: str, key: str
) -> DataFrame:
    """Return the distinct ``key`` and ``label`` pairs where the label is 0 or 1 and the key exists in ``docs``."""
    value = col(label).try_cast("double")
    valid_labels = labels.where(value.isin(0, 1)).select(
        col(key).alias("key"), value.cast("int").alias("label")
    )
    return checkpoint(
        valid_labels.distinct().join(
            docs.select(col(key).alias("key")).distinct(), "key", "left_semi"
        )
    )


def sample_labels(labels: DataFrame, size: int, balanced: bool = False) -> DataFrame:
    """Sample at most ``size`` keys with their ``label`` and ``draw``, a key hash that gives a pseudorandom order.

    The sample does not depend on row order or partitioning. A key with several labels takes the largest.
    A balanced sample divides ``size`` equally among the classes.
    """
    labels = labels.dropna(subset=["key", "label"])
    class_counts = collect_bounded(
        labels.groupBy("label").count(), MAX_CLASSES, "classes"
    ).to_pydict()
    # Downsample first, so that the final sort sees about ``size`` rows regardless of the input size.
    fraction = lit(size / max(sum(class_counts["count"]), 1))
    if balanced and class_counts["label"]:
        class_fractions = [
            size / len(class_counts["label"]) / count for count in class_counts["count"]
        ]
        fraction = map_from_arrays(lit(class_counts["label"]), lit(class_fractions))[
            col("label")
        ]
    sampled = (
        labels.where(_uniform_hash(col("key")) < fraction)
        .groupBy("key")
        .agg(F.max("label").alias("label"))
    )
    return checkpoint(
        sampled.withColumn("draw", xxhash64("key")).orderBy("draw").limit(size)
    )


def _uniform_hash(key: Column) -> Column:
    return shiftrightunsigned(xxhash64(lit("sample"), key), 11) / 2**53


def join_sample_texts(
    sample: DataFrame, docs: DataFrame, key: str, text: str
) -> DataFrame:
    """Add the document ``text`` to a bounded sample, using a broadcast join to avoid shuffling the documents."""
    return docs.select(col(key).alias("key"), col(text).alias("text")).join(
        broadcast(sample), "key"
    )


@contextmanager
def set_aside(examples: DataFrame) -> Iterator[DataFrame]:
    """Materialize the examples in the shared scratch folder, so that training passes do not rescan the corpus."""
    spark = examples.sparkSession
    with scratch_folder(spark, "examples") as folder:
        # The sample is sparse, so without rebalancing each corpus partition would produce a tiny file.
        examples.hint("rebalance").write.parquet(folder)
        yield spark.read.schema(examples.schema).parquet(folder)


@dataclass(frozen=True)
class Schedule:
    """AdamW training for a fixed number of steps, with the learning rate decaying linearly to zero."""

    steps: int
    batch_size: int
    learning_rate: float
    weight_decay: float

    def minimise(
        self,
        weights: Weights,
        gradient_fn: Callable[[Weights, np.ndarray], Weights],
        n_examples: int,
        rng: np.random.Generator,
    ) -> Weights:
        """Return the trained weights. ``gradient_fn`` takes the current weights and a batch's example indices."""
        weights = {name: values.copy() for name, values in weights.items()}
        first_moments = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        second_moments = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        for step, batch in zip(
            range(1, self.steps + 1), self._batches(n_examples, rng)
        ):
            lr = self.learning_rate * (1 - (step - 1) / self.steps)
            for name, gradient in gradient_fn(weights, batch).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
                denom = np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8
                weights[name] -= lr * (
                    first_moments[name] / (1 - 0.9**step) / denom
                    + self.weight_decay * weights[name]
                )
        return weights

    def _batches(
        self, n_examples: int, rng: np.random.Generator
    ) -> Iterator[np.ndarray]:
        while n_examples:
            yield from np.array_split(
                rng.permutation(n_examples), -(-n_examples // self.batch_size)
            )


def init_layer_weights(
    rng: np.random.Generator, fan_in: int, *output_dims: int
) -> np.ndarray:
    """Initialize a layer's weights so that it preserves the variance of its inputs (LeCun normal)."""
    return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims)).astype(np.float32)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
