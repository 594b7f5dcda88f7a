"""Means and scatter matrices, the sufficient statistics for least squares regression."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, lit

from cardworth.operators.summaries import summarise
from cardworth.tasks import to_matrix


@dataclass(frozen=True)
class Moments:
    """The row count, mean vector and centred scatter matrix of a dataset, with the label as the last column."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray, counts: np.ndarray) -> Self:
        """Compute the moments of a non-empty matrix, using ``counts`` as per-row frequency weights."""
        mean = counts @ matrix / counts.sum()
        centred = (matrix - mean) * np.sqrt(counts)[:, None]
        return cls(int(counts.sum()), mean, centred.T @ centred)

    def __add__(self, other: Self) -> Self:
        """Merge two sets of moments without catastrophic cancellation (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + between_scatter,
        )

    def ridge(self, alpha: float) -> tuple[np.ndarray, float]:
        """Return the ridge regression weights and intercept that minimise squared error with L2 penalty ``alpha``."""
        regularised_gram = self.scatter[:-1, :-1] + alpha * np.eye(len(self.mean) - 1)
        scale = np.sqrt(np.diag(regularised_gram))
        weights = (
            np.linalg.solve(
                regularised_gram / np.outer(scale, scale), self.scatter[:-1, -1] / scale
            )
            / scale
        )
        return weights, float(self.mean[-1] - self.mean[:-1] @ weights)

    def loss(self, weights: np.ndarray, intercept: float) -> float:
        """Return the mean squared error of a linear model on this dataset."""
        error_coefs = np.append(weights, -1.0)
        return float(
            max(error_coefs @ self.scatter @ error_coefs, 0.0) / self.count
            + (self.mean @ error_coefs + intercept) ** 2
        )

    def gradient(
        self, weights: np.ndarray, intercept: float
    ) -> tuple[np.ndarray, float]:
        """Return the gradient of ``loss`` with respect to the weights and the intercept."""
        error_coefs = np.append(weights, -1.0)
        mean_error = self.mean @ error_coefs + intercept
        return (
            2
            * (
                self.scatter[:-1] @ error_coefs / self.count
                + self.mean[:-1] * mean_error
            ),
            2 * mean_error,
        )


def pooled(parts: Iterable[Moments]) -> Moments | None:
    """Merge partial moments, returning ``None`` if ``parts`` is empty."""
    return reduce(lambda acc, part: part if acc is None else acc + part, parts, None)


def compute_moments(
    df: DataFrame,
    columns: Sequence[Column],
    n_features: int,
    featurise: Callable[..., np.ndarray] = to_matrix,
    groups: Sequence[Column] = (),
    count: str | None = None,
) -> list[Moments | None]:
    """Compute the moments of labelled rows for each group in a single pass.

    ``groups`` holds a few mutually exclusive conditions and defaults to one group of all rows. Empty groups
    return ``None``. ``featurise`` converts batches of ``columns`` to a matrix with ``n_features`` columns inside
    the task, so wide inputs such as text embeddings are never materialised as a DataFrame column. ``count``
    optionally names a column of frequency weights.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterable[tuple[int, Moments]]:
        totals: dict[int, Moments] = {}
        for batch in batches:
            group_ids, counts, labels = (
                column.to_numpy() for column in batch.columns[:3]
            )
            matrix = np.column_stack([featurise(*batch.columns[3:]), labels])
            for group_id in np.unique(group_ids).tolist():
                batch_moments = Moments.of(
                    matrix[group_ids == group_id], counts[group_ids == group_id]
                )
                totals[group_id] = (
                    totals[group_id] + batch_moments
                    if group_id in totals
                    else batch_moments
                )
        return totals.items()

    groups = groups or [lit(True)]
    input_cols = [
        array_position(array(*groups), True),
        col(count) if count else lit(1),
        col("label"),
        *columns,
    ]
    input_df = df.select(
        *(column.alias(f"input_{i}") for i, column in enumerate(input_cols))
    )
    moments_by_group = summarise(
        input_df,
        summarise_partition,
        pooled,
        max_bytes=8 * len(groups) * (n_features + 2) ** 2,
    )
    return [moments_by_group.get(group_id) for group_id in range(1, len(groups) + 1)]
