"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

import gc
import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from cardworth.runtime import new_work_dir
from cardworth.sources import files

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per Spark context."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_sources(archive, resources.files(__package__), __package__)
        path = f"{new_work_dir(spark, __package__)}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_contexts.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


@cache
def settle_worker() -> None:
    """Exempt the loaded modules from garbage collection, once per Python worker.

    Spark runs garbage collection after every task, and traversing pandas and Arrow takes longer than a short task.
    """
    gc.collect()
    gc.freeze()


@contextmanager
def broadcasting(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast a value and destroy it on exit, so that broadcasts do not accumulate in loops."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def apply_model(
    model: Any, func: Callable[..., Any], return_type: str, *columns: Column
) -> Column:
    """Apply ``func(model, *batches)`` to the columns as an Arrow UDF, broadcasting the model if necessary.

    Model size is either bounded by its settings or validated at load time. ``func``
    may return an Arrow array, a NumPy vector, or a NumPy matrix for an array column.
    """
    spark = SparkSession.active()
    ship_package(spark)
    broadcast_model = (
        model if isinstance(model, Broadcast) else spark.sparkContext.broadcast(model)
    )

    def evaluate(*batches: pa.Array) -> pa.Array:
        settle_worker()
        result = func(broadcast_model.value, *batches)
        return to_arrow(result) if isinstance(result, np.ndarray) else result

    evaluate.__name__ = func.__name__
    # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and evaluate it twice.
    return arrow_udf(evaluate, return_type).asNondeterministic()(*columns)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty batch of equal-length arrays to a matrix; null values become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a vector to an Arrow array of scalars, or a matrix to an Arrow list array."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def apply_in_chunks(
    func: Callable[..., np.ndarray], chunk_size: int, *inputs: Any
) -> np.ndarray:
    """Apply a row-wise function to ``chunk_size`` rows at a time to bound memory usage."""
    starts = range(0, len(inputs[0]), chunk_size)
    return np.concatenate(
        [
            func(*(array[start : start + chunk_size] for array in inputs))
            for start in starts
        ]
    )
