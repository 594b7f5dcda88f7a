"""Helpers for adding result columns to a DataFrame of documents while preserving its existing columns."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    isnull,
    length,
    lower,
    octet_length,
    transform,
    translate,
    when,
    xxhash64,
)

from cardworth.llm.batches import pieces
from cardworth.operators.joins import Lookup
from cardworth.runtime import arrow_schema
from cardworth.tasks import ship_package

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    docs: DataFrame,
    column: str | Column,
    schema: str,
    function: Callable[[Any, pa.Array], Sequence],
    model: Any,
    *,
    start: Callable[[Any], AbstractContextManager] = nullcontext,
    split: Callable[[pa.Array], Iterable[pa.Array]] = pieces,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``function(model, values)`` to Arrow batches of one column.

    The model is broadcast, so its config must bound its size. ``start`` turns the model into per-partition state,
    and ``split`` divides each batch into chunks; by default the values are texts, with nulls treated as empty.

    Spark's default batch size suits short rows, so this limits batches to 4 MB unless the session sets a limit.
    """
    spark = docs.sparkSession
    output_schema = arrow_schema(schema)
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")
    broadcast_model = spark.sparkContext.broadcast(model)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with start(broadcast_model.value) as state:
            for batch in batches:
                for values in split(batch):
                    arrays = map(_typed, function(state, values), output_schema.types)
                    yield pa.StructArray.from_arrays(
                        list(arrays), fields=list(output_schema)
                    )
                # A reused worker would otherwise retain the peak memory of any task it has run.
                pa.default_memory_pool().release_unused()

    evaluate.__name__ = function.__name__
    # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and run it twice.
    result = arrow_udf(evaluate, schema).asNondeterministic()(column)
    return with_struct_fields(docs, result, output_schema.names)


def _typed(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def with_struct_fields(
    docs: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing any existing columns with the same names."""
    temp_col = unique_column_name(docs, "record")
    return (
        docs.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def unique_column_name(docs: DataFrame, candidate: str) -> str:
    """Return a temporary column name, prefixing ``candidate`` with underscores until it is not in ``docs``."""
    existing_names = {name.lower() for name in docs.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def row_identity(key: str, text: str) -> list[Column]:
    """Return the ``key`` and ``text_hash`` columns, which distinguish rows even if keys are null or duplicated."""
    return [col(key).alias("key"), xxhash64(text, isnull(text)).alias("text_hash")]


def join_results(
    docs: DataFrame, results: DataFrame, key: str, text: str
) -> tuple[DataFrame, str]:
    """Left-join results with one row per ``row_identity`` as a struct. Return the DataFrame and the column name.

    The size of the results is measured first. Texts are shuffled only if the results are too large to broadcast.
    """
    join_key = unique_column_name(docs, "identity")
    result_col = unique_column_name(docs, "result")
    lookup = Lookup(results, ["key", "text_hash"])
    keyed_results = lookup.table.select(
        F.struct(*lookup.key).alias(join_key), F.struct("*").alias(result_col)
    )
    keyed_docs = docs.withColumn(join_key, F.struct(*row_identity(key, text)))
    joined = keyed_docs.join(
        keyed_results.hint("broadcast" if lookup.is_small else "shuffle_hash"),
        join_key,
        "left",
    )
    return joined.drop(join_key), result_col


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses ``lower``, which is equivalent there and faster than ``translate``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` with ``value`` evaluated once; Spark would recompute it at each use inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
