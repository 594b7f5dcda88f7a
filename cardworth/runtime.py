"""Spark session helpers: shared work directories, bounded collects and parallelism."""

import gc
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardworth.sources import files

# Spark divides even a small file into one split per core, but only splits that contain a row group produce rows.
_SUFFICIENT_SPLITS_PER_CORE = 4


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory for checkpoints and intermediate tables, accessible to all executors.

    Configured by ``spark.checkpoint.dir``, which is optional only in local mode.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="cardworth-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root directory."""
    return f"{get_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary work directory and delete it on exit."""
    work_dir = new_work_dir(spark, purpose)
    try:
        yield work_dir
    finally:
        fs, hadoop_path = files.resolve_path(spark, work_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def release_unused(spark: SparkSession) -> None:
    """Trigger driver garbage collection so that Spark frees the results and shuffle files of completed jobs."""
    gc.collect()
    spark._jvm.System.gc()


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table, raising ``ValueError`` if it has more than ``max_rows`` rows."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(
            f"Expected at most {max_rows:,} {description}, but there are more."
        )
    return table


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without starting Python workers."""
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema), schema)


def repartition_small_scan(df: DataFrame, key: str = "card_id") -> DataFrame:
    """Repartition a small file scan by a unique key so that expensive per-row work uses all cores.

    The input is returned unchanged if it has at least one file per core, is large enough for several splits per
    core, or is not file-based, so large inputs are never shuffled.
    Only file sizes are inspected; no Spark job is triggered.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < len(paths) < cores:
        return df
    splits = sum(
        files.get_total_bytes(spark, unquote(path)) for path in paths
    ) // _get_max_partition_bytes(spark)
    return (
        df
        if splits >= _SUFFICIENT_SPLITS_PER_CORE * cores
        else df.repartition(max(cores, splits), key)
    )


def _get_max_partition_bytes(spark: SparkSession) -> int:
    """Return ``spark.sql.files.maxPartitionBytes`` in bytes, parsing values such as ``128m`` or ``134217728b``."""
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes").strip().lower()
    number, unit = re.match(r"(\d+)([kmgtp]?)", setting).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in input order.

    The first failure cancels the remaining jobs and is re-raised.
    """
    sc, tag = spark.sparkContext, uuid.uuid4().hex

    def run_with_tag(func: Callable[[], Any]) -> Any:
        sc.addJobTag(tag)
        return func()

    with ThreadPoolExecutor(max(len(funcs), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), func)
            for func in funcs
        ]
        done, running = wait(futures, return_when=FIRST_EXCEPTION)
        while running:
            sc.cancelJobsWithTag(tag)
            running = wait(running, timeout=0.1).not_done
    return [future.result() for future in futures if future in done]
