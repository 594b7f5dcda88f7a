"""Tables bucketed by the same join key so that they can be joined without a shuffle."""

import math
import uuid
from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cardworth.runtime import configured
from cardworth.sources import files
from cardworth.sources.tables import UNSORTED_WRITES, check_table_exists, archive_table

_ROWS_PER_BUCKET = 200_000

# Allow a bucketed join even when the join keys include columns other than the bucket key.
_CO_PARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class BucketedTableScope:
    """Context manager for writing and joining bucketed tables.

    Spark reads bucketing metadata only from its catalog. Catalog entries are dropped on exit; data files are kept.
    """

    def __init__(self, spark: SparkSession, row_count: int, key: str = "card_id"):
        target_buckets = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(row_count / _ROWS_PER_BUCKET),
        )
        self.count = min(
            target_buckets,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        self.spark = spark
        self.key = key
        self._cleanup = ExitStack()

    def __enter__(self) -> Self:
        self._cleanup.enter_context(
            configured(self.spark, UNSORTED_WRITES | _CO_PARTITION_JOIN_CONF)
        )
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cleanup.close()

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket, sorted by key. This is cheapest before wide columns are added."""
        return df.repartition(self.count, self.key).sortWithinPartitions(self.key)

    def write(self, df: DataFrame, path: str, **options: str) -> DataFrame:
        """Archive any existing table at ``path``, write ``df`` as bucketed Parquet, and return the new table."""
        if check_table_exists(self.spark, path):
            archive_table(self.spark, path)
        table_name = f"cardworth_{uuid.uuid4().hex}"
        self._cleanup.callback(self.spark.sql, f"DROP TABLE IF EXISTS {table_name}")
        writer = df.write.options(**options).bucketBy(self.count, self.key)
        writer.saveAsTable(
            table_name, "parquet", path=files.qualify_path(self.spark, path)
        )
        return self.spark.table(table_name)
