"""Corpus-level line deduplication, backed by an index that supports document upserts and deletes.

The index is a directory of Parquet tables:

- ``references`` logs the lines added to or removed from each document, so a document can be deleted by key.
- ``counts`` logs the deltas to each line's exact reference count (the number of documents containing it).
- ``repeated`` lists the lines whose count has reached the threshold, and how the last update changed that set.
- ``filters`` stores the same lines in sharded cuckoo filters. A line is added or removed as its count crosses the
  threshold, and cleaning only looks up a line in ``repeated`` if it matches a filter.

An update appends deltas to the two large tables (the ledgers) and is committed by writing its manifest. The index
never modifies documents, so a line is kept again once deletes bring its count below the threshold.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    unhex,
    when,
)

from cardworth.llm import cuckoo
from cardworth.llm.frames import ascii_lower, join_results, let, row_identity
from cardworth.operators.joins import Lookup
from cardworth.runtime import create_local_df, new_work_dir
from cardworth.sources import files

_WHITE_SPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class LineDedupConfig:
    """Line deduplication settings.

    A line is dropped if it has at least ``min_length`` code points and occurs in at least ``min_documents``
    documents. Lines are compared after trimming ASCII whitespace and lowercasing A-Z. The filters are resharded
    whenever they average more than ``lines_per_shard`` lines per shard.
    """

    min_documents: int = 10
    min_length: int = 1
    lines_per_shard: int = 250_000

    def __post_init__(self) -> None:
        if self.min_documents < 1 or self.lines_per_shard < 1:
            raise ValueError("min_documents and lines_per_shard must be at least 1.")


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one index version. Ledgers are read from all ``parts``, other tables from the latest only."""

    version: int = 0
    parts: Sequence[str] = ()
    n_shards: int = 16


@dataclass(frozen=True)
class LineIndex:
    """An immutable snapshot of a corpus's line counts. Updates return a new version and leave this one readable."""

    spark: SparkSession
    folder: str
    config: LineDedupConfig
    manifest: _Manifest

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, config: LineDedupConfig | None = None
    ) -> "LineIndex":
        """Load the latest committed version from ``folder``, or return an empty index if there is none."""
        names = [
            name
            for name in files.list_names(spark, f"{folder}/manifests")
            if name.endswith(".json")
        ]
        if not names:
            return cls(spark, folder, config or LineDedupConfig(), _Manifest())
        metadata = json.loads(
            files.read_bytes(spark, f"{folder}/manifests/{names[-1]}")
        )
        index = cls(
            spark,
            folder,
            LineDedupConfig(**metadata["config"]),
            _Manifest(**metadata["manifest"]),
        )
        if config not in (None, index.config):
            raise ValueError(f"The index at {folder} was built with {index.config}.")
        return index

    def insert(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> "LineIndex":
        """Upsert documents into the index by key. This operation is idempotent.

        Rows sharing a key count as one document. Rows with a null key are skipped, as they could never be deleted.
        """
        docs = docs.select(col(key).alias("key"), col(text).alias("text")).where(
            "key is not null"
        )
        changes = (
            self._lines(docs)
            .select("key", "line")
            .distinct()
            .withColumn("change", lit(1).cast("bigint"))
        )
        if self.manifest.parts:
            changes = _net_changes(
                changes.union(self._withdrawn(docs.select("key"))), "key", "line"
            )
        return self._apply(changes)

    def delete(self, docs: DataFrame, key: str = "doc_id") -> "LineIndex":
        """Delete documents from the index by key, ignoring unknown and null keys."""
        return (
            self._apply(self._withdrawn(docs.select(col(key).alias("key"))))
            if self.manifest.parts
            else self
        )

    def compact(self) -> "LineIndex":
        """Compact the ledgers into a single part so that later updates read less data."""
        if len(self.manifest.parts) < 2:
            return self
        part = uuid.uuid4().hex
        self._write(
            _net_changes(self._ledger("references"), "key", "line"), part, "references"
        )
        self._write(_net_changes(self._ledger("counts"), "line"), part, "counts")
        self._write(
            self.repeated().withColumn("change", lit(0).cast("bigint")),
            part,
            "repeated",
        )
        self._write(self.filters(), part, "filters")
        return self._commit([part], self.manifest.n_shards)

    def clean(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Remove repeated lines from the text column, and add ``n_lines`` (the original count) and ``n_dropped``.

        Text is split on line feeds, and the remaining lines keep their order. Null or empty text counts as one
        empty line. Text with no dropped lines is unchanged, even if null; text with all lines dropped becomes empty.
        """
        lines = self._lines(
            docs.select(*row_identity(key, text), col(text).alias("text"))
        )
        sharded = lines.select(
            "*", *cuckoo.shard_and_hash("line", self.manifest.n_shards)
        )
        candidates = cuckoo.screen(sharded, self.filters(), ["key", "number"])
        repeated_lookup = Lookup(
            self.repeated().withColumn("confirmed", lit(True)), ["line"]
        )
        confirmed = repeated_lookup.onto(candidates, "key").where("confirmed")
        lines_to_drop = confirmed.groupBy("key", "text_hash").agg(
            collect_set("number").alias("numbers")
        )

        joined, result_col = join_results(docs, lines_to_drop, key, text)
        dropped_indices = col(result_col)["numbers"]
        text_lines = _split_lines(col(text))

        def rebuild_text(lines: Column) -> Column:
            kept_indices = array_except(
                sequence(lit(0), size(lines) - 1), dropped_indices
            )
            return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

        output_columns = {
            "n_lines": size(text_lines).cast("bigint"),
            "n_dropped": coalesce(array_size(dropped_indices), lit(0)).cast("bigint"),
            text: when(dropped_indices.isNull(), col(text)).otherwise(
                let(text_lines, rebuild_text)
            ),
        }
        return joined.withColumns(output_columns).drop(result_col)

    def repeated(self) -> DataFrame:
        """Return the digest (column ``line``) of every line that has reached the threshold."""
        return (
            self._latest("repeated", "line binary, change bigint")
            .where("change >= 0")
            .select("line")
        )

    def filters(self) -> DataFrame:
        """Return the cuckoo filter for each shard of the repeated lines."""
        return self._latest("filters", cuckoo.FILTERS)

    def _lines(self, docs: DataFrame) -> DataFrame:
        """Explode ``text`` into one row per eligible line, with its ``number`` and SHA-256 truncated to 128 bits."""
        lines = docs.select(
            "*", posexplode(_split_lines(col("text"))).alias("number", "line")
        ).drop("text")
        trimmed = lines.withColumn("line", btrim("line", lit(_WHITE_SPACE)))
        digest = unhex(substring(sha2(ascii_lower(col("line")), 256), 1, 32))
        return trimmed.where(length("line") >= self.config.min_length).withColumn(
            "line", digest
        )

    def _withdrawn(self, keys: DataFrame) -> DataFrame:
        """Return the deltas that retract all line references for the given document keys."""
        references = _net_changes(
            _filter_ledger(self._ledger("references"), keys.distinct()), "key", "line"
        )
        return references.withColumn("change", -col("change"))

    def _apply(self, changes: DataFrame) -> "LineIndex":
        part = uuid.uuid4().hex
        deltas = self._write(
            _net_changes(self._write(changes, part, "references"), "line"),
            part,
            "counts",
        )
        totals = deltas.select(
            "line", col("change").alias("after"), lit(0).alias("before")
        )
        if self.manifest.parts:
            previous = _filter_ledger(
                self._ledger("counts"), deltas.select("line")
            ).select("line", "change", "change")
            totals = (
                totals.union(previous)
                .groupBy("line")
                .sum("after", "before")
                .toDF(*totals.columns)
            )
        after, before = (
            (col(name) >= self.config.min_documents).cast("int")
            for name in ("after", "before")
        )
        threshold_crossings = totals.select(
            "line", (after - before).alias("change")
        ).where("change != 0")
        repeated = (
            self.repeated().withColumn("change", lit(0)).union(threshold_crossings)
        )
        repeated = self._write(
            repeated.groupBy("line").agg(F.sum("change").alias("change")),
            part,
            "repeated",
        )

        n_shards = self.manifest.n_shards
        filters = self.filters()
        if (
            required_shards := -(-repeated.count() // self.config.lines_per_shard)
        ) > n_shards:
            n_shards = 2 * required_shards
            filters = filters.limit(0)
        sharded = repeated.select("change", *cuckoo.shard_and_hash("line", n_shards))
        self._write(cuckoo.update_filters(filters, sharded), part, "filters")
        return self._commit([*self.manifest.parts, part], n_shards)

    def _commit(self, parts: list[str], n_shards: int) -> "LineIndex":
        manifest = _Manifest(self.manifest.version + 1, parts, n_shards)
        tmp_path = f"{self.folder}/{parts[-1]}/manifest"
        path = f"{self.folder}/manifests/{manifest.version:010}.json"
        if files.exists(self.spark, path):
            raise FileExistsError(
                f"The index at {self.folder} has a newer version; open it again."
            )
        content = json.dumps(
            {"config": asdict(self.config), "manifest": asdict(manifest)}
        )
        files.write_bytes(self.spark, tmp_path, content.encode())
        files.move(self.spark, tmp_path, path)
        return replace(self, manifest=manifest)

    def _write(self, df: DataFrame, part: str, name: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{part}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{part}/{name}")

    def _ledger(self, name: str) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{self.folder}/{part}/{name}" for part in self.manifest.parts)
        )

    def _latest(self, name: str, schema: str) -> DataFrame:
        if not self.manifest.parts:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{self.manifest.parts[-1]}/{name}"
        )


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _net_changes(changes: DataFrame, *keys: str) -> DataFrame:
    return (
        changes.groupBy(*keys).agg(F.sum("change").alias("change")).where("change != 0")
    )


def _filter_ledger(ledger: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a ledger with distinct ``keys``. The ledger is shuffled only if they are too large to broadcast."""
    lookup = Lookup(keys, keys.columns)
    return ledger.join(
        lookup.table.hint("broadcast" if lookup.is_small else "merge"),
        lookup.key,
        "left_semi",
    )


def drop_repeated_lines(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Index a corpus in the shared work directory and clean it; see ``LineIndex.insert`` and ``LineIndex.clean``."""
    index = LineIndex.open(
        docs.sparkSession, new_work_dir(docs.sparkSession, "line-index"), config
    )
    return index.insert(docs, key, text).clean(docs, key, text)
