"""Convert raw documents to token ids: filter by quality, remove boilerplate, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory with the labels and the benchmark. All
stages except the last preserve their input columns, regardless of name. Empty input produces empty output.

    python corpus_pipeline.py DATA_FOLDER OUTPUT [--work FOLDER]
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, length, lit, struct, when, xxhash64

from cardworth.llm import jobs
from cardworth.llm.decontamination import drop_contaminated
from cardworth.llm.line_dedup import drop_repeated_lines
from cardworth.llm.quality_classifier import score_quality
from cardworth.llm.simhash import drop_near_duplicates
from cardworth.runtime import repartition_small_scan, new_work_dir
from cardworth.sources.model_tables import get_current_version, new_version
from cardworth.sources.tables import table_path

INPUT_TABLES = ("documents", "labels", "benchmark")


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Select the key and text, and pack the rest into a ``row`` struct to avoid collisions with result columns."""
    return repartition_small_scan(docs, "doc_id").select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_row_struct(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality classifier rejects, including null and empty texts. Duplicates get the same result."""
    scored_df = score_quality(
        _pack_row_struct(docs), jobs.train_quality_model(spark, sf_dir)
    )
    return _unpack_row_struct(scored_df.where(col("score") >= jobs.QUALITY_THRESHOLD))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and update ``n_chars``. No rows are dropped."""
    cleaned_df = drop_repeated_lines(_pack_row_struct(docs))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_dropped") > 0, text_length).otherwise(col("row.n_chars"))
        cleaned_df = cleaned_df.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return _unpack_row_struct(cleaned_df)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the smallest key in each SimHash group. Null and empty texts form a single group."""
    return drop_near_duplicates(repartition_small_scan(docs, "doc_id"))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item, including duplicates. Null and empty texts never match."""
    return drop_contaminated(
        repartition_small_scan(docs, "doc_id"), jobs.read(spark, sf_dir, "benchmark")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as packed token ids and verify that the round trip is lossless. A null text has no tokens."""
    return jobs.encode_and_verify(repartition_small_scan(docs, "doc_id"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, persisting each stage's output under ``work`` (a new directory by default).

    Given the same ``work``, an interrupted run resumes after its last completed stage. If an input
    file has changed, all stages are rerun. Code changes are not detected and require a new directory.
    """
    docs = jobs.read(spark, sf_dir, "documents")
    work = work or new_work_dir(spark, "corpus")
    fingerprint = _fingerprint_inputs(spark, sf_dir)
    for name, stage in STAGES:
        if get_current_version(spark, f"{work}/{name}").kind != fingerprint:
            with new_version(spark, f"{work}/{name}", fingerprint) as path:
                stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(get_current_version(spark, f"{work}/{name}").folder)
    return docs


def _fingerprint_inputs(spark: SparkSession, sf_dir: str) -> str:
    """Hash the paths, sizes and modification times of all input files without reading their contents."""
    paths = [table_path(sf_dir, name) for name in INPUT_TABLES]
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files_df.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="path of the new table of token ids")
    parser.add_argument(
        "--work",
        help="shared folder for the stages' tables; name it again to resume a stopped run",
    )
    arguments = parser.parse_args()
    session = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    run(session, arguments.data, arguments.work).write.parquet(arguments.output)
