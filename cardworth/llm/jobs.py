"""Jobs that apply the text operators to the tables in a data directory. Each job takes (spark, data_dir).

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
)

from cardworth.llm import byte_bpe, url_filters
from cardworth.llm.decontamination import flag_contaminated
from cardworth.llm.language_id import fit_language, identify_language
from cardworth.llm.line_dedup import drop_repeated_lines
from cardworth.llm.quality_classifier import QualityModel, fit_quality, score_quality
from cardworth.llm.quality_rules import (
    BASE_THRESHOLDS,
    COUNT_COLUMNS,
    apply_quality_rules,
)
from cardworth.llm.simhash import find_near_duplicates
from cardworth.llm.toxicity import fit_toxicity, score_toxicity
from cardworth.llm.vocabulary import load_ranks
from cardworth.runtime import repartition_small_scan

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7

# URL filter rules for the crawl, as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read each document's key and text, repartitioning across all cores if the table has only a few files."""
    return repartition_small_scan(
        read(spark, data_dir, "documents").select("doc_id", "text", *extra_columns),
        "doc_id",
    )


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the holdout fold, based on the CRC-32 of its key cast to a string."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def _select_predictions(
    scored: DataFrame, is_held_out: Column, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, *extra_columns
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and toxic passages, using a 20% holdout."""
    docs = read_documents(spark, data_dir)
    is_held_out = held_out(5, 0)
    model = fit_toxicity(docs, read(spark, data_dir, "labels").where(~is_held_out))
    return _select_predictions(
        score_toxicity(docs, model), is_held_out, TOXICITY_THRESHOLD, "passages"
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on 75% of the labels in the data directory."""
    return fit_quality(
        read_documents(spark, data_dir),
        read(spark, data_dir, "labels").where(~held_out(4, 2)),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label, using a 25% holdout."""
    scored = score_quality(
        read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return _select_predictions(scored, held_out(4, 2), QUALITY_THRESHOLD)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability, using a 25% holdout."""
    is_held_out = held_out(4, 2)
    model = fit_language(read_documents(spark, data_dir, "lang").where(~is_held_out))
    predictions = identify_language(read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def encode_and_verify(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return each document's packed token ids, digests of the ids and decoded bytes, and a round-trip check."""
    ranks = load_ranks(docs.sparkSession, vocabulary)
    return byte_bpe.encode(
        docs.select("doc_id", "text"), ranks, packed=True, decode_again=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        (col("decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "round_trip"
        ),
        "token_ids",
    )


def compute_token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded bytes."""
    return encode_and_verify(read_documents(spark, data_dir), vocabulary).drop(
        "token_ids"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest key in its near-duplicate group."""
    groups = find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def check_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and best match."""
    return flag_contaminated(
        read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    ).drop("text")


def evaluate_url_rules(
    spark: SparkSession, data_dir: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``. Aliases come from the pages and the crawl's ``redirects``."""
    pages = read(spark, data_dir, "pages")
    aliases = url_filters.extract_page_aliases(pages)
    if redirects is not None:
        aliases = aliases.union(redirects.select("source", "target"))
    return url_filters.apply_url_rules(
        pages, url_filters.create_rules_df(spark, URL_RULES), aliases
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents. Return total and dropped line counts and a digest of the rest."""
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return drop_repeated_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", digest
    )


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it is too short or repetitive, and its result under all quality rules."""
    base_failed = arrays_overlap(
        "failed", lit([rule.measure for rule in BASE_THRESHOLDS])
    ).alias("base_failed")
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id", *COUNT_COLUMNS, base_failed, "kept", "failed"
    )
