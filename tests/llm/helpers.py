"""Small test corpora, shared assertions and reference implementations of the operators."""

import random
import re
import string
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import combinations
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardworth.llm.model_files import Classifier, load_classifier, save_classifier
from cardworth.runtime import create_local_df

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "key text_hash record result identity row label draw salt line number shard hash slots words more edits "
    "fingerprint score n_tokens n_lines kept contaminated a.b"
).split()


def make_text(seed: int, n_words: int, letters: str = "abcdefghilmnorstu") -> str:
    """Generate random words. Every fourth word is "the"; texts from different seeds are otherwise unrelated."""
    rng = random.Random(seed)
    words = (
        "the" if i % 4 == 3 else "".join(rng.choices(letters, k=rng.randint(3, 8)))
        for i in range(n_words)
    )
    return " ".join(words)


# Covers null keys and texts, blank and very long texts, duplicate rows, and one key with two different texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "One"),
    (5, "ÄÖ İI ß\u00a0Σ 漢字、かな。 👍🏽 e\u0301 \x00\x1c 12 345's"),
    (6, make_text(1, 60)),
    (6, make_text(1, 60)),
    (7, make_text(2, 60)),
    (7, make_text(3, 60)),
    (None, make_text(4, 60)),
    (None, None),
    (-(2**63), "\n".join(make_text(seed, 50) for seed in range(100, 4_500))),
]


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CONFLICTING_COLUMN_NAMES``, with its own name as the value."""
    return docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def run_on_edge_cases(
    spark: SparkSession,
    operator: Callable[[DataFrame], DataFrame],
    *output_columns: str,
) -> list[dict]:
    """Return an operator's output for ``EDGE_CASE_ROWS``, asserting that it preserves all rows and passthrough columns."""
    docs = with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS))
    result = operator(docs)
    empty_result = operator(docs.limit(0))
    assert empty_result.dtypes == result.dtypes and empty_result.count() == 0
    assert len(set(result.columns)) == len(result.columns)
    rows = result.toArrow().to_pylist()
    assert Counter(row["doc_id"] for row in rows) == Counter(
        key for key, _ in EDGE_CASE_ROWS
    )
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name not in output_columns
    )
    return rows


def assert_save_load_round_trip(
    spark: SparkSession, model: Classifier, operator: Callable, model_dir: Path
) -> None:
    """Assert that a model gives the same results after being saved and reloaded."""
    save_classifier(spark, model, str(model_dir))
    docs = make_corpus(spark, [*EDGE_CASE_ROWS[:-1], (8, "zorkface zorkish BUY!!!")])
    assert (
        operator(docs, load_classifier(spark, str(model_dir))).collect()
        == operator(docs, model).collect()
    )


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def query_rows(data_dir: str, table: str, sql: str) -> list[dict]:
    """Run a DuckDB query against one Parquet table in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
        return pa.table(connection.sql(sql)).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_gradients_match(
    loss_fn: Callable[[], float], weights: dict, gradients: dict
) -> None:
    """Assert that the largest-magnitude entries of each gradient match central finite differences of the loss."""
    assert gradients.keys() == weights.keys()
    for name, gradient in gradients.items():
        for index in zip(
            *np.unravel_index(
                np.argsort(-abs(gradient), axis=None)[:12], gradient.shape
            )
        ):
            weights[name][index] += 1e-6
            loss_plus = loss_fn()
            weights[name][index] -= 2e-6
            loss_minus = loss_fn()
            weights[name][index] += 1e-6
            assert gradient[index] == pytest.approx(
                (loss_plus - loss_minus) / 2e-6, abs=1e-6
            ), name


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}


def word_ngrams(words: list[str], n: int) -> list[str]:
    """Return all word n-grams. Input shorter than ``n`` yields a single n-gram; empty input yields none."""
    return [
        " ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    ]


def simhash(text: str | None) -> int:
    """Compute the unsigned 64-bit SimHash fingerprint of a text, one bit at a time."""
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(ngram.encode(), 42) for ngram in word_ngrams(words, 3)],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def brute_force_simhash_clusters(texts: dict) -> dict:
    """Map each key to the smallest key in its near-duplicate cluster by comparing all pairs."""
    fingerprints = {key: simhash(text) for key, text in texts.items()}
    similar_pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return find_connected_components(fingerprints, similar_pairs)


def brute_force_containments(
    texts: dict, items: dict, threshold: float = 0.8
) -> dict[tuple, float]:
    """Compute n-gram containment for all (document, item) pairs and return those at or above the threshold."""
    doc_ngrams, item_ngrams = (
        {
            key: set(
                word_ngrams(regex.findall(r"[\pL\pN\pM]+", (text or "").lower()), 5)
            )
            for key, text in corpus.items()
        }
        for corpus in (texts, items)
    )
    scores = {
        (key, item): len(doc_ngrams[key] & ngrams) / len(ngrams)
        for key in doc_ngrams
        for item, ngrams in item_ngrams.items()
        if ngrams
    }
    return {pair: score for pair, score in scores.items() if score >= threshold}


def brute_force_line_dedup(texts: dict, min_documents: int) -> dict:
    """Remove from each text the non-blank lines that appear in at least ``min_documents`` documents."""

    def normalize(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(_ASCII_LOWERCASE_TABLE)

    doc_counts = Counter(
        line
        for text in texts.values()
        for line in set(map(normalize, (text or "").split("\n")))
        if line
    )
    return {
        doc_id: text
        and "\n".join(
            line
            for line in text.split("\n")
            if doc_counts[normalize(line)] < min_documents
        )
        for doc_id, text in texts.items()
    }
