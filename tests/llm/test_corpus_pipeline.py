"""End-to-end tests that each pipeline stage correctly processes the output of the previous stage."""

import shutil
import struct

import pytest
from pyspark.sql.functions import col, lit, raise_error

import corpus_pipeline
from cardworth.sources.model_tables import get_current_version
from tests.comparing import collect_rows, read_stored_rows
from tests.llm import helpers
from tests.llm.helpers import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    collect_by_key,
    make_corpus,
    with_conflicting_columns,
)


def test_stages_match_reference_implementations(
    spark, medium, texts, encoding, tmp_path
):
    encoded = collect_by_key(corpus_pipeline.run(spark, medium, str(tmp_path)))
    versions = [
        get_current_version(spark, str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    stage_outputs = [
        collect_by_key(spark.read.parquet(version.folder)) for version in versions
    ]
    originals = {row["doc_id"]: row for row in read_stored_rows(medium, "documents")}
    for key, row in (item for rows in stage_outputs for item in rows.items()):
        assert row == originals[key] | {
            "text": row["text"],
            "n_chars": len(row["text"]),
        }
    filtered, cleaned, deduplicated, decontaminated = (
        {key: row["text"] for key, row in rows.items()} for rows in stage_outputs
    )

    labels = read_stored_rows(medium, "labels")
    assert filtered.items() < texts.items()
    assert sum(
        (row["doc_id"] in filtered) == row["quality"] for row in labels
    ) > 0.98 * len(labels)
    assert cleaned == helpers.brute_force_line_dedup(filtered, 10) != filtered
    assert (
        deduplicated
        == {
            key: cleaned[key]
            for key in helpers.brute_force_simhash_clusters(cleaned).values()
        }
        != cleaned
    )
    leaks = helpers.brute_force_containments(
        deduplicated,
        {row["item_id"]: row["text"] for row in read_stored_rows(medium, "benchmark")},
    )
    assert leaks and decontaminated == {
        key: deduplicated[key]
        for key in deduplicated.keys() - {key for key, _ in leaks}
    }
    token_ids = {
        key: list(struct.unpack(f"<{row['n_tokens']}I", row["token_ids"]))
        for key, row in encoded.items()
    }
    assert token_ids == {
        key: encoding.encode_ordinary(text) for key, text in decontaminated.items()
    }
    assert all(row["round_trip"] for row in encoded.values())


def test_stages_handle_edge_cases_and_empty_input(spark, small):
    docs = with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS)).withColumn(
        "n_chars", lit(None).cast("bigint")
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, small)
        outputs[name] = collect_rows(result)
        assert stage(spark, docs.limit(0), small).count() == 0
        if name != "byte_bpe":
            assert result.dtypes == docs.dtypes and all(
                row[column] == column
                for row in outputs[name]
                for column in CONFLICTING_COLUMN_NAMES
            )
    assert all(row["text"] for row in outputs.pop("quality_classifier"))
    assert [len(rows) for rows in outputs.values()] == [12, 8, 12, 12]


def test_failed_run_resumes_unless_input_changed(spark, small, tmp_path, monkeypatch):
    for name in corpus_pipeline.INPUT_TABLES:
        shutil.copyfile(f"{small}/{name}.parquet", tmp_path / f"{name}.parquet")
    calls = []

    def increment_doc_id(spark, docs, sf_dir):
        calls.append(docs)
        # Inject a failure while the output of the second call is being written.
        return docs.withColumn(
            "doc_id", col("doc_id") + (raise_error("stopped") if len(calls) == 2 else 1)
        )

    def run_and_collect_ids() -> set[int]:
        return set(
            collect_by_key(
                corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))
            )
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", increment_doc_id), ("second", increment_doc_id)],
    )
    with pytest.raises(Exception, match="stopped"):
        run_and_collect_ids()
    assert (
        run_and_collect_ids()
        == run_and_collect_ids()
        == {row["doc_id"] + 2 for row in read_stored_rows(small, "documents")}
        and len(calls) == 3
    )
    make_corpus(spark, [(7, "new")]).toPandas().to_parquet(
        tmp_path / "documents.parquet"
    )
    assert run_and_collect_ids() == {9} and len(calls) == 5
