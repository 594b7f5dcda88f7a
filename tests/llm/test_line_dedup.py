"""Tests that the incrementally updated line index matches a full recompute over the remaining documents."""

import numpy as np
import pytest

from cardworth.llm import cuckoo, jobs, jobs_sql
from cardworth.llm.cuckoo import CuckooFilter
from cardworth.llm.line_dedup import LineDedupConfig, LineIndex, drop_repeated_lines
from cardworth.sources import files
from tests.comparing import assert_same_rows
from tests.llm.helpers import (
    make_corpus,
    run_on_edge_cases,
    query_rows,
    brute_force_line_dedup,
)

CONFIG = LineDedupConfig(min_documents=3, lines_per_shard=8)


def test_cuckoo_filter_has_no_false_negatives_and_supports_removal():
    members, non_members = np.random.default_rng(0).integers(
        -(2**63), 2**63 - 1, (2, 15_000)
    )
    cuckoo_filter = CuckooFilter.holding(members[:8_000].tolist())
    assert (
        all(map(cuckoo_filter.add, members[8_000:].tolist()))
        and len(cuckoo_filter.slots) == 16_384
    )
    assert (
        cuckoo_filter.may_hold(members).all()
        and cuckoo_filter.may_hold(non_members).sum() < 10
    )
    assert all(map(cuckoo_filter.remove, members[::2].tolist()))
    assert (
        cuckoo_filter.may_hold(members[1::2]).all()
        and cuckoo_filter.may_hold(members[::2]).sum() < 10
    )
    assert not all(map(cuckoo_filter.add, non_members.tolist()))


def assert_matches_full_recompute(index: LineIndex, texts: dict):
    cleaned = index.clean(make_corpus(index.spark, texts.items()))
    assert dict(cleaned.select("doc_id", "text").collect()) == brute_force_line_dedup(
        texts, CONFIG.min_documents
    )
    occupied_slots = sum(
        np.count_nonzero(CuckooFilter(row.slots).slots)
        for row in index.filters().collect()
    )
    assert occupied_slots == index.repeated().count()


def test_upserts_and_deletes_match_full_recompute(spark, tmp_path, either_join):
    initial_texts = {
        1: "Menu\nown 1\nÉ",
        2: " MENU\t\r\n\nown 2\né\ntwice\ntwice",
        3: "menu\n\né\ntwice",
        4: None,
        5: "\n",
    }
    index = LineIndex.open(spark, str(tmp_path), CONFIG).insert(
        make_corpus(spark, initial_texts.items())
    )
    assert index.repeated().count() == 1

    footer = "\n".join(f"footer {number}" for number in range(300))
    updates = {
        3: "changed\né",
        6: footer,
        7: f"own 7\n{footer}",
        8: f"{footer}\né",
        1: initial_texts[1],
    }
    after_upsert = LineIndex.open(spark, str(tmp_path)).insert(
        make_corpus(spark, [*updates.items()] * 2)
    )
    assert after_upsert.manifest.n_shards > index.manifest.n_shards
    assert_matches_full_recompute(after_upsert, initial_texts | updates)

    after_delete = after_upsert.compact().delete(
        make_corpus(spark, [(8, None), (8, None), (99, footer), (None, None)])
    )
    assert_matches_full_recompute(
        after_delete,
        {key: text for key, text in (initial_texts | updates).items() if key != 8},
    )
    assert after_delete.repeated().count() == 0
    assert_matches_full_recompute(index, initial_texts)


def test_interrupted_update_is_not_committed_and_stale_update_is_rejected(
    spark, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    empty_index = LineIndex.open(spark, str(tmp_path), CONFIG)
    docs = make_corpus(spark, [(key, "menu") for key in range(3)])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "move", raise_interrupt)
        empty_index.insert(docs)
    assert LineIndex.open(spark, str(tmp_path), CONFIG).repeated().count() == 0
    assert empty_index.insert(docs).repeated().count() == 1
    with pytest.raises(FileExistsError, match="newer version"):
        empty_index.insert(docs)
    with pytest.raises(ValueError, match="built with"):
        LineIndex.open(spark, str(tmp_path), LineDedupConfig())


def test_filter_false_positives_do_not_drop_lines(spark, monkeypatch):
    monkeypatch.setattr(cuckoo, "screen", lambda df, *_: df)
    texts = {key: f"menu\nown {key}" for key in range(4)} | {
        9: "menu\n" * 200_000 + "end"
    }
    cleaned = drop_repeated_lines(make_corpus(spark, texts.items()), CONFIG)
    assert dict(cleaned.select("doc_id", "text").collect()) == brute_force_line_dedup(
        texts, 3
    )


def test_handles_edge_cases(spark):
    rows = run_on_edge_cases(
        spark,
        lambda docs: drop_repeated_lines(docs, LineDedupConfig(min_documents=1)),
        "n_lines",
    )
    results = [
        (
            row["doc_id"],
            row["n_lines"],
            row["n_dropped"],
            row["text"] and len(row["text"]) > 0,
        )
        for row in rows
    ]
    unchanged = {
        (1, 1, 0, None),
        (None, 1, 0, None),
        (2, 1, 0, ""),
        (3, 2, 0, True),
        (None, 1, 0, True),
    }
    assert set(results) == unchanged | {(key, 1, 1, "") for key in (4, 5, 6, 7)} | {
        (-(2**63), 4_400, 4_400, "")
    }


def test_line_dedup_job_matches_reference_sql(spark, medium):
    expected = query_rows(medium, "documents", jobs_sql.LINE_DEDUP_SQL)
    assert sum(row["n_dropped"] for row in expected) > 100
    assert_same_rows(jobs.deduplicate_lines(spark, medium), expected)
