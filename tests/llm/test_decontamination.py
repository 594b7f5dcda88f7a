"""Tests that the containment search matches a brute-force comparison of all benchmark items and documents."""

import random

import pytest

from cardworth.llm import jobs
from cardworth.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from cardworth.runtime import create_local_df
from tests.comparing import read_stored_rows
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    collect_by_key,
    brute_force_containments,
    make_corpus,
    run_on_edge_cases,
    get_physical_plan,
    make_text,
    with_conflicting_columns,
)

SMALL_BLOCK_CONFIG = ContainmentConfig(block_bytes=1_000)


def make_benchmark(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id bigint, text string")
    )


@pytest.mark.parametrize(
    "config",
    [ContainmentConfig(), ContainmentConfig(min_containment=0.5, block_bytes=30_000)],
)
def test_finds_full_partial_and_split_matches_across_item_sizes(spark, config):
    rng = random.Random(0)
    items = {
        item_id: make_text(
            1000 + item_id, rng.choice([5, 6, 9, 14, 20, 37, 70, 300, 2_000])
        )
        for item_id in range(40)
    }
    texts = {}
    for key in range(300):
        words = items[key % 40].split()
        words, split_index = words[
            : round(len(words) * rng.uniform(0.45, 1.2))
        ], rng.randrange(len(words))
        fragments = (
            [" ".join(words[split_index:]), " ".join(words[: split_index + 4])]
            if key % 2
            else [", ".join(words).upper()]
        )
        texts[key] = f" {make_text(key, rng.choice([0, 30, 3_000]))} ".join(
            ["", *fragments, ""]
        )
    actual = find_contamination(
        make_corpus(spark, texts.items()), make_benchmark(spark, items.items()), config
    ).collect()
    expected = brute_force_containments(texts, items, config.min_containment)
    assert {
        (key, item_id): containment for key, item_id, containment in actual
    } == expected and len(actual) == len(expected)
    assert (
        100 < len(expected) < 300
        and min(expected.values()) < config.min_containment + 0.02
    )


def test_short_items_require_exact_word_match(spark):
    docs = make_corpus(
        spark,
        [
            (1, "Yes, sir!"),
            (2, "yes sir said the cook to the guest"),
            (3, "yes"),
            (4, "..."),
        ],
    )
    items = make_benchmark(spark, [(1, "yes sir"), (2, "?!"), (3, None), (4, "")])
    assert find_contamination(docs, items).collect() == [(1, 1, 1.0)]


@pytest.mark.parametrize(
    ("config", "either_join"),
    [
        (ContainmentConfig(), "broadcast"),
        (SMALL_BLOCK_CONFIG, "broadcast"),
        (SMALL_BLOCK_CONFIG, "shuffle"),
    ],
    indirect=["either_join"],
)
def test_handles_edge_cases_and_tied_items(spark, config, either_join):
    items = make_benchmark(
        spark,
        [
            (9, make_text(2, 20)),
            (8, make_text(2, 30)),
            (8, make_text(2, 30)),
            (None, make_text(4, 20)),
            (3, None),
        ],
    )
    rows = run_on_edge_cases(
        spark, lambda docs: flag_contaminated(docs, items, config), "contaminated"
    )
    actual = {
        row["text"]: (row["n_items"], row["item_id"])
        for row in rows
        if row["contaminated"]
    }
    assert actual == {make_text(2, 60): (2, 8), make_text(4, 60): (1, None)}
    assert (
        drop_contaminated(make_corpus(spark, EDGE_CASE_ROWS), items, config).count()
        == len(EDGE_CASE_ROWS) - 2
    )


@pytest.mark.parametrize("config", [ContainmentConfig(), SMALL_BLOCK_CONFIG])
def test_counts_every_duplicate_item(spark, config):
    duplicates = [
        (item_id, make_text(1, 20) + "!" * (item_id % 7)) for item_id in range(5, 3_005)
    ]
    items = make_benchmark(
        spark,
        [*duplicates, *((item_id, make_text(item_id, 20)) for item_id in (2, 3, 4))],
    )
    docs = make_corpus(
        spark,
        [
            (1, make_text(1, 50)),
            (2, f"{make_text(1, 20)} {make_text(2, 19)}"),
            (3, make_text(9, 50)),
        ]
        * 2,
    )
    flagged = flag_contaminated(docs.withColumn("matches", docs.doc_id), items, config)
    actual = flagged.select("matches", "n_items", "item_id", "containment")
    assert sorted(actual.collect()) == sorted(
        [(1, 3_000, 5, 1.0), (2, 3_001, 5, 1.0), (3, 0, None, 0.0)] * 2
    )
    assert ("Join" in get_physical_plan(flagged)) == (config == SMALL_BLOCK_CONFIG)


@pytest.mark.parametrize("operator", [flag_contaminated, drop_contaminated])
def test_single_block_scans_once_without_shuffle(spark, small, operator):
    plan = get_physical_plan(
        operator(
            jobs.read(spark, small, "documents"), jobs.read(spark, small, "benchmark")
        )
    )
    assert (
        plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
    )


def test_empty_benchmark_drops_no_rows(spark):
    assert (
        drop_contaminated(
            make_corpus(spark, EDGE_CASE_ROWS[:-1]), make_benchmark(spark, [])
        ).count()
        == len(EDGE_CASE_ROWS) - 1
    )


def test_contamination_job_matches_brute_force(spark, medium, texts):
    expected = brute_force_containments(
        texts,
        {row["item_id"]: row["text"] for row in read_stored_rows(medium, "benchmark")},
    )
    actual = collect_by_key(jobs.check_contamination(spark, medium))
    assert expected and actual.keys() == texts.keys()
    assert {key for key, row in actual.items() if row["contaminated"]} == {
        key for key, _ in expected
    }
