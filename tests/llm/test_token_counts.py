"""Tests that incrementally maintained token counts match re-encoding the full text after any edits."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from cardworth.llm import token_counts
from cardworth.llm.token_counts import (
    EDITS,
    LeafCounter,
    TokenTree,
    apply_edits,
    count_tokens,
    replay_edit_log,
)
from cardworth.runtime import create_local_df
from tests.llm.helpers import (
    collect_by_key,
    make_corpus,
    run_on_edge_cases,
    get_physical_plan,
    make_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\x1c\xa0\u3000'sdlté漢7_.、…",
    "  ",
    "'re",
    "the",
    " and",
    "ing",
    "e\u0301",
    "👍",
    "...",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def counter(ranks):
    return LeafCounter(ranks)


@settings(max_examples=400, deadline=None)
@given(
    TEXTS,
    st.lists(st.tuples(st.floats(0, 1), st.integers(0, 30), TEXTS), max_size=8),
    st.sampled_from([1, 3, 16]),
)
def test_edits_preserve_tree_sum_invariants(counter, encoding, text, edits, leaf_chars):
    counter.leaf_chars = leaf_chars
    tree = TokenTree.over(counter.leaves(text))
    for relative_start, length, replacement in [(0.0, 0, ""), *edits]:
        start = round(relative_start * len(text))
        end = min(start + length, len(text))
        tree.edit(text, start, end, replacement, counter)
        text = text[:start] + replacement + text[end:]
        tree = TokenTree.from_bytes(tree.to_bytes())
        assert (tree.chars[1], tree.tokens[1]) == (
            len(text),
            len(encoding.encode_ordinary(text)),
        )
        for sums in (tree.chars, tree.tokens):
            assert all(
                sums[node] == sums[2 * node] + sums[2 * node + 1]
                for node in range(1, len(sums) // 2)
            )


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_splitting_long_leaf_preserves_token_count(counter, encoding, text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "_LONG_LEAF_CHARS", 0)
        assert counter._count(text) == len(encoding.encode_ordinary(text))


@pytest.mark.parametrize("before, after", [("", ""), ("one", "two"), ("one", "")])
def test_handles_over_a_million_consecutive_spaces(counter, encoding, before, after):
    # No token in this vocabulary contains two spaces, so each extra space adds exactly one token.
    expected = len(encoding.encode_ordinary(f"{before}  {after}")) + 1_200_000
    assert (
        TokenTree.over(counter.leaves(before + " " * 1_200_002 + after)).tokens[1]
        == expected
    )


def test_edits_to_persisted_long_text_are_encoded_incrementally(
    spark, ranks, encoding, tmp_path
):
    text = make_text(1, 100_000)
    count_tokens(make_corpus(spark, [(1, text)]), ranks).write.parquet(
        str(tmp_path / "counted")
    )
    edits = expr("array(struct(300000, 200000, ''), struct(7, 2, 'new words'))")
    edited = apply_edits(
        spark.read.parquet(str(tmp_path / "counted")).withColumn("edits", edits), ranks
    )
    row = edited.first()
    assert row.text == f"{text[:7]}new words{text[9:300_000]}{text[500_000:]}"
    assert (
        row.n_tokens == len(encoding.encode_ordinary(row.text))
        and row.chars_encoded < 600
    )
    assert "Exchange" not in get_physical_plan(edited)


def test_handles_null_and_out_of_range_edits(spark, ranks, encoding):
    cases = [
        ("one two", None, "one two"),
        ("one two", [None, (None, 3, "x"), (3, None, None), (3, -5, "")], "one two"),
        ("one two", [(-9, 3, "👍"), (10**12, 10**12, "!")], "👍 two!"),
        ("one two", [(0, 99, None), (0, 0, "again")], "again"),
        (None, [], None),
        (None, [(5, 5, "new")], "new"),
    ]
    docs = create_local_df(spark, cases, f"text string, edits {EDITS}, expected string")
    counted = count_tokens(docs, ranks)
    with_null_trees = counted.withColumn("token_tree", lit(None).cast("binary"))
    for row in apply_edits(counted.union(with_null_trees), ranks).collect():
        assert (row.text, row.n_tokens) == (
            row.expected,
            len(encoding.encode_ordinary(row.expected or "")),
        )


def test_handles_edge_cases(spark, ranks, encoding):
    def count_and_edit(docs):
        counted = count_tokens(docs, ranks).withColumn(
            "changes", expr("array(struct(2, 1, ' x'))")
        )
        return apply_edits(counted, ranks, "changes")

    for row in run_on_edge_cases(spark, count_and_edit, "n_tokens"):
        assert " x" in row["text"][:4] and row["n_tokens"] == len(
            encoding.encode_ordinary(row["text"])
        )


def test_replays_edit_log_in_order_across_passes(spark, ranks, encoding):
    counted = count_tokens(
        with_conflicting_columns(
            make_corpus(spark, [(1, "hot"), (2, "cold"), (3, "untouched")])
        ),
        ranks,
    )
    entries = [(1, edit_no, 0, 0, f"{edit_no} ") for edit_no in reversed(range(25))]
    entries += [(2, 0, 0, 1, "b")] * 2 + [
        (2, None, 0, 9, ""),
        (None, 0, 0, 9, ""),
        (9, 0, 0, 0, "unknown"),
    ]
    edit_log = create_local_df(
        spark,
        entries,
        "doc_id bigint, edit_no int, start int, length int, replacement string",
    )
    replayed = replay_edit_log(counted, edit_log, ranks, edits_per_pass=10)
    expected = {
        1: " ".join([*map(str, reversed(range(25))), "hot"]),
        2: "bold",
        3: "untouched",
    }
    actual = {
        key: (row["text"], row["n_tokens"])
        for key, row in collect_by_key(replayed).items()
    }
    assert actual == {
        key: (text, len(encoding.encode_ordinary(text)))
        for key, text in expected.items()
    }
    assert (
        replayed.columns == counted.columns
        and replay_edit_log(counted, edit_log.limit(0), ranks).count() == 3
    )
