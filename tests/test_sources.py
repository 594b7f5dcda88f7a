"""Tests for job I/O: file formats, data cards, quarantine tables, reruns and failure recovery."""

import json
import math
import os
import random
from collections import Counter
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dayofmonth,
    lit,
    raise_error,
    when,
)

from cardworth.models.linear import LinearModel
from cardworth.models.spec import FeatureSpec
from cardworth.models.store import load_model
from cardworth.models.trees import TreeEnsemble
from cardworth.operators.download_checks import audit_downloads, profile_json_fields
from cardworth.operators.features import select_features
from cardworth.operators.gold import filter_priced
from cardworth.plans import etl, etl_sql, exploration, preparation
from cardworth.plans.inputs import load_gold_rows
from cardworth.runtime import create_local_df
from cardworth.schema import FEATURES, TABLE_SCHEMAS, VALUATION_DATE
from cardworth.sources import downloads, files, model_tables, tables
from cardworth.sources.batch_tables import UpsertTable
from cardworth.sources.json_files import JsonFiles, Layout
from cardworth.sources.tables import (
    load_gold,
    read_table,
    write_json_table,
    write_table,
)
from tests import brute_force
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    read_stored_rows,
)
from tests.odd_tables import START_TIME, make_card

FIREBALL = make_card(
    1,
    "1.50",
    name="Fireball",
    mana_cost="{R}{X}",
    type_line="Sorcery",
    power=None,
    released_at="2024-12-22",
)
WALL = make_card(
    2,
    "0.05",
    name="Wall",
    mana_cost="{U}",
    type_line="Creature — Wall",
    power="0",
    toughness="4",
)


def serialize_records(records: list[dict], layout: Layout) -> str:
    lines = list(map(json.dumps, records))
    return {
        Layout.LINES: "\n".join(lines),
        Layout.ARRAY_OF_LINES: "[\n" + ",\r\n  ".join(lines) + "\n]\n",
        Layout.FREE_ARRAY: json.dumps(records, indent=2),
    }[layout]


@pytest.mark.parametrize("layout", Layout)
def test_gold_table_and_data_card_from_json(spark, tmp_path, layout):
    (tmp_path / "cards.json").write_text(
        "\n" + serialize_records([FIREBALL, WALL, make_card(3, None)], layout)
    )
    assert JsonFiles.at(spark, str(tmp_path / "cards.json")).layout is layout
    gold_df = etl.publish_gold(
        spark,
        str(tmp_path / "cards.json"),
        str(tmp_path / "out/gold.parquet"),
        date(2025, 1, 1),
    )
    columns = (
        "name",
        "price_usd",
        "power_num",
        "toughness_num",
        "devotion_R",
        "devotion_U",
        "is_creature",
    )
    assert sorted(gold_df.select(*columns).collect()) == [
        ("Fireball", 1.5, 0, 2, 1, 0, 0),
        ("Wall", 0.05, 0, 4, 0, 1, 1),
    ]
    assert gold_df.agg(F.min("days_since_release")).first()[0] == 10
    data_card = (tmp_path / "out/dataset_schema.md").read_text()
    assert (
        "2 records" in data_card
        and "| 2 | $0.78 | $1.03 | $0.05 | $1.50 |" in data_card
    )
    assert "| 11 | price_usd | double | Target Variable |" in data_card


def test_large_json_array_is_read_in_parallel_and_rejected_if_truncated(
    spark, tmp_path
):
    content = serialize_records(
        [make_card(card_id) for card_id in range(40_000)], Layout.ARRAY_OF_LINES
    )
    (tmp_path / "whole.json").write_text(content)
    records_df = tables.read_catalogue(spark, str(tmp_path / "whole.json"))
    assert records_df.rdd.getNumPartitions() > 1
    assert tuple(records_df.agg(count("*"), count_distinct("card_id")).first()) == (
        40_000,
        40_000,
    )
    # Drop the closing bracket to simulate a truncated file.
    (tmp_path / "cut.json").write_text(content.removesuffix("]\n"))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        tables.read_catalogue(spark, str(tmp_path / "cut.json")).collect()


def test_records_without_numeric_key_get_surrogate_key(spark, tmp_path):
    records = [
        make_card(None, id="a-1"),
        make_card(None, id="a-2"),
        make_card(None, name="No id"),
        make_card(7),
    ]
    (tmp_path / "cards.json").write_text(json.dumps(records))
    keys = {
        row.card_id
        for row in tables.read_catalogue(spark, str(tmp_path / "cards.json")).collect()
    }
    assert len(keys - {None}) == 4 and 7 in keys
    published_df = etl.publish_downloads(
        spark, str(tmp_path / "cards.json"), str(tmp_path / "out"), VALUATION_DATE, "id"
    )
    assert len({row.card_id for row in published_df.collect()} & keys) == 2


def test_missing_input_raises_and_writes_nothing(spark, tmp_path):
    for publish in (etl.publish_gold, etl.publish_downloads):
        with pytest.raises(FileNotFoundError, match="absent"):
            publish(
                spark, str(tmp_path / "absent"), str(tmp_path / "out"), VALUATION_DATE
            )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("job", "sql"),
    [(etl.gold_table, etl_sql.GOLD_TABLE), (etl.gold_etl, etl_sql.GOLD_ETL)],
    ids=["catalogue", "downloads"],
)
def test_rerun_leaves_no_stale_rows(spark, small, odd, tmp_path, job, sql):
    job(spark, small, str(tmp_path))
    assert_matches_sql(job(spark, odd, str(tmp_path)), odd, sql)


def test_write_table_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(spark.range(3), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_failed_or_self_referencing_overwrite_loses_no_data(spark, tmp_path):
    path = str(tmp_path / "a table")
    stored_df = write_table(spark.range(3), path)
    with pytest.raises(PySparkException):
        write_table(stored_df.select((1 / col("id")).alias("id")), path)
    assert sorted(write_table(stored_df.where("id > 0"), path).collect()) == [
        (1,),
        (2,),
    ]
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert len(pq.read_table(backup_dir)) == 3


def test_download_files_are_deduplicated_by_modification_time(spark, tmp_path, caplog):
    bodies = {
        "oracle_cards-monday.json": json.dumps(
            [make_card(1, "1.00"), make_card(2, "2.00"), make_card(3, "3.00")], indent=1
        ),
        "oracle_cards-friday.json": json.dumps(
            [make_card(1, "5.00"), make_card(1, "6.00"), make_card(2, None)]
        ),
        # Intentionally truncated.
        "oracle_cards.json": json.dumps([make_card(3, "9.00"), make_card(4)])[:-30],
        "all_cards.json": json.dumps([make_card(1, "7.00")]),
    }
    (tmp_path / "landed").mkdir()
    for day, (name, body) in enumerate(bodies.items()):
        (tmp_path / "landed" / name).write_text(body)
        os.utime(tmp_path / "landed" / name, (day * 86_400, day * 86_400))
    gold_df = etl.publish_downloads(
        spark, str(tmp_path / "landed"), str(tmp_path / "out"), VALUATION_DATE
    )
    expected = [
        ("all_cards", 1, 7.0),
        ("oracle_cards", 1, 6.0),
        ("oracle_cards", 3, 3.0),
    ]
    assert (
        sorted(gold_df.select("bulk_type", "card_id", "price_usd").collect())
        == expected
    )
    assert (
        "2 records"
        in (
            tmp_path / "out/data_cards/bulk_type=oracle_cards/dataset_schema.md"
        ).read_text()
    )
    assert "Skipped 1 unusable" in caplog.text


def test_non_standard_json_is_flagged_as_malformed(spark):
    # Each body intentionally violates one rule of the JSON spec that lenient parsers may not enforce.
    bodies = [
        '[{"a": NaN}]',
        '[{"a": 1},]',
        '[{"a": 01}]',
        '[{"a": "\t"}]',
        '[{"a": "\\q"}]',
        "[{a: 1}]",
        "[] // note",
    ]
    downloads_df = create_local_df(
        spark,
        [(n, "all_cards", START_TIME, body) for n, body in enumerate(bodies)],
        TABLE_SCHEMAS["bulk_files"],
    )
    assert {
        row["status"] for row in collect_rows(audit_downloads(downloads_df)[0])
    } == {"malformed"}
    assert profile_json_fields(downloads_df).count() == 0


def test_invalid_files_are_quarantined_in_full(spark, odd, tmp_path):
    status_by_file = {
        row["file_id"]: row["status"]
        for row in collect_rows(etl.bulk_file_audit(spark, odd, str(tmp_path)))
    }
    expected = [
        row | {"status": status_by_file[row["file_id"]]}
        for row in read_stored_rows(odd, "bulk_files")
    ]
    assert_same_rows(
        read_stored_rows(str(tmp_path), "quarantined_files"),
        [row for row in expected if row["status"] != "ok"],
    )


def test_side_outputs_reconcile_with_job_results(spark, odd, tmp_path):
    def sorted_ids(rows: list[dict]) -> list[int]:
        return sorted(row["card_id"] for row in rows)

    output_dir = str(tmp_path)
    all_ids = sorted(brute_force.cards(odd))
    etl.cleaning_audit(spark, odd, output_dir)
    quarantined = read_stored_rows(output_dir, "quarantined_cards")
    assert sorted_ids(quarantined + collect_rows(load_gold_rows(spark, odd))) == all_ids
    assert list(quarantined[0]) == [
        *pq.read_schema(f"{odd}/cards.parquet").names,
        "reason",
    ]

    scorable = collect_rows(preparation.scoring_inputs(spark, odd, output_dir))
    unscorable = read_stored_rows(output_dir, "unscorable_cards")
    assert sorted_ids(scorable + unscorable) == all_ids
    assert {("Rare", "unknown_rarity"), ("common", "incomplete")} <= {
        (row["rarity"], row["reason"]) for row in unscorable
    }

    flagged = collect_rows(exploration.outlier_removal(spark, odd, output_dir))
    assert sorted_ids(read_stored_rows(output_dir, "cleaned_gold")) == sorted_ids(
        [row for row in flagged if not row["is_outlier"]]
    )


def test_json_gold_table_round_trip_preserves_types_and_all_null_columns(
    spark, folder_of, tmp_path
):
    cards = [
        make_card(1, rarity="", cmc=math.nan, released_at=None),
        make_card(2, "3", rarity=None, cmc=None, released_at=None),
    ]
    gold_df = load_gold_rows(spark, folder_of(cards=cards))
    write_json_table(gold_df, str(tmp_path / "gold"))
    loaded_df = load_gold(spark, str(tmp_path / "gold"))
    assert loaded_df.dtypes == gold_df.dtypes
    assert_same_rows(loaded_df, collect_rows(gold_df))


@pytest.mark.parametrize("layout", Layout)
def test_json_gold_table_allows_extra_columns(spark, tmp_path, layout):
    records = [
        {"card_id": 1, "cmc": 2, "file_id": 7, "tags": None},
        {"card_id": 2, "cmc": "x", "tags": ["a", "b"]},
    ]
    (tmp_path / "gold.json").write_text(serialize_records(records, layout))
    loaded_df = load_gold(spark, str(tmp_path / "gold.json"))
    assert loaded_df.columns == list(records[0])
    assert sorted(loaded_df.collect()) == [
        (1, 2.0, 7, None),
        (2, None, None, ["a", "b"]),
    ]


def test_strict_and_lenient_feature_selection(spark, small, tmp_path):
    write_json_table(
        load_gold_rows(spark, small).drop("power_num"), str(tmp_path / "gold")
    )
    gold_df = load_gold(spark, str(tmp_path / "gold"))
    with pytest.raises(ValueError, match="power_num"):
        select_features(gold_df)
    assert select_features(gold_df, lenient=True).columns[1:-1] == [
        name for name in FEATURES if name != "power_num"
    ]
    for required_column in ("rarity", "price_usd"):
        with pytest.raises(ValueError, match=required_column):
            select_features(gold_df.drop(required_column), lenient=True)


@pytest.mark.parametrize("limit", ["MAX_MODEL_BYTES", "MAX_MODEL_ROWS"])
def test_oversized_model_is_rejected(spark, small, monkeypatch, limit):
    monkeypatch.setattr(model_tables, limit, 100)
    with pytest.raises(ValueError, match="tree_nodes"):
        model_tables.load_model_table(spark, small, "tree_nodes")


def test_upsert_table_ignores_failed_write_and_compacts(spark, tmp_path):
    schema = "k int, version int, v string"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["k"], ["version"], compact_after=2
    )
    table.initialize(
        create_local_df(spark, [(1, None, "listed"), (2, None, "listed")], schema)
    )
    table.merge("first", create_local_df(spark, [(1, 5, "new"), (3, 1, "new")], schema))
    with pytest.raises(PySparkException):
        table.merge(
            "second",
            spark.range(4).select(
                when(col("id") == 3, raise_error(lit("stop"))).cast("int").alias("k")
            ),
        )
    expected = [(1, 5, "new"), (2, None, "listed"), (3, 1, "new")]
    assert sorted(table.read().collect()) == expected and not table.has_batch("second")

    for batch_id in ("second", "third", "first"):
        table.merge(
            batch_id,
            create_local_df(
                spark,
                [(1, 9 if batch_id == "first" else 4, "stale or repeated")],
                schema,
            ),
        )
        assert sorted(table.read().collect()) == expected
    assert not any(
        "/first." in path or "/second." in path for path in table.read().inputFiles()
    )


def test_merge_refreshes_is_order_independent_and_idempotent(spark, odd, tmp_path):
    table = etl.open_gold_upsert_table(spark, str(tmp_path))
    refreshes_df = read_table(spark, odd, "card_refreshes")
    table.initialize(load_gold_rows(spark, odd))
    etl.merge_refreshes(
        table,
        refreshes_df.where(dayofmonth("received_at") > 2),
        VALUATION_DATE,
        batches=3,
    )
    table.compact()
    etl.merge_refreshes(table, refreshes_df, VALUATION_DATE, batches=4)
    assert_matches_sql(
        filter_priced(table.read()).drop("fetched_at"), odd, etl_sql.GOLD_UPSERT
    )


def test_interrupted_merge_resumes_on_restart(spark, odd, tmp_path, monkeypatch):
    original_move = files.move

    def interrupt_before_second_commit(session, source, target):
        if list(tmp_path.glob("changes/1_*")):
            raise KeyboardInterrupt
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "move", interrupt_before_second_commit)
        etl.gold_upsert(spark, odd, str(tmp_path))
    (first_batch,) = tmp_path.glob("changes/0_*")
    partial_df = etl.open_gold_upsert_table(spark, str(tmp_path)).read()
    assert partial_df.count() >= load_gold_rows(
        spark, odd
    ).count() and "/changes/1_" not in str(partial_df.inputFiles())

    assert_matches_sql(
        etl.gold_upsert(spark, odd, str(tmp_path)), odd, etl_sql.GOLD_UPSERT
    )
    assert list(tmp_path.glob("changes/0_*")) == [first_batch]


def test_small_batches_rewrite_only_the_hot_bucket(spark, tmp_path):
    schema = "k bigint, version int"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["k"], ["version"], compact_after=8
    )
    table.initialize(spark.range(32_000).selectExpr("id as k", "5 as version"))
    initial_files = set(table.read().inputFiles())
    expected = dict.fromkeys(range(32_000), 5)
    hot_bucket_keys = [
        row.id
        for row in spark.range(32_000).where("pmod(xxhash64(id), 32) = 0").collect()
    ]
    rng = random.Random(0)
    for batch_id in range(40):
        batch = [
            (key, rng.randrange(50))
            for key in [
                *rng.sample(hot_bucket_keys, 15),
                *rng.sample(range(100), 3),
                -batch_id,
            ]
        ]
        table.merge(str(batch_id), create_local_df(spark, batch, schema))
        for key, version in batch:
            expected[key] = max(expected.get(key, 0), version)
    result_df = table.read()
    assert sorted(result_df.collect()) == sorted(expected.items())
    assert [
        path.split("/")[-2] for path in initial_files - set(result_df.inputFiles())
    ] == ["key_bucket=0"]
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.glob("**/*.parquet"))
        < 32_000 + 5_000
    )
    leaves = result_df._jdf.queryExecution().optimizedPlan().collectLeaves()
    scanned_paths = [
        leaves.apply(i).relation().location().rootPaths().mkString()
        for i in range(leaves.size())
    ]
    assert sum("/snapshots/" in paths for paths in scanned_paths) == 1


@pytest.mark.parametrize("layout", Layout)
def test_type_mismatch_becomes_null(spark, tmp_path, layout):
    # These values intentionally have the wrong types.
    records = [
        make_card(1, cmc="3"),
        make_card(2, cmc="x", name=7),
        make_card(3, cmc={"a": [1]}),
        make_card(4) | {"prices": "1.00"},
    ]
    (tmp_path / "cards.json").write_text(serialize_records(records, layout))
    for publish in (etl.publish_gold, etl.publish_downloads)[
        : 1 if layout is Layout.LINES else 2
    ]:
        gold_df = publish(
            spark,
            str(tmp_path / "cards.json"),
            str(tmp_path / publish.__name__),
            VALUATION_DATE,
        )
        assert sorted(gold_df.select("card_id", "cmc").collect()) == [
            (1, 3.0),
            (2, None),
            (3, None),
        ]


def test_line_by_line_parsing_matches_whole_file_parsing(spark, tmp_path, monkeypatch):
    valid_body = serialize_records(
        [make_card(card_id, name="]}") for card_id in range(3)], Layout.ARRAY_OF_LINES
    )
    # Most of these are intentionally malformed.
    bodies = [
        valid_body,
        "[\n]",
        "[",
        "]",
        "",
        valid_body[:-9],
        valid_body * 2,
        valid_body + "x",
        valid_body.replace(",\r", "\r", 1),
    ]
    bodies += [
        valid_body.replace("}\n]", "},\n]"),
        valid_body.replace("}\n]", "}]"),
        valid_body.replace("[\n", "[\n7,\n"),
        "{}",
    ]
    bodies += [
        valid_body.replace(",\r", ",,\r", 1),
        valid_body.replace(",\r\n", ",", 1),
        serialize_records([make_card(1)], Layout.FREE_ARRAY),
    ]
    (tmp_path / "landed here").mkdir()
    for index, body in enumerate(bodies):
        (tmp_path / "landed here" / f"type{index}.json").write_text(body)
    results = []
    for threshold in (10**6, 0):
        monkeypatch.setattr(downloads, "SPLIT_FROM_BYTES", threshold)
        downloads.load_records(
            spark, str(tmp_path / "landed here"), str(tmp_path / str(threshold))
        )
        results.append(
            collect_rows(
                spark.read.parquet(str(tmp_path / str(threshold))).where(
                    "status != 'ok' or record_no >= 0"
                )
            )
        )
    assert_same_rows(*results)
    assert {row["bulk_type"] for row in results[0] if row["status"] == "ok"} == {
        f"type{n}" for n in (0, 10, 11, 14, 15)
    }


def test_large_download_is_parsed_in_parallel(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(downloads, "MAX_BODY_BYTES", 0)
    records = [make_card(index % 30_000, f"{index}") for index in range(40_000)]
    (tmp_path / "all_cards.json").write_text(
        serialize_records(records, Layout.ARRAY_OF_LINES)
    )
    gold_df = etl.publish_downloads(
        spark, str(tmp_path / "all_cards.json"), str(tmp_path / "out"), VALUATION_DATE
    )
    assert tuple(gold_df.agg(count("*"), F.min("price_usd")).first()) == (
        30_000,
        10_000,
    )
    stored_df = spark.read.parquet(str(tmp_path / "out/records.parquet"))
    assert (
        len(stored_df.inputFiles()) > 1
        and stored_df.where("record_no = prices.usd").count() == 40_000
    )


def test_records_with_missing_keys_are_reported(spark, tmp_path, caplog):
    (tmp_path / "some.json").write_text(
        json.dumps([make_card(1), make_card(None), make_card(None)])
    )
    (tmp_path / "none.json").write_text(json.dumps([make_card(None, id="a-1")]))
    gold_df = etl.publish_downloads(
        spark, str(tmp_path / "some.json"), str(tmp_path / "some"), VALUATION_DATE
    )
    assert gold_df.count() == 1 and "Left out 2 of 3 records" in caplog.text
    with pytest.raises(ValueError, match="id_field"):
        etl.publish_downloads(
            spark, str(tmp_path / "none.json"), str(tmp_path / "none"), VALUATION_DATE
        )
    assert not (tmp_path / "none/gold.parquet").exists()


def test_audit_and_profile_agree_on_valid_files(spark):
    # The first two bodies intentionally have type mismatches; the others attempt JSON injection into the parser's wrapper.
    bodies = ['[{"cmc": "3"}]', '[{"cmc": []}, 5, null]']
    bodies += ['[{"cmc": 1}]],"__closed":true}', '1],"__values":[[{"cmc": 1}]']
    downloads_df = create_local_df(
        spark,
        [(n, "all_cards", START_TIME, body) for n, body in enumerate(bodies)],
        TABLE_SCHEMAS["bulk_files"],
    )
    audit_rows = sorted(
        audit_downloads(downloads_df)[0]
        .select("file_id", "status", "n_records")
        .collect()
    )
    assert audit_rows == [
        (0, "ok", 1),
        (1, "ok", 3),
        (2, "malformed", 0),
        (3, "malformed", 0),
    ]
    assert profile_json_fields(downloads_df).agg(F.sum("n_files")).first()[0] == 2


def test_duplicate_rows_get_distinct_surrogate_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_COPIES_PER_BATCH", 7)
    rows = [(1, None), (None, 1), (None, None), *[(2, 2)] * 30]
    create_local_df(spark, rows, "count int, row int").write.parquet(
        str(tmp_path / "gold.parquet")
    )
    keyed_rows = load_gold(spark, str(tmp_path / "gold.parquet")).collect()
    assert len({row.card_id for row in keyed_rows}) == len(rows) and Counter(
        row[1:] for row in keyed_rows
    ) == Counter(rows)


def test_data_card_reflects_actual_table_schema(spark, small, tmp_path):
    gold_df = load_gold_rows(spark, small).withColumns(
        {"cmc": col("cmc").cast("float"), "price_eur": lit(2)}
    )
    etl.document_table(gold_df, str(tmp_path / "card.md"), target="price_eur")
    for snippet in (
        "| 3 | cmc | float | ML Feature |",
        "| 21 | price_eur | int | Target Variable |",
        "| $2.00 | $0.00 |",
    ):
        assert snippet in (tmp_path / "card.md").read_text()


def test_model_overwrite_is_atomic(spark, small, tmp_path, monkeypatch):
    ensemble = TreeEnsemble.load(spark, small, "boosted_trees")
    ridge = LinearModel(replace(ensemble.spec, classes=("old",)), {"intercept": 1.0}, 1)
    ridge.save(spark, str(tmp_path))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    for model in (replace(ridge, terms={"intercept": 2.0}), ensemble):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(FeatureSpec, "save", raise_interrupt)
            model.save(spark, str(tmp_path))
        assert load_model(spark, str(tmp_path)) == ridge
    ensemble.save(spark, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert (loaded.name, loaded.spec, len(loaded.trees)) == (
        ensemble.name,
        ensemble.spec,
        len(ensemble.trees),
    )
