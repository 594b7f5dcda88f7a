"""Small tables of edge-case rows. All names, texts and corrupted files here are synthetic test data."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

GROWING_TABLES = (
    "cards",
    "bulk_files",
    "card_refreshes",
    "name_requests",
    "prediction_log",
)
SAVED_MODEL_TABLES = (
    "feature_specs",
    "tree_nodes",
    "wordpieces",
    "net_layers",
    "transformer_layers",
)

EDGE_CASE_VALUES = {
    "usd": [
        None,
        "",
        " ",
        "N/A",
        "NaN",
        "Infinity",
        "1e999",
        "$4.20",
        "1,299.00",
        "1d",
        "0x10",
        "1_0",
        "2.5\n",
        "٣",
    ]
    + [
        " 2.50 ",
        "0.00",
        "-0.0",
        "-1.00",
        "+3",
        "2e0",
        ".5",
        "7.",
        "1",
        "50",
        "75",
        "100",
        "100.01",
        "2500",
    ],
    "power": [
        None,
        "",
        "*",
        "1+*",
        "-1",
        "+2",
        "1.5",
        " 3",
        "3\n",
        "007",
        "2147483648",
        "99999999999",
        "٣",
    ],
    "toughness": [None, "*", "0000000000000000000012"],
    "mana_cost": [None, "", "{R/G}", "{r}", "{{W}}", "{W}{U}{B}{R}{G}{G}"],
    "cmc": [None, math.nan, math.inf, -0.0, 0.0, 0.5],
    "type_line": [None, "", "creature", "Relic Creature — Wall"],
    "rarity": [None, "", "None", "Rare", "rare ", "épique", "special"],
    "released_at": [
        None,
        "",
        "TBA",
        "2019-02-30",
        "2020-02-29",
        "2020-1-5",
        "2020",
        "2020-01-05T10:00",
        "2025-01-02",
    ],
    "set_name": [None, "", "None", "First Set "],
    "name": [None, "", "Café", "Café", "hot card", "Hot Card "],
    "oracle_id": [None],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n 　",
    "{W}: Gain First Strike.",
    "FLASHFIRE outreach Millwright exiled scry2 reach_me",
    "first  strike, first\nstrike, first strike, double strikes",
    "{R/G}{10}{11}{1}0 {t}{T}x",
    "Café Café İstanbul ΟΔΟΣ straße ﬁeld Æther",
    "fly​ing ha­ste a\x00b c\x0bd e\x85f g\x1fh",
    "灯灰 한글 \U0001f56f ★ − “quoted” it’s a—b • $5 ^_^ \U00020000x",
    "[CLS] [unk] ##ing \\E \\Q",
    f"{'a' * 100} {'b' * 101} {'c' * 30_000} haste",
    "a " * 126,
    "a " * 126 + "flying",
    "Whenever a rival musters a drover, mend 3 resolve. " * 400 + "Trample",
    "́ ́ x",
]

MALFORMED_BODIES = [
    None,
    "",
    " \r\n\t",
    "[]",
    "[\n]\n",
    "null",
    '"text"',
    '{"object": "error", "status": 429}',
    '{"card_id": 1, "prices": {"usd": "9.99"}}',
    "<html>Timed out</html>",
    '[{"card_id": 1, "prices": {"usd": "9.99"}}, {"card_id": 2, "na',
    '[{"card_id": 1, "prices": {"usd": "9.99"}}',
    '[{"card_id": 1, "prices": {"usd": "9.99"}}] trailing',
    '[{"card_id": 1, "prices": {"usd": "9.99"}}], []',
    '[{"card_id": 1, "prices": {"usd": "9.99"}}][]',
    "[{'card_id': 1}]",
]

START_TIME = datetime(2024, 12, 1)


def make_card(card_id: int, usd: str | None = "1.00", **fields: object) -> dict:
    """Return a valid raw card record with optional field overrides."""
    return {
        "card_id": card_id,
        "oracle_id": card_id,
        "name": f"Card {card_id}",
        "mana_cost": "{1}{R}",
        "cmc": 2.0,
        "type_line": "Creature",
        "oracle_text": "Flying",
        "rarity": "common",
        "released_at": "2020-01-01",
        "set_name": "First Set",
        "power": "1",
        "toughness": "2",
        "prices": {"usd": usd},
        **fields,
    }


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Generate skewed rows for GROWING_TABLES. One name, oracle_id and card_id each cover about a third of the rows."""
    rng = random.Random(7)
    card_ids = [*range(1, 398), -5, 2**40, 2**62]
    cards = [_make_edge_case_card(rng, card_id) for card_id in card_ids]
    for hot_key_card in cards[::3]:
        hot_key_card.update(name="Hot Card", oracle_id=1)
    for index, card in enumerate(cards[: 10 * len(EDGE_CASE_TEXTS)]):
        card["oracle_text"] = EDGE_CASE_TEXTS[index % len(EDGE_CASE_TEXTS)]
    requests = [
        {
            "request_id": request_id,
            "requested_at": START_TIME + timedelta(hours=request_id),
            "name": name,
        }
        for request_id, name in enumerate(
            [*(card["name"] for card in rng.choices(cards, k=150)), None, "Unknown"]
        )
    ]
    return {
        "cards": cards,
        "bulk_files": _make_downloads(rng),
        "card_refreshes": _with_duplicates(rng, _make_refreshes(rng)),
        "name_requests": _with_duplicates(rng, requests),
        "prediction_log": _with_duplicates(rng, _make_predictions(rng)),
    }


def write(
    output_dir: Path, template_dir: str, rows_by_table: dict[str, list[dict]]
) -> str:
    """Write the rows as Parquet and copy the template's model tables with shuffled rows and non-contiguous token IDs."""
    for table_name in GROWING_TABLES:
        schema = pq.read_schema(f"{template_dir}/{table_name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(table_name, []), schema),
            output_dir / f"{table_name}.parquet",
        )
    for table_name in SAVED_MODEL_TABLES:
        table = pq.read_table(f"{template_dir}/{table_name}.parquet")
        if table_name == "wordpieces":
            table = table.set_column(
                0, "token_id", pc.subtract(10**12, pc.multiply(table["token_id"], 7))
            )
        shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
        pq.write_table(
            table.take(shuffled_indices), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def _make_edge_case_card(rng: random.Random, card_id: int | None) -> dict:
    fields = {
        "usd": f"{rng.lognormvariate(0, 2):.2f}",
        "oracle_id": rng.randrange(120),
        "name": f"Card {rng.randrange(150)}",
        "mana_cost": "".join(f"{{{symbol}}}" for symbol in rng.choices("WUBRG12", k=3)),
        "cmc": float(rng.randrange(8)),
        "type_line": rng.choice(["Creature", "Ritual"]),
        "oracle_text": " ".join(
            rng.choices(
                ["Flying,", "haste", "{T}:", "mend 2 resolve.", "Zorblat", "Scry 1"],
                k=4,
            )
        ),
        "rarity": rng.choice(["common", "common", "uncommon", "rare", "mythic"]),
        "released_at": f"{rng.randrange(1995, 2025)}-0{rng.randrange(1, 10)}-15",
        "set_name": rng.choice(["First Set", "Second Set", "Third Set"]),
        "power": str(rng.randrange(6)),
        "toughness": str(rng.randrange(6)),
    }
    fields |= {
        name: rng.choice(values)
        for name, values in EDGE_CASE_VALUES.items()
        if rng.random() < len(values) / 100
    }
    return make_card(card_id, **fields) | (
        {"prices": None} if rng.random() < 0.02 else {}
    )


def _make_downloads(rng: random.Random) -> list[dict]:
    bodies = list(MALFORMED_BODIES)
    for index in range(14):
        records = [
            _make_edge_case_card(
                rng, rng.choice([1, rng.randrange(40), rng.randrange(40), None])
            )
            for _ in range(12)
        ]
        for record in records:
            record["cmc"] = rng.choice([3, 3.0, 0.5, None])
            record["extra"] = rng.choice(
                [
                    1,
                    1.5,
                    "1",
                    True,
                    None,
                    [{"a": 1}],
                    {},
                    {"a": {"b": {"C": 1, "c": "x"}}},
                ]
            )
            record.pop(rng.choice(list(record)))
        bodies.append(
            json.dumps(
                [*records, {}], indent=index % 2 or None, ensure_ascii=index % 3 == 0
            )
        )
    bodies += [bodies[-1]] * 12 + ["[]", "null"]
    return [
        {
            "file_id": file_id,
            "bulk_type": rng.choice(
                ["oracle_cards", "oracle_cards", "all_cards", "odd/../type=1"]
            ),
            "landed_at": START_TIME + timedelta(hours=rng.randrange(3)),
            "body": body,
        }
        for file_id, body in zip(
            rng.sample(range(1000), len(bodies)), bodies, strict=True
        )
    ]


def _make_refreshes(rng: random.Random) -> list[dict]:
    rows = []
    for fetch_id in rng.sample(range(10_000), 300):
        fetched_at = START_TIME + timedelta(
            hours=rng.randrange(0, 96, 6), minutes=rng.choice([0, -1])
        )
        delay = timedelta(seconds=rng.choice([1, 3600, 3600.000001, 500_000]))
        record = (
            {}
            if rng.random() < 0.05
            else _make_edge_case_card(
                rng, rng.choice([1, rng.randrange(60), rng.randrange(500)])
            )
        )
        rows.append(
            {
                **record,
                "fetch_id": fetch_id,
                "fetched_at": fetched_at,
                "received_at": fetched_at + delay,
            }
        )
    return rows


def _make_predictions(rng: random.Random) -> list[dict]:
    rows = []
    epochs_by_run_and_model = {
        ("big", "ridge"): [0],
        ("big", "text"): [1, 2, 3],
        ("big", "hybrid"): [1, 2, 3, 4],
        ("lone", "text"): [1, 2],
    }
    for (run_name, model), epochs in epochs_by_run_and_model.items():
        for card_id in rng.sample(range(300, 460), 150 if run_name == "big" else 6):
            price = rng.choice(
                [
                    None,
                    math.nan,
                    -1.0,
                    0.99,
                    1.0,
                    50.0,
                    50.01,
                    100.0,
                    100.01,
                    *[rng.random()] * 20,
                ]
            )
            price = 0.0 if model == "ridge" and card_id % 50 == 1 else price
            prediction = rng.choice(
                [
                    None,
                    math.nan,
                    math.inf,
                    -0.3,
                    1.0,
                    *[round(rng.random() * 3, 1)] * 30,
                ]
            )
            for epoch in epochs:
                is_prediction_missing = (run_name, epoch) == ("lone", 2)
                rows.append(
                    {
                        "card_id": card_id,
                        "run_name": run_name,
                        "model": model,
                        "epoch": epoch,
                        "split": "train" if epoch and card_id % 8 == 0 else "test",
                        "price_usd": price,
                        "pred_log": (
                            None
                            if is_prediction_missing
                            else prediction and prediction / min(max(epoch, 1), 3)
                        ),
                        "logged_at": START_TIME
                        + timedelta(minutes=rng.randrange(-90, 90)),
                    }
                )
    return rows


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = [
        *rows,
        *rng.choices(rows, k=len(rows) // 5),
        *[rows[0]] * (len(rows) // 3),
    ]
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))
