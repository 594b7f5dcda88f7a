"""Column names, defaults and schemas for the tables that the library reads and writes."""

from collections.abc import Mapping
from datetime import date

# The built-in jobs compute card age as of this fixed date so that results are reproducible.
VALUATION_DATE = date(2025, 1, 1)
SEED = 42

# Placeholder category for a null rarity or set name.
MISSING_LABEL = "None"

COLOURS = ("W", "U", "B", "R", "G")
DEVOTION_COLUMNS = tuple(f"devotion_{colour}" for colour in COLOURS)

# Feature columns, in feature vector order, and the target column.
FEATURES = (
    "cmc",
    "rarity",
    "power_num",
    "toughness_num",
    "days_since_release",
    "is_creature",
    *DEVOTION_COLUMNS,
)
TARGET = "price_usd"

# Fields passed through unchanged from raw records to the gold table.
CORE_FIELDS = {
    "name": "string",
    "mana_cost": "string",
    "cmc": "double",
    "type_line": "string",
    "oracle_text": "string",
    "rarity": "string",
    "released_at": "string",
    "set_name": "string",
    "power": "string",
    "toughness": "string",
}

GOLD_FIELDS = {
    **CORE_FIELDS,
    TARGET: "double",
    "power_num": "int",
    "toughness_num": "int",
    **dict.fromkeys(DEVOTION_COLUMNS, "int"),
    "days_since_release": "int",
    "is_creature": "int",
}
GOLD_COLUMNS = {"card_id": "bigint", **GOLD_FIELDS}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


# The subset of raw catalogue fields needed to build the gold table.
RAW_RECORD_SCHEMA = f"card_id bigint, {to_ddl(CORE_FIELDS)}, prices struct<usd: string>"

TABLE_SCHEMAS = {
    "cards": f"oracle_id bigint, {RAW_RECORD_SCHEMA}",
    "bulk_files": "file_id bigint, bulk_type string, landed_at timestamp_ntz, body string",
    "card_refreshes": f"fetch_id bigint, fetched_at timestamp_ntz, received_at timestamp_ntz, {RAW_RECORD_SCHEMA}",
    "name_requests": "request_id bigint, requested_at timestamp_ntz, name string",
    "prediction_log": (
        "card_id bigint, run_name string, model string, epoch int, split string, "
        "price_usd double, pred_log double, logged_at timestamp_ntz"
    ),
    "feature_specs": "feature string, slot int, center double, spread double, classes array<string>",
    "coefficients": "term string, coefficient double, n_train bigint",
    "tree_nodes": (
        "model string, tree_no int, node_no int, feature string, threshold double, left_no int, "
        "right_no int, leaf_value double, cover bigint, tree_weight double"
    ),
    "wordpieces": "token_id bigint, token string, added boolean, embedding array<float>",
    "net_layers": (
        "layer string, unit_no int, weights array<float>, bias float, "
        "norm_mean float, norm_var float, norm_gain float, norm_shift float"
    ),
    "transformer_layers": "layer string, block_no int, unit_no int, weights array<float>, bias float",
    "tokenizer_settings": "max_length int",
    "history": (
        "epoch int, attempt int, n_train bigint, n_test bigint, "
        "train_loss double, val_loss double, rmse double, mape double"
    ),
}
