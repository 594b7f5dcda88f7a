"""DuckDB SQL reference queries for the individual transformation steps."""

from cardworth.plans.etl_sql import ALL_CARDS, CORE, GOLD_TABLE, PRICE
from cardworth.plans.evaluation_sql import USABLE_ROWS
from cardworth.plans.exploration_sql import PRICE_TOTALS
from cardworth.schema import DEVOTION_COLUMNS, FEATURES

CORE_PROJECTION = f"SELECT card_id, {CORE}, prices.usd AS price_text FROM cards"
PRICE_CAST = (
    f"SELECT card_id, prices.usd AS price_text, {PRICE} AS price_usd FROM cards"
)
DROP_UNPRICED = f"SELECT card_id, {CORE}, price_usd FROM ({GOLD_TABLE})"
DIGITS_OR_ZERO = (
    f"SELECT card_id, power, toughness, power_num, toughness_num FROM ({ALL_CARDS})"
)
SYMBOL_COUNTS = (
    f"SELECT card_id, mana_cost, {', '.join(DEVOTION_COLUMNS)} FROM ({ALL_CARDS})"
)
DAYS_SINCE = f"SELECT card_id, released_at, days_since_release FROM ({ALL_CARDS})"
CONTAINS_FLAG = f"SELECT card_id, type_line, is_creature FROM ({ALL_CARDS})"
FILL_TEXT = "SELECT card_id, coalesce(oracle_text, '') AS oracle_text FROM cards"
SELECT_FEATURES = (
    f"SELECT card_id, {', '.join(FEATURES)}, price_usd FROM ({GOLD_TABLE})"
)
SELECT_AVAILABLE_FEATURES = (
    f"SELECT card_id, cmc, rarity, price_usd FROM ({GOLD_TABLE})"
)
LOG_TARGET = f"SELECT card_id, price_usd, if(price_usd >= 0, ln(1 + price_usd), NULL) AS label FROM ({GOLD_TABLE})"
ROW_COUNT = f"SELECT count(*) AS n_cards, count(price_usd) AS n_gold FROM ({ALL_CARDS})"
NUMERIC_SUMMARY = PRICE_TOTALS

INVERSE_LOG = f"""
SELECT card_id, run_name, model, epoch, split, price_usd, pred_log, exp(pred_log) - 1 AS pred_usd
FROM ({USABLE_ROWS})"""


def _per_epoch_sql(metric_expr: str) -> str:
    return f"SELECT run_name, model, epoch, split, {metric_expr} FROM ({USABLE_ROWS}) GROUP BY ALL"


RMSE = _per_epoch_sql("sqrt(avg(miss * miss)) AS rmse")
MAPE = _per_epoch_sql("avg(pct_miss) AS mape")
MSLE = _per_epoch_sql("avg(log_miss * log_miss) AS msle")
