"""DuckDB SQL reference queries for the feature preparation jobs."""

from cardworth.plans.etl_sql import ALL_CARDS, GOLD_TABLE
from cardworth.schema import FEATURES

SPLIT_HASH = "('0x' || substr(md5('42:' || card_id), 1, 8))::BIGINT"

_ENCODED = [f"{'code' if name == 'rarity' else name}::DOUBLE" for name in FEATURES]

_CLASSES = f"""
SELECT class, (row_number() OVER (ORDER BY class) - 1)::INTEGER AS code
FROM (SELECT DISTINCT coalesce(rarity, 'None') AS class FROM ({GOLD_TABLE}))"""

FEATURE_MATRIX = f"""
SELECT card_id, {", ".join(f"{expr} AS {name}" for name, expr in zip(FEATURES, _ENCODED, strict=True))},
       price_usd, ln(1 + price_usd) AS label, if({SPLIT_HASH} % 10000 < 2000, 'test', 'train') AS split
FROM ({GOLD_TABLE}) gold JOIN ({_CLASSES}) ON class = coalesce(gold.rarity, 'None')
WHERE price_usd >= 0 AND gold.days_since_release IS NOT NULL AND isfinite(gold.cmc)"""

LABEL_ENCODE = f"""
WITH classes AS ({_CLASSES}),
     fetches AS (SELECT DISTINCT fetch_id, card_id, coalesce(rarity, 'None') AS rarity
                 FROM card_refreshes WHERE card_id IS NOT NULL)
SELECT fetch_id, card_id, rarity, code AS rarity_code, code IS NULL AS unseen,
       (SELECT count(*) FROM classes)::INTEGER AS n_classes
FROM fetches LEFT JOIN classes ON class = rarity"""

_STANDARDISED = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0) AS {name}"
    for name in FEATURES
)

STANDARD_SCALE = f"SELECT card_id, {_STANDARDISED} FROM ({FEATURE_MATRIX})"

TRAIN_TEST_SPLIT = f"""
SELECT card_id, price_usd,
       if(row_number() OVER (ORDER BY {SPLIT_HASH}, card_id) <= ceil(count(*) OVER () / 5), 'test', 'train') AS split
FROM ({GOLD_TABLE})"""

SCORING_INPUTS = f"""
WITH coded AS (
    SELECT *, list_position((SELECT classes FROM feature_specs WHERE feature = 'rarity'),
                            coalesce(rarity, 'None')) - 1 AS code
    FROM ({ALL_CARDS})
), cells AS (
    SELECT card_id, price_usd, unnest([{", ".join(_ENCODED)}]) AS value, unnest(range({len(FEATURES)})) AS slot
    FROM coded WHERE code >= 0 AND days_since_release IS NOT NULL AND isfinite(cmc)
)
SELECT card_id, list(value ORDER BY slot) AS features, list((value - center) / spread ORDER BY slot) AS scaled,
       price_usd, card_id IN (SELECT card_id FROM ({FEATURE_MATRIX}) WHERE split = 'test') AS held_out
FROM cells JOIN feature_specs USING (slot) GROUP BY card_id, price_usd"""
