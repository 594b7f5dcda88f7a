"""DuckDB SQL equivalents of the exploration jobs."""

from cardworth.plans.etl_sql import GOLD_TABLE, NEWEST_FETCHES, PRICE, RELEASE_DATE
from cardworth.plans.preparation_sql import FEATURE_MATRIX
from cardworth.schema import CORE_FIELDS, FEATURES, GOLD_FIELDS

PRICE_STATISTICS = """avg(price_usd) AS price_mean, stddev_samp(price_usd) AS price_stddev,
    min(price_usd) AS price_min, max(price_usd) AS price_max"""

LOOKUP_BY_NAME = f"""
WITH first_printings AS (
    SELECT name, count(*) OVER (PARTITION BY name) AS n, card_id, type_line, rarity, set_name, {PRICE} AS price_usd
    FROM cards QUALIFY card_id = min(card_id) OVER (PARTITION BY name)
)
SELECT request_id, name, coalesce(n, 0) AS n_printings, card_id, type_line, rarity, set_name, price_usd
FROM (SELECT DISTINCT request_id, name FROM name_requests) LEFT JOIN first_printings USING (name)"""

ONE_CARD_PER_DESIGN = f"""
SELECT oracle_id, count(*) OVER design AS n_printings, count(price_usd) OVER design AS n_priced,
       card_id, name, price_usd, min(price_usd) OVER design AS min_price,
       median(price_usd) OVER design AS median_price, max(price_usd) OVER design AS max_price
FROM (SELECT *, {PRICE} AS price_usd, {RELEASE_DATE} AS released FROM cards WHERE oracle_id IS NOT NULL)
WINDOW design AS (PARTITION BY oracle_id)
QUALIFY row_number() OVER (PARTITION BY oracle_id ORDER BY price_usd IS NULL, released DESC NULLS LAST, card_id) = 1"""

CATALOGUE_CHANGES = f"""
WITH fetched AS (SELECT card_id, n_fetches, {PRICE} AS new_price, coalesce(oracle_text, '') AS new_text
                 FROM ({NEWEST_FETCHES})),
     listed AS (SELECT card_id, {PRICE} AS old_price, coalesce(oracle_text, '') AS old_text FROM cards)
SELECT card_id, n_fetches,
       CASE WHEN old_text IS NULL THEN 'new'
            WHEN old_price IS NULL AND new_price IS NOT NULL THEN 'gained_price'
            WHEN old_price IS NOT NULL AND new_price IS NULL THEN 'lost_price'
            WHEN old_price <> new_price THEN 'repriced'
            ELSE 'same' END AS change_kind,
       old_price, new_price, CASE WHEN old_price > 0 THEN new_price / old_price END AS price_ratio,
       old_text IS DISTINCT FROM new_text AS text_changed
FROM fetched LEFT JOIN listed USING (card_id)"""

PRICE_TOTALS = f"""
SELECT count(*) AS total_records, count(price_usd) AS price_count, {PRICE_STATISTICS} FROM ({GOLD_TABLE})"""

DATASET_PROFILE = f"""
SELECT field, field_no, data_type, if(field = 'price_usd', 'Target Variable', 'ML Feature') AS description,
       * EXCLUDE (field, field_no, data_type)
FROM (SELECT *, unnest({list(GOLD_FIELDS)}) AS field, unnest({list(GOLD_FIELDS.values())}) AS data_type,
             unnest(generate_series(1, {len(GOLD_FIELDS)}))::INTEGER AS field_no
      FROM ({PRICE_TOTALS}))"""


def _missing_values_sql(field: str) -> str:
    value_expr, length_expr = (
        ("if(isfinite(cmc), cmc, NULL)", "NULL::INTEGER")
        if field == "cmc"
        else (field, f"length({field})")
    )
    return f"""
    SELECT '{field}' AS field, count(*) AS n_rows, count(*) - count({value_expr}) AS n_null,
           count(*) FILTER ({length_expr} = 0) AS n_empty, count(DISTINCT {value_expr}) AS n_distinct,
           max({length_expr})::INTEGER AS max_length, n_null / nullif(n_rows, 0) AS null_share
    FROM cards"""


MISSING_VALUE_PROFILE = " UNION ALL ".join(
    map(_missing_values_sql, [*CORE_FIELDS, "prices.usd"])
)

_GRAINS = {
    "set_rarity": ("sets", "rarities"),
    "set": ("sets", "''"),
    "rarity": ("''", "rarities"),
    "all": ("''", "''"),
}

PRICE_SUMMARY = f"""
WITH gold AS (SELECT coalesce(set_name, 'None') AS sets, coalesce(rarity, 'None') AS rarities, price_usd
              FROM ({GOLD_TABLE}))
""" + " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, {set_name} AS set_name, {rarity} AS rarity, count(*) AS n_cards, {PRICE_STATISTICS}
        FROM gold GROUP BY ALL HAVING n_cards > 0"""
    for grain, (set_name, rarity) in _GRAINS.items()
)

OUTLIER_REMOVAL = f"""
WITH priced AS (
    SELECT card_id, coalesce(rarity, 'None') AS rarity, price_usd, ln(1 + price_usd) AS label
    FROM ({GOLD_TABLE}) WHERE price_usd >= 0
), quartiles AS (
    SELECT rarity, list(label ORDER BY label)[ceil(count(*) / 4)::BIGINT] AS q1,
           list(label ORDER BY label)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM priced GROUP BY rarity
)
SELECT card_id, rarity, price_usd, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
       label < low_fence - 1e-9 OR label > high_fence + 1e-9 AS is_outlier
FROM priced JOIN quartiles USING (rarity)"""

FEATURE_HISTOGRAMS = f"""
WITH cells AS (
    SELECT split, unnest({[*FEATURES, "label"]}) AS feature, unnest([{", ".join(FEATURES)}, label]) AS x
    FROM ({FEATURE_MATRIX})
), ranges AS (
    SELECT feature, min(x) AS lo, max(x) AS hi FROM cells GROUP BY feature
), placed AS (
    SELECT feature, split, if(hi = lo, 0, least(19, floor(20 * (x - lo) / (hi - lo))))::INTEGER AS bucket
    FROM cells JOIN ranges USING (feature)
)
SELECT feature, bucket, lo + bucket * (hi - lo) / 20 AS low_edge, lo + (bucket + 1) * (hi - lo) / 20 AS high_edge,
       count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
FROM (SELECT *, unnest(range(20))::INTEGER AS bucket FROM ranges) LEFT JOIN placed USING (feature, bucket)
GROUP BY ALL"""

_CORRELATIONS = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(*) AS n_cards,
           if(min(x) < max(x) AND min(label) < max(label), corr(x, label), NULL) AS pearson,
           if(min(x) < max(x) AND min(label) < max(label), corr(x_rank, label_rank), NULL) AS spearman
    FROM (SELECT {name} AS x, label,
                 rank() OVER (ORDER BY {name}) + (count(*) OVER (PARTITION BY {name}) - 1) / 2 AS x_rank,
                 rank() OVER (ORDER BY label) + (count(*) OVER (PARTITION BY label) - 1) / 2 AS label_rank
          FROM matrix)""" for name in FEATURES)

FEATURE_CORRELATIONS = f"WITH matrix AS ({FEATURE_MATRIX}) {_CORRELATIONS}"
