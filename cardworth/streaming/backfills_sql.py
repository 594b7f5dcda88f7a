"""Batch DuckDB SQL queries that define the expected output of the streaming jobs."""

from cardworth.plans.etl_sql import GOLD_FIELDS, NEWEST_FETCHES, PRICE, RECORDS
from cardworth.plans.evaluation_sql import LOGGED_ROWS
from cardworth.plans.exploration_sql import PRICE_STATISTICS

STREAM_GOLD_INGEST = f"""
SELECT * FROM (SELECT file_id, record_no, bulk_type, {GOLD_FIELDS} FROM ({RECORDS})) WHERE price_usd IS NOT NULL"""

STREAM_GOLD_UPSERT = f"""
SELECT * FROM (SELECT {GOLD_FIELDS}, fetch_id, fetched_at, n_fetches FROM ({NEWEST_FETCHES}))
WHERE price_usd IS NOT NULL"""

STREAM_PRICE_PROFILE = f"""
SELECT fetched_at::DATE AS fetch_day, rarity, count(*) AS n_fetches,
       count(*) FILTER (received_at > fetched_at + INTERVAL 3600 SECOND) AS n_late,
       count(price_usd) AS n_priced, {PRICE_STATISTICS}
FROM (SELECT DISTINCT fetch_id, fetched_at, received_at, coalesce(rarity, 'None') AS rarity, {PRICE} AS price_usd
      FROM card_refreshes WHERE card_id IS NOT NULL)
GROUP BY ALL"""

STREAM_ERROR_MONITOR = f"""
SELECT date_trunc('hour', logged_at) AS hour_start, run_name, model, split, count(*) AS n_rows,
       count(*) FILTER (NOT usable) AS n_bad, sqrt(avg(miss * miss)) AS rmse, avg(pct_miss) AS mape,
       avg(log_miss * log_miss) AS msle
FROM ({LOGGED_ROWS}) GROUP BY ALL"""
