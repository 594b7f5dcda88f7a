"""DuckDB SQL equivalents of the evaluation jobs, plus the metrics shared with other queries."""

# Per-row error columns; null when the prediction or price is missing or invalid.
ERRORS = """
    coalesce(isfinite(pred_log) AND isfinite(price_usd) AND price_usd >= 0, false) AS usable,
    CASE WHEN usable THEN price_usd - (exp(pred_log) - 1) END AS miss,
    abs(miss) / greatest(price_usd, 2.220446049250313e-16) AS pct_miss,
    CASE WHEN usable THEN pred_log - ln(1 + price_usd) END AS log_miss"""

BAND = "CASE WHEN price_usd < 1 THEN 'bulk' WHEN price_usd <= 50 THEN 'mid' WHEN price_usd > 100 THEN 'high_end' END"

MEASURES = f"""sqrt(avg(miss * miss)) AS rmse, avg(pct_miss) AS mape,
    avg(pct_miss) FILTER ({BAND} = 'bulk') AS mape_bulk, avg(pct_miss) FILTER ({BAND} = 'mid') AS mape_mid,
    avg(pct_miss) FILTER ({BAND} = 'high_end') AS mape_high_end, avg(log_miss * log_miss) AS msle"""

LOGGED_ROWS = f"SELECT *, {ERRORS} FROM (SELECT DISTINCT * FROM prediction_log)"

USABLE_ROWS = f"SELECT * FROM ({LOGGED_ROWS}) WHERE usable"

FINAL_TEST_ROWS = f"""
SELECT * FROM ({USABLE_ROWS}) WHERE split = 'test' QUALIFY epoch = max(epoch) OVER (PARTITION BY run_name, model)"""

EVALUATE_MODELS = f"SELECT run_name, model, epoch, count(*) AS n_test, {MEASURES} FROM ({FINAL_TEST_ROWS}) GROUP BY ALL"

BINNED_MAPE = f"""
SELECT run_name, model, epoch, split, band, count(*) FILTER (own_band = band) AS n_cards,
       count(*) FILTER (own_band IS NULL) AS n_unbanded, avg(pct_miss) FILTER (own_band = band) AS mape
FROM (SELECT *, {BAND} AS own_band, unnest(['bulk', 'mid', 'high_end']) AS band FROM ({USABLE_ROWS}))
GROUP BY ALL"""

EPOCH_HISTORY = f"""
SELECT run_name, model, epoch,
       count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test,
       avg(log_miss * log_miss) FILTER (split = 'train') AS train_loss,
       avg(log_miss * log_miss) FILTER (split = 'test') AS val_loss,
       sqrt(avg(miss * miss) FILTER (split = 'test')) AS rmse, avg(pct_miss) FILTER (split = 'test') AS mape
FROM ({USABLE_ROWS}) WHERE epoch >= 1 AND split IN ('train', 'test') GROUP BY ALL"""

BEST_EPOCH = f"""
WITH epochs AS (
    SELECT *, row_number() OVER (PARTITION BY run_name, model ORDER BY round(val_loss, 9), epoch) AS place,
           min(round(val_loss, 9)) OVER (PARTITION BY run_name, model ORDER BY epoch) AS lowest_so_far
    FROM ({EPOCH_HISTORY}) WHERE val_loss IS NOT NULL
)
SELECT run_name, model, arg_min(epoch, place) AS best_epoch, arg_min(val_loss, place) AS best_val_loss,
       arg_min(rmse, place) AS best_rmse, max(epoch) AS last_epoch, arg_max(val_loss, epoch) AS last_val_loss,
       count(DISTINCT lowest_so_far)::INTEGER AS n_saves
FROM epochs GROUP BY ALL"""

TOP_K_ACCURACY = f"""
WITH placed AS (
    SELECT run_name, model,
           row_number() OVER (PARTITION BY run_name, model ORDER BY price_usd DESC, card_id) AS true_place,
           row_number() OVER (PARTITION BY run_name, model ORDER BY pred_log DESC, card_id) AS predicted_place
    FROM ({FINAL_TEST_ROWS})
)
SELECT run_name, model, k, count(*)::INTEGER AS n_top, (count(*) FILTER (predicted_place <= k))::INTEGER AS n_hits,
       n_hits / n_top AS accuracy
FROM (SELECT *, unnest([10, 100]) AS k FROM placed) WHERE true_place <= k GROUP BY run_name, model, k"""

ERROR_BY_SEGMENT = f"""
WITH kinds AS (SELECT card_id, rarity, set_name, if(contains(type_line, 'Creature'), 'creature', 'other') AS kind
               FROM cards)
SELECT run_name, model, dimension, coalesce(label, 'None') AS segment, count(*) AS n_test,
       sqrt(avg(miss * miss)) AS rmse, avg(log_miss * log_miss) AS msle, avg(log_miss) AS bias_log
FROM (SELECT *, unnest(['rarity', 'set_name', 'kind']) AS dimension, unnest([rarity, set_name, kind]) AS label
      FROM ({FINAL_TEST_ROWS}) LEFT JOIN kinds USING (card_id))
GROUP BY ALL"""

MODEL_HEAD_TO_HEAD = f"""
WITH final AS ({FINAL_TEST_ROWS})
SELECT run_name, model_a, model_b, count(*) AS n_cards, count(*) FILTER (d < -1e-12) AS a_wins,
       count(*) FILTER (d > 1e-12) AS b_wins, avg(d) AS mean_diff, stddev_samp(d) / sqrt(count(*)) AS std_error
FROM (SELECT run_name, a.model AS model_a, b.model AS model_b, a.log_miss ** 2 - b.log_miss ** 2 AS d
      FROM final a JOIN final b USING (run_name, card_id) WHERE a.model < b.model)
GROUP BY ALL"""
