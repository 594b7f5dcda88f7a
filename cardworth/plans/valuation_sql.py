"""DuckDB SQL reference queries for scoring cards with the saved tree ensembles."""

from cardworth.plans.preparation_sql import SCORING_INPUTS

_LEAVES = f"""
WITH RECURSIVE inputs AS MATERIALIZED ({SCORING_INPUTS}),
walk (card_id, model, tree_no, node_no) AS (
    SELECT card_id, model, tree_no, node_no
    FROM (SELECT card_id, 0 AS node_no FROM inputs) JOIN tree_nodes USING (node_no)
    UNION ALL
    SELECT card_id, model, tree_no, if(features[slot + 1] <= threshold, left_no, right_no)
    FROM walk JOIN tree_nodes USING (model, tree_no, node_no)
              JOIN feature_specs USING (feature) JOIN inputs USING (card_id)
)
SELECT model, tree_no, card_id, price_usd, held_out, tree_weight * leaf_value AS share
FROM walk JOIN tree_nodes USING (model, tree_no, node_no) JOIN inputs USING (card_id) WHERE left_no = -1"""

TREE_BATCH_PREDICT = f"""
SELECT model, card_id, price_usd, sum(share) AS pred_log, exp(sum(share)) - 1 AS pred_usd
FROM ({_LEAVES}) GROUP BY ALL"""

BOOSTING_EVAL_CURVE = f"""
WITH errors AS (
    SELECT tree_no, held_out, sum(share) OVER (PARTITION BY card_id ORDER BY tree_no) - ln(1 + price_usd) AS miss
    FROM ({_LEAVES}) WHERE model = 'boosted_trees' AND price_usd >= 0
)
SELECT tree_no, count(*) FILTER (held_out) AS n_test, count(*) FILTER (NOT held_out) AS n_rest,
       sqrt(avg(miss * miss) FILTER (held_out)) AS test_rmse_log,
       sqrt(avg(miss * miss) FILTER (NOT held_out)) AS rest_rmse_log
FROM (SELECT DISTINCT tree_no FROM tree_nodes WHERE model = 'boosted_trees') LEFT JOIN errors USING (tree_no)
GROUP BY tree_no"""

MISPRICED_CARDS = f"""
WITH gaps AS (
    SELECT coalesce(set_name, 'None') AS set_name, card_id, name, price_usd, pred_usd,
           pred_usd - price_usd AS gap_usd, round(gap_usd, 6) AS gap, if(gap > 0, 'cheap', 'dear') AS side
    FROM ({TREE_BATCH_PREDICT}) JOIN cards USING (card_id) WHERE model = 'boosted_trees' AND price_usd >= 0
)
SELECT set_name, side,
       (row_number() OVER (PARTITION BY set_name, side ORDER BY abs(gap) DESC, card_id))::INTEGER AS place,
       card_id, name, price_usd, pred_usd, gap_usd
FROM gaps WHERE gap <> 0 QUALIFY place <= 10"""
