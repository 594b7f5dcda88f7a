"""DuckDB SQL reference query for the test metrics of the naive mean baselines."""

from cardworth.plans.evaluation_sql import ERRORS, MEASURES
from cardworth.plans.preparation_sql import FEATURE_MATRIX

MEAN_BASELINE = f"""
WITH matrix AS ({FEATURE_MATRIX}),
means AS (
    SELECT *, avg(label) FILTER (split = 'train') OVER () AS overall,
           avg(label) FILTER (split = 'train') OVER (PARTITION BY rarity) AS by_rarity
    FROM matrix
), scored AS (
    SELECT card_id, price_usd, unnest(['global_mean', 'rarity_mean']) AS model,
           unnest([overall, coalesce(by_rarity, overall)]) AS pred_log
    FROM means WHERE split = 'test'
)
SELECT model, (SELECT count(*) FROM matrix WHERE split = 'train') AS n_train, count(card_id) AS n_test, {MEASURES}
FROM (SELECT unnest(['global_mean', 'rarity_mean']) AS model) LEFT JOIN (SELECT *, {ERRORS} FROM scored) USING (model)
GROUP BY model"""
