"""Feature distributions and measures of each feature's association with price."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from cardworth.functions.cards import category_label, log_price
from cardworth.functions.metrics import equal_width_bucket
from cardworth.functions.text import tokenize_with_domain_terms
from cardworth.operators.joins import Lookup
from cardworth.operators.ranking import magnitude_bucket, with_cumulative_count
from cardworth.runtime import checkpoint, create_local_df


def compute_histograms(
    df: DataFrame, columns: Sequence[str], num_buckets: int = 20
) -> DataFrame:
    """Count train and test rows in equal-width buckets over each column's range, including empty buckets."""
    min_values, max_values = df.agg(
        array(*map(F.min, columns)), array(*map(F.max, columns))
    ).first()
    bucket_edges = [
        (
            col_index,
            name,
            bucket,
            low + bucket * (high - low) / num_buckets,
            low + (bucket + 1) * (high - low) / num_buckets,
        )
        for col_index, (name, low, high) in enumerate(
            zip(columns, min_values, max_values, strict=True)
        )
        if low is not None
        for bucket in range(num_buckets)
    ]
    low, high = (
        get(lit(bounds).cast("array<double>"), "slot")
        for bounds in (min_values, max_values)
    )
    values_df = df.select("split", posexplode(array(*columns)).alias("slot", "value"))
    counts_df = values_df.groupBy(
        "slot", equal_width_bucket(col("value"), low, high, num_buckets).alias("bucket")
    ).agg(
        *(
            count_if(col("split") == split).alias(f"n_{split}")
            for split in ("train", "test")
        )
    )
    schema = "slot int, feature string, bucket int, low_edge double, high_edge double"
    histogram_df = (
        create_local_df(df.sparkSession, bucket_edges, schema)
        .join(counts_df, ["slot", "bucket"], "left")
        .fillna(0)
    )
    return histogram_df.select(
        "feature", "bucket", "low_edge", "high_edge", "n_train", "n_test"
    )


def compute_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson and exact Spearman correlation of each feature with the label.

    Only distinct values are ranked, weighted by their row counts, so a heavily repeated value
    reduces the work instead of causing skew.
    """
    df = checkpoint(df.select("card_id", *features, "label"))
    labels_df = _with_centred_rank(
        df.groupBy(col("label").alias("value")).agg(count("*").alias("weight")), []
    )
    label_ranks_df = labels_df.select(
        col("value").alias("label"), col("rank").alias("label_rank")
    )
    ranked_df = Lookup(label_ranks_df, ["label"]).onto(df)
    means = df.agg(*(avg(name).alias(name) for name in [*features, "label"])).first()
    feature_values = ranked_df.withColumn("label", col("label") - means["label"])
    feature_values = feature_values.unpivot(
        ["label", "label_rank"], list(features), "feature", "value"
    ).groupBy("feature", "value")
    power_sums = [
        F.sum(col(name) ** power).alias(f"{name}_{power}")
        for name in ("label", "label_rank")
        for power in (1, 2)
    ]
    feature_values = _with_centred_rank(
        checkpoint(feature_values.agg(count("*").alias("weight"), *power_sums)),
        ["feature"],
    )

    def correlation(centred_feature: Column, label_col: str) -> Column:
        denominator = sqrt(F.sum(col("weight") * centred_feature**2)) * sqrt(
            F.sum(f"{label_col}_2")
        )
        has_variance = (count("*") > 1) & (F.sum("label_rank_2") > 0)
        return when(
            has_variance,
            try_divide(F.sum(centred_feature * col(f"{label_col}_1")), denominator),
        )

    means_df = create_local_df(
        df.sparkSession,
        [(name, means[name]) for name in features],
        "feature string, mean double",
    )
    correlations_df = (
        feature_values.join(broadcast(means_df), "feature")
        .groupBy("feature")
        .agg(
            F.sum("weight").alias("n_cards"),
            correlation(col("value") - col("mean"), "label").alias("pearson"),
            correlation(col("rank"), "label_rank").alias("spearman"),
        )
    )
    return (
        means_df.select("feature")
        .join(correlations_df, "feature", "left")
        .fillna({"n_cards": 0})
    )


def _with_centred_rank(
    value_counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``rank``: the average rank of the rows tied at each value, minus the group's mean rank."""
    cumulative_df = with_cumulative_count(
        value_counts_df.withColumn("slice", magnitude_bucket("value")),
        group_cols,
        ["value"],
    )
    return cumulative_df.withColumn(
        "rank", col("rows_before") + (col("weight") - col("total_rows")) / 2
    )


def compute_keyword_lift(gold_df: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Compute the mean log price with and without each symbol or keyword, and its rarity-adjusted lift.

    Every card is also counted under a null token, so the same shuffle produces the baseline totals.
    """
    matched_keywords = array_intersect(
        tokenize_with_domain_terms("oracle_text", keywords),
        lit(list(keywords)).cast("array<string>"),
    )
    card_tokens_df = gold_df.where(col("price_usd") >= 0).select(
        category_label("rarity").alias("rarity"),
        log_price().alias("label"),
        explode(array_append(matched_keywords, lit(None).cast("string"))).alias(
            "token"
        ),
    )
    stats_df = card_tokens_df.groupBy("rarity", "token").agg(
        count("*").alias("n_cards"), F.sum("label").alias("total")
    )
    n_cards, total = col("n_cards"), col("total")

    def get_baseline(value: Column, *partition_cols: str) -> Column:
        """Return ``value`` from the null-token row. Each window partition holds at most one row per keyword."""
        return F.max(when(isnull("token"), value)).over(
            Window.partitionBy(*partition_cols)
        )

    stats_df = stats_df.withColumn(
        "expected", n_cards * get_baseline(total / n_cards, "rarity")
    )
    all_tokens_df = create_local_df(
        gold_df.sparkSession,
        [(token, 0) for token in keywords],
        "token string, n_cards bigint",
    )
    token_stats = stats_df.unionByName(all_tokens_df, allowMissingColumns=True).groupBy(
        "token"
    )
    token_stats = token_stats.agg(
        *(F.sum(name).alias(name) for name in ("n_cards", "total", "expected"))
    ).fillna({"total": 0})
    return token_stats.select(
        "token",
        n_cards,
        try_divide(total, n_cards).alias("mean_with"),
        try_divide(get_baseline(total) - total, get_baseline(n_cards) - n_cards).alias(
            "mean_without"
        ),
        try_divide(total - col("expected"), n_cards).alias("net_lift"),
    ).where(col("token").isNotNull())
