"""Rules text tokenization: word tokens, vocabularies, fixed-length model input and truncation statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_repeat,
    asc,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    posexplode_outer,
    row_number,
)

from cardworth.functions.cards import category_label
from cardworth.functions.text import tokenize_with_domain_terms, isolate_from_codegen
from cardworth.models.tokenizer import END, PAD, START, UNKNOWN, Tokenizer
from cardworth.operators.ranking import order_statistics, quantile_rank
from cardworth.runtime import checkpoint, create_local_df


def with_word_tokens(cards_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Split the rules text into word and keyword ``tokens``, and add the total and domain token counts."""
    tokens_df = cards_df.withColumn(
        "tokens",
        isolate_from_codegen(
            tokenize_with_domain_terms("oracle_text", tokenizer.added)
        ),
    )
    domain_tokens = F.filter("tokens", lambda token: token.isin(tokenizer.added))
    return tokens_df.withColumns(
        {"n_tokens": F.size("tokens"), "n_domain": F.size(domain_tokens)}
    )


def vocabulary(
    cards_df: DataFrame, tokenizer: Tokenizer, size: int = 30_000
) -> DataFrame:
    """Return the ``size`` most frequent tokens with their occurrence count, card count and in-vocabulary flag."""
    # Append each card's distinct tokens to its tokens so one partial aggregation counts both occurrences and cards.
    tokens_df = cards_df.select(
        tokenize_with_domain_terms("oracle_text", tokenizer.added).alias("tokens")
    )
    combined_tokens = concat("tokens", array_distinct("tokens"))
    exploded_df = tokens_df.select(
        F.size("tokens").alias("length"), combined_tokens.alias("both")
    ).select("length", posexplode_outer("both").alias("position", "token"))
    is_occurrence = col("position") < col("length")
    counts = exploded_df.where(col("token").isNotNull()).groupBy("token")
    counts = counts.agg(
        count_if(is_occurrence).alias("n_uses"),
        count_if(~is_occurrence).alias("n_cards"),
    )
    order = [desc("n_uses"), asc("token")]
    top_df = (
        counts.orderBy(*order)
        .limit(size)
        .withColumn("place", row_number().over(Window.orderBy(*order)))
    )
    known_tokens_df = create_local_df(
        cards_df.sparkSession,
        [(token, True) for token in tokenizer.tokens],
        "token string, known boolean",
    )
    flagged_df = top_df.join(broadcast(known_tokens_df), "token", "left").fillna(
        {"known": False}
    )
    return flagged_df.select("token", "place", "n_uses", "n_cards", "known")


def with_fixed_length_input(
    cards_df: DataFrame, tokenizer: Tokenizer, length: int | None = None
) -> DataFrame:
    """Add the ``input_ids``, ``attention_mask`` and ``truncated`` columns.

    IDs are wrapped in start and end tokens and padded or truncated to ``length`` (default: ``tokenizer.max_length``).
    """
    max_tokens = (length or tokenizer.max_length) - 2
    num_tokens = least(F.size("token_ids"), lit(max_tokens))
    start_token = array(tokenizer.id_of(START))
    end_token = array(tokenizer.id_of(END))
    padding = array_repeat(tokenizer.id_of(PAD), max_tokens - num_tokens)
    encoded_cols = {
        "input_ids": concat(
            start_token, F.slice("token_ids", 1, max_tokens), end_token, padding
        ),
        "attention_mask": concat(
            array_repeat(lit(1), num_tokens + 2),
            array_repeat(lit(0), max_tokens - num_tokens),
        ),
        "truncated": F.size("token_ids") > max_tokens,
    }
    return (
        cards_df.withColumn("token_ids", tokenizer.token_ids())
        .withColumns(encoded_cols)
        .drop("token_ids")
    )


def summarize_token_lengths(
    cards_df: DataFrame, tokenizer: Tokenizer, length: int | None = None
) -> DataFrame:
    """Compute per-set statistics on token counts, truncation at ``length`` and unknown tokens."""
    tokenized_df = cards_df.select(
        category_label("set_name").alias("set_name"), tokenizer.token_ids().alias("ids")
    )
    num_unknown = F.size("ids") - F.size(array_remove("ids", tokenizer.id_of(UNKNOWN)))
    by_length = tokenized_df.groupBy("set_name", F.size("ids").alias("tokens"))
    by_length = checkpoint(
        by_length.agg(count("*").alias("weight"), F.sum(num_unknown).alias("n_unknown"))
    )
    num_tokens = col("tokens")
    num_cards = col("weight")
    num_dropped_tokens = greatest(
        col("tokens") - ((length or tokenizer.max_length) - 2), lit(0)
    )
    set_stats_df = by_length.groupBy("set_name").agg(
        F.sum(num_cards).alias("n_cards"),
        F.sum(num_cards * (num_tokens == 0).cast("int")).alias("n_empty"),
        F.sum(num_cards * (num_dropped_tokens > 0).cast("int")).alias("n_truncated"),
        F.sum(num_cards * num_tokens).alias("n_tokens"),
        F.sum(num_cards * num_dropped_tokens).alias("n_lost"),
        F.sum("n_unknown").alias("n_unknown"),
    )
    ranks = {"p95_length": quantile_rank(19, 20), "max_length": quantile_rank(1, 1)}
    return set_stats_df.join(
        order_statistics(by_length, ["set_name"], "tokens", ranks), "set_name"
    )
