"""Jobs that prepare numeric card features for training and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from cardworth.functions.cards import category_label
from cardworth.functions.sampling import assign_split
from cardworth.models.spec import FeatureSpec
from cardworth.operators.features import fit_encoder, fit_scaler, encode_scorable_cards
from cardworth.operators.splitting import assign_batches, exact_split
from cardworth.plans.inputs import all_cards, load_encoded_rows, load_gold_rows
from cardworth.runtime import new_work_dir
from cardworth.sources.tables import read_table, table_path, write_table


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: eleven numeric features, the log-price label and a deterministic 80/20 split."""
    encoded_df, spec = load_encoded_rows(spark, data_dir)
    return encoded_df.select("card_id", *spec.names, "price_usd", "label", "split")


def label_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the rarity encoder, then reload it to encode fetched cards and flag unseen classes."""
    output = output or new_work_dir(spark, "encoder")
    fit_encoder(load_gold_rows(spark, data_dir)).save(spark, output)
    spec = FeatureSpec.load(spark, output)
    fetches_df = read_table(spark, data_dir, "card_refreshes").where(
        col("card_id").isNotNull()
    )
    fetches_df = fetches_df.select(
        "fetch_id", "card_id", category_label("rarity").alias("rarity")
    ).distinct()
    diagnostic_cols = {
        "unseen": isnull("rarity_code"),
        "n_classes": lit(len(spec.classes)),
    }
    return spec.with_rarity_code(fetches_df).withColumns(diagnostic_cols)


def standard_scale(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardise every feature of the training table and save the scaler."""
    encoded_df, spec = load_encoded_rows(spark, data_dir)
    spec = fit_scaler(encoded_df, spec)
    spec.save(spark, output or new_work_dir(spark, "scaler"))
    return encoded_df.select("card_id", *spec.scaled())


def train_test_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the gold table with an exact 80/20 split, partitioned into ``split=train`` and ``split=test``."""
    path = table_path(output or new_work_dir(spark, "split"), "split_gold")
    return write_table(
        exact_split(load_gold_rows(spark, data_dir)), path, "split"
    ).select("card_id", "price_usd", "split")


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training table to batches of 32 for three epochs, reshuffling the train split each epoch."""
    return assign_batches(load_encoded_rows(spark, data_dir)[0], epochs=(1, 2, 3))


def scoring_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return feature vectors for every scorable card, and write unscorable cards to a quarantine table."""
    cards_df = all_cards(spark, data_dir)
    spec = FeatureSpec.load(spark, data_dir)
    unscorable_df = spec.encode(cards_df.withColumn("card", struct("*"))).where(
        col("problem").isNotNull()
    )
    quarantine_path = table_path(
        output or new_work_dir(spark, "scoring"), "unscorable_cards"
    )
    write_table(
        unscorable_df.select("card.*", col("problem").alias("reason")), quarantine_path
    )
    is_held_out = coalesce(
        (col("price_usd") >= 0) & (assign_split() == "test"), lit(False)
    )
    return encode_scorable_cards(cards_df, spec).select(
        "card_id",
        spec.vector().alias("features"),
        spec.scaled_vector().alias("scaled"),
        "price_usd",
        is_held_out.alias("held_out"),
    )
