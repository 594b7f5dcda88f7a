"""The fitted preprocessing of a model: feature order, rarity encoder and scaler."""

from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, isnotnull, isnull, lit, when
from pyspark.sql.types import IntegralType

from cardworth.functions.cards import category_label, is_finite
from cardworth.runtime import create_local_df
from cardworth.sources.model_tables import load_model_table, save_model_table

# Encode up to this many classes with a CASE WHEN expression; above that, use a broadcast join.
_MAX_LITERAL_CLASSES = 64


@dataclass(frozen=True)
class FeatureSpec:
    """Maps gold columns to model inputs. Rarity is label-encoded as its index in ``classes``."""

    names: tuple[str, ...]
    classes: tuple[str, ...]
    centers: tuple[float, ...]
    spreads: tuple[float, ...]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Read the ``feature_specs`` table of a model folder."""
        specs = (
            load_model_table(spark, folder, "feature_specs").sort_by("slot").to_pydict()
        )
        classes = specs["classes"][specs["feature"].index("rarity")]
        return cls(
            tuple(specs["feature"]),
            tuple(classes),
            tuple(specs["center"]),
            tuple(specs["spread"]),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the ``feature_specs`` table of a model folder."""
        columns = {
            "feature": self.names,
            "slot": range(len(self.names)),
            "center": self.centers,
            "spread": self.spreads,
            "classes": [
                self.classes if name == "rarity" else () for name in self.names
            ],
        }
        save_model_table(spark, folder, "feature_specs", pa.table(columns))

    def with_rarity_code(self, cards_df: DataFrame) -> DataFrame:
        """Add ``rarity_code``, which is null for rarities not seen during fitting."""
        if len(self.classes) <= _MAX_LITERAL_CLASSES:
            code = lit(None).cast("int")
            for index, name in enumerate(self.classes):
                code = (code if index else F).when(
                    category_label("rarity") == name, index
                )
            return cards_df.withColumn("rarity_code", code)
        codes_df = create_local_df(
            cards_df.sparkSession,
            enumerate(self.classes),
            "rarity_code int, rarity_class string",
        )
        return cards_df.join(
            broadcast(codes_df), category_label("rarity") == col("rarity_class"), "left"
        ).drop("rarity_class")

    def encode(self, cards_df: DataFrame) -> DataFrame:
        """Encode the feature columns as doubles and add a ``problem`` column.

        ``problem`` is null for valid rows, and otherwise ``unknown_rarity`` or ``incomplete``.
        """
        numeric_cols = [name for name in self.names if name != "rarity"]
        checks = [
            (
                isnotnull(name)
                if isinstance(cards_df.schema[name].dataType, IntegralType)
                else is_finite(name)
            )
            for name in numeric_cols
        ]
        is_complete = reduce(and_, checks, lit(True))
        problem = when(isnull("rarity_code"), "unknown_rarity").when(
            ~is_complete, "incomplete"
        )
        double_cols = {name: col(name).cast("double") for name in numeric_cols}
        encoded_cols = {
            **double_cols,
            "rarity": col("rarity_code").cast("double"),
            "problem": problem,
        }
        return (
            self.with_rarity_code(cards_df)
            .withColumns(encoded_cols)
            .drop("rarity_code")
        )

    def vector(self) -> Column:
        """Assemble the encoded features into an array column, in slot order."""
        return array(*self.names)

    def scaled(self) -> list[Column]:
        """Return a standardised column for each encoded feature, aliased to the feature name."""
        scaler_params = zip(self.names, self.centers, self.spreads, strict=True)
        return [
            ((col(name) - center) / scale).alias(name)
            for name, center, scale in scaler_params
        ]

    def scaled_vector(self) -> Column:
        """Assemble the standardised features into an array column, in slot order."""
        return array(*self.scaled())
