"""The linear price model."""

from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit

from cardworth.models.spec import FeatureSpec
from cardworth.sources.model_tables import (
    get_current_version,
    load_model_table,
    new_version,
    save_model_table,
)

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """Coefficients for the unscaled features, plus an intercept. ``terms`` is empty if the training set was empty."""

    spec: FeatureSpec
    terms: dict[str, float]
    n_train: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model and its feature spec from a model folder."""
        folder = get_current_version(spark, folder).folder
        coefficients = load_model_table(spark, folder, "coefficients").to_pydict()
        terms = dict(
            zip(coefficients["term"], coefficients["coefficient"], strict=True)
        )
        return cls(
            FeatureSpec.load(spark, folder),
            terms,
            max(coefficients["n_train"], default=0),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the ``coefficients`` and ``feature_specs`` tables, replacing any existing model."""
        columns = {
            "term": list(self.terms),
            "coefficient": list(self.terms.values()),
            "n_train": [self.n_train] * len(self.terms),
        }
        with new_version(spark, folder, "linear") as version:
            save_model_table(spark, version, "coefficients", pa.table(columns))
            self.spec.save(spark, version)

    def prediction(self) -> Column:
        """Return the predicted log price column for encoded cards, or null if the model has no terms."""
        if not self.terms:
            return lit(None).cast("double")
        return sum(
            (col(name) * self.terms[name] for name in self.spec.names),
            lit(self.terms[INTERCEPT]),
        )
