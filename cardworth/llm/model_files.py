"""Save and load fitted classifiers as JSON, so that a model can be trained once and used to score many corpora."""

import json
from dataclasses import is_dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from cardworth.llm.fitting import Schedule
from cardworth.llm.language_id import LanguageConfig, LanguageModel
from cardworth.llm.quality_classifier import QualityModel
from cardworth.llm.toxicity import ExtremeValueLaw, Lexicon, ToxicityModel
from cardworth.runtime import arrow_schema
from cardworth.sources import files
from cardworth.sources.model_tables import get_current_version, new_version

Classifier = ToxicityModel | QualityModel | LanguageModel

_SERIALIZABLE_TYPES = (
    ToxicityModel,
    Lexicon,
    ExtremeValueLaw,
    QualityModel,
    LanguageModel,
    LanguageConfig,
    Schedule,
)
_DESERIALIZERS = {cls.__name__: cls for cls in _SERIALIZABLE_TYPES} | {
    "weights": lambda shape, values: np.array(values, np.float32).reshape(shape),
    "scores": lambda **columns: pa.table(
        columns, schema=arrow_schema("token string, log_odds double")
    ),
}


def save_classifier(spark: SparkSession, model: Classifier, folder: str) -> None:
    """Save a model to ``folder``, atomically replacing any previous version."""
    with new_version(spark, folder, "classifier") as version_dir:
        files.write_bytes(
            spark,
            f"{version_dir}/model.json",
            json.dumps(model, default=_to_json).encode(),
        )


def load_classifier(spark: SparkSession, folder: str) -> Classifier:
    """Load the most recently saved model from ``folder``."""
    path = f"{get_current_version(spark, folder).folder}/model.json"
    files.require_exists(spark, path, "classifier")
    return json.loads(files.read_bytes(spark, path), object_hook=_from_json)


def _to_json(part: Any) -> dict:
    if is_dataclass(part):
        return {"type": type(part).__name__, **vars(part)}
    if isinstance(part, pa.Table):
        return {"type": "scores", **part.to_pydict()}
    return {"type": "weights", "shape": part.shape, "values": part.ravel().tolist()}


def _from_json(fields: dict) -> Any:
    fields = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in fields.items()
    }
    return _DESERIALIZERS[fields.pop("type")](**fields) if "type" in fields else fields
