"""Save and load trained classifiers so that later crawls are scored consistently.

A model is a directory on any filesystem Spark can write to. Parameters are stored as JSON, never
pickled, so loading executes no code. `model.json` is written last and acts as the commit marker.
"""

import json
from base64 import b64decode, b64encode
from dataclasses import asdict

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import SparkSession

from hourahead.llm.kernels.abuse import Lexicon
from hourahead.llm.kernels.compression import Calibration, DictionaryPair, QualityModel
from hourahead.llm.kernels.gru import Network
from hourahead.llm.kernels.language import LanguageModel
from hourahead.llm.toxicity import ToxicityModel
from hourahead.storage import files

Model = LanguageModel | QualityModel | ToxicityModel

_PARAMS_FILE = "model.json"


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model to a new directory. Raises `FileExistsError` if `path` already exists."""
    if files.exists(spark, path):
        raise FileExistsError(path)
    match model:
        case LanguageModel():
            params = {"language": asdict(model)}
        case QualityModel():
            params = {"quality": asdict(model)}
        case ToxicityModel():
            params = {"toxicity": _save_toxicity(model, path)}
        case _:
            raise TypeError(f"cannot save a {type(model).__name__}")
    files.write_text_atomically(
        spark, f"{path}/{_PARAMS_FILE}", json.dumps(params, default=_to_json_value)
    )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by `save_model`. It reproduces the original scores exactly."""
    match json.loads(files.read_text(spark, f"{path}/{_PARAMS_FILE}") or "{}"):
        case {"language": params}:
            return _load_language(**params)
        case {"quality": params}:
            calibrated_pairs = (
                _load_calibrated_pair(*entry) for entry in params["judges"]
            )
            return QualityModel(params["share_good"], tuple(calibrated_pairs))
        case {"toxicity": params}:
            return _load_toxicity(path, **params)
    raise FileNotFoundError(f"no complete model at {path}")


def _to_json_value(value: bytes | np.ndarray) -> str | list:
    return b64encode(value).decode() if isinstance(value, bytes) else value.tolist()


def _load_language(languages: list[str], network: list | None) -> LanguageModel:
    weights = network and Network(*(np.array(array, np.float32) for array in network))
    return LanguageModel(tuple(languages), weights)


def _load_calibrated_pair(
    pair: dict, calibration: dict
) -> tuple[DictionaryPair, Calibration]:
    return (
        DictionaryPair(b64decode(pair["bad"]), b64decode(pair["good"])),
        Calibration(
            calibration["usual_density"],
            np.array(calibration["weights"]),
            calibration["bias"],
        ),
    )


def _save_toxicity(model: ToxicityModel, path: str) -> dict:
    """Save the MLlib models and return the remaining parameters for JSON serialisation."""
    has_trees = model.trees is not None
    if has_trees:
        model.trees.save(f"{path}/trees")
        model.calibration.save(f"{path}/calibration")
    return {
        "share_toxic": model.share_toxic,
        "has_trees": has_trees,
        **asdict(model.lexicon),
    }


def _load_toxicity(
    path: str, share_toxic: float, has_trees: bool, sure: list[str], likely: list[str]
) -> ToxicityModel:
    lexicon = Lexicon(tuple(sure), tuple(likely))
    if not has_trees:
        return ToxicityModel(share_toxic, lexicon)
    trees = GBTClassificationModel.load(f"{path}/trees")
    calibration = IsotonicRegressionModel.load(f"{path}/calibration")
    return ToxicityModel(share_toxic, lexicon, trees, calibration)
