"""Test persistence of untrained models and handling of invalid model directories.

Persistence of trained models is covered by each classifier's tests.
"""

import pytest

from hourahead.llm.kernels.compression import QualityModel
from hourahead.llm.kernels.language import LanguageModel
from hourahead.llm.saved_models import load_model, save_model
from hourahead.llm.toxicity import ToxicityModel


@pytest.mark.parametrize(
    "model", [LanguageModel(), QualityModel(0.25), ToxicityModel(0.75)]
)
def test_untrained_model_round_trip(spark, tmp_path, model):
    save_model(spark, model, f"{tmp_path}/model")
    assert load_model(spark, f"{tmp_path}/model") == model


def test_save_rejects_existing_directory_and_load_rejects_incomplete_directory(
    spark, tmp_path
):
    with pytest.raises(FileExistsError):
        save_model(spark, LanguageModel(), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
