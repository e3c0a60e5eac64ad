from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from meterflow.errors import InvalidModelError, MissingModelError
from meterflow.models import saved
from meterflow.models.anomaly import AnomalyModel
from meterflow.models.energy import EnergyModel
from meterflow.models.power import PowerModel
from meterflow.operators.features import WEATHER_FEATURES
from meterflow.operators.readings import slice_month
from meterflow.plans.inputs import Inputs
from tests.support import crash_before_commit


@pytest.mark.parametrize(
    ("kind", "model_class"),
    [("energy", EnergyModel), ("anomaly", AnomalyModel), ("power", PowerModel)],
)
def test_load_after_interrupted_save_raises_missing_model_error(
    spark, odd_fleet, tmp_path, kind, model_class
):
    model = model_class.load(spark, Inputs(spark, odd_fleet).model_path(kind))
    path = str(tmp_path / "model.parquet")
    with crash_before_commit("model.parquet", "full"):
        model.save(spark, path)
    for missing_path in (path, str(tmp_path / "nowhere")):
        with pytest.raises(MissingModelError, match=f"The {kind} model was not found"):
            model_class.load(spark, missing_path)


def test_rejects_invalid_models(spark, odd_fleet, monkeypatch):
    inputs = Inputs(spark, odd_fleet)
    for wrong_kind in ("power", "anomaly"):
        with pytest.raises(InvalidModelError, match="does not hold the energy model"):
            inputs.energy_model(inputs.model_path(wrong_kind))
    with pytest.raises(InvalidModelError, match="is served"):
        inputs.energy_model().require_features(WEATHER_FEATURES[::-1])
    monkeypatch.setattr(saved, "MAX_MEMBERS", 28)
    with pytest.raises(InvalidModelError, match="1 to 28 rows"):
        inputs.energy_model()
