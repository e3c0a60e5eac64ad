import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from meterflow.models.power import PowerModel
from meterflow.operators.lookback import build_history_blocks, split_series
from meterflow.plans.power_samples_sql import LOOKBACK_WINDOWS
from tests.support import collect_column


def test_predictions_are_independent_of_batch_size_and_position():
    rng = np.random.default_rng(0)
    model = PowerModel(rng.normal(0, 0.3, PowerModel.zeros(units=100).weights.shape))
    values = rng.random(40)
    for start in range(10):
        assert (
            len(
                {
                    value
                    for count in (1, 7, 301)
                    for value in model.predict(values, np.full(count, start))
                }
            )
            == 1
        )


def test_prediction_is_null_for_invalid_history(spark):
    histories = enumerate(
        [[0.5] * 29, None, [0.5] * 30, [None] + [0.5] * 29, [0.5] * 31]
    )
    scored_df = PowerModel.zeros(units=2).transform(
        spark.createDataFrame(histories, "id int, history array<double>")
    )
    assert collect_column(scored_df, "prediction", "id") == [None, None, 0, None, None]


def measure_peak_bytes(fn):
    tracemalloc.start()
    try:
        fn()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_forecast_peak_memory_stays_close_to_output_size():
    rng = np.random.default_rng(0)
    model = PowerModel(rng.normal(0, 0.3, PowerModel.zeros(units=2).weights.shape))
    blocks = pa.array(
        [rng.random(length) for length in [1054, 0, 1054, 30, 1054, 31, 1054] * 200]
    )
    forecasts = model.forecast_lists(blocks)
    assert forecasts == pa.concat_arrays(
        [model.forecast_lists(blocks[i : i + 1]) for i in range(len(blocks))]
    )
    assert (
        measure_peak_bytes(lambda: model.forecast_lists(blocks))
        < 1.3 * forecasts.nbytes
    )


@pytest.mark.parametrize("readings", [20, 158, 2600])
def test_predict_blocks_limits_input_length_and_predicts_every_sample(spark, readings):
    class MemoryLimitedModel(PowerModel):
        def forecast_lists(self, scaled):
            if len(scaled.flatten()) > 128 * len(scaled):
                raise MemoryError(
                    "A full batch of lists this long takes more than ten megabytes."
                )
            return super().forecast_lists(scaled)

    series = split_series(
        spark.range(readings).selectExpr(
            "id AS reading_id",
            "1L AS meter_id",
            "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, int(id)) AS ts",
            "sin(id / 5) AS power_kw",
        )
    )
    model = MemoryLimitedModel(
        np.random.default_rng(0).normal(0, 0.3, PowerModel.zeros(units=2).weights.shape)
    )
    forecasts = (
        model.predict_blocks(build_history_blocks(series))
        .toArrow()
        .sort_by("reading_id")
        .to_pandas()
    )
    assert forecasts.reading_id.is_unique and len(forecasts) == readings - 2
    power = np.sin(np.arange(readings) / 5)
    for _, group in forecasts.groupby("split"):
        expected = (
            model.predict(group.scaled.to_numpy(), np.arange(len(group) - 30))
            * np.ptp(power)
            + power.min()
        )
        assert group.predicted_kw[:30].isna().all()
        assert group.predicted_kw[30:].to_numpy() == pytest.approx(expected, abs=1e-12)
