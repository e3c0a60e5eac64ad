"""Batch scoring jobs that apply a saved next-minute model to the archive."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterflow.functions.dates import timestamp_ntz_literal
from meterflow.models.power import PowerModel
from meterflow.operators.evaluation import power_metrics
from meterflow.operators.lookback import (
    LOOK_BACK,
    forecast_month,
    has_history,
    build_history_blocks,
    split_series,
)
from meterflow.operators.readings import default_month
from meterflow.operators.sample_blocks import build_sample_blocks
from meterflow.operators.scaling import fit_bounds
from meterflow.operators.splits import is_test
from meterflow.plans.inputs import Inputs
from meterflow.sources.scratch import materialize, scratch_scope
from meterflow.sources.store import Outputs

_SAMPLE = ["reading_id", "meter_id", "ts"]


def predict_next_minute(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Predict power in kW for every reading with 30 preceding readings in its meter's train or test split."""
    inputs = Inputs(spark, data_dir, prepared_dir)
    forecasts = _build_forecasts(inputs, inputs.power_model(model_path))
    return forecasts.select(*_SAMPLE, "split", "actual_kw", "predicted_kw", "error_kw")


def next_minute_metrics(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Compute each meter's train and test error in kW for the model and a naive last-value baseline."""
    inputs = Inputs(spark, data_dir, prepared_dir)
    return power_metrics(
        _build_forecasts(inputs, inputs.power_model(model_path)), ["meter_id", "split"]
    )


def first_test_predictions(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    steps: int = 200,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Return each meter's first ``steps`` test predictions for comparing actual and predicted power."""
    inputs = Inputs(spark, data_dir, prepared_dir)
    model = inputs.power_model(model_path)
    step = col("position") - LOOK_BACK
    first_test_rows = split_series(
        inputs.stored_readings(), inputs.prepared_bounds()
    ).filter(is_test() & (step < steps))
    forecasts = model.predict_blocks(build_history_blocks(first_test_rows)).filter(
        has_history()
    )
    return forecasts.select(
        "meter_id",
        step.cast("int").alias("step"),
        "reading_id",
        "ts",
        "actual_kw",
        "predicted_kw",
    )


def month_next_minute_backtest(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    month: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Backtest the model on one archived month by simulating live scoring, including warm-up.

    ``month`` is formatted as ``yyyy-MM`` and defaults to the archive's second-to-last month.
    """
    inputs = Inputs(spark, data_dir, prepared_dir)
    model = inputs.power_model(model_path)
    readings = (
        inputs.prepared("minute_series") if prepared_dir else inputs.stored_readings()
    )
    bounds = inputs.prepared_bounds() if prepared_dir else fit_bounds(readings)
    # An empty archive has no default month; any placeholder month yields an empty result.
    return forecast_month(
        readings,
        bounds,
        model.predict_blocks,
        month or default_month(readings) or "1970-01",
    )


@scratch_scope()
def append_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
    first_run_before: str = "2024-07-01",
    second_run_from: str = "2024-06-01",
    run_name: str = "",
) -> DataFrame:
    """Append two scoring runs to ``prediction_history``. Predictions from overlapping runs are not deduplicated.

    Run numbers continue from those in the table. Appends are idempotent: a run with the same model, dates and
    ``run_name`` as an earlier one is treated as a retry. Pass a new ``run_name`` to rescore the same dates.
    """
    inputs = Inputs(spark, data_dir)
    model = inputs.power_model(model_path)
    forecasts = materialize(
        _build_forecasts(inputs, model).select(*_SAMPLE, "actual_kw", "predicted_kw")
    )
    history = Outputs(spark, out_dir).table("prediction_history")
    run_filters = {
        f"before {first_run_before}": col("ts")
        < timestamp_ntz_literal(first_run_before),
        f"from {second_run_from}": col("ts") >= timestamp_ntz_literal(second_run_from),
    }
    for date_range, predicate in run_filters.items():
        label = hashlib.sha256(
            f"{run_name} {date_range}".encode() + model.weights.tobytes()
        ).hexdigest()
        history.append(
            forecasts.filter(predicate).select(
                lit(len(history.labels()) + 1).alias("run_no"), "*"
            ),
            label,
        )
    return history.read()


def _build_forecasts(inputs: Inputs, model: PowerModel) -> DataFrame:
    blocks = build_sample_blocks(inputs.stored_readings(), inputs.prepared_bounds())
    return model.predict_blocks(blocks).filter(has_history())
