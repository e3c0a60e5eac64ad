"""Jobs that forecast 30-day energy consumption with a saved model and evaluate the forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterflow.functions.measures import energy_error
from meterflow.models import energy
from meterflow.operators import backtests, evaluation
from meterflow.operators.features import training_table_weather
from meterflow.operators.resample import get_recent_months
from meterflow.operators.splits import WEATHER_HOLDOUT_DAYS, holdout_by_time, is_test
from meterflow.plans.inputs import Inputs
from meterflow.sources.scratch import materialize
from meterflow.sources.store import Outputs


def score_forecast_requests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict the next 30 days' kWh for each forecast request; null if its features are incomplete."""
    inputs = Inputs(spark, data_dir)
    scored = inputs.energy_model(model_path).transform(inputs.requests())
    return scored.select("request_id", "meter_id", "origin_day", "predicted_kwh")


def align_requests_with_actuals(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Join each requested forecast to the meter's actual consumption over the forecast horizon."""
    forecasts = score_forecast_requests(spark, data_dir, model_path)
    aligned = evaluation.align_predictions(
        forecasts, Inputs(spark, data_dir).daily(), "request_id"
    )
    return aligned.select(*forecasts.columns, "actual_kwh", "error_kwh")


def latest_forecast_30d(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Forecast the 30 days after each meter's latest day and write the result to ``latest_forecasts``."""
    inputs = Inputs(spark, data_dir, prepared_dir)
    forecasts = backtests.latest_forecast(
        inputs.daily_with_weather(), inputs.energy_model(model_path).transform
    )
    return Outputs(spark, out_dir).write("latest_forecasts", forecasts)


def available_months(
    spark: SparkSession, data_dir: str, prepared_dir: str | None = None
) -> DataFrame:
    """List the recent months that can be forecast or replayed for each meter, and flag the default."""
    months = get_recent_months(
        Inputs(spark, data_dir, prepared_dir).daily_with_weather()
    )
    return months.select("meter_id", "month", "is_default")


def month_backtest(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Forecast each recent month's kWh from the last day of the previous month and compare with actuals."""
    inputs = Inputs(spark, data_dir, prepared_dir)
    model = inputs.energy_model(model_path)
    return backtests.month_backtest(
        materialize(inputs.daily_with_weather()), model.transform
    )


def predict_30d(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score every labelled day, including the actual kWh and a naive baseline (the trailing 30-day total)."""
    inputs = Inputs(spark, data_dir)
    return (
        inputs.energy_model(model_path)
        .transform(_build_labelled_days(inputs))
        .select(
            "meter_id",
            "day",
            "split",
            col("target_kwh").alias("actual_kwh"),
            "predicted_kwh",
            col("rolling_30_sum").alias("naive_kwh"),
            energy_error(col("target_kwh"), col("predicted_kwh")).alias("error_kwh"),
        )
    )


def regression_metrics(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Report MAE, RMSE and R-squared for the saved model and the naive baseline, per meter and split."""
    model_names = {"predicted_kwh": "saved", "naive_kwh": "naive"}
    scored = predict_30d(spark, data_dir, model_path).withColumnsRenamed(model_names)
    forecasts = scored.unpivot(
        ["meter_id", "split", "actual_kwh"],
        list(model_names.values()),
        "model",
        "predicted_kwh",
    )
    return evaluation.regression_metrics(
        forecasts, ["meter_id", "split", "model"]
    ).withColumnRenamed("rows", "days")


def reconcile_totals(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compare each meter's actual kWh over its test period with the total implied by the forecasts."""
    return evaluation.reconcile_totals(
        *_build_test_forecasts_and_daily(Inputs(spark, data_dir), model_path)
    )


def reconcile_last_30(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compare actual and forecast kWh over each meter's last 30 test rows."""
    return evaluation.reconcile_last_n(
        *_build_test_forecasts_and_daily(Inputs(spark, data_dir), model_path)
    )


def feature_importance(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Rank the saved model's features by how often its trees split on them."""
    return energy.feature_importance(
        spark, model_path or Inputs(spark, data_dir).model_path("energy")
    )


def boosting_learning_curve(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute the saved model's error after each boosting round, until early stopping would end training."""
    inputs = Inputs(spark, data_dir)
    return inputs.energy_model(model_path).learning_curve(_build_labelled_days(inputs))


def _build_labelled_days(inputs: Inputs, daily: DataFrame | None = None) -> DataFrame:
    return holdout_by_time(
        training_table_weather(inputs.daily_with_weather(daily)), WEATHER_HOLDOUT_DAYS
    )


def _build_test_forecasts_and_daily(
    inputs: Inputs, model_path: str | None
) -> tuple[DataFrame, DataFrame]:
    model = inputs.energy_model(model_path)
    daily = materialize(inputs.daily())
    return model.transform(_build_labelled_days(inputs, daily).filter(is_test())), daily
