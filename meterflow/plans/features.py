"""Jobs that build and inspect the 30-day forecaster's features, labels and splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterflow.operators import features, splits
from meterflow.plans.inputs import Inputs
from meterflow.sources.scratch import materialize
from meterflow.sources.store import Outputs


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lags, 30-day rolling statistics (full and partial windows) and calendar fields to each meter's daily kWh."""
    return features.daily_features(
        Inputs(spark, data_dir).daily(features.FEATURE_CHUNKS).drop("readings")
    )


def forward_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each meter and day with the total kWh of the following 30 days."""
    return features.add_forward_target(
        Inputs(spark, data_dir).daily(features.FEATURE_CHUNKS).drop("readings")
    )


def training_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the labelled daily features without weather and write them to ``training_table``."""
    table = features.training_table(
        Inputs(spark, data_dir).daily(features.FEATURE_CHUNKS)
    )
    return Outputs(spark, out_dir).write("training_table", table)


def training_table_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the labelled daily features with weather and write them to ``training_table_weather``."""
    table = features.training_table_weather(
        Inputs(spark, data_dir).daily_with_weather()
    )
    return Outputs(spark, out_dir).write("training_table_weather", table)


def features_at_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving-time features for every possible forecast origin day."""
    return features.build_serving_features(Inputs(spark, data_dir).daily_with_weather())


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between training features (row-based windows) and serving features (calendar-based windows)."""
    return features.compute_training_serving_skew(
        materialize(Inputs(spark, data_dir).daily_with_weather())
    )


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each request's feature vector in the model's feature order and list any missing features."""
    return features.assemble_features(Inputs(spark, data_dir).requests()).select(
        "request_id", "features", "missing"
    )


def holdout_by_time(
    spark: SparkSession, data_dir: str, days: int = splits.BASE_HOLDOUT_DAYS
) -> DataFrame:
    """Split each meter's labelled days into train and test, holding out the last ``days`` days (default one year)."""
    daily = materialize(Inputs(spark, data_dir).daily())
    labelled = features.training_table(daily).select("meter_id", "day")
    return splits.holdout_by_time(
        labelled, days, materialize(features.get_last_labelled_days(daily))
    )


def holdout_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before training which meters have enough history for each 30-day forecaster."""
    inputs = Inputs(spark, data_dir)
    daily = materialize(inputs.daily())

    def check_readiness(
        variant: str, labelled: DataFrame, days: int, last_days: DataFrame | None = None
    ) -> DataFrame:
        meter_ids = daily.select("meter_id", lit(variant).alias("variant")).distinct()
        return splits.check_holdout_readiness(meter_ids, labelled, days, last_days)

    last_days = materialize(features.get_last_labelled_days(daily))
    with_weather = features.training_table_weather(inputs.daily_with_weather(daily))
    return check_readiness(
        "plain", features.training_table(daily), splits.BASE_HOLDOUT_DAYS, last_days
    ).unionByName(check_readiness("weather", with_weather, splits.WEATHER_HOLDOUT_DAYS))
