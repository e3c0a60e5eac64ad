"""Test the daily operators against hand-computed values and pandas results."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from meterflow.errors import MissingInputError
from meterflow.operators import features, resample
from meterflow.operators.weather import MEASURES
from meterflow.operators.windows import DailySeries
from tests import fleet
from tests.support import assert_same_rows, collect_column


def daily(spark, energy_by_day):
    rows = [
        (1, date(2006, 12, 31) + timedelta(day), float(kwh))
        for day, kwh in energy_by_day.items()
    ]
    daily_df = spark.createDataFrame(
        rows, "meter_id bigint, day date, energy_kwh double"
    )
    return daily_df.withColumns(dict.fromkeys(MEASURES, lit(1.0)))


def test_outage_day_has_zero_energy_and_null_mean(spark):
    timestamps = (
        datetime(2007, 2, 1),
        datetime(2007, 2, 1, 0, 1),
        datetime(2007, 2, 3, 23, 59),
    )
    readings = [(1, ts, power) for ts, power in zip(timestamps, [1.2, 2.4, 6.0])]
    totals_df = resample.compute_daily_totals(
        spark.createDataFrame(
            readings, "meter_id bigint, ts timestamp_ntz, power_kw double"
        )
    )
    assert collect_column(
        resample.resample_daily_sum(totals_df), "energy_kwh", "day"
    ) == pytest.approx([0.06, 0, 0.1])
    assert collect_column(
        resample.resample_daily_mean(totals_df), "mean_kw", "day"
    ) == pytest.approx([1.8, None, 6])


def test_training_table_drops_first_year_and_last_30_days(spark):
    rows = (
        features.training_table(daily(spark, {day: day for day in range(1, 401)}))
        .orderBy("day")
        .collect()
    )
    assert len(rows) == 5
    assert rows[0] == (
        1,
        date(2008, 1, 1),
        366,
        365,
        359,
        1,
        351.5,
        10545,
        1,
        1,
        1,
        1,
        11445,
    )


def test_weather_training_table_backfills_first_year(spark):
    ramp_df = daily(spark, {day: day for day in range(1, 401)})
    rows = features.training_table_weather(ramp_df).orderBy("day").collect()
    assert len(rows) == 370
    assert [rows[0][name] for name in (*features.HISTORY_FEATURES, "target_kwh")] == [
        1,
        1,
        1,
        1,
        1,
        495,
    ]
    assert features.training_table_weather(ramp_df.where("energy_kwh <= 365")).isEmpty()


def test_serving_lags_use_day_offsets_and_training_lags_use_row_offsets(spark):
    gapped_df = daily(spark, {1: 10, 2: 20, 4: 40})
    assert collect_column(features.daily_features(gapped_df), "lag_1", "day") == [
        None,
        10,
        20,
    ]
    assert collect_column(
        features.build_serving_features(gapped_df), "lag_1", "origin_day"
    ) == [None, 10, None]


def test_no_training_serving_skew_on_series_without_gaps(spark):
    skew_df = features.compute_training_serving_skew(
        daily(spark, {day: day % 17 for day in range(1, 451)})
    )
    assert collect_column(skew_df, "differing") == [0] * 5


def test_gap_filling_matches_pandas(spark):
    rng = np.random.default_rng(0)
    # Use enough rows per site to exceed Spark's in-memory window buffer threshold.
    days = pd.date_range("2000-01-01", periods=8000)[rng.random(8000) < 0.6]
    measurements = pd.Series(rng.normal(size=len(days)), days)
    values_by_site = {
        site: measurements.mask(rng.random(len(days)) < site / 5) for site in range(6)
    }

    def build_table(fill_fn):
        frames = [
            pd.DataFrame({"site": site, "on": days.date, "value": fill_fn(values)})
            for site, values in values_by_site.items()
        ]
        return pa.Table.from_pandas(pd.concat(frames), preserve_index=False)

    df = spark.createDataFrame(build_table(lambda values: values))
    series = DailySeries("site", "on")
    assert_same_rows(
        series.interpolate(df, ["value"]),
        build_table(lambda values: values.interpolate("time")),
    )
    assert_same_rows(series.backfill(df, ["value"]), build_table(pd.Series.bfill))


def test_only_precipitation_and_wind_columns_are_optional(spark):
    request_df = spark.createDataFrame(fleet.forecast_requests().slice(0, 1))
    assembled = features.assemble_features(
        features.deduplicate_requests(request_df.drop("prcp", "wspd"))
    ).first()
    assert (assembled.missing, assembled.features[3:5]) == ("", [0, 0])
    with pytest.raises(MissingInputError, match="tmin, lag_7"):
        features.assemble_features(request_df.drop("lag_7", "tmin"))
