"""Small test cases with hand-calculated expected results. All readings and models are synthetic."""

from datetime import date, datetime

import pyarrow as pa
import pytest

from meterflow.models.energy import TREES_SCHEMA
from meterflow.models.power import PowerModel
from meterflow.plans import energy_scoring, power_scoring, series, weather
from tests import fleet
from tests.fleet import DAY, MINUTE

START = datetime(2023, 1, 1)


def create_meter_readings_table(readings):
    rows = [
        (i, meter_id, f"{ts:%d/%m/%Y}", f"{ts:%H:%M:%S}", str(kw), ts)
        for i, (meter_id, ts, kw) in enumerate(readings)
    ]
    return fleet.table("meter_readings", rows)


@pytest.fixture(scope="module")
def steady_days(tmp_path_factory):
    """Write a dataset where meter 1 uses 2 kWh a day from 2023-01-01 to 2024-05-14 and every 30-day forecast is 90 kWh.

    Its weather station reports every day except 2024-04-01. Meters 2 to 5 use 1 kWh on the first day only.
    """
    days = [START + offset * DAY for offset in range(500)]
    weather_rows = [
        (i, 7, f"{day:%Y-%m-%d}", *[1.0] * 5)
        for i, day in enumerate(days)
        if day != datetime(2024, 4, 1)
    ]
    requests = fleet.forecast_requests()[:2].drop_columns("origin_day")
    return fleet.write_fleet(
        tmp_path_factory.mktemp("days"),
        meter_readings=create_meter_readings_table(
            [(1, day, 120) for day in days]
            + [(meter_id, START, 60) for meter_id in (2, 3, 4, 5)]
        ),
        meters=fleet.table("meters", [(1, 7), (2, 7), (3, 8), (4, None)]),
        weather_daily=fleet.table("weather_daily", weather_rows),
        forecast_requests=requests.append_column(
            "origin_day", [[date(2024, 4, 14), date(2024, 4, 15)]]
        ),
        energy_model_trees=pa.table(
            {"tree_id": [1], "nodes": [[{"node_no": 0, "leaf_kwh": 90.0}]]},
            TREES_SCHEMA,
        ),
    )


@pytest.fixture(scope="module")
def ramp(tmp_path_factory):
    """Write 200 readings at one-minute intervals, where reading n is n kW and reading 195 is at 2024-07-01 00:00.

    The power model always predicts a quarter of the meter's range.
    """
    units = (
        fleet.power_model_units()
        .drop_columns("dense_weight")
        .append_column("dense_weight", [[0.0] * 3])
    )
    readings = create_meter_readings_table(
        [(1, datetime(2024, 7, 1) + (n - 195) * MINUTE, n) for n in range(200)]
    )
    return fleet.write_fleet(
        tmp_path_factory.mktemp("ramp"),
        meter_readings=readings,
        power_model_units=units,
    )


def test_period_totals_count_only_days_with_readings(spark, steady_days):
    assert series.period_total(spark, steady_days).collect() == [
        (1, 31 + 29 + 31 + 30 + 14, 270)
    ]
    early_totals = series.period_total(
        spark, steady_days, "2022-12-01", "2023-01-02"
    ).collect()
    assert sorted(early_totals) == [
        (1, 2, 4),
        *((meter_id, 1, 1) for meter_id in (2, 3, 4, 5)),
    ]


def test_weather_coverage_reports_reason_for_missing_data(spark, steady_days):
    assert sorted(weather.weather_coverage(spark, steady_days).collect()) == [
        (1, "gaps", 500, 499, 499, 2),
        (2, "covered", 1, 1, 1, 0),
        (3, "no_weather", 1, 0, 0, 1),
        (4, "no_station", 1, 0, 0, 1),
        (5, "unlisted", 1, 0, 0, 1),
    ]


def test_available_months_use_180_day_lookback(spark, steady_days):
    expected_months = [
        "2023-11",
        "2023-12",
        "2024-01",
        "2024-02",
        "2024-03",
        "2024-04",
        "2024-05",
    ]
    result_rows = (
        energy_scoring.available_months(spark, steady_days)
        .filter("meter_id < 3")
        .collect()
    )
    assert sorted(result_rows) == [
        *((1, month, month == "2024-04") for month in expected_months),
        (2, "2023-01", True),
    ]


def test_reconciled_actuals_include_day_without_forecast(spark, steady_days):
    # The last labelled day is 30 days before the last day with readings.
    totals = energy_scoring.reconcile_totals(spark, steady_days).collect()
    assert totals == [
        (1, date(2023, 10, 18), date(2024, 4, 14), 179, 180, 180 * 2, 179 * 3)
    ]
    last_30_totals = energy_scoring.reconcile_last_30(spark, steady_days).collect()
    assert last_30_totals == [
        (1, date(2024, 3, 15), date(2024, 4, 14), 31, 31 * 2, 30 * 3)
    ]


def test_request_actual_is_null_unless_30_day_horizon_is_complete(spark, steady_days):
    assert sorted(
        energy_scoring.align_requests_with_actuals(spark, steady_days).collect()
    ) == [
        (0, 1, date(2024, 4, 14), 90, 60, 30),
        (1, 1, date(2024, 4, 15), 90, None, None),
    ]


def test_reading_gaps_detects_intervals_over_one_minute(spark, tmp_path):
    timestamps = [
        datetime(2024, 1, 1, 23, *minute_second)
        for minute_second in ((56, 0), (57, 0), (57, 0), (58, 1))
    ]
    timestamps += [datetime(2024, 1, 4, 23, 59, 1), datetime(2024, 1, 5, 0, 0, 1)]
    data_dir = fleet.write_fleet(
        tmp_path,
        meter_readings=create_meter_readings_table(
            [(1, ts, 1) for ts in timestamps] + [(2, START, 1)]
        ),
    )
    assert sorted(series.reading_gaps(spark, data_dir).collect()) == [
        (1, timestamps[2], timestamps[3], 61, 0),
        (1, timestamps[3], timestamps[4], 3 * 86_400 + 60, 2),
    ]


def test_first_test_prediction_follows_30_test_readings(spark, ramp):
    predictions = (
        power_scoring.first_test_predictions(spark, ramp, steps=2).drop("ts").collect()
    )
    assert sorted(predictions) == [(1, 0, 190, 190, 199 / 4), (1, 1, 191, 191, 199 / 4)]


def test_new_runs_are_appended_and_only_retries_are_skipped(spark, ramp, tmp_path):
    def append_and_count_by_run(**options):
        history_df = power_scoring.append_predictions(
            spark, ramp, str(tmp_path), **options
        )
        return [
            count for _, count in sorted(history_df.groupBy("run_no").count().collect())
        ]

    # The samples are readings 30 to 158 and 190 to 198, four of which fall in July.
    assert append_and_count_by_run() == append_and_count_by_run() == [134, 138]
    assert append_and_count_by_run(second_run_from="2024-07-01") == [134, 138, 4]
    PowerModel.zeros(units=1).save(spark, f"{tmp_path}/other")
    assert append_and_count_by_run(model_path=f"{tmp_path}/other") == [
        134,
        138,
        4,
        134,
        138,
    ]
    assert len(append_and_count_by_run(run_name="again")) == 7
