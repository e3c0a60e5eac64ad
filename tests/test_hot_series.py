"""Tests that skew-aware operators, which split a hot series across partitions, match their unsplit equivalents."""

from datetime import date, datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    nullif,
    row_number,
    spark_partition_id,
)

from meterflow.functions.dates import timestamp_ntz_literal
from meterflow.models.power import PowerModel
from meterflow.operators import (
    calendar_chunks,
    features,
    lookback,
    ordering,
    resample,
    sample_blocks,
    skew,
    splits,
)
from meterflow.operators.scaling import inverse_scale
from meterflow.plans import features as feature_jobs
from meterflow.plans import features_sql
from tests.support import assert_same_rows, collect_column, run_sql

pytestmark = pytest.mark.usefixtures("many_partitions")


def meter_time_window():
    return Window.partitionBy("meter_id").orderBy("ts", "reading_id")


@pytest.fixture
def readings(spark):
    """Skewed readings: two thirds of the rows belong to meter 0, and most of those share one timestamp."""
    return spark.range(6000).selectExpr(
        "id * 7919 % 6007 AS reading_id",
        "if(id % 3 > 0, 0, id % 40) AS meter_id",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, int(if(id % 5 > 0, 500, id % 997))) AS ts",
        "sin(id) AS power_kw",
    )


@pytest.fixture
def chunked(readings):
    return ordering.sort_into_chunks(readings, ["meter_id"], ["ts", "reading_id"])


def test_hot_timestamp_is_split_into_balanced_chunks(chunked):
    assert (
        max(collect_column(chunked.groupBy(ordering.CHUNK).count(), "count")) < 6000 / 5
    )


def test_series_positions_match_window_row_number(readings):
    expected = readings.withColumns(
        {
            "series_rows": count("*").over(Window.partitionBy("meter_id")),
            "position": row_number().over(meter_time_window()).cast("long") - 1,
        }
    )
    actual = ordering.add_series_positions(readings, ["meter_id"], ["ts", "reading_id"])
    assert_same_rows(actual.select(expected.columns), expected)


def test_preceding_max_matches_window_max(readings, chunked):
    preceding_window = meter_time_window().rowsBetween(Window.unboundedPreceding, -1)
    expected = readings.withColumn("peak", F.max("power_kw").over(preceding_window))
    actual = ordering.with_preceding_max(chunked, ["meter_id"], "power_kw", "peak")
    assert_same_rows(actual.select(expected.columns), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, readings, how):
    left_df = readings.withColumn("meter_id", nullif("meter_id", lit(5)))
    lookup_df = spark.range(30).selectExpr("id AS meter_id", "id * 2 AS station_id")
    actual = skew.salted_join(
        left_df, lookup_df, ["meter_id"], "reading_id", how, rows_per_salt=100
    )
    assert_same_rows(actual, left_df.join(lookup_df, "meter_id", how))
    assert (
        max(collect_column(actual.groupBy(spark_partition_id()).count(), "count"))
        < 6000 / 3
    )


@pytest.mark.parametrize("block_rows", [30, 47, 1024])
def test_forecasts_are_independent_of_block_size(
    spark, odd_fleet, readings, block_rows
):
    model = PowerModel.load(spark, f"{odd_fleet}/power_model_units.parquet")
    series = lookback.split_series(readings)
    history = collect_list(lookback.scaled(col("power_kw"))).over(
        meter_time_window().rowsBetween(-30, -1)
    )
    row_predictions = model.transform(
        series.withColumn("history", history).filter(lookback.has_history())
    )
    blocks = lookback.build_history_blocks(series, block_rows=block_rows)
    block_predictions = model.predict_blocks(blocks).filter(lookback.has_history())
    expected = row_predictions.select(
        "reading_id", inverse_scale(col("prediction")).alias("predicted_kw")
    )
    assert_same_rows(block_predictions.select(expected.columns), expected)


def test_lookback_windows_stay_within_split_and_drop_last_reading(spark):
    linear_df = spark.range(200).selectExpr(
        "id AS reading_id", "1L AS meter_id", "double(id) AS power_kw"
    )
    linear_df = linear_df.withColumn("ts", timestamp_ntz_literal(datetime(2024, 1, 1)))
    windows = (
        lookback.lookback_windows(sample_blocks.build_sample_blocks(linear_df))
        .orderBy("reading_id")
        .collect()
    )
    assert [row.reading_id for row in windows] == [*range(30, 159), *range(190, 199)]
    assert [
        round(199 * value) for value in (*windows[129].history, windows[129].target)
    ] == list(range(160, 191))
    assert (
        lookback.lookback_windows(
            sample_blocks.build_sample_blocks(linear_df, drop_last=False)
        ).count()
        == len(windows) + 2
    )


@pytest.mark.parametrize(("partitions", "batch_rows"), [(8, 17), (300, 10_000)])
def test_samples_are_independent_of_partition_part_and_batch_boundaries(
    spark, readings, monkeypatch, partitions, batch_rows
):
    expected = lookback.lookback_windows(
        lookback.build_history_blocks(lookback.split_series(readings))
    ).toArrow()
    monkeypatch.setattr(sample_blocks, "PART_ROWS", 100)
    monkeypatch.setattr(sample_blocks, "BLOCK_ROWS", 41)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    blocks = sample_blocks.build_sample_blocks(
        session.createDataFrame(readings.toArrow(), readings.schema)
    )
    assert_same_rows(lookback.lookback_windows(blocks), expected)


def split_training_rows(totals):
    daily = resample.resample_daily_sum(totals)
    return splits.holdout_by_time(
        features.training_table(daily), 365, features.get_last_labelled_days(daily)
    )


@pytest.mark.parametrize(
    ("operator", "lost_days"),
    [
        (resample.resample_daily_sum, 0),
        (resample.resample_daily_mean, 0),
        (split_training_rows, 395),
    ],
)
def test_date_range_to_year_9999_is_balanced_across_partitions(
    spark, operator, lost_days
):
    boundary_rows = [(1, date(2024, 1, 1), 1, 2.0), (1, date.max, 1, 3.0)]
    daily = operator(
        spark.createDataFrame(
            boundary_rows,
            "meter_id bigint, day date, readings bigint, energy_kwh double",
        )
    )
    partition_sizes = collect_column(
        daily.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == (date.max - date(2024, 1, 1)).days + 1 - lost_days
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize(
    "job",
    [
        feature_jobs.daily_features,
        feature_jobs.training_table,
        feature_jobs.holdout_by_time,
    ],
)
def test_features_are_independent_of_calendar_chunk_size(
    spark, odd_fleet, monkeypatch, job
):
    monkeypatch.setattr(calendar_chunks, "CHUNK_DAYS", 100)
    assert_same_rows(
        job(spark, odd_fleet),
        run_sql(getattr(features_sql, job.__name__.upper()), odd_fleet),
    )


def test_replica_indices_are_contiguous_across_steps(spark, monkeypatch):
    monkeypatch.setattr(skew, "COPIES_PER_STEP", 3)
    replicas = skew.replicate_rows(spark.range(1, 9), "id", col("id"), "copy")
    assert sorted(replicas.collect()) == [
        (key, index) for key in range(1, 9) for index in range(key)
    ]


def test_bottom_k_prefilter_keeps_at_least_k_rows_with_bounded_oversampling(spark):
    df = spark.range(100_000).withColumn("draw", skew.deterministic_uniform(42, "id"))
    assert (
        2000
        <= df.filter(skew.bottom_k_prefilter(col("draw"), 2000, lit(100_000))).count()
        < 3000
    )
