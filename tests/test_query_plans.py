"""Check physical plans for performance regressions that would only be noticeable at scale."""

import re

import pytest

from meterflow.operators import sample_blocks
from meterflow.plans.catalog import all_jobs
from meterflow.sources import scratch


@pytest.fixture
def plan_of(spark, odd_fleet, capsys):
    def explain_job(name):
        all_jobs()[name](spark, odd_fleet).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def get_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_daily_features_parse_once_and_aggregate_before_shuffle(plan_of):
    plan = plan_of("daily_features")
    assert (
        plan.count("as timestamp_ntz")
        == plan.count("try_cast(global_active_power")
        == 1
    )
    assert (
        "struct<meter_id:bigint,reading_date:string,reading_time:string,global_active_power:string>"
        in plan
    )
    operators = get_plan_operators(plan)
    assert operators.count("Exchange") == 3 and operators.index(
        "HashAggregate"
    ) < operators.index("Exchange")
    # Rows for missing days are generated only after the last shuffle.
    assert [op for op in operators if op in ("Exchange", "Generate")][-3:] == [
        "Generate",
        "Exchange",
        "Generate",
    ]


def test_period_total_uses_single_aggregation_without_exploding_days(plan_of):
    plan = plan_of("period_total")
    assert get_plan_operators(plan).count("Exchange") == 1
    assert "Window" not in plan and "explode" not in plan


def test_slice_month_pushes_filter_down_to_raw_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*StringContains\(reading_date,11/2024\)",
        plan_of("slice_month"),
    )


@pytest.mark.parametrize("name", ["lookback_windows", "next_minute_metrics"])
def test_block_array_is_pruned_from_exploded_rows(plan_of, name):
    (passthrough_columns,) = re.findall(
        r"posexplode\(rows#\d+\), \[(.*?)\]", plan_of(name)
    )
    assert "rows#" not in passthrough_columns


@pytest.mark.parametrize("name", ["lookback_windows", "predict_next_minute"])
def test_sample_jobs_parse_and_shuffle_readings_once(
    plan_of, many_partitions, monkeypatch, name
):
    original_store = scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, scope: df.explain("formatted") or original_store(df, scope),
    )
    plans = plan_of(name)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plans)
    assert (
        sum("reading_id" in columns for columns in shuffle_inputs)
        == plans.count("try_cast(global_active_power")
        == 1
    )


def test_warm_start_limits_history_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 30, Partial", plan_of("warm_start"))


def test_no_forced_broadcast_of_tables_that_scale_with_fleet_size(
    plan_of, many_partitions, monkeypatch
):
    monkeypatch.setattr(sample_blocks, "MAX_BROADCAST_PARTS", 1)
    assert "Broadcast" not in plan_of("predict_30d") + plan_of("predict_next_minute")
