import math
import random
import re
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema
from meterflow.functions.dates import (
    calendar_features,
    month_bounds,
    seconds_between,
    weekday_flag,
)
from meterflow.functions.measures import minmax_inverse, minmax_scale
from meterflow.functions.parsing import coerce_numeric, parse_day, parse_timestamp


def evaluate(spark, column_fn, *columns):
    table = pa.table(columns, names=[f"c{i}" for i in range(len(columns))])
    df = spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )
    return df.select(column_fn(*map(col, df.columns))).toArrow()[0].to_pylist()


def corrupt_texts(texts, count, seed):
    """Yield ``count`` samples from ``texts``, each with up to two random edits, for fuzz testing."""
    rng = random.Random(seed)
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice([*"0123456789/:-+. TZedfx\t\n１ ", "", "", ""])
            text = text[:position] + inserted + text[position + rng.randrange(2) :]
        yield text


def construct_or_none(constructor, *parts):
    try:
        return constructor(*map(int, parts))
    except ValueError:
        return None


def test_parse_timestamp_requires_exact_format(spark):
    def reference_parse(day, time):
        d = re.fullmatch(r" *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) *", day)
        t = re.fullmatch(r" *([0-9]{1,2}):([0-9]{2}):([0-9]{2}) *", time)
        return (
            construct_or_none(datetime, *reversed(d.groups()), *t.groups())
            if d and t
            else None
        )

    valid_days = [
        "7/3/2022",
        "10/03/2024",
        "29/2/2024",
        "1/1/0001",
        "10/10/1582",
        "31/12/9999",
    ]
    days = list(corrupt_texts(valid_days, 30_000, seed=1))
    times = list(
        corrupt_texts(["2:30:00", "00:00:00", "23:59:59", "1:2:3+1"], 30_000, seed=2)
    )
    parsed = evaluate(spark, parse_timestamp, days, times)
    assert parsed == list(map(reference_parse, days, times))
    assert 3000 < sum(value is not None for value in parsed) < 20_000


def test_parse_day_requires_exact_format(spark):
    def reference_parse(text):
        match = re.fullmatch(r" *([0-9]{4})-([0-9]{2})-([0-9]{2}) *", text)
        return construct_or_none(date, *match.groups()) if match else None

    texts = list(
        corrupt_texts(["2024-02-29", "0001-01-01", "1999-12-31"], 5000, seed=3)
    )
    assert evaluate(spark, parse_day, texts) == list(map(reference_parse, texts))


def test_coerce_numeric_accepts_only_finite_decimals(spark):
    def reference_parse(text):
        is_decimal = re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
        )
        return float(text) if is_decimal and math.isfinite(float(text)) else None

    seed_texts = [
        "1.5",
        "-.5",
        "5.",
        "1e308",
        "2E-3",
        "NaN",
        "Infinity",
        "0x1p3",
        "1,234",
        "",
    ]
    texts = list(corrupt_texts(seed_texts, 10_000, seed=4))
    assert evaluate(spark, coerce_numeric, texts) == list(map(reference_parse, texts))


def test_strict_parsing_error_includes_invalid_input(spark):
    def parse_strict(day, time):
        return parse_timestamp(day, time, strict=True)

    assert evaluate(spark, parse_strict, ["1/2/2007"], ["0:00:00"]) == [
        datetime(2007, 2, 1)
    ]
    with pytest.raises(SparkRuntimeException, match="31/2/2007 0:00:00"):
        spark.range(1).select(parse_strict(lit("31/2/2007"), lit("0:00:00"))).collect()


def test_weeks_start_on_monday(spark):
    week = [date(2024, 12, day) for day in range(23, 30)]
    assert evaluate(spark, lambda day: calendar_features(day)["dayofweek"], week) == [
        0,
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert evaluate(spark, weekday_flag, week) == [1, 1, 1, 1, 1, 0, 0]


def test_seconds_between_ignores_daylight_saving_time(spark):
    assert evaluate(
        spark, seconds_between, [datetime(2024, 3, 10)], [datetime(2024, 3, 11)]
    ) == [86_400]


def test_month_bounds_include_leap_day():
    assert month_bounds("2024-02") == (
        datetime(2024, 2, 1),
        datetime(2024, 2, 29, 23, 59, 59, 999_999),
    )


def test_minmax_scaling_does_not_clip_and_treats_zero_range_as_one(spark):
    mins, maxes = [1.0, 1.0, 2.0], [3.0, 3.0, 2.0]
    assert evaluate(spark, minmax_scale, [2.0, 5.0, 2.5], mins, maxes) == [
        0.5,
        2.0,
        0.5,
    ]
    assert evaluate(spark, minmax_inverse, [0.5, 2.0, 0.5], mins, maxes) == [
        2.0,
        5.0,
        2.5,
    ]
