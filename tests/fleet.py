"""A small meter fleet covering data quality edge cases. All readings, files and models are synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from meterflow.models.energy import TREES_SCHEMA
from meterflow.operators.features import CALENDAR_FEATURES, WEATHER_FEATURES
from meterflow.sources.tables import SCHEMAS

# Meter ids, named by test scenario.
(
    SEASONAL,
    LARGE,
    DRY_STATION,
    YOUNG,
    BUSY,
    STUCK_CLOCK,
    CONSTANT,
    LONE,
    UNUSABLE,
    UNLISTED,
    FEED_ONLY,
) = range(1, 12)
METER_WITHOUT_READINGS = 99

LAST_DAY = datetime(2024, 12, 31)
NEW_YEAR = datetime(2025, 1, 1)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)
NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "bigint": "int64",
    "string": "string",
    "double": "float64",
    "timestamp_ntz": "timestamp[us]",
}


def table(name: str, rows) -> pa.Table:
    """Build an Arrow table from tuples using the schema of input table ``name``."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_fleet(output_dir: Path, **overrides: pa.Table | None) -> str:
    """Write all input tables as Parquet with shuffled rows. Override a table by name, or pass None to omit it."""
    output_dir.mkdir(parents=True, exist_ok=True)
    builders = (
        meter_readings,
        meter_feed,
        meter_files,
        meters,
        weather_daily,
        weather_files,
        forecast_requests,
        energy_model_trees,
        anomaly_model_trees,
        power_model_units,
    )
    for builder in builders:
        arrow_table = (
            overrides[builder.__name__] if builder.__name__ in overrides else builder()
        )
        if arrow_table is not None:
            shuffled = arrow_table.take(
                np.random.default_rng(0).permutation(arrow_table.num_rows)
            )
            pq.write_table(shuffled, output_dir / f"{builder.__name__}.parquet")
    return str(output_dir)


def _seasonal_factor(ts: datetime) -> float:
    return float(np.cos(2 * np.pi * ts.timetuple().tm_yday / 365))


def _generate_noisy_sine(rng: np.random.Generator, count: int) -> list[float]:
    return (
        (1.2 + 0.6 * np.sin(np.arange(count) / 6) + rng.normal(0, 0.05, count))
        .round(3)
        .tolist()
    )


def meter_readings() -> pa.Table:
    rng = np.random.default_rng(1)
    series = []
    for meter_id, num_days, base_kw in (
        (SEASONAL, 1150, 1.0),
        (LARGE, 1150, 2.0),
        (DRY_STATION, 500, 0.7),
        (YOUNG, 396, 1.0),
    ):
        for days_ago in set(range(num_days)) - {40, 41, 42, 300}:
            ts = LAST_DAY - days_ago * DAY + 150 * MINUTE
            series.append(
                (
                    meter_id,
                    ts,
                    round(
                        base_kw * (1 + 0.4 * _seasonal_factor(ts))
                        + rng.normal(0, 0.05),
                        3,
                    ),
                )
            )
    # Per-minute readings that cross the start of daylight saving, run into November, and end where the feed starts.
    for end in (
        datetime(2024, 3, 10, 4),
        datetime(2024, 6, 15),
        datetime(2024, 11, 1, 1),
        NEW_YEAR,
    ):
        series += [
            (BUSY, end - (200 - i) * MINUTE, power)
            for i, power in enumerate(_generate_noisy_sine(rng, 200))
        ]
    series += [
        (BUSY, datetime(2024, 7, 1), 15.0),
        (BUSY, datetime(2024, 7, 1, 0, 0, 1), 2.675),
    ]
    series += [
        (STUCK_CLOCK, NEW_YEAR - 5 * MINUTE, power)
        for power in _generate_noisy_sine(rng, 200)
    ]
    series += [
        (CONSTANT, datetime(2024, 11, 5) + i * 480 * MINUTE, 1.1) for i in range(160)
    ]
    series += [(LONE, datetime(1500, 2, 28, 23, 59, 59), -0.001)]
    series += [
        (UNLISTED, datetime(2024, 1, 1) + i * 45 * DAY, power)
        for i, power in enumerate([1.0, 2.0, 3.0, 10.0])
    ]

    rows = []
    for index, (meter_id, ts, power) in enumerate(series):
        day = f"{ts.day:0{1 + index % 2}d}/{ts.month:0{1 + index % 2}d}/{ts.year}"
        is_late = index % 97 == 0 or (meter_id == LARGE and ts < LAST_DAY - 1140 * DAY)
        rows.append(
            (
                meter_id,
                day,
                f"{ts.hour}:{ts:%M:%S}",
                str(power),
                NEW_YEAR + DAY if is_late else ts,
            )
        )
    rows += [
        (SEASONAL, " 7/3/2024 ", " 07:05:00 ", power, NEW_YEAR)
        for power in (" .5 ", "5.e-1", "+1E0")
    ]
    rows += [
        (None, "7/3/2024", "7:05:00", "1.0", NEW_YEAR),
        (None, None, None, None, NEW_YEAR),
    ]
    for meter_id in (SEASONAL, UNUSABLE):
        rows += [
            (meter_id, day, "7:05:00", "1.0", NEW_YEAR)
            for day in ("31/2/2023", "2022-05-17", "7/3/22", "", None)
        ]
        rows += [
            (meter_id, "7/3/2024", time, "?", NEW_YEAR)
            for time in ("24:00:00", "18:30", "7:5:00", "7:05:60", None)
        ]
        rows += [
            (meter_id, "7/3/2019", "7:05:00", power, NEW_YEAR)
            for power in ("NaN", "inf", "1e999", "1.5d", "", None)
        ]
    return table(
        "meter_readings", [(100 + index, *row) for index, row in enumerate(rows)]
    )


def meter_feed() -> pa.Table:
    """Build the feed in arrival order. Duplicates are delivered 40 messages after the original."""
    rng = np.random.default_rng(2)
    messages = []
    for meter_id, start in (
        (BUSY, 0),
        (STUCK_CLOCK, 0),
        (CONSTANT, 10),
        (FEED_ONLY, 5),
        (BUSY, 3 * 1440),
    ):
        for index, power in enumerate(_generate_noisy_sine(rng, 60)):
            ts = NEW_YEAR + (start + index) * MINUTE
            messages.append((ts, meter_id, ts, power))
    messages += [
        (NEW_YEAR + day * DAY, SEASONAL, NEW_YEAR + day * DAY, 1.4) for day in (0, 1, 5)
    ]
    messages += [
        (NEW_YEAR + 20.5 * MINUTE, BUSY, NEW_YEAR + 20 * MINUTE, 15.0),
        (NEW_YEAR + 45 * MINUTE, BUSY, NEW_YEAR + 2 * MINUTE, 0.125),
        (NEW_YEAR + 2.9 * DAY, BUSY, NEW_YEAR - 20 * DAY, 1234.5),
        (NEW_YEAR + 4 * DAY, STUCK_CLOCK, NEW_YEAR - 9 * DAY, -2.675),
        (NEW_YEAR + 4 * DAY, LARGE, NEW_YEAR - 3 * DAY, 2.0),
        (NEW_YEAR, None, NEW_YEAR, 1.0),
        (NEW_YEAR, BUSY, None, 1.0),
        *(
            (NEW_YEAR - MINUTE, BUSY, NEW_YEAR + DAY, power)
            for power in (None, NAN, INF)
        ),
    ]
    messages.sort(key=lambda message: message[0])
    rows = [
        (10 * index, meter_id, ts, power, arrival_ts)
        for index, (arrival_ts, meter_id, ts, power) in enumerate(messages)
    ]
    for index in reversed(range(len(rows))):
        if index % 25 == 0 or rows[index][3] == 15.0:
            rows.insert(index + 40, rows[index])
    return table("meter_feed", rows)


def meters() -> pa.Table:
    station_by_meter = {
        SEASONAL: 1,
        LARGE: 2,
        DRY_STATION: 3,
        YOUNG: 1,
        BUSY: 1,
        STUCK_CLOCK: 2,
    }
    station_by_meter |= {CONSTANT: None, LONE: 9, METER_WITHOUT_READINGS: 1}
    return table("meters", station_by_meter.items())


def weather_daily() -> pa.Table:
    """Build weather reports: station 1 reports daily, station 2 has gaps, and station 3 has no precipitation data."""
    rng = np.random.default_rng(3)
    rows = []
    for station_id in (1, 2, 3):
        for days_ago in range(1140, -8, -1):
            if station_id == 2 and days_ago % 61 == 0:
                continue
            day = LAST_DAY - days_ago * DAY
            tavg = round(10 - 10 * _seasonal_factor(day) + rng.normal(), 1)
            measures = [
                tavg,
                tavg - 4,
                tavg + 4,
                None if station_id == 3 else days_ago % 5 * 1.5,
                5.0 + days_ago % 11,
            ]
            if days_ago % 13 in (0, 1, 2) or days_ago > 1136 or days_ago < -5:
                measures[days_ago // 13 % 5] = (None, NAN, INF)[days_ago % 3]
            rows.append((station_id, f"{day:%Y-%m-%d}", *measures))
    rows += [
        (1, " 2024-05-05 ", None, 1.0, 2.0, 3.0, 4.0),
        (None, "2024-05-05", *[1.0] * 5),
    ]
    rows += [
        (1, day, *[99.0] * 5)
        for day in ("2023-02-29", "2024-5-5", "05/05/2024", "2024-05-05T00", None)
    ]
    reports = [(index, *row) for index, row in enumerate(rows)]
    return table("weather_daily", reports + reports[-20:])


def meter_files() -> pa.Table:
    header = "Date;Time;Global_active_power"
    contents = [
        (
            1,
            f"{header};Unused\n1/2/2007;00:00:00;1.2;x\n1/2/2007;00:01:00;?;x\n\n  \n3/2/2007;23:59:00; 6 \n",
        ),
        (
            1,
            "﻿Global_active_power;Time;Date;Date\r\n2.5;1:00:00;2/2/2007;junk;surplus\r\n2.5;1:00:00;2/2/2007",
        ),
        (2, f"{header}\n1/2/2007;00:00:00;1\n31/2/2007;00:00:00;9\n1/2/2007\n;;\n"),
        (2, "Date,Time,Global_active_power\n1/2/2007,00:00:00,1\n"),
        (2, "date;Time;Global_active_power\n1/2/2007;00:00:00;1\n"),
        (None, f"{header}\n1/2/2007;00:00:00;1\n"),
        (3, header),
        (3, f"\n{header}\n1/2/2007;00:00:00;1\n"),
        (3, ""),
        (3, None),
    ]
    return table(
        "meter_files",
        [
            (i, meter_id, f"export_{i}.txt", text)
            for i, (meter_id, text) in enumerate(contents, 1)
        ],
    )


def weather_files() -> pa.Table:
    header = "date,temp_mean_C,temp_min_C,temp_max_C"
    contents = [
        (
            1,
            f"{header},precipitation_mm,windspeed_10m_max_kmh\n2024-05-05,1,2,3,4,5\n2025-03-01,n/a,NaN,3\n",
        ),
        (
            1,
            "﻿temp_max_C,date,temp_min_C,temp_mean_C\r\n9, 2024-05-05 ,7,8\r\n \r\n6,2024-05-05,4,5,surplus\r\n",
        ),
        (1, f"{header}\n2024-05-06,1,2,3\n2024-02-30,1,2,3\n"),
        (1, "date,temp_mean_C,temp_min_C\n2024-05-07,1,2\n"),
        (None, f"{header}\n2024-05-08,1,2,3\n"),
        (7, f"{header}\n2024-05-08,1,2,3"),
        (7, ""),
        (7, None),
    ]
    return table(
        "weather_files",
        [
            (i, station_id, f"day_{i}.csv", text)
            for i, (station_id, text) in enumerate(contents, 1)
        ],
    )


def forecast_requests() -> pa.Table:
    rng = np.random.default_rng(4)
    overrides = [
        {},
        {},
        {"prcp": None, "wspd": None},
        {"prcp": NAN},
        {"tavg": None, "lag_7": INF, "month": None},
        {"meter_id": None},
        {"origin_day": None},
        {"meter_id": METER_WITHOUT_READINGS},
        {"origin_day": date(2024, 12, 1)},
        {"origin_day": date(2024, 12, 2)},
        {"origin_day": date(2021, 11, 7)},
    ]
    rows = [
        {"request_id": index, "meter_id": SEASONAL, "origin_day": date(2024, 3, 1)}
        | {
            name: 3 if name in CALENDAR_FEATURES else rng.random()
            for name in reversed(WEATHER_FEATURES)
        }
        | override
        for index, override in enumerate(overrides)
    ]
    return pa.Table.from_pylist(rows + rows[2:5])


def energy_model_trees() -> pa.Table:
    """Build trees that overpredict after a few boosting rounds. Calendar split thresholds equal values in the data."""
    thresholds = dict(
        zip(
            WEATHER_FEATURES,
            [10.01, 6.01, 14.01, 2.01, 9.01, *[0.02001] * 4, 0.6001, 3, 3, 3, 180],
        )
    )
    trees = [[{"node_no": 0, "leaf_kwh": 0.1}]]
    for index, feature in enumerate(WEATHER_FEATURES * 2):
        trees.append(
            [
                {
                    "node_no": 0,
                    "split_feature": "rolling_30_sum",
                    "split_at": 0.4001,
                    "left_node": 1,
                    "right_node": 2,
                },
                {"node_no": 1, "leaf_kwh": 0.03},
                {
                    "node_no": 2,
                    "split_feature": feature,
                    "split_at": thresholds[feature],
                    "left_node": 4,
                    "right_node": 3,
                },
                {"node_no": 3, "leaf_kwh": 0.09 + index / 1000},
                {"node_no": 4, "leaf_kwh": 0.06},
            ]
        )
    return pa.table(
        {"tree_id": range(10, 10 * len(trees) + 1, 10), "nodes": trees}, TREES_SCHEMA
    )


def anomaly_model_trees() -> pa.Table:
    """Build an isolation forest that flags low and high power. Some split thresholds equal values in the data."""
    trees = [
        [
            {
                "node_no": 0,
                "split_at": high,
                "left_node": 1,
                "right_node": 4,
                "leaf_size": None,
            },
            {"node_no": 1, "split_at": low, "left_node": 2, "right_node": 3},
            {"node_no": 2, "leaf_size": 2},
            {"node_no": 3, "leaf_size": 253},
            {"node_no": 4, "leaf_size": 1},
        ]
        for low, high in ((0.125, 2.0), (0.3, 2.6), (0.5, 2.675), (0.45, 10.0))
    ]
    return pa.table(
        {
            "tree_id": range(len(trees)),
            "score_limit": [0.65] * len(trees),
            "nodes": trees,
        }
    )


def power_model_units() -> pa.Table:
    rng, num_units = np.random.default_rng(5), 3
    columns = {
        "unit_id": range(num_units),
        "dense_weight": rng.normal(size=num_units),
        "dense_bias": [0.25] * num_units,
    }
    for gate in ("input", "cell", "output"):
        columns[f"{gate}_weights"] = rng.normal(0, 0.3, (num_units, 30)).tolist()
        columns[f"{gate}_bias"] = rng.normal(size=num_units)
    return pa.table(columns)
