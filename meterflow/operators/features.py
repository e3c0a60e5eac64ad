"""Feature engineering and labels for the 30-day energy forecaster."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    inline,
    lit,
    struct,
    when,
)

from meterflow.functions.dates import calendar_features
from meterflow.functions.parsing import finite_or_null
from meterflow.operators.calendar_chunks import (
    CALENDAR_CHUNK,
    CalendarChunks,
    drop_chunk_overlap,
)
from meterflow.operators.readings import drop_incomplete
from meterflow.operators.weather import MEASURES, OPTIONAL_MEASURES
from meterflow.operators.windows import BY_METER, DailySeries
from meterflow.sources.tables import require_columns

HORIZON_DAYS = 30
ROLLING_DAYS = 30
LAG_DAYS = {"lag_1": 1, "lag_7": 7, "lag_365": 365}

# Feature columns, in the order the models expect.
HISTORY_FEATURES = ["lag_1", "lag_7", "lag_365", "rolling_30_mean", "rolling_30_sum"]
CALENDAR_FEATURES = ["month", "quarter", "dayofweek", "dayofyear"]
BASE_FEATURES = [*HISTORY_FEATURES, *CALENDAR_FEATURES]
WEATHER_FEATURES = [*MEASURES, *BASE_FEATURES]

# Base features are computed per chunk because an outlier date can make a gap-filled series very long. A series
# joined with weather contains only the days that a station reported.
FEATURE_CHUNKS = CalendarChunks(back=max(LAG_DAYS.values()), ahead=HORIZON_DAYS)
_BY_CHUNK = DailySeries(["meter_id", CALENDAR_CHUNK])


def _build_feature_columns(
    lag: Callable[[str, int], Column], rolling: Callable[[Column, int], Column]
) -> dict[str, Column]:
    return {
        **{name: lag("energy_kwh", days) for name, days in LAG_DAYS.items()},
        "rolling_30_mean": rolling(avg("energy_kwh"), ROLLING_DAYS),
        "rolling_30_sum": rolling(F.sum("energy_kwh"), ROLLING_DAYS),
        **calendar_features(col("day")),
    }


def daily_features(daily: DataFrame) -> DataFrame:
    """Add the base features to a gap-filled series, plus ``partial_30_*`` statistics that allow incomplete windows."""
    partial_stats = {
        "partial_30_mean": _BY_CHUNK.rolling_partial(avg("energy_kwh"), ROLLING_DAYS),
        "partial_30_sum": _BY_CHUNK.rolling_partial(F.sum("energy_kwh"), ROLLING_DAYS),
    }
    chunked = FEATURE_CHUNKS.spread(daily)
    features = chunked.withColumns(
        {
            **_build_feature_columns(_BY_CHUNK.lag, _BY_CHUNK.rolling_full),
            **partial_stats,
        }
    )
    return drop_chunk_overlap(
        features.select(
            *chunked.columns, *HISTORY_FEATURES, *partial_stats, *CALENDAR_FEATURES
        )
    )


def add_forward_target(daily: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Add ``target_kwh`` to a gap-filled series: total energy over the next ``horizon`` days, null if fewer remain."""
    chunked = CalendarChunks(ahead=horizon).spread(daily)
    return drop_chunk_overlap(
        chunked.withColumn("target_kwh", _BY_CHUNK.forward_sum("energy_kwh", horizon))
    )


def build_base_features(daily: DataFrame) -> DataFrame:
    """Return each day's base features and ``target_kwh``, null where the lookback or horizon is incomplete."""
    target = {"target_kwh": _BY_CHUNK.forward_sum("energy_kwh", HORIZON_DAYS)}
    labelled = FEATURE_CHUNKS.spread(daily).withColumns(
        _build_feature_columns(_BY_CHUNK.lag, _BY_CHUNK.rolling_full) | target
    )
    return drop_chunk_overlap(labelled).select(
        "meter_id", "day", "energy_kwh", *BASE_FEATURES, "target_kwh"
    )


def get_last_labelled_days(daily: DataFrame) -> DataFrame:
    """Return each meter's day ``count`` and last labelled day (``last_day``) from a gap-filled series."""
    last_day = date_sub(F.max("day"), HORIZON_DAYS)
    return daily.groupBy("meter_id").agg(
        count("*").alias("count"), last_day.alias("last_day")
    )


def training_table(daily: DataFrame) -> DataFrame:
    """Return labelled base features for days with a year of history and a full 30-day horizon."""
    return drop_incomplete(build_base_features(daily))


def training_table_weather(daily_with_weather: DataFrame) -> DataFrame:
    """Build labelled features, including weather, from ``join_weather`` output.

    Lags are backfilled to retain the first year. Offsets are row-based, so they skip over days
    without weather data.
    """
    target = {"target_kwh": BY_METER.forward_sum("energy_kwh", HORIZON_DAYS)}
    labelled = daily_with_weather.withColumns(
        _build_feature_columns(BY_METER.lag, BY_METER.rolling_partial) | target
    )
    backfilled = BY_METER.backfill(labelled, [*MEASURES, *LAG_DAYS])
    return drop_incomplete(
        backfilled.select(
            "meter_id", "day", "energy_kwh", *WEATHER_FEATURES, "target_kwh"
        )
    )


def build_serving_features(
    daily_with_weather: DataFrame, origins: DataFrame | None = None
) -> DataFrame:
    """Build serving features for every ``join_weather`` day, or only for ``origins`` (meter_id, origin_day).

    Offsets are in calendar days, a lag is null if its day is missing, and no future data is used.
    """
    features = daily_with_weather.withColumns(
        _build_feature_columns(BY_METER.calendar_lag, BY_METER.calendar_rolling)
    ).select("meter_id", col("day").alias("origin_day"), *WEATHER_FEATURES)
    return (
        features
        if origins is None
        else features.join(origins, ["meter_id", "origin_day"], "left_semi")
    )


def build_latest_features(daily_with_weather: DataFrame) -> DataFrame:
    """Build serving features for each meter's latest day, using only the days they depend on."""
    age = col("_age")
    lookback_rows = daily_with_weather.withColumn(
        "_age", datediff(BY_METER.last_day(), "day")
    ).filter((age < ROLLING_DAYS) | age.isin(*LAG_DAYS.values()))
    features = lookback_rows.withColumns(
        _build_feature_columns(BY_METER.calendar_lag, BY_METER.calendar_rolling)
    )
    return features.filter(age == 0).select(
        "meter_id", col("day").alias("origin_day"), *WEATHER_FEATURES
    )


def get_feature_lookback_days(origins: DataFrame) -> DataFrame:
    """Return the days required to compute serving features for each ``meter_id`` and ``day``."""
    age = explode(lit(sorted({*range(ROLLING_DAYS), *LAG_DAYS.values()}))).alias("age")
    return origins.select("meter_id", "day", age).select(
        "meter_id", date_sub("day", "age").alias("day")
    )


def compute_training_serving_skew(
    daily_with_weather: DataFrame, tolerance_kwh: float = 1e-6
) -> DataFrame:
    """Count serving values that are null or differ from training, per meter and history feature."""
    serving = build_serving_features(daily_with_weather).select(
        "meter_id",
        col("origin_day").alias("day"),
        struct(*HISTORY_FEATURES).alias("serving"),
    )
    counts = [
        struct(
            lit(name).alias("feature"),
            count("*").alias("compared"),
            count_if(col("serving")[name].isNull()).alias("serving_null"),
            count_if(F.abs(col("serving")[name] - col(name)) > tolerance_kwh).alias(
                "differing"
            ),
        )
        for name in HISTORY_FEATURES
    ]
    joined = training_table_weather(daily_with_weather).join(
        serving, ["meter_id", "day"]
    )
    return (
        joined.groupBy("meter_id")
        .agg(array(*counts).alias("counts"))
        .select("meter_id", inline("counts"))
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id`` and default null rain and wind values to 0."""
    defaults = {
        name: coalesce(name, lit(0.0))
        for name in OPTIONAL_MEASURES
        if name in requests.columns
    }
    return requests.dropDuplicates(["request_id"]).withColumns(defaults)


def assemble_features(
    df: DataFrame, features: Sequence[str] = tuple(WEATHER_FEATURES)
) -> DataFrame:
    """Add a ``features`` array in the given order and a ``missing`` column naming the invalid features.

    A missing rain or wind column defaults to 0; any other missing column raises an error. ``features``
    is null in rows where a value is null, NaN or infinite.
    """
    defaulted_cols = [name for name in OPTIONAL_MEASURES if name not in df.columns]
    require_columns(
        df,
        [name for name in features if name not in defaulted_cols],
        "The feature table",
    )
    values = {
        name: lit(0.0) if name in defaulted_cols else col(name).cast("double")
        for name in features
    }
    missing = concat_ws(
        ",",
        *(
            when(finite_or_null(column).isNull(), name)
            for name, column in values.items()
        )
    )
    return df.withColumn("missing", missing).withColumn(
        "features", when(col("missing") == "", array(*values.values()))
    )
