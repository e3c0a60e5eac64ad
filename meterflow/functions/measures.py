"""Unit conversions, scaling and forecast errors for power and energy."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when

MINUTES_PER_HOUR = 60


def power_to_energy(power_kw: Column, minutes: float = 1) -> Column:
    """Convert a constant load of ``power_kw`` over ``minutes`` to kWh."""
    return power_kw * minutes / MINUTES_PER_HOUR


def mean_power(energy_kwh: Column, reading_count: Column) -> Column:
    """Return the mean kW of one-minute readings totalling ``energy_kwh``, or null if ``reading_count`` is 0."""
    return try_divide(energy_kwh * MINUTES_PER_HOUR, reading_count)


def minmax_scale(value: Column, low: Column, high: Column) -> Column:
    """Map ``low`` to 0 and ``high`` to 1, without clipping. A zero range is treated as 1."""
    return (value - low) / _safe_range(low, high)


def minmax_inverse(scaled: Column, low: Column, high: Column) -> Column:
    """Invert ``minmax_scale``."""
    return scaled * _safe_range(low, high) + low


def _safe_range(low: Column, high: Column) -> Column:
    return when(high == low, 1.0).otherwise(high - low)


def power_error(actual: Column, predicted: Column) -> Column:
    """Return the next-minute forecast error, positive when actual power exceeds the prediction."""
    return actual - predicted


def energy_error(actual: Column, predicted: Column) -> Column:
    """Return the 30-day forecast error, positive when the prediction exceeds actual consumption."""
    return predicted - actual
