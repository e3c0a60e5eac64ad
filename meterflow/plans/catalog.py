"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from meterflow.plans import (
    anomalies,
    diagnostics,
    energy_scoring,
    energy_training,
    features,
    ingest,
    live,
    meter_models,
    power_samples,
    power_scoring,
    power_training,
    series,
    serving,
    upserts,
    weather,
)

_JOB_MODULES = (
    ingest,
    series,
    weather,
    features,
    diagnostics,
    energy_training,
    energy_scoring,
    power_samples,
    power_training,
    power_scoring,
    anomalies,
    meter_models,
    upserts,
    live,
    serving,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
