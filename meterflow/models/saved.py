"""Model persistence. A model is stored as a small table with one row per tree or unit, plus a few properties."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from meterflow.errors import InvalidModelError, MissingModelError
from meterflow.sources.store import StoredTable

# Every scoring task receives the whole model, so cap its size and its number of trees or units.
MAX_MEMBERS = 10_000
MAX_MEGABYTES = 64


def save_model(
    spark: SparkSession, path: str, members: pa.Table, properties: Mapping[str, Any]
) -> None:
    """Save a model as the latest version at ``path``. If interrupted, the previous version stays current."""
    StoredTable(spark, path).replace(
        spark.createDataFrame(members).coalesce(1), properties=properties
    )


def read_model_rows(
    spark: SparkSession, path: str, name: str, fields: Sequence[str]
) -> tuple[DataFrame, dict[str, Any]]:
    """Read a model's rows and properties, validating that its schema has the (possibly nested) ``fields``.

    ``path`` is either a directory written by ``save_model`` or a plain Parquet table.
    """
    table = StoredTable(spark, path)
    if table.exists():
        df, properties = table.read(), table.properties()
    elif table.location.holds_parquet():
        df, properties = spark.read.parquet(str(path)), {}
    else:
        raise MissingModelError(
            f"The {name} model was not found at {path}. Train and save it first."
        )
    try:
        df.select(*fields)
    except AnalysisException as error:
        raise InvalidModelError(
            f"{path} does not hold the {name} model, which has {', '.join(fields)}."
        ) from error
    return df, properties


def load_model(
    spark: SparkSession, path: str, name: str, fields: Sequence[str]
) -> tuple[pa.Table, dict[str, Any]]:
    """Read a model with ``read_model_rows`` and collect it to the driver, ordered by the first of ``fields``."""
    df, properties = read_model_rows(spark, path, name, fields)
    members = df.orderBy(fields[0]).limit(MAX_MEMBERS + 1).toArrow()
    if not 0 < members.num_rows <= MAX_MEMBERS or members.nbytes > MAX_MEGABYTES << 20:
        raise InvalidModelError(
            f"The {name} model at {path} must have 1 to {MAX_MEMBERS} rows in {MAX_MEGABYTES} MB."
        )
    return members, properties
