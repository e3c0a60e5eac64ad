"""Helpers for running SQL on DuckDB, reading and comparing tables, and injecting job failures."""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Event
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from meterflow.sources.folders import Location
from meterflow.sources.store import StoredTable


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run ``sql`` on DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect a column into a list, sorted by ``order_by`` or, by default, the column itself."""
    return [row[column] for row in df.orderBy(*order_by or [column]).collect()]


def read_output_table(
    spark: SparkSession, out_dir, name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Read a table that a job has written to ``out_dir``."""
    return StoredTable(spark, f"{out_dir}/{name}", keys).read()


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def crash_before_commit(table: str, kind: str = "added") -> Iterator[None]:
    """Inject a crash after data is written to ``table`` but before it is committed, and assert the block fails."""
    original_write_text = Location.write_text

    def failing_write_text(location: Location, text: str) -> None:
        if f"/{table}/" in str(location) and f".{kind}." in str(location):
            raise SimulatedCrash("simulated crash")
        original_write_text(location, text)

    with patch.object(Location, "write_text", failing_write_text):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="simulated crash"
        ):
            yield


@contextmanager
def losing_shuffle_files(spark: SparkSession, pause: float = 0.5) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output, and assert that a stage is retried.

    Failures are at least ``pause`` seconds apart. Each job is affected at most once, so none exhausts its retries.
    """
    sc, stop_event = spark.sparkContext, Event()
    status_tracker = sc.statusTracker()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    affected_jobs: set[int] = set()

    def drop_shuffle_outputs() -> None:
        while not stop_event.wait(0.005):
            active_jobs = set(status_tracker.getActiveJobsIds())
            if not active_jobs & affected_jobs and any(
                len(status_tracker.getJobInfo(job).stageIds) > 1 for job in active_jobs
            ):
                map_output_tracker.removeOutputsOnExecutor(
                    sc.getConf().get("spark.executor.id")
                )
                affected_jobs.update(active_jobs)
                stop_event.wait(pause)

    first_job_id = sc._jsc.sc().dagScheduler().numTotalJobs()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    jobs = filter(
        None,
        map(
            status_tracker.getJobInfo,
            range(first_job_id, sc._jsc.sc().dagScheduler().numTotalJobs()),
        ),
    )
    stages = filter(
        None,
        (
            status_tracker.getStageInfo(stage_id)
            for job in jobs
            for stage_id in job.stageIds
        ),
    )
    assert any(
        stage.currentAttemptId > 0 for stage in stages
    ), "no stage had to be run again"


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    floats_last = sorted(expected.schema, key=lambda field: _is_float(field.type))
    sort_keys = [
        (field.name, "ascending")
        for field in floats_last
        if not pa.types.is_list(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        _assert_same_column(
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            name,
            tolerance,
        )


def _assert_same_column(
    actual: pa.Array, expected: pa.Array, name: str, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls of {name}"
    if pa.types.is_list(expected.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"lengths of {name}"
        _assert_same_column(actual.flatten(), expected.flatten(), name, tolerance)
        return
    assert actual.type == expected.type, f"type of {name}"
    if _is_float(expected.type):
        values = [array.drop_null().to_numpy() for array in (actual, expected)]
        np.testing.assert_allclose(
            *values, rtol=tolerance, atol=tolerance, equal_nan=False, err_msg=name
        )
    else:
        assert actual.equals(
            expected
        ), f"values of {name}: {actual.diff(expected)[:500]}"


def _is_float(kind: pa.DataType) -> bool:
    return pa.types.is_floating(kind)
