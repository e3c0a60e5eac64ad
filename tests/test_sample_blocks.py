from meterflow.operators.lookback import (
    build_history_blocks,
    lookback_windows,
    split_series,
)
from meterflow.operators.sample_blocks import build_sample_blocks
from tests.support import assert_same_rows


def test_meter_spanning_arrow_batches_remains_one_series(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    readings = session.range(200).selectExpr(
        "id AS reading_id",
        "if(id < 5, 1L, 2L) AS meter_id",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, int(id)) AS ts",
        "sin(id / 5) AS power_kw",
    )
    expected = lookback_windows(build_history_blocks(split_series(readings)))
    assert_same_rows(lookback_windows(build_sample_blocks(readings)), expected)
