"""Test that upserts recover from interruptions, are idempotent and do not reread the initial load."""

import re
from datetime import date

import pyarrow.compute as pc
import pytest
from meterflow.plans import upserts, upserts_sql
from meterflow.sources import store
from tests import fleet
from tests.support import (
    assert_same_rows,
    crash_before_commit,
    run_sql,
    read_output_table,
)


def messages(count):
    return fleet.table(
        "meter_feed",
        [
            (i, fleet.SEASONAL, fleet.LAST_DAY, 1.5, fleet.NEW_YEAR)
            for i in range(count)
        ],
    )


@pytest.mark.parametrize("interrupted_table", ["_increments", "_ids", "", "_spans"])
def test_messages_are_deduplicated_across_overlapping_feeds(
    spark, odd_fleet, tmp_path, interrupted_table
):
    out_dir = str(tmp_path / "out")
    partial_feed_dir = fleet.write_fleet(
        tmp_path / "half", meter_feed=fleet.meter_feed()[::2]
    )
    with crash_before_commit(f"merged_daily_energy{interrupted_table}"):
        upserts.upsert_daily_energy(spark, partial_feed_dir, out_dir)

    empty_archive_dir = fleet.write_fleet(
        tmp_path / "later", meter_readings=fleet.meter_readings()[:0]
    )
    for _ in range(2):
        merged_df = upserts.upsert_daily_energy(spark, empty_archive_dir, out_dir)
    assert_same_rows(merged_df, run_sql(upserts_sql.UPSERT_DAILY_ENERGY, odd_fleet))


def test_single_day_upsert_reads_and_rewrites_only_its_month_partition(
    spark, odd_fleet, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "COMPACT_AFTER", 2)
    upserts.upsert_daily_energy(
        spark,
        fleet.write_fleet(tmp_path / "start", meter_feed=messages(0)),
        str(tmp_path),
    )
    december_partition = f"part={(2024 * 12 + 12) % 120}"
    other_files = [
        file
        for file in tmp_path.glob("merged_daily_energy/*/*/*.parquet")
        if file.parent.name != december_partition
    ]
    original_contents = [file.read_bytes() for file in other_files]
    # Corrupt the other month partitions to verify that two merges and a compaction never read them.
    for file in other_files:
        file.write_bytes(b"not a Parquet file")
    for message_count in (1, 2):
        data_dir = fleet.write_fleet(
            tmp_path / f"day_{message_count}", meter_feed=messages(message_count)
        )
        upserts.upsert_daily_energy(spark, data_dir, str(tmp_path))
    assert len(other_files) > 30
    assert [
        path.name for path in tmp_path.glob("merged_daily_energy/*[234].*/part=*")
    ] == [december_partition] * 3

    for file, content in zip(other_files, original_contents):
        file.write_bytes(content)
    merged_df = upserts.upsert_daily_energy(spark, data_dir, str(tmp_path))
    assert_same_rows(merged_df, run_sql(upserts_sql.UPSERT_DAILY_ENERGY, data_dir))
    assert read_output_table(spark, tmp_path, "merged_daily_energy_ids").columns == [
        "message_id"
    ]


def test_older_weather_files_never_replace_newer_ones(spark, odd_fleet, tmp_path):
    out_dir = str(tmp_path / "out")
    oldest_weather_dir = fleet.write_fleet(
        tmp_path / "old", weather_files=fleet.weather_files()[:1]
    )
    for data_dir in (oldest_weather_dir, odd_fleet, odd_fleet, oldest_weather_dir):
        merged_df = upserts.upsert_weather(spark, data_dir, out_dir)
    assert_same_rows(merged_df, run_sql(upserts_sql.UPSERT_WEATHER, odd_fleet))


def test_interrupted_refresh_resumes_from_incremental_data_only(
    spark, odd_fleet, tmp_path
):
    out_dir = str(tmp_path / "out")
    with crash_before_commit("refreshed_training_table"):
        upserts.refresh_training_table(spark, odd_fleet, out_dir)

    incremental_readings = fleet.meter_readings().filter(
        pc.field("received_at") >= fleet.LAST_DAY.replace(month=10, day=1)
    )
    incremental_dir = fleet.write_fleet(
        tmp_path / "later", meter_readings=incremental_readings
    )
    for _ in range(2):
        refreshed_df = upserts.refresh_training_table(spark, incremental_dir, out_dir)
    assert_same_rows(
        refreshed_df, run_sql(upserts_sql.REFRESH_TRAINING_TABLE, odd_fleet)
    )


def test_refresh_does_not_broadcast_daily_tables(
    spark, odd_fleet, tmp_path, monkeypatch, capsys
):
    original_write = store.StoredTable._write
    monkeypatch.setattr(
        store.StoredTable,
        "_write",
        lambda *args: args[1].explain() or original_write(*args),
    )
    upserts.refresh_training_table(spark, odd_fleet, str(tmp_path)).explain()
    join_strategies = re.findall(
        r"(\w+Join) \[meter_id#\d+L, day#", capsys.readouterr().out
    )
    assert set(join_strategies) == {"SortMergeJoin"}
