from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, floor, lit, nullif

from meterflow.errors import MeterflowError, MissingInputError
from meterflow.sources import store
from meterflow.sources.scratch import (
    keeps_only_result,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from meterflow.sources.store import StoredTable
from tests.support import collect_column, crash_before_commit


@pytest.fixture
def rows(spark):
    return lambda first_id, last_id, text: spark.range(
        first_id, last_id + 1, 1, 1
    ).withColumn("text", lit(text))


def test_interrupted_replace_preserves_existing_data(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path / "notes"))
    with crash_before_commit("notes", "full"):
        table.replace(rows(1, 1, "lost"))
    with pytest.raises(MissingInputError):
        table.read()
    table.replace(rows(1, 2, "old"))
    with crash_before_commit("notes", "full"):
        table.replace(rows(1, 1, "lost"))
    assert collect_column(table.read(), "text") == ["old", "old"]
    assert collect_column(table.replace(rows(1, 1, "new")), "text") == ["new"]


def test_retried_append_is_idempotent(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path / "log"))
    table.append(rows(1, 1, "a"), "first")
    with crash_before_commit("log"):
        table.append(rows(1, 1, "b"), "2024/06 run")
    for _ in range(2):
        table.append(rows(1, 1, "b"), "2024/06 run")
    assert collect_column(table.read(), "text") == ["a", "b"]
    assert table.labels() == ["first", "2024/06 run"]


def test_latest_upsert_wins_before_and_after_compaction(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(store, "COMPACT_AFTER", 3)
    table = StoredTable(spark, str(tmp_path / "state"), ["id"])
    table.replace(rows(1, 3, "a"))
    table.upsert(rows(2, 4, "b"), "z")
    table.upsert(rows(3, 3, "c"), "y")
    assert collect_column(table.read(), "text", "id") == list("abcb")
    table.upsert(rows(1, 1, "d"), "x")
    table.upsert(rows(2, 4, "b"), "z")
    assert collect_column(table.read(), "text", "id") == list("dbcb")
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_increments_read_and_rewrite_only_affected_partitions(
    spark, tmp_path, rows, monkeypatch
):
    def list_partition_dirs(df):
        return sorted(
            {
                file.partition("version=0000000")[2].rpartition("/")[0]
                for file in df.inputFiles()
            }
        )

    monkeypatch.setattr(store, "COMPACT_AFTER", 2)
    table = StoredTable(spark, str(tmp_path / "state"), ["id"], floor(col("id") / 10))
    table.replace(rows(0, 29, "a"), properties={"kept": True})
    table.upsert(rows(28, 29, "b"), "first")
    original_contents = {
        file: file.read_bytes() for file in tmp_path.glob("state/*/part=[01]/*.parquet")
    }
    assert len(original_contents) == 2
    # Corrupt the other partitions so that any attempt to read them fails.
    for file in original_contents:
        file.write_bytes(b"not parquet")
    assert (
        collect_column(table.read_near(rows(20, 20, "")), "text", "id")
        == ["a"] * 8 + ["b"] * 2
    )
    assert table.read_near(rows(50, 50, "")).collect() == []
    for file, content in original_contents.items():
        file.write_bytes(content)
    table.upsert(rows(29, 30, "c"), "second")

    reopened = StoredTable(spark, str(tmp_path / "state"), ["id"])
    assert collect_column(reopened.read(), "text", "id") == ["a"] * 28 + list("bcc")
    assert [path[:3] + path[-1] for path in list_partition_dirs(reopened.read())] == [
        "0010",
        "0011",
        "0042",
        "0043",
    ]
    assert (reopened.properties(), len(reopened.superseded())) == ({"kept": True}, 4)


def test_read_near_prunes_partitions_and_matches_null_partition(
    spark, tmp_path, rows, capsys
):
    table = StoredTable(
        spark, str(tmp_path / "state"), ["id"], nullif(floor(col("id") / 10), lit(0))
    )
    table.replace(rows(0, 29, "a"))
    table.read_near(rows(20, 20, "")).explain()
    assert (
        "part#"
        in capsys.readouterr().out.partition("PartitionFilters: [")[2].partition("]")[0]
    )
    assert collect_column(table.read_near(rows(9, 10, "")), "id") == list(range(20))
    assert table.read_near(rows(1, 0, "")).collect() == []


def test_appends_are_compacted_without_rewriting_older_rows(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(store, "COMPACT_AFTER", 3)
    table = StoredTable(spark, str(tmp_path / "log"))
    initial_files = table.replace(rows(0, 0, "a")).inputFiles()
    for batch_id in [*range(1, 7), 2]:
        table.append(rows(batch_id, batch_id, "b"), str(batch_id))
    assert collect_column(table.read(), "id") == list(range(7))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert set(initial_files) < set(table.read().inputFiles())


def test_empty_partitioned_table_preserves_columns(spark, tmp_path, rows):
    assert StoredTable(spark, str(tmp_path / "empty")).replace(
        rows(1, 0, "a"), ["text"]
    ).columns == ["id", "text"]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark, rows):
    def list_input_files(df):
        return [Path(file.removeprefix("file://")) for file in df.inputFiles()]

    outer_files = list_input_files(materialize(rows(1, 1, "a")))
    with scratch_scope():
        scoped_files = list_input_files(materialize(rows(1, 1, "b")))
        assert scoped_files[0].is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_files[0].exists() and not scoped_files[0].exists()


def test_keeps_only_result_deletes_intermediate_tables(spark, rows):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("scratch-*"))
    result_df = keeps_only_result(
        lambda: materialize(rows(1, 2, "a")).filter("id = 2")
    )()
    assert (
        collect_column(result_df, "id") == [2]
        and len(set(checkpoint_dir.glob("scratch-*")) - existing_dirs) == 1
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(spark, master):
    with (
        patch.object(type(spark.conf), "get", return_value=None),
        patch.multiple(
            spark.sparkContext, master=master, getCheckpointDir=lambda: None
        ),
        pytest.raises(MeterflowError, match="spark.checkpoint.dir"),
    ):
        get_shared_folder(spark)
