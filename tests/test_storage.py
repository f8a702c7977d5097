from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from stagetrail.session import (
    create_literal_df,
    materialize,
    materialize_with_cleanup,
    new_scratch_path,
    run_concurrently,
    transient_scratch,
)
from stagetrail.sources.tables import MAX_CHANGE_FOLDERS, DELETE_MARKER
from tests.compare import assert_same_rows


@pytest.fixture
def table(warehouse):
    return warehouse.table("marts", "things")


def make_keyed_df(spark, values: dict, deleted_keys=()):
    rows = [
        {"key": key, "value": value, DELETE_MARKER: key in deleted_keys}
        for key, value in values.items()
    ]
    return create_literal_df(
        spark, rows, f"key int, value int, {DELETE_MARKER} boolean"
    )


def make_failing_df(spark):
    """Return a DataFrame that causes a task failure after some rows have been written."""
    value_expr = "if(id = 99, raise_error('made to fail'), 1) as value"
    return spark.range(100, numPartitions=4).selectExpr("int(id) as key", value_expr)


@pytest.mark.parametrize("base_rows", [3, 20_000])
def test_merge_applies_upserts_and_deletes_with_bounded_folder_count(
    spark, table, base_rows
):
    rng = random.Random(base_rows)
    expected = {key: key for key in range(base_rows)}
    table.merge(make_keyed_df(spark, expected), ["key"])
    for iteration in range(MAX_CHANGE_FOLDERS + 3):
        *upserted_keys, deleted_key = rng.sample(range(-4, 6), 4)
        table.merge(
            make_keyed_df(
                spark,
                dict.fromkeys([*upserted_keys, deleted_key], iteration),
                [deleted_key],
            ),
            ["key"],
        )
        expected |= dict.fromkeys(upserted_keys, iteration)
        expected.pop(deleted_key, None)
        assert_same_rows(table.read().collect(), expected.items())
        assert len(table.folders()) <= 1 + MAX_CHANGE_FOLDERS


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    snapshot_df = table.replace(spark.range(3)).read()
    table.replace(snapshot_df.where("id = 1"))
    assert (
        snapshot_df.count(),
        table.read().count(),
        table.read(version=1).count(),
    ) == (3, 1, 3)
    assert table.unused_folders() == table.folders(version=1)
    assert table.unused_folders(keep_versions=2) == []


def test_failed_writes_leave_table_unchanged(spark, table):
    table.merge(make_keyed_df(spark, {1: 10}), ["key"])
    with pytest.raises(Exception, match="made to fail"):
        table.replace(make_failing_df(spark))
    with pytest.raises(Exception, match="made to fail"):
        table.merge(make_failing_df(spark), ["key"])
    assert table.read().collect() == [(1, 10)]
    table.merge(make_keyed_df(spark, {2: 20}), ["key"])
    assert_same_rows(table.read().collect(), [(1, 10), (2, 20)])


def test_schema_evolution_is_opt_in_and_does_not_restore_dropped_values(spark, table):
    table.merge(make_keyed_df(spark, {1: 10}), ["key"])
    renamed_df = make_keyed_df(spark, {2: 20}).withColumnRenamed("value", "other")
    with pytest.raises(ValueError, match="other"):
        table.merge(renamed_df, ["key"])
    assert table.merge(renamed_df, ["key"], sync_columns=True).read().columns == [
        "key",
        "other",
    ]
    table.merge(make_keyed_df(spark, {3: 30}), ["key"], sync_columns=True)
    assert_same_rows(table.read().collect(), [(1, None), (2, None), (3, 30)])


def test_reading_missing_table_raises_file_not_found(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError, match="things"):
        table.read()


def test_log_append_is_idempotent_and_atomic(spark, warehouse):
    log = warehouse.log("things")
    batch_df = make_keyed_df(spark, {1: 10}).drop(DELETE_MARKER)
    log.append(batch_df, 0)
    log.append(batch_df, 0)
    with pytest.raises(Exception, match="made to fail"):
        log.append(make_failing_df(spark), 1)
    assert log.read().collect() == [(1, 10)]
    log.append(batch_df, 1)
    assert log.read().count() == 2


def test_scratch_uses_checkpoint_dir_and_only_transient_scratch_is_removed(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = materialize(spark.range(3), "lasting")
    with transient_scratch():
        materialize(spark.range(3), "passing")
        run_concurrently(spark, lambda: materialize(spark.range(3), "passing"))
        assert len(list(checkpoint_dir.glob("*/passing-*"))) == 2
    assert not list(checkpoint_dir.glob("*/passing-*"))
    assert list(checkpoint_dir.glob("*/lasting-*")) and retained_df.count() == 3


def test_materialize_with_cleanup_keeps_only_final_result(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    result_df = materialize_with_cleanup(
        lambda: materialize(spark.range(3), "one-pass"), "outcome"
    )
    assert result_df.count() == 3 and not list(checkpoint_dir.glob("*/one-pass-*"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "anything"
        )
