"""Tests that table writes are atomic and the audit log is append-only."""

from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest

from tallyhouse import Warehouse
from tallyhouse.session import with_settings
from tallyhouse.sources import publish, scratch
from tallyhouse.sources.audit import AuditLog, read_audit_log
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.warehouse import (
    STATE,
    MissingTableError,
    clone_empty,
    copy_table,
)
from tallyhouse.spec import Partitioning
from tests.support import (
    SimulatedCrash,
    bag,
    make_df,
    jan,
    count_scanned_rows,
    session_settings,
    stopped_before_publishing,
)

SCHEMA = "day date, value int"


@pytest.fixture
def daily(spark, warehouse):
    table = warehouse.table("dm.daily", Partitioning.by_day("day"))
    table.replace(
        make_df(spark, SCHEMA, [(jan(1), 1), (jan(2), 2), (jan(3), 3), (None, 4)])
    )
    return table


def test_replace_accepts_dataframe_derived_from_same_table(daily):
    original_df = daily.read()
    daily.replace(original_df.filter("value > 2"))
    assert bag(daily.read()) == bag([(jan(3), 3), (None, 4)])


def test_failed_and_interrupted_writes_leave_table_unchanged(daily):
    original_rows = bag(daily.read())
    with pytest.raises(Exception, match="bad row"):
        daily.replace(
            daily.read().selectExpr(
                "day", "if(value = 3, raise_error('bad row'), value) AS value"
            )
        )
    with stopped_before_publishing(daily.name):
        daily.append(daily.read())
    assert bag(daily.read()) == original_rows


def test_partition_overwrite_clears_targets_without_rows_and_preserves_other_partitions(
    spark, daily
):
    original_files = daily.read([jan(1)]).inputFiles()
    daily.replace(make_df(spark, SCHEMA, [(jan(2), 20)]), [jan(2), jan(3), jan(4)])
    assert bag(daily.read()) == bag([(jan(1), 1), (jan(2), 20), (None, 4)])
    assert daily.read([jan(1)]).inputFiles() == original_files
    assert daily.missing_days([jan(3), jan(4), jan(5)]) == [jan(5)]


def test_writes_reject_rows_outside_target_partitions_and_schema_mismatches(
    spark, daily
):
    with pytest.raises(ValueError, match="outside the days"):
        daily.replace(make_df(spark, SCHEMA, [(jan(1), 9)]), [jan(2)])
    with pytest.raises(ValueError, match="holds"):
        daily.append(make_df(spark, "day date, value string", []))


def test_monthly_partition_is_sorted_by_day(spark, warehouse):
    table = warehouse.table("ds.monthly", Partitioning.by_month("day"))
    table.replace(
        make_df(spark, SCHEMA, [(jan(day), day) for day in range(31, 0, -1)]).coalesce(
            1
        )
    )
    assert [row.value for row in table.read([jan(15)]).collect()] == list(range(1, 32))


def test_table_path_is_readable_as_plain_parquet(spark, daily):
    daily.replace(make_df(spark, SCHEMA, [(jan(2), 20)]), [jan(2), jan(3)])
    daily.append(make_df(spark, SCHEMA, [(jan(1), 10)]))
    expected = bag([(jan(1), 1), (jan(1), 10), (jan(2), 20), (None, 4)])
    assert bag(spark.read.parquet(daily.folder).select("day", "value")) == expected
    assert (
        bag(
            duckdb.sql(
                f"SELECT day, value FROM '{daily.folder}/**/*.parquet'"
            ).fetchall()
        )
        == expected
    )


@pytest.mark.parametrize("moves", range(8))
def test_publish_is_atomic_when_interrupted_at_any_move(
    spark, daily, moves, monkeypatch
):
    monkeypatch.setattr(publish, "PATIENCE_SECONDS", 0)
    original_rows = bag(daily.read())
    original_move = HadoopFileSystem.move
    remaining_moves = iter(range(moves))

    def move_or_crash(*args):
        if next(remaining_moves, None) is None:
            raise SimulatedCrash
        original_move(*args)

    with patch.object(HadoopFileSystem, "move", move_or_crash), pytest.raises(
        SimulatedCrash
    ):
        daily.replace(
            make_df(spark, SCHEMA, [(jan(2), 20)]), [jan(2), jan(3)], {"done": True}
        )
    expected = (
        (bag([(jan(1), 1), (jan(2), 20), (None, 4)]), True)
        if moves
        else (original_rows, None)
    )
    assert (bag(daily.read()), daily.notes.get("done")) == expected


def test_reader_waits_for_in_progress_publish(spark, daily):
    original_move_into = HadoopFileSystem.move_into
    count_futures = []

    def move_with_concurrent_read(*args):
        count_futures.append(pool.submit(lambda: daily.read().count()))
        assert wait(count_futures, timeout=1).not_done
        original_move_into(*args)

    with ThreadPoolExecutor() as pool, patch.object(
        HadoopFileSystem, "move_into", move_with_concurrent_read
    ):
        daily.replace(make_df(spark, SCHEMA, [(jan(2), 20)]))
    assert [future.result() for future in count_futures] == [1]


def test_later_write_preserves_metadata_but_resets_state(daily):
    daily.replace(daily.read(), notes={"loaded": 1, STATE: "clean"})
    assert daily.notes == {"loaded": 1, STATE: "clean"}
    daily.append(daily.read(), {"batch": 2})
    assert daily.notes == {"loaded": 1, "batch": 2, STATE: None}


def test_table_copy_is_independent_and_drop_is_idempotent(spark, warehouse, daily):
    original_rows = bag(daily.read())
    backup = copy_table(warehouse, daily.name, "dm.backup")
    daily.replace(make_df(spark, SCHEMA, []))
    copy_table(warehouse, backup.name, daily.name)
    backup.drop()
    backup.drop()
    assert bag(daily.read()) == original_rows
    with pytest.raises(MissingTableError):
        backup.read()


def test_partition_overwrite_rejects_unpartitioned_table(spark, warehouse):
    with pytest.raises(ValueError, match="not stored by date"):
        warehouse.table("dm.whole").replace(make_df(spark, SCHEMA, []), [jan(1)])


def test_clone_empty_overwrites_target_with_source_schema_and_no_rows(
    spark, warehouse, daily
):
    warehouse.table("dm.clone").replace(spark.range(3))
    clone_df = spark.read.parquet(
        clone_empty(warehouse, daily.name, "dm.clone").folder
    ).drop(daily.partitioning.name)
    assert (clone_df.dtypes, clone_df.count()) == (daily.read().dtypes, 0)
    with pytest.raises(ValueError, match="onto itself"):
        clone_empty(warehouse, daily.name, daily.name)


def test_replaced_and_dropped_rows_are_archived_rather_than_deleted(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "my warehouse"))
    table = warehouse.table("rd.numbers")
    table.replace(spark.range(3))
    table.replace(spark.range(3, 5))
    table.drop()
    archived_paths = map(
        str, Path(warehouse.folder, "replaced", table.name).rglob("*.parquet")
    )
    assert bag(spark.read.parquet(*archived_paths)) == bag(spark.range(5))


def test_audit_log_is_append_only_and_omits_end_event_for_failed_step(warehouse):
    assert read_audit_log(warehouse).count() == 0
    first_log = AuditLog(warehouse, "job", "night 1/a")
    second_log = AuditLog(warehouse, "job", "night 2")
    with pytest.raises(SimulatedCrash), first_log.step("load"):
        raise SimulatedCrash
    with second_log.step("load") as counts:
        counts["rows_read"] = 5
    audit_df = read_audit_log(warehouse).select("run_id", "event", "rows_read")
    assert bag(audit_df) == bag(
        [
            ("night 1/a", "start", None),
            ("night 2", "start", None),
            ("night 2", "end", 5),
        ]
    )
    assert (first_log.has_finished("load"), second_log.has_finished("load")) == (
        False,
        True,
    )


def test_intermediates_use_checkpoint_dir_and_cleanup_is_scoped_to_step(
    spark, tmp_path
):
    with patch.object(type(spark.conf), "get", return_value=str(tmp_path)):
        retained_df = scratch.materialize(spark.range(3), "lasting")
        with scratch.discarding_intermediates(spark):
            assert scratch.materialize(spark.range(5), "passing").count() == 5
            assert len(list(tmp_path.iterdir())) == 2
    assert len(list(tmp_path.iterdir())) == 1 and retained_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark):
    with (
        patch.object(type(spark.conf), "get", return_value=None),
        patch.object(spark.sparkContext, "getCheckpointDir", return_value=None),
        patch.object(spark.sparkContext, "master", "yarn"),
        pytest.raises(RuntimeError, match="spark.checkpoint.dir"),
    ):
        scratch.create_scratch_folder(spark, "trial")


def test_write_split_by_flag_is_plain_parquet_and_preserves_session_config(
    spark, warehouse
):
    df = spark.range(100).selectExpr("id", "id % 10 = 0 AS rare")
    table = warehouse.table("stage.numbers")
    original_config = spark.conf.getAll
    table.replace_apart(df, "rare")
    assert (
        bag(table.read())
        == bag(spark.read.parquet(table.folder).select("id", "rare"))
        == bag(df)
    )
    assert count_scanned_rows(table.read().filter("rare")) == 10
    assert spark.conf.getAll == original_config


def test_cloned_session_inherits_runtime_config(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        cloned_session_df = with_settings(
            spark.range(100), {"spark.sql.adaptive.enabled": "false"}
        )
    assert cloned_session_df.repartition("id").rdd.getNumPartitions() == 7
