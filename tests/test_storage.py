"""Test that writes to stored tables are atomic."""

from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from daybook.parallel import run_concurrently
from daybook.schemas import BALANCES
from daybook.storage.names import CATALOG_LOCK
from daybook.storage.scratch import get_shared_dir, stage
from daybook.storage.table import ConcurrentWriteError, Table
from daybook.storage.warehouse import Warehouse
from tests.building import make_df, jan
from tests.comparing import collect_rows


@pytest.fixture
def table(warehouse) -> Table:
    return warehouse.table(BALANCES)


@pytest.fixture
def rows(spark):
    """Return a factory that builds a balances DataFrame for one account on the given January days."""
    return lambda account_rk, *days: make_df(
        spark, BALANCES, [(jan(day), account_rk) for day in days]
    )


def content(df) -> list[tuple[int, int]]:
    return sorted((row.on_date.day, row.account_rk) for row in df.collect())


def test_replace_overwrites_only_listed_partitions(table, rows):
    table.overwrite(rows(1, 1, 2, 3))
    snapshot_df = table.read()
    table.replace(rows(2, 2), [jan(2), jan(3)])

    assert content(table.read()) == [(1, 1), (2, 2)]
    assert content(snapshot_df) == [(1, 1), (2, 1), (3, 1)]
    assert set(table.read([jan(1)]).inputFiles()) < set(snapshot_df.inputFiles())
    assert [path[-10:] for path in table.unused_folders()] == [
        "2018-01-02",
        "2018-01-03",
    ]


def test_failed_write_leaves_data_and_metadata_unchanged(table, rows):
    table.overwrite(rows(1, 1), {"done": 1})
    failing_df = (
        rows(2, 1, 2)
        .repartition(2)
        .filter(F.assert_true(F.col("on_date") < jan(2)).isNull())
    )

    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.overwrite(failing_df, {"done": 2})
    with pytest.raises(ValueError, match="outside the replaced partitions"):
        table.replace(rows(2, 1, 2), [jan(1)], {"done": 2})
    assert (content(table.read()), table.marks()) == ([(1, 1)], {"done": 1})


def test_external_files_are_read_in_place_and_never_modified(
    spark, table, rows, tmp_path
):
    source_path = str(tmp_path / "source")
    rows(1, 1, 2).write.parquet(source_path)
    table.adopt(source_path)
    table.create()
    table.replace(rows(2, 2), [jan(2)])
    table.append(rows(3, 1))

    assert content(table.read()) == [(1, 1), (1, 3), (2, 2)]
    table.truncate()
    assert table.read().isEmpty()
    assert content(spark.read.parquet(source_path)) == [(1, 1), (2, 1)]


def test_concurrent_appends_all_commit_and_compact_into_one_file(spark, table, rows):
    table.append(rows(0, 2), {"batch": 7})
    run_concurrently(
        spark, *(partial(table.append, rows(n, 1), {f"job {n}": 1}) for n in range(4))
    )
    table.compact(max_folders=3)

    assert content(table.read()) == [(1, 0), (1, 1), (1, 2), (1, 3), (2, 0)]
    assert (len(table.read([jan(1)]).inputFiles()), len(table.marks())) == (1, 5)


def test_replace_fails_on_concurrent_write_conflict(
    warehouse, table, rows, monkeypatch
):
    original_write = table._write

    def write_with_conflict(*args):
        warehouse.table(BALANCES).append(rows(1, 1))
        return original_write(*args)

    monkeypatch.setattr(table, "_write", write_with_conflict)
    with pytest.raises(ConcurrentWriteError):
        table.replace(rows(2, 1), [jan(1)])
    assert content(table.read()) == [(1, 1)]


def test_upserts_and_deletes_are_applied_and_preserved_by_compaction(spark, table):
    def apply_changes(text: str) -> None:
        table.revise(
            make_df(spark, BALANCES, text),
            BALANCES.key,
            deleted=F.isnull("currency_rk"),
        )

    table.overwrite(
        make_df(
            spark,
            BALANCES,
            "2018-01-01;1;10\n2018-01-01;2;10\n2018-01-01;3;10\n2018-01-02;1;10",
        )
    )
    apply_changes("2018-01-01;1;20\n2018-01-01;2;20\n2018-01-01;4;20")
    apply_changes("2018-01-01;1;30\n2018-01-01;2")
    expected = [
        (jan(1), 1, 30, None),
        (jan(1), 3, 10, None),
        (jan(1), 4, 20, None),
        (jan(2), 1, 10, None),
    ]
    assert sorted(collect_rows(table.read())) == expected
    table.compact(max_folders=2)
    assert (
        sorted(collect_rows(table.read())) == expected
        and table.versions.read().count() == 4
    )


def test_qualified_names_resolve_to_latest_data_in_attached_warehouse(
    spark, warehouse, table, rows, tmp_path
):
    def read_by_name() -> list[tuple[int, int]]:
        return content(spark.sql("SELECT * FROM ds.ft_balance_f"))

    rows(1, 1, 2).write.parquet(str(tmp_path / "it's [old]"))
    table.adopt(str(tmp_path / "it's [old]"))
    with CATALOG_LOCK:
        snapshot_df = warehouse.sql("TABLE ds.ft_balance_f")
        assert (
            snapshot_df.columns == BALANCES.columns
            and spark.table("logs.logs").isEmpty()
        )
        table.replace(rows(2, 2, 3), [jan(2), jan(3)])
        table.replace(rows(3, 3), [jan(3)])
        assert read_by_name() == [(1, 1), (2, 2), (3, 3)]
        table.revise(rows(1, 1, 4), BALANCES.key, deleted=F.col("on_date") == jan(1))
        warehouse.log.write("noted")
        assert (
            read_by_name() == [(2, 2), (3, 3), (4, 1)]
            and spark.table("logs.logs").count() == 1
        )
        Warehouse(spark, tmp_path / "other").attach()
        assert not spark.catalog.tableExists("ds.ft_balance_f")
    assert content(snapshot_df) == [(1, 1), (2, 1)] and content(table.read()) == [
        (2, 2),
        (3, 3),
        (4, 1),
    ]


def test_failed_step_logs_failure_instead_of_end(warehouse):
    assert warehouse.log.read().isEmpty()
    with warehouse.log.step("first"):
        pass
    with pytest.raises(KeyError), warehouse.log.step("second"):
        raise KeyError

    assert collect_rows(
        warehouse.log.read().orderBy("log_id").drop("log_date_time")
    ) == [
        (1, "Start first"),
        (2, "End first"),
        (3, "Start second"),
        (4, "Failed second (KeyError)"),
    ]


def test_intermediate_results_are_staged_in_shared_dir(spark, rows):
    assert all(get_shared_dir(spark) in path for path in stage(rows(1, 1)).inputFiles())


def test_shared_dir_must_be_configured_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
