from __future__ import annotations

import pytest

from tests.comparing import collect_sorted_rows
from tests.rows import list_data_files, march_date
from tremorlake.sources.frames import create_local_df
from tremorlake.sources.tables import PartitionedTable


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    """Create a table with ID 1 in the March 1 partition, ID 2 in March 2, and ID 0 in the null partition."""
    table = PartitionedTable(spark, str(tmp_path / "table"), spark.range(0).schema)
    table.write(
        create_local_df(
            spark, table.schema, [(1, march_date(1)), (2, march_date(2)), (0, None)]
        )
    )
    return table


def ids(df) -> list[int]:
    return [row_id for row_id, _ in collect_sorted_rows(df)]


def test_reads_only_requested_partitions(table):
    assert table.partitions() == {march_date(1), march_date(2), None}
    assert (
        ids(table.read([march_date(2), march_date(3), None])) == [0, 2]
        and ids(table.read([])) == []
    )


def test_lists_partitions_on_non_local_filesystem(spark, table):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.listed.link./table", f"file://{table.path}"
    )
    assert PartitionedTable(
        spark, "viewfs://listed/table", table.schema
    ).partitions() == {march_date(1), march_date(2), None}


def test_withdraw_hides_partition_from_all_readers_and_archives_files(spark, table):
    unaffected_files = {
        file
        for file in list_data_files(table.path)
        if file.parent.name != "event_date=2026-03-01"
    }
    table.withdraw([march_date(1), march_date(9)])
    table.declare("partly_withdrawn")
    assert table.partitions() == {march_date(2), None}
    assert (
        ids(table.read())
        == ids(spark.table("partly_withdrawn"))
        == ids(spark.read.parquet(table.path))
        == [0, 2]
    )
    assert list_data_files(table.path) == unaffected_files
    assert collect_sorted_rows(
        spark.read.parquet(f"{table.path}.withdrawn/*/event_date=2026-03-01")
    ) == [(1,)]


@pytest.mark.parametrize(
    ("how", "expected"), [("append", [0, 2, 3, 4]), ("write", [0, 3, 4])]
)
def test_new_writes_do_not_restore_withdrawn_rows(spark, table, how, expected):
    table.withdraw([march_date(1)])
    getattr(table, how)(
        create_local_df(spark, table.schema, [(3, march_date(1)), (4, march_date(2))])
    )
    assert ids(table.read()) == expected


def test_replace_clears_partitions_without_new_rows(spark, table):
    table.replace(
        create_local_df(spark, table.schema, [(3, march_date(1))]),
        [march_date(1), march_date(2)],
    )
    assert ids(table.read()) == [0, 3]
