"""Tests for folder tables, catalog tables, text exports and the databases that contain them."""

import re
import uuid
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from keepstep import (
    BadRows,
    ColumnMismatch,
    ConcurrentWrite,
    Mark,
    Mode,
    SyncError,
    TableNotFound,
    TableSpec,
    copy_table,
)
from keepstep.checkpoints import Checkpoint, get_checkpoint_dir
from keepstep.folders import Folder
from keepstep.jobs.merge import delete_missing_rows, merge_into
from keepstep.sources import (
    CatalogTable,
    Database,
    FileSource,
    FolderTable,
    MergeableTable,
    TextExport,
    catalog_database,
    folder_database,
    read_table,
    write_export,
)
from keepstep.streaming.batches import read_file_stream
from keepstep.streaming.changes import sync_stream
from tests.awkward_tables import TEXTS
from tests.support import (
    InjectedFailure,
    assert_rows_equal,
    create_df,
    get_query_plan,
    source,
)

ROW_SCHEMA = "id int, month string, rv int"
VERSIONED_OPTIONS = {"key": "id", "version": "rv"}


@pytest.fixture
def database(spark) -> str:
    name = f"db_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def test_adopted_files_are_not_modified_even_with_special_characters_in_path(
    spark, tmp_path
):
    folder = tmp_path / "a b%20[é]{*}+"
    create_df(spark, "id int, v int", (1, 1), (2, 2)).write.parquet(str(folder / "old"))
    original_contents = {file: file.read_bytes() for file in (folder / "old").iterdir()}
    table = FolderTable(spark, str(folder / "table")).adopt(
        str(folder / "old"), key="id"
    )
    original_df = table.read()
    for value in (8, 9):
        merge_into(table, create_df(spark, "id int, v int", (2, value)))
    assert_rows_equal(
        FolderTable(spark, str(folder / "table")).read(), [(1, 1), (2, 9)]
    )
    assert_rows_equal(original_df, [(1, 1), (2, 2)])
    assert {
        file: file.read_bytes() for file in (folder / "old").iterdir()
    } == original_contents
    assert table.superseded_files() and all(
        "/table/" in file for file in table.superseded_files()
    )


def test_partitioned_files_cannot_be_adopted(spark, tmp_path):
    create_df(spark, "id int, month string", (1, "jan")).write.partitionBy(
        "month"
    ).parquet(str(tmp_path / "old"))
    with pytest.raises(SyncError, match="cannot be adopted"):
        FolderTable(spark, str(tmp_path / "table")).adopt(str(tmp_path / "old"))


def test_concurrent_write_rejects_later_commit(spark, table):
    target = table("id int", (1,))
    with pytest.raises(ConcurrentWrite):
        target.replace(
            create_df(spark, "id int", (2,)),
            before_publish=lambda: target.append(create_df(spark, "id int", (3,))),
        )
    assert_rows_equal(target.read(), [(1,), (3,)])


def test_compaction_preserves_rows_and_reduces_file_count(spark, table):
    target = table("id int", (1,), (2,), (3,), key="id")
    target.append(create_df(spark, "id int", (0,)))
    assert target.compact() == 4
    assert len(target.files()) == 1
    assert_rows_equal(target.read(), [(0,), (1,), (2,), (3,)])


def test_partition_values_distinguish_empty_string_from_null(table):
    rows = [
        (1, ""),
        (2, None),
        (3, "__HIVE_DEFAULT_PARTITION__"),
        (4, "007"),
        (5, "a=b/c"),
        (6, "~"),
        (7, "~~ a "),
    ]
    stored_df = table("id int, p string", *rows, partition_by="p").read()
    assert_rows_equal(stored_df, rows)
    assert re.search(
        r"PartitionFilters: .*007", get_query_plan(stored_df.filter("p = '007'"))
    )


def test_added_column_is_null_until_backfilled_by_repair(spark, table, control):
    source_table = source(spark, ROW_SCHEMA, (1, "jan", 1), **VERSIONED_OPTIONS)
    target = table("id int, rv int")
    copy_table(source_table, target, control)
    target.add_columns("month string")
    assert_rows_equal(target.read(), [(1, 1, None)])
    copy_table(source_table, target, control, mode=Mode.REPAIR)
    assert_rows_equal(target.read(), [(1, 1, "jan")])
    with pytest.raises(ColumnMismatch):
        target.add_columns("MONTH int")


def test_file_source_is_rejected_as_target(spark, control, tmp_path):
    create_df(spark, "id int", (1,)).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(TableNotFound, match="can be written to"):
        copy_table(
            source(spark, "id int"), FileSource(spark, str(tmp_path / "plain")), control
        )


def test_checkpoint_is_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with Checkpoint(spark.range(3)) as checkpoint:
        folder = Folder(spark, checkpoint.rows.inputFiles()[0].rsplit("/", 1)[0])
        assert folder.path.startswith(Folder(spark, get_checkpoint_dir(spark)).path)
        assert checkpoint.count == checkpoint.rows.count() == 3
    assert not folder.exists()


@pytest.mark.parametrize(
    ("layout", "overwrite_mode"),
    [
        ("", "static"),
        ("PARTITIONED BY (month)", "static"),
        ("PARTITIONED BY (month)", "dynamic"),
    ],
)
def test_catalog_table_supports_full_load_and_merge(
    spark, database, control, quarantine, settings, layout, overwrite_mode
):
    settings("spark.sql.sources.partitionOverwriteMode", overwrite_mode)
    columns = "id bigint, note string DEFAULT 'new', month varchar(3)"
    spark.sql(f"CREATE TABLE {database}.t ({columns}) USING parquet {layout}")
    spark.sql(f"INSERT INTO {database}.t VALUES (9, 'stale', 'dec')")
    target = CatalogTable(spark, f"{database}.t")
    copy_table(
        source(
            spark,
            ROW_SCHEMA,
            (1, "jan", 1),
            (2, "feb", 2),
            (3, None, 3),
            **VERSIONED_OPTIONS,
        ),
        target,
        control,
    )
    files_before = set(target.read().inputFiles())

    updated_source = source(
        spark,
        ROW_SCHEMA,
        (1, "jan", 1),
        (2, "it's", 4),
        (2 + 2, "a'b", 5),
        **VERSIONED_OPTIONS,
    )
    result = copy_table(
        updated_source, target, control, delete=True, quarantine=quarantine
    )
    assert (result.mode, result.set_aside, control.state(target.name).is_ok) == (
        Mode.INCREMENTAL,
        1,
        True,
    )
    copy_table(
        source(spark, ROW_SCHEMA, (4, "jan", 6), **VERSIONED_OPTIONS), target, control
    )
    assert_rows_equal(
        spark.table(f"{database}.t"),
        [(1, "new", "jan"), (2, "new", "feb"), (4, "new", "jan")],
    )
    assert bool(files_before & set(target.read().inputFiles())) == bool(layout)


@pytest.mark.parametrize("job", ["copy", "stream", "sweep"])
@pytest.mark.parametrize("layout", ["", "PARTITIONED BY (month)"])
def test_catalog_table_recovers_from_failed_write_without_data_loss(
    spark, database, control, monkeypatch, tmp_path, layout, job
):
    name = f"{database}.t"
    unchanged_rows = [(1, 1, "x", "jan"), (7, 1, "only here", "mar")]
    spark.sql(
        f"CREATE TABLE {name} (id int, rv int, note string DEFAULT 'new', month string) USING parquet {layout}"
    )
    spark.sql(
        f"INSERT INTO {name} VALUES {unchanged_rows[0]}, {unchanged_rows[1]}, (2, 2, 'y', 'jan'), (3, 2, 'z', 'feb')"
    )
    target = CatalogTable(spark, name, **VERSIONED_OPTIONS)
    control.update(name, source_table="origin", mark=Mark("2", "int"))
    updated_source = source(
        spark, ROW_SCHEMA, (2, "jan", 3), (3, "mar", 4), **VERSIONED_OPTIONS
    )
    input_dir = str(tmp_path / "inbox")
    updated_source.read().write.parquet(input_dir)
    feed_df = read_file_stream(spark, input_dir, ROW_SCHEMA)
    checkpoint_dir = str(tmp_path / "progress")
    run_job = {
        "copy": lambda: copy_table(updated_source, target, control),
        "stream": lambda: sync_stream(
            feed_df, "origin", target, control, checkpoint_dir
        ).awaitTermination(),
        "sweep": lambda: delete_missing_rows(
            source(spark, "id int", (1,), (7,)), target, control
        ),
    }[job]

    def truncate_and_fail(*args, **kwargs) -> None:
        monkeypatch.undo()
        spark.sql(
            f"TRUNCATE TABLE {name}" + (" PARTITION (month = 'jan')" if layout else "")
        )
        raise InjectedFailure("link lost")

    monkeypatch.setattr(DataFrameWriter, "insertInto", truncate_and_fail)
    with pytest.raises((InjectedFailure, PySparkException), match="link lost"):
        run_job()
    run_job()
    assert_rows_equal(
        target.read(),
        unchanged_rows
        + ([] if job == "sweep" else [(2, 3, "y", "jan"), (3, 4, "z", "mar")]),
    )
    assert control.state(name).mark == Mark("4" if job == "copy" else "2", "int")


def test_empty_partition_value_does_not_overwrite_null_partition_rows(spark, database):
    spark.sql(
        f"CREATE TABLE {database}.t (id int, month string) USING parquet PARTITIONED BY (month)"
    )
    spark.sql(f"INSERT INTO {database}.t VALUES (1, NULL)")
    target = CatalogTable(spark, f"{database}.t", key="id")
    merge_into(target, create_df(spark, "id int, month string", (2, "")))
    assert_rows_equal(target.read(), [(1, None), (2, None)])


def test_only_instance_that_created_table_removes_empty_partitions(spark, table):
    target = table(
        ROW_SCHEMA, (1, "jan", 1), (2, "f b", 2), partition_by="month", key="id"
    )
    reopened = FolderTable(spark, target.path)
    merge_into(reopened, create_df(spark, ROW_SCHEMA, (2, "mar", 3)))
    reopened.clear_own_superseded()
    assert len(target.superseded_files()) == 1
    target.clear_own_superseded()
    assert sorted(path.name for path in Path(target.path, "data").glob("month=*")) == [
        "month=jan",
        "month=mar",
    ]
    assert_rows_equal(target.read(), [(1, "jan", 1), (2, "mar", 3)])


def test_merge_statement_resolves_but_fails_on_unsupported_format(spark, database):
    create_df(spark, ROW_SCHEMA, (1, "jan", 1)).write.saveAsTable(f"{database}.t")
    target = MergeableTable(spark, f"{database}.t", key="id")
    with pytest.raises(PySparkException, match="does not support MERGE INTO"):
        merge_into(target, create_df(spark, ROW_SCHEMA, (1, "feb", 2)))
    assert_rows_equal(target.read(), [(1, "jan", 1)])


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_export_round_trips_and_corrupt_records_are_quarantined(
    spark, table, control, quarantine, tmp_path, file_format
):
    schema = "id bigint, text string, at timestamp_ntz, amount decimal(19,4), raw binary, tags array<string>"
    timestamp = datetime(2024, 1, 1, microsecond=1)
    amount = Decimal("123456789012345.6789")
    df = create_df(
        spark,
        schema,
        *[
            (n, text, timestamp, amount, b"\x00" * n, [text])
            for n, text in enumerate(TEXTS)
        ],
    )
    folder = tmp_path / "export"
    target = table(schema, key="id")
    write_export(df, str(folder), file_format)
    # Inject a synthetic corrupt record.
    corrupt_samples = {
        "csv": ("id,text,at,amount,raw,tags\n", "broken,x,,,,"),
        "json": ("", '{"id":"broken"}'),
    }
    header, record = corrupt_samples[file_format]
    (folder / f"damaged.{file_format}").write_text(f"{header}{record}\n")
    export = TextExport(spark, str(folder), file_format, TableSpec(schema, key="id"))

    with pytest.raises(BadRows, match="unreadable record"):
        copy_table(export, target, control)
    copy_table(export, target, control, quarantine=quarantine)
    assert_rows_equal(target.read(), df)
    assert_rows_equal(
        quarantine.read().select("_raw_record", "_reject_reason"),
        [(record, "unreadable record")],
    )
    with pytest.raises(PySparkException, match="unreadable keys"):
        delete_missing_rows(export, target, control)


def test_unknown_tables_and_columns_raise_specific_errors(spark, tmp_path):
    unregistered_table = Database(spark, "db", {}).table("t")
    for missing_table in (
        FileSource(spark, str(tmp_path)),
        CatalogTable(spark, "nowhere"),
        unregistered_table,
    ):
        with pytest.raises(TableNotFound):
            read_table(missing_table)
    with pytest.raises(ColumnMismatch, match="colour"):
        read_table(source(spark, "id int"), ["ID", "colour"])


def test_query_is_scoped_to_its_database(spark):
    sql = "WITH doubled AS (SELECT v * 2 AS v FROM T) SELECT max(v) AS v, '{x}' AS label FROM doubled -- totals"
    for value in (1, 2):
        assert_rows_equal(
            Database(spark, "db", {"t": source(spark, "v int", (value,))}).query(sql),
            [(2 * value, "{x}")],
        )
    assert not spark.catalog.tableExists("t")


def test_databases_list_and_count_their_base_tables(spark, database, tmp_path):
    df = create_df(spark, "id int", (1,), (1,), (None,))
    df.write.saveAsTable(f"{database}.a")
    spark.sql(f"CREATE TABLE {database}.b (id int) USING orc")
    spark.sql(f"CREATE VIEW {database}.v AS SELECT 1 AS id")
    df.write.parquet(str(tmp_path / "db" / "a.parquet"))
    FolderTable(spark, str(tmp_path / "db" / "b")).create(TableSpec("id int"))
    table_options = {"a": {"key": "ID"}}
    for db in (
        catalog_database(spark, database, table_options),
        folder_database(spark, str(tmp_path / "db"), table_options),
    ):
        assert_rows_equal(db.table_counts().drop("database_name"), [("a", 3), ("b", 0)])
        columns_df = db.column_catalog().select("table_name", "data_type", "is_key")
        assert_rows_equal(columns_df, [("a", "int", True), ("b", "int", False)])
