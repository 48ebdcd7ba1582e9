"""End-to-end CLI tests covering configuration, output tables and exit codes."""

import pytest

from keepstep.cli import main
from keepstep.sources import FolderTable
from tests.support import assert_rows_equal, get_data_root, create_df

MAILS_SCHEMA = "id int, user int, address string, rv int"

CONFIG_TEMPLATE = """
control = "{root}/control"

[databases.crm]
folder = "{root}/crm"
tables.Mails = {{ key = "id", version = "rv" }}

[databases.mistyped]
folder = "{root}/crm"
tables.Mails = {{ keys = "id" }}

# The password is made up for the test.
[databases.down]
url = "jdbc:unknown:crm;password=sesame"
schema = "dbo"

[databases.waiting]
folder = "{root}/waiting"
source = "down"

[databases.split]
folder = "{root}/split"
by_schema = true

[databases.split_copy]
folder = "{root}/split_copy"
by_schema = true

[databases.copy]
folder = "{root}/copy"
source = "crm"
copy.Mails = {{ exclude = ["address"], quarantine = "{root}/rejected" }}
foreign_keys = [{{ name = "sender", child = "Mails", child_columns = "user", parent = "Users", parent_columns = "id" }}]
"""


@pytest.fixture
def run(spark, tmp_path, capsys):
    config = tmp_path / "keepstep.toml"
    config.write_text(CONFIG_TEMPLATE.format(root=tmp_path))
    return lambda *args: (
        main(["--config", str(config), *args]),
        "".join(capsys.readouterr()),
    )


def test_initializes_syncs_and_checks_replica(spark, run, tmp_path):
    create_df(spark, MAILS_SCHEMA, (1, 7, "a", 1)).write.parquet(
        f"{tmp_path}/crm/Mails"
    )
    create_df(spark, "id int", (7,)).write.parquet(f"{tmp_path}/crm/Users")
    assert [
        run(command, "crm", "copy")[0] for command in ("init", "sync", "check")
    ] == [0, 0, 0]
    assert "|Mails     |INCREMENTAL|" in run("preview", "crm", "copy")[1]

    create_df(spark, MAILS_SCHEMA, (2, 8, "b", 2), (None, 7, "c", 3)).write.mode(
        "append"
    ).parquet(f"{tmp_path}/crm/Mails")
    assert run("copy", "crm", "copy", "mails") == (
        0,
        "INCREMENTAL: 1 inserted, 0 updated, 0 deleted, 1 set aside\n",
    )
    assert_rows_equal(
        FolderTable(spark, f"{tmp_path}/copy/Mails").read(),
        [(1, 7, None, 1), (2, 8, None, 2)],
    )

    assert run("sync", "crm", "copy", "--retry")[0] == 1
    assert run("--output", f"{tmp_path}/findings", "check", "crm", "copy")[0] == 1
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/findings").drop("subject"),
        [("counts", "3,2,1")],
    )
    exit_code, output = run("status")
    assert exit_code == 0 and output.count("/copy/Mails") == 1
    assert "Merge" in run("log")[1]
    assert "complete" in run("log", "runs")[1]


def test_schema_drift_is_reported_until_accepted(spark, run, tmp_path):
    create_df(spark, MAILS_SCHEMA).write.parquet(f"{tmp_path}/crm/Mails")
    run("init", "crm", "copy")
    create_df(spark, "id int").write.parquet(f"{tmp_path}/crm/Drafts")
    exit_code, output = run("check", "crm", "copy")
    assert exit_code == 1 and "dbo.drafts|exists on source but not on target" in output
    assert run("accept-drift", "crm", "copy") == (0, "1 differences accepted\n")
    assert run("check", "crm", "copy")[0] == 0


def test_check_all_uses_snapshots_and_tolerates_unreachable_source(
    spark, run, tmp_path
):
    create_df(spark, MAILS_SCHEMA).write.parquet(f"{tmp_path}/crm/Mails")
    run("init", "crm", "copy")
    assert run("check-all")[0] == 0
    create_df(spark, "id int").write.parquet(f"{tmp_path}/crm/Drafts")
    assert run("check-all")[0] == 0
    exit_code, output = run("check-all", "--refresh")
    assert exit_code == 1 and "dbo.drafts|exists on source but not on target" in output


def test_stream_resolves_differences_reported_by_diff(spark, run, tmp_path):
    create_df(spark, MAILS_SCHEMA, (1, 7, "a", 2)).write.parquet(
        f"{tmp_path}/crm/Mails"
    )
    create_df(
        spark, MAILS_SCHEMA, (1, 6, "a", 1), (1, 7, "a", 2), (9, 7, "dropped", 3)
    ).write.parquet(f"{tmp_path}/inbox")
    run("init", "crm", "copy")
    exit_code, output = run("diff", "crm", "copy", "mails")
    assert exit_code == 1 and "source_only" in output
    assert (
        run(
            "stream",
            "crm",
            "copy",
            "mails",
            f"{tmp_path}/inbox",
            f"{tmp_path}/progress",
            "--delete",
        )[0]
        == 0
    )
    assert_rows_equal(
        FolderTable(spark, f"{tmp_path}/copy/Mails").read(), [(1, 7, None, 2)]
    )
    assert run("diff", "crm", "copy", "mails")[0] == 0


def test_events_command_applies_deletes_and_upserts(spark, run, tmp_path):
    create_df(spark, MAILS_SCHEMA, (1, 7, "a", 1), (2, 7, "b", 2)).write.parquet(
        f"{tmp_path}/crm/Mails"
    )
    events = create_df(
        spark,
        f"{MAILS_SCHEMA}, is_delete boolean",
        (1, None, None, 3, True),
        (2, 8, "c", 4, False),
    )
    events.write.parquet(f"{tmp_path}/inbox")
    run("init", "crm", "copy")
    run("copy", "crm", "copy", "mails")
    assert (
        run("events", "copy", "mails", f"{tmp_path}/inbox", f"{tmp_path}/progress")[0]
        == 0
    )
    assert_rows_equal(
        FolderTable(spark, f"{tmp_path}/copy/Mails").read(), [(2, 8, None, 4)]
    )


def test_schema_directories_isolate_tables_with_same_name(spark, run, tmp_path):
    for key, schema in enumerate(["north", "south"]):
        create_df(spark, "id int", (key,)).write.parquet(f"{tmp_path}/split/{schema}/t")
    run("init", "split", "split_copy")
    assert run("sync", "split", "split_copy")[0] == 0
    for key, schema in enumerate(["north", "south"]):
        assert_rows_equal(
            FolderTable(spark, f"{tmp_path}/split_copy/{schema}/t").read(), [(key,)]
        )


def test_exclude_option_extends_configured_exclusions(spark, run, tmp_path):
    create_df(spark, MAILS_SCHEMA, (1, 7, "a", 1)).write.parquet(
        f"{tmp_path}/crm/Mails"
    )
    run("init", "crm", "copy")
    run("copy", "crm", "copy", "mails", "--exclude", "user")
    assert_rows_equal(
        FolderTable(spark, f"{tmp_path}/copy/Mails").read(), [(1, None, None, 1)]
    )


def test_unreachable_source_marks_tables_for_retry(spark, run, tmp_path):
    create_df(spark, MAILS_SCHEMA, (1, None, "a", 1)).write.parquet(
        f"{tmp_path}/crm/Mails"
    )
    create_df(spark, "id int").write.parquet(f"{tmp_path}/crm/Users")
    run("init", "crm", "copy")
    run("sync", "crm", "copy")
    exit_code, output = run("sync", "down", "copy")
    assert (
        exit_code == 1
        and output.count("Cannot reach down") == 2
        and "sesame" not in output
    )
    exit_code, output = run("sync", "crm", "copy", "--retry")
    assert exit_code == 0 and "INCREMENTAL" in output
    assert run("compact", "copy", "mails") == (0, "1 rows now lie in 1 files\n")


def test_runs_plan_by_name(run):
    exit_code, output = run(
        "plan", "monitoring.count_alerts", str(get_data_root() / "sf0.001")
    )
    assert exit_code == 0 and "difference" in output


def test_reports_usage_and_config_errors(run):
    assert run("plan", "no.such", "anywhere") == (
        1,
        "keepstep: There is no plan no.such\n",
    )
    exit_code, output = run("sync", "erp", "copy")
    assert exit_code == 1 and "'erp' is missing" in output
    exit_code, output = run("copy", "crm", "copy", "mails")
    assert exit_code == 1 and "has no table mails" in output
    exit_code, output = run("sync", "crm", "copy")
    assert exit_code == 1 and "has no tables to copy to" in output
    assert run("init", "mistyped", "copy") == (
        1,
        "keepstep: Unknown settings for table Mails: keys\n",
    )
