from collections.abc import Callable, Iterator
from datetime import datetime
from itertools import count

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from keepstep import Control, TableSpec, build_session
from keepstep.sources import FolderTable, Quarantine
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import get_data_root, create_df

NOW = datetime(2024, 2, 1)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def hub_folders(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the paths of the smallest provided dataset, the generated edge-case tables and the empty tables."""
    return {
        "sf0.001": str(get_data_root() / "sf0.001"),
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["sf0.001", "awkward"])
def data_dir(request: pytest.FixtureRequest, hub_folders: dict[str, str]) -> str:
    return hub_folders[request.param]


@pytest.fixture
def control(spark: SparkSession, tmp_path) -> Control:
    return Control(spark, str(tmp_path / "control"), clock=lambda: NOW)


@pytest.fixture
def quarantine(spark: SparkSession, tmp_path) -> Quarantine:
    return Quarantine(spark, str(tmp_path / "quarantine"))


@pytest.fixture
def table(spark: SparkSession, tmp_path) -> Callable[..., FolderTable]:
    """Return a factory that creates a `FolderTable` from a schema, rows and `TableSpec` options."""
    table_ids = count()

    def create_table(
        schema: str, *rows: tuple, name: str = "copy", **spec_options
    ) -> FolderTable:
        spec = TableSpec(schema, **spec_options)
        folder_table = FolderTable(
            spark, str(tmp_path / f"table{next(table_ids)}"), name
        ).create(spec)
        if rows:
            writable_schema = StructType(
                [spec.stored_schema[column] for column in spec.writable]
            )
            folder_table.replace(create_df(spark, writable_schema.toDDL(), *rows))
        return folder_table

    return create_table


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture(params=["broadcast", "shuffle"])
def any_join_strategy(
    request: pytest.FixtureRequest, settings, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test twice: with default settings and with broadcast joins disabled."""
    if request.param == "shuffle":
        settings("spark.sql.autoBroadcastJoinThreshold", "-1")
        monkeypatch.setattr("keepstep.operators.joins.BROADCAST_LIMIT_BYTES", -1)
        monkeypatch.setattr("keepstep.jobs.merge.BROADCAST_KEY_LIMIT", -1)
