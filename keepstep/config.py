"""Load the CLI's TOML configuration, which defines the control table location and the databases."""

import os
import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import fields
from datetime import timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from keepstep.errors import SyncError, TableNotFound, Unreachable
from keepstep.folders import Folder
from keepstep.functions.columns import to_name_tuple
from keepstep.jobs.catalogs import IGNORE_LIST_SCHEMA
from keepstep.jobs.control import Control
from keepstep.jobs.copy import CopyOptions
from keepstep.operators.catalog import STORED_CATALOG_SCHEMA
from keepstep.sources import (
    Database,
    FolderTable,
    JdbcConnection,
    JdbcDatabase,
    Quarantine,
    Target,
    UnreachableDatabase,
    catalog_database,
    folder_database,
)
from keepstep.sources.inventory import schema_and_table
from keepstep.spec import ForeignKey, TableSpec

_JDBC_TABLE_SETTINGS = ("split_by", "before_write")


class ConfigError(SyncError):
    """The configuration required by a command is missing or invalid."""


def _get_required_setting(settings: Mapping, name: str, location: str):
    if name not in settings:
        raise ConfigError(f"'{name}' is missing from {location}")
    return settings[name]


def _validate_settings(
    settings: Mapping, dataclass_type: type, location: str, also: Iterable[str] = ()
) -> Mapping:
    """Return the settings, raising on keys that are neither dataclass fields nor in `also` so that typos are caught."""
    unknown_keys = (
        settings.keys() - {field.name for field in fields(dataclass_type)} - set(also)
    )
    if unknown_keys:
        raise ConfigError(
            f"Unknown settings for {location}: {', '.join(sorted(unknown_keys))}"
        )
    return settings


class Config:
    """A parsed configuration file. See the README for the format."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        try:
            self._settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise ConfigError(f"Cannot read {path}: {error}") from None

    def control(self) -> Control:
        return Control(
            self._spark, _get_required_setting(self._settings, "control", self._path)
        )

    def ignore_list(self) -> FolderTable:
        """Return the table of accepted schema drift, stored alongside the control table."""
        return FolderTable(self._spark, f"{self.control().path}/accepted_drift").create(
            TableSpec(IGNORE_LIST_SCHEMA)
        )

    def snapshots(self) -> FolderTable:
        """Return the table of database schema snapshots, stored alongside the control table."""
        return FolderTable(self._spark, f"{self.control().path}/snapshots").create(
            TableSpec(STORED_CATALOG_SCHEMA)
        )

    def copies(self) -> list[tuple[Database, Database]]:
        """Return a (source, target) pair for each database with a `source` setting."""
        sections = self._settings.get("databases", {})
        sources = {
            name: settings["source"]
            for name, settings in sections.items()
            if "source" in settings
        }
        if not sources:
            raise ConfigError(f"No database in {self._path} names its 'source'")
        return [
            (self.source_database(source), self.database(target))
            for target, source in sources.items()
        ]

    def database(self, name: str) -> Database:
        """Load a configured database with its current tables."""
        settings = self._section(name)
        tables = settings.get("tables", {})
        for table, table_settings in tables.items():
            _validate_settings(
                table_settings,
                TableSpec,
                f"table {table}",
                also=_JDBC_TABLE_SETTINGS if "url" in settings else (),
            )
        fk_configs = settings.get("foreign_keys", [])
        foreign_keys = [
            ForeignKey(**_validate_settings(fk_config, ForeignKey, "a foreign key"))
            for fk_config in fk_configs
        ]
        if "folder" in settings:
            return folder_database(
                self._spark,
                settings["folder"],
                tables,
                foreign_keys,
                self._is_by_schema(name),
            )
        if "catalog" in settings:
            return catalog_database(
                self._spark, settings["catalog"], tables, foreign_keys
            )
        if "url" not in settings:
            raise ConfigError(
                f"Database {name} needs one of 'folder', 'catalog' and 'url'"
            )
        properties = {
            key: os.path.expandvars(str(value))
            for key, value in settings.get("properties", {}).items()
        }
        jdbc_options = {
            option: settings[option]
            for option in ("connections", "statistics")
            if option in settings
        }
        connection = JdbcConnection(
            self._spark, name, settings["url"], properties, **jdbc_options
        )
        return JdbcDatabase(
            connection,
            _get_required_setting(settings, "schema", f"database {name}"),
            tables,
            foreign_keys,
        )

    def source_database(self, name: str) -> Database:
        """Like `database`, but defer connection errors until a copy runs so that the failure is recorded."""
        try:
            return self.database(name)
        except Unreachable as error:
            return UnreachableDatabase(
                self._spark,
                JdbcDatabase.name_of(name, self._section(name)["schema"]),
                error,
            )

    def target(self, database: str, table: str) -> Target:
        target_table = self.database(database).table(table)
        if not isinstance(target_table, Target):
            raise TableNotFound(
                f"Database {database} has no table {table} that can be written to"
            )
        return target_table

    def folder_of(self, name: str) -> str:
        """Return a database's fully qualified path, as it appears in table names in the control table."""
        return Folder(
            self._spark,
            _get_required_setting(self._section(name), "folder", f"database {name}"),
        ).path

    def place_for(self, database: str, table: str) -> FolderTable:
        """Return a handle to a table in a folder-backed database, whether or not the table exists yet."""
        relative_path = (
            "/".join(schema_and_table(table)) if self._is_by_schema(database) else table
        )
        return FolderTable(self._spark, f"{self.folder_of(database)}/{relative_path}")

    def copy_options(self, target_database: str) -> dict[str, dict]:
        """Return the `CopyOptions` fields configured for a target database's tables, keyed by lowercase table name."""
        tables = self._section(target_database).get("copy", {})
        return {
            table.lower(): self._parsed_options(dict(options))
            for table, options in tables.items()
        }

    def table_options(self, target_database: str, table: str) -> dict:
        return self.copy_options(target_database).get(table.lower(), {})

    def _parsed_options(self, options: dict) -> dict:
        if "exclude" in options:
            options["exclude"] = to_name_tuple(options["exclude"])
        if "quarantine" in options:
            options["quarantine"] = Quarantine(self._spark, options["quarantine"])
        if "lookback_hours" in options:
            options["lookback"] = timedelta(hours=options.pop("lookback_hours"))
        return dict(_validate_settings(options, CopyOptions, "a copy"))

    def _is_by_schema(self, name: str) -> bool:
        return self._section(name).get("by_schema", False)

    def _section(self, name: str) -> Mapping:
        return _get_required_setting(
            self._settings.get("databases", {}), name, f"the databases in {self._path}"
        )
