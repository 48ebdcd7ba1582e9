"""Table metadata that Spark schemas do not capture: primary key, version column, defaults and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields

from pyspark.sql.types import StructField, StructType

from keepstep.functions.columns import to_name_tuple, resolve_names
from keepstep.functions.conversion import strip_type_constraints


@dataclass
class TableSpec:
    """A table's schema and column roles. Column names are resolved case-insensitively to the schema's spelling.

    Attributes:
        schema: A `StructType` or DDL string. `NOT NULL` and `VARCHAR(n)` are enforced on incoming rows.
        key: The columns that uniquely identify a row.
        version: A column whose value increases on every write to the row.
        identity: Columns that are set on insert and never updated.
        defaults: SQL expressions for columns missing from the source.
        computed: SQL expressions over the other columns. Computed columns are never copied.
        generated: Columns populated by the table's own storage system. These are never copied either.
        partition_by: The columns used to partition the table's files.
        loose_key: Whether string keys are compared ignoring case and trailing spaces.
        nullable_key: Whether keys use null-safe equality. Otherwise a null key matches nothing, as in SQL.
    """

    schema: StructType | str
    key: Sequence[str] = ()
    version: str | None = None
    identity: Sequence[str] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    computed: Mapping[str, str] = field(default_factory=dict)
    generated: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    loose_key: bool = False
    nullable_key: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.schema, str):
            self.schema = StructType.fromDDL(self.schema)
        self.key = self._resolve(self.key)
        self.version = self._resolve(self.version)[0] if self.version else None
        self.identity = self._resolve(self.identity)
        self.defaults = dict(
            zip(self._resolve(list(self.defaults)), self.defaults.values())
        )
        self.computed = dict(
            zip(self._resolve(list(self.computed)), self.computed.values())
        )
        self.generated = self._resolve(self.generated)
        self.partition_by = self._resolve(self.partition_by)

    def _resolve(self, names: str | Sequence[str]) -> tuple[str, ...]:
        return tuple(resolve_names(to_name_tuple(names), self.schema.names))

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    @property
    def writable(self) -> list[str]:
        """The columns that accept source values, excluding computed and generated columns."""
        return [
            name
            for name in self.columns
            if name not in self.computed and name not in self.generated
        ]

    @property
    def stored_schema(self) -> StructType:
        """The schema used in DataFrames and files, without length or `NOT NULL` constraints."""
        return StructType(
            [
                StructField(column.name, strip_type_constraints(column.dataType))
                for column in self.schema
            ]
        )

    def to_dict(self) -> dict:
        return {
            **{attr.name: getattr(self, attr.name) for attr in fields(self)},
            "schema": self.schema.jsonValue(),
        }

    @classmethod
    def from_dict(cls, data: Mapping) -> TableSpec:
        return cls(**{**data, "schema": StructType.fromJson(data["schema"])})


@dataclass
class ForeignKey:
    """Columns of a child table whose values must exist in a parent table.

    Attributes:
        trusted: Whether the constraint is validated after a load.
        loose: Whether strings are compared ignoring case and trailing spaces.
        rules: Clauses such as 'ON DELETE CASCADE', preserved so the constraint can be recreated in the database.
    """

    name: str
    child: str
    child_columns: Sequence[str]
    parent: str
    parent_columns: Sequence[str]
    trusted: bool = True
    loose: bool = False
    rules: str = ""

    def __post_init__(self) -> None:
        self.child_columns = to_name_tuple(self.child_columns)
        self.parent_columns = to_name_tuple(self.parent_columns)
        if not self.child_columns or len(self.child_columns) != len(
            self.parent_columns
        ):
            raise ValueError(
                f"Foreign key {self.name} must pair each child column with one parent column"
            )
