"""Small hub tables covering edge cases. All names, addresses and malformed strings are synthetic test data."""

import random
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keepstep.functions.names import full_name
from keepstep.plans.hub import AS_OF, SAVED_VERSION, SCHEMAS

TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "a",
    "A",
    "a ",
    " a",
    "a\t",
    "é",
    "é",
    "受注😀",
    '"',
    '""',
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "#hash",
    "line\nbreak",
    "line\r\nbreak\r",
    "\n",
    "\x01\x1f\x7f",
    "\x00",
    "a\x00\\N",
    "\ufeff\u2028\x1a\uffff",
    "\r",
    "it's",
    "long " * 8000,
]
TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2023, 3, 26, 2, 30),
    datetime(2024, 1, 1),
    datetime(2024, 1, 24),
    datetime(2024, 1, 24, 0, 0, 0, 1),
    datetime(2024, 1, 25),
    datetime(2024, 1, 29, 23, 59, 59, 500_000),
    datetime(2024, 1, 30),
]
LOGINS = [
    None,
    "",
    " ",
    "ann",
    "ANN",
    "ann  ",
    " ann",
    "ann\t",
    "änn",
    "ÄNN ",
    "bob",
    "cy",
]
EMPLOYEE_NUMBERS = [
    None,
    "",
    " ",
    "7",
    " +007 ",
    "-0",
    "2147483647",
    "2147483648",
    "-2147483648",
    "-2147483649",
]
EMPLOYEE_NUMBERS += [
    "9" * 50,
    "0" * 50 + "1",
    "1.0",
    "1e3",
    "\t1",
    "1\n",
    "+",
    "١٢",
    "1 2",
]
LIMITS = [
    None,
    *map(
        Decimal,
        "0.0050 -0.0050 1.2349 9999999999.9949 9999999999.9950 -9999999999.9950".split(),
    ),
]
MAIL_IDS = [
    -(2**62),
    -10_001,
    -10_000,
    *range(-3, 70),
    9_999,
    10_000,
    2**53 + 1,
    2**63 - 1,
]

SERVERS = ["", "", "CRM01", "crm01"]
DATABASES = ["Ops", "OPS", "Shop.v2", "Dépôt", "a]b"]
SCHEMA_NAMES = ["dbo", "DBO", "dbo", "dbo.x"]
TABLES = ["T", "t", "x.T", "R&D <4>", "T ", "SysDiagrams"]
COLUMNS = ["Id", "ID", "é", "&lt;", "a.b", ""]
TYPES = ["int", "INT", "timestamp", "TimeStamp", "binary", "xml"]
MALFORMED_NAMES = [
    "",
    "dbo.T",
    "[]",
    "[a]..[b]",
    "[a].[b].[c].[d].[e]",
    "[T]\n",
    " [T]",
    "[a]]",
    "[a]].[b]",
]

TRADE_SCHEMAS = {
    "region": "r_regionkey int",
    "nation": "n_nationkey int, n_regionkey int",
    "customer": "c_custkey bigint, c_nationkey int",
    "supplier": "s_suppkey bigint, s_nationkey int",
    "part": "p_partkey bigint",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int",
}


def _deduplicate_by_key(
    rows: Iterable[tuple], key: Callable[[tuple], object]
) -> list[tuple]:
    return list({key(row): row for row in reversed(list(rows))}.values())


class _TestDataGenerator(random.Random):
    def row(self, *pools: Sequence) -> tuple:
        return tuple(self.choice(pool) for pool in pools)

    def rows(self, count: int, *pools: Sequence) -> list[tuple]:
        return [self.row(*pools) for _ in range(count)]

    def name(self) -> str:
        parts = [
            part for part in self.row(SERVERS, DATABASES, SCHEMA_NAMES, TABLES) if part
        ]
        if self.random() < 0.1:
            return self.choice(MALFORMED_NAMES)
        return full_name(*parts[self.choice([0, 0, 0, 1, 2]) :])

    def mail(self, mail_id: int | None, version: int) -> tuple:
        small_ints = [None, 1, 2, 3]
        leading_values = self.row(
            small_ints,
            small_ints,
            [None, *range(-2, 70)],
            TEXTS,
            TEXTS,
            TIMES,
            [None, -32768, 1],
        )
        return (
            mail_id,
            *leading_values,
            (mail_id or 0) % 97,
            *self.row(TIMES, TEXTS),
            version,
        )

    def mail_tables(self) -> dict[str, list[tuple]]:
        versions = [
            base + offset
            for base in (SAVED_VERSION, 6_000_000_000)
            for offset in range(-25, 15)
        ]
        source_rows = [
            self.mail(*pair)
            for pair in zip(self.sample(MAIL_IDS, 65), self.sample(versions, 65))
        ]
        existing_rows = [
            self.mail(mail_id, self.choice([None, *versions]))
            for mail_id in self.sample(MAIL_IDS[:-9], 40)
        ]
        target_rows = _deduplicate_by_key(
            [row for row in source_rows[:25] if row[0] < 60] + existing_rows,
            lambda row: row[0],
        )
        delivery_times = [AS_OF - timedelta(hours=hours) for hours in range(0, 170, 24)]
        changed_ids = [None, 5, 5, 5, *MAIL_IDS[::3]]
        changes = [
            (*self.mail(*self.row(changed_ids, versions)), self.choice(delivery_times))
            for _ in range(90)
        ]
        feed_rows = _deduplicate_by_key(changes, lambda row: (row[0], row[11]))
        return {
            "src_email_log": source_rows,
            "tgt_email_log": [
                (
                    *row[:8],
                    self.choice([row[8], 0]),
                    row[9],
                    row[11],
                    self.choice(TEXTS),
                )
                for row in target_rows
            ],
            "email_log_feed": self.choices(feed_rows, k=140),
        }

    def user_tables(self) -> dict[str, list[tuple]]:
        domains = [None, "CORP", "corp "]
        last_names = [*TEXTS, "😀" * 40, "x" * 40 + " "]
        users = [
            (
                user_id,
                *self.row(TEXTS, last_names, TEXTS, TEXTS, TEXTS, domains, LOGINS[:-3]),
                self.choice(EMPLOYEE_NUMBERS[:9] * 2 + EMPLOYEE_NUMBERS),
                (
                    user_id - 1
                    if user_id < 21
                    else self.choice([None, 99, user_id, *range(15, 60)])
                ),
                *self.row([None, True, False], TIMES, LIMITS),
            )
            for user_id in range(60)
        ]
        locations = [
            None,
            *[
                {"lat_e6": lat, "lon_e6": lon}
                for lat, lon in ((None, None), (-1, None), (None, -1))
            ],
        ]
        scopes = [None, [], [None], [None, "a"], ["a", None], TEXTS[:-1]]
        user_ids = [None, 1, 1, 99]
        statuses = [None, 200, 500]
        addresses = [None, b"", b"\x00\xff"]
        access_rows = self.rows(
            50,
            user_ids,
            domains,
            LOGINS,
            TIMES,
            TEXTS,
            statuses,
            addresses,
            locations,
            scopes,
            TEXTS,
        )
        return {
            "src_admin_user": users,
            "src_access_log": self.choices([*access_rows, (None,) * 10], k=120),
        }

    def snapshot_xml(self) -> str:
        def generate_column_xml() -> str:
            schema, table, name, data_type = map(
                escape, self.row(SCHEMA_NAMES, TABLES, COLUMNS, TYPES)
            )
            flags = "".join(
                self.choice(["", f"<{tag}>0</{tag}>", f"<{tag}>1</{tag}>"])
                for tag in ("COM", "PK", "IDN")
            )
            names = f"<SCH>{schema}</SCH><TAB>{table}</TAB><COL>{name}</COL>"
            valid_xml = f"<C>{names}<TYP>{data_type}</TYP><ORD>3</ORD>{flags}</C>"
            return self.choice(
                [valid_xml] * 8 + [valid_xml[:30], valid_xml[3:], "stray text\n"]
            )

        return "".join(
            generate_column_xml() for _ in range(self.choice([0, 12, 30, 30]))
        )

    def catalog_tables(self) -> dict[str, list[tuple]]:
        flags = [None, True, False]
        counts = [None, 0, 1, 498, 499, 500, 997, 998, 1000, 2**40]
        control_rows = [
            (
                self.name(),
                self.choice([True, True, False]),
                self.choice([None, *[self.name()] * 9]),
                *self.row(TIMES, [None, 7, 7], flags, TEXTS[:6], counts, counts, TIMES),
            )
            for _ in range(70)
        ]
        control_rows += [
            (full_name(f"c{n}"), True, full_name(f"c{(n + 1) % 11}"), *[None] * 7)
            for n in range(11)
        ]
        snapshot_times = [
            AS_OF - timedelta(hours=4, microseconds=offset) for offset in (-1, 0, 1)
        ]
        snapshot_metadata = self.rows(
            14, SERVERS, [*DATABASES, "Gone"], snapshot_times, [0, 4, 4, 8]
        )
        snapshots = [(*row, self.snapshot_xml()) for row in snapshot_metadata]
        constraints = [
            None,
            [],
            [None],
            ["PRIMARY KEY"],
            [None, "UNIQUE", "PRIMARY KEY"],
            ["primary key"],
        ]
        table_types = ["BASE TABLE"] * 4 + ["VIEW", "base table"]
        rare_flags = [None, False, False, False, True]
        live_columns = self.rows(
            300,
            SERVERS,
            DATABASES,
            SCHEMA_NAMES,
            TABLES,
            table_types,
            COLUMNS,
            TYPES,
            [1, 2],
            rare_flags,
            rare_flags,
            flags,
            constraints,
        )
        live_columns.append(
            (
                "",
                "ViewsOnly",
                "dbo",
                "V",
                "VIEW",
                "Id",
                "int",
                1,
                None,
                None,
                None,
                None,
            )
        )
        table_names = [None, "DBO.T", "dbo.x.t"]
        column_names = [None, None, "id"]
        database_pairs = [None, ".Ops <= CRM01.Ops", ".ops <= .shop.v2"]
        return {
            "copy_control": _deduplicate_by_key(control_rows, lambda row: row[0]),
            "schema_snapshots": _deduplicate_by_key(snapshots, lambda row: row[:2]),
            "live_columns": _deduplicate_by_key(
                live_columns, lambda row: (*row[:4], row[5])
            ),
            "index_stats": self.rows(
                300,
                SERVERS,
                DATABASES,
                [None, *SCHEMA_NAMES],
                [None, *TABLES],
                [0, 1, 2],
                counts[1:],
            ),
            "drift_ignore": self.rows(
                150,
                database_pairs,
                table_names,
                column_names,
                table_names,
                column_names,
            ),
        }

    def log(self) -> list[tuple]:
        codes = [
            "Truncate",
            "Delete",
            "Del Incr",
            "Error",
            "error",
            *["Insert"] * 4,
            "Merge",
            "Merge",
        ]
        targets = ["[dbo].[Hot]"] * 3 + ["[DBO].[HOT]", "dbo.Hot", "[a]", "[b]", "[c]"]
        return [
            (
                i * 7 - 100,
                AS_OF
                - timedelta(
                    hours=300 - i, seconds=self.choice([0, 0.25, 61, 3600, 9000])
                ),
                self.name(),
                *self.row(
                    targets,
                    codes,
                    [None, 0, 5, 10_000, 10_000, 200_000, 200_000],
                    TEXTS[:6],
                ),
            )
            for i in range(300)
        ]

    def foreign_keys(self) -> list[tuple]:
        tables = [f"{prefix}{i}" for prefix in "tT" for i in range(9)]
        edges = self.rows(
            45, DATABASES, SCHEMA_NAMES[:2], tables, SCHEMA_NAMES[:2], tables
        )
        edges += [("Chain", "dbo", f"c{i + 1}", "dbo", f"c{i}") for i in range(40)]
        edges += [
            ("Dots", "a.b", "c", "a", "b.c"),
            ("Ring", "é", "x", "z", "x"),
            ("RING", "Z", "X", "É", "X"),
        ]
        column_pairs = [None] + [
            {"ordinal": ordinal, "child_column": child, "parent_column": parent}
            for ordinal, child, parent in self.rows(
                12, [None, 1, 2], [None, *COLUMNS], COLUMNS
            )
        ]
        return [
            (
                fk_id,
                database,
                f"FK_{fk_id}",
                *edge,
                self.choices(column_pairs, k=fk_id % 5),
                fk_id % 2 == 0,
                fk_id % 3 == 0,
            )
            for fk_id, (database, *edge) in enumerate(edges)
        ]

    def trade_tables(self) -> dict[str, list[tuple]]:
        parent_keys = [None, *range(14)]
        tables = {
            name: [
                (key, *self.row(*[parent_keys] * schema.count(",")))
                for key in range(12)
            ]
            for name, schema in TRADE_SCHEMAS.items()
        }
        return {
            **tables,
            "lineitem": self.rows(
                40, parent_keys[1:], parent_keys, parent_keys, [None, 1, 2]
            )
            * 2,
        }


def _write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, ddl in {**SCHEMAS, **TRADE_SCHEMAS}.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    generator = _TestDataGenerator(seed)
    tables = {
        **generator.mail_tables(),
        **generator.user_tables(),
        **generator.catalog_tables(),
        **generator.trade_tables(),
        "copy_log": generator.log(),
        "foreign_keys": generator.foreign_keys(),
    }
    return _write(
        folder,
        {name: generator.sample(rows, len(rows)) for name, rows in tables.items()},
    )


def write_empty_tables(folder: Path) -> str:
    return _write(folder, {})
