"""Source tables for the tests. All people, places, orders and data quality issues are synthetic."""

import re
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmart.sources.extracts import SOURCE_TABLES
from starmart.sources.spec import TableSpec

Row = Sequence[Any] | Mapping[str, Any]
"""Leading column values in schema order, or a subset keyed by name. Decimals, dates and timestamps may be strings."""

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "string": str,
}
_DEFAULTS = {
    "recorded_at": "2011-01-01",
    "published_at": "2014-10-01",
    "order_date": "2012-01-01",
}


def _table(spec: TableSpec, rows: Sequence[Row]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(spec.columns, row, strict=False))
        for row in rows
    ]
    columns = {}
    for field in spec.fields:
        arrow_type = _ARROW_TYPES.get(field.type) or pa.decimal128(
            *map(int, re.findall(r"\d+", field.type))
        )
        parse = _STRING_PARSERS.get(field.type, Decimal)
        values = [row.get(field.name, _DEFAULTS.get(field.name)) for row in records]
        columns[field.name] = pa.array(
            [parse(v) if isinstance(v, str) else v for v in values], arrow_type
        )
    return pa.table(columns)


def create_df(spark: SparkSession, schema: str, rows: Sequence[Row]) -> DataFrame:
    return spark.createDataFrame(_table(TableSpec.of("rows", schema), rows), schema)


def add_file(folder: Path | str, table: str, rows: Sequence[Row]) -> None:
    """Append rows to a source table as a new Parquet file."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Spark ignores dot-prefixed files, so writing and then renaming keeps a running stream from reading a partial file.
    pq.write_table(_table(SOURCE_TABLES[table], rows), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_tables(folder: Path, **tables: Sequence[Row]) -> str:
    """Write all source tables, leaving any that are not provided empty."""
    for table in SOURCE_TABLES:
        add_file(folder, table, tables.get(table, []))
    return str(folder)


def change(
    change_id: int, order_id: int, changed_at: str, kind: str = "U", **header: Any
) -> dict[str, Any]:
    """Build a change feed record. `published_at` defaults to `changed_at`."""
    base_fields = {"change_id": change_id, "order_id": order_id, "change_kind": kind}
    return base_fields | {"changed_at": changed_at, "published_at": changed_at} | header


SAMPLE_TABLES: dict[str, list[Row]] = {
    "code_list": [
        ("country", "CA", "Canada"),
        ("currency", "USD", "US Dollar"),
        ("currency", "CAD", "Canadian Dollar"),
        ("currency", "EUR", "Euro"),
        ("currency", "JPY", "Yen"),
        ("country_caption", "Canada", "Canadá"),
        ("currency_caption", "US Dollar", "Dólar estadounidense"),
        ("state_caption", "North Shore", "Costa Norte"),
        ("product_caption", "Tent", "Tienda"),
    ],
    "state_province": [(1, "NS ", "North Shore", "CA"), (2, "FL ", "Flatland", "CA")],
    "territory": [(1, "Canada", "North America", "CA"), (2, "France", "Europe", "FR")],
    "address": [(1, "Pinefield", "A1", 1), (2, "Oakbridge", "B2", 2)],
    "entity_address": [(1, 1), (2, 2)],
    "person": [
        (
            1,
            "Ada",
            "Pine",
            "SP",
            True,
            "Sales Representative",
            True,
            "F",
            True,
            1,
            "0.015",
        ),
        (2, "Bo", "Oak", "SP", True, "Buyer", False, None, True, 2, None),
    ],
    "product": [
        (1, "Tent", "T-1", True, "Black", "L", "100"),
        (2, "Stove", "S-2", False, "Red", "", "50"),
        (3, "Peg", "P-3", None, None, None, "0"),
    ],
    "price_history": [
        (1, "2011-01-01", "80"),
        (1, "2012-01-01", "90"),
        (2, "2013-01-01", "45"),
    ],
    "currency_rate": [(1, "2012-01-01", "CAD", "1.5"), (2, "2012-07-15", "EUR", "0.9")],
    "order_header": [
        (10, "2011-06-01", 1, 5, False, None, "300.005"),
        (11, "2012-01-01", 1, 5, False, 1, "200"),
        (12, "2012-07-15", 2, 6, False, 2, "100"),
        (13, "2012-07-15", None, 5, True, None, "400"),
    ],
    "order_line": [
        (1, 10, 1, 2, "75", "0.10"),
        (2, 10, 3, 1, "5", "0"),
        (3, 11, 1, 3, "95", "0"),
        (4, 12, 2, 4, "40.005", "0"),
        (5, 13, 1, 1, "90", "0"),
    ],
}

_LARGE_ID = 2**40
_EDGE_DAYS = [
    "1999-12-31",
    "2010-12-31",
    "2011-01-01",
    "2013-12-31",
    "2014-01-01",
    "2014-12-31",
    "2015-01-01",
]
_EDGE_AMOUNTS = [
    None,
    "0",
    "0.004",
    "0.005",
    "-7.125",
    "99999999.994",
    "99999999.995",
    "999999999999999.9999",
]
_NAMES = [
    "Ába",
    "aba",
    "Aba",
    "bo",
    "Ca",
    "c a",
    "c-a",
    "Ñu",
    "nz",
    "東京",
    "Tent",
    "Tent ",
]


class _RandomDataGenerator(Random):
    def mostly(self, typical_value: Any, *edge_cases: Any) -> Any:
        return typical_value if self.random() < 0.88 else self.choice(edge_cases)

    def text(self, max_length: int) -> str | None:
        return self.mostly(
            self.choice(_NAMES),
            None,
            "",
            "  ",
            "𝒳" * max_length,
            "x" * (max_length + 1),
        )

    def amount(self) -> Decimal | str | None:
        return self.mostly(
            Decimal(self.randrange(1, 40)) * Decimal("2.505"), *_EDGE_AMOUNTS
        )

    def day(self) -> date | str:
        return self.mostly(
            date(2011, 1, 1) + timedelta(self.randrange(0, 1461, 61)), *_EDGE_DAYS
        )

    def entry_time(self) -> datetime:
        """Return a timestamp at, just before or just after the start of January 1 or January 2."""
        offset = timedelta(
            days=self.choice([0, 1]),
            microseconds=self.choice([-1_500_000, -1, 0, 0, 1]),
        )
        return datetime(self.choice([2013, 2014]), 1, 1) + offset

    def header(self) -> tuple:
        return (
            self.day(),
            self.mostly(self.randint(1, 16), None, None, None, _LARGE_ID),
            self.mostly(self.randint(1, 6), None, 0, 9, -(2**31)),
            self.choice([False, False, True, None]),
            self.choice([None, self.randint(1, 22)]),
            self.amount(),
        )

    def change(self, change_id: int) -> tuple:
        """Generate a change feed record. Many timestamps are whole weeks apart, and some fall in a DST gap."""
        changed_at = datetime(2014, 9, 28, 0, 30) + timedelta(weeks=self.randrange(15))
        changed_at += self.choice(
            [
                timedelta(0),
                timedelta(0),
                timedelta(microseconds=1),
                timedelta(hours=23.5),
            ]
        )
        delay = self.choice(
            [timedelta(hours=1), timedelta(hours=1, microseconds=1), timedelta(days=30)]
        )
        kind = self.choice("UUUUID")
        header = (None,) * 6 if kind == "D" else self.header()
        order_id = self.choice([7, self.randint(1, 20), self.randint(75, 90)])
        return (
            change_id,
            order_id,
            kind,
            changed_at,
            changed_at + delay,
            self.mostly(header[0], None),
            *header[1:],
        )

    def person(self, entity_id: int) -> tuple:
        return (
            entity_id,
            self.text(100),
            self.text(50),
            self.choice(["SP", "S  ", "EMP", " E", None]),
            self.mostly(True, False),
            self.choice(
                [
                    "Sales Representative",
                    "Pacific Sales Manager  ",
                    "european sales manager",
                    None,
                ]
            ),
            self.choice([True, False, None]),
            self.choice(["M", "F ", " F", "f", None]),
            self.mostly(True, False),
            self.mostly(self.randint(1, 4), None, 99),
            self.mostly("0.015", None, "-0.005", "999.994", "999.995"),
        )

    def line(self, line_id: int) -> tuple:
        return (
            line_id,
            self.mostly(self.randint(1, 84), 7, _LARGE_ID),
            self.mostly(self.randint(1, 24), 1, 1, _LARGE_ID),
            self.mostly(self.randint(1, 5), 0, -3, 2**31 - 1),
            self.amount(),
            self.mostly(
                self.choice(["0", "0.1", "0.3333"]), None, "1", "1.5", "-999999.9999"
            ),
            self.entry_time(),
        )

    def product(self, product_id: int) -> tuple:
        return (
            product_id,
            self.text(100),
            self.text(50),
            self.choice([True, False, None]),
            self.choice(["Black", "Red  ", "Red", " Red", "black", "", None]),
            self.choice(["L", "L ", "", " ", "\t", None]),
            self.amount(),
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    """Generate small random tables that guarantee only unique keys and non-null required columns."""
    rng = _RandomDataGenerator(seed)
    changes = [rng.change(change_id) for change_id in range(1, 160)]
    price_history = [
        (rng.randint(1, 24), rng.day(), rng.amount(), rng.entry_time())
        for _ in range(120)
    ]
    code_lists = {
        "country": ["US", "CA", "FR", "LONG"],
        "currency": ["USD", "CAD", "EUR", "EURO"],
    }
    caption_lists = {
        f"{name}_caption": _NAMES[::2]
        for name in ("state", "country", "currency", "product")
    }
    currencies = ["USD", "CAD", "CAD", "EUR", "EUR", "usd", "USD ", "EURO", "", None]
    return {
        "code_list": [
            (name, code, rng.text(50))
            for name, codes in (code_lists | caption_lists).items()
            for code in codes
        ],
        "state_province": [
            (
                key,
                rng.mostly("AB ", None, "ABCD"),
                rng.text(50),
                rng.mostly("US", "CA", "us", "LONG", None),
            )
            for key in range(1, 9)
        ],
        "territory": [
            (1, "Canada  ", "North America", "CA"),
            (2, "france", "Europe ", "FRENCH-REPUBLIC"),
            (3, "Canada", "Europe", None),
            (4, rng.text(100), None, "US "),
        ],
        "address": [
            (key, rng.text(30), rng.text(15), rng.mostly(rng.randint(1, 8), None, 99))
            for key in range(1, 34)
        ],
        "entity_address": [
            (key, rng.mostly(key, 31, 32, 99))
            for key in [*range(2, 31), 3, 3, 4, 25, 77]
        ],
        "person": [rng.person(key) for key in range(1, 31)],
        "product": [rng.product(key) for key in [*range(1, 23), 30, _LARGE_ID]],
        "price_history": price_history + price_history[:10],
        "currency_rate": [
            (
                key,
                rng.day(),
                rng.choice(currencies),
                rng.mostly("1.2345", None, "999999.9999", "1000000"),
            )
            for key in range(1, 21)
        ],
        "order_header": [
            (key, *rng.header(), rng.entry_time())
            for key in [*range(1, 81), 95, _LARGE_ID]
        ],
        "order_line": [rng.line(key) for key in range(1, 400)],
        "order_change": changes + rng.sample(changes, 20),
    }
