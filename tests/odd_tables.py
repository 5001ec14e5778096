"""Small source tables covering the edge cases that their schemas allow.

All data is synthetic, including the deliberately malformed CSV lines.
"""

from __future__ import annotations

import datetime
import math
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.plans.shared_sql import SHEET_MONTHS
from shelfcast.sources.schemas import SCHEMAS
from tests.support import month

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

REGULAR_IDS = [f"P{number:02d}" for number in range(16)]
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "\xa0\t",
    "p01",
    "P02 ",
    "NA",
    "null",
    'a,"b"',
    "x\r\ny",
    "Ż😀",
    "\\",
]
PRODUCT_NAMES = [
    "Syrup",
    " SYRUP\u3000",
    "Żółty, 5 µg",
    'Patch 2"',
    "",
    "\t",
    None,
    "#1",
    "x" * 3000,
]
ROW_TYPES = ["Sales", "Inventory_level"] * 4 + [
    " sales\xa0",
    "INVENTORY_LEVEL",
    "Returns",
    "",
    None,
]

_HEADERS = {
    "parameters": [
        "ProductID",
        " Product name ",
        "Storage cost (PLN) per unit month",
        "SHELF_LIFE_MONTHS",
        '"Lead time months"',
        "Safety_stock_months",
        "Price (PLN) per unit",
    ],
    "sheet": [
        "Product-ID",
        "Product name",
        "Type",
        "2025/12",
        "2026-01",
        "2026.01",
        "202613",
    ],
    "history": ["\ufeffProductID", "Date", "Sales units", "Inventory_level"],
}
_EXTRA_HEADERS = [
    "%",
    "",
    '"Checked, by ""desk"""',
    "productid ",
    "Źródło  danych",
    "m²",
]
_NUMBER_FIELDS = ["1", "2", "2.0", "-0", "7.25", "-3", '"12"', "100"] * 6 + [
    *("", "NA", "#N/A", "None", '""', '"null"'),
    *("ten", " 5", "1e3", "+4", ".5", "5.", "٣", "1234567890123456789"),
]
_DATE_FIELDS = ["2022-01-01", "2022-02-28", "2022-03-05 23:59:59"] * 4 + [
    *("", "NaN", "2022-02-30", "2022-13-01", "2022-1-1", "0000-01-01"),
    *("2022-01-01 24:00:00", "2022-01-01T10:00:00", " 2022-01-01"),
]


def make_arrow_table(name: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build the source table ``name`` from ``rows``, which may omit trailing nulls."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    columns += [(label, "double") for label in SHEET_MONTHS.get(name, ())]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write source tables to ``data_dir`` as Parquet files and return its path."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random rows for every source table, keyed by table name."""
    generator = _TableGenerator(seed)
    return {
        "sales_train": generator.sheet(24),
        "sales_test": generator.sheet(12),
        "product_parameters": generator.product_table(generator.parameters),
        "financial_plan": generator.product_table(generator.plan),
        "product_months": generator.ledger(),
        "month_updates": generator.updates(),
        "manual_forecasts": generator.manual_forecasts(),
        "deliveries": generator.deliveries(),
        "export_lines": generator.export_lines(),
        "stock_batches": generator.lots(),
        "open_orders": generator.lots(),
    }


class _TableGenerator(random.Random):
    def product(self) -> str | None:
        return self.choice(REGULAR_IDS * 2 + EDGE_CASE_IDS)

    def sometimes_null(self, value):
        return None if self.random() < 0.06 else value

    def units(self, edge_case_rate: float = 0.15) -> float | None:
        if self.random() < edge_case_rate:
            return self.choice(
                [None, math.nan, 0.0, 0.0, 0.0, -0.0, -4.0, 2.5, 0.25, 5000.0]
            )
        return float(self.randrange(1, 60))

    def day(self, offset: int) -> datetime.date:
        return month(offset).replace(day=self.choice([1, 1, 1, 15, 28]))

    def moment(self, offset: int) -> datetime.datetime:
        time = self.choice([datetime.time.min, datetime.time.min, datetime.time.max])
        return datetime.datetime.combine(self.day(offset), time)

    def numbered(self, rows: list[tuple], repeat: bool = True) -> list[tuple]:
        """Optionally duplicate some rows, then assign increasing IDs with gaps and shuffle."""
        if repeat:
            rows = rows + self.sample(rows, len(rows) // 8)
            self.shuffle(rows)
        rows = [(3 * index - 10, *row) for index, row in enumerate(rows)]
        return self.sample(rows, len(rows))

    def with_resends(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.sample(rows, len(rows) // 8) + rows[:1] * (len(rows) // 3)

    def sheet(self, num_months: int) -> list[tuple]:
        null_month = self.randrange(num_months)
        rows = []
        for _ in range(70):
            cells = (
                None if index == null_month else self.units()
                for index in range(num_months)
            )
            name = self.choice(PRODUCT_NAMES + PRODUCT_NAMES[:1] * 8)
            rows.append((self.product(), name, self.choice(ROW_TYPES), *cells))
        return self.numbered(rows)

    def parameters(self) -> tuple:
        return (
            self.choice([0.125, 0.335, 1.0, 0.5, math.nan]),
            self.choice([0, 1, 3, 6, 7, 24, -2]),
            self.choice([-1, 0, 1, 2, 2, 3, 14]),
            self.choice([0.0, 0.5, 1.5, 1.5, 2.0, -1.0, math.nan]),
            self.choice([1.015, 10.0, 10.0, 12.5, 1000.0, math.nan]),
        )

    def plan(self) -> tuple:
        units = [self.choice([0, 120, 360, 360, 500, -5]) for _ in range(3)]
        price = self.choice([10.0, 10.004, 10.01, 12.5, math.nan])
        return (
            *units,
            *(count * price + self.choice([0, 0, 0, 0.004, 1]) for count in units),
            price,
        )

    def product_table(self, values_fn) -> list[tuple]:
        products = ["flat", *REGULAR_IDS[2:]] + [self.product() for _ in range(25)]
        return self.numbered(
            [
                (p, self.choice(PRODUCT_NAMES), *map(self.sometimes_null, values_fn()))
                for p in products
            ]
        )

    def ledger(self) -> list[tuple]:
        spans = [(0, 36)] * 7 + [
            (-14, 40),
            (0, 18),
            (20, 36),
            (26, 36),
            (7, 8),
            (0, 12),
            (-9, -2),
        ]
        rows = [("flat", month(offset), 7.0, 7.0, 1.0) for offset in range(36)]
        rows += [("silent", month(offset), None, 0.0, None) for offset in range(36)]
        for product in REGULAR_IDS + EDGE_CASE_IDS:
            anomaly_rate = self.choice([0, 0, 0.05, 0.3])
            for offset in range(*self.choice(spans)):
                for _ in range(
                    self.choice([0, 2]) if self.random() < anomaly_rate else 1
                ):
                    price = self.choice(
                        [1.015, 2.675, 10.0, 10.0, 10.0, 0.0, None, math.nan]
                    )
                    stock = self.units(2 * anomaly_rate)
                    rows.append(
                        (
                            product,
                            self.day(offset),
                            self.units(anomaly_rate),
                            stock,
                            price,
                        )
                    )
        return self.numbered([*rows, ("P01", None, 1.0, 1.0, 1.0)])

    def updates(self) -> list[tuple]:
        rows = [
            (
                self.choice([self.product(), self.product(), "flat", "new"]),
                self.sometimes_null(self.day(self.randrange(28, 42))),
                *(self.units() for _ in range(3)),
                self.random() < 0.2,
                self.moment(36),
                self.moment(37),
            )
            for _ in range(200)
        ]
        return self.with_resends(self.numbered(rows))

    def manual_forecasts(self) -> list[tuple]:
        rows = [
            (
                self.product(),
                self.sometimes_null(self.day(offset)),
                self.units(),
                self.choice([1, 2, None]),
                self.moment(offset - self.choice([0, 1, 1, 2])),
            )
            for offset in self.choices(range(22, 38), k=500)
        ]
        return self.numbered(rows)

    def deliveries(self) -> list[tuple]:
        rows = [
            (
                self.choice(["P00", self.product()]),
                self.choice([1, 1, 2, 3, None]),
                self.sometimes_null(self.moment(offset)),
                self.moment(offset + self.choice([0, 0, 1, 12, -1])),
                self.sometimes_null(self.choice([-8, 0, 1, 2, 5, 8, 13, 900])),
                self.choice(["spot", "spot", "tender", "tender", "Spot ", "", None]),
                self.choice(
                    [
                        None,
                        math.nan,
                        0.005,
                        0.015,
                        -1.015,
                        round(self.uniform(0, 99), 3),
                    ]
                ),
                self.choice([None, None, "a\nremark"]),
            )
            for offset in self.choices(range(-3, 39), k=900)
        ]
        return self.with_resends(self.numbered(rows))

    def lots(self) -> list[tuple]:
        rows = [
            (
                datetime.date(self.choice([2024, 2025, 2025, 2025]), 12, 31),
                self.choice(["P00", "silent", *(self.product() for _ in range(4))]),
                self.day(30),
                self.sometimes_null(self.day(self.randrange(33, 52))),
                self.sometimes_null(self.choice([-3, 0, 1, 5, 7, 20, 45, 300])),
            )
            for _ in range(250)
        ]
        return self.numbered(rows)

    def export_lines(self) -> list[tuple]:
        rows = []
        for kind, columns in _HEADERS.items():
            files = [self.csv_file(columns) for _ in range(6)]
            files += [
                [",".join(columns)],
                ["", " \r"],
                ['a,b"c', "1,2"],
                ['"a"', '"' + "x" * 50_000],
            ]
            for index, lines in enumerate(files):
                rows += [(f"{kind}_{index}.csv", kind, line) for line in lines]
        return self.numbered(rows, repeat=False)

    def csv_file(self, columns: list[str]) -> list[str]:
        header = self.sample(columns, len(columns) - self.choice([0, 0, 1]))
        header += self.sample(_EXTRA_HEADERS, self.choice([0, 3]))
        lines = []
        for _ in range(30):
            line = ",".join(map(self.csv_field, header))
            malformed = [
                line + ",1",
                line + '"',
                '"' + line,
                line.rpartition(",")[0],
                "\xa0",
                ",",
            ]
            copies = self.choice([1, 1, 2])
            lines += [self.choice(malformed) if self.random() < 0.15 else line] * copies
        ending = self.choice(["", "\r"])
        return [
            line + ending
            for line in [*self.choice([[], [""]]), ",".join(header), *lines]
        ]

    def csv_field(self, header: str) -> str:
        if "ID" in header:
            return self.choice(
                REGULAR_IDS[:8] + [" p01", "", " ", "NA", '"a,""b"""', "fresh"]
            )
        if "name" in header:
            return self.choice(
                ["Syrup", "SYRUP ", '"Żółty, 5 µg"', '"Patch 2"""', "", " ", "a\rb"]
            )
        if header == "Type":
            return self.choice(ROW_TYPES) or ""
        return self.choice(_DATE_FIELDS if header == "Date" else _NUMBER_FIELDS)
