"""Helpers for generating small test datasets.

All rows are synthetic, and many are deliberately malformed. Values have low cardinality, so
duplicates, ties and join matches are common and each table is skewed towards one hot key.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.model import KNOWN_CODES
from starloom.sources.dataset import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

TOKENS = ["guest"] * 5 + ["ana", "bo", "cy", "di", "ed"]
EDGE_CASE_TOKENS = [
    None,
    "",
    " ",
    "ana ",
    "é",
    "é",
    "💳" * 50,
    "x" * 51,
    "y" * 50 + "  ",
    'a;"b',
]
EDGE_CASE_CODES = [
    None,
    None,
    "",
    "brl",
    "BRL ",
    " BRL",
    "USD",
    "R'$",
    "Ａ",
    "💳",
    "PESOS",
    "z" * 21,
]
EDGE_CASE_FLAGS = [None, "", "S", "1 ", "true"]
DAYS = [20221230, 20221231, 20230101, 20230102, 20230228]
EDGE_CASE_DAYS = [
    None,
    0,
    19000101,
    20230229,
    20240229,
    20231301,
    20230100,
    2023011,
    -20230101,
    2**62,
]
EXTREME_DAYS = [10000101, 15821010, 99991231]
AMOUNTS = [10.0, 10.0, 10.0, 19.99, 250.5]
EDGE_CASE_AMOUNTS = [
    None,
    0.0,
    -5.25,
    1.005,
    -0.125,
    2.675,
    1e-9,
    9.9e15,
    1e16,
    1e300,
    12345678901.23,
]
NON_FINITE = [float("nan"), float("inf"), float("-inf")]
EDGE_CASE_IDS = [None, None, 0, -3, 63, 64, 2**20, 2**42 + 1, 2**62, -(2**61)]
EDGE_CASE_NUMBERS = [
    "12,50",
    "20231011.0",
    " 7 ",
    "+7",
    "1e3",
    ".5",
    "5.",
    "1e999",
    "1d",
    "٣",
    "9" * 19,
]
EDGE_CASE_FILE_NAMES = [
    "_a.csv",
    ".b.csv",
    "c d+%41.csv",
    "ñ[1]*.csv",
    "../e.csv",
    "f=g:h.csv",
    "i.CSV",
]
EDGE_CASE_FILE_NAMES += [
    ".csv",
    "j k.csv",
    "я" * 123 + ".csv",
    "l" * 300 + ".csv",
    "volume=1_0.csv",
]


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_dataset(folder: Path, **tables: list[tuple]) -> str:
    """Write the given tables to a dataset folder and return its path.

    Omitted tables are written empty, except `known_codes`, which defaults to the model's codes.
    """
    known_code_rows = [
        (c, kind, i) for kind, ids in KNOWN_CODES.items() for c, i in ids.items()
    ]
    for table in SCHEMAS:
        rows = tables.get(table, known_code_rows if table == "known_codes" else [])
        write_table(folder / f"{table}.parquet", table, rows)
    return str(folder)


class EdgeCaseDataGenerator:
    """Generate seeded random rows, including edge cases, for a complete test dataset."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        return {
            "payments": self.sent(self.payment, 500),
            "chargebacks": self.sent(self.chargeback, 300),
            **self.archive(),
            **self.star(),
        }

    def pick(
        self, typical_values: list, edge_cases: list, edge_case_rate: float = 0.12
    ):
        return self.random.choice(
            edge_cases if self.random.random() < edge_case_rate else typical_values
        )

    def source_id(self) -> int | None:
        return self.pick([7] * 60 + list(range(100, 220)), EDGE_CASE_IDS)

    def day(self) -> int | None:
        return self.pick(DAYS, EDGE_CASE_DAYS + EXTREME_DAYS)

    def amount(self) -> float | None:
        return self.pick(AMOUNTS, EDGE_CASE_AMOUNTS + NON_FINITE, 0.25)

    def payment(self) -> tuple:
        return (
            self.source_id(),
            self.pick(["BRL", "BRL", "ARS"], EDGE_CASE_CODES),
            self.pick(["ADYEN", "GOD-PAY"], EDGE_CASE_CODES),
            self.pick(["CASH", "BONO"], EDGE_CASE_CODES),
            self.day(),
            self.pick(TOKENS, EDGE_CASE_TOKENS),
            self.pick(["0", "1"], EDGE_CASE_FLAGS),
            self.pick(["0"], EDGE_CASE_FLAGS),
            self.amount(),
        )

    def chargeback(self) -> tuple:
        return (
            self.source_id(),
            self.day(),
            self.day(),
            self.pick([0], [self.day()], 0.4),
            self.pick(["BRL", "BRL", "ARS"], EDGE_CASE_CODES),
            self.pick(TOKENS, EDGE_CASE_TOKENS),
            self.amount(),
            self.pick(["0", "1", "1"], EDGE_CASE_FLAGS),
        )

    def sent(self, make_row, count: int) -> list[tuple]:
        """Generate rows, plus duplicates, arriving at or near batch, window and matching boundaries."""
        rows = [make_row() for _ in range(count)]
        rows += self.random.choices(rows[:20], k=count // 4)
        days = [-30, -1, 0, 0, 0, 90, 150, 180]
        seconds = [-1e-6, 0, 0, 1, 2, 899, 900, 3600, 7300]
        start = datetime(2023, 1, 1)
        choice = self.random.choice
        return [
            (*row, start + timedelta(choice(days), choice(seconds))) for row in rows
        ]

    def line(self, make_row) -> str:
        def format_field(value) -> str:
            if value is None:
                return self.random.choice(["", "NA", '"null"', '""', "#N/A N/A"])
            if not isinstance(value, str):
                value = self.pick([repr(value)], EDGE_CASE_NUMBERS, 0.04)
            should_quote = ";" in value or self.random.random() < 0.1
            return '"' + value.replace('"', '""') + '"' if should_quote else value

        line = ";".join(map(format_field, make_row()))
        malformed_lines = [
            "",
            "  ",
            "\t",
            f"{line};",
            "1;BRL",
            '1;"BRL;ADYEN',
            "id;a;b;c;d;e;f;g;amount",
        ]
        return self.pick([line], malformed_lines, 0.08)

    def archive(self) -> dict[str, list[tuple]]:
        files = [
            ("payments", name, self.lines(self.payment, 12))
            for name in EDGE_CASE_FILE_NAMES
        ]
        files += [
            ("payments", f"p{i}.csv", self.lines(self.payment, i % 3)) for i in range(8)
        ]
        files += [
            ("chargebacks", f"p{i}.csv", self.lines(self.chargeback, 2**i))
            for i in range(7)
        ]
        large_file_lines = self.lines(self.payment, 150)
        files += [
            ("payments", "large.csv", large_file_lines),
            (
                "payments",
                "copy.csv",
                ["", *large_file_lines[:9], " ", *large_file_lines[9:]],
            ),
            ("payments", "reversed.csv", large_file_lines[::-1]),
            ("chargebacks", "misplaced.csv", large_file_lines),
            ("payments/archive", "nested.csv", large_file_lines),
            ("refunds", "unknown.csv", large_file_lines),
            ("payments", "blank.csv", ["", "  "]),
        ]
        start = datetime(2023, 11, 1, 23)
        minutes = [0, 1, 15, 100]
        return {
            "feed_files": [
                (
                    i - 2,
                    folder,
                    name,
                    start + timedelta(minutes=self.random.choice(minutes)),
                )
                for i, (folder, name, _) in enumerate(files)
            ],
            "feed_lines": [
                (i - 2, 3 * line_index - 4, line)
                for i, (_, _, lines) in enumerate(
                    [*files, ("", "no such file", large_file_lines[:3])]
                )
                for line_index, line in enumerate(lines)
            ][::-1],
        }

    def lines(self, make_row, count: int) -> list[str]:
        return [self.line(make_row) for _ in range(count)]

    def star(self) -> dict[str, list[tuple]]:
        dates = [date(2022, 12, 30), date(2022, 12, 31), date(2023, 1, 1)]
        dates += [
            date(2022, 10, 1) + timedelta(self.random.randrange(200)) for _ in range(25)
        ]
        dates += [*dates[:3], dates[0], None, None, date(1900, 1, 1), date(1900, 1, 1)]
        ids = self.random.sample(range(1, 90), len(dates))
        hot_ids = ids[:3] + ids[28:32]
        unmatched_ids = [None, 999]

        def pick_date_id(choices: list[int] = ids[:-2]) -> int | None:
            return self.pick(hot_ids, choices + unmatched_ids, 0.5)

        def pick_code_id() -> int | None:
            return self.pick([1, 1, 1, 20], [2, 3, 21, 22, 23, *unmatched_ids], 0.25)

        def make_dimension_rows(kind: str) -> list[tuple]:
            known_rows = [(i, code) for code, i in KNOWN_CODES[kind].items()]
            return [
                *known_rows,
                (20, known_rows[0][1]),
                (21, None),
                (22, None),
                (23, "brl"),
            ]

        def make_misnumbered_rows(kind: str) -> list[tuple]:
            return list(
                enumerate(
                    [code for _, code in make_dimension_rows(kind)[2:]][::-1] * 2,
                    start=2,
                )
            )

        def pick_token() -> str | None:
            return self.pick(TOKENS, EDGE_CASE_TOKENS)

        def pick_flag() -> str:
            return self.pick(["1", "1", "0"], EDGE_CASE_FLAGS[1:])

        return {
            "wh_tiempo_dim": [
                (i, d, None, None, None) for i, d in zip(ids, dates, strict=True)
            ],
            "wh_divisa_dim": make_dimension_rows("currency"),
            "wh_gateway_dim": make_dimension_rows("gateway"),
            "wh_metodopago_dim": make_dimension_rows("method"),
            "serial_divisa_dim": make_misnumbered_rows("currency"),
            "serial_gateway_dim": make_misnumbered_rows("gateway"),
            "serial_metodopago_dim": make_misnumbered_rows("method"),
            "wh_fact_payments": [
                (
                    i,
                    pick_code_id(),
                    pick_code_id(),
                    pick_code_id(),
                    pick_date_id(),
                    pick_token(),
                    pick_flag(),
                    "0",
                    self.amount(),
                )
                for i in self.random.sample(range(1, 5000), 900)
            ],
            "wh_fact_chargebacks": [
                (
                    i,
                    pick_date_id(),
                    pick_date_id(ids),
                    pick_date_id(ids),
                    pick_code_id(),
                    pick_token(),
                    self.amount(),
                    pick_flag(),
                )
                for i in self.random.sample(range(1, 5000), 400)
            ],
        }
