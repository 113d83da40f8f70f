"""Test line, number, date and amount handling against plain Python. All inline text is synthetic."""

import csv
import io
import random
from collections import Counter
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from starloom.functions.dates import try_int_to_date
from starloom.functions.fields import MISSING_VALUE_MARKERS, parse_number
from starloom.functions.money import round_amount, total_amount
from starloom.model import PAYMENTS
from starloom.runtime import create_local_dataframe
from starloom.sources.dataset import Dataset
from starloom.sources.multiline import read_multiline
from starloom.sources.queries import csv_multiline_scan
from starloom.sources.records import split_lines
from tests.compare import to_multiset, connect
from tests.feeds import PAYMENT_LINES, land_file
from tests.odd_data import write_dataset

few_examples = hypothesis_settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def parse_payment_records(file_name: str, text: str) -> Counter:
    """Parse a payments file with Python's CSV reader, skipping malformed records."""
    parsers = [
        {"bigint": int, "double": float, "string": str}[f.type] for f in PAYMENTS.fields
    ]
    records = Counter()
    for fields in csv.reader(io.StringIO(text, newline="\n"), delimiter=";"):
        try:
            values = [
                None if field in ("", *MISSING_VALUE_MARKERS) else parse(field)
                for parse, field in zip(parsers, fields, strict=True)
            ]
        except ValueError:
            continue
        records[(file_name, *values)] += 1
    return records


@few_examples
@given(
    st.lists(
        st.lists(st.text(';" \\,\r\t\x00\uffffa💳'), min_size=9, max_size=9),
        min_size=20,
    )
)
def test_csv_fields_round_trip(spark, rows):
    def quote_field(field: str) -> str:
        return '"' + field.replace('"', '""') + '"' if set(field) & set(';"') else field

    lines_df = create_local_dataframe(
        spark, [(";".join(map(quote_field, row)),) for row in rows], "line_text string"
    )
    expected = Counter((9, *(field or None for field in row)) for row in rows)
    assert (
        to_multiset(split_lines(lines_df, PAYMENTS), "field_count", *PAYMENTS.columns)
        == expected
    )


def test_unclosed_quote_extends_to_end_of_line(spark):
    long_field = 'a""' * 100_000
    lines = ['1;"a;b', '1;"', '1;"a""', '1;"NA"', f'1;"{long_field}']
    lines_df = create_local_dataframe(
        spark, [(line,) for line in lines], "line_text string"
    )
    assert to_multiset(
        split_lines(lines_df, PAYMENTS), "field_count", "currency_code"
    ) == {
        (2, "a;b"): 1,
        (2, None): 2,
        (2, 'a"'): 1,
        (2, 'a"' * 100_000): 1,
    }


def test_parse_number_accepts_only_standard_notation(spark):
    expected = {
        (" +7 ", 7, 7.0),
        ("-0012", -12, -12.0),
        ("9223372036854775807", 2**63 - 1, 2.0**63),
        ("9223372036854775808", None, 2.0**63),
        ("7.0", None, 7.0),
        (".5e-1", None, 0.05),
        *(
            (text, None, None)
            for text in ["1,5", "1d", "0x1p3", "inf", "1e999", "7\t", "7\n", "٣"]
        ),
    }
    text_df = create_local_dataframe(
        spark, [row[:1] for row in expected], "text string"
    )
    parsed_df = text_df.select(
        "text", parse_number("text", "bigint"), parse_number("text", "double")
    )
    assert set(to_multiset(parsed_df)) == expected


def test_date_parsing_matches_python(spark):
    def parse_date(number: int) -> date | None:
        try:
            return date.fromisoformat(str(number)) if len(str(number)) == 8 else None
        except ValueError:
            return None

    years = [-2020, 0, 999, 1000, 1582, 1900, 2000, 2023, 2024, 9999, 10000]
    numbers = [year * 10000 + month_day for year in years for month_day in range(1400)]
    numbers += [2**63 - 1, -(2**63)]
    parsed_df = create_local_dataframe(
        spark, [(n,) for n in numbers], "n bigint"
    ).select("n", try_int_to_date("n"))
    assert dict(parsed_df.collect()) == {
        number: parse_date(number) for number in numbers
    }


@few_examples
@given(
    st.lists(
        st.none() | st.floats() | st.integers(-(10**7), 10**7).map(lambda n: n / 1000)
    )
)
def test_amounts_are_rounded_and_summed_exactly(spark, generated_amounts):
    amounts = [*generated_amounts, 1.005, -2.675, *[9.5e15] * 20]
    expected = sum(
        Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
        if amount is not None and abs(amount) < 1e16
    )
    df = create_local_dataframe(
        spark, [(amount,) for amount in amounts], "amount double"
    )
    assert df.agg(total_amount()).first()[0] == expected
    assert sum(amount for (amount,) in df.select(round_amount()).collect()) == expected


def test_multiline_scan_matches_python_csv_on_sample_files(spark, data_root):
    files = connect(data_root / "sf0.01").sql(
        """SELECT file_name, string_agg(line_text, chr(10) ORDER BY line_no)
           FROM feed_files JOIN feed_lines USING (file_id)
           WHERE folder = 'payments' AND ends_with(file_name, '.csv') GROUP BY file_name"""
    )
    expected = sum(
        (parse_payment_records(name, text) for name, text in files.fetchall()),
        Counter(),
    )
    assert any("\n" in (record[6] or "") for record in expected)
    assert to_multiset(csv_multiline_scan(spark, str(data_root / "sf0.01"))) == expected


@pytest.mark.parametrize("cut", ["splits", "volumes"])
def test_multiline_records_are_reassembled_across_boundaries(
    spark, landing, tmp_path, settings, cut
):
    rng = random.Random(3)

    def random_field() -> str:
        fragments = ["a", "\n", "\n", '""', ";", " ", PAYMENT_LINES[0]]
        return '"' + "".join(rng.choices(fragments, k=rng.randrange(9))) + '"'

    content = "\n".join(
        f'{i};BRL;{random_field()};ca"sh;20230101;{random_field()};1;0;2.5\n'
        for i in range(120)
    )
    lines = [*content.split("\n"), '999;BRL;"never closed', *PAYMENT_LINES]
    if cut == "splits":
        settings({"spark.sql.files.maxPartitionBytes": "150"})
        land_file(landing, "payments/a.csv", lines)
    else:
        dataset_dir = write_dataset(
            tmp_path / "archive",
            feed_files=[(1, "payments", "a.csv", datetime(2023, 1, 1))],
            feed_lines=[
                (1, line_no, line) for line_no, line in enumerate(lines, start=-40)
            ],
        )
        Dataset(spark, dataset_dir).archive().restore(str(landing), volume_lines=7)
    land_file(landing, "payments/b.csv", PAYMENT_LINES)

    expected = parse_payment_records("a.csv", content)
    expected += parse_payment_records("b.csv", "\n".join(PAYMENT_LINES))
    assert expected.total() == 124
    assert (
        to_multiset(read_multiline(spark, str(landing / "payments"), PAYMENTS))
        == expected
    )
