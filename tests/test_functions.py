import csv
import io
import unicodedata
from datetime import date, datetime
from decimal import Decimal

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions import amounts, calendar, convert, labels


def apply_column_function(spark, function, texts) -> list:
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return [row[0] for row in df.select(function(F.col("text"))).collect()]


def assert_function_outputs(spark, function, cases: dict) -> None:
    assert dict(zip(cases, apply_column_function(spark, function, cases))) == cases


def test_clean_label(spark):
    cases = {
        "e-WALLET": "E-Wallet",
        "o'neil": "O'Neil",
        "3rd street": "3Rd Street",
        "a_b": "A_B",
        "\t\xa0élan  vital\u3000\n": "Élan  Vital",
        "cre\u0302pes": "Cre\u0302Pes",
        "霧芽mart": "霧芽Mart",
        "ßeta": "Sseta",
        "ǆa": "ǅa",
        "ΟΔΟΣ ΟΔΟΣ": "Οδος Οδος",
        "   ": "",
        None: None,
    }
    assert_function_outputs(spark, labels.clean_label, cases)


def test_clean_label_matches_python_for_latin_greek_and_cyrillic(spark):
    # Unicode 3.2 excludes letters with newer case mappings, which Python and the JVM may not both support.
    chars = [
        chr(codepoint)
        for codepoint in range(0x530)
        if unicodedata.ucd_3_2_0.category(chr(codepoint)) != "Cn"
    ]
    texts = [
        f"{char}x {char}{char}X"
        for char in chars
        if not char.islower() or char.upper() != char
    ]
    assert apply_column_function(spark, labels.clean_label, texts) == [
        text.title().strip() for text in texts
    ]


@hypothesis.settings(max_examples=10, deadline=None, database=None)
@hypothesis.given(
    st.lists(
        st.text("aZ éÑßΐİ-'3\t\xa0\x85\u0301\u200b霧", max_size=8),
        min_size=50,
        max_size=200,
    )
)
def test_clean_label_and_length_check_match_python(spark, texts):
    cleaned = [text.title().strip() for text in texts]
    actual = apply_column_function(
        spark,
        lambda text: F.struct(
            labels.clean_label(text), labels.exceeds_max_length(text, 4)
        ),
        texts,
    )
    assert actual == [(text, len(text) > 4) for text in cleaned]


@hypothesis.settings(max_examples=10, deadline=None, database=None)
@hypothesis.given(
    st.lists(
        st.lists(st.text('a,"é\\ ', max_size=5), min_size=1, max_size=20),
        min_size=20,
        max_size=50,
    )
)
def test_csv_fields_parses_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        apply_column_function(spark, convert.csv_fields, buffer.getvalue().splitlines())
        == records
    )


def test_to_amount(spark):
    valid = {
        "7": 7,
        "+.5": Decimal("0.5"),
        "5.": 5,
        "1.25E1": Decimal("12.5"),
        "-0.00000000005": Decimal("-1e-10"),
    }
    rounded_to_zero = dict.fromkeys(["0e50", "1e-50", "1e-999999999"], 0)
    invalid = dict.fromkeys(
        [
            "1e18",
            "1e99999999999",
            "$7",
            "7,5",
            "\t7",
            "7 5",
            " ",
            "٣",
            "7d",
            "inf",
            ".",
            "",
            None,
        ]
    )
    assert_function_outputs(
        spark, convert.to_amount, {**valid, "  7 ": 7, **rounded_to_zero, **invalid}
    )


def test_to_quantity_rounds_once_and_half_away_from_zero(spark):
    cases = {
        "7.0": 7,
        "2.5": 3,
        "-2.5": -3,
        "0.499999999999": 0,
        "2147483647.4": 2**31 - 1,
        "2147483647.5": None,
    }
    assert_function_outputs(spark, convert.to_quantity, cases)


def test_to_date(spark):
    valid = dict.fromkeys(["2024-02-29", "2/29/2024", "02/29/2024"], date(2024, 2, 29))
    invalid = dict.fromkeys(
        "2023-02-29 19/10/2024 31.10.2024 2024-2-9 2024-02-29T0 0000-01-01 2024".split()
    )
    assert_function_outputs(spark, convert.to_date, {**valid, **invalid})


def test_to_time(spark):
    valid = {
        "9:05": "09:05:00",
        "23:59:59": "23:59:59",
        "9:05:10.250": "09:05:10.25",
        "9:05:10.000": "09:05:10",
        "12:00:00 AM": "00:00:00",
        "12:00:00 PM": "12:00:00",
        "7:46:58 PM": "19:46:58",
        **dict.fromkeys(["24:00", "24:00:00", "24:00:00.00"], "24:00:00"),
    }
    invalid = [
        "24:00:01",
        "24:00:00.5",
        "25:61:00",
        "0:10:00 AM",
        "13:00:00 PM",
        "1:08 PM",
        "9:5",
        "9:05:10.",
        None,
    ]
    assert_function_outputs(spark, convert.to_time, {**valid, **dict.fromkeys(invalid)})


def test_custom_date_and_time_formats(spark):
    valid_dates = dict.fromkeys(
        ["5/10/2024", "05-OCT-2024", "october 5, 2024"], date(2024, 10, 5)
    )
    invalid_dates = dict.fromkeys(
        ["2024-10-05", "31-Sep-2024", "5-Oct-24", "5-Oct-0000", "Oct 5, 2024"]
    )
    assert_function_outputs(
        spark,
        lambda text: convert.to_date(text, ["d/M/yyyy", "d-MMM-yyyy", "MMMM d, yyyy"]),
        {**valid_dates, **invalid_dates},
    )
    times = {
        "1:08 pm": "13:08:00",
        "12:00 Am": "00:00:00",
        "10.20.30,50": "10:20:30.5",
        "0:10 AM": None,
        "9:05": None,
    }
    assert_function_outputs(
        spark, lambda text: convert.to_time(text, ["h:mm a", "HH.mm.ss,SS"]), times
    )


def test_time_bucket_boundaries(spark):
    buckets = {
        "Night": "0 5 21 23",
        "Morning": "6 11",
        "Afternoon": "12 16",
        "Evening": "17 20",
    }
    cases = {
        hour: bucket for bucket, hours in buckets.items() for hour in hours.split()
    }
    assert_function_outputs(
        spark,
        lambda hour: calendar.time_bucket(hour.cast("int")),
        {**cases, None: "Unknown"},
    )


def test_make_local_timestamp_ignores_daylight_saving_time(spark, settings):
    settings({"spark.sql.session.timeZone": "Europe/Berlin"})
    dst_gap_timestamp = calendar.make_local_timestamp(
        F.lit(date(2024, 3, 31)), calendar.second_of_day(F.lit("02:30:00"))
    )
    assert spark.range(1).select(dst_gap_timestamp).first()[0] == datetime(
        2024, 3, 31, 2, 30
    )


@pytest.mark.parametrize(
    "price, quantity",
    [("0.0000000001", 2_000_000_001), ("999999999999999999.0000000001", -1)],
)
def test_multiply_by_quantity_preserves_ten_decimal_places(spark, price, quantity):
    product = amounts.multiply_by_quantity(
        F.lit(price).cast("decimal(28,10)"), (F.col("id") + quantity).cast("int")
    )
    assert spark.range(1).select(product).first()[0] == Decimal(price) * quantity
