import json
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from comparison import collect_sorted_rows
from pyspark.sql import functions as F

from tillflow.functions.documents import (
    VARIANT_MAP_SCHEMA,
    parse_json_object,
    variant_to_string,
    string_struct_schema,
    normalize_json_numbers,
)
from tillflow.functions.numbers import parse_id, parse_integer, divide_half_up
from tillflow.functions.times import (
    get_time_bounds,
    parse_date,
    parse_time,
    resolve_day,
)


def assert_parses_to(spark, parse_fn, expected: dict) -> None:
    texts_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("text"))
    assert (
        dict(
            collect_sorted_rows(
                texts_df.select("text", parse_fn(F.col("text")).alias("value"))
            )
        )
        == expected
    )


def test_parse_time_requires_strict_format_and_valid_timestamp(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01T00:00:00",
        "",
    ]
    invalid += [
        "2024-01-01",
        "2024-1-1 0:0:0",
        "2024-01-01 00:00:00\n",
        "2024-01-01 00:00:00.5",
        None,
    ]
    valid = {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    assert_parses_to(spark, parse_time, valid | dict.fromkeys(invalid))


def test_parse_date_requires_strict_format_and_valid_date(spark):
    invalid = ["0000-00-00", "2000-1-5", "2000-01-05 ", "2000-13-01"]
    assert_parses_to(
        spark, parse_date, {"2000-01-05": date(2000, 1, 5)} | dict.fromkeys(invalid)
    )


def test_integer_parsers_require_ascii_digits_within_long_range(spark):
    invalid = dict.fromkeys([" 1", "+1", "1.0", "１", "12,13", "", "1\n", str(2**63)])
    assert_parses_to(
        spark, parse_id, {"007": 7, str(2**63 - 1): 2**63 - 1, "-1": None} | invalid
    )
    assert_parses_to(spark, parse_integer, {"-1": -1} | invalid)


def test_parse_json_object_accepts_only_a_single_complete_object(spark):
    # Intentionally invalid inputs.
    invalid = [
        "{bad",
        "[1]",
        "null",
        "",
        "42",
        '"{}"',
        "{'a':1}",
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1}{"a":2}',
        "{},{}",
    ]
    valid = {
        ' {"a":1} ': {"a": "1"},
        '{"A":1}': {"a": None},
        '{"a":1,"\\u0061":2}': {"a": "2"},
    }
    assert_parses_to(
        spark,
        lambda text: parse_json_object(text, string_struct_schema(["a"])),
        valid | dict.fromkeys(invalid),
    )


def test_parse_json_object_agrees_with_json_loads_on_corrupted_input(spark):
    # Intentionally corrupt a synthetic document by slicing it and by single-character edits.
    valid_json = '{"a":"x y","b":{"c":[1,-2.5e3,null,{"d":true}]},"e":{}}'
    offsets = range(len(valid_json) + 1)
    texts = {valid_json[start:end] for start in offsets for end in offsets}
    texts |= {
        valid_json[:pos] + inserted + valid_json[pos + num_deleted :]
        for pos in offsets
        for num_deleted in (0, 1)
        for inserted in ["", *'{}[],:"0 ']
    }

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    texts_df = spark.createDataFrame(pa.table({"text": list(texts)}))
    valid_df = texts_df.filter(
        parse_json_object(F.col("text"), VARIANT_MAP_SCHEMA).isNotNull()
    )
    assert {text for (text,) in collect_sorted_rows(valid_df)} == set(
        filter(is_json_object, texts)
    )


def test_json_numbers_normalize_to_plain_notation_without_precision_loss(spark):
    numbers = [
        "7.00",
        "700",
        "12345678901234567.89",
        "1e3",
        "1e25",
        "1e-20",
        "9007199254740993e0",
        "-1.250E+1",
        "0e5",
    ]
    numbers += [
        "100e-2",
        "0.001e2",
        "1e37",
        "1e38",
        "1e-38",
        "-1e-39",
        "9" * 50,
        f"1.{'1' * 50}00",
        "10.0e0",
    ]
    normalized = {
        number: re.sub(r"\.0*$|(\.\d*?)0+$", r"\1", f"{Decimal(number):f}")
        for number in numbers
    }
    normalized |= {'"7.00"': "7.00", '"\\"1e3"': '"1e3', "1e99999": "1e99999"}
    expected = {
        f'{{"1e1": 2e0, "a":{value}}}': text for value, text in normalized.items()
    }
    # Intentionally malformed JSON.
    expected |= dict.fromkeys(['{"a":1e5e5}', '{"a":01e2}', '{1e99:1,"a":1}'])
    assert_parses_to(
        spark,
        lambda text: variant_to_string(
            parse_json_object(normalize_json_numbers(text), VARIANT_MAP_SCHEMA)["a"]
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("dividend", "divisor", "places", "expected"),
    [
        (100, 32, 2, "3.13"),
        (-3, 2, 0, "-2"),
        (10**17 - 1, 2 * 10**17, 0, "0"),
        (2**63 - 1, 1, 2, str(2**63 - 1)),
    ],
)
def test_divide_half_up_rounds_ties_away_from_zero(
    spark, dividend, divisor, places, expected
):
    quotient = divide_half_up(F.lit(dividend), F.lit(divisor), places)
    assert spark.range(1).select(quotient).first()[0] == Decimal(expected)


def test_resolve_day_parses_yyyymmdd_and_treats_zero_as_today(spark):
    assert resolve_day(spark, 20240229) == date(2024, 2, 29)
    assert abs(resolve_day(spark, 0) - date.today()) <= timedelta(days=1)
    with pytest.raises(ValueError):
        resolve_day(spark, 20230229)


def test_time_bounds_are_clamped_to_supported_datetime_range():
    assert get_time_bounds([date.min, date.max], timedelta(hours=1)) == (
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59.999999",
    )
