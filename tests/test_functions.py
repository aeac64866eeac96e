"""Test typed JSON parsing and timezone-naive timestamp helpers. Malformed inputs are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.rows import create_df, collect_tuples
from tiffin.audits.documents import profile_fields
from tiffin.functions import json_fields as json
from tiffin.functions import times

PARSING_CASES = {
    "money": (
        json.money("v", digits=17),
        {
            "2.345": Decimal("2.35"),
            "-2.345": Decimal("-2.35"),
            '"7.10"': Decimal("7.10"),
            "1e3": Decimal("1000.00"),
            "1.00499999999999999999": Decimal("1.00"),
            "123456789012345.675": Decimal("123456789012345.68"),
            "1000000000000000": None,
            '"1,250"': None,
            '" 5"': None,
            '""': None,
            "true": None,
        },
    ),
    "integer": (
        json.integer("v"),
        {
            "3": 3,
            '"-3"': -3,
            "2147483647": 2**31 - 1,
            "2147483648": None,
            "3.0": None,
            '"3\\n"': None,
        },
    ),
    "time": (
        json.time("v"),
        {
            '"2023-03-12 02:30:00"': datetime(2023, 3, 12, 2, 30),
            '"2023-03-12T02:30:00.000001"': datetime(2023, 3, 12, 2, 30, 0, 1),
            '"2023-03-12"': None,
            '"2023-02-29 00:00:00"': None,
            '"2023-03-12 24:00:00"': None,
            '"2023-03-12 02:30:00Z"': None,
            '"2023-03-12 02:30:00.1234567"': None,
        },
    ),
    "text": (
        json.text("v"),
        {
            '"caf\\u00e9"': "café",
            '"a \\" 1.0, -2"': 'a " 1.0, -2',
            "null": None,
            **{
                number: number
                for number in ("12", "-0", "1.50", "12345678.5", "1e2", "1e999")
            },
        },
    ),
}


def read(spark, texts, **fields):
    df = create_df(spark, "n int, text string", enumerate(texts))
    return [
        row[1:]
        for row in collect_tuples(json.parse_fields(df, "text", fields).drop("text"))
    ]


@pytest.mark.parametrize(
    "neighbour", ["[]", '"not an array"'], ids=["regular", "odd_shape"]
)
@pytest.mark.parametrize("kind", PARSING_CASES)
def test_parses_values_independently_of_other_fields(spark, kind, neighbour):
    field, cases = PARSING_CASES[kind]
    texts = [f'{{"v": {literal}, "list": {neighbour}}}' for literal in cases]
    actual = read(
        spark, texts, v=field, other=json.struct_array("list", x=json.text("x"))
    )
    assert [value for _, value, _ in actual] == list(cases.values())


def test_malformed_or_non_object_json_yields_null_fields(spark):
    invalid_texts = [
        None,
        "",
        "null",
        "[]",
        '[{"a": "x"}]',
        '{"a": "x", "b": [{"c"',
        '{"a": "x"} more',
    ]
    invalid_texts += [
        '{"a": "x"}}',
        "{'a': 'x'}",
        '{"a": "x", "b": NaN}',
        '{"a": 01}',
        '{1: 2, "a": "x"}',
    ]
    invalid_texts += [
        '{"a": "x"},"more":1',
        '{"a": "x"},{"a": "y"}',
        '{"a": "x"}],"more":[1',
    ]
    fields = {"a": json.text("a"), "b": json.struct_array("b", c=json.text("c"))}
    assert read(spark, invalid_texts, **fields) == [(False, None, None)] * len(
        invalid_texts
    )
    assert read(spark, [" {} "], **fields) == [(True, None, None)]


def test_invalid_array_elements_keep_position_without_affecting_others(spark):
    text = '{"note": "%s", "items": [{"n": 1}, 7, null, {"n": "x"}, {"n": "5"}]}' % (
        "\\n9" * 50_000
    )
    [(_, items)] = read(
        spark, [text], items=json.struct_array("items", n=json.integer("n"))
    )
    assert [item.n for item in items] == [1, None, None, None, 5]


def test_unquoted_numbers_in_array_elements_preserve_precision(spark):
    text = '{"items": [{"id": "a", "price": 1.00499999999999999999}, {"id": 1.50, "price": 2}]}'
    items = json.struct_array("items", id=json.text("id"), price=json.money("price"))
    assert read(spark, [text], items=items) == [(True, [("a", 1), ("1.50", 2)])]


def test_duplicate_keys_use_last_value_in_any_session(spark):
    new_session = spark.newSession()
    texts = [
        '{"a": "x", "a": "y"}',
        '{"a": "x", "a": 1.50, "unused": {"b": 1, "b": 2}}',
    ]
    assert read(new_session, texts, a=json.text("a")) == [(True, "y"), (True, "1.50")]

    df = create_df(spark.newSession(), "seen int, text string", [(1, texts[0])])
    assert collect_tuples(profile_fields(df, "text", "seen")) == [
        ("a", "string", 1, 1, 1)
    ]


def test_parse_array_elements_preserves_numeric_literals(spark):
    texts = [
        '[{"a": 4.0, "b": [1e2, "7"]}, 0.10, null, "x"]',
        "[]",
        "{}",
        "[1",
        "[1],[2]",
        None,
    ]
    parsed_df = json.parse_array_elements(
        create_df(spark, "n int, text string", enumerate(texts)), "text", "e"
    )
    assert [elements for _, elements in collect_tuples(parsed_df, "n", "e")] == [
        ['{"a":4.0,"b":[1e2,"7"]}', "0.10", "null", '"x"'],
        [],
        None,
        None,
        None,
        None,
    ]


def test_time_functions_ignore_session_timezone_dst_gap(spark):
    timestamps = [(datetime(2023, 3, 12, 1, 59), datetime(2023, 3, 12, 2, 44, 59, 120))]
    result_df = create_df(spark, "a timestamp_ntz, b timestamp_ntz", timestamps).select(
        times.micros_between("a", "b"),
        times.floor_time("b", 15 * times.MICROS_PER_MINUTE),
        times.format_to_microseconds("a"),
        times.format_to_microseconds("b"),
        times.format_to_seconds("b"),
    )
    assert tuple(result_df.first()) == (
        45 * times.MICROS_PER_MINUTE + 59 * times.MICROS_PER_SECOND + 120,
        datetime(2023, 3, 12, 2, 30),
        "2023-03-12 01:59:00.000000",
        "2023-03-12 02:44:59.000120",
        "2023-03-12 02:44:59",
    )


def test_floor_divide_rounds_toward_negative_infinity(spark):
    micros_df = create_df(spark, "m bigint", [(-11,), (-10,), (-1,), (0,), (19,)])
    assert collect_tuples(
        micros_df.select(times.floor_divide(col("m"), 10).alias("u"))
    ) == [
        (-2,),
        (-1,),
        (-1,),
        (0,),
        (1,),
    ]
