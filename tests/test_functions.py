from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_rows, settings
from tillhouse.functions.json_text import extract_json_fields, parse_json_object
from tillhouse.functions.money import margin_percent, safe_divide, total
from tillhouse.functions.text import normal_email, parse_csv_cell, title_case
from tillhouse.functions.times import (
    MILLISECOND,
    floor_to_units,
    parse_instant,
    utc,
    utc_date,
    truncate_to_units,
)


def apply_to_values(spark, column_func, data_type: str, values) -> dict:
    """Apply a column function to each value and return a mapping of inputs to results."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(collect_rows(df, "value", column_func(F.col("value")).alias("result")))


def test_title_case_splits_words_on_spaces_only(spark):
    cases = {
        " new ORLA-on-sea ": "New Orla-on-sea",
        "écija": "Écija",
        "\tporto": "\tporto",
        "  ": "",
        None: None,
    }
    assert apply_to_values(spark, title_case, "string", cases) == cases


def test_email_normalization_trims_spaces_but_not_tabs(spark):
    cases = {" A@Example.ORG ": "a@example.org", "a@example.org\t": "a@example.org\t"}
    assert apply_to_values(spark, normal_email, "string", cases) == cases


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "date",
            {
                " 2024-02-29 ": date(2024, 2, 29),
                **dict.fromkeys(["2025-02-30", "2025-1-5", "31.01.2025", ""]),
            },
        ),
        (
            "int",
            {
                "+3": 3,
                " -12": -12,
                **dict.fromkeys(["1.0", "1.2k", "4300000000", "4\n", "٤"]),
            },
        ),
        (
            "decimal(18,2)",
            {
                "4.005": Decimal("4.01"),
                "-4.005": Decimal("-4.01"),
                **dict.fromkeys([".5", "5.", "1e3", "1,234.50", "4\t", "9" * 17]),
            },
        ),
        ("string", {" a ": "a", " ": "", "": None}),
    ],
)
def test_parse_csv_cell_enforces_strict_formats(spark, data_type, cases):
    assert (
        apply_to_values(
            spark, lambda cell: parse_csv_cell(cell, data_type), "string", cases
        )
        == cases
    )


def test_timestamps_and_dates_are_independent_of_session_time_zone(spark):
    noon = utc(2026, 6, 27, 12)
    timestamp_cases = {
        **dict.fromkeys(
            [
                "2026-06-27T12:00:00.000Z",
                "2026-06-27T17:30:00+05:30",
                "2026-06-27 12:00:00",
            ],
            noon,
        ),
        **dict.fromkeys(
            ["2026-13-45T12:00:00Z", "2026-06-27", "now", "12:00:00", "1782561600"]
        ),
    }
    date_cases = {
        utc(2026, 3, 31, 23, 59): date(2026, 3, 31),
        utc(1969, 12, 31, 23): date(1969, 12, 31),
    }
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert (
            apply_to_values(spark, parse_instant, "string", timestamp_cases)
            == timestamp_cases
        )
        assert apply_to_values(spark, utc_date, "timestamp", date_cases) == date_cases


def test_negative_durations_are_truncated_or_floored(spark):
    assert apply_to_values(
        spark, lambda micros: truncate_to_units(micros, MILLISECOND), "bigint", [-1500]
    ) == {-1500: -1}
    assert apply_to_values(
        spark, lambda micros: floor_to_units(micros, MILLISECOND), "bigint", [-1500]
    ) == {-1500: -2}


def test_margin_is_rounded_to_six_places_and_then_to_two(spark):
    cases = [
        ("18", "30", "60.00"),
        ("12344999.99", "100000000", "12.35"),
        ("-4", "0", None),
        ("-9999999", "1", None),
    ]
    expected = [tuple(text and Decimal(text) for text in case) for case in cases]
    df = create_df(spark, "profit decimal(14,2), revenue decimal(14,2)", expected)
    assert collect_rows(
        df, "*", margin_percent(F.col("profit"), F.col("revenue"))
    ) == sorted(expected)


def test_total_of_nulls_is_zero_and_division_by_zero_is_null(spark):
    null_df = create_df(spark, "amount decimal(12,2)", [(None,)])
    assert collect_rows(
        null_df.agg(total("amount"), safe_divide(F.lit(1), total("amount")))
    ) == [(0, None)]


def test_json_parsing_requires_single_well_formed_object(spark):
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}{"a": 2}',
        "{'a': 1}",
        '[{"a": 1}]',
        "1",
        "",
        None,
    ]
    malformed += [
        '{"a":1},"x":1',
        '{"a":1},0',
        '{"a":1},{"_seal":0}]}',
        '{"a":1}],"x":[0',
        '{"a": 1, "b": "\n"}',
    ]
    cases = {
        ' {"b": [1], "a": 7}\n': 7,
        '{"A": 7}': None,
        '{"a": "7"}': None,
        **dict.fromkeys(malformed),
    }
    json_df = create_df(spark, "text string", [(text,) for text in cases])
    parsed_df = json_df.withColumn(
        "parsed", parse_json_object(F.col("text"), {"a": "int"})
    )
    assert dict(collect_rows(parsed_df, "text", "parsed.a")) == cases
    string_cases = dict.fromkeys(cases) | {
        ' {"b": [1], "a": 7}\n': "7",
        '{"a": "7"}': "7",
    }
    assert (
        dict(collect_rows(json_df, "text", extract_json_fields(F.col("text"), ["a"])))
        == string_cases
    )
