"""Test line parsing and validation. All malformed input is synthetic."""

import re
from itertools import product

from tests.support.tables import frame
from tracemill.sources.parsing import validate_lines, parse_lines
from tracemill.sources.schemas import MACHINE_EVENTS, TASK_EVENTS, TASK_USAGE


def make_raw_lines_df(spark, lines):
    return frame(spark, "raw_line string", [(line,) for line in lines])


def parse_field_values(spark, template: str, column: str, raw_values) -> dict:
    rows = parse_lines(
        make_raw_lines_df(spark, map(template.format, raw_values)), MACHINE_EVENTS
    ).collect()
    assert all(row.capacity_mem == 0.25 for row in rows)
    return dict(zip(raw_values, [row[column] for row in rows]))


def test_integers_must_be_signed_ascii_digits_in_range(spark):
    expected_times = {
        "+7": 7,
        "-7": -7,
        "0" * 30 + "7": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    expected_times |= dict.fromkeys(
        [
            str(2**63),
            "",
            "-",
            "+",
            "7.0",
            "7.",
            "7e1",
            '"7"',
            "٧",
            "7L",
            "7 7",
            "+-7",
            "1_0",
        ]
    )
    expected_times |= dict.fromkeys([" 7", "7 ", "7\n", "\t7", "7\x7f", "\x7f7", "- 7"])
    assert (
        parse_field_values(spark, "{},1,0,p,1,0.25", "event_time", expected_times)
        == expected_times
    )
    expected_codes = {str(2**31 - 1): 2**31 - 1, str(2**31): None}
    assert (
        parse_field_values(spark, "0,1,{},p,1,0.25", "event_type", expected_codes)
        == expected_codes
    )


def test_doubles_must_be_finite_decimals(spark):
    expected = {
        "1": 1.0,
        "0.": 0.0,
        "0.50": 0.5,
        ".5": 0.5,
        "2e-7": 2e-7,
        "-1.E+2": -100.0,
        "1e-999": 0.0,
    }
    expected |= dict.fromkeys(
        [
            "",
            ".",
            "e5",
            "1e",
            "NaN",
            "inf",
            "Infinity",
            "1e999",
            "-1e999",
            "1d",
            "1f",
            "0x1p3",
        ]
    )
    expected |= dict.fromkeys(
        [" 1", "1 ", "1\n", "1.2.3", "n/a", "9" * 30_000, "9" * 30_000 + "x"]
    )
    assert (
        parse_field_values(spark, "0,1,0,p,{},0.25", "capacity_cpu", expected)
        == expected
    )


def test_numeric_parsing_matches_grammar_for_all_short_strings(spark):
    raw_values = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("01+.ex pd", repeat=length)
    ]
    integer_pattern = r"[+-]?[0-9]+"
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    parsed_df = parse_lines(
        make_raw_lines_df(spark, [f"{text},,,,{text}" for text in raw_values]),
        MACHINE_EVENTS,
    )
    assert parsed_df.select("event_time", "capacity_cpu").collect() == [
        (
            int(text) if re.fullmatch(integer_pattern, text) else None,
            float(text) if re.fullmatch(decimal_pattern, text) else None,
        )
        for text in raw_values
    ]


def test_string_fields_are_preserved_verbatim(spark):
    expected = {text: text for text in ['"a', " a ", "é雲", "\\N", "x" * 30_000]} | {
        "": None
    }
    assert (
        parse_field_values(spark, "0,1,0,{},1,0.25", "platform_id", expected)
        == expected
    )


def test_pads_short_lines_and_truncates_long_lines(spark):
    rows = (
        parse_lines(
            make_raw_lines_df(spark, ["5,1", '5,1,0,"a,b",1,2,3', ""]), MACHINE_EVENTS
        )
        .drop("raw_line")
        .collect()
    )
    assert rows == [
        (5, 1, None, None, None, None),
        (5, 1, 0, '"a', None, 1.0),
        (None,) * 6,
    ]


def get_validation_results(spark, log_schema, lines) -> dict:
    return {
        row.raw_line: (row.reason, row.field_name)
        for row in validate_lines(make_raw_lines_df(spark, lines), log_schema).collect()
    }


def test_validation_reports_first_failed_rule_and_leftmost_field(spark):
    expected = {
        "0,1,2,,,": (None, None),
        "": ("blank", None),
        "x,,9": ("field_count", None),
        "0,1,0,p,1,1,": ("field_count", None),
        ",1,9,p,NaN,x": ("bad_number", "capacity_cpu"),
        "0,,,p,1,1": ("missing_key", "machine_id"),
        "0,1,3,p,1,1": ("bad_code", None),
    }
    assert get_validation_results(spark, MACHINE_EVENTS, expected) == expected


def test_task_validation_allows_null_machine_and_requires_positive_interval(spark):
    expected_tasks = {
        "0,,1,0,,8,,,,,,,": (None, None),
        "0,,1,0,,9,,,,,,,": ("bad_code", None),
    }
    assert get_validation_results(spark, TASK_EVENTS, expected_tasks) == expected_tasks
    expected_usage = {
        "1,2,1,0" + "," * 16: (None, None),
        "2,2,1,0" + "," * 16: ("bad_interval", None),
    }
    assert get_validation_results(spark, TASK_USAGE, expected_usage) == expected_usage
