"""Test edge cases of the column functions."""

import datetime as dt
import json
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    format_string,
    inline,
    lit,
    struct,
    transform,
)
from pyspark.sql.types import DoubleType, LongType, StringType

from tillwatch.functions import rates, strict_json, text, times
from tillwatch.functions.columns import magnitude

KEY_COLUMNS = ["k"]


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


def test_success_rate_rounds_half_up(spark):
    rows = (
        spark.range(4001)
        .select("id", rates.success_rate(col("id"), lit(4000)))
        .collect()
    )
    for successes, rate in rows:
        assert rate == float(
            (Decimal(successes) / 40).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


@pytest.mark.parametrize(
    ("successes", "attempts", "rate"),
    [(0, 0, None), (1, 0, None), (2, 1, 200.0), (10**12, 3 * 10**12, 33.33)],
)
def test_success_rate_handles_extreme_counts(spark, successes, attempts, rate):
    assert (
        evaluate_column(spark, rates.success_rate(lit(successes), lit(attempts)))
        == rate
    )


@pytest.mark.parametrize(
    ("rate", "baseline", "expected"),
    [
        (80.0, 80.0, ("green", "green", "+0.0pp")),
        (79.96, 80.0, ("green", "green", "-0.0pp")),
        (79.5, 80.0, ("green", "green", "-0.5pp")),
        (79.25, 80.0, ("green", "red", "-0.8pp")),
        (79.0, 80.0, ("yellow", "red", "-1.0pp")),
        (77.01, 80.0, ("yellow", "red", "-3.0pp")),
        (63.99, 66.99, ("red", "red", "-3.0pp")),
        (None, 80.0, ("no_data", "no_data", None)),
    ],
)
def test_rate_delta_classification_and_formatting(spark, rate, baseline, expected):
    delta = rates.delta_pp(lit(rate), lit(baseline))
    grades = struct(
        rates.classify_status(delta),
        rates.classify_trend(delta),
        rates.delta_text(delta),
    )
    assert tuple(evaluate_column(spark, grades)) == expected


def test_format_rate_matches_python_formatting(spark):
    rate = col("id") / 100
    for value, formatted in (
        spark.range(0, 120_000, 5).select(rate, rates.format_rate(rate)).collect()
    ):
        assert formatted == f"{value:.1f}%"


def test_time_functions_ignore_session_timezone_dst_transition(spark):
    start = expr("TIMESTAMP_NTZ '2024-03-10 02:30:00.25'")
    end = start + times.minutes(24 * 60)
    assert evaluate_column(spark, times.hour_start(start)) == dt.datetime(
        2024, 3, 10, 2
    )
    assert evaluate_column(spark, times.seconds_between(start, end)) == 86_400


def test_text_functions_preserve_non_ascii_and_do_not_truncate(spark):
    message = lit(" Über\tCODE 051\r\n" + "x" * 20_000 + " Fraud ٣ ")
    assert (
        evaluate_column(spark, text.normalize_message(message))
        == f"Über code # {'x' * 20_000} fraud ٣"
    )
    assert evaluate_column(spark, text.contains_ignore_case(message, "fraud"))


def test_magnitude_increments_at_exact_powers(spark):
    values = lit([0.0, 0.5, 1.0, 9.0, 10.0, 999.0, 1000.0, None])
    assert evaluate_column(spark, transform(values, lambda v: magnitude(v, 10))) == [
        0,
        0,
        1,
        1,
        2,
        3,
        4,
        None,
    ]


def test_parse_object_requires_single_well_formed_object(spark):
    # The malformed inputs are synthetic.
    valid = {
        ' {"k": "a"}\n': "a",
        '{"k": 1, "k": true}': "true",
        '{"K": "a"}': None,
        "{}": None,
    }
    invalid = [
        "",
        "null",
        "[]",
        '[{"k": "a"}]',
        '{"k": "a"} x',
        '{"k": "a"}]',
        "{},{}",
        "{'k': 'a'}",
    ]
    invalid += [
        '{"k": NaN}',
        '{"k": "a",}',
        '{"k": "a"',
        '{"k": "a"},{"_seal": 0}]',
        None,
    ]
    input_df = spark.range(1).select(explode(lit([*valid, *invalid])).alias("text"))
    rows = input_df.select(
        "text", strict_json.parse_object(col("text"), KEY_COLUMNS)
    ).collect()
    assert {line: parsed.k for line, parsed in rows if parsed is not None} == valid


def test_parse_object_preserves_value_text_regardless_of_other_fields(spark):
    expected = {
        '{"k": 1.50}': "1.50",
        '{"k":1e3 }': "1e3",
        '{"k": -12345678901234567890.10}': "-12345678901234567890.10",
        '{"a": "1, \\"2]", "k": {"x": [1.10, "3,", -0]}}': '{"x":[1.10,"3,",-0]}',
        '{"k": "7]"}': "7]",
        '{"k": "a", "_seal": "x"}': "a",
        '{"k": "a", "_seal": {"_damaged": []}}': "a",
        '{"long": ' + "9" * 1200 + ', "k": "a"}': "a",
        '{"k": "' + "\\n1," * 50_000 + '", "z": 1}': "\n1," * 50_000,
    }
    input_df = spark.createDataFrame([(line,) for line in expected], "text string")
    parsed_df = input_df.select(
        "text", strict_json.parse_object(col("text"), KEY_COLUMNS)["k"]
    )
    assert dict(parsed_df.collect()) == expected


def test_type_mismatch_nulls_only_affected_value(spark):
    all_nulls = (None, None, None)
    expected = {
        "12": (None, 12, 12.0),
        "12.0": (None, None, 12.0),
        "-1e2": (None, None, -100.0),
        '"12"': ("12", None, None),
        '"|{\\"a\\": 1}"': ('|{"a": 1}', None, None),
        '""': ("", None, None),
        '1, "_seal": "x", "long": ' + "9" * 1200: (None, 1, 1.0),
        '1, "k": null': all_nulls,
        '{"a": 1, "a": 2}': all_nulls,
        "[1]": all_nulls,
        "true": all_nulls,
    }
    input_df = spark.createDataFrame([(value,) for value in expected], "value string")
    objects = strict_json.parse_objects(
        format_string('[{"k": %s}]', "value"), KEY_COLUMNS
    )
    dtypes = (StringType(), LongType(), DoubleType())
    typed_values = struct(
        *(strict_json.typed_value(col("k"), dtype) for dtype in dtypes)
    )
    result_df = input_df.select("value", inline(objects)).select("value", typed_values)
    assert dict(result_df.collect()) == expected


def test_parse_objects_requires_single_well_formed_array_of_objects(spark):
    # The malformed inputs are synthetic.
    valid = {"[]": 0, '[\n{"k": "a"},\n{}\n]': 2}
    invalid = [
        "",
        "null",
        "{}",
        "[1]",
        "[{}, null]",
        "[{}, []]",
        '[{}, ""]',
        "[{}]]",
        "[],[]",
        "[{}",
        None,
    ]
    input_df = spark.range(1).select(explode(lit([*valid, *invalid])).alias("text"))
    rows = input_df.select(
        "text", strict_json.parse_objects(col("text"), KEY_COLUMNS)
    ).collect()
    assert {line: len(parsed) for line, parsed in rows if parsed is not None} == valid


def test_fuzzed_json_validation_matches_python_parser(spark):
    # The malformed inputs are synthetic.
    rng = random.Random(6)
    valid_json = '{"a": [1.5e3, {"b": null}], "k": "x \\"y\\u00e9", "z": true}'
    fuzzed_inputs = set()
    for _ in range(4000):
        chars = list(valid_json)
        for i in rng.sample(range(len(valid_json)), rng.randint(1, 2)):
            chars[i] = rng.choice(["", "", *'{}[]",:\\ 0\t'])
        fuzzed_inputs.add("".join(chars))

    def is_json_object(line: str) -> bool:
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    input_df = spark.createDataFrame([(line,) for line in fuzzed_inputs], "text string")
    valid_df = input_df.filter(
        strict_json.parse_object(col("text"), KEY_COLUMNS).isNotNull()
    )
    assert {row.text for row in valid_df.collect()} == set(
        filter(is_json_object, fuzzed_inputs)
    )
