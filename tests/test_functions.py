from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from roamledger.functions.dates import Month, truncate_to_hour
from roamledger.functions.numbers import clip_upper, parse_number
from roamledger.functions.statistics import (
    ordered_unbounded_window,
    deterministic_randn,
    window_stddev,
)
from roamledger.functions.text import split_codes, strip_tokens
from tests.support import configured


def evaluate_expression(spark, expression, schema, values):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_finite_decimals(spark, ansi):
    valid = {
        "12": 12,
        " 12 ": 12,
        "+7": 7,
        "-3": -3,
        "1.5E+09": 1.5e9,
        ".5": 0.5,
        "5.": 5,
        "9" * 25: 1e25,
    }
    invalid = [
        None,
        "",
        " ",
        "-",
        "N/A",
        "1,024 B",
        "NaN",
        "Infinity",
        "1e999",
        "1f",
        "2d",
        "0x1p3",
        "1 2",
    ]
    valid |= {"\t12\n": 12, "\t1.5\n": 1.5}
    invalid += ["\x0112", "\x011.5", "12\x7f", "1.5\x7f"]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate_expression(
            spark, parse_number("text"), "text string", [*valid, *invalid]
        )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_clip_upper_preserves_nulls_and_values_within_limit(spark):
    assert evaluate_expression(
        spark, clip_upper("gb", 60), "gb double", [9999.0, 60.0, -1.0, None]
    ) == [60, 60, -1, None]


def test_month_handles_year_boundaries_and_leap_years():
    assert Month(2025, 1).shift(-1) == Month(2024, 12)
    assert Month(2024, 12).shift(1).first_day == date(2025, 1, 1)
    assert [Month(2024, 2).length, Month(2025, 2).length] == [29, 28]


def test_truncate_to_hour_preserves_hour_in_dst_gap(spark):
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        hours = evaluate_expression(
            spark,
            truncate_to_hour("time"),
            "time timestamp_ntz",
            [datetime(2025, 3, 9, 2, 30, 5, 7)],
        )
    assert hours == [datetime(2025, 3, 9, 2)]


def test_strip_tokens_matches_literally_and_trims_only_on_match(spark):
    cases = {
        ("Orange France　", "France", None): "Orange",
        (" Orange ", "France", "FR"): " Orange ",
        ("SFR FR", "France", "FR"): "S",
        ("A (B.) Ax", "(B.)", "A."): "A  Ax",
        ("FFranceR ", "France", "FR"): "",
        (None, "France", "FR"): None,
    }
    stripped = strip_tokens("name", [col("first"), col("second")])
    assert evaluate_expression(
        spark, stripped, "name string, first string, second string", cases
    ) == list(cases.values())


def test_split_codes_preserves_order_and_trims_whitespace(spark):
    codes = evaluate_expression(
        spark, split_codes("codes", ","), "codes string", ["2, 1\n, ,2", None]
    )
    assert codes == [["2", "1", "", "2"], None]


def test_window_stddev_is_zero_for_constant_values(spark):
    stddev = window_stddev("value", ordered_unbounded_window(["key"], ["value"]))
    rows = [*[("equal", 1e9 + 0.1)] * 30, ("unequal", 1.0), ("unequal", 3.0)]
    assert (
        sorted(evaluate_expression(spark, stddev, "key string, value double", rows))
        == [0] * 30 + [1] * 2
    )


def test_deterministic_randn_is_standard_normal_and_independent_of_partitioning(spark):
    def draw_samples(num_partitions):
        return [
            row[0]
            for row in spark.range(0, 20_000, 1, num_partitions)
            .select(deterministic_randn(1, "id"))
            .collect()
        ]

    values = np.array(draw_samples(1))
    assert values.tolist() == draw_samples(7)
    assert abs(values.mean()) < 0.03 and abs(values.std() - 1) < 0.03
    assert abs(np.corrcoef(values[1:], values[:-1])[0, 1]) < 0.03
