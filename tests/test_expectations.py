"""Test that each expectation type detects its data quality violations."""

from __future__ import annotations

import pytest

from starwake.operators.expectations import (
    Between,
    InSet,
    MaxLength,
    NotNull,
    Unique,
    evaluate_expectations,
)
from tests.support.frames import assert_same_rows, frame, collect_rows

SCHEMA = "id int, code string"
SUITE = (
    NotNull("id"),
    Unique("id"),
    InSet("code", ("it's", "\\")),
    Between("id", 1, 3, strict_high=True),
    MaxLength("code", 2),
)
RESULT_COLUMNS = (
    "expectation",
    "element_count",
    "checked_count",
    "unexpected_count",
    "longest",
    "success",
)


def test_only_not_null_counts_nulls_and_unique_counts_all_duplicates(spark):
    df = frame(
        spark,
        SCHEMA,
        [
            (1, "it's"),
            (1, "\\"),
            (1, None),
            (3, "\U0001f600\U0001f600"),
            (None, "x"),
            (None, None),
        ],
    )
    assert_same_rows(
        evaluate_expectations(df, SUITE).select(*RESULT_COLUMNS),
        [
            ("not_null", 6, 6, 2, None, False),
            ("unique", 6, 4, 3, None, False),
            ("in_set", 6, 4, 2, None, False),
            ("between", 6, 4, 1, None, False),
            ("max_length", 6, 4, 1, 4, False),
        ],
    )


def test_empty_table_passes(spark):
    expected = [(check.kind, 0, 0, 0, None, True) for check in SUITE]
    assert_same_rows(
        evaluate_expectations(frame(spark, SCHEMA, []), SUITE).select(*RESULT_COLUMNS),
        expected,
    )


@pytest.mark.parametrize(("zeros", "passes"), [(2, True), (3, False)])
def test_mostly_threshold_is_inclusive(spark, zeros, passes):
    df = frame(spark, SCHEMA, [(0,)] * zeros + [(5,)] * (200 - zeros) + [(None,)] * 500)
    result_df = evaluate_expectations(
        df, [Between("id", low=0, strict_low=True, mostly=0.99)]
    )
    assert collect_rows(result_df.select("unexpected_ratio", "success")) == [
        (zeros / 200, passes)
    ]


def test_result_includes_expectation_parameters(spark):
    result_df = evaluate_expectations(frame(spark, SCHEMA, []), SUITE)
    assert_same_rows(
        result_df.select("parameters"), [(check.parameters,) for check in SUITE]
    )
    assert SUITE[3].parameters == "column='id', low=1, high=3, strict_high=True"


def test_mostly_must_be_a_fraction():
    with pytest.raises(ValueError):
        NotNull("id", mostly=99)
