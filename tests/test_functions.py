"""Unit tests for column expressions. The malformed strings are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from casebook.functions.coordinates import distance_km
from casebook.functions.dates import incident_date, key_period
from casebook.functions.numbers import lenient_decimal, lenient_integer, parse_digits
from casebook.functions.text import outcome_label, spelling_key
from casebook.sources.tables import create_literal_df
from tests.helpers import assert_rows_equal

# Input text, then the expected results of lenient_integer, lenient_decimal and parse_digits.
NUMERIC_PARSING_CASES = [
    ("07", 7, 7.0, 7),
    ("2.9", 2, 2.9, None),
    ("-1.5", -1, -1.5, None),
    (".5", 0, 0.5, None),
    ("5.", 5, 5.0, None),
    ("+1E3", 1000, 1000.0, None),
    ("  7 ", 7, 7.0, None),
    ("9" * 18, 10**18, 1e18, 10**18 - 1),
    (str(2**63), 0, 2.0**63, None),
    (str(-(2**63)), -(2**63), -(2.0**63), None),
    ("1" + "0" * 21, 0, 1e21, None),
    *(
        (invalid_text, 0, 0.0, None)
        for invalid_text in (
            None,
            "",
            ".",
            "e3",
            "NaN",
            "-inf",
            "1e999",
            "3+",
            "1,5",
            "1d",
            "7\n",
            "٣",
        )
    ),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsing_is_independent_of_ansi_mode(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    input_df = create_literal_df(
        session, [row[:1] for row in NUMERIC_PARSING_CASES], "text string"
    ).repartition(2)
    parsers = (lenient_integer, lenient_decimal, parse_digits)
    assert_rows_equal(
        input_df.select("text", *(parse(F.col("text")) for parse in parsers)),
        NUMERIC_PARSING_CASES,
    )


def test_incident_date_defaults_unknown_parts_and_returns_null_when_invalid(spark):
    cases = [
        (1970, 0, 0, date(1970, 1, 1)),
        (1970, 0, 9, date(1970, 1, 9)),
        (2000, 2, 29, date(2000, 2, 29)),
        (1582, 10, 10, date(1582, 10, 10)),
        (1, 1, 1, date(1, 1, 1)),
        (1900, 2, 29, None),
        (2001, 13, 1, None),
        (2001, 1, -1, None),
        (0, 1, 1, None),
        (10_000, 1, 1, None),
        (2**40, 2**40, 2**40, None),
    ]
    input_df = create_literal_df(
        spark, [c[:3] for c in cases], "iyear long, imonth long, iday long"
    )
    assert_rows_equal(input_df.select("*", incident_date()), cases)


@pytest.mark.parametrize(
    ("function", "kind", "cases"),
    [
        (key_period, "string", {"201507040001": 2015, "7": 0, "pending": 0, None: 0}),
        (outcome_label, "long", {1: "Exitoso", 0: "Fallido", -9: None, None: None}),
        (
            spelling_key,
            "string",
            {
                " La  PEÑA ": "la peña",
                "PeÃ±a": "peña",
                "Ã": "ã",
                "東京 ": "東京",
                None: None,
            },
        ),
    ],
)
def test_value_mappings(spark, function, kind, cases):
    input_df = create_literal_df(spark, [[value] for value in cases], f"value {kind}")
    assert_rows_equal(input_df.select("value", function(F.col("value"))), cases.items())


def test_distance_km_computes_great_circle_distance(spark):
    coordinate_pairs = [
        (0, 0, 0, 0),
        (0, 0, 90, 0),
        (0, 179.5, 0, -179.5),
        (10, 20, -10, -160),
    ]
    distances = (
        spark.range(1)
        .select(*(distance_km(*map(F.lit, pair)) for pair in coordinate_pairs))
        .first()
    )
    assert list(distances) == pytest.approx([0, 10007.5, 111.2, 20015.1], abs=0.1)
