"""Tests for cleaning, profiling, reporting, encoding and metrics on small, hand-checkable data."""

from __future__ import annotations

import math
from datetime import date

import pytest

from casebook.operators import classification, correlation, dictionaries, profile
from casebook.operators.cleaning import clean, convert_numbers
from casebook.operators.columns import MissingColumnsError, drop_columns
from casebook.operators.consistency import (
    find_suspect_coordinates,
    find_spelling_variants,
)
from casebook.operators.duplicates import count_duplicates
from casebook.operators.rankings import compute_shares_with_tail
from casebook.plans.cleaning import write_clean_table
from casebook.plans.correlation import store_correlations
from casebook.plans.encoding import extend_dictionaries
from casebook.plans.reports import top_countries, top_groups
from casebook.sources.outputs import JobOutputs
from casebook.sources.tables import create_literal_df, build_string_schema
from tests.helpers import assert_rows_equal, crash_in, get_parquet_mtimes, report

COLUMNS = (
    "eventid iyear imonth iday nkill propvalue success country_txt city gname".split()
)

# Synthetic records with deliberately invalid numeric values.
RECORDS = [
    ("1", "1970", "7", "2", "1", "", "1", "A", "Bogotá", "Unknown"),
    ("2", "1970", "0", "0", "0", "10.75", "1", "A", "Bogotá", "G1"),
    ("3", "1971", "1", "", "3", "-99", "0", "B", "Lima", "G1"),
    ("4", "1971", "3", "5", "2.9", "10.75", "", "B", "", "G1"),
    ("5", "1971", "3", "5", "abc", "1e3", "1", "B", None, "G2"),
    ("6", "1972", "2", "29", "-2.9", "-99", "1", "A", "Bogotá", None),
    ("7", "1972", "12", "31", "", "", "0", "C", "Quito", "G2"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return create_literal_df(spark, RECORDS, build_string_schema(COLUMNS))


def texts(spark, values, name="value"):
    return create_literal_df(spark, [[value] for value in values], f"`{name}` string")


def test_cleaning_keeps_existing_columns_and_reports_missing_ones(spark, raw, tmp_path):
    clean_df = write_clean_table(raw, JobOutputs(spark, str(tmp_path)))
    assert_rows_equal(
        clean_df.select("eventid", "nkill", "propvalue"),
        [
            ("1", 1, 0.0),
            ("4", 2, 10.75),
            ("5", 0, 1000.0),
            ("6", -2, -99.0),
            ("7", 0, 0.0),
        ],
    )
    metrics = report(tmp_path, "cleaning")
    assert metrics["rows_kept"] == 5
    assert metrics["absent_columns"][:2] == ["nwound", "region_txt"]


def test_conversion_skips_missing_and_already_converted_columns(raw):
    converted_df = convert_numbers(raw.select("nkill", "city"))
    assert convert_numbers(converted_df).dtypes == [
        ("nkill", "bigint"),
        ("city", "string"),
    ]


def test_missing_required_or_unknown_columns_raise(raw):
    with pytest.raises(MissingColumnsError, match="iday"):
        clean(raw.drop("iday"))
    with pytest.raises(MissingColumnsError, match="town"):
        drop_columns(raw, ["city", "town"])


def test_columns_are_ranked_by_missing_value_count(raw):
    ranked_df = profile.rank_incomplete_columns(raw, charted=2, limit=3)
    assert_rows_equal(
        ranked_df.select("rank", "variable", "nulos", "vacios", "charted"),
        [
            (1, "city", 1, 1, True),
            (2, "propvalue", 0, 2, True),
            (3, "gname", 1, 0, False),
        ],
    )


def test_profiles_handle_special_characters_in_names_and_no_matching_columns(spark):
    dotted_name_df = texts(spark, ["a", "", None], name="a.b c")
    assert_rows_equal(
        profile.summarize_cardinality(dotted_name_df), [("a.b c", 1, 1, ["a"])]
    )
    assert_rows_equal(
        profile.describe_text_columns(dotted_name_df), [("a.b c", 2, 1, "", "a")]
    )
    assert profile.describe_numeric_columns(dotted_name_df).isEmpty()
    assert profile.describe_text_columns(spark.range(3)).isEmpty()
    assert correlation.pearson_matrix(dotted_name_df).isEmpty()


@pytest.mark.parametrize(("n_values", "n_shown"), [(20, 20), (21, 15)])
def test_high_cardinality_previews_are_truncated(spark, n_values, n_shown):
    summary = profile.summarize_cardinality(
        texts(spark, map(str, range(n_values)))
    ).first()
    assert (summary.n_distinct, len(set(summary.preview))) == (n_values, n_shown)


def test_nulls_count_as_one_key_and_missing_key_column_has_no_duplicates(spark):
    keys_df = texts(spark, ["1", "1", "2", None, None])
    assert_rows_equal(count_duplicates(keys_df, "value"), [(5, 3, 2)])
    assert_rows_equal(count_duplicates(keys_df, "eventid"), [(5, 5, 0)])


def test_rankings_break_ties_by_name(raw):
    assert_rows_equal(
        top_countries(clean(raw), top_n=2),
        [
            (1, "A", 1, "Exitoso", 2),
            (2, "B", 1, "Exitoso", 1),
            (2, "B", 0, "Fallido", 1),
        ],
    )
    all_groups_df = (
        top_groups(clean(raw), exclude_unknown=False).select("rank", "gname").distinct()
    )
    assert_rows_equal(all_groups_df, [(1, "G2"), (2, "G1"), (3, "Unknown")])


def test_exactly_five_percent_is_kept_and_tail_bucket_ranks_last(spark):
    values = ["Otros"] * 5 + [None] * 5 + ["a"] * 30 + [str(n % 15) for n in range(60)]
    assert_rows_equal(
        compute_shares_with_tail(texts(spark, values), "value").drop("percentage"),
        [
            (1, "a", False, 30),
            (2, "Otros", False, 5),
            (3, None, False, 5),
            (4, "Otros", True, 60),
        ],
    )
    uniform_shares_df = compute_shares_with_tail(
        texts(spark, map(str, range(20))), "value"
    )
    assert [row.folded for row in uniform_shares_df.collect()] == [False] * 20


def test_variants_map_to_most_frequent_spelling(spark):
    names = ["Peña"] * 2 + ["PEÑA", "PeÃ±a", "Pena", " Lima", "Lima", "", " ", None]
    assert_rows_equal(
        find_spelling_variants(texts(spark, names), ["value"]).drop("column_name"),
        [("PEÑA", 1, "Peña", 2), ("PeÃ±a", 1, "Peña", 2), (" Lima", 1, "Lima", 1)],
    )


def test_coordinates_are_validated_against_typical_city_location(spark):
    locations = [
        ("X", 10.0),
        ("X", 10.0),
        ("X", 10.5),
        ("X", 12.0),
        ("X", 0.0),
        ("X", 105.0),
    ]
    locations += [("Unknown", 10.0), ("Unknown", 50.0)]
    schema = "country_txt string, provstate string, city string, latitude double, longitude double"
    incidents_df = create_literal_df(
        spark, [("A", "", *location, 20.0) for location in locations], schema
    )
    assert_rows_equal(
        find_suspect_coordinates(incidents_df).select(
            "latitude", "usual_latitude", "problem"
        ),
        [
            (12.0, 10.0, "far_from_city"),
            (0.0, 10.0, "half_missing"),
            (105.0, 10.0, "out_of_range"),
        ],
    )


def test_decoding_reverses_encoding_and_skips_missing_columns(raw):
    incidents_df = clean(raw).select("nkill", "city", "gname")
    fitted_dicts = dictionaries.fit_dictionaries(incidents_df)
    assert dictionaries.listing(fitted_dicts, "city").collect() == [
        (0, "Bogotá"),
        (1, "Quito"),
    ]
    assert dictionaries.listing(fitted_dicts, "town").isEmpty()
    encoded_df = dictionaries.encode(incidents_df, fitted_dicts).drop("gname")
    assert_rows_equal(
        dictionaries.decode(encoded_df.replace(1, 99, "city"), fitted_dicts),
        [(1, "Bogotá"), (2, "Unknown"), (0, "Unknown"), (-2, "Bogotá"), (0, "Unknown")],
    )


def test_dates_are_encoded_in_chronological_order(spark):
    rows = [
        (date(999, 1, 1), 0),
        (date(2000, 2, 1), 1),
        (date(2000, 10, 1), 2),
        (None, None),
    ]
    df = create_literal_df(spark, rows, "fecha date, place long")
    encoded_df = dictionaries.encode(df, dictionaries.fit_dictionaries(df))
    assert_rows_equal(encoded_df, [(code, code) for _, code in rows])


def test_extending_dictionaries_is_append_only(spark, tmp_path):
    def extend(values, version):
        outputs = JobOutputs(spark, str(tmp_path))
        entries_df = extend_dictionaries(
            outputs, texts(spark, values), ["value"], version
        )
        return entries_df.select("category", "code")

    extend(["m", "z"], "first")
    initial_mtimes = get_parquet_mtimes(tmp_path)
    with crash_in(JobOutputs, "write"):
        extend(["lost"], "broken")
    expected = [("m", 0), ("z", 1), ("a", 2), ("b", 3)]
    assert_rows_equal(extend(["b", "z", "a", "", None], "second"), expected)
    assert_rows_equal(extend(["a", "b"], "third"), expected)
    assert initial_mtimes.items() <= get_parquet_mtimes(tmp_path).items()


def test_correlation_is_pairwise_and_ranked_by_signed_value(spark, tmp_path):
    rows = [
        (1, 2.0, -1),
        (2, math.nan, -2),
        (3, 7.0, -3),
        (9, 8.0, -9),
        (None, 5.0, None),
    ]
    schema = "eventid long, x long, y double, z long, k double"
    df = create_literal_df(
        spark, [(n, *row, 0.1) for n, row in enumerate(rows)], schema
    )
    outputs = JobOutputs(spark, str(tmp_path))
    high_pairs = (
        store_correlations(df, outputs).filter("is_high").orderBy("high_rank").collect()
    )
    assert [(p.col_a, p.col_b, p.n) for p in high_pairs] == [
        ("x", "y", 3),
        ("y", "z", 3),
        ("x", "z", 4),
    ]
    assert [pair.r for pair in high_pairs] == pytest.approx([0.797017, -0.797017, -1])
    assert_rows_equal(outputs.read("correlated_columns"), ["x", "y", "z"])
    matrix = {(a, b): r for a, b, _, r in outputs.read("correlation_matrix").collect()}
    assert len(matrix) == 16 and all(matrix[a, b] == matrix[b, a] for a, b in matrix)
    assert (matrix["x", "x"], matrix["x", "k"], matrix["k", "k"]) == (1.0, None, None)


def test_classifier_metrics_with_tied_scores(spark):
    rows = [(0.9, 1), (0.8, 1), (0.6, 0), (0.6, 1), (0.3, 0), (0.1, 0)]
    scores_df = create_literal_df(spark, rows, "predicted double, actual long")
    summary_df = classification.classifier_summary(
        classification.build_threshold_table(scores_df)
    )
    assert_rows_equal(
        summary_df.select("auc", "mse", "best_f1", "f1_threshold", "best_accuracy"),
        [(17 / 18, 0.67 / 6, 6 / 7, 0.6, 5 / 6)],
    )
    confusion_df = classification.confusion_at_best_f1(summary_df)
    assert_rows_equal(confusion_df, [(0, 0.6, 2, 1, 1 / 3), (1, 0.6, 0, 3, 0.0)])
