"""Tests that operators avoid unnecessary shuffles of wide rows and unnecessary tasks."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from casebook.operators.duplicates import with_canonical_id
from casebook.operators.joins import Lookup, join_lookups
from casebook.operators.sifting import apply_with_bloom_filter
from casebook.operators.versions import get_earliest_records
from casebook.sources.csv_files import read_chunks
from casebook.sources.scratch import pin
from casebook.sources.tables import create_literal_df
from casebook.warehouse import audit
from tests.helpers import assert_rows_equal, get_query_plan
from tests.tables import create_table_df, make_incident


@pytest.fixture(scope="module")
def tight(spark):
    """Return a session whose broadcast threshold is too low for a few thousand rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "128k")
    return session


def count_column_shuffles(df, column):
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df), re.MULTILINE
    )
    return sum(f"{column}#" in columns for columns in exchange_inputs)


def create_fact_df(session):
    key_exprs = [
        "if(id % 3 = 0, 7, id) AS a",
        "nullif(id % 5000, 3) AS b",
        "id * 2 AS c",
    ]
    return session.range(9000).selectExpr("id", "md5(string(id)) AS cargo", *key_exprs)


def create_lookup_df(session, key, n_rows=8000):
    columns = [
        f"id % 8000 AS {key}",
        f"nullif(md5(string(id)), md5('9')) AS {key}_text",
    ]
    return session.range(n_rows).selectExpr(*columns)


def assert_matches_left_joins(fact_df, lookups, n_shuffles):
    joined_df = join_lookups(fact_df, *lookups)
    expected_df = fact_df
    for lookup in lookups:
        expected_df = expected_df.join(lookup.table, lookup.on, "left")
    assert sorted(joined_df.columns) == sorted(expected_df.columns)
    assert count_column_shuffles(joined_df, "cargo") == n_shuffles
    assert_rows_equal(joined_df.select(expected_df.columns), expected_df)


def test_multiple_large_lookups_shuffle_fact_rows_once(tight):
    lookups = [Lookup(create_lookup_df(tight, key), [key]) for key in "abc"]
    assert_matches_left_joins(create_fact_df(tight), lookups, 1)


def test_file_listing_does_not_launch_one_task_per_file(spark, tmp_path):
    context = spark.sparkContext
    paths = [tmp_path / f"{n}.csv" for n in range(40 + 4 * context.defaultParallelism)]
    for path in paths:
        path.write_text("eventid\n1\n")
    context.setLocalProperty("spark.jobGroup.id", "listing")
    chunks_df = read_chunks(spark, list(map(str, paths)))
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("listing"))
    n_tasks = sum(
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    )
    assert 0 < n_tasks < len(paths) == chunks_df.count()


def test_bloom_filter_applies_transform_only_to_candidate_rows(tight):
    df = tight.range(50_000)
    keys_df = tight.range(0, 50_000, 5)
    flagged_df = apply_with_bloom_filter(
        df, keys_df, lambda candidates: candidates.withColumn("seen", F.lit(True))
    )
    assert (
        flagged_df.count() == 50_000
        and flagged_df.filter("seen AND id % 5 = 0").count() == 10_000
    )
    assert flagged_df.filter("seen").count() < 11_000


def test_assigns_canonical_ids_when_duplicate_keys_exceed_broadcast_threshold(tight):
    df = tight.range(30_000).selectExpr("id", "nullif(id % 22000, 5) AS key")
    expected_df = df.selectExpr("*", "coalesce(key, id)")
    assert_rows_equal(with_canonical_id(df, "key", "id", "first"), expected_df)


def test_shared_shuffle_preserves_duplicate_dimension_and_bridge_rows(tight):
    lookups = [
        Lookup(create_lookup_df(tight, key, 9000), [key], unique=key != "c")
        for key in "abc"
    ]
    fact_df = create_fact_df(tight)
    assert_matches_left_joins(fact_df.union(fact_df), lookups, 2)


def test_single_record_incidents_bypass_deduplication(spark):
    records = [
        make_incident(n, eventid=key, city=str(n)) for n, key in enumerate("aab")
    ]
    earliest_df = get_earliest_records(create_table_df(spark, "incidents", records))
    assert "BroadcastHashJoin LeftAnti" in get_query_plan(earliest_df)
    assert_rows_equal(earliest_df.select("eventid", "city"), [("a", "0"), ("b", "2")])


def test_round_trip_audit_does_not_shuffle_unchanged_or_lost_strings(tight):
    source_df = tight.range(9000).selectExpr("id AS eventid", "md5(string(id)) AS city")
    round_trip_df = source_df.withColumn(
        "city", F.expr("if(eventid % 9 > 0, city, null)")
    )
    input_dfs = [df.localCheckpoint() for df in (source_df, round_trip_df)]
    plans = []
    with patch.object(
        audit, "pin", lambda df: plans.append(get_query_plan(df)) or pin(df)
    ):
        with patch.object(audit, "having_keys", side_effect=AssertionError):
            loss_df = audit.compute_round_trip_loss(*input_dfs)
    assert_rows_equal(loss_df, [("city", 9000, 8000, 1000, 0)])
    exchange_inputs = re.findall(r"Exchange\nInput .*", "".join(plans))
    assert exchange_inputs and not any(
        "city#" in columns for columns in exchange_inputs
    )


def test_round_trip_audit_counts_changed_moved_duplicate_and_unmatched_values(spark):
    schema = "eventid bigint, provstate string, city string"
    source_rows = [
        (1, "a", "b"),
        (2, "a", "b"),
        (3, "a", None),
        (4, "a", "b"),
        (None, "a", "b"),
    ]
    round_trip_rows = [
        (1, "a", "x"),
        (1, "a", "b"),
        (2, "b", None),
        (3, None, "a"),
        (None, "a", "y"),
    ]
    loss_df = audit.compute_round_trip_loss(
        *(
            create_literal_df(spark, rows, schema)
            for rows in (source_rows, round_trip_rows)
        )
    )
    assert_rows_equal(loss_df, [("provstate", 6, 4, 3, 1), ("city", 5, 4, 3, 1)])
