"""Tests that skew-resistant operators match plain joins, windows and graph searches."""

from __future__ import annotations

from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from casebook.operators.components import find_connected_components
from casebook.operators.hotspots import connect_cells
from casebook.operators.joins import Lookup, join_lookups, having_keys, lacking_keys
from casebook.operators.ordering import with_row_numbers, with_running_totals
from casebook.sources.scratch import pin
from casebook.sources.tables import create_literal_df
from tests.helpers import assert_rows_equal, get_query_plan

N_ROWS = 6000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with 12 fixed shuffle partitions and a 1 KB broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1kb")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    return session


@pytest.fixture(scope="module")
def skewed(cluster):
    """Return a DataFrame where a third of the keys are 0 and another third are null."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    return cluster.range(0, N_ROWS, numPartitions=12).withColumn("key", key)


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_join_distributes_hot_and_null_keys_across_partitions(cluster, skewed):
    lookup_df = cluster.range(4000).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    joined_df = join_lookups(skewed, Lookup(lookup_df, ["key"]))
    assert_rows_equal(joined_df, skewed.join(lookup_df, "key", "left"))
    assert "Broadcast" not in get_query_plan(joined_df)
    assert get_max_partition_rows(joined_df) < N_ROWS / 4


def test_join_distributes_duplicate_lookup_keys_across_partitions(cluster, skewed):
    df = cluster.range(2000).select(F.col("id").alias("key"))
    joined_df = join_lookups(df, Lookup(skewed, ["key"], unique=False))
    assert_rows_equal(joined_df, df.join(skewed, "key", "left"))
    assert get_max_partition_rows(joined_df) < N_ROWS / 4


def test_join_handles_hot_key_on_both_sides(cluster):
    df = cluster.range(0, 300, 1, 5).selectExpr("if(id < 100, 0, id) AS key", "id AS a")
    lookup_df = cluster.range(0, 200, 1, 7).selectExpr(
        "if(id < 70, 0, id) AS key", "id AS b"
    )
    assert_rows_equal(
        join_lookups(df, Lookup(lookup_df, ["key"], unique=False)),
        df.join(lookup_df, "key", "left"),
    )


@pytest.mark.parametrize(("width", "hinted"), [(10, True), (10_000, False)])
def test_broadcast_hint_depends_on_measured_bytes_not_row_count(
    cluster, skewed, width, hinted
):
    lookup_df = create_literal_df(cluster, [(0, "x" * width)], "key long, name string")
    plan = get_query_plan(join_lookups(skewed, Lookup(lookup_df, ["key"])), "extended")
    assert ("strategy=broadcast" in plan) == hinted


def test_key_filters_match_semi_and_anti_joins(cluster, skewed):
    keys_df = cluster.range(0, 4000, 2).toDF("key")
    for filter_fn, how in ((having_keys, "left_semi"), (lacking_keys, "left_anti")):
        assert_rows_equal(
            filter_fn(skewed, keys_df),
            skewed.join(keys_df, "key", how).select(*skewed.columns),
        )


@pytest.fixture(scope="module")
def grouped(skewed):
    return skewed.select(
        (F.col("key") % 4).alias("group"), F.xxhash64("id").alias("x"), "id"
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_row_numbers_match_window_row_number(grouped, by):
    numbered_df = with_row_numbers(grouped, ["x"], "position", by, start=1)
    window = Window.partitionBy(*by).orderBy("x")
    assert_rows_equal(numbered_df, grouped.select("*", F.row_number().over(window)))
    assert get_max_partition_rows(numbered_df) < N_ROWS / 4


def test_running_totals_match_window_sums(grouped):
    window = Window.partitionBy("group")
    window_sums = F.sum("id").over(window.orderBy(F.desc("x"))), F.sum("id").over(
        window
    )
    totals_df = with_running_totals(grouped, [F.desc("x")], ["id"], ["group"])
    assert_rows_equal(totals_df, grouped.select("*", *window_sums))
    assert get_max_partition_rows(totals_df) < N_ROWS / 4


def fail_first_task_attempt(df):
    """Return the same rows, failing each task's first attempt after it emits one batch."""

    def fail_after_first_batch(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("simulated loss of an executor")

    return df.mapInArrow(fail_after_first_batch, df.schema)


def test_task_retries_do_not_drop_or_duplicate_rows(cluster, skewed):
    lookup_df = cluster.range(4000).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    joined_df = join_lookups(
        fail_first_task_attempt(skewed), Lookup(lookup_df, ["key"])
    )
    numbered_df = fail_first_task_attempt(
        with_row_numbers(fail_first_task_attempt(joined_df), ["id"], "position")
    )
    assert_rows_equal(
        numbered_df,
        skewed.join(lookup_df, "key", "left").withColumn("position", F.col("id")),
    )


def test_connected_components_match_python_reference(spark):
    rng = Random(3)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [
        *zip(chain, chain[1:]),
        *((2500, leaf) for leaf in range(2000, 2100)),
        (7, 7),
    ]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert_rows_equal(
        find_connected_components(create_literal_df(spark, edges, "a long, b long")),
        expected,
    )


def test_hotspots_connect_diagonal_cells_but_not_across_date_line(spark):
    diagonal = [(y, abs(y - 30), 3) for y in range(90)]
    cells = [*diagonal, (5, -1440, 4), (5, 1439, 5)]
    hotspots_df = connect_cells(
        create_literal_df(spark, cells, "cell_y long, cell_x long, n long")
    )
    isolated_cells = [(y, x, n, y, x, 1, n) for y, x, n in cells[90:]]
    assert_rows_equal(
        hotspots_df, [(*cell, 0, 30, 90, 270) for cell in diagonal] + isolated_cells
    )


@pytest.fixture(params=["stored", "pinned"])
def many_members(request, cluster, tmp_path):
    members_df = cluster.range(0, 400_000, numPartitions=4).select(
        F.col("id").alias("key"), F.rand(1)
    )
    if request.param == "pinned":
        return pin(members_df)
    members_df.write.parquet(str(tmp_path / "members"))
    return cluster.read.parquet(str(tmp_path / "members"))


def test_large_lookup_skips_broadcast_without_reading_values(cluster, many_members):
    unreadable_df = many_members.select(
        "key", F.raise_error("read").cast("string").alias("name")
    )
    joined_df = join_lookups(
        cluster.range(10).toDF("key"), Lookup(unreadable_df, ["key"])
    )
    assert "Broadcast" not in get_query_plan(joined_df)


def test_small_subset_of_large_table_is_broadcast(cluster, many_members):
    subset_df = many_members.filter("key < 3").select(
        "key", F.col("key").cast("string").alias("name")
    )
    joined_df = join_lookups(
        cluster.range(2, 4).toDF("key"), Lookup(subset_df, ["key"])
    )
    assert "Broadcast" in get_query_plan(joined_df)
    assert_rows_equal(joined_df, [(2, "2"), (3, None)])
