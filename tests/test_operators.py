import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import changes, constraints, numbering, ranking
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.namespace import Table
from tests.support import brute_force
from tests.support.datasets import assert_same_rows, executed_plan


@pytest.fixture
def skewed(spread):
    """Return 9,000 rows, of which 90% have key 0 and some have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 10 != 0, 0).when(row_id % 100 != 0, row_id % 700)
    return spread.range(0, 9000, 1, 30).withColumn("key", key)


def get_largest_partition_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(skewed, spread, how):
    dimension_df = (
        spread.range(600)
        .toDF("tag")
        .withColumn("key", (F.col("tag") % 400).cast("int"))
    )
    expected_df = skewed.join(dimension_df, "key", how)
    result_df = lookup(skewed, dimension_df, "key", how)
    assert result_df.columns == expected_df.columns
    assert_same_rows(result_df.collect(), expected_df.collect())


def test_lookup_distributes_identical_hot_key_rows_across_partitions(skewed, spread):
    joined_df = lookup(skewed.select("key"), spread.range(700).toDF("key"), "key")
    assert get_largest_partition_share(joined_df) < 0.55
    assert "Broadcast" not in executed_plan(joined_df)


def test_lookup_redistributes_hot_key_from_single_input_partition(skewed, spread):
    joined_df = lookup(
        skewed.repartition(3, "key"), spread.range(700).toDF("key"), "key"
    )
    assert get_largest_partition_share(joined_df) < 0.55


def test_lookup_skips_salting_without_hot_keys(spread):
    assert "_salt" not in executed_plan(
        lookup(spread.range(900), spread.range(700), "id")
    )


def test_rows_are_repeated_in_blocks(spark):
    counts = [("once", 1), ("block", 2**16), ("more", 2**16 + 3)]
    repeated_df = changes.repeat_rows(
        spark.createDataFrame(counts, ["name", "times"]), "times"
    )
    assert repeated_df.columns == ["name"]
    assert_same_rows(repeated_df.groupBy("name").count().collect(), counts)


def test_lookup_broadcasts_a_small_dimension(spark):
    assert "BroadcastHashJoin" in executed_plan(
        lookup(spark.range(10**9), spark.range(5), "id")
    )


def test_rows_are_numbered_in_order_across_partitions(skewed):
    numbered_df = numbering.add_row_numbers(skewed, "n", [F.col("id").desc()], start=5)
    assert {row.n + row.id for row in numbered_df.collect()} == {8999 + 5}


def test_unordered_row_numbers_have_no_gaps_despite_empty_partitions(skewed):
    numbered_df = numbering.add_row_numbers(
        skewed.filter(F.col("id") % 3000 > 2000), "n"
    )
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 2998))


def test_unordered_row_numbers_are_stable_after_shuffle_output_loss(skewed):
    numbered_df = numbering.add_row_numbers(skewed.repartition(5, F.uuid()), "n")
    initial_rows = numbered_df.collect()
    # Simulate executor loss: Spark unregisters a lost executor's map outputs.
    spark_env = skewed.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(numbered_df.select("*").collect(), initial_rows)
    assert "Exchange" not in executed_plan(numbered_df)


def test_salted_sort_distributes_identical_rows_across_partitions(skewed):
    assert (
        get_largest_partition_share(
            numbering.sort_with_salt(skewed.select("key"), ["key"])
        )
        < 0.55
    )


def test_group_row_numbers_match_window_function(skewed):
    row_number_expr = F.expr("row_number() OVER (PARTITION BY key ORDER BY id)")
    result_df = numbering.add_group_row_numbers(skewed, "n", ["key"], ["id"])
    assert_same_rows(
        result_df.collect(), skewed.withColumn("n", row_number_expr).collect()
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = executed_plan(ranking.get_top_n_per_group(skewed, ["key"], ["id"], 3))
    assert "row_number(), 3, Partial" in plan


def test_update_uses_original_values_and_skips_rows_with_null_condition(spark):
    df = spark.createDataFrame([(1, 2), (None, 4)], "a int, b int")
    swapped_df = changes.update_rows(
        df, F.col("a") > 0, {"a": F.col("b"), "b": F.col("a")}
    )
    assert swapped_df.collect() == [(2, 1), (None, 4)]


def test_snapshot_diff_treats_nulls_as_equal(spark):
    before_df = spark.createDataFrame(
        [(1, None), (2, "x"), (3, None)], "id int, text string"
    )
    after_df = spark.createDataFrame(
        [(1, None), (2, None), (4, None)], "id int, text string"
    )
    expected = [(2, ("x",), (None,)), (3, (None,), None), (4, None, (None,))]
    assert_same_rows(
        changes.snapshot_diff(before_df, after_df, ["id"]).collect(), expected
    )


def test_violations_are_reported_for_every_constraint_type(spark):
    parent_table = Table("parents")
    child_table = Table("children")
    dfs_by_table = {
        parent_table: spark.createDataFrame([(1,), (1,), (2,)], "id int"),
        child_table: spark.createDataFrame(
            [(1, "a"), (1, "a"), (2, None), (2, None), (3, "b"), (None, "c")],
            "parent int, tag string",
        ),
    }
    table_constraints = [
        constraints.Constraints(parent_table, unique=[["id"]]),
        constraints.Constraints(
            child_table,
            unique=[["parent", "tag"]],
            nullable=["tag"],
            parents={"parent": (parent_table, "id")},
        ),
    ]
    assert dict(
        constraints.count_violations(table_constraints, dfs_by_table.get).collect()
    ) == {
        "parents.id: unique": 1,
        "children.parent+tag: unique": 1,
        "children.parent: not_null": 1,
        "children.parent: foreign_key": 1,
    }


def test_connected_components_of_path_star_and_random_graphs_in_small_batches(spread):
    rng = random.Random(5)
    edges = [
        *pairwise(range(3000)),
        *((3000, leaf) for leaf in range(3001, 4500)),
        (9999, 9999),
    ]
    edges += [
        (rng.randrange(5000, 6500), rng.randrange(5000, 6500)) for _ in range(900)
    ]
    edges_df = spread.createDataFrame(edges, "a long, b long")
    component_ids = dict(connected_components(edges_df, edges_at_once=500).collect())
    expected = brute_force.groups({node for edge in edges for node in edge}, edges)
    assert component_ids.keys() == expected.keys()
    assert all(component_ids[node] in component for node, component in expected.items())
    assert len(set(component_ids.values())) == len(set(expected.values()))
