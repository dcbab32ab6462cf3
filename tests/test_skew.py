"""Tests that skew-aware operators match their standard equivalents and balance rows across partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from orderloom.operators.components import find_connected_components
from orderloom.operators.joins import null_safe_join
from orderloom.operators.lookups import BROADCAST_BYTES_SETTING
from orderloom.operators.running import (
    exact_percentiles,
    with_row_numbers,
    with_running_totals,
    with_sliced_running_totals,
    with_offset_values,
)
from orderloom.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    HotKeys,
    lookup_join,
    join_with_hot_keys,
    with_group_aggregates,
)
from orderloom.sources.markers import list_directory
from orderloom.workspace import get_shared_dir
from tests.comparing import assert_same_rows
from tests.samples import NAN

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")
ROW_COUNT = 6_000


@pytest.fixture
def skewed(spark):
    """Half of the rows have a null key and a sixth have key 0; the other keys have a few rows each."""
    row_id = col("id")
    key = when(row_id % 6 == 1, 0).when(row_id % 2 == 1, floor(row_id / 12) + 1)
    return spark.range(ROW_COUNT, numPartitions=8).withColumn("key", key)


def get_max_task_share(df):
    pandas_df = df.withColumn("task", spark_partition_id()).toPandas()
    return pandas_df["task"].value_counts().max() / len(pandas_df)


def test_only_skewed_keys_are_detected_as_hot(skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    assert_same_rows(
        skewed.filter(hot_keys.matches()).select("key").distinct(), [(None,), (0,)]
    )


def test_sampling_detects_hot_key(spark, configure):
    configure({HOT_KEY_ROWS_SETTING: "50000"})
    df = spark.range(600_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    assert df.filter(HotKeys.find(df, ["key"]).matches()).count() == 200_000
    assert not HotKeys.find(df, ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_rows = [(None, "none"), (None, "twice"), (7, "cold"), (-5, "unused")]
    lookup_df = spark.createDataFrame(lookup_rows, "key long, name string")
    joined_df = join_with_hot_keys(
        skewed, lookup_df, HotKeys.find(skewed, ["key"]), how
    )
    assert_same_rows(joined_df, null_safe_join(skewed, lookup_df, ["key"], how))


def test_salted_join_distributes_hot_key_across_partitions(skewed):
    lookup_df = skewed.groupBy("key").count()
    assert get_max_task_share(null_safe_join(skewed, lookup_df, ["key"])) > 0.5
    assert (
        get_max_task_share(
            join_with_hot_keys(skewed, lookup_df, HotKeys.find(skewed, ["key"]))
        )
        < 0.25
    )


def test_salting_is_deterministic_despite_floating_point_error(skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    lookup_df = skewed.groupBy("key").count()

    def get_partition_ids(total):
        joined_df = join_with_hot_keys(
            skewed.withColumn("total", lit(total)), lookup_df, hot_keys
        )
        return joined_df.select("id", spark_partition_id())

    assert_same_rows(
        get_partition_ids((0.1 + 0.2) + 0.3), get_partition_ids(0.1 + (0.2 + 0.3))
    )


@pytest.mark.parametrize(("room", "is_broadcast"), [("1000", False), ("1000000", True)])
def test_lookup_is_broadcast_only_within_size_threshold(
    skewed, configure, capsys, room, is_broadcast
):
    configure({BROADCAST_BYTES_SETTING: room})
    lookup_df = skewed.groupBy("key").count()
    joined_df = lookup_join(skewed, lookup_df, ["key"])
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert_same_rows(joined_df, null_safe_join(skewed, lookup_df, ["key"]))
    assert get_max_task_share(joined_df) < 0.25


@pytest.mark.parametrize("offset", [-1, 2])
def test_offset_values_match_window_without_partition_skew(skewed, offset):
    result_df = with_offset_values(
        skewed, HotKeys.find(skewed, ["key"]), ["id"], offset, other=col("id") * 2
    )
    window = Window.partitionBy("key").orderBy("id")
    assert_same_rows(
        result_df, skewed.withColumn("other", lead(col("id") * 2, offset).over(window))
    )
    assert get_max_task_share(result_df) < 0.25


def test_group_aggregates_match_window_without_partition_skew(skewed):
    result_df = with_group_aggregates(
        skewed, HotKeys.find(skewed, ["key"]), total=F.sum("id")
    )
    assert_same_rows(
        result_df,
        skewed.withColumn("total", F.sum("id").over(Window.partitionBy("key"))),
    )
    assert get_max_task_share(result_df) < 0.25


def test_running_totals_match_window_without_partition_skew(skewed):
    result_df = with_running_totals(skewed, ["key"], [desc("id")], ["id"])
    window = Window.partitionBy("key").orderBy(desc("id"))
    assert_same_rows(
        result_df, skewed.withColumn("running_id", F.sum("id").over(window))
    )
    assert get_max_task_share(result_df) < 0.4


def test_row_numbers_match_window_without_single_partition_shuffle(skewed):
    order_by = [desc("key"), "id"]
    numbered_df = with_row_numbers(skewed, order_by, "place")
    assert_same_rows(
        numbered_df,
        skewed.withColumn("place", row_number().over(Window.orderBy(*order_by))),
    )
    assert get_max_task_share(numbered_df) < 0.25


def test_nan_only_propagates_forward_in_running_totals(spark):
    amounts = [1.0] * 40 + [NAN] + [1.0] * 40
    df = spark.createDataFrame(list(enumerate(amounts)), "place int, amount double")
    result_df = with_sliced_running_totals(df, [], ["place"], ["amount"]).drop("amount")
    assert_same_rows(
        result_df,
        [(index, total, NAN) for index, total in enumerate(accumulate(amounts))],
    )


def test_exact_percentiles_use_nearest_rank(spark):
    groups = {
        None: [float(n // 3) for n in range(301)] + [NAN] * 4,
        "pair": [-1.0, 5.0],
        "single": [2.0],
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]], "k string, v double"
    )
    percentiles = [1, 50, 51, 99, 100]
    expected = [
        (
            key,
            len(values),
            *(
                values[-(-percentile * len(values) // 100) - 1]
                for percentile in percentiles
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(exact_percentiles(df, ["k"], "v", percentiles), expected)


def brute_force_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for left, right in unmerged_edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return [(node, root) for node, root in roots.items() if node != root]


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1150), 150)
    edges = [
        *zip(range(150), range(1, 151)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2999, leaf) for leaf in range(2000, 2300)),
        *((rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)),
        *[(4000, 4000), (4002, 4001), (4001, 4002)],
    ]
    assert_same_rows(
        find_connected_components(spark.createDataFrame(edges, "a int, b int")),
        brute_force_components(edges),
    )


def test_connected_components_keep_only_final_iteration_in_shared_dir(spark):
    entries_before = set(list_directory(spark, get_shared_dir(spark)))
    roots_df = find_connected_components(
        spark.range(8).selectExpr("id", "id + 1 AS next")
    )
    assert len(set(list_directory(spark, get_shared_dir(spark))) - entries_before) == 1
    assert_same_rows(roots_df, [(node, 0) for node in range(1, 9)])
