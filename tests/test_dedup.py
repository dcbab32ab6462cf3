import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, create_map, lit

from orderloom import deduplicate, latest_versions
from orderloom.plans.silver import silver_rows
from tests.comparing import assert_same_rows
from tests.samples import NAN, at, feed, order

ROWS = st.lists(
    st.tuples(
        st.sampled_from([None, "", "a", "b"]),
        st.sampled_from([None, "", "Z", "z", "～", "\U0001f600"]),
        st.sampled_from([None, NAN, -1.0, 2.0]),
    ),
    max_size=25,
)


def least_first(row):
    return [(value is None, math.inf if value != value else value) for value in row]


@given(ROWS, st.integers(1, 4))
@settings(max_examples=15, deadline=None, database=None, derandomize=True)
def test_keeps_minimum_row_per_key_regardless_of_partitioning(
    spark, rows, num_partitions
):
    input_df = feed(
        spark,
        *(
            order(key, category=category, discount=discount)
            for key, category, discount in rows
        )
    )
    deduped_df = deduplicate(
        input_df.select("order_id", "category", "discount").repartition(num_partitions),
        ["order_id"],
    )
    expected = [
        min((row for row in rows if row[0] == key), key=least_first)
        for key in {row[0] for row in rows}
    ]
    assert_same_rows(deduped_df, expected)
    assert_same_rows(deduplicate(deduped_df, ["order_id"]), expected)


def test_full_row_deduplication_is_null_safe(spark):
    distinct_rows = [(None, NAN), ("", NAN), ("", None), ("", 0.0)]
    df = spark.createDataFrame(distinct_rows * 2, "text string, number double")
    assert_same_rows(deduplicate(df), distinct_rows)
    assert_same_rows(deduplicate(df, ["text", "number"]), distinct_rows)


def test_latest_version_does_not_mix_values_across_rows(spark):
    latest_ts = at("2024-04-01")
    versions_df = feed(
        spark,
        order("a", quantity=1, region="early"),
        order("a", quantity=3, region="first by name", received_at=latest_ts),
        order("a", quantity=2, region=None, received_at=latest_ts),
    )
    assert_same_rows(
        latest_versions(versions_df).select("quantity", "region"), [(2, None)]
    )


def test_prefers_valid_version_over_invalid_or_undated_versions(spark):
    versions_df = feed(
        spark,
        order("a", quantity=-1),
        order("a", order_date="soon"),
        order("a", quantity=2),
    )
    assert_same_rows(silver_rows(versions_df).select("quantity", "day"), [(2, 5)])


def test_breaks_ties_on_unorderable_columns(spark):
    df = spark.range(5).select(
        lit(1).alias("key"), array(create_map(lit("n"), 4 - col("id"))).alias("m.n")
    )
    assert deduplicate(df, ["key"]).collect() == [(1, [{"n": 0}])]


def test_rejects_empty_subset(spark):
    with pytest.raises(ValueError, match="subset"):
        deduplicate(spark.range(3), [])
