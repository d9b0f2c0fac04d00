"""Compare operators with naive equivalents, and check partition balance when one key has a third of the rows."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup, join_and_sum
from tallyhouse.operators.quantiles import exact_percentiles
from tallyhouse.operators.running import (
    slice_hot_groups,
    with_window_columns,
    with_range_slices,
)
from tallyhouse.operators.sizes import estimate_size_bytes
from tallyhouse.operators.skew import estimate_salt_buckets
from tallyhouse.session import configured
from tests.comparison import collect_rows
from tests.datasets import frame

HOT_KEY = 7


def make_skewed_facts_df(spark, num_rows):
    """Build a fact table where a third of the rows have HOT_KEY and a few have a null key."""
    key_expr = f"CASE WHEN id % 3 = 0 THEN {HOT_KEY} WHEN id % 1000 != 1 THEN id % 997 END AS key"
    return spark.range(num_rows, numPartitions=32).selectExpr(
        key_expr, "id % 5 AS kind", "id AS value"
    )


def make_dimension_df(spark, key_upper_bound):
    return spark.range(1, key_upper_bound, 2).selectExpr(
        "id AS key", "id % 11 AS label"
    )


def get_largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(params=["small dimension", "small facts", "hash join", "merge join"])
def join_sides(request, spark):
    """Yield fact and dimension DataFrames, with the broadcast threshold set to trigger each join strategy."""
    facts_df = make_skewed_facts_df(spark, 3000).coalesce(2)
    dimension_df = make_dimension_df(spark, 20_000)
    thresholds = {
        "small dimension": estimate_size_bytes(dimension_df),
        "small facts": estimate_size_bytes(facts_df),
        "hash join": estimate_size_bytes(facts_df) - 1,
        "merge join": -1,
    }
    assert (
        estimate_size_bytes(facts_df)
        < estimate_size_bytes(dimension_df)
        < 4 * estimate_size_bytes(facts_df)
    )
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(thresholds[request.param])}
    ):
        yield facts_df, dimension_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(join_sides, how):
    facts_df, dimension_df = join_sides
    assert collect_rows(lookup(facts_df, dimension_df, ["key"], how)) == collect_rows(
        facts_df.join(dimension_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_and_sum_matches_plain_join_and_aggregation(join_sides, how):
    facts_df, dimension_df = join_sides
    expected_df = (
        facts_df.join(dimension_df, "key", how).groupBy("label", "kind").sum("value")
    )
    assert collect_rows(
        join_and_sum(facts_df, dimension_df, "key", ["value"], how)
    ) == collect_rows(expected_df)


@pytest.mark.parametrize(
    "columns", [["key", "value"], ["key"]], ids=["different rows", "exact copies"]
)
def test_lookup_distributes_hot_key_across_partitions(
    spark, without_broadcasts, many_tasks, columns
):
    facts_df = make_skewed_facts_df(spark, 90_000).select(*columns)
    dimension_df = make_dimension_df(spark, 1000)
    assert get_largest_task_share(facts_df.join(dimension_df, "key", "left")) > 1 / 3
    assert (
        get_largest_task_share(lookup(facts_df, dimension_df, ["key"], "left")) < 1 / 7
    )


def test_lookup_detects_hot_key_from_first_rows_of_parquet_input(
    spark, without_broadcasts, many_tasks, tmp_path
):
    make_skewed_facts_df(spark, 90_000).coalesce(8).write.parquet(
        str(tmp_path / "stored facts")
    )
    facts_df = spark.read.parquet(str(tmp_path / "stored facts")).drop("kind")
    dimension_df = make_dimension_df(spark, 1000)
    joined_df = lookup(facts_df, dimension_df, ["key"], "left")
    assert get_largest_task_share(joined_df) < 1 / 7 and joined_df.count() == 90_000


def test_salting_preserves_rows_when_join_key_types_differ(spark, without_broadcasts):
    facts_df = make_skewed_facts_df(spark, 9000).selectExpr("int(key)", "value")
    dimension_df = make_dimension_df(spark, 1000)
    assert collect_rows(lookup(facts_df, dimension_df, ["key"])) == collect_rows(
        facts_df.join(dimension_df, "key")
    )


def test_salt_bucket_count_scales_with_key_frequency(spark, many_tasks):
    key_expr = (
        "CASE WHEN id % 100 < 35 THEN -1 WHEN id % 100 < 40 THEN -2 ELSE id END AS key"
    )
    df = spark.range(500_000).selectExpr(key_expr)
    salt_buckets_df = (
        df.select("key", estimate_salt_buckets(df, ["key"]).alias("pieces"))
        .filter("pieces != 1")
        .distinct()
    )
    assert dict(salt_buckets_df.collect()) == {-1: 32, -2: 4}
    assert estimate_salt_buckets(spark.range(500_000), ["id"]) is None


@pytest.mark.parametrize("cut", ["every group", "hot groups"])
def test_window_columns_match_plain_window_functions(spark, cut):
    df = make_skewed_facts_df(spark, 6000).dropna()
    slice_id = F.floor(F.col("value") / 100)
    # This column is entirely null in most slices, so values must propagate across several slices.
    sparse_value = F.when(F.col("value") % 111 == 0, F.col("value"))
    result_df = with_window_columns(
        df,
        ["key"],
        slices=(
            slice_id
            if cut == "every group"
            else slice_hot_groups(df, ["key"], slice_id)
        ),
        order=["value"],
        totals={"total": F.col("kind")},
        previous={"before": sparse_value},
        following={"after": sparse_value},
    )
    window = Window.partitionBy("key").orderBy("value")
    expected_df = df.select(
        "*",
        F.sum("kind").over(window).alias("total"),
        F.last(sparse_value, ignorenulls=True)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
        F.first(sparse_value, ignorenulls=True)
        .over(window.rowsBetween(1, Window.unboundedFollowing))
        .alias("after"),
    )
    assert collect_rows(result_df.select(*expected_df.columns)) == collect_rows(
        expected_df
    )


def test_window_columns_distribute_hot_key_across_partitions(
    spark, without_broadcasts, many_tasks
):
    df = make_skewed_facts_df(spark, 90_000).dropna()
    slice_id = slice_hot_groups(df, ["key"], F.floor(F.col("value") / 1000))
    result_df = with_window_columns(
        df, ["key"], slices=slice_id, order=["value"], totals={"total": F.col("kind")}
    )
    assert get_largest_task_share(result_df.filter("total >= 0")) < 1 / 7


def test_range_slices_support_global_row_numbering(spark, many_tasks):
    sliced_df = with_range_slices(
        spark.range(5000).selectExpr("id * 37 % 5000 AS value"), ["value"], "slice"
    )
    numbered_rows = with_window_columns(
        sliced_df,
        [],
        slices=F.col("slice"),
        order=["value"],
        totals={"place": F.lit(1)},
    ).collect()
    assert len({row.slice for row in numbered_rows}) == 16
    assert sorted((row.value, row.place) for row in numbered_rows) == [
        (value, value + 1) for value in range(5000)
    ]


def test_exact_percentiles_match_nearest_rank_method(spark):
    rng = random.Random(0)
    groups = {
        "wide": [rng.randint(-(2**31), 2**31 - 1) for _ in range(1001)],
        "bucket edges": rng.choices([-4097, -4096, -1, 0, 4095, 4096], k=400),
        "equal": [5] * 100,
        "single": [-3],
    }
    percentiles = {"p1": 1, "p25": 25, "p50": 50, "p99": 99, "p100": 100}
    df = frame(
        spark,
        "name string, value int",
        [(name, value) for name in groups for value in groups[name]],
    )
    expected = Counter(
        (
            name,
            len(values),
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for name, values in groups.items()
    )
    assert (
        collect_rows(exact_percentiles(df, ["name"], "value", percentiles)) == expected
    )


def test_connected_components_on_long_chain_star_and_ring_graphs(spark):
    nodes = [f"n{i}" for i in range(620)]
    random.Random(0).shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:600]
    ring = ["", *nodes[600:]]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *zip(ring, [*ring[1:], ""]),
        ("x", "x"),
    ]
    members = defaultdict(list)
    for node, component in connected_components(
        frame(spark, "a string, b string", edges * 2)
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [chain, star, ring])
    )
    assert all(component in members[component] for component in members)
