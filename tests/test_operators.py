"""Tests comparing distributed operators with reference implementations on skewed data."""

import math
from datetime import timedelta
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quakehouse.functions.times import HOUR
from quakehouse.operators import ordering
from quakehouse.operators.frames import latest_by, create_local_df
from quakehouse.operators.graphs import connected_components, find_roots
from quakehouse.operators.joins import lookup_join, salted_join, salt_join_inputs
from quakehouse.operators.ordering import OrderedGroups, with_global_row_number
from quakehouse.operators.proximity import ProximityBounds, to_points, proximity_join
from quakehouse.operators.reuse import materialize, create_scratch_folder, scratch_scope
from quakehouse.operators.skew import ROWS_PER_TASK_SETTING, find_skewed_keys
from quakehouse.session import session_settings
from quakehouse.storage import Folder
from tests.builders import NOON, fact, make_raw_row, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed(spark):
    rng = Random(0)
    keys = ["hot"] * 6 + ["a", "b", "z", None]
    rows = [(rng.choice(keys), n, rng.choice([None, *range(50)])) for n in range(800)]
    return create_local_df(spark, rows, "key STRING, turn INT, value INT")


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_native_window_functions(skewed, many_partitions, keys):
    order_col = F.col("turn")
    value_col = F.col("value")
    result = OrderedGroups.of(skewed, keys, ["turn"]).measure(
        before=ordering.lag(F.struct(value_col)),
        after=ordering.lead(order_col),
        highest=ordering.max_before(value_col),
        total=ordering.running_sum(order_col),
        number=ordering.row_number(),
        size=ordering.group_size(),
    )
    window = Window.partitionBy(*keys).orderBy(order_col)
    expected_df = skewed.select(
        "*",
        F.lag(F.struct(value_col)).over(window),
        F.lead(order_col).over(window),
        F.max(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.sum(order_col).over(window),
        F.row_number().over(window),
        F.count("*").over(Window.partitionBy(*keys)),
    )
    assert collect_sorted_rows(result.rows) == collect_sorted_rows(expected_df)


def test_skewed_group_is_split_into_balanced_slices(skewed, many_partitions):
    slice_sizes_df = (
        OrderedGroups.of(skewed, ["key"], ["turn"]).sliced.groupBy("_slice").count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < skewed.count() / 5


def test_only_skewed_groups_are_sliced(spark, skewed, many_partitions):
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "200"}):
        groups = OrderedGroups.of(skewed, ["key"], ["turn"])
    assert collect_sorted_rows(groups.sliced.select("key").distinct()) == [("hot",)]
    expected_df = skewed.select(
        "*", F.row_number().over(Window.partitionBy("key").orderBy("turn"))
    )
    assert collect_sorted_rows(
        groups.measure(number=ordering.row_number()).rows
    ) == collect_sorted_rows(expected_df)


def test_sampling_detects_skewed_key(spark):
    id_col = F.col("id")
    df = spark.range(900_000).select(F.when(id_col % 3 > 0, id_col).alias("key"))
    ((key, num_splits),) = find_skewed_keys(df, ["key"]).collect()
    assert key is None and 5 <= num_splits <= 8
    assert find_skewed_keys(df.dropna(), ["key"]) is None


def test_lag_skips_slices_emptied_by_filter(skewed, many_partitions):
    filtered_groups = OrderedGroups.of(skewed, [], ["turn"]).where(
        F.col("turn").isin(0, 799)
    )
    result_df = filtered_groups.measure(before=ordering.lag(F.col("turn"))).rows
    assert collect_sorted_rows(result_df.select("turn", "before")) == [
        (0, None),
        (799, 0),
    ]


def test_global_row_numbers_follow_sort_order(skewed, many_partitions):
    rows = with_global_row_number(
        skewed, [F.asc_nulls_last("value"), "turn"], "position"
    ).collect()
    rows.sort(key=lambda row: (row.value is None, row.value, row.turn))
    assert [row.position for row in rows] == list(range(1, 801))


def test_latest_by_returns_entire_row_including_nulls(spark):
    versions = [("k", 1, "old"), ("k", 2, None)]
    df = create_local_df(spark, versions, "key STRING, turn INT, text STRING")
    assert collect_sorted_rows(latest_by(df, ["key"], ["turn"])) == [("k", 2, None)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = create_local_df(
        spark, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key STRING, n INT"
    )
    joined_df = salted_join(skewed, right_df, ["key"], "turn", how, rows_per_task=50)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(right_df, "key", how)
    )


@pytest.mark.parametrize("max_rows", [1, 2])
def test_lookup_join_matches_left_join_with_and_without_broadcast(
    spark, skewed, many_partitions, max_rows
):
    lookup_df = create_local_df(spark, [("hot", 1), ("a", 2)], "key STRING, n INT")
    joined_df = lookup_join(skewed, lookup_df, ["key"], "turn", max_rows)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", "left")
    )


def test_salting_splits_hot_key(skewed):
    salted_df, _, join_keys = salt_join_inputs(
        skewed, skewed.select("key"), ["key"], "turn", rows_per_task=100
    )
    assert salted_df.groupBy(*join_keys).count().agg(F.max("count")).first()[0] < 150


def test_find_roots_resolves_long_chain(spark):
    chain = [(n, n - 1 if n else None) for n in range(40)] + [(99, None)]
    roots_df = find_roots(create_local_df(spark, chain, "node INT, parent INT"))
    actual = {row.node: (row.root, row.depth) for row in roots_df.collect()}
    assert actual == {n: (0, n) for n in range(40)} | {99: (99, 0)}


@pytest.mark.parametrize(
    ("size", "max_broadcast"), [(90, 0), (90, 20), (3_000, 10_000)]
)
def test_connected_components_labels_long_chains(spark, size, max_broadcast):
    nodes = Random(1).sample(range(size), size)
    paths = [nodes[:-30], nodes[-30:-2], nodes[-2:]]
    edges = [edge for path in paths for edge in zip(path, path[1:])] + [
        (nodes[0], nodes[0])
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a INT, b INT"), max_broadcast
    )
    assert sorted(components_df.collect()) == sorted(
        (node, min(path)) for path in paths for node in path
    )


@pytest.mark.parametrize("box_scale", [0.5, 1, 4])
def test_proximity_join_finds_all_pairs_near_antimeridian_and_pole(spark, box_scale):
    rng = Random(2)
    coords = [(rng.uniform(89.3, 90), rng.uniform(-180, 180)) for _ in range(60)]
    coords += [
        (rng.random(), rng.choice([-1, 1]) * rng.uniform(179.5, 180)) for _ in coords
    ]
    hours = [rng.randint(0, 5) for _ in coords]

    def great_circle_km(a: int, b: int) -> float:
        lat_a, lon_a, lat_b, lon_b = map(math.radians, coords[a] + coords[b])
        cos_term = math.cos(lat_a) * math.cos(lat_b) * math.cos(lon_a - lon_b)
        return 6371 * math.acos(math.sin(lat_a) * math.sin(lat_b) + cos_term)

    rows = [
        make_raw_row(str(n), NOON + timedelta(hours=hours[n]), at=f"{lat},{lon}")
        for n, (lat, lon) in enumerate(coords)
    ]
    points_df = to_points(fact(spark, *rows))
    pairs_df = proximity_join(
        points_df, points_df, ProximityBounds(50, 1, 2 * HOUR, box_scale)
    )
    assert sorted(
        pairs_df.select("origin.event_id", "neighbour.event_id").collect()
    ) == sorted(
        (str(a), str(b))
        for a, b in permutations(range(len(coords)), 2)
        if 0 < hours[b] - hours[a] <= 2 and great_circle_km(a, b) <= 50
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    create_scratch_folder(spark, "first")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    before = create_scratch_folder(spark, "before")
    with scratch_scope():
        inside = create_scratch_folder(spark, "inside")
    after = create_scratch_folder(spark, "after")
    assert [Folder(spark, path).has(".") for path in (before, inside, after)] == [
        True,
        False,
        True,
    ]
