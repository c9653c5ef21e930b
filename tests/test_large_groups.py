"""Check the operators that avoid collecting whole groups against brute-force implementations."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id, when

from fieldgrade.operators.components import connected_components
from fieldgrade.operators.intervals import find_overlaps
from fieldgrade.operators.joins import join_lookup, split_by_candidate_keys
from fieldgrade.operators.proximity import with_neighbours
from fieldgrade.operators.running import order_by_identifier, with_row_numbers
from fieldgrade.operators.skew import repartition_with_salt
from tests.samples import collect_by_key, table

METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def make_null_skewed_df(spark, num_rows=30_000):
    key = when(col("id") % 2 == 0, (col("id") % 40).cast("string"))
    return spark.range(num_rows).select(col("id").alias("row_id"), key.alias("key"))


def test_row_numbers_are_consecutive_for_dense_and_sparse_ids(spark):
    rng = random.Random(2)
    ids = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (4, 18, 42, 63)
        for _ in range(150)
    }
    rows = [(rng.choice(["a", "", None]), row_id) for row_id in ids]
    df = table(spark, "key string, row_id bigint", rows).repartition(3)
    numbered = collect_by_key(
        with_row_numbers(df, ["key"], order_by_identifier("row_id")), "row_id"
    )
    for key, row_id in rows:
        group_ids = sorted(other_id for other_key, other_id in rows if other_key == key)
        assert numbered[row_id].row_no == group_ids.index(row_id) + 1
        assert numbered[row_id].group_rows == len(group_ids)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_does_not_drop_or_duplicate_rows(spark, without_broadcasts, how):
    lookup_df = table(
        spark, "key string, figure int", [(None, 1), ("0", 2), ("unused", 3)]
    )
    joined_df = join_lookup(make_null_skewed_df(spark), lookup_df, ["key"], how)
    expected = {
        "left": 30_000,
        "inner": 15_750,
        "left_semi": 15_750,
        "left_anti": 14_250,
    }[how]
    assert joined_df.agg(count("*"), count_distinct("row_id")).first() == (
        expected,
        expected,
    )


@pytest.mark.parametrize("words", [1, 2**19])
def test_candidate_split_has_no_false_negatives_at_any_bitmap_size(
    spark, monkeypatch, words
):
    monkeypatch.setattr("fieldgrade.operators.joins._SIEVE_WORDS", words)
    keys = [None, *range(500)] * 2
    target_keys = {None, *range(0, 500, 10)}
    df = table(spark, "key bigint", zip(keys))
    split_dfs = split_by_candidate_keys(
        df, table(spark, "key int", zip(target_keys)), ["key"]
    )
    candidates, excluded = (
        [row.key for row in split_df.collect()] for split_df in split_dfs
    )
    assert Counter(candidates + excluded) == Counter(keys)
    assert (
        excluded
        and target_keys <= set(candidates)
        and not set(candidates) & set(excluded)
    )


def test_salted_repartition_splits_only_hot_keys(spark):
    repartitioned_df = repartition_with_salt(make_null_skewed_df(spark), ["key"])
    tagged_df = repartitioned_df.withColumn("task", spark_partition_id())
    partitions_per_key = Counter(
        row.key for row in tagged_df.select("key", "task").distinct().collect()
    )
    assert partitions_per_key.pop(None) == spark.sparkContext.defaultParallelism
    assert set(partitions_per_key.values()) == {1}


def test_salted_repartition_uses_smaller_partitions_for_wide_rows(spark):
    answer_exprs = (f"'yes' AS answer_{i}" for i in range(200))
    wide_df = spark.range(200_000).selectExpr(
        "id AS row_id", "id % 1000 AS key", *answer_exprs
    )
    partition_ids_df = repartition_with_salt(wide_df, ["key"]).select(
        spark_partition_id().alias("task")
    )
    partition_sizes = collect_by_key(
        partition_ids_df.groupBy("task").count(), "task", "count"
    ).values()
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 25_000


def test_overlaps_match_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for key, span in [
        ("dense", 12),
        ("mixed", 400),
        (None, 6000),
        *((str(n), 30) for n in range(60)),
    ]:
        for _ in range(5 if span == 30 else 120):
            start = rng.randrange(-span, span)
            rows.append(
                (key, len(rows), start, start + rng.choice([1, 2, 5, 9, 20, 60]))
            )
    expected = {}
    for key, row_id, start, end in rows:
        overlaps = [
            min(end, e) - max(start, s)
            for k, r, s, e in rows
            if k == key and r != row_id
        ]
        if max(overlaps) > 0:
            expected[row_id] = (sum(length > 0 for length in overlaps), max(overlaps))

    df = table(spark, "key string, row_id bigint, start bigint, end bigint", rows)
    actual = collect_by_key(find_overlaps(df, ["key"]), "row_id")
    assert {
        row_id: (r.overlap_count, r.longest) for row_id, r in actual.items()
    } == expected


def haversine_metres(point_a, point_b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*point_a, *point_b))
    haversine = math.sin((lat2 - lat1) / 2) ** 2
    haversine += math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


def generate_point_clusters(rng):
    """Yield coincident, tight, wide, antimeridian and polar clusters, plus 30 m boundary cases."""
    for latitude, longitude, metres in [
        (9, 17, 0),
        (9.0002, 17, 2),
        (9, 17, 70),
        (-5, 180, 25),
    ]:
        for _ in range(90):
            dlat, dlon = (
                rng.uniform(-metres, metres) / METRES_PER_DEGREE for _ in range(2)
            )
            yield latitude + dlat, (longitude + dlon + 180) % 360 - 180
    for _ in range(40):
        yield rng.choice([90.0, 89.9998]), rng.uniform(-180, 180)
    yield from [
        (40.0, 8.0),
        (40 + 29.9999 / METRES_PER_DEGREE, 8.0),
        (40 - 30.0001 / METRES_PER_DEGREE, 8.0),
    ]


@pytest.mark.parametrize("leaf_and_block", [(6, 6), (1000, 1000), (0, 1000), (6, 60)])
def test_neighbours_match_brute_force(spark, leaf_and_block):
    rng = random.Random(5)
    rows = [
        (
            None,
            index,
            *position,
            rng.choice(["regular", f"r{index}"]),
            rng.choice(["a", "b", None]),
        )
        for index, position in enumerate(generate_point_clusters(rng))
    ]
    rows += [
        ("elsewhere", -1, 9.0, 17.0, "alone", "a"),
        ("elsewhere", -2, 9.0, 17.0, "alone", "a"),
    ]
    expected = {}
    for key, row_id, *position, respondent, enumerator in rows:
        candidates = [
            (haversine_metres(position, r[2:4]), r[5])
            for r in rows
            if r[0] == key and r[4] != respondent
        ]
        if neighbours := [
            (metres, name) for metres, name in candidates if metres <= 30
        ]:
            same_enumerator = sum(
                name is not None and name == enumerator for _, name in neighbours
            )
            expected[row_id] = (
                len(neighbours),
                same_enumerator,
                pytest.approx(min(m for m, _ in neighbours), abs=1e-7),
            )

    columns = (
        "latitude double, longitude double, respondent_key string, enumerator string"
    )
    df = table(spark, f"key string, row_id bigint, {columns}", rows)
    actual = collect_by_key(
        with_neighbours(df, ["key"], 30.0, *leaf_and_block), "row_id"
    )
    assert {row_id: row[-3:] for row_id, row in actual.items()} == expected


def test_neighbours_match_brute_force_for_large_dense_cluster(spark):
    rng, num_rows = np.random.default_rng(7), 4000
    # Round to produce many duplicate coordinates and tied distances.
    coords = (rng.uniform(0, 150, (num_rows, 2)) / METRES_PER_DEGREE + (9, 17)).round(5)
    respondents = np.where(
        rng.random(num_rows) < 1 / 3, 0, rng.integers(num_rows, size=num_rows)
    )
    enumerators = rng.integers(4, size=num_rows)

    lat, lon = np.radians(coords).T
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    metres = 2 * 6_371_000 * np.arcsin(np.sqrt(haversine))
    is_neighbour = (metres <= 30) & (respondents[:, None] != respondents)
    same_enumerator = (
        is_neighbour & (enumerators[:, None] == enumerators) & (enumerators > 0)
    )

    rows = [
        (
            "village",
            n,
            *coords[n].tolist(),
            f"r{respondents[n]}",
            [None, *"abc"][enumerators[n]],
        )
        for n in range(num_rows)
    ]
    columns = (
        "latitude double, longitude double, respondent_key string, enumerator string"
    )
    df = table(spark, f"key string, row_id bigint, {columns}", rows)
    actual = with_neighbours(df, ["key"], 30.0).orderBy("row_id").toPandas()
    assert actual["neighbours"].tolist() == is_neighbour.sum(axis=1).tolist()
    assert actual["same_enumerator"].tolist() == same_enumerator.sum(axis=1).tolist()
    nearest = metres.min(axis=1, where=is_neighbour, initial=np.inf)
    assert actual["nearest_metres"].tolist() == pytest.approx(
        nearest.tolist(), abs=1e-7
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = list(range(400))
    random.Random(6).shuffle(nodes)
    chain = nodes[:150]
    star = nodes[150:380]
    cycle = nodes[380:399]
    isolated = nodes[399]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        (isolated, isolated),
    ]
    edges += zip(cycle, [*cycle[1:], cycle[0]])
    rows = [("a", *edge) for edge in edges * 2] + [("b", chain[0], star[0])]

    roots_df = connected_components(
        table(spark, "key string, node int, other int", rows), ["key"]
    )
    actual = defaultdict(set)
    for row in roots_df.collect():
        assert row.node not in actual[row.key, row.root]
        actual[row.key, row.root] |= {row.node, row.root}
    expected_components = [
        ("a", chain),
        ("a", star),
        ("a", cycle),
        ("b", [chain[0], star[0]]),
    ]
    assert actual == {
        (key, min(members)): set(members) for key, members in expected_components
    }
