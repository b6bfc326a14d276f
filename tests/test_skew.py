"""Tests comparing the skew-handling operators with naive reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from martloom.operators import ordered
from martloom.operators.overlap import find_cooccurring_pairs
from martloom.operators.sizes import hint_hash_join, is_small
from martloom.operators.skew import HotKeys, lookup_join
from martloom.operators.sliding import aggregate_window_events
from martloom.session import session_settings
from tests.building import make_df
from tests.comparing import collect_sorted

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def largest_partition_share(df):
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [0] * 900 + [1] * 900 + [None] * 900 + list(range(2, 300))
    fact_df = make_df(
        spark, "k int, n int", [(key, n % 50) for n, key in enumerate(keys)]
    )
    dim_df = make_df(
        spark, "k int, name string", [(k, str(k)) for k in (None, *range(0, 400, 2))]
    )
    assert collect_sorted(lookup_join(fact_df, dim_df, "k", how)) == collect_sorted(
        fact_df.join(dim_df, "k", how)
    )


def test_salting_distributes_hot_key_across_partitions(spark):
    fact_df = spark.range(9000).withColumn("k", F.col("id") * (F.col("id") % 2))
    dim_df = spark.range(9000).select(F.col("id").alias("k"), F.col("id").alias("name"))
    assert largest_partition_share(fact_df.join(dim_df, "k")) > 0.5
    assert largest_partition_share(lookup_join(fact_df, dim_df, "k")) < 0.25
    assert not HotKeys(dim_df, "k")


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(spark):
    fact_df = spark.range(0, 400_000, 1, 2).select(
        F.greatest("id", F.lit(359)).alias("k")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8000"}):
        hot_keys = HotKeys(fact_df, "k")
    assert fact_df.filter("k = 359").select(hot_keys.pieces()).first()[0] == 32
    assert not HotKeys(fact_df, "k")


def test_salting_rejects_mismatched_join_key_types(spark):
    fact_df = make_df(spark, "k int", [(1,)] * 10)
    with pytest.raises(TypeError, match="one type"):
        lookup_join(fact_df, make_df(spark, "k bigint", [(1,)]), "k")


@pytest.mark.parametrize(
    ("limit", "small", "join"),
    [
        ("1MB", True, "BroadcastHash"),
        ("20KB", False, "ShuffledHash"),
        ("1KB", False, "SortMerge"),
    ],
)
def test_join_strategy_depends_on_size_relative_to_broadcast_threshold(
    spark, capsys, limit, small, join
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        dim_df = spark.range(10_000)
        assert is_small(dim_df) == small
        spark.range(10**7).join(hint_hash_join(dim_df), "id").explain()
    assert f"{join}Join" in capsys.readouterr().out


def test_row_numbers_are_consecutive(spark):
    rows = [(n % 3, f"{n * 7919 % 2000:04}") for n in range(2000)]
    df = make_df(spark, "size int, name string", rows)
    numbered_df = ordered.with_row_number(df, [F.desc("size"), "name"])
    expected = enumerate(sorted(rows, key=lambda row: (-row[0], row[1])), start=1)
    assert collect_sorted(numbered_df, "position", "size", "name") == [
        (n, *row) for n, row in expected
    ]
    assert ordered.with_row_number(df.filter("false"), ["name"]).count() == 0


def test_scans_propagate_state_across_hot_key_partitions(spark):
    rng = random.Random(1)
    keys = ["hot"] * 700 + [None] * 500 + [f"k{rng.randrange(200)}" for _ in range(800)]
    rows = [(key, n, rng.choice([None, *range(-9, n)])) for n, key in enumerate(keys)]
    groups = ordered.OrderedGroups.of(
        make_df(spark, "k string, n int, v int", rows), ["k"], ["n"]
    )
    scanned = groups.scan(
        before=ordered.previous_row("v"), after=ordered.next_row("v")
    ).scan(peak=ordered.max_before(F.col("v")), total=ordered.sum_before(F.col("v")))

    expected = []
    for key in set(keys):
        group_rows = [row for row in rows if row[0] == key]
        padded = [None, *({"v": row[2]} for row in group_rows), None]
        for index, row in enumerate(group_rows):
            preceding = [
                value for _, _, value in group_rows[:index] if value is not None
            ]
            lag_and_lead = padded[index], padded[index + 2]
            expected.append(
                (row[1], *lag_and_lead, max(preceding, default=None), sum(preceding))
            )
    actual = collect_sorted(scanned.rows(), "n", "before", "after", "peak", "total")
    assert actual == sorted(expected, key=lambda row: row[0])
    assert largest_partition_share(scanned.rows()) < 0.3


@pytest.mark.parametrize("seed", range(3))
def test_cooccurring_pairs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.randrange(60), rng.randrange(40)) for _ in range(200)]
    rows += [
        (group, member) for group in (100, 101) for member in rng.sample(range(60), 25)
    ]
    groups = defaultdict(set)
    for group, member in rows:
        groups[member].add(group)
    expected = [
        (a, b, len(groups[a] & groups[b]), len(groups[a]), len(groups[b]))
        for a, b in itertools.combinations(sorted(groups), 2)
        if len(groups[a] & groups[b]) >= 2
    ]
    memberships_df = make_df(spark, "g int, m int", [*rows, (100, None), (101, None)])
    assert collect_sorted(find_cooccurring_pairs(memberships_df)) == expected


def test_cooccurring_pairs_are_not_recomputed(spark):
    pairs_df = find_cooccurring_pairs(
        make_df(spark, "g int, m int", [(g, m) for g in range(3) for m in range(3)])
    )
    assert not any("prefixes" in file for file in pairs_df.inputFiles())


def test_large_group_does_not_generate_all_pairs(spark):
    large_group_df = spark.range(200_000).select(
        F.lit(-1).cast("bigint").alias("g"), "id"
    )
    small_groups_df = spark.range(200_000).select(F.floor(F.col("id") / 2), "id")
    assert (
        find_cooccurring_pairs(large_group_df.union(small_groups_df)).count() == 100_000
    )


@pytest.mark.parametrize("width", [1, 7, 500])
def test_window_counts_match_range_join(spark, width):
    rng = random.Random(width)

    def make_random_row():
        return rng.choice("HHHAB"), rng.choice("xxyz"), rng.randrange(-30, 30)

    events = [(*make_random_row(), n) for n in range(150)]
    windows = [make_random_row() for _ in range(300)]
    expected = []
    for key, label, start in sorted(set(windows)):
        matches = sorted(
            (time, event_id, event_label)
            for event_key, event_label, time, event_id in events
            if event_key == key
            and event_label != label
            and start <= time < start + width
        )
        labels = {event_label for *_, event_label in matches}
        first_id = matches[0][1] if matches else None
        expected.append((key, label, start, len(matches), len(labels), first_id))
    schema = "place string, label string, time bigint"
    result_df = aggregate_window_events(
        make_df(spark, f"{schema}, id int", events),
        make_df(spark, schema, windows),
        width,
    )
    assert collect_sorted(result_df) == expected
