"""Find members that co-occur in groups without a full self-join of each group."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.operators.combine import union_all
from martloom.operators.skew import HotKeys, lookup_join, skewed_join
from martloom.scratch import materialize

# Groups and members above these thresholds use another exact strategy to avoid quadratic growth.
SMALL_GROUP_THRESHOLD = 16
GROUP_COUNT_THRESHOLD = 32


def _rank_groups(memberships_df: DataFrame) -> DataFrame:
    """Deduplicate non-null ``(group, member)`` rows and replace ``group`` with ``(size, group)``.

    The struct orders groups by size and then name, giving a consistent ranking across members.
    """
    memberships_df = memberships_df.toDF("group", "member").dropna()
    distinct_df = memberships_df.distinct()
    group_sizes_df = distinct_df.groupBy("group").agg(F.count("*").alias("size"))
    joined_df = lookup_join(
        distinct_df, group_sizes_df, "group", hot=HotKeys(memberships_df, "group")
    )
    return materialize(
        joined_df.select("member", F.struct("size", "group").alias("group")), "ranked"
    )


def find_cooccurring_pairs(memberships_df: DataFrame) -> DataFrame:
    """Find member pairs ``a < b`` that share at least two groups, given ``(group, member)`` rows.

    The result includes the number of ``shared`` groups and each member's total group count as
    ``groups_a`` and ``groups_b``.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006), excluding each member's largest
    group from candidate generation. Members that share two groups still match on the smaller one,
    so no pair is missed, while a huge group only pairs members that also belong to a larger one.
    A final lookup checks each candidate pair for the one shared group that may have been excluded.
    """
    ranked_df = _rank_groups(memberships_df)
    members_df = (
        ranked_df.groupBy("member")
        .agg(F.count("*").alias("groups"), F.max("group").alias("largest"))
        .filter(F.col("groups") > 1)
    )
    prefixes_df = materialize(
        lookup_join(ranked_df.filter(F.col("group.size") > 1), members_df, "member")
        .filter(F.col("group") != F.col("largest"))
        .select("group.group", F.struct("member", "groups", "largest").alias("member")),
        "prefixes",
    )
    candidates_df = (
        skewed_join(
            prefixes_df.toDF("group", "a"), prefixes_df.toDF("group", "b"), "group"
        )
        .filter(F.col("a.member") < F.col("b.member"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("meetings"))
    )
    # An uncounted shared group can only be the smaller of the two excluded groups.
    a_is_smaller = F.col("a.largest") < F.col("b.largest")
    probe_keys = {
        "group": F.least("a.largest", "b.largest"),
        "member": F.when(a_is_smaller, F.col("b.member")).otherwise(F.col("a.member")),
    }
    probes_df = materialize(candidates_df.withColumns(probe_keys), "probes")
    return (
        lookup_join(
            probes_df,
            ranked_df.withColumn("found", F.lit(1)),
            ["member", "group"],
            "left",
        )
        .select(
            F.col("a.member").alias("a"),
            F.col("b.member").alias("b"),
            (F.col("meetings") + F.zeroifnull("found")).alias("shared"),
            F.col("a.groups").alias("groups_a"),
            F.col("b.groups").alias("groups_b"),
        )
        .filter(F.col("shared") >= 2)
    )


def build_overlap_keys(memberships_df: DataFrame) -> DataFrame:
    """Build ``(group, seeks, offers)`` overlap join keys from string ``(group, member)`` rows.

    Two distinct groups share a member if and only if a ``seeks`` key of one matches an ``offers``
    key of the other. A small group has one key per member. A large group has a single key for all
    its members, plus one for each larger group it overlaps, so the larger the group, the fewer
    keys it can have.
    """
    ranked_df = _rank_groups(memberships_df)
    group = F.col("group.group")
    is_small_group = F.col("group.size") <= SMALL_GROUP_THRESHOLD

    def build_keys(
        df: DataFrame, seeks_prefix: str, offers_prefix: str, key_col: str
    ) -> DataFrame:
        join_keys = (
            F.concat(F.lit(prefix), key_col) for prefix in (seeks_prefix, offers_prefix)
        )
        return df.select(group, *join_keys).toDF("group", "seeks", "offers")

    large_groups_df = ranked_df.filter(~is_small_group)
    other_is_larger = F.col("group") < F.col("crowd")
    overlaps_df = skewed_join(
        ranked_df, large_groups_df.toDF("member", "crowd"), "member"
    ).filter(other_is_larger)
    return union_all(
        [
            build_keys(ranked_df.filter(is_small_group), "with ", "with ", "member"),
            build_keys(overlaps_df, "in ", "beside ", "crowd.group").distinct(),
            build_keys(large_groups_df, "beside ", "in ", "group.group").distinct(),
        ]
    )


def _peer_count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("peers", "marked_peers")]


def _count_peers_by_class(members_df: DataFrame) -> DataFrame:
    """Return partial counts that sum to each member's peer count, including the member itself.

    ``groups`` must be sorted in descending order. Each peer is counted in the largest shared group.
    Within a group, members with the same larger groups form an equivalence class, and only classes
    that have a larger group in common are compared.
    """
    memberships_df = members_df.select(
        "*", F.posexplode("groups").alias("place", "group")
    )
    memberships_df = memberships_df.withColumn(
        "larger", F.slice("groups", 1, F.col("place"))
    )
    classes_df = materialize(
        memberships_df.groupBy("group", "larger").agg(*_peer_count_aggregates()),
        "classes",
    )
    exploded_df = classes_df.withColumn("tie", F.explode("larger"))
    other_classes_df = exploded_df.withColumnRenamed("larger", "rival")
    corrections_df = (
        skewed_join(
            exploded_df.select("group", "larger", "tie"),
            other_classes_df,
            ["group", "tie"],
        )
        .drop("tie")
        .distinct()
        .withColumns({name: -F.col(name) for name in ("peers", "marked_peers")})
    )
    group_totals_df = classes_df.groupBy("group").agg(*_peer_count_aggregates())
    gross_counts_df = lookup_join(
        classes_df.select("group", "larger"), group_totals_df, "group"
    )
    net_counts_df = (
        gross_counts_df.unionByName(corrections_df.drop("rival"))
        .groupBy("group", "larger")
        .agg(*_peer_count_aggregates())
    )
    return lookup_join(
        memberships_df.select("member", "group", "larger"),
        net_counts_df,
        ["group", "larger"],
    )


def count_peers(
    memberships_df: DataFrame, is_marked: Callable[[Column], Column]
) -> DataFrame:
    """Count the distinct ``peers`` sharing a group with each member in ``(group, member)`` rows.

    ``marked_peers`` counts the peers that satisfy ``is_marked``. Members without peers are omitted.
    The counts are exact: they are derived from group sizes and corrected for double counting.
    """

    def unit_counts(member_col: str, sign: int = 1) -> list[Column]:
        flag = is_marked(F.col(member_col)).cast("bigint")
        return [
            F.lit(sign).cast("bigint").alias("peers"),
            (sign * flag).alias("marked_peers"),
        ]

    ranked_df = _rank_groups(memberships_df).filter(F.col("group.size") > 1)
    degree_flags_df = ranked_df.groupBy("member").agg(
        (F.count("*") > GROUP_COUNT_THRESHOLD).alias("wide")
    )
    ranked_df = materialize(lookup_join(ranked_df, degree_flags_df, "member"), "seats")
    is_high_degree = F.col("wide")
    groups = F.sort_array(F.collect_list("group"), asc=False).alias("groups")
    low_degree_df = (
        ranked_df.filter(~is_high_degree)
        .groupBy("member")
        .agg(groups)
        .select("*", *unit_counts("member"))
    )
    low_degree_df = materialize(low_degree_df, "members")
    # Join members of very many groups directly to their peers; each matches any row at most once.
    high_degree_df = ranked_df.filter(is_high_degree).select(
        "group", F.col("member").alias("visitor")
    )
    matches_df = skewed_join(ranked_df, high_degree_df, "group").filter(
        F.col("member") != F.col("visitor")
    )
    pairs_df = materialize(matches_df.drop("group").distinct(), "visits")
    partial_counts = [
        _count_peers_by_class(low_degree_df).drop("group", "larger"),
        low_degree_df.select("member", *unit_counts("member", -1)),
        pairs_df.select(F.col("visitor").alias("member"), *unit_counts("member")),
        pairs_df.filter(~is_high_degree).select("member", *unit_counts("visitor")),
    ]
    return union_all(partial_counts).groupBy("member").agg(*_peer_count_aggregates())
