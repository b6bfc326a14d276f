"""Test ownership stakes against a linear solver and peer counts against brute force."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from martloom.operators import overlap
from martloom.plans import ownership
from martloom.plans.dossiers import read_latest_founders
from tests.building import make_df, response, make_source
from tests.comparing import collect_sorted


def compute_expected_stakes(founders):
    """Compute effective stakes of at least 25% from each company's ``(holder, percent)`` pairs."""
    shares = defaultdict(Counter)
    for inn, holders in founders.items():
        for holder, percent in holders:
            if holder is not None and (percent or 0) > 0:
                shares[inn][holder] += percent
    owners = sorted(
        {holder for holdings in shares.values() for holder in holdings} - shares.keys()
    )
    direct_stakes = np.array(
        [
            [holdings[h] / max(100, holdings.total()) for h in [*shares, *owners]]
            for holdings in shares.values()
        ]
    )
    company_stakes, owner_stakes = np.hsplit(direct_stakes, [len(shares)])
    stakes = np.linalg.solve(
        np.eye(len(shares)) * (1 + 1e-15) - company_stakes, owner_stakes
    )
    return {
        (list(shares)[c], owners[o]): stakes[c, o]
        for c, o in np.argwhere(stakes >= 0.24999)
    }


def collect_actual_stakes(spark, source):
    return {
        row[:2]: row[2]
        for row in collect_sorted(ownership.beneficial_owners(spark, source))
    }


def test_stakes_with_long_chains_and_nearly_or_fully_closed_cycles(spark):
    founders = {f"c{n}": [(f"c{n + 1}", 99), ("creeper", 1)] for n in range(150)}
    founders |= {
        "tight": [("loop", 99.99), ("patient", 0.01)],
        "loop": [("tight", 100)],
        **{f"closed{n}": [(f"closed{(n + 1) % 3}", 100)] for n in range(3)},
        "below": [("closed0", 50), ("loop", 25), ("small", 24.99)],
        "over": [
            ("a", 60),
            ("a", 40),
            ("b", 100),
            ("over", 200),
            (None, 50),
            ("c", -5),
            ("d", None),
        ],
        "public": [(f"saver{n}", 0.5) for n in range(200)],
    }
    log = [
        response(
            n,
            {"founders": [{"inn": h, "share": s} for h, s in holders]},
            inn,
            "egrDetails",
        )
        for n, (inn, holders) in enumerate(founders.items())
    ]
    result = collect_actual_stakes(spark, make_source(spark, api_responses=log))
    assert result == pytest.approx(compute_expected_stakes(founders), abs=1e-9)
    assert [result["below", "patient"], result["over", "a"]] == pytest.approx(
        [0.25, 0.5]
    )


def test_stakes_on_sample_tables(spark, sample_tables):
    latest = read_latest_founders(spark, sample_tables).collect()
    founders = {inn: list(filter(None, holders or [])) for inn, holders in latest}
    assert collect_actual_stakes(spark, sample_tables) == pytest.approx(
        compute_expected_stakes(founders), abs=1e-9
    )


@pytest.fixture
def groups():
    """Build skewed memberships: two large groups, many small ones and two high-degree members."""
    rng = random.Random(4)
    all_members = [f"m{n}" for n in range(300)]
    sizes = [200, 120, 30, 20, 18, *(rng.randint(1, 5) for _ in range(150))]
    sampled_groups = {
        f"g{n}": set(rng.sample(all_members, size)) for n, size in enumerate(sizes)
    }
    return {
        name: members | {m for m in ("m0", "m1") if rng.random() < 0.4}
        for name, members in sampled_groups.items()
    }


def make_memberships(spark, groups):
    rows = [(name, member) for name, members in groups.items() for member in members]
    return make_df(
        spark, "g string, m string", [*rows, *rows[:9], (None, "m0"), ("g0", None)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_count_peers_deduplicates_across_groups(spark, groups):
    peers_by_member = defaultdict(set)
    for members in groups.values():
        for member in members:
            peers_by_member[member] |= members - {member}
    expected = [
        (m, len(peers), sum(p.endswith("1") for p in peers))
        for m, peers in peers_by_member.items()
        if peers
    ]
    result = overlap.count_peers(
        make_memberships(spark, groups), lambda member: member.endswith("1")
    )
    assert collect_sorted(result) == sorted(expected)


def test_groups_share_join_key_iff_they_overlap(spark, groups):
    probe_keys = defaultdict(set)
    index_keys = defaultdict(set)
    for name, probe_key, index_key in overlap.build_overlap_keys(
        make_memberships(spark, groups)
    ).collect():
        probe_keys[name].add(probe_key)
        index_keys[name].add(index_key)
    for left, right in permutations(groups, 2):
        assert bool(probe_keys[left] & index_keys[right]) == bool(
            groups[left] & groups[right]
        )
    assert len(probe_keys["g0"]) == 1
