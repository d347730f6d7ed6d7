"""Test the iterative graph algorithms against local brute-force implementations."""

import itertools
import random
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from casetrail.graph import traps
from casetrail.graph.communities import page_communities
from casetrail.graph.traps import page_groups
from casetrail.skew.sampling import SEGMENT_ROWS_SETTING
from casetrail.sources.tables import TABLE_SCHEMAS
from tests.support import query_duckdb, assert_same_rows, click_log

HOPS_SQL = """SELECT pageid_origin, pageid_target, count(*) FROM click_log
          WHERE pageid_origin IS NOT NULL AND pageid_target IS NOT NULL GROUP BY ALL"""


def make_sitemap(spark, links: dict):
    return spark.createDataFrame(list(links.items()), TABLE_SCHEMAS["site_pages"])


def build_adjacency_sets(pages) -> dict[int, set]:
    pages = dict(pages)
    return {page: set(links or []) & pages.keys() for page, links in pages.items()}


def reverse_adjacency(adjacency: dict) -> dict[int, set]:
    predecessors = {page: set() for page in adjacency}
    for page, targets in adjacency.items():
        for target in targets:
            predecessors[target].add(page)
    return predecessors


def bfs_levels(start: int, adjacency: dict):
    """Yield the sets of pages at distance 0, 1, 2, ... from `start`."""
    frontier, visited = {start}, {start}
    while frontier:
        yield frontier
        frontier = set().union(*(adjacency[page] for page in frontier)) - visited
        visited |= frontier


def brute_force_components(adjacency: dict) -> list[tuple]:
    predecessors, rows, assigned = reverse_adjacency(adjacency), [], set()
    for page in (page for page in adjacency if page not in assigned):
        component = set().union(*bfs_levels(page, adjacency)) & set().union(
            *bfs_levels(page, predecessors)
        )
        has_incoming = any(predecessors[member] - component for member in component)
        has_outgoing = any(adjacency[member] - component for member in component)
        is_trap = has_incoming and not has_outgoing and 0 not in component
        rows += [
            (member, min(component), len(component), is_trap) for member in component
        ]
        assigned |= component
    return rows


def read_markov_chain(data_dir):
    states = query_duckdb(
        data_dir, "WITH {chain} SELECT * FROM stops ORDER BY visits DESC, pageid"
    )
    transitions = query_duckdb(
        data_dir, "WITH {chain} SELECT * FROM moves WHERE page_after IS NOT NULL"
    )
    return states, transitions


def test_detects_traps_in_long_and_chained_cycles(spark):
    cycle = {page: [page % 150 + 1] for page in range(1, 151)}
    chained_pairs = {page: [page ^ 1, page + 2] for page in range(200, 230)}
    links = {0: [1, 200, 300]} | cycle | chained_pairs | {300: [300], 400: None}
    expected = brute_force_components(build_adjacency_sets(links))
    assert {row[1] for row in expected if row[3]} == {1, 228, 300}
    assert_same_rows(page_groups(make_sitemap(spark, links)), expected)


def test_community_detection_recovers_planted_topics_despite_hub(spark):
    rng, hops = random.Random(1), [(5000, 5000)]
    for _ in range(12_000):
        origin = rng.randrange(8, 8 * 41)
        same_topic_page = origin // 8 * 8 + rng.randrange(8)
        hops.append(
            (
                origin,
                rng.choices(
                    [same_topic_page, 0, rng.randrange(8, 8 * 41)], [85, 10, 5]
                )[0],
            )
        )
    actual = page_communities(
        click_log(spark, [(0, 1, *hop, False) for hop in hops])
    ).collect()
    members = defaultdict(set)
    for row in actual:
        members[row.community_id].add(row.pageid)
    topics = [set(range(first, first + 8)) for first in range(8, 8 * 41, 8)]
    assert sum(pages - {0} in topics for pages in members.values()) >= 38
    assert members[5000] == {5000}


def bfs_distances(start: int, site: dict[int, list]) -> dict[int, int]:
    """Return the shortest distance from `start` to each reachable page, using BFS."""
    distances = {start: 0} if start in site else {}
    for page in (queue := list(distances)):
        for target in site[page] or []:
            if target in site and target not in distances:
                distances[target] = distances[page] + 1
                queue.append(target)
    return distances


def mean_clicks(cases: list[list[int]], site: dict[int, list]) -> float:
    """Return the mean shortest distance from each case's first page to its last.

    If the last page is unreachable, the case costs its actual hops plus three clicks for a search.
    """
    distances = {
        entry: bfs_distances(entry, site) for entry in {case[0] for case in cases}
    }
    return sum(distances[case[0]].get(case[-1], len(case) + 2) for case in cases) / len(
        cases
    )


def make_wide_site(width: int) -> dict[int, list]:
    """Build a site where routes from 1000 + n to 5000 + n fan out at page 0 and converge at 1."""
    site = {0: list(range(2000, 2000 + width)), 1: list(range(5000, 5000 + width))}
    for n in range(width):
        site |= {1000 + n: [0], 2000 + n: [3000 + n], 3000 + n: [1], 5000 + n: []}
    return site


def test_home_component_is_contracted_before_label_propagation(spark):
    links = {0: list(range(1, 200))} | {page: [0, page + 1] for page in range(1, 200)}
    links |= {200: [201], 201: [200], 300: [5]}
    edge_counts = []
    original_components = traps._components

    def components_spy(edges):
        edge_counts.append(edges.count())
        return original_components(edges)

    with patch.object(traps, "_components", components_spy):
        actual = page_groups(make_sitemap(spark, links))
    assert_same_rows(actual, brute_force_components(build_adjacency_sets(links)))
    assert edge_counts == [4]
