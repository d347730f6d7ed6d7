"""Test SimHash grouping against a brute-force pairwise comparison."""

import itertools
import random
import re

import pytest
import xxhash

from casetrail.llm.components import find_component_roots
from casetrail.llm.simhash import group_near_duplicates, find_near_duplicate_edges
from tests.llm.support import EDGE_CASE_ROWS, make_documents, prose
from tests.support import assert_same_rows


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    bits = "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return to_signed_int64(int(bits or "0", 2))


def find_near_pairs(fingerprints, max_distance: int) -> list[tuple]:
    pairs = itertools.combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def test_groups_exact_duplicates_near_duplicates_and_edge_cases(spark):
    original = prose(1, 2000)
    near_duplicates = [(20 + n, f"{original} {prose(n, 10)}") for n in range(30)]
    rows = [
        *EDGE_CASE_ROWS,
        (18, original),
        (19, original.swapcase()),
        *near_duplicates,
    ]
    rows += [(100 + n, prose(n % 40)) for n in range(60)]
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    groups = reference_components(fingerprints, find_near_pairs(fingerprints, 3))
    assert max(map(len, groups.values())) > 3

    def min_doc_id(group) -> int | None:
        return min(
            (n for n, fp in doc_fingerprints if fp in group and n is not None),
            default=None,
        )

    expected = [(*row, min_doc_id(groups[row[1]])) for row in doc_fingerprints]
    assert_same_rows(group_near_duplicates(make_documents(spark, rows)), expected)


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(3, 1024), (3, 40), (1, 20), (6, 1024)]
)
def test_bucket_splitting_preserves_connected_components(spark, distance, cell_size):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 7)) for n in range(600)
    )
    fingerprints = {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    df = spark.createDataFrame(zip(fingerprints), "fingerprint bigint").coalesce(2)
    edges = find_near_duplicate_edges(df, distance, cell_size).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_components_span_long_chains_and_hubs(spark, scattered):
    chain = random.Random(0).sample(range(100, 164), 64)
    edges = [
        *itertools.pairwise(chain),
        *((50, spoke) for spoke in range(60)),
        (70, 70),
    ]
    roots = find_component_roots(
        spark.createDataFrame(edges, "node bigint, peer bigint")
    )
    assert_same_rows(
        roots, [(n, 100) for n in range(101, 164)] + [(n, 0) for n in range(1, 60)]
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []
