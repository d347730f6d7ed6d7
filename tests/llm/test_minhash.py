"""Test one-permutation MinHash against a reference implementation and exact Jaccard similarity."""

import struct

import numpy as np
import pytest
import xxhash

from casetrail.llm.minhash import MinHasher, to_hex, fingerprint_documents
from tests.llm.support import EDGE_CASE_ROWS, make_documents, prose


def shingles(text: str) -> set[tuple]:
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


@pytest.mark.parametrize("words", [10, 100, 3000])
def test_binning_densification_and_packing_match_reference(spark, words):
    hasher, text = MinHasher(), prose(1, words)
    shingles_df = spark.createDataFrame(
        [(list(s),) for s in shingles(text)], "words array<string>"
    )
    bin_minima = {}
    for (shingle_hash,) in shingles_df.selectExpr(
        "xxhash64(transform(words, w -> xxhash64(w)))"
    ).collect():
        bin_minima[shingle_hash >> 57 & 127] = min(
            shingle_hash, bin_minima.get(shingle_hash >> 57 & 127, shingle_hash)
        )

    def densify_bin(bin_index: int, order: list[int]) -> int:
        value = next(
            bin_minima[candidate] for candidate in order if candidate in bin_minima
        )
        seed = xxhash.xxh64_intdigest(struct.pack("<i", bin_index), 42)
        return xxhash.xxh64_intdigest(struct.pack("<q", value), seed)

    values = [
        bin_minima.get(b, densify_bin(b, order))
        for b, order in enumerate(hasher.probe_orders())
    ]
    digits = [f"{value & 15:x}" for value in values]
    fingerprints_df = fingerprint_documents(make_documents(spark, [(1, text)])).select(
        to_hex("fingerprint")
    )
    assert fingerprints_df.first()[0] == "".join(digits)


@pytest.mark.parametrize("hasher", [MinHasher(), MinHasher(bins=256, bits=1)])
def test_jaccard_similarity_estimate_is_unbiased(spark, hasher):
    pairs = [
        (
            f"{prose(n, n_shared)} {prose(n + 1000, 30)}",
            f"{prose(n, n_shared)} {prose(n + 2000, 30)}",
        )
        for n, n_shared in enumerate([30, 60, 200, 600] * 25)
    ]
    exact_jaccard = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    fingerprints_df = spark.createDataFrame(pairs, "a string, b string").select(
        *(hasher.fingerprint(name).alias(name) for name in "ab")
    )
    errors = (
        np.array(fingerprints_df.select(hasher.likeness("a", "b")).collect())[:, 0]
        - exact_jaccard
    )
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.07


def test_fingerprints_edge_case_rows_without_udfs_or_shuffles(spark, capsys):
    fingerprints_df = fingerprint_documents(make_documents(spark, EDGE_CASE_ROWS))
    fingerprints_df.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))

    rows = fingerprints_df.collect()
    fingerprints = dict(rows)
    assert (
        len(rows) == len(EDGE_CASE_ROWS)
        and fingerprints[0] == fingerprints[1] == fingerprints[2] != fingerprints[3]
    )
    pairs = [
        (fingerprints[0], fingerprints[1]),
        (fingerprints[0], fingerprints[7]),
        (fingerprints[0], None),
    ]
    pairs_df = spark.createDataFrame(pairs, "a array<bigint>, b array<bigint>")
    identical, unrelated, missing = (
        row[0] for row in pairs_df.select(MinHasher().likeness("a", "b")).collect()
    )
    assert identical == 1 and 0 <= unrelated < 0.15 and missing is None
    assert fingerprint_documents(make_documents(spark, [])).collect() == []


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="powers of two"):
        MinHasher(bins=100)
