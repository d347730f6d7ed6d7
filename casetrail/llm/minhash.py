"""Compact document fingerprints using one-permutation MinHash, as native Spark expressions.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum
hash. An empty bin is filled from the first non-empty bin in its own random probe order (optimal
densification, Shrivastava 2017). Only the lowest bits of each bin are stored, and `likeness`
corrects for the resulting chance collisions (b-bit MinHash, Li and König 2010).
"""

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    bit_count,
    coalesce,
    from_json,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

_QUICK_PROBES = 12


@dataclass(frozen=True)
class MinHasher:
    """Builds fingerprints of `bins * bits` bits, comparable only when the settings match."""

    shingle_words: int = 5
    bins: int = 128
    bits: int = 4

    def __post_init__(self):
        if self.bins.bit_count() != 1 or 32 % self.bits or self.bins * self.bits < 64:
            raise ValueError(
                "bins and bits (up to 32) must be powers of two that fill 64 bits."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Fingerprint a text's set of lowercased word shingles as an array of bigints.

        A text shorter than `shingle_words` words is a single shingle, so null, empty and blank
        texts share one fingerprint that is dissimilar to all others.
        """
        hashes = _let(_word_hashes(text), self._sorted_shingle_hashes)
        return _let(_let(_let(hashes, self._least_of_bins), self._densify), self._pack)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints; null if either is null."""
        lsb_mask = (
            -1 if self.bits == 1 else sum(1 << bit for bit in range(0, 64, self.bits))
        )

        def count_mismatches(difference: Column) -> Column:
            shifted = (
                shiftrightunsigned(difference, shift) for shift in range(self.bits)
            )
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(lsb_mask)
            )

        differences = zip_with(left, right, lambda a, b: a.bitwiseXOR(b))
        mismatches = aggregate(
            differences, lit(0), lambda acc, x: acc + count_mismatches(x)
        )
        similarity = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return when(similarity < 0, 0.0).otherwise(similarity)

    def _sorted_shingle_hashes(self, words: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(words) - self.shingle_words + 1, lit(1))
        )
        return sort_array(
            transform(
                starts,
                lambda start: xxhash64(F.slice(words, start, self.shingle_words)),
            )
        )

    def _bin(self, hash_value: Column) -> Column:
        return shiftrightunsigned(hash_value, 65 - self.bins.bit_length()).cast("int")

    def _least_of_bins(self, hashes: Column) -> Column:
        def is_first_in_bin(hash_value: Column, index: Column) -> Column:
            return ~self._bin(hash_value).eqNullSafe(self._bin(get(hashes, index - 1)))

        return F.filter(hashes, is_first_in_bin)

    def _densify(self, min_hashes: Column) -> Column:
        def build_bins(filled: Column) -> Column:
            def get_min_hash(bin_id: Column) -> Column:
                return get(min_hashes, array_position(filled, bin_id).cast("int") - 1)

            bins = transform(sequence(lit(0), lit(self.bins - 1)), get_min_hash)
            return _let(bins, lambda sparse_bins: self._fill_empty(sparse_bins, filled))

        return _let(
            transform(min_hashes, lambda hash_value: self._bin(hash_value)), build_bins
        )

    def _fill_empty(self, bins: Column, filled: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its probe order.

        If the initial probes all miss, few bins are filled, so search the filled bins for the
        lowest probe rank instead.
        """
        probe_table = [
            {"order": order, "turns": sorted(range(self.bins), key=order.__getitem__)}
            for order in self.probe_orders()
        ]
        schema = "array<struct<order: array<int>, turns: array<int>>>"

        def fill_bin(probes: Column, bin_id: Column) -> Column:
            min_rank = array_min(
                transform(filled, lambda donor_id: probes["turns"][donor_id])
            )
            ranks = [*range(min(_QUICK_PROBES, self.bins)), min_rank]
            donor_hash = coalesce(*(bins[probes["order"][rank]] for rank in ranks))
            # Rehash with the bin id so bins sharing a donor don't have correlated collisions.
            return coalesce(bins[bin_id], xxhash64(bin_id, donor_hash))

        return transform(from_json(lit(json.dumps(probe_table)), schema), fill_bin)

    def probe_orders(self) -> list[list[int]]:
        """Return each bin's probe order, used to find a donor when the bin is empty."""
        return [
            sorted(
                range(self.bins),
                key=lambda b: hashlib.sha1(b"%d %d" % (bin_id, b)).digest(),
            )
            for bin_id in range(self.bins)
        ]

    def _pack(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits
        mask = (1 << self.bits) - 1
        return transform(
            sequence(lit(1), lit(self.bins), lit(bins_per_word)),
            lambda start: aggregate(
                F.slice(values, start, bins_per_word),
                lit(0).cast("bigint"),
                lambda acc, x: shiftleft(acc, self.bits).bitwiseOR(x.bitwiseAND(mask)),
            ),
        )


def fingerprint_documents(
    docs: DataFrame, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Return `doc_id, fingerprint` for every row, including duplicates, without a shuffle."""
    return docs.select("doc_id", hasher.fingerprint("text").alias("fingerprint"))


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return lower(
        array_join(transform(fingerprint, lambda w: lpad(F.hex(w), 16, "0")), "")
    )


def _word_hashes(text: Column | str) -> Column:
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)
    return transform(words, lambda word: xxhash64(word))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`.

    Referencing the expression directly inside a lambda would re-evaluate it for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]
