"""Skew-aware lookup joins: broadcast the lookup table if it is small enough, otherwise salt.

A salted join spreads a hot key's rows across salt buckets that separate tasks can join, and
replicates the matching lookup rows for each bucket. AQE skew handling alone would miss joins whose
lookup table comes directly from an aggregation, which is the usual case here.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from casetrail.skew import sampling
from casetrail.sources.scratch import materialize


class SkewJoiner:
    """Wrap the large side of a join whose keys may be skewed.

    Hot keys are detected at most once, so an instance can be reused across iterations.
    If `costly` is set, `rows` is materialized before sampling.
    """

    def __init__(self, rows: DataFrame, *keys: str, costly: bool = False):
        self._rows = rows
        self._keys = list(keys)
        self._costly = costly
        self._is_small = sampling.is_small(rows)

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join to a lookup table with few rows per key; `how` is inner, left, semi or anti."""
        if self._is_small:
            return self._rows.join(lookup, self._keys, how)
        if sampling.fits_broadcast(lookup):
            return self._rows.join(broadcast(lookup), self._keys, how)
        rows, num_buckets = self._sampled
        return _salted_join(rows, lookup, self._keys, num_buckets, how)

    @cached_property
    def _sampled(self) -> tuple[DataFrame, Column | None]:
        rows = materialize(self._rows) if self._costly else self._rows
        return rows, _estimate_salt_buckets(rows, self._keys)


def join_lookup_columns(
    rows: DataFrame, columns: Sequence[str], lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each of `columns`, such as a link's source and target, to the first column of `lookup`.

    The remaining lookup columns are added as `<column>_<name>`. `rows` should be cheap to read.
    """
    can_broadcast = sampling.fits_broadcast(lookup)
    joined, lookup = rows, broadcast(lookup) if can_broadcast else lookup
    for column in columns:
        renamed = lookup.toDF(
            column, *(f"{column}_{name}" for name in lookup.columns[1:])
        )
        num_buckets = None if can_broadcast else _estimate_salt_buckets(rows, [column])
        joined = _salted_join(joined, renamed, [column], num_buckets, how)
    return joined


def _estimate_salt_buckets(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the salt bucket count for each row's key, or None if no key needs salting."""
    if sampling.is_small(rows):
        return None
    # Round up to a power of two to limit the distinct bucket counts; each needs one set lookup.
    hashes_by_count = defaultdict(list)
    for key_hash, num_segments in sampling.find_hot_keys(rows, keys).items():
        hashes_by_count[1 << (num_segments - 1).bit_length()].append(key_hash)
    branches = [
        when(sampling.has_hash_in(keys, h), n) for n, h in hashes_by_count.items()
    ]
    return coalesce(*branches, lit(1)) if branches else None


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    num_buckets: Column | None,
    how: str,
) -> DataFrame:
    if num_buckets is None:
        return rows.join(lookup, keys, how)
    # Hashes depend on the data type, so the join key types must match on both sides.
    cast_keys = {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    salted = rows.withColumn("lane", pmod(F.hash(*rows.columns), num_buckets))
    replicated_lookup = lookup.withColumns(cast_keys).withColumn(
        "lane", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.join(replicated_lookup, [*keys, "lane"], how).drop("lane")
