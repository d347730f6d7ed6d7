"""Match each path to a more frequent neighbour at an edit distance of one page.

Two sequences differ by one insertion, deletion or substitution if and only if they share the
prefix and suffix around one position. Each sequence therefore gets a blocking key, built from that
prefix and suffix, for every deleted page and every gap between pages. Neighbours share a key. Only
the most frequent sequence is kept per key, which avoids pairwise comparisons.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    expr,
    inline,
    lit,
    size,
    struct,
    xxhash64,
)

from casetrail.functions.sequences import path_text
from casetrail.operators.frequency import count_paths
from casetrail.skew.joins import SkewJoiner
from casetrail.skew.ranks import add_global_row_number
from casetrail.sources.scratch import frees_scratch, materialize

# Keys and ids each consist of two independent 64-bit hashes. The probability of any collision
# among a trillion keys is about 1e-15.
_HASH_PARTS = (1, 2)
_ID_COLUMNS = [f"id_{part}" for part in _HASH_PARTS]
_KEY_COLUMNS = [f"key_{part}" for part in _HASH_PARTS]


@frees_scratch
def main_variants(paths: DataFrame, min_length: int = 3) -> DataFrame:
    """Pair each sequence with its most frequent neighbour, if that is strictly more frequent."""
    id_hashes = {
        name: xxhash64(lit(part), "path")
        for name, part in zip(_ID_COLUMNS, _HASH_PARTS)
    }
    eligible_paths = paths.where(col("path_length") >= min_length)
    sequences = materialize(count_paths(eligible_paths).withColumns(id_hashes))

    # A sequence seen once cannot be a main variant. Rank the rest by descending count, then path.
    repeated = sequences.where("path_count > 1").withColumn(
        "rarity", -col("path_count")
    )
    candidates = materialize(
        add_global_row_number(repeated, ["rarity", "path"], "main_no")
    )
    best_per_key = (
        _build_blocking_keys(candidates, "main_no")
        .groupBy(*_KEY_COLUMNS)
        .agg(expr("min(main_no) AS main_no"))
    )

    # Skip paths that are too long to match any candidate, such as those of crawlers.
    max_length = candidates.agg(F.max(size("path"))).first()[0] or 0
    sequences = sequences.where(size("path") <= max_length + 1)
    best_matches = (
        SkewJoiner(_build_blocking_keys(sequences), *_KEY_COLUMNS, costly=True)
        .join(best_per_key)
        .groupBy(*_ID_COLUMNS)
        .agg(expr("min(main_no) AS main_no"))
    )
    candidate_details = candidates.select(
        "main_no", path_text().alias("main_text"), col("path_count").alias("main_count")
    )
    return (
        SkewJoiner(sequences.join(best_matches, _ID_COLUMNS), "main_no", costly=True)
        .join(candidate_details)
        .where("main_count > path_count")
        .select(path_text().alias("path_text"), "path_count", "main_text", "main_count")
    )


def _build_blocking_keys(sequences: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the 2n + 1 fixed-size blocking keys of each sequence of n pages in linear time.

    Pages before the edit position are hashed with their offset from the start, and pages after it
    with their offset from the end. A key is the XOR of these hashes, so two windowed XORs give the
    keys for all positions.
    """
    # The trailing null represents the gap after the last page.
    positions = sequences.repartition(*_ID_COLUMNS).selectExpr(
        *_ID_COLUMNS,
        *extra_cols,
        "size(path) AS length",
        "concat(path, array(NULL)) AS pages",
    )
    positions = positions.selectExpr(
        *_ID_COLUMNS, *extra_cols, "length", "posexplode(pages) AS (position, page)"
    )
    sequence_window = Window.partitionBy(*_ID_COLUMNS).orderBy("position")
    prefix_window = sequence_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def hash_page(part: int, offset: str) -> Column:
        return expr(f"if(page IS NULL, 0, xxhash64({part}, {offset}, page))")

    insertion_keys, deletion_keys = [], []
    for name, part in zip(_KEY_COLUMNS, _HASH_PARTS):
        prefix_hash = hash_page(part, "position")
        suffix_hash = hash_page(part, "position - length")
        prefix_delta = coalesce(
            bit_xor(prefix_hash.bitwiseXOR(suffix_hash)).over(prefix_window), lit(0)
        )
        positions = positions.withColumn(
            name, bit_xor(suffix_hash).over(full_window).bitwiseXOR(prefix_delta)
        )
        insertion_keys.append(col(name))
        deletion_keys.append(col(name).bitwiseXOR(suffix_hash).alias(name))
    return positions.select(
        *_ID_COLUMNS,
        *extra_cols,
        inline(array(struct(*insertion_keys), struct(*deletion_keys))),
    )
