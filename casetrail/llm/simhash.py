"""Near-duplicate detection using SimHash fingerprints and pivot-based filtering.

By the triangle inequality, the Hamming distance between two fingerprints is at least the
difference between their distances to any pivot. The largest such difference is a lower bound that
prunes most pairs, so only the remaining candidates are compared.

Pivot distances are computed per cell (a bucket of candidates). With the bits split into
`max_distance + 1` bands, near-duplicates match on at least one band and so share a cell. Oversized
cells are split recursively on their remaining bits. No edges are lost, and no task holds a cell of
more than `cell_size` fingerprints.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
)

from casetrail.llm.batches import parent_indices, map_texts, iter_slices
from casetrail.llm.components import find_component_roots, find_local_roots
from casetrail.skew.joins import SkewJoiner
from casetrail.sources.scratch import ScratchTable, materialize, scratch_scope

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_TABLE_ROWS = 1 << 14

# Rows of a Hadamard matrix. They are equidistant, so no pivot is redundant.
PIVOTS = np.array(
    [
        sum(((row & bit).bit_count() & 1) << bit for bit in range(64))
        for row in range(32)
    ],
    np.uint64,
)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a bigint: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. Repeated shingles count each time.
    A text shorter than `shingle_words` words is a single shingle; null or blank text gives zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        lowered = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_fingerprint(text, shingle_words) for text in lowered], pa.int64()
        )

    return map_texts(fingerprint_batch, text, "bigint")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, _SEED) for shingle in shingles], ">u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), signed=True)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_size: int = 1024,
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest id in the connected component. Null and empty texts have fingerprint zero and are
    matched like any other. Duplicate rows are preserved. Null ids are never chosen, so
    `component_id` is null only if all ids in the component are null. Fingerprints are deduplicated
    before the search, and `cell_size` affects only how the work is partitioned.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed = materialize(docs.select("doc_id", fingerprint))
    with scratch_scope() as keep:
        deduped = materialize(
            hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        roots = find_component_roots(
            find_near_duplicate_edges(
                deduped.select("fingerprint"), max_distance, cell_size
            )
        )
        nodes = deduped.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        nodes = materialize(nodes.withColumn("root", coalesce("root", "fingerprint")))
        min_ids = materialize(
            nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        components = keep(
            SkewJoiner(nodes, "root")
            .join(min_ids)
            .select("fingerprint", "component_id")
        )
    grouped = SkewJoiner(hashed, "fingerprint").join(components)
    return grouped.select("doc_id", "fingerprint", "component_id")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return `node, peer` edges between distinct fingerprints.

    The edges form the same connected components as the full set of near-duplicate pairs. Each cell
    emits at most one edge per member, regardless of how many of its pairs match.
    """
    # Any cell above this size has at least one free bit per band, so splitting makes progress.
    cell_size = max(cell_size, 1 << max_distance)
    masks = [_band_mask(band, max_distance + 1) for band in range(max_distance + 1)]
    members = _assign_cells(
        fingerprints, array(*(lit(mask).cast("bigint") for mask in masks))
    )
    within_limit = []
    while True:
        sizes = members.groupBy("fixed", "bits").count().where(col("count") > cell_size)
        refined = sizes.select(
            "fixed", "bits", _refine_masks(max_distance + 1).alias("finer")
        )
        oversized = ScratchTable(refined, cells=count("*"))
        if not oversized.measured["cells"]:
            break
        joiner = SkewJoiner(members, "fixed", "bits")
        within_limit.append(joiner.join(oversized.rows, "anti"))
        members = _assign_cells(materialize(joiner.join(oversized.rows)), col("finer"))

    cells = reduce(DataFrame.unionByName, within_limit, members).groupBy(
        "fixed", "bits"
    )
    candidates = cells.agg(collect_list("fingerprint").alias("members")).where(
        "size(members) > 1"
    )
    search = partial(_search_cells, max_distance)
    return materialize(
        candidates.select("members").mapInArrow(search, "node bigint, peer bigint")
    )


def _band_mask(band: int, n_bands: int) -> int:
    mask = sum(1 << bit for bit in range(band, 64, n_bands))
    return int.from_bytes(mask.to_bytes(8), signed=True)


def _refine_masks(n_bands: int) -> Column:
    """Split the bits outside the `fixed` mask into bands and return `fixed` extended by each."""
    free_bits = "filter(sequence(0, 63), b -> getbit(fixed, b) = 0)"
    return expr(f"""transform(sequence(0, {n_bands - 1}), part -> aggregate(
            filter({free_bits}, (b, i) -> i % {n_bands} = part),
            fixed,
            (mask, b) -> mask | shiftleft(1L, b)))""")


def _assign_cells(df: DataFrame, masks: Column) -> DataFrame:
    """Assign each fingerprint one cell per mask, keyed by mask `fixed` and masked value `bits`."""
    exploded = df.select("fingerprint", explode(masks).alias("fixed"))
    return exploded.withColumn("bits", expr("fingerprint & fixed"))


def _search_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(batch["members"].offsets.to_numpy(), _TABLE_ROWS):
            cells = batch["members"][chunk]
            members = cells.flatten().to_numpy()
            cell_ids = parent_indices(cells.offsets.to_numpy())
            pairs = _find_near_pairs(members.view(np.uint64), cell_ids, max_distance)
            roots = members[find_local_roots(len(members), *pairs)]
            yield pa.record_batch({"node": members, "peer": roots}).filter(
                roots != members
            )


def _find_near_pairs(
    members: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> np.ndarray:
    """Find candidate pairs by the first pivot, prune by all pivots, and verify Hamming distance."""
    distances = np.bitwise_count(members[:, None] ^ PIVOTS).astype(np.int8)
    sort_key = cell_ids * 256 + distances[:, 0]
    order = np.argsort(sort_key)
    members = members[order]
    distances = distances[order]
    sort_key = sort_key[order]
    window_sizes = np.searchsorted(
        sort_key, sort_key + max_distance, "right"
    ) - np.arange(len(sort_key))

    pairs = [np.empty((2, 0), np.int64)]
    for offset in range(1, window_sizes.max()):
        rows = np.flatnonzero(window_sizes > offset)
        rows = rows[
            np.abs(distances[rows] - distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        rows = rows[
            np.bitwise_count(members[rows] ^ members[rows + offset]) <= max_distance
        ]
        pairs.append(np.stack([rows, rows + offset]))
    return order[np.concatenate(pairs, axis=1)]
