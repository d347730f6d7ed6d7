"""Page embeddings learned from co-occurrence in paths, and nearest-neighbour search over them.

Vectors are initialised randomly. Each iteration replaces a page's vector with the sum of its
context vectors, weighted by co-occurrence lift, and the results of all iterations are summed (Chen
et al., 2019). Partial aggregation before the shuffle keeps a hub page from overloading one task.
"""

import functools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    desc,
    expr,
    least,
    lit,
)

from casetrail.skew.groups import build_ordered_groups
from casetrail.skew.joins import SkewJoiner, join_lookup_columns
from casetrail.skew.ranks import get_top_n
from casetrail.skew.windows import lead
from casetrail.sources.scratch import (
    ScratchTable,
    frees_scratch,
    materialize,
    scratch_scope,
)

_SORT_ORDERS = 4
_SIGNATURE_BITS = 32


def count_page_contexts(steps: DataFrame) -> DataFrame:
    """Count co-occurrences of each `pageid` with every other `context` page within two steps."""
    return materialize(
        steps.selectExpr("explode(array(before, pageid)) AS page", "after")
        .where("page <> after")
        .selectExpr("stack(2, page, after, after, page) AS (pageid, context)")
        .groupBy("pageid", "context")
        .count()
    )


def train_embeddings(
    contexts: DataFrame, size: int = 32, iterations: int = 3, seed: int = 0
) -> DataFrame:
    """Return a unit-length `vector` for each page that has a context."""
    with scratch_scope() as keep:
        totals = contexts.groupBy("pageid").agg(expr("sum(count) AS total"))
        pages = ScratchTable(totals, total=expr("coalesce(sum(total), 0)"))
        lift = f"count / pageid_total * {pages.measured['total']} / context_total"
        weights = join_lookup_columns(
            contexts, ["pageid", "context"], pages.rows
        ).selectExpr("pageid", "context", f"log1p({lift}) * log1p(count) AS strength")
        joiner = SkewJoiner(materialize(weights.hint("rebalance", "pageid")), "context")

        random_vector = f"transform(sequence(1, {size}), n -> xxhash64({seed}, n, pageid) / pow(2, 63))"
        vectors, iteration_vectors = (
            pages.rows.selectExpr("pageid", f"{random_vector} AS vector"),
            [],
        )
        for _ in range(iterations):
            context_vectors = joiner.join(vectors.toDF("context", "vector"))
            vectors = materialize(
                _sum_and_normalize(context_vectors, col("strength"), size)
            )
            iteration_vectors.append(vectors)
        return keep(
            _sum_and_normalize(
                functools.reduce(DataFrame.union, iteration_vectors), lit(1.0), size
            )
        )


def _sum_and_normalize(df: DataFrame, weight: Column, size: int) -> DataFrame:
    sums = array(*(F.sum(weight * col("vector")[i]) for i in range(size)))
    norm = "greatest(sqrt(aggregate(sums, 0D, (sum, x) -> sum + x * x)), 1e-30)"
    unit_vector = f"zip_with(sums, array_repeat({norm}, {size}), (x, length) -> float(x / length))"
    return (
        df.groupBy("pageid")
        .agg(sums.alias("sums"))
        .selectExpr("pageid", f"{unit_vector} AS vector")
    )


def add_isolated_pages(embeddings: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add pages that never co-occur with another page, with a null vector and no similar pages."""
    pages = clicks.select(col("pageid_target").alias("pageid")).dropna().distinct()
    array_columns = {
        name: coalesce(name, array()) for name in ("similar_pages", "similarities")
    }
    return pages.join(embeddings, "pageid", "left").withColumns(array_columns)


@frees_scratch
def similar_pages(vectors: DataFrame, contexts: DataFrame, size: int = 5) -> DataFrame:
    """Add each page's `similar_pages` and their cosine `similarities`, most similar first.

    The search is approximate and scales linearly with site size. A page's candidates are its
    contexts and the adjacent pages when vectors are sorted by random signatures; the latter finds
    substitutes, which share contexts but never co-occur. A second pass refines the result using
    neighbours of neighbours (Dong et al., 2011).
    """
    dimensions = max((len(row.vector) for row in vectors.take(1)), default=2)
    signature_pairs = _find_candidate_pairs(vectors, dimensions)
    candidates = signature_pairs.union(contexts.select("pageid", "context"))
    first_hop = materialize(
        _top_k_neighbours(candidates, vectors, size).select("pageid", "other")
    )
    second_hop = SkewJoiner(first_hop, "other").join(first_hop.toDF("other", "further"))
    neighbours = (
        _top_k_neighbours(
            first_hop.union(second_hop.select("pageid", "further")), vectors, size
        )
        .groupBy("pageid")
        .agg(
            expr(
                "sort_array(collect_list(struct(rank_no, other, similarity))) AS nearest"
            )
        )
    )
    return vectors.join(neighbours, "pageid").selectExpr(
        "pageid",
        "vector",
        "nearest.other AS similar_pages",
        "nearest.similarity AS similarities",
    )


def _find_candidate_pairs(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Pair adjacent pages in several LSH signature orders. Each bit compares two coordinates."""
    rng = random.Random(0)
    coordinate_pairs = [
        rng.sample(range(dimensions), 2) for _ in range(_SORT_ORDERS * _SIGNATURE_BITS)
    ]

    @arrow_udf("array<bigint>")
    def compute_signatures(batch: pa.Array) -> pa.Array:
        matrix = batch.flatten().to_numpy().reshape(len(batch), dimensions)
        bits = np.greater(*(matrix[:, indices] for indices in zip(*coordinate_pairs)))
        packed_bits = bits.reshape(-1, _SIGNATURE_BITS) @ (
            1 << np.arange(_SIGNATURE_BITS)[::-1]
        )
        return pa.ListArray.from_arrays(
            _SORT_ORDERS * np.arange(len(batch) + 1), packed_bits
        )

    signatures = vectors.select(
        "pageid", compute_signatures("vector").alias("signatures")
    ).selectExpr("pageid", "posexplode_outer(signatures) AS (order_no, signature)")
    ordered = build_ordered_groups(
        signatures, ["order_no"], ["signature", "pageid"], costly=True
    )
    return ordered.with_windows(other=lead("pageid")).rows.select("pageid", "other")


def _top_k_neighbours(
    candidates: DataFrame, vectors: DataFrame, size: int
) -> DataFrame:
    """Return each page's `size` most similar candidates, treating pairs as undirected."""
    pairs = (
        candidates.where("pageid <> other")
        .selectExpr("least(pageid, other) AS low", "greatest(pageid, other) AS high")
        .distinct()
    )
    pairs = join_lookup_columns(materialize(pairs), ["low", "high"], vectors)
    similarity = least(_dot_product("low_vector", "high_vector"), lit(1.0)).alias(
        "similarity"
    )
    scored = pairs.select("low", "high", similarity).selectExpr(
        "stack(2, low, high, high, low) AS (pageid, other)", "similarity"
    )
    return get_top_n(scored, [desc("similarity"), "other"], size, ["pageid"])


def _dot_product(left_col: str, right_col: str) -> Column:
    """Compute the dot product in a vectorised UDF; a term-by-term expression is very slow."""

    @arrow_udf("double")
    def dot(left: pa.Array, right: pa.Array) -> pa.Array:
        terms = left.flatten().to_numpy() * right.flatten().to_numpy()
        return pa.array(
            terms.reshape(len(left), -1).cumsum(axis=1, dtype=np.float64)[:, -1]
        )

    return dot(left_col, right_col)
