"""Cluster the long tail of rare paths into families, each with a representative path.

Paths are compared by the Jaccard similarity of their page sets. MinHash bands (Broder, 1997) hash
similar paths to the same LSH buckets, and paths in larger buckets get a higher typicality score.
A path is compared only with the highest-scoring path in each of its buckets, so the cost stays
linear regardless of bucket size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    col,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from casetrail.functions.sequences import path_text
from casetrail.operators.frequency import count_paths
from casetrail.skew.joins import SkewJoiner
from casetrail.sources.scratch import frees_scratch, materialize

# The number of MinHash values in each band. Narrow bands favour recall; wide ones favour precision.
_BAND_WIDTHS = (1, 1, 1, 1, 2, 2, 2, 2, 3, 3)


@frees_scratch
def path_families(
    paths: DataFrame, rare_below: int = 10, min_similarity: float = 0.4
) -> DataFrame:
    """Assign each path seen fewer than `rare_below` times to a cluster.

    `typical_text` is the cluster's representative member, and the path's `similarity` to it is at
    least `min_similarity`. `cluster_size` counts the cluster's distinct paths. An unmatched path
    forms a singleton cluster.
    """
    # Materialize to make the ids stable. They act as surrogate keys for paths in large shuffles.
    rare_paths = materialize(
        count_paths(paths)
        .where(col("path_count") < rare_below)
        .withColumns(
            {"id": monotonically_increasing_id(), "buckets": _lsh_buckets("path")}
        )
    )
    assignments = materialize(
        _place(rare_paths, _assign_centres(rare_paths, min_similarity))
    )
    clusters = (
        assignments.groupBy("centre")
        .agg(expr("count(*) AS cluster_size"))
        .join(rare_paths.selectExpr("id AS centre", "path AS typical"), "centre")
    )
    cluster_members = SkewJoiner(assignments, "centre").join(clusters)
    return rare_paths.join(cluster_members, "id").select(
        path_text().alias("path_text"),
        "path_count",
        md5(path_text("typical")).alias("cluster_id"),
        path_text("typical").alias("typical_text"),
        _jaccard_similarity("path", "typical").alias("similarity"),
        "cluster_size",
    )


def _jaccard_similarity(left_col: str, right_col: str) -> Column:
    return size(array_intersect(left_col, right_col)) / size(
        array_union(left_col, right_col)
    )


def _lsh_buckets(pages: str) -> Column:
    """Return a path's LSH bucket for each band."""

    def min_hash(band: int, hash_index: int) -> Column:
        return expr(
            f"array_min(transform({pages}, page -> xxhash64({band}, {hash_index}, page)))"
        )

    bands = [
        xxhash64(
            lit(band), *(min_hash(band, hash_index) for hash_index in range(width))
        )
        for band, width in enumerate(_BAND_WIDTHS)
    ]
    return array(*bands)


def _select_bucket_centres(rare_paths: DataFrame) -> DataFrame:
    """Select the path with the highest `typicality` as the `centre` of each multi-path `bucket`."""
    members = rare_paths.selectExpr("id", "path_count", "explode(buckets) AS bucket")
    bucket_counts = (
        members.groupBy("bucket")
        .agg(expr("sum(path_count) AS crowd"))
        .where("crowd > 1")
    )
    scores = (
        SkewJoiner(members, "bucket")
        .join(bucket_counts)
        .groupBy("id")
        .agg(expr("sum(bigint(1000 * ln(crowd))) AS points"))
    )
    # A fraction derived from the path's hash breaks ties deterministically.
    scored = rare_paths.join(scores, "id").selectExpr(
        "id", "points + hash(path) / 1e10 AS typicality", "explode(buckets) AS bucket"
    )
    centres = scored.groupBy("bucket").agg(
        expr("max_by(id, typicality) AS centre"),
        expr("max(typicality) AS typicality"),
        expr("count(*) > 1 AS is_shared"),
    )
    return centres.where("is_shared")


def _assign_centres(rare_paths: DataFrame, min_similarity: float) -> DataFrame:
    """Assign each path the highest-scoring `centre` of its buckets that meets `min_similarity`."""
    centres = _select_bucket_centres(rare_paths).join(
        rare_paths.selectExpr("id AS centre", "path AS lead"), "centre"
    )
    return (
        SkewJoiner(
            rare_paths.selectExpr("id", "path", "explode(buckets) AS bucket"), "bucket"
        )
        .join(centres)
        .where(_jaccard_similarity("path", "lead") >= min_similarity)
        .groupBy("id")
        .agg(expr("max_by(centre, typicality) AS centre"))
    )


def _place(rare_paths: DataFrame, assignments: DataFrame) -> DataFrame:
    """Resolve each path's final `centre`. Chosen centres and unassigned paths map to themselves."""
    return (
        rare_paths.selectExpr("id", "id AS centre", "0 AS precedence")
        .union(assignments.selectExpr("stack(2, id, centre, 1, centre, centre, 2)"))
        .groupBy("id")
        .agg(expr("max_by(centre, precedence) AS centre"))
    )
