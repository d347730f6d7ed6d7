"""Community detection on the page transition graph.

Uses affinity clustering (Bateni et al., 2017). Every page starts as a singleton community. At each
level, all communities simultaneously merge with their highest-affinity neighbour, provided they
share more transitions than expected by chance. A community whose transitions are mostly internal
represents a topic and stops initiating merges. This keeps communities small on a site of any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    expr,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from casetrail.graph.iteration import repeat_step, settle
from casetrail.operators.flows import filter_complete_transitions
from casetrail.skew.joins import SkewJoiner, join_lookup_columns
from casetrail.sources.scratch import ScratchTable, frees_scratch, materialize

_ENDPOINT_COLUMNS = ["community", "other"]
_JUMPS_PER_CHECKPOINT = 2


@frees_scratch
def page_communities(clicks: DataFrame, cohesive_share: float = 2 / 3) -> DataFrame:
    """Return each page's `community_id` (the minimum page id), community size and cohesion.

    `cohesion` is the fraction of a community's transition endpoints that belong to internal
    transitions, excluding reloads. A community whose cohesion reaches `cohesive_share` initiates
    no merges, though others may merge into it.
    """
    # Emit each transition in both directions. Reloads register the page but add no weight.
    transitions = ScratchTable(
        filter_complete_transitions(clicks)
        .selectExpr(
            "stack(2, pageid_origin, pageid_target, pageid_target, pageid_origin)"
        )
        .toDF("community", "other")
        .groupBy("community", "other")
        .agg(expr("count_if(community <> other) AS weight")),
        total=expr("coalesce(sum(weight), 0)"),
    )
    edges = transitions.rows
    members = edges.selectExpr("community AS pageid", "community").distinct()
    while True:
        partners = ScratchTable(
            _select_merge_partners(
                edges, transitions.measured["total"], cohesive_share
            ),
            joining=expr("count_if(partner <> community)"),
        )
        if not partners.measured["joining"]:
            break
        roots = settle(
            partners.rows,
            repeat_step(_jump_partner_pointers, _JUMPS_PER_CHECKPOINT),
            "moved",
        )
        members = materialize(_relabel_communities(members, ["community"], roots))
        edges = materialize(
            _relabel_communities(edges, _ENDPOINT_COLUMNS, roots)
            .groupBy(*_ENDPOINT_COLUMNS)
            .agg(expr("sum(weight) AS weight"))
        )

    sizes = members.groupBy("community").agg(
        expr("min(pageid) AS community_id"), expr("count(*) AS community_size")
    )
    enriched = SkewJoiner(members, "community").join(
        sizes.join(partners.rows, "community")
    )
    return enriched.select("pageid", "community_id", "community_size", "cohesion")


def _select_merge_partners(
    edges: DataFrame, total_weight: int, cohesive_share: float
) -> DataFrame:
    """Return each community's `cohesion` and merge `partner` (itself if none qualifies).

    Affinity is normalized by the traffic of both communities so that hubs do not dominate.
    """
    community_stats = edges.groupBy("community").agg(
        expr("double(sum(weight)) AS traffic"),
        expr(
            "try_divide(sum(if(community = other, weight, 0)), sum(weight)) AS cohesion"
        ),
    )
    traffic_product = expr("community_traffic * other_traffic")
    affinity = try_divide("weight", sqrt(traffic_product))
    exceeds_expected = col("weight") * float(total_weight) > traffic_product
    can_merge = expr(f"community_cohesion < {cohesive_share} AND other <> community")
    sort_key = when(
        can_merge & exceeds_expected, struct(affinity, bitwise_not("other"))
    )
    return (
        join_lookup_columns(edges, _ENDPOINT_COLUMNS, community_stats)
        .groupBy("community")
        .agg(
            coalesce(max_by("other", sort_key), "community").alias("partner"),
            F.max("community_cohesion").alias("cohesion"),
        )
    )


def _jump_partner_pointers(partners: DataFrame) -> DataFrame:
    """Apply one pointer-jumping step. Mutual partners use the smaller id as their root."""
    next_partners = partners.selectExpr("community AS partner", "partner AS further")
    root_sql = "if(further = community, least(community, partner), further)"
    return (
        SkewJoiner(partners, "partner", costly=True)
        .join(next_partners)
        .selectExpr(
            "community", f"{root_sql} AS partner", f"{root_sql} <> partner AS moved"
        )
    )


def _relabel_communities(
    df: DataFrame, columns: list[str], roots: DataFrame
) -> DataFrame:
    """Replace the community ids in `columns` with their root ids after merging."""
    joined = join_lookup_columns(df, columns, roots.select("community", "partner"))
    new_labels = {column: col(f"{column}_partner") for column in columns}
    return joined.withColumns(new_labels).select(df.columns)
