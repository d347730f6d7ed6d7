"""Find the strongly connected components of the link graph, and flag those with no outgoing links.

Every page has a label, and label propagation finds its minimum *upstream* and *downstream* labels.
If the two match, the page belongs to the component of the page with that label. Linked pages that
differ on either value are in different components, so their link is dropped. The search then
repeats on the remaining links.

On most sites the home page's component contains nearly all pages. Pages near home are first merged
into it by a much cheaper breadth-first search, which traverses each link at most twice in each
direction.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from casetrail.graph.iteration import Edges, repeat_step, settle
from casetrail.operators.sitemap import listed_links
from casetrail.skew.joins import SkewJoiner, join_lookup_columns
from casetrail.sources.scratch import ScratchTable, frees_scratch, materialize

_DIRECTION_FILTERS = {
    "upstream": "is_self OR forwards",
    "downstream": "is_self OR NOT forwards",
}
_ENDPOINT_COLUMNS = ("source", "target")
_STEPS_PER_CHECKPOINT = 5

# Labels still changing after this many checkpoints indicate a long chain, so start pointer jumping.
_CHECKPOINTS_BEFORE_JUMPING = 3

# Depth limit for the search from home. More distant pages are handled by label propagation.
_HOME_WRITES, _HOME_STEPS_PER_WRITE = 2, 7


@frees_scratch
def page_groups(site_pages: DataFrame, home_page: int = 0) -> DataFrame:
    """Return each page's component id (the minimum page id), component size and `is_trap` flag.

    A trap is a component that has incoming links, has no outgoing links and excludes the home page.
    """

    def hash_label(page: str) -> Column:
        """Hash ids one-to-one. The home page gets the minimum label, as it reaches most pages."""
        return expr(f"xxhash64({page}) ^ xxhash64({home_page}L) ^ shiftleft(1L, 63)")

    def assign_label(page: str, is_near_col: str) -> Column:
        return hash_label(f"if({is_near_col}, {home_page}L, {page})")

    site_links = materialize(listed_links(site_pages).toDF(*_ENDPOINT_COLUMNS))
    near_home = _find_pages_near_home(
        site_links, site_pages.select("pageid"), home_page
    )
    pages = site_pages.join(near_home, "pageid", "left").select(
        assign_label("pageid", "is_near").alias("pageid"),
        F.col("pageid").alias("real_id"),
    )
    flagged = join_lookup_columns(site_links, _ENDPOINT_COLUMNS, near_home, "left")
    labelled = flagged.select(
        *(assign_label(col, f"{col}_is_near").alias(col) for col in _ENDPOINT_COLUMNS)
    )
    links = materialize(labelled.where("source <> target").distinct())
    members = materialize(
        pages.join(_components(links), "pageid", "left").withColumn(
            "root", coalesce("root", "pageid")
        )
    )
    boundary_endpoints = (
        join_lookup_columns(
            links, _ENDPOINT_COLUMNS, members.select("pageid", "root").distinct()
        )
        .where("source_root <> target_root")
        .selectExpr("stack(2, source_root, true, target_root, false) AS (root, leaves)")
    )
    is_trap = (
        f"count_if(NOT leaves) > 0 AND count_if(leaves OR real_id = {home_page}) = 0"
    )
    component_stats = (
        members.unionByName(boundary_endpoints, allowMissingColumns=True)
        .groupBy("root")
        .agg(
            expr("min(real_id) AS group_id"),
            expr("count(real_id) AS group_size"),
            expr(f"{is_trap} AS is_trap"),
        )
    )
    enriched = SkewJoiner(members, "root").join(component_stats)
    return enriched.selectExpr("real_id AS pageid", "group_id", "group_size", "is_trap")


@frees_scratch
def _find_pages_near_home(
    links: DataFrame, pages: DataFrame, home_page: int
) -> DataFrame:
    """Return pages with paths both to and from home within the depth limit, flagged `is_near`.

    `ways` is a bitmask with one bit for the forward search and one for the backward search.
    """
    bidirectional = links.selectExpr("stack(2, source, target, 1, target, source, 2)")
    pages = pages.distinct().withColumn("way", lit(3))
    edges = Edges(bidirectional.toDF("pageid", "receiver", "way"), pages)
    mask = expr("bit_or(ways & way) AS ways")
    changed = expr("bit_or(ways & way) > max(if(is_self, ways, 0)) AS moved")

    def step(state: DataFrame) -> DataFrame:
        return edges.gather(
            state, mask, changed, only="is_self OR (moved AND ways & way > 0)"
        )

    state = pages.where(F.col("pageid") == home_page).selectExpr(
        "pageid", "3 ways", "true moved"
    )
    for _ in range(_HOME_WRITES):
        checkpoint = ScratchTable(
            repeat_step(step, _HOME_STEPS_PER_WRITE)(state), moved=F.max("moved")
        )
        state = checkpoint.rows
        if not checkpoint.measured["moved"]:
            break
    return state.where("ways = 3").selectExpr("pageid", "true AS is_near")


def _components(links: DataFrame) -> DataFrame:
    """Return pages with their component's `root` label. Omitted pages are singleton components."""
    components = None
    while True:
        labels = _propagate_min_labels(links)
        assigned = labels.where("upstream = downstream").selectExpr(
            "pageid", "upstream AS root"
        )
        components = (
            assigned if components is None else components.unionByName(assigned)
        )
        unassigned = labels.where("upstream <> downstream").selectExpr(
            "pageid", "struct(upstream, downstream) AS labels"
        )
        same_label_links = join_lookup_columns(
            links, _ENDPOINT_COLUMNS, unassigned
        ).where("source_labels = target_labels")
        remaining = ScratchTable(
            same_label_links.select(*_ENDPOINT_COLUMNS), links=count("*")
        )
        if not remaining.measured["links"]:
            return components
        links = remaining.rows


def _propagate_min_labels(links: DataFrame) -> DataFrame:
    bidirectional = links.selectExpr(
        "stack(2, source, target, true, target, source, false)"
    )
    bidirectional = bidirectional.toDF("pageid", "receiver", "forwards")
    edges = Edges(bidirectional, bidirectional.select("pageid").distinct())
    min_labels = {
        name: f"min({name}) FILTER (WHERE {predicate})"
        for name, predicate in _DIRECTION_FILTERS.items()
    }
    changed = " OR ".join(
        f"{min_labels[name]} < max({name}) FILTER (WHERE is_self)"
        for name in min_labels
    )
    aggregates = [
        expr(sql).alias(name) for name, sql in (min_labels | {"moved": changed}).items()
    ]
    propagate = repeat_step(
        lambda state: edges.gather(state, *aggregates), _STEPS_PER_CHECKPOINT
    )
    checkpoint_counter = itertools.count()

    def step(state: DataFrame) -> DataFrame:
        return propagate(
            state
            if next(checkpoint_counter) < _CHECKPOINTS_BEFORE_JUMPING
            else _jump_label_pointers(state)
        )

    initial_state = edges.pages.selectExpr(
        "pageid", *(f"pageid AS {n}" for n in min_labels)
    )
    return settle(initial_state, step, "moved")


def _jump_label_pointers(state: DataFrame) -> DataFrame:
    """Replace each label with that of the page it points to, doubling the propagation distance."""
    joined = join_lookup_columns(state, list(_DIRECTION_FILTERS), state)
    return joined.selectExpr(
        "pageid", *(f"{name}_{name} AS {name}" for name in _DIRECTION_FILTERS)
    )
