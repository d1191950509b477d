"""Recover all links that star edges miss: members of a star that are similar to each other but not to its centre.

Such members are mostly edited copies of one template, so the shingles they all share do not help to identify
similar pairs. The search uses their differences from the template instead:

1. Prune members with too few cross-component (`foreign`) shingles, i.e. those that also occur in another component.
2. Merge stars that share a member into a cluster (`cloud`), so each text is processed once. The cluster's template is
   the set of shingles found in most members, and a member's `deviations` are its symmetric difference with it.
3. Two members are similar if and only if their scaled deviation overlap reaches the sum of their overlap requirements
   (`need`). All pairs that require no overlap are therefore connected through the member with the lowest `need`.
4. Any other similar pair shares one of the rarest deviations of both (prefix filtering; Chaudhuri et al., 2006). Each
   such deviation becomes a new bucket, whose star is centred on the member with the lowest `need`.
5. Only if such a star still spans components, compare each member outside its largest component with the other
   members, in tiles of bounded size.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    shiftleft,
    struct,
    xxhash64,
)

from songpost.llm.components import connected_components, with_component_id
from songpost.llm.tables import Store
from songpost.operators.relational import join_lookup

# Approximate limits on the members and deviations per block. A tile holds two blocks of a star's members.
BLOCK_MEMBERS = 1024
BLOCK_DEVIATIONS = 100_000


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard similarity threshold, evaluated with integer arithmetic."""

    similarity: Fraction

    @property
    def _scale(self) -> int:
        return self.similarity.numerator + self.similarity.denominator

    def reached(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return overlap * self._scale >= total_size * self.similarity.numerator

    def need(self, size: Column, n_foreign: Column, n_deviations: Column) -> Column:
        """Return a set's overlap requirement: its term in the `reached` inequality, rewritten for deviations.

        The intersection size of two sets is half the sum of `n_foreign - n_deviations`, plus their shared deviations.
        """
        return 2 * self.similarity.numerator * size - self._scale * (
            n_foreign - n_deviations
        )

    def covered(
        self, overlap: Column | np.ndarray, requirement: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether two sets meet the threshold, given their shared deviation count and their summed `need`."""
        return 2 * self._scale * overlap >= requirement

    def fewest_shared(
        self, min_requirement: str, size: str, in_template: str
    ) -> Column:
        """Return a lower bound on the deviations a set shares with any similar set.

        This is the tighter of two bounds, one from the smallest possible summed `need` and one from the set's size.
        """
        requirement_bound = (
            f"({min_requirement} + {2 * self._scale - 1}) DIV {2 * self._scale}"
        )
        num, denom = self.similarity.as_integer_ratio()
        return expr(
            f"greatest({requirement_bound}, ({size} * {num} + {denom - 1}) DIV {denom} - {in_template})"
        )


def find_member_links(
    stars: DataFrame,
    shingles_df: DataFrame,
    groups: DataFrame,
    threshold: JaccardThreshold,
    store: Store,
) -> DataFrame:
    """Return enough edges between the components in `groups` to connect any two similar members of the same star.

    `stars` has `doc_id` and `centre` columns. `shingles_df` has the `shingles` of each text of a `doc_id`.
    """
    unresolved = store(_filter_cross_component_stars(with_component_id(stars, groups)))
    unresolved_shingles = join_lookup(
        shingles_df, unresolved.drop("centre").distinct(), ["doc_id"], "inner"
    )
    candidates = store(_find_cross_component_shingles(unresolved_shingles, threshold))
    if candidates.isEmpty():
        return groups.limit(0)
    links = join_lookup(
        unresolved.select("doc_id", "centre"),
        candidates.select("doc_id"),
        ["doc_id"],
        "left_semi",
    )
    clusters = connected_components(links, store).toDF("doc_id", "cloud")
    clustered = join_lookup(candidates, clusters, ["doc_id"]).withColumn(
        "cloud", coalesce("cloud", "doc_id")
    )
    members = store(_compute_template_deviations(store(clustered), threshold))

    leaders = members.groupBy("cloud").agg(
        F.min(struct("need", "member")).alias("leader")
    )
    with_leader = join_lookup(members, leaders, ["cloud"], "inner")
    new_stars = store(_deviation_stars(with_leader, threshold))
    edges = (
        new_stars.union(with_leader.select("member", "leader.member"))
        .filter("member != centre")
        .distinct()
    )
    merged_groups = connected_components(
        _verify_component_links(edges, members, threshold), store
    )
    return merged_groups.union(
        _find_remaining_links(new_stars, members, merged_groups, threshold, store)
    )


def _find_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` that occur in more than one component."""
    spans = rows.groupBy(key).agg(
        (F.min("component_id") != F.max("component_id")).alias("spans")
    )
    return spans.filter("spans").select(key)


def _filter_cross_component_stars(members: DataFrame) -> DataFrame:
    return join_lookup(
        members, _find_cross_component_keys(members, "centre"), ["centre"], "left_semi"
    )


def _find_cross_component_shingles(
    shingles_df: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Collect each set's shingles that also occur in another component, dropping sets with too few to match.

    `member` distinguishes the texts of rows that share an id.
    """
    members = shingles_df.withColumns(
        {
            "member": xxhash64("doc_id", "shingles"),
            "size": F.size("shingles").cast("long"),
        }
    )
    keys = ("doc_id", "member", "size", "component_id")
    exploded = members.select(*keys, explode("shingles").alias("shingle"))
    shared = join_lookup(
        exploded,
        _find_cross_component_keys(exploded, "shingle"),
        ["shingle"],
        "left_semi",
    )
    aggregated = shared.groupBy(*keys).agg(
        count("*").alias("n_foreign"), collect_list("shingle").alias("foreign")
    )
    return aggregated.filter(
        threshold.reached(col("n_foreign"), col("size") + col("n_foreign"))
    )


def _compute_template_deviations(
    members: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Compute each member's `deviations` from its cluster's template and its overlap requirement, `need`.

    A template has fewer than twice as many shingles as the average member of its cluster.
    """
    frequencies = (
        members.select("cloud", explode("foreign").alias("shingle"))
        .groupBy("cloud", "shingle")
        .count()
    )
    cluster_sizes = (
        members.groupBy("cloud").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    by_cluster = join_lookup(frequencies, cluster_sizes, ["cloud"], "inner").groupBy(
        "cloud"
    )
    templates = by_cluster.agg(
        collect_list(expr("IF(2 * count > crowd, shingle, NULL)")).alias("template")
    )
    diffs = join_lookup(members, templates, ["cloud"], "inner").withColumn(
        "added", array_except("foreign", "template")
    )
    diffs = diffs.withColumn(
        "deviations", concat("added", array_except("template", "foreign"))
    )
    return diffs.select(
        *("cloud", "member", "component_id", "size", "deviations"),
        F.size("deviations").alias("n_deviations"),
        (col("n_foreign") - F.size("added")).alias("in_template"),
        threshold.need(col("size"), col("n_foreign"), F.size("deviations")).alias(
            "need"
        ),
    )


def _deviation_stars(members: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return the distinct edges from each `member` to the `centre` of its rarest deviations, including self-loops."""
    min_overlap = greatest(
        threshold.fewest_shared("need + leader.need", "size", "in_template"), lit(1)
    )
    with_prefix = members.withColumn(
        "prefix", col("n_deviations") - min_overlap + 1
    ).filter("prefix > 0")
    bucket_keys = ["cloud", "deviation"]
    exploded = with_prefix.select(
        "cloud", "member", "need", "prefix", explode("deviations").alias("deviation")
    )
    with_counts = join_lookup(
        exploded, exploded.groupBy(bucket_keys).count(), bucket_keys, "inner"
    )
    frequency_rank = row_number().over(
        Window.partitionBy("member").orderBy("count", "deviation")
    )
    prefixes = with_counts.withColumn("rarity", frequency_rank).filter(
        "rarity <= prefix AND count > 1"
    )
    centres = prefixes.groupBy(bucket_keys).agg(
        F.min(struct("need", "member"))["member"].alias("centre")
    )
    return (
        join_lookup(prefixes, centres, bucket_keys, "inner")
        .select("member", "centre")
        .distinct()
    )


def _verify_component_links(
    edges: DataFrame, members: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the component id pairs of the cross-component edges that meet the similarity threshold."""
    vertices = members.select("member", "component_id", "need", "deviations")
    centres = vertices.toDF(
        "centre", "centre_component", "centre_need", "centre_deviations"
    )
    pairs = join_lookup(
        join_lookup(edges, vertices, ["member"], "inner"), centres, ["centre"], "inner"
    )
    overlap = F.size(array_intersect("deviations", "centre_deviations")).cast("long")
    is_match = expr("component_id != centre_component") & threshold.covered(
        overlap, expr("need + centre_need")
    )
    return pairs.filter(is_match).select("component_id", "centre_component")


def _find_remaining_links(
    stars: DataFrame,
    members: DataFrame,
    merged_groups: DataFrame,
    threshold: JaccardThreshold,
    store: Store,
) -> DataFrame:
    """Find links within the stars that still span multiple components after applying `merged_groups`."""

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile_members(tile, threshold)

    regrouped = with_component_id(
        members.selectExpr("member", "n_deviations", "component_id AS doc_id"),
        merged_groups,
    )
    unresolved = store(
        _filter_cross_component_stars(
            join_lookup(stars, regrouped.drop("doc_id"), ["member"], "inner")
        )
    )
    tiles = join_lookup(
        _tiles(unresolved),
        members.select("member", "need", "deviations"),
        ["member"],
        "inner",
    )
    tiles = tiles.select(
        "centre", "tile", col("component_id").cast("long"), "need", "deviations"
    )
    return tiles.groupBy("centre", "tile").applyInArrow(
        link_tile, "one long, other long"
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each star's members into blocks and replicate them to each `tile` (block pair) they belong to.

    The star's largest component gets dedicated blocks that are never paired with each other, so the cost of a huge
    group of near duplicates is linear in its size. Pairs within any other block are compared in the tiles that it
    shares with those dedicated blocks.
    """

    def count_blocks(n_members: Column, n_deviations: Column) -> Column:
        return ceil(
            greatest(n_members / BLOCK_MEMBERS, n_deviations / BLOCK_DEVIATIONS)
        )

    size_aggs = count("*").alias("n"), F.sum("n_deviations").alias("load")
    component_sizes = members.groupBy("centre", "component_id").agg(*size_aggs)
    star_sizes = component_sizes.groupBy("centre").agg(
        F.max(struct("n", "load", "component_id")).alias("main"),
        F.sum("n").alias("n"),
        F.sum("load").alias("load"),
    )
    layouts = star_sizes.select(
        "centre",
        col("main.component_id").alias("main_id"),
        count_blocks(col("main.n"), col("main.load")).alias("main_blocks"),
        count_blocks(expr("n - main.n"), expr("load - main.load")).alias(
            "stray_blocks"
        ),
    )
    assignments = join_lookup(members, layouts, ["centre"], "inner").selectExpr(
        "*",
        "IF(component_id = main_id, stray_blocks + pmod(member, main_blocks), pmod(member, stray_blocks)) AS block",
        "explode(sequence(0, stray_blocks + IF(component_id = main_id, 0, main_blocks) - 1)) AS partner",
    )
    tile_id = shiftleft(least("block", "partner"), 32) + greatest("block", "partner")
    return assignments.filter("block != partner").withColumn("tile", tile_id)


def _link_tile_members(tile: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    """Compare each member with all subsequent members and return only the edges that merge two components.

    The largest component is sorted last, so its members never have to act as the centre.
    """
    _, inverse, component_sizes = np.unique(
        tile["component_id"].to_numpy(), return_inverse=True, return_counts=True
    )
    tile = tile.take(np.lexsort((inverse, component_sizes[inverse])))
    deviation_lists = tile["deviations"].combine_chunks()
    offsets = np.cumsum([0, *deviation_lists.value_lengths().to_pylist()])
    vocabulary, deviations = np.unique(
        deviation_lists.flatten().to_numpy(), return_inverse=True
    )
    required = tile["need"].to_numpy()
    components = tile["component_id"].to_numpy().copy()
    src_ids, dst_ids = [], []
    for centre in range(len(tile) - 1):
        rest = slice(centre + 1, len(tile))
        unlinked = components[rest] != components[centre]
        if not unlinked.any():
            break
        in_centre = np.zeros(len(vocabulary), np.int64)
        in_centre[deviations[offsets[centre] : offsets[centre + 1]]] = 1
        overlap = np.add.reduceat(
            in_centre[deviations[offsets[centre + 1] :]],
            offsets[rest] - offsets[centre + 1],
        )
        matched = np.unique(
            components[rest][
                unlinked & threshold.covered(overlap, required[centre] + required[rest])
            ]
        )
        src_ids += [components[centre]] * len(matched)
        dst_ids += matched.tolist()
        components[np.isin(components, matched)] = components[centre]
    return pa.table(
        {"one": pa.array(src_ids, pa.int64()), "other": pa.array(dst_ids, pa.int64())}
    )
