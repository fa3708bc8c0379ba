"""Distributed chosen-path similarity join that finds connected components of similar sets.

1. Assign every set to the top node of each tree. Only ids are shuffled, and a node is skipped if
   its members already belong to one component.
2. For each remaining node, a task traverses the subtree and compares the sketches in its leaves.
3. Join each distinct candidate group to its full shingle sets to verify it. Only the edges needed
   for connectivity are kept, never all pairs.
4. Search a node that is too large for one task in slices, then expand it one more level in Spark.

Branching cannot split a *crowd* (a large cluster of near duplicates), so crowds are removed from
the trees. A pre-pass over a few trees, split into small slices, connects each crowd first. Any set
that then shares a node with a crowd is compared with the entire crowd, unless an upper bound
computed from its shingles proves that no member can reach the threshold.

Branching also cannot split a *family* (documents from one template, which are similar but mostly
not linked). Their large leaves are merged across all trees and removed as well. Each family is then
joined once, exactly: as one group if it is small, otherwise on its rarest shingles
(``prefix_filter``).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.llm.arrays import sizes_to_offsets
from termtally.llm.chosen_path import ChosenPathForest
from termtally.llm.components import connected_components
from termtally.llm.frames import (
    Store,
    arrow_schema,
    skew_safe_left_join,
    select_as,
    rebatch_by_group,
)
from termtally.llm.minhash import SKETCH_SIZE, make_jaccard_comparator, find_clusters
from termtally.llm.prefix_filter import build_prefix_blocks

LINKS = "a bigint, b bigint"
SCOUTING_TREES = 4
LEAST_SETS_PER_TASK = 8


@dataclass(frozen=True)
class TaskLimits:
    """Per-task size limits. They affect how work is distributed, not what is searched.

    Attributes:
        shingles: maximum total number of shingles in one node or slice.
        sets: maximum number of sets in one node.
        slice: maximum number of sets in one slice of a pre-pass node or of a crowd.
        crowd: number of sets above which one component in a node is treated as a crowd, and a
            leaf as a family.
    """

    shingles: int = 2 << 20
    sets: int = 1024
    slice: int = 48
    crowd: int = 192

    def n_slices(self, max_sets: int) -> Column:
        """Return an aggregate for the number of tasks that a group of sets needs.

        Up to ``LEAST_SETS_PER_TASK`` sets fit the shingle limit regardless of their size.
        """
        weight = F.least(
            F.col("n_shingles") / self.shingles, F.lit(1 / LEAST_SETS_PER_TASK)
        )
        return F.ceil(F.greatest(F.sum(weight), F.count("*") / max_sets))


def with_component_root(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each set's component, defaulting to its own id if it has no edges."""
    joined = sets.join(roots.hint("merge"), "id", "left")
    return joined.withColumn("root", F.coalesce("root", "id"))


def _decode_sketches(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint16).reshape(
        -1, SKETCH_SIZE
    )


@dataclass(frozen=True)
class SimilarityJoin:
    """Set similarity self-join. A *member* is one set in one node: ``node, id, n_shingles, root``.

    Attributes:
        sets: DataFrame of ``id``, ``n_shingles`` and ``sketch``.
        shingles_of: adds the full ``shingles`` to a DataFrame of distinct ids.
        keep: materializes an intermediate DataFrame.
    """

    sets: DataFrame
    shingles_of: Callable[[DataFrame], DataFrame]
    forest: ChosenPathForest
    limits: TaskLimits
    keep: Store

    def components(self) -> DataFrame:
        """Return each linked set's ``id`` with the ``root`` of its connected component."""
        prepass_members = self._branch(
            self.sets.withColumn("root", F.col("id")), SCOUTING_TREES
        )
        edges = self._confirm(
            self._search(self._slice(prepass_members, self.limits.slice), math.inf)
        )
        roots = connected_components(self.keep(edges), self.keep)
        pending = self.sets
        while True:
            members, crowd_groups = self._without_crowds(
                self._branch(with_component_root(pending, roots))
            )
            sliced = self._slice(members, self.limits.sets)
            groups = self._search(sliced, self.limits.crowd)
            oversized = sliced.filter("n_slices > 1").select("node", "id")
            if not groups.filter("is_large").isEmpty():
                families = self._families(groups.filter("is_large"))
                other_groups = self._beyond(
                    families, groups.filter("NOT is_large"), "group"
                )
                groups = self.keep(
                    other_groups.union(
                        self._within(with_component_root(families, roots))
                    )
                )
                oversized = self.keep(self._beyond(families, oversized, "node"))
            groups = groups.select("group", "id")
            edges = self._confirm(
                groups
                if crowd_groups is None
                else groups.union(self.keep(crowd_groups))
            )
            roots = connected_components(self.keep(edges.union(roots)), self.keep)
            if oversized.isEmpty():
                return roots
            pending = oversized.join(self.sets.hint("merge"), "id")

    def _branch(self, sets: DataFrame, n_trees: int | None = None) -> DataFrame:
        """Assign sets to the children of their ``node``, or to top nodes if they have none."""
        forest = self.forest

        def assign_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if "node" in batch.schema.names:
                    nodes = forest.children(
                        batch["node"].to_numpy(), _decode_sketches(batch)
                    )
                else:
                    nodes = forest.top_nodes(_decode_sketches(batch), n_trees)
                row_indices = np.arange(nodes.size) // nodes.shape[1]
                replicated = batch.select(["id", "n_shingles", "root"]).take(
                    row_indices
                )
                yield replicated.append_column("node", pa.array(nodes.ravel()))

        ddl = "id bigint, n_shingles bigint, root bigint, node bigint"
        return self.keep(sets.mapInArrow(assign_nodes, ddl))

    def _slice(self, members: DataFrame, max_sets: int) -> DataFrame:
        """Hash-partition each node that spans multiple components into task-sized slices."""
        node_stats = members.groupBy("node").agg(
            (F.min("root") < F.max("root")).alias("mixed"),
            self.limits.n_slices(max_sets).alias("n_slices"),
        )
        unresolved = self.keep(node_stats.filter("mixed").drop("mixed"))
        sliced = skew_safe_left_join(
            members, unresolved, ["node"], by=F.col("id")
        ).filter("n_slices > 0")
        return self.keep(
            sliced.withColumn("slice", F.pmod(F.xxhash64("node", "id"), "n_slices"))
        )

    def _search(self, sliced: DataFrame, max_leaf_size: float) -> DataFrame:
        """Return a row per ``id`` in each distinct candidate ``group`` that could add an edge.

        Candidates are found by comparing sketches. A leaf above ``max_leaf_size`` is emitted
        unfiltered and flagged ``is_large``, and its parts from all slices form one group.
        """
        forest = self.forest
        ddl = "leaf bigint, ids array<bigint>"
        schema = arrow_schema(ddl)

        def iter_candidate_groups(node: pa.RecordBatch) -> Iterator[dict]:
            ids = node["id"].to_numpy()
            roots = node["root"].to_numpy()
            sketches = _decode_sketches(node)
            for leaf, members in forest.leaves(node["node"][0].as_py(), sketches):
                if len(members) > max_leaf_size:
                    yield {"leaf": leaf, "ids": ids[members]}
                else:
                    candidates = forest.candidate_groups(sketches, members)
                    yield from (
                        {"ids": np.sort(ids[idx])}
                        for idx in candidates
                        if np.ptp(roots[idx])
                    )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, sizes in rebatch_by_group(batches, "node", "slice"):
                nodes = map(batch.slice, sizes_to_offsets(sizes), sizes)
                candidates = [
                    group for node in nodes for group in iter_candidate_groups(node)
                ]
                yield pa.RecordBatch.from_pylist(candidates, schema)

        sketches = self.sets.select("id", "sketch").hint("merge")
        members = sliced.select("node", "slice", "id", "root").join(sketches, "id")
        partitioned = members.repartition("node", "slice").sortWithinPartitions(
            "node", "slice"
        )
        groups = partitioned.mapInArrow(search_partition, ddl).distinct()
        leaf = F.col("leaf")
        group = F.coalesce(leaf, F.xxhash64("ids"))
        is_large = leaf.isNotNull()
        return self.keep(
            select_as(groups, group=group, id=F.explode("ids"), is_large=is_large)
        )

    def _confirm(self, groups: DataFrame) -> DataFrame:
        """Verify candidate groups on their full sets and return edges that span each cluster."""
        threshold = self.forest.threshold
        schema = arrow_schema(LINKS)

        def verify_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, sizes in rebatch_by_group(batches, "group"):
                ids = batch["id"].to_numpy()
                edges = {"a": [], "b": []}
                sets = batch["shingles"].to_numpy(zero_copy_only=False)
                for start, size in zip(sizes_to_offsets(sizes), sizes):
                    for cluster in find_clusters(
                        size, make_jaccard_comparator(sets[start:][:size], threshold)
                    ):
                        min_id, *other_ids = sorted(ids[start + cluster].tolist())
                        edges["a"] += other_ids
                        edges["b"] += [min_id] * len(other_ids)
                yield pa.record_batch(edges, schema)

        with_shingles = groups.join(
            self.shingles_of(groups.select("id").distinct()).hint("merge"), "id"
        )
        partitioned = with_shingles.repartition("group").sortWithinPartitions("group")
        return partitioned.mapInArrow(verify_partition, LINKS).distinct()

    def _without_crowds(self, members: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the non-crowd members and any candidate groups that compare them with crowds."""
        size = self.limits.n_slices(self.limits.crowd).alias("size")
        crowds = (
            members.filter("root != id")
            .groupBy("node", "root")
            .agg(size)
            .filter("size > 1")
        )
        # Remove only the largest crowd per node. Others are removed from any child nodes they reach.
        largest_crowd = F.max(F.struct("size", "root"))["root"].alias("crowd")
        crowd_nodes = self.keep(crowds.groupBy("node").agg(largest_crowd))
        if crowd_nodes.isEmpty():
            return members, None
        members = skew_safe_left_join(members, crowd_nodes, ["node"], by=F.col("id"))
        in_crowd = F.col("root").eqNullSafe(F.col("crowd"))
        join_sides = (
            members.select("crowd", "id", in_crowd.alias("inside")).dropna().distinct()
        )
        crowd_groups = self._duels(
            self.keep(self._within_reach(self.keep(join_sides))), self.limits.slice
        )
        return members.filter(~in_crowd).drop("crowd"), crowd_groups

    def _within_reach(self, join_sides: DataFrame) -> DataFrame:
        """Prune candidates that cannot match any member of a crowd, keeping all crowd members.

        A set's intersection with one member is at most its intersection with the union of all
        members, and every member has at least the minimum size. This gives an upper bound on the
        Jaccard similarity in linear time.
        """
        shingles = self.shingles_of(join_sides.select("id").distinct()).hint("merge")
        sets = self.keep(
            join_sides.join(shingles, "id").withColumn("size", F.size("shingles"))
        )
        exploded = sets.select(
            "crowd", "id", "inside", "size", F.explode("shingles").alias("shingle")
        )
        min_size = F.min("size").alias("least")
        crowd_shingles = self.keep(
            exploded.filter("inside").groupBy("crowd", "shingle").agg(min_size)
        )
        joined = skew_safe_left_join(
            exploded.filter("NOT inside"),
            crowd_shingles,
            ["crowd", "shingle"],
            by=F.col("id"),
        )
        n_shared = F.count("least")
        upper_bound = n_shared / (
            F.max("size") + F.greatest(F.min("least"), n_shared) - n_shared
        )
        bounds = joined.groupBy("crowd", "id", "inside").agg(upper_bound.alias("best"))
        candidates = bounds.filter(F.col("best") >= self.forest.threshold - 1e-9).drop(
            "best"
        )
        return candidates.unionByName(join_sides.filter("inside"))

    def _duels(self, join_sides: DataFrame, max_sets: int) -> DataFrame:
        """Build a group for every pairing of a crowd's slices with its candidates' slices."""
        sizes = join_sides.join(
            self.sets.select("id", "n_shingles").hint("merge"), "id"
        )
        n_slices = self.limits.n_slices(max_sets).alias("n")
        slice_counts = sizes.groupBy("crowd", "inside").agg(n_slices).groupBy("crowd")
        slice_counts = slice_counts.agg(
            F.max(F.when(F.col("inside"), F.col("n"))).alias("n_inside"),
            F.max(F.when(~F.col("inside"), F.col("n"))).alias("n_outside"),
        )
        with_counts = skew_safe_left_join(
            join_sides, self.keep(slice_counts), ["crowd"], by=F.col("id")
        ).dropna()

        def assign_slices(is_hashed_side: Column, count_col: str) -> Column:
            hashed_slice = F.array(F.pmod(F.xxhash64("id"), count_col))
            all_slices = F.sequence(F.lit(0), F.col(count_col) - 1)
            return F.explode(F.when(is_hashed_side, hashed_slice).otherwise(all_slices))

        tiles = with_counts.withColumn("i", assign_slices(F.col("inside"), "n_inside"))
        tiles = tiles.withColumn("j", assign_slices(~F.col("inside"), "n_outside"))
        return select_as(
            tiles, group=F.xxhash64("crowd", "i", "j", F.lit("duel")), id=F.col("id")
        )

    def _families(self, large_leaves: DataFrame) -> DataFrame:
        """Assign a ``family`` to each ``id`` in a large leaf, merging leaves that share a set."""
        edges = large_leaves.selectExpr("group AS a", "id AS b")
        roots = connected_components(edges, self.keep)
        ids = large_leaves.select("id").distinct()
        return self.keep(
            with_component_root(ids, roots).withColumnRenamed("root", "family")
        )

    def _beyond(self, families: DataFrame, rows: DataFrame, key: str) -> DataFrame:
        """Return ``key`` and ``id`` for the groups that are not contained in a single family."""
        with_family = rows.join(families.hint("merge"), "id", "left")
        family = F.coalesce("family", "id")
        group_flags = with_family.groupBy(key).agg(
            (F.min(family) < F.max(family)).alias("is_beyond")
        )
        flagged = skew_safe_left_join(
            rows, self.keep(group_flags.filter("NOT is_beyond")), [key], by=F.col("id")
        )
        return flagged.filter("is_beyond IS NULL").select(key, "id")

    def _within(self, families: DataFrame) -> DataFrame:
        """Build candidate groups that cover every similar, not yet connected pair in a family."""
        members = families.join(
            self.sets.select("id", "n_shingles").hint("merge"), "id"
        )
        sizes = members.groupBy("family").agg(
            (F.min("root") < F.max("root")).alias("mixed"),
            F.count("*").alias("n_sets"),
            self.limits.n_slices(self.limits.sets).alias("n_slices"),
        )
        sizes = self.keep(sizes.filter("mixed"))
        members = self.keep(
            skew_safe_left_join(families, sizes, ["family"], by=F.col("id"))
        )
        small_families = members.filter("n_slices = 1").select(
            F.xxhash64("family").alias("group"), "id"
        )
        if sizes.filter("n_slices > 1").isEmpty():
            return small_families
        blocks = self._blocks(
            members.filter("n_slices > 1").select("family", "id"), sizes
        )
        join_sides = F.explode(
            F.when(F.col("leads"), F.lit([True, False])).otherwise(F.lit([False]))
        )
        join_sides = blocks.select(
            F.col("block").alias("crowd"), "id", join_sides.alias("inside")
        )
        tiles = self._duels(join_sides, self.limits.sets).groupBy("group")
        # Similar sets share many rare shingles, so deduplicate groups to avoid repeat comparisons.
        groups = tiles.agg(F.sort_array(F.collect_set("id")).alias("ids")).filter(
            "size(ids) > 1"
        )
        distinct_groups = groups.select("ids").distinct()
        return small_families.union(
            distinct_groups.select(F.xxhash64("ids"), F.explode("ids"))
        )

    def _blocks(self, members: DataFrame, sizes: DataFrame) -> DataFrame:
        """Build prefix-filter blocks for large families.

        A family without rare shingles is cheaper to process as a single block.
        """
        sets = members.join(self.shingles_of(members.select("id")).hint("merge"), "id")
        blocks = build_prefix_blocks(sets, self.forest.threshold, self.keep)
        block_counts = blocks.groupBy("family", "block").agg(
            F.count("*").cast("double").alias("n"),
            F.count_if("leads").alias("n_leading"),
        )
        family_totals = (
            block_counts.filter("n > 1")
            .groupBy("family")
            .agg(
                F.sum("n").alias("n_met"),
                F.sum(F.col("n") * F.col("n_leading")).alias("n_pairs"),
            )
        )
        # Estimate how many sets each strategy would shuffle, given the family's sets per slice.
        blocking_cost = F.col("n_met") + F.col("n_pairs") * F.col("n_slices") / F.col(
            "n_sets"
        )
        unsplit_families = family_totals.join(sizes, "family").filter(
            blocking_cost > F.col("n_sets") * F.col("n_slices")
        )
        unsplit_families = self.keep(
            unsplit_families.select("family", F.lit(True).alias("as_one"))
        )
        family_blocks = members.selectExpr(
            "*", "family AS block", "true AS leads", "true AS is_whole"
        )
        all_blocks = blocks.withColumn("is_whole", F.lit(False)).unionByName(
            family_blocks
        )
        flagged = skew_safe_left_join(
            all_blocks, unsplit_families, ["family"], by=F.col("id")
        )
        return self.keep(
            flagged.filter("is_whole = (as_one IS NOT NULL)").select(*blocks.columns)
        )
