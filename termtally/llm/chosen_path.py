"""Random trees for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each node is identified by a hash of its path. The hash selects a position in the MinHash sketch,
and the node's members are partitioned by their value at that position. Two sets follow the same
branch with probability equal to their Jaccard similarity, so dissimilar sets separate early while
similar sets stay together. Each step fans out several ways to recover pairs that one split misses.
"""

import math
from collections.abc import Iterator

import numpy as np

from termtally.llm.arrays import GOLDEN_GAMMA, group_indices_by_key, mix64
from termtally.llm.minhash import SKETCH_SIZE, make_sketch_comparator, find_clusters

PLANNED_DEPTH = 3
MAX_TOKENS_PER_STEP = 4
MAX_TREES = 1000


class ChosenPathForest:
    """A forest of independent trees, sized to achieve ``recall`` for pairs at the threshold.

    The recall holds for pairs that must descend ``PLANNED_DEPTH`` steps below the top nodes. It
    is higher for pairs that are more similar, or that reach a node of ``leaf_size`` sooner.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        recall: float = 0.999,
        leaf_size: int = 32,
        seed: int = 0,
    ):
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        self.threshold = threshold
        self.leaf_size = leaf_size
        self._root = mix64(np.array([seed + 1], np.int64).view(np.uint64))
        # Each split retains about 60% of pairs at the threshold, or 125% summed over the fan-out.
        token_counts = range(1, MAX_TOKENS_PER_STEP + 1)
        self.tokens_per_step = max(
            (n for n in token_counts if threshold**n >= 0.6), default=1
        )
        self.fan_out = math.ceil(1.25 / threshold**self.tokens_per_step)

        n_matches = np.arange(SKETCH_SIZE + 1)
        binomial_coeffs = np.array(
            [float(math.comb(SKETCH_SIZE, n)) for n in n_matches]
        )
        match_pmf = (
            binomial_coeffs
            * threshold**n_matches
            * (1 - threshold) ** (SKETCH_SIZE - n_matches)
        )
        self.min_agreement = int(
            np.searchsorted(match_pmf.cumsum(), (1 - recall) / 1000)
        )
        miss_prob = np.where(
            n_matches < self.min_agreement,
            1,
            1 - self._survival(n_matches / SKETCH_SIZE),
        )
        valid_tree_counts = (
            n for n in range(1, MAX_TREES + 1) if match_pmf @ miss_prob**n <= 1 - recall
        )
        self.n_trees = next(valid_tree_counts, None)
        if self.n_trees is None:
            raise ValueError(
                f"this threshold and recall need more than {MAX_TREES} trees"
            )

    def _survival(self, similarity: np.ndarray) -> np.ndarray:
        """Return the per-tree probability that two sketches share a node at the planned depth."""
        collision_prob = similarity**self.tokens_per_step
        subtree_prob = 1.0
        for _ in range(PLANNED_DEPTH):
            subtree_prob = 1 - (1 - collision_prob * subtree_prob) ** self.fan_out
        return collision_prob**2 * subtree_prob

    def top_nodes(self, sketches: np.ndarray, n_trees: int | None = None) -> np.ndarray:
        """Return each sketch's top node per tree. This corpus-wide split combines two steps."""
        return _hash_child_paths(
            self._root, sketches, n_trees or self.n_trees, 2 * self.tokens_per_step
        )

    def children(self, nodes: np.ndarray, sketches: np.ndarray) -> np.ndarray:
        """Return the child nodes that each sketch reaches in one step from its current node."""
        return _hash_child_paths(
            nodes.view(np.uint64), sketches, self.fan_out, self.tokens_per_step
        )

    def leaves(
        self, node: int, sketches: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf of a node's subtree, with the indices of its members in ``sketches``.

        Splitting stops when a node is small, or its members are so similar that another step would
        not halve the number of pairs.
        """
        stack = [(node, np.arange(len(sketches)))]
        while stack:
            node, members = stack.pop()
            member_sketches = sketches[members]
            if len(members) > self.leaf_size:
                child_nodes = self.children(np.array([node]), member_sketches).ravel()
                branches = list(group_indices_by_key(child_nodes, least=2))
                if (
                    2 * sum(len(branch) ** 2 for branch in branches)
                    <= len(members) ** 2
                ):
                    stack += [
                        (child_nodes[b[0]], members[b // self.fan_out])
                        for b in branches
                    ]
                    continue
            yield node, members

    def candidate_groups(
        self, sketches: np.ndarray, members: np.ndarray
    ) -> list[np.ndarray]:
        """Cluster the members of a leaf by sketch similarity, using exhaustive comparison."""
        is_similar = make_sketch_comparator(sketches[members], self.min_agreement)
        return [members[group] for group in find_clusters(len(members), is_similar)]


def _hash_child_paths(
    nodes: np.ndarray, sketches: np.ndarray, fan_out: int, n_tokens: int
) -> np.ndarray:
    paths = mix64(
        nodes[:, None] + np.arange(1, fan_out + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    row_indices = np.arange(len(sketches))[:, None]
    for _ in range(n_tokens):
        paths = mix64(paths + sketches[row_indices, paths % SKETCH_SIZE] * GOLDEN_GAMMA)
    return paths.view(np.int64)
