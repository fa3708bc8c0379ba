"""Pack weights for scoring: one row per term, covering all classes.

A term's weights are packed into an array with one element (*lane*) per class, so each token needs
one lookup and one row regardless of how many classes have a weight for it. Above ``MAX_LANES``
classes, the lanes are split into blocks (*tiles*), and a token joins only to the tiles in which
at least one class has a weight for it.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.functions.vectors import MAX_LANES, pack_vector
from termtally.operators.formulas import FeatureConfig, Weights
from termtally.operators.joins import join_summary
from termtally.operators.lookup import Lookup
from termtally.operators.ranking import count_classes, index_labels


@dataclass(frozen=True)
class Tiling:
    """Layout of the classes, in label byte order, as ``n_tiles`` tiles of ``width`` lanes."""

    n_tiles: int
    width: int

    @classmethod
    def for_classes(cls, n_classes: int) -> "Tiling":
        """Split the classes into as few tiles as possible, of roughly equal width."""
        n_tiles = ceil(max(1, n_classes) / MAX_LANES)
        return cls(n_tiles, ceil(max(1, n_classes) / n_tiles))

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a tile; empty if there is only one tile."""
        return ["tile"] if self.n_tiles > 1 else []

    def place(self) -> dict[str, Column]:
        """Return expressions that derive ``tile`` and ``lane`` from ``label_index``."""
        return {
            "tile": F.expr(f"int(coalesce(label_index, 0) div {self.width})"),
            "lane": F.expr(f"int(label_index % {self.width})"),
        }


@dataclass(frozen=True)
class PackedWeights:
    """A linear classifier over tokens, or one per ``by`` group, packed for scoring.

    Attributes:
        candidates: the candidate classes, with their ``bias``, ``slope`` and ``label_index``.
        lookup: a row per term and tile, with ``first_lane``, ``packed`` and the ``shared`` weight.
            Biases are stored as the weights of the document marker.
        has_vocabulary: whether tokens without a shared weight are ignored.
    """

    candidates: DataFrame
    lookup: Lookup
    tiling: Tiling
    by: tuple[str, ...]
    features: FeatureConfig
    has_vocabulary: bool


def pack_weights(weights: Weights) -> PackedWeights:
    """Pack weights in one shuffle. Weights shared by all classes are stored in the first tile."""
    candidates = index_labels(weights.classes, weights.by)
    tiling = Tiling.for_classes(count_classes(candidates))
    biases = candidates.selectExpr(*weights.by, "label", "bias AS weight")
    entries = weights.terms.unionByName(biases, allowMissingColumns=True)
    if weights.vocabulary is not None:
        entries = entries.unionByName(weights.vocabulary, allowMissingColumns=True)
    # Repartition before aggregating to shuffle narrow rows instead of wide partial aggregates.
    lookup_table = (
        join_summary(entries, candidates, [*weights.by, "label"])
        .filter("label_index IS NOT NULL OR label IS NULL")
        .withColumns(tiling.place())
        .repartition("term")
        .groupBy(*weights.by, *tiling.keys, "term")
        .agg(
            *pack_vector("weight", tiling.width),
            F.expr("max(if(lane IS NULL, weight, NULL)) AS shared"),
            F.expr("coalesce(sum(heat), 0) AS heat"),
        )
    )
    has_vocabulary = weights.vocabulary is not None
    return PackedWeights(
        candidates,
        Lookup.of(lookup_table),
        tiling,
        weights.by,
        weights.features,
        has_vocabulary,
    )
