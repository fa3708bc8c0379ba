"""Prune tiles by upper bound to find the best of many classes without scoring every tile.

A class's score is bounded by its tile's maximum bias plus, for each token, the maximum weight of
that token in the tile. These bounds form a linear classifier with one class per tile, and cost
one row per token. The tile with the highest bound is scored first, followed by only the tiles
whose bound reaches its top score, as in the threshold algorithm of Fagin et al. (2001). The
documents are read three times, so pruning pays off when many tiles cover distinct topics.

A task holds one tile of sums for each of its documents, and for each of their terms missing from
the broadcast. The documents are therefore written to buckets with a bounded token count,
regardless of the size of the input files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.errors import ModelError
from termtally.functions.scores import MICROS_PER_UNIT, best_lane, micros
from termtally.operators.formulas import Weights
from termtally.operators.joins import (
    join_summary,
    join_by_document,
    join_document_values,
    materialize_and_measure,
)
from termtally.operators.prediction import classify
from termtally.operators.reuse import materialize
from termtally.operators.scoring import Scorer
from termtally.sources.buckets import write_bucketed

# Floating-point tolerance: bounds and scores sum the same values in different orders.
RELATIVE_ROUNDING = 1e-9
TOKENS_PER_BUCKET = 1 << 20


class TilePruner:
    """A scorer with per-tile upper bounds, computed once and reused across batches."""

    def __init__(self, scorer: Scorer):
        if scorer.packed.by or scorer.packed.has_vocabulary:
            raise ModelError(
                "tiles are skipped only for a single model that scores every token"
            )
        self._scorer = scorer
        self._bounds = (
            Scorer(_compute_tile_bounds(scorer)) if scorer.packed.tiling.keys else None
        )

    def classify(self, docs: DataFrame) -> DataFrame:
        """Match ``prediction.classify``, including ties, and add ``n_tiles``, the count scored."""
        if self._bounds is None:
            return classify(docs, self._scorer).withColumn(
                "n_tiles", F.lit(1).cast("bigint")
            )
        docs = _bucket_docs(docs, self._bounds.packed.tiling.n_tiles)
        bounds = self._bounds.score(docs.select("doc_id", "tokens"))
        bounds = materialize(bounds.select("doc_id", F.col("scores").alias("bounds")))
        top_tiles = bounds.select("doc_id", best_lane(F.col("bounds")).alias("tile"))
        initial_predictions = materialize(self._winners(docs, top_tiles))

        tolerance = 2 / MICROS_PER_UNIT + RELATIVE_ROUNDING * F.abs("score")
        thresholds = initial_predictions.selectExpr("doc_id", "tile AS summed", "score")
        tiles = join_by_document(bounds, thresholds).select(
            "doc_id", "summed", "score", F.posexplode("bounds").alias("tile", "bound")
        )
        unpruned_tiles = tiles.filter("tile != summed").filter(
            F.col("bound") >= F.col("score") - tolerance
        )
        predictions = initial_predictions.unionByName(
            self._winners(docs, unpruned_tiles.select("doc_id", "tile"))
        )

        keys = predictions.drop("tile", "predicted", "score").columns
        sort_key = F.struct(-micros(F.col("score")), "predicted", "score")
        best = predictions.groupBy(*keys).agg(
            F.min(sort_key).alias("best"), F.count("*").alias("n_tiles")
        )
        return best.select(*keys, "best.predicted", "best.score", "n_tiles")

    def _winners(self, docs: DataFrame, tiles: DataFrame) -> DataFrame:
        """Return the top class for each given document and ``tile`` pair."""
        return classify(
            join_document_values(docs, materialize_and_measure(tiles)), self._scorer
        )


def _bucket_docs(docs: DataFrame, n_sums: int) -> DataFrame:
    """Write documents to bounded buckets by id, sizing each as its token count plus ``n_sums``."""
    total_size = docs.agg(F.sum(F.array_size("tokens") + n_sums)).first()[0] or 0
    return write_bucketed(docs, "doc_id", at_least=total_size // TOKENS_PER_BUCKET + 1)


def _compute_tile_bounds(scorer: Scorer) -> Weights:
    """Build weights with one class per tile, whose score is an upper bound for the whole tile."""
    label = F.format_string("%010d", "tile").alias("label")
    rows = join_summary(
        scorer.packed.lookup.rows, scorer.legend.select("tile", "slopes"), ["tile"]
    )
    max_slope = F.array_max("slopes")
    with_slopes = F.transform(
        "packed", lambda w, i: w + F.get("slopes", F.col("first_lane") + i)
    )
    max_weight = (F.array_max(with_slopes) - max_slope).alias("weight")
    max_bias = F.array_max("packed").alias("bias")
    return Weights(
        rows.filter("term IS NULL").select(label, max_bias, max_slope.alias("slope")),
        rows.filter("term IS NOT NULL")
        .select(label, "term", max_weight, "heat")
        .filter("weight > 0"),
        features=scorer.packed.features,
    )
