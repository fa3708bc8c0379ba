"""Mine hard negatives for contrastive training: other-label rows that score just below a positive.

Every anchor is scored exactly against every row in two passes: one to find its positives, and one
to find the negatives within each positive's score band. Rows are packed into bit planes once (see
``four_russians``) and materialized. The work is partitioned into a grid of *cells*, each pairing a
block of anchors with a shard of packed rows, both of bounded size. Each cell returns only its
local top k per search, and these are merged into a global top k. Rows are hash-partitioned by id,
so a dominant label or vector causes no skew. Nothing is broadcast or collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.errors import InputError
from termtally.llm.arrays import sizes_to_parent_indices, concat_ranges, runs
from termtally.llm.four_russians import GROUP_SIZE, N_SUBSETS, BitPlanes, SubsetSums
from termtally.llm.frames import Store, arrow_schema, select_as, store, working_tables
from termtally.operators.joins import estimate_row_bytes
from termtally.operators.ranking import get_top_k_per_group
from termtally.operators.reuse import observed

PACK_SCHEMA = "ids binary, labels binary, planes binary, n_planes int, offset bigint"
RESULT_SCHEMA = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"
SEARCH_KEY = ["anchor_id", "positive_id", "positive_score"]
CELL_KEY = ["block", "shard"]
LOWEST, HIGHEST = -(2**63), 2**63 - 1
# An inner product is bounded by the larger of the two squared norms.
MAX_SQUARED_NORM = 2.0**62


@dataclass(frozen=True)
class GridConfig:
    """Size limits that bound per-task memory. They do not affect results.

    Attributes:
        block_bytes: bytes of searches per cell, including their anchor vectors.
        shard_components: packed vector components per cell, at one or two bytes each.
        pack_rows: number of rows scored at once.
        table_entries: number of subset sums in use at once, which should fit in a core's cache.
    """

    block_bytes: int = 32 << 20
    shard_components: int = 32 << 20
    pack_rows: int = 1024
    table_entries: int = 1 << 19


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column | None = None,
    n_positives: int = 5,
    n_negatives: int = 5,
    band: tuple[int, int] = (80, 100),
    scale: float = 256,
    grid: GridConfig = GridConfig(),
) -> DataFrame:
    """Find the top-scoring negatives within the score band of each (anchor, positive) pair.

    ``embeddings`` has an integer ``vec_id``, an ``embedding`` and a ``label``. ``is_anchor`` is a
    predicate on its columns and selects all rows by default; no other column is read. Each
    component ``x`` is quantized to ``floor(scale * x)``, and a row's score is its integer inner
    product with the anchor. Rows are ranked by descending score, then by ascending id.

    An anchor's positives are the top ``n_positives`` other rows with the same label. A positive's
    negatives are the top ``n_negatives`` rows with a different label whose score is within
    ``band``, an inclusive range in percent of the positive's score. The upper bound excludes rows
    that are likely mislabelled positives. A positive that scores below 0 has an empty band.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score``
    and ``negative_score``; empty input returns no rows. Rows with a null id, label, vector or
    component, or a non-finite component, are dropped. Shorter vectors, including empty ones, are
    zero-padded. Rows are deduplicated by id, keeping the one with the smallest label and vector.
    Raises ``InputError`` if scores could overflow 64 bits.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= band[0] <= band[1] <= 200:
        raise ValueError(
            "counts must be positive, and the band must rise within 0 to 200 percent"
        )
    with working_tables(embeddings.sparkSession) as store_temp:
        index = _EmbeddingIndex(
            _quantize(embeddings, is_anchor, scale), grid, store_temp
        )
        anchors = index.rows.filter("is_anchor").selectExpr(
            "id AS anchor_id", "label", "vector"
        )
        positives = store_temp(
            index.search(
                _build_positive_searches(anchors), 1, n_positives, same_label=True
            )
        )
        searches = _build_negative_searches(anchors, positives, band)
        negatives = index.search(searches, n_positives, n_negatives, same_label=False)
        return store(
            negatives.selectExpr(
                "anchor_id",
                "positive_id",
                "int(place) AS rank",
                "id AS negative_id",
                "positive_score",
                "score AS negative_score",
            )
        )


def _quantize(
    embeddings: DataFrame, is_anchor: Column | None, scale: float
) -> DataFrame:
    """Return one valid row per ``id``, with an integer ``vector`` and a hashed ``label``."""

    def is_finite(x: Column) -> Column:
        return F.coalesce(F.abs(x) < float("inf"), F.lit(False))

    projected_df = select_as(
        embeddings,
        id=F.col("vec_id").cast("bigint"),
        given=F.struct(
            "label", F.col("embedding").cast("array<double>").alias("vector")
        ),
        is_anchor=(
            F.lit(True) if is_anchor is None else F.coalesce(is_anchor, F.lit(False))
        ),
    )
    non_null_df = projected_df.filter("id IS NOT NULL AND given.label IS NOT NULL")
    deduplicated_df = (
        non_null_df.filter(F.forall("given.vector", is_finite))
        .groupBy("id")
        .agg(F.min("given").alias("given"), F.max("is_anchor").alias("is_anchor"))
    )
    vector = F.transform("given.vector", lambda x: F.floor(x * float(scale))).alias(
        "vector"
    )
    return deduplicated_df.select(
        "id", "is_anchor", F.xxhash64("given.label").alias("label"), vector
    )


def _build_positive_searches(anchors: DataFrame) -> DataFrame:
    """Build one search per anchor, with an unbounded score range."""
    defaults = {"positive_id": 0, "positive_score": 0, "low": LOWEST, "high": HIGHEST}
    return anchors.withColumns(
        {name: F.lit(n).cast("bigint") for name, n in defaults.items()}
    )


def _build_negative_searches(
    anchors: DataFrame, positives: DataFrame, band: tuple[int, int]
) -> DataFrame:
    """Build one search per (anchor, positive) pair, limited to the integer scores in its band."""
    one_percent = F.col("positive_score").cast("decimal(19)") * F.expr("0.01BD")
    pairs = positives.selectExpr(
        "anchor_id", "id AS positive_id", "score AS positive_score"
    )
    low = F.ceil(one_percent * band[0])
    high = F.floor(one_percent * band[1])
    bounded_pairs = pairs.withColumns(
        {"low": low.cast("bigint"), "high": high.cast("bigint")}
    )
    return bounded_pairs.filter("low <= high").join(anchors.hint("merge"), "anchor_id")


class _EmbeddingIndex:
    """Embeddings materialized in plain and bit-packed form, with statistics for sizing the grid."""

    def __init__(self, rows: DataFrame, grid: GridConfig, store_temp: Store):
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        self.rows, stats = observed(
            rows,
            store_temp,
            n_components=F.zeroifnull(F.sum(F.size("vector") + 2 * GROUP_SIZE)),
            anchor_bytes=F.zeroifnull(
                F.sum(F.when(F.col("is_anchor"), estimate_row_bytes(rows)))
            ),
            longest=F.zeroifnull(F.max(squared_norm)),
        )
        if stats["longest"] >= MAX_SQUARED_NORM:
            raise InputError(
                "these scores would not fit 64 bits; choose a smaller scale"
            )
        self._grid, self._sizes = grid, stats

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for offset in range(0, batch.num_rows, grid.pack_rows):
                    yield _pack(batch.slice(offset, grid.pack_rows), schema)

        schema = arrow_schema(PACK_SCHEMA)
        self._packs = store_temp(
            self.rows.select("id", "label", "vector").mapInArrow(
                pack_batches, PACK_SCHEMA
            )
        )

    def search(
        self, searches: DataFrame, searches_per_anchor: int, k: int, same_label: bool
    ) -> DataFrame:
        """Return the ``id``, ``score`` and rank (``place``) of the top ``k`` matches per search."""
        grid = self._grid
        schema = arrow_schema(RESULT_SCHEMA)
        n_cores = searches.sparkSession.sparkContext.defaultParallelism
        n_blocks = (
            self._sizes["anchor_bytes"] * searches_per_anchor // grid.block_bytes + 1
        )
        n_shards = self._sizes["n_components"] // grid.shard_components + 1
        n_shards = max(n_shards, ceil(2 * n_cores / n_blocks))

        def scan(block: pa.Table, shard: pa.Table) -> pa.Table:
            results = _scan_cell(block, shard, k, same_label, grid.table_entries)
            return pa.Table.from_batches(
                [pa.record_batch(cols, schema) for cols in results], schema
            )

        def group_by_cell(rows: DataFrame, block: Column, shard: Column) -> DataFrame:
            keyed_df = rows.withColumn("block", block).withColumn("shard", shard)
            # A cell's cost is block size times shard size, which Spark cannot infer from its bytes.
            return keyed_df.repartition(n_blocks * n_shards, *CELL_KEY).groupBy(
                *CELL_KEY
            )

        def hash_to_bucket(n_buckets: int, key_col: str) -> Column:
            return F.pmod(F.xxhash64(key_col), n_buckets).cast("int")

        def explode_buckets(n_buckets: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

        blocks = group_by_cell(
            searches, hash_to_bucket(n_blocks, "anchor_id"), explode_buckets(n_shards)
        )
        shards = group_by_cell(
            self._packs, explode_buckets(n_blocks), hash_to_bucket(n_shards, "ids")
        )
        local_top_k = blocks.cogroup(shards).applyInArrow(scan, RESULT_SCHEMA)
        return get_top_k_per_group(
            local_top_k, SEARCH_KEY, [F.desc("score"), F.col("id")], k
        )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to a multiple of ``GROUP_SIZE``."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros(
        (len(sizes), GROUP_SIZE * ceil(sizes.max(initial=1) / GROUP_SIZE)), np.int64
    )
    matrix[sizes_to_parent_indices(sizes), concat_ranges(0, sizes)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _pack(rows: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    planes, offset = BitPlanes.of(_to_padded_matrix(rows["vector"]))
    ids, labels = (rows[name].to_numpy().tobytes() for name in ("id", "label"))
    return pa.record_batch(
        [[ids], [labels], [planes.tobytes()], [len(planes)], [offset]], schema
    )


def _unpack(pack: dict) -> tuple[np.ndarray, np.ndarray, BitPlanes]:
    ids, labels = (np.frombuffer(pack[name], np.int64) for name in ("ids", "labels"))
    planes = np.frombuffer(pack["planes"], np.uint8).reshape(
        pack["n_planes"], -1, len(ids)
    )
    return ids, labels, BitPlanes(planes, pack["offset"])


class _TopKAccumulator:
    """Tracks the running top ``k`` candidates for each search in a batch."""

    def __init__(self, low: np.ndarray, k: int):
        self._k = k
        self._last_score = low.copy()
        self._last_id = np.full(len(low), HIGHEST)
        self.search, self.id, self.score = np.empty((3, 0), np.int64)

    def offer(
        self, ids: np.ndarray, scores: np.ndarray, is_eligible: np.ndarray
    ) -> None:
        """Merge in the eligible candidates that outrank each search's current top-k cutoff."""
        wins_tie = (scores == self._last_score) & (ids[:, None] <= self._last_id)
        row_idx, search_idx = np.nonzero(
            is_eligible & ((scores > self._last_score) | wins_tie)
        )
        all_searches = np.concatenate([self.search, search_idx])
        all_ids = np.concatenate([self.id, ids[row_idx]])
        all_scores = np.concatenate([self.score, scores[row_idx, search_idx]])
        order = np.lexsort((all_ids, -all_scores, all_searches))
        rank = concat_ranges(1, runs(all_searches[order])[1])
        top_k = order[rank <= self._k]
        kth = order[rank == self._k]
        self.search, self.id, self.score = (
            all_searches[top_k],
            all_ids[top_k],
            all_scores[top_k],
        )
        self._last_score[all_searches[kth]], self._last_id[all_searches[kth]] = (
            all_scores[kth],
            all_ids[kth],
        )


def _scan_cell(
    block: pa.Table, shard: pa.Table, k: int, same_label: bool, table_entries: int
) -> Iterator[list]:
    """Yield each search's top ``k`` matches in a shard as columns, one anchor batch at a time."""
    if not block.num_rows or not shard.num_rows:
        return
    block = block.sort_by("anchor_id")
    packs = list(map(_unpack, shard.to_pylist()))
    anchor_starts, n_searches = runs(block["anchor_id"].to_numpy())
    n_groups = pc.max(pc.list_value_length(block["vector"])).as_py() // GROUP_SIZE + 1
    batch_size = table_entries // (N_SUBSETS * n_groups) + 1
    for start in range(0, len(anchor_starts), batch_size):
        batch_slice = slice(start, start + batch_size)
        tables = SubsetSums(
            _to_padded_matrix(block["vector"].take(anchor_starts[batch_slice]))
        )
        anchor_idx = sizes_to_parent_indices(n_searches[batch_slice])
        searches = block.slice(anchor_starts[start], len(anchor_idx))
        anchor_id, anchor_label, low, high = (
            searches[name].to_numpy() for name in ("anchor_id", "label", "low", "high")
        )
        top_k = _TopKAccumulator(low, k)
        for ids, labels, planes in packs:
            scores = tables.scores(planes)[:, anchor_idx]
            label_mask = (labels[:, None] == anchor_label) == same_label
            top_k.offer(
                ids, scores, label_mask & (ids[:, None] != anchor_id) & (scores <= high)
            )
        keys = [searches[name].to_numpy()[top_k.search] for name in SEARCH_KEY]
        yield [*keys, top_k.id, top_k.score]
