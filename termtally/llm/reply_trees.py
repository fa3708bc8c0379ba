"""Extract root-to-leaf paths from reply trees using pointer-jumping self-joins.

In each iteration, every message that has not reached its root is joined to the ancestor it points
to, adds that ancestor's totals to its own, and copies its pointer (Wyllie, 1979). A tree of depth
``d`` takes about ``log2(d)`` iterations. Each leaf then represents one path and holds its length
and score. Only the selected paths are expanded into messages, by following the saved pointers
from the longest jump to the shortest.

The iterations shuffle only ids and numbers, never text. No tree is collected into a single task,
and salting handles the skew from messages with very many replies.
"""

from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtally.llm.frames import Store, select_as, store, text_or_empty, working_tables
from termtally.operators.joins import (
    Measured,
    join_null_safe,
    join_skewed,
    materialize_and_measure,
    estimate_row_bytes,
)
from termtally.operators.ranking import add_row_numbers_by_chunk, get_top_k_per_group
from termtally.operators.reuse import observed

NODE_KEY = ["conv_id", "id"]
SUM_COLUMNS = ["total", "n_turns"]
SCORE_DECIMALS = 9
TIE_BREAK_CHARS = 16
# Up to this many rows per group, Spark applies the top-k limit in each task before the shuffle.
MAX_TOP_ROWS = 1000


class _AncestorIndex(NamedTuple):
    """The ``n_turns`` and ``total`` score from each message to its root, plus ancestor pointers.

    In ``pointers[k]``, ``above`` is the ancestor ``2**k`` steps up.
    """

    paths: DataFrame
    pointers: list[DataFrame]


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert flat conversations to reply trees in which each row replies to the previous one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Every row becomes a message,
    including duplicates. Gaps between turn numbers are ignored and null turns sort last. Ties are
    broken by role, text prefix and text hash, so computing the parent links does not shuffle the
    full text. Each conversation forms a single path and is sorted in one task.
    """
    tie_breakers = "role", F.substring("text", 1, TIE_BREAK_CHARS), F.xxhash64("text")
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), *tie_breakers
    )
    message_id = F.row_number().over(turn_window).alias("message_id")
    numbered = turns.select("conv_id", message_id, "role", "text")
    return numbered.withColumn("parent_id", F.nullif(F.col("message_id") - 1, F.lit(0)))


def select_best_paths(
    messages: DataFrame, n_branches: int | None = 1, rank_by: str = "mean"
) -> DataFrame:
    """Select the top ``n_branches`` root-to-leaf paths per conversation, or all paths if None.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and, if replies
    were rated, ``score``. Ids may be of any type. Other columns are not read.

    Returns one row per selected path and turn: ``conv_id``, the path's ``branch`` (1-based rank),
    ``leaf_id`` and ``score``, and the message's ``turn`` (0-based), ``message_id``, ``role`` and
    ``text``. Paths are ranked by the ``mean`` or ``sum`` of their message scores, rounded to nine
    decimals. Ties are broken by longest path, then by smallest leaf id.

    A message with a null or missing parent is a root, and a conversation may have several. A null
    ``conv_id`` or ``message_id`` is treated as a regular id, except that a null ``message_id``
    cannot have replies. Messages whose ancestors form a cycle never reach a root and are excluded.
    A null or NaN score counts as 0, and a null role or text as empty. Rows that share both ids are
    deduplicated, keeping the smallest parent, the highest score, and the smallest role and text.
    """
    if rank_by not in ("mean", "sum"):
        raise ValueError(f"rank_by must be 'mean' or 'sum', not {rank_by!r}")
    if n_branches is not None and n_branches < 1:
        raise ValueError("choose at least one branch")
    raw_score = (
        F.col("score") if "score" in map(str.lower, messages.columns) else F.lit(None)
    )
    normalized = select_as(
        messages,
        conv_id=F.col("conv_id"),
        id=F.col("message_id"),
        above=F.col("parent_id"),
        total=F.nanvl(F.zeroifnull(raw_score.try_cast("double")), F.lit(0.0)),
        said=F.struct(
            text_or_empty("role").alias("role"), text_or_empty().alias("text")
        ),
    )
    with working_tables(messages.sparkSession) as materialize:
        ancestor_index = _build_ancestor_index(_build_nodes(normalized), materialize)
        branches = _select_top_branches(
            ancestor_index.paths.filter("is_leaf"), n_branches, rank_by
        )
        path_nodes = materialize_and_measure(
            _expand_paths(branches, ancestor_index.pointers, materialize), store
        )
    texts = normalized.groupBy(*NODE_KEY).agg(F.min("said").alias("said"))
    return _join_on_pointer(path_nodes, texts, NODE_KEY, by="leaf_id").select(
        "conv_id",
        "branch",
        "leaf_id",
        "score",
        "turn",
        F.col("id").alias("message_id"),
        "said.*",
    )


def _build_nodes(messages: DataFrame) -> DataFrame:
    """Build one node per message, plus a zero-turn placeholder root for each missing parent."""
    message_nodes = messages.select(
        *NODE_KEY, "above", "total", F.lit(1).cast("bigint").alias("n_turns")
    )
    parents = messages.filter("above IS NOT NULL").selectExpr("conv_id", "above AS id")
    return (
        message_nodes.unionByName(parents, allowMissingColumns=True)
        .groupBy(*NODE_KEY)
        .agg(
            F.min("above").alias("above"),
            *[F.zeroifnull(F.max(name)).alias(name) for name in SUM_COLUMNS],
            F.bool_and(F.col("n_turns").isNotNull()).alias("is_leaf"),
        )
    )


def _join_on_pointer(
    left: Measured, right: DataFrame, on: list[str], by: str
) -> DataFrame:
    """Inner join, broadcasting ``left`` if it is small enough and salting otherwise.

    Most iterations involve only a few deep trees, so broadcasting avoids shuffling the rest.
    """
    if left.fits_broadcast:
        return join_null_safe(right, F.broadcast(left.rows), on, "inner")
    return join_skewed(left.rows, right, on, F.col(by), "inner")


def _build_ancestor_index(nodes: DataFrame, materialize: Store) -> _AncestorIndex:
    """Run pointer jumping until every node that can reach a root is resolved."""
    resolved, pointers, prev_n_pending = [], [], None
    is_pending = F.col("above").isNotNull()
    while True:
        n_bytes = F.zeroifnull(F.sum(F.when(is_pending, estimate_row_bytes(nodes))))
        nodes, metrics = observed(
            nodes, materialize, n_rows=F.count("above"), n_bytes=n_bytes
        )
        pending = Measured(nodes.filter(is_pending), **metrics)
        all_nodes = reduce(DataFrame.unionByName, resolved, nodes)
        # Each iteration resolves at least one node with a root, so no progress implies a cycle.
        if pending.n_rows in (0, prev_n_pending):
            return _AncestorIndex(all_nodes.filter(~is_pending), pointers)
        resolved.append(nodes.filter(~is_pending))
        pointers.append(pending.rows.select(*NODE_KEY, "above"))
        nodes = _double_pointers(pending, all_nodes)
        prev_n_pending = pending.n_rows


def _double_pointers(pending: Measured, all_nodes: DataFrame) -> DataFrame:
    """Join each pending node to its ancestor, adding the ancestor's totals and taking its pointer."""
    ancestor_state = F.struct("above", *SUM_COLUMNS).alias("next")
    ancestors = all_nodes.select("conv_id", ancestor_state, F.col("id").alias("above"))
    sums = [(F.col(name) + F.col(f"next.{name}")).alias(name) for name in SUM_COLUMNS]
    joined = _join_on_pointer(pending, ancestors, ["conv_id", "above"], by="id")
    return joined.select(*NODE_KEY, "next.above", *sums, "is_leaf")


def _select_top_branches(
    paths: DataFrame, n_branches: int | None, rank_by: str
) -> DataFrame:
    """Rank each conversation's paths as ``branch`` and keep the top ``n_branches`` (all if None)."""
    score = F.col("total") / F.col("n_turns") if rank_by == "mean" else F.col("total")
    scored = paths.select(
        *NODE_KEY, "n_turns", F.round(score, SCORE_DECIMALS).alias("score")
    )
    order = [F.desc("score"), F.desc("n_turns"), F.asc_nulls_last("id")]
    if n_branches is not None and n_branches <= MAX_TOP_ROWS:
        top_paths = get_top_k_per_group(scored, ["conv_id"], order, n_branches)
        return top_paths.withColumnRenamed("place", "branch")
    ordered = scored.repartitionByRange("conv_id", *order).sortWithinPartitions(
        "conv_id", *order
    )
    chunks = ordered.withColumns(
        {"tree": F.struct("conv_id"), "chunk": F.spark_partition_id()}
    )
    ranked = add_row_numbers_by_chunk(
        chunks, ["chunk"], "branch", by=["tree"], start=1
    ).drop("tree")
    return (
        ranked if n_branches is None else ranked.filter(F.col("branch") <= n_branches)
    )


def _expand_paths(
    branches: DataFrame, pointers: list[DataFrame], materialize: Store
) -> DataFrame:
    """Expand each path into one row per message.

    Every distance is a unique sum of distinct powers of two, so each ancestor is reached once.
    """
    last_turn = (F.col("n_turns") - 1).alias("turn")
    leaves = branches.select(
        *NODE_KEY, "branch", F.col("id").alias("leaf_id"), "score", last_turn
    )
    path_nodes = materialize_and_measure(leaves, materialize)
    for level, ancestors in reversed(list(enumerate(pointers))):
        deep_nodes = replace(
            path_nodes, rows=path_nodes.rows.filter(F.col("turn") >= 2**level)
        )
        joined = _join_on_pointer(deep_nodes, ancestors, NODE_KEY, by="leaf_id")
        ancestor_nodes = joined.withColumns(
            {"id": F.col("above"), "turn": F.col("turn") - 2**level}
        )
        path_nodes += materialize_and_measure(ancestor_nodes.drop("above"), materialize)
    return path_nodes.rows
