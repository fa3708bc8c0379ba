"""Route each text segment to the one index shard that can contain its earlier occurrences.

A window is a substring of the minimum match length. Its seed is its minimizer, the smallest hash
of the shorter substrings inside it, so equal windows have equal seeds and adjacent windows usually
share one. A seed's holders are the corpus pieces that contain it, and the first is its owner.
Windows whose seed occurs in no other piece are dropped. The rest become segments: sources in the
owner, and queries elsewhere.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    sliding_uint64_view,
    sizes_to_parent_indices,
    chunk_by_size,
    concat_ranges,
    runs,
    mix64,
    get_lengths,
)
from termtally.llm.frames import arrow_schema
from termtally.llm.seed_exchange import HOLDER, MESSAGES, Exchange, unpack

BLOCK_BYTES = 8 << 20
BLOCK_SEEDS = 500_000
BYTES_AT_ONCE = 48 << 10
HOLDERS_PER_SALT = 128
SEGMENTS = (
    "shard bigint, is_source boolean, has_rivals boolean, "
    "doc bigint, version bigint, start int, bytes binary"
)


def route_segments(
    pieces: DataFrame, window: int, seed_bytes: int, attempt: int
) -> DataFrame:
    """Split pieces (``doc, version, start, bytes``) into segments and assign each a ``shard``.

    Pieces are hash-partitioned into blocks. Each block reports its distinct seeds and receives
    the owners of those that are shared. Queries for a frequent seed are salted across several
    shards, with the source replicated to each. ``has_rivals`` indicates whether a piece other
    than the owner shares any seed of a query.
    """
    sizes = pieces.groupBy(
        "doc", "version", "start", F.octet_length("bytes").alias("size")
    ).count()
    sum_exprs = "size", f"size - {window - 1}", "size * (count - 1)"
    n_bytes, n_windows, duplicate_bytes = sizes.selectExpr(
        [f"nvl(sum({expr}), 0)" for expr in sum_exprs]
    ).first()
    # Duplicate rows do not affect the result, but they hash to the same block and cause skew.
    pieces = pieces.distinct() if duplicate_bytes > BLOCK_BYTES else pieces
    n_seeds = n_windows * 2 / (window - seed_bytes + 2)
    n_cores = pieces.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(max(n_bytes / BLOCK_BYTES, n_seeds / BLOCK_SEEDS)), 2 * n_cores
    )
    # Short seeds only identify a candidate owner, so collisions are cheap and keys can be short.
    key_bits = 64 if seed_bytes == window else min(n_bytes.bit_length() + 8, 64)
    exchange = Exchange.among(n_blocks)
    router = _Router(
        window, seed_bytes, attempt, key_bits, n_blocks, arrow_schema(SEGMENTS)
    )

    def report_seeds(block_pieces: pa.Table) -> pa.Table:
        return exchange.report(router.holders(block_pieces), block_pieces["block"][0])

    block_id = F.pmod(F.xxhash64("doc", "version", "start"), F.lit(n_blocks))
    blocks = pieces.withColumn("block", block_id).repartition("block")
    owners = exchange.homes(
        blocks.groupBy("block").applyInArrow(report_seeds, MESSAGES)
    )
    cogrouped = blocks.groupBy("block").cogroup(owners.groupBy("sender"))
    return cogrouped.applyInArrow(
        lambda block_pieces, replies: router.cut(block_pieces, replies), SEGMENTS
    )


@dataclass(frozen=True)
class _Router:
    window: int
    seed_bytes: int
    attempt: int
    key_bits: int
    n_blocks: int
    schema: pa.Schema

    def _seeds_of_windows(self, data: bytes) -> np.ndarray:
        """Compute the seed (minimizer) of the window at each position."""
        words = sliding_uint64_view(data).copy()
        n = len(data) - self.seed_bytes + 1
        hashes = np.full(n, self.attempt + 1, np.uint64) * GOLDEN_GAMMA
        for offset in range(0, self.seed_bytes, 8):
            hashes ^= words[offset : offset + n] << np.uint64(
                8 * max(offset + 8 - self.seed_bytes, 0)
            )
            hashes ^= hashes >> np.uint64(29)
            hashes *= GOLDEN_GAMMA
            hashes ^= hashes >> np.uint64(32)
        width = 1
        target_width = self.window - self.seed_bytes + 1
        while width < target_width:
            step = min(width, target_width - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return hashes

    def _stretches(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the key, piece index, offset and length of each run of windows sharing a seed."""
        sizes, seed_runs = get_lengths(texts), []
        for batch in chunk_by_size(sizes, BYTES_AT_ONCE):
            seeds = self._seeds_of_windows(b"".join(texts[batch]))
            offsets = sizes_to_offsets(sizes[batch])
            window_stops = offsets[1:] - self.window + 1
            is_boundary = np.concatenate([[True], seeds[1:] != seeds[:-1], [True]])
            is_boundary[offsets[:-1]] = is_boundary[window_stops] = True
            boundaries = np.flatnonzero(is_boundary)
            piece_idx = np.searchsorted(offsets[1:], boundaries[:-1], "right")
            valid_idx = np.flatnonzero(boundaries[:-1] < window_stops[piece_idx])
            piece_idx = piece_idx[valid_idx]
            start = boundaries[valid_idx]
            stop = boundaries[valid_idx + 1]
            seed_runs.append(
                (
                    seeds[start],
                    piece_idx + batch.start,
                    start - offsets[piece_idx],
                    stop - start,
                )
            )
        seeds, *run_columns = map(np.concatenate, zip(*seed_runs))
        unused_bits = np.uint64(64 - self.key_bits)
        return [mix64(seeds) >> unused_bits << unused_bits, *run_columns]

    def holders(self, pieces: pa.Table) -> np.ndarray:
        """Return a block's distinct seeds in key order, each with its first holder and holder count."""
        pieces = pieces.sort_by([("doc", "ascending"), ("start", "ascending")])
        keys, piece_idx, _, _ = self._stretches(pieces["bytes"].to_pylist())
        order = np.argsort(keys, kind="stable")
        order = order[runs(keys[order], piece_idx[order])[0]]
        starts, n_holders = runs(keys[order])
        holders = np.empty(len(starts), HOLDER)
        holders["key"], holders["n"] = keys[order[starts]], n_holders
        for field in ("doc", "start"):
            holders[field] = pieces[field].to_numpy()[piece_idx[order[starts]]]
        return holders

    def cut(self, pieces: pa.Table, replies: pa.Table) -> pa.Table:
        """Split a block into segments: maximal runs of windows routed to the same shards."""
        if not replies.num_rows:
            return self.schema.empty_table()
        owners, _ = unpack(replies)
        owners = owners[np.argsort(owners["key"])]
        texts = pieces["bytes"].to_pylist()
        keys, *run_columns = self._stretches(texts)
        owner_idx = np.searchsorted(owners["key"][:-1].copy(), keys)
        is_shared = owners["key"][owner_idx] == keys
        owner, (piece_idx, offset, size) = owners[owner_idx[is_shared]], (
            column[is_shared] for column in run_columns
        )

        # Round salt counts up to powers of four so they rarely change mid-text and split a segment.
        exponent = np.ceil(np.log2(np.maximum(owner["n"] / HOLDERS_PER_SALT, 1)) / 2)
        n_salts = np.minimum(4**exponent, 4 * self.n_blocks).astype(np.int64)
        gap_offset = offset - sizes_to_offsets(size)[:-1]
        starts, _ = runs(piece_idx, gap_offset, owner["doc"], owner["start"], n_salts)
        size = np.add.reduceat(size, starts)
        n_holders = np.maximum.reduceat(owner["n"], starts)
        owner, piece_idx, offset, n_salts = (
            owner[starts],
            piece_idx[starts],
            offset[starts],
            n_salts[starts],
        )

        doc, version, start = (
            pieces[c].to_numpy()[piece_idx] for c in ("doc", "version", "start")
        )
        is_source = (doc == owner["doc"]) & (start == owner["start"])
        n_copies = np.where(is_source, n_salts, 1)
        segment_idx = sizes_to_parent_indices(n_copies)
        query_salt = _hash_pair(doc, start) % n_salts
        salt = concat_ranges(np.where(is_source, 0, query_salt), n_copies)
        spans = zip(
            piece_idx[segment_idx].tolist(),
            offset[segment_idx].tolist(),
            (offset + size)[segment_idx].tolist(),
        )
        columns = {
            "shard": _hash_pair(
                _hash_pair(owner["doc"], owner["start"])[segment_idx], salt
            ),
            "is_source": is_source[segment_idx],
            "has_rivals": n_holders[segment_idx] > 2,
            "doc": doc[segment_idx],
            "version": version[segment_idx],
            "start": (start + offset)[segment_idx],
            "bytes": [
                texts[text_idx][lo : hi + self.window - 1] for text_idx, lo, hi in spans
            ],
        }
        return pa.table(columns, schema=self.schema)


def _hash_pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix64(mix64(a.astype(np.uint64)) + b.astype(np.uint64) * GOLDEN_GAMMA).view(
        np.int64
    )
