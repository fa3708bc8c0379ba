"""Remove long substrings that occur in an earlier document, using run-length indexes.

A whole corpus is too large to index on one machine, so the index is sharded by content (see
``seeds``). Each shard builds an r-index of its sources, streams the matching statistics of its
queries, and flags the positions whose match is long enough.

The first pass partitions by short seeds, which are few, and resolves nearly all windows. A window
with no match in its seed's source document may still occur in another document containing that
seed. Those windows get a second pass with the whole window as the seed, so the source is its first
occurrence. Only matched bytes are removed, and a hash collision only adds a pass, so the result is
exact.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    chunk_by_size,
    concat_ranges,
    runs,
    get_lengths,
)
from termtally.llm.frames import (
    arrow_schema,
    document_key_columns,
    materialize_and_release,
    select_as,
    store,
    text_or_empty,
    restore_input_columns,
    rebatch_by_group,
    nest_input_columns,
)
from termtally.llm.run_length_index import RunLengthIndex
from termtally.llm.seeds import route_segments
from termtally.llm.spans import projection_barrier, map_gaps, merge_spans, total_length
from termtally.operators.joins import Measured, materialize_and_measure
from termtally.operators.sparse_join import join_sparse

INDEX_BYTES = 2 << 20
MATCH_RESULT_SCHEMA = "doc bigint, version bigint, start int, end int, bytes binary"
ORIGINAL, REPEATED, UNDECIDED = range(3)
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 50, seed_bytes: int = 32
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Texts are compared as UTF-8 bytes against the original input, and matches never cross documents.
    Adds ``n_bytes``, ``n_removed``, ``removed`` (the merged spans, as ``start`` and exclusive
    ``end``) and ``kept_bytes``. ``text`` is replaced by the kept bytes, dropping any character
    split by a removal. Null text is treated as empty. Rows with the same id are not deduplicated
    against each other, and null ids sort last. ``seed_bytes`` affects performance, not the result.
    """
    repeated_spans = find_repeated_spans(docs, min_bytes, seed_bytes)
    joined = join_sparse(
        nest_input_columns(docs, **document_key_columns()),
        repeated_spans,
        ["doc", "version"],
    )
    data = text_or_empty("row.text").cast("binary")
    spans = F.coalesce("removed", F.array())
    joined = joined.select("row", projection_barrier(data=data, removed=spans))
    size = F.octet_length("data")
    spans = F.col("removed")
    parts = map_gaps(
        spans, size, lambda pos, n: F.substring("data", pos, n).cast("string")
    )
    valid_parts = F.transform(
        parts, lambda p: F.btrim(F.make_valid_utf8(p), F.lit(REPLACEMENT_CHARACTER))
    )
    return restore_input_columns(
        joined,
        text=F.array_join(F.when(F.size(spans) > 0, valid_parts).otherwise(parts), ""),
        n_bytes=size.cast("bigint"),
        n_removed=total_length(spans),
        removed=spans,
        kept_bytes=F.array_join(parts, "").cast("binary"),
    )


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 50, seed_bytes: int = 32
) -> Measured:
    """Return the ``removed`` spans for each ``doc`` and ``version`` that has any."""
    if min(min_bytes, seed_bytes) < 1:
        raise ValueError("matches and seeds have at least one byte")
    chunks = _pieces(docs, min_bytes)
    seed_bytes = min(seed_bytes, min_bytes)
    matches = []
    for attempt in count():
        segments = route_segments(chunks, min_bytes, seed_bytes, attempt)
        results = materialize_and_release(_match(segments, min_bytes))
        matches.append(results.filter("bytes IS NULL"))
        chunks = results.filter("bytes IS NOT NULL").drop("end")
        seed_bytes = min_bytes
        if chunks.isEmpty():
            break
    spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    spans_by_doc = (
        reduce(lambda a, b: a.union(b), matches).groupBy("doc", "version").agg(spans)
    )
    removed = merge_spans(F.col("spans")).alias("removed")
    return materialize_and_measure(
        spans_by_doc.select("doc", "version", removed), store
    )


def _pieces(docs: DataFrame, window_bytes: int, n_windows: int = 16 << 10) -> DataFrame:
    """Split texts into overlapping chunks of bounded size. Each window is in exactly one chunk."""
    texts = select_as(
        docs, **document_key_columns(), data=text_or_empty().cast("binary")
    )
    last_start = F.octet_length("data") - window_bytes
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(n_windows)))
    chunk = F.substring("data", F.col("start") + 1, n_windows + window_bytes - 1)
    exploded = texts.withColumn("start", F.explode(starts))
    return exploded.select("doc", "version", "start", chunk.alias("bytes"))


def _match(segments: DataFrame, window_bytes: int) -> DataFrame:
    """Return spans of repeated and undecided windows. Only undecided spans include ``bytes``."""
    schema = arrow_schema(MATCH_RESULT_SCHEMA)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sizes in rebatch_by_group(batches, "shard"):
            offsets = sizes_to_offsets(sizes)
            lengths = pc.binary_length(batch["bytes"]).to_numpy()
            # A window is a source only in its assigned shard, so small shards can share an index.
            for shard_range in chunk_by_size(
                np.add.reduceat(lengths, offsets[:-1]), INDEX_BYTES
            ):
                shards = batch[offsets[shard_range.start] : offsets[shard_range.stop]]
                yield pa.record_batch(_match_shards(shards, window_bytes), schema)

    return (
        segments.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(match_partition, MATCH_RESULT_SCHEMA)
    )


def _match_shards(segments: pa.RecordBatch, window_bytes: int) -> dict:
    sources = segments.filter(segments["is_source"])
    queries = segments.filter(pc.invert(segments["is_source"]))
    index = RunLengthIndex(sources["bytes"].to_pylist())
    patterns = queries["bytes"].to_pylist()
    match_lengths, match_positions = index.matching_statistics(
        patterns, cap=window_bytes
    )

    doc, version, start = (
        queries[name].to_numpy() for name in ("doc", "version", "start")
    )
    offsets = sizes_to_offsets(get_lengths(patterns))
    n_windows = get_lengths(patterns) - window_bytes + 1
    query_idx = sizes_to_parent_indices(n_windows)
    window_starts = concat_ranges(offsets[:-1], n_windows)
    may_match_elsewhere = queries["has_rivals"].to_numpy(zero_copy_only=False)
    states = np.where(may_match_elsewhere, UNDECIDED, ORIGINAL).astype(np.int8)[
        query_idx
    ]
    matched = np.flatnonzero(match_lengths[window_starts] >= window_bytes)
    source_doc = sources["doc"].to_numpy()[
        index.text_at(match_positions[window_starts[matched]])
    ]
    states[matched] = np.where(source_doc < doc[query_idx[matched]], REPEATED, ORIGINAL)

    run_starts, run_lengths = runs(query_idx, states)
    run_starts, run_lengths = (
        run_starts[states[run_starts] != ORIGINAL],
        run_lengths[states[run_starts] != ORIGINAL],
    )
    query_idx = query_idx[run_starts]
    span_starts = window_starts[run_starts] - offsets[query_idx]
    span_ends = span_starts + run_lengths + window_bytes - 1
    spans = zip(
        states[run_starts].tolist(),
        query_idx.tolist(),
        span_starts.tolist(),
        span_ends.tolist(),
    )
    return {
        "doc": doc[query_idx],
        "version": version[query_idx],
        "start": start[query_idx] + span_starts,
        "end": start[query_idx] + span_ends,
        "bytes": [
            patterns[q][lo:hi] if state == UNDECIDED else None
            for state, q, lo, hi in spans
        ],
    }
