"""A compressed file format for token ids, written and read in parallel.

An output consists of two Parquet tables and a manifest:

* ``blocks``: one row per chunk of whole documents, with their ids and lengths and a rANS frame of
  their tokens. Consecutive blocks written by one task form a ``shard``, and ``offset`` is a
  block's token offset within its shard.
* ``shards``: the global token offset of each shard.
* ``tokens.json``: the vocabulary and the frequency table shared by all frames.

Every block has its own checkpoint and checksum, so any task can decode any block, and corruption
is detected and limited to the affected block.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import PurePath

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtally.llm.arrays import sizes_to_offsets, get_lengths
from termtally.llm.frames import (
    arrow_schema,
    skew_safe_left_join,
    select_as,
    iter_text_chunks,
    working_tables,
)
from termtally.llm.rans import RansCodec, checksum, normalize_frequencies
from termtally.llm.tokenizing import Vocabulary
from termtally.sources import storage
from termtally.sources.outputs import VersionedOutput

BLOCKS_SCHEMA = "shard bigint, offset bigint, doc_ids array<bigint>, lengths array<bigint>, frame binary"
SHARDS_SCHEMA = "shard bigint, shard_start bigint"
MANIFEST_FILE = "tokens.json"
# Frames are large and already compressed. Small row groups limit writer and reader memory use.
BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary | None = None,
    sort_by_id: bool = True,
    block_tokens: int = 1 << 20,
    overwrite: bool = False,
) -> None:
    """Tokenize each full text once, append the end token id, and write the ids to a new output.

    Documents are sorted by ascending id, with nulls last and ties broken by a hash of their tokens.
    If ``sort_by_id`` is false, input order is preserved, which retains any randomized ordering and
    avoids a shuffle. Every row is written, including duplicates. Null or empty text yields only
    the end token id, and empty input yields an output with no blocks. Other columns are not read.
    """
    spark = docs.sparkSession
    vocabulary = vocabulary or Vocabulary()
    with VersionedOutput(spark, path).publish(overwrite) as version_dir, working_tables(
        spark
    ) as materialize:
        doc_id = F.col("doc_id").cast("bigint")
        tokens = materialize(
            _with_row_order(
                select_as(docs, doc_id=doc_id, ids=vocabulary.packed_ids(spark))
            )
        )
        counts = _count_ids(tokens, vocabulary.id_type, vocabulary.n_ids)
        frequencies = normalize_frequencies(counts)
        if sort_by_id:
            sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("ids"), "position"
            tokens = _with_row_order(tokens.orderBy(*sort_keys))
        blocks = _encode_blocks(
            tokens, vocabulary.id_type, RansCodec(frequencies), block_tokens
        )
        blocks.write.options(**BLOCK_FILE_OPTIONS).parquet(f"{version_dir}/blocks")
        written_blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(
            f"{version_dir}/blocks"
        )
        _compute_shard_offsets(written_blocks).write.parquet(f"{version_dir}/shards")
        manifest = {
            "vocabulary": PurePath(vocabulary.file).name,
            "end_id": vocabulary.end_id,
            "n_tokens": int(counts.sum()),
            "frequencies": frequencies.tolist(),
        }
        storage.write_json(spark, f"{version_dir}/{MANIFEST_FILE}", manifest)


def _with_row_order(df: DataFrame) -> DataFrame:
    """Record row order in ``position``, since a table does not preserve order across files."""
    return df.withColumn("position", F.monotonically_increasing_id())


def _count_ids(tokens: DataFrame, id_type: np.dtype, vocab_size: int) -> np.ndarray:
    """Count each token id across the corpus. Each task emits at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for packed in iter_text_chunks(batch["ids"]):
                ids = np.frombuffer(b"".join(packed.to_pylist()), id_type)
                counts += np.bincount(ids, minlength=vocab_size)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    totals = np.zeros(vocab_size, np.int64)
    for token_id, n in partial_counts.groupBy("id").sum("n").collect():
        totals[token_id] = n
    return totals


def _chunk_documents(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[tuple[int, list[tuple]]]:
    """Yield consecutive rows in chunks of about ``target_bytes``, with their shard's id.

    A shard's id is the position of its first row.
    """
    shard = None
    next_position = None
    chunk = []
    chunk_bytes = 0
    for batch in batches:
        columns = (batch[name].to_pylist() for name in ("position", "doc_id", "ids"))
        for position, doc_id, ids in zip(*columns):
            if chunk and (position != next_position or chunk_bytes >= target_bytes):
                yield shard, chunk
                chunk, chunk_bytes = [], 0
            shard = shard if position == next_position else position
            chunk.append((doc_id, ids))
            next_position = position + 1
            chunk_bytes = chunk_bytes + len(ids)
    if chunk:
        yield shard, chunk


def _encode_blocks(
    tokens: DataFrame, id_type: np.dtype, codec: RansCodec, block_tokens: int
) -> DataFrame:
    schema = arrow_schema(BLOCKS_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = Counter()
        for shard, chunk in _chunk_documents(batches, block_tokens * id_type.itemsize):
            doc_ids, packed = zip(*chunk)
            ids = np.frombuffer(b"".join(packed), id_type)
            lengths = get_lengths(packed) // id_type.itemsize
            block = shard, tokens_written[shard], doc_ids, lengths, codec.encode(ids)
            yield pa.record_batch([[value] for value in block], schema=schema)
            tokens_written[shard] += len(ids)

    return tokens.mapInArrow(encode_partition, BLOCKS_SCHEMA)


def _compute_shard_offsets(blocks: DataFrame) -> DataFrame:
    """Compute shard token offsets with a running total over only about one row per write task."""
    n_tokens = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    shard_sizes = blocks.groupBy("shard").agg(F.sum(n_tokens).alias("n"))
    start = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    return shard_sizes.select("shard", start.alias("shard_start"))


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode and validate every block of an output. A corrupt block fails the job.

    Returns one row per document with ``doc_id``, ``start`` (its global token offset),
    ``n_tokens``, ``ids_crc32`` (over its ids as little-endian unsigned 32-bit integers) and,
    if ``with_ids`` is true, the ``ids`` themselves.
    """
    version_dir = VersionedOutput(spark, path).current()
    codec = RansCodec(
        np.array(
            storage.read_json(spark, f"{version_dir}/{MANIFEST_FILE}")["frequencies"]
        )
    )
    ddl = "shard bigint, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    ddl += ", ids array<int>" if with_ids else ""
    schema = arrow_schema(ddl)

    def decode_block(block: dict) -> pa.RecordBatch:
        ids = codec.decode(block["frame"])
        offsets = sizes_to_offsets(np.array(block["lengths"]))
        if offsets[-1] != len(ids):
            raise ValueError(
                "the lengths of a block's documents do not match its frame"
            )
        columns = {
            "shard": [block["shard"]] * len(block["doc_ids"]),
            "doc_id": block["doc_ids"],
            "start": block["offset"] + offsets[:-1],
            "n_tokens": block["lengths"],
            "ids_crc32": [
                checksum(doc_tokens) for doc_tokens in np.split(ids, offsets[1:-1])
            ],
            "ids": pa.ListArray.from_arrays(offsets, ids.view(np.int32)),
        }
        return pa.record_batch(columns, schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield decode_block(batch.slice(row, 1).to_pylist()[0])

    decoded = (
        spark.read.schema(BLOCKS_SCHEMA)
        .parquet(f"{version_dir}/blocks")
        .mapInArrow(decode_partition, ddl)
    )
    shards = spark.read.schema(SHARDS_SCHEMA).parquet(f"{version_dir}/shards")
    joined = skew_safe_left_join(decoded, shards, ["shard"], by=F.col("start"))
    start = F.col("shard_start") + F.col("start")
    return joined.withColumn("start", start).drop("shard", "shard_start")
