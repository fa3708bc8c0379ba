"""Align two tokenizers on a corpus, to distil or transfer a model across vocabularies.

Token boundaries shared by tokenizers A and B split a text into *groups*: the shortest byte spans
that both encode with whole tokens. The pair of tokens that ends a group is a *link*. Link counts
over a corpus show which token of A corresponds to each token of B.

Texts are aligned map-side (see ``merge_path``), and only the counts per id pair are shuffled. In
every link, one token is a suffix of the other, so the number of distinct links is bounded by the
byte size of the two vocabularies, regardless of corpus size. Long texts are aligned in sections,
so only the result grows with text length, not the intermediate arrays.
"""

import hashlib
import os
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtally.errors import InputError
from termtally.llm import merge_path
from termtally.llm.arrays import sizes_to_offsets, concat_ranges
from termtally.llm.byte_tokens import ByteTokenizer, load_tokenizer, sections
from termtally.llm.frames import (
    arrow_schema,
    nondeterministic_arrow_udf,
    apply_text_udf,
    with_struct_fields,
)
from termtally.llm.vocabularies import read_bytes

ALIGNMENT = (
    "ids_a array<int>, ids_b array<int>, group_sizes_a array<int>, group_sizes_b array<int>, "
    "links array<bigint>"
)
OVERLAPS = "overlaps_a array<int>, overlaps_b array<int>"
GROUP_FIELDS = ("ids_a", "ids_b", "group_sizes_a", "group_sizes_b")
SUMMARY = (
    "n_a bigint, n_b bigint, n_groups bigint, links array<bigint>, groups_sha256 string"
)
LINK_SCORES = "n_best bigint, count_sum bigint"
ID_BITS = 32
SECTION_BYTES = 1 << 19
GROUPS_AT_ONCE = 1 << 17
MAX_DISTINCT_LINKS = 4_000_000


def compute_alignment(
    spark: SparkSession,
    vocabulary_a: str = "byte_bpe_50k.json",
    vocabulary_b: str = "piece_bpe_32k.model",
    with_overlaps: bool = False,
    section_bytes: int = SECTION_BYTES,
) -> Column:
    """Return a struct column that aligns the two tokenizations of each row's full ``text``.

    A vocabulary is a byte-level ``.json`` from the tokenizers library or a SentencePiece model.
    Both receive the text with one space prepended, and treat special token strings as plain text.

    The fields are ``ids_a`` and ``ids_b``; ``group_sizes_a`` and ``group_sizes_b``, the number of
    tokens per group; and ``links``, each group's last ids packed as ``id_a << 32 | id_b``.
    ``with_overlaps`` adds ``overlaps_a`` and ``overlaps_b``, the 0-based indices of all token
    pairs that share a byte. Texts are aligned ``section_bytes`` at a time, which bounds working
    memory without affecting the result.
    """
    if section_bytes < 1:
        raise ValueError("a section has at least one byte")
    get_tokenizers = _broadcast_tokenizers(spark, vocabulary_a, vocabulary_b)

    def align(texts: list[bytes]) -> dict[str, pa.Array]:
        prefixed = [text and b" " + text for text in texts]
        align_args = (*get_tokenizers(), with_overlaps)
        if max(map(len, prefixed), default=0) <= section_bytes:
            return _align_batch(prefixed, *align_args)
        rows = [_align_sections(text, section_bytes, *align_args) for text in prefixed]
        return {
            name: pa.concat_arrays([row.pop(name) for row in rows])
            for name in list(rows[0])
        }

    ddl = f"{ALIGNMENT}, {OVERLAPS}" if with_overlaps else ALIGNMENT
    return apply_text_udf(align, ddl, F.try_validate_utf8("text"))


def align_tokens(docs: DataFrame, **choices) -> DataFrame:
    """Tokenize each full text with two vocabularies and split the tokens into aligned groups.

    Adds the fields of ``compute_alignment``, to which ``choices`` is forwarded. All fields are
    empty if the text is null, empty or invalid UTF-8, or if either tokenizer cannot encode it
    losslessly. Each row is aligned independently, including duplicates.
    """
    return with_struct_fields(docs, compute_alignment(docs.sparkSession, **choices))


def count_links(aligned: DataFrame) -> DataFrame:
    """Return the total link count ``n`` and an ``is_best`` flag per ``id_a``, ``id_b`` pair.

    A pair is best if it has the highest count for its ``id_b``, including ties.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count()
    pairs = counts.select(
        F.shiftright("link", ID_BITS).cast("int").alias("id_a"),
        F.col("link").bitwiseAND((1 << ID_BITS) - 1).cast("int").alias("id_b"),
        F.col("count").alias("n"),
    )
    return pairs.withColumn(
        "is_best", F.col("n") == F.max("n").over(Window.partitionBy("id_b"))
    )


def map_vocabularies(docs: DataFrame, **vocabularies: str) -> DataFrame:
    """Count how often each pair of tokens from two vocabularies ends at the same byte offset."""
    return count_links(align_tokens(docs.select("text"), **vocabularies))


def score_links(aligned: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Score how typical each row's ``links`` are, based on the result of ``count_links``.

    Adds ``n_best``, the number of links whose pair is best, and ``count_sum``, the sum of the pair
    counts of all links. Unseen pairs and null links contribute zero. The counts table is bounded
    by the vocabularies, so it is size-checked and broadcast to avoid shuffling the rows.
    """
    link = F.shiftleft(F.col("id_a").cast("bigint"), ID_BITS) + F.col("id_b")
    pairs = link_counts.select(link.alias("link"), "n", "is_best")
    table = pairs.limit(MAX_DISTINCT_LINKS + 1).toArrow()
    if table.num_rows > MAX_DISTINCT_LINKS:
        raise InputError(
            "these vocabularies have too many distinct links for a broadcast"
        )
    broadcast = aligned.sparkSession.sparkContext.broadcast(table.combine_chunks())

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known_links = broadcast.value["link"].combine_chunks()
        lookups = [
            np.append(broadcast.value[name].to_numpy(), 0) for name in ("is_best", "n")
        ]
        for links in batches:
            indices = (
                pc.index_in(links.flatten(), known_links)
                .fill_null(len(known_links))
                .to_numpy()
            )
            offsets = sizes_to_offsets(_list_lengths(links))
            sums = [
                np.diff(sizes_to_offsets(lookup[indices])[offsets])
                for lookup in lookups
            ]
            yield pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

    return with_struct_fields(
        aligned, nondeterministic_arrow_udf(score, LINK_SCORES)("links")
    )


def summarize_alignment(alignment: Column) -> Column:
    """Summarize an alignment as ``n_a``, ``n_b``, ``n_groups``, ``links`` and a fingerprint.

    ``groups_sha256`` is the hex digest of the groups serialized as ``a1,a2|b1;a3|b2,b3`` with
    decimal ids, or empty if there are no tokens. Use it to compare runs. When applied directly to
    the result of ``compute_alignment``, this runs in the same Python worker, so the id arrays are
    never sent to the JVM.
    """

    def summarize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        writer = _GroupWriter()
        for batch in batches:
            lists = [batch.field(name) for name in GROUP_FIELDS]
            columns = [
                *map(_list_lengths, lists[:3]),
                batch.field("links"),
                writer.digests(*lists),
            ]
            yield pa.record_batch(columns, schema).to_struct_array()

    schema = arrow_schema(SUMMARY)
    return nondeterministic_arrow_udf(summarize, SUMMARY)(alignment)


def _broadcast_tokenizers(
    spark: SparkSession, *files: str
) -> Callable[[], list[ByteTokenizer]]:
    """Broadcast the vocabulary files and return a function that lazily loads their tokenizers.

    A Python worker keeps its copy of a broadcast, so tokenizer caches are reused across tasks.
    """
    broadcast = spark.sparkContext.broadcast(
        {"files": [(file, read_bytes(file)) for file in files]}
    )

    def get_tokenizers() -> list[ByteTokenizer]:
        if "loaded" not in broadcast.value:
            # A task has one core, but the library would start a thread for every visible core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            broadcast.value["loaded"] = [
                load_tokenizer(*file) for file in broadcast.value["files"]
            ]
        return broadcast.value["loaded"]

    return get_tokenizers


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _to_list_array(
    values: np.ndarray, offsets: np.ndarray, kind: type = np.int32
) -> pa.Array:
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.astype(kind, copy=False)
    )


def _align_batch(
    texts: list[bytes], first: ByteTokenizer, second: ByteTokenizer, with_overlaps: bool
) -> dict[str, pa.Array]:
    """Align texts as one sequence. Each text ends on a shared token boundary, closing a group."""
    a, b = first.encode(texts), second.encode(texts)
    a, b = a.only(a.exact & b.exact), b.only(a.exact & b.exact)
    overlaps = merge_path.find_overlaps(np.cumsum(a.sizes), np.cumsum(b.sizes))
    last_a, last_b = merge_path.find_group_ends(overlaps)
    offsets_a = sizes_to_offsets(a.counts)
    offsets_b = sizes_to_offsets(b.counts)
    group_offsets = np.searchsorted(last_a, offsets_a)
    links = a.ids[last_a].astype(np.int64) << ID_BITS | b.ids[last_b]
    columns = {
        "ids_a": _to_list_array(a.ids, offsets_a),
        "ids_b": _to_list_array(b.ids, offsets_b),
        "group_sizes_a": _to_list_array(np.diff(last_a, prepend=-1), group_offsets),
        "group_sizes_b": _to_list_array(np.diff(last_b, prepend=-1), group_offsets),
        "links": _to_list_array(links, group_offsets, np.int64),
    }
    if with_overlaps:
        pair_offsets = np.searchsorted(overlaps.a, offsets_a)
        columns["overlaps_a"] = _to_list_array(
            overlaps.a - np.repeat(offsets_a[:-1], np.diff(pair_offsets)), pair_offsets
        )
        columns["overlaps_b"] = _to_list_array(
            overlaps.b - np.repeat(offsets_b[:-1], np.diff(pair_offsets)), pair_offsets
        )
    return columns


def _align_sections(
    text: bytes,
    n_bytes: int,
    first: ByteTokenizer,
    second: ByteTokenizer,
    with_overlaps: bool,
) -> dict[str, pa.Array]:
    """Align one text section by section. The result is empty if any section has no tokens."""
    parts = defaultdict(list)
    token_offsets = {"a": 0, "b": 0}
    for section in sections(text, n_bytes, first, second):
        aligned = _align_batch([section], first, second, with_overlaps)
        values = {name: lists.flatten().to_numpy() for name, lists in aligned.items()}
        if not len(values["links"]):
            return aligned
        for side in token_offsets if with_overlaps else ():
            values[f"overlaps_{side}"] = (
                values[f"overlaps_{side}"] + token_offsets[side]
            )
            token_offsets[side] += len(values[f"ids_{side}"])
        for name, arr in values.items():
            parts[name].append(arr)
    combined = {name: np.concatenate(parts.pop(name)) for name in list(parts)}
    return {
        name: _to_list_array(arr, np.array([0, len(arr)]), arr.dtype)
        for name, arr in combined.items()
    }


class _GroupWriter:
    """Serializes groups as text, using a lookup table of every id and separator combination."""

    SEPARATORS = ",|;"

    def __init__(self):
        self._table = pa.array([], pa.large_string())

    def digests(self, *columns: pa.Array) -> list[str]:
        """Hash each row's serialized groups, given two id columns and two group size columns."""
        ids_a, ids_b, sizes_a, sizes_b = (
            column.flatten().to_numpy() for column in columns
        )
        n_groups = _list_lengths(columns[2])
        row_offsets = sizes_to_offsets(n_groups)
        hashers = [hashlib.sha256() for _ in n_groups]
        for chunk_start in range(0, len(sizes_a), GROUPS_AT_ONCE):
            chunk_sizes_a, chunk_sizes_b = (
                sizes[chunk_start : chunk_start + GROUPS_AT_ONCE]
                for sizes in (sizes_a, sizes_b)
            )
            chunk_ids_a, ids_a = np.split(ids_a, [chunk_sizes_a.sum()])
            chunk_ids_b, ids_b = np.split(ids_b, [chunk_sizes_b.sum()])
            serialized, byte_offsets = self._write(
                chunk_ids_a, chunk_ids_b, chunk_sizes_a, chunk_sizes_b
            )
            starts = byte_offsets[
                np.clip(row_offsets - chunk_start, 0, len(chunk_sizes_a))
            ]
            # Drop the trailing separator after the last group of a row.
            ends = starts[1:] - (row_offsets[1:] <= chunk_start + len(chunk_sizes_a))
            for row in np.flatnonzero(np.diff(starts)):
                hashers[row].update(serialized[starts[row] : ends[row]])
        return [hasher.hexdigest() if n else "" for hasher, n in zip(hashers, n_groups)]

    def _write(
        self,
        ids_a: np.ndarray,
        ids_b: np.ndarray,
        sizes_a: np.ndarray,
        sizes_b: np.ndarray,
    ) -> tuple[memoryview, np.ndarray]:
        """Return the serialized groups, each with a trailing separator, and their byte offsets."""
        stride = len(self.SEPARATORS)
        group_offsets = sizes_to_offsets(sizes_a + sizes_b)
        indices = np.empty(group_offsets[-1], np.int64)
        indices[concat_ranges(group_offsets[:-1], sizes_a)] = ids_a * stride
        indices[concat_ranges(group_offsets[:-1] + sizes_a, sizes_b)] = ids_b * stride
        indices[group_offsets[:-1] + sizes_a - 1] += self.SEPARATORS.index("|")
        indices[group_offsets[1:] - 1] += self.SEPARATORS.index(";")
        if (max_index := int(indices.max(initial=0))) >= len(self._table):
            ids = range(1 << (max_index // stride).bit_length())
            entries = [
                f"{token_id}{sep}" for token_id in ids for sep in self.SEPARATORS
            ]
            self._table = pa.array(entries, pa.large_string())
        _, byte_offsets, serialized = self._table.take(indices).buffers()
        return (
            memoryview(serialized),
            np.frombuffer(byte_offsets, np.int64)[group_offsets],
        )
