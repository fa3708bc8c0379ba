"""Block-partitioned document storage for iterative training algorithms.

Documents are hash-partitioned into blocks of bounded size and written once, with tokens
dictionary-encoded against a per-block vocabulary. Each iteration joins in one row per term of a
block, processes the tokens with NumPy, and emits one row per term or per document. Tokens are never
reshuffled, so shuffle size scales with the much smaller block vocabularies.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from termtally.functions.vectors import constant_vector
from termtally.operators.joins import Measured, join_null_safe
from termtally.sources.buckets import Buckets
from termtally.sources.storage import new_temp_path

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Block size limit: token count times the width of the per-term and per-document vectors.
CELLS_PER_BLOCK = 1 << 28
MIN_LANES = 16
# A document's own vector uses about as much memory as this many tokens.
TOKENS_PER_ROW = 16
CELLS_PER_RUN = 1 << 16
ROWS_PER_BATCH = 10_000


class Block:
    """An in-memory block within a task. Documents and terms are each indexed from 0.

    Attributes:
        lengths: the token count of each document.
        tokens: the term index of each token, concatenated in document order.
    """

    def __init__(self, rows: pa.Table):
        self._rows = rows
        tokens = self.of_documents("tokens")
        self.lengths = tokens.value_lengths().to_numpy()
        self.tokens = tokens.flatten().to_numpy()
        self.n_docs, self.n_terms = len(tokens), int(self.tokens.max(initial=-1)) + 1

    def _in_order(self, name: str, is_term: bool) -> pa.Array:
        rows = pa.table({"place": self._rows["place"], "value": self._rows[name]})
        mask = pc.equal(self._rows["is_term"], is_term)
        return rows.filter(mask).sort_by("place")["value"].combine_chunks()

    def of_documents(self, name: str) -> pa.Array:
        """Return a stored document column, ordered by document index."""
        return self._in_order(name, is_term=False)

    def terms(self) -> pa.Array:
        """Return the block's vocabulary, ordered by term index."""
        return self._in_order("term", is_term=True)

    def given(self, name: str) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield ``(indices, values)`` batches of a side input, skipping nulls and empty arrays."""
        for batch in self._rows.select(["place", name]).to_batches():
            rows = batch.drop_null()
            if isinstance(rows[name], pa.ListArray):
                rows = rows.filter(pc.greater(rows[name].value_lengths(), 0))
            if rows.num_rows:
                yield rows["place"].to_numpy(), rows[name]

    def matrix(self, name: str, n_rows: int, width: int) -> np.ndarray:
        """Return a per-term or per-document side input as a matrix, zero-filling missing rows."""
        values = np.zeros((n_rows, width))
        for indices, arrays in self.given(name):
            values[indices] = arrays.flatten().to_numpy().reshape(-1, width)
        return values

    def runs(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each token's document and term index, in chunks whose vectors fit in CPU cache."""
        doc_indices = np.repeat(np.arange(self.n_docs, dtype=np.int32), self.lengths)
        chunk_size = max(1, CELLS_PER_RUN // width)
        for start in range(0, len(doc_indices), chunk_size):
            yield doc_indices[start : start + chunk_size], self.tokens[
                start : start + chunk_size
            ]

    def sum_per_document(
        self, vector_fn: Callable[[np.ndarray, np.ndarray], np.ndarray], width: int
    ) -> np.ndarray:
        """Sum the token vectors from ``vector_fn(doc_indices, term_indices)`` by document."""
        sums = np.zeros((self.n_docs, width))
        for doc_indices, term_indices in self.runs(width):
            starts = np.flatnonzero(np.diff(doc_indices, prepend=-1))
            sums[doc_indices[starts]] += np.add.reduceat(
                vector_fn(doc_indices, term_indices), starts
            )
        return sums

    def sum_per_term(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-document rows of ``weights`` by term, once for each occurrence."""
        sums = np.zeros((weights.shape[1], self.n_terms))
        for doc_indices, term_indices in self.runs(1):
            doc_offsets = (doc_indices - doc_indices[0]).astype(np.intp)
            term_indices = term_indices.astype(np.intp)
            for total, weight_column in zip(
                sums, weights[doc_indices[0] : doc_indices[-1] + 1].T.copy()
            ):
                np.add.at(total, term_indices, weight_column[doc_offsets])
        return sums.T


# Returns columns with one value per term or per document. A matrix becomes an array column.
BlockFn = Callable[[Block], Sequence[np.ndarray | pa.Array]]


def normalize_log_scores(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the posteriors (softmax) and log normalizer (log-sum-exp) of each row of log scores."""
    max_scores = scores.max(axis=1, keepdims=True)
    probs = np.exp(scores - max_scores)
    total = probs.sum(axis=1, keepdims=True)
    probs /= total
    return probs, (max_scores + np.log(total)).ravel()


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def _table(columns: Sequence[np.ndarray | pa.Array], schema: pa.Schema) -> pa.Table:
    def to_column(values: np.ndarray | pa.Array) -> np.ndarray | pa.Array:
        if isinstance(values, np.ndarray) and values.ndim == 2:
            return to_list_array(np.full(len(values), values.shape[1]), values.ravel())
        return values

    table = pa.table(
        [to_column(values) for values in columns], names=schema.names
    ).cast(schema)
    return pa.Table.from_batches(table.to_batches(ROWS_PER_BATCH), schema)


def _encode_block(docs: pa.Table, schema: pa.Schema) -> pa.Table:
    """Dictionary-encode ``tokens`` and return the document rows followed by one row per term."""
    block_id = docs["block"][0]
    docs = docs.filter(docs["tokens"].is_valid())
    tokens = docs["tokens"].combine_chunks()
    dict_encoded = tokens.flatten().dictionary_encode(null_encoding="encode")

    def build_rows(n_rows: int, is_term: bool, columns: dict) -> pa.Table:
        column_data = columns | {
            "block": pa.repeat(block_id, n_rows),
            "place": np.arange(n_rows),
        }
        column_data["is_term"] = np.full(n_rows, is_term)
        return _table(
            [column_data.get(f.name, pa.nulls(n_rows, f.type)) for f in schema], schema
        )

    doc_columns = dict(zip(docs.column_names, docs.columns))
    doc_columns["tokens"] = to_list_array(
        tokens.value_lengths().to_numpy(), dict_encoded.indices
    )
    term_rows = build_rows(
        len(dict_encoded.dictionary), True, {"term": dict_encoded.dictionary}
    )
    return pa.concat_tables([build_rows(len(docs), False, doc_columns), term_rows])


def _assign_block_id(spark: SparkSession, n_blocks: int) -> Column:
    """Map each document to a block id. Ids are chosen so that each hashes to a distinct bucket."""
    id_per_bucket = (
        spark.range(32 * n_blocks)
        .groupBy(F.pmod(F.hash("id"), n_blocks))
        .agg(F.min("id"))
    )
    block_ids = sorted(block_id for _, block_id in id_per_bucket.collect())
    return constant_vector(block_ids, "bigint")[
        F.pmod(F.xxhash64("doc_id"), len(block_ids))
    ]


@dataclass(frozen=True)
class Blocks:
    """Stored document and term ``rows``, each with a ``block`` id and block-local index (``place``)."""

    rows: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, docs: DataFrame, width: int) -> "Blocks":
        """Store ``doc_id``, ``tokens`` and any other columns in blocks sized for vectors of ``width``.

        Uses the fewest blocks the size limit and core count allow, since each duplicates common terms.
        """
        spark = docs.sparkSession
        total_size = (
            docs.agg(F.sum(F.array_size("tokens") + TOKENS_PER_ROW)).first()[0] or 1
        )
        n_cores = spark.sparkContext.defaultParallelism
        n_blocks = n_cores * ceil(
            total_size * max(width, MIN_LANES) / CELLS_PER_BLOCK / n_cores
        )
        partitioned = docs.withColumn(
            "block", _assign_block_id(spark, n_blocks)
        ).repartition(n_blocks, "block")
        schema_exprs = (
            "0 AS place",
            "array(0) AS tokens",
            "true AS is_term",
            "tokens[0] AS term",
        )
        schema = partitioned.selectExpr(
            *partitioned.drop("tokens").columns, *schema_exprs
        ).schema.toNullable()
        arrow_schema = to_arrow_schema(schema)
        rows = partitioned.groupBy("block").applyInArrow(
            lambda group: _encode_block(group, arrow_schema), schema
        )
        return cls(
            store_by_block(rows, new_temp_path(spark, "blocks"), n_blocks), n_blocks
        )

    @property
    def documents(self) -> DataFrame:
        """One row per document."""
        return self.rows.where("NOT is_term").drop("is_term", "term")

    @property
    def vocabulary(self) -> DataFrame:
        """One row per block and ``term``."""
        return self.rows.where("is_term").select("block", "place", "term")

    def send(self, terms: Measured) -> DataFrame:
        """Build a side input by joining a table with one row per ``term`` to the block vocabularies."""
        lookup = (
            F.broadcast(terms.rows)
            if terms.fits_broadcast
            else terms.rows.hint("merge")
        )
        joined = join_null_safe(self.vocabulary, lookup, ["term"], "inner").drop("term")
        return (
            joined
            if terms.fits_broadcast
            else joined.repartition(self.n_blocks, "block")
        )

    def per_term(
        self, block_fn: BlockFn, output_ddl: str, *given: DataFrame
    ) -> DataFrame:
        """Apply ``block_fn``, returning one row per block and ``term`` with the ``output_ddl`` columns.

        Each side input in ``given`` comes from ``send`` or is a stored result of ``per_document``.
        """
        return self._apply(
            lambda block: [block.terms(), *block_fn(block)], ["term"], output_ddl, given
        )

    def per_document(
        self, block_fn: BlockFn, output_ddl: str, *given: DataFrame
    ) -> DataFrame:
        """Like ``per_term``, but return one row per ``doc_id`` with its ``block`` and ``place``."""
        keys = ["block", "place", "doc_id"]
        return self._apply(
            lambda block: [*map(block.of_documents, keys), *block_fn(block)],
            keys,
            output_ddl,
            given,
        )

    def _apply(
        self,
        block_fn: BlockFn,
        keys: list[str],
        output_ddl: str,
        given: Sequence[DataFrame],
    ) -> DataFrame:
        schema = StructType(
            [*self.rows.select(keys).schema, *StructType.fromDDL(output_ddl)]
        )
        arrow_schema = to_arrow_schema(schema)
        # A union of co-partitioned tables can be grouped without another shuffle, but only
        # after the table qualifiers are stripped from their columns.
        rows, *side_inputs = [
            table.toDF(*table.columns) for table in (self.rows, *given)
        ]
        for table in side_inputs:
            rows = rows.unionByName(table, allowMissingColumns=True)
        # Use empty arrays because consecutive null arrays take quadratic time to convert to Arrow.
        array_columns = [
            field.name for field in rows.schema if isinstance(field.dataType, ArrayType)
        ]
        rows = rows.withColumns(
            {name: F.coalesce(name, F.array()) for name in array_columns}
        )
        return rows.groupBy("block").applyInArrow(
            lambda group: _table(block_fn(Block(group)), arrow_schema), schema
        )


def store_by_block(rows: DataFrame, path: str, n_blocks: int) -> DataFrame:
    """Write rows to a new directory and read them back, bucketed by ``block`` to avoid a shuffle."""
    return Buckets.write(rows, path, "block", n_blocks).open(rows.sparkSession, path)
