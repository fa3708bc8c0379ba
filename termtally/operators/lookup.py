"""Skew-tolerant token lookups against a term table of any size.

A table within the broadcast threshold is broadcast in full. A larger one is written once, bucketed
by term, and never reshuffled. Each token then uses the first strategy that applies:

1. The hottest terms are broadcast, up to the threshold. Word frequencies are so skewed that this
   resolves most tokens without a shuffle.
2. If the rows for all missed terms fit in a second broadcast, as in a streaming micro-batch, they
   are selected from the table and broadcast.
3. A missed term that is frequent in the input documents is salted in proportion to its measured
   frequency, and only its rows are replicated.
4. Remaining tokens are shuffled to their term's bucket, where each term's row is read only once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtally.operators.joins import (
    Measured,
    Salts,
    get_broadcast_threshold,
    join_by_document,
    join_null_safe,
    count_rows_per_key,
    materialize_and_measure,
    estimate_row_bytes,
    structs_equal,
)
from termtally.operators.reuse import cached, materialize
from termtally.sources import storage
from termtally.sources.buckets import Buckets, compute_num_buckets

HEAT_LEVELS_PER_DOUBLING = 16
MARKER_HEAT = 1e100
MAX_TERMS_IN_FILTER = 1000
LAYOUT = "layout.json"

# Maps output names to SQL expressions. A list of expressions is summed element-wise into an array.
SumSpec = Mapping[str, str | Sequence[str]]


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table keyed by ``term``, where ``heat`` reflects access frequency.

    Attributes:
        table: all rows, bucketed if the table is too large to broadcast.
        n_bytes: an upper bound on the table size.
        hot_rows: the subset of rows to broadcast, or None if the whole table is broadcast.
    """

    table: DataFrame
    n_bytes: int
    hot_rows: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize a DataFrame as a lookup table. ``heat`` must not be null or negative."""
        spark = df.sparkSession
        measured = materialize_and_measure(df)
        lookup = cls(measured.rows, measured.n_bytes)
        if measured.fits_broadcast:
            return lookup
        folder = storage.new_temp_path(spark, "lookup")
        lookup.save(folder)
        return cls.load(spark, folder)

    @property
    def rows(self) -> DataFrame:
        """The table without the internal ``term_hash`` column."""
        return self.table.drop("term_hash")

    def save(self, folder: str) -> None:
        """Write the table bucketed by term, along with the size in bytes of each heat level."""
        spark = self.table.sparkSession
        n_buckets = compute_num_buckets(spark, self.n_bytes)
        path = f"{folder}/buckets"
        # Every document looks up the document marker (the null term), so rank it hottest.
        heat = F.when(F.col("term").isNull(), MARKER_HEAT).otherwise(F.col("heat"))
        term_heat = F.sum(heat).over(Window.partitionBy("term_hash"))
        level = F.floor(F.log2(1 + term_heat) * HEAT_LEVELS_PER_DOUBLING)
        hashed = self.table.withColumn("term_hash", F.xxhash64("term"))
        partitioned = hashed.repartition(n_buckets, "term_hash").withColumn(
            "level", level
        )
        buckets = Buckets.write(partitioned, path, "term_hash", n_buckets)
        # Safe to collect: levels are logarithms of a double, so there are only a few thousand.
        level_sizes = (
            buckets.open(spark, path)
            .groupBy("level")
            .agg(F.sum(estimate_row_bytes(self.rows)))
        )
        layout = {
            "buckets": asdict(buckets),
            "level_bytes": sorted(level_sizes.collect(), reverse=True),
        }
        storage.write_json(spark, f"{folder}/{LAYOUT}", layout)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Lookup":
        """Load a saved table, selecting hot rows to fit this session's broadcast threshold."""
        layout = storage.read_json(spark, f"{folder}/{LAYOUT}")
        table = Buckets(**layout["buckets"]).open(spark, f"{folder}/buckets")
        n_bytes = sum(size for _, size in layout["level_bytes"])
        available_bytes = get_broadcast_threshold(spark)
        if n_bytes <= available_bytes:
            return cls(table.drop("level"), n_bytes)
        hot_levels = []
        for level, size in layout["level_bytes"]:
            if size <= available_bytes:
                available_bytes -= size
                hot_levels.append(level)
        hot_rows = table.filter(F.col("level").isin(hot_levels)).drop(
            "level", "term_hash"
        )
        return cls(table.drop("level"), n_bytes, materialize(hot_rows))

    def join(
        self, rows: DataFrame, on: Sequence[str] = ("term",), store_misses: bool = False
    ) -> DataFrame:
        """Left-join the lookup table to ``rows`` using null-safe equality.

        If the table exceeds the broadcast threshold, ``rows`` is scanned several times, or twice
        with ``store_misses``.
        """
        if self.hot_rows is None:
            return join_null_safe(rows, F.broadcast(self.rows), on, "left")
        hits, misses = self._try_hot_rows(rows, on)
        return hits.unionByName(
            self._fetch(materialize(misses) if store_misses else misses, on)
        )

    def join_wide(self, tokens: DataFrame, doc_attributes: DataFrame) -> DataFrame:
        """Like ``join``, for tokens denormalized with the columns of a per-document table.

        Tokens that miss the broadcast drop those columns before the shuffle by term, and are
        rejoined with ``doc_attributes`` on ``doc_id`` afterwards.
        """
        if self.hot_rows is None:
            return self.join(tokens)
        hits, misses = self._try_hot_rows(tokens, ["term"])
        fetched = self._fetch(
            misses.drop(*doc_attributes.drop("doc_id").columns), ["term"]
        )
        return hits.unionByName(join_by_document(fetched, doc_attributes))

    def total(
        self, tokens: DataFrame, on: Sequence[str], by: Sequence[str], sums: SumSpec
    ) -> DataFrame:
        """Look up tokens and sum expressions over ``term`` and the table's columns per ``by``.

        Unmatched tokens are dropped, except for the document marker. Each extra token column must
        have the same value as on the marker row, and produces ``min_`` and ``max_`` columns.

        The tokens are scanned once. That pass sums the broadcast hits and reduces the misses to
        one row per document and term, with an occurrence count. The misses are cached, joined to
        their weights and co-partitioned with their document's partial sums. Only the final result
        is materialized.
        """
        is_matched = F.col("heat").isNotNull() | F.col("term").isNull()
        extra_cols = [
            column for column in tokens.columns if column not in (*by, "term")
        ]
        min_max_specs = {
            f"{func}_{name}": (func, name)
            for name in extra_cols
            for func in ("min", "max")
        }
        min_max_aggs = [
            F.expr(f"{func}({column}) AS {name}")
            for name, (func, column) in min_max_specs.items()
        ]
        if self.hot_rows is None:
            matched = self.join(tokens, on).filter(is_matched)
            return matched.groupBy(*by).agg(
                *_build_sum_exprs(sums, "{value}"), *min_max_aggs
            )

        token_keys = [column for column in tokens.columns if column in by]
        group_keys = [*by, "missed"]
        hot_sums = F.struct(*_build_sum_exprs(sums, "{value}")).alias("hot")
        first_pass = (
            self._with_hot_rows(tokens, on)
            .withColumn("missed", F.when(F.col("heat").isNull(), F.struct("term")))
            .withColumns({name: F.when(is_matched, F.col(name)) for name in extra_cols})
            .groupBy(*group_keys)
            .agg(hot_sums, F.count("*").alias("repeats"), *min_max_aggs)
            .withColumn("hot", F.when(F.col("missed").isNull(), F.col("hot")))
        )
        with cached(first_pass):
            hits = first_pass.filter("missed IS NULL").drop("repeats")
            misses = first_pass.filter("missed IS NOT NULL")
            matched = (
                self._fetch(
                    misses.select(
                        *token_keys, *min_max_specs, "missed.term", "repeats"
                    ),
                    on,
                )
                .withColumn("missed", F.when(~is_matched, F.struct("term")))
                .filter("missed IS NULL")
            )
            # A union of co-partitioned DataFrames can be grouped without another shuffle.
            # A document's misses rarely share a source partition, so skip map-side aggregation.
            repartitioned = matched.repartition(
                compute_num_buckets(tokens.sparkSession, 0), *group_keys
            )
            partials = hits.unionByName(repartitioned, allowMissingColumns=True)
            final_sums = _build_sum_exprs(
                sums, "coalesce(hot.{place}, repeats * ({value}))"
            )
            final_min_max = [
                F.expr(f"{func}({name}) AS {name}")
                for name, (func, _) in min_max_specs.items()
            ]
            return materialize(
                partials.groupBy(*group_keys)
                .agg(*final_sums, *final_min_max)
                .drop("missed")
            )

    def _with_hot_rows(self, tokens: DataFrame, on: Sequence[str]) -> DataFrame:
        """Left-join the hot rows, dropping tokens that are known to have no match in the table.

        A hot term is broadcast with all its rows. If none matches a token's other join keys, such
        as its tile, there is nothing to fetch and no need to keep aggregation state for it.
        """
        joined = join_null_safe(tokens, F.broadcast(self.hot_rows), on, "left")
        if list(on) == ["term"]:
            return joined
        hot_terms = F.broadcast(self.hot_rows.select(F.col("term").alias("_hot_term")))
        missed_term = F.when(F.col("heat").isNull(), F.col("term"))
        return joined.join(hot_terms, missed_term == F.col("_hot_term"), "left_anti")

    def _try_hot_rows(
        self, rows: DataFrame, on: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into broadcast hits (joined to the hot rows) and misses."""
        hot_rows = F.broadcast(self.hot_rows)
        return join_null_safe(rows, hot_rows, on, "inner"), join_null_safe(
            rows, hot_rows, on, "left_anti"
        )

    def _fetch(self, misses: DataFrame, on: Sequence[str]) -> DataFrame:
        """Left-join the full table to the rows that missed the broadcast."""
        key_counts = materialize_and_measure(
            count_rows_per_key(misses, F.xxhash64("term"))
        )
        if key_counts.fits_broadcast:
            lookup_subset = materialize_and_measure(
                self._rows_of(key_counts).drop("term_hash")
            )
            if lookup_subset.fits_broadcast:
                return join_null_safe(
                    misses, F.broadcast(lookup_subset.rows), on, "left"
                )

        salts = Salts(key_counts.rows, F.xxhash64("term"))
        rare_joined = self._join_buckets(salts.rare(misses), on)
        if not salts.any_frequent:
            return rare_joined
        salt_source = F.struct(*misses.columns, F.spark_partition_id())
        frequent_joined = salts.join(
            salts.frequent(misses), salts.frequent(self.rows), on, salt_source, "left"
        )
        return rare_joined.unionByName(frequent_joined)

    def _rows_of(self, sizes: Measured) -> DataFrame:
        """Select the rows for the term hashes in ``sizes``, with bucket pruning for small sets."""
        hashes = sizes.rows.select(F.col("_key").alias("term_hash"))
        if sizes.n_rows > MAX_TERMS_IN_FILTER:
            return self.table.join(F.broadcast(hashes), "term_hash", "left_semi")
        return self.table.filter(
            F.col("term_hash").isin([key for key, in hashes.collect()])
        )

    def _join_buckets(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        value_cols = [column for column in self.rows.columns if column not in on]
        build_side = self.table.select(
            "term_hash", F.struct(*on).alias("_keys"), *value_cols
        )
        keys_match = structs_equal(F.struct(*on), F.col("_keys"))
        hashes_match = F.xxhash64("term") == F.col("term_hash")
        joined = rows.join(
            build_side.hint("shuffle_hash"), hashes_match & keys_match, "left"
        )
        return joined.drop("term_hash", "_keys")


def _build_sum_exprs(sums: SumSpec, template: str) -> list[Column]:
    """Build sums from a SQL template with ``{value}`` (expression) and ``{place}`` (field path)."""

    def build_sum_sql(expr: str | Sequence[str], path: str) -> str:
        if isinstance(expr, str):
            return f"sum({template.format(value=expr, place=path)})"
        return f"array({', '.join(build_sum_sql(element, f'{path}[{i}]') for i, element in enumerate(expr))})"

    return [
        F.expr(f"{build_sum_sql(expr, name)} AS {name}") for name, expr in sums.items()
    ]
