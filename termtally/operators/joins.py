"""Join helpers with size-checked broadcasts and salting for skewed keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from termtally.operators.reuse import (
    coalesce_if_literal,
    count_rows,
    is_literal,
    materialize,
    observed,
    pin,
    summarize,
)
from termtally.session import get_min_heap_bytes
from termtally.sources.buckets import compute_num_buckets

BROADCAST_SETTING = "spark.termtally.broadcastBytes"
MAX_BROADCAST_BYTES = 256 << 20
HEAP_TO_BROADCAST_RATIO = 16
LABELS_PER_PAGE = 10_000
SALTS_PER_TASK = 4
MIN_ROWS_PER_SALT = 32


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the configured broadcast threshold in bytes, or a capped fraction of the heap."""
    configured = spark.conf.get(BROADCAST_SETTING, None)
    if configured is not None:
        return int(configured)
    return min(
        MAX_BROADCAST_BYTES, get_min_heap_bytes(spark) // HEAP_TO_BROADCAST_RATIO
    )


def _estimate_variable_bytes(value: Column, kind: DataType) -> Column:
    """Return an upper bound on a value's size, excluding its fixed 8-byte slot."""
    if isinstance(kind, (StringType, BinaryType)):
        return F.zeroifnull(F.octet_length(value)) + 8
    if isinstance(kind, StructType):
        nested_bytes = [
            _estimate_variable_bytes(value.getField(field.name), field.dataType)
            for field in kind
        ]
        return reduce(add, nested_bytes, F.lit(32 + 8 * len(kind)).cast("bigint"))
    if isinstance(kind, ArrayType):
        fixed_bytes = F.zeroifnull(F.array_size(value)).cast("bigint") * 9 + 16
        if isinstance(kind.elementType, NumericType):
            return fixed_bytes
        nested_bytes = F.aggregate(
            value,
            fixed_bytes,
            lambda acc, x: acc + _estimate_variable_bytes(x, kind.elementType),
        )
        return F.zeroifnull(nested_bytes)
    return F.lit(0)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an upper bound on each row's size in bytes."""
    non_numeric_fields = [
        field for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    variable_bytes = [
        _estimate_variable_bytes(F.col(field.name), field.dataType)
        for field in non_numeric_fields
    ]
    return reduce(add, variable_bytes, F.lit(32 + 8 * len(df.columns)).cast("bigint"))


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a DataFrame and return whether it is within the broadcast threshold."""
    n_bytes = df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    return n_bytes <= get_broadcast_threshold(df.sparkSession)


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its row count and estimated size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame is within the broadcast threshold."""
        return self.n_bytes <= get_broadcast_threshold(self.rows.sparkSession)

    def __add__(self, other: "Measured") -> "Measured":
        rows = self.rows.unionByName(other.rows)
        return Measured(rows, self.n_rows + other.n_rows, self.n_bytes + other.n_bytes)


def materialize_and_measure(
    df: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> Measured:
    """Materialize a DataFrame with ``materialize_fn`` and measure its size in the same job."""
    n_bytes = F.zeroifnull(F.sum(estimate_row_bytes(df)))
    materialized, metrics = observed(
        df, materialize_fn, n_rows=F.count("*"), n_bytes=n_bytes
    )
    return Measured(materialized, **metrics)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the DataFrame fits the threshold, or a sort-merge join if not."""
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _n_salts(spark: SparkSession) -> int:
    """Return the number of salts needed to spread one key across all shuffle partitions."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return SALTS_PER_TASK * max(n_partitions, spark.sparkContext.defaultParallelism)


def compute_salt(spark: SparkSession, by: Column) -> Column:
    """Compute a salt by hashing ``by``, so that it is deterministic across task retries."""
    return F.pmod(F.xxhash64(by), F.lit(_n_salts(spark))).cast("int")


def count_rows_per_key(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Count rows per key hash, returning ``_key`` and ``count`` columns."""
    return rows.groupBy(key_hash.alias("_key")).count()


class Salts:
    """Per-key salt counts that keep a skewed key from overloading a single task.

    A key with more than the target number of rows per salt is *frequent*, and gets salts in
    proportion to its row count. There are fewer frequent keys than total salts, so their number
    is bounded by the cluster size, regardless of the table size.
    """

    def __init__(self, sizes: DataFrame, key_hash: Column):
        """``sizes`` must come from ``count_rows_per_key`` with the same ``key_hash``."""
        spark, self._key = sizes.sparkSession, key_hash
        row_count = F.col("count")
        candidate_keys, metrics = observed(
            sizes,
            lambda df: pin(df.filter(row_count > MIN_ROWS_PER_SALT)),
            n_rows=F.sum(row_count),
        )
        rows_per_salt = max(
            (metrics["n_rows"] or 0) / _n_salts(spark), MIN_ROWS_PER_SALT
        )
        frequent_keys = candidate_keys.filter(row_count > rows_per_salt).select(
            "_key", F.ceil(row_count / rows_per_salt).alias("_n_salts")
        )
        self.any_frequent = count_rows(frequent_keys) > 0
        self._frequent = F.broadcast(frequent_keys)

    @classmethod
    def of(cls, rows: DataFrame, on: Sequence[str]) -> "Salts":
        """Compute salt counts from the join key frequencies in ``rows``."""
        # Cast first, because equal numbers of different types hash differently.
        key_hash = F.xxhash64(
            *[F.col(key).try_cast(rows.schema[key].dataType) for key in on]
        )
        return cls(count_rows_per_key(rows, key_hash), key_hash)

    def _match(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(self._frequent, self._key == F.col("_key"), how).drop("_key")

    def frequent(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is frequent."""
        return self._match(rows, "left_semi")

    def rare(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not frequent."""
        return self._match(rows, "left_anti") if self.any_frequent else rows

    def join(
        self, rows: DataFrame, right: DataFrame, on: Sequence[str], by: Column, how: str
    ) -> DataFrame:
        """Join with ``right`` replicated once per salt. ``on`` must include the salted key."""
        if not self.any_frequent:
            return join_null_safe(rows, right.hint("merge"), on, how)
        n_salts = F.coalesce("_n_salts", F.lit(1))
        salt = F.pmod(F.xxhash64(by), n_salts)
        all_salts = F.sequence(F.lit(0), n_salts - 1)
        salted = self._match(rows, "left").withColumn("_salt", salt).drop("_n_salts")
        replicated = self._match(right, "left").withColumn(
            "_salt", F.explode(all_salts)
        )
        replicated = replicated.drop("_n_salts").hint("merge")
        return join_null_safe(salted, replicated, [*on, "_salt"], how).drop("_salt")


def join_skewed(
    rows: DataFrame, right: DataFrame, on: Sequence[str], by: Column, how: str = "left"
) -> DataFrame:
    """Perform a null-safe join of potentially skewed ``rows`` to a table of any size.

    Key frequencies in ``rows`` are counted first. Frequent keys are salted using ``by``, which
    must vary within a key, and only their rows in ``right`` are replicated; all other rows are
    shuffled once. This does not need adaptive query execution, which stateful streams lack.
    """
    return Salts.of(rows, on).join(rows, right, on, by, how)


def join_by_document(
    left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two per-document tables on ``doc_id``.

    Neither side is broadcast: Spark would estimate their sizes from the compressed source files,
    which are many times smaller than the tokens and scores derived from them.
    """
    return left.join(right.hint("merge"), "doc_id", how)


def structs_equal(left: Column, right: Column) -> Column:
    """Build a struct equality check that Spark evaluates as a residual join condition.

    A plain equality would become an extra join key and force a bucketed side to be reshuffled.
    """
    return left.between(right, right)


def join_document_values(
    docs: DataFrame,
    values: Measured,
    extra_keys: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join a narrow table to documents on ``doc_id`` without sorting the document text.

    ``values`` is broadcast if it fits. Otherwise it is the build side of a shuffled hash join,
    repartitioned to fit in task memory. Documents already bucketed by id are not shuffled.
    """
    if values.fits_broadcast and extra_keys:
        # Spark uses a more compact hash table for a broadcast with a single numeric join key.
        aliases = {key: f"_{key}" for key in ("doc_id", *extra_keys)}
        build_side = F.broadcast(values.rows.withColumnsRenamed(aliases))
        residual_conditions = [
            structs_equal(F.col(key), F.col(aliases[key])) for key in extra_keys
        ]
        joined = docs.join(
            build_side, [F.col("doc_id") == F.col("_doc_id"), *residual_conditions], how
        )
        return joined.drop(*aliases.values())
    if values.fits_broadcast:
        return docs.join(F.broadcast(values.rows), "doc_id", how)
    key_struct = F.struct("doc_id", *extra_keys)
    value_cols = values.rows.drop("doc_id", *extra_keys).columns
    build_side = values.rows.select(
        F.col("doc_id").alias("_id"), key_struct.alias("_keys"), *value_cols
    )
    partitioned = build_side.repartition(
        compute_num_buckets(docs.sparkSession, values.n_bytes), "_id"
    )
    condition = (F.col("doc_id") == F.col("_id")) & structs_equal(
        key_struct, F.col("_keys")
    )
    return docs.join(partitioned.hint("shuffle_hash"), condition, how).drop(
        "_id", "_keys"
    )


def join_classes(
    rows: DataFrame,
    classes: DataFrame,
    on: Sequence[str] = ("label",),
    how: str = "inner",
) -> DataFrame:
    """Join a per-class table to a large DataFrame that may be skewed by class.

    ``classes`` is broadcast if it fits the threshold. Otherwise each class is salted in
    proportion to its row count, and only the few classes with multiple salts are replicated.
    """
    classes, on = pin(classes), list(on)
    if is_literal(classes) or fits_broadcast(classes):
        return rows.join(F.broadcast(classes), on, how)
    class_counts = materialize(rows.groupBy(*on).count())
    rows_per_salt = (class_counts.agg(F.sum("count")).first()[0] or 1) / _n_salts(
        rows.sparkSession
    )
    # Safe to broadcast: the number of skewed classes is bounded by the total number of salts.
    salt_counts = class_counts.select(
        *on, F.ceil(F.col("count") / rows_per_salt).alias("_n_salts")
    )
    skewed_classes = F.broadcast(salt_counts.filter("_n_salts > 1"))
    n_salts = F.coalesce("_n_salts", F.lit(1))
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    replicated = classes.join(skewed_classes, on, "left").select(
        *classes.columns, all_salts.alias("_salt")
    )
    salted = rows.join(skewed_classes, on, "left").withColumn(
        "_salt", F.spark_partition_id() % n_salts
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop(
        "_salt", "_n_salts"
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of a summary with one row per ``by`` group, or a single global row."""
    if by:
        return rows.join(
            F.broadcast(summary) if is_literal(summary) else summary, list(by), "left"
        )
    summary_struct = summary.select(F.struct("*")).scalar()
    return rows.withColumn("_summary", summary_struct).select(
        *rows.columns, "_summary.*"
    )


def with_totals(rows: DataFrame, by: Sequence[str] = (), **totals: Column) -> DataFrame:
    """Add each ``by`` group's aggregates to its rows without shuffling the group to one task."""
    summary = summarize(rows, by, **totals)
    if not is_literal(rows):
        return join_summary(rows, summary, by)
    if by:
        window = Window.partitionBy(*by)
        return coalesce_if_literal(rows).withColumns(
            {name: agg.over(window) for name, agg in totals.items()}
        )
    # Adding constants keeps a literal table literal, so reading it does not trigger a job.
    field_values = zip(summary.schema, summary.collect()[0])
    return rows.withColumns(
        {f.name: F.lit(value).cast(f.dataType) for f, value in field_values}
    )


def explode_settings(rows: DataFrame, name: str, values: Sequence) -> DataFrame:
    """Replicate each row once per value in a short list of settings."""
    return rows.withColumn(name, F.explode(F.lit(list(values))))


def cross_join_classes(
    rows: DataFrame, classes: DataFrame, name: str = "candidate", by: Sequence[str] = ()
) -> DataFrame:
    """Cross join rows with class labels, for reports that need a cell for every class.

    Use this only on aggregated rows, such as per-class or daily summaries, never on documents.
    Labels are joined as arrays of bounded size and then exploded within each partition.
    """
    n_pages = count_rows(classes) // LABELS_PER_PAGE + 1
    if n_pages > 1:
        by = [*by, "_page"]
        classes = classes.withColumn("_page", F.pmod(F.hash("label"), n_pages))
        rows = rows.withColumn(
            "_page", F.explode(F.sequence(F.lit(0), F.lit(n_pages - 1)))
        )
    label_pages = summarize(classes, by, _labels=F.collect_list("label"))
    return (
        join_summary(rows, label_pages, by)
        .withColumn(name, F.explode("_labels"))
        .drop("_labels", "_page")
    )
