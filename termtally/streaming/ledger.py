"""Tables with exactly-once micro-batch writes, whose cost scales with the batch size."""

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.operators.joins import broadcast_if_small
from termtally.operators.reuse import create_literal_table, materialize, observed
from termtally.sources import storage
from termtally.sources.outputs import VersionedOutput

INITIAL_BATCH_ID = -1
# Ids are often sequential. Bucketing ignores this many low bits, so a batch touches few buckets.
ID_RUN_BITS = 8


@dataclass(frozen=True)
class Ledger:
    """A table stored as a directory with one entry per batch, plus an optional initial entry.

    The table is the union of its entries, with ``merge`` (such as a sum per key) applied if set.
    Compaction is tiered: every tenth entry includes the previous nine, every hundredth the
    previous ninety-nine, and likewise for other values of ``fan_in``. Each row is therefore
    rewritten once per level, and the few entries to read are derived from the batch id alone, so
    the directory is never listed.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    fan_in: int = 10

    def _entry(self, batch_id: int) -> VersionedOutput:
        return VersionedOutput(
            self.spark, f"{self.folder}/{batch_id - INITIAL_BATCH_ID:010d}"
        )

    def _first_in(self, batch_id: int) -> int:
        """Return the id of the earliest batch included in this batch's entry."""
        span = 1
        while (
            batch_id != INITIAL_BATCH_ID and (batch_id + 1) % (span * self.fan_in) == 0
        ):
            span *= self.fan_in
        return batch_id + 1 - span

    def _entries(self, before: int, since: int = INITIAL_BATCH_ID) -> list[str]:
        """Return the paths of the entries covering the batch range ``[since, before)``."""
        paths = []
        while before > max(since, 0):
            paths.append(self._entry(before - 1).current())
            before = self._first_in(before - 1)
        initial_path = (
            self._entry(INITIAL_BATCH_ID).latest() if since < before else None
        )
        return [*paths, initial_path] if initial_path else paths

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_literal_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df) if self.merge else df

    def _write(self, df: DataFrame, entry: str) -> None:
        df.write.parquet(f"{entry}/rows")

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return self._entry(batch_id).latest() is not None

    def next_batch(self) -> int:
        """Return the id of the first uncommitted batch."""
        upper_bound = 1
        while self.has(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda batch_id: not self.has(batch_id)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or the snapshot before a batch, as needed to replay it."""
        entries = self._entries(self.next_batch() if before is None else before)
        return self._merged(self._scan([f"{entry}/rows" for entry in entries]))

    def record(self, batch_id: int, df: DataFrame) -> None:
        """Commit a batch idempotently. Batch ids must be consecutive."""
        if prior_entries := self._entries(batch_id, since=self._first_in(batch_id)):
            prior_df = self._scan([f"{entry}/rows" for entry in prior_entries])
            df = self._merged(prior_df.unionByName(df))
        self._entry(batch_id).ensure(lambda entry: self._write(df, entry))


@dataclass(frozen=True)
class BucketedLedger(Ledger):
    """A ledger whose entries are bucketed by ``doc_id``, with more buckets for larger entries.

    Up to ``max_named_buckets`` buckets are read directly by path, without touching the rest. Above
    that limit, Spark lists the entries and a join prunes their buckets.
    """

    rows_per_bucket: int = 100_000
    max_named_buckets: int = 32

    def _write(self, df: DataFrame, entry: str) -> None:
        n_rows, min_id, max_id = df.agg(
            F.count("*"), F.min("doc_id"), F.max("doc_id")
        ).first()
        layout = {
            "n_buckets": n_rows // self.rows_per_bucket + 1,
            "low": min_id,
            "high": max_id,
        }
        bucketed_df = df.withColumn("bucket", _bucket(layout)).repartition("bucket")
        _, metrics = observed(
            bucketed_df.sortWithinPartitions("bucket", "doc_id"),
            lambda sorted_df: sorted_df.write.parquet(
                f"{entry}/rows", partitionBy="bucket"
            ),
            buckets=F.collect_set("bucket"),
        )
        layout["empty"] = sorted(
            set(range(layout["n_buckets"])).difference(metrics["buckets"])
        )
        storage.write_json(self.spark, f"{entry}/layout.json", layout)

    def near(self, ids: DataFrame, before: int) -> DataFrame:
        """Read unmerged rows from only the buckets that may contain the given ids."""
        entries = self._entries(before)
        if not entries:
            return self._scan([])
        layouts = [
            storage.read_json(self.spark, f"{entry}/layout.json") for entry in entries
        ]
        buckets = F.posexplode(F.array(*map(_bucket, layouts))).alias("entry", "bucket")
        candidates = ids.select(buckets).dropna().distinct()
        if (
            len(collected := candidates.take(self.max_named_buckets + 1))
            <= self.max_named_buckets
        ):
            return self._scan(
                [
                    f"{entries[index]}/rows/bucket={bucket}"
                    for index, bucket in collected
                ]
            )
        candidates = broadcast_if_small(materialize(candidates))
        reader = self.spark.read.schema(f"{self.schema}, bucket bigint")

        def read_pruned_entry(index: int, entry: str) -> DataFrame:
            entry_buckets = candidates.filter(F.col("entry") == index)
            return (
                reader.parquet(f"{entry}/rows")
                .join(entry_buckets, "bucket", "left_semi")
                .drop("bucket")
            )

        return reduce(DataFrame.union, starmap(read_pruned_entry, enumerate(entries)))

    def fetch(self, ids: DataFrame, before: int) -> DataFrame:
        """Look up the rows for the given distinct ids in the snapshot before a batch."""
        lookup_ids = broadcast_if_small(ids.select("doc_id"))
        return self._merged(
            self.near(ids, before).join(lookup_ids, "doc_id", "left_semi")
        )


def _bucket(layout: dict) -> Column:
    """Return the bucket for ``doc_id`` in an entry, or null if the entry cannot contain that id."""
    id_prefix = F.shiftright(F.col("doc_id").cast("bigint"), ID_RUN_BITS)
    bucket = F.pmod(F.xxhash64(id_prefix), layout["n_buckets"])
    is_in_range = F.col("doc_id").between(layout["low"], layout["high"])
    return F.when(is_in_range & ~bucket.isin(layout.get("empty", [])), bucket)
