"""Resolve the owner (first occurrence) of each corpus block's seeds using batched messages.

Each block packs its seeds into one message per key bucket. If every block wrote to as many
buckets as there are blocks, messages would shrink to single seeds as the corpus grows, so the
fan-out is capped. When there are more blocks than the cap, *relays* merge the messages of several
senders, repartition them into finer buckets level by level, and route the replies back. Every
task then handles about one block's worth of seeds, in a bounded number of messages.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.arrays import (
    group_indices_by_key,
    sizes_to_parent_indices,
    runs,
    get_lengths,
)

MAX_FAN_OUT = 256
HOLDER = np.dtype([("key", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("n", "<i8")])
MESSAGES = "bucket bigint, sender bigint, holders binary"


@dataclass(frozen=True)
class Exchange:
    """A shuffle with ``n_levels`` levels, where each sender writes to ``fan_out`` buckets."""

    fan_out: int
    n_levels: int

    @classmethod
    def among(cls, n_blocks: int) -> "Exchange":
        """Create the exchange with the fewest levels that yields at least one bucket per block."""
        n_levels = next(n for n in count(1) if MAX_FAN_OUT**n >= n_blocks)
        return cls(next(n for n in count(1) if n**n_levels >= n_blocks), n_levels)

    def report(
        self, holders: np.ndarray, sender: int | pa.Scalar, level: int = 1
    ) -> pa.Table:
        """Partition a sender's records into one message per bucket. Keys must be unique and sorted."""
        buckets = ((holders["key"] >> 32) * self.fan_out**level >> 32).astype(np.int64)
        starts, _ = runs(buckets)
        return _build_messages(
            buckets[starts], [sender] * len(starts), np.split(holders, starts[1:])
        )

    def homes(self, requests: DataFrame, level: int = 1) -> DataFrame:
        """Return replies giving each ``sender`` the owner and holder count of its shared seeds."""
        if level == self.n_levels:
            return requests.groupBy("bucket").applyInArrow(
                _assign_seed_owners, MESSAGES
            )

        def merge_and_forward(messages: pa.Table) -> pa.Table:
            merged, _, _ = _merge_records_by_key(unpack(messages)[0])
            return self.report(merged, messages["relay"][0], level + 1)

        relay_requests = requests.withColumn(
            "relay", F.expr(f"sender div {self.fan_out}")
        )
        relay_groups = relay_requests.repartition("bucket", "relay").groupBy(
            "bucket", "relay"
        )
        replies = self.homes(
            relay_groups.applyInArrow(merge_and_forward, MESSAGES), level + 1
        )
        relay_replies = replies.withColumn(
            "bucket", F.expr(f"bucket div {self.fan_out}")
        )
        cogrouped = relay_groups.cogroup(relay_replies.groupBy("bucket", "sender"))
        return cogrouped.applyInArrow(_forward_replies, MESSAGES)


def unpack(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages, returning all records and the message index of each record."""
    parts = []
    for blob in messages["holders"].to_pylist():
        byte_planes = pa.decompress(
            blob[4:], int.from_bytes(blob[:4], "little"), "zstd"
        )
        record_bytes = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(HOLDER.itemsize, -1)
            .T.flatten()
        )
        parts.append(record_bytes.view(HOLDER))
        parts[-1]["key"] = np.cumsum(parts[-1]["key"])
    return np.frombuffer(b"".join(parts), HOLDER), sizes_to_parent_indices(
        get_lengths(parts)
    )


def _serialize_records(holders: np.ndarray) -> bytes:
    """Delta-encode the sorted keys and return the uncompressed size plus compressed byte planes."""
    delta_encoded = holders.copy()
    delta_encoded["key"][1:] -= holders["key"][:-1]
    byte_planes = delta_encoded.view(np.uint8).reshape(-1, HOLDER.itemsize).T.tobytes()
    return len(byte_planes).to_bytes(4, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _build_messages(
    buckets: list | np.ndarray, senders: list, records: list[np.ndarray]
) -> pa.Table:
    return pa.table(
        {
            "bucket": pa.array(buckets, pa.int64()),
            "sender": pa.array(senders, pa.int64()),
            "holders": pa.array(map(_serialize_records, records), pa.binary()),
        }
    )


def _merge_records_by_key(
    holders: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge records by key, keeping the earliest holder and summing the holder counts.

    Returns the merged records, the sort order of the input, and the input record count per key.
    """
    order = np.argsort(holders["key"])
    starts, sizes = runs(holders["key"][order])
    is_duplicate = np.repeat(sizes > 1, sizes)
    duplicate_idx = order[is_duplicate]
    order[is_duplicate] = duplicate_idx[
        np.lexsort([holders[f][duplicate_idx] for f in ("start", "doc", "key")])
    ]
    merged = holders[order[starts]]
    merged["n"] = np.add.reduceat(holders["n"][order], starts)
    return merged, order, sizes


def _build_replies(
    messages: pa.Table, rows: np.ndarray, owners: np.ndarray
) -> pa.Table:
    """Build one reply per sender, containing the owner records it requested."""
    senders = messages["sender"].to_numpy()[rows]
    groups = list(group_indices_by_key(senders))
    buckets = [messages["bucket"][0]] * len(groups)
    return _build_messages(
        buckets, [senders[idx[0]] for idx in groups], [owners[idx] for idx in groups]
    )


def _assign_seed_owners(messages: pa.Table) -> pa.Table:
    holders, rows = unpack(messages)
    merged, order, sizes = _merge_records_by_key(holders)
    is_shared = merged["n"] > 1
    request_idx = order[np.repeat(is_shared, sizes)]
    return _build_replies(
        messages, rows[request_idx], np.repeat(merged[is_shared], sizes[is_shared])
    )


def _forward_replies(messages: pa.Table, answers: pa.Table) -> pa.Table:
    (holders, rows), (owners, _) = unpack(messages), unpack(answers)
    owners = owners[np.argsort(owners["key"])]
    request_idx = np.flatnonzero(np.isin(holders["key"], owners["key"]))
    owner_idx = np.searchsorted(owners["key"].copy(), holders["key"][request_idx])
    return _build_replies(messages, rows[request_idx], owners[owner_idx])
