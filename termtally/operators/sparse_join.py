"""Bloom filter join for tables that match few input rows, avoiding a shuffle of the rest.

The table's join keys are hashed into a blocked Bloom filter, where each key sets a few bits of a
single 64-bit word (Putze et al., 2007). The words are built with a regular aggregation, and their
number is chosen to fit the broadcast threshold. Only rows that pass the filter are shuffled. The
join itself is exact, so a false positive costs one shuffled row and never changes the result.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.operators.joins import (
    Measured,
    get_broadcast_threshold,
    estimate_row_bytes,
)

BITS_PER_KEY = 4
HASH_BITS_PER_BIT = 6
BYTES_PER_WORD = 48
# These load factors give false positive rates of about 1 in 200 and 1 in 3, respectively.
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 22


def join_broadcast_or_sparse(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Estimate the table's size and broadcast join it if it fits; otherwise use ``join_sparse``."""
    measured = Measured(
        table,
        *table.agg(
            F.count("*"), F.zeroifnull(F.sum(estimate_row_bytes(table)))
        ).first(),
    )
    if measured.fits_broadcast:
        return df.join(F.broadcast(table), list(on), how)
    return join_sparse(df, measured, on, how)


def join_sparse(
    df: DataFrame, table: Measured, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join with a Bloom prefilter.

    Join types that keep unmatched rows read ``df`` twice. Falls back to a full shuffle if the
    table has too many keys for a broadcast filter to be selective.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a sparse join cannot be a {how} join")
    on, right_df = list(on), table.rows.hint("merge")
    max_words = get_broadcast_threshold(df.sparkSession) // BYTES_PER_WORD
    n_words = min(table.n_rows // KEYS_PER_WORD + 1, max_words)
    if table.n_rows >= n_words * MAX_KEYS_PER_WORD:
        return df.join(right_df, on, how)

    # Cast to the left side's key types, since equal numbers of different types hash differently.
    key_hash = F.xxhash64(*[F.col(key).try_cast(df.schema[key].dataType) for key in on])
    word_index, mask = _place(key_hash, n_words)
    bloom_filter = table.rows.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    joined = df.join(F.broadcast(bloom_filter), might_match, "left_semi").join(
        right_df, on, how
    )
    if how in ("inner", "left_semi"):
        return joined
    unmatched = df.join(F.broadcast(bloom_filter), might_match, "left_anti")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _place(key_hash: Column, n_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key hash."""

    def shift_hash(n_chunks: int) -> Column:
        return F.shiftrightunsigned(key_hash, n_chunks * HASH_BITS_PER_BIT)

    one = F.lit(1).cast("bigint")
    bit_positions = [(shift_hash(n) % 64).cast("int") for n in range(BITS_PER_KEY)]
    bits = [F.call_function("shiftleft", one, position) for position in bit_positions]
    return shift_hash(BITS_PER_KEY) % n_words, reduce(lambda a, b: a.bitwiseOR(b), bits)
